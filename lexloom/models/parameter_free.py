"""Parameter-free weighting models that compare a term's relative frequency in the document and the collection."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from lexloom.functions.numeric import TWO_PI
from lexloom.models.evidence import Evidence


def _relative_frequencies(e: Evidence) -> tuple[Column, Column, Column]:
    """Return the term's relative frequency in the document, with one more occurrence, and in the collection."""
    return e.tf / e.dl, (e.tf + 1) / (e.dl + 1), e.cf / e.n_tokens


def _hypergeometric(e: Evidence) -> Column:
    """Return the hypergeometric information content. Undefined if the document contains only this term."""
    p_doc, _, p_corpus = _relative_frequencies(e)
    return e.tf * F.log2(p_doc / p_corpus) + 0.5 * F.log2(TWO_PI * e.tf * (1 - p_doc))


def _information_gain(e: Evidence) -> Column:
    p_doc, p_smoothed, p_corpus = _relative_frequencies(e)
    return (
        (e.tf + 1) * F.log2(p_smoothed / p_corpus)
        - e.tf * F.log2(p_doc / p_corpus)
        + 0.5 * F.log2(p_smoothed / p_doc)
    )


def dlh(e: Evidence) -> Column:
    """Score with DLH, the hypergeometric model that treats the document as a sample of the collection."""
    return (
        e.q
        * (_hypergeometric(e) + (e.dl - e.tf) * F.log2(1 - e.tf / e.dl))
        / (e.tf + 0.5)
    )


def dlh13(e: Evidence) -> Column:
    """Score with DLH13, which is `dlh` without the contribution of the document's other terms."""
    return e.q * _hypergeometric(e) / (e.tf + 0.5)


def dph(e: Evidence) -> Column:
    """Score with DPH, a hypergeometric model whose Popper normalisation discounts terms that dominate a document."""
    return e.q * (1 - e.tf / e.dl) ** 2 / (e.tf + 1) * _hypergeometric(e)


def dfree(e: Evidence) -> Column:
    """Score by the information gain of one more occurrence, scaled by the resulting change in relative frequency."""
    p_doc, p_smoothed, _ = _relative_frequencies(e)
    return e.q * e.tf * F.log2(p_smoothed / p_doc) * _information_gain(e)


def dfree_klim(e: Evidence) -> Column:
    """Score by the inner product of two Kullback-Leibler information measures. Intended for short texts."""
    p_doc, p_smoothed, p_corpus = _relative_frequencies(e)
    return e.q * e.tf * F.log2(p_smoothed / p_doc) * F.log2(p_doc / p_corpus)


def js_kls(e: Evidence) -> Column:
    """Score by the product of Jeffreys' divergence and a smoothed Kullback-Leibler divergence."""
    p_doc, p_smoothed, p_corpus = _relative_frequencies(e)
    log_ratio = F.log2(1 + 1 / e.tf)
    return (
        e.q
        * e.tf
        * e.dl
        / (e.dl + 1)
        * (1 - p_doc)
        * log_ratio
        * (F.log2(p_smoothed / p_corpus) + e.tf * log_ratio)
    )


def xsqra_m(e: Evidence) -> Column:
    """Score by Pearson's chi-square times the information gain of one more occurrence."""
    return e.q * e.tf * (1 - e.tf / e.dl) ** 2 / (e.tf + 1) * _information_gain(e)


def _standardised_excess(e: Evidence) -> Column:
    """Return the standardised residual of the term frequency under term-document independence, floored at 0."""
    expected_tf = e.dl * e.cf / e.n_tokens
    return F.greatest(e.tf - expected_tf, F.lit(0.0)) / F.sqrt(expected_tf)


def dfic(e: Evidence) -> Column:
    """Score by divergence from independence, measured with chi-square."""
    return e.q * F.log2(_standardised_excess(e) ** 2 + 1)


def dfiz(e: Evidence) -> Column:
    """Score by divergence from independence, measured with the z-score."""
    return e.q * F.log2(_standardised_excess(e) + 1)
