"""BM25, TF-IDF variants and smoothed language models."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from lexloom.functions.numeric import or_zero, total
from lexloom.models.evidence import Evidence, Model


def saturate(x: Column, k: float) -> Column:
    """Apply BM25 saturation, which increases with x, equals 1 at x = 1 and asymptotically approaches k + 1."""
    return (k + 1) * x / (k + x)


def pivoted_length_norm(e: Evidence, b: float) -> Column:
    """Return the length normalisation factor, which is 1 for an average-length document. `b` sets its strength."""
    return 1 - b + b * e.dl / e.avg_dl


def rsj_weight(e: Evidence) -> Column:
    """Return the Robertson-Sparck Jones weight, which is negative for terms in more than half of the documents."""
    return F.log2((e.n_docs - e.df + 0.5) / (e.df + 0.5))


def smoothed_idf(e: Evidence, count: Column) -> Column:
    """Return the smoothed IDF for a term with frequency `count` in the collection."""
    return F.log2((e.n_docs + 1) / (count + 0.5))


def bm25(e: Evidence, k1: float = 1.2, b: float = 0.75, k3: float = 8) -> Column:
    """Score with Okapi BM25, omitting the constant factor k1 + 1."""
    return (
        saturate(e.q, k3)
        * e.tf
        / (e.tf + k1 * pivoted_length_norm(e, b))
        * rsj_weight(e)
    )


def tf_idf(e: Evidence, k1: float = 1.2, b: float = 0.75) -> Column:
    """Score with TF-IDF, using a length-normalised, saturating term frequency."""
    return (
        e.q
        * k1
        * e.tf
        / (e.tf + k1 * pivoted_length_norm(e, b))
        * F.log2(e.n_docs / e.df + 1)
    )


def tf_idf_squared(e: Evidence, k1: float = 1.2, b: float = 0.75) -> Column:
    """Score with TF-IDF, applying IDF to both the query and document weights."""
    return (
        e.q
        * k1
        * e.tf
        / (e.tf + k1 * pivoted_length_norm(e, b))
        * F.log2(e.n_docs / e.df) ** 2
    )


def raw_frequency(e: Evidence) -> Column:
    """Return the raw term frequency as a baseline score."""
    return e.tf


def document_length(e: Evidence) -> Column:
    """Return the document length as a baseline score that favours long documents."""
    return e.dl


def dirichlet_lm(e: Evidence, mu: float = 2500) -> Column:
    """Score by query likelihood with Dirichlet smoothing. Ignores query weights."""
    return F.log2(1 + e.tf * e.n_tokens / (mu * e.cf)) + F.log2(mu / (e.dl + mu))


def linear_lm(e: Evidence, c: float = 0.15) -> Column:
    """Score by query likelihood with Jelinek-Mercer smoothing and document weight `c`. Ignores query weights."""
    return F.log2(1 + F.try_divide(c * e.tf * e.n_tokens, (1 - c) * e.cf * e.dl))


def _double_log_tf(e: Evidence) -> Column:
    return 1 + F.log2(1 + F.log2(e.tf))


# Term frequency transforms. Each takes the term statistics, saturation k and length normalisation strength b.
TF_TRANSFORMS: dict[str, Callable[[Evidence, float, float], Column]] = {
    "pivoted": lambda e, k, b: e.tf / pivoted_length_norm(e, b),
    "saturated": lambda e, k, b: saturate(e.tf, k),
    "log": lambda e, k, b: _double_log_tf(e),
    "pivoted_saturated": lambda e, k, b: saturate(e.tf / pivoted_length_norm(e, b), k),
    "pivoted_log": lambda e, k, b: _double_log_tf(e) / pivoted_length_norm(e, b),
}

# Inverse document frequency variants. The scaled variants do not grow with collection size.
IDF_VARIANTS: dict[str, Model] = {
    "plain": lambda e: F.log2(e.n_docs / e.df),
    "smoothed": lambda e: smoothed_idf(e, e.df),
    "plain_scaled": lambda e: F.try_divide(F.log2(e.n_docs / e.df), F.log2(e.n_docs)),
    "smoothed_scaled": lambda e: smoothed_idf(e, e.df) / F.log2(e.n_docs + 1),
}


def custom_tf_idf(
    e: Evidence,
    tf: str = "pivoted",
    idf: str = "plain",
    k: float = 1.2,
    b: float = 0.75,
) -> Column:
    """Score with TF-IDF, using the named entries of `TF_TRANSFORMS` and `IDF_VARIANTS`."""
    return e.q * TF_TRANSFORMS[tf](e, k, b) * IDF_VARIANTS[idf](e)


def sum_models(*models: Model) -> Model:
    """Return a model that sums the given models' scores, treating null and NaN scores as 0."""
    return lambda e: total(
        or_zero(F.nanvl(model(e).cast("double"), F.lit(0.0))) for model in models
    )
