"""Divergence from randomness (DFR) models, built from three components.

The normalisation converts the raw term frequency to `tfn`. The basic model measures the information content of
`tfn` under a random distribution. The after-effect scales it by the information gain once the term has occurred.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column
from pyspark.sql import functions as F

from lexloom.functions.numeric import LOG2_E, TWO_PI
from lexloom.models.classic import (
    pivoted_length_norm,
    smoothed_idf,
    rsj_weight,
    saturate,
)
from lexloom.models.evidence import Evidence


def _poisson(tfn: Column, mean: Column) -> Column:
    return tfn * F.log2(tfn / mean) + (mean - tfn) * LOG2_E + 0.5 * F.log2(TWO_PI * tfn)


def _bose_einstein(e: Evidence, tfn: Column) -> Column:
    """Return the Bose-Einstein information content. Undefined when `tfn` reaches the term's collection frequency."""

    def stirling_ratio(upper: Column, lower: Column) -> Column:
        return (lower + 0.5) * F.log2(F.try_divide(upper, lower)) + (
            upper - lower
        ) * F.log2(upper)

    n_docs_plus_cf = e.n_docs + e.cf
    return (
        -F.log2(e.n_docs - 1)
        - LOG2_E
        + stirling_ratio(n_docs_plus_cf - 1, n_docs_plus_cf - tfn - 2)
        - stirling_ratio(e.cf, e.cf - tfn)
    )


BASIC_MODELS: dict[str, Callable[[Evidence, Column], Column]] = {
    "B": lambda e, tfn: e.q * _bose_einstein(e, tfn),
    "BM": lambda e, tfn: saturate(e.q, 8) * saturate(tfn, 1.2) * rsj_weight(e),
    "Br": lambda e, tfn: e.q * _poisson(tfn, e.dl / e.n_tokens),
    "DFR_BM": lambda e, tfn: saturate(e.q, 1000) * tfn / (tfn + 1.2) * rsj_weight(e),
    "IF": lambda e, tfn: e.q * tfn * smoothed_idf(e, e.cf),
    "In": lambda e, tfn: e.q * tfn * smoothed_idf(e, e.df),
    "In_exp": lambda e, tfn: e.q
    * tfn
    * smoothed_idf(e, -e.n_docs * F.expm1(-e.cf / e.n_docs)),
    "P": lambda e, tfn: e.q * _poisson(tfn, e.cf / e.n_docs),
    "PL": lambda e, tfn: e.q * _poisson(tfn, e.cf / e.n_docs) / (tfn + 1),
}

AFTER_EFFECTS: dict[str, Callable[[Evidence, Column, float], Column]] = {
    "none": lambda e, tfn, c: F.lit(1.0),
    "B": lambda e, tfn, c: (e.cf + 1) / (e.df * (tfn + 1)),
    "L": lambda e, tfn, c: 1 / (1 + tfn),
    "L5": lambda e, tfn, c: (1 - F.try_divide(tfn, c * e.avg_dl)) ** 2 / (1 + tfn),
    "LL": lambda e, tfn, c: F.log2(F.try_divide(1 + tfn, tfn)),
}

NORMALISATIONS: dict[str, Callable[[Evidence, float], Column]] = {
    "0": lambda e, c: e.tf,
    "1": lambda e, c: e.tf * c * e.avg_dl / e.dl,
    "2": lambda e, c: e.tf * F.log2(1 + c * e.avg_dl / e.dl),
    "2exp": lambda e, c: e.tf * F.ln(1 + c * e.avg_dl / e.dl),
    "3": lambda e, c: c * (e.tf + c * e.cf / e.n_tokens) / (e.dl + c),
    "B": lambda e, c: e.tf / pivoted_length_norm(e, c),
    "F": lambda e, c: e.tf * c * e.dl / e.avg_dl,
    "J": lambda e, c: (1 - c) * e.tf + c * e.dl * e.cf / e.n_tokens,
    "JN": lambda e, c: (1 - c) * e.tf + c * e.dl * e.df / e.n_docs,
    "P": lambda e, c: e.tf * (e.avg_dl / e.dl) ** c,
    "Static": lambda e, c: F.signum(e.tf) * c,
}

# Default `c` per normalisation. Those not listed default to 1.
_DEFAULT_C = {"3": 1000.0, "B": 0.75, "J": 0.5, "JN": 0.5, "P": 0.5}


def dfr(
    e: Evidence,
    basic: str,
    after: str = "none",
    norm: str = "2",
    c: float | None = None,
) -> Column:
    """Score with the DFR model built from the named components. `c` is the normalisation parameter."""
    for name, choices in (
        (basic, BASIC_MODELS),
        (after, AFTER_EFFECTS),
        (norm, NORMALISATIONS),
    ):
        if name not in choices:
            raise ValueError(f"unknown part {name!r}; choose from {list(choices)}")
    c = _DEFAULT_C.get(norm, 1.0) if c is None else c
    tfn = NORMALISATIONS[norm](e, c)
    return AFTER_EFFECTS[after](e, tfn, c) * BASIC_MODELS[basic](e, tfn)


pl2 = partial(dfr, basic="PL")
bb2 = partial(dfr, basic="B", after="B")
ifb2 = partial(dfr, basic="IF", after="B")
inb2 = partial(dfr, basic="In", after="B")
inl2 = partial(dfr, basic="In", after="L")
in_expb2 = partial(dfr, basic="In_exp", after="B")
in_expc2 = partial(dfr, basic="In_exp", after="B", norm="2exp")
dfr_bm25 = partial(dfr, basic="DFR_BM")


def lgd(e: Evidence, c: float = 1.0) -> Column:
    """Score with the log-logistic model of Clinchant and Gaussier."""
    return e.q * F.log2(1 + NORMALISATIONS["2"](e, c) * e.n_docs / e.df)
