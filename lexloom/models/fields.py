"""Field-based weighting models. Fields missing from a parameter mapping default to 1."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column
from pyspark.sql import functions as F

from lexloom.functions.numeric import TWO_PI, log2_factorial, total
from lexloom.models.dfr import BASIC_MODELS, NORMALISATIONS
from lexloom.models.evidence import Evidence, Model

PerField = Mapping[str, float] | None


def _resolve_field_settings(e: Evidence, settings: PerField) -> list[float]:
    if unknown := set(settings or ()) - set(e.fields):
        raise ValueError(f"the index has no fields {sorted(unknown)}")
    return [(settings or {}).get(name, 1.0) for name in e.fields]


def _normalised_frequencies(e: Evidence, norm: str, c: PerField) -> list[Column]:
    """Return each field's term frequency normalised by that field's length statistics, or 0 if the term is absent."""
    fields = zip(map(e.within, e.fields), _resolve_field_settings(e, c))
    return [
        F.when(field.tf > 0, NORMALISATIONS[norm](field, field_c)).otherwise(0.0)
        for field, field_c in fields
    ]


def per_field(
    e: Evidence, basic: str, norm: str, weights: PerField = None, c: PerField = None
) -> Column:
    """Apply a DFR basic model to the weighted sum of the per-field normalised term frequencies."""
    weighted_tfn = total(
        w * tfn
        for w, tfn in zip(
            _resolve_field_settings(e, weights), _normalised_frequencies(e, norm, c)
        )
    )
    return F.when(weighted_tfn > 0, BASIC_MODELS[basic](e, weighted_tfn))


bm25f = partial(per_field, basic="BM", norm="B")
pl2f = partial(per_field, basic="PL", norm="2")


def restrict_to_fields(model: Model, fields: Sequence[str]) -> Model:
    """Restrict a model to the given fields. Documents that match only in other fields score 0."""

    def restricted_model(e: Evidence) -> Column:
        field_stats = e.within(*fields)
        return F.when(field_stats.tf > 0, model(field_stats))

    return restricted_model


def ml2(e: Evidence, c: PerField = None, priors: PerField = None) -> Column:
    """Score by the term's information content under a multinomial distribution over fields and other documents."""
    frequencies = _normalised_frequencies(e, "2", c)
    field_probs = [
        1 / (len(e.fields) * prior * e.n_docs)
        for prior in _resolve_field_settings(e, priors)
    ]
    doc_tfn = total(frequencies)
    remaining_cf = e.cf - doc_tfn
    doc_prob = total(
        F.signum(tfn) * prob for tfn, prob in zip(frequencies, field_probs)
    )
    field_information = total(
        F.when(tfn > 0, log2_factorial(tfn) - tfn * F.log2(prob)).otherwise(0.0)
        for tfn, prob in zip(frequencies, field_probs)
    )
    information = (
        field_information
        + log2_factorial(remaining_cf)
        - log2_factorial(e.cf)
        - remaining_cf * F.log2(1 - doc_prob)
    )
    return e.q * information / (doc_tfn + 1)


def mdl2(e: Evidence, c: PerField = None, priors: PerField = None) -> Column:
    """Score with the divergence approximation of `ml2`."""

    def divergence(tfn: Column, prob: Column) -> Column:
        return tfn * F.log2(F.try_divide(tfn, e.cf * prob)) + 0.5 * F.log2(tfn / e.cf)

    frequencies = _normalised_frequencies(e, "2", c)
    n_matched = total(F.signum(tfn) for tfn in frequencies)
    field_probs = [
        n_matched * prior / e.n_docs for prior in _resolve_field_settings(e, priors)
    ]
    doc_tfn = total(frequencies)
    doc_prob = total(
        F.signum(tfn) * prob for tfn, prob in zip(frequencies, field_probs)
    )
    # `greatest` skips nulls, so a field without the term (null divergence) contributes 0.
    field_information = total(
        F.greatest(divergence(tfn, prob), F.lit(0.0))
        for tfn, prob in zip(frequencies, field_probs)
    )
    information = (
        n_matched / 2 * F.log2(TWO_PI * e.cf)
        + field_information
        + divergence(e.cf - doc_tfn, 1 - doc_prob)
    )
    return e.q * information / (doc_tfn + 1)
