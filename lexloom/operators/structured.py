"""Ranked retrieval for structured queries.

Clauses serve two purposes. As scoring *units* (a single term, or a synonym group treated as one
term) they contribute to the score. As constraints they filter the candidate documents. Constraints
are applied before top-k selection, so no qualifying document is lost to the cutoff.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexloom.functions.numeric import is_finite, or_zero
from lexloom.functions.tokens import lower_case
from lexloom.index.inversion import sum_by_field
from lexloom.index.model import Index
from lexloom.models.classic import bm25
from lexloom.models.evidence import Evidence, Model
from lexloom.operators.clauses import (
    clause_members,
    member_posting,
    positions_match,
    window_width,
)
from lexloom.operators.joins import Lookup
from lexloom.operators.matching import conjunction_postings
from lexloom.operators.ordering import DEFAULT_DEPTH, rank_scores
from lexloom.operators.queries import scale_weights
from lexloom.operators.search import resolve_terms, score_matches, sum_of_values


def scoring_units(clauses: DataFrame) -> DataFrame:
    """Convert analysed clauses to one row per query and `unit`, with its `members` and weight `q`.

    When a unit repeats within a query, optional terms, field-restricted terms and synonym groups add
    to its weight, while any other clause overwrites it. Excluded phrases and groups are not scored.
    """
    kind, weight = F.col("kind"), F.col("weight")
    group = F.array_sort(F.array_distinct("terms"))
    group_unit = F.array(
        _unit_struct(F.concat(F.lit("{"), F.array_join(group, " "), F.lit("}")), group)
    )
    term_units = F.transform("terms", lambda term: _unit_struct(term, F.array(term)))
    adds = (kind == "synonym") | (
        (kind == "term")
        & ((F.col("occur") == "should") | F.col("field_name").isNotNull())
    )
    valid_weight = F.when(is_finite(weight) & (weight >= 0), weight).otherwise(1.0)
    mention = F.struct("clause_id", adds.alias("adds"), valid_weight.alias("weight"))
    mentions = clauses.filter((F.col("occur") != "must_not") | (kind == "term")).select(
        "qid",
        mention.alias("mention"),
        F.inline(F.when(kind == "synonym", group_unit).otherwise(term_units)),
    )
    sorted_mentions = F.sort_array(F.collect_list("mention"))
    q = F.aggregate(
        sorted_mentions,
        F.lit(0.0),
        lambda acc, x: F.when(x.adds, acc + x.weight).otherwise(x.weight),
    )
    return scale_weights(
        mentions.repartition("qid").groupBy("qid", "unit", "members").agg(q.alias("q"))
    )


def _unit_struct(name: Column, members: Column) -> Column:
    return F.struct(name.alias("unit"), members.alias("members"))


def _members_with_unit_stats(index: Index, units: DataFrame) -> DataFrame:
    """Return one row per unit and indexed, informative member `term`, with unit-level statistics.

    Document frequencies are summed, so a group's `df` can exceed the number of documents.
    """
    members = resolve_terms(
        index, units.withColumn("term", F.explode("members")).drop("members")
    )
    window = Window.partitionBy("qid", "unit")
    totals = {name: F.sum(name).over(window) for name in ("df", "cf")} | {
        "n_members": F.count("*").over(window)
    }
    if fields := index.spec.fields:
        totals["field_cf"] = F.struct(
            *(
                F.sum(F.col("field_cf")[name]).over(window).alias(name)
                for name in fields
            )
        )
    return members.withColumns(totals)


def describe_units(index: Index, clauses: DataFrame) -> DataFrame:
    """Return each scoring unit's weight and statistics; `status` is 'dropped' if no member can be scored."""
    units = scoring_units(clauses)
    unit_stats = (
        _members_with_unit_stats(index, units)
        .select("qid", "unit", "df", "cf")
        .distinct()
    )
    return units.join(unit_stats, ["qid", "unit"], "left").select(
        "qid",
        "unit",
        "q",
        *(or_zero(F.col(name)).alias(name) for name in ("df", "cf")),
        F.when(F.col("df") > 0, "used").otherwise("dropped").alias("status"),
    )


def score_units(
    index: Index, units: DataFrame, model: Model, *extra_cols: Column
) -> DataFrame:
    """Score every document that contains a unit, summing term frequencies across the unit's members."""
    members = Lookup(_members_with_unit_stats(index, units))
    fields = index.spec.fields
    unit_cols = members.table.drop("term").columns
    document_cols = ["doc_id", "dl", "field_len"] if fields else ["doc_id", "dl"]
    # Only the postings of multi-term units need a shuffle before scoring.
    single_term = index.fetch(
        "postings", members.reduced(lambda df: df.filter(F.col("n_members") == 1))
    )
    multi_term = (
        index.fetch(
            "postings", members.reduced(lambda df: df.filter(F.col("n_members") > 1))
        )
        .groupBy(*document_cols, *unit_cols)
        .agg(F.sum("tf").alias("tf"), *sum_by_field("field_tf", fields, "field_tf"))
    )
    return score_matches(
        index,
        multi_term.union(single_term.select(*multi_term.columns)),
        {"score": model},
        *extra_cols,
    )


def structured_search(
    index: Index, clauses: DataFrame, model: Model = bm25, k: int | None = DEFAULT_DEPTH
) -> DataFrame:
    """Return the ranked results for analysed clauses.

    A hit must contain a scoring unit, match no must_not clause, and match every other must, phrase,
    near or field-restricted clause. High-frequency terms still apply in constraints.

    Postings for units and constraints are fetched together, pruned by each query's rarest required
    term, and shuffled once. Constraint checks and scores are then computed from the same aggregates.
    """
    is_positional = F.col("kind").isin("phrase", "near")
    is_field_restricted = (F.col("kind") == "term") & F.col("field_name").isNotNull()
    if not (index.spec.fields and index.spec.positions):
        uses = clauses.agg(
            F.some(is_positional).alias("positions"),
            F.some(is_field_restricted).alias("fields"),
        ).first()
        for feature in ("positions", "fields"):
            if uses[feature] and not getattr(index.spec, feature):
                raise ValueError(f"the clauses need an index with {feature}")

    is_excluded = F.col("occur") == "must_not"
    is_required = ~is_excluded & (
        (F.col("occur") == "must") | is_positional | is_field_restricted
    )
    width_cols = [window_width(index)] if index.spec.positions else []
    constraint_cols = "kind", "field_name", is_excluded.alias("excludes"), *width_cols
    constraints = clause_members(
        clauses.filter(is_excluded | is_required), *constraint_cols
    )
    units = _members_with_unit_stats(index, scoring_units(clauses)).drop("n_members")
    n_required = F.size(
        F.collect_set(F.when(~F.col("excludes"), F.col("clause_id"))).over(
            Window.partitionBy("qid")
        )
    )
    members = units.unionByName(constraints, allowMissingColumns=True).withColumn(
        "n_required", n_required
    )
    matches = conjunction_postings(
        index, members, "qid", ~F.col("excludes") & (F.col("kind") != "synonym")
    )

    is_unit = F.col("unit").isNotNull()
    is_met = F.col("met")
    documents = (
        _build_unit_and_constraint_rows(index, matches, is_positional)
        .groupBy("qid", "doc_id", "n_required")
        .agg(
            sum_of_values(F.when(is_unit, model(Evidence.of(index)))).alias("score"),
            F.some(is_unit).alias("scored"),
            F.count_if(is_met).alias("n_met"),
            F.count_if(is_met & F.col("excludes")).alias("n_broken"),
        )
    )
    hits = documents.filter(
        F.col("scored")
        & (F.col("n_met") == F.col("n_required"))
        & (F.col("n_broken") == 0)
    )
    return rank_scores(hits.select("qid", "doc_id", "score"), k).select(
        "qid", "doc_id", "rank", "score"
    )


def _build_unit_and_constraint_rows(
    index: Index, matches: DataFrame, is_positional: Column
) -> DataFrame:
    """For each document, return one row per unit with its frequencies and one per constraint with a `met` flag."""
    fields = index.spec.fields
    field_filter = ~F.col("kind").eqNullSafe("term") | F.col("field_name").isNull()
    for name in fields:
        field_filter |= (lower_case(F.col("field_name")) == name.lower()) & (
            F.col("field_tf")[name] > 0
        )
    matches = matches.filter(field_filter).drop("field_name")

    aggs = [
        F.count("*").alias("n_held"),
        F.sum("tf").alias("tf"),
        *sum_by_field("field_tf", fields, "field_tf"),
    ]
    is_met = (F.col("kind") == "synonym") | (F.col("n_held") == F.col("n_members"))
    if index.spec.positions:
        matches = matches.withColumn(
            "positions", F.when(is_positional, F.col("positions"))
        )
        aggs.append(
            F.collect_list(F.when(is_positional, member_posting())).alias("members")
        )
        is_met = F.when(is_met & is_positional, positions_match(index)).otherwise(
            is_met
        )
    group_cols = matches.drop(
        "term", "offsets", "tf", "field_tf", "positions", "segment", "index_no"
    ).columns
    return (
        matches.repartition("qid", "doc_id")
        .groupBy(*group_cols)
        .agg(*aggs)
        .withColumn("met", is_met)
    )
