"""Match documents against structured queries, represented as one row per clause.

A clause has a unique `clause_id` that defines its order, a `qid`, a `kind` (term, synonym, phrase or
near), the raw query words in `terms`, an `occur` (should, must or must_not) and, optionally, a
`field_name`, a `weight` and a `window_size`.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexloom.functions import positions
from lexloom.index.inversion import sum_by_field
from lexloom.index.model import Index
from lexloom.operators.analysis import Analyzer
from lexloom.operators.matching import conjunction_postings
from lexloom.operators.search import matching_postings
from lexloom.runtime.scratch import materialize


def analyze_clauses(clauses: DataFrame, analyzer: Analyzer) -> DataFrame:
    """Replace each clause's raw words with analysed terms, in order, and drop clauses with no terms left."""
    tokens = F.flatten(F.transform("terms", lambda word: analyzer.tokens(word)))
    return materialize(analyzer.with_terms(clauses, "clause_id", tokens)).filter(
        F.size("terms") > 0
    )


def clause_members(clauses: DataFrame, *columns: Column | str) -> DataFrame:
    """Explode to one row per clause and distinct `term`, with the term's `offsets` and the clause's `n_members`."""
    counts = clauses.select(
        "clause_id",
        "qid",
        *columns,
        "terms",
        F.size(F.array_distinct("terms")).alias("n_members"),
    )
    offsets = F.array_compact(
        F.transform("terms", lambda term, i: F.when(term == F.col("term"), i))
    )
    return (
        counts.withColumn("term", F.explode(F.array_distinct("terms")))
        .withColumn("offsets", offsets)
        .drop("terms")
    )


def match_any(index: Index, clauses: DataFrame) -> DataFrame:
    """Union each clause's postings per document: `n_members` matched, summed frequencies and merged positions."""
    merged_positions = F.sort_array(
        F.array_distinct(F.flatten(F.collect_list("positions")))
    ).alias("positions")
    postings = matching_postings(
        index, clause_members(clauses).select("clause_id", "qid", "term")
    )
    return postings.groupBy("clause_id", "doc_id", "qid").agg(
        F.count("*").cast("int").alias("n_members"),
        F.sum("tf").alias("tf"),
        *sum_by_field("field_tf", index.spec.fields, "field_tf"),
        *([merged_positions] if index.spec.positions else []),
    )


def match_phrases(index: Index, clauses: DataFrame) -> DataFrame:
    """Return documents that contain a clause's terms as a phrase, with the `starts` of all occurrences."""
    candidates = _match_all_members(index, clauses).withColumn(
        "starts", positions.phrase_starts(F.col("members"))
    )
    return candidates.filter(F.size("starts") > 0).select(
        "clause_id", "doc_id", "qid", "starts"
    )


def match_near(index: Index, clauses: DataFrame) -> DataFrame:
    """Return documents that contain all of a clause's terms within one window, in any order.

    `anchor_term` is the clause's least frequent term in the document, and `n_matches` counts its occurrences
    that are part of a match. With block or sentence positions, the window and the count use those units.
    """
    tf_keyed_members = F.transform(
        "members", lambda member: F.struct(member.tf, member.term, member.positions)
    )
    anchor = F.array_min(tf_keyed_members).cast(
        "struct<tf: bigint, term: string, positions: array<int>>"
    )
    candidates = _match_all_members(index, clauses).withColumn("anchor", anchor)
    n_matches = positions.count_in_windows(
        F.col("anchor.positions"), _near_starts(index), F.col("width")
    )
    match_counts = candidates.select(
        "clause_id",
        "doc_id",
        "qid",
        F.col("anchor.term").alias("anchor_term"),
        n_matches.alias("n_matches"),
    )
    return match_counts.filter(F.col("n_matches") > 0)


def window_width(index: Index) -> Column:
    """Return the window `width` of a phrase or near clause, widened if necessary to fit its terms."""
    if index.spec.positions is None:
        raise ValueError("phrase and near clauses need an index with positions")
    return F.greatest(
        "window_size", F.size("terms") if index.spec.positions.are_exact else F.lit(1)
    ).alias("width")


def member_posting() -> Column:
    """Build the posting struct for one element of a clause's `members` array in a document."""
    return F.struct("offsets", "term", "tf", "positions")


def positions_match(index: Index) -> Column:
    """Check whether the complete `members` of a phrase or near clause satisfy its `kind` and `width` constraints."""
    starts = F.when(
        F.col("kind") == "phrase", positions.phrase_starts(F.col("members"))
    ).otherwise(_near_starts(index))
    return F.size(starts) > 0


def _match_all_members(index: Index, clauses: DataFrame) -> DataFrame:
    """Return clause-document pairs that match all terms, with one posting per distinct term in `members`."""
    postings = conjunction_postings(
        index, clause_members(clauses, window_width(index)), "clause_id"
    )
    members = F.collect_list(member_posting()).alias("members")
    grouped = postings.groupBy("doc_id", "clause_id", "qid", "width", "n_members").agg(
        members
    )
    return grouped.filter(F.size("members") == F.col("n_members"))


def _near_starts(index: Index) -> Column:
    """Return the starts of matching windows. Terms may share a coarse position (block), but not an exact one."""
    spec = index.spec.positions
    members = F.col("members")
    width = F.col("width")
    if spec.limit is not None and spec.are_exact:
        has_collision = (
            F.size(
                F.filter(
                    members,
                    lambda member: F.array_contains(member.positions, spec.limit),
                )
            )
            > 1
        )
        members = F.when(
            has_collision, positions.assign_shared_position(members, width, spec.limit)
        ).otherwise(members)
    return positions.near_starts(members, width)
