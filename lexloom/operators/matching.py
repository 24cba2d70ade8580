"""Unranked matching of plain queries: conjunctions, exact hit counts and browsing."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexloom.index.model import Index
from lexloom.operators.bloom import CAPACITY, BloomFilter
from lexloom.operators.joins import Lookup
from lexloom.operators.ordering import number_rows, running_total
from lexloom.operators.search import resolve_terms
from lexloom.runtime.session import shuffle_partitions

# Below this collection size, pruning a conjunction takes longer than shuffling all its postings.
MIN_DOCUMENTS_TO_NARROW = 200_000

# Prune a group only if its total posting count exceeds that of its rarest required term by this factor.
_MIN_GAIN = 4


def conjunction_postings(
    index: Index, terms: DataFrame, group_col: str, required: Column | None = None
) -> DataFrame:
    """Return `matching_postings` for groups of terms, pruning most documents that lack a `required` term.

    All terms are required by default. If a group requires a term much rarer than the rest, its postings
    are pruned with a Bloom filter of that term's documents. Postings of a frequent word like 'of' are then
    dropped at the scan instead of shuffled. A document keeps either all its postings in a group or none.
    """
    lookup = Lookup(terms)
    if index.stats.n_docs < MIN_DOCUMENTS_TO_NARROW:
        return index.fetch("postings", lookup)
    rarest = _select_pruning_terms(
        index, lookup, group_col, F.lit(True) if required is None else required
    )
    bloom_filter = BloomFilter(index.fetch("postings", rarest), [group_col, "doc_id"])
    flagged = lookup.table.join(
        rarest.table.select(group_col, F.lit(True).alias("_narrowed")),
        group_col,
        "left",
    )
    return bloom_filter.sift(
        index.fetch("postings", Lookup(flagged)), F.col("_narrowed").isNotNull()
    ).drop("_narrowed")


def _select_pruning_terms(
    index: Index, lookup: Lookup, group_col: str, required: Column
) -> Lookup:
    """Select the rarest required `term` of each group worth pruning, rarest first, up to the Bloom filter capacity."""
    terms = lookup.reduced(
        lambda df: df.select(group_col, "term", required.alias("required"))
    )
    lexicon = index.fetch(
        "lexicon", terms.reduced(lambda df: df.select("term").distinct())
    )
    stats = terms.table.join(lexicon, "term", "left").fillna(0, ["df"])
    cost = F.when(F.col("required"), F.col("df"))
    should_prune = (_MIN_GAIN * F.min(cost) < F.sum("df")).alias("gains")
    groups = stats.groupBy(group_col).agg(
        F.min_by("term", cost).alias("term"), F.min(cost).alias("cost"), should_prune
    )
    candidates = running_total(
        groups.filter("gains"), ["cost", group_col], "cost", "taken"
    )
    return Lookup(
        candidates.filter(F.col("taken") + F.col("cost") <= CAPACITY).select(
            group_col, "term"
        )
    )


def match_all(index: Index, queries: DataFrame) -> DataFrame:
    """Return `qid` and `doc_id` for every document that contains all terms of a query."""
    terms = queries.select(
        "qid", "term", F.count("*").over(Window.partitionBy("qid")).alias("needed")
    )
    match_counts = (
        conjunction_postings(index, terms, "qid")
        .groupBy("qid", "doc_id", "needed")
        .count()
    )
    return match_counts.filter(F.col("count") == F.col("needed")).select(
        "qid", "doc_id"
    )


def count_hits(index: Index, topics: DataFrame, queries: DataFrame) -> DataFrame:
    """Count each topic's terms, its usable terms, and the documents matching any and all of the usable terms."""
    usable_terms = Lookup(resolve_terms(index, queries).select("qid", "term"))
    hits = (
        index.fetch("postings", usable_terms)
        .groupBy("qid", "doc_id")
        .agg(F.count("*").alias("matched"))
    )
    match_histogram = hits.groupBy("qid", "matched").agg(
        F.count("*").alias("documents")
    )
    counts = (
        topics.select("qid")
        .join(
            queries.groupBy("qid").agg(F.count("*").cast("int").alias("n_terms")),
            "qid",
            "left",
        )
        .join(
            usable_terms.table.groupBy("qid").agg(
                F.count("*").cast("int").alias("n_usable")
            ),
            "qid",
            "left",
        )
        .join(match_histogram, "qid", "left")
        .groupBy("qid", "n_terms", "n_usable")
        .agg(
            F.sum("documents").alias("n_hits"),
            F.sum(
                F.when(F.col("matched") == F.col("n_usable"), F.col("documents"))
            ).alias("n_full"),
            F.max("matched").cast("int").alias("max_matched"),
        )
    )
    return counts.fillna(0)


def match_empty(index: Index, topics: DataFrame, queries: DataFrame) -> DataFrame:
    """Return the whole collection, ranked by doc_id, for each topic without a usable term.

    Documents are ranked once for all such topics. They are split into buckets and each topic is
    joined to every bucket, so the output is evenly distributed even with few topics.
    """
    n_buckets = shuffle_partitions(topics.sparkSession)
    empty_topics = topics.select("qid").join(
        resolve_terms(index, queries), "qid", "left_anti"
    )
    topic_buckets = Lookup(
        empty_topics.withColumn(
            "_slice", F.explode(F.sequence(F.lit(0), F.lit(n_buckets - 1)))
        )
    )
    ranked = number_rows(index.documents.select("doc_id"), ["doc_id"], "rank")
    bucketed = ranked.withColumn("_slice", (F.col("rank") % n_buckets).cast("int"))
    return topic_buckets.join(bucketed, ["_slice"], spread_by=None).select(
        "qid", "doc_id", "rank"
    )
