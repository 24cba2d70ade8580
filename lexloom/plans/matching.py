"""Boolean, phrase and proximity matching, and the structured queries built from them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexloom.functions.arrays import join_with_commas
from lexloom.functions.term_vectors import EXACT_POSITIONS, Positions
from lexloom.index.model import Index, IndexSpec
from lexloom.index.transient import index_for_terms
from lexloom.models.classic import bm25
from lexloom.operators import clauses
from lexloom.operators.analysis import Analyzer, Words
from lexloom.operators.matching import count_hits, match_all, match_empty
from lexloom.operators.metadata import attach_meta
from lexloom.operators.ordering import rank_scores
from lexloom.operators.proximity import measure_pairs
from lexloom.operators.search import boolean_search
from lexloom.operators.structured import (
    describe_units,
    score_units,
    scoring_units,
    structured_search,
)
from lexloom.plans import inputs
from lexloom.plans.inputs import ARTICLE_FIELDS, PLAIN_ANALYZER
from lexloom.sources import items

PAIR_WINDOW = 5


def _index_and_clauses(
    spark: SparkSession, data_dir: str, kind: str | None, spec: IndexSpec
) -> tuple[Index, DataFrame]:
    """Return a transient index of the clause terms and the analyzed clauses, optionally filtered by `kind`."""
    raw_clauses = inputs.table(spark, data_dir, "query_clauses")
    analyzed_clauses = clauses.analyze_clauses(
        raw_clauses.filter(F.col("kind") == kind) if kind else raw_clauses,
        spec.analyzer,
    )
    terms = analyzed_clauses.select(F.explode("terms").alias("term"))
    return (
        index_for_terms(inputs.tokenized_articles(spark, data_dir), spec, terms),
        analyzed_clauses,
    )


def match_all_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every article that contains all of a topic's terms, unranked and without a limit.

    High-frequency terms are also required, and a topic with no terms matches nothing.
    """
    hits = match_all(*inputs.index_and_queries(spark, data_dir))
    return attach_meta(hits, inputs.table(spark, data_dir, "articles"), ["docno"])


def match_any_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine each synonym group into one posting list, summing frequencies and merging positions.

    Returns one row per synonym clause and article containing any of its terms; `n_members` counts the matched terms.
    """
    spec = IndexSpec(PLAIN_ANALYZER, ARTICLE_FIELDS, EXACT_POSITIONS)
    return clauses.match_any(
        *_index_and_clauses(spark, data_dir, "synonym", spec)
    ).select(
        "clause_id",
        "doc_id",
        "qid",
        "n_members",
        "tf",
        F.col("field_tf.title").alias("title_tf"),
        join_with_commas("positions").alias("positions"),
    )


def match_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all occurrences of each phrase clause, including overlapping ones.

    Returns one row per clause and article, with the phrase's start positions. Positions are numbered
    continuously across the title and body.
    """
    matches = clauses.match_phrases(
        *_index_and_clauses(
            spark, data_dir, "phrase", IndexSpec(positions=EXACT_POSITIONS)
        )
    )
    n_matches = F.size("starts").cast("long").alias("n_matches")
    return matches.select(
        "clause_id",
        "doc_id",
        "qid",
        n_matches,
        join_with_commas("starts").alias("starts"),
    )


def match_near(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find articles where all terms of a near clause occur within its window, in any order.

    `anchor_term` is the clause term that occurs least often in the article, and `n_matches` counts its
    occurrences that are part of a match.
    """
    matches = clauses.match_near(
        *_index_and_clauses(
            spark, data_dir, "near", IndexSpec(positions=EXACT_POSITIONS)
        )
    )
    return matches.withColumn("n_matches", F.col("n_matches").cast("long"))


def match_same_sentence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stream items where all of a topic's terms co-occur in a sentence, and count those sentences.

    Sentence co-occurrence is better evidence of a relation than a fixed window, which may cross sentences. Titles and
    bodies of all usable items are searched, tagged or not. Both items and topics are tokenized into Unicode words.
    """
    spec = IndexSpec(
        Analyzer(Words("unicode")), positions=Positions(delimiters=[items.SENTENCE_END])
    )
    tokens = items.sentence_words(spec.analyzer.tokens).alias("tokens")
    documents = items.deduplicate_items(
        items.usable(inputs.items(spark, data_dir)).select("item_no", tokens)
    )
    terms = F.array_distinct(spec.analyzer.terms(F.col("query_text"))).alias("terms")
    topics = inputs.table(spark, data_dir, "topics")
    topic_clauses = topics.select(
        F.col("qid").alias("clause_id"), "qid", terms, F.lit(1).alias("window_size")
    )
    query_terms = topic_clauses.select(F.explode("terms").alias("term"))
    index = index_for_terms(
        documents.withColumnRenamed("item_no", "doc_id"), spec, query_terms
    )
    matches = clauses.match_near(index, topic_clauses)
    return matches.select(
        "qid", F.col("doc_id").alias("item_no"), F.col("n_matches").alias("n_sentences")
    )


def match_empty_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all articles for each topic with no usable terms, to support filter-only browsing.

    A term is usable if it occurs in the articles and is not too frequent to score. Articles are ranked by
    doc_id.
    """
    index, queries = inputs.index_and_queries(spark, data_dir)
    return match_empty(index, inputs.table(spark, data_dir, "topics"), queries)


def hit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact counts of partially and fully matching articles per topic, before any top-k limit.

    This is the total hit count shown on a result page. Only usable terms count: those that are indexed and not
    too frequent to score.
    """
    index, queries = inputs.index_and_queries(spark, data_dir)
    return count_hits(index, inputs.table(spark, data_dir, "topics"), queries)


def term_pair_proximity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute co-occurrence counts in a five-term window and minimum distance per query term pair and article.

    These are the inputs to proximity models. `n_ordered` requires the terms in query order; `n_windows` and
    `min_distance` do not.
    """
    return measure_pairs(
        *inputs.index_and_queries(spark, data_dir, positions=EXACT_POSITIONS),
        PAIR_WINDOW
    )


def prepare_clauses(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each structured query's scoring units with their weights and statistics, including dropped units.

    Helps explain a ranking before running it. A unit is a term or a synonym group; it is dropped if its
    terms are unknown or too frequent.
    """
    return describe_units(
        *_index_and_clauses(
            spark, data_dir, None, IndexSpec(inputs.stemming_analyzer(spark, data_dir))
        )
    )


def search_synonyms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank articles with BM25 for each synonym group, scoring the group as a single term.

    Using two synonyms therefore scores no higher than using one of them twice.
    """
    index, synonym_clauses = _index_and_clauses(
        spark, data_dir, "synonym", IndexSpec(PLAIN_ANALYZER)
    )
    clause_queries = synonym_clauses.withColumns(
        {"qid": F.col("clause_id"), "occur": F.lit("should"), "weight": F.lit(1.0)}
    )
    run = rank_scores(
        score_units(index, scoring_units(clause_queries), bm25, F.sum("tf").alias("tf"))
    )
    return run.select(F.col("qid").alias("clause_id"), "doc_id", "tf", "rank", "score")


def search_boolean_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank articles with BM25 in two modes: strict AND, and AND with a fallback to OR when nothing matches.

    The strict `match_mode` 'and' favours precision, while 'fallback' avoids its empty result pages.
    """
    return boolean_search(
        *inputs.index_and_queries(spark, data_dir), ["and", "fallback"], bm25
    )


def search_structured(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search a stored index using queries with weights, required and excluded terms, fields, phrases and synonyms.

    Articles are filtered by the query constraints, then ranked with BM25 over the query's scoring units.
    """
    index = inputs.build_article_index(spark, data_dir).open()
    raw_clauses = inputs.table(spark, data_dir, "query_clauses")
    return structured_search(
        index, clauses.analyze_clauses(raw_clauses, index.spec.analyzer)
    )
