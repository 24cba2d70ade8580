"""Build indexes from the input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexloom.functions.arrays import join_with_commas
from lexloom.functions.term_vectors import Positions
from lexloom.index.combine import union_index_tables
from lexloom.index.inversion import invert, term_vectors
from lexloom.index.model import IndexSpec
from lexloom.index.partitioned import (
    finalize_partitions,
    term_partition,
    shard_by_range,
    write_pieces,
)
from lexloom.index.segments import with_segment_totals
from lexloom.index.store import open_index
from lexloom.jobs.indexing import index_deduplicated, index_items
from lexloom.operators.analysis import tokenize_columns
from lexloom.operators.metadata import exclude_docnos
from lexloom.operators.ordering import number_rows
from lexloom.plans import inputs
from lexloom.plans.inputs import ARTICLE_FIELDS, long_literal
from lexloom.runtime.scratch import materialize, materialize_with_totals, new_folder
from lexloom.sources.items import ENTITY_LABELS

N_SHARDS = 26
LEADING_TERMS = 100
BLOCK_SIZE = 10


def flatten_article_postings(postings: DataFrame, *keep_cols: str) -> DataFrame:
    """Flatten article postings into scalar columns."""
    title_tf = F.col("field_tf.title").alias("title_tf")
    positions = join_with_commas("positions").alias("positions")
    return postings.select(*keep_cols, "tf", title_tf, "dl", positions)


def index_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the default article index, reopen it from storage and return its postings.

    Terms are stemmed and stop words are removed. There is one row per term and article containing it, with
    the total and title term frequencies, the document length and the positions.
    """
    postings = open_index(
        spark, inputs.build_article_index(spark, data_dir).folder
    ).postings
    return flatten_article_postings(postings, "term", "doc_id")


def index_stream_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index tagged items and return the stored postings, with term frequencies per section and entity label.

    There are eleven searchable fields: title, body, lemmas and each tagger's four entity types. A token in
    both a section and an entity field counts in each, but only once in `tf` and `dl`.
    """
    items = inputs.items(spark, data_dir)
    analyzer = inputs.stemming_analyzer(spark, data_dir)
    index = index_items(
        items, new_folder(spark, "items"), analyzer, positions=inputs.LIMITED_POSITIONS
    )
    freqs = F.col("field_tf")
    entities = [
        F.when(freqs[label] > 0, F.concat(F.lit(f"{label}:"), freqs[label]))
        for label in sorted(ENTITY_LABELS)
    ]
    return index.table("postings").select(
        "term",
        F.col("doc_id").alias("item_no"),
        "tf",
        "dl",
        *(
            freqs[section].alias(f"{section}_tf")
            for section in ("title", "body", "lemma")
        ),
        F.concat_ws(",", *entities).alias("entity_tf"),
        join_with_commas("positions").alias("positions"),
    )


def index_tagged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index crawled pages and return the stored postings, with title term frequency and title length.

    Every page is indexed, including empty ones. The index also stores each page's docno, URL and abstracts.
    """
    postings = inputs.build_page_index(spark, data_dir).table("postings")
    return postings.select(
        "term",
        F.col("doc_id").alias("page_no"),
        "tf",
        F.col("field_tf.TITLE").alias("title_tf"),
        "dl",
        F.col("field_len.TITLE").alias("title_len"),
    )


def index_without_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index articles deduplicated by docno, keeping the first of each, and return the stored documents.

    Refetched articles would otherwise inflate the statistics and clutter the results. Each retained article
    has its original id, its new dense id and the number of duplicates dropped.
    """
    spec = inputs.article_spec(spark, data_dir, positions=None)
    index = index_deduplicated(
        inputs.corpus(spark, data_dir), new_folder(spark, "first-copies"), spec
    )
    return index.table("documents").select(
        F.col("source_id").cast("long").alias("doc_id"),
        F.col("doc_id").alias("new_id"),
        "docno",
        F.col("n_dropped").cast("long"),
        "dl",
        "n_terms",
    )


def index_document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard the articles into 26 self-contained indexes and return each shard's lexicon and totals.

    Each shard can be copied to a separate machine and searched independently. There is one row per shard
    and term; counts summed across shards equal those of an unsharded index.
    """
    spec = inputs.article_spec(spark, data_dir, positions=None)
    shards = shard_by_range(
        inputs.tokenized_articles(spark, data_dir),
        spec,
        new_folder(spark, "shards"),
        N_SHARDS,
    )
    segments = {
        number: segment
        for shard in shards.values()
        for number, segment in shard.segments.items()
    }
    return with_segment_totals(
        union_index_tables(list(shards.values()), spec, "lexicon"), segments
    ).select(
        F.col("segment").cast("int").alias("shard"),
        "term",
        "df",
        "cf",
        F.col("n_docs").alias("shard_docs"),
        F.col("n_tokens").alias("shard_tokens"),
    )


def finish_partitioned_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write an index partitioned by each term's first letter, finalise it and return its lexicon.

    Finalisation reads only the stored partitions, so a job interrupted after the expensive write phase can
    resume without rereading the corpus. Term ids are assigned globally across partitions.
    """
    folder = new_folder(spark, "pieces")
    spec = inputs.article_spec(spark, data_dir, positions=None, term_ids=True)
    write_pieces(inputs.tokenized_articles(spark, data_dir), spec, folder)
    lexicon = finalize_partitions(spark, folder).lexicon()
    return lexicon.select(
        "term", term_partition(F.col("term")).alias("piece"), "term_id", "df", "cf"
    )


def index_leading_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the postings of a small first-tier index over each article's first 100 terms.

    Blacklisted and empty articles are excluded, and stop words do not count towards the limit. `dl` is the
    truncated length and `n_docs` is the number of articles indexed.
    """
    analyzer = inputs.stop_word_analyzer(spark, data_dir, inputs.PLAIN_ANALYZER)
    allowed_articles = exclude_docnos(
        inputs.corpus(spark, data_dir), inputs.blacklist(spark, data_dir)
    )
    spec = IndexSpec(analyzer, leading_terms=LEADING_TERMS, skip_empty=True)
    vectors = term_vectors(
        tokenize_columns(allowed_articles, ARTICLE_FIELDS, analyzer), spec
    )
    vectors, totals = materialize_with_totals(vectors, F.count("*").alias("n_docs"))
    return invert(vectors).select(
        "term", "doc_id", "tf", "dl", long_literal(totals["n_docs"]).alias("n_docs")
    )


def block_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return postings with positions bucketed into blocks of ten terms, for a smaller proximity index.

    There is one row per term and article containing it, with the distinct blocks in which the term occurs.
    """
    spec = IndexSpec(positions=Positions(BLOCK_SIZE, inputs.LAST_POSITION))
    postings = invert(term_vectors(inputs.tokenized_articles(spark, data_dir), spec))
    return postings.select(
        "term", "doc_id", "tf", join_with_commas("positions").alias("blocks")
    )


def delimited_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return postings for tagged item bodies, using sentence numbers as positions.

    This supports same-sentence matching. Full stops, exclamation marks and question marks delimit sentences
    and are neither indexed nor counted in the document length.
    """
    spec = IndexSpec(positions=inputs.SENTENCE_POSITIONS)
    postings = invert(term_vectors(inputs.tagged_bodies(spark, data_dir), spec))
    return postings.select(
        "term",
        F.col("doc_id").alias("item_no"),
        "tf",
        "dl",
        join_with_commas("positions").alias("blocks"),
    )


def document_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the document index: each article's dense id, length, distinct term count and field lengths.

    These statistics are used for length normalisation. Articles without terms have zero counts.
    """
    vectors = term_vectors(
        inputs.tokenized_articles(spark, data_dir), IndexSpec(fields=ARTICLE_FIELDS)
    )
    lengths = [F.col("field_len")[name].alias(f"{name}_len") for name in ARTICLE_FIELDS]
    numbered = number_rows(materialize(vectors.drop("vector")), ["doc_id"], "dense_id")
    return numbered.select("doc_id", "dense_id", "dl", "n_terms", *lengths)


def collection_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row with the collection totals and average lengths used for ranking.

    This is also a useful first sanity check after a build. Empty articles are included in every average.
    """
    index = inputs.build_plain_index(spark, data_dir, fields=ARTICLE_FIELDS)
    stats = index.stats
    field_tokens = dict(zip(ARTICLE_FIELDS, index.stats.field_tokens))
    return index.lexicon.agg(
        *(
            long_literal(getattr(stats, name)).alias(name)
            for name in ("n_docs", "n_empty", "n_tokens")
        ),
        *(
            long_literal(n_tokens).alias(f"{name}_tokens")
            for name, n_tokens in field_tokens.items()
        ),
        F.count("*").alias("n_terms"),
        long_literal(stats.n_postings).alias("n_postings"),
        F.lit(stats.per_document(stats.n_tokens)).alias("avg_dl"),
        *(
            F.lit(stats.per_document(n_tokens)).alias(f"avg_{name}_len")
            for name, n_tokens in field_tokens.items()
        ),
    )
