"""Rank articles for all topics in one batch. Each run keeps the top 1000 documents per topic."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexloom.functions.arrays import collection_literal
from lexloom.index.combine import federate_indexes
from lexloom.index.model import IndexSpec
from lexloom.index.partitioned import shard_by_value
from lexloom.index.store import open_index
from lexloom.index.transient import index_for_terms
from lexloom.jobs.retrieval import batch_search
from lexloom.models import MODELS
from lexloom.models.classic import bm25, custom_tf_idf, sum_models
from lexloom.models.dfr import NORMALISATIONS, dfr
from lexloom.models.evidence import Evidence, Model
from lexloom.models.fields import restrict_to_fields
from lexloom.operators.analysis import Analyzer, Words, tokenize_columns
from lexloom.operators.joins import Lookup
from lexloom.operators.long_queries import search_long_queries
from lexloom.operators.metadata import attach_meta
from lexloom.operators.ordering import rank_scores
from lexloom.operators.queries import add_word_forms, prepare_queries
from lexloom.operators.results import collapse
from lexloom.operators.search import (
    compare_models,
    score_documents,
    search,
    search_labelled,
)
from lexloom.plans import inputs
from lexloom.plans.inputs import ARTICLE_FIELDS, PLAIN_ANALYZER
from lexloom.runtime.scratch import new_folder
from lexloom.sources.items import ENTITY_LABELS

RECENT_SEGMENTS = 6


def _run_model_comparison(
    spark: SparkSession, data_dir: str, models: Mapping[str, Model], **settings
) -> DataFrame:
    return compare_models(
        *inputs.index_and_queries(spark, data_dir, **settings), models
    )


def _get_built_in_models(*names: str) -> dict[str, Model]:
    return {name: MODELS[name] for name in names}


def search_bm25(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the articles with BM25 in one pass over their text, without storing an index.

    Returns one row per topic and hit, with a zero-based `rank` and a `score`. No stemming or stop word removal
    is applied, but terms whose collection frequency exceeds the article count are not scored.
    """
    return search(*inputs.index_and_queries(spark, data_dir), bm25)


def batch_search_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search a stored index with the default model, write the run file and return its rows.

    The default model is PL2, and only hits with positive scores are written. The run file is the standard input
    for evaluation tools.
    """
    index = open_index(
        spark, inputs.build_article_index(spark, data_dir, positions=None).folder
    )
    run = batch_search(
        index, inputs.table(spark, data_dir, "topics"), new_folder(spark, "run")
    )
    return run.select("qid", "doc_id", "rank", "docno", "score")


def search_tf_idf_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare two TF-IDF variants with raw term frequency and document length baselines.

    The baselines show the gain from term weighting. As in all comparisons here, the `model` column identifies
    each run.
    """
    return _run_model_comparison(
        spark, data_dir, _get_built_in_models("tf_idf", "tf_idf_squared", "tf", "dl")
    )


def search_language_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare query likelihood models with Dirichlet and linear smoothing.

    Both smooth an article's term frequencies with collection frequencies, and both ignore query term
    frequency.
    """
    return _run_model_comparison(
        spark, data_dir, _get_built_in_models("dirichlet_lm", "linear_lm")
    )


def search_dfr_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the nine classic divergence-from-randomness models.

    Each scores a term by how unlikely its frequency in the article is, under different assumptions about
    randomness.
    """
    models = _get_built_in_models(
        "pl2", "bb2", "ifb2", "inb2", "inl2", "in_expb2", "in_expc2", "dfr_bm25", "lgd"
    )
    return _run_model_comparison(spark, data_dir, models)


def search_parameter_free_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the seven parameter-free hypergeometric and information-based models.

    They suit a new collection that has no judgments to tune on.
    """
    return _run_model_comparison(
        spark,
        data_dir,
        _get_built_in_models(
            "dlh", "dlh13", "dph", "dfree", "dfree_klim", "js_kls", "xsqra_m"
        ),
    )


def search_independence_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank by divergence from independence: how far a term's frequency in an article exceeds its expected value.

    Terms that occur no more often than expected contribute nothing, so no stop list is needed.
    """
    return _run_model_comparison(spark, data_dir, _get_built_in_models("dfic", "dfiz"))


def search_composed_dfr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare divergence-from-randomness models built from components, named 'basic model+after-effect'.

    The nine combinations cover every basic model and every after-effect.
    """
    names = [
        "B+L",
        "BM+none",
        "Br+L5",
        "DFR_BM+none",
        "IF+L",
        "In+LL",
        "In_exp+L",
        "P+B",
        "PL+none",
    ]
    components = {name: name.split("+") for name in names}
    models = {
        name: partial(dfr, basic=basic_model, after=after_effect)
        for name, (basic_model, after_effect) in components.items()
    }
    return _run_model_comparison(spark, data_dir, models)


def search_length_normalisations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the eleven term frequency normalizations on one divergence-from-randomness model.

    Shows how much document length normalization affects the ranking.
    """
    return _run_model_comparison(
        spark,
        data_dir,
        {norm: partial(MODELS["inl2"], norm=norm) for norm in NORMALISATIONS},
    )


def search_custom_tf_idf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the term frequency transforms, each paired with one IDF variant.

    Runs are named after their TF transform. For other pairings, pass different `tf` and `idf` arguments to
    `custom_tf_idf`.
    """
    idf_by_tf = {
        "pivoted": "plain",
        "saturated": "smoothed",
        "log": "plain_scaled",
        "pivoted_saturated": "smoothed_scaled",
        "pivoted_log": "plain",
    }
    return _run_model_comparison(
        spark,
        data_dir,
        {tf: partial(custom_tf_idf, tf=tf, idf=idf) for tf, idf in idf_by_tf.items()},
    )


def search_field_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare BM25F and PL2F, which normalize title and body separately before combining them.

    A term therefore scores higher in a short title than in a long body. Both fields have weight 1 here.
    """
    return _run_model_comparison(
        spark, data_dir, _get_built_in_models("bm25f", "pl2f"), fields=ARTICLE_FIELDS
    )


def search_multinomial_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the two models that score a term's distribution across title and body.

    ML2 uses the multinomial distribution directly, while MDL2 uses a cheaper approximation.
    """
    return _run_model_comparison(
        spark, data_dir, _get_built_in_models("ml2", "mdl2"), fields=ARTICLE_FIELDS
    )


def search_single_field(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank with BM25 on titles only; articles that match only in the body follow with score 0.

    Length normalization uses title lengths, while document frequencies still come from whole articles.
    """
    return search(
        *inputs.index_and_queries(spark, data_dir, fields=ARTICLE_FIELDS),
        restrict_to_fields(bm25, ["title"])
    )


def search_user_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank with BM25 plus a user-defined title boost, which is also returned as `user_score`.

    Demonstrates that a model is just a function from `Evidence` to a Column.
    """

    def title_boost(evidence: Evidence) -> Column:
        return (
            evidence.q
            * F.sqrt(evidence.within("title").tf)
            * F.log2(1 + evidence.n_docs / evidence.df)
            / F.sqrt(evidence.dl)
        )

    index, queries = inputs.index_and_queries(spark, data_dir, fields=ARTICLE_FIELDS)
    scores = score_documents(
        index,
        queries,
        {"score": sum_models(bm25, title_boost), "user_score": title_boost},
    )
    return rank_scores(scores).select("qid", "doc_id", "rank", "score", "user_score")


def search_with_user_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run BM25 with user-defined stages: query expansion before scoring and deduplication by docno after.

    Expanded word forms come from the stem dictionary and get half the weight. All hits without a docno are kept.
    """
    word_forms = inputs.table(spark, data_dir, "stem_forms").filter(
        F.col("lang") == "en"
    )
    queries = Lookup(
        add_word_forms(inputs.plain_queries(spark, data_dir), word_forms)
    ).table
    with_docno = partial(
        attach_meta, documents=inputs.table(spark, data_dir, "articles"), keys=["docno"]
    )
    index = inputs.build_plain_index(spark, data_dir, queries)
    return search(
        index, queries, bm25, after=[with_docno, partial(collapse, key="docno")]
    ).drop("docno")


def search_by_passage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use whole passages as queries to find the most similar documents, in any language.

    Passages and documents are tokenized into Unicode words and ranked with BM25. Returns one run per
    `item_id`. Documents that cannot reach its top 1000 are pruned locally during scoring.
    """
    analyzer = Analyzer(Words("unicode"))
    queries = prepare_queries(
        inputs.table(spark, data_dir, "benchmark").toDF("qid", "query_text"), analyzer
    )
    documents = tokenize_columns(
        inputs.corpus(spark, data_dir, "documents"), ["text"], analyzer
    )
    index = index_for_terms(documents, IndexSpec(analyzer), queries)
    return search_long_queries(index, queries, bm25).withColumnRenamed("qid", "item_id")


def search_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank stream items where a query term is tagged as a named entity, and list the matching labels.

    This distinguishes a person or place from a common noun with the same spelling. The BM25 score is still
    computed over the whole item.
    """
    queries = inputs.plain_queries(spark, data_dir)
    documents = inputs.tokenized_items(
        spark, data_dir, {label: [label] for label in ENTITY_LABELS}
    )
    index = index_for_terms(
        documents, IndexSpec(PLAIN_ANALYZER, ENTITY_LABELS), queries
    )
    run = search_labelled(index, queries, ENTITY_LABELS, bm25)
    return run.select(
        "qid",
        F.col("doc_id").alias("item_no"),
        "rank",
        "score",
        F.array_join("labels", ",").alias("entities"),
    )


def search_weighted_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank stream items with BM25F, using field weights of 3 for the title and 2 for named entities.

    Unlike `search_entities`, this boosts tagged mentions without excluding items that a tagger missed.
    """
    fields = {"title": ["title"], "entity": ENTITY_LABELS, "rest": []}
    queries = inputs.plain_queries(spark, data_dir)
    index = index_for_terms(
        inputs.tokenized_items(spark, data_dir, fields),
        IndexSpec(PLAIN_ANALYZER, list(fields)),
        queries,
    )
    run = search(
        index, queries, partial(MODELS["bm25f"], weights={"title": 3, "entity": 2})
    )
    return run.withColumnRenamed("doc_id", "item_no")


def search_federated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store one index per source, and search them together with global statistics.

    Each source's index can be rebuilt independently. The ranking matches `search_bm25` and includes each hit's
    `index_name`.
    """
    documents = inputs.tokenized_articles(spark, data_dir)
    queries = inputs.plain_queries(spark, data_dir)
    indexes = shard_by_value(
        documents, IndexSpec(PLAIN_ANALYZER), new_folder(spark, "sources"), "source"
    )
    index_no_agg = F.max("index_no").alias("index_no")
    scores = score_documents(
        federate_indexes(list(indexes.values())), queries, {"score": bm25}, index_no_agg
    )
    index_name = collection_literal(list(indexes), "array<string>")[
        F.col("index_no")
    ].alias("index_name")
    return rank_scores(scores).select("qid", "doc_id", index_name, "rank", "score")


def search_recent_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run BM25 on the six latest hourly segments of a stored index, using statistics from those segments only.

    This suits breaking news, where historical term frequencies are misleading. Older segment files are not
    opened.
    """
    recent_index = (
        inputs.build_hourly_article_index(spark, data_dir, IndexSpec(PLAIN_ANALYZER))
        .newest(RECENT_SEGMENTS)
        .open()
    )
    segment_agg = F.max("segment").alias("segment")
    scores = score_documents(
        recent_index,
        inputs.plain_queries(spark, data_dir),
        {"score": bm25},
        segment_agg,
    )
    return rank_scores(scores).select("qid", "doc_id", "segment", "rank", "score")
