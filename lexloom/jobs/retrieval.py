"""Retrieval jobs that run a table of topics (`qid`, `query_text`) against a stored index and write the results."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexloom.index.model import Index
from lexloom.models.evidence import Model
from lexloom.operators.clauses import analyze_clauses
from lexloom.operators.feedback import (
    Expansion,
    expand,
    expand_from_top,
    search_expanded,
)
from lexloom.operators.metadata import attach_meta
from lexloom.operators.ordering import DEFAULT_DEPTH, number_rows
from lexloom.operators.queries import prepare_queries, strip_operators
from lexloom.operators.results import build_result_pages
from lexloom.operators.search import (
    DEFAULT_MODEL,
    positive_only,
    search,
    with_term_positions,
)
from lexloom.operators.structured import structured_search
from lexloom.runtime.scratch import materialize
from lexloom.sources.text_output import write_queries, write_run


def batch_search(
    index: Index,
    topics: DataFrame,
    output_dir: str,
    model: Model = DEFAULT_MODEL,
    k: int | None = DEFAULT_DEPTH,
    keys: Sequence[str] = ("docno",),
) -> DataFrame:
    """Write and return a run of each topic's top `k` positive-scoring hits, with the metadata columns in `keys`."""
    run = search(
        index,
        prepare_queries(topics, index.spec.analyzer),
        model,
        k,
        after=[positive_only],
    )
    return _write_run_with_meta(index, run, output_dir, keys)


def search_with_positions(
    index: Index, topics: DataFrame, output_dir: str, keys: Sequence[str] = ("docno",)
) -> DataFrame:
    """Run `batch_search` and add document and term positions to the returned rows.

    `dense_id` is the document's zero-based index in the collection, and `positions` holds its query term positions.
    """
    run = batch_search(index, topics, output_dir, keys=keys)
    run_with_positions = with_term_positions(
        index, prepare_queries(topics, index.spec.analyzer), run
    )
    return attach_meta(
        run_with_positions,
        number_rows(index.documents.select("doc_id"), ["doc_id"], "dense_id"),
        ["dense_id"],
    )


def clause_search(
    index: Index,
    clauses: DataFrame,
    output_dir: str,
    model: Model = DEFAULT_MODEL,
    k: int | None = DEFAULT_DEPTH,
    keys: Sequence[str] = ("docno",),
) -> DataFrame:
    """Write and return the run for structured queries, given as a table of clauses."""
    run = structured_search(
        index, analyze_clauses(clauses, index.spec.analyzer), model, k
    )
    return _write_run_with_meta(index, run, output_dir, keys)


def feedback_search(
    index: Index,
    topics: DataFrame,
    output_dir: str,
    model: Model = DEFAULT_MODEL,
    k: int | None = DEFAULT_DEPTH,
    keys: Sequence[str] = ("docno",),
    expansion: Expansion = Expansion(),
    feedback: DataFrame | None = None,
) -> DataFrame:
    """Expand each topic from its `feedback` documents (its top hits by default) and run the expanded queries.

    Writes the expanded queries to the `queries` subdirectory and the final run to `run`, and returns that run.
    """
    queries = prepare_queries(topics, index.spec.analyzer)
    if feedback is None:
        expanded = materialize(expand_from_top(index, queries, model, expansion))
    else:
        expanded = materialize(expand(index, queries, feedback, expansion))
    write_queries(expanded, f"{output_dir}/queries")
    return _write_run_with_meta(
        index, search_expanded(index, expanded, model, k), f"{output_dir}/run", keys
    )


def enrich_queries(
    external_index: Index,
    topics: DataFrame,
    output_dir: str,
    model: Model = DEFAULT_MODEL,
    expansion: Expansion = Expansion(),
) -> DataFrame:
    """Strip query operators, expand the topics from an external (usually larger) index, then write and return them."""
    cleaned = topics.withColumn("query_text", strip_operators(F.col("query_text")))
    enriched = materialize(
        expand_from_top(
            external_index,
            prepare_queries(cleaned, external_index.spec.analyzer),
            model,
            expansion,
        )
    )
    write_queries(enriched, output_dir)
    return enriched


def search_pages(
    index: Index,
    topics: DataFrame,
    model: Model = DEFAULT_MODEL,
    k: int = DEFAULT_DEPTH,
) -> DataFrame:
    """Build search result pages for topics with `site`, `scopes`, `first_rank` and `last_rank` columns."""
    if missing := {"docno", "url", "title", "body"} - set(index.spec.meta):
        raise ValueError(
            f"result pages need the metadata {sorted(missing)} in the index"
        )
    run = search(
        index,
        prepare_queries(topics, index.spec.analyzer),
        model,
        k,
        after=[positive_only],
    )
    return build_result_pages(run, topics, index.documents, index.spec.analyzer)


def _write_run_with_meta(
    index: Index, run: DataFrame, output_dir: str, keys: Sequence[str]
) -> DataFrame:
    run_with_meta = materialize(attach_meta(run, index.documents, keys))
    write_run(run_with_meta, output_dir, keys)
    return run_with_meta
