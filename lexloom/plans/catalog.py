"""Look up plans by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from lexloom.plans import (
    documents,
    feedback,
    indexing,
    lookups,
    maintenance,
    matching,
    ranking,
    reranking,
    results,
    streams,
    vocabulary,
)

Plan = Callable[[SparkSession, str], DataFrame]

_INDEXING_MODULES = (documents, vocabulary, indexing, maintenance, streams)
_SEARCH_MODULES = (lookups, matching, ranking, reranking, feedback, results)


def all_plans() -> dict[str, Plan]:
    """Return every public function with signature `(spark, data_dir)` in the plan modules, keyed by name."""
    return {
        name: function
        for module in (*_INDEXING_MODULES, *_SEARCH_MODULES)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and list(inspect.signature(function).parameters) == ["spark", "data_dir"]
    }
