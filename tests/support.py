"""Helpers shared by the tests."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from lexloom.functions.term_vectors import Positions
from lexloom.index.model import IndexSpec
from lexloom.operators.analysis import Analyzer
from lexloom.operators.queries import prepare_queries
from tests.brute.verify import table_to_rows

FRUIT = [
    (0, "news-1", "apple", "banana apple cherry"),
    (1, "news-2", None, "banana cherry date"),
    (2, "news-10", "apple date", None),
    (3, "blog-1", "cherry banana", "fig grape kiwi"),
    (4, "blog-2", "", "fig"),
    (5, "blog-3", None, ""),
]
FRUIT_SCHEMA = "doc_id long, docno string, title string, body string"
FRUIT_SPEC = IndexSpec(fields=["title", "body"], positions=Positions(), meta=["docno"])


def local_table(spark, rows, schema):
    """Create a DataFrame as a local relation via Arrow. One built from a list starts Python workers on every use."""
    schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, to_arrow_schema(schema)))


def make_fruit_docs(spark, rows=FRUIT):
    return local_table(spark, rows, FRUIT_SCHEMA)


def make_topics(spark, *texts):
    """Create a topics DataFrame, using each query text as its qid."""
    return local_table(
        spark, [(text, text) for text in texts], "qid string, query_text string"
    )


def make_queries(spark, *texts):
    return prepare_queries(make_topics(spark, *texts), Analyzer())


def sorted_rows(df, *columns):
    return sorted(map(tuple, (df.select(*columns) if columns else df).collect()))


def collect_index_contents(index):
    """Collect an open index's statistics and rows, independent of its segment and file layout."""
    tables = index.postings, index.lexicon, index.documents
    return index.stats, *(
        sorted_rows(df.drop("segment", "index_no", "term_id")) for df in tables
    )


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def settings(spark, changes):
    original_conf = {key: spark.conf.get(key, None) for key in changes}
    for key, value in changes.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def selected_names(request, test_name):
    """Return the `name` parameter of each case of `test_name` selected in this pytest session."""
    return [
        item.callspec.params["name"]
        for item in request.session.items
        if item.originalname == test_name
    ]


def run_plans_concurrently(spark, data_dir, plans, names):
    """Return a completed future of each plan's rows. Threads parallelize planning, which dominates on tiny tables."""
    with ThreadPoolExecutor(6) as pool:
        return {
            name: pool.submit(
                lambda plan: table_to_rows(plan(spark, data_dir).toArrow()), plans[name]
            )
            for name in names
        }
