"""Tests that postings are transposed into term vectors in a single shuffle."""

from lexloom.index import restructure
from lexloom.index.inversion import invert
from lexloom.jobs.indexing import index_table
from tests.support import FRUIT_SPEC, make_fruit_docs, physical_plan, sorted_rows


def test_add_direct_index_shuffles_once_without_partial_aggregation(
    spark, monkeypatch, folder
):
    index = index_table(make_fruit_docs(spark), folder, FRUIT_SPEC)
    dataframe_cls = type(spark.range(0))
    plans = []
    original_sort = dataframe_cls.sortWithinPartitions

    def spy_sort(df, *sort_cols):
        plans.append(physical_plan(df))
        return original_sort(df, *sort_cols)

    monkeypatch.setattr(dataframe_cls, "sortWithinPartitions", spy_sort)
    direct = restructure.add_direct_index(index).table("direct")
    _, pre_shuffle_plan = plans[-1].split("Exchange")
    assert "Aggregate" not in pre_shuffle_plan
    postings = index.table("postings")
    assert sorted_rows(invert(direct), *postings.columns) == sorted_rows(postings)
