"""Tests for minimizing the number and size of postings shuffles."""

from itertools import pairwise

import pytest
from pyspark.sql import functions as F
from lexloom.index.transient import transient_index
from lexloom.operators import packets
from tests.support import physical_plan, sorted_rows


@pytest.mark.parametrize("n_rows", [0, 1, 6000])
def test_repartition_by_range_preserves_rows_in_balanced_ordered_partitions(
    spark, monkeypatch, n_rows
):
    monkeypatch.setattr(packets, "_MIN_ROWS", 0)
    term_expr = "if(id % 2 = 0, 'the', concat(array('', 'é', '𝐀', 'ｚ', 'z')[id % 5], id % 91)) AS term"
    nested_exprs = (
        "named_struct('title', id % 3) AS field_tf",
        "if(id % 7 = 0, null, sequence(0, int(id % 4))) AS positions",
    )
    df = spark.range(n_rows, numPartitions=3).selectExpr(
        term_expr, "id - 99 AS doc_id", *nested_exprs
    )
    repartitioned = packets.repartition_by_range(
        df, 6, ["term", "doc_id"], max(1, n_rows)
    )
    assert "rangepartitioning" not in physical_plan(repartitioned)
    actual = sorted_rows(repartitioned.withColumn("task", F.spark_partition_id()))
    assert [row[:-1] for row in actual] == sorted_rows(df)
    partition_ids = [row[-1] for row in actual]
    assert (
        all(a <= b for a, b in pairwise(partition_ids))
        and max(map(partition_ids.count, range(6))) < 1500
    )
