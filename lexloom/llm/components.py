"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexloom.llm.skew import salted_join, with_group_minimum
from lexloom.runtime.scratch import materialize_with_totals


def component_roots(edges: DataFrame) -> DataFrame:
    """Map each non-root `node` in `edges` to its `root`, the smallest node in its connected component.

    `edges` has the columns `high` > `low`. No step increases the edge count or collects a node's neighbours,
    and a long chain converges in a logarithmic number of iterations. Each iteration is checkpointed.
    """
    edges, totals = materialize_with_totals(
        edges.select("high", "low").distinct(), F.count("*").alias("moved")
    )
    while totals["moved"]:
        edges, totals = materialize_with_totals(
            _small_star(_large_star(edges)), F.count_if("moved").alias("moved")
        )
    return edges.select(F.col("high").alias("node"), F.col("low").alias("root"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum of the node and its neighbours."""
    parents = (
        edges.groupBy("high")
        .agg(F.min("low").alias("parent"))
        .withColumnRenamed("high", "low")
    )
    joined = salted_join(edges.select("high", "low"), parents, ["low"], "high", "left")
    return joined.select(
        "high",
        F.coalesce("parent", "low").alias("low"),
        F.col("parent").isNotNull().alias("moved"),
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node and its smaller neighbours to its minimum neighbour."""
    needs_relink = F.col("low") != F.col("least")
    relinked = with_group_minimum(edges, "high", "low", "least").select(
        F.when(needs_relink, F.col("low")).otherwise(F.col("high")).alias("high"),
        F.col("least").alias("low"),
        (F.col("moved") | needs_relink).alias("moved"),
    )
    return relinked.groupBy("high", "low").agg(F.bool_or("moved").alias("moved"))
