"""Read and write Parquet tables with explicit schemas."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lexloom.runtime import folders

# Typical size of a Parquet row group, the smallest unit that can be assigned to a task.
_ROW_GROUP_BYTES = 128 << 20


def read_folders(
    spark: SparkSession, paths: Sequence[str], schema: StructType
) -> DataFrame:
    """Recursively read all Parquet files under `paths`, without partition discovery."""
    if not paths:
        return spark.createDataFrame([], schema).limit(0)
    return spark.read.schema(schema).option("recursiveFileLookup", True).parquet(*paths)


def read_corpus(
    spark: SparkSession, path: str, key: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read a table whose rows are expensive to process, repartitioning if needed to use all cores."""
    return repartition_if_needed(
        (spark.read.schema(schema) if schema else spark.read).parquet(path), path, key
    )


def repartition_if_needed(df: DataFrame, path: str, key: str) -> DataFrame:
    """Repartition by `key` only if the table at `path` has fewer files and estimated row groups than cores."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    n_files, n_bytes = folders.get_content_summary(df.sparkSession, path)
    return (
        df.repartition(n_cores, key)
        if max(n_files, n_bytes / _ROW_GROUP_BYTES) < n_cores
        else df
    )


def write_and_reload(df: DataFrame, path: str) -> DataFrame:
    """Write `df` as a new Parquet table and read it back."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
