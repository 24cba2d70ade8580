"""Materialize intermediate results to shared storage so they survive executor loss."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from lexloom.runtime import folders

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, setting it on the SparkContext if needed.

    Local mode falls back to a temporary directory. On a cluster it must be configured explicitly,
    because no other location is guaranteed to be accessible to all executors.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    shared_dir = spark.conf.get(SHARED_FOLDER_SETTING, None) or checkpoint_dir
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="lexloom-")
        atexit.register(shutil.rmtree, shared_dir, ignore_errors=True)
    if not checkpoint_dir:
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def unique_name(purpose: str) -> str:
    """Generate a unique directory name so that attempts never overwrite each other's output."""
    return f"{purpose}-{uuid.uuid4().hex[:16]}"


def new_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{shared_folder(spark)}/{unique_name(purpose)}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly write `rows` to a reliable checkpoint, truncating the lineage."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize_with_totals(rows: DataFrame, *totals: Column) -> tuple[DataFrame, dict]:
    """Materialize `rows` and compute named aggregates over them in the same pass.

    The aggregates run in the job's last stage, where Spark counts each partition once even if
    its task is retried.
    """
    observation = Observation()
    return materialize(rows.observe(observation, *totals)), observation.get


def materialize_as_table(rows: DataFrame) -> DataFrame:
    """Like `materialize`, but write to a temporary Parquet table that is deleted on application exit.

    Intended for corpus-sized data. Unlike a checkpoint, the table is compressed and supports predicate pushdown.
    """
    spark = rows.sparkSession
    table_dir = new_folder(spark, "table")
    try:
        rows.write.parquet(table_dir, compression="zstd")
    finally:
        folders.remove_at_exit(spark, table_dir)
    return spark.read.schema(rows.schema).parquet(table_dir)


@contextmanager
def staged(rows: DataFrame, *totals: Column) -> Iterator[tuple[DataFrame, dict]]:
    """Like `materialize_with_totals`, but write to a Parquet staging table that is deleted when the block exits.

    Unlike a checkpoint, the table supports column pruning, so each reader scans only the columns it needs.
    """
    spark = rows.sparkSession
    observation = Observation()
    staging_dir = new_folder(spark, "staged")
    try:
        rows.observe(observation, *totals).write.parquet(
            staging_dir, compression="zstd"
        )
        yield spark.read.schema(rows.schema).parquet(staging_dir), observation.get
    finally:
        folders.remove(spark, staging_dir)


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files as soon as each action in the block finishes, instead of waiting for garbage collection.

    Intended for a large shuffle whose small result is materialized. Actions in other threads may also be
    affected and will recompute their shuffles if rerun.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)
