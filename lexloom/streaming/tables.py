"""Parquet tables with atomic, idempotent micro-batch writes."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lexloom.runtime.commits import CommitLog
from lexloom.runtime.scratch import unique_name
from lexloom.sources.parquet import read_folders

MergeFunction = Callable[[DataFrame], DataFrame]


def sum_by_keys(keys: Sequence[str]) -> MergeFunction:
    """Return a merge function that groups by `keys` and sums all other columns."""
    return lambda df: df.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in df.columns if name not in keys)
    )


class BatchTable:
    """A table stored as layers, each a Parquet folder committed by a batch.

    With `merge`, adding rows is a merge-on-read upsert: a batch writes only its own rows, and readers merge
    rows with the same key. Whenever `fan_in` layers hold the same number of batches, they are compacted into
    one. Read and write amplification therefore grow only logarithmically with the number of batches.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        merge: MergeFunction | None = None,
        fan_in: int = 8,
    ):
        self._spark = spark
        self._folder = folder
        self._merge = merge
        self._fan_in = fan_in
        self._log = CommitLog(spark, f"{folder}/_commits")

    def declare(self, schema: StructType) -> None:
        """Create an empty table if none exists, so it can be read before the first batch."""
        if not self._log.version():
            self._log.commit(
                {"batch_no": -1, "layers": [], "schema": schema.jsonValue()}, based_on=0
            )

    def add(self, df: DataFrame, batch_no: int) -> bool:
        """Append or upsert a batch. Return False without writing if the batch is already committed."""
        return self._commit(df, batch_no, keep_earlier=True)

    def replace(self, df: DataFrame, batch_no: int) -> bool:
        """Overwrite the table with a batch. Return False without writing if the batch is already committed."""
        return self._commit(df, batch_no, keep_earlier=False)

    def last_batch(self) -> int:
        """Return the latest committed batch number, or -1 if there is none."""
        return self._state()[1]["batch_no"]

    def read(self) -> DataFrame:
        version, state = self._state()
        if not version:
            raise FileNotFoundError(f"no batch has been committed to {self._folder}")
        df = self._scan(state["layers"], StructType.fromJson(state["schema"]))
        return self._merge(df) if self._merge and len(state["layers"]) > 1 else df

    def _state(self) -> tuple[int, dict]:
        version = self._log.version()
        return version, (
            self._log.read(version) if version else {"batch_no": -1, "layers": []}
        )

    def _commit(self, df: DataFrame, batch_no: int, keep_earlier: bool) -> bool:
        version, state = self._state()
        if batch_no <= state["batch_no"]:
            return False
        layers, new_layer = state["layers"] if keep_earlier else [], {
            "name": unique_name(f"batch-{batch_no}"),
            "batches": 1,
        }
        n_to_compact = self._fan_in - 1
        while [layer["batches"] for layer in layers[-n_to_compact:]] == [
            new_layer["batches"]
        ] * n_to_compact:
            df, layers = (
                df.unionByName(self._scan(layers[-n_to_compact:], df.schema)),
                layers[:-n_to_compact],
            )
            new_layer["batches"] *= self._fan_in
        df = self._merge(df) if self._merge else df
        df.write.parquet(f"{self._folder}/{new_layer['name']}")
        self._log.commit(
            {
                "batch_no": batch_no,
                "layers": [*layers, new_layer],
                "schema": df.schema.jsonValue(),
            },
            version,
        )
        return True

    def _scan(self, layers: Sequence[dict], schema: StructType) -> DataFrame:
        return read_folders(
            self._spark, [f"{self._folder}/{layer['name']}" for layer in layers], schema
        )
