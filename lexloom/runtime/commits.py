"""Commit multiple Parquet writes atomically.

Data is always written to new directories. It becomes visible only once a versioned JSON commit record
references it, and that record is published with a single rename. If a job fails midway, the previous
version stays current, and readers of older versions are never affected.
"""

import json
from bisect import bisect_left

from pyspark.sql import SparkSession

from lexloom.runtime import folders
from lexloom.runtime.scratch import unique_name


class CommitLog:
    """A directory of commit records with consecutive version numbers starting at 1."""

    def __init__(self, spark: SparkSession, log_dir: str):
        self._spark = spark
        self._folder = log_dir

    def version(self) -> int:
        """Return the latest version, or 0 if the log is empty. Uses exponential search to avoid listing a long log."""
        upper_bound = 1
        while not self._is_free(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=self._is_free
            )
            - 1
        )

    def read(self, version: int) -> dict:
        return json.loads(folders.read_text(self._spark, self._path(version)))

    def commit(self, record: dict, based_on: int) -> int:
        """Commit `record` as version `based_on + 1`. Fails if another writer has already committed that version."""
        temp_path = f"{self._folder}/{unique_name('draft')}"
        folders.write_text(self._spark, temp_path, json.dumps(record, indent=1))
        folders.move(self._spark, temp_path, self._path(based_on + 1))
        return based_on + 1

    def _path(self, version: int) -> str:
        return f"{self._folder}/{version:010d}.json"

    def _is_free(self, version: int) -> bool:
        return not folders.exists(self._spark, self._path(version))
