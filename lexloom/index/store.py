"""Index storage: immutable Parquet folders and a manifest that lists the active ones.

An index consists of segments, each a complete set of tables for a subset of the documents. Every
change writes new folders and then commits a new manifest, which makes it atomic.
"""

import logging
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StructField, StructType

from lexloom.index.inversion import aggregate_lexicons
from lexloom.index.model import CollectionStats, Index, IndexSpec
from lexloom.operators.analysis import Plugin
from lexloom.runtime.commits import CommitLog
from lexloom.sources.parquet import read_folders

logger = logging.getLogger(__name__)

MANIFESTS = "_manifests"
FORMAT = 1


@dataclass(frozen=True)
class Segment:
    """A segment's statistics and the folders of each table, relative to the index folder."""

    stats: CollectionStats = CollectionStats()
    folders: Mapping[str, Sequence[str]] = field(default_factory=dict)

    def __add__(self, other: "Segment") -> "Segment":
        tables = {**self.folders, **other.folders}
        folders = {
            table: [*self.folders.get(table, ()), *other.folders.get(table, ())]
            for table in tables
        }
        return Segment(self.stats + other.stats, folders)


@dataclass(frozen=True)
class StoredIndex:
    """A versioned snapshot of the index in `folder`.

    `merged_lexicon` is the folder of the lexicon across all segments. If unset, readers aggregate the
    segment lexicons. `attachments` are auxiliary tables, such as rejected input. `applied` holds each
    writer's last batch number, which makes replaying a batch idempotent.
    """

    spark: SparkSession = field(repr=False, compare=False)
    folder: str
    spec: IndexSpec = field(repr=False)
    version: int = 0
    segments: Mapping[int, Segment] = field(default_factory=dict, repr=False)
    merged_lexicon: str | None = None
    attachments: Mapping[str, Sequence[str]] = field(default_factory=dict)
    applied: Mapping[str, int] = field(default_factory=dict)

    @staticmethod
    def exists(spark: SparkSession, folder: str, log: str = MANIFESTS) -> bool:
        return CommitLog(spark, f"{folder}/{log}").version() > 0

    @classmethod
    def create(cls, spark: SparkSession, folder: str, spec: IndexSpec) -> "StoredIndex":
        """Create an empty, uncommitted index. Files left by an interrupted run are ignored."""
        if cls.exists(spark, folder):
            raise FileExistsError(f"there already is an index in {folder}")
        # Fail fast, before reading the corpus, if the analyzer cannot be serialised.
        spec.to_record()
        return cls(spark, folder, spec)

    @classmethod
    def load(
        cls,
        spark: SparkSession,
        folder: str,
        plugins: Iterable[Plugin] = (),
        version: int | None = None,
        log: str = MANIFESTS,
    ) -> "StoredIndex":
        """Load the given version, or the latest committed version by default."""
        commit_log = CommitLog(spark, f"{folder}/{log}")
        if not (version := version or commit_log.version()):
            raise FileNotFoundError(f"there is no complete index in {folder}")
        record = commit_log.read(version)
        if record["format"] != FORMAT:
            raise ValueError(
                f"the index in {folder} has format {record['format']}, but this version reads {FORMAT}"
            )
        segments = {
            int(segment_id): Segment(
                CollectionStats(**segment["stats"]), segment["folders"]
            )
            for segment_id, segment in record["segments"].items()
        }
        spec = IndexSpec.from_record(record["spec"], plugins)
        kwargs = {
            key: record[key] for key in ("merged_lexicon", "attachments", "applied")
        }
        return cls(spark, folder, spec, version, segments, **kwargs)

    def commit(self, log: str = MANIFESTS) -> "StoredIndex":
        """Commit this snapshot as the next version."""
        record = {
            "format": FORMAT,
            "statistics": asdict(self.stats),
            "spec": self.spec.to_record(),
            "segments": {
                segment_id: asdict(segment)
                for segment_id, segment in sorted(self.segments.items())
            },
            "merged_lexicon": self.merged_lexicon,
            "attachments": self.attachments,
            "applied": self.applied,
        }
        version = CommitLog(self.spark, f"{self.folder}/{log}").commit(
            record, self.version
        )
        logger.info("committed version %d of %s: %s", version, self.folder, self.stats)
        return replace(self, version=version)

    @property
    def stats(self) -> CollectionStats:
        empty_stats = CollectionStats(field_tokens=[0] * len(self.spec.fields))
        return sum((segment.stats for segment in self.segments.values()), empty_stats)

    @property
    def stats_by_segment(self) -> dict[int, CollectionStats]:
        return {
            segment_id: segment.stats for segment_id, segment in self.segments.items()
        }

    def with_table(
        self, table: str, segment_folders: Mapping[int, str]
    ) -> "StoredIndex":
        """Return a copy in which each segment in `segment_folders` uses only the given folder for `table`."""
        updated_segments = {
            seg_id: replace(
                self.segments[seg_id],
                folders={**self.segments[seg_id].folders, table: [folder]},
            )
            for seg_id, folder in segment_folders.items()
        }
        return replace(self, segments={**self.segments, **updated_segments})

    def only(self, segment_ids: Iterable[int]) -> "StoredIndex":
        """Return a view with only the given segments and their statistics. Other segments are not even listed."""
        selected = {segment_id: self.segments[segment_id] for segment_id in segment_ids}
        if len(selected) == len(self.segments):
            return self
        return replace(self, segments=selected, merged_lexicon=None)

    def newest(self, n_segments: int) -> "StoredIndex":
        if n_segments < 1:
            raise ValueError("at least one segment must be chosen")
        return self.only(sorted(self.segments)[-n_segments:])

    def table(self, name: str) -> DataFrame:
        """Read the 'postings', 'lexicon', 'documents' or 'direct' table of all segments in a single scan."""
        return self._read(self.folders_of(name), self.spec.schema(name))

    def folders_of(self, table: str) -> list[str]:
        return [
            folder
            for segment in self.segments.values()
            for folder in segment.folders.get(table, ())
        ]

    def lexicon(self) -> DataFrame:
        """Return the lexicon aggregated across all segments."""
        if self.merged_lexicon is None:
            entries = self.table("lexicon").drop("segment")
            return (
                aggregate_lexicons(entries, self.spec.fields)
                if len(self.folders_of("lexicon")) > 1
                else entries
            )
        columns = [
            column for column in self.spec.schema("lexicon") if column.name != "segment"
        ]
        term_id = [StructField("term_id", LongType())] if self.spec.term_ids else []
        return self._read([self.merged_lexicon], StructType(columns + term_id))

    def segment_lexicons(self) -> DataFrame:
        """Return one row per `segment` and term, even if multiple batches have written to a segment."""
        entries = self.table("lexicon")
        if all(
            len(segment.folders.get("lexicon", ())) <= 1
            for segment in self.segments.values()
        ):
            return entries
        return aggregate_lexicons(entries, self.spec.fields, by=["segment"])

    def attachment(self, name: str) -> DataFrame:
        if name not in self.attachments:
            raise FileNotFoundError(f"the index in {self.folder} has no table {name!r}")
        return self.spark.read.parquet(
            *(f"{self.folder}/{folder}" for folder in self.attachments[name])
        )

    def open(self) -> Index:
        direct = self.table("direct") if self.spec.direct else None
        tables = self.table("postings"), self.lexicon(), self.table("documents"), direct
        return Index(self.spec, self.stats, *tables, is_stored=True)

    def folders_in_use(self) -> set[str]:
        """Return the relative paths of the data folders referenced by this version."""
        tables = [
            *self.attachments.values(),
            *(f for s in self.segments.values() for f in s.folders.values()),
        ]
        return {folder for folders in tables for folder in folders} | (
            {self.merged_lexicon} - {None}
        )

    def _read(self, folders: Sequence[str], schema: StructType) -> DataFrame:
        return read_folders(
            self.spark, [f"{self.folder}/{folder}" for folder in folders], schema
        )


def open_index(
    spark: SparkSession, folder: str, plugins: Iterable[Plugin] = ()
) -> Index:
    """Open the latest version of the index in `folder`, reading its spec from the manifest."""
    return StoredIndex.load(spark, folder, plugins).open()
