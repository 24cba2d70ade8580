"""Read manually maintained lists (input files, blacklisted documents, stop words) as `line_no`, `line_text` tables."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexloom.functions.display import TRIM_CHARS
from lexloom.operators.analysis import Analyzer, DropWords
from lexloom.operators.joins import Lookup
from lexloom.operators.ordering import number_rows
from lexloom.runtime import folders
from lexloom.runtime.scratch import materialize, unique_name

# Stop lists up to this size are inlined in the query plan and stored with the index. Larger lists use a join.
MAX_COMPILED_STOP_WORDS = 50_000


def read_lines(spark: SparkSession, *paths: str) -> DataFrame:
    """Read text files and number their lines in file order."""
    lines = spark.read.text(list(paths)).select(
        F.col("value").alias("line_text"),
        "_metadata.file_path",
        "_metadata.file_block_start",
        F.monotonically_increasing_id().alias("place"),
    )
    sort_cols = ["file_path", "file_block_start", "place"]
    return number_rows(materialize(lines), sort_cols, "line_no").select(
        "line_no", "line_text"
    )


def _drop_blank_and_comment_lines(lines: DataFrame, column: str) -> DataFrame:
    return lines.filter((F.col(column) != "") & ~F.col(column).startswith("#"))


def resolve_file_list(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Left-join each listed `file_path` to `files`, adding a zero-based `file_no` and a `found` flag.

    Lines are trimmed, and blank lines and # comments are skipped. A path listed twice produces two rows.
    """
    paths = _drop_blank_and_comment_lines(
        lines.select(
            "line_no", F.btrim("line_text", F.lit(TRIM_CHARS)).alias("file_path")
        ),
        "file_path",
    )
    file_lookup = Lookup(files.withColumn("found", F.lit(True)))
    joined = file_lookup.join(
        number_rows(paths, ["line_no"], "file_no"),
        ["file_path"],
        "left",
        spread_by="line_no",
    )
    return joined.fillna(False, "found")


def blacklisted_docnos(lines: DataFrame) -> DataFrame:
    """Return one `docno` per line, skipping empty lines and # comments. Docnos may contain spaces, so they are not trimmed."""
    return _drop_blank_and_comment_lines(
        lines.select(F.col("line_text").alias("docno")), "docno"
    )


def with_stop_lists(
    analyzer: Analyzer, lines: DataFrame, column: str, output_dir: str
) -> Analyzer:
    """Return a copy of `analyzer` that first removes the listed stop words, which are trimmed but not lowercased.

    Large lists are written to a new table under `output_dir`, which must be retained while the analyzer is in use.
    """
    words = lines.select(
        F.regexp_replace(column, r"(?U)\A\s+|\s+\z", "").alias("word")
    ).filter(F.col("word") != "")
    rows = words.take(MAX_COMPILED_STOP_WORDS + 1)
    if len(rows) <= MAX_COMPILED_STOP_WORDS:
        return replace(
            analyzer, stages=[DropWords([word for (word,) in rows]), *analyzer.stages]
        )
    table_path = folders.qualify_path(
        lines.sparkSession, f"{output_dir}/{unique_name('stop-words')}"
    )
    words.distinct().write.parquet(table_path)
    return replace(analyzer, stop_table=table_path)
