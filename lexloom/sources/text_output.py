"""Export runs, expanded queries and indexes as text for other tools. Existing output is never overwritten."""

from collections.abc import Collection, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexloom.index.model import Index
from lexloom.runtime.concurrency import run_concurrently

STRUCTURES = ("postings", "lexicon", "documents", "meta")


def _format_line(*columns: str) -> Column:
    """Join columns with single spaces, replacing line breaks with spaces and nulls with empty strings."""
    values = (F.coalesce(F.col(column).cast("string"), F.lit("")) for column in columns)
    line = F.concat_ws(" ", *values)
    return F.replace(F.replace(line, F.lit("\r"), F.lit(" ")), F.lit("\n"), F.lit(" "))


def write_run(run: DataFrame, folder: str, keys: Sequence[str] = ("docno",)) -> None:
    """Write 'qid rank <keys> doc_id score' lines, globally sorted by query and rank."""
    run.orderBy("qid", "rank").select(
        _format_line("qid", "rank", *keys, "doc_id", "score")
    ).write.text(folder)


def write_queries(
    queries: DataFrame, folder: str, by: Sequence[str] = ("qid",)
) -> None:
    """Write each query as a line 'qid term^weight term^weight ...', with terms sorted by descending weight."""
    terms = F.sort_array(
        F.collect_list(F.struct((-F.col("q")).alias("order"), "term", "q"))
    )
    text = F.array_join(
        F.transform(
            terms, lambda entry: F.format_string("%s^%.9f", entry.term, entry.q)
        ),
        " ",
    )
    queries.groupBy(*by).agg(text.alias("text")).select(
        _format_line(*by, "text")
    ).write.text(folder)


def export_index(
    index: Index,
    folder: str,
    structures: Collection[str] = STRUCTURES,
    keys: Sequence[str] = (),
) -> None:
    """Export each requested structure to a subfolder of the same name. `keys` selects the metadata columns.

    The line formats are 'term doc_id tf', 'term df cf', 'doc_id dl' and 'doc_id <metadata>'.
    """
    if unknown := set(structures) - set(STRUCTURES):
        raise ValueError(
            f"unknown structures {sorted(unknown)}; choose from {STRUCTURES}"
        )
    lines = {
        "postings": index.postings.select(_format_line("term", "doc_id", "tf")),
        "lexicon": index.lexicon.select(_format_line("term", "df", "cf")),
        "documents": index.documents.select(_format_line("doc_id", "dl")),
        "meta": index.documents.select(
            _format_line("doc_id", *(keys or index.spec.meta))
        ),
    }
    write_jobs = [
        partial(lines[name].write.text, f"{folder}/{name}") for name in structures
    ]
    run_concurrently(index.postings.sparkSession, *write_jobs)


def read_export(
    spark: SparkSession, folder: str, structures: Collection[str] = STRUCTURES
) -> DataFrame:
    """Read an index export as one row per line, with `structure` and `line_text` columns."""
    structure_dfs = (
        spark.read.text(f"{folder}/{name}").select(
            F.lit(name).alias("structure"), F.col("value").alias("line_text")
        )
        for name in structures
    )
    return reduce(DataFrame.union, structure_dfs)
