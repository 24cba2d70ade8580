"""Helpers for adding columns to a DataFrame with arbitrary existing column names."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by the empty string."""
    return F.coalesce(F.col("text"), F.lit(""))


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column of `df`, ignoring case."""
    existing_names = {name.lower() for name in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def with_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Compute a struct once per row and add its fields as columns."""
    name = unique_column_name(df, "record")
    with_struct = df.withColumn(name, struct_col)
    fields = with_struct.schema[name].dataType.names
    return with_struct.withColumns(
        {field: F.col(name)[field] for field in fields}
    ).drop(name)
