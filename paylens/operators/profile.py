"""Profiles of landed tables, column by column."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _as_text(name: str, kind: T.DataType) -> Column:
    """A column as text that is equal exactly when its values are equal."""
    column = F.col("`" + name.replace("`", "``") + "`")
    if isinstance(kind, (T.DoubleType, T.FloatType)):
        return F.when(column == 0, F.lit("0")).otherwise(column.cast("string"))
    if isinstance(kind, T.TimestampType):
        return F.unix_micros(column).cast("string")
    return column.cast("string")


def profile_columns(table: str, df: DataFrame) -> DataFrame:
    """Per column: rows, NULLs, exact distinct values and the rows of the most frequent value.

    One scan counts every (column, value) pair; the counts are summed where
    the rows lie, so a value that fills a column moves as a few rows.
    """
    cells = F.array(*[F.struct(F.lit(f.name).alias("column_name"), _as_text(f.name, f.dataType).alias("value"))
                      for f in df.schema.fields])
    counts = (df.select(F.inline(cells)).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
              # An empty table still has a row per column.
              .unionByName(df.sparkSession.createDataFrame([(c, None, 0) for c in df.columns],
                                                           "column_name string, value string, n bigint")))
    value_rows = F.when(F.col("value").isNotNull(), F.col("n"))
    return counts.groupBy("column_name").agg(
        F.sum("n").alias("rows"), F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).alias("nulls"),
        F.count(value_rows).alias("distinct_values"), F.coalesce(F.max(value_rows), F.lit(0)).alias("top_count")
    ).select(F.lit(table).alias("table_name"), "column_name",
             *[F.col(c).cast("bigint").alias(c) for c in ("rows", "nulls", "distinct_values", "top_count")])
