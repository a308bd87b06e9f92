"""Reading landed CSV files into the typed input tables.

Files are read with a header, every field as text (Spark's CSV reader binds
a given schema by position, so types are applied afterwards by name).
Missing-value tokens become NULL; quoted fields keep commas and doubled
quotes; leading and trailing spaces are kept. Known columns are cast to
their declared types and a value that is not a number of that type fails
the read (ANSI casts), so bad data is not silently turned into NULL.
"""

from __future__ import annotations

from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paylens.sources.landed_csv import MISSING_TOKENS
from paylens.sources.tables import DECLARED_TYPES

READ_OPTIONS = {
    "header": "true",
    "inferSchema": "false",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def _files_by_header(spark: SparkSession, path: str) -> list[list[str]]:
    """The files at ``path``, grouped by their first line."""
    lines = spark.read.text(path).select(
        "value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"),
        F.monotonically_increasing_id().alias("place"))
    headers = lines.filter(F.col("start") == 0).groupBy("file").agg(F.min_by("value", "place").alias("header"))
    groups = headers.groupBy("header").agg(F.sort_array(F.collect_list("file")).alias("files"))
    return [[unquote(f) for f in r["files"]] for r in groups.orderBy("header").collect()]


def read_csv_table(spark: SparkSession, path: str, name: str, multi_line: bool = False) -> DataFrame:
    """Read the CSV file(s) at ``path`` as input table ``name`` (for example 'order_payments').

    Every file binds by its own header, so files may order their columns
    differently or have columns of their own, which are NULL for the others.
    ``multi_line`` allows quoted line breaks but stops large files being
    split across tasks, so it is off by default.
    """
    groups = _files_by_header(spark, path) or [[path]]
    parts = [_read_alike(spark, files, name, multi_line) for files in groups]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


def _read_alike(spark: SparkSession, files: list[str], name: str, multi_line: bool) -> DataFrame:
    """Read files that share one header."""
    raw = spark.read.options(**READ_OPTIONS).option("multiLine", str(multi_line).lower()).csv(files)
    declared = DECLARED_TYPES.get(name, {})
    cols = []
    for col_name in raw.columns:
        clean = col_name.lstrip("﻿")
        value = F.col(f"`{col_name}`")
        value = F.when(~value.isin(*MISSING_TOKENS), value)
        want = declared.get(clean)
        if want is not None and not isinstance(want, T.StringType):
            text = F.trim(value)
            value = text.cast(want)
        cols.append(value.alias(clean))
    return raw.select(*cols)
