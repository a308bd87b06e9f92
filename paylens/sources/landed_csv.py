"""Parsing landed CSV files that arrive as a table of raw lines.

Each row holds one line of one landed file (``file_name``, ``line_no``,
``line``); line 1 of a file is its header. Fields are split with a regular
expression (commas outside double quotes), quotes are removed and doubled
quotes collapsed, and values bind to columns by header name, so files with
extra or reordered columns parse alike. Everything runs as Spark SQL
built-ins over the distributed lines; the only join attaches each file's
header to its lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paylens.functions.validity import is_valid_payment

PAYMENT_FILES = "landing/order_payments/"
CUSTOMER_FILES = "landing/customers/"
MISSING_TOKENS = ("NA", "N/A", "NULL", "NaN", "null", "")

PAYMENT_FIELDS = {"order_id": "string", "payment_sequential": "bigint", "payment_type": "string",
                  "payment_installments": "bigint", "payment_value": "double"}
CUSTOMER_FIELDS = {"customer_id": "string", "customer_unique_id": "string",
                   "customer_zip_code_prefix": "string", "customer_city": "string",
                   "customer_state": "string"}

# One field of a line that has a comma put before it: text and quoted runs, without giving back
# what they matched, so that fields of any length are safe. A quote that is never closed runs to the
# line's end: no comma splits after it, and such a damaged line has too few fields.
_FIELD = r',((?:[^,"]++|"[^"]*+(?:"|\z))*+)'
_INTEGER = r"^-?[0-9]+\z"
_DECIMAL = r"^-?[0-9]+(\.[0-9]+)?\z"

PARSES = "parses"
QUARANTINE_COLUMNS = ["file_name", "line_no", "line", "reason"]


def split_fields(line: Column) -> Column:
    """The fields of one CSV line, unquoted, as an array of strings."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD), 1)
    return F.transform(raw, lambda f: F.when(
        f.startswith('"') & f.endswith('"') & (F.length(f) >= 2),
        F.regexp_replace(f.substr(F.lit(2), F.length(f) - 2), '""', '"')).otherwise(f))


def null_if_missing(value: Column) -> Column:
    return F.when(~value.isin(*MISSING_TOKENS), value)


def _with_headers(lines: DataFrame, prefix: str) -> DataFrame:
    files = lines.filter(F.col("file_name").startswith(prefix))
    headers = (files.filter(F.col("line_no") == 1)
               .select("file_name",
                       F.transform(split_fields(F.regexp_replace("line", "^﻿", "")),
                                   lambda h: F.trim(h)).alias("header")))
    data = files.filter(F.col("line_no") > 1).withColumn("fields", split_fields(F.col("line")))
    return data.join(headers, "file_name", "left")


def _field(name: str) -> Column:
    pos = F.array_position(F.col("header"), F.lit(name))
    return null_if_missing(F.get(F.col("fields"), (pos - 1).cast("int")))


def _check(lines: DataFrame, prefix: str, fields: dict[str, str]) -> DataFrame:
    bound = _with_headers(lines, prefix)
    cols, problems = [], []
    for name, kind in fields.items():
        raw = _field(name)
        if kind == "bigint":
            text = F.trim(raw)
            ok = raw.isNull() | text.rlike(_INTEGER)
            value = F.when(text.rlike(_INTEGER), text).try_cast("bigint")
            problems.append(~ok | (raw.isNotNull() & value.isNull()))
        elif kind == "double":
            text = F.trim(raw)
            ok = raw.isNull() | text.rlike(_DECIMAL)
            value = F.when(text.rlike(_DECIMAL), text).try_cast("double")
            problems.append(~ok)
        else:
            value = raw
        cols.append(value.alias(name))
    reason = (F.when(F.col("header").isNull(), F.lit("no_header"))
              .when(F.size("fields") != F.size("header"), F.lit("field_count")))
    for bad in problems:
        reason = reason.when(bad, F.lit("unparsable_number"))
    return bound.select("file_name", "line_no", "line", reason.alias("reason"), *cols)


def check_payment_lines(lines: DataFrame) -> DataFrame:
    """Every data line of landed payment files with its typed fields, or the reason why it does not parse."""
    return _check(lines, PAYMENT_FILES, PAYMENT_FIELDS)


def check_customer_lines(lines: DataFrame) -> DataFrame:
    """Every data line of landed customer files with its fields (all text), or why it does not parse."""
    return _check(lines, CUSTOMER_FILES, CUSTOMER_FIELDS)


def split_checked(checked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The parsed rows and the quarantined lines of checked lines."""
    fields = [c for c in checked.columns if c not in ("line", "reason", PARSES)]
    return (checked.filter(F.col("reason").isNull()).select(*fields),
            checked.filter(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS))


def store_checked(checked: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Write checked lines once, good and bad in folders of their own; return both as stored.

    Each line is parsed once, however often the two results are read.
    """
    parses = F.col("reason").isNull()
    stored = (checked.withColumn("line", F.when(~parses, F.col("line"))).withColumn(PARSES, parses))
    stored.write.mode("overwrite").partitionBy(PARSES).parquet(path)
    back = checked.sparkSession.read.schema(stored.schema).parquet(path)
    return split_checked(back.filter(F.col(PARSES)))[0], split_checked(back.filter(~F.col(PARSES)))[1]


def payment_file_quality(lines: DataFrame) -> DataFrame:
    """Per landed payment file: data lines, lines that do not parse, and parsed payments valid or rejected.

    A file with nothing but its header appears with zeros.
    """
    bad = F.col("reason").isNotNull()
    valid = is_valid_payment(F.col("payment_value"), F.col("payment_installments"))
    headers = lines.filter(F.col("file_name").startswith(PAYMENT_FILES) & (F.col("line_no") == 1))
    rows = (check_payment_lines(lines).select("file_name", F.lit(1).alias("data"), bad.alias("bad"), valid.alias("valid"))
            .unionByName(headers.select("file_name", F.lit(0).alias("data"), F.lit(False).alias("bad"),
                                        F.lit(False).alias("valid"))))
    is_data = F.col("data") == 1
    return (rows.groupBy("file_name")
            .agg(F.sum("data").cast("bigint").alias("data_lines"),
                 F.count_if("bad").cast("bigint").alias("unparsable_lines"),
                 F.count_if(is_data & ~F.col("bad") & F.col("valid")).cast("bigint").alias("valid_payments"),
                 F.count_if(is_data & ~F.col("bad") & ~F.col("valid")).cast("bigint").alias("rejected_payments")))
