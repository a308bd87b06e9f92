"""Streaming jobs over landed payment and exchange-rate files.

Every job reads its landing location with ``readStream`` (a folder of files,
or one file), keeps its progress in ``checkpoint`` and writes a sink that is
exactly-once across stops and restarts:

* append-only outputs use the file sink, whose commit log skips a batch
  already committed;
* outputs written by ``foreachBatch`` replace a folder named after the batch
  id (a replayed batch rewrites the same folder) or, for small aggregate
  results in complete mode, replace the whole result.

Orders, customers and the BRL to CLP rate are fixed when a job starts. Orders
are joined to their customers once and stored in buckets of their id, so a
micro-batch needs one join, shuffles only its own rows and reads each bucket in
place.
"""

from __future__ import annotations

import math
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from paylens.functions.fx import DEFAULT_FACTOR, DEFAULT_FALLBACK, first_quote, rate_or_fallback
from paylens.functions.validity import is_valid_payment, min_installments_ok, non_negative_ok
from paylens.operators.aggregates import CRITICAL_COLUMNS
from paylens.operators.facts import FACT_COLUMNS, join_customers
from paylens.operators.quality import CRITICAL_STATUSES, active_orders
from paylens.operators.skew import heavy_keys, split_join
from paylens.sources.tables import with_declared_types

# Landed files that one micro-batch takes at most; the next batch takes what is left.
FILES_PER_BATCH = 1000


def read_stream(spark: SparkSession, path: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files at ``path`` (a landing folder, or a single file).

    A streaming file source watches a folder, so a single file is streamed
    from its folder with a file-name filter. Whether ``path`` is one file is
    read from Spark's own listing, which works on any file system.
    """
    static = spark.read.parquet(path)
    schema = with_declared_types(static, name).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    trimmed = path.rstrip("/")
    files = static.inputFiles()
    if len(files) == 1 and files[0].rstrip("/").endswith(trimmed.split("://")[-1]):
        folder, file_name = trimmed.rsplit("/", 1)
        return reader.option("pathGlobFilter", file_name).parquet(folder)
    return reader.parquet(path)


def start_query(writer, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def _valid_flag():
    return is_valid_payment(F.col("payment_value"), F.col("payment_installments"))


# ------------------------------------------------------------------ cleaning

def valid_payments_stream(payments: DataFrame, clean_path: str, quarantine_path: str,
                          checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Split each micro-batch into the clean table and the quarantine.

    Both outputs are written from one read of the batch, each into a folder
    named by the batch id, so replaying a batch after a failure replaces
    exactly what it wrote before.
    """
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        flagged = batch.withColumn("_valid", _valid_flag()).persist()
        try:
            (flagged.filter("_valid").drop("_valid")
             .write.mode("overwrite").parquet(f"{clean_path}/batch_id={batch_id}"))
            (flagged.filter(~F.col("_valid")).drop("_valid")
             .write.mode("overwrite").parquet(f"{quarantine_path}/batch_id={batch_id}"))
        finally:
            flagged.unpersist()

    return start_query(payments.writeStream.foreachBatch(write_batch), checkpoint, available_now)


def read_batches(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read a folder of per-batch outputs back, without the batch id."""
    return spark.read.parquet(path).select(*columns)


# ------------------------------------------------------------------ fact and reports

# Rows per bucket of the lookup table, and the fewest buckets.
ROWS_PER_BUCKET = 2_000_000
MIN_BUCKETS = 8


@dataclass
class OrderLookup:
    """Active orders with their customers, which arriving payments are joined to, and the orders with very many payments."""

    orders: DataFrame
    heavy: list = field(default_factory=list)


def _stored_in_buckets(df: DataFrame, key: str, buckets: int, location: str) -> DataFrame:
    """``df`` written once to ``location``, so that joins on ``key`` read it bucket by bucket without shuffling it."""
    spark = df.sparkSession
    name = f"paylens_lookup_{uuid.uuid4().hex}"
    (df.repartition(buckets, key).write.bucketBy(buckets, key).sortBy(key)
     .option("path", location).saveAsTable(name))
    stored = spark.table(name)
    # Only the catalog's entry goes. The files stay, and so does what has been read from the entry.
    spark.sql(f"DROP TABLE {name}")
    return stored


def write_lookup(landed_payments: DataFrame, orders: DataFrame, customers: DataFrame, location: str) -> OrderLookup:
    """Store the active orders with their customers at ``location``; find heavy orders in the payments landed so far."""
    known = active_orders(orders).select("order_id", "customer_id", "order_status")
    buckets = max(MIN_BUCKETS, math.ceil(known.count() / ROWS_PER_BUCKET))
    return OrderLookup(_stored_in_buckets(join_customers(known, customers), "order_id", buckets, location),
                       heavy_keys(landed_payments, "order_id"))


def fact_stream(payments: DataFrame, lookup: OrderLookup, rate: float) -> DataFrame:
    """The payment fact of each arriving valid payment (a stream-static inner join)."""
    fact = split_join(payments.filter(_valid_flag()), lookup.orders, "order_id", lookup.heavy)
    return fact.withColumn("payment_value_clp", F.col("payment_value") * F.lit(float(rate))).select(*FACT_COLUMNS)


def append_to_files(df: DataFrame, path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append a stream to Parquet files with the exactly-once file sink."""
    return start_query(df.writeStream.format("parquet").option("path", path).outputMode("append"),
                  checkpoint, available_now)


def replace_result(df: DataFrame, path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep an aggregate's complete result in ``path``, replaced after each batch."""
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)

    return start_query(df.writeStream.outputMode("complete").foreachBatch(write_batch), checkpoint,
                  available_now)


def revenue_by_key_stream(fact: DataFrame, key: str) -> DataFrame:
    """Running BRL, CLP and payment count per non-NULL ``key`` (streaming aggregation)."""
    return (fact.filter(F.col(key).isNotNull()).groupBy(key)
            .agg(F.sum("payment_value").cast("double").alias("revenue_brl"),
                 F.sum("payment_value_clp").cast("double").alias("revenue_clp"),
                 F.count(F.lit(1)).cast("bigint").alias("transactions")))


def critical_orders_stream(payments: DataFrame, lookup: OrderLookup, rate: float,
                           statuses=CRITICAL_STATUSES) -> DataFrame:
    """Distinct critical payments; a row already emitted is never emitted again.

    The de-duplication state holds one entry per distinct critical row.
    """
    fact = fact_stream(payments, lookup, rate).filter(F.col("order_status").isin(*statuses))
    return fact.select(*CRITICAL_COLUMNS).dropDuplicates(CRITICAL_COLUMNS)


# ------------------------------------------------------------------ monitors

def fx_rate_stream(fx: DataFrame, factor: float = DEFAULT_FACTOR,
                   fallback: float = DEFAULT_FALLBACK) -> DataFrame:
    """The latest requested response seen so far (by requested_at, then response_id)."""
    latest = fx.agg(F.max(F.struct("requested_at", "response_id", "http_status", "body")).alias("l"))
    quote = first_quote(F.col("l.http_status"), F.col("l.body"))
    return latest.select(
        F.col("l.response_id").alias("response_id"), F.col("l.requested_at").alias("requested_at"),
        quote.alias("quote"),
        rate_or_fallback(quote, factor, fallback).alias("rate"),
        quote.isNull().alias("used_fallback"))


def contract_monitor_stream(payments: DataFrame) -> DataFrame:
    """Running violation counts of the two row-level payment rules."""
    counts = payments.agg(
        F.count_if(~non_negative_ok(F.col("payment_value"))).alias("non_negative_amount"),
        F.count_if(~min_installments_ok(F.col("payment_installments"))).alias("min_installments"))
    return counts.select(F.stack(F.lit(2), F.lit("non_negative_amount"), F.col("non_negative_amount"),
                                 F.lit("min_installments"), F.col("min_installments"))
                         .alias("rule", "violations"))
