"""A stored payment fact that successive runs extend with what has landed since.

Below ``root`` every run has one folder each for the payments and orders that
it took and for the fact rows that it added, plus a record written last. A run
that was stopped has no record, so the next one writes its folders anew. Rows can
appear with a landing time that a run has already passed, or with none. So each
run reads the last days of the run before again; which of these rows are new
follows from comparing them with the recent rows that runs keep apart.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from paylens.operators import facts, quality
from paylens.plans.publish import path_exists

STORED_COLUMNS = facts.FACT_COLUMNS[:-1]
ORDER_COLUMNS = ["order_id", "customer_id", "order_status"]
# How long after its landing time a row may still appear.
OVERLAP = dt.timedelta(days=7)
FACT_SCHEMA = ("order_id string, payment_sequential bigint, payment_type string, payment_installments bigint, "
               "payment_value double, customer_id string, order_status string, late boolean, customer_state string, run int")
RUN_SCHEMA = "run bigint, until bigint, payments_taken bigint, orders_taken bigint"


class FactStore:
    """The fact without converted amounts, kept current by ``load``.

    Rows that appear more than ``overlap`` after their ``loaded_at`` are not
    taken. Keep it the same for all runs of a store.
    """

    def __init__(self, spark: SparkSession, root: str, overlap: dt.timedelta = OVERLAP):
        self.spark = spark
        self.overlap = overlap // dt.timedelta(microseconds=1)
        self.root = root.rstrip("/")

    def _records(self) -> DataFrame:
        path = f"{self.root}/runs"
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], RUN_SCHEMA)
        return self.spark.read.schema(RUN_SCHEMA).parquet(path)

    def _taken(self, kind: str, runs: range, like: DataFrame) -> DataFrame:
        """All rows of ``kind`` that the given runs took, valid or not."""
        if not runs:
            return like.limit(0)
        return self.spark.read.schema(like.schema).parquet(*[f"{self.root}/taken_{kind}/{run}" for run in runs])

    def _take(self, kind: str, run: int, rows: DataFrame) -> dict:
        """Store those of ``rows`` that no finished run has taken; tells their number and latest landing time."""
        if run > 1:
            recent = [f"{self.root}/recent_{kind}/{earlier}" for earlier in range(1, run)]
            rows = rows.exceptAll(self.spark.read.schema(rows.schema).parquet(*recent))
        found = Observation()
        counted = rows.observe(found, F.count(F.lit(1)).alias("rows"), F.max(F.unix_micros("loaded_at")).alias("latest"))
        counted.write.mode("overwrite").parquet(f"{self.root}/taken_{kind}/{run}")
        return found.get

    def load(self, payments: DataFrame, orders: DataFrame, customers: DataFrame,
             until: dt.datetime | None = None) -> None:
        """Take the rows landed since the last run and before ``until`` (None: all) and add their fact rows.

        Rows whose ``loaded_at`` is null are taken once, by a run without ``until``.
        New payments meet every order taken so far; payments of earlier runs
        meet only the new orders, whether they waited for one or gain a repeat.
        """
        last = self._records().orderBy(F.col("run").desc()).first()
        done, since = (last["run"], last["until"]) if last else (0, None)
        run = done + 1
        here = F.lit(True) if since is None else F.col("loaded_at") >= F.timestamp_micros(F.lit(since - self.overlap))
        if until is None:
            here |= F.col("loaded_at").isNull()
        else:
            end = max(int(until.timestamp()) * 1_000_000 + until.microsecond, since or 0)
            here &= F.col("loaded_at") < F.timestamp_micros(F.lit(end))
        landed = {"payments": payments.filter(here).select(*facts.PAYMENT_FACT_COLUMNS, "loaded_at"),
                  "orders": orders.filter(here).select(*ORDER_COLUMNS, "loaded_at")}
        found = {kind: self._take(kind, run, rows) for kind, rows in landed.items()}
        if until is None:
            latest = max((f["latest"] for f in found.values() if f["latest"] is not None), default=0)
            end = max(latest + 1, since or 0)
        # Kept apart for the next runs, which read these days again.
        recent = F.col("loaded_at").isNull() | (F.col("loaded_at") >= F.timestamp_micros(F.lit(end - self.overlap)))
        for kind, rows in landed.items():
            self._taken(kind, range(run, run + 1), rows).filter(recent).write.mode("overwrite").parquet(f"{self.root}/recent_{kind}/{run}")

        def valid(first: int, last: int) -> DataFrame:
            return quality.valid_payments(self._taken("payments", range(first, last + 1), landed["payments"]))

        def active(first: int, last: int) -> DataFrame:
            return quality.active_orders(self._taken("orders", range(first, last + 1), landed["orders"]))

        on_time = facts.join_payments_orders(valid(run, run), active(1, run))
        late = facts.join_payments_orders(valid(1, done), active(run, run))
        added = facts.join_customers(on_time.withColumn("late", F.lit(False))
                                     .unionByName(late.withColumn("late", F.lit(True))), customers)
        added.write.mode("overwrite").parquet(f"{self.root}/fact/{run}")
        record = [(run, end, found["payments"]["rows"], found["orders"]["rows"])]
        self.spark.createDataFrame(record, RUN_SCHEMA).coalesce(1).write.mode("append").parquet(f"{self.root}/runs")

    def _fact_rows(self) -> DataFrame:
        runs = [r["run"] for r in self._records().select("run").collect()]
        parts = [self.spark.read.parquet(f"{self.root}/fact/{run}").withColumn("run", F.lit(run)) for run in sorted(runs)]
        out = self.spark.createDataFrame([], FACT_SCHEMA)
        for part in parts:
            out = out.unionByName(part)
        return out

    def fact(self) -> DataFrame:
        """The stored fact after the last finished run."""
        return self._fact_rows().select(*STORED_COLUMNS)

    def runs(self) -> DataFrame:
        """One row per finished run: what it took, what it added, and the whole fact after it."""
        added = self._fact_rows().groupBy("run").agg(
            F.count(F.lit(1)).alias("added"), F.count_if("late").alias("late"), F.sum("payment_value").alias("brl"))
        known = self._records().join(added, "run", "left").fillna(0)
        # One row per run.
        so_far = Window.orderBy("run").rowsBetween(Window.unboundedPreceding, 0)
        return known.select(
            F.col("run").cast("bigint").alias("run"), "payments_taken", "orders_taken",
            F.col("added").alias("fact_rows_added"), F.col("late").alias("late_matches"),
            F.sum("added").over(so_far).alias("fact_rows"), F.sum("brl").over(so_far).alias("revenue_brl"))
