"""State revenue as once published, and what corrections have changed since.

Orders are canceled and payments land after revenue was published. Each such
correction is stored under a name as signed totals per state, next to what was
published, and reports add them up. Taking a correction again replaces it by
itself, states that it doesn't touch get no rows, and its order among others
doesn't matter. Sums are exact, so what is taken away leaves nothing behind.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.functions.money import exact
from paylens.operators.facts import order_level_fact

PUBLISHED, ADDED, REMOVED = "published", "added", "removed"
_SCHEMA = "customer_state string, revenue_brl decimal(38,10), payments bigint, kind string"


class PublishedRevenue:
    """Stored revenue by state below ``root``, corrected by signed totals."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _store(self, name: str, kind: str, payments: DataFrame, orders: DataFrame, customers: DataFrame) -> None:
        amounts = payments.withColumn("payment_value", exact(F.col("payment_value")))
        totals = order_level_fact(amounts, orders, customers).filter("customer_state is not null") \
            .groupBy("customer_state").agg(F.sum("revenue_brl").alias("revenue_brl"), F.sum("payments").alias("payments"))
        totals.withColumn("kind", F.lit(kind)).write.mode("overwrite").parquet(f"{self.root}/changes/name={name}")

    def publish(self, payments: DataFrame, orders: DataFrame, customers: DataFrame) -> None:
        """Store the revenue of valid ``payments`` of ``orders``, all of which count."""
        self._store(PUBLISHED, PUBLISHED, payments, orders, customers)

    def add(self, name: str, payments: DataFrame, orders: DataFrame, customers: DataFrame) -> None:
        """Count the payments of these orders from now on; ``name`` identifies the correction."""
        self._store(name, ADDED, payments, orders, customers)

    def remove(self, name: str, payments: DataFrame, orders: DataFrame, customers: DataFrame) -> None:
        """No longer count the payments of these orders; ``name`` identifies the correction."""
        self._store(name, REMOVED, payments, orders, customers)

    def report(self) -> DataFrame:
        """Per state: revenue as published, added and removed since, and what it comes to now."""
        changes = self.spark.read.schema(f"{_SCHEMA}, name string").parquet(f"{self.root}/changes")

        def total(value: str, kind: str):
            return F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col(value))), F.lit(0))

        def signed(value: str):
            return F.sum(F.when(F.col("kind") == REMOVED, -F.col(value)).otherwise(F.col(value)))

        return changes.groupBy("customer_state").agg(
            *[total("revenue_brl", kind).cast("double").alias(f"{kind}_brl") for kind in (PUBLISHED, ADDED, REMOVED)],
            signed("revenue_brl").cast("double").alias("revenue_brl"),
            signed("payments").cast("bigint").alias("transactions"))
