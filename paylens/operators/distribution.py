"""Exact medians and concentration of amounts, without sorting a whole group in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Amounts are placed in this many ranges per power of ten.
RANGES_PER_DECADE = 1000
# Sums closer than this (relative) count as equal.
TOLERANCE = 1e-9


def with_totals_before(df: DataFrame, group: str, amount: str, measures: list[str],
                       largest_first: bool = False) -> DataFrame:
    """Add ``<measure>_before``: the total of each measure over the rows that come before a row in its group.

    ``df`` has one row per ``group`` and positive ``amount``. Totals run over
    ranges of amounts first and then within each range, so a task orders one
    range, not one group.
    """
    def by(name: str):
        return F.col(name).desc() if largest_first else F.col(name).asc()

    def running(*keys: str):
        return Window.partitionBy(*keys).rowsBetween(Window.unboundedPreceding, -1)

    rows = df.withColumn("range", F.floor(F.log10(amount) * RANGES_PER_DECADE))
    ranges = rows.groupBy(group, "range").agg(*[F.sum(m).alias(m) for m in measures])
    ahead = ranges.select(group, "range", *[
        F.coalesce(F.sum(m).over(running(group).orderBy(by("range"))), F.lit(0)).alias(f"{m}_ahead") for m in measures])
    within = running(group, "range").orderBy(by(amount))
    return rows.join(ahead, [group, "range"]).select(*df.columns, *[
        (F.col(f"{m}_ahead") + F.coalesce(F.sum(m).over(within), F.lit(0))).alias(f"{m}_before") for m in measures])


def outliers_by_method(fact: DataFrame, factor: float = 10.0) -> DataFrame:
    """Per method: its exact median amount, and the payments of more than ``factor`` times that median."""
    amounts = (fact.filter(F.col("payment_type").isNotNull()).groupBy("payment_type", "payment_value")
               .agg(F.count(F.lit(1)).alias("n")).checkpoint())
    totals = amounts.groupBy("payment_type").agg(F.sum("n").alias("payments"))
    placed = with_totals_before(amounts, "payment_type", "payment_value", ["n"]).join(totals, "payment_type")

    def holds(place):
        return (F.col("n_before") < place) & (place <= F.col("n_before") + F.col("n"))

    lower, upper = F.floor((F.col("payments") + 1) / 2), F.floor(F.col("payments") / 2) + 1
    medians = (placed.filter(holds(lower) | holds(upper)).groupBy("payment_type")
               .agg(F.avg("payment_value").alias("median_value")))
    brl = F.col("payment_value") * F.col("n")
    is_outlier = F.col("payment_value") > F.col("median_value") * F.lit(factor * (1 + TOLERANCE))
    return (amounts.join(medians, "payment_type").groupBy("payment_type", "median_value")
            .agg(F.sum("n").alias("payments"), F.sum(F.when(is_outlier, F.col("n")).otherwise(0)).alias("outliers"),
                 F.sum(F.when(is_outlier, brl).otherwise(0.0)).alias("outlier_brl"), F.sum(brl).alias("brl"))
            .select("payment_type", "payments", "median_value", "outliers", "outlier_brl",
                    (F.col("outlier_brl") * 100.0 / F.col("brl")).alias("outlier_share")))


def revenue_concentration(order_level: DataFrame) -> DataFrame:
    """Per state: buyers, the largest buyer's share of revenue, and the fewest buyers who bring in half."""
    spent = (order_level.filter(F.col("customer_state").isNotNull()).groupBy("customer_state", "customer_unique_id")
             .agg(F.sum("revenue_brl").alias("spent")))
    amounts = (spent.groupBy("customer_state", "spent").agg(F.count(F.lit(1)).alias("n"))
               .withColumn("brl", F.col("spent") * F.col("n")).checkpoint())
    totals = amounts.groupBy("customer_state").agg(
        F.sum("n").alias("buyers"), F.sum("brl").alias("revenue_brl"), F.max("spent").alias("top"))
    half = F.col("revenue_brl") / 2 * (1 - TOLERANCE)
    # The last amount that starts below half of the revenue is the one that reaches it.
    reaching = (with_totals_before(amounts, "customer_state", "spent", ["n", "brl"], largest_first=True)
                .join(totals, "customer_state").filter(F.col("brl_before") < half)
                .groupBy("customer_state", "buyers", "revenue_brl", "top")
                .agg(F.max(F.struct("n_before", "brl_before", "spent", "n")).alias("last")))
    more = F.least(F.col("last.n"), F.ceil((half - F.col("last.brl_before")) / F.col("last.spent")))
    return reaching.select("customer_state", "buyers", "revenue_brl",
                           (F.col("top") * 100.0 / F.col("revenue_brl")).alias("top_buyer_share"),
                           (F.col("last.n_before") + more).cast("bigint").alias("buyers_for_half"))
