"""What buyers do over time, and how they pay for one order."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paylens.functions.calendar import utc_month

DAY_MICROS = 86_400_000_000
# Sketches of 2 ** 14 registers (16 kB) estimate with a standard error below 1 %.
SKETCH_SIZE = 14


def buyer_cohorts(order_level: DataFrame) -> DataFrame:
    """Per month of first purchase and months since then: returning buyers and their revenue."""
    month = utc_month(F.col("order_purchase_timestamp"), order_level.sparkSession)
    active = (order_level.groupBy("customer_unique_id", month.alias("month"))
              .agg(F.sum("revenue_brl").alias("revenue_brl")))
    # A buyer has one row per month here, however many orders.
    first = F.min("month").over(Window.partitionBy("customer_unique_id"))
    since = (F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month")
    cells = (active.withColumn("cohort_month", first)
             .groupBy("cohort_month", since.cast("bigint").alias("months_since"))
             .agg(F.count(F.lit(1)).alias("buyers"), F.sum("revenue_brl").alias("revenue_brl")))
    size = F.max(F.when(F.col("months_since") == 0, F.col("buyers"))).over(Window.partitionBy("cohort_month"))
    return cells.withColumn("cohort_buyers", size).select(
        "cohort_month", "months_since", "cohort_buyers", "buyers",
        (F.col("buyers") * 100.0 / F.col("cohort_buyers")).cast("double").alias("retention"), "revenue_brl")


def payment_method_combinations(payments: DataFrame, orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Orders, payments and BRL revenue of the fact per set of methods used within one order.

    Payments are summed per order, and the fact rows that each of them makes
    are counted per order, so every order meets itself once.
    """
    methods = F.array_sort(F.collect_set("payment_type"))
    paid = payments.groupBy("order_id").agg(
        F.when(F.size(methods) > 0, F.array_join(methods, "+")).alias("methods"),
        F.count(F.lit(1)).alias("n"), F.sum("payment_value").alias("brl"))
    copies = (orders.select("order_id", "customer_id").join(customers.select("customer_id"), "customer_id")
              .groupBy("order_id").agg(F.count(F.lit(1)).alias("copies")))
    return (paid.join(copies, "order_id").groupBy("methods")
            .agg(F.count(F.lit(1)).alias("orders"), F.sum(F.col("n") * F.col("copies")).alias("payments"),
                 F.sum(F.col("brl") * F.col("copies")).alias("revenue_brl")))


def purchase_sessions(order_level: DataFrame, gap: int = DAY_MICROS) -> DataFrame:
    """A buyer's purchases, each at most ``gap`` microseconds after the one before, taken as one session.

    Time is cut into slots as long as the gap, so purchases of one slot always
    belong together. Sessions are found among a buyer's slots, of which there
    are few, however many orders the buyer places. An order that has rows in
    several slots counts in the first of them that lies in the session.
    """
    time = F.unix_micros("order_purchase_timestamp")
    visits = (order_level.groupBy("customer_unique_id", "order_id", F.floor(time / gap).alias("slot"))
              .agg(F.min(time).alias("first"), F.max(time).alias("last"),
                   F.sum("payments").alias("payments"), F.sum("revenue_brl").alias("brl")))
    of_order = Window.partitionBy("customer_unique_id", "order_id").orderBy("slot")
    slots = (visits.withColumn("slot_before", F.lag("slot").over(of_order))
             .groupBy("customer_unique_id", "slot", "slot_before")
             .agg(F.min("first").alias("first"), F.max("last").alias("last"), F.count(F.lit(1)).alias("orders"),
                  F.sum("payments").alias("payments"), F.sum("brl").alias("brl")))

    of_buyer = Window.partitionBy("customer_unique_id").orderBy("slot")
    last_before = F.max("last").over(of_buyer.rangeBetween(Window.unboundedPreceding, -1))
    first_here = F.min("first").over(of_buyer.rangeBetween(0, 0))
    begins = F.when(last_before.isNull() | (first_here - last_before > gap), F.col("slot"))
    known = slots.withColumn("begins", begins)
    session = F.max("begins").over(of_buyer.rangeBetween(Window.unboundedPreceding, 0))
    new_here = F.col("slot_before").isNull() | (F.col("slot_before") < F.col("session"))
    return (known.withColumn("session", session).groupBy("customer_unique_id", "session")
            .agg(F.timestamp_micros(F.min("first")).alias("session_start"),
                 F.timestamp_micros(F.max("last")).alias("session_end"),
                 F.sum(F.when(new_here, F.col("orders")).otherwise(0)).alias("orders"),
                 F.sum("payments").alias("payments"), F.sum("brl").alias("revenue_brl"))
            .drop("session"))


def monthly_buyers(order_level: DataFrame) -> DataFrame:
    """One sketch of its buyers per month of purchase, of bounded size however many there are."""
    month = utc_month(F.col("order_purchase_timestamp"), order_level.sparkSession)
    return (order_level.groupBy(month.alias("purchase_month"))
            .agg(F.hll_sketch_agg("customer_unique_id", SKETCH_SIZE).alias("buyers")))


def buyers_for_any_period(summaries: DataFrame) -> DataFrame:
    """Estimated distinct buyers from any month to any later one, from the rows of ``monthly_buyers`` alone.

    A month may have several summaries, such as one per load; they count as one.
    """
    months = summaries.groupBy("purchase_month").agg(F.hll_union_agg("buyers").alias("buyers"))
    # One row per month here, and one per pair of months below.
    so_far = F.collect_list("purchase_month").over(Window.orderBy("purchase_month"))
    pairs = months.withColumn("so_far", so_far).select(
        F.explode("so_far").alias("from_month"), F.col("purchase_month").alias("to_month"), "buyers")
    period = F.hll_union_agg("buyers").over(Window.partitionBy("from_month").orderBy("to_month"))
    # The estimate of a union depends on who is in it only, not on the order in which buyers were added.
    return pairs.withColumn("buyers", period).select(
        "from_month", "to_month", F.hll_sketch_estimate(F.hll_union("buyers", "buyers")).alias("buyers_estimate"))
