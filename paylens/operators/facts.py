"""Joining payments to orders and customers.

Payments, orders and customers all grow with the business, so every join is
written plainly and Spark picks its form at run time: a side that turns out
small is broadcast, and a key that holds very many rows (a bulk-account order
can hold a large share of all payments) is split over several tasks.

Revenue reports sum the payments per order before the joins, so a bulk order
reaches them as a few rows. All of them derive from the small
``state_method_totals`` result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylens.functions.calendar import utc_date, utc_month
from paylens.functions.validity import is_not_canceled
from paylens.operators.currency import as_rate

PAYMENT_FACT_COLUMNS = ["order_id", "payment_sequential", "payment_type",
                        "payment_installments", "payment_value"]
FACT_COLUMNS = PAYMENT_FACT_COLUMNS + ["customer_id", "order_status", "customer_state",
                                       "payment_value_clp"]

def _payment_columns(payments: DataFrame) -> list:
    """The fact's payment columns; payment_sequential is optional and NULL when absent."""
    return [F.col(c) if c in payments.columns or c != "payment_sequential"
            else F.lit(None).cast("bigint").alias(c) for c in PAYMENT_FACT_COLUMNS]


def join_payments_orders(payments: DataFrame, orders: DataFrame) -> DataFrame:
    """Inner join of payments to order rows on exactly equal order_id."""
    joined = payments.select(*_payment_columns(payments)).join(
        orders.select("order_id", "customer_id", "order_status"), "order_id")
    return joined.select(*PAYMENT_FACT_COLUMNS, "customer_id", "order_status")


def join_customers(joined: DataFrame, customers: DataFrame) -> DataFrame:
    """Inner join on exactly equal customer_id; repeated customer rows multiply rows."""
    out = joined.join(customers.select("customer_id", "customer_state"), "customer_id")
    return out.select(*joined.columns, "customer_state")


def payments_fact(payments: DataFrame, orders: DataFrame, customers: DataFrame, rate) -> DataFrame:
    """Valid payments joined to their active order and its customer, with CLP amounts."""
    fact = join_customers(join_payments_orders(payments, orders), customers)
    return fact.select(*FACT_COLUMNS[:-1],
                       (F.col("payment_value") * as_rate(rate)).alias("payment_value_clp"))


def unmatched_payments(payments: DataFrame, all_orders: DataFrame, canceled: str = "canceled") -> DataFrame:
    """Payments with no active order of the same id, with the reason they were lost.

    Payments without an id never enter a join. The others are compared with
    order rows as landed, so Spark can split the payments of a bulk order.
    """
    known = payments.filter(F.col("order_id").isNotNull())
    active = all_orders.filter(is_not_canceled(F.col("order_status"), canceled)).select("order_id")
    ids = all_orders.select("order_id")

    def lost(rows: DataFrame, reason: str) -> DataFrame:
        return rows.select(*payments.columns, F.lit(reason).alias("reason"))

    return (lost(payments.filter(F.col("order_id").isNull()), "null_order_id")
            .unionByName(lost(known.join(active, "order_id", "left_anti").join(ids, "order_id", "left_semi"),
                              "canceled_order"))
            .unionByName(lost(known.join(ids, "order_id", "left_anti"), "unknown_order")))


def unmatched_customers(joined: DataFrame, customers: DataFrame) -> DataFrame:
    """Joined payments whose customer_id matches no customer row, with the reason."""
    missing = joined.filter(F.col("customer_id").isNull())
    lost = joined.filter(F.col("customer_id").isNotNull()).join(
        customers.select("customer_id"), "customer_id", "left_anti")
    return (missing.select(*joined.columns, F.lit("null_customer_id").alias("reason"))
            .unionByName(lost.select(*joined.columns, F.lit("unknown_customer").alias("reason"))))


def customer_fanout(payments: DataFrame, orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Customer ids listed more than once, with the extra fact rows they create.

    ``payments`` are the valid payments and ``orders`` the active orders.
    Payments are counted per order before the join (a bulk order collapses
    map-side), so the join and the per-customer sum see one row per order.
    """
    repeated = (customers.groupBy("customer_id")
                .agg(F.count(F.lit(1)).alias("copies"),
                     F.count_distinct("customer_state").alias("distinct_states"))
                .filter(F.col("copies") > 1))
    per_order = payments.groupBy("order_id").agg(F.count(F.lit(1)).alias("n"))
    per_customer = (per_order.join(orders.select("order_id", "customer_id"), "order_id")
                    .filter(F.col("customer_id").isNotNull())
                    .groupBy("customer_id").agg(F.sum("n").alias("payments")))
    out = repeated.join(per_customer, "customer_id", "left")
    payments_n = F.coalesce(F.col("payments"), F.lit(0))
    return out.select(
        "customer_id", F.col("copies").cast("bigint"), F.col("distinct_states").cast("bigint"),
        payments_n.cast("bigint").alias("payments"),
        (payments_n * (F.col("copies") - 1)).cast("bigint").alias("extra_fact_rows"))


# ------------------------------------------------------- pre-aggregated totals

def state_method_totals(payments: DataFrame, orders: DataFrame, customers: DataFrame, rate) -> DataFrame:
    """Revenue and payment count per (customer_state, payment_type) of the fact, NULL groups included.

    Inputs are the valid payments and the active orders. Equal to grouping
    ``payments_fact``, but the payments are summed per order first.
    """
    per_order = payments.groupBy("order_id", "payment_type").agg(
        F.sum("payment_value").alias("revenue_brl"),
        F.sum(F.col("payment_value") * as_rate(rate)).alias("revenue_clp"),
        F.count(F.lit(1)).alias("transactions"))
    joined = (per_order.join(orders.select("order_id", "customer_id"), "order_id")
              .join(customers.select("customer_id", "customer_state"), "customer_id"))
    return joined.groupBy("customer_state", "payment_type").agg(
        F.sum("revenue_brl").cast("double").alias("revenue_brl"),
        F.sum("revenue_clp").cast("double").alias("revenue_clp"),
        F.sum("transactions").cast("bigint").alias("transactions"))


def order_level_fact(payments: DataFrame, orders: DataFrame, customers: DataFrame,
                     keys: tuple = ("order_id",)) -> DataFrame:
    """Payment counts and BRL sums per ``keys`` (the order, or order and method), joined to orders and customers.

    One row per matching (order row, customer row); ``payments`` is the
    number of fact rows that it stands for.
    """
    per_order = payments.groupBy(*keys).agg(F.count(F.lit(1)).alias("payments"),
                                            F.sum("payment_value").alias("revenue_brl"))
    purchases = orders.select("order_id", "customer_id", *[c for c in ["order_purchase_timestamp"] if c in orders.columns])
    return (per_order.join(purchases, "order_id")
            .join(customers.select("customer_id", "customer_unique_id", "customer_state"), "customer_id"))


def landing_lag_by_method(payments: DataFrame, orders: DataFrame, late_days: int = 30) -> DataFrame:
    """How long after the purchase each method's payments land.

    Valid payments joined to their active orders; per non-NULL method:
    payments, late_payments (landed more than ``late_days`` days after the
    order's purchase time), max_lag_days (whole days) and early_payments
    (landed before the purchase time).
    """
    o = orders.select("order_id", "order_purchase_timestamp")
    p = payments.select("order_id", "payment_type", "loaded_at")
    joined = p.join(o, "order_id")
    lag = F.unix_micros("loaded_at") - F.unix_micros("order_purchase_timestamp")
    day = 86_400_000_000
    return (joined.filter(F.col("payment_type").isNotNull())
            .withColumn("lag", lag)
            .groupBy("payment_type")
            .agg(F.count(F.lit(1)).cast("bigint").alias("payments"),
                 F.count_if(F.col("lag") > late_days * day).cast("bigint").alias("late_payments"),
                 F.floor(F.max("lag") / day).cast("bigint").alias("max_lag_days"),
                 F.count_if(F.col("lag") < 0).cast("bigint").alias("early_payments")))


def critical_rows(payments: DataFrame, critical_orders: DataFrame, customers: DataFrame, rate) -> DataFrame:
    """Fact rows of already filtered (critical) orders, with only the report's five columns.

    Joining narrow projections keeps the payment scan to order_id, the
    amount and the columns of the validity rule; a customer row only has to
    exist (and repeats multiply rows, as in the fact).
    """
    p = payments.select("order_id", "payment_value")
    o = critical_orders.select("order_id", "customer_id", "order_status")
    c = customers.select("customer_id")
    joined = p.join(o, "order_id").join(c, "customer_id")
    return joined.select("order_id", "customer_id", "order_status", "payment_value",
                         (F.col("payment_value") * as_rate(rate)).alias("payment_value_clp"))


def method_revenue_by_month(payments: DataFrame, orders: DataFrame, customers: DataFrame, rate) -> DataFrame:
    """CLP and BRL revenue and payment count per purchase month (UTC) and method, over the fact.

    Payments are summed per (order, method) before the joins; the order
    supplies the purchase month; a customer row only has to exist (repeats
    multiply, as in the fact).
    """
    r = as_rate(rate)
    per_order = payments.groupBy("order_id", "payment_type").agg(
        F.sum("payment_value").alias("brl"), F.sum(F.col("payment_value") * r).alias("clp"),
        F.count(F.lit(1)).alias("n"))
    o = orders.select("order_id", "customer_id",
                      utc_month(F.col("order_purchase_timestamp"), orders.sparkSession).alias("purchase_month"))
    c = customers.select("customer_id")
    joined = per_order.join(o, "order_id").join(c, "customer_id")
    return (joined.filter(F.col("payment_type").isNotNull())
            .groupBy("purchase_month", "payment_type")
            .agg(F.sum("brl").cast("double").alias("revenue_brl"),
                 F.sum("clp").cast("double").alias("revenue_clp"),
                 F.sum("n").cast("bigint").alias("transactions")))


def delivery_delay_by_state(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Delivered orders per customer state: count, mean days to deliver, and late deliveries.

    Active order rows with status exactly 'delivered' and a delivery time,
    joined to customers on exactly equal customer_id (NULL never matches,
    repeated customer rows multiply); per non-NULL state: delivered_orders,
    avg_delivery_days (purchase to delivery, in days, unrounded) and
    late_orders (delivered on a later UTC calendar day than promised).
    """
    delivered = (orders.filter((F.col("order_status") == "delivered")
                               & F.col("order_delivered_customer_date").isNotNull())
                 .select("customer_id",
                         ((F.col("order_delivered_customer_date").cast("double")
                           - F.col("order_purchase_timestamp").cast("double")) / 86400.0).alias("days"),
                         (utc_date(F.col("order_delivered_customer_date"), orders.sparkSession)
                          > utc_date(F.col("order_estimated_delivery_date"), orders.sparkSession))
                         .alias("late")))
    c = customers.select("customer_id", "customer_state")
    joined = delivered.join(c, "customer_id")
    return (joined.filter(F.col("customer_state").isNotNull()).groupBy("customer_state")
            .agg(F.count(F.lit(1)).cast("bigint").alias("delivered_orders"),
                 F.avg("days").cast("double").alias("avg_delivery_days"),
                 F.count_if(F.col("late")).cast("bigint").alias("late_orders")))


def installments_profile_by_method(payments: DataFrame, orders: DataFrame, customers: DataFrame, rate) -> DataFrame:
    """Per non-NULL method over the fact: payments, mean and largest installment count, and the
    share of CLP revenue paid in more than one installment (percent, unrounded).

    Payments are summed per (order, method) before the joins, as for the
    revenue reports; repeated order and customer rows multiply as in the fact.
    """
    r = as_rate(rate)
    clp = F.col("payment_value") * r
    per_order = payments.filter(F.col("payment_type").isNotNull()).groupBy("order_id", "payment_type").agg(
        F.count(F.lit(1)).alias("n"), F.sum("payment_installments").alias("inst"),
        F.max("payment_installments").alias("max_inst"), F.sum(clp).alias("clp"),
        F.sum(F.when(F.col("payment_installments") > 1, clp).otherwise(0.0)).alias("multi_clp"))
    o = orders.select("order_id", "customer_id")
    c = customers.select("customer_id")
    joined = per_order.join(o, "order_id").join(c, "customer_id")
    sums = joined.groupBy("payment_type").agg(
        F.sum("n").alias("n"), F.sum("inst").alias("inst"), F.max("max_inst").alias("max_inst"),
        F.sum("clp").alias("clp"), F.sum("multi_clp").alias("multi_clp"))
    return sums.select(
        "payment_type", F.col("n").cast("bigint").alias("payments"),
        (F.col("inst") / F.col("n")).cast("double").alias("avg_installments"),
        F.col("max_inst").cast("bigint").alias("max_installments"),
        F.when(F.col("clp") != 0, F.col("multi_clp") * 100.0 / F.col("clp")).cast("double")
        .alias("multi_installment_share"))


def large_payments_by_method(payments: DataFrame, orders: DataFrame, customers: DataFrame, rate,
                             min_value: float = 10_000.0) -> DataFrame:
    """Per non-NULL method over the fact: payments, those of at least ``min_value`` BRL, their
    CLP revenue and their percentage of the method's CLP revenue (unrounded).

    A few very large amounts can dominate the revenue sums; this shows how
    much. Payments are summed per (order, method) before the joins.
    """
    r = as_rate(rate)
    clp = F.col("payment_value") * r
    large = F.col("payment_value") >= F.lit(float(min_value))
    per_order = payments.filter(F.col("payment_type").isNotNull()).groupBy("order_id", "payment_type").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(large).alias("large_n"), F.sum(clp).alias("clp"),
        F.sum(F.when(large, clp).otherwise(0.0)).alias("large_clp"))
    o = orders.select("order_id", "customer_id")
    c = customers.select("customer_id")
    joined = per_order.join(o, "order_id").join(c, "customer_id")
    sums = joined.groupBy("payment_type").agg(*[F.sum(x).alias(x) for x in ("n", "large_n", "clp", "large_clp")])
    return sums.select(
        "payment_type", F.col("n").cast("bigint").alias("payments"),
        F.col("large_n").cast("bigint").alias("large_payments"),
        F.col("large_clp").cast("double").alias("large_revenue_clp"),
        F.when(F.col("clp") != 0, F.col("large_clp") * 100.0 / F.col("clp")).cast("double")
        .alias("large_share"))


def revenue_by_day(payments: DataFrame, orders: DataFrame, customers: DataFrame) -> DataFrame:
    """BRL revenue and payment count of the fact per UTC day of purchase."""
    per_order = payments.groupBy("order_id").agg(F.sum("payment_value").alias("brl"), F.count(F.lit(1)).alias("n"))
    days = orders.select("order_id", "customer_id",
                         utc_date(F.col("order_purchase_timestamp"), orders.sparkSession).alias("purchase_date"))
    return (per_order.join(days, "order_id").join(customers.select("customer_id"), "customer_id")
            .groupBy("purchase_date")
            .agg(F.sum("n").cast("bigint").alias("payments"), F.sum("brl").cast("double").alias("revenue_brl")))
