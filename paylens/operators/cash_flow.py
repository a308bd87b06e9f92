"""When revenue comes in as cash if payments are collected in monthly installments."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylens.functions.calendar import utc_month
from paylens.operators.currency import as_rate
from paylens.operators.facts import order_level_fact


def installment_cash_flow(payments: DataFrame, orders: DataFrame, customers: DataFrame, rate,
                          months: int = 60) -> DataFrame:
    """Per month, the payments of the fact with a part due then, and what these parts come to.

    A payment falls due in equal parts, the first in the month of purchase.
    Parts due ``months`` or more after it share one row without a month.
    Payments are summed per month and number of installments before their
    parts are laid out.
    """
    found = order_level_fact(payments, orders, customers, ("order_id", "payment_installments"))
    month = utc_month(F.col("order_purchase_timestamp"), orders.sparkSession)
    sums = found.groupBy(month.alias("purchase_month"), F.col("payment_installments").alias("parts")).agg(
        F.sum("payments").alias("payments"), F.sum("revenue_brl").alias("brl"))
    last = F.least(F.col("parts") - 1, F.lit(months)).cast("int")
    due = sums.withColumn("after", F.explode(F.sequence(F.lit(0), last)))
    in_time = F.col("after") < months
    brl = F.when(in_time, F.col("brl") / F.col("parts")).otherwise(F.col("brl") * (1 - months / F.col("parts")))
    return (due.withColumn("brl", brl)
            .groupBy(F.when(in_time, F.add_months("purchase_month", F.col("after"))).alias("due_month"))
            .agg(F.sum("payments").alias("payments"), F.sum("brl").alias("due_brl"),
                 F.sum(F.when(F.col("after") > 0, F.col("brl")).otherwise(0.0)).alias("carried_brl"),
                 F.sum(F.col("brl") * as_rate(rate)).alias("due_clp")))
