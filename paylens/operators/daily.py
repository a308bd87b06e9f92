"""Days whose revenue stands out from the weeks before."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Relative difference within which two amounts count as equal.
TOLERANCE = 1e-9


def unusual_days(daily: DataFrame, days: int = 28, factor: float = 3.0) -> DataFrame:
    """Every calendar day with its revenue, the median of the ``days`` before, and whether it is far above that.

    ``daily`` has one row per ``purchase_date`` with ``payments`` and
    ``revenue_brl``, and is read twice. Days between its first and last without
    a row count as days without revenue. The first ``days`` have no median.
    """
    ends = daily.agg(F.min("purchase_date").alias("first"), F.max("purchase_date").alias("last")).filter("first is not null")
    calendar = ends.select(F.explode(F.sequence("first", "last")).alias("purchase_date"))
    filled = calendar.join(daily, "purchase_date", "left").fillna({"payments": 0, "revenue_brl": 0.0})
    # One row per day, however many payments there are.
    before = Window.orderBy("purchase_date").rowsBetween(-days, -1)
    sorted_before = F.sort_array(F.collect_list("revenue_brl").over(before))
    rows = filled.withColumn("before", sorted_before)
    middle = (F.get("before", F.lit((days - 1) // 2)) + F.get("before", F.lit(days // 2))) / 2
    usual = F.when(F.size("before") == days, middle)
    limit = F.col("usual_brl") * factor
    return rows.withColumn("usual_brl", usual).select(
        F.col("purchase_date").alias("purchase_day"), "payments", "revenue_brl", "usual_brl",
        F.coalesce(F.col("revenue_brl") > limit * (1 + TOLERANCE), F.lit(False)).alias("unusual"))
