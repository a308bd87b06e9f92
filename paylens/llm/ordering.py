"""Consecutive numbers for rows in groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paylens.llm.storage import written


def numbered(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """``rows`` with ``place``, their position from 0 within their ``group`` by ``order``, and ``nodes``, the group's size.

    ``group`` holds no nulls; nulls in ``order`` come first. Ranges of rows are
    sorted in tasks of their own and counted, so no group, and no run of equal
    rows, has to fit in one task. ``rows`` is read twice: hand over a written table.
    """
    keys = [group, *order, F.monotonically_increasing_id()]
    ranges = rows.repartitionByRange(*keys).sortWithinPartitions(group, *order)
    # The number of a row's range in the upper bits, its position there in the lower 33.
    ranges = written(ranges.withColumn("_at", F.monotonically_increasing_id()), "ordering") \
        .withColumn("_range", F.shiftright("_at", 33))
    earlier = Window.partitionBy(group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranges.groupBy(group, "_range").agg(F.min("_at").alias("_first"), F.count("*").alias("_rows")) \
        .select(group, "_range", (F.coalesce(F.sum("_rows").over(earlier), F.lit(0)) - F.col("_first")).alias("_shift"),
                F.sum("_rows").over(Window.partitionBy(group)).alias("nodes"))
    return ranges.join(starts, [group, "_range"]).withColumn("place", F.col("_at") + F.col("_shift")) \
        .drop("_at", "_range", "_shift")
