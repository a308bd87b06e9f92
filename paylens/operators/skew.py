"""Joins of streams in which a few keys hold a large share of the rows.

Micro-batches run without the splitting of heavy keys that Spark does for
batch queries, so all payments of a bulk-account order would meet in one
task. Such keys are few by definition (each holds at least ``HEAVY_SHARE`` of
the rows), so their lookup rows are broadcast and their payments joined where
they lie; all other keys join by a shuffle. The result is the plain join's.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HEAVY_SHARE = 0.001


def heavy_keys(df: DataFrame, key: str, share: float = HEAVY_SHARE) -> list:
    """Non-NULL values of ``key`` that hold at least ``share`` of all rows: at most 1 / share values."""
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    least = df.count() * share
    rows = counts.filter(F.col(key).isNotNull() & (F.col("n") >= least)).select(key).collect()
    return sorted(r[key] for r in rows)


def split_join(rows: DataFrame, lookup: DataFrame, key: str, heavy: list) -> DataFrame:
    """``rows.join(lookup, key)`` with the ``heavy`` keys joined by broadcast."""
    if not heavy:
        return rows.join(lookup, key)
    is_heavy = F.col(key).isin(heavy)
    return (rows.filter(~is_heavy).join(lookup.filter(~is_heavy), key)
            .unionByName(rows.filter(is_heavy).join(F.broadcast(lookup.filter(is_heavy)), key)))
