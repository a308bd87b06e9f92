"""Intermediate tables of the corpus operators."""

from __future__ import annotations

from pyspark.sql import DataFrame

from paylens.session import new_run_dir


def written(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written below the cluster's shared folder and read back.

    The rows then survive lost executors and the plan that made them runs once.
    """
    path = new_run_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
