"""Cities under all their spellings, by an index of names that differ in one character."""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType


@pandas_udf(StringType())
def plain_name(texts: pd.Series) -> pd.Series:
    """Lower case without accents, outer spaces or runs of spaces; null stays null."""
    def plain(text: str | None) -> str | None:
        if text is None:
            return None
        letters = unicodedata.normalize("NFD", text.lower())
        kept = "".join(c for c in letters if unicodedata.category(c) != "Mn")
        return re.sub(" +", " ", kept.strip(" "))

    return texts.map(plain)


def similar_names(names: DataFrame, factor: float) -> DataFrame:
    """For each misspelling, the most used name that differs in one character (``name``, ``meant``).

    ``names`` has ``customer_state``, ``name`` and ``uses``. A name with one
    character left out is the key: names of one length with the same key and
    gap differ in that character only, and a name equal to the key lacks it.
    So each group only needs its most used name, and no names are paired.
    """
    # Gap 0 leaves nothing out.
    gaps = names.select("*", F.explode(F.sequence(F.lit(0), F.length("name"))).alias("gap"))
    key = F.concat(F.expr("left(name, gap - 1)"), F.expr("substring(name, gap + 1)"))
    whole = F.col("gap") == 0
    # The smallest is the most used name, ties to the smallest name.
    use = F.struct((-F.col("uses")).alias("order"), F.col("name"))
    # All of these follow from name, uses and gap, so they are added after the shuffle.
    rows = gaps.repartition("customer_state", key).withColumns(
        {"key": key, "entire": F.when(whole, use), "shortened": F.when(~whole, use)})
    # In order of the gap, so that one sort serves both windows.
    same_key = Window.partitionBy("customer_state", "key").orderBy("gap").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing)
    same_gap = Window.partitionBy("customer_state", "key", "gap")
    longer, shorter, as_long = F.min("shortened").over(same_key), F.min("entire").over(same_key), F.min("shortened").over(same_gap)
    found = rows.withColumn("found", F.when(whole, longer).otherwise(F.least(shorter, as_long))).filter(
        -F.col("found.order") >= F.col("uses") * factor)
    return found.groupBy("customer_state", "name").agg(F.min("found")["name"].alias("meant"))


def city_names(customers: DataFrame, factor: float = 2.0) -> DataFrame:
    """The ``city`` that each ``customer_city`` text of a state stands for.

    A name is a misspelling of one used at least ``factor`` (above 1) times as
    often that differs in one character, which can itself be a misspelling.
    """
    if factor <= 1:
        raise ValueError("factor must be above 1")
    texts = (customers.groupBy("customer_state", "customer_city").agg(F.count(F.lit(1)).alias("uses"))
             .withColumn("name", plain_name("customer_city")).filter("name is not null").checkpoint())
    names = texts.groupBy("customer_state", "name").agg(F.sum("uses").alias("uses"))
    meant = similar_names(names, factor).checkpoint()
    # Each pass doubles the steps taken. Uses grow with every step, so there are few.
    moved = True
    while moved:
        after = meant.select(F.col("customer_state").alias("state"), F.col("name").alias("via"), F.col("meant").alias("further"))
        same = F.col("customer_state").eqNullSafe(F.col("state")) & (F.col("meant") == F.col("via"))
        stepped = meant.join(after, same, "left").select(
            "customer_state", "name", F.coalesce("further", "meant").alias("meant"), "further").checkpoint()
        moved = not stepped.filter("further is not null").isEmpty()
        meant = stepped.drop("further")
    meant = meant.select(F.col("customer_state").alias("state"), F.col("name").alias("wrong"), "meant")
    same = F.col("customer_state").eqNullSafe(F.col("state")) & (F.col("name") == F.col("wrong"))
    return texts.join(meant, same, "left").select("customer_state", "customer_city", F.coalesce("meant", "name").alias("city"))


def revenue_by_city(payments: DataFrame, orders: DataFrame, customers: DataFrame, factor: float = 2.0) -> DataFrame:
    """Payments and BRL revenue of the fact per state and city, with its spellings counted together."""
    per_order = payments.groupBy("order_id").agg(F.count(F.lit(1)).alias("n"), F.sum("payment_value").alias("brl"))
    texts = (per_order.join(orders.select("order_id", "customer_id"), "order_id")
             .join(customers.select("customer_id", "customer_state", "customer_city"), "customer_id")
             .groupBy("customer_state", "customer_city").agg(F.sum("n").alias("n"), F.sum("brl").alias("brl")))
    cities = city_names(customers, factor).select(F.col("customer_state").alias("state"), F.col("customer_city").alias("text"), "city")
    same = F.col("customer_state").eqNullSafe(F.col("state")) & (F.col("customer_city") == F.col("text"))
    return (texts.join(cities, same, "left").groupBy("customer_state", "city")
            .agg(F.count("customer_city").alias("spellings"), F.sum("n").alias("payments"), F.sum("brl").alias("revenue_brl")))
