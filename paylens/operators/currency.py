"""Exchange rate resolution and currency conversion.

The run uses one BRL to CLP rate: the USD to CLP quote of the latest landed
exchange-rate response times the BRL to USD factor, or a fixed fallback when
that response has no readable quote.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paylens.functions.fx import (
    DEFAULT_FACTOR, DEFAULT_FALLBACK, cross_rate, element_quote, first_quote, has_series, quote_day,
    quote_outcome, rate_or_fallback, series_elements)


def distinct_responses(fx: DataFrame) -> DataFrame:
    """One row per response_id (landed copies of a response are identical)."""
    return fx.dropDuplicates(["response_id"])


def fx_first_quote(fx: DataFrame) -> DataFrame:
    return distinct_responses(fx).select(
        "response_id", "requested_at",
        first_quote(F.col("http_status"), F.col("body")).alias("quote"))


def fx_cross_rate(fx: DataFrame, factor: float = DEFAULT_FACTOR) -> DataFrame:
    return (fx_first_quote(fx)
            .select("response_id", "quote", cross_rate(F.col("quote"), factor).alias("rate")))


def fx_fallback_rate(fx: DataFrame, factor: float = DEFAULT_FACTOR,
                     fallback: float = DEFAULT_FALLBACK) -> DataFrame:
    return (fx_first_quote(fx)
            .select("response_id",
                    rate_or_fallback(F.col("quote"), factor, fallback).alias("rate"),
                    F.col("quote").isNull().alias("used_fallback")))


def fx_payload_quality(fx: DataFrame) -> DataFrame:
    """Distinct responses counted by why a quote could or could not be read."""
    return (distinct_responses(fx)
            .select(quote_outcome(F.col("http_status"), F.col("body")).alias("outcome"))
            .groupBy("outcome").agg(F.count(F.lit(1)).cast("bigint").alias("responses")))


def latest_response_key(fx: DataFrame):
    """(microseconds of requested_at, response_id) of the latest response, or None; reads two small columns.

    A number, unlike a local time, stays unambiguous when clocks are set back.
    """
    at = F.unix_micros("requested_at").alias("at")
    row = fx.agg(F.max(F.struct(at, "response_id")).alias("k")).first()["k"]
    return None if row is None else (row["at"], row["response_id"])


def fx_rate_for_run(fx: DataFrame, factor: float = DEFAULT_FACTOR,
                    fallback: float = DEFAULT_FALLBACK) -> DataFrame:
    """Exactly one row: the latest response (by requested_at, then response_id) and its rate.

    The latest key is found first from two small columns; the body is then
    read only for rows with that key (the filter reaches the Parquet scan),
    and a global ``max`` keeps one of its identical copies. With no
    responses the row holds NULLs and the fallback rate.
    """
    key = latest_response_key(fx)
    if key is not None:
        fx = fx.filter((F.col("response_id") == F.lit(key[1])) & (F.col("requested_at") == F.timestamp_micros(F.lit(key[0]))))
    latest = fx.agg(F.max(F.struct("requested_at", "response_id", "http_status", "body")).alias("l"))
    quote = first_quote(F.col("l.http_status"), F.col("l.body"))
    return (latest
            .select(F.col("l.response_id").alias("response_id"),
                    F.col("l.requested_at").alias("requested_at"),
                    quote.alias("quote"))
            .select("response_id", "requested_at", "quote",
                    rate_or_fallback(F.col("quote"), factor, fallback).alias("rate"),
                    F.col("quote").isNull().alias("used_fallback")))


def resolve_rate(fx: DataFrame, factor: float = DEFAULT_FACTOR,
                 fallback: float = DEFAULT_FALLBACK) -> float:
    """The run's rate as a number, so every output of one run uses the same value."""
    return float(fx_rate_for_run(fx, factor, fallback).select("rate").first()["rate"])


def as_rate(rate) -> Column:
    return rate if isinstance(rate, Column) else F.lit(float(rate))


def convert_currency(payments: DataFrame, rate, source: str = "payment_value",
                     target: str = "payment_value_clp") -> DataFrame:
    """Add ``target`` = ``source`` times the run's single rate, unrounded."""
    return payments.withColumn(target, F.col(source) * as_rate(rate))


def fx_daily_quotes(fx: DataFrame) -> DataFrame:
    """One USD to CLP quote per calendar day, from the whole series of every response.

    A day's quote comes from the latest requested response that has one; when
    its series holds the day more than once, the first element counts.
    """
    quotes = (distinct_responses(fx)
              .filter(has_series(F.col("http_status"), F.col("body")))
              .select("response_id", "requested_at", F.posexplode(series_elements(F.col("body"))).alias("place", "element"))
              .select("response_id", "requested_at", "place", quote_day(F.col("element")).alias("quote_date"),
                      element_quote(F.col("element")).alias("quote"))
              .filter(F.col("quote_date").isNotNull() & (F.col("quote") > 0)))
    per_response = quotes.groupBy("quote_date", "response_id").agg(
        F.min_by("quote", "place").alias("quote"), F.max("requested_at").alias("requested_at"))
    latest = F.max(F.struct("requested_at", "response_id", "quote"))
    return (per_response.groupBy("quote_date")
            .agg(F.count(F.lit(1)).cast("bigint").alias("responses"), latest.alias("latest"))
            .select("quote_date", "responses", "latest.response_id", "latest.quote"))


def revenue_at_daily_rates(daily: DataFrame, quotes: DataFrame, rate, factor: float = DEFAULT_FACTOR,
                           fallback: float = DEFAULT_FALLBACK) -> DataFrame:
    """Monthly revenue with each purchase day valued at the latest quote up to that day.

    ``daily`` has one row per purchase day and ``quotes`` one per quoted day,
    so the ordered window sees calendar days, never payments.
    """
    days = daily.select(F.col("purchase_date").alias("day"), "payments", "revenue_brl")
    both = days.unionByName(quotes.select(F.col("quote_date").alias("day"), "quote"), allowMissingColumns=True)
    # Quotes of a day sort before its purchases.
    so_far = Window.orderBy("day", F.col("quote").isNull()).rowsBetween(Window.unboundedPreceding, 0)
    valued = (both.withColumn("quote", F.last("quote", ignorenulls=True).over(so_far))
              .filter(F.col("payments").isNotNull())
              .withColumn("daily_rate", rate_or_fallback(F.col("quote"), factor, fallback)))
    return (valued.groupBy(F.trunc("day", "MM").alias("purchase_month"))
            .agg(F.sum("payments").cast("bigint").alias("payments"),
                 F.sum("revenue_brl").alias("revenue_brl"),
                 F.sum(F.col("revenue_brl") * as_rate(rate)).alias("revenue_clp"),
                 F.sum(F.col("revenue_brl") * F.col("daily_rate")).alias("revenue_clp_daily"),
                 F.sum(F.when(F.col("quote").isNull(), F.col("payments")).otherwise(0)).cast("bigint")
                 .alias("fallback_payments")))
