"""Row-level validity rules for payments, as Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INF = float("inf")


def is_finite(value: Column) -> Column:
    """True for a number that is not NULL, NaN or infinite."""
    return value.isNotNull() & ~F.isnan(value) & (F.abs(value) < F.lit(INF))


def is_valid_payment(value: Column, installments: Column) -> Column:
    """A positive finite amount and at least one installment; never NULL.

    Spark orders NaN above every number, so NaN is excluded explicitly
    before the ``> 0`` test; a NULL in either column gives False.
    """
    return F.coalesce(is_finite(value) & (value > 0) & (installments >= 1), F.lit(False))


def rejection_reason(value: Column, installments: Column) -> Column:
    """The first validity rule a payment breaks, or NULL for a valid one."""
    return (F.when(value.isNull() | F.isnan(value), F.lit("amount_missing"))
            .when(F.abs(value) == F.lit(INF), F.lit("amount_not_finite"))
            .when(value <= 0, F.lit("amount_not_positive"))
            .when(installments.isNull(), F.lit("installments_missing"))
            .when(installments < 1, F.lit("installments_below_one")))


def non_negative_ok(value: Column) -> Column:
    """Contract test ``value >= 0``: NULL, NaN and negatives fail, +inf passes."""
    return F.coalesce((value >= 0) & ~F.isnan(value), F.lit(False))


def min_installments_ok(installments: Column) -> Column:
    """Contract test ``installments >= 1``: NULL, zero and negatives fail."""
    return F.coalesce(installments >= 1, F.lit(False))


def is_not_canceled(status: Column, canceled: str = "canceled") -> Column:
    """Status differs from ``canceled`` exactly; a NULL status is kept."""
    return ~status.eqNullSafe(F.lit(canceled))
