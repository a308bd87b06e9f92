"""Cleaning filters and data contracts.

Contracts are table-level rules. Each is reported as a row
``(rule, violations, passed)``; ``enforce`` raises on the first failure.
Row-based rules of one table are evaluated together in a single aggregate
pass; column rules need only the schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paylens.functions.validity import (
    is_not_canceled, is_valid_payment, min_installments_ok, non_negative_ok, rejection_reason)

PAYMENT_COLUMNS = ("order_id", "payment_value", "payment_installments", "payment_type")
ORDER_COLUMNS = ("order_id", "customer_id", "order_status")
CRITICAL_STATUSES = ("canceled", "unavailable")

RULE_SCHEMA = "rule string, violations bigint, passed boolean"


class ContractViolation(Exception):
    """A data contract failed; carries the rule name and violation count."""

    def __init__(self, rule: str, violations: int, detail: str = ""):
        self.rule = rule
        self.violations = violations
        super().__init__(f"contract '{rule}' failed with {violations} violation(s)"
                         + (f": {detail}" if detail else ""))


# ----------------------------------------------------------------- filters

def _valid_flag(payments: DataFrame):
    return is_valid_payment(F.col("payment_value"), F.col("payment_installments"))


def valid_payments(payments: DataFrame) -> DataFrame:
    """Payments with a positive finite amount and at least one installment."""
    value = F.col("payment_value")
    # Bare comparisons reach the Parquet scan; NaN sorts above infinity and a NULL keeps no row.
    return payments.filter((value > 0) & (value < float("inf")) & (F.col("payment_installments") >= 1))


def rejected_payments(payments: DataFrame) -> DataFrame:
    """The complement of ``valid_payments``: every row failing the rule, NULLs included."""
    return payments.filter(~_valid_flag(payments))


def rejection_reasons(payments: DataFrame) -> DataFrame:
    """Rejected payments counted by the first validity rule they break."""
    reason = rejection_reason(F.col("payment_value"), F.col("payment_installments"))
    return (payments.select(reason.alias("reason"))
            .filter(F.col("reason").isNotNull())
            .groupBy("reason").agg(F.count(F.lit(1)).cast("bigint").alias("rows")))


def active_orders(orders: DataFrame, canceled: str = "canceled") -> DataFrame:
    """Orders whose status is not exactly ``canceled`` (NULL status kept)."""
    return orders.filter(is_not_canceled(F.col("order_status"), canceled))


def order_retention(orders: DataFrame, canceled: str = "canceled") -> DataFrame:
    """One row: orders read, kept by ``active_orders`` and dropped."""
    kept = is_not_canceled(F.col("order_status"), canceled)
    return (orders.agg(F.count(F.lit(1)).alias("orders_read"),
                       F.count_if(kept).alias("orders_kept"))
            .select(F.col("orders_read").cast("bigint"), F.col("orders_kept").cast("bigint"),
                    (F.col("orders_read") - F.col("orders_kept")).cast("bigint").alias("orders_dropped")))


def order_counts_by_id(orders: DataFrame, canceled: str = "canceled") -> DataFrame:
    """One row from one pass over the orders: rows read, rows kept, and repeated kept ids.

    Orders are counted per id (NULL ids form one group), so both the
    retention counts and the uniqueness rule on the kept rows come from the
    same aggregate.
    """
    kept = is_not_canceled(F.col("order_status"), canceled)
    per_id = orders.groupBy("order_id").agg(F.count(F.lit(1)).alias("n"), F.count_if(kept).alias("k"))
    return per_id.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("orders_read"),
        F.coalesce(F.sum("k"), F.lit(0)).cast("bigint").alias("orders_kept"),
        F.coalesce(F.sum(F.greatest(F.col("k") - 1, F.lit(0))), F.lit(0)).cast("bigint").alias("kept_repeats"))


# ----------------------------------------------------------------- contracts

def missing_columns(df: DataFrame, required) -> list[str]:
    """Required column names absent from ``df`` (exact, case-sensitive)."""
    present = set(df.columns)
    return [c for c in required if c not in present]


def amount_is_numeric(df: DataFrame, column: str = "payment_value") -> bool:
    """True when the column has an integer, decimal or floating-point type."""
    if column not in df.columns:
        return False
    return isinstance(df.schema[column].dataType, T.NumericType)


def _rule_row(rule: str, violations) -> F.Column:
    v = violations if isinstance(violations, F.Column) else F.lit(int(violations))
    v = F.coalesce(v.cast("bigint"), F.lit(0).cast("bigint"))
    return F.struct(F.lit(rule).alias("rule"), v.alias("violations"), (v == 0).alias("passed"))


def _rows(df_one_row: DataFrame, rules: list[F.Column]) -> DataFrame:
    return df_one_row.select(F.explode(F.array(*rules)).alias("r")).select("r.*")


def payment_contract_report(payments: DataFrame) -> DataFrame:
    """The four payment rules as rows, computed in one pass; nothing raised.

    Column and type rules come from the schema. The amount and installment
    rules count rows where the test is not true; if a tested column is
    absent every row counts as a violation.
    """
    missing = missing_columns(payments, PAYMENT_COLUMNS)
    numeric = amount_is_numeric(payments)
    non_neg = (F.count_if(~non_negative_ok(F.col("payment_value")))
               if "payment_value" in payments.columns and numeric else F.count(F.lit(1)))
    min_inst = (F.count_if(~min_installments_ok(F.col("payment_installments")))
                if "payment_installments" in payments.columns else F.count(F.lit(1)))
    counts = payments.agg(non_neg.alias("non_negative"), min_inst.alias("min_installments"))
    return _rows(counts, [
        _rule_row("payment_columns", len(missing)),
        _rule_row("numeric_amount", 0 if numeric else 1),
        _rule_row("non_negative_amount", F.col("non_negative")),
        _rule_row("min_installments", F.col("min_installments")),
    ])


def order_contract_report(orders: DataFrame) -> DataFrame:
    """Both order rules as rows; nothing raised.

    Repeated ids are counted as rows minus distinct ids, with all NULL ids
    forming one shared value: a two-phase ``groupBy`` (NULL is one group).
    """
    missing = missing_columns(orders, ORDER_COLUMNS)
    if "order_id" in orders.columns:
        per_id = orders.groupBy("order_id").agg(F.count(F.lit(1)).alias("n"))
        repeats = per_id.agg(F.sum(F.col("n") - 1).alias("repeats"))
    else:
        repeats = orders.agg(F.lit(0).alias("repeats"))
    return _rows(repeats, [_rule_row("order_columns", len(missing)),
                           _rule_row("unique_order_id", F.col("repeats"))])


def _schema_probe(df: DataFrame) -> DataFrame:
    """One row derived from ``df`` reading at most one of its rows."""
    return df.limit(1).agg(F.count(F.lit(1)).alias("_probe"))


def single_rule(report: DataFrame, rule: str) -> DataFrame:
    return report.filter(F.col("rule") == rule)


def check_payment_columns(payments: DataFrame) -> DataFrame:
    return _rows(_schema_probe(payments),
                 [_rule_row("payment_columns", len(missing_columns(payments, PAYMENT_COLUMNS)))])


def check_numeric_amount(payments: DataFrame) -> DataFrame:
    return _rows(_schema_probe(payments),
                 [_rule_row("numeric_amount", 0 if amount_is_numeric(payments) else 1)])


def check_non_negative(payments: DataFrame) -> DataFrame:
    counts = payments.agg(F.count_if(~non_negative_ok(F.col("payment_value"))).alias("v"))
    return _rows(counts, [_rule_row("non_negative_amount", F.col("v"))])


def check_min_installments(payments: DataFrame) -> DataFrame:
    counts = payments.agg(F.count_if(~min_installments_ok(F.col("payment_installments"))).alias("v"))
    return _rows(counts, [_rule_row("min_installments", F.col("v"))])


def check_order_columns(orders: DataFrame) -> DataFrame:
    return _rows(_schema_probe(orders),
                 [_rule_row("order_columns", len(missing_columns(orders, ORDER_COLUMNS)))])


def check_unique_order_id(orders: DataFrame) -> DataFrame:
    return single_rule(order_contract_report(orders), "unique_order_id")


def enforce(report_rows: list, details: dict | None = None) -> None:
    """Raise ``ContractViolation`` for the first failed rule, in the given order."""
    for row in report_rows:
        if not row["passed"]:
            raise ContractViolation(row["rule"], row["violations"], (details or {}).get(row["rule"], ""))


PAYMENT_IDENTITY = ("order_id", "payment_sequential", "payment_type", "payment_installments",
                    "payment_value")


def repeated_payment_rows(payments: DataFrame) -> DataFrame:
    """Payments landed more than once: equal in every payment column, NULLs equal.

    One row per repeated payment: its identity columns, copies (rows
    landed), exact_copies (rows also equal in loaded_at, beyond the first),
    the first and last landing time, and extra_value, the amount the copies
    add to revenue (0 for a payment that is not valid). Grouping by all identity columns spreads a bulk order's
    payments over many groups.
    """
    per_landing = payments.groupBy(*PAYMENT_IDENTITY, "loaded_at").agg(F.count(F.lit(1)).alias("n"))
    return (per_landing.groupBy(*PAYMENT_IDENTITY)
            .agg(F.sum("n").cast("bigint").alias("copies"),
                 F.sum(F.col("n") - 1).cast("bigint").alias("exact_copies"),
                 F.min("loaded_at").alias("first_loaded_at"),
                 F.max("loaded_at").alias("last_loaded_at"))
            .filter(F.col("copies") > 1)
            .withColumn("extra_value", F.when(_valid_flag(payments), F.col("payment_value") * (F.col("copies") - 1))
                        .otherwise(0.0).cast("double")))


def first_landings(payments: DataFrame) -> DataFrame:
    """Each payment once: of rows equal in every payment column, the earliest landing.

    A grouped ``min_by`` keeps one row per payment identity (NULLs equal);
    the grouping spreads a bulk order's payments over many groups.
    """
    return (payments.groupBy(*PAYMENT_IDENTITY)
            .agg(F.min("loaded_at").alias("loaded_at"))
            .select(*PAYMENT_IDENTITY, "loaded_at"))
