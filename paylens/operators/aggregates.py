"""Revenue reports and the measures derived from them.

Most reports are cut from ``state_method_totals`` (a few dozen rows at any
input size), so the expensive part (joins over the payments) runs once per
run. Windows used for ranking run over these small per-key results only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paylens.operators.quality import CRITICAL_STATUSES

KNOWN_METHODS = ("boleto", "credit_card", "debit_card", "voucher")
CRITICAL_COLUMNS = ["order_id", "customer_id", "order_status", "payment_value", "payment_value_clp"]

_MEASURES = ("revenue_brl", "revenue_clp", "transactions")


def _sum_measures():
    return [F.sum("revenue_brl").cast("double").alias("revenue_brl"),
            F.sum("revenue_clp").cast("double").alias("revenue_clp"),
            F.sum("transactions").cast("bigint").alias("transactions")]


def revenue_by_state(totals: DataFrame) -> DataFrame:
    """BRL, CLP and payment count per non-NULL state (all methods, NULL included)."""
    return (totals.filter(F.col("customer_state").isNotNull())
            .groupBy("customer_state").agg(*_sum_measures()))


def revenue_by_method(totals: DataFrame) -> DataFrame:
    """BRL, CLP and payment count per non-NULL method (all states, NULL included)."""
    return (totals.filter(F.col("payment_type").isNotNull())
            .groupBy("payment_type").agg(*_sum_measures()))


def _matrix_positional(totals: DataFrame, methods) -> tuple[DataFrame, list]:
    """Per-state CLP sums with one positional column ``m<i>`` per method, zero-filled.

    Column names come from data, and Spark resolves names without regard to
    case, so 'credit_card' and 'Credit_Card' would clash; positional names
    keep them apart until the final rename.
    """
    cells = totals.filter(F.col("customer_state").isNotNull())
    if methods is None:
        methods = sorted(r["payment_type"] for r in cells.filter(F.col("payment_type").isNotNull())
                         .select("payment_type").distinct().collect())
    methods = list(methods)
    sums = [F.coalesce(F.sum(F.when(F.col("payment_type") == F.lit(m), F.col("revenue_clp"))),
                       F.lit(0.0)).cast("double").alias(f"m{i}") for i, m in enumerate(methods)]
    if not sums:
        return cells.select("customer_state").distinct(), methods
    return cells.groupBy("customer_state").agg(*sums), methods


def column_names(methods) -> list[str]:
    """A column name per method, distinct even when case is ignored.

    Lower-case spellings keep their names; another one whose name is taken gets
    the next free number, as in ``Credit_Card_2``.
    """
    taken, names = {"customer_state"}, {}
    for method in sorted(methods, key=lambda m: (m != m.lower(), m)):
        name, n = method, 1
        while name.lower() in taken:
            n += 1
            name = f"{method}_{n}"
        taken.add(name.lower())
        names[method] = name
    return [names[method] for method in methods]


def state_method_matrix(totals: DataFrame, methods=None) -> DataFrame:
    """CLP revenue per state, one column per method, empty cells 0.0.

    Without ``methods`` the columns are the methods found on rows that have
    a state, in sorted order (a small distinct over ``totals``). Giving the
    list fixes the schema, keeps a column of zeros for a method with no rows
    and ignores other methods. Every non-NULL state gets a row.
    """
    wide, methods = _matrix_positional(totals, methods)
    return wide.select("customer_state", *[F.col(f"m{i}").alias(name)
                                           for i, name in enumerate(column_names(methods))])


def state_method_cells(totals: DataFrame) -> DataFrame:
    """Every (state, method) pair of the discovered matrix, zero-filled.

    Every non-NULL state meets every method found on rows with a state; the
    per-state wide row is unpivoted, which yields the full grid without a
    cross join.
    """
    wide, methods = _matrix_positional(totals, None)
    if not methods:
        return totals.filter(F.lit(False)).select(
            "customer_state", "payment_type", F.col("revenue_clp").cast("double"))
    args = [x for i, m in enumerate(methods) for x in (F.lit(m), F.col(f"m{i}"))]
    return wide.select("customer_state",
                       F.stack(F.lit(len(methods)), *args).alias("payment_type", "revenue_clp"))


def credit_card_dominance(totals: DataFrame, states_ranked_df: DataFrame) -> DataFrame:
    """Per state: credit-card CLP against boleto plus debit-card CLP, and the state's rank."""
    t = totals.filter(F.col("customer_state").isNotNull())
    cc = F.sum(F.when(F.col("payment_type") == "credit_card", F.col("revenue_clp")).otherwise(0.0))
    bd = F.sum(F.when(F.col("payment_type").isin("boleto", "debit_card"), F.col("revenue_clp"))
               .otherwise(0.0))
    sums = t.groupBy("customer_state").agg(cc.cast("double").alias("credit_card_clp"),
                                           bd.cast("double").alias("boleto_debit_clp"))
    return (sums.join(states_ranked_df.select("customer_state", F.col("rank").alias("state_rank")),
                      "customer_state", "left")
            .select("customer_state", "credit_card_clp", "boleto_debit_clp",
                    (F.col("credit_card_clp") > F.col("boleto_debit_clp")).alias("dominates"),
                    F.col("state_rank").cast("bigint")))


def rank_by(report: DataFrame, key: str, measure: str = "revenue_clp", name: str = "rank") -> DataFrame:
    """Add a dense 1..n rank by ``measure`` descending, ties by ``key`` ascending.

    ``report`` has one row per key (a per-state or per-method report), so the
    single-partition window handles a few dozen rows.
    """
    w = Window.orderBy(F.col(measure).desc(), F.col(key).asc())
    return report.withColumn(name, F.row_number().over(w).cast("bigint"))


def method_share(by_method: DataFrame) -> DataFrame:
    """Each method's percentage of total CLP, rounded half away from zero to 2 places."""
    total = F.sum("revenue_clp").over(Window.partitionBy())
    share = F.when(total != 0, F.round(F.col("revenue_clp") * 100.0 / total, 2))
    return by_method.select("payment_type", "revenue_clp", share.cast("double").alias("share"))


def critical_payments(fact: DataFrame, statuses=CRITICAL_STATUSES) -> DataFrame:
    """Fact rows of orders in a critical status, with the five report columns."""
    return fact.filter(F.col("order_status").isin(*statuses)).select(*CRITICAL_COLUMNS)


def critical_orders(fact: DataFrame, statuses=CRITICAL_STATUSES) -> DataFrame:
    """Distinct critical payments (NULLs compare equal)."""
    return critical_payments(fact, statuses).distinct()


def revenue_reconciliation(fact: DataFrame, by_state: DataFrame, by_method: DataFrame,
                           cells: DataFrame) -> DataFrame:
    """One row checking that the state, method and matrix reports cover the fact's CLP.

    ``fact`` has ``customer_state``, ``payment_type`` and ``payment_value_clp``
    per payment; the reports are summed as they are, so a row missing from one
    makes ``consistent`` false.
    """
    s, m, clp = F.col("customer_state"), F.col("payment_type"), F.col("payment_value_clp")
    names = ["fact_clp", "by_state_clp", "by_method_clp", "matrix_clp", "null_state_clp", "null_method_clp",
             "state_null_method_clp"]
    parts = [fact.agg(F.sum(clp).alias("fact_clp"), F.sum(F.when(s.isNull(), clp)).alias("null_state_clp"),
                      F.sum(F.when(m.isNull(), clp)).alias("null_method_clp"),
                      F.sum(F.when(s.isNotNull() & m.isNull(), clp)).alias("state_null_method_clp"))]
    parts += [report.agg(F.sum("revenue_clp").alias(name)) for report, name in
              ((by_state, "by_state_clp"), (by_method, "by_method_clp"), (cells, "matrix_clp"))]
    merged = parts[0]
    for part in parts[1:]:
        merged = merged.unionByName(part, allowMissingColumns=True)
    sums = merged.agg(*[F.coalesce(F.max(name), F.lit(0.0)).cast("double").alias(name) for name in names])

    def close(a, b):
        return F.abs(a - b) <= F.lit(1e-9) * F.greatest(F.abs(a), F.abs(b), F.lit(1e-300))

    consistent = (close(F.col("fact_clp"), F.col("by_state_clp") + F.col("null_state_clp"))
                  & close(F.col("fact_clp"), F.col("by_method_clp") + F.col("null_method_clp"))
                  & close(F.col("matrix_clp"), F.col("by_state_clp") - F.col("state_null_method_clp")))
    return sums.withColumn("consistent", F.coalesce(consistent, F.lit(False)))


def revenue_by_region(totals: DataFrame, state_codes: DataFrame) -> DataFrame:
    """BRL, CLP and payment count per macro region of the customer state.

    States map to regions by exact code; rows whose state matches no code
    (unknown or mis-cased codes) are grouped under a NULL region. The state
    list is a fixed table of 27 rows and is broadcast.
    """
    regions = state_codes.select(F.col("state_code").alias("customer_state"), "macro_region")
    by_state = revenue_by_state(totals)
    return (by_state.join(F.broadcast(regions), "customer_state", "left")
            .groupBy("macro_region")
            .agg(F.sum("revenue_brl").cast("double").alias("revenue_brl"),
                 F.sum("revenue_clp").cast("double").alias("revenue_clp"),
                 F.sum("transactions").cast("bigint").alias("transactions"),
                 F.count(F.lit(1)).cast("bigint").alias("states")))


def state_code_variants(totals: DataFrame, state_codes: DataFrame) -> DataFrame:
    """State codes that match a known code only after trimming and upper-casing.

    One row per such variant ('sp', ' SP'): the variant, the known code it
    stands for, its revenue and payment count, and the percentage of that
    state's CLP revenue (known code plus all its variants) it splits off.
    """
    codes = state_codes.select(F.col("state_code").alias("known_code"))
    by_state = revenue_by_state(totals).withColumn("known_code", F.upper(F.trim("customer_state")))
    matched = by_state.join(F.broadcast(codes), "known_code")
    whole = matched.groupBy("known_code").agg(F.sum("revenue_clp").alias("state_clp"))
    variants = matched.filter(F.col("customer_state") != F.col("known_code"))
    return (variants.join(whole, "known_code")
            .select("customer_state", "known_code", "revenue_brl", "revenue_clp", "transactions",
                    F.when(F.col("state_clp") != 0, F.col("revenue_clp") * 100.0 / F.col("state_clp"))
                    .cast("double").alias("share_of_state")))
