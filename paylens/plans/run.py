"""The whole payments analysis as one job, and its publishing steps.

``run_analysis`` is the job a scheduler calls: it resolves the rate, cleans
and validates the inputs (quarantining rejected payments), builds the four
reports, stores them as tables and CSV folders, marks the run complete and
audits the stored method report. With ``if_exists='skip'`` a completed
earlier run is detected first and nothing is read or written.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from paylens.functions.validity import is_valid_payment, min_installments_ok, non_negative_ok
from paylens.operators import aggregates as agg
from paylens.operators import quality
from paylens.functions.text import percent_label
from paylens.plans import publish
from paylens.plans.context import PaymentsRun

REPORT_NAMES = ("revenue_by_state", "revenue_by_method", "state_method_matrix", "critical_orders")
AUDIT_TABLE = "revenue_by_method"


@dataclass
class CleaningResult:
    payments_read: int
    payments_kept: int
    orders_read: int
    orders_kept: int

    def as_rows(self):
        return [("payments", self.payments_read, self.payments_kept),
                ("orders", self.orders_read, self.orders_kept)]


def _payment_pass(payments: DataFrame, quarantine_path: str | None) -> dict:
    valid = is_valid_payment(F.col("payment_value"), F.col("payment_installments"))
    metrics = [F.count(F.lit(1)).alias("read"), F.count_if(valid).alias("kept"),
               F.count_if(valid & ~non_negative_ok(F.col("payment_value"))).alias("non_negative"),
               F.count_if(valid & ~min_installments_ok(F.col("payment_installments"))).alias("min_inst")]
    if quarantine_path:
        obs = Observation("payment_cleaning")
        payments.observe(obs, *metrics).filter(~valid).write.mode("overwrite").parquet(quarantine_path)
        return obs.get
    return payments.agg(*metrics).first().asDict()


def clean_and_validate(run: PaymentsRun, quarantine_path: str | None = None,
                       prefetch: tuple = ()) -> CleaningResult:
    """Clean both inputs and enforce the payment and order contracts, in order.

    Column and type rules are checked from the schemas first. One pass over
    the payments counts rows read and kept and evaluates the row rules on
    the kept rows (observed metrics on the quarantine write, or a single
    aggregate without a quarantine); one aggregate over the orders counts
    them and their repeated kept ids. The two passes (and any ``prefetch``
    callables, such as resolving the rate) run as concurrent jobs; the rules
    are then enforced in order and the first failed one raises
    ``ContractViolation``.
    """
    payments, orders = run.inputs.payments, run.inputs.orders
    missing = quality.missing_columns(payments, quality.PAYMENT_COLUMNS)
    if missing:
        raise quality.ContractViolation("payment_columns", len(missing), f"missing {missing}")
    if not quality.amount_is_numeric(payments):
        raise quality.ContractViolation("numeric_amount", 1, "payment_value is not numeric")
    missing_orders = quality.missing_columns(orders, quality.ORDER_COLUMNS)

    with ThreadPoolExecutor(max_workers=2 + len(prefetch)) as pool:
        payment_job = pool.submit(_payment_pass, payments, quarantine_path)
        order_job = None if missing_orders else pool.submit(lambda: quality.order_counts_by_id(orders).first())
        extra = [pool.submit(f) for f in prefetch]
        m = payment_job.result()
        counts = order_job.result() if order_job else None
        for job in extra:
            job.result()

    quality.enforce([{"rule": "non_negative_amount", "violations": m["non_negative"],
                      "passed": m["non_negative"] == 0},
                     {"rule": "min_installments", "violations": m["min_inst"],
                      "passed": m["min_inst"] == 0}])
    if missing_orders:
        raise quality.ContractViolation("order_columns", len(missing_orders), f"missing {missing_orders}")
    quality.enforce([{"rule": "unique_order_id", "violations": counts["kept_repeats"],
                      "passed": counts["kept_repeats"] == 0}])
    return CleaningResult(int(m["read"]), int(m["kept"]), int(counts["orders_read"]),
                          int(counts["orders_kept"]))


def report_frames(run: PaymentsRun, methods=None) -> dict[str, DataFrame]:
    """The four published reports; the matrix has a column per method found, or per given method."""
    totals = run.settled_totals
    return {
        "revenue_by_state": agg.revenue_by_state(totals),
        "revenue_by_method": agg.revenue_by_method(totals),
        "state_method_matrix": agg.state_method_matrix(totals, methods),
        "critical_orders": run.critical_orders(),
    }


def publish_reports(spark: SparkSession, frames: dict[str, DataFrame], output_dir: str,
                    tables: bool = True, csv: bool = True) -> dict[str, DataFrame]:
    """Store each report as a table and write its CSV folder from the stored copy.

    The reports are independent, so their jobs are submitted from parallel
    threads and the scheduler runs them side by side; any failure is raised.
    """
    store = publish.ReportStore(spark, f"{output_dir}/tables")

    def one(name: str, df: DataFrame) -> DataFrame:
        stored = store.write(name, df) if tables else df
        if csv:
            publish.write_csv(stored, f"{output_dir}/csv/{name}",
                              single_file=name != "critical_orders")
        return stored

    with ThreadPoolExecutor(max_workers=len(frames) or 1) as pool:
        futures = {name: pool.submit(one, name, df) for name, df in frames.items()}
        return {name: future.result() for name, future in futures.items()}


def query_stored_method_report(spark: SparkSession, store: publish.ReportStore) -> DataFrame:
    """The stored method report read with SQL; no rows (and a logged message) without a store."""
    if store.table(AUDIT_TABLE) is None:
        publish.record_missing_store(AUDIT_TABLE)
        return spark.createDataFrame(
            [], "payment_type string, transactions bigint, revenue_brl double, revenue_clp double")
    return spark.sql(
        f"SELECT payment_type, transactions, revenue_brl, revenue_clp FROM `{AUDIT_TABLE}`")


def method_audit_from(stored: DataFrame | None, spark: SparkSession) -> DataFrame:
    """Audit of a stored method report: share, label and rank; no rows without a store."""
    schema = ("payment_type string, transactions bigint, revenue_clp double, share double, "
              "share_label string, rank bigint")
    if stored is None:
        publish.record_missing_store(AUDIT_TABLE)
        return spark.createDataFrame([], schema)
    # The stored method report has one row per method: single-partition windows are cheap.
    total = F.sum("revenue_clp").over(Window.partitionBy())
    share = F.when(total != 0, F.round(F.col("revenue_clp") * 100.0 / total, 2)).cast("double")
    rank = F.row_number().over(Window.orderBy(F.col("revenue_clp").desc(), F.col("payment_type").asc()))
    with_share = stored.select("payment_type", F.col("transactions").cast("bigint").alias("transactions"),
                               "revenue_clp", share.alias("share"), rank.cast("bigint").alias("rank"))
    return with_share.select("payment_type", "transactions", "revenue_clp", "share",
                             percent_label(F.col("share")).alias("share_label"), "rank")


def run_analysis(spark: SparkSession, source_dir: str, output_dir: str, if_exists: str = "skip",
                 rate: float | None = None) -> tuple[str, DataFrame]:
    """Run (or skip) the whole analysis; returns the action and the audit rows.

    ``if_exists='skip'`` returns 'skipped' when a completed run is marked in
    ``output_dir``; ``'overwrite'`` always recomputes. The state is set to
    in-progress before any output is replaced and to complete after all of
    them, so a run stopped midway is redone in full by the next one.
    """
    output_dir = output_dir.rstrip("/")
    store = publish.ReportStore(spark, f"{output_dir}/tables")
    if if_exists == "skip" and publish.read_state(spark, output_dir) == publish.STATE_COMPLETE:
        return "skipped", method_audit_from(store.read(AUDIT_TABLE), spark)
    if if_exists not in ("skip", "overwrite"):
        raise ValueError("if_exists must be 'skip' or 'overwrite'")

    run_id = publish.new_run_id()
    publish.write_state(spark, output_dir, publish.STATE_IN_PROGRESS, run_id)
    run = PaymentsRun(spark, source_dir, rate=rate)
    clean_and_validate(run, quarantine_path=f"{output_dir}/quarantine/rejected_payments",
                       prefetch=(lambda: run.rate,))
    stored = publish_reports(spark, report_frames(run), output_dir)
    publish.write_state(spark, output_dir, publish.STATE_COMPLETE, run_id)
    return "published", method_audit_from(stored[AUDIT_TABLE], spark)


def stored_vs_computed(spark: SparkSession, store: publish.ReportStore, run: PaymentsRun) -> DataFrame:
    """Per report: stored rows, freshly computed rows and rows differing as multisets.

    Rows pair up by the report's key and their place among rows with that key;
    amounts then have to agree within a relative 1e-9. A changed row counts on
    both sides. The matrix is compared for the known methods.
    """
    computed = report_frames(run, agg.KNOWN_METHODS)
    parts = []
    for name, fresh in computed.items():
        stored = store.read(name)
        if stored is None:
            stored = fresh.limit(0)
        # A method that no payment had when the matrix was stored has no column there.
        stored = stored.select(*[F.col(c) if c in stored.columns else F.lit(0.0).alias(c) for c in fresh.columns])
        parts.append(_diff_counts(name, stored, fresh))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# What identifies a row of each report; the other columns are amounts and counts.
REPORT_KEYS = {"revenue_by_state": ["customer_state"], "revenue_by_method": ["payment_type"],
               "state_method_matrix": ["customer_state"],
               "critical_orders": ["order_id", "customer_id", "order_status", "place"]}


def _diff_counts(name: str, stored: DataFrame, fresh: DataFrame) -> DataFrame:
    keys = REPORT_KEYS[name]
    values = [c for c in fresh.columns if c not in keys]

    def side(df: DataFrame, label: str) -> DataFrame:
        if "place" in keys:
            order = Window.partitionBy(*[k for k in keys if k != "place"]).orderBy(*values)
            df = df.withColumn("place", F.row_number().over(order))
        return df.select(*[F.col(k).alias(f"{label}_{k}") for k in keys], F.struct(*values).alias(label))

    left, right = side(stored, "stored"), side(fresh, "fresh")
    both = left.join(right, [left[f"stored_{k}"].eqNullSafe(right[f"fresh_{k}"]) for k in keys], "full_outer")
    equal = F.lit(True)
    for value in values:
        a, b = F.col("stored")[value], F.col("fresh")[value]
        near = F.abs(a - b) <= F.lit(1e-9) * F.greatest(F.abs(a), F.abs(b))
        equal = equal & (a.eqNullSafe(b) | F.coalesce(near, F.lit(False)))
    n_stored, n_fresh = F.col("stored").isNotNull().cast("bigint"), F.col("fresh").isNotNull().cast("bigint")
    paired = F.col("stored").isNotNull() & F.col("fresh").isNotNull()
    differing = F.when(paired & equal, 0).otherwise(n_stored + n_fresh)
    zero = F.lit(0).cast("bigint")
    return both.agg(F.coalesce(F.sum(n_stored), zero).alias("rows_stored"),
                    F.coalesce(F.sum(n_fresh), zero).alias("rows_computed"),
                    F.coalesce(F.sum(differing), zero).alias("rows_differing")) \
        .select(F.lit(name).alias("report"), "*", (F.col("rows_differing") == 0).alias("passed"))
