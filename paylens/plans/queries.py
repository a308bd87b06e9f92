"""One function per published query: ``(spark, source_dir) -> DataFrame``.

``source_dir`` holds the landed input tables as Parquet (order_payments,
shop_orders, shop_customers, fx_responses, landed_csv_lines, state_codes).
Every function returns a lazy DataFrame; small helper jobs (such as the run's
rate) run while the plan is built.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.operators import aggregates as agg
from paylens.operators import buyers, cash_flow, cities, currency, daily, distribution, facts, profile, quality
from paylens.plans import corrections, incremental, publish
from paylens.plans import run as runs
from paylens.plans.context import PaymentsRun
from paylens.session import ensure_checkpoint_dir, new_run_dir
from paylens.sources import landed_csv, tables
from paylens.streaming import jobs, two_streams


def _run(spark: SparkSession, source_dir: str) -> PaymentsRun:
    return PaymentsRun(spark, source_dir)


# ------------------------------------------------------------ sources, cleaning

def load_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    return tables.load_sources(spark, source_dir)


def valid_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    return _run(spark, source_dir).valid


def rejected_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Writes the rejected payments to a quarantine table and returns what it holds."""
    path = f"{new_run_dir(spark, 'rejected_payments')}/quarantine"
    quality.rejected_payments(_run(spark, source_dir).inputs.payments).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def rejection_reasons(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.rejection_reasons(_run(spark, source_dir).inputs.payments)


def active_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return _run(spark, source_dir).active


def order_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.order_retention(_run(spark, source_dir).inputs.orders)


# ------------------------------------------------------------ contracts

def check_payment_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.check_payment_columns(_run(spark, source_dir).inputs.payments)


def check_numeric_amount(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.check_numeric_amount(_run(spark, source_dir).inputs.payments)


def check_non_negative(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.check_non_negative(_run(spark, source_dir).inputs.payments)


def check_min_installments(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.check_min_installments(_run(spark, source_dir).inputs.payments)


def check_order_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.check_order_columns(_run(spark, source_dir).inputs.orders)


def check_unique_order_id(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.check_unique_order_id(_run(spark, source_dir).inputs.orders)


def payment_contracts(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.payment_contract_report(_run(spark, source_dir).inputs.payments)


def order_contracts(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.order_contract_report(_run(spark, source_dir).inputs.orders)


# ------------------------------------------------------------ exchange rate

def fx_first_quote(spark: SparkSession, source_dir: str) -> DataFrame:
    return currency.fx_first_quote(_run(spark, source_dir).inputs.fx_responses)


def fx_cross_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    return currency.fx_cross_rate(_run(spark, source_dir).inputs.fx_responses)


def fx_fallback_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    return currency.fx_fallback_rate(_run(spark, source_dir).inputs.fx_responses)


def fx_rate_for_run(spark: SparkSession, source_dir: str) -> DataFrame:
    return currency.fx_rate_for_run(_run(spark, source_dir).inputs.fx_responses)


def fx_payload_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    return currency.fx_payload_quality(_run(spark, source_dir).inputs.fx_responses)


def convert_currency(spark: SparkSession, source_dir: str) -> DataFrame:
    run = _run(spark, source_dir)
    return currency.convert_currency(run.valid, run.rate)


# ------------------------------------------------------------ joins and the fact

def join_payments_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return _run(spark, source_dir).joined


def join_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    run = _run(spark, source_dir)
    return facts.join_customers(run.joined, run.inputs.customers)


def payments_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    return _run(spark, source_dir).fact


def unmatched_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    run = _run(spark, source_dir)
    return facts.unmatched_payments(run.valid, run.inputs.orders)


def unmatched_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    run = _run(spark, source_dir)
    return facts.unmatched_customers(run.joined, run.inputs.customers)


def customer_fanout(spark: SparkSession, source_dir: str) -> DataFrame:
    run = _run(spark, source_dir)
    return facts.customer_fanout(run.valid, run.active, run.inputs.customers)


# ------------------------------------------------------------ revenue reports

def revenue_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    return _run(spark, source_dir).by_state


def revenue_by_method(spark: SparkSession, source_dir: str) -> DataFrame:
    return _run(spark, source_dir).by_method


def state_method_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    return agg.state_method_matrix(_run(spark, source_dir).settled_totals)


def state_method_matrix_given_methods(spark: SparkSession, source_dir: str) -> DataFrame:
    return agg.state_method_matrix(_run(spark, source_dir).totals, agg.KNOWN_METHODS)


def state_method_cells(spark: SparkSession, source_dir: str) -> DataFrame:
    return agg.state_method_cells(_run(spark, source_dir).settled_totals)


def critical_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    return agg.critical_payments(_run(spark, source_dir).critical_fact())


def critical_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return _run(spark, source_dir).critical_orders()


def critical_orders_with_canceled(spark: SparkSession, source_dir: str) -> DataFrame:
    run = _run(spark, source_dir)
    return agg.critical_orders(run.critical_fact(orders=run.inputs.orders))


def method_share(spark: SparkSession, source_dir: str) -> DataFrame:
    return agg.method_share(_run(spark, source_dir).by_method)


def revenue_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    run = _run(spark, source_dir)
    return agg.revenue_reconciliation(run.fact, agg.revenue_by_state(run.settled_totals),
                                      agg.revenue_by_method(run.settled_totals),
                                      agg.state_method_cells(run.settled_totals))


def distinct_orders_by_method(spark: SparkSession, source_dir: str) -> DataFrame:
    run = _run(spark, source_dir)
    olf = run.order_method_level
    return (olf.filter(F.col("payment_type").isNotNull()).groupBy("payment_type")
            .agg(F.count_distinct("order_id").cast("bigint").alias("orders"),
                 F.sum("payments").cast("bigint").alias("transactions")))


def buyers_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    run = _run(spark, source_dir)
    olf = run.order_level
    return (olf.filter(F.col("customer_state").isNotNull()).groupBy("customer_state")
            .agg(F.count_distinct("customer_unique_id").cast("bigint").alias("buyers"),
                 F.count_distinct("order_id").cast("bigint").alias("orders"),
                 F.sum("payments").cast("bigint").alias("transactions")))


def approx_distinct_buyers_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    run = _run(spark, source_dir)
    olf = run.order_level
    return (olf.filter(F.col("customer_state").isNotNull()).groupBy("customer_state")
            .agg(F.approx_count_distinct("customer_unique_id", 0.01).cast("bigint")
                 .alias("buyers_estimate")))


def approx_distinct_orders_by_method(spark: SparkSession, source_dir: str) -> DataFrame:
    run = _run(spark, source_dir)
    olf = run.order_method_level
    return (olf.filter(F.col("payment_type").isNotNull()).groupBy("payment_type")
            .agg(F.approx_count_distinct("order_id", 0.01).cast("bigint").alias("orders_estimate")))


def approx_payment_value_quantiles_by_method(spark: SparkSession, source_dir: str) -> DataFrame:
    fact = _run(spark, source_dir).fact
    q = F.percentile_approx("payment_value", [0.5, 0.9, 0.99], 10000)
    return (fact.filter(F.col("payment_type").isNotNull()).groupBy("payment_type")
            .agg(q.alias("q"))
            .select("payment_type", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99")))


# ------------------------------------------------------------ rankings, findings

def states_ranked(spark: SparkSession, source_dir: str) -> DataFrame:
    return _run(spark, source_dir).states_ranked


def methods_ranked(spark: SparkSession, source_dir: str) -> DataFrame:
    return _run(spark, source_dir).methods_ranked


def credit_card_dominance(spark: SparkSession, source_dir: str) -> DataFrame:
    run = _run(spark, source_dir)
    return agg.credit_card_dominance(run.totals, run.states_ranked)


# ------------------------------------------------------------ presentation


# ------------------------------------------------------------ runs and publishing
#
# These jobs write below a fresh folder in the cluster-shared location named
# by spark.checkpoint.dir and return what they read back from it.

def clean_and_validate(spark: SparkSession, source_dir: str) -> DataFrame:
    out = new_run_dir(spark, "clean_and_validate")
    result = runs.clean_and_validate(_run(spark, source_dir), f"{out}/quarantine/rejected_payments")
    return spark.createDataFrame(result.as_rows(), "table string, rows_read bigint, rows_kept bigint")


def analyze_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Builds and publishes the four reports, then returns the payment fact."""
    run = _run(spark, source_dir)
    runs.clean_and_validate(run)
    runs.publish_reports(spark, runs.report_frames(run), new_run_dir(spark, "analyze_payments"))
    return run.fact


def publish_report_csv(spark: SparkSession, source_dir: str) -> DataFrame:
    out = new_run_dir(spark, "publish_report_csv")
    frames = runs.report_frames(_run(spark, source_dir))
    runs.publish_reports(spark, frames, out, tables=False)
    parts = [publish.read_csv(spark, f"{out}/csv/{name}", df.schema)
             .agg(F.count(F.lit(1)).cast("bigint").alias("rows_written"))
             .select(F.lit(name).alias("report"), "rows_written") for name, df in frames.items()]
    return _union(parts)


def publish_report_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    out = new_run_dir(spark, "publish_report_tables")
    frames = runs.report_frames(_run(spark, source_dir))
    runs.publish_reports(spark, frames, out, csv=False)
    parts = [spark.table(name).agg(F.count(F.lit(1)).cast("bigint").alias("rows_stored"))
             .select(F.lit(name).alias("report"), "rows_stored") for name in frames]
    return _union(parts)


def _published_store(spark: SparkSession, source_dir: str, purpose: str, methods=None):
    out = new_run_dir(spark, purpose)
    runs.publish_reports(spark, runs.report_frames(_run(spark, source_dir), methods), out, csv=False)
    return publish.ReportStore(spark, f"{out}/tables")


def table_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stores the reports, then queries the stored method report with SQL."""
    return runs.query_stored_method_report(spark, _published_store(spark, source_dir, "table_query"))


def method_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    store = _published_store(spark, source_dir, "method_audit")
    return runs.method_audit_from(store.table(runs.AUDIT_TABLE), spark)


def stored_vs_computed_check(spark: SparkSession, source_dir: str) -> DataFrame:
    store = _published_store(spark, source_dir, "stored_vs_computed_check", agg.KNOWN_METHODS)
    return runs.stored_vs_computed(spark, store, _run(spark, source_dir))


def payments_analysis_run(spark: SparkSession, source_dir: str) -> DataFrame:
    _, audit = runs.run_analysis(spark, source_dir, new_run_dir(spark, "payments_analysis_run"))
    return audit


def publish_once(spark: SparkSession, source_dir: str) -> DataFrame:
    action, _ = runs.run_analysis(spark, source_dir, new_run_dir(spark, "publish_once"), "skip")
    return spark.createDataFrame([(action,)], "action string")


def republish_overwrite(spark: SparkSession, source_dir: str) -> DataFrame:
    action, _ = runs.run_analysis(spark, source_dir, new_run_dir(spark, "republish_overwrite"),
                                  "overwrite")
    return spark.createDataFrame([(action,)], "action string")


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ------------------------------------------------------------ streaming
#
# Each job streams the landed file(s) to exhaustion (availableNow), with its
# checkpoint and sink in a fresh shared folder, and returns the sink's content.

def _stream_dirs(spark: SparkSession, purpose: str) -> tuple[str, str, str]:
    base = new_run_dir(spark, purpose)
    return f"{base}/sink", f"{base}/checkpoint", base


def _landed_stream(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return jobs.read_stream(spark, tables.table_path(source_dir, name), name, jobs.FILES_PER_BATCH)


def stream_valid_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    sink, checkpoint, _ = _stream_dirs(spark, "stream_valid_payments")
    payments = _landed_stream(spark, source_dir, tables.PAYMENTS)
    jobs.valid_payments_stream(payments, f"{sink}/clean", f"{sink}/quarantine", checkpoint).awaitTermination()
    return jobs.read_batches(spark, f"{sink}/clean", payments.columns)


def _fact_stream(spark: SparkSession, source_dir: str, base: str) -> DataFrame:
    run = _run(spark, source_dir)
    lookup = jobs.write_lookup(run.inputs.payments, run.inputs.orders, run.inputs.customers, f"{base}/lookup")
    return jobs.fact_stream(_landed_stream(spark, source_dir, tables.PAYMENTS), lookup, run.rate)


def stream_payments_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    sink, checkpoint, base = _stream_dirs(spark, "stream_payments_fact")
    jobs.append_to_files(_fact_stream(spark, source_dir, base), sink, checkpoint).awaitTermination()
    return spark.read.parquet(sink)


def stream_payments_and_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """The payment fact built while payments and orders both arrive as streams."""
    sink, checkpoint, _ = _stream_dirs(spark, "stream_payments_and_orders")
    run = _run(spark, source_dir)
    two_streams.fact_of_two_streams(
        _landed_stream(spark, source_dir, tables.PAYMENTS), _landed_stream(spark, source_dir, tables.ORDERS),
        run.inputs.customers, run.rate, sink, checkpoint, landed=run.inputs.payments).awaitTermination()
    return jobs.read_batches(spark, sink, facts.FACT_COLUMNS)


def stream_revenue_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    sink, checkpoint, base = _stream_dirs(spark, "stream_revenue_by_state")
    report = jobs.revenue_by_key_stream(_fact_stream(spark, source_dir, base), "customer_state")
    jobs.replace_result(report, sink, checkpoint).awaitTermination()
    return spark.read.parquet(sink)


def stream_revenue_by_method(spark: SparkSession, source_dir: str) -> DataFrame:
    sink, checkpoint, base = _stream_dirs(spark, "stream_revenue_by_method")
    report = jobs.revenue_by_key_stream(_fact_stream(spark, source_dir, base), "payment_type")
    jobs.replace_result(report, sink, checkpoint).awaitTermination()
    return spark.read.parquet(sink)


def stream_critical_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    sink, checkpoint, base = _stream_dirs(spark, "stream_critical_orders")
    run = _run(spark, source_dir)
    critical = run.active.filter(F.col("order_status").isin(*quality.CRITICAL_STATUSES))
    lookup = jobs.write_lookup(run.inputs.payments, critical, run.inputs.customers, f"{base}/lookup")
    report = jobs.critical_orders_stream(_landed_stream(spark, source_dir, tables.PAYMENTS), lookup, run.rate)
    jobs.append_to_files(report, sink, checkpoint).awaitTermination()
    return spark.read.parquet(sink)


def stream_fx_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    sink, checkpoint, _ = _stream_dirs(spark, "stream_fx_rate")
    fx = _landed_stream(spark, source_dir, tables.FX_RESPONSES)
    jobs.replace_result(jobs.fx_rate_stream(fx), sink, checkpoint).awaitTermination()
    return spark.read.parquet(sink)


def stream_contract_monitor(spark: SparkSession, source_dir: str) -> DataFrame:
    sink, checkpoint, _ = _stream_dirs(spark, "stream_contract_monitor")
    payments = _landed_stream(spark, source_dir, tables.PAYMENTS)
    jobs.replace_result(jobs.contract_monitor_stream(payments), sink, checkpoint).awaitTermination()
    return spark.read.parquet(sink).select(
        "rule", F.col("violations").cast("bigint"), (F.col("violations") == 0).alias("passed"))


# ------------------------------------------------------------ landed CSV lines

def csv_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Parses landed payment CSV lines; unparsable lines go to a quarantine folder."""
    lines = tables.read_table(spark, source_dir, tables.CSV_LINES)
    return landed_csv.store_checked(landed_csv.check_payment_lines(lines), new_run_dir(spark, "csv_scan"))[0]


def customer_csv_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Parses landed customer CSV lines; lines with the wrong field count are quarantined."""
    lines = tables.read_table(spark, source_dir, tables.CSV_LINES)
    return landed_csv.store_checked(landed_csv.check_customer_lines(lines),
                                    new_run_dir(spark, "customer_csv_scan"))[0]


# ------------------------------------------------------------ further payments reports

def revenue_by_region(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue per macro region (Norte, Nordeste, Centro-Oeste, Sudeste, Sul)."""
    run = _run(spark, source_dir)
    return agg.revenue_by_region(run.totals, run.state_codes)


def repeated_payment_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payments landed more than once, and the amount their copies add."""
    return quality.repeated_payment_rows(_run(spark, source_dir).inputs.payments)


def landing_lag_by_method(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per method, payments landing more than 30 days after the purchase, and the longest lag."""
    run = _run(spark, source_dir)
    return facts.landing_lag_by_method(run.valid, run.active)


def method_revenue_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue per purchase month and payment method, to follow seasonal peaks."""
    run = _run(spark, source_dir)
    return facts.method_revenue_by_month(run.valid, run.active, run.inputs.customers, run.rate)


def delivery_delay_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivered orders per state, mean days from purchase to delivery, and late deliveries."""
    run = _run(spark, source_dir)
    return facts.delivery_delay_by_state(run.active, run.inputs.customers)


def deduplicated_revenue_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue by state counting a payment landed more than once only once."""
    run = _run(spark, source_dir)
    once = quality.valid_payments(quality.first_landings(run.inputs.payments))
    totals = facts.state_method_totals(once, run.active, run.inputs.customers, run.rate)
    return agg.revenue_by_state(totals)


def installments_profile_by_method(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per payment method: mean and largest installment count and the revenue share paid in installments."""
    run = _run(spark, source_dir)
    return facts.installments_profile_by_method(run.valid, run.active, run.inputs.customers, run.rate)


def payment_file_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per landed payment CSV file: lines that do not parse, and parsed payments valid or rejected."""
    return landed_csv.payment_file_quality(tables.read_table(spark, source_dir, tables.CSV_LINES))


def state_code_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mis-cased or padded state codes and the share of their state's revenue they split off."""
    run = _run(spark, source_dir)
    return agg.state_code_variants(run.settled_totals, run.state_codes)


def large_payments_by_method(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per payment method: payments of at least 10,000 BRL and their share of the method's revenue."""
    run = _run(spark, source_dir)
    return facts.large_payments_by_method(run.valid, run.active, run.inputs.customers, run.rate)


def fx_daily_quotes(spark: SparkSession, source_dir: str) -> DataFrame:
    """One USD to CLP quote per calendar day, from the whole series of every landed response."""
    return currency.fx_daily_quotes(_run(spark, source_dir).inputs.fx_responses)


def revenue_at_daily_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly revenue at the rate of each purchase day, next to the figures at the run's single rate."""
    run = _run(spark, source_dir)
    daily = facts.revenue_by_day(run.valid, run.active, run.inputs.customers)
    return currency.revenue_at_daily_rates(daily, currency.fx_daily_quotes(run.inputs.fx_responses), run.rate)


def profile_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """Missing, distinct and most frequent values of every column of the three landed sources."""
    inputs = _run(spark, source_dir).inputs
    return _union([profile.profile_columns(name, df) for name, df in (
        (tables.PAYMENTS, inputs.payments), (tables.ORDERS, inputs.orders), (tables.CUSTOMERS, inputs.customers))])


def payment_value_outliers_by_method(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payments of more than ten times their own method's median amount, and their share of revenue."""
    ensure_checkpoint_dir(spark)
    return distribution.outliers_by_method(_run(spark, source_dir).fact)


def revenue_concentration_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """How far each state's revenue depends on few buyers."""
    ensure_checkpoint_dir(spark)
    return distribution.revenue_concentration(_run(spark, source_dir).order_level)


def buyer_cohorts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Buyers by the month of their first purchase: how many buy again later, and what they spend."""
    return buyers.buyer_cohorts(_run(spark, source_dir).order_level)


def payment_method_combinations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which payment methods are combined within one order, how often, and what those orders bring in."""
    run = _run(spark, source_dir)
    return buyers.payment_method_combinations(run.valid, run.active, run.inputs.customers)


def incremental_fact_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """The stored fact after runs at two dates and one that takes everything landed since."""
    run = _run(spark, source_dir)
    store = incremental.FactStore(spark, new_run_dir(spark, "incremental_fact_load"))
    for until in (dt.datetime(2025, 6, 1, tzinfo=dt.timezone.utc), dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc), None):
        store.load(run.inputs.payments, run.inputs.orders, run.inputs.customers, until)
    return store.runs()


def revenue_corrections_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """What later payments, orders and cancellations changed in the state revenue published at the start of 2026.

    At publication no cancellation was known, so every order placed until then counted.
    """
    run = _run(spark, source_dir)
    customers = run.inputs.customers
    published_at = F.lit(dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc))
    early, late = (run.valid.filter(rows) for rows in (
        F.col("loaded_at") < published_at, F.col("loaded_at").isNull() | (F.col("loaded_at") >= published_at)))
    known = F.coalesce(F.col("order_purchase_timestamp") < published_at, F.lit(False))
    store = corrections.PublishedRevenue(spark, new_run_dir(spark, "revenue_corrections"))
    store.publish(early, run.inputs.orders.filter(known), customers)
    store.remove("cancellations", early, run.inputs.orders.filter(known & (F.col("order_status") == "canceled")), customers)
    store.add("orders", early, run.active.filter(~known), customers)
    store.add("payments", late, run.active, customers)
    return store.report()


def unusual_revenue_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every day's revenue against the median of the four weeks before, to find sales peaks and bulk orders."""
    ensure_checkpoint_dir(spark)
    run = _run(spark, source_dir)
    return daily.unusual_days(facts.revenue_by_day(run.valid, run.active, run.inputs.customers).checkpoint())


def purchase_sessions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Purchases that a buyer makes within a day of one another, since marketplaces split a basket into orders."""
    return buyers.purchase_sessions(_run(spark, source_dir).order_level)


def buyers_for_any_period(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct buyers of every range of months, from one small stored summary per month."""
    path = f"{new_run_dir(spark, 'monthly_buyers')}/summaries"
    buyers.monthly_buyers(_run(spark, source_dir).order_level).write.parquet(path)
    return buyers.buyers_for_any_period(spark.read.parquet(path))


def installment_cash_flow(spark: SparkSession, source_dir: str) -> DataFrame:
    """In which months the revenue comes in when payments are collected in monthly installments."""
    run = _run(spark, source_dir)
    return cash_flow.installment_cash_flow(run.valid, run.active, run.inputs.customers, run.rate)


def revenue_by_city(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue per city, with its spellings and misspellings counted together."""
    ensure_checkpoint_dir(spark)
    run = _run(spark, source_dir)
    return cities.revenue_by_city(run.valid, run.active, run.inputs.customers)
