"""Laws between queries, and results that do not depend on partitioning."""

from datetime import datetime, timezone

import duckdb
import pytest
from pyspark.sql import functions as F

from paylens.operators import aggregates as agg
from paylens.operators import facts, quality
from paylens.operators.profile import profile_columns
from paylens.plans import queries
from paylens.plans.context import PaymentsRun
from paylens.plans.incremental import OVERLAP, FactStore
from tests.compare import same_rows


@pytest.fixture(scope="module")
def run(spark, sf_small):
    return PaymentsRun(spark, sf_small)


def test_valid_plus_rejected_is_input(run):
    payments = run.inputs.payments
    assert run.valid.count() + quality.rejected_payments(payments).count() == payments.count()
    reasons = quality.rejection_reasons(payments).groupBy().sum("rows").first()[0]
    assert reasons == quality.rejected_payments(payments).count()


def test_fact_rows_are_joined_payments(run):
    joined = run.joined
    lost = facts.unmatched_payments(run.valid, run.inputs.orders)
    kept_once = joined.select("order_id", "payment_sequential", "payment_type", "payment_installments",
                              "payment_value").distinct().count()
    distinct_valid = run.valid.select("order_id", "payment_sequential", "payment_type",
                                      "payment_installments", "payment_value").distinct().count()
    distinct_lost = lost.select("order_id", "payment_sequential", "payment_type", "payment_installments",
                                "payment_value").distinct().count()
    assert kept_once + distinct_lost == distinct_valid


def test_fanout_explains_extra_fact_rows(run):
    fan = facts.customer_fanout(run.valid, run.active, run.inputs.customers)
    extra = fan.groupBy().sum("extra_fact_rows").first()[0] or 0
    deduped = run.inputs.customers.dropDuplicates(["customer_id"])
    once = facts.join_customers(run.joined, deduped).count()
    assert run.fact.count() - once == extra


def test_reports_reconcile_and_shares_sum_to_100(run):
    assert agg.revenue_reconciliation(run.fact, run.by_state, run.by_method,
                                      agg.state_method_cells(run.totals)).first()["consistent"]
    shares = [r["share"] for r in agg.method_share(run.by_method).collect()]
    assert abs(sum(shares) - 100) <= 0.005 * len(shares)
    buyers = queries.buyers_by_state(run.spark, run.source_dir).collect()
    assert all(r["buyers"] <= r["orders"] <= r["transactions"] for r in buyers)


def test_approximations_within_stated_error(spark, sf_small):
    exact = {r["customer_state"]: r["buyers"] for r in queries.buyers_by_state(spark, sf_small).collect()}
    approx = {r["customer_state"]: r["buyers_estimate"]
              for r in queries.approx_distinct_buyers_by_state(spark, sf_small).collect()}
    assert exact.keys() == approx.keys()
    for state, n in exact.items():
        assert abs(approx[state] - n) <= (0.05 * n if n >= 1000 else 50)
    fact = PaymentsRun(spark, sf_small).fact.filter("payment_type IS NOT NULL").collect()
    quantiles = queries.approx_payment_value_quantiles_by_method(spark, sf_small).collect()
    for row in quantiles:
        values = sorted(r["payment_value"] for r in fact if r["payment_type"] == row["payment_type"])
        n = len(values)
        for q, v in ((0.5, row["p50"]), (0.9, row["p90"]), (0.99, row["p99"])):
            assert v in values
            assert sum(x <= v for x in values) >= (q - 0.01) * n
            assert sum(x >= v for x in values) >= (1 - q - 0.01) * n


@pytest.mark.parametrize("partitions", ["1", "13"])
def test_results_do_not_depend_on_partition_count(spark, sf_small, partitions):
    base = {name: getattr(queries, name)(spark, sf_small).collect()
            for name in ("revenue_by_state", "critical_orders", "state_method_cells")}
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        for name, rows in base.items():
            ok, why = same_rows(getattr(queries, name)(spark, sf_small).collect(), rows)
            assert ok, (name, why)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "4")


def test_discovered_matrix_holds_exactly_the_cells(spark, sf_small):
    matrix = queries.state_method_matrix(spark, sf_small)
    cells = queries.state_method_cells(spark, sf_small).collect()
    methods = sorted({r["payment_type"] for r in cells})
    assert matrix.columns[1:] == agg.column_names(methods)
    flattened = [(r["customer_state"], m, r[i + 1]) for r in matrix.collect() for i, m in enumerate(methods)]
    ok, why = same_rows(flattened, cells)
    assert ok, why


def test_published_csv_rows_match_reports(spark, sf_small):
    written = {r["report"]: r["rows_written"] for r in queries.publish_report_csv(spark, sf_small).collect()}
    stored = {r["report"]: r["rows_stored"] for r in queries.publish_report_tables(spark, sf_small).collect()}
    run = PaymentsRun(spark, sf_small)
    expected = {"revenue_by_state": run.by_state.count(), "revenue_by_method": run.by_method.count(),
                "state_method_matrix": agg.state_method_matrix(run.totals, agg.KNOWN_METHODS).count(),
                "critical_orders": run.critical_orders().count()}
    assert written == expected and stored == expected


@pytest.mark.parametrize("zone", ["America/Santiago", "Asia/Tokyo"])
def test_calendar_fields_do_not_follow_the_session_time_zone(spark, sf_small, zone):
    base = {name: getattr(queries, name)(spark, sf_small).collect()
            for name in ("method_revenue_by_month", "delivery_delay_by_state")}
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        for name, rows in base.items():
            ok, why = same_rows(getattr(queries, name)(spark, sf_small).collect(), rows)
            assert ok, (name, why)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_stored_fact_does_not_depend_on_the_run_times(spark, sf_small, tmp_path):
    run = PaymentsRun(spark, sf_small)
    inputs = (run.inputs.payments, run.inputs.orders, run.inputs.customers)
    store = FactStore(spark, str(tmp_path / "fact"))
    for until in (datetime(2025, 3, 7, tzinfo=timezone.utc), datetime(2025, 3, 7, tzinfo=timezone.utc), None, None):
        store.load(*inputs, until)
    ok, why = same_rows(store.fact().collect(), run.fact.drop("payment_value_clp").collect())
    assert ok, why
    rows = {r["run"]: r for r in store.runs().collect()}
    assert [rows[n]["fact_rows_added"] for n in (2, 4)] == [0, 0]


def test_stored_fact_takes_rows_without_a_landing_time_once(spark, sf_small, tmp_path):
    run = PaymentsRun(spark, sf_small)

    def undated(df, one_in):
        return df.withColumn("loaded_at", F.when(F.crc32("order_id") % one_in > 0, F.col("loaded_at")))

    payments, orders = undated(run.inputs.payments, 5), undated(run.inputs.orders, 7)
    early = payments.filter("loaded_at is not null or crc32(order_id) % 2 = 0")
    store = FactStore(spark, str(tmp_path / "fact"))
    for landed, until in ((early, datetime(2025, 3, 7, tzinfo=timezone.utc)), (early, None), (payments, None), (payments, None)):
        store.load(landed, orders, run.inputs.customers, until)
    ok, why = same_rows(store.fact().collect(), run.fact.drop("payment_value_clp").collect())
    assert ok, why
    taken = {r["run"]: r["payments_taken"] for r in store.runs().collect()}
    assert taken[3] == payments.count() - early.count() > 0 and taken[4] == 0
    assert taken[1] + taken[2] == early.count()


def test_stored_fact_takes_rows_that_appear_late_once(spark, sf_small, tmp_path):
    run = PaymentsRun(spark, sf_small)
    end = datetime(2025, 3, 7, tzinfo=timezone.utc)
    store = FactStore(spark, str(tmp_path / "fact"))
    assert store.fact().count() == store.runs().count() == 0
    # A third of the payments of the last days before the first run appear only after it.
    late = (F.col("loaded_at") < F.lit(end)) & (F.col("loaded_at") >= F.lit(end - OVERLAP)) & (F.crc32("order_id") % 3 == 0)
    early = run.inputs.payments.filter(~F.coalesce(late, F.lit(False)))
    for payments, until in ((early, end), (run.inputs.payments, end), (run.inputs.payments, None), (run.inputs.payments, None)):
        store.load(payments, run.inputs.orders, run.inputs.customers, until)
    ok, why = same_rows(store.fact().collect(), run.fact.drop("payment_value_clp").collect())
    assert ok, why
    taken = {r["run"]: r["payments_taken"] for r in store.runs().collect()}
    assert taken[2] == run.inputs.payments.filter(late).count() > 0 and taken[4] == 0


def test_each_load_reads_its_input_once(spark, tmp_path):
    read = spark.sparkContext.accumulator(0)

    @F.udf("timestamp")
    def counted(landed):
        read.add(1)
        return landed

    at = datetime(2025, 3, 7, tzinfo=timezone.utc)
    payments = spark.createDataFrame([("a", 1, "boleto", 1, 2.5, at), ("a", 1, "boleto", 1, 2.5, at), ("b", 1, None, 0, None, None)],
                                     "order_id string, payment_sequential long, payment_type string, payment_installments long, "
                                     "payment_value double, loaded_at timestamp")
    orders = spark.createDataFrame([("a", "c", "shipped", at)], "order_id string, customer_id string, order_status string, loaded_at timestamp")
    customers = spark.createDataFrame([("c", "SP")], "customer_id string, customer_state string")
    watched = payments.withColumn("loaded_at", counted.asNondeterministic()("loaded_at"))
    store = FactStore(spark, str(tmp_path / "fact"))
    store.load(payments.limit(0), orders.limit(0), customers)
    for loads in (1, 2):
        store.load(watched, orders, customers)
        assert read.value == 3 * loads
    rows = [tuple(r)[1:6] for r in store.runs().orderBy("run").collect()]
    assert rows == [(0, 0, 0, 0, 0), (3, 1, 2, 0, 2), (0, 0, 0, 0, 2)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_profile_matches_plain_counts(spark, data_dir, folder):
    found = {(r["table_name"], r["column_name"]): tuple(r)[2:]
             for r in queries.profile_sources(spark, f"{data_dir}/{folder}").collect()}
    con = duckdb.connect()
    for table, column in found:
        source = f"read_parquet('{data_dir}/{folder}/{table}.parquet')"
        value = f"CASE WHEN {column} = 0 THEN 0 ELSE {column} END" if column == "payment_value" else column
        expected = con.execute(
            f"SELECT SUM(n), COALESCE(SUM(n) FILTER (WHERE v IS NULL), 0), COUNT(v), COALESCE(MAX(n) FILTER (WHERE v IS NOT NULL), 0) "
            f"FROM (SELECT {value} AS v, COUNT(*) AS n FROM {source} GROUP BY 1)").fetchone()
        assert found[table, column] == expected, (table, column)


def test_profile_of_an_empty_table(spark):
    empty = spark.createDataFrame([], "a string, b double")
    assert {tuple(r) for r in profile_columns("t", empty).collect()} == {("t", "a", 0, 0, 0, 0), ("t", "b", 0, 0, 0, 0)}
