"""Streaming jobs end equal to the batch queries, across batches and restarts."""

import tempfile

import pytest

from paylens.operators import quality
from paylens.operators.currency import fx_rate_for_run
from paylens.plans.context import PaymentsRun
from paylens.streaming import jobs, two_streams
from paylens.sources.tables import FX_RESPONSES, ORDERS, PAYMENTS
from tests.compare import same_rows


@pytest.fixture(scope="module")
def landing(spark, sf_small):
    """The payments split into eight landed files, by landing time, plus the first half alone."""
    root = tempfile.mkdtemp(prefix="paylens-landing-")
    payments = spark.read.parquet(f"{sf_small}/order_payments.parquet")
    ordered = payments.repartitionByRange(8, "loaded_at")
    ordered.write.parquet(f"{root}/all")
    files = sorted(r["path"] for r in spark.read.format("binaryFile").load(f"{root}/all").select("path").collect()
                   if r["path"].endswith(".parquet"))
    return root, files


def lookup(run):
    """Stored anew for every start of a stream, with the bulk order treated as heavy; the catalog stays as it is."""
    before = run.spark.catalog.listTables()
    found = jobs.write_lookup(run.inputs.payments, run.inputs.orders, run.inputs.customers, f"{tempfile.mkdtemp()}/lookup")
    assert found.heavy and run.spark.catalog.listTables() == before
    return found


def stream_in_two_parts(spark, landing, start, check):
    """Land four files, run to exhaustion, land the rest, restart from the checkpoint."""
    _, files = landing
    work = tempfile.mkdtemp(prefix="paylens-stream-")
    inbox = f"{work}/inbox"
    for i, f in enumerate(files):
        if i == 4:
            start(jobs.read_stream(spark, inbox, PAYMENTS, max_files_per_trigger=1), work).awaitTermination()
        spark.read.parquet(f).write.mode("overwrite").parquet(f"{inbox}/part={i}")
    start(jobs.read_stream(spark, inbox, PAYMENTS, max_files_per_trigger=1), work).awaitTermination()
    check(work)


def test_valid_payments_stream(spark, sf_small, landing):
    def start(stream, work):
        return jobs.valid_payments_stream(stream.drop("part"), f"{work}/clean", f"{work}/quarantine",
                                          f"{work}/checkpoint")

    def check(work):
        payments = spark.read.parquet(f"{sf_small}/order_payments.parquet")
        cols = payments.columns
        clean = jobs.read_batches(spark, f"{work}/clean", cols)
        bad = jobs.read_batches(spark, f"{work}/quarantine", cols)
        ok, why = same_rows(clean.collect(), quality.valid_payments(payments).collect())
        assert ok, why
        ok, why = same_rows(bad.collect(), quality.rejected_payments(payments).collect())
        assert ok, why

    stream_in_two_parts(spark, landing, start, check)


def test_revenue_stream_with_restart(spark, sf_small, landing):
    run = PaymentsRun(spark, sf_small)

    def start(stream, work):
        fact = jobs.fact_stream(stream.drop("part"), lookup(run), run.rate)
        return jobs.replace_result(jobs.revenue_by_key_stream(fact, "customer_state"), f"{work}/sink",
                                   f"{work}/checkpoint")

    def check(work):
        ok, why = same_rows(spark.read.parquet(f"{work}/sink").collect(), run.by_state.collect())
        assert ok, why

    stream_in_two_parts(spark, landing, start, check)


def test_critical_orders_stream_with_restart(spark, sf_small, landing):
    run = PaymentsRun(spark, sf_small)

    def start(stream, work):
        report = jobs.critical_orders_stream(stream.drop("part"), lookup(run), run.rate)
        return jobs.append_to_files(report, f"{work}/sink", f"{work}/checkpoint")

    def check(work):
        ok, why = same_rows(spark.read.parquet(f"{work}/sink").collect(), run.critical_orders().collect())
        assert ok, why

    stream_in_two_parts(spark, landing, start, check)


@pytest.mark.parametrize("job", ["fact", "methods", "contracts"])
def test_further_streams_with_restart(spark, sf_small, landing, job):
    run = PaymentsRun(spark, sf_small)

    def start(stream, work):
        stream = stream.drop("part")
        sink, checkpoint = f"{work}/sink", f"{work}/checkpoint"
        if job == "contracts":
            return jobs.replace_result(jobs.contract_monitor_stream(stream), sink, checkpoint)
        fact = jobs.fact_stream(stream, lookup(run), run.rate)
        if job == "fact":
            return jobs.append_to_files(fact, sink, checkpoint)
        return jobs.replace_result(jobs.revenue_by_key_stream(fact, "payment_type"), sink, checkpoint)

    def check(work):
        expected = {"fact": lambda: run.fact, "methods": lambda: run.by_method,
                    "contracts": lambda: quality.payment_contract_report(run.inputs.payments).select("rule", "violations")
                    .filter("rule IN ('non_negative_amount', 'min_installments')")}[job]()
        ok, why = same_rows(spark.read.parquet(f"{work}/sink").collect(), expected.collect())
        assert ok, why

    stream_in_two_parts(spark, landing, start, check)


def test_rate_stream_with_restart(spark, sf_small):
    fx = spark.read.parquet(f"{sf_small}/fx_responses.parquet")
    work = tempfile.mkdtemp(prefix="paylens-stream-")
    for part in range(2):
        fx.filter(fx["response_id"] % 2 == part).write.parquet(f"{work}/inbox/part={part}")
        stream = jobs.read_stream(spark, f"{work}/inbox", FX_RESPONSES, max_files_per_trigger=1).drop("part")
        jobs.replace_result(jobs.fx_rate_stream(stream), f"{work}/sink", f"{work}/checkpoint").awaitTermination()
    ok, why = same_rows(spark.read.parquet(f"{work}/sink").collect(), fx_rate_for_run(fx).collect())
    assert ok, why


@pytest.mark.parametrize("first", [PAYMENTS, ORDERS])
def test_fact_of_two_streams_with_either_ahead(spark, odd_dir, tmp_path, first):
    run = PaymentsRun(spark, odd_dir)
    pieces = {PAYMENTS: run.inputs.payments.randomSplit([1.0, 1.0, 1.0], seed=4), ORDERS: run.inputs.orders.randomSplit([1.0, 1.0, 1.0], seed=5)}

    def land(name, number):
        pieces[name][number].coalesce(1).write.parquet(f"{tmp_path}/{name}/part={number}")

    def run_until_read():
        streams = [jobs.read_stream(spark, f"{tmp_path}/{name}", name, 1).drop("part") for name in (PAYMENTS, ORDERS)]
        two_streams.fact_of_two_streams(*streams, run.inputs.customers, run.rate, f"{tmp_path}/fact",
                                        f"{tmp_path}/checkpoint", parts=3).awaitTermination()

    second = ORDERS if first == PAYMENTS else PAYMENTS
    for name, number in ((first, 0), (first, 1), (second, 0)):
        land(name, number)
    run_until_read()
    land(second, 1)
    run_until_read()
    for name in (first, second):
        land(name, 2)
    run_until_read()
    run_until_read()
    ok, why = same_rows(jobs.read_batches(spark, f"{tmp_path}/fact", run.fact.columns).collect(), run.fact.collect())
    assert ok, why


def test_only_bulk_orders_wait_in_several_parts(spark, tmp_path):
    count, parts = 10_000, 8
    ids = spark.range(count).selectExpr("cast(id as string) order_id")
    orders = ids.selectExpr("order_id", "order_id customer_id", "'delivered' order_status")
    # Made-up payments: one per order, and as many again of order 0.
    payments = ids.unionByName(spark.range(count).selectExpr("'0' order_id")).selectExpr(
        "order_id", "monotonically_increasing_id() payment_sequential", "'boleto' payment_type", "1L payment_installments",
        "1.5D payment_value", "timestamp'2026-01-01' loaded_at")
    customers = ids.selectExpr("order_id customer_id", "'SP' customer_state")

    def run_until_read(landed):
        streams = [jobs.read_stream(spark, f"{tmp_path}/{name}", name) for name in (PAYMENTS, ORDERS)]
        query = two_streams.fact_of_two_streams(*streams, customers, 2.0, f"{tmp_path}/fact", f"{tmp_path}/checkpoint", parts, landed=landed)
        query.awaitTermination()
        return [p["stateOperators"][0]["numRowsTotal"] for p in query.recentProgress if p["stateOperators"]]

    payments.write.parquet(f"{tmp_path}/{PAYMENTS}")
    orders.filter("order_id < 5000").write.parquet(f"{tmp_path}/{ORDERS}")
    run_until_read(payments)
    # A later start keeps the bulk orders of the first, whatever has landed since.
    orders.filter("order_id >= 5000").write.mode("append").parquet(f"{tmp_path}/{ORDERS}")
    waiting = run_until_read(payments.limit(0))[-1]
    # No more than 1,000 orders can hold a thousandth of the payments each.
    assert waiting <= 3 * count + 1000 * (parts - 1)
    fact = jobs.read_batches(spark, f"{tmp_path}/fact", ["order_id", "payment_sequential"])
    assert fact.count() == fact.distinct().count() == 2 * count
