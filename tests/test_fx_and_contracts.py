"""Exchange-rate payload cases and contract failures."""

import datetime as dt

import pytest

from paylens.operators import currency, quality
from paylens.plans import run as runs
from tests.edge_data import FX_SCHEMA, edge_run

# Made-up service responses: each body is one landed reply of the quote service.
PAYLOADS = [
    ('{"serie":[{"valor":921.70},{"valor":950.0}]}', 921.7 * 0.19, "quote"),
    ('{"serie":[{"valor":900}]}', 900 * 0.19, "quote"),
    ('{"serie":[{"valor":0}]}', 0.0, "quote"),
    ('{"serie":[{"valor":null},{"valor":900}]}', 180.0, "bad_first_quote"),
    ('{"serie":[{"valor":"921.7"}]}', 180.0, "bad_first_quote"),
    ('{"serie":[{"valor":true}]}', 180.0, "bad_first_quote"),
    ('{"serie":[7]}', 180.0, "bad_first_quote"),
    ('{"serie":[]}', 180.0, "empty_serie"),
    ('{"serie":"[1]"}', 180.0, "no_serie"),
    ("{}", 180.0, "no_serie"),
    ("<html>", 180.0, "not_json"),
    ('{"serie":[{"valor":921.7}', 180.0, "not_json"),
    ("[1, 2]", 180.0, "not_json"),
    (None, 180.0, "not_json"),
]


def fx_frame(spark, rows):
    base = dt.datetime(2026, 1, 1)
    data = [(i, base + dt.timedelta(hours=i), "https://quotes.invalid/usd", status, body)
            for i, (status, body) in enumerate(rows)]
    return spark.createDataFrame(data, FX_SCHEMA)


def test_payload_cases(spark):
    fx = fx_frame(spark, [(200, body) for body, _, _ in PAYLOADS])
    rates = {r["response_id"]: r for r in currency.fx_fallback_rate(fx).collect()}
    outcomes = {}
    for r in currency.fx_payload_quality(fx).collect():
        outcomes[r["outcome"]] = r["responses"]
    for i, (_, rate, _) in enumerate(PAYLOADS):
        assert rates[i]["rate"] == pytest.approx(rate), PAYLOADS[i]
        assert rates[i]["used_fallback"] == (PAYLOADS[i][2] != "quote")
    expected = {}
    for _, _, outcome in PAYLOADS:
        expected[outcome] = expected.get(outcome, 0) + 1
    assert outcomes == expected


def test_status_outcomes_and_latest_response(spark):
    good = '{"serie":[{"valor":900}]}'
    fx = fx_frame(spark, [(200, good), (None, good), (502, good), (200, '{"serie":[]}')])
    outcomes = {r["outcome"]: r["responses"] for r in currency.fx_payload_quality(fx).collect()}
    assert outcomes == {"quote": 1, "no_response": 1, "http_error": 1, "empty_serie": 1}
    # Only the latest response counts, even when earlier ones had quotes.
    run_rate = currency.fx_rate_for_run(fx).first()
    assert (run_rate["response_id"], run_rate["rate"], run_rate["used_fallback"]) == (3, 180.0, True)
    latest_good = currency.fx_rate_for_run(fx.filter("response_id = 0")).first()
    assert latest_good["rate"] == pytest.approx(171.0)


def test_no_responses_gives_fallback(spark):
    row = currency.fx_rate_for_run(spark.createDataFrame([], FX_SCHEMA)).collect()
    assert len(row) == 1
    assert row[0]["response_id"] is None and row[0]["rate"] == 180.0 and row[0]["used_fallback"]


def test_copies_of_a_response_count_once(spark):
    good = '{"serie":[{"valor":900}]}'
    fx = fx_frame(spark, [(200, good)])
    fx = fx.unionByName(fx)
    assert currency.fx_first_quote(fx).count() == 1
    assert currency.fx_payload_quality(fx).first()["responses"] == 1


def test_clean_and_validate_passes_on_edge_data(spark):
    result = runs.clean_and_validate(edge_run(spark))
    assert result.as_rows() == [("payments", 16, 11), ("orders", 6, 5)]


def test_missing_column_fails_first(spark):
    run = edge_run(spark)
    run.inputs = run.inputs.replace(payments=run.inputs.payments.drop("payment_type"))
    with pytest.raises(quality.ContractViolation, match="payment_columns"):
        runs.clean_and_validate(run)


def test_text_amount_fails_numeric_rule(spark):
    run = edge_run(spark)
    payments = run.inputs.payments.withColumn("payment_value", run.inputs.payments["payment_value"].cast("string"))
    report = {r["rule"]: r["violations"] for r in quality.payment_contract_report(payments).collect()}
    assert report["numeric_amount"] == 1
    run.inputs = run.inputs.replace(payments=payments)
    with pytest.raises(quality.ContractViolation, match="numeric_amount"):
        runs.clean_and_validate(run)


def test_repeated_order_ids(spark):
    schema = "order_id string, customer_id string, order_status string"
    two_live = spark.createDataFrame([("a", "c", "delivered"), ("a", "c", "shipped")], schema)
    live_and_canceled = spark.createDataFrame([("a", "c", "delivered"), ("a", "c", "canceled")], schema)
    two_nulls = spark.createDataFrame([(None, "c", "delivered"), (None, "d", "delivered")], schema)
    assert quality.check_unique_order_id(two_live).first()["violations"] == 1
    assert quality.check_unique_order_id(two_nulls).first()["violations"] == 1
    assert quality.check_unique_order_id(quality.active_orders(live_and_canceled)).first()["passed"]
    run = edge_run(spark)
    run.inputs = run.inputs.replace(orders=two_live)
    with pytest.raises(quality.ContractViolation, match="unique_order_id"):
        runs.clean_and_validate(run)


def test_null_status_and_case_variants_are_kept(spark):
    schema = "order_id string, customer_id string, order_status string"
    orders = spark.createDataFrame([("a", "c", None), ("b", "c", "Canceled"), ("c", "c", " canceled"),
                                    ("d", "c", "canceled")], schema)
    assert sorted(r["order_id"] for r in quality.active_orders(orders).collect()) == ["a", "b", "c"]


def test_nan_and_infinite_amounts_are_rejected(spark):
    schema = "order_id string, payment_type string, payment_installments bigint, payment_value double"
    payments = spark.createDataFrame([("a", "x", 1, float("nan")), ("b", "x", 1, float("inf")),
                                      ("c", "x", 1, float("-inf")), ("d", "x", 1, 1e300)], schema)
    assert [r["order_id"] for r in quality.valid_payments(payments).collect()] == ["d"]
    reasons = {r["reason"]: r["rows"] for r in quality.rejection_reasons(payments).collect()}
    assert reasons == {"amount_missing": 1, "amount_not_finite": 2}
    checks = {r["rule"]: r["violations"] for r in quality.payment_contract_report(payments).collect()}
    assert checks["non_negative_amount"] == 2
