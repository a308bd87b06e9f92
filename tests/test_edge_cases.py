"""Hand-computed expectations on the edge data set."""

import pytest

from paylens.operators import aggregates as agg
from paylens.operators import currency, facts, quality
from paylens.operators.skew import heavy_keys, split_join
from tests.edge_data import edge_run


@pytest.fixture
def run(spark):
    return edge_run(spark)


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_cleaning_counts(run):
    assert run.valid.count() == 11
    rejected = quality.rejected_payments(run.inputs.payments)
    assert rejected.count() == 5
    assert "note" in run.valid.columns and "note" in rejected.columns
    reasons = dict(rows(quality.rejection_reasons(run.inputs.payments), "reason", "rows"))
    assert reasons == {"amount_not_positive": 2, "installments_below_one": 1,
                       "amount_missing": 1, "installments_missing": 1}


def test_contract_rules_on_raw_payments(run):
    report = {r["rule"]: (r["violations"], r["passed"])
              for r in quality.payment_contract_report(run.inputs.payments).collect()}
    assert report == {"payment_columns": (0, True), "numeric_amount": (0, True),
                      "non_negative_amount": (2, False), "min_installments": (2, False)}


def test_orders_and_joins(run):
    assert run.active.count() == 5
    assert rows(quality.order_retention(run.inputs.orders), "orders_read", "orders_kept",
                "orders_dropped") == [(6, 5, 1)]
    assert run.joined.count() == 9
    assert run.fact.count() == 8


def test_revenue_reports(run):
    assert rows(run.by_state, "customer_state", "revenue_brl", "revenue_clp", "transactions") == [
        ("RJ", 50.0, 9000.0, 3), ("SP", 125.0, 22500.0, 3), ("XX", 40.0, 7200.0, 1)]
    assert rows(run.by_method, "payment_type", "revenue_brl", "revenue_clp", "transactions") == [
        ("boleto", 60.0, 10800.0, 1), ("credit_card", 130.0, 23400.0, 2),
        ("debit_card", 40.0, 7200.0, 1), ("voucher", 40.0, 7200.0, 3)]


def test_matrix_discovered_and_given(run):
    found = agg.state_method_matrix(run.totals)
    assert found.columns == ["customer_state", "credit_card", "debit_card", "voucher"]
    assert rows(found, *found.columns) == [("RJ", 5400.0, 0.0, 3600.0), ("SP", 18000.0, 0.0, 3600.0),
                                           ("XX", 0.0, 7200.0, 0.0)]
    given = agg.state_method_matrix(run.totals, agg.KNOWN_METHODS)
    assert given.columns == ["customer_state", "boleto", "credit_card", "debit_card", "voucher"]
    assert rows(given, *given.columns) == [("RJ", 0.0, 5400.0, 0.0, 3600.0),
                                           ("SP", 0.0, 18000.0, 0.0, 3600.0),
                                           ("XX", 0.0, 0.0, 7200.0, 0.0)]
    assert agg.state_method_cells(run.totals).count() == 9


def test_critical_orders(run):
    assert agg.critical_payments(run.critical_fact()).count() == 3
    assert rows(run.critical_orders(), "order_id", "payment_value") == [("o3", 10.0), ("o3", 30.0)]
    documented = agg.critical_orders(run.critical_fact(orders=run.inputs.orders))
    assert rows(documented, "order_id", "payment_value") == [("o2", 50.0), ("o3", 10.0), ("o3", 30.0)]


def test_reconciliation_explains_gaps(run):
    r = agg.revenue_reconciliation(run.fact, run.by_state, run.by_method, agg.state_method_cells(run.totals)).first()
    assert r["consistent"] is True
    assert r["null_state_clp"] == 60.0 * 180 and r["state_null_method_clp"] == 5.0 * 180


def test_unmatched_and_fanout(spark, run):
    lost = dict(rows(facts.unmatched_payments(run.valid, run.inputs.orders), "order_id", "reason"))
    assert lost == {"o2": "canceled_order", "o9": "unknown_order"}
    lost_c = rows(facts.unmatched_customers(run.joined, run.inputs.customers), "order_id", "reason")
    assert lost_c == [("o6", "unknown_customer")]
    doubled = run.inputs.customers.unionByName(run.inputs.customers.filter("customer_id = 'c2'"))
    fan = rows(facts.customer_fanout(run.valid, run.active, doubled), "customer_id", "copies", "payments",
               "extra_fact_rows")
    assert fan == [("c2", 2, 3, 3)]


def test_reconciliation_misses_a_lost_row(run):
    short = run.by_state.filter("customer_state <> 'RJ'")
    found = agg.revenue_reconciliation(run.fact, short, run.by_method, agg.state_method_cells(run.totals)).first()
    assert found["consistent"] is False


def test_matrix_keeps_every_state_and_spelling(spark, tmp_path):
    totals = spark.createDataFrame(
        [("SP", "credit_card", 1.0), ("SP", "Credit_Card", 2.0), ("AC", None, 4.0), (None, "boleto", 8.0)],
        "customer_state string, payment_type string, revenue_clp double")
    agg.state_method_matrix(totals).write.parquet(f"{tmp_path}/matrix")
    stored = spark.read.parquet(f"{tmp_path}/matrix")
    assert stored.columns == ["customer_state", "Credit_Card_2", "credit_card"]
    assert rows(stored, *stored.columns) == [("AC", 0.0, 0.0), ("SP", 2.0, 1.0)]
    assert agg.state_method_cells(totals).count() == 4

def test_convert_currency_keeps_rows(run):
    converted = currency.convert_currency(run.valid, 175.123)
    assert converted.count() == 11
    total = converted.agg({"payment_value_clp": "sum", "payment_value": "sum"}).first()
    assert abs(total[0] - 175.123 * total[1]) < 1e-6 or abs(total[1] - 175.123 * total[0]) < 1e-6


def test_split_join_equals_plain_join(spark):
    # Made-up rows: key 'hot' holds most of the big side and repeats on the small side.
    big = spark.createDataFrame([("hot", i) for i in range(300)] + [("cold", 1), (None, 2), ("hot", 0)],
                                "k string, v bigint")
    small = spark.createDataFrame([("hot", "a"), ("hot", "b"), ("cold", "c"), (None, "d")],
                                  "k string, w string")
    assert heavy_keys(big, "k", share=0.5) == ["hot"]
    plain = sorted(big.join(small, "k").collect(), key=str)
    assert sorted(split_join(big, small, "k", ["hot"]).collect(), key=str) == plain
