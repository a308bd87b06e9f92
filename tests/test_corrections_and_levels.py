"""Corrections of published revenue, revenue at every level and unusual days, on small made-up tables."""

import datetime as dt

import pytest

from paylens.operators.daily import unusual_days
from paylens.plans.corrections import PublishedRevenue

DAY = dt.datetime(2025, 5, 3, tzinfo=dt.timezone.utc)


@pytest.fixture(scope="module")
def shop(spark):
    """Three orders in two states and payments whose floating-point sum depends on their order."""
    payments = spark.createDataFrame(
        [("a", "boleto", 0.1), ("a", "boleto", 0.2), ("b", "voucher", 0.3), ("b", None, 123456789012.34), ("c", "boleto", 5.0)],
        "order_id string, payment_type string, payment_value double")
    orders = spark.createDataFrame([("a", "x", DAY), ("b", "y", DAY), ("c", "z", DAY)],
                                   "order_id string, customer_id string, order_purchase_timestamp timestamp")
    customers = spark.createDataFrame([("x", "u", "SP"), ("y", "u", "SP"), ("z", "v", "??"), ("z", "v", None)],
                                      "customer_id string, customer_unique_id string, customer_state string")
    return payments, orders, customers


def test_corrections_taken_twice_or_in_another_order_change_nothing(spark, shop, tmp_path):
    payments, orders, customers = shop
    steps = [lambda s: s.remove("canceled", payments, orders.filter("order_id = 'b'"), customers),
             lambda s: s.add("late", payments.filter("payment_value = 5"), orders, customers)]
    found = []
    for name, taken in (("one", steps), ("two", [*reversed(steps), *steps])):
        store = PublishedRevenue(spark, f"{tmp_path}/{name}")
        store.publish(payments.filter("payment_value <> 5"), orders, customers)
        before = {tuple(r) for r in store.report().collect()}
        for step in taken:
            step(store)
        found.append({tuple(r) for r in store.report().collect()})
    assert before == {("SP", 123456789012.94, 0.0, 0.0, 123456789012.94, 4)}
    assert found[0] == found[1] == {("SP", 123456789012.94, 0.0, 123456789012.64, 0.3, 2), ("??", 0.0, 5.0, 0.0, 5.0, 1)}


def test_peaks_stand_out_and_days_without_sales_count(spark):
    start = dt.date(2025, 1, 1)
    days = {0: 10.0, 1: 30.0, 2: 20.0, 4: 30.0, 5: 45.0, 6: 75.1}
    daily = spark.createDataFrame([(start + dt.timedelta(d), 1, brl) for d, brl in days.items()],
                                  "purchase_date date, payments long, revenue_brl double")
    found = [tuple(r)[1:] for r in unusual_days(daily, days=4, factor=3).orderBy("purchase_day").collect()]
    assert found == [(1, 10.0, None, False), (1, 30.0, None, False), (1, 20.0, None, False), (0, 0.0, None, False),
                     (1, 30.0, 15.0, False), (1, 45.0, 25.0, False), (1, 75.1, 25.0, True)]
    assert unusual_days(daily.limit(0)).count() == 0
