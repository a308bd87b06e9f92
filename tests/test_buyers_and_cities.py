"""Purchase sessions, buyers of any period, cash flow and city spellings, on small made-up tables."""

import datetime as dt
import itertools
import random

import pytest
from pyspark.sql import functions as F

from paylens.operators.buyers import buyers_for_any_period, monthly_buyers, purchase_sessions
from paylens.operators.cash_flow import installment_cash_flow
from paylens.operators.cities import city_names, similar_names
from paylens.plans import queries
from paylens.session import ensure_checkpoint_dir
from tests.compare import duck_rows
from tests.test_plans import plan_text

START = dt.datetime(2025, 1, 30, 12, tzinfo=dt.timezone.utc)
ORDER_LEVEL = ("order_id string, customer_unique_id string, order_purchase_timestamp timestamp, "
               "payments long, revenue_brl double")


def test_sessions_break_after_more_than_a_day(spark):
    day, tick = dt.timedelta(days=1), dt.timedelta(microseconds=1)
    bought = [("a", "u", START), ("b", "u", START + day), ("b", "u", START + 2 * day), ("c", "u", START + 3 * day + tick),
              ("b", "u", START + 3 * day + 2 * tick), ("a", "v", START + day), ("d", None, START)]
    rows = spark.createDataFrame([(*row, 2, 1.5) for row in bought], ORDER_LEVEL)
    found = {(r[0], r[3], r[4], r[5], (r[2] - r[1]) // tick) for r in purchase_sessions(rows).collect()}
    length = 2 * day // tick
    assert found == {("u", 2, 6, 4.5, length), ("u", 2, 4, 3.0, 1), ("v", 1, 2, 1.5, 0), (None, 1, 2, 1.5, 0)}
    assert purchase_sessions(rows.limit(0)).count() == 0


def test_sessions_equal_a_walk_through_each_buyers_purchases(spark):
    chance = random.Random(5)
    bought = [(f"o{chance.randrange(150)}", f"u{chance.randrange(6)}", START + dt.timedelta(hours=chance.randrange(3000)))
              for _ in range(400)]
    expected = []
    for buyer, rows in itertools.groupby(sorted(bought, key=lambda r: (r[1], r[2])), key=lambda r: r[1]):
        last = None
        for order, _, time in rows:
            if last is None or time - last > dt.timedelta(days=1):
                expected.append((buyer, set(), []))
            expected[-1][1].add(order)
            expected[-1][2].append(time)
            last = time
    rows = spark.createDataFrame([(*row, 1, 1.0) for row in bought], ORDER_LEVEL)
    found = sorted((r[0], r[3], r[4]) for r in purchase_sessions(rows).collect())
    assert found == sorted((buyer, len(orders), len(times)) for buyer, orders, times in expected)


def test_buyers_of_every_period_are_close_to_the_exact_number(spark, sf_small):
    found = {(r[0], r[1]): r[2] for r in queries.buyers_for_any_period(spark, sf_small).collect()}
    _, bought = duck_rows(sf_small, """SELECT DISTINCT CAST(date_trunc('month', order_purchase_timestamp) AS DATE), customer_unique_id
        FROM order_payments JOIN shop_orders USING (order_id) JOIN shop_customers USING (customer_id)
        WHERE isfinite(payment_value) AND payment_value > 0 AND payment_installments >= 1
          AND order_status IS DISTINCT FROM 'canceled'""")
    months = sorted({month for month, _ in bought})
    assert set(found) == {(a, b) for a in months for b in months if a <= b}
    for (first, last), estimate in found.items():
        exact = len({buyer for month, buyer in bought if first <= month <= last})
        assert abs(estimate - exact) <= (0.05 * exact if exact >= 1000 else 50)


def test_repeated_rows_never_change_an_estimate(spark):
    month = F.timestamp_seconds(1735732800 + (F.col("id") % 3) * 40 * 86400)
    rows = spark.range(60_000).select(F.col("id").cast("string").alias("customer_unique_id"), month.alias("order_purchase_timestamp"))
    many = rows.unionByName(rows.filter("hash(customer_unique_id) % 3 = 0")).repartition(5).orderBy(F.xxhash64("customer_unique_id"))
    once, twice = monthly_buyers(rows.coalesce(1)), monthly_buyers(many)
    estimates = [sorted(map(tuple, buyers_for_any_period(s).collect())) for s in (once, twice, once.unionByName(twice))]
    assert estimates[0] == estimates[1] == estimates[2]
    assert len(estimates[0]) == 6 and abs(estimates[0][2][2] - 60_000) < 3000


def test_parts_fall_due_month_by_month_and_late_ones_share_a_row(spark):
    payments = spark.createDataFrame([("a", 1, 10.0), ("a", 3, 30.0), ("b", 5, 50.0), ("b", 5, 50.0)],
                                     "order_id string, payment_installments long, payment_value double")
    orders = spark.createDataFrame([("a", "x", START), ("b", "x", START + dt.timedelta(days=2))],
                                   "order_id string, customer_id string, order_purchase_timestamp timestamp")
    customers = spark.createDataFrame([("x", "u", "SP")], "customer_id string, customer_unique_id string, customer_state string")
    found = {r[0] and r[0].month: tuple(r)[1:] for r in installment_cash_flow(payments, orders, customers, 2.0, months=3).collect()}
    assert found == {1: (2, 20.0, 0.0, 40.0), 2: (3, 30.0, 10.0, 60.0), 3: (3, 30.0, 30.0, 60.0),
                     4: (2, 20.0, 20.0, 40.0), None: (2, pytest.approx(40.0), pytest.approx(40.0), pytest.approx(80.0))}
    assert installment_cash_flow(payments.limit(0), orders, customers, 2.0).count() == 0


def one_edit(a: str, b: str) -> bool:
    short, long = sorted((a, b), key=len)
    if len(short) == len(long):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def test_misspellings_equal_those_found_by_comparing_all_names(spark):
    ensure_checkpoint_dir(spark)
    chance = random.Random(3)
    names = ["".join(chance.choices("ab𝄞", k=chance.randrange(5))) for _ in range(60)]
    uses = {(state, name): chance.choice((1, 2, 3, 5, 9, 30)) for state in ("SP", None) for name in names}
    rows = [(state, name) for (state, name), n in uses.items() for _ in range(n)]

    def stands_for(state, name):
        similar = [(-n, other) for (place, other), n in uses.items()
                   if place == state and n >= 2 * uses[state, name] and one_edit(name, other)]
        return stands_for(state, min(similar)[1]) if similar else name

    found = city_names(spark.createDataFrame(rows, "customer_state string, customer_city string")).collect()
    assert {(r[0], r[1]): r[2] for r in found} == {(state, name): stands_for(state, name) for state, name in uses}


def test_case_accents_and_spaces_do_not_make_another_city(spark):
    ensure_checkpoint_dir(spark)
    texts = ["são paulo"] * 4 + ["SAO  PAULO ", "sao paolo", "x" * 5000, None]
    found = city_names(spark.createDataFrame([("SP", t) for t in texts], "customer_state string, customer_city string"))
    assert {r[1]: r[2] for r in found.collect()} == {
        "são paulo": "sao paulo", "SAO  PAULO ": "sao paulo", "sao paolo": "sao paulo", "x" * 5000: "x" * 5000}
    assert city_names(found.select("customer_state", "customer_city").limit(0)).count() == 0


def test_names_are_shuffled_without_their_keys(spark):
    names = spark.createDataFrame([("SP", "a", 1), ("SP", "", 2), (None, "ab", 1), (None, "cb", 3), ("SP", "cb", 9)],
                                  "customer_state string, name string, uses bigint")
    found = similar_names(names, 2.0)
    assert {tuple(r) for r in found.collect()} == {("SP", "a", ""), (None, "ab", "cb")}
    initial = plan_text(similar_names(names, 2.0))
    # Names are read once, and what is shuffled by key comes straight from listing the gaps.
    assert initial.count("Scan ExistingRDD") == 1
    shuffled = initial.split("REPARTITION_BY_COL")[1]
    assert "Generate explode" in shuffled and "Project" not in shuffled
