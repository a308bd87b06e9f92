"""Landed values that are legal but easily misread."""

from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from paylens.functions.fx import quote_outcome
from paylens.operators import aggregates as agg
from paylens.operators import currency, quality
from paylens.plans import queries, run as runs
from paylens.sources import landed_csv
from paylens.sources.tables import read_table
from tests.edge_data import FX_SCHEMA, edge_run

BODY = '{"serie": [{"valor": 900.5}]}'


@pytest.mark.parametrize("body, outcome", [(BODY, "quote"), (BODY + "\n", "quote"), (f"{BODY} {BODY}", "not_json"),
                                           (f"{BODY},{BODY}", "not_json"), (f"[{BODY}]", "not_json"), ("", "not_json")])
def test_body_is_one_json_object(spark, body, outcome):
    df = spark.createDataFrame([(body,)], "body string")
    assert df.select(quote_outcome(F.lit(200), F.col("body"))).first()[0] == outcome


def test_latest_quote_in_the_repeated_hour(spark):
    # Clocks in Santiago were set back on 2025-04-06 at 03:00 UTC.
    times = [datetime(2025, 4, 6, hour, 30, tzinfo=timezone.utc) for hour in (2, 3)]
    fx = spark.createDataFrame([(i, t, "u", 200, BODY) for i, t in enumerate(times)], FX_SCHEMA)
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Santiago")
    try:
        found = currency.fx_rate_for_run(fx).select("response_id", "quote").first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert tuple(found) == (1, 900.5)


def test_csv_fields_of_any_shape(spark):
    long = "x" * 20_000 + ", y"
    lines = [("order_id,payment_type,payment_value,payment_installments,payment_sequential", None),
             (f'a,"{long}",1.5,1,1', ("a", long, 1.5)), (",boleto,2.5,1,1", (None, "boleto", 2.5)),
             ('b,bo"le,to",3.5,1,1', ("b", 'bo"le,to"', 3.5)), ("c,boleto, 4.5 ,1,1", ("c", "boleto", 4.5)),
             ("d,boleto,4.5.1,1,1", None)]
    name = landed_csv.PAYMENT_FILES + "f.csv"
    df = spark.createDataFrame([(name, i + 1, line) for i, (line, _) in enumerate(lines)],
                               "file_name string, line_no bigint, line string")
    parsed, quarantine = landed_csv.split_checked(landed_csv.check_payment_lines(df))
    found = [tuple(r) for r in parsed.orderBy("line_no").select("order_id", "payment_type", "payment_value").collect()]
    assert found == [row for _, row in lines if row]
    assert [r["line_no"] for r in quarantine.collect()] == [6]


def test_text_amounts_fail_their_contract(spark, tmp_path):
    run = edge_run(spark)
    run.inputs.payments.withColumn("payment_value", F.col("payment_value").cast("string")) \
        .withColumn("meta.source", F.lit("x")).write.parquet(f"{tmp_path}/order_payments.parquet")
    stored = read_table(spark, str(tmp_path), "order_payments")
    assert "meta.source" in stored.columns
    assert queries.check_numeric_amount(spark, str(tmp_path)).first()["passed"] is False
    run.inputs = run.inputs.replace(payments=stored)
    with pytest.raises(quality.ContractViolation, match="numeric"):
        runs.clean_and_validate(run)


def test_stored_amounts_are_compared_with_a_tolerance(spark):
    fresh = spark.createDataFrame([("SP", 12345678.95, 2), ("RJ", 5.0, 1)],
                                  "customer_state string, revenue_clp double, transactions long")

    def differing(factor):
        stored = fresh.withColumn("revenue_clp", F.col("revenue_clp") * F.lit(factor))
        return runs._diff_counts("revenue_by_state", stored, fresh).first()["rows_differing"]

    assert differing(1 + 2.3e-16) == 0
    assert differing(1 + 1e-8) == 4
