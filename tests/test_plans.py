"""Physical plans: no Python evaluation, pruned scans, pushed filters, broadcast only when small."""

import contextlib
import io

import pytest

from paylens.plans import queries


def plan_text(df) -> str:
    """The physical plan as ``explain`` prints it (the final adaptive plan once executed)."""
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain()
    return buf.getvalue()


def test_payment_scan_reads_only_needed_columns(spark, sf_small):
    text = plan_text(queries.revenue_by_state(spark, sf_small))
    payment_scans = [line for line in text.splitlines() if "order_payments" in line and "ReadSchema" in line]
    assert payment_scans
    for line in payment_scans:
        schema = line.split("ReadSchema:")[1]
        assert "loaded_at" not in schema and "payment_sequential" not in schema


def test_validity_filter_reaches_payment_scan(spark, sf_small):
    text = plan_text(queries.revenue_by_state(spark, sf_small))
    assert any("GreaterThan(payment_value" in line for line in text.splitlines() if "order_payments" in line)


def test_status_filter_reaches_orders_scan(spark, sf_small):
    text = plan_text(queries.critical_orders(spark, sf_small))
    orders_scans = [line for line in text.splitlines() if "shop_orders" in line and "PushedFilters" in line]
    assert any("order_status" in line.split("PushedFilters:")[1] for line in orders_scans)


def test_large_dimensions_are_not_broadcast(spark, sf_small):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    try:
        large = queries.revenue_by_state(spark, sf_small)
        large.collect()
        large_text = plan_text(large)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.autoBroadcastJoinThreshold")
    small = queries.revenue_by_state(spark, sf_small)
    small.collect()
    assert "BroadcastHashJoin" in plan_text(small)
    assert "BroadcastHashJoin" not in large_text
    assert "SortMergeJoin" in large_text


def test_payments_of_a_bulk_order_are_split(spark, sf_small, tmp_path):
    # Splitting needs several map outputs, so the payments lie in many files.
    for name in ("order_payments", "shop_orders", "shop_customers", "fx_responses"):
        spark.read.parquet(f"{sf_small}/{name}.parquet").repartition(12).write.parquet(f"{tmp_path}/{name}.parquet")
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
                "spark.sql.shuffle.partitions": "16", "spark.sql.files.openCostInBytes": "128MB",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10KB",
                "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.2",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10KB"}
    before = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        fact = queries.payments_fact(spark, str(tmp_path))
        fact.collect()
        assert "skew=true" in plan_text(fact)
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
