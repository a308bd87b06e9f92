"""Every query with reference SQL returns the same rows as that SQL (DuckDB)."""

import pytest

from paylens.operators.quality import ContractViolation
from paylens.plans import queries
from paylens.plans.reference_sql import BY_QUERY, CONTRACT_BOUND
from tests.compare import duck_rows, same_rows

# Jobs that enforce the order contract; the odd-rows sample repeats active order ids.
ENFORCING = {"analyze_payments", "payments_analysis_run", "clean_and_validate"}
ALL_SQL = {**BY_QUERY, **CONTRACT_BOUND}
# Queries without joins to orders or customers: one join plan is enough.
NO_JOINS = {"load_sources", "valid_payments", "rejected_payments", "rejection_reasons", "active_orders",
            "order_retention", "check_non_negative", "check_min_installments", "check_unique_order_id",
            "fx_first_quote", "fx_cross_rate", "fx_fallback_rate", "fx_rate_for_run",
            "fx_payload_quality", "convert_currency", "stream_valid_payments", "stream_fx_rate",
            "stream_contract_monitor", "fx_daily_quotes", "repeated_payment_rows", "clean_and_validate"}


@pytest.fixture(params=["broadcast", "shuffled"])
def join_plan(request, spark):
    """Run each query as Spark plans it for small tables, then with every join shuffled and heavy keys split."""
    shuffled = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10KB"}
    settings = shuffled if request.param == "shuffled" else {}
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield request.param
    for key in settings:
        spark.conf.unset(key)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(ALL_SQL))
def test_query_matches_reference_sql(spark, data_dir, folder, name, join_plan):
    source = f"{data_dir}/{folder}"
    if name in NO_JOINS and join_plan != "broadcast":
        pytest.skip("no joins: covered by the broadcast run")
    if folder == "odd" and name in ENFORCING:
        with pytest.raises(ContractViolation, match="unique_order_id"):
            getattr(queries, name)(spark, source).collect()
        return
    df = getattr(queries, name)(spark, source)
    cols, expected = duck_rows(source, ALL_SQL[name])
    assert df.columns == cols, (df.columns, cols)
    ok, why = same_rows(df.collect(), expected)
    assert ok, why
