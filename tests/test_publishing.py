"""CSV folders, the table store, the run marker and reruns."""

import tempfile

from pyspark.sql import functions as F

from paylens.plans import publish
from paylens.plans import run as runs
from tests.compare import same_rows


def scratch():
    return tempfile.mkdtemp(prefix="paylens-publish-")


def test_csv_round_trip_keeps_awkward_text_and_big_numbers(spark):
    # Made-up report rows with commas, quotes, padding, accents and extreme amounts.
    rows = [("São Paulo", 'say "hi", ok', "  padded  ", 1.04064013125e9, 3),
            ("NA", None, "", 1e300, 0), ("x,y", "line", "tab\tin", 0.1, -2)]
    df = spark.createDataFrame(rows, "name string, note string, pad string, amount double, n bigint")
    path = f"{scratch()}/report"
    publish.write_csv(df, path, single_file=True)
    text = "".join(r["value"] + "\n" for r in spark.read.text(path).collect())
    assert "E9" not in text and "E300" not in text
    assert '"say ""hi"", ok"' in text
    back = publish.read_csv(spark, path, df.schema)
    ok, why = same_rows(back.collect(), df.collect())
    assert ok, why
    publish.write_csv(df.limit(1), path)
    assert publish.read_csv(spark, path, df.schema).count() == 1


def test_csv_keeps_amounts_of_any_size(spark):
    amounts = [1e-13, 0.0000123456789012, -4.9e-324, 0.1 + 0.2, 1.7976931348623157e308, 123456789.87654321, 0.0]
    df = spark.createDataFrame([(a,) for a in amounts], "amount double")
    path = f"{scratch()}/amounts"
    publish.write_csv(df, path)
    assert sorted(r["amount"] for r in publish.read_csv(spark, path, df.schema).collect()) == sorted(amounts)


def test_store_replaces_tables_and_reopens_in_new_session(spark):
    root = scratch()
    store = publish.ReportStore(spark, root)
    store.write("paylens_test_table", spark.range(5).withColumn("v", F.col("id") * 2))
    store.write("paylens_test_table", spark.range(3).withColumn("v", F.col("id") * 2))
    assert spark.table("paylens_test_table").count() == 3
    other = spark.newSession()
    reopened = publish.ReportStore(other, root).table("paylens_test_table")
    assert reopened.count() == 3
    assert publish.ReportStore(other, scratch()).table("paylens_test_table") is None


def test_run_publishes_once_then_skips(spark, sf_small):
    out = scratch()
    action, audit = runs.run_analysis(spark, sf_small, out, "skip")
    first = audit.collect()
    assert action == "published"
    assert publish.read_state(spark, out) == publish.STATE_COMPLETE
    for name in runs.REPORT_NAMES:
        assert spark.read.parquet(f"{out}/tables/{name}").count() > 0
        assert spark.read.option("header", True).csv(f"{out}/csv/{name}").count() > 0
    assert spark.read.parquet(f"{out}/quarantine/rejected_payments").count() > 0
    action, audit = runs.run_analysis(spark, sf_small, out, "skip")
    assert action == "skipped"
    ok, why = same_rows(audit.collect(), first)
    assert ok, why
    shares = sum(r["share"] for r in first)
    assert abs(shares - 100) <= 0.005 * len(first)


def test_stopped_run_is_redone_and_overwrite_recomputes(spark, sf_small, data_dir):
    out = scratch()
    publish.write_state(spark, out, publish.STATE_IN_PROGRESS, "stopped")
    action, _ = runs.run_analysis(spark, sf_small, out, "skip")
    assert action == "published"
    # Publishing other inputs with overwrite replaces every report.
    action, _ = runs.run_analysis(spark, f"{data_dir}/sf0.001", out, "overwrite")
    assert action == "published"
    small = runs.PaymentsRun(spark, f"{data_dir}/sf0.001")
    assert spark.read.parquet(f"{out}/tables/revenue_by_state").count() == small.by_state.count()


def test_stored_reports_match_fresh_computation(spark, sf_small):
    out = scratch()
    run = runs.PaymentsRun(spark, sf_small)
    runs.publish_reports(spark, runs.report_frames(run), out, csv=False)
    check = runs.stored_vs_computed(spark, publish.ReportStore(spark, f"{out}/tables"),
                                    runs.PaymentsRun(spark, sf_small))
    assert all(r["passed"] for r in check.collect())
    missing = runs.stored_vs_computed(spark, publish.ReportStore(spark, scratch()),
                                      runs.PaymentsRun(spark, sf_small))
    assert {r["report"]: r["rows_stored"] for r in missing.collect()} == dict.fromkeys(runs.REPORT_NAMES, 0)


def test_table_query_reads_the_store_not_the_inputs(spark, sf_small, data_dir):
    out = scratch()
    runs.publish_reports(spark, runs.report_frames(runs.PaymentsRun(spark, sf_small)), out, csv=False)
    store = publish.ReportStore(spark, f"{out}/tables")
    stored = runs.query_stored_method_report(spark, store).collect()
    # Publishing other inputs elsewhere does not change what this store holds.
    elsewhere = scratch()
    runs.publish_reports(spark, runs.report_frames(runs.PaymentsRun(spark, f"{data_dir}/sf0.001")),
                         elsewhere, csv=False)
    again = runs.query_stored_method_report(spark, publish.ReportStore(spark, f"{out}/tables")).collect()
    ok, why = same_rows(again, stored)
    assert ok, why
    assert runs.query_stored_method_report(spark, publish.ReportStore(spark, scratch())).count() == 0


def test_audit_of_missing_store_is_empty(spark):
    audit = runs.method_audit_from(publish.ReportStore(spark, scratch()).table("revenue_by_method"), spark)
    assert audit.count() == 0
    assert audit.columns == ["payment_type", "transactions", "revenue_clp", "share", "share_label", "rank"]


def test_command_line_runs_then_skips(spark, sf_small, capsys):
    from paylens.__main__ import main
    out = scratch()
    assert main(["--source", sf_small, "--out", out]) == "published"
    assert main(["--source", sf_small, "--out", out]) == "skipped"
    assert main(["--source", sf_small, "--out", out, "--overwrite"]) == "published"
    assert "credit_card" in capsys.readouterr().out
