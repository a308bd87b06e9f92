"""The landed-CSV parsers agree with a line-by-line parse by Python's csv module."""

import csv
import re

import pandas as pd
import pytest

from paylens.sources import landed_csv
from paylens.sources.tables import CSV_LINES, read_table

MISSING = {"NA", "N/A", "NULL", "NaN", "null", ""}


def brute_force(lines: pd.DataFrame, prefix: str, fields: dict):
    lines = lines[lines.file_name.str.startswith(prefix)]
    headers = {}
    for r in lines[lines.line_no == 1].itertuples():
        headers[r.file_name] = [h.strip() for h in next(csv.reader([r.line.lstrip("﻿")]))]
    parsed, quarantined = {}, set()
    for r in lines[lines.line_no > 1].itertuples():
        header = headers.get(r.file_name)
        values = next(csv.reader([r.line]), [""]) if r.line else [""]
        if header is None or len(values) != len(header):
            quarantined.add((r.file_name, r.line_no))
            continue
        row, ok = {}, True
        for name, kind in fields.items():
            v = values[header.index(name)] if name in header else None
            v = None if v is None or v in MISSING else v
            if v is not None and kind == "bigint":
                ok &= bool(re.fullmatch(r"-?[0-9]+", v.strip()))
                v = int(v.strip()) if ok else None
            elif v is not None and kind == "double":
                ok &= bool(re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", v.strip(" ")))
                v = float(v) if ok else None
            row[name] = v
        if ok:
            parsed[(r.file_name, r.line_no)] = row
        else:
            quarantined.add((r.file_name, r.line_no))
    return parsed, quarantined


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("kind", ["payments", "customers"])
def test_scan_matches_python_csv(spark, data_dir, folder, kind):
    source = f"{data_dir}/{folder}"
    lines = read_table(spark, source, CSV_LINES)
    if kind == "payments":
        parsed, quarantine = landed_csv.split_checked(landed_csv.check_payment_lines(lines))
        prefix, fields = landed_csv.PAYMENT_FILES, landed_csv.PAYMENT_FIELDS
    else:
        parsed, quarantine = landed_csv.split_checked(landed_csv.check_customer_lines(lines))
        prefix, fields = landed_csv.CUSTOMER_FILES, landed_csv.CUSTOMER_FIELDS
    expected, expected_bad = brute_force(pd.read_parquet(f"{source}/landed_csv_lines.parquet"), prefix, fields)
    got = {(r["file_name"], r["line_no"]): {k: r[k] for k in fields} for r in parsed.collect()}
    bad = {(r["file_name"], r["line_no"]) for r in quarantine.collect()}
    assert bad == expected_bad
    assert got.keys() == expected.keys()
    for key, row in expected.items():
        assert got[key] == row, key


def test_quotes_missing_tokens_and_bom(spark):
    # Made-up landed lines covering quoting, missing tokens, a BOM and bad numbers.
    rows = [
        ("landing/order_payments/a.csv", 1, "﻿order_id,payment_sequential,payment_type,payment_installments,payment_value,channel"),
        ("landing/order_payments/a.csv", 2, 'o1,1,"credit ""gold"" card",3,10.50,"app, mobile"'),
        ("landing/order_payments/a.csv", 3, "o2,NA,boleto, 2 ,-4.00,web"),
        ("landing/order_payments/a.csv", 4, 'o3,1,boleto,1,"12,50",web'),
        ("landing/order_payments/a.csv", 5, "o4,1,boleto,1,1e400,web"),
        ("landing/order_payments/a.csv", 6, "#### partial line"),
        ("landing/order_payments/a.csv", 7, "o5,1,,1,,"),
    ]
    lines = spark.createDataFrame(rows, "file_name string, line_no bigint, line string")
    parsed, quarantine = landed_csv.split_checked(landed_csv.check_payment_lines(lines))
    got = {r["line_no"]: r for r in parsed.collect()}
    assert got[2]["payment_type"] == 'credit "gold" card' and got[2]["payment_value"] == 10.5
    assert got[3]["payment_sequential"] is None and got[3]["payment_installments"] == 2
    assert got[3]["payment_value"] == -4.0
    assert got[7]["payment_type"] is None and got[7]["payment_value"] is None
    assert {r["line_no"]: r["reason"] for r in quarantine.collect()} == {
        4: "unparsable_number", 5: "unparsable_number", 6: "field_count"}


def test_csv_files_read_by_header_name(spark, tmp_path):
    from paylens.sources.csv_files import read_csv_table
    from paylens.operators import quality
    # Made-up landed file: columns reordered, an extra column, missing tokens and quoted text.
    text = ("﻿payment_value,order_id,payment_type,payment_installments,channel\n"
            '150.00,o1,credit_card,3,"app, mobile"\n'
            "NA,o2,boleto,1,web\n"
            ' -10.00 ,o3,"say ""hi""",NULL,web\n'
            "200,o4,voucher,0,\n")
    path = tmp_path / "payments.csv"
    path.write_text(text, encoding="utf-8")
    df = read_csv_table(spark, str(path), "order_payments")
    rows = {r["order_id"]: r for r in df.collect()}
    assert df.schema["payment_value"].dataType.typeName() == "double"
    assert rows["o1"]["payment_value"] == 150.0 and rows["o1"]["channel"] == "app, mobile"
    assert rows["o2"]["payment_value"] is None
    assert rows["o3"]["payment_value"] == -10.0 and rows["o3"]["payment_type"] == 'say "hi"'
    assert rows["o3"]["payment_installments"] is None
    assert [r["order_id"] for r in quality.valid_payments(df).collect()] == ["o1"]


def test_files_with_different_headers_load_as_one_table(spark, tmp_path):
    from paylens.sources.csv_files import read_csv_table
    # Made-up landed files: other column orders, a column of one file only, and a quoted line break.
    (tmp_path / "a b.csv").write_text('order_id,payment_type,payment_value\no1,"bole\nto",1.5\n', encoding="utf-8")
    (tmp_path / "c.csv").write_text("payment_value,channel,order_id,payment_type\n2.5,web,o2,voucher\n", encoding="utf-8")
    df = read_csv_table(spark, str(tmp_path), "order_payments", multi_line=True)
    rows = {tuple(r) for r in df.select("order_id", "payment_type", "payment_value", "channel").collect()}
    assert rows == {("o1", "bole\nto", 1.5, None), ("o2", "voucher", 2.5, "web")}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_payment_file_quality_matches_python_csv(spark, data_dir, folder):
    source = f"{data_dir}/{folder}"
    raw = pd.read_parquet(f"{source}/landed_csv_lines.parquet")
    parsed, bad = brute_force(raw, landed_csv.PAYMENT_FILES, landed_csv.PAYMENT_FIELDS)
    expected = {name: [0, 0, 0, 0] for name in raw.file_name[raw.line_no == 1] if name.startswith(landed_csv.PAYMENT_FILES)}
    for (file_name, _), row in parsed.items():
        v, n = row["payment_value"], row["payment_installments"]
        ok = v is not None and v == v and abs(v) != float("inf") and v > 0 and n is not None and n >= 1
        e = expected.setdefault(file_name, [0, 0, 0, 0])
        e[0] += 1
        e[2 if ok else 3] += 1
    for file_name, _ in bad:
        e = expected.setdefault(file_name, [0, 0, 0, 0])
        e[0] += 1
        e[1] += 1
    lines = read_table(spark, source, CSV_LINES)
    got = {r["file_name"]: [r["data_lines"], r["unparsable_lines"], r["valid_payments"], r["rejected_payments"]]
           for r in landed_csv.payment_file_quality(lines).collect()}
    assert got == expected


def test_damaged_lines_are_quarantined_whole(spark):
    # Made-up lines: quotes that are never closed, and line ends left from another system.
    name = "landing/order_payments/a.csv"
    header = "order_id,payment_sequential,payment_type,payment_installments,payment_value"
    lines = [header, 'o1,1,"boleto,1,5.0', 'o2,1,bol"eto,1,5.0', "o3,1,boleto,1,5.0\r", "o4,1,boleto,1\r,5.0",
             'o5,1,"bol,""eto""",1, 5.0 ', 'o6,1,boleto,1,"5.0', '"o7",1,boleto,1,"5.0"']
    frame = spark.createDataFrame([(name, i, line) for i, line in enumerate(lines, 1)], "file_name string, line_no long, line string")
    parsed, quarantine = landed_csv.split_checked(landed_csv.check_payment_lines(frame))
    assert {(r["order_id"], r["payment_type"], r["payment_value"]) for r in parsed.collect()} == \
        {("o5", 'bol,"eto"', 5.0), ("o7", "boleto", 5.0)}
    assert {(r["line_no"], r["line"]) for r in quarantine.collect()} == {(i, lines[i - 1]) for i in (2, 3, 4, 5, 7)}
