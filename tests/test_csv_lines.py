"""Delivered CSV files: header check, value check and load against a plain-Python reading."""

from __future__ import annotations

import csv
import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.sql_check import assert_same
from txrisk.plans import jobs
from txrisk.schema import CSV_COLUMNS, REQUIRED_CSV_COLUMNS
from txrisk.sources import csv_lines

INT_RE = re.compile(r"^[+-]?[0-9]+$")
DEC_RE = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$")
RANGES = {"step": (-(2**31), 2**31 - 1), "isFraud": (-128, 127), "isFlaggedFraud": (-128, 127)}
DOUBLES = {"amount", "oldbalanceOrg", "newbalanceOrig", "oldbalanceDest", "newbalanceDest"}


def read_files(folder):
    rows = pq.read_table(f"{folder}/tx_csv_lines.parquet").to_pylist()
    files = {}
    for r in rows:
        files.setdefault(r["file_name"], []).append((r["line_no"], r["line"]))
    return {f: sorted(v) for f, v in files.items()}


def brute_force(folder):
    """Per file (check row, loaded rows) by reading every line in Python."""
    out = {}
    for name, lines in read_files(folder).items():
        header = lines[0][1].rstrip("\r").lstrip("﻿").split(",")
        missing = sorted(set(REQUIRED_CSV_COLUMNS) - set(header))
        n_data = n_bad = 0
        first_bad = None
        loaded = []
        for no, text in lines[1:]:
            text = text[:-1] if text.endswith("\r") else text
            if text == "":
                continue
            n_data += 1
            fields = next(csv.reader([text]))
            bad = len(fields) != len(header)
            values = {}
            for c in CSV_COLUMNS:
                v = fields[header.index(c)] if c in header and header.index(c) < len(fields) else None
                values[c] = v
                if c not in header:
                    continue
                if c in RANGES:
                    ok = v is not None and INT_RE.match(v) and RANGES[c][0] <= int(v) <= RANGES[c][1]
                    bad = bad or not ok
                elif c in DOUBLES and v not in (None, ""):
                    bad = bad or not DEC_RE.match(v)
            if bad:
                n_bad += 1
                first_bad = no if first_bad is None else min(first_bad, no)
            typed = {}
            for c, v in values.items():
                if v in (None, ""):
                    typed[c] = None
                elif c in RANGES:
                    typed[c] = int(v) if INT_RE.match(v) else None
                elif c in DOUBLES:
                    typed[c] = float(v) if DEC_RE.match(v) else None
                else:
                    typed[c] = v
            loaded.append((name, no, *[typed[c] for c in CSV_COLUMNS]))
        loadable = not missing and n_bad == 0
        out[name] = ((name, n_data, n_bad, first_bad, loadable), loaded if loadable else [], header, missing)
    return out


@pytest.fixture(scope="module")
def expected(mid_dir):
    return brute_force(mid_dir)


def test_value_check_matches_plain_reading(spark, mid_dir, expected):
    got = sorted(tuple(r) for r in jobs.csv_value_check(spark, mid_dir).collect())
    want = sorted(v[0] for v in expected.values())
    assert got == want


def test_ingest_matches_plain_reading(spark, mid_dir, expected):
    got = sorted(tuple(r) for r in jobs.csv_ingest(spark, mid_dir).collect())
    want = sorted(row for v in expected.values() for row in v[1])
    assert len(got) == len(want)
    assert got == want


def test_file_check_matches_sql(spark, mid_dir, expected):
    assert_same(jobs.csv_file_check(spark, mid_dir), mid_dir, csv_lines.CSV_FILE_CHECK_SQL, key=["file_name"])
    got = {r["file_name"]: list(r["missing_columns"]) for r in jobs.csv_file_check(spark, mid_dir).collect()}
    assert got == {k: v[3] for k, v in expected.items()}


def test_ingest_profile(spark, mid_dir, expected):
    row = jobs.csv_ingest_profile(spark, mid_dir).first()
    loaded = [r for v in expected.values() for r in v[1]]
    assert row["n_rows"] == len(loaded)
    assert row["n_files"] == sum(1 for v in expected.values() if v[0][4])
    assert row["n_rejected_files"] == sum(1 for v in expected.values() if not v[0][4])
    frauds = [r[2 + CSV_COLUMNS.index("isFraud")] for r in loaded]
    assert row["fraud_rate"] == pytest.approx(sum(frauds) / len(frauds))


def test_fault_kinds_are_caught(spark):
    # Made-up delivery files for the test: a reordered header with an extra
    # column, a quoted amount with a thousands separator, a fractional step,
    # a blank isFraud, a header-only file and a file missing `amount`.
    header = "isFraud,type,amount,nameOrig,oldbalanceOrg,newbalanceOrig,nameDest,oldbalanceDest,newbalanceDest,step,channel"
    good = "0,PAYMENT,10.5,C1,20,9.5,M1,0,0,3,web"
    rows = [
        ("a.csv", 1, "﻿" + header + "\r"),
        ("a.csv", 2, good + "\r"),
        ("a.csv", 3, "\r"),
        ("b.csv", 1, header),
        ("b.csv", 2, good),
        ("b.csv", 3, '0,PAYMENT,"1,234.50",C1,20,9.5,M1,0,0,3,web'),
        ("c.csv", 1, header),
        ("c.csv", 2, "0,PAYMENT,10.5,C1,20,9.5,M1,0,0,3.5,web"),
        ("d.csv", 1, header),
        ("d.csv", 2, ",PAYMENT,10.5,C1,20,9.5,M1,0,0,3,web"),
        ("e.csv", 1, header),
        ("f.csv", 1, header.replace("amount,", "")),
        ("f.csv", 2, "0,PAYMENT,C1,20,9.5,M1,0,0,3,web"),
        ("g.csv", 1, header),
        ("g.csv", 2, '0,PAYMENT,"10.5",C1 ,20,,M1,0,0,3,web'),
    ]
    lines = spark.createDataFrame(rows, "file_name string, line_no int, line string")
    delivery = csv_lines.CsvDelivery(lines)
    check = {r["file_name"]: (r["n_data_lines"], r["n_malformed"], r["first_bad_line"], r["loadable"])
             for r in delivery.check.collect()}
    assert check == {
        "a.csv": (1, 0, None, True),
        "b.csv": (2, 1, 3, False),
        "c.csv": (1, 1, 2, False),
        "d.csv": (1, 1, 2, False),
        "e.csv": (0, 0, None, True),
        "f.csv": (1, 0, None, False),
        "g.csv": (1, 0, None, True),
    }
    loaded = {r["file_name"]: r for r in delivery.loaded().collect()}
    assert set(loaded) == {"a.csv", "g.csv"}
    assert loaded["a.csv"]["amount"] == 10.5 and loaded["a.csv"]["step"] == 3
    assert loaded["a.csv"]["isFlaggedFraud"] is None
    assert loaded["g.csv"]["nameOrig"] == "C1 " and loaded["g.csv"]["newbalanceOrig"] is None
    reasons = {r["file_name"]: r["reason"] for r in delivery.rejected().collect()}
    assert reasons["f.csv"] == "missing columns: amount"
    assert reasons["b.csv"].startswith("1 malformed")
    with pytest.raises(ValueError, match="amount"):
        csv_lines.assert_headers_valid(csv_lines.csv_file_check(lines))


def test_value_check_and_ingest_match_sql(spark, mid_dir):
    assert_same(jobs.csv_value_check(spark, mid_dir), mid_dir, csv_lines.CSV_VALUE_CHECK_SQL, key=["file_name"])
    assert_same(jobs.csv_ingest(spark, mid_dir), mid_dir, csv_lines.CSV_INGEST_SQL, key=["file_name", "line_no"])
    assert_same(jobs.csv_ingest_profile(spark, mid_dir), mid_dir, csv_lines.CSV_INGEST_PROFILE_SQL)


@pytest.mark.parametrize("scale", ["odd", "sf0.1"])
def test_csv_jobs_match_sql_on_other_tables(spark, scale):
    import os

    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_same(jobs.csv_value_check(spark, folder), folder, csv_lines.CSV_VALUE_CHECK_SQL, key=["file_name"])
    assert_same(jobs.csv_ingest(spark, folder), folder, csv_lines.CSV_INGEST_SQL, key=["file_name", "line_no"])


def test_an_empty_first_field_is_a_field(spark):
    lines = [",a,b", "", ",", '"x,y",,"z"', "a,b,", '"",q']
    rows = spark.createDataFrame([(t,) for t in lines], "line string").select(csv_lines.split_fields(F.col("line")).alias("f")).collect()
    assert [r.f for r in rows] == [["", "a", "b"], [""], ["", ""], ["x,y", "", "z"], ["a", "b", ""], ["", "q"]]
