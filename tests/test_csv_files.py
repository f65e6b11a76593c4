"""CSV files read from a path: missing path, missing column, bad values, any column order."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from txrisk.sources import csv_files

HEADER = "step,type,amount,nameOrig,oldbalanceOrg,newbalanceOrig,nameDest,oldbalanceDest,newbalanceDest,isFraud"
ROWS = [
    "1,CASH_OUT,100,C1,1000,900,M1,0,100,0",
    "2,TRANSFER,300,C1,900,600,M2,0,300,1",
    "3,PAYMENT,50,C2,50,0,M1,100,150,0",
]


def write(folder, name, lines, end="\n"):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w") as fh:
        fh.write(end.join(lines) + end)


def test_missing_path(spark):
    with pytest.raises(FileNotFoundError):
        csv_files.read_transactions(spark, os.path.join(tempfile.mkdtemp(), "nothing.csv"))


def test_header_without_amount_names_it(spark):
    folder = tempfile.mkdtemp()
    write(folder, "a.csv", [HEADER.replace("amount,", "")] + ["1,CASH_OUT,C1,1000,900,M1,0,100,0"])
    with pytest.raises(ValueError, match="amount"):
        csv_files.read_transactions(spark, folder)


def test_bad_amount_is_fatal(spark):
    folder = tempfile.mkdtemp()
    write(folder, "a.csv", [HEADER, "1,CASH_OUT,abc,C1,1000,900,M1,0,100,0"])
    with pytest.raises(RuntimeError, match="line 2"):
        csv_files.read_transactions(spark, folder)


def test_columns_bind_by_name_and_float32(spark):
    folder = tempfile.mkdtemp()
    cols = HEADER.split(",")
    order = list(reversed(cols)) + ["channel"]
    lines = [",".join(order)]
    for r in ROWS + ["4,CASH_OUT,1234567.89,C3,0,0,M1,0,0,0"]:
        vals = dict(zip(cols, r.split(",")))
        lines.append(",".join([vals[c] for c in reversed(cols)] + ["web"]))
    write(folder, "b.csv", lines, end="\r\n")
    got = {r["step"]: r for r in csv_files.read_transactions(spark, folder).collect()}
    assert got[2]["type"] == "TRANSFER" and got[2]["amount"] == 300.0 and got[2]["isFraud"] == 1
    assert got[4]["amount"] == 1234567.89
    narrowed = {r["step"]: r for r in csv_files.read_transactions(spark, folder, float32=True).collect()}
    assert narrowed[4]["amount"] == 1234567.875


def test_byte_order_mark_crlf_quotes_and_several_files(spark):
    # Made-up delivery files: one starts with a byte-order mark and ends lines
    # with CR LF, the other quotes a name that holds a comma.
    folder = tempfile.mkdtemp()
    write(folder, "a.csv", ["﻿" + HEADER] + ROWS[:2], end="\r\n")
    write(folder, "b.csv", [HEADER, '3,PAYMENT,50,"C2,x",50,0,M1,100,150,0'])
    got = sorted((r["step"], r["nameOrig"]) for r in csv_files.read_transactions(spark, folder).collect())
    assert got == [(1, "C1"), (2, "C1"), (3, "C2,x")]


def test_large_files_are_numbered_across_splits(spark):
    folder = tempfile.mkdtemp()
    files = {"a.csv": 5000, "b.csv": 1, "c.csv": 900}
    for name, n in files.items():
        write(folder, name, [f"{name} {'x' * (i % 40)} {i}" for i in range(1, n + 1)])
    split = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        lines = csv_files.lines_of_files(spark, folder)
        assert lines.where("line LIKE 'a.csv%'").select(F.spark_partition_id()).distinct().count() > 1
        rows = lines.collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", split)
    assert len(rows) == sum(files.values())
    assert all(r.line.split()[-1] == str(r.line_no) and r.line.startswith(os.path.basename(r.file_name)) for r in rows)
