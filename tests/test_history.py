"""One large CSV file: header first, many tasks, every value checked. All lines are made up for the tests."""

from __future__ import annotations

import os
import tempfile

import pytest

from tests.test_csv_files import HEADER, ROWS, write
from txrisk.sources import history


def csv(lines: list[str], end: str = "\n") -> str:
    folder = tempfile.mkdtemp()
    write(folder, "history.csv", lines, end)
    return os.path.join(folder, "history.csv")


def load(spark, lines: list[str], end: str = "\n") -> list:
    return history.load_history(spark, csv(lines, end), os.path.join(tempfile.mkdtemp(), "table")).collect()


def test_several_tasks_read_one_file(spark):
    lines = [f"{i % 700 + 1},PAYMENT,{i}.5,C{i},1,2,M{i},3,4,0" for i in range(20_000)]
    split = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100000")
    try:
        rows = history.read_history(spark, csv([HEADER, *lines]))
        assert rows.rdd.getNumPartitions() > 4
        assert {(r.step, r.amount, r.nameOrig) for r in rows.collect()} == {(i % 700 + 1, i + 0.5, f"C{i}") for i in range(20_000)}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", split)


def test_a_bad_header_fails_before_a_data_line_is_read(spark, monkeypatch):
    path = csv([HEADER.replace(",amount", ""), *ROWS])

    def read(*_, **__):
        raise AssertionError("data lines were read")

    monkeypatch.setattr(type(spark.read), "csv", read)
    with pytest.raises(ValueError, match="amount"):
        history.read_history(spark, path)


@pytest.mark.parametrize(
    ("bad", "message"),
    [
        ("4,DEBIT,12e,C1,1,2,M1,3,4,0", "amount is no double: 12e"),
        ("4,DEBIT,1 ,C1,1,2,M1,3,4,0", "amount is no double: 1 "),
        ("4,DEBIT,NaN,C1,1,2,M1,3,4,0", "amount is no double: NaN"),
        ("4.5,DEBIT,1,C1,1,2,M1,3,4,0", "step is no int: 4.5"),
        ("4,DEBIT,1,C1,1,2,M1,3,4,300", "isFraud is no tinyint: 300"),
        ("4,DEBIT,1,C1,1,2", "Malformed CSV record"),
        ("4,DEBIT,1,C1,1,2,M1,3,4,0,9", "Malformed CSV record"),
    ],
)
def test_a_bad_line_fails_the_whole_load(spark, bad, message):
    target = os.path.join(tempfile.mkdtemp(), "table")
    with pytest.raises(Exception, match=message):
        history.load_history(spark, csv([HEADER, *ROWS, bad]), target)
    assert not [f for _, _, files in os.walk(target) for f in files if f.endswith(".parquet")]


def test_columns_in_any_order_and_text_as_written(spark):
    names = ["channel", *reversed(HEADER.split(",")), "channel", "isFlaggedFraud"]
    row = load(spark, ["﻿" + ",".join(names), 'web,1,,3e2,"M1, ""x""",2,-1," Ünal ",.5,cash_out,7,,0'], "\r\n")
    assert [tuple(r) for r in row] == [(7, "cash_out", 0.5, " Ünal ", -1.0, 2.0, 'M1, "x"', 300.0, None, 1, 0)]


def test_missing_or_several_files(spark):
    with pytest.raises(FileNotFoundError):
        history.read_history(spark, os.path.join(tempfile.mkdtemp(), "nothing.csv"))
    folder = os.path.dirname(csv([HEADER]))
    assert history.read_history(spark, folder).count() == 0
    write(folder, "second.csv", [HEADER])
    with pytest.raises(ValueError, match="2 files"):
        history.read_history(spark, folder)
