"""Feed cap, stored table, exports and imported profiles."""

from __future__ import annotations

import datetime as dt
import glob
import os
import tempfile

import pyarrow.parquet as pq
import pytest

from tests.test_features import made_up_feed
from pyspark.sql import functions as F

from txrisk.schema import RESULT_COLUMNS, RESULT_SCHEMA
from txrisk.sources import export, feed, profile_imports


def test_first_n_rows_follow_stored_order(spark, mid_dir):
    tx = spark.read.parquet(f"{mid_dir}/tx_log.parquet")
    got = feed.first_n_rows(tx, 1000).orderBy("position").collect()
    want = pq.read_table(f"{mid_dir}/tx_log.parquet").slice(0, 1000).to_pylist()
    assert [r["position"] for r in got] == list(range(1, 1001))
    assert [r["tx_id"] for r in got] == [w["tx_id"] for w in want]
    assert feed.first_n_rows(tx, 10**9).count() == tx.count()


def test_first_n_rows_across_files(spark):
    folder = tempfile.mkdtemp()
    tx = made_up_feed(spark)
    rows = tx.collect()
    spark.createDataFrame(rows[:20], tx.schema).coalesce(1).write.parquet(f"{folder}/b")
    spark.createDataFrame(rows[20:], tx.schema).coalesce(1).write.parquet(f"{folder}/a")
    both = spark.read.parquet(f"{folder}/a", f"{folder}/b")
    got = [r["tx_id"] for r in feed.first_n_rows(both, 30).orderBy("position").collect()]
    assert got == [r["tx_id"] for r in (rows[20:] + rows[:20])[:30]]


def test_store_replaces_earlier_table(spark):
    path = os.path.join(tempfile.mkdtemp(), "tx")
    tx = made_up_feed(spark)
    feed.store_transactions(tx, path)
    small = spark.createDataFrame(tx.take(3), tx.schema)
    again = feed.store_transactions(small, path)
    assert again.count() == 3
    assert spark.sql("SELECT count(*) AS n FROM transactions").first()["n"] == 3


def test_quarantine_keeps_every_transaction(spark):
    tx = made_up_feed(spark)
    base = tempfile.mkdtemp()
    status = {r["tx_id"]: r["status"] for r in feed.split_quarantine(tx, f"{base}/kept", f"{base}/aside").collect()}
    distinct = {r["tx_id"]: r for r in tx.collect()}
    assert set(status) == set(distinct)
    for k, r in distinct.items():
        want = "null_step" if r["step"] is None else "null_sender" if r["nameOrig"] is None else "kept"
        assert status[k] == want


def results_rows(spark, n_alerts):
    rows = []
    for i in range(6):
        flagged = i < n_alerts
        rows.append((f"C{i}", 1, None if i == 5 else 10.0 * i, 1.0, 10.0 * i if i != 5 else None, 0.0,
                     1.0, 0.5, 0, 0, 0.0, 1, int(flagged), 0.1 * (i + 1) if flagged else -0.1 * i,
                     "HIGH" if flagged else "NORMAL"))
    return spark.createDataFrame(rows, RESULT_SCHEMA)


def test_export_round_trip_in_order(spark):
    df = results_rows(spark, 2)
    out = export.export_results(df, os.path.join(tempfile.mkdtemp(), "res"))
    got = [tuple(r) for r in out.collect()]
    assert sorted(got, key=str) == sorted([tuple(r) for r in df.collect()], key=str)
    assert [r[0] for r in got] == ["C4", "C3", "C2", "C1", "C0", "C5"]
    alerts = export.export_alerts(df, os.path.join(tempfile.mkdtemp(), "al"), single_file=True).collect()
    assert [r["nameOrig"] for r in alerts] == ["C1", "C0"]


def test_export_keeps_spaces_in_names(spark):
    df = results_rows(spark, 2).withColumn("nameOrig", F.concat(F.lit("  "), "nameOrig", F.lit(" ")))
    for write in (export.export_results, export.export_alerts):
        names = {r["nameOrig"] for r in write(df, os.path.join(tempfile.mkdtemp(), "res")).collect()}
        assert names <= {f"  C{i} " for i in range(6)} and len(names) in (2, 6)


def test_exports_return_every_name(spark):
    # Made-up names that CSV files need quotes for.
    names = ["", " ", "a\nb", "\r\n", 'say "hi", then', "back\\slash\\", "\\\"", '"']
    df = spark.createDataFrame([(name, *r[1:]) for name, r in zip(names, results_rows(spark, 6).collect() * 2)], RESULT_SCHEMA)
    for write in (export.export_results, export.export_alerts):
        back = write(df, os.path.join(tempfile.mkdtemp(), "res"))
        assert sorted(map(str, back.collect())) == sorted(map(str, df.collect()))


def test_first_rows_read_only_the_files_that_hold_them(spark):
    path = os.path.join(tempfile.mkdtemp(), "many")
    spark.range(1000).repartition(10).write.parquet(path)
    first = feed.first_n_rows(spark.read.parquet(path), 50)
    assert first.count() == 50
    assert len(first.inputFiles()) == 10 and first.select(F.input_file_name()).distinct().count() == 1


def test_empty_alerts_still_have_a_header(spark):
    path = os.path.join(tempfile.mkdtemp(), "al")
    export.export_alerts(results_rows(spark, 0), path, single_file=True)
    files = [f for f in glob.glob(f"{path}/*.csv")]
    assert files
    with open(files[0]) as fh:
        assert fh.readline().strip().split(",") == RESULT_COLUMNS


def test_latest_import_keeps_nan_and_latest_export(spark):
    t1, t2 = dt.datetime(2026, 7, 1), dt.datetime(2026, 7, 5)
    cols = profile_imports.IMPORT_COLUMNS
    base = [1, 1.0, 1.0, 1.0, 0.0, 1.0, 0.0, 0, 0, 0.0, 1]
    rows = [
        tuple(["A"] + base + [t1]),
        tuple(["A", 2, float("nan")] + base[2:] + [t2]),
        tuple(["A", 2, float("nan")] + base[2:] + [t2]),
        tuple(["B"] + base + [t1]),
    ]
    schema = "nameOrig string, total_transactions bigint, avg_amount double, max_amount double, total_amount double, " \
             "std_amount double, avg_balance_before double, avg_balance_delta double, cashout_count bigint, " \
             "transfer_count bigint, cashout_ratio double, unique_destinations bigint, exported_at timestamp"
    got = {r["nameOrig"]: r for r in profile_imports.latest_imported_profiles(spark.createDataFrame(rows, schema)).collect()}
    assert set(got) == {"A", "B"} and list(got["A"].asDict()) == cols
    assert got["A"]["total_transactions"] == 2 and got["A"]["avg_amount"] != got["A"]["avg_amount"]
    assert pytest.approx(1.0) == got["B"]["avg_amount"]
