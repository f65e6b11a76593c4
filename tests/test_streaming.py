"""Streaming ingest, live profiles, live scores and alerts, and the daily upsert.

Each is checked against the batch computation over the same rows: the final
state after any batches, stops and restarts must equal it.
"""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.test_features import made_up_feed
from txrisk.operators import features
from txrisk.plans import upsert
from txrisk.plans.model import fit_risk_model
from txrisk.schema import KEY, TX_SCHEMA
from txrisk.sources import feed
from txrisk.streaming import live
from txrisk.streaming.store import ProfileStore


def land(tx, folder, chunk_bounds):
    """Write the feed as delivery files, one per arrival range, oldest first."""
    for i, (lo, hi) in enumerate(chunk_bounds):
        part = tx.where((F.col("received_at") >= F.lit(lo)) & (F.col("received_at") < F.lit(hi)))
        part.coalesce(1).write.mode("overwrite").parquet(f"{folder}/delivery_{i:05d}")


def bounds(tx, n):
    r = tx.agg(F.min("received_at").alias("lo"), F.max("received_at").alias("hi")).first()
    step = (r["hi"] - r["lo"]) / n
    edges = [r["lo"] + step * i for i in range(n)] + [r["hi"] + dt.timedelta(seconds=1)]
    return [(edges[i], edges[i + 1]) for i in range(n)]


def rows_by_key(df, key=KEY):
    return {r[key]: r for r in df.collect()}


def assert_profiles_equal(got, want):
    g, w = rows_by_key(got), rows_by_key(want)
    assert set(g) == set(w)
    for k in w:
        for c in want.columns:
            a, b = g[k][c], w[k][c]
            if isinstance(b, float):
                assert a == pytest.approx(b, rel=1e-9, abs=1e-6), (k, c, a, b)
            else:
                assert a == b, (k, c, a, b)


@pytest.fixture(scope="module")
def tx(spark):
    return made_up_feed(spark)


def test_ingest_survives_restart_and_keeps_each_id_once(spark, tx):
    work = tempfile.mkdtemp()
    chunks = bounds(tx, 4)
    land(tx, f"{work}/landing", chunks[:2])
    glob = f"{work}/landing/delivery_*/*.parquet"
    live.run_ingest(live.feed_stream(spark, glob), f"{work}/table", f"{work}/ckpt")
    land(tx, f"{work}/landing", chunks)
    live.run_ingest(live.feed_stream(spark, glob), f"{work}/table", f"{work}/ckpt")
    live.run_ingest(live.feed_stream(spark, glob), f"{work}/table", f"{work}/ckpt")
    got = sorted(tuple(r) for r in spark.read.parquet(f"{work}/table").collect())
    want = sorted(tuple(r) for r in feed.dedupe_transactions(tx).collect())
    assert got == want


def test_live_profiles_equal_batch_profiles_over_distinct_rows(spark, tx):
    work = tempfile.mkdtemp()
    chunks = bounds(tx, 5)
    glob = f"{work}/landing/delivery_*/*.parquet"
    land(tx, f"{work}/landing", chunks[:3])
    live.run_live_profiles(live.feed_stream(spark, glob, 2), f"{work}/out", f"{work}/ckpt")
    land(tx, f"{work}/landing", chunks)
    live.run_live_profiles(live.feed_stream(spark, glob, 2), f"{work}/out", f"{work}/ckpt")
    want = features.customer_profile(feed.dedupe_transactions(tx))
    assert_profiles_equal(live.live_profiles(spark, f"{work}/out"), want)


@pytest.mark.parametrize("snapshot_every", [2, 1000])
def test_store_batch_applied_twice_changes_nothing(spark, tx, monkeypatch, snapshot_every):
    from txrisk.streaming import store as store_module

    monkeypatch.setattr(store_module, "SNAPSHOT_EVERY", snapshot_every)
    store = ProfileStore(spark, tempfile.mkdtemp())
    days = upsert.delivery_dates(tx)
    for d in days:
        upsert.apply_delivery(store, tx, d)
    before = sorted(tuple(r) for r in store.profiles().collect())
    upsert.apply_delivery(store, tx, days[1])
    upsert.apply_delivery(store, tx, days[-1])
    after = sorted(tuple(r) for r in store.profiles().collect())
    assert before == after
    want = features.customer_profile(feed.dedupe_transactions(tx))
    assert_profiles_equal(store.profiles(), want)


@pytest.fixture(scope="module")
def model(spark, tx):
    profile = features.customer_profile(tx, with_label=True)
    return fit_risk_model(profile, num_trees=20, max_samples=16, contamination=0.2).model


@pytest.fixture(scope="module")
def expected_alerts(spark, tx, model):
    """Brute force: score the profile after every distinct transaction of each customer."""
    distinct = feed.dedupe_transactions(tx).where(F.col(KEY).isNotNull()).collect()
    by_customer = {}
    for r in distinct:
        by_customer.setdefault(r[KEY], []).append(r)
    expected = {}
    for cust, rows in by_customer.items():
        rows.sort(key=lambda r: (r["received_at"], r["tx_id"]))
        for i in range(len(rows)):
            prefix = spark.createDataFrame(rows[: i + 1], TX_SCHEMA)
            flagged = model.flag(features.customer_profile(prefix)).first()
            if flagged["is_anomaly"] == 1:
                expected[cust] = (rows[i]["tx_id"], flagged["risk_score"])
                break
    return expected


@pytest.mark.parametrize("slice_seconds", [60, 10**8])
def test_live_scores_and_first_alerts(spark, tx, model, expected_alerts, monkeypatch, slice_seconds):
    from txrisk.streaming import store

    monkeypatch.setattr(store, "CHUNK_SECONDS", slice_seconds)
    work = tempfile.mkdtemp()
    land(tx, f"{work}/landing", bounds(tx, 3))
    glob = f"{work}/landing/delivery_*/*.parquet"
    live.run_live_profiles(live.feed_stream(spark, glob), f"{work}/out", f"{work}/ckpt", model=model, alerts=True)
    final = features.customer_profile(feed.dedupe_transactions(tx))
    want = rows_by_key(model.flag(final).select(KEY, "score", "risk_score", "is_anomaly"))
    got = rows_by_key(live.live_scores(spark, f"{work}/out"))
    assert set(got) == set(want)
    for k in want:
        assert got[k]["score"] == pytest.approx(want[k]["score"], abs=1e-12)
        assert got[k]["is_anomaly"] == want[k]["is_anomaly"]
    expected = expected_alerts
    alerts = rows_by_key(live.live_alerts(spark, f"{work}/out"))
    assert set(alerts) == set(expected)
    for k, (tx_id, score) in expected.items():
        assert alerts[k]["tx_id"] == tx_id
        assert alerts[k]["risk_score"] == pytest.approx(score, abs=1e-9)
    assert all(r["risk_score"] > 0 for r in alerts.values())


@pytest.mark.parametrize("batches", [1, 7])
def test_daily_drift_is_the_same_for_any_batches(spark, tx, model, batches):
    work = tempfile.mkdtemp()
    glob, chunks = f"{work}/landing/delivery_*/*.parquet", bounds(tx, batches)
    for landed in (chunks[: batches // 2 + 1], chunks):  # a stop in between
        land(tx, f"{work}/landing", landed)
        live.run_live_profiles(live.feed_stream(spark, glob), f"{work}/out", f"{work}/ckpt", model=model, daily=True)
    distinct = feed.dedupe_transactions(tx).where(F.col(KEY).isNotNull()).persist()
    found = {r.day: r for r in live.daily_drift(spark, f"{work}/out").collect()}
    days = upsert.delivery_dates(distinct)
    assert sorted(found) == days
    for day in days:
        until = distinct.where(upsert.utc_date(F.col("received_at")) <= F.lit(day))
        active = upsert.delivery(distinct, day).select(KEY).distinct()
        scores = model.flag(features.customer_profile(until)).join(active, KEY).collect()
        alerts = sum(r.is_anomaly for r in scores)
        assert (found[day].n_customers, found[day].n_alerts) == (len(scores), alerts)
        assert found[day].alert_rate == alerts / len(scores)
        assert found[day].mean_score == pytest.approx(sum(r.score for r in scores) / len(scores), abs=1e-12)


@pytest.mark.parametrize("busy_rows", [2, 1000])
def test_running_profiles_continue_from_the_store(spark, tx, monkeypatch, busy_rows):
    from txrisk.streaming import store as store_module

    monkeypatch.setattr(store_module, "BUSY_ROWS", busy_rows)
    once = feed.dedupe_transactions(tx).persist()
    middle = bounds(once, 2)[0][1]
    store = ProfileStore(spark, tempfile.mkdtemp())
    store.apply(once.where(F.col("received_at") < F.lit(middle)), 0, deduplicated=True)
    new = once.where(F.col("received_at") >= F.lit(middle))
    known = store.known(new, 1)
    running = store.running_profiles(new, known).persist()
    assert running.count() == new.where(F.col(KEY).isNotNull()).count()
    last = F.max_by(F.struct(*features.FEATURES), F.struct("received_at", "tx_id")).alias("last")
    after = features.customer_profile(once).join(new.select(KEY).distinct(), KEY, "left_semi")
    assert_profiles_equal(running.groupBy(KEY).agg(last).select(KEY, "last.*"), after)
    assert_profiles_equal(store.evening_profiles(new, known).groupBy(KEY).agg(F.max_by(F.struct(*features.FEATURES), "day").alias("last")).select(KEY, "last.*"), after)


def test_a_batch_with_alerts_is_scored_once(spark, tx, model, monkeypatch):
    work, scored = tempfile.mkdtemp(), []
    flag = type(model).flag
    monkeypatch.setattr(type(model), "flag", lambda self, profiles: scored.append(1) or flag(self, profiles))
    land(tx, f"{work}/landing", bounds(tx, 1))
    live.run_live_profiles(live.feed_stream(spark, f"{work}/landing/delivery_*/*.parquet"), f"{work}/out", f"{work}/ckpt", model=model, alerts=True)
    assert len(scored) == 1


@pytest.mark.parametrize("small_batch", [0, 200_000])
def test_a_batch_with_daily_scores_is_scored_once(spark, tx, model, monkeypatch, small_batch):
    from txrisk.streaming import store

    monkeypatch.setattr(store, "SMALL_BATCH", small_batch)
    work, scored = tempfile.mkdtemp(), []
    flag = type(model).flag
    final = features.customer_profile(feed.dedupe_transactions(tx))
    want = rows_by_key(model.flag(final).select(KEY, "score", "is_anomaly"))
    monkeypatch.setattr(type(model), "flag", lambda self, profiles: scored.append(1) or flag(self, profiles))
    land(tx, f"{work}/landing", bounds(tx, 2))
    live.run_live_profiles(live.feed_stream(spark, f"{work}/landing/delivery_*/*.parquet"), f"{work}/out", f"{work}/ckpt", model=model, daily=True)
    assert len(scored) == 2
    got = rows_by_key(live.live_scores(spark, f"{work}/out"))
    assert set(got) == set(want)
    for k in want:
        assert got[k]["score"] == pytest.approx(want[k]["score"], abs=1e-12)
        assert got[k]["is_anomaly"] == want[k]["is_anomaly"]
    assert_profiles_equal(live.live_profiles(spark, f"{work}/out"), final)


def test_backfill_equals_one_by_one_and_later_deliveries_merge(spark, tx):
    days = upsert.delivery_dates(tx)
    a = tempfile.mkdtemp()
    b = tempfile.mkdtemp()
    upsert.upsert_daily_one_by_one(tx, a)
    head = tx.where(upsert.utc_date(F.col("received_at")) < F.lit(days[-1]))
    store = ProfileStore(spark, b)
    store.backfill(head, upsert.delivery_number(F.col("received_at")))
    upsert.apply_delivery(store, tx, days[-1])
    upsert.apply_delivery(store, tx, days[-1])
    upsert.apply_delivery(store, tx, days[1])
    assert_profiles_equal(store.profiles(), ProfileStore(spark, a).profiles())
    want = features.customer_profile(feed.dedupe_transactions(tx))
    assert_profiles_equal(upsert.upsert_daily(tx, tempfile.mkdtemp()), want)
    for table in ("transactions", "pairs"):
        got = sorted(tuple(r) for r in spark.read.parquet(f"{b}/{table}").collect())
        exp = sorted(tuple(r) for r in spark.read.parquet(f"{a}/{table}").collect())
        assert got == exp


def test_known_ids_are_kept_on_disk_whatever_the_session_uses(spark, tx):
    name = "spark.sql.streaming.stateStore.providerClass"
    before, heap = spark.conf.get(name), "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
    work = tempfile.mkdtemp()
    land(tx, f"{work}/landing", bounds(tx, 1))
    spark.conf.set(name, heap)
    try:
        live.run_ingest(live.feed_stream(spark, f"{work}/landing/delivery_*/*.parquet"), f"{work}/table", f"{work}/ckpt")
        assert spark.conf.get(name) == heap
    finally:
        spark.conf.set(name, before)
    with open(f"{work}/ckpt/offsets/0") as offsets:
        assert "RocksDBStateStoreProvider" in offsets.read()
