"""Customer profiles on hand-computed and made-up rows, including odd rows."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from txrisk.operators import features
from txrisk.schema import TX_SCHEMA

T0 = dt.datetime(2026, 7, 1, 0, 0, 0)


def tx_row(tx_id, step, type_, amount, orig, old, new, dest, fraud=0, received=None):
    received = received or T0 + dt.timedelta(hours=step)
    return (tx_id, step, type_, amount, orig, old, new, dest, 0.0, 0.0, fraud, 0, received)


def made_up_feed(spark):
    """A small invented feed: a busy sender, repeats, NULLs, odd type text, late rows."""
    rng = random.Random(7)
    rows = []
    tx_id = 100
    customers = ["C1", "C2", " C3", "C4", "C5", None]
    for day in range(4):
        for _ in range(14):
            tx_id += 1
            orig = rng.choice(customers + ["C1", "C1"])
            step = day * 24 + rng.randint(1, 23)
            amount = rng.choice([None, round(rng.uniform(1, 5e5), 2), 100.0, -5.0])
            type_ = rng.choice(["CASH_OUT", "TRANSFER", "PAYMENT", "cash_out", "CASH_IN ", None])
            dest = rng.choice(["M1", "M2", "C9", "C8", None, "X" * 300])
            late = dt.timedelta(hours=rng.choice([0, 0, 0, 30]))
            old = rng.choice([None, 1000.0, 50.0])
            new = rng.choice([None, 0.0, 900.0])
            row = tx_row(tx_id, step, type_, amount, orig, old, new, dest, rng.choice([0, 0, 1]),
                         T0 + dt.timedelta(hours=step, minutes=rng.randint(0, 59)) + late)
            rows.append(row)
            if rng.random() < 0.15:
                rows.append(row)
    return spark.createDataFrame(rows, TX_SCHEMA)


def hand_feed(spark):
    rows = [
        tx_row(1, 1, "CASH_OUT", 100.0, "C1", 1000.0, 900.0, "M1"),
        tx_row(2, 2, "TRANSFER", 300.0, "C1", 900.0, 600.0, "M2", fraud=1),
        tx_row(3, 3, "PAYMENT", 50.0, "C2", 50.0, 0.0, "M1"),
        tx_row(4, 4, "CASH_IN", 200.0, "C3", 0.0, 200.0, "M3"),
        tx_row(5, 5, "CASH_IN", 200.0, "C3", 200.0, 400.0, "M3"),
        tx_row(6, 6, "DEBIT", None, "C4", 10.0, 10.0, None),
        tx_row(7, 7, "CASH_OUT", 70.0, None, 70.0, 0.0, "M1", fraud=1),
    ]
    return spark.createDataFrame(rows, TX_SCHEMA)


def test_hand_computed_profile(spark):
    got = [tuple(r) for r in features.order_profiles(features.customer_profile(hand_feed(spark))).collect()]
    assert got == [
        ("C1", 2, 200.0, 300.0, 400.0, 100.0, 950.0, 200.0, 1, 1, 0.5, 2),
        ("C3", 2, 200.0, 200.0, 400.0, 0.0, 100.0, -200.0, 0, 0, 0.0, 1),
        ("C2", 1, 50.0, 50.0, 50.0, 0.0, 50.0, 50.0, 0, 0, 0.0, 1),
        ("C4", 1, None, None, None, 0.0, 10.0, 0.0, 0, 0, 0.0, 0),
    ]


def test_threshold_drops_customers_never_rows(spark):
    tx = made_up_feed(spark)
    every = {r["nameOrig"]: r for r in features.customer_profile(tx).collect()}
    two = {r["nameOrig"]: r for r in features.customer_profile(tx, min_transactions=2).collect()}
    assert set(two) == {k for k, r in every.items() if r["total_transactions"] >= 2}
    for k in two:
        assert two[k] == every[k]


def test_names_compare_exactly_and_types_do_not_fold(spark):
    tx = made_up_feed(spark)
    prof = {r["nameOrig"]: r for r in features.customer_profile(tx).collect()}
    assert " C3" in prof and "C3" not in prof and None not in prof
    rows = [r for r in tx.collect() if r["nameOrig"] == "C1"]
    assert prof["C1"]["cashout_count"] == sum(1 for r in rows if r["type"] == "CASH_OUT")
    assert prof["C1"]["total_transactions"] == len(rows)


def test_float32_narrowing(spark):
    df = spark.createDataFrame([tx_row(1, 1, "CASH_OUT", 1234567.89, "C1", 1234567.89, 0.0, "M1")], TX_SCHEMA)
    row = features.customer_profile(features.narrow_money_to_float32(df)).first()
    assert row["total_amount"] == 1234567.875
    assert row["avg_balance_before"] == 1234567.875


def test_labels_and_ingest_profile(spark):
    tx = hand_feed(spark)
    labels = {r["nameOrig"]: r["is_real_fraud"] for r in features.customer_labels(tx).collect()}
    assert labels == {"C1": 1, "C2": 0, "C3": 0, "C4": 0}
    p = features.ingest_profile(tx).first()
    assert (p["n_rows"], p["n_fraud"]) == (7, 2)
    assert p["fraud_rate"] == pytest.approx(2 / 7)


def test_active_customers_and_transactions(spark):
    tx = made_up_feed(spark)
    active = {r["nameOrig"]: r["total_transactions"] for r in features.active_customers(tx, 10).collect()}
    rows = features.active_transactions(tx, 10).collect()
    assert len(rows) == sum(active.values())
    assert all(r["nameOrig"] in active for r in rows)


def test_profile_ranking_is_dense(spark):
    prof = features.customer_profile(made_up_feed(spark))
    ranked = features.profile_ranking(prof).collect()
    assert sorted(r["rank"] for r in ranked) == list(range(1, len(ranked) + 1))
    by_rank = [r["nameOrig"] for r in sorted(ranked, key=lambda r: r["rank"])]
    assert by_rank == [r["nameOrig"] for r in features.order_profiles(prof).collect()]
