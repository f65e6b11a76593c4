"""Chains, fan-out and sources of cash-outs against plain replays of made-up and stored transactions."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from txrisk.operators import cashouts, layering, stolen_money
from txrisk.schema import TX_SCHEMA
from txrisk.session import read_table

START = datetime(2026, 7, 1, tzinfo=timezone.utc)


def transactions(n: int, accounts: int, steps: int, seed: int) -> list[tuple]:
    """Busy accounts, one of them in a third of all rows, with repeats, missing values and many ties in time."""
    rng = random.Random(seed)

    def account():
        return None if rng.random() < 0.03 else "A0" if rng.random() < 0.3 else f"A{rng.randrange(accounts)}"

    rows = []
    for i in range(n):
        amount = rng.choice([None, float("nan"), 0.0, -5.0]) if rng.random() < 0.05 else rng.randrange(1, 30_000) / 100
        step = None if rng.random() < 0.02 else rng.randrange(1, steps)
        kind = rng.choice(["TRANSFER", "TRANSFER", "CASH_OUT", "CASH_IN", "PAYMENT", "transfer", None])
        at = START + timedelta(minutes=20 * rng.randrange(3 * steps))
        rows.append((i * 7 % n, step, kind, amount, account(), None, None, account(), None, None, 0, 0, at))
    return rows + rng.sample(rows, n // 20)


CASES = [transactions(400, 40, 200, 1), transactions(500, 4, 60, 2), transactions(60, 3, 3, 3), []]


def frame(spark, rows):
    return spark.createDataFrame(rows, TX_SCHEMA).repartition(3)


def in_order(rows) -> list:
    once = {r[0]: r for r in rows if r[1] is not None}
    return sorted(once.values(), key=lambda r: (r[1], r[0]))


def replayed_chains(rows) -> set[tuple]:
    received, out = defaultdict(list), {}
    for tx_id, step, kind, amount, sender, _, _, receiver, *_ in in_order(rows):
        if kind in ("TRANSFER", "CASH_OUT") and sender is not None and sender != receiver:
            earlier = [p for p in received[sender] if p[1] >= step - 24]
            hops, _, previous, first = max(earlier, key=lambda p: (p[0], p[1], p[2]), default=(0, 0, None, tx_id))
            out[tx_id] = (tx_id, sender, receiver, amount, hops + 1, previous, first)
            if kind == "TRANSFER":
                received[receiver].append((hops + 1, step, tx_id, first))
    return {repr(r) for r in out.values() if r[4] > 1}


def replayed_fanout(rows) -> set[tuple]:
    visits = defaultdict(list)
    for r in rows:
        if r[4] is not None:
            visits[r[4]] += [(r[12], r[7])] if r[7] is not None else []
    out = set()
    for sender, seen in visits.items():
        counts = [(len({b for u, b in seen if t <= u < t + timedelta(hours=24)}), t) for t, _ in seen]
        most = max((n for n, _ in counts), default=0)
        out.add((sender, most, min((t for n, t in counts if n == most), default=None)))
    return out


def replayed_sources(rows) -> set[tuple]:
    held, out = defaultdict(list), set()
    for tx_id, step, kind, amount, sender, _, _, receiver, *_ in in_order(rows):
        cents = round(amount * 100) if amount is not None and amount > 0 else 0
        if cents and kind == "CASH_IN" and sender is not None:
            held[sender].append([tx_id, step, cents])
        elif cents and kind == "TRANSFER" and receiver is not None and sender != receiver:
            held[receiver].append([tx_id, step, cents])
        elif cents and kind == "CASH_OUT" and sender is not None:
            while cents and held[sender]:
                entry = held[sender][0]
                used = min(cents, entry[2])
                out.add((tx_id, entry[0], sender, used / 100, step - entry[1]))
                cents, entry[2] = cents - used, entry[2] - used
                if not entry[2]:
                    held[sender].pop(0)
    return out


def replayed_trail(rows) -> set[tuple]:
    held, first, totals = defaultdict(int), {}, defaultdict(lambda: [0, 0, 0])
    for tx_id, step, kind, amount, sender, _, _, receiver, _, _, fraud, *_ in in_order(rows):
        cash = kind == "CASH_OUT"
        if kind not in ("TRANSFER", "PAYMENT", "DEBIT", "CASH_OUT") or sender is None or not (cash or receiver not in (None, sender)):
            continue
        if amount is None or not 0.01 <= amount < float("inf"):
            continue
        moved = min(held[sender], round(amount * 100))
        held[sender] -= moved
        totals[sender][2 if cash else 1] += moved
        handed = 0 if cash else round(amount * 100) if kind == "TRANSFER" and fraud == 1 else moved
        if handed:
            first.setdefault(receiver, step)
            held[receiver] += handed
            totals[receiver][0] += handed
    return {(a, step, *(c / 100 for c in totals[a]), held[a] / 100) for a, step in first.items()}


def with_thefts(rows, every: int) -> list[tuple]:
    return [(*r[:10], int(r[0] % every == 0), *r[11:]) for r in rows]


STOLEN = [with_thefts(transactions(300, 60, 200, 4), 5), with_thefts(transactions(50, 4, 5, 5), 4), transactions(40, 5, 9, 6), []]


@pytest.mark.parametrize("rows", STOLEN, ids=["sparse", "ties", "no thefts", "none"])
def test_stolen_money_equals_a_replay(spark, rows):
    found = stolen_money.stolen_money_trail(frame(spark, rows)).collect()
    assert len(found) == len({r.account for r in found})
    assert set(map(tuple, found)) == replayed_trail(rows)


@pytest.mark.parametrize("rows", CASES, ids=["sparse", "busy", "ties", "none"])
def test_chains_equal_a_replay(spark, rows):
    found = layering.layering_chains(frame(spark, rows)).collect()
    assert len(found) == len({r.tx_id for r in found})
    assert {repr(tuple(r)) for r in found} == replayed_chains(rows)


def utc(row) -> tuple:
    return (*row[:2], row[2] and row[2].astimezone(timezone.utc))


@pytest.mark.parametrize("rows", CASES, ids=["sparse", "busy", "ties", "none"])
def test_fanout_equals_a_full_count(spark, rows):
    found = layering.receiver_fanout(frame(spark, rows)).collect()
    assert len(found) == len({r.nameOrig for r in found})
    assert set(map(utc, found)) == replayed_fanout(rows)


@pytest.mark.parametrize("part_rows", [10, 50_000])
@pytest.mark.parametrize("rows", CASES, ids=["sparse", "busy", "ties", "none"])
def test_cashout_sources_equal_a_replay(spark, rows, part_rows):
    found = cashouts.cashout_sources(frame(spark, rows), part_rows).collect()
    assert len(found) == len({r[:2] for r in found})
    assert set(map(tuple, found)) == replayed_sources(rows)


def test_stored_transactions(spark, mid_dir):
    tx = read_table(spark, mid_dir, "tx_log")
    rows = [tuple(r) for r in tx.collect()]
    assert {repr(tuple(r)) for r in layering.layering_chains(tx).collect()} == replayed_chains(rows)
    assert set(map(tuple, cashouts.cashout_sources(tx).collect())) == replayed_sources(rows)
    assert set(map(tuple, stolen_money.stolen_money_trail(tx).collect())) == replayed_trail(rows)


def test_cashout_sources_read_the_transactions_once(spark):
    seen = spark.sparkContext.accumulator(0)

    @F.udf("double")
    def counted(amount):
        seen.add(1)
        return amount

    rows = frame(spark, CASES[0]).withColumn("amount", counted("amount"))
    cashouts.cashout_sources(rows).collect()
    assert seen.value <= len(CASES[0])
