"""Case files and the compliance table against their parts."""

from __future__ import annotations

from collections import defaultdict
from itertools import product

import pytest

from txrisk.plans import jobs
from txrisk.schema import KEY
from txrisk.session import read_table


def by(rows, key) -> dict:
    return {r[key]: r for r in rows.collect()}


def test_case_files_hold_the_evidence_of_each_job(spark, mid_dir):
    alerts = {k: r for k, r in by(jobs.risk_results(spark, mid_dir), KEY).items() if r.is_anomaly}
    small, fanout = by(jobs.smurfing_senders(spark, mid_dir), KEY), by(jobs.sender_receiver_fanout(spark, mid_dir), KEY)
    balances, longest = by(jobs.balance_reconciliation(spark, mid_dir), "account"), defaultdict(int)
    for r in jobs.layering_chains(spark, mid_dir).collect():
        for name in (r[KEY], r.nameDest):
            longest[name] = max(longest[name], r.hops)
    rows = jobs.alert_case_files(spark, mid_dir).collect()
    assert len(rows) == len(alerts) and any(r.small_total for r in rows)
    for r in rows:
        a, name = alerts[r[KEY]], r[KEY]
        assert (r.risk_score, r.risk_level, r.cashout_ratio) == (a.risk_score, a.risk_level, a.cashout_ratio)
        assert r.small_total == (pytest.approx(small[name].max_total) if name in small else None)
        assert (r.max_receivers, r.window_start) == (fanout[name].max_receivers, fanout[name].window_start)
        assert r.longest_chain == longest[name]
        own = balances.get(name)
        assert (r.n_mismatched, r.shortfall) == ((own.n_mismatched, pytest.approx(own.shortfall)) if own else (0, 0))


def test_dashboard_groups_in_every_way(spark, small_dir):
    tier = {k: r.risk_level for k, r in by(jobs.risk_results(spark, small_dir), KEY).items()}
    want = defaultdict(lambda: [0, set(), 0.0, 0])
    for r in by(read_table(spark, small_dir, "tx_log"), "tx_id").values():
        if r.step is not None and r[KEY] is not None:
            values = {"day": -(-r.step // 24), "type": r.type, "risk_level": tier[r[KEY]]}
            for chosen in product([True, False], repeat=3):
                names = [n for n, c in zip(values, chosen) if c]
                group = want[",".join(names), *(values[n] if n in names else None for n in values)]
                group[0] += 1
                group[1].add(r[KEY])
                group[2] += r.amount or 0
                group[3] += r.isFraud
    found = jobs.compliance_dashboard(spark, small_dir).collect()
    assert len(found) == len(want)
    for r in found:
        n, senders, amount, fraud = want[tuple(r)[:4]]
        assert tuple(r)[4:] == (n, len(senders), pytest.approx(amount), fraud)


def test_a_busy_alert_isnt_gathered_in_one_task(spark, small_dir):
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = jobs.alert_case_files(spark, small_dir)._jdf.queryExecution().sparkPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    semi = [line for line in plan.splitlines() if "LeftSemi" in line]
    assert semi and all("BroadcastHashJoin" in line for line in semi)
