"""Laundering patterns that show in the transactions alone, without a fitted model."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txrisk.schema import KEY
from txrisk.sources.feed import dedupe_transactions

REPORTING_LIMIT = 200_000.0
WINDOW_HOURS = 24
#: Gaps up to half a cent are rounding.
TOLERANCE = 0.005


def smurfing_senders(tx: DataFrame, limit: float = REPORTING_LIMIT) -> DataFrame:
    """Senders who keep each transaction under ``limit`` but reach it in total within 24 hours.

    Transactions are summed by sender and hour first, so the window over a sender's
    hours has at most one row for each hour, however much a bulk sender sends.
    """
    small = dedupe_transactions(tx).where((F.col("amount") > 0) & (F.col("amount") < limit) & F.col(KEY).isNotNull() & F.col("step").isNotNull())
    hours = small.groupBy(KEY, "step").agg(F.sum("amount").alias("total"), F.count("*").alias("n"))
    day = Window.partitionBy(KEY).orderBy("step").rangeBetween(1 - WINDOW_HOURS, 0)
    days = hours.select(KEY, "step", F.sum("total").over(day).alias("total"), F.sum("n").over(day).alias("n")).where(F.col("total") >= limit)
    return days.groupBy(KEY).agg(F.min("step").alias("first_step"), F.max("total").alias("max_total"), F.max("n").alias("max_transactions"))


def balance_reconciliation(tx: DataFrame) -> DataFrame:
    """Per account, how often and by how much new balances differ from old balance and amount.

    Every transaction counts for its sender and its receiver. Merchants' balances aren't
    kept, so they are left out, as are entries with a missing or infinite number. An
    account can't be overdrawn: an expected balance below 0 counts as 0.
    """
    sign = F.when(F.col("type") == "CASH_IN", 1).otherwise(-1)
    sender = F.struct(F.col(KEY).alias("account"), F.col("oldbalanceOrg").alias("old"), F.col("newbalanceOrig").alias("new"), sign.alias("sign"))
    receiver = F.struct(F.col("nameDest").alias("account"), F.col("oldbalanceDest").alias("old"), F.col("newbalanceDest").alias("new"), (-sign).alias("sign"))
    entries = dedupe_transactions(tx).where("type IS NOT NULL").select(
        "amount", F.explode(F.array(F.struct(F.lit(True).alias("sends"), sender.alias("e")), F.struct(F.lit(False).alias("sends"), receiver.alias("e"))))
    ).select("amount", "col.sends", "col.e.*")
    known = F.col("account").isNotNull() & (F.col("sends") | ~F.col("account").startswith("M"))
    for c in ("amount", "old", "new"):
        known &= F.abs(c) < float("inf")  # false for NULL, NaN and infinite numbers
    gap = F.col("new") - F.greatest(F.col("old") + F.col("sign") * F.col("amount"), F.lit(0.0))
    gaps = entries.where(known).select("account", F.when(F.abs(gap) > TOLERANCE, gap).otherwise(0.0).alias("gap"))
    return gaps.groupBy("account").agg(
        F.count("*").alias("n_entries"),
        F.count_if(F.col("gap") != 0).alias("n_mismatched"),
        F.sum(F.greatest("gap", F.lit(0.0))).alias("surplus"),
        F.sum(F.greatest(-F.col("gap"), F.lit(0.0))).alias("shortfall"),
    )


SMURFING_SENDERS_SQL = """
WITH small AS (
  SELECT DISTINCT tx_id, nameOrig, step, amount FROM tx_log
  WHERE amount > 0 AND amount < 200000 AND nameOrig IS NOT NULL AND step IS NOT NULL
), days AS (
  SELECT nameOrig, step,
    sum(amount) OVER day AS total, count(*) OVER day AS n
  FROM small WINDOW day AS (PARTITION BY nameOrig ORDER BY step RANGE BETWEEN 23 PRECEDING AND CURRENT ROW)
)
SELECT nameOrig, min(step) AS first_step, max(total) AS max_total, max(n) AS max_transactions
FROM days WHERE total >= 200000 GROUP BY nameOrig
"""

BALANCE_RECONCILIATION_SQL = """
WITH tx AS (SELECT DISTINCT ON (tx_id) * FROM tx_log),
entries AS (
  SELECT nameOrig AS account, amount, oldbalanceOrg AS old, newbalanceOrig AS new,
    CASE WHEN type = 'CASH_IN' THEN 1 ELSE -1 END AS sign FROM tx WHERE type IS NOT NULL
  UNION ALL
  SELECT nameDest, amount, oldbalanceDest, newbalanceDest,
    CASE WHEN type = 'CASH_IN' THEN -1 ELSE 1 END FROM tx WHERE type IS NOT NULL AND nameDest NOT LIKE 'M%'
), gaps AS (
  SELECT account, new - greatest(old + sign * amount, 0) AS gap FROM entries
  WHERE account IS NOT NULL AND isfinite(amount) AND isfinite(old) AND isfinite(new)
)
SELECT account, count(*) AS n_entries, count(*) FILTER (WHERE abs(gap) > 0.005) AS n_mismatched,
  coalesce(sum(gap) FILTER (WHERE gap > 0.005), 0) AS surplus,
  coalesce(-sum(gap) FILTER (WHERE gap < -0.005), 0) AS shortfall
FROM gaps GROUP BY account
"""
