"""What investigators and compliance officers look at first: alerts with their evidence, and volumes by risk tier."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txrisk.operators import layering, patterns
from txrisk.schema import KEY
from txrisk.sources.feed import dedupe_transactions

DAY_HOURS = 24
DIMENSIONS = ["day", "type", "risk_level"]


def case_files(tx: DataFrame, results: DataFrame) -> DataFrame:
    """Every alert of ``results`` with the evidence for smurfing, layering, cash-outs and balance manipulation.

    Evidence never adds or removes an alert; where there is none the row says so with 0
    or NULL. Patterns of senders are searched among the alerts' own transactions only, as
    each depends on one sender alone. The alerts' names are sent to every task for that, so that
    a sender with very many transactions isn't gathered in one.
    """
    alerts = results.where(F.col("is_anomaly") == 1).select(KEY, "risk_score", "risk_level", "cashout_ratio")
    own = tx.join(F.broadcast(alerts.select(KEY)), KEY, "left_semi")
    chains = layering.layering_chains(tx).select(F.explode(F.array_distinct(F.array(KEY, "nameDest"))).alias(KEY), "hops")
    evidence = [
        patterns.smurfing_senders(own).select(KEY, F.col("max_total").alias("small_total")),
        layering.receiver_fanout(own),
        chains.groupBy(KEY).agg(F.max("hops").alias("longest_chain")),
        patterns.balance_reconciliation(tx).select(F.col("account").alias(KEY), "n_mismatched", "shortfall"),
    ]
    for found in evidence:
        alerts = alerts.join(found, KEY, "left")
    return alerts.fillna(0, ["longest_chain", "n_mismatched", "shortfall"])


def compliance_dashboard(tx: DataFrame, results: DataFrame) -> DataFrame:
    """Transactions, senders, volume and fraud by day, type and the sender's risk tier, with all subtotals.

    ``grouped_by`` names the columns a row is grouped by; the others are NULL there. A
    missing type is a value of its own. Transactions are summed by sender, day and type
    first, so the eight ways of grouping see only those sums.
    """
    once = dedupe_transactions(tx).where(F.col("step").isNotNull() & F.col(KEY).isNotNull())
    amount = F.when(F.abs("amount") < float("inf"), F.col("amount"))
    sums = once.groupBy(KEY, F.ceil(F.col("step") / DAY_HOURS).cast("int").alias("day"), "type").agg(
        F.count("*").alias("n"), F.sum(amount).alias("amount"), F.count_if(F.col("isFraud") == 1).alias("fraud")
    )
    groups = sums.join(results.select(KEY, "risk_level"), KEY).cube(*DIMENSIONS).agg(
        F.concat_ws(",", *(F.when(F.grouping(d) == 0, F.lit(d)) for d in DIMENSIONS)).alias("grouped_by"),
        F.sum("n").alias("n_transactions"),
        F.count_distinct(KEY).alias("n_senders"),
        F.coalesce(F.sum("amount"), F.lit(0.0)).alias("total_amount"),
        F.sum("fraud").alias("n_fraud"),
    )
    return groups.select("grouped_by", *DIMENSIONS, "n_transactions", "n_senders", "total_amount", "n_fraud")
