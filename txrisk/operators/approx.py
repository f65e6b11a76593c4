"""Approximate variants for data too large for exact statistics.

They trade a stated rank or relative error for bounded state: quantile
summaries (``percentile_approx``) and HyperLogLog sketches for distinct counts. Counts stay exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txrisk.operators.risk import CONTAMINATION, TIER_PERCENTILES
from txrisk.schema import KEY

# Relative rank error of the quantile sketches is 1 / ACCURACY.
ACCURACY = 10000
# Binary logarithm of the distinct-count sketch's size (relative error about 1.6%).
DISTINCT_LOG_SIZE = 12


def approx_alert_cut(scores: DataFrame, contamination: float = CONTAMINATION, key: str = KEY) -> DataFrame:
    """Flag the top ``contamination`` share with one approximate cut for all rows."""
    cut = scores.agg(F.percentile_approx("score", 1.0 - contamination, ACCURACY).alias("cut")).first()["cut"]
    risk = F.col("score") - F.lit(cut).cast("double")
    return scores.select(
        key,
        "score",
        F.lit(cut).cast("double").alias("cut"),
        risk.alias("risk_score"),
        F.coalesce((risk > F.lit(0.0)).cast("int"), F.lit(0)).alias("is_anomaly"),
    )


def approx_risk_thresholds(flags: DataFrame, percentiles=TIER_PERCENTILES) -> DataFrame:
    """Alert count (exact) and the tier thresholds from a quantile sketch."""
    flagged = flags.where(F.col("is_anomaly") == F.lit(1))
    return flagged.agg(
        F.count(F.lit(1)).alias("n_alerts"),
        F.percentile_approx("risk_score", list(percentiles), ACCURACY).alias("q"),
    ).select(
        "n_alerts",
        F.col("q")[0].cast("double").alias("low"),
        F.col("q")[1].cast("double").alias("high"),
    )


def approx_unique_destinations(tx: DataFrame, key: str = KEY) -> DataFrame:
    """Exact row count and an estimated distinct-receiver count per sender.

    One aggregate of HyperLogLog sketches: each task sends one sketch of a few
    kilobytes for each of its senders, so a bulk sender with very many receivers
    costs no more than that. Small counts are exact or nearly so.
    """
    receivers = F.hll_sketch_estimate(F.hll_sketch_agg("nameDest", DISTINCT_LOG_SIZE))
    return tx.where(F.col(key).isNotNull()).groupBy(key).agg(
        F.count(F.lit(1)).alias("total_transactions"),
        F.coalesce(receivers, F.lit(0)).cast("bigint").alias("approx_unique_destinations"),
    )
