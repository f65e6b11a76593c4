"""Why a customer was flagged: the features furthest from the population.

For each alert, the features are ranked by the absolute value of their
standardised score (the model's cleaned and scaled input); the top few are
listed with the raw profile value beside it. Sorting happens inside each row
(an array of eleven entries), so there is no shuffle and no per-customer group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txrisk.operators.scaling import Scaler, finite_or_zero
from txrisk.schema import KEY

TOP_DRIVERS = 3


def alert_feature_drivers(results: DataFrame, scaler: Scaler, top: int = TOP_DRIVERS, key: str = KEY) -> DataFrame:
    """nameOrig, driver_rank, feature, value, z, risk_score, risk_level for each alert's top features."""
    entries = []
    for pos, (f, m, s, c) in enumerate(zip(scaler.features, scaler.mean, scaler.scale, scaler.constant)):
        z = F.lit(0.0) if c else (finite_or_zero(F.col(f)) - F.lit(m)) / F.lit(s)
        entries.append(
            F.struct(
                (-F.abs(z)).alias("order"),
                F.lit(pos).alias("position"),
                F.lit(f).alias("feature"),
                F.col(f).cast("double").alias("value"),
                z.alias("z"),
            )
        )
    ranked = F.slice(F.sort_array(F.array(*entries)), 1, top)
    return (
        results.where(F.col("is_anomaly") == F.lit(1))
        .select(key, "risk_score", "risk_level", F.posexplode(ranked).alias("i", "d"))
        .select(
            key,
            (F.col("i") + F.lit(1)).cast("int").alias("driver_rank"),
            F.col("d.feature").alias("feature"),
            F.col("d.value").alias("value"),
            F.col("d.z").alias("z"),
            "risk_score",
            "risk_level",
        )
    )
