"""From a customer score to alerts and risk tiers.

Each step takes any score column, so it works the same on the forest score
and on the stand-in score. Global statistics (the contamination cut and the
tier thresholds) are exact distributed selections that return a few numbers,
which go back to the rows as literals: no shuffle of the scored rows and no
single-partition window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txrisk.functions.quantiles import exact_quantiles
from txrisk.schema import HIGH, KEY, LOW, MEDIUM, NORMAL

CONTAMINATION = 0.01
TIER_PERCENTILES = (0.25, 0.75)


def contamination_cut(
    scores: DataFrame, contamination: float = CONTAMINATION, column: str = "score", n: int | None = None
) -> float | None:
    """The interpolated (1 - contamination) quantile of the scores (``n`` if known)."""
    return exact_quantiles(scores, column, [1.0 - contamination], n=n)[1][0]


def flag_with_cut(scores: DataFrame, cut: float | None, column: str = "score") -> DataFrame:
    """``risk_score`` = score - cut and ``is_anomaly`` = 1 iff it is above 0.

    Ties with the cut are not flagged. With no cut (no scores) nothing is flagged.
    """
    risk = F.col(column) - F.lit(cut).cast("double")
    return scores.withColumns(
        {
            "risk_score": risk,
            "is_anomaly": F.coalesce((risk > F.lit(0.0)).cast("int"), F.lit(0)),
        }
    )


def anomaly_flags(scores: DataFrame, contamination: float = CONTAMINATION, key: str = KEY) -> DataFrame:
    """Flag the top ``contamination`` share of ``score``: risk score and alert flag."""
    cut = contamination_cut(scores, contamination)
    return flag_with_cut(scores, cut).select(key, "score", "risk_score", "is_anomaly")


def tier_thresholds(flags: DataFrame, percentiles: tuple[float, float] = TIER_PERCENTILES) -> tuple[int, float | None, float | None]:
    """(m, low, high): interpolated percentiles of the flagged customers' risk scores."""
    flagged = flags.where(F.col("is_anomaly") == F.lit(1))
    m, (low, high) = exact_quantiles(flagged, "risk_score", list(percentiles))
    return m, low, high


def risk_thresholds(flags: DataFrame, percentiles: tuple[float, float] = TIER_PERCENTILES) -> DataFrame:
    m, low, high = tier_thresholds(flags, percentiles)
    return flags.sparkSession.createDataFrame(
        [(m, low, high)], "n_alerts bigint, low double, high double"
    )


def risk_level(low: float | None, high: float | None) -> Column:
    """First match wins: NORMAL unless flagged; >= high HIGH; >= low MEDIUM; else LOW."""
    score = F.col("risk_score")
    return (
        F.when(F.col("is_anomaly") != F.lit(1), F.lit(NORMAL))
        .when(score >= F.lit(high).cast("double"), F.lit(HIGH))
        .when(score >= F.lit(low).cast("double"), F.lit(MEDIUM))
        .otherwise(F.lit(LOW))
    )


def with_risk_levels(flags: DataFrame, percentiles: tuple[float, float] = TIER_PERCENTILES) -> DataFrame:
    """Add ``risk_level``; tied scores share a level, one alert is HIGH."""
    _, low, high = tier_thresholds(flags, percentiles)
    return flags.withColumn("risk_level", risk_level(low, high))


def alert_order() -> list[Column]:
    return [F.col("risk_score").desc(), F.col(KEY).asc()]


def ranked_alerts(levels: DataFrame) -> DataFrame:
    """Flagged customers with their 1-based rank by risk, highest first."""
    from txrisk.functions.ranking import global_rank

    alerts = levels.where(F.col("is_anomaly") == F.lit(1)).select(KEY, "risk_score", "risk_level")
    return global_rank(alerts, alert_order(), "rank").select("rank", KEY, "risk_score", "risk_level")


def short_label(key: Column) -> Column:
    """'...' and the last six characters of the id (the whole id when shorter)."""
    return F.concat(F.lit("..."), F.right(key, F.lit(6)))


def top_alerts(levels: DataFrame, k: int = 20, rank_type: str = "bigint") -> DataFrame:
    """The ``k`` highest-risk alerts with a short label.

    ``orderBy().limit(k)`` plans as a top-k: each task keeps its best k rows
    and only those are merged.
    """
    top = (
        levels.where(F.col("is_anomaly") == F.lit(1))
        .orderBy(*alert_order())
        .limit(k)
        .select(KEY, "risk_score", "risk_level")
    )
    from pyspark.sql import Window

    rank = F.row_number().over(Window.orderBy(*alert_order())).cast(rank_type)
    return top.select(
        rank.alias("rank"), short_label(F.col(KEY)).alias("label"), KEY, "risk_score", "risk_level"
    )


def _flags_sql(scores_sql: str, contamination: float = CONTAMINATION) -> str:
    return (
        f"SELECT s.nameOrig, s.score, s.score - q.cut AS risk_score,"
        f" CAST(s.score - q.cut > 0 AS INTEGER) AS is_anomaly"
        f" FROM ({scores_sql}) AS s,"
        f" (SELECT quantile_cont(score, {1.0 - contamination!r}) AS cut FROM ({scores_sql}) AS t) AS q"
    )


def _thresholds_sql(flags_sql: str) -> str:
    return (
        "SELECT CAST(count(*) AS BIGINT) AS n_alerts,"
        " quantile_cont(risk_score, 0.25) AS low, quantile_cont(risk_score, 0.75) AS high"
        f" FROM ({flags_sql}) AS f WHERE is_anomaly = 1"
    )


def _levels_sql(flags_sql: str) -> str:
    return (
        "SELECT f.nameOrig, f.risk_score, f.is_anomaly,"
        " CASE WHEN f.is_anomaly <> 1 THEN 'NORMAL' WHEN f.risk_score >= t.high THEN 'HIGH'"
        " WHEN f.risk_score >= t.low THEN 'MEDIUM' ELSE 'LOW' END AS risk_level"
        f" FROM ({flags_sql}) AS f, ({_thresholds_sql(flags_sql)}) AS t"
    )


def _ranked_sql(levels_sql: str) -> str:
    return (
        "SELECT CAST(row_number() OVER (ORDER BY risk_score DESC, nameOrig) AS BIGINT) AS rank,"
        f" nameOrig, risk_score, risk_level FROM ({levels_sql}) AS l WHERE is_anomaly = 1"
    )


def _top_sql(levels_sql: str, k: int = 20) -> str:
    return (
        "SELECT rank, '...' || right(nameOrig, 6) AS label, nameOrig, risk_score, risk_level"
        f" FROM ({_ranked_sql(levels_sql)}) AS r WHERE rank <= {k}"
    )


def _stand_in_sql() -> str:
    from txrisk.operators.scaling import STAND_IN_SCORES_SQL

    return STAND_IN_SCORES_SQL


# Contamination cut on the stand-in score.
ANOMALY_FLAGS_SQL = _flags_sql(_stand_in_sql())

# Tier thresholds of the stand-in alerts.
RISK_THRESHOLDS_SQL = _thresholds_sql(ANOMALY_FLAGS_SQL)

# Risk tier of every customer under the stand-in score.
RISK_LEVELS_SQL = _levels_sql(ANOMALY_FLAGS_SQL)

# Stand-in alerts ranked by risk.
RANKED_ALERTS_SQL = _ranked_sql(RISK_LEVELS_SQL)

# The twenty highest-risk stand-in alerts.
TOP_ALERTS_SQL = _top_sql(RISK_LEVELS_SQL)
