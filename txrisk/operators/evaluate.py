"""Alert quality against fraud labels, and run summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txrisk.functions.quantiles import exact_quantiles
from txrisk.schema import HIGH, KEY, LOW, MEDIUM

SWEEP_RATES = (0.001, 0.005, 0.01, 0.02, 0.05)


def alert_precision(labelled: DataFrame) -> DataFrame:
    """Precision, alerts and true positives; always one row (NULL, 0, 0 without alerts)."""
    flagged = F.col("is_anomaly") == F.lit(1)
    n_alerts = F.count_if(flagged)
    tp = F.count_if(flagged & (F.col("is_real_fraud") == F.lit(1)))
    return labelled.agg(
        F.try_divide(tp.cast("double"), n_alerts).alias("precision"),
        n_alerts.cast("bigint").alias("n_alerts"),
        tp.cast("bigint").alias("n_true_positives"),
    )


def risk_summary(levels: DataFrame) -> DataFrame:
    """Totals, alerts, alert rate and alerts per tier; empty tiers report 0."""
    n = F.count(F.lit(1))
    alerts = F.count_if(F.col("is_anomaly") == F.lit(1))

    def tier(name: str):
        return F.count_if((F.col("is_anomaly") == F.lit(1)) & (F.col("risk_level") == F.lit(name)))

    return levels.agg(
        n.alias("n_customers"),
        F.count_if(F.col("is_anomaly") == F.lit(0)).alias("n_normal"),
        alerts.alias("n_alerts"),
        F.try_divide(alerts.cast("double"), n).alias("alert_rate"),
        tier(HIGH).alias("n_high"),
        tier(MEDIUM).alias("n_medium"),
        tier(LOW).alias("n_low"),
    )


def contamination_sweep(
    scores: DataFrame, labels: DataFrame, rates=SWEEP_RATES, key: str = KEY, n: int | None = None
) -> DataFrame:
    """Alerts and precision at several contamination rates, from one scored table.

    The cuts are exact quantiles; one aggregate then counts alerts and true
    positives for every rate at once. When ``scores`` already carries
    ``is_real_fraud`` no join is needed.
    """
    _, cuts = exact_quantiles(scores, "score", [1.0 - c for c in rates], n=n)
    if "is_real_fraud" in scores.columns:
        joined = scores.select(key, "score", "is_real_fraud")
    else:
        joined = scores.select(key, "score").join(labels.select(key, "is_real_fraud"), on=key, how="left")
    fraud = F.coalesce(F.col("is_real_fraud"), F.lit(0)) == F.lit(1)
    aggs = []
    for i, cut in enumerate(cuts):
        above = (F.col("score") - F.lit(cut).cast("double")) > F.lit(0.0)
        aggs += [F.count_if(above).alias(f"a{i}"), F.count_if(above & fraud).alias(f"t{i}")]
    row = joined.agg(*aggs).first()
    out = []
    for i, (rate, cut) in enumerate(zip(rates, cuts)):
        a, t = int(row[f"a{i}"] or 0), int(row[f"t{i}"] or 0)
        out.append((float(rate), cut, a, t, (t / a) if a else None))
    return scores.sparkSession.createDataFrame(
        out, "contamination double, cut double, n_alerts bigint, n_true_positives bigint, precision double"
    )



def _labelled_sql(flags_sql: str, labels_sql: str) -> str:
    return (
        "SELECT f.nameOrig, f.is_anomaly, CAST(coalesce(l.is_real_fraud, 0) AS INTEGER) AS is_real_fraud"
        f" FROM ({flags_sql}) AS f LEFT JOIN ({labels_sql}) AS l ON f.nameOrig = l.nameOrig"
    )


def _precision_sql(labelled_sql: str) -> str:
    return (
        "SELECT CAST(sum(CASE WHEN is_anomaly = 1 AND is_real_fraud = 1 THEN 1 ELSE 0 END) AS DOUBLE)"
        " / nullif(sum(CASE WHEN is_anomaly = 1 THEN 1 ELSE 0 END), 0) AS precision,"
        " CAST(coalesce(sum(CASE WHEN is_anomaly = 1 THEN 1 ELSE 0 END), 0) AS BIGINT) AS n_alerts,"
        " CAST(coalesce(sum(CASE WHEN is_anomaly = 1 AND is_real_fraud = 1 THEN 1 ELSE 0 END), 0) AS BIGINT)"
        f" AS n_true_positives FROM ({labelled_sql}) AS x"
    )


def _summary_sql(levels_sql: str) -> str:
    def tier(name):
        return f"CAST(sum(CASE WHEN is_anomaly = 1 AND risk_level = '{name}' THEN 1 ELSE 0 END) AS BIGINT)"

    return (
        "SELECT CAST(count(*) AS BIGINT) AS n_customers,"
        " CAST(sum(CASE WHEN is_anomaly = 0 THEN 1 ELSE 0 END) AS BIGINT) AS n_normal,"
        " CAST(sum(CASE WHEN is_anomaly = 1 THEN 1 ELSE 0 END) AS BIGINT) AS n_alerts,"
        " CAST(sum(CASE WHEN is_anomaly = 1 THEN 1 ELSE 0 END) AS DOUBLE) / count(*) AS alert_rate,"
        f" {tier('HIGH')} AS n_high, {tier('MEDIUM')} AS n_medium, {tier('LOW')} AS n_low"
        f" FROM ({levels_sql}) AS l"
    )


def _sweep_sql(scores_sql: str, labels_sql: str, rates=SWEEP_RATES) -> str:
    parts = []
    for c in rates:
        parts.append(
            f"SELECT CAST({c!r} AS DOUBLE) AS contamination, q.cut,"
            " CAST(sum(CASE WHEN s.score - q.cut > 0 THEN 1 ELSE 0 END) AS BIGINT) AS n_alerts,"
            " CAST(sum(CASE WHEN s.score - q.cut > 0 AND coalesce(l.is_real_fraud, 0) = 1 THEN 1 ELSE 0 END)"
            " AS BIGINT) AS n_true_positives,"
            " CAST(sum(CASE WHEN s.score - q.cut > 0 AND coalesce(l.is_real_fraud, 0) = 1 THEN 1 ELSE 0 END)"
            " AS DOUBLE) / nullif(sum(CASE WHEN s.score - q.cut > 0 THEN 1 ELSE 0 END), 0) AS precision"
            f" FROM ({scores_sql}) AS s LEFT JOIN ({labels_sql}) AS l ON s.nameOrig = l.nameOrig,"
            f" (SELECT quantile_cont(score, {1.0 - c!r}) AS cut FROM ({scores_sql}) AS t) AS q"
            " GROUP BY q.cut"
        )
    return "\nUNION ALL\n".join(parts)


def _sources():
    from txrisk.operators.features import CUSTOMER_LABELS_SQL
    from txrisk.operators.risk import ANOMALY_FLAGS_SQL, RISK_LEVELS_SQL
    from txrisk.operators.scaling import STAND_IN_SCORES_SQL

    return ANOMALY_FLAGS_SQL, RISK_LEVELS_SQL, CUSTOMER_LABELS_SQL, STAND_IN_SCORES_SQL


_FLAGS, _LEVELS, _LABELS, _SCORES = _sources()

# Stand-in flags with fraud labels.
LABELLED_CUSTOMERS_SQL = _labelled_sql(_FLAGS, _LABELS)

# Precision of the stand-in alerts.
ALERT_PRECISION_SQL = _precision_sql(LABELLED_CUSTOMERS_SQL)

# Totals and tiers of the stand-in scoring.
RISK_SUMMARY_SQL = _summary_sql(_LEVELS)

# Alerts and precision at each contamination rate.
CONTAMINATION_SWEEP_SQL = _sweep_sql(_SCORES, _LABELS)
