"""Feature matrix preparation: audit, clean, fit and apply the standard scaler.

The model never sees the raw profile. Cleaning and scaling write new columns
of a separate frame keyed by ``nameOrig``; reports keep reading the raw
profile with its NULLs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txrisk.operators.features import PROFILE_SQL_TEMPLATE
from txrisk.schema import FEATURES, KEY

INF = float("inf")

# Fitted statistics are kept to this many significant digits, so that the
# order in which partial sums were merged cannot change a fitted model.
STAT_DIGITS = 12


def finite_or_zero(c: Column) -> Column:
    """The value as DOUBLE when finite; NULL, NaN, +Inf and -Inf become 0.0.

    ``abs(x) < inf`` is false for NaN (NaN sorts above every number) and NULL
    for NULL, so one comparison rejects all four.
    """
    x = c.cast("double")
    return F.when(F.abs(x) < F.lit(INF), x).otherwise(F.lit(0.0))


def clean_features(profile: DataFrame, features: list[str] = FEATURES, key: str = KEY) -> DataFrame:
    """Key plus each feature as a finite DOUBLE, invalid cells set to 0.0."""
    return profile.select(key, *[finite_or_zero(F.col(c)).alias(c) for c in features])


def invalid_value_audit(profile: DataFrame, features: list[str] = FEATURES) -> DataFrame:
    """Customers, features, and the NULL-or-NaN and infinite cells the model would see."""
    nan_cells = [F.count_if(F.col(c).isNull() | F.isnan(F.col(c).cast("double"))) for c in features]
    inf_cells = [F.count_if(F.abs(F.col(c).cast("double")) == F.lit(INF)) for c in features]
    return profile.agg(
        F.count(F.lit(1)).alias("n_customers"),
        F.lit(len(features)).cast("int").alias("n_features"),
        sum(nan_cells[1:], nan_cells[0]).cast("bigint").alias("n_nan"),
        sum(inf_cells[1:], inf_cells[0]).cast("bigint").alias("n_inf"),
    )


def import_value_audit(profile: DataFrame, features: list[str] = FEATURES) -> DataFrame:
    """Customers and invalid cells of imported profiles."""
    return invalid_value_audit(profile, features).select("n_customers", "n_nan", "n_inf")


def _round_sig(x: float | None, digits: int = STAT_DIGITS) -> float | None:
    if x is None:
        return None
    return float(f"{x:.{digits}g}")


@dataclass(frozen=True)
class Scaler:
    """Per-feature mean and scale fitted on one feature matrix.

    A small value (one entry per feature) that can be applied to any rows;
    applying it never refits.
    """

    features: tuple[str, ...]
    mean: tuple[float, ...]
    std: tuple[float, ...]
    constant: tuple[bool, ...]
    n: int = 0

    @property
    def scale(self) -> tuple[float, ...]:
        return tuple(1.0 if c else s for s, c in zip(self.std, self.constant))

    def columns(self, key: str = KEY) -> list[Column]:
        out = [F.col(key)]
        for f, m, s, c in zip(self.features, self.mean, self.scale, self.constant):
            if c:
                out.append(F.lit(0.0).alias(f))
            else:
                out.append(((F.col(f) - F.lit(m)) / F.lit(s)).alias(f))
        return out

    def transform(self, clean: DataFrame, key: str = KEY) -> DataFrame:
        """(x - mean) / scale per feature; constant features become 0."""
        return clean.select(*self.columns(key))

    def to_frame(self, spark: SparkSession) -> DataFrame:
        schema = T.StructType(
            [
                T.StructField("feature", T.StringType()),
                T.StructField("position", T.IntegerType()),
                T.StructField("mean", T.DoubleType()),
                T.StructField("std", T.DoubleType()),
                T.StructField("constant", T.BooleanType()),
                T.StructField("scale", T.DoubleType()),
            ]
        )
        rows = [
            (f, i + 1, m, s, c, sc)
            for i, (f, m, s, c, sc) in enumerate(
                zip(self.features, self.mean, self.std, self.constant, self.scale)
            )
        ]
        return spark.createDataFrame(rows, schema)


def scaler_aggregates(features: list[str] = FEATURES) -> list[Column]:
    """What ``scaler_from`` needs to know of a feature matrix."""
    aggs = [F.count(F.lit(1)).alias("__n")]
    for f in features:
        aggs += [
            F.avg(f).alias(f"{f}__mean"),
            F.stddev_pop(f).alias(f"{f}__std"),
            (F.min(f) == F.max(f)).alias(f"{f}__const"),
        ]
    return aggs


def scaler_from(row: Row, features: list[str] = FEATURES) -> Scaler:
    """The scaler of the matrix that ``scaler_aggregates`` summed up as ``row``."""
    consts = tuple(bool(row[f"{f}__const"]) for f in features)
    means = tuple(_round_sig(row[f"{f}__mean"]) for f in features)
    stds = tuple(0.0 if const else _round_sig(row[f"{f}__std"]) for f, const in zip(features, consts))
    return Scaler(tuple(features), means, stds, consts, int(row["__n"]))


def fit_scaler(clean: DataFrame, features: list[str] = FEATURES) -> Scaler:
    """Mean and population deviation of every feature, in one aggregate.

    A feature is constant when its minimum equals its maximum (a zero deviation
    is not trusted: partial sums can leave a tiny remainder); its scale is 1.
    Fails on an empty matrix.
    """
    row = clean.agg(*scaler_aggregates(features)).first()
    if not row or row["__n"] == 0:
        raise ValueError("cannot fit a scaler on an empty feature matrix")
    return scaler_from(row, features)


def scaled_diagnostics(scaled: DataFrame, features: list[str] = FEATURES, key: str = KEY) -> DataFrame:
    """Rows, features, and mean and population deviation over all cells."""
    cells = scaled.unpivot(key, features, "feature", "value")
    # Every row gives exactly one cell per feature, so rows = cells / features.
    return cells.agg(
        (F.count(F.lit(1)) / F.lit(len(features))).cast("bigint").alias("n_rows"),
        F.lit(len(features)).cast("int").alias("n_features"),
        F.avg("value").alias("mean"),
        F.stddev_pop("value").alias("std"),
    )


def stand_in_score(scaler: Scaler, profile: DataFrame) -> Column:
    """The stand-in score as one expression over raw profile columns (cleaned, then scaled)."""
    terms = []
    for f, m, sc, c in zip(scaler.features, scaler.mean, scaler.scale, scaler.constant):
        if c:
            continue
        z = (finite_or_zero(F.col(f)) - F.lit(m)) / F.lit(sc)
        terms.append(z * z)
    return sum(terms[1:], terms[0]) if terms else F.lit(0.0)


def _clean_sql(source: str) -> str:
    cols = ",\n  ".join(
        f"CASE WHEN isfinite(CAST({f} AS DOUBLE)) THEN CAST({f} AS DOUBLE) ELSE 0.0 END AS {f}"
        for f in FEATURES
    )
    return f"SELECT nameOrig,\n  {cols}\nFROM {source}"


def _scaler_sql(clean: str) -> str:
    parts = []
    for i, f in enumerate(FEATURES):
        parts.append(
            f"SELECT '{f}' AS feature, {i + 1} AS position, avg({f}) AS mean,"
            f" CASE WHEN min({f}) = max({f}) THEN 0.0 ELSE stddev_pop({f}) END AS std,"
            f" min({f}) = max({f}) AS constant,"
            f" CASE WHEN min({f}) = max({f}) THEN 1.0 ELSE stddev_pop({f}) END AS scale"
            f" FROM ({clean}) AS c"
        )
    return "\nUNION ALL\n".join(parts)


def _scaled_sql(clean: str, scaler: str) -> str:
    cols = ",\n  ".join(
        f"(c.{f} - s{i}.mean) / s{i}.scale * CASE WHEN s{i}.constant THEN 0.0 ELSE 1.0 END AS {f}"
        for i, f in enumerate(FEATURES)
    )
    joins = "\n".join(
        f"CROSS JOIN (SELECT * FROM sc WHERE feature = '{f}') AS s{i}" for i, f in enumerate(FEATURES)
    )
    return f"WITH sc AS ({scaler})\nSELECT c.nameOrig,\n  {cols}\nFROM ({clean}) AS c\n{joins}"


_PROFILE = PROFILE_SQL_TEMPLATE.format(source="tx_log", min_transactions=1)

# Model feature matrix of the feed's profiles: invalid cells set to 0.0.
CLEAN_FEATURES_SQL = _clean_sql(f"({_PROFILE}) AS p")

# Invalid cells in the feed's profiles.
INVALID_VALUE_AUDIT_SQL = (
    "SELECT CAST(count(*) AS BIGINT) AS n_customers, 11 AS n_features, CAST("
    + " + ".join(f"sum(CASE WHEN {f} IS NULL OR isnan(CAST({f} AS DOUBLE)) THEN 1 ELSE 0 END)" for f in FEATURES)
    + " AS BIGINT) AS n_nan, CAST("
    + " + ".join(f"sum(CASE WHEN isinf(CAST({f} AS DOUBLE)) THEN 1 ELSE 0 END)" for f in FEATURES)
    + f" AS BIGINT) AS n_inf FROM ({_PROFILE}) AS p"
)

# Scaler fitted on the feed's feature matrix.
SCALER_STATS_SQL = _scaler_sql(CLEAN_FEATURES_SQL)

# Standardised feature matrix of the feed's profiles.
SCALED_FEATURES_SQL = _scaled_sql(CLEAN_FEATURES_SQL, SCALER_STATS_SQL)

# Shape, mean and deviation over all cells of the standardised matrix.
SCALED_DIAGNOSTICS_SQL = (
    f"WITH s AS ({SCALED_FEATURES_SQL}), cells AS (UNPIVOT s ON "
    + ", ".join(FEATURES)
    + " INTO NAME feature VALUE value)"
    " SELECT (SELECT CAST(count(*) AS BIGINT) FROM s) AS n_rows, 11 AS n_features,"
    " avg(value) AS mean, stddev_pop(value) AS std FROM cells"
)

# Stand-in score: the sum of squared standardised features.
STAND_IN_SCORES_SQL = (
    f"SELECT nameOrig, "
    + " + ".join(f"{f} * {f}" for f in FEATURES)
    + f" AS score FROM ({SCALED_FEATURES_SQL}) AS s"
)
