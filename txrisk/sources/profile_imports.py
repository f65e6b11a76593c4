"""Customer profiles exported by an upstream system."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txrisk.schema import FEATURES, KEY

IMPORT_COLUMNS = [KEY] + FEATURES + ["exported_at"]


def latest_imported_profiles(imports: DataFrame, key: str = KEY) -> DataFrame:
    """Each customer's most recent export, all columns unchanged.

    ``max_by`` is an ordinary aggregate with map-side partial results, so a
    customer exported many times never gathers all its rows in one task. Rows
    equal in key and ``exported_at`` are copies, so any of them may win a tie.
    """
    cols = [c for c in IMPORT_COLUMNS if c != key]
    latest = (
        imports.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.max_by(F.struct(*cols), F.col("exported_at")).alias("_row"))
    )
    return latest.select(key, *[F.col(f"_row.{c}").alias(c) for c in cols])


# Latest export per customer.
LATEST_IMPORTED_PROFILES_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY nameOrig ORDER BY exported_at DESC) AS rn
  FROM profile_imports WHERE nameOrig IS NOT NULL
) AS t WHERE rn = 1
"""


def _import_sql():
    from txrisk.operators.scaling import FEATURES as F11
    from txrisk.operators.scaling import SCALER_STATS_SQL, _clean_sql, _scaled_sql

    clean = _clean_sql(f"({LATEST_IMPORTED_PROFILES_SQL}) AS p")
    audit = (
        "SELECT CAST(count(*) AS BIGINT) AS n_customers, CAST("
        + " + ".join(f"sum(CASE WHEN {f} IS NULL OR isnan(CAST({f} AS DOUBLE)) THEN 1 ELSE 0 END)" for f in F11)
        + " AS BIGINT) AS n_nan, CAST("
        + " + ".join(f"sum(CASE WHEN isinf(CAST({f} AS DOUBLE)) THEN 1 ELSE 0 END)" for f in F11)
        + f" AS BIGINT) AS n_inf FROM ({LATEST_IMPORTED_PROFILES_SQL}) AS p"
    )
    return audit, clean, _scaled_sql(clean, SCALER_STATS_SQL)


# Invalid cells, cleaned rows and scaled rows of the latest imported profiles.
IMPORT_VALUE_AUDIT_SQL, CLEAN_IMPORTED_PROFILES_SQL, SCALE_IMPORTED_PROFILES_SQL = _import_sql()
