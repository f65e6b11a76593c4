"""Report tables: the data behind the risk charts.

Each chart of the risk report becomes a small table computed on the cluster:
score histograms per class, frequency against volume, cash-out ratio box
statistics and the feature correlation matrix.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txrisk.functions.quantiles import exact_quantiles
from txrisk.schema import FEATURES, KEY

MOMENTS = ["feature_a", "feature_b", "n", "mean_x", "mean_y", "min_x", "max_x", "min_y", "max_y", "xx", "yy", "xy"]
MOMENTS_SCHEMA = "feature_a string, feature_b string, n long, " + ", ".join(f"{m} double" for m in MOMENTS[3:])


def score_histogram(flags: DataFrame, bins: int = 50, column: str = "risk_score") -> DataFrame:
    """Density histogram of ``column`` per class ``is_anomaly``, each over its own range.

    A zero range widens to +-0.5; bin k covers [lo, hi) and the last bin also
    holds its upper edge. Empty bins are listed. Per-class ranges come from a
    two-row aggregate and return to the rows as literals.
    """
    spark = flags.sparkSession
    stats = {
        r["is_anomaly"]: (r["mn"], r["mx"], r["n"])
        for r in flags.groupBy("is_anomaly")
        .agg(F.min(column).alias("mn"), F.max(column).alias("mx"), F.count(F.lit(1)).alias("n"))
        .collect()
    }
    ranges = {}
    for cls, (mn, mx, n) in stats.items():
        if mn is None:
            continue
        if mn == mx:
            mn, mx = mn - 0.5, mx + 0.5
        ranges[cls] = (float(mn), float(mx), int(n))
    if not ranges:
        return spark.createDataFrame(
            [], "is_anomaly int, bin int, lo double, hi double, n bigint, class_size bigint, density double"
        )
    lo_of = F.lit(None).cast("double")
    width_of = F.lit(None).cast("double")
    for cls, (mn, mx, _) in ranges.items():
        lo_of = F.when(F.col("is_anomaly") == F.lit(cls), F.lit(mn)).otherwise(lo_of)
        width_of = F.when(F.col("is_anomaly") == F.lit(cls), F.lit((mx - mn) / bins)).otherwise(width_of)
    bin_no = F.least(F.greatest(F.floor((F.col(column) - lo_of) / width_of) + 1, F.lit(1)), F.lit(bins))
    counts = (
        flags.where(F.col(column).isNotNull())
        .groupBy("is_anomaly", bin_no.cast("int").alias("bin"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    grid_rows = []
    for cls, (mn, mx, n) in ranges.items():
        w = (mx - mn) / bins
        for k in range(1, bins + 1):
            lo = mn + (k - 1) * w
            hi = mx if k == bins else mn + k * w
            grid_rows.append((cls, k, lo, hi, n))
    grid = spark.createDataFrame(grid_rows, "is_anomaly int, bin int, lo double, hi double, class_size bigint")
    # The grid has exactly bins rows per class: a size fixed by the parameters.
    out = grid.join(F.broadcast(counts), ["is_anomaly", "bin"], "left").withColumn(
        "n", F.coalesce(F.col("n"), F.lit(0)).cast("bigint")
    )
    return out.select(
        F.col("is_anomaly").cast("int"),
        F.col("bin").cast("int"),
        "lo",
        "hi",
        "n",
        "class_size",
        (F.col("n") / (F.col("class_size") * (F.col("hi") - F.col("lo")))).alias("density"),
    )


def _with_flags(profile: DataFrame, flags: DataFrame, columns: list[str], key: str) -> DataFrame:
    """Raw ``columns`` beside ``is_anomaly``; no join when the flags already carry them."""
    if all(c in flags.columns for c in columns):
        return flags.select(key, "is_anomaly", *columns)
    return profile.select(key, *columns).join(flags.select(key, "is_anomaly"), on=key)


def frequency_volume(profile: DataFrame, flags: DataFrame, key: str = KEY) -> DataFrame:
    """Transaction count against ln(1 + total volume), per customer and class."""
    total = F.col("total_amount")
    log_total = F.when(total > F.lit(-1.0), F.log1p(total))
    return _with_flags(profile, flags, ["total_transactions", "total_amount"], key).select(
        key, "is_anomaly", "total_transactions", log_total.alias("log_total_amount")
    )


def _box_row(values: DataFrame, cls: int, q1, med, q3, n: int):
    if q1 is None:
        return (cls, n, None, None, None, None, None, None, 0)
    iqr = q3 - q1
    lo_fence, hi_fence = q1 - 1.5 * iqr, q3 + 1.5 * iqr
    v = F.col("v")
    r = values.agg(
        F.min(F.when(v >= F.lit(lo_fence), v)).alias("lw"),
        F.max(F.when(v <= F.lit(hi_fence), v)).alias("uw"),
        F.count_if((v < F.lit(lo_fence)) | (v > F.lit(hi_fence))).alias("out"),
    ).first()
    return (cls, n, q1, med, q3, iqr, r["lw"], r["uw"], int(r["out"]))


BOX_SCHEMA = (
    "is_anomaly int, n bigint, q1 double, median double, q3 double, iqr double,"
    " lower_whisker double, upper_whisker double, n_outliers bigint"
)


def _class_values(profile: DataFrame, flags: DataFrame, column: str, key: str) -> DataFrame:
    return (
        _with_flags(profile, flags, [column], key)
        .select(key, "is_anomaly", F.col(column).cast("double").alias("v"))
        .where(F.col("v").isNotNull())
    )


def cashout_box_stats(profile: DataFrame, flags: DataFrame, column: str = "cashout_ratio", key: str = KEY) -> DataFrame:
    """Box statistics of ``column`` per class: exact interpolated quartiles,
    whiskers at the furthest values within 1.5 IQR, and the outlier count."""
    from pyspark import StorageLevel

    values = _class_values(profile, flags, column, key).persist(StorageLevel.MEMORY_AND_DISK)
    present = sorted(r[0] for r in flags.select("is_anomaly").distinct().collect())
    rows = []
    for cls in present:
        part = values.where(F.col("is_anomaly") == F.lit(cls))
        n, (q1, med, q3) = exact_quantiles(part, "v", [0.25, 0.5, 0.75])
        rows.append(_box_row(part, cls, q1, med, q3, n))
    values.unpersist()
    return profile.sparkSession.createDataFrame(rows, BOX_SCHEMA)


def approx_cashout_box_stats(
    profile: DataFrame, flags: DataFrame, column: str = "cashout_ratio", key: str = KEY, accuracy: int = 10000
) -> DataFrame:
    """As :func:`cashout_box_stats` with quartiles from mergeable quantile sketches.

    One grouped aggregate gives n and the three quartiles of both classes;
    whiskers and outliers follow exactly from those quartiles.
    """
    from pyspark import StorageLevel

    values = _class_values(profile, flags, column, key).persist(StorageLevel.MEMORY_AND_DISK)
    present = sorted(r[0] for r in flags.select("is_anomaly").distinct().collect())
    sketch = {
        r["is_anomaly"]: (int(r["n"]), r["q"])
        for r in values.groupBy("is_anomaly")
        .agg(F.count(F.lit(1)).alias("n"), F.percentile_approx("v", [0.25, 0.5, 0.75], accuracy).alias("q"))
        .collect()
    }
    rows = []
    for cls in present:
        n, q = sketch.get(cls, (0, None))
        part = values.where(F.col("is_anomaly") == F.lit(cls))
        if q is None:
            rows.append(_box_row(part, cls, None, None, None, n))
        else:
            rows.append(_box_row(part, cls, float(q[0]), float(q[1]), float(q[2]), n))
    values.unpersist()
    return profile.sparkSession.createDataFrame(rows, BOX_SCHEMA)


def feature_correlation(profile: DataFrame, features: list[str] = FEATURES) -> DataFrame:
    """Pearson correlation of every feature pair over pairwise-complete rows.

    Strict lower triangle: ``feature_a`` comes after ``feature_b`` in profile
    order. NULL when fewer than two rows pair up or either side is constant
    over them; never a division error. One pass reads each row once: every Arrow
    batch gives one row of moments for each pair, and these few rows are merged
    around the pair's common mean, so large values keep their digits.
    """
    pairs = [(a, b) for i, a in enumerate(features) for b in features[:i]]
    values = profile.select(*(F.col(f).cast("double").alias(f) for f in features))
    moments = values.mapInArrow(_pair_moments(pairs), MOMENTS_SCHEMA)
    pair = Window.partitionBy("feature_a", "feature_b")
    rows = F.sum("n").over(pair)
    # How far each batch's means lie from the pair's own.
    moments = moments.withColumns({
        "dx": F.col("mean_x") - F.sum(F.col("mean_x") * F.col("n")).over(pair) / rows,
        "dy": F.col("mean_y") - F.sum(F.col("mean_y") * F.col("n")).over(pair) / rows,
    })
    stats = moments.groupBy("feature_a", "feature_b").agg(
        F.sum("n").alias("n"),
        (F.min("min_x") < F.max("max_x")).alias("x_varies"),
        (F.min("min_y") < F.max("max_y")).alias("y_varies"),
        F.sum(F.col("xx") + F.col("n") * F.col("dx") * F.col("dx")).alias("xx"),
        F.sum(F.col("yy") + F.col("n") * F.col("dy") * F.col("dy")).alias("yy"),
        F.sum(F.col("xy") + F.col("n") * F.col("dx") * F.col("dy")).alias("xy"),
    )
    corr = F.when(
        (F.col("n") >= F.lit(2)) & F.col("x_varies") & F.col("y_varies"),
        F.try_divide(F.col("xy"), F.sqrt("xx") * F.sqrt("yy")),
    )
    grid = profile.sparkSession.createDataFrame(pairs, "feature_a string, feature_b string")
    # Both sides hold at most one row per feature pair: a size fixed by the feature list.
    return grid.join(F.broadcast(stats.select("feature_a", "feature_b", corr.alias("corr"))),
                     ["feature_a", "feature_b"], "left")


def _pair_moments(pairs: list[tuple[str, str]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """For each batch and pair: rows with both values, their means, ranges and centred sums of products."""

    def moments(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            columns = {name: part.column(name) for name in part.schema.names}
            present = {name: c.is_valid().to_numpy(zero_copy_only=False) for name, c in columns.items()}
            numbers = {name: c.to_numpy(zero_copy_only=False) for name, c in columns.items()}
            out = []
            for a, b in pairs:
                both = present[a] & present[b]
                if not both.any():
                    continue
                x, y = numbers[a][both], numbers[b][both]
                with np.errstate(all="ignore"):
                    mean_x, mean_y = x.mean(), y.mean()
                    dx, dy = x - mean_x, y - mean_y
                    # The least value skips NaN and the greatest one doesn't: a NaN counts as the greatest.
                    ranges = (np.fmin.reduce(x), x.max(), np.fmin.reduce(y), y.max())
                    out.append((a, b, len(x), mean_x, mean_y, *ranges, dx @ dx, dy @ dy, dx @ dy))
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out, strict=True)], names=MOMENTS)

    return moments


def _histogram_sql(flags_sql: str, bins: int = 50, column: str = "risk_score") -> str:
    return f"""
WITH f AS ({flags_sql}),
r AS (
  SELECT is_anomaly,
         CASE WHEN min({column}) = max({column}) THEN min({column}) - 0.5 ELSE min({column}) END AS mn,
         CASE WHEN min({column}) = max({column}) THEN max({column}) + 0.5 ELSE max({column}) END AS mx,
         count(*) AS class_size
  FROM f GROUP BY is_anomaly
),
g AS (
  SELECT r.is_anomaly, CAST(k AS INTEGER) AS bin,
         r.mn + (k - 1) * (r.mx - r.mn) / {bins} AS lo,
         CASE WHEN k = {bins} THEN r.mx ELSE r.mn + k * (r.mx - r.mn) / {bins} END AS hi,
         r.class_size
  FROM r, range(1, {bins + 1}) AS t(k)
),
c AS (
  SELECT f.is_anomaly,
         CAST(least(greatest(floor((f.{column} - r.mn) / ((r.mx - r.mn) / {bins})) + 1, 1), {bins}) AS INTEGER) AS bin,
         count(*) AS n
  FROM f JOIN r USING (is_anomaly) GROUP BY 1, 2
)
SELECT CAST(g.is_anomaly AS INTEGER) AS is_anomaly, g.bin, g.lo, g.hi,
       CAST(coalesce(c.n, 0) AS BIGINT) AS n, CAST(g.class_size AS BIGINT) AS class_size,
       coalesce(c.n, 0) / (g.class_size * (g.hi - g.lo)) AS density
FROM g LEFT JOIN c ON g.is_anomaly = c.is_anomaly AND g.bin = c.bin
"""


def _frequency_sql(profile_sql: str, flags_sql: str) -> str:
    return (
        "SELECT p.nameOrig, f.is_anomaly, p.total_transactions,"
        " CASE WHEN p.total_amount > -1 THEN ln(1 + p.total_amount) END AS log_total_amount"
        f" FROM ({profile_sql}) AS p JOIN ({flags_sql}) AS f ON p.nameOrig = f.nameOrig"
    )


def _box_sql(profile_sql: str, flags_sql: str, column: str = "cashout_ratio") -> str:
    return f"""
WITH v AS (
  SELECT f.is_anomaly, CAST(p.{column} AS DOUBLE) AS v
  FROM ({profile_sql}) AS p JOIN ({flags_sql}) AS f ON p.nameOrig = f.nameOrig
  WHERE p.{column} IS NOT NULL
),
q AS (
  SELECT is_anomaly, count(*) AS n, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
         quantile_cont(v, 0.75) AS q3
  FROM v GROUP BY is_anomaly
)
SELECT CAST(q.is_anomaly AS INTEGER) AS is_anomaly, CAST(q.n AS BIGINT) AS n, q.q1, q.median, q.q3,
       q.q3 - q.q1 AS iqr,
       min(CASE WHEN v.v >= q.q1 - 1.5 * (q.q3 - q.q1) THEN v.v END) AS lower_whisker,
       max(CASE WHEN v.v <= q.q3 + 1.5 * (q.q3 - q.q1) THEN v.v END) AS upper_whisker,
       CAST(sum(CASE WHEN v.v < q.q1 - 1.5 * (q.q3 - q.q1) OR v.v > q.q3 + 1.5 * (q.q3 - q.q1)
                THEN 1 ELSE 0 END) AS BIGINT) AS n_outliers
FROM q JOIN v USING (is_anomaly)
GROUP BY q.is_anomaly, q.n, q.q1, q.median, q.q3
"""


def _correlation_sql(profile_sql: str) -> str:
    parts = []
    for i, a in enumerate(FEATURES):
        for b in FEATURES[:i]:
            xa = f"CASE WHEN {b} IS NOT NULL THEN CAST({a} AS DOUBLE) END"
            xb = f"CASE WHEN {a} IS NOT NULL THEN CAST({b} AS DOUBLE) END"
            parts.append(
                f"SELECT '{a}' AS feature_a, '{b}' AS feature_b,"
                f" CASE WHEN count({xa}) >= 2 AND min({xa}) < max({xa}) AND min({xb}) < max({xb})"
                f" THEN covar_pop({xa}, {xb}) / (stddev_pop({xa}) * stddev_pop({xb})) END AS corr"
                f" FROM ({profile_sql}) AS p"
            )
    return "\nUNION ALL\n".join(parts)


def _sources():
    from txrisk.operators.features import PROFILE_SQL_TEMPLATE
    from txrisk.operators.risk import ANOMALY_FLAGS_SQL

    return PROFILE_SQL_TEMPLATE.format(source="tx_log", min_transactions=1), ANOMALY_FLAGS_SQL


_PROFILE, _FLAGS = _sources()

# Risk-score density histograms of the stand-in classes.
SCORE_HISTOGRAM_SQL = _histogram_sql(_FLAGS)

# Transaction count against log volume per customer.
FREQUENCY_VOLUME_SQL = _frequency_sql(_PROFILE, _FLAGS)

# Cash-out ratio box statistics per stand-in class.
CASHOUT_BOX_STATS_SQL = _box_sql(_PROFILE, _FLAGS)

# Pairwise correlation of the raw profile features.
FEATURE_CORRELATION_SQL = _correlation_sql(_PROFILE)
