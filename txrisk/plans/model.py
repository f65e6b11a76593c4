"""Fit the whole risk model once and apply it to any profile rows.

The fitted model is three small values: the scaler (one mean and scale per
feature), the forest's node table, and the contamination cut. Applying it
to new rows (imported profiles, streamed profiles) never refits anything.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.operators import forest as forest_ops
from txrisk.operators import risk, scaling
from txrisk.schema import FEATURES, KEY, RESULT_COLUMNS
from txrisk.session import path_exists

SETTINGS = "num_trees int, sample_size int, n long, cut double, contamination double, low double, high double"
_TMP = [f"__x{i}" for i in range(len(FEATURES))]


@dataclass
class RiskModel:
    scaler: scaling.Scaler
    forest: forest_ops.FittedForest
    cut: float | None
    contamination: float
    low: float | None = None  # risk scores from which an alert is MEDIUM and HIGH
    high: float | None = None

    def score(self, profiles: DataFrame) -> DataFrame:
        """Append ``score`` to profile rows (any other columns pass through)."""
        return score_profiles(profiles, self.scaler, self.forest)

    def flag(self, profiles: DataFrame) -> DataFrame:
        """Append ``score``, ``risk_score`` and ``is_anomaly`` with the fitted cut."""
        return risk.flag_with_cut(self.score(profiles), self.cut)

    def grade(self, profiles: DataFrame) -> DataFrame:
        """The results table of profile rows, graded with the saved tiers.

        A customer's row depends on its own profile alone. Where training flagged
        nobody, every alert is HIGH.
        """
        high = self.high if self.high is not None else float("-inf")
        return self.flag(profiles).withColumn("risk_level", risk.risk_level(self.low, high)).select(*RESULT_COLUMNS)


def save_model(fitted: FitResult, path: str) -> None:
    """Write scaler, forest, cut and tier thresholds as tables under ``path``, replacing an earlier model."""
    spark, model = fitted.scored.sparkSession, fitted.model
    _, low, high = risk.tier_thresholds(risk.flag_with_cut(fitted.scored, model.cut))
    settings = [(model.forest.num_trees, model.forest.sample_size, model.scaler.n, model.cut, model.contamination, low, high)]
    model.scaler.to_frame(spark).write.mode("overwrite").parquet(f"{path}/scaler")
    fitted.nodes.write.mode("overwrite").parquet(f"{path}/forest_nodes")
    spark.createDataFrame(settings, SETTINGS).write.mode("overwrite").parquet(f"{path}/settings")


def load_model(spark: SparkSession, path: str) -> RiskModel:
    """The model that ``save_model`` wrote; nothing is refitted and no training data is read."""
    rows = spark.read.parquet(f"{path}/scaler").orderBy("position").collect()
    s = spark.read.parquet(f"{path}/settings").first()
    scaler = scaling.Scaler(*(tuple(r[c] for r in rows) for c in ("feature", "mean", "std", "constant")), s["n"])
    forest = forest_ops.FittedForest.from_nodes(spark.read.parquet(f"{path}/forest_nodes"), s["num_trees"], s["sample_size"])
    return RiskModel(scaler, forest, s["cut"], s["contamination"], s["low"], s["high"])


def fitted_once(path: str, spark: SparkSession, fit: Callable[[], FitResult]) -> RiskModel:
    """The model saved at ``path``. Only if there is none yet, ``fit`` makes one, which is saved first.

    A job that restarts, on more data too, so goes on with the model it began with.
    """
    if not path_exists(spark, f"{path}/settings/_SUCCESS"):  # written last
        save_model(fit(), path)
    return load_model(spark, path)


def model_inputs(profiles: DataFrame, scaler: scaling.Scaler) -> list:
    """Cleaned, scaled and rounded feature expressions, named ``__x0``..``__x10``."""
    out = []
    for name, f, m, s, c in zip(_TMP, scaler.features, scaler.mean, scaler.scale, scaler.constant):
        x = scaling.finite_or_zero(F.col(f))
        z = F.lit(0.0) if c else (x - F.lit(m)) / F.lit(s)
        out.append(F.round(z, forest_ops.FOREST_DECIMALS).alias(name))
    return out


def score_profiles(profiles: DataFrame, scaler: scaling.Scaler, forest: forest_ops.FittedForest) -> DataFrame:
    """Score raw profile rows; the raw columns travel through unchanged."""
    rows = profiles.select(*[F.col(c) for c in profiles.columns], *model_inputs(profiles, scaler))
    return forest_ops.score_rows(rows, forest, features=_TMP, keep=profiles.columns)


@dataclass
class FitResult:
    model: RiskModel
    samples: DataFrame
    nodes: DataFrame
    scored: DataFrame  # profile rows + score, persisted
    n: int


def fit_risk_model(
    profiles: DataFrame,
    num_trees: int = forest_ops.NUM_TREES,
    max_samples: int = forest_ops.MAX_SAMPLES,
    seed: int = forest_ops.SEED,
    contamination: float = risk.CONTAMINATION,
    method: str = "xxhash64",
    key: str = KEY,
) -> FitResult:
    """Fit scaler, forest and cut on ``profiles`` (raw, one row per customer)."""
    spark = profiles.sparkSession
    clean = scaling.clean_features(profiles)
    scaler = scaling.fit_scaler(clean)
    inputs = profiles.select(key, *model_inputs(profiles, scaler))
    n = scaler.n
    samples = forest_ops.draw_tree_samples(
        inputs.toDF(key, *FEATURES), n, num_trees, max_samples, seed, method, key
    )
    psi = forest_ops.sample_size(n, max_samples)
    nodes_df = forest_ops.fit_forest(samples, psi, seed)
    fitted = forest_ops.FittedForest.from_nodes(nodes_df, num_trees, psi)
    scored = score_profiles(profiles, scaler, fitted).persist(StorageLevel.MEMORY_AND_DISK)
    cut = risk.contamination_cut(scored, contamination, n=n)
    model = RiskModel(scaler, fitted, cut, contamination)
    return FitResult(model, samples, fitted.node_frame(spark), scored, n)
