"""Does retraining pay? Models of every week, fitted together and tried on the weeks after."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txrisk.functions import isolation
from txrisk.operators import features, risk, scaling
from txrisk.operators import forest as forest_ops
from txrisk.plans.model import RiskModel
from txrisk.schema import FEATURES, KEY
from txrisk.session import job_dir
from txrisk.sources.feed import dedupe_transactions

HOURS = 7 * 24
_INPUTS = [f"_x{i}" for i in range(len(FEATURES))]


def weekly_profiles(tx: DataFrame) -> DataFrame:
    """``week`` (from 1), profile and fraud label of each customer in each week, from that week's transactions alone."""
    once = dedupe_transactions(tx).where("step IS NOT NULL")
    week = F.floor((F.col("step") - 1) / HOURS).cast("int") + 1
    return features.customer_profile(once.withColumn("week", week), with_label=True, by=("week",))


def scaled_by(profiles: DataFrame, scalers: dict[int, scaling.Scaler], model: str) -> DataFrame:
    """Profiles with the forest's inputs, each row scaled by the scaler that its column ``model`` names."""
    rows = [(m, [*s.mean], [*s.scale], [*s.constant]) for m, s in scalers.items()]
    stats = profiles.sparkSession.createDataFrame(rows, f"{model} int, _mean array<double>, _scale array<double>, _constant array<boolean>")
    scaled = profiles.join(F.broadcast(stats), model)  # one row for each model
    inputs = []
    for i, (name, f) in enumerate(zip(_INPUTS, FEATURES, strict=True)):
        z = (scaling.finite_or_zero(F.col(f)) - F.col("_mean")[i]) / F.col("_scale")[i]
        inputs.append(F.round(F.when(F.col("_constant")[i], 0.0).otherwise(z), forest_ops.FOREST_DECIMALS).alias(name))
    return scaled.select(*profiles.columns, *inputs)


def scores_by(rows: DataFrame, forests: dict[int, forest_ops.FittedForest], model: str) -> DataFrame:
    """Scaled rows with the ``score`` that the forest named by their column ``model`` gives them, without the inputs."""
    forest_ops._ship_kernels()
    shared = rows.sparkSession.sparkContext.broadcast({m: f.arrays().parts() for m, f in forests.items()})
    kept = [c for c in rows.columns if c not in _INPUTS]

    def walk(batches):
        for batch in batches:
            x = np.column_stack([batch.column(c).to_numpy(zero_copy_only=False) for c in _INPUTS])
            which, scores = batch.column(model).to_numpy(zero_copy_only=False), np.zeros(len(x))
            for m in np.unique(which):
                scores[which == m] = isolation.score_rows(shared.value[m], x[which == m])
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(scores)], [*kept, "score"])

    return rows.mapInArrow(walk, rows.select(*kept, F.lit(0.0).alias("score")).schema)


def fit_models(
    profiles: DataFrame, group: str, num_trees: int = forest_ops.NUM_TREES, max_samples: int = forest_ops.MAX_SAMPLES, contamination: float = risk.CONTAMINATION
) -> dict[int, RiskModel]:
    """A risk model for each value of the column ``group``, equal to one fitted on that group's profiles alone.

    Scalers, samples, trees and scores of all groups come from the same four jobs; only
    the cuts are taken one after the other. A model holds about 2 MB and all are held at once.
    """
    rows = profiles.select(F.col(group).cast("int").alias(group), KEY, *(scaling.finite_or_zero(F.col(f)).alias(f) for f in FEATURES))
    scalers = {r[group]: scaling.scaler_from(r) for r in rows.groupBy(group).agg(*scaling.scaler_aggregates()).collect()}
    if not scalers:
        return {}
    sizes = {g: s.n for g, s in scalers.items()}
    psi = {g: forest_ops.sample_size(n, max_samples) for g, n in sizes.items()}
    inputs = scaled_by(rows, scalers, group).persist(StorageLevel.MEMORY_AND_DISK)
    named = inputs.select(group, KEY, *(F.col(x).alias(f) for x, f in zip(_INPUTS, FEATURES, strict=True)))
    samples = forest_ops.draw_tree_samples(named, sizes, num_trees, max_samples, group=group)
    nodes = forest_ops.fit_forest(samples, psi, group=group).toPandas()
    forests = {g: forest_ops.FittedForest(own.drop(columns=group), num_trees, psi[g]) for g, own in nodes.groupby(group)}
    scored = scores_by(inputs.select(group, KEY, *_INPUTS), forests, group).persist(StorageLevel.MEMORY_AND_DISK)
    cuts = {g: risk.contamination_cut(scored.where(F.col(group) == g), contamination, n=n) for g, n in sizes.items()}
    inputs.unpersist()
    scored.unpersist()
    return {g: RiskModel(scalers[g], forests[g], cuts[g], contamination) for g in sizes}


def weekly_retraining(tx: DataFrame) -> DataFrame:
    """Per week but the first: how last week's model and the first week's find its fraud.

    Each week's customers are profiled on its transactions alone and scored, without
    refitting, by the model of the latest earlier week with customers ("fresh") and by that
    of the first one ("frozen"). Hits are alerts on customers with a fraud that week.
    """
    spark = tx.sparkSession
    path = job_dir(spark, "weekly-profiles")
    weekly_profiles(tx).write.parquet(path)
    profiles = spark.read.parquet(path)
    weeks = sorted(r.week for r in profiles.select("week").distinct().collect())
    columns = "week int, n_customers long, n_fraud long, fresh_alerts long, fresh_hits long, fresh_precision double, frozen_alerts long, frozen_hits long, frozen_precision double"
    if len(weeks) < 2:
        return spark.createDataFrame([], columns)
    models = fit_models(profiles.where(F.col("week") < weeks[-1]), "week")
    tried = [(week, kind, m, models[m].cut) for before, week in zip(weeks, weeks[1:]) for kind, m in (("fresh", before), ("frozen", weeks[0]))]
    pairs = spark.createDataFrame(tried, "week int, kind string, model int, cut double")
    rows = profiles.join(F.broadcast(pairs), "week")  # two rows for each week
    scored = scores_by(scaled_by(rows, {m: models[m].scaler for m in models}, "model"), {m: models[m].forest for m in models}, "model")
    alert = F.col("score") - F.col("cut") > 0
    fraud = F.col("is_real_fraud") == 1

    def counts(kind: str) -> list:
        own = alert & (F.col("kind") == kind)
        alerts, hits = F.count_if(own), F.count_if(own & fraud)
        return [alerts.alias(f"{kind}_alerts"), hits.alias(f"{kind}_hits"), F.try_divide(hits, alerts).alias(f"{kind}_precision")]

    fresh = F.col("kind") == "fresh"
    return scored.groupBy("week").agg(F.count_if(fresh).alias("n_customers"), F.count_if(fresh & fraud).alias("n_fraud"), *counts("fresh"), *counts("frozen"))
