"""The whole risk job, from delivered CSV files to exported results and reports.

Validate headers and reject bad files, load the rest, store the loaded
transactions (replacing the earlier table), profile every sender, fit the
scaler, forest and cut, tier the alerts, evaluate them against the fraud
labels, and write results, alerts, metrics and report tables. Every output
is replaced on a rerun.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from txrisk.operators import evaluate, features, forest, reports, risk
from txrisk.plans.model import fit_risk_model
from txrisk.schema import RESULT_COLUMNS
from txrisk.sources import csv_lines, export


@dataclass
class PipelineOutputs:
    results: DataFrame
    alerts: DataFrame
    metrics: DataFrame
    summary: DataFrame
    folder: str


def write_together(spark: SparkSession, out: str, tables: dict[str, Callable[[], DataFrame]]) -> None:
    """Write each table to its folder under ``out``, all at the same time.

    Each is a few short jobs that leave most of a cluster idle when run one by one.
    The first failure is raised once all have ended.
    """

    def write(name: str) -> None:
        tables[name]().write.mode("overwrite").parquet(f"{out}/{name}")

    inherit = inheritable_thread_target(spark)
    with ThreadPoolExecutor(len(tables)) as pool:
        for done in [pool.submit(inherit(write), name) for name in tables]:
            done.result()


def run_risk_job(
    lines: DataFrame,
    out: str,
    num_trees: int = forest.NUM_TREES,
    max_samples: int = forest.MAX_SAMPLES,
    seed: int = forest.SEED,
    contamination: float = risk.CONTAMINATION,
    min_transactions: int = 1,
) -> PipelineOutputs:
    """Run every step on the delivered ``lines``, writing all outputs under ``out``.

    Customers with fewer than ``min_transactions`` rows are left out.
    """
    spark = lines.sparkSession
    delivery = csv_lines.CsvDelivery(lines)
    # The check parses every line; the others read the parsed lines.
    delivery.check.write.mode("overwrite").parquet(f"{out}/file_check")
    write_together(spark, out, {
        "rejected_files": delivery.rejected,
        "transactions": delivery.loaded,
        "load_summary": delivery.summary,
    })
    tx = spark.read.parquet(f"{out}/transactions")

    # The profile is stored and read back: the one wide shuffle of the job is
    # not recomputed if an executor holding cached blocks is lost.
    features.customer_profile(tx, min_transactions, with_label=True).write.mode("overwrite").parquet(f"{out}/profiles")
    profile = spark.read.parquet(f"{out}/profiles").persist(StorageLevel.MEMORY_AND_DISK)
    fit = fit_risk_model(profile, num_trees, max_samples, seed, contamination)
    levels = risk.with_risk_levels(risk.flag_with_cut(fit.scored, fit.model.cut)).persist(StorageLevel.MEMORY_AND_DISK)
    results = levels.select(*RESULT_COLUMNS)

    # The first export scores every customer; all that follows reads those scores.
    export.export_results(results, f"{out}/results_csv")
    export.export_alerts(results, f"{out}/alerts_csv")
    raw = profile.drop("is_real_fraud")
    write_together(spark, out, {
        "forest_nodes": lambda: fit.nodes,
        "metrics": lambda: evaluate.alert_precision(levels),
        "summary": lambda: evaluate.risk_summary(levels),
        "report_score_histogram": lambda: reports.score_histogram(levels),
        "report_top_alerts": lambda: risk.top_alerts(levels, 20, rank_type="int"),
        "report_frequency_volume": lambda: reports.frequency_volume(raw, levels),
        "report_cashout_box": lambda: reports.cashout_box_stats(raw, levels),
        "report_correlation": lambda: reports.feature_correlation(raw),
    })
    for kept in (levels, profile):
        kept.unpersist()
    return PipelineOutputs(
        results=export.read_results_csv(spark, f"{out}/results_csv"),
        alerts=export.read_results_csv(spark, f"{out}/alerts_csv"),
        metrics=spark.read.parquet(f"{out}/metrics"),
        summary=spark.read.parquet(f"{out}/summary"),
        folder=out,
    )
