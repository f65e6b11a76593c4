"""Runnable jobs over a folder of Parquet tables.

Each job takes a session and the folder holding ``tx_log``, ``tx_csv_lines``
and ``profile_imports`` and returns its result as a DataFrame. The jobs share
the operators of :mod:`txrisk.operators`; nothing is computed on the driver
beyond a few fitted numbers.
"""

from __future__ import annotations

from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.operators import approx, cashouts, dossiers, evaluate, features, layering, patterns, reports, risk, scaling, stolen_money
from txrisk.operators import forest as forest_ops
from txrisk.plans.model import FitResult, fit_risk_model
from txrisk.schema import KEY, RESULT_COLUMNS
from txrisk.session import job_dir, output_dir, read_table
from txrisk.sources import csv_lines, export, feed, profile_imports

FIRST_N = 500000
SAVED_MODEL_MIN_TRANSACTIONS = 2


class FeedRun:
    """Intermediate frames of one run over the feed, each built once.

    The profile and the scores feed several global statistics, so they are
    persisted rather than recomputed from the scan for each.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @cached_property
    def tx(self) -> DataFrame:
        return read_table(self.spark, self.folder, "tx_log")

    @cached_property
    def labelled_profile(self) -> DataFrame:
        """Profile and fraud label from one aggregate over the feed."""
        return features.customer_profile(self.tx, with_label=True).persist(StorageLevel.MEMORY_AND_DISK)

    @cached_property
    def profile(self) -> DataFrame:
        return self.labelled_profile.drop("is_real_fraud")

    @cached_property
    def clean(self) -> DataFrame:
        return scaling.clean_features(self.profile)

    @cached_property
    def scaler(self) -> scaling.Scaler:
        return scaling.fit_scaler(self.clean)

    @cached_property
    def scaled(self) -> DataFrame:
        return self.scaler.transform(self.clean)

    @cached_property
    def labels(self) -> DataFrame:
        return self.labelled_profile.select(KEY, "is_real_fraud")

    @cached_property
    def stand_in_rows(self) -> DataFrame:
        """Raw profile, label and stand-in score on one row: later steps need no join."""
        score = scaling.stand_in_score(self.scaler, self.labelled_profile)
        return self.labelled_profile.withColumn("score", score).persist(StorageLevel.MEMORY_AND_DISK)

    @cached_property
    def stand_in(self) -> DataFrame:
        return self.stand_in_rows.select(KEY, "score")

    @cached_property
    def stand_in_flagged(self) -> DataFrame:
        cut = risk.contamination_cut(self.stand_in_rows, n=self.scaler.n)
        return risk.flag_with_cut(self.stand_in_rows, cut)

    @cached_property
    def stand_in_flags(self) -> DataFrame:
        return self.stand_in_flagged.select(KEY, "score", "risk_score", "is_anomaly")

    @cached_property
    def stand_in_levels(self) -> DataFrame:
        return risk.with_risk_levels(self.stand_in_flagged)

    method = "xxhash64"

    @cached_property
    def fit(self) -> FitResult:
        return fit_risk_model(self.labelled_profile, method=self.method)

    @cached_property
    def forest_flags(self) -> DataFrame:
        """Raw profile, label, score, risk score and flag of every customer."""
        return risk.flag_with_cut(self.fit.scored, self.fit.model.cut)

    @cached_property
    def results(self) -> DataFrame:
        """The results table: raw profile, flag, risk score and tier."""
        return risk.with_risk_levels(self.forest_flags).select(*RESULT_COLUMNS)


class HashedRun(FeedRun):
    """A run whose every draw, samples included, is an MD5 hash."""

    method = "md5"


def _run(spark: SparkSession, folder: str) -> FeedRun:
    return FeedRun(spark, folder)


# --- the feed --------------------------------------------------------------


def ingest_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Row count, fraud rows and fraud rate of the transaction feed."""
    return features.ingest_profile(_run(spark, folder).tx)


def first_n_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The first 500,000 feed rows in stored order: the development cap on loading."""
    return feed.first_n_rows(_run(spark, folder).tx, FIRST_N)


def store_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Store the feed as a table, replacing an earlier one, and read it back."""
    target = output_dir(spark, "transactions")
    return feed.store_transactions(_run(spark, folder).tx, target)


def dedupe_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """One row per distinct transaction id."""
    return feed.dedupe_transactions(_run(spark, folder).tx)


def quarantine_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Status of every distinct transaction; kept and set-aside rows go to separate tables."""
    base = job_dir(spark, "quarantine")
    return feed.split_quarantine(_run(spark, folder).tx, f"{base}/kept", f"{base}/set_aside")


# --- profiles --------------------------------------------------------------


def customer_features(spark: SparkSession, folder: str) -> DataFrame:
    """Behavioural profile of every sender, largest volume first."""
    return features.order_profiles(features.customer_profile(_run(spark, folder).tx))


def frequent_customer_features(spark: SparkSession, folder: str) -> DataFrame:
    """Profiles of senders with at least two rows."""
    return features.customer_profile(_run(spark, folder).tx, min_transactions=2)


def customer_features_float32(spark: SparkSession, folder: str) -> DataFrame:
    """Profiles computed from money narrowed to single precision."""
    tx = features.narrow_money_to_float32(_run(spark, folder).tx)
    return features.customer_profile(tx)


def active_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Senders with at least ten rows."""
    return features.active_customers(_run(spark, folder).tx, 10)


def active_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of senders with at least ten rows."""
    return features.active_transactions(_run(spark, folder).tx, 10)


def customer_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Fraud label of every sender."""
    return features.customer_labels(_run(spark, folder).tx)


def profile_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Rank of every profile by total volume."""
    return features.profile_ranking(_run(spark, folder).profile)


def approx_unique_destinations(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct receivers per sender, with exact row counts."""
    return approx.approx_unique_destinations(_run(spark, folder).tx)


# --- feature matrix --------------------------------------------------------


def invalid_value_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Invalid cells of the profile feature matrix."""
    return scaling.invalid_value_audit(_run(spark, folder).profile)


def clean_features(spark: SparkSession, folder: str) -> DataFrame:
    """The model's feature matrix with invalid cells set to zero."""
    return _run(spark, folder).clean


def scaler_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Fitted scaler: mean, deviation, constancy and scale per feature."""
    return _run(spark, folder).scaler.to_frame(spark)


def scaled_features(spark: SparkSession, folder: str) -> DataFrame:
    """Standardised feature matrix."""
    return _run(spark, folder).scaled


def scaled_diagnostics(spark: SparkSession, folder: str) -> DataFrame:
    """Shape, mean and deviation over all cells of the standardised matrix."""
    return scaling.scaled_diagnostics(_run(spark, folder).scaled)


def stand_in_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Sum of squared standardised features per customer."""
    return _run(spark, folder).stand_in


# --- cut, tiers, evaluation on the stand-in score ---------------------------


def anomaly_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Contamination cut on the stand-in score."""
    return _run(spark, folder).stand_in_flags


def risk_thresholds(spark: SparkSession, folder: str) -> DataFrame:
    """Tier thresholds from the flagged customers' risk scores."""
    return risk.risk_thresholds(_run(spark, folder).stand_in_flags)


def risk_levels(spark: SparkSession, folder: str) -> DataFrame:
    """Risk tier of every customer."""
    return _run(spark, folder).stand_in_levels.select(KEY, "risk_score", "is_anomaly", "risk_level")


def ranked_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Flagged customers ranked by risk."""
    return risk.ranked_alerts(_run(spark, folder).stand_in_levels)


def top_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty highest-risk alerts."""
    return risk.top_alerts(_run(spark, folder).stand_in_levels, 20)


def labelled_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Flags with fraud labels attached (both come from the same per-customer aggregate)."""
    return _run(spark, folder).stand_in_flagged.select(KEY, "is_anomaly", "is_real_fraud")


def alert_precision(spark: SparkSession, folder: str) -> DataFrame:
    """Precision of the stand-in alerts against fraud labels."""
    return evaluate.alert_precision(_run(spark, folder).stand_in_flagged)


def risk_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Totals, alerts and tiers of the stand-in scoring."""
    return evaluate.risk_summary(_run(spark, folder).stand_in_levels)


def contamination_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Alert volume and precision across contamination rates."""
    run = _run(spark, folder)
    return evaluate.contamination_sweep(run.stand_in_rows, run.labels, n=run.scaler.n)


def approx_alert_cut(spark: SparkSession, folder: str) -> DataFrame:
    """Contamination cut from a quantile sketch."""
    return approx.approx_alert_cut(_run(spark, folder).stand_in)


def approx_risk_thresholds(spark: SparkSession, folder: str) -> DataFrame:
    """Tier thresholds from a quantile sketch."""
    return approx.approx_risk_thresholds(_run(spark, folder).stand_in_flags)


# --- reports on the stand-in score -----------------------------------------


def score_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """50-bin density histograms of the risk score per class."""
    return reports.score_histogram(_run(spark, folder).stand_in_flags)


def frequency_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Transaction count against log volume per customer and class."""
    run = _run(spark, folder)
    return reports.frequency_volume(run.profile, run.stand_in_flagged)


def cashout_box_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Cash-out ratio box statistics per class."""
    run = _run(spark, folder)
    return reports.cashout_box_stats(run.profile, run.stand_in_flagged)


def approx_cashout_box_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Cash-out ratio box statistics per class from quantile sketches."""
    run = _run(spark, folder)
    return reports.approx_cashout_box_stats(run.profile, run.stand_in_flagged)


def feature_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Pairwise correlation of the raw profile features."""
    return reports.feature_correlation(_run(spark, folder).profile)


# --- imported profiles -----------------------------------------------------


def _latest_imports(spark: SparkSession, folder: str) -> DataFrame:
    return profile_imports.latest_imported_profiles(read_table(spark, folder, "profile_imports"))


def latest_imported_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Each imported customer's most recent export."""
    return _latest_imports(spark, folder)


def import_value_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Invalid cells of the latest imported profiles."""
    return scaling.import_value_audit(_latest_imports(spark, folder))


def clean_imported_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Feature rows of the latest imported profiles, invalid cells set to zero."""
    return scaling.clean_features(_latest_imports(spark, folder))


def scale_imported_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Imported feature rows scaled with the scaler fitted on the feed."""
    scaler = _run(spark, folder).scaler
    return scaler.transform(scaling.clean_features(_latest_imports(spark, folder)))


# --- the isolation forest --------------------------------------------------


def forest_samples(spark: SparkSession, folder: str) -> DataFrame:
    """The seeded training sample of every tree."""
    return _run(spark, folder).fit.samples.select("tree_id", KEY)


def forest_nodes(spark: SparkSession, folder: str) -> DataFrame:
    """The fitted forest as a node table."""
    return _run(spark, folder).fit.nodes


def forest_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Shape of every fitted tree."""
    return forest_ops.forest_summary(_run(spark, folder).fit.nodes)


def forest_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Forest score, risk score and flag of every customer."""
    return _run(spark, folder).forest_flags.select(KEY, "score", "risk_score", "is_anomaly")


def hashed_forest(spark: SparkSession, folder: str) -> DataFrame:
    """Forest scores where every draw is an MD5 hash that other engines can replay."""
    return HashedRun(spark, folder).forest_flags.select(KEY, "score", "risk_score", "is_anomaly")


def risk_results(spark: SparkSession, folder: str) -> DataFrame:
    """Raw profile with anomaly flag, risk score and tier."""
    return _run(spark, folder).results


def forest_alert_precision(spark: SparkSession, folder: str) -> DataFrame:
    """Precision of the forest's alerts against fraud labels."""
    return evaluate.alert_precision(_run(spark, folder).forest_flags)


def forest_risk_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Customers, alerts and tiers of the forest scoring."""
    return evaluate.risk_summary(_run(spark, folder).results)


def forest_top_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty riskiest forest alerts."""
    return risk.top_alerts(_run(spark, folder).results, 20, rank_type="int")


def forest_score_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Density histograms of the forest risk score per class."""
    return reports.score_histogram(_run(spark, folder).results)


def score_imported_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Imported profiles scored with the model fitted on the feed, never refitted."""
    model = _run(spark, folder).fit.model
    return model.flag(_latest_imports(spark, folder)).select(KEY, "score", "risk_score", "is_anomaly")


def export_results(spark: SparkSession, folder: str) -> DataFrame:
    """Write every scored customer as CSV in profile order; read it back."""
    return export.export_results(_run(spark, folder).results, output_dir(spark, "results_csv"))


def export_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Write the alerts as CSV, highest risk first; read them back."""
    return export.export_alerts(_run(spark, folder).results, output_dir(spark, "alerts_csv"))


# --- delivered CSV files ---------------------------------------------------


def _delivery(spark: SparkSession, folder: str) -> csv_lines.CsvDelivery:
    return csv_lines.CsvDelivery(read_table(spark, folder, "tx_csv_lines"))


def csv_file_check(spark: SparkSession, folder: str) -> DataFrame:
    """Header check of every delivered file, before any data is read."""
    return csv_lines.csv_file_check(read_table(spark, folder, "tx_csv_lines"))


def csv_value_check(spark: SparkSession, folder: str) -> DataFrame:
    """Malformed data lines per delivered file."""
    return _delivery(spark, folder).check


def csv_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Typed rows of every loadable file; rejected files are recorded with the reason."""
    delivery = _delivery(spark, folder)
    delivery.rejected().write.mode("overwrite").parquet(output_dir(spark, "rejected_files"))
    return delivery.loaded()


def csv_ingest_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, files, rejected files and fraud rate of the CSV load."""
    return _delivery(spark, folder).summary()


def risk_run(spark: SparkSession, folder: str) -> DataFrame:
    """The whole job from delivered files to exported results."""
    from txrisk.plans.full_run import run_risk_job

    out = output_dir(spark, "risk_run")
    return run_risk_job(read_table(spark, folder, "tx_csv_lines"), out).results


def profile_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Profile table maintained by merging the feed's daily deliveries in order."""
    from txrisk.plans.upsert import upsert_daily

    return upsert_daily(_run(spark, folder).tx, job_dir(spark, "profile_upsert"))


def saved_model_run(spark: SparkSession, folder: str) -> DataFrame:
    """Train on the feed, save the model, and grade the customers of the delivered files with the saved model."""
    from txrisk.plans import model

    path = output_dir(spark, "risk_model")
    history = features.customer_profile(read_table(spark, folder, "tx_log"), SAVED_MODEL_MIN_TRANSACTIONS)
    model.save_model(model.fit_risk_model(history.persist(StorageLevel.MEMORY_AND_DISK)), path)
    delivered = features.customer_profile(_delivery(spark, folder).loaded(), SAVED_MODEL_MIN_TRANSACTIONS)
    return model.load_model(spark, path).grade(delivered)


def smurfing_senders(spark: SparkSession, folder: str) -> DataFrame:
    """Senders whose transactions each stay under the reporting limit but reach it within 24 hours."""
    return patterns.smurfing_senders(read_table(spark, folder, "tx_log"))


def balance_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Each account's actual balances against those its transactions lead to expect."""
    return patterns.balance_reconciliation(read_table(spark, folder, "tx_log"))


def layering_chains(spark: SparkSession, folder: str) -> DataFrame:
    """Transactions that pass on money received within a day, with the longest chain behind each."""
    return layering.layering_chains(read_table(spark, folder, "tx_log"))


def sender_receiver_fanout(spark: SparkSession, folder: str) -> DataFrame:
    """The most different receivers each sender reached within any 24 hours."""
    return layering.receiver_fanout(read_table(spark, folder, "tx_log"))


def cashout_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Each cash-out matched with the money that entered the account before it, oldest first."""
    return cashouts.cashout_sources(read_table(spark, folder, "tx_log"))


def stolen_money_trail(spark: SparkSession, folder: str) -> DataFrame:
    """Where the money of fraudulent transfers went: passed on, cashed out or still held, by account."""
    return stolen_money.stolen_money_trail(read_table(spark, folder, "tx_log"))


def weekly_retraining(spark: SparkSession, folder: str) -> DataFrame:
    """Each week's customers scored by last week's model and by the first week's, compared on real fraud."""
    from txrisk.plans import retraining

    return retraining.weekly_retraining(read_table(spark, folder, "tx_log"))


def alert_explanations(spark: SparkSession, folder: str) -> DataFrame:
    """What each profile feature contributed to the score of every forest alert."""
    from txrisk.operators.explain import explain_scores

    run = _run(spark, folder)
    return explain_scores(run.forest_flags.where(F.col("is_anomaly") == 1), run.fit.model)


def alert_case_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every forest alert with the evidence that its transactions give."""
    run = _run(spark, folder)
    return dossiers.case_files(run.tx, run.results)


def compliance_dashboard(spark: SparkSession, folder: str) -> DataFrame:
    """Volume and fraud by day, type and risk tier with all subtotals, stored in place of the last table."""
    run = _run(spark, folder)
    path = output_dir(spark, "compliance_dashboard")
    dossiers.compliance_dashboard(run.tx, run.results).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def alert_feature_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """The three features that put each forest alert furthest from the population."""
    from txrisk.operators.drivers import alert_feature_drivers as drivers

    run = _run(spark, folder)
    return drivers(run.results, run.scaler)
