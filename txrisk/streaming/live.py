"""Structured Streaming jobs over a landing folder of transaction files.

* :func:`run_ingest` appends each micro-batch's new transactions to a stored
  table through the file sink, exactly once per ``tx_id``.
* :func:`run_live_profiles` keeps every customer's profile current in a
  :class:`~txrisk.streaming.store.ProfileStore`; given a fitted model it also
  rescores the customers each batch touched, can raise an alert at the
  first transaction whose running profile scores above the fitted cut, and can
  score every customer's profile at the end of each day, to watch for drift.

Repeated ids are dropped by the stream's own de-duplication, whose state
(one key per transaction id, spread over the state store's partitions) is
checkpointed with the source offsets; no watermark is set, because the feed
has no bound on lateness. Restarts resume after the last committed batch;
a batch replayed after a failure rewrites only its own partitions.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from txrisk.plans.model import RiskModel
from txrisk.schema import KEY, TX_COLUMNS, TX_SCHEMA
from txrisk.streaming.store import ProfileStore, latest_per_key, profile_from_state


def feed_stream(spark: SparkSession, landing_glob: str, files_per_batch: int = 1) -> DataFrame:
    """The transaction files under ``landing_glob`` as a stream, oldest file first."""
    return (
        spark.readStream.schema(TX_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing_glob)
        .select(*TX_COLUMNS)
    )


#: Ids are kept on disk with a bounded cache, not in the executors' heap.
STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",  # counting looks each id up once more
}


def _run(spark: SparkSession, writer: DataStreamWriter) -> None:
    """Process what is available, then stop. The session's own state store settings are left as they were."""
    before = {name: spark.conf.get(name, None) for name in STATE_STORE}
    for name, value in STATE_STORE.items():
        spark.conf.set(name, value)
    try:
        query = writer.trigger(availableNow=True).start()  # a query keeps the settings it starts with
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
    query.awaitTermination()


def run_ingest(stream: DataFrame, table: str, checkpoint: str) -> None:
    """Store every new transaction id once; process what is available, then stop."""
    once = stream.dropDuplicates(["tx_id"])
    _run(stream.sparkSession, once.writeStream.format("parquet").option("path", table).option("checkpointLocation", checkpoint))


def _write(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").parquet(path)


def _read_batches(spark: SparkSession, root: str, schema: str) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(root)
    except Exception as err:  # nothing written yet
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return spark.createDataFrame([], schema)
        raise


#: What a profile is made of; a stream carries no other columns past its de-duplication.
PROFILE_COLUMNS = ["tx_id", "received_at", "type", "amount", KEY, "oldbalanceOrg", "newbalanceOrig", "nameDest"]
_SCORE_SCHEMA = "nameOrig string, score double, risk_score double, is_anomaly int, batch_id int"
_DAILY_SCHEMA = "nameOrig string, day date, last boolean, score double, risk_score double, is_anomaly int, batch_id int"
_ALERT_SCHEMA = "nameOrig string, first_alert_at timestamp, tx_id bigint, risk_score double, batch_id int"


def run_live_profiles(
    stream: DataFrame,
    root: str,
    checkpoint: str,
    model: RiskModel | None = None,
    alerts: bool = False,
    daily: bool = False,
) -> None:
    """Merge each micro-batch into the profile store; optionally score and alert.

    Under ``root``: ``store`` (the profile store), ``scores`` (every touched
    customer's score after each batch), ``alerts`` (each customer's first
    alert, written once) and ``daily`` (each customer's score at the end of each
    day with a transaction; where a day goes on in a later batch, that one's counts).
    """
    spark = stream.sparkSession
    store = ProfileStore(spark, f"{root}/store")

    def process(batch_df: DataFrame, batch_id: int) -> None:
        batch = batch_df.persist(StorageLevel.MEMORY_AND_DISK)
        known = store.known(batch, batch_id, ids=alerts)
        last = evenings = None  # each customer's score after the batch, and state at the end of each day
        if alerts and model is not None:
            flagged = model.flag(store.running_profiles(batch, known))
            ends = flagged.groupBy(KEY).agg(
                F.min(F.when(F.col("is_anomaly") == F.lit(1), F.struct("received_at", "tx_id", "risk_score"))).alias("_first"),
                F.max(F.struct("received_at", "tx_id", "score", "risk_score", "is_anomaly")).alias("_last"),
            ).persist(StorageLevel.MEMORY_AND_DISK)
            earlier = _read_batches(spark, f"{root}/alerts", _ALERT_SCHEMA).where(F.col("batch_id") < F.lit(batch_id))
            first = ends.where("_first IS NOT NULL").join(earlier.select(KEY), KEY, "left_anti")
            _write(first.select(KEY, F.col("_first.received_at").alias("first_alert_at"), "_first.tx_id", "_first.risk_score"), f"{root}/alerts/batch_id={batch_id}")
            last = ends.select(KEY, "_last.score", "_last.risk_score", "_last.is_anomaly")
            _write(last, f"{root}/scores/batch_id={batch_id}")
            ends.unpersist()
        if daily and model is not None:
            evenings = store.evening_states(batch, known).persist(StorageLevel.MEMORY_AND_DISK)
            scored = model.flag(profile_from_state(evenings, keep=["day", "last"]))
            _write(scored.select(KEY, "day", "last", "score", "risk_score", "is_anomaly"), f"{root}/daily/batch_id={batch_id}")
            if last is None:  # the last evening's score is the one after the batch
                last = _read_batches(spark, f"{root}/daily/batch_id={batch_id}", _DAILY_SCHEMA).where("last")
                _write(last.select(KEY, "score", "risk_score", "is_anomaly"), f"{root}/scores/batch_id={batch_id}")
        changed = store.apply(batch, batch_id, deduplicated=True, known=known, after=None if evenings is None else evenings.where("last"))
        if evenings is not None:
            evenings.unpersist()
        if model is not None and last is None:
            scored = model.flag(profile_from_state(changed)).select(KEY, "score", "risk_score", "is_anomaly")
            _write(scored, f"{root}/scores/batch_id={batch_id}")
        batch.unpersist()

    _run(spark, stream.select(*PROFILE_COLUMNS).dropDuplicates(["tx_id"]).writeStream.foreachBatch(process).option("checkpointLocation", checkpoint))


def live_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Current profile of every customer seen by the stream."""
    return ProfileStore(spark, f"{root}/store").profiles()


def live_scores(spark: SparkSession, root: str) -> DataFrame:
    """Each customer's latest score."""
    scores = _read_batches(spark, f"{root}/scores", _SCORE_SCHEMA)
    return latest_per_key(scores).select(KEY, "score", "risk_score", "is_anomaly")


def daily_drift(spark: SparkSession, root: str) -> DataFrame:
    """Per received day (UTC): active customers, alerts among them, alert rate and mean score.

    A customer counts once a day, scored on everything received up to the day's end. The
    result depends on neither batch sizes nor restarts: a batch replayed after a failure
    writes the same rows again.
    """
    evenings = _read_batches(spark, f"{root}/daily", _DAILY_SCHEMA).groupBy(KEY, "day").agg(*(F.max_by(c, "batch_id").alias(c) for c in ("score", "is_anomaly")))
    n, alerts = F.count(F.lit(1)), F.count_if(F.col("is_anomaly") == 1)
    return evenings.groupBy("day").agg(n.alias("n_customers"), alerts.alias("n_alerts"), (alerts / n).alias("alert_rate"), F.avg("score").alias("mean_score"))


def live_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Every alert raised, once per customer."""
    return _read_batches(spark, f"{root}/alerts", _ALERT_SCHEMA).select(
        KEY, "first_alert_at", "tx_id", "risk_score"
    )
