"""Session and storage helpers."""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def build_session(
    master: str = "local[*]",
    shuffle_partitions: int | None = None,
    app: str = "txrisk",
    checkpoint_dir: str | None = None,
) -> SparkSession:
    """A session with the settings this library is tuned for.

    Adaptive execution re-plans joins and coalesces small shuffle partitions at
    run time and splits skewed join partitions; the UI stays off.
    ``shuffle_partitions`` is left to the cluster's own setting unless given.
    ``checkpoint_dir`` names the shared folder for checkpoints and job tables.
    """
    builder = SparkSession.builder
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return (
        builder.master(master)
        .appName(app)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        # Streaming de-duplication keeps one key per transaction id: RocksDB
        # holds that state on disk instead of in executor memory.
        .config(
            "spark.sql.streaming.stateStore.providerClass",
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        )
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job tables.

    It is the cluster's ``spark.checkpoint.dir`` (or a checkpoint folder set on
    the context). Only a local session that names none gets a fresh local folder;
    on a cluster that would leave each executor's part on its own disk, so there it
    is an error.
    """
    sc = spark.sparkContext
    path = sc.getConf().get("spark.checkpoint.dir", None)
    if not path:
        current = sc._jsc.sc().getCheckpointDir()
        path = current.get() if current.isDefined() else None
    if not path:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        path = tempfile.mkdtemp(prefix="txrisk-")
    sc.setCheckpointDir(path)
    return path


def job_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared folder for one run of one job."""
    base = shared_dir(spark).rstrip("/")
    return f"{base}/{name}-{uuid.uuid4().hex[:12]}"


def stored(rows: DataFrame, name: str) -> DataFrame:
    """The rows, written once to a new folder and read from there by every step that uses them."""
    path = job_dir(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def output_dir(spark: SparkSession, name: str) -> str:
    """The folder under the shared folder that holds a job's output; each run replaces it."""
    return f"{shared_dir(spark).rstrip('/')}/{name}"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``folder``."""
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether anything is at ``path``, a file, a folder or a pattern."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return bool(place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(place))


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of an instant, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))
