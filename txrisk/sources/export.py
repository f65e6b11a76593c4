"""CSV exports of scored customers and alerts, for downstream review."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.operators.features import profile_order
from txrisk.operators.risk import alert_order
from txrisk.schema import KEY, RESULT_COLUMNS, RESULT_SCHEMA

#: Stands for an empty name while an export is read; no name holds this control character alone.
EMPTY = "\x01"


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Write ``df`` as CSV with a header, replacing earlier output.

    Rows keep the frame's order: a sorted frame is written as range-ordered
    part files. ``single_file`` merges the ordered partitions into one file,
    for small outputs only.
    """
    if single_file:
        df = df.coalesce(1)
    keep_spaces = {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
    df.write.mode("overwrite").options(header=True, escape='"', **keep_spaces).csv(path)


def read_results_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read an export back with the results schema (empty fields are NULL).

    Names come back as they were, with line breaks and quotes; a quoted empty field is an
    empty name. Spark's reader takes that for NULL too, so it gives it a mark first.
    """
    rows = spark.read.schema(RESULT_SCHEMA).csv(path, header=True, escape='"', multiLine=True, lineSep="\n", emptyValue=EMPTY)
    return rows.withColumn(KEY, F.when(F.col(KEY) == EMPTY, "").otherwise(F.col(KEY)))


def export_results(results: DataFrame, path: str) -> DataFrame:
    """Every scored customer, in profile order; returns the folder read back."""
    write_csv(results.select(*RESULT_COLUMNS).orderBy(*profile_order()), path)
    return read_results_csv(results.sparkSession, path)


def alerts_of(results: DataFrame) -> DataFrame:
    return results.where(F.col("is_anomaly") == F.lit(1)).select(*RESULT_COLUMNS).orderBy(*alert_order())


def export_alerts(results: DataFrame, path: str, single_file: bool = False) -> DataFrame:
    """The alerts, highest risk first; a header is written even with no alerts."""
    write_csv(alerts_of(results), path, single_file)
    return read_results_csv(results.sparkSession, path)
