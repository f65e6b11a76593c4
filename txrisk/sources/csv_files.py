"""Delivered CSV files read from a path, checked and loaded as transactions.

Each file becomes (file_name, line_no, line) rows and goes through the same
header and value checks as delivered lines (:mod:`txrisk.sources.csv_lines`),
so columns bind by header name in any order. Large files are read in splits by
several tasks; a line's number is its place in its split plus the lines of the
file's earlier splits.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txrisk.operators.features import narrow_money_to_float32
from txrisk.sources.csv_lines import CsvDelivery, assert_headers_valid, csv_file_check, listed
from txrisk.sources.history import files_under, header_line


def lines_of_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per text line of every file under ``path``: file_name, line_no, line.

    Raises ``FileNotFoundError`` when the path does not exist.
    """
    files_under(spark, path)
    split = ["file_name", "start"]
    lines = spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("file_name"), F.col("_metadata.file_block_start").alias("start"), F.col("value").alias("line"), F.monotonically_increasing_id().alias("id")
    )
    # Ids rise by one from line to line of a split, so its first id and its number of lines place every line.
    counts = lines.groupBy(*split).agg(F.min("id").alias("first"), F.count("*").alias("n"))
    before = Window.partitionBy("file_name").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*split, (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first") + 1).alias("offset"))
    return lines.join(offsets, split).select("file_name", (F.col("id") + F.col("offset")).cast("int").alias("line_no"), "line")


def headers_of_files(spark: SparkSession, path: str) -> DataFrame:
    """The first line of every file under ``path``, as ``lines_of_files`` gives it; nothing else is read."""
    files = files_under(spark, path)
    with ThreadPoolExecutor(16) as pool:
        lines = pool.map(lambda file: header_line(spark, file), files)
        return spark.createDataFrame([(file, 1, line) for file, line in zip(files, lines, strict=True)], "file_name string, line_no int, line string")


def read_transactions(spark: SparkSession, path: str, float32: bool = False) -> DataFrame:
    """Typed transactions from the CSV files under ``path``, all or nothing.

    Fails before reading data when a header lacks a required column
    (``ValueError`` naming it), and fails when any data line is malformed
    (``RuntimeError`` naming the file and line). ``float32`` narrows money to
    single precision, as a 32-bit loader would.
    """
    assert_headers_valid(csv_file_check(headers_of_files(spark, path)))
    delivery = CsvDelivery(lines_of_files(spark, path))
    bad = delivery.check.where(F.col("n_malformed") > 0)
    first = bad.take(5)
    if first:
        detail = "; ".join(f"{r['file_name']}: line {r['first_bad_line']}" for r in first)
        raise RuntimeError(f"malformed values in delivered files: {detail}; all are listed in {listed(bad, 'malformed_files')}")
    tx = delivery.loaded()
    return narrow_money_to_float32(tx) if float32 else tx
