"""The transaction feed: read, cap, store, de-duplicate and quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.schema import TX_COLUMNS


def first_n_rows(tx: DataFrame, n: int) -> DataFrame:
    """The first ``n`` rows of a Parquet scan in stored order, with 1-based ``position``.

    Stored order is files by ascending path, then rows in file order. A row's
    place is its file's offset plus its ``_metadata.row_index``, so it depends
    only on what is stored, never on values, on how the scan is split or on
    parallelism. A first pass counts rows per file (no data columns are read)
    and keeps the first ``n`` files by path, since every file holds at least
    one row; only the files that hold the first ``n`` rows are read again,
    with their offsets joined from that table of at most ``n`` files.
    """
    spark = tx.sparkSession
    per_file = (
        tx.select(F.col("_metadata.file_path").alias("_file"))
        .groupBy("_file")
        .agg(F.count(F.lit(1)).alias("_rows"))
        .orderBy("_file")
        .limit(n)
        .collect()
    )
    offsets = []
    running = 0
    for r in per_file:
        if running >= n:
            break
        offsets.append((r["_file"], running))
        running += r["_rows"]
    if not offsets:
        return tx.select(F.lit(None).cast("bigint").alias("position"), *tx.columns).limit(0)
    needed = spark.createDataFrame(offsets, "_file string, _offset bigint")
    rows = tx.select(
        *tx.columns,
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.row_index").alias("_row"),
    ).where(F.col("_metadata.file_path").isin([f for f, _ in offsets])).join(F.broadcast(needed), "_file")
    position = (F.col("_offset") + F.col("_row") + F.lit(1)).cast("bigint")
    return rows.select(position.alias("position"), *tx.columns).where(F.col("position") <= F.lit(n))


def store_transactions(tx: DataFrame, path: str, view: str | None = "transactions") -> DataFrame:
    """Write every row and column to ``path``, replacing what was there; read it back.

    Overwrite mode removes rows of any earlier, larger write. The stored table
    is read back and, when ``view`` is given, registered under that name so
    ``spark.sql`` queries can use it.
    """
    tx.write.mode("overwrite").parquet(path)
    stored = tx.sparkSession.read.parquet(path)
    if view:
        stored.createOrReplaceTempView(view)
    return stored


def dedupe_transactions(tx: DataFrame) -> DataFrame:
    """One row per distinct ``tx_id``; rows with equal ids are whole-row copies.

    Map-side partial de-duplication keeps only one copy per id in each task
    before the shuffle on ``tx_id``.
    """
    return tx.dropDuplicates(["tx_id"]).select(*TX_COLUMNS)


def quarantine_status() -> F.Column:
    """Why a transaction cannot be profiled: no step, no sender, or kept."""
    return (
        F.when(F.col("step").isNull(), F.lit("null_step"))
        .when(F.col("nameOrig").isNull(), F.lit("null_sender"))
        .otherwise(F.lit("kept"))
    )


def split_quarantine(tx: DataFrame, kept_path: str, set_aside_path: str) -> DataFrame:
    """Write kept rows and set-aside rows (with their reason) to separate tables.

    Returns the status of every distinct transaction, read back from both.
    """
    marked = dedupe_transactions(tx).withColumn("status", quarantine_status()).persist()
    marked.where(F.col("status") == "kept").drop("status").write.mode("overwrite").parquet(kept_path)
    marked.where(F.col("status") != "kept").write.mode("overwrite").parquet(set_aside_path)
    spark = tx.sparkSession
    kept = spark.read.parquet(kept_path).select("tx_id", F.lit("kept").alias("status"))
    aside = spark.read.parquet(set_aside_path).select("tx_id", "status")
    marked.unpersist()
    return kept.unionByName(aside)


# One row per distinct transaction id (rows sharing an id are copies).
DEDUPE_TRANSACTIONS_SQL = """
SELECT * FROM tx_log QUALIFY row_number() OVER (PARTITION BY tx_id ORDER BY received_at) = 1
"""

# Status of each distinct transaction.
QUARANTINE_TRANSACTIONS_SQL = """
SELECT tx_id,
       CASE WHEN step IS NULL THEN 'null_step'
            WHEN nameOrig IS NULL THEN 'null_sender'
            ELSE 'kept' END AS status
FROM (SELECT DISTINCT * FROM tx_log) AS t
"""

# The feed itself: a stored copy holds the same rows.
STORE_TRANSACTIONS_SQL = "SELECT * FROM tx_log"
