"""Dense 1-based ranks over a global order, without a single-partition window."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def global_rank(df: DataFrame, order: list[Column], name: str = "rank") -> DataFrame:
    """Add ``name``, the 1-based position of each row in ``order``.

    ``order`` must be a total order (end it with a unique key). The rows are
    range-partitioned by the sort, so partition ids follow the global order.
    Only one count per partition reaches the driver, a list as long as the
    number of partitions, and each row's rank is its partition's offset plus
    its place inside the partition. The sorted rows are persisted so that both
    passes see the same partitions.
    """
    tagged = (
        df.orderBy(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_row_id", F.monotonically_increasing_id())
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    counts = sorted(
        (r["_part"], r["_n"], r["_first"])
        for r in tagged.groupBy("_part")
        .agg(F.count(F.lit(1)).alias("_n"), F.min("_row_id").alias("_first"))
        .collect()
    )
    offsets: dict[int, int] = {}
    firsts: dict[int, int] = {}
    running = 0
    for part, n, first in counts:
        offsets[part] = running
        firsts[part] = first
        running += n
    if not counts:
        return tagged.drop("_part", "_row_id").withColumn(name, F.lit(None).cast("bigint"))
    parts = max(offsets) + 1
    offset_arr = F.array(*[F.lit(offsets.get(p, 0)).cast("bigint") for p in range(parts)])
    first_arr = F.array(*[F.lit(firsts.get(p, 0)).cast("bigint") for p in range(parts)])
    idx = F.col("_part") + F.lit(1)
    rank = F.element_at(offset_arr, idx) + (F.col("_row_id") - F.element_at(first_arr, idx)) + F.lit(1)
    return tagged.withColumn(name, rank.cast("bigint")).drop("_part", "_row_id")
