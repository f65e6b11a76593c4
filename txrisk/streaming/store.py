"""A stored, incrementally merged customer profile table.

The store keeps three tables under one folder, each partitioned by the batch
(or delivery) that wrote it:

* ``transactions``: every distinct transaction, once (kept when the store
  itself must drop repeated ids; a stream that de-duplicates upstream skips it);
* ``pairs``: each (sender, receiver) pair the first time it is seen;
* ``state``: for every customer a batch touched, its mergeable aggregate
  state after that batch (counts, sums, mean and M2 of the amounts, extremes);
  ``snapshots/upto=N`` holds every customer's latest state as of batch N, so a
  batch reads the newest earlier snapshot and the partitions after it rather
  than the whole log.

Applying batch N reads only earlier partitions and overwrites partition N,
so applying a batch again, after a failure or by mistake, changes nothing.
A customer's current profile is its state row from the latest batch. The
per-customer state has a fixed size however many transactions or receivers
a customer has: distinct receivers are counted through the pairs table,
which is spread by (sender, receiver), not by sender.
"""

from __future__ import annotations

from functools import lru_cache
from typing import NamedTuple

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txrisk.schema import CASH_OUT, FEATURES, KEY, TRANSFER, TX_COLUMNS
from txrisk.session import utc_date

STATE_COLUMNS = [
    "n_tx",
    "n_amt",
    "sum_amt",
    "mean_amt",
    "m2_amt",
    "max_amt",
    "min_amt",
    "n_bal",
    "sum_bal",
    "n_delta",
    "sum_delta",
    "n_cashout",
    "n_transfer",
    "n_dest",
]

# A customer with more transactions than this in one batch is busy: its rows are cut into slices.
BUSY_ROWS = 100_000
# Customers of a batch this small are looked up in the stored tables; a larger batch reads those whole.
SMALL_BATCH = 200_000
# Width of the arrival-time slices that bound one task's share of a busy customer's rows.
CHUNK_SECONDS = 60
# A snapshot of every customer's latest state is written once this many state
# partitions have accumulated since the last one.
SNAPSHOT_EVERY = 16

@lru_cache(maxsize=None)
def partial_state_aggregates() -> list[Column]:
    """Aggregate state of a group of transactions (``n_dest`` comes from pairs)."""
    amount = F.col("amount")
    delta = F.col("oldbalanceOrg") - F.col("newbalanceOrig")
    return [
        F.count(F.lit(1)).alias("n_tx"),
        F.count(amount).alias("n_amt"),
        F.sum(amount).alias("sum_amt"),
        F.avg(amount).alias("mean_amt"),
        (F.var_pop(amount) * F.count(amount)).alias("m2_amt"),
        F.max(amount).alias("max_amt"),
        F.min(amount).alias("min_amt"),
        F.count("oldbalanceOrg").alias("n_bal"),
        F.sum("oldbalanceOrg").alias("sum_bal"),
        F.count(delta).alias("n_delta"),
        F.sum(delta).alias("sum_delta"),
        F.count_if(F.col("type") == F.lit(CASH_OUT)).alias("n_cashout"),
        F.count_if(F.col("type") == F.lit(TRANSFER)).alias("n_transfer"),
    ]


def single_state() -> list[Column]:
    """State of one transaction (without ``n_dest``): what ``partial_state_aggregates`` gives for it alone."""
    amount, balance = F.col("amount"), F.col("oldbalanceOrg")
    delta = balance - F.col("newbalanceOrig")

    def one(condition: Column) -> Column:
        return F.when(condition, F.lit(1)).otherwise(F.lit(0)).cast("bigint")

    return [
        F.lit(1).cast("bigint").alias("n_tx"),
        one(amount.isNotNull()).alias("n_amt"),
        *(amount.alias(c) for c in ("sum_amt", "mean_amt")),
        F.when(amount.isNotNull(), F.lit(0.0)).alias("m2_amt"),
        *(amount.alias(c) for c in ("max_amt", "min_amt")),
        one(balance.isNotNull()).alias("n_bal"),
        balance.alias("sum_bal"),
        one(delta.isNotNull()).alias("n_delta"),
        delta.alias("sum_delta"),
        one(F.col("type") == F.lit(CASH_OUT)).alias("n_cashout"),
        one(F.col("type") == F.lit(TRANSFER)).alias("n_transfer"),
    ]


@lru_cache(maxsize=None)
def merge_state(a: str, b: str) -> list[Column]:
    """Merge two aggregate states column by column; either side may be missing.

    Means and M2 combine by Chan's parallel formula, so deviations never go
    through a difference of large sums. Column expressions hold names only, so
    one built list serves every batch.
    """

    def c(side: str, name: str) -> Column:
        return F.col(f"{side}.{name}")

    def z(side: str, name: str) -> Column:
        return F.coalesce(c(side, name), F.lit(0))

    na, nb = z(a, "n_amt"), z(b, "n_amt")
    n = na + nb
    delta = c(b, "mean_amt") - c(a, "mean_amt")
    mean = (
        F.when(na == 0, c(b, "mean_amt"))
        .when(nb == 0, c(a, "mean_amt"))
        .otherwise(c(a, "mean_amt") + delta * nb / n)
    )
    m2 = (
        F.when(na == 0, c(b, "m2_amt"))
        .when(nb == 0, c(a, "m2_amt"))
        .otherwise(c(a, "m2_amt") + c(b, "m2_amt") + delta * delta * na * nb / n)
    )

    def add(name: str, double: bool = False) -> Column:
        if double:
            both_null = c(a, name).isNull() & c(b, name).isNull()
            return F.when(~both_null, F.coalesce(c(a, name), F.lit(0.0)) + F.coalesce(c(b, name), F.lit(0.0)))
        return z(a, name) + z(b, name)

    return [
        add("n_tx").alias("n_tx"),
        n.alias("n_amt"),
        add("sum_amt", True).alias("sum_amt"),
        mean.alias("mean_amt"),
        m2.alias("m2_amt"),
        F.greatest(c(a, "max_amt"), c(b, "max_amt")).alias("max_amt"),
        F.least(c(a, "min_amt"), c(b, "min_amt")).alias("min_amt"),
        add("n_bal").alias("n_bal"),
        add("sum_bal", True).alias("sum_bal"),
        add("n_delta").alias("n_delta"),
        add("sum_delta", True).alias("sum_delta"),
        add("n_cashout").alias("n_cashout"),
        add("n_transfer").alias("n_transfer"),
        add("n_dest").alias("n_dest"),
    ]


def profile_from_state(state: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """The eleven profile features from aggregate state, as the batch profile defines them."""
    n_amt = F.col("n_amt")
    std = (
        F.when((n_amt == 0) | (F.col("min_amt") == F.col("max_amt")), F.lit(0.0))
        .otherwise(F.sqrt(F.greatest(F.col("m2_amt") / n_amt, F.lit(0.0))))
    )
    cols = {
        "total_transactions": F.col("n_tx").cast("bigint"),
        "avg_amount": F.when(n_amt > 0, F.col("sum_amt") / n_amt),
        "max_amount": F.col("max_amt"),
        "total_amount": F.when(n_amt > 0, F.col("sum_amt")),
        "std_amount": std,
        "avg_balance_before": F.when(F.col("n_bal") > 0, F.col("sum_bal") / F.col("n_bal")),
        "avg_balance_delta": F.when(F.col("n_delta") > 0, F.col("sum_delta") / F.col("n_delta")),
        "cashout_count": F.col("n_cashout").cast("bigint"),
        "transfer_count": F.col("n_transfer").cast("bigint"),
        "cashout_ratio": F.col("n_cashout") / F.col("n_tx"),
        "unique_destinations": F.col("n_dest").cast("bigint"),
    }
    return state.select(KEY, *[cols[f].alias(f) for f in FEATURES], *(keep or []))


def merged_in_order(steps: DataFrame, by: list[str], order: list[str], whole: bool = False) -> DataFrame:
    """Each row's state merged with those before it in its group; NULL counts are 0, other columns stay.

    Amounts are summed as deviations from the group's first mean, with ``whole`` from the mean
    of all its amounts, so the running spread never comes from a difference of large sums.
    """
    w = Window.partitionBy(*by).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    n, shift = F.coalesce("n_amt", F.lit(0)), F.col("mean_amt") - F.col("_k")
    group = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    mean = F.try_divide(F.sum(F.col("mean_amt") * F.col("n_amt")).over(group), F.sum("n_amt").over(group))
    parts = steps.withColumn("_k", mean if whole else F.first("mean_amt", ignorenulls=True).over(w)).withColumns({"_s1": n * shift, "_s2": F.col("m2_amt") + n * shift * shift})
    sums = ["n_tx", "n_amt", "sum_amt", "n_bal", "sum_bal", "n_delta", "sum_delta", "n_cashout", "n_transfer", "n_dest", "_s1", "_s2"]
    counts = [c for c in sums if c.startswith("n_")]
    totals = {c: F.coalesce(F.sum(c).over(w), F.lit(0)) if c in counts else F.sum(c).over(w) for c in sums}
    merged = parts.withColumns({**totals, "max_amt": F.max("max_amt").over(w), "min_amt": F.min("min_amt").over(w)})
    n, s1 = F.col("n_amt"), F.col("_s1")
    spread = {
        "mean_amt": F.when(n > 0, F.col("_k") + s1 / n),
        "m2_amt": F.when(n > 0, F.greatest(F.col("_s2") - s1 * s1 / n, F.lit(0.0))),
    }
    return merged.withColumns(spread).select(*steps.columns)


def latest_per_key(log: DataFrame, key: str = KEY, version: str = "batch_id") -> DataFrame:
    """The row with the greatest ``version`` for each key (an ordinary aggregate)."""
    # Each version of a key is one row. Taken column by column, numbers are aggregated by hash, without a sort.
    return log.groupBy(key).agg(*(F.max_by(c, version).alias(c) for c in log.columns if c != key))


def totals(new_tx: DataFrame, pairs: DataFrame, *by: str) -> DataFrame:
    """State of each group of new transactions, with its number of new (sender, receiver) pairs, from one aggregate."""
    rows = new_tx.where(F.col(KEY).isNotNull()).withColumn("_tx", F.lit(1))
    both = rows.unionByName(pairs.withColumn("_pair", F.lit(1)), allowMissingColumns=True)
    n_tx, *others = partial_state_aggregates()
    return both.groupBy(*by).agg(F.count("_tx").alias("n_tx"), *others, F.count("_pair").alias("n_dest"))


class Known(NamedTuple):
    """What a profile store knows about a batch before it is merged."""

    pairs: DataFrame  # (sender, receiver) pairs first used in the batch, with received_at (and tx_id, if asked for) of that use
    prior: DataFrame  # the state before the batch of its customers, maybe of others too


class ProfileStore:
    """Customer profile state kept in tables under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _path(self, table: str, batch: int | None = None) -> str:
        base = f"{self.root}/{table}"
        return base if batch is None else f"{base}/batch_id={batch}"

    def _read(self, table: str, schema: str) -> DataFrame:
        try:
            # One root path: its partition folders are listed on the driver.
            return self.spark.read.schema(schema).parquet(self._path(table))
        except Exception as err:  # no partition written yet
            if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
                return self.spark.createDataFrame([], schema)
            raise

    def _before(self, table: str, schema: str, batch: int) -> DataFrame:
        return self._read(table, schema).where(F.col("batch_id") < F.lit(batch))

    def transactions(self) -> DataFrame:
        return self._read("transactions", _TX_SCHEMA)

    def _numbers(self, table: str, prefix: str) -> list[int]:
        """Partition numbers under ``table`` (a folder listing on the driver)."""
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(self._path(table))
        fs = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        if not fs.exists(path):
            return []
        names = [st.getPath().getName() for st in fs.listStatus(path)]
        return sorted(int(n[len(prefix):]) for n in names if n.startswith(prefix))

    def _log_before(self, batch: int) -> DataFrame:
        """State rows needed for the latest state before ``batch``."""
        snaps = [n for n in self._numbers("snapshots", "upto=") if n < batch]
        log = self._read("state", _STATE_SCHEMA).where(F.col("batch_id") < F.lit(batch))
        if not snaps:
            return log
        base = self.spark.read.schema(_STATE_SCHEMA).parquet(f"{self._path('snapshots')}/upto={snaps[-1]}")
        return base.unionByName(log.where(F.col("batch_id") > F.lit(snaps[-1])))

    def _maybe_snapshot(self, batch: int) -> None:
        snaps = [n for n in self._numbers("snapshots", "upto=") if n < batch]
        since = [n for n in self._numbers("state", "batch_id=") if (not snaps or n > snaps[-1]) and n <= batch]
        if len(since) >= SNAPSHOT_EVERY:
            latest_per_key(self._log_before(batch + 1)).write.mode("overwrite").parquet(
                f"{self._path('snapshots')}/upto={batch}"
            )

    def state(self) -> DataFrame:
        return latest_per_key(self._log_before(2**31 - 1))

    def profiles(self) -> DataFrame:
        return profile_from_state(self.state())

    def prior_state(self, batch: int, customers: DataFrame) -> DataFrame:
        """State of ``customers`` before ``batch``."""
        before = self._log_before(batch).join(customers, KEY, "left_semi")
        return latest_per_key(before).drop("batch_id")

    def new_pairs(self, new_tx: DataFrame, batch: int, ids: bool = True, small: bool = True) -> DataFrame:
        """(sender, receiver) pairs of ``new_tx`` not seen in an earlier batch, each with the time of its first use.

        With ``ids`` that transaction's id comes along.
        """
        first = F.min(F.struct("received_at", "tx_id") if ids else F.col("received_at"))
        pairs = (
            new_tx.where(F.col(KEY).isNotNull() & F.col("nameDest").isNotNull())
            .groupBy(KEY, "nameDest")
            .agg(first.alias("first"))
            .select(KEY, "nameDest", "first.*" if ids else F.col("first").alias("received_at"))
        )
        seen = self._before("pairs", _PAIR_SCHEMA, batch).select(KEY, "nameDest")
        if small:
            # Only earlier pairs of this batch's senders matter: the sender list is
            # broadcast and the stored pairs are filtered as they are read.
            seen = seen.join(new_tx.select(KEY).distinct(), KEY, "left_semi")
        return pairs.join(seen, [KEY, "nameDest"], "left_anti")

    def known(self, new_tx: DataFrame, batch: int, ids: bool = True) -> Known:
        """What the store says about the new transactions of ``batch``, kept until it is merged."""
        small = new_tx.count() <= SMALL_BATCH
        pairs = self.new_pairs(new_tx, batch, ids, small).persist(StorageLevel.MEMORY_AND_DISK)
        if small:
            prior = self.prior_state(batch, new_tx.where(F.col(KEY).isNotNull()).select(KEY).distinct())
        else:
            prior = latest_per_key(self._log_before(batch)).drop("batch_id")
        return Known(pairs, prior.persist(StorageLevel.MEMORY_AND_DISK))

    def apply(
        self, batch_df: DataFrame, batch: int, deduplicated: bool = False, known: Known | None = None, after: DataFrame | None = None
    ) -> DataFrame:
        """Merge one batch of transactions; return the state rows it changed.

        ``deduplicated`` says the batch holds only transactions never seen
        before (a streaming de-duplication upstream keeps that state); then
        the transactions need not be stored. Otherwise repeats within the
        batch and ids stored by earlier batches are dropped here, and the
        batch's new transactions are stored for later batches to check. ``known`` is
        what :meth:`known` gave for a de-duplicated batch; it is let go here. ``after`` is
        the state of the batch's customers after it, if that has been worked out already.
        """
        new_tx = batch_df
        if not deduplicated:
            new_tx = batch_df.select(*TX_COLUMNS)
            stored = self._before("transactions", _TX_SCHEMA, batch).select("tx_id")
            new_tx = new_tx.dropDuplicates(["tx_id"]).join(stored, "tx_id", "left_anti")
        if not deduplicated:
            new_tx.write.mode("overwrite").parquet(self._path("transactions", batch))
            new_tx = self.spark.read.schema(_TX_SCHEMA.rsplit(",", 1)[0]).parquet(self._path("transactions", batch))
        pairs, prior = known or self.known(new_tx, batch)
        pairs.select(KEY, "nameDest").write.mode("overwrite").parquet(self._path("pairs", batch))
        if after is None:
            after = totals(new_tx, pairs, KEY).alias("b").join(prior.alias("a"), KEY, "left").select(KEY, *merge_state("a", "b"))
        after.select(KEY, *STATE_COLUMNS).write.mode("overwrite").parquet(self._path("state", batch))
        self._maybe_snapshot(batch)
        pairs.unpersist()
        prior.unpersist()
        return self.spark.read.schema(_STATE_SCHEMA.rsplit(",", 1)[0]).parquet(self._path("state", batch))

    def backfill(self, tx: DataFrame, batch: Column) -> None:
        """Apply a history of batches at once; the store ends as if each were applied in order.

        ``batch`` numbers each row's batch (for daily deliveries, the day). A
        transaction belongs to the first batch that delivered it and a
        (sender, receiver) pair to the first batch that used it, both found
        by grouped aggregates. Each customer's state after each of its
        batches is a running merge over its batches, so a window holds one
        row per customer and batch, never a customer's transactions. Every
        batch must come after anything already stored.
        """
        rows = tx.select(*TX_COLUMNS, batch.cast("int").alias("batch_id"))
        first = rows.groupBy("tx_id").agg(
            F.min_by(F.struct(*[c for c in TX_COLUMNS if c != "tx_id"], "batch_id"), "batch_id").alias("r")
        ).select("tx_id", "r.*")
        start = first.agg(F.min("batch_id")).first()[0]
        if start is None:
            return
        stored = self._before("transactions", _TX_SCHEMA, start).select("tx_id")
        first = first.join(stored, "tx_id", "left_anti")
        first.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(
            self._path("transactions")
        )
        first = self._read("transactions", _TX_SCHEMA).where(F.col("batch_id") >= F.lit(start))
        seen = self._before("pairs", _PAIR_SCHEMA, start).select(KEY, "nameDest")
        pairs = (
            first.where(F.col(KEY).isNotNull() & F.col("nameDest").isNotNull())
            .groupBy(KEY, "nameDest")
            .agg(F.min("batch_id").alias("batch_id"))
            .join(seen, [KEY, "nameDest"], "left_anti")
        )
        pairs.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(
            self._path("pairs")
        )
        pairs = self._read("pairs", _PAIR_SCHEMA).where(F.col("batch_id") >= F.lit(start))
        senders = first.where(F.col(KEY).isNotNull())
        partial = senders.groupBy(KEY, "batch_id").agg(*partial_state_aggregates()).join(
            pairs.groupBy(KEY, "batch_id").agg(F.count(F.lit(1)).alias("n_dest")), [KEY, "batch_id"], "left"
        )
        prior = self.prior_state(start, partial.select(KEY).distinct()).withColumn("batch_id", F.lit(start - 1))
        steps = prior.select(KEY, "batch_id", *STATE_COLUMNS).unionByName(
            partial.select(KEY, "batch_id", *[F.col(c) if c in partial.columns else F.lit(None) for c in STATE_COLUMNS])
        )
        running = merged_in_order(steps, [KEY], ["batch_id"], whole=True).where(F.col("batch_id") >= F.lit(start))
        running.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(
            self._path("state")
        )
        last = self._numbers("state", "batch_id=")[-1]
        latest_per_key(self._log_before(last + 1)).write.mode("overwrite").parquet(
            f"{self._path('snapshots')}/upto={last}"
        )

    def running_profiles(self, new_tx: DataFrame, known: Known) -> DataFrame:
        """The profile after each new transaction, in (received_at, tx_id) order.

        A window runs over each customer's state before the batch, its transactions and
        its first payments to new receivers, each of them a state of its own. A busy
        customer's rows are cut into ``CHUNK_SECONDS`` slices of arrival time, each of
        which begins with the state after the slices before it, so no task gathers them all.
        """
        rows = new_tx.where(F.col(KEY).isNotNull())
        counts = rows.groupBy(KEY).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > BUSY_ROWS)
        busy = [r[KEY] for r in counts.select(KEY).collect()]  # few: each has BUSY_ROWS of the batch's rows
        slice_ = F.floor(F.unix_micros("received_at") / F.lit(CHUNK_SECONDS * 1_000_000)).cast("bigint")
        cut = {"_slice": F.when(F.col(KEY).isin(busy), slice_) if busy else F.lit(None).cast("bigint")}
        rows, pairs = rows.withColumns(cut), known.pairs.withColumns(cut)
        begun = known.prior.withColumn("_slice", F.lit(None).cast("bigint"))
        if busy:
            dest = pairs.where("_slice IS NOT NULL").groupBy(KEY, "_slice").agg(F.count(F.lit(1)).alias("n_dest"))
            slices = rows.where("_slice IS NOT NULL").groupBy(KEY, "_slice").agg(*partial_state_aggregates()).join(dest, [KEY, "_slice"], "left")
            is_busy = F.col(KEY).isin(busy)
            after = merged_in_order(begun.where(is_busy).unionByName(slices), [KEY], ["_slice"])
            following = F.lead("_slice").over(Window.partitionBy(KEY).orderBy("_slice"))
            begun = begun.where(~is_busy).unionByName(after.withColumn("_slice", following).where("_slice IS NOT NULL"))
        steps = rows.select(KEY, "_slice", "received_at", "tx_id", F.lit(True).alias("_own"), *single_state())
        # A new receiver counts from its first transaction on, so its row comes just before that.
        found = pairs.select(KEY, "_slice", "received_at", "tx_id", F.lit(False).alias("_own"), F.lit(1).alias("n_dest"))
        both = steps.unionByName(found, allowMissingColumns=True).unionByName(begun, allowMissingColumns=True)
        running = merged_in_order(both, [KEY, "_slice"], ["received_at", "tx_id", "_own"]).where("_own")
        return profile_from_state(running, keep=["tx_id", "received_at"])

    def evening_states(self, new_tx: DataFrame, known: Known) -> DataFrame:
        """Each customer's state at the end of each ``day`` (UTC) on which the batch has a transaction of theirs.

        A customer's transactions of one day are totalled first, so a window holds one row for each of their days.
        The row with ``last`` is the customer's state after the batch.
        """
        day = {"day": utc_date(F.col("received_at"))}
        steps = totals(new_tx.withColumns(day), known.pairs.withColumns(day), KEY, "day").unionByName(known.prior, allowMissingColumns=True)
        following = F.lead("day").over(Window.partitionBy(KEY).orderBy("day"))
        return merged_in_order(steps, [KEY], ["day"]).withColumn("last", following.isNull()).where("day IS NOT NULL")

    def evening_profiles(self, new_tx: DataFrame, known: Known) -> DataFrame:
        """Each customer's profile at the end of each ``day``, as :meth:`evening_states` gives it."""
        return profile_from_state(self.evening_states(new_tx, known), keep=["day"])


_TX_SCHEMA = (
    "tx_id bigint, step int, type string, amount double, nameOrig string, oldbalanceOrg double,"
    " newbalanceOrig double, nameDest string, oldbalanceDest double, newbalanceDest double,"
    " isFraud tinyint, isFlaggedFraud tinyint, received_at timestamp, batch_id int"
)
_PAIR_SCHEMA = "nameOrig string, nameDest string, batch_id int"
_STATE_SCHEMA = (
    "nameOrig string, n_tx bigint, n_amt bigint, sum_amt double, mean_amt double, m2_amt double,"
    " max_amt double, min_amt double, n_bal bigint, sum_bal double, n_delta bigint, sum_delta double,"
    " n_cashout bigint, n_transfer bigint, n_dest bigint, batch_id int"
)
