"""Signs of layering: money passed on from account to account, and senders who spread it over many receivers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txrisk.functions.running import with_earlier
from txrisk.schema import CASH_OUT, KEY, TRANSFER
from txrisk.session import job_dir, stored
from txrisk.sources.feed import dedupe_transactions

CHAIN_HOURS = 24
FANOUT_HOURS = 24

CHAINS = "tx_id long, nameOrig string, nameDest string, amount double, hops int, previous_tx_id long, first_tx_id long"


def layering_chains(tx: DataFrame, hours: int = CHAIN_HOURS) -> DataFrame:
    """Transactions that pass on money received up to ``hours`` before, with the longest chain that leads to each.

    A transfer or cash-out continues an earlier transfer to its sender. Round n keeps the
    transactions of the round before that continue another one of them: those with chains
    of more than n hops. So rounds shrink quickly, there are as many as the longest chain
    has hops, and nothing limits its length. Of several chains equally long the one whose
    last transfer came latest counts.

    Whether there is such a transfer depends on the latest one before alone, which is
    found hour by hour: an account with very many transfers is spread over its hours.
    """
    spark = tx.sparkSession
    moves = dedupe_transactions(tx).where(
        F.col("type").isin(TRANSFER, CASH_OUT) & F.col("step").isNotNull() & F.col(KEY).isNotNull() & ~F.col(KEY).eqNullSafe(F.col("nameDest"))
    )
    level = moves.select("tx_id", "step", "type", KEY, "nameDest", "amount", F.lit(1).alias("hops"), F.lit(None).cast("long").alias("previous_tx_id"), F.col("tx_id").alias("first_tx_id"))
    level = stored(level, "moves")
    path, hops = job_dir(spark, "chains"), 1
    while True:
        sent = level.select(F.col(KEY).alias("account"), "step", "tx_id", F.struct("*").alias("sent"), F.lit(None).cast("long").alias("first_tx_id"))
        received = level.where((F.col("type") == TRANSFER) & F.col("nameDest").isNotNull())
        received = received.select(F.col("nameDest").alias("account"), "step", "tx_id", F.lit(None).cast(sent.schema["sent"].dataType).alias("sent"), "first_tx_id")
        transfer = F.when(F.col("sent").isNull(), F.struct("step", "tx_id", "first_tx_id"))
        rows = with_earlier(sent.unionByName(received), "account", "step", ["tx_id"], greatest={"latest": transfer})
        hops += 1
        going_on = rows.where(F.col("sent").isNotNull() & (F.col("latest.step") >= F.col("step") - hours)).select(
            *(f"sent.{c}" for c in ("tx_id", "step", "type", KEY, "nameDest", "amount")),
            F.lit(hops).alias("hops"), F.col("latest.tx_id").alias("previous_tx_id"), F.col("latest.first_tx_id").alias("first_tx_id"),
        )
        going_on.write.parquet(f"{path}/{hops}")
        level = spark.read.schema(going_on.schema).parquet(f"{path}/{hops}")
        if level.isEmpty():
            break
    found = spark.read.schema(level.schema).parquet(*(f"{path}/{n}" for n in range(2, hops + 1)))
    return found.groupBy("tx_id").agg(F.max_by(F.struct(KEY, "nameDest", "amount", "hops", "previous_tx_id", "first_tx_id"), "hops").alias("chain")).select("tx_id", "chain.*")


def receiver_fanout(tx: DataFrame, hours: int = FANOUT_HOURS) -> DataFrame:
    """Per sender, the most different receivers reached within any ``hours`` of received time, and the first such span.

    A span that starts at t reaches a receiver if it has a transaction from t up to
    ``hours`` later. So each transaction makes its receiver count for the starts up to
    ``hours`` before it. The starts of one receiver are joined where they overlap; then a
    sender's number of receivers is a running sum of joined starts that begin and end. A bulk
    sender's events are spread over the hours.
    """
    length = hours * 3600 * 1_000_000
    visits = tx.where(F.col(KEY).isNotNull()).select(KEY, "nameDest", F.unix_micros("received_at").alias("at"))
    # Visits in the same stretch of the given length always overlap: its first and last one stand for all.
    stretches = visits.where("nameDest IS NOT NULL").groupBy(KEY, "nameDest", F.floor(F.col("at") / length)).agg(F.min("at").alias("first"), F.max("at").alias("last"))
    by_time = Window.partitionBy(KEY, "nameDest").orderBy("first")
    stretches = stretches.select(KEY, "first", "last", F.lag("last").over(by_time).alias("before"), F.lead("first").over(by_time).alias("after"))
    begins = F.when(F.coalesce(F.col("first") - F.col("before") > length, F.lit(True)), F.struct((F.col("first") - length).alias("at"), F.lit(1).alias("change")))
    ends = F.when(F.coalesce(F.col("after") - F.col("last") > length, F.lit(True)), F.struct(F.col("last").alias("at"), F.lit(-1).alias("change")))
    changes = stretches.select(KEY, F.explode(F.array_compact(F.array(begins, ends))).alias("e")).select(KEY, "e.*", F.lit(False).alias("visited"))
    starts = visits.where("nameDest IS NOT NULL").select(KEY, "at", F.lit(0).alias("change"), F.lit(True).alias("visited"))
    events = changes.unionByName(starts).groupBy(KEY, "at").agg(F.sum("change").alias("change"), F.max("visited").alias("visited"))
    events = events.withColumn("hour", F.floor(F.col("at") / 3_600_000_000))
    reached = with_earlier(events, KEY, "hour", ["at"], sums={"receivers": F.col("change")}).where("visited")
    most = reached.groupBy(KEY).agg(F.max(F.struct("receivers", -F.col("at"))).alias("most"))
    silent = visits.groupBy(KEY).agg(F.count("nameDest").alias("n")).where("n = 0").select(KEY, F.lit(0).cast("long").alias("max_receivers"), F.lit(None).cast("timestamp").alias("window_start"))
    return most.select(KEY, F.col("most.receivers").alias("max_receivers"), F.timestamp_micros(-F.col("most.col2")).alias("window_start")).unionByName(silent)
