"""Where the money of fraudulent transfers went: passed on, cashed out or still held."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txrisk.functions.running import with_earlier
from txrisk.schema import CASH_OUT, KEY, TRANSFER
from txrisk.session import job_dir
from txrisk.sources.feed import dedupe_transactions

OUTGOING = (TRANSFER, "PAYMENT", "DEBIT", CASH_OUT)


def outgoing_money(tx: DataFrame) -> DataFrame:
    """Transactions that take money out of ``account``, in whole cents; ``receiver`` is NULL for cash."""
    cash = F.col("type") == CASH_OUT
    known = dedupe_transactions(tx).where(
        F.col("type").isin(*OUTGOING) & F.col("step").isNotNull() & F.col(KEY).isNotNull()
        & (F.col("amount") >= 0.01) & (F.col("amount") < float("inf")) & (cash | (F.col("nameDest") != F.col(KEY)))
    )
    return known.select(
        "tx_id", "step", F.col(KEY).alias("account"), F.when(~cash, F.col("nameDest")).alias("receiver"),
        F.round(F.round("amount", 2) * 100).cast("long").alias("cents"), ((F.col("type") == TRANSFER) & (F.col("isFraud") == 1)).alias("theft"),
    )


def stolen_parts(moves: DataFrame, arrivals: DataFrame) -> DataFrame:
    """``moves`` with ``moved``, the stolen cents in each, if ``arrivals`` (account, step, tx_id, entered) is all that came in.

    A move takes stolen money first. What all moves so far asked for beyond it is the most by which
    they ever exceeded the arrivals, so running sums and a running maximum replace a replay.
    """
    nothing = F.lit(0).cast("long")
    sent = moves.select("account", "step", "tx_id", F.col("cents").alias("left"), nothing.alias("entered"), F.struct("receiver", "theft").alias("move"))
    came = arrivals.select("account", "step", "tx_id", nothing.alias("left"), "entered", F.lit(None).cast(sent.schema["move"].dataType).alias("move"))
    flows = with_earlier(sent.unionByName(came), "account", "step", ["tx_id"], sums={"in_before": F.col("entered"), "out_before": F.col("left")})
    excess = F.col("out_before") + F.col("left") - F.col("in_before") - F.col("entered")
    flows = with_earlier(flows, "account", "step", ["tx_id"], greatest={"most_excess": excess})
    missing = F.greatest("most_excess", F.lit(0))
    moved = F.col("left") - (F.greatest(missing, excess) - missing)
    return flows.where("move IS NOT NULL").select("tx_id", "step", "account", "move.*", moved.alias("moved"))


def stolen_money_trail(tx: DataFrame) -> DataFrame:
    """Each account that stolen money reached: when first, how much, and what became of it.

    A fraudulent transfer hands its whole amount on as stolen. Every round works out what the
    accounts reached so far pass on, given what is known to have reached them, and so follows the
    money one account further; amounts only grow, and the work ends when their total stays.
    There are as many rounds as the longest trail has transfers, over the accounts reached alone.
    An account with very many transactions is spread over its hours.
    """
    spark = tx.sparkSession
    path = job_dir(spark, "stolen")

    def kept(df: DataFrame, name: object) -> DataFrame:
        df.write.parquet(f"{path}/{name}")
        return spark.read.schema(df.schema).parquet(f"{path}/{name}")

    moves = kept(outgoing_money(tx), "moves")
    stolen = moves.where("theft").select(F.col("receiver").alias("account"), "step", "tx_id", F.col("cents").alias("entered"))
    arrivals, total, number = stolen, None, 0
    while (now := arrivals.agg(F.sum("entered")).first()[0]) != total:
        total, number = now, number + 1
        reached = arrivals.select("account").distinct()
        parts = kept(stolen_parts(moves.join(reached, "account", "left_semi"), arrivals).where("moved > 0"), number)
        handed_on = parts.where("receiver IS NOT NULL AND NOT theft").select(F.col("receiver").alias("account"), "step", "tx_id", F.col("moved").alias("entered"))
        arrivals = stolen.unionByName(handed_on)
    received = arrivals.groupBy("account").agg(F.min("step").alias("first_step"), F.sum("entered").alias("received"))
    if total is None:
        return received.select("account", "first_step", *(F.lit(0.0).alias(c) for c in ("received", "passed_on", "cashed_out", "held")))
    cash = F.col("receiver").isNull()
    left = parts.groupBy("account").agg(F.sum(F.when(~cash, F.col("moved"))).alias("passed_on"), F.sum(F.when(cash, F.col("moved"))).alias("cashed_out"))
    out = received.join(left, "account", "left").na.fill(0, ["passed_on", "cashed_out"])
    out = out.withColumn("held", F.col("received") - F.col("passed_on") - F.col("cashed_out"))
    return out.select("account", "first_step", *((F.col(c) / 100).alias(c) for c in ("received", "passed_on", "cashed_out", "held")))
