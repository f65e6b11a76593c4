"""Where cashed-out money came from: each cash-out matched with what entered the account before it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txrisk.functions.running import with_earlier
from txrisk.schema import CASH_OUT, KEY, TRANSFER
from txrisk.session import stored
from txrisk.sources.feed import dedupe_transactions

CASH_IN = "CASH_IN"
#: Rows of one account that a task may hold at once when it has many more.
PART_ROWS = 50_000


def money_flows(tx: DataFrame) -> DataFrame:
    """Money that enters an account (cash in, transfers from others) or leaves it as cash, in whole cents."""
    cents = F.when(F.abs("amount") < float("inf"), F.round(F.round("amount", 2) * 100).cast("long"))
    known = dedupe_transactions(tx).withColumn("cents", cents).where("cents > 0 AND step IS NOT NULL")
    received = (F.col("type") == TRANSFER) & ~F.col(KEY).eqNullSafe(F.col("nameDest"))
    account = F.when(F.col("type").isin(CASH_IN, CASH_OUT), F.col(KEY)).when(received, F.col("nameDest"))
    leaves = F.col("type") == CASH_OUT
    flows = known.select(account.alias("account"), "step", "tx_id", F.when(leaves, 0).otherwise(F.col("cents")).alias("entered"), F.when(leaves, F.col("cents")).otherwise(0).alias("left"))
    return flows.where("account IS NOT NULL")


def cashout_sources(tx: DataFrame, part_rows: int = PART_ROWS) -> DataFrame:
    """Each cash-out with the earlier entries it uses up, oldest first, and the amount matched.

    Every cent that enters an account has a place: the number of cents that entered before
    it. A cash-out takes the places from where the one before it stopped. What it
    asks for beyond the money there stays unmatched; the total of that, so far, is the most by
    which cash-outs ever exceeded entries. So running sums and a running maximum give the
    places of every entry and cash-out, and a pair is matched where their places overlap.
    Accounts with very many transactions are spread over their hours, then over places.

    Each step reads its rows more than once, so what a step starts from is stored first.
    """
    flows = stored(money_flows(tx), "money-flows")
    flows = with_earlier(flows, "account", "step", ["tx_id"], sums={"in_before": F.col("entered"), "out_before": F.col("left")})
    flows = stored(flows, "running-flows")
    excess = F.col("out_before") + F.col("left") - F.col("in_before") - F.col("entered")
    flows = with_earlier(flows, "account", "step", ["tx_id"], greatest={"most_excess": excess})
    missing = F.greatest(F.col("most_excess"), F.lit(0))
    leaves = F.col("left") > 0
    start = F.when(leaves, F.col("out_before") - missing).otherwise(F.col("in_before"))
    end = F.when(leaves, F.col("out_before") + F.col("left") - F.greatest(missing, excess)).otherwise(F.col("in_before") + F.col("entered"))
    places = flows.select("account", "step", "tx_id", leaves.alias("leaves"), start.alias("start"), end.alias("end")).where(F.col("end") > F.col("start"))
    places = stored(places, "money-places")
    busy = places.groupBy("account").agg(F.count("*").alias("n"), F.max("end").alias("total")).where(F.col("n") > part_rows)
    width = busy.select("account", (F.col("total") / F.ceil(F.col("n") / part_rows)).alias("width"))
    places = places.join(width, "account", "left").withColumn("part", F.coalesce(F.floor(F.col("start") / F.col("width")), F.lit(0))).drop("width")
    # Entries come before cash-outs that start at the same place, so each pair meets once: where the later of both starts.
    own = F.struct("start", "step", "tx_id", "end")
    pairs = with_earlier(places, "account", "part", ["start", "leaves"], greatest={"entry": F.when(~F.col("leaves"), own), "cashout": F.when(F.col("leaves"), own)})
    pairs = pairs.select("account", "start", F.when(F.col("leaves"), F.col("entry")).otherwise(own).alias("entry"), F.when(F.col("leaves"), own).otherwise(F.col("cashout")).alias("cashout"))
    matched = F.least("entry.end", "cashout.end") - F.col("start")
    return pairs.where(F.col("entry").isNotNull() & F.col("cashout").isNotNull() & (matched > 0)).select(
        F.col("cashout.tx_id").alias("cashout_tx_id"), F.col("entry.tx_id").alias("entry_tx_id"), "account",
        (matched / 100).alias("matched"), (F.col("cashout.step") - F.col("entry.step")).cast("int").alias("hours"),
    )
