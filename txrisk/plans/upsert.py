"""Maintain a stored profile table by merging daily deliveries.

Each delivery is the feed's rows received on one UTC date, applied in date
order. Applying a delivery stores its transactions not seen before, and
replaces the profile of every customer with a new transaction (inserting new
customers); every other customer's row is untouched. A delivery is keyed by
its date, so applying it again rewrites the same rows and changes nothing.
A history of deliveries can be applied in one backfill that leaves the store
exactly as merging them one by one would.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txrisk.session import utc_date
from txrisk.streaming.store import ProfileStore

EPOCH = dt.date(1970, 1, 1)
#: Deliveries that are merged one by one; a longer history before them is applied at once.
LATEST = 3


def delivery_dates(tx: DataFrame) -> list[dt.date]:
    """The UTC dates on which rows were received, oldest first (one per calendar day)."""
    days = tx.select(utc_date(F.col("received_at")).alias("d")).distinct().orderBy("d").collect()
    return [r["d"] for r in days if r["d"] is not None]


def delivery(tx: DataFrame, day: dt.date) -> DataFrame:
    return tx.where(utc_date(F.col("received_at")) == F.lit(day))


def apply_delivery(store: ProfileStore, tx: DataFrame, day: dt.date) -> DataFrame:
    """Merge the rows received on ``day``; returns the profile rows it replaced or inserted."""
    return store.apply(delivery(tx, day), (day - EPOCH).days, deduplicated=False)


def delivery_number(ts: F.Column) -> F.Column:
    """A delivery's number: days since 1970-01-01 of its UTC date."""
    return F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int")


def upsert_daily(tx: DataFrame, root: str, latest: int = LATEST) -> DataFrame:
    """Apply every daily delivery of ``tx`` in date order; return the profile table.

    The ``latest`` deliveries are merged one by one, as each further one will be. What
    came before them is applied as one backfill, which leaves the store exactly as
    merging those one by one would.
    """
    store = ProfileStore(tx.sparkSession, root)
    days = delivery_dates(tx)
    if len(days) > latest:
        store.backfill(tx.where(utc_date(F.col("received_at")) < F.lit(days[-latest])), delivery_number(F.col("received_at")))
    for day in days[-latest:]:
        apply_delivery(store, tx, day)
    return store.profiles()


def upsert_daily_one_by_one(tx: DataFrame, root: str) -> DataFrame:
    """Merge every daily delivery of ``tx`` in date order, one delivery at a time."""
    store = ProfileStore(tx.sparkSession, root)
    for day in delivery_dates(tx):
        apply_delivery(store, tx, day)
    return store.profiles()
