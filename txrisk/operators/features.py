"""Customer behaviour profiles built from the transaction feed.

One row per sending customer with eleven features. The profile is a single
``groupBy(nameOrig)`` aggregate: the activity threshold is a filter on its
count, never a second scan joined back.

Skew: the distinct count of ``nameDest`` makes Spark aggregate on
(nameOrig, nameDest) first, with map-side combining, and only then on
``nameOrig``; a bulk sender holding a large share of all rows is spread over
the first exchange by its receivers and reaches the second as one partial
row per map task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txrisk.schema import CASH_OUT, FEATURES, KEY, TRANSFER

MONEY_COLUMNS = ["amount", "oldbalanceOrg", "newbalanceOrig"]


def narrow_money_to_float32(tx: DataFrame) -> DataFrame:
    """Round amount and sender balances to the nearest single-precision value.

    This reproduces loading money as 32-bit floats (1234567.89 becomes
    1234567.875); all later arithmetic stays in double.
    """
    return tx.withColumns({c: F.col(c).cast("float").cast("double") for c in MONEY_COLUMNS})


def _profile_aggregates() -> list[Column]:
    amount = F.col("amount")
    n = F.count(F.lit(1))
    cashouts = F.count_if(F.col("type") == F.lit(CASH_OUT))
    return [
        n.alias("total_transactions"),
        F.avg(amount).alias("avg_amount"),
        F.max(amount).alias("max_amount"),
        F.sum(amount).alias("total_amount"),
        # Population deviation; exactly 0 when there are no amounts or all are equal.
        F.when(F.min(amount) == F.max(amount), F.lit(0.0))
        .otherwise(F.coalesce(F.stddev_pop(amount), F.lit(0.0)))
        .alias("std_amount"),
        F.avg("oldbalanceOrg").alias("avg_balance_before"),
        F.avg(F.col("oldbalanceOrg") - F.col("newbalanceOrig")).alias("avg_balance_delta"),
        cashouts.alias("cashout_count"),
        F.count_if(F.col("type") == F.lit(TRANSFER)).alias("transfer_count"),
        (cashouts / n).alias("cashout_ratio"),
        F.count_distinct("nameDest").alias("unique_destinations"),
    ]


def fraud_label() -> Column:
    """1 when any row of the group is fraud, else 0."""
    return F.coalesce(F.max(F.col("isFraud") == F.lit(1)), F.lit(False)).cast("int")


def customer_profile(tx: DataFrame, min_transactions: int = 1, with_label: bool = False, by: tuple[str, ...] = ()) -> DataFrame:
    """Profile every non-NULL sender with at least ``min_transactions`` rows.

    Names are compared exactly (no trimming or case folding); every row counts,
    repeats included. Means over no values are NULL. The result is unordered;
    use :func:`order_profiles` at a sink. ``with_label`` adds the fraud label
    ``is_real_fraud`` from the same aggregate (for evaluation, never a feature).
    ``by`` names columns that split a sender's rows into several profiles.
    """
    aggs = _profile_aggregates() + ([fraud_label().alias("is_real_fraud")] if with_label else [])
    profile = tx.where(F.col(KEY).isNotNull()).groupBy(*by, KEY).agg(*aggs)
    if min_transactions > 1:
        profile = profile.where(F.col("total_transactions") >= F.lit(min_transactions))
    return profile.select(*by, KEY, *FEATURES, *(["is_real_fraud"] if with_label else []))


def profile_order() -> list[Column]:
    """The profile's stored order: total volume descending, NULLs last, then key."""
    return [F.col("total_amount").desc_nulls_last(), F.col(KEY).asc()]


def order_profiles(profile: DataFrame) -> DataFrame:
    return profile.orderBy(*profile_order())


def profile_ranking(profile: DataFrame) -> DataFrame:
    """1-based rank of each customer in the profile's stored order.

    A global sort followed by a per-partition count gives dense ranks without a
    single-partition window: each row's rank is its partition's offset plus its
    place within the partition.
    """
    from txrisk.functions.ranking import global_rank

    return global_rank(profile.select(KEY, "total_amount"), profile_order(), "rank").select(
        "rank", KEY, "total_amount"
    )


def active_customers(tx: DataFrame, min_transactions: int = 10) -> DataFrame:
    """Senders with at least ``min_transactions`` rows, with their row count."""
    return (
        tx.where(F.col(KEY).isNotNull())
        .groupBy(KEY)
        .agg(F.count(F.lit(1)).alias("total_transactions"))
        .where(F.col("total_transactions") >= F.lit(min_transactions))
    )


def active_transactions(tx: DataFrame, min_transactions: int = 10) -> DataFrame:
    """Every row of an active sender, unchanged; repeats stay repeated.

    A semi-join: the customer list adds no columns. When it is small, adaptive
    execution turns the join into a broadcast at run time.
    """
    keys = active_customers(tx, min_transactions).select(KEY)
    return tx.join(keys, on=KEY, how="left_semi").select(*tx.columns)


def customer_labels(tx: DataFrame) -> DataFrame:
    """``is_real_fraud`` = 1 when any of a sender's rows is fraud. Never a model feature."""
    return (
        tx.where(F.col(KEY).isNotNull())
        .groupBy(KEY)
        .agg(fraud_label().alias("is_real_fraud"))
    )


def ingest_profile(tx: DataFrame) -> DataFrame:
    """Row count, fraud rows and fraud rate of the feed, repeats counted."""
    n = F.count(F.lit(1))
    fraud = F.count_if(F.col("isFraud") == F.lit(1))
    return tx.agg(
        n.alias("n_rows"),
        fraud.alias("n_fraud"),
        F.try_divide(fraud.cast("double"), n).alias("fraud_rate"),
    )


PROFILE_SQL_TEMPLATE = """
SELECT
  nameOrig,
  CAST(count(*) AS BIGINT) AS total_transactions,
  avg(amount) AS avg_amount,
  max(amount) AS max_amount,
  sum(amount) AS total_amount,
  CASE WHEN min(amount) = max(amount) THEN 0.0
       ELSE coalesce(stddev_pop(amount), 0.0) END AS std_amount,
  avg(oldbalanceOrg) AS avg_balance_before,
  avg(oldbalanceOrg - newbalanceOrig) AS avg_balance_delta,
  CAST(sum(CASE WHEN type = 'CASH_OUT' THEN 1 ELSE 0 END) AS BIGINT) AS cashout_count,
  CAST(sum(CASE WHEN type = 'TRANSFER' THEN 1 ELSE 0 END) AS BIGINT) AS transfer_count,
  CAST(sum(CASE WHEN type = 'CASH_OUT' THEN 1 ELSE 0 END) AS DOUBLE) / count(*) AS cashout_ratio,
  CAST(count(DISTINCT nameDest) AS BIGINT) AS unique_destinations
FROM {source}
WHERE nameOrig IS NOT NULL
GROUP BY nameOrig
HAVING count(*) >= {min_transactions}
"""

# Customer profile over the feed, every sender kept, in stored order.
CUSTOMER_FEATURES_SQL = (
    PROFILE_SQL_TEMPLATE.format(source="tx_log", min_transactions=1)
    + "ORDER BY total_amount DESC NULLS LAST, nameOrig"
)

# Customer profile of senders with at least two rows.
FREQUENT_CUSTOMER_FEATURES_SQL = PROFILE_SQL_TEMPLATE.format(source="tx_log", min_transactions=2)

# Customer profile with money narrowed to single precision first.
CUSTOMER_FEATURES_FLOAT32_SQL = PROFILE_SQL_TEMPLATE.format(
    source="""(SELECT * REPLACE (
        CAST(CAST(amount AS FLOAT) AS DOUBLE) AS amount,
        CAST(CAST(oldbalanceOrg AS FLOAT) AS DOUBLE) AS oldbalanceOrg,
        CAST(CAST(newbalanceOrig AS FLOAT) AS DOUBLE) AS newbalanceOrig) FROM tx_log) AS t""",
    min_transactions=1,
)

# Customer profile over the distinct transactions of the feed (repeats delivered once).
DISTINCT_FEED_PROFILE_SQL = PROFILE_SQL_TEMPLATE.format(
    source="(SELECT DISTINCT * FROM tx_log) AS d", min_transactions=1
)

# Senders with at least ten rows.
ACTIVE_CUSTOMERS_SQL = """
SELECT nameOrig, CAST(count(*) AS BIGINT) AS total_transactions
FROM tx_log WHERE nameOrig IS NOT NULL
GROUP BY nameOrig HAVING count(*) >= 10
"""

# Every row of a sender with at least ten rows.
ACTIVE_TRANSACTIONS_SQL = f"""
SELECT t.* FROM tx_log AS t
WHERE t.nameOrig IN (SELECT nameOrig FROM ({ACTIVE_CUSTOMERS_SQL}) AS a)
"""

# Fraud label per sender.
CUSTOMER_LABELS_SQL = """
SELECT nameOrig, CAST(max(CASE WHEN isFraud = 1 THEN 1 ELSE 0 END) AS INTEGER) AS is_real_fraud
FROM tx_log WHERE nameOrig IS NOT NULL GROUP BY nameOrig
"""

# Row count, fraud rows and fraud rate of the feed.
INGEST_PROFILE_SQL = """
SELECT CAST(count(*) AS BIGINT) AS n_rows,
       CAST(sum(CASE WHEN isFraud = 1 THEN 1 ELSE 0 END) AS BIGINT) AS n_fraud,
       CAST(sum(CASE WHEN isFraud = 1 THEN 1 ELSE 0 END) AS DOUBLE) / count(*) AS fraud_rate
FROM tx_log
"""

# Rank of each profile by total volume.
PROFILE_RANKING_SQL = (
    "SELECT CAST(row_number() OVER (ORDER BY total_amount DESC NULLS LAST, nameOrig) AS BIGINT) AS rank,"
    " nameOrig, total_amount FROM ("
    + PROFILE_SQL_TEMPLATE.format(source="tx_log", min_transactions=1)
    + ") AS p"
)
