"""Column names and types shared by every step."""

from __future__ import annotations

from pyspark.sql import types as T

# The transaction feed, as stored.
TX_SCHEMA = T.StructType(
    [
        T.StructField("tx_id", T.LongType()),
        T.StructField("step", T.IntegerType()),
        T.StructField("type", T.StringType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("nameOrig", T.StringType()),
        T.StructField("oldbalanceOrg", T.DoubleType()),
        T.StructField("newbalanceOrig", T.DoubleType()),
        T.StructField("nameDest", T.StringType()),
        T.StructField("oldbalanceDest", T.DoubleType()),
        T.StructField("newbalanceDest", T.DoubleType()),
        T.StructField("isFraud", T.ByteType()),
        T.StructField("isFlaggedFraud", T.ByteType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)
TX_COLUMNS = [f.name for f in TX_SCHEMA.fields]

# Columns a delivered CSV file must name in its header; isFlaggedFraud is optional.
REQUIRED_CSV_COLUMNS = [
    "step",
    "type",
    "amount",
    "nameOrig",
    "oldbalanceOrg",
    "newbalanceOrig",
    "nameDest",
    "oldbalanceDest",
    "newbalanceDest",
    "isFraud",
]
OPTIONAL_CSV_COLUMNS = ["isFlaggedFraud"]
CSV_COLUMNS = REQUIRED_CSV_COLUMNS + OPTIONAL_CSV_COLUMNS
CSV_TYPES = {f.name: f.dataType for f in TX_SCHEMA.fields if f.name in CSV_COLUMNS}

KEY = "nameOrig"

# The eleven behavioural features of a customer profile, in profile order.
FEATURES = [
    "total_transactions",
    "avg_amount",
    "max_amount",
    "total_amount",
    "std_amount",
    "avg_balance_before",
    "avg_balance_delta",
    "cashout_count",
    "transfer_count",
    "cashout_ratio",
    "unique_destinations",
]
COUNT_FEATURES = {"total_transactions", "cashout_count", "transfer_count", "unique_destinations"}

PROFILE_SCHEMA = T.StructType(
    [T.StructField(KEY, T.StringType())]
    + [
        T.StructField(c, T.LongType() if c in COUNT_FEATURES else T.DoubleType())
        for c in FEATURES
    ]
)
PROFILE_COLUMNS = [KEY] + FEATURES

RESULT_SCHEMA = T.StructType(
    PROFILE_SCHEMA.fields
    + [
        T.StructField("is_anomaly", T.IntegerType()),
        T.StructField("risk_score", T.DoubleType()),
        T.StructField("risk_level", T.StringType()),
    ]
)
RESULT_COLUMNS = [f.name for f in RESULT_SCHEMA.fields]

# Transaction types that carry meaning for the profile, matched exactly.
CASH_OUT = "CASH_OUT"
TRANSFER = "TRANSFER"

# Risk tiers, from the flag and the flagged-score percentiles.
NORMAL, LOW, MEDIUM, HIGH = "NORMAL", "LOW", "MEDIUM", "HIGH"
