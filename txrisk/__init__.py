"""txrisk: find unusual senders in large tables of mobile-money transactions.

Every step is a DataFrame-to-DataFrame function: validate and load delivered
transactions, profile each sending customer, standardise the profiles, score
them with a seeded Isolation Forest, grade the outliers into risk tiers,
measure the alerts against fraud labels, and produce report tables and exports.
"""

from txrisk.schema import FEATURES, PROFILE_COLUMNS, TX_COLUMNS

__all__ = ["FEATURES", "PROFILE_COLUMNS", "TX_COLUMNS"]
