"""Explain alerts from the forest itself: what each feature contributed to a customer's score."""

from __future__ import annotations

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txrisk.functions import isolation, shapley
from txrisk.plans.model import RiskModel, model_inputs
from txrisk.schema import FEATURES, KEY


def explain_scores(profiles: DataFrame, model: RiskModel) -> DataFrame:
    """A row for each profile and feature: its raw ``value`` and its ``contribution`` to the score.

    A contribution is the exact Shapley value of the feature for the mean path length, in
    splits saved: positive makes the customer more unusual. A customer's contributions add
    up to the mean path when nothing is known of it less its own. The forest's leaves are broadcast
    (at most trees x 256, about 14 MB), and every customer is explained on its own, without a shuffle.
    """
    for module in (isolation, shapley):  # workers may not have this package
        cloudpickle.register_pickle_by_value(sys.modules[module.__name__])
    leaves = profiles.sparkSession.sparkContext.broadcast(shapley.leaf_table(model.forest.nodes, len(FEATURES)))
    inputs = model_inputs(profiles, model.scaler)

    @F.pandas_udf("array<double>")
    def contributions(*columns: pd.Series) -> pd.Series:
        return pd.Series(list(shapley.path_contributions(leaves.value, pd.concat(columns, axis=1).to_numpy(dtype="float64"))))

    values = F.array(*(F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value")) for f in FEATURES))
    rows = profiles.select(KEY, F.arrays_zip(values.alias("of"), contributions(*inputs).alias("contribution")).alias("parts"))
    return rows.select(KEY, F.explode("parts").alias("part")).select(KEY, "part.of.feature", "part.of.value", "part.contribution")
