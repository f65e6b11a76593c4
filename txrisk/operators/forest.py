"""A seeded, reproducible Isolation Forest on Spark.

Three steps, each a Spark job:

1. **Sample** (:func:`draw_tree_samples`). Every tree takes psi = min(256, n)
   customers. One hash of (seed, customer) first draws how many trees consider
   the customer (a binomial number), a second one which, so each tree has about
   4 psi candidates, chosen independently of the other trees, and most customers of a
   large table are never looked at again. Of its candidates a tree takes the psi
   with the smallest third hash. No draw depends on partitioning. If a tree ever gets
   fewer than psi candidates, all customers become candidates.
2. **Fit** (:func:`fit_forest`). Each task grows whole trees from their psi
   rows. The result is the node table, at most trees x (2^(depth+1) - 1) rows:
   the model, and the only thing collected.
3. **Score** (:func:`score_rows`). The node table is broadcast as dense arrays
   and ``mapInArrow`` walks every Arrow batch down all trees at once. No
   shuffle: scoring is a narrow step over the customer rows, which carry any
   other columns through untouched.

Steps 1 and 2 can fit the forests of several groups of rows at once, each as if alone.

Inputs are rounded to ``FOREST_DECIMALS`` places before fitting and scoring so
that last-bit differences from summation order cannot move a row across a
threshold.
"""

from __future__ import annotations

import math
import sys
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txrisk.functions import isolation
from txrisk.schema import FEATURES, KEY

SEED = 42
NUM_TREES = 200
MAX_SAMPLES = 256
FOREST_DECIMALS = 6
CANDIDATE_FACTOR = 4.0

NODE_SCHEMA = T.StructType(
    [
        T.StructField("tree_id", T.IntegerType()),
        T.StructField("node_id", T.IntegerType()),
        T.StructField("depth", T.IntegerType()),
        T.StructField("n_samples", T.IntegerType()),
        T.StructField("feature_idx", T.IntegerType()),
        T.StructField("threshold", T.DoubleType()),
    ]
)


def _ship_kernels() -> None:
    # Python workers may not have this package installed; the kernels module
    # travels with each task instead.
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[isolation.__name__])


def md5_draw(seed: int, tree: Column, key: Column) -> Column:
    """A uniform number in [0, 1) fixed by (seed, tree, key): the first 13 hex digits of md5("seed:tree:key").

    Any engine with MD5 can replay it.
    """
    text = F.concat_ws(":", F.lit(str(seed)), tree.cast("string"), key)
    digits = F.conv(F.substring(F.md5(text), 1, 13), 16, 10).cast("double")
    return digits / F.lit(float(16**13))


def md5_bound(share: float) -> str:
    """The text that a share of all MD5 digests sorts before: those whose ``md5_draw`` is below ``share``."""
    return f"{int(share * 16**13):013x}" if share < 1 else "g"


def uniform(h: Column) -> Column:
    """A hash as a number in [0, 1) (53 bits)."""
    return F.shiftright(h, 11).bitwiseAND(F.lit((1 << 53) - 1)).cast("double") / F.lit(float(1 << 53))


def sample_size(n: int, max_samples: int = MAX_SAMPLES) -> int:
    return min(max_samples, n)


def candidate_share(n: int, psi: int) -> float:
    """The share of ``n`` rows that a tree considers: about ``CANDIDATE_FACTOR`` times as many as it takes."""
    return min(1.0, (CANDIDATE_FACTOR * psi + 16) / n)


def tree_count_odds(n: int, psi: int, num_trees: int) -> list[float]:
    """For k = 0, 1, ... the chance that at most k trees consider one of ``n`` rows.

    The number of trees is binomial. The list ends where the chance reaches 1 in a double.
    """
    p = candidate_share(n, psi)
    odds, total = [], 0.0
    for k in range(num_trees):
        total += math.comb(num_trees, k) * p**k * (1 - p) ** (num_trees - k)
        if total >= 1.0:
            break
        odds.append(total)
    return odds


def draw_tree_samples(
    rows: DataFrame,
    n: int | dict[int, int],
    num_trees: int = NUM_TREES,
    max_samples: int = MAX_SAMPLES,
    seed: int = SEED,
    method: str = "xxhash64",
    key: str = KEY,
    group: str | None = None,
) -> DataFrame:
    """(tree_id, key, features...) for the psi rows drawn for every tree.

    With ``group``, the column of that name splits the rows, ``n`` gives each group's size,
    and every group has trees of its own. With ``method`` "md5" a tree takes the psi of all
    customers whose hash for that tree, which other engines can replay, is smallest. Every
    such hash is worked out, but only the smallest few for each tree are ranked.
    """
    sizes = n if isinstance(n, dict) else {0: n}
    if not sizes or min(sizes.values()) == 0:
        raise ValueError("cannot fit a forest on no rows")
    spark = rows.sparkSession
    keys = rows.select(F.col(group) if group else F.lit(0).alias("_group"), key)
    grouped = group or "_group"

    def choose(everyone: bool) -> DataFrame:
        drawn = {g: sample_size(m, max_samples) for g, m in sizes.items()}
        odds = [
            (g, psi, [] if everyone else tree_count_odds(sizes[g], psi, num_trees), md5_bound(1.0 if everyone else candidate_share(sizes[g], psi)))
            for g, psi in drawn.items()
        ]
        cand = keys.join(F.broadcast(spark.createDataFrame(odds, f"{grouped} int, _psi int, _odds array<double>, _bound string")), grouped)
        every_tree = F.sequence(F.lit(0), F.lit(num_trees - 1))
        if method == "md5":
            prefixes = F.array(*(F.lit(f"{seed}:{t}:") for t in range(num_trees)))
            cand = cand.select(grouped, key, "_psi", "_bound", F.posexplode(prefixes).alias("tree_id", "_prefix"))
            cand = cand.where(F.md5(F.concat("_prefix", key)) < F.col("_bound"))
            cand = cand.withColumn("_u", md5_draw(seed, F.col("tree_id"), F.col(key)))
        else:
            h = F.xxhash64(F.lit(seed), key)
            none = F.coalesce(F.try_element_at("_odds", F.lit(1)), F.lit(0.0))
            cand = cand.withColumn("_h", h).withColumn("_part", uniform(F.col("_h"))).where(F.col("_part") >= none)
            count = F.when(F.size("_odds") > 0, F.size(F.filter("_odds", lambda o: o <= F.col("_part")))).otherwise(num_trees)
            shuffled = F.sort_array(F.transform(every_tree, lambda t: F.struct(F.xxhash64("_h", t).alias("h"), t.alias("tree"))))
            cand = cand.select(grouped, key, "_psi", "_h", F.explode(F.slice(shuffled, F.lit(1), count)).alias("t"))
            cand = cand.select(grouped, key, "_psi", F.col("t.tree").alias("tree_id"), F.xxhash64("_h", "t.tree", F.lit(1)).alias("_u"))
        w = Window.partitionBy(grouped, "tree_id").orderBy("_u", key)
        ranked = cand.withColumn("_rank", F.row_number().over(w)).where((F.col("_rank") <= F.col("_psi")) & (F.col("_rank") <= max_samples))
        return ranked.select(grouped, F.col("tree_id").cast("int").alias("tree_id"), key).persist(StorageLevel.MEMORY_AND_DISK)

    chosen = choose(False)
    wanted = num_trees * sum(sample_size(m, max_samples) for m in sizes.values())
    if chosen.count() != wanted:  # no tree holds more than its psi, so one has fewer
        chosen.unpersist()
        chosen = choose(True)
    # The chosen keys are bounded by trees x psi for each group, so they are broadcast to
    # pick the sampled rows' features in one narrow pass.
    if group:
        return rows.join(F.broadcast(chosen), [group, key]).select("tree_id", *rows.columns)
    return rows.join(F.broadcast(chosen.drop("_group")), key).select("tree_id", *rows.columns)


def fit_forest(
    samples: DataFrame,
    sample_size_: int | dict[int, int],
    seed: int = SEED,
    features: list[str] = FEATURES,
    tasks: int | None = None,
    group: str | None = None,
) -> DataFrame:
    """Grow every tree from its sample.

    The samples (at most trees x psi rows, a size fixed by the parameters) are
    hash-partitioned by tree so each task grows whole trees; a task
    gathers its partition's Arrow batches and grows its trees one by one.
    With ``group``, trees belong to groups, whose sample sizes are given by group.
    """
    _ship_kernels()
    cols = list(features)
    spark = samples.sparkSession
    tasks = tasks or max(1, spark.sparkContext.defaultParallelism)
    keys = [group, "tree_id"] if group else ["tree_id"]
    columns = [*keys, *(f.name for f in NODE_SCHEMA.fields[1:])]

    def grow(batches):
        parts = [pdf for pdf in batches if len(pdf)]
        if not parts:
            return
        pdf = pd.concat(parts, ignore_index=True)
        out = []
        for tree, rows in pdf.groupby(keys, sort=True):
            x = rows[cols].to_numpy(dtype="float64")
            size = sample_size_[int(tree[0])] if group else sample_size_
            for node in isolation.grow_tree(x, int(tree[-1]), seed, isolation.depth_limit(size), FOREST_DECIMALS):
                out.append((*map(int, tree), *node))
        frame = pd.DataFrame(out, columns=columns)
        frame["feature_idx"] = frame["feature_idx"].astype("Int32")
        frame["threshold"] = frame["threshold"].astype("float64")
        yield frame

    schema = T.StructType(([T.StructField(group, T.IntegerType())] if group else []) + NODE_SCHEMA.fields)
    return samples.select(*keys, *cols).repartition(tasks, *keys).mapInPandas(grow, schema)


@dataclass
class FittedForest:
    """The node table collected once, with the sample size it was grown with."""

    nodes: pd.DataFrame
    num_trees: int
    sample_size: int

    @classmethod
    def from_nodes(cls, nodes: DataFrame, num_trees: int, sample_size_: int) -> "FittedForest":
        return cls(nodes.toPandas(), num_trees, sample_size_)

    def arrays(self) -> isolation.ForestArrays:
        arr = isolation.ForestArrays(self.num_trees, isolation.depth_limit(self.sample_size), self.sample_size)
        for r in self.nodes.itertuples(index=False):
            feature = None if pd.isna(r.feature_idx) else int(r.feature_idx)
            threshold = None if feature is None else float(r.threshold)
            arr.add(int(r.tree_id), int(r.node_id), int(r.depth), int(r.n_samples), feature, threshold)
        return arr

    def node_frame(self, spark: SparkSession) -> DataFrame:
        rows = [
            (
                int(r.tree_id),
                int(r.node_id),
                int(r.depth),
                int(r.n_samples),
                None if pd.isna(r.feature_idx) else int(r.feature_idx),
                None if pd.isna(r.threshold) else float(r.threshold),
            )
            for r in self.nodes.itertuples(index=False)
        ]
        return spark.createDataFrame(rows, NODE_SCHEMA)


def score_rows(
    rows: DataFrame,
    forest: FittedForest,
    features: list[str] = FEATURES,
    score_col: str = "score",
    keep: list[str] | None = None,
) -> DataFrame:
    """Append ``score_col`` to every row; the forest travels as a broadcast.

    ``keep`` names the columns that stay, all unless given; they pass through untouched.
    """
    _ship_kernels()
    spark = rows.sparkSession
    model = spark.sparkContext.broadcast(forest.arrays().parts())
    feats, kept = list(features), rows.columns if keep is None else keep
    out_schema = T.StructType([rows.schema[c] for c in kept] + [T.StructField(score_col, T.DoubleType())])

    def walk(batches):
        for batch in batches:
            x = np.column_stack([batch.column(f).to_numpy(zero_copy_only=False).astype("float64") for f in feats])
            scores = pa.array(isolation.score_rows(model.value, x))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), scores], [*kept, score_col])

    return rows.mapInArrow(walk, out_schema)


def forest_summary(nodes: DataFrame) -> DataFrame:
    """Per tree: nodes, leaves, greatest depth, root sample size and leaf rows."""
    leaf = F.col("feature_idx").isNull()
    return nodes.groupBy("tree_id").agg(
        F.count(F.lit(1)).alias("n_nodes"),
        F.count_if(leaf).alias("n_leaves"),
        F.max("depth").cast("int").alias("max_depth"),
        F.sum(F.when(F.col("node_id") == F.lit(1), F.col("n_samples"))).cast("bigint").alias("sample_size"),
        F.sum(F.when(leaf, F.col("n_samples"))).cast("bigint").alias("leaf_rows"),
    )
