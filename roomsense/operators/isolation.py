"""Isolation forest (Liu, Ting and Zhou, ICDM 2008) as Spark jobs.

MLlib has no isolation forest, so the model is built from three distributed
steps:

1. **Sampling.**  Each tree is grown on ``sample_size`` rows chosen by seeded
   hashes of the row's content, so the same seed and input give the same trees
   whatever the partitioning.  A first hash thins the table to a pool of about
   ``2 * trees * sample_size`` rows; only pool rows are then assigned to trees.
2. **Fitting.**  ``groupBy(tree).applyInPandas`` grows each tree on an executor
   from its bounded sample; the node table (at most ``trees * 2 * sample_size``
   rows) is the only thing collected, then broadcast.
3. **Scoring.**  A pandas UDF walks all trees for an Arrow batch of rows at once
   and returns ``s = 2 ** (-mean path length / c(sample_size))``.

The cut ``q`` is the exact ``1 - contamination`` quantile of the scores, and
``anomaly_score = q - s`` (negative means outlier).  Equal feature rows are counted
before they are scored, and only the counted scores are stored to find the cut.  The
rows themselves are scored as they are read, so no copy of the table is made.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roomsense.operators.quantiles import counted_quantiles
from roomsense.sources.store import scratch_table

FOREST_FEATURES = ["CO2", "tmp", "vis", "hum", "VOC"]
N_TREES = 100
SAMPLE_SIZE = 256
SEED = 42
# Rows scored at once: their places in all trees fit in a core's cache.
SCORED_ROWS = 1_000
# Share of rows judged outliers by the cleaning job and by the exploratory reports.
PIPELINE_CONTAMINATION = 0.075
REPORT_CONTAMINATION = 0.0075

NODE_SCHEMA = "tree int, node int, feature int, threshold double, left int, right int, size long"
_EULER = 0.5772156649015329
_HASH_SCALE = float(2**63)


def average_path(n: float) -> float:
    """c(n): average path length of an unsuccessful search in a binary tree of n."""
    if n <= 1:
        return 0.0
    if n == 2:
        return 1.0
    return 2.0 * (math.log(n - 1) + _EULER) - 2.0 * (n - 1) / n


def _unit_hash(seed: int, *cols: Column) -> Column:
    """A uniform number in [0, 1) from a seeded 64-bit hash of ``cols``."""
    h = F.xxhash64(F.lit(seed), *cols)
    return (F.abs(h.cast("double")) / F.lit(_HASH_SCALE))


def _row_key(df: DataFrame) -> list[Column]:
    return [F.col(c) for c in df.columns]


def draw_samples(
    df: DataFrame, features: Sequence[str], trees: int = N_TREES, sample_size: int = SAMPLE_SIZE, seed: int = SEED
) -> DataFrame:
    """``(tree, <features>)``: up to ``sample_size`` rows per tree, drawn by
    seeded hashes; a tree's sample has ``min(sample_size, rows)`` rows."""
    n = df.count()
    pool_rate = min(1.0, 2.0 * trees * sample_size / max(n, 1))
    # One 64-bit hash of the whole row; per-tree draws hash that number only.
    keyed = df.withColumn("_key", F.xxhash64(*_row_key(df)))
    # Stored, as Spark would otherwise draw for all trees on every row of the table.
    pool = keyed.where(_unit_hash(seed, F.col("_key")) < F.lit(pool_rate)).select(*features, "_key")
    pool = scratch_table(pool, "forest-pool")
    pool_n = max(1.0, pool_rate * n)
    tree_rate = min(1.0, 2.0 * sample_size / pool_n)
    ids = F.filter(
        F.sequence(F.lit(0), F.lit(trees - 1)),
        lambda t: _unit_hash(seed + 1, t, F.col("_key")) < F.lit(tree_rate),
    )
    assigned = pool.select(*features, "_key", F.explode(ids).alias("tree"))
    order = _unit_hash(seed + 2, F.col("tree"), F.col("_key"))
    w = Window.partitionBy("tree").orderBy(order)
    return assigned.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= sample_size).select(
        "tree", *features
    )


def _grow(x: np.ndarray, rng: np.random.RandomState, limit: int) -> list[tuple]:
    """Nodes of one isolation tree as (node, feature, threshold, left, right, size)."""
    nodes: list[list] = []
    stack = [(np.arange(len(x)), 0, -1, 0)]  # rows, depth, parent, side
    while stack:
        rows, depth, parent, side = stack.pop()
        node = len(nodes)
        nodes.append([node, -1, 0.0, -1, -1, len(rows)])
        if parent >= 0:
            nodes[parent][3 + side] = node
        if depth >= limit or len(rows) <= 1:
            continue
        sub = x[rows]
        lo, hi = sub.min(axis=0), sub.max(axis=0)
        usable = np.flatnonzero(hi > lo)
        if len(usable) == 0:
            continue
        f = int(usable[rng.randint(len(usable))])
        t = float(rng.uniform(lo[f], hi[f]))
        go_left = sub[:, f] < t
        nodes[node][1], nodes[node][2] = f, t
        stack.append((rows[~go_left], depth + 1, node, 1))
        stack.append((rows[go_left], depth + 1, node, 0))
    return [tuple(n) for n in nodes]


def fit_forest(
    df: DataFrame, features: Sequence[str] = FOREST_FEATURES, trees: int = N_TREES,
    sample_size: int = SAMPLE_SIZE, seed: int = SEED,
) -> pd.DataFrame:
    """Grows the trees on the executors and returns the (bounded) node table."""
    features = list(features)
    samples = draw_samples(df, features, trees, sample_size, seed)
    limit = max(1, math.ceil(math.log2(max(sample_size, 2))))

    def grow(pdf: pd.DataFrame) -> pd.DataFrame:
        tree = int(pdf["tree"].iloc[0])
        x = pdf[features].to_numpy(dtype=float)
        nodes = _grow(x, np.random.RandomState(seed + tree), limit)
        out = pd.DataFrame(nodes, columns=["node", "feature", "threshold", "left", "right", "size"])
        out.insert(0, "tree", tree)
        return out

    return samples.groupBy("tree").applyInPandas(grow, NODE_SCHEMA).toPandas()


class Forest:
    """The nodes of all trees in one set of arrays.

    A leaf leads to itself, so that every row takes the same number of steps, and
    ``path`` holds its depth plus the average path of the rows left in it."""

    def __init__(self, nodes: pd.DataFrame, sample_size: int):
        nodes = nodes.sort_values(["tree", "node"], ignore_index=True)
        self.roots = np.flatnonzero(nodes["node"].to_numpy() == 0)
        first = np.repeat(self.roots, np.diff([*self.roots, len(nodes)]))
        here, feature = np.arange(len(nodes)), nodes["feature"].to_numpy()
        inner = feature >= 0
        left = np.where(inner, first + nodes["left"].to_numpy(), here)
        right = np.where(inner, first + nodes["right"].to_numpy(), here)
        self.children = np.column_stack([left, right]).ravel()
        self.feature = np.where(inner, feature, 0)
        self.threshold = nodes["threshold"].to_numpy(dtype=float)
        depth = np.zeros(len(nodes))
        level, self.steps = self.roots, 0
        while len(level := level[inner[level]]):
            below = np.concatenate([left[level], right[level]])
            depth[below] = np.tile(depth[level], 2) + 1
            level, self.steps = below, self.steps + 1
        self.path = depth + np.array([average_path(n) for n in nodes["size"]])
        self.norm = average_path(sample_size)

    def score(self, x: np.ndarray) -> np.ndarray:
        """s in (0, 1] for each row of ``x`` (n_rows, n_features); all trees are
        walked together, one tree level per step."""
        if self.norm <= 0:
            return np.ones(len(x))
        values = np.ascontiguousarray(x, dtype=float).ravel()
        row = (np.arange(len(x)) * x.shape[1])[:, None]
        node = np.tile(self.roots, (len(x), 1))
        for _ in range(self.steps):
            goes_right = ~(values.take(row + self.feature.take(node)) < self.threshold.take(node))
            node = self.children.take(2 * node + goes_right)
        return np.power(2.0, -self.path.take(node).mean(axis=1) / self.norm)


class OutlierJudge:
    """A forest fitted to the rows of ``df``, with the cut that marks the ``contamination``
    share of most isolated ones.

    ``scores`` counts the rows of each score (``column``, ``v``, ``n``)."""

    def __init__(
        self, df: DataFrame, contamination: float = PIPELINE_CONTAMINATION, features: Sequence[str] = FOREST_FEATURES,
        trees: int = N_TREES, sample_size: int = SAMPLE_SIZE, seed: int = SEED,
    ):
        self.features = list(features)
        nodes = fit_forest(df, features, trees, sample_size, seed)
        forest = Forest(nodes, min(sample_size, max(int(nodes.loc[nodes["node"] == 0, "size"].max()), 1)))
        self.forest = df.sparkSession.sparkContext.broadcast(forest)
        alike = df.groupBy(*self.features).agg(F.count("*").alias("rows"))
        scored = alike.select(self.isolation().alias("v"), "rows")
        counts = scored.groupBy(F.lit("score").alias("column"), "v").agg(F.sum("rows").alias("n"))
        self.scores = scratch_table(counts, "isolation-scores")
        self.cut = counted_quantiles(self.scores, ["score"], [1.0 - contamination])["score"][0]

    def isolation(self) -> Column:
        """How isolated a row is, from 0 to 1."""
        forest = self.forest

        @F.pandas_udf("double")
        def isolation_score(*cols: pd.Series) -> pd.Series:
            x = np.column_stack([c.to_numpy(dtype=float) for c in cols])
            parts = [forest.value.score(x[i : i + SCORED_ROWS]) for i in range(0, len(x), SCORED_ROWS)]
            return pd.Series(np.concatenate(parts) if parts else np.zeros(0))

        # Spark would otherwise copy the function into every filter on its result.
        return isolation_score.asNondeterministic()(*self.features)

    def anomaly_score(self) -> Column:
        """Negative for outliers."""
        return F.lit(self.cut) - self.isolation()

    def tally(self) -> DataFrame:
        """One row: the number of ``outliers`` and of ``normal`` rows."""
        outlier = F.lit(self.cut) - F.col("v") < 0
        rows = lambda which: F.coalesce(F.sum(F.when(which, F.col("n"))), F.lit(0)).cast("long")
        return self.scores.agg(rows(outlier).alias("outliers"), rows(~outlier).alias("normal"))


def isolation_scores(df: DataFrame, contamination: float = PIPELINE_CONTAMINATION, **kw) -> DataFrame:
    """``df`` plus ``anomaly_score`` (negative for the ``contamination`` share of most
    isolated rows).  Rows are scored each time the result is read."""
    return df.withColumn("anomaly_score", OutlierJudge(df, contamination, **kw).anomaly_score())


def isolation_filter(df: DataFrame, contamination: float = PIPELINE_CONTAMINATION, **kw) -> DataFrame:
    """Rows the forest does not judge outliers (``anomaly_score >= 0``)."""
    return isolation_scores(df, contamination, **kw).where(F.col("anomaly_score") >= 0)
