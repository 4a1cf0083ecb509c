"""Linear regression from sums of products.

One scan adds up the products of all columns.  Any choice of inputs is then solved from
those sums alone, so several models over the same rows cost one scan, and a model is a
plain column expression.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roomsense.operators.profile import pair_sums

# Share of each input's variance added to it, so that inputs which depend on each other,
# such as one-hot columns, still have one solution.
RIDGE = 1e-6


@dataclass(frozen=True)
class LinearModel:
    intercept: float
    weights: dict[str, float]

    def predicted(self) -> Column:
        return sum((F.lit(w) * F.col(c) for c, w in self.weights.items()), F.lit(self.intercept))


def fit_linear(rows: DataFrame, label: str, inputs: dict[str, Sequence[str]]) -> dict[str, LinearModel]:
    """A least-squares model of ``label`` for each named choice of input columns.

    Rows with a null in any of the columns are left out.  An input that never changes gets
    the weight 0; without rows a model predicts 0."""
    columns = [label, *dict.fromkeys(c for chosen in inputs.values() for c in chosen)]
    n, mean = 0.0, np.zeros(len(columns))
    products = np.zeros((len(columns), len(columns)))
    for r in pair_sums(rows.select(*columns).dropna(), columns, [0.0] * len(columns)).collect():  # one row per pair of columns
        if r.n:
            n, mean[r.i], mean[r.j] = r.n, r.x / r.n, r.y / r.n
            products[r.i, r.j] = products[r.j, r.i] = r.xy / r.n - r.x / r.n * (r.y / r.n)
    deviation = np.sqrt(np.where(products.diagonal() > 1e-12 * (1 + mean**2), products.diagonal(), 0.0))
    models = {}
    for name, chosen in inputs.items():
        at = np.array([columns.index(c) for c in chosen if deviation[columns.index(c)] > 0], dtype=int)
        scale = deviation[at]
        alike = products[np.ix_(at, at)] / np.outer(scale, scale) + RIDGE * np.eye(len(at))
        weights = np.linalg.solve(alike, products[at, 0] / scale) / scale
        found = {columns[i]: float(w) for i, w in zip(at, weights, strict=True)}
        models[name] = LinearModel(float(mean[0] - weights @ mean[at]), {c: found.get(c, 0.0) for c in chosen})
    return models


def save_models(spark: SparkSession, models: dict[str, LinearModel], path: str) -> None:
    """Writes a table of weights to the new folder ``path``; the intercept has no ``input``."""
    rows = [(name, c, w) for name, m in models.items() for c, w in [(None, m.intercept), *m.weights.items()]]
    spark.createDataFrame(rows, "model string, input string, weight double").coalesce(1).write.parquet(path)


def load_models(spark: SparkSession, path: str) -> dict[str, LinearModel]:
    """The models saved in ``path``, which hold a row per input."""
    found: dict[str, dict[str | None, float]] = {}
    for r in spark.read.parquet(path).collect():
        found.setdefault(r.model, {})[r.input] = r.weight
    return {name: LinearModel(weights.pop(None), weights) for name, weights in found.items()}
