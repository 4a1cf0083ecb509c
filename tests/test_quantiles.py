import numpy as np
import pytest
from pyspark.sql import functions as F

from roomsense.operators import quantiles
from roomsense.operators.quantiles import exact_quantiles, fences

PROBS = [0.0, 0.25, 0.5, 0.75, 0.99, 1.0]


@pytest.mark.parametrize("parts", [3, 2_000])
@pytest.mark.parametrize("seed", [0, 1])
def test_exact_quantiles_match_numpy(spark, monkeypatch, parts, seed):
    monkeypatch.setattr(quantiles, "PARTS", parts)
    rng = np.random.default_rng(seed)
    a = np.round(rng.normal(size=3000), 2)  # many ties
    b = rng.exponential(size=3000)  # all distinct
    rows = [(float(x), float(y) if i % 7 else None) for i, (x, y) in enumerate(zip(a, b))]
    df = spark.createDataFrame(rows, "a double, b double")
    got = exact_quantiles(df, {"a": F.col("a"), "b": F.col("b")}, PROBS)
    want_b = np.array([y for _, y in rows if y is not None])
    assert np.allclose(got["a"], np.quantile(a, PROBS), rtol=0, atol=1e-12)
    assert np.allclose(got["b"], np.quantile(want_b, PROBS), rtol=0, atol=1e-12)


def test_empty_and_single_value(spark):
    df = spark.createDataFrame([(None,), (5.0,)], "a double")
    assert exact_quantiles(df, {"a": F.col("a")}, [0.25, 0.75])["a"] == [5.0, 5.0]
    assert exact_quantiles(df.where("a > 10"), {"a": F.col("a")}, [0.5])["a"] == [None]


def test_fence_examples():
    # 1, 2, 3, 4, 7 -> quartiles 2 and 4 -> fences -1 and 7.
    assert fences(2.0, 4.0) == (-1.0, 7.0)


def test_values_far_apart_and_close_together(spark):
    values = [-1e300, -5.0, -1e-300, 0.0, 1e-300, 3.0, 1.7e15, 1.7e15 + 0.25, 1.7e15 + 0.5, 1e300, float("inf")]
    df = spark.createDataFrame([(v,) for v in values for _ in range(3)], "a double").repartition(4)
    probs = [i / 32 for i in range(33)]
    assert exact_quantiles(df, {"a": F.col("a")}, probs)["a"] == [v for v in values for _ in range(3)]
