"""A quality classifier made of few readable rules.

Shallow trees are grown over statistics of labelled texts, every path in them becomes a
rule (a conjunction of conditions), and a logistic regression with lasso penalty gives
most rules the weight zero.  What remains is compiled into one Spark column expression:
scoring needs no model object.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import pandas as pd
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roomsense.llm.labels import labelled_sample
from roomsense.llm.text import documents, fold
from roomsense.llm.trees import Condition, read_tree, rule_column, tree_rules
from roomsense.sources.store import scratch_table

TREES, DEPTH, PENALTY, SEED = 20, 3, 0.002, 5


_CAPITALS = string.ascii_uppercase.encode()
_DIGITS = string.digits.encode()
_MARKS = b".,;:!?"
_SYMBOLS = b"#$%&*|<>{}=_~^\\[]"


def statistics(text: str | None) -> list[float]:
    """Numbers that describe a text's form: mean word length, shares of bytes that are
    capitals, digits, symbols and sentence marks, share of words that repeat the word
    before, share of distinct words, and lines per word.  All are 0 for a null or empty
    text."""
    data = (text or "").encode()
    words = data.split()
    n_words, n_bytes = max(len(words), 1), max(len(data), 1)
    share = lambda chars: 1 - len(data.translate(None, chars)) / n_bytes if data else 0.0
    return [
        len(data) / n_words,
        share(_CAPITALS),
        share(_DIGITS),
        share(_SYMBOLS),
        share(_MARKS),
        sum(map(eq, words, words[1:])) / n_words,
        len(set(words)) / n_words,
        data.count(b"\n") / n_words,
    ]


def statistics_column(text: Column) -> Column:
    @F.pandas_udf("array<double>")
    def of(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for part in texts:
            yield pd.Series([statistics(t) for t in part], dtype=object)

    return of(text)


@dataclass(frozen=True)
class RuleEnsemble:
    """Weighted rules over :func:`statistics` and the log-odds where none holds."""

    intercept: float
    rules: tuple[tuple[tuple[Condition, ...], float], ...]

    def score(self, values: Column) -> Column:
        """The probability of good quality, for an array column of statistics."""
        odds = F.lit(self.intercept)
        for rule, weight in self.rules:
            odds = odds + rule_column(rule, lambda i: F.get(values, F.lit(i))) * weight
        return 1 / (1 + F.exp(-odds))


def fit_rules(sample: DataFrame) -> RuleEnsemble:
    """Learns from ``sample`` (``text``, ``label``), a bounded table.

    With only one label in the sample every text gets its share (smoothed), without any
    sample 0.5.
    """
    known = scratch_table(sample.select("label", statistics_column(F.col("text")).alias("values")), "quality-sample")
    count, good = known.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    if good in (0, count):
        return RuleEnsemble(math.log((good + 1) / (count - good + 1)), ())
    rows = known.select("label", array_to_vector("values").alias("features"))
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, seed=SEED, featureSubsetStrategy="onethird").fit(rows)
    rules = sorted(set().union(*(tree_rules(read_tree(tree)) for tree in forest.trees)))
    holds = F.array(*(rule_column(rule, lambda i: F.get("values", F.lit(i))) for rule in rules))
    rows = scratch_table(known.select("label", holds.alias("values")), "quality-rules")
    rows = rows.select("label", array_to_vector("values").alias("features"))
    model = LogisticRegression(regParam=PENALTY, elasticNetParam=1.0, standardization=False, maxIter=60).fit(rows)
    weights = model.coefficients.toArray().tolist()
    return RuleEnsemble(model.intercept, tuple((r, w) for r, w in zip(rules, weights, strict=True) if w))


def score_quality(docs: DataFrame, ensemble: RuleEnsemble) -> DataFrame:
    """Adds ``quality_score`` (0 to 1) to ``docs``, which has ``text`` and any other
    columns; a column of that name is replaced.  Null and empty texts are scored by their
    statistics, which are all 0."""
    scored = docs.drop("quality_score").select(F.struct("*").alias("row"), statistics_column(F.col("text")).alias("values"))
    return scored.select("row.*", ensemble.score(F.col("values")).alias("quality_score"))


def quality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality of every document, learned from two thirds of the labelled ones."""
    docs = documents(spark, data_dir)
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    ensemble = fit_rules(labelled_sample(docs, labels, "quality", fold(F.col("doc_id"), 3) != 1))
    return score_quality(docs.select("doc_id", "text"), ensemble).select(
        "doc_id",
        (fold(F.col("doc_id"), 3) == 1).alias("held_out"),
        F.col("quality_score").alias("score"),
        (F.col("quality_score") >= 0.5).cast("int").alias("predicted"),
    )
