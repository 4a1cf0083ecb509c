"""Toxicity scores from boosted trees over a few dense features.

A lexicon of telling words and word beginnings is learned from labelled texts.  A text's
features are how densely it uses them, how often they stand near a second-person
pronoun, and its shares of capitals, punctuation and disguised words.  Boosted trees turn
these into a score, and an isotonic regression on texts that the trees have not seen
turns the score into a probability.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator

import pandas as pd
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roomsense.llm.labels import labelled_sample
from roomsense.llm.text import documents, fold, split_words, unit_hash
from roomsense.llm.trees import boosted_probability
from roomsense.sources.store import scratch_table

TREES, DEPTH, SEED = 15, 3, 3
#: Lengths of the word beginnings that the lexicon may hold; whole words end in "$".
BEGINNINGS = (5, 6, 7)
LEXICON_SIZE = 400
MIN_TEXTS = 4
#: Words on either side of a pronoun that count as near it.
NEAR = 5

#: Second-person pronouns in English, German, French and Spanish.
SECOND_PERSON = frozenset(
    "you your yours yourself du dich dir dein deine ihr euch tu te toi ton ta tes vous votre tú ti usted ustedes vosotros".split()
)
_CAPITALS = string.ascii_uppercase.encode()
_WORD = re.compile(r"[^\W\d_]+")
_DISGUISED = re.compile(r"[^\W\d_][0-9@$*!|]+[^\W\d_]")


def terms(word: str) -> list[str]:
    """What the lexicon may know a lower-case word by."""
    return [word + "$", *(word[:n] for n in BEGINNINGS if len(word) >= n)]


def learn_lexicon(sample: DataFrame) -> dict[str, int]:
    """Terms that mark toxic texts in ``sample`` (``text``, ``label``), in two grades.

    Grade 1 holds terms found almost only in toxic texts, grade 0 terms found in them
    several times as often as in others.
    """
    words = F.array_distinct(split_words(F.lower("text"), "[^\\p{L}]+"))
    known = F.flatten(
        F.transform(
            words,
            lambda w: F.array(F.concat(w, F.lit("$")), *(F.when(F.length(w) >= n, F.substring(w, 1, n)) for n in BEGINNINGS)),
        )
    )
    total = sample.agg(F.sum("label").alias("toxic"), F.count("*").alias("all")).first()
    if not total["toxic"] or total["toxic"] == total["all"]:
        return {}
    usual = total["toxic"] / total["all"]
    counted = (
        sample.select("label", F.explode(F.array_distinct(known)).alias("term"))
        .where("term is not null")
        .groupBy("term")
        .agg(F.sum("label").alias("toxic"), F.count("*").alias("texts"))
        .withColumn("precision", (F.col("toxic") + usual) / (F.col("texts") + 1))
        .where((F.col("toxic") >= MIN_TEXTS) & (F.col("precision") >= min(0.9, 3 * usual)))
        .orderBy(F.desc(F.col("toxic") * F.col("precision")), "term")
        .limit(LEXICON_SIZE)
    )
    return {row.term: int(row.precision >= 0.8) for row in counted.collect()}


def features(text: str | None, lexicon: dict[str, int]) -> list[float]:
    """Densities per word of sure and likely terms, the number of sure terms (10 at most),
    the share of words that are terms near a second-person pronoun, and the shares of
    capitals, punctuation and disguised words."""
    text = text or ""
    words = _WORD.findall(text.lower())
    n_words, n_chars = max(len(words), 1), max(len(text), 1)
    grades: dict[str, int] = {}
    for word in set(words):
        found = [lexicon[t] for t in terms(word) if t in lexicon]
        if found:
            grades[word] = max(found)
    hits = [(i, grades[w]) for i, w in enumerate(words) if w in grades] if grades else []
    sure = sum(grade for _, grade in hits)
    near = sum(not SECOND_PERSON.isdisjoint(words[max(0, i - NEAR) : i + NEAR + 1]) for i, _ in hits)
    letters = sum(map(len, words))
    data = text.encode()
    capitals = len(data) - len(data.translate(None, _CAPITALS))
    return [
        sure / n_words,
        len(hits) / n_words,
        float(min(sure, 10)),
        near / n_words,
        capitals / n_chars,
        (n_chars - letters - text.count(" ")) / n_chars,
        len(_DISGUISED.findall(text)) / n_words,
    ]


def feature_column(text: Column, lexicon: dict[str, int]) -> Column:
    @F.pandas_udf("array<double>")
    def of(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for part in texts:
            yield pd.Series([features(t, lexicon) for t in part], dtype=object)

    return of(text)


class ToxicityModel:
    """Scores texts; learned from ``sample`` (``doc_id``, ``text``, ``label``).

    Half of the sample gives the lexicon; the rest, on which its densities are honest,
    trains the trees (two thirds) and the calibration.  If either part has only one
    label, all texts get that part's share of toxic texts.
    """

    def __init__(self, sample: DataFrame):
        part = F.floor(unit_hash(F.col("doc_id"), seed=SEED) * 6)
        sample = scratch_table(sample.withColumn("part", part), "toxicity-sample")
        self.lexicon = learn_lexicon(sample.where("part < 3"))
        rest = sample.where("part >= 3").select("part", "label", feature_column(F.col("text"), self.lexicon).alias("values"))
        rest = scratch_table(rest, "toxicity-features")
        count, toxic = rest.where("part < 5").agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0.0))).first()
        self.usual = toxic / max(count, 1)
        self.trees = self.steps = None
        if 0 < toxic < count:
            rows = rest.where("part < 5").select("label", array_to_vector("values").alias("features"))
            self.trees = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, seed=SEED).fit(rows)
            raw = rest.where("part = 5").select("label", self._raw(F.col("values")).alias("raw"))
            if raw.agg(F.count_distinct("label")).first()[0] == 2:
                self.steps = IsotonicRegression(featuresCol="raw").fit(raw)

    def _raw(self, values: Column) -> Column:
        return boosted_probability(self.trees, lambda i: F.get(values, F.lit(i)))

    def score(self, docs: DataFrame) -> DataFrame:
        """Adds ``toxicity`` (0 to 1) to ``docs``, which has ``text`` and any other columns;
        a column of that name is replaced.  Null and empty texts are scored as texts without
        any words."""
        rows = docs.drop("toxicity").select(F.struct("*").alias("row"), feature_column(F.col("text"), self.lexicon).alias("values"))
        rows = rows.withColumn("raw", F.lit(self.usual) if self.trees is None else self._raw(F.col("values")))
        if self.steps is None:
            return rows.select("row.*", F.col("raw").alias("toxicity"))
        return self.steps.transform(rows).select("row.*", F.col("prediction").alias("toxicity"))


def toxicity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of every document, learned from three quarters of the labelled ones."""
    docs = documents(spark, data_dir)
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    model = ToxicityModel(labelled_sample(docs, labels, "toxic", fold(F.col("doc_id"), 4) != 2))
    return model.score(docs.select("doc_id", "text")).select(
        "doc_id",
        (fold(F.col("doc_id"), 4) == 2).alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.3).cast("int").alias("predicted"),
    )
