"""Language identification by compression.

Each language has a zstandard dictionary of raw text.  A text is compressed with every
dictionary, and its language is the one that makes it smallest: text in a known language
repeats the letter sequences of that language's dictionary.  If the runner-up comes very
close, the languages are not told apart and the text can be rejected.

Texts are reduced to lower-case letters and compressed in blocks, so that each part of a
long text meets the dictionary and not only the text before it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roomsense.llm.text import documents, fold, unit_hash

UNKNOWN = "und"
#: The sample a language is learned from: this many texts, one passage of each.
SAMPLE_TEXTS = 200
PASSAGE_CHARS = 2_000
BLOCK_BYTES = 8_000
LEVEL = 6
#: The relative saving over the runner-up below which a text is rejected.
MIN_MARGIN = 0.01
SEED = 7

_OTHERS = re.compile(r"[\W\d_]+")


def letters(text: str | None) -> str:
    """``text`` as lower-case words of letters with single spaces."""
    return _OTHERS.sub(" ", (text or "").lower()).strip()


def learn_languages(labelled: DataFrame) -> dict[str, bytes]:
    """A dictionary of raw text for each language in ``labelled`` (``doc_id``, ``text``,
    ``lang``).

    Rows without text or language are ignored.  Every language gives a sample of at most
    ``SAMPLE_TEXTS`` texts, drawn by a hash of their ids, with ``PASSAGE_CHARS`` characters
    from a random place in each: 400 KB a language, which the driver collects.
    """
    known = labelled.where("lang is not null and text is not null").select("doc_id", "text", "lang")
    counts = {row.lang: row["count"] for row in known.groupBy("lang").count().collect()}
    if not counts:
        return {}
    rate = F.create_map(*(F.lit(x) for lang, n in counts.items() for x in (lang, 4.0 * SAMPLE_TEXTS / n)))
    place = F.floor(unit_hash(F.col("doc_id"), seed=SEED + 1) * F.greatest(F.length("text") - PASSAGE_CHARS, F.lit(0)))
    passages = (
        known.withColumn("draw", unit_hash(F.col("doc_id"), seed=SEED))
        .where(F.col("draw") <= rate[F.col("lang")])  # before any shuffle: few rows of a language are left
        .select("lang", "draw", F.substring("text", place.cast("int") + 1, F.lit(PASSAGE_CHARS)).alias("passage"))
        .distinct()
        .withColumn("k", F.row_number().over(Window.partitionBy("lang").orderBy("draw", "passage")))
        .where(F.col("k") <= SAMPLE_TEXTS)
    )
    sample: dict[str, list[str]] = {}
    for row in passages.orderBy("lang", "k").collect():
        sample.setdefault(row.lang, []).append(letters(row.passage))
    return {lang: " ".join(parts).encode() for lang, parts in sample.items()}


class Classifier:
    """Finds the language whose dictionary compresses a text best."""

    def __init__(self, languages: dict[str, bytes]):
        self.names = sorted(languages)
        self.compressors = []
        for name in self.names:
            words = zstandard.ZstdCompressionDict(languages[name] or b" ", dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            words.precompute_compress(level=LEVEL)
            self.compressors.append(zstandard.ZstdCompressor(dict_data=words, level=LEVEL))

    def sizes(self, text: str) -> list[int]:
        data = text.encode("utf-8", "replace")
        blocks = [data[i : i + BLOCK_BYTES] for i in range(0, len(data), BLOCK_BYTES)]
        return [sum(len(c.compress(block)) for block in blocks) for c in self.compressors]

    def classify(self, text: str | None) -> tuple[str, float]:
        """The language and its relative saving over the runner-up.  Of equals, the first
        by name wins, with no saving.  A single known language always saves everything."""
        clean = letters(text)
        if not clean or not self.names:
            return UNKNOWN, 0.0
        sizes = self.sizes(clean)
        best = int(np.argmin(sizes))
        rest = sizes[:best] + sizes[best + 1 :]
        return self.names[best], 1 - sizes[best] / min(rest) if rest else 1.0


def language_column(text: Column, languages: dict[str, bytes]) -> Column:
    """Per text a struct of ``lang`` and ``margin``, as :meth:`Classifier.classify` gives."""

    @F.pandas_udf("lang string, margin double")
    def of(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        classifier = Classifier(languages)
        for part in texts:
            yield pd.DataFrame([classifier.classify(t) for t in part], columns=["lang", "margin"])

    # Spark copies a deterministic function into every expression that reads its result.
    return of.asNondeterministic()(text)


def identify_languages(docs: DataFrame, languages: dict[str, bytes], min_margin: float = MIN_MARGIN) -> DataFrame:
    """Adds a struct column ``language`` to ``docs`` (any columns, with ``text``): ``lang``,
    ``margin`` and ``accepted``.  A column of that name is replaced.

    A null text, or one without letters, is ``und`` and not accepted; so is every text if
    no language was learned.  Other texts always get a language, but are accepted only if
    the margin reaches ``min_margin``.
    """
    found = docs.withColumn("language", language_column(F.col("text"), languages))
    accepted = (F.col("language.lang") != UNKNOWN) & (F.col("language.margin") >= min_margin)
    return found.withColumn("language", F.col("language").withField("accepted", accepted))


def learn_from_documents(docs: DataFrame) -> dict[str, bytes]:
    """The languages of ``docs``, without the quarter that is held out for testing."""
    return learn_languages(docs.where(fold(F.col("doc_id"), 4) != 2))


def languages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    docs = documents(spark, data_dir)
    found = identify_languages(docs.select("doc_id", "text"), learn_from_documents(docs))
    return found.select(
        "doc_id",
        (fold(F.col("doc_id"), 4) == 2).alias("held_out"),
        F.col("language.lang").alias("lang_pred"),
        F.least(F.greatest("language.margin", F.lit(0.0)), F.lit(1.0)).alias("score"),
        F.col("language.accepted").alias("accepted"),
    )


def keep_recognised(docs: DataFrame, min_margin: float = MIN_MARGIN) -> DataFrame:
    """The rows of ``docs`` whose language is accepted, with all their columns.  A missing
    ``lang`` is filled with the language found."""
    found = identify_languages(docs.select(F.struct("*").alias("row"), "text"), learn_from_documents(docs), min_margin)
    filled = F.col("row").withField("lang", F.coalesce("row.lang", "language.lang"))
    return found.where("language.accepted").select(filled.alias("row")).select("row.*")
