"""Benchmark decontamination by winnowing, in DataFrame operations only.

A text's fingerprints are the smallest hashes of its k-word grams in each window of w
consecutive grams.  Two texts that share k + w - 1 words in a row share the grams of a
whole window, hence its smallest hash, so joining the fingerprints of documents and test
items misses no shared span of that length.  With k = w = 7 that is the 13 words from
which a span counts as contamination.

The few documents that share a fingerprint are then looked at closely: each hit is
extended to the full spans of 13 words that stand in a test item, and the words under
them are counted once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roomsense.llm.text import documents, lower_ascii, small, split_words
from roomsense.sources.store import scratch_table

SPAN_WORDS = 13
GRAM_WORDS = 7
MIN_SHARE = 0.05

#: Everything that is not a digit, a letter or beyond ASCII, once A-Z are in lower case.
SEPARATORS = "[\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+"


def item_words(text: Column) -> Column:
    return split_words(lower_ascii(text), SEPARATORS)


def grams(words: Column, length: int) -> Column:
    """Hashes of every ``length`` consecutive ``words``, in order."""
    starts = F.sequence(F.lit(1), F.size(words) - length + 1)
    return F.when(
        F.size(words) >= length, F.transform(starts, lambda i: F.xxhash64(F.slice(words, i, length)))
    ).otherwise(F.array().cast("array<bigint>"))


def smallest_in_windows(hashes: Column, width: int) -> Column:
    """The distinct minima of every ``width`` consecutive ``hashes``."""
    starts = F.sequence(F.lit(1), F.size(hashes) - width + 1)
    return F.when(
        F.size(hashes) >= width,
        F.array_distinct(F.transform(starts, lambda i: F.array_min(F.slice(hashes, i, width)))),
    ).otherwise(F.array().cast("array<bigint>"))


def _fingerprints(texts: DataFrame, span: int, gram: int) -> DataFrame:
    """``texts`` (``words`` and other columns) with one row per ``fingerprint``."""
    hashed = texts.withColumn("hashes", grams(F.col("words"), gram)).drop("words")
    minima = smallest_in_windows(F.col("hashes"), span - gram + 1)
    return hashed.withColumn("fingerprint", F.explode(minima)).drop("hashes")


def _digest(text: Column) -> Column:
    return F.md5(F.coalesce(text, F.lit("")).cast("binary"))


def shared_spans(texts: DataFrame, items: DataFrame, span_words: int, gram_words: int) -> DataFrame:
    """The distinct texts of ``texts`` that share a span with ``items``: their ``digest``,
    ``n_hit`` and ``item_ids``, as :func:`contamination` describes them, and ``n_words``."""
    items = items.select(F.col("item_id").cast("string").alias("item_id"), item_words(F.col("text")).alias("words"))
    items = items.withColumn("length", F.least(F.size("words"), F.lit(span_words))).where("length > 0")
    lengths = sorted(row.length for row in items.select("length").distinct().collect())  # span_words values at most
    lengths = lengths or [span_words]

    def each(part) -> DataFrame:
        first, *rest = map(part, lengths)
        for other in rest:
            first = first.unionByName(other)
        return first

    spans = each(
        lambda n: items.where(F.col("length") == n).select("item_id", "length", F.explode(grams(F.col("words"), n)).alias("span"))
    )
    spans = scratch_table(spans.distinct(), "item-spans")
    wanted = scratch_table(_fingerprints(items.select("words"), span_words, gram_words).distinct(), "item-fingerprints")

    worded = texts.select(_digest(F.col("text")).alias("digest"), item_words(F.col("text")).alias("words"))
    found = _fingerprints(worded, span_words, gram_words).join(small(wanted, wanted.count()), "fingerprint", "left_semi")
    for length in lengths:
        if length < span_words:  # too short for winnowing: all grams of that length
            short = spans.where(F.col("length") == length).select(F.col("span").alias("fingerprint")).distinct()
            every = worded.select("digest", F.explode(grams(F.col("words"), length)).alias("fingerprint"))
            found = found.unionByName(every.join(small(short, short.count()), "fingerprint", "left_semi").select(*found.columns))
    suspects = scratch_table(found.select("digest").distinct(), "suspects")

    close = texts.select(_digest(F.col("text")).alias("digest"), "text").join(small(suspects, suspects.count()), "digest", "left_semi")
    close = close.dropDuplicates(["digest"]).select("digest", item_words(F.col("text")).alias("words"))

    def hits_of(length: int) -> DataFrame:
        here = close.select("digest", F.size("words").alias("n_words"), F.posexplode(grams(F.col("words"), length)).alias("start", "span"))
        which = spans.where(F.col("length") == length)
        return here.join(small(which, which.count()), "span").select(
            "digest", "n_words", "start", (F.col("start") + length).alias("end"), "item_id"
        )

    hits = scratch_table(each(hits_of), "item-hits")
    before = Window.partitionBy("digest").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    covered = (
        hits.select("digest", "n_words", "start", "end")
        .distinct()
        .withColumn("done", F.coalesce(F.max("end").over(before), F.lit(0)))
        .groupBy("digest", "n_words")
        .agg(F.sum(F.greatest(F.col("end") - F.greatest("start", "done"), F.lit(0))).alias("n_hit"))
    )
    named = hits.groupBy("digest").agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))
    return scratch_table(covered.join(named, "digest"), "contamination")


def _contaminated(n_hit: Column, n_words: Column, min_share: float) -> Column:
    return (n_hit > 0) & (n_hit * F.lit(1 / min_share) >= n_words)


def contamination(
    docs: DataFrame,
    items: DataFrame,
    span_words: int = SPAN_WORDS,
    gram_words: int = GRAM_WORDS,
    min_share: float = MIN_SHARE,
) -> DataFrame:
    """How much of each document stands in test items.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``; other
    columns are ignored.  A span is ``span_words`` consecutive words of an item, or a
    shorter item as a whole.  Returns one row per row of ``docs``: ``doc_id``,
    ``n_words``, ``n_hit`` (words inside spans that the document shares with any item),
    ``item_ids`` (sorted as strings, each once; a null id is left out) and
    ``contaminated`` (the share of hit words is at least ``min_share`` and not zero).

    Null and empty texts have no words and no hits; an item without words has no spans.
    Equal texts are compared once and share the result.
    """
    results = shared_spans(docs, items, span_words, gram_words).drop("n_words")
    n_words = F.size(item_words(F.col("text"))).cast("long")
    counted = docs.select("doc_id", _digest(F.col("text")).alias("digest"), n_words.alias("n_words"))
    n_hit = F.coalesce("n_hit", F.lit(0)).cast("long")
    return counted.join(results, "digest", "left").select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
        _contaminated(n_hit, F.col("n_words"), min_share).alias("contaminated"),
    )


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    span_words: int = SPAN_WORDS,
    gram_words: int = GRAM_WORDS,
    min_share: float = MIN_SHARE,
) -> DataFrame:
    """The rows of ``docs`` that :func:`contamination` does not mark, with all columns."""
    found = shared_spans(docs, items, span_words, gram_words).where(_contaminated(F.col("n_hit"), F.col("n_words"), min_share))
    found = scratch_table(found.select("digest"), "contaminated")
    rows = docs.select(F.struct("*").alias("row"), _digest(F.col("text")).alias("digest"))
    return rows.join(small(found, found.count()), "digest", "left_anti").select("row.*")


def contamination_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contamination of every document by the ``benchmark`` table's items, with the items
    as one hash of their ids."""
    found = contamination(documents(spark, data_dir), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ",").cast("binary"), 256).alias("items_sha256"),
        "contaminated",
    )
