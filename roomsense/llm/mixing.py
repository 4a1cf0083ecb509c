"""Mixing sources to target weights by Pareto order sampling.

Every source has a target number of words.  A target of 2.3 times the source's size
means two whole copies of each document and a third copy of some.  Those are drawn by
Pareto order sampling: each document gets random odds ``u / (1 - u)``, divided by the
odds of its inclusion probability, and the documents of lowest rank are taken until the
source's words reach the target.  The sample therefore has a fixed size in words,
whatever the inclusion probabilities are.  Unless told otherwise, a document's odds grow
with the square root of its words: long texts are repeated more often, and the short ones
that remain near the end let a source's words come close to its target.

No task holds a source.  The ranks are binned, the bins' word totals find the bin in
which a source reaches its target, and only that bin's rows are put in order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roomsense.llm.text import documents, unit_hash
from roomsense.sources.store import scratch_table

WEIGHTS = (1.0, 2.0, 3.0)
MAX_COPIES = 3.0
SEED = 20240229
RANK_BINS = 1 << 12


def word_count(text: Column) -> Column:
    """Words between ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit("[^\\x20\\x09-\\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...], max_copies: float) -> DataFrame:
    """Shares all words among the sources of ``sizes`` (``source``, ``source_size``).

    Weights go to the sources in code-point order, null last, repeating.  A target stops
    at ``max_copies`` times the source's size and the excess is shared by weight among
    the others.  With the sources in order of size by weight, the words and weights left
    over after each capped source give the level at which no further source is capped;
    it is the highest of the levels seen.  One task sees one row per source.
    """
    everything = Window.partitionBy()
    named = Window.orderBy(F.col("source").asc_nulls_last())
    by_ratio = Window.orderBy((F.col("cap") / F.col("weight")), F.col("source").asc_nulls_last())
    before = by_ratio.rowsBetween(Window.unboundedPreceding, -1)
    weight = F.element_at(
        F.array(*map(F.lit, weights)), ((F.row_number().over(named) - 1) % len(weights) + 1).cast("int")
    )
    return (
        sizes.withColumn("weight", weight)
        .withColumn("cap", F.col("source_size") * F.lit(float(max_copies)))
        .withColumn("words_left", F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
        .withColumn("weight_left", F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
        .withColumn("level", F.max(F.col("words_left") / F.col("weight_left")).over(everything))
        .select(*sizes.columns, F.least("cap", F.col("weight") * F.col("level")).alias("target"))
    )


def _rank(doc_id: Column, size: Column, preference: Column, share: Column, seed: int) -> Column:
    """The Pareto rank, mapped from (0, inf) to (0, 1)."""
    u = unit_hash(doc_id, size, seed=seed)
    odds = (u / (1 - u)) / (preference * share / (1 - share))
    return odds / (1 + odds)


class Mix:
    """How often a mix takes each row of ``docs``; see :func:`mix_sources`."""

    def __init__(self, docs: DataFrame, weights: tuple[float, ...], max_copies: float, preference: str | None, seed: int):
        self.preference, self.seed = preference, seed
        self.sized = scratch_table(self.sizes(docs, "doc_id", "source"), "mix-sizes")
        sizes = self.sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.avg("liked").alias("usual"))
        share = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
        targets = (
            source_targets(sizes, weights, max_copies)
            .withColumn("whole", F.floor(share + 1e-9))
            .withColumn("share", F.greatest(share - F.col("whole"), F.lit(0.0)))
            .withColumn("budget", F.col("target") - F.col("whole") * F.col("source_size"))
            .withColumnRenamed("source", "of")
        )
        self.targets = scratch_table(targets, "mix-targets")
        self.cuts = scratch_table(_cuts(self._ranked(self.sized)), "mix-cuts")

    def sizes(self, docs: DataFrame, *columns) -> DataFrame:
        sized = docs.select(*columns, word_count(F.col("text")).alias("size"), *([F.col(self.preference).alias("liked")] if self.preference else []))
        liked = F.coalesce(F.col("liked").cast("double"), F.lit(1.0)) if self.preference else F.sqrt(F.greatest("size", F.lit(1)))
        return sized.withColumn("liked", liked)

    def _ranked(self, sized: DataFrame) -> DataFrame:
        rank = _rank(F.col("doc_id"), F.col("size"), F.col("liked") / F.col("usual"), F.col("share"), self.seed)
        return (
            sized.join(self.targets, F.col("source").eqNullSafe(F.col("of")))
            .withColumn("rank", F.when(F.col("share") > 0, rank).otherwise(1.0))
            .withColumn("bin", F.floor(F.col("rank") * RANK_BINS))
        )

    def with_copies(self, sized: DataFrame) -> DataFrame:
        """``sized`` with the column ``copies`` and its source's figures.  Sources are few,
        so Spark joins their tables without moving the documents."""
        last = (F.col("bin") == F.col("cut_bin")) & (F.col("rank") <= F.col("cut_rank"))
        extra = F.coalesce((F.col("bin") < F.col("cut_bin")) | last, F.lit(False))
        cut = self._ranked(sized).join(self.cuts, F.col("source").eqNullSafe(F.col("cut_of")), "left")
        return cut.withColumn("copies", F.col("whole") + extra.cast("long"))


def mix_sources(
    docs: DataFrame,
    weights: tuple[float, ...] = WEIGHTS,
    max_copies: float = MAX_COPIES,
    preference: str | None = None,
    seed: int = SEED,
) -> DataFrame:
    """How often the mix takes each document.

    ``docs`` has ``doc_id``, ``text`` and ``source``; other columns are ignored.  The
    optional column ``preference`` (positive; null counts as 1) says how much a document's
    odds of the extra copy differ from others of its source; without it, the square root of
    its words does.  Returns one row per row of ``docs``: ``doc_id``, ``source``,
    ``size`` (words), ``source_size``, ``target`` (words its source should give),
    ``copies`` and ``taken`` (``copies * size``).

    A null source is a source of its own.  Empty and null texts have size 0.  Equal rows,
    and rows without an id that are equally long, get the same number of copies.  Reruns
    agree, since all randomness comes from ids and ``seed``.
    """
    mix = Mix(docs, weights, max_copies, preference, seed)
    taken = (F.col("copies") * F.col("size")).alias("taken")
    return mix.with_copies(mix.sized).select("doc_id", "source", "size", "source_size", "target", "copies", taken)


def mixed_documents(
    docs: DataFrame,
    weights: tuple[float, ...] = WEIGHTS,
    max_copies: float = MAX_COPIES,
    preference: str | None = None,
    seed: int = SEED,
) -> DataFrame:
    """The mixed corpus: each row of ``docs``, with all its columns, as often as
    :func:`mix_sources` takes it."""
    mix = Mix(docs, weights, max_copies, preference, seed)
    rows = mix.with_copies(mix.sizes(docs, "doc_id", "source", F.struct("*").alias("row")))
    return rows.select("row", F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))).select("row.*")


def _cuts(ranked: DataFrame) -> DataFrame:
    """Per source, the bin and rank of the last document that gets an extra copy: the
    running total of words there is nearest to the budget."""
    bins = ranked.where("share > 0").groupBy("of", "bin").agg(F.sum("size").alias("words"), F.first("budget").alias("budget"))
    upto = F.sum("words").over(Window.partitionBy("of").orderBy("bin"))
    reached = (
        bins.withColumn("before", upto - F.col("words"))
        .where((F.col("before") < F.col("budget")) & (F.col("before") + F.col("words") >= F.col("budget") - 1e-6))
        .select(F.col("of").alias("in_of"), F.col("bin").alias("in_bin"), "before")
    )
    inside = ranked.join(reached, F.col("of").eqNullSafe(F.col("in_of")) & (F.col("bin") == F.col("in_bin")))
    running = F.sum("size").over(Window.partitionBy("of").orderBy("rank"))
    steps = inside.withColumn("total", F.col("before") + running).select(
        "of", "bin", "rank", F.abs(F.col("total") - F.col("budget")).alias("miss")
    )
    none = inside.select("of", "bin", F.lit(-1.0).alias("rank"), F.abs(F.col("before") - F.col("budget")).alias("miss"))
    return (
        steps.unionByName(none)
        .groupBy(F.col("of").alias("cut_of"))
        .agg(F.min(F.struct("miss", "rank", "bin")).alias("best"))
        .select("cut_of", F.col("best.bin").alias("cut_bin"), F.col("best.rank").alias("cut_rank"))
    )


def mix_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix with the standard weights takes."""
    mixed = mix_sources(documents(spark, data_dir))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "copies", "source")
