"""Document fingerprints from spot signatures.

A spot is a common word such as "the"; its signature is the word with the content words
that follow it.  Running text is full of spots and navigation, tables or markup are not,
so a text's set of signatures describes its prose.  Two texts are as alike as their sets'
Jaccard likeness.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import pandas as pd
import xxhash
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roomsense.llm.text import documents

CHAIN = 2
MIN_LIKENESS = 0.8
FIRST = -(1 << 63)

#: Frequent function words of English, German, French and Spanish.
COMMON_WORDS = frozenset(
    """a an and are as at be by for from in is it of on or that the this to was with
    als auf das dem den der des die ein eine für ist mit nicht sich und von zu
    au dans des du en est et la le les on par pas plus pour que qui sur un une
    al con del el es las los no para por se su una y""".split()
)
_WORD = re.compile(r"[^\W_]+")


def signatures(text: str | None, chain: int = CHAIN) -> frozenset[int]:
    """The hashed signatures of ``text``; a text without any has one for all its words."""
    words = _WORD.findall((text or "").lower())
    content: list[str] = []
    spots: list[tuple[str, int]] = []
    for word in words:
        if word in COMMON_WORDS:
            spots.append((word, len(content)))
        else:
            content.append(word)
    found = {" ".join((word, *content[at : at + chain])) for word, at in spots if at + chain <= len(content)}
    return frozenset(xxhash.xxh32_intdigest(s) for s in found or {"\n".join(words)})


def as_fingerprint(spots: frozenset[int]) -> str:
    """The signatures in ascending order, 8 hexadecimal digits each."""
    return "".join(f"{s:08x}" for s in sorted(spots))


def likeness(a: frozenset[int], b: frozenset[int], least: float = 0.0) -> float:
    """The Jaccard likeness; 0 without comparing if the sets' lengths rule out ``least``."""
    if min(len(a), len(b)) < least * max(len(a), len(b)):
        return 0.0
    shared = len(a & b)
    return shared / (len(a) + len(b) - shared)


def with_next_text(docs: DataFrame, partitions: int) -> DataFrame:
    """Sorts ``docs`` (``doc_id``, ``text``) into ranges of ids, one after the other within
    a partition, as ``range``, ``ahead``, ``key``, ``doc_id`` and ``text``.

    Each range is followed by the first row of the next one (``ahead``), and the last by
    the very first, so that every row's successor is in its own partition.  Only the
    ranges' bounds, one per partition, pass through the driver.
    """
    keyed = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(FIRST)).alias("key"), "doc_id", "text")
    keyed = keyed.withColumn("value", F.col("key").cast("double"))
    cuts = keyed.select("value").approxQuantile("value", [i / partitions for i in range(1, partitions)], 0.2 / partitions)
    bounds = [-math.inf, *sorted(set(cuts)), math.inf]
    ranged = Bucketizer(splits=bounds, inputCol="value", outputCol="range").transform(keyed) if len(bounds) > 2 else keyed.withColumn("range", F.lit(0.0))
    heads = [tuple(r) for r in ranged.groupBy("range").agg(F.min("key")).orderBy("range").collect()]
    ahead = [(key, heads[i - 1][0]) for i, (_, key) in enumerate(heads)]
    ahead = docs.sparkSession.createDataFrame(ahead, "head long, before double")
    spread = F.array(F.struct(F.col("range"), F.lit(False).alias("ahead")), F.struct(F.col("before").alias("range"), F.lit(True).alias("ahead")))
    return (
        ranged.join(F.broadcast(ahead), F.col("key") == F.col("head"), "left")
        .select("key", "doc_id", "text", F.inline(F.filter(spread, lambda s: s["range"].isNotNull())))
        .repartition(partitions, "range")
        .sortWithinPartitions("range", "ahead", "key", "text")
    )


def fingerprints(docs: DataFrame) -> DataFrame:
    """The fingerprint of each text and how it stands up to an edit.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  The edited text has
    its last quarter replaced by as much of the beginning of the next document, in order
    of ids, the first following the last.  Returns one row per row of ``docs``: ``doc_id``,
    ``n_chars``, ``edited``, ``fingerprint``, ``edited_fingerprint``, ``near_edited`` and
    ``near_next`` (likeness to the edited text and to the next document).  Null texts count
    as empty; rows without an id come first; equal ids are ordered by text.
    """
    spark = docs.sparkSession
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last = None
        for batch in batches:
            out = []
            for at, ahead, doc_id, text in zip(batch["range"], batch["ahead"], batch["doc_id"], batch["text"], strict=True):
                row = (at, ahead, None if pd.isna(doc_id) else int(doc_id), text or "", signatures(text))
                if last and not last[1] and last[0] == at:
                    text, spots = last[3:]
                    quarter = len(text) // 4
                    edited = text[: len(text) - quarter] + row[3][:quarter]
                    changed = signatures(edited)
                    out.append((last[2], len(text), edited, as_fingerprint(spots), as_fingerprint(changed), likeness(spots, changed), likeness(spots, row[4])))
                last = row
            yield pd.DataFrame(out, columns=names).astype({"doc_id": "Int64"})

    schema = "doc_id long, n_chars long, edited string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    names = [field.split()[0] for field in schema.split(", ")]
    ordered = with_next_text(docs, partitions).select("range", "ahead", "doc_id", "text")
    return ordered.mapInPandas(compare, schema)


def similar_fingerprints(found: DataFrame, least: float = MIN_LIKENESS) -> DataFrame:
    """Pairs of different fingerprints that are at least ``least`` alike.

    ``found`` has ``fingerprint``; returns ``a``, ``b`` and ``likeness``, with ``a < b``.  Sets
    are partitioned by length so that only neighbouring partitions can hold a match.  Two
    sets that are alike share one of their rarest signatures, so only those are joined.
    """
    spots = F.expr("transform(sequence(0L, length(fingerprint) div 8 - 1), i -> substring(fingerprint, int(i * 8 + 1), 8))")
    sets = found.where("fingerprint <> ''").select("fingerprint").distinct().select("fingerprint", spots.alias("spots"))
    sets = sets.withColumn("n", F.size("spots"))
    each = sets.select("fingerprint", "n", F.explode("spots").alias("spot"))
    rarity = each.groupBy("spot").agg(F.count("*").alias("texts")).where("texts > 1")
    order = Window.partitionBy("fingerprint").orderBy(F.desc("texts"), "spot")
    # Counted from the most frequent end: signatures that no other text has are left out.
    rare = each.join(rarity, "spot").withColumn("k", F.row_number().over(order)).where(F.col("k") >= F.ceil(F.col("n") * least))
    rare = rare.withColumn("class", F.floor(F.log("n") / -math.log(least)))
    one = rare.select(F.col("fingerprint").alias("a"), F.col("n").alias("n_a"), "spot", "class")
    two = rare.select(F.col("fingerprint").alias("b"), F.col("n").alias("n_b"), "spot", F.explode(F.expr("array(class - 1, class, class + 1)")).alias("class"))
    pairs = one.join(two, ["spot", "class"]).where((F.col("a") < F.col("b")) & (F.least("n_a", "n_b") >= F.greatest("n_a", "n_b") * least))
    pairs = pairs.select("a", "b").distinct()
    pairs = pairs.join(sets.select(F.col("fingerprint").alias("a"), F.col("spots").alias("in_a")), "a")
    pairs = pairs.join(sets.select(F.col("fingerprint").alias("b"), F.col("spots").alias("in_b")), "b")
    alike = F.size(F.array_intersect("in_a", "in_b")) / F.size(F.array_union("in_a", "in_b"))
    return pairs.select("a", "b", alike.alias("likeness")).where(F.col("likeness") >= least)


def fingerprints_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document and of its edited text, with their likeness."""
    edited = F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256")
    return fingerprints(documents(spark, data_dir)).select(
        "doc_id", "n_chars", edited, "fingerprint", "edited_fingerprint", "near_edited", "near_next"
    )
