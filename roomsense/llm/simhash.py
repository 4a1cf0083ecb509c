"""Near-duplicate documents by SimHash fingerprints and anchor points.

A fingerprint has 64 bits, each the majority over the hashes of a text's word shingles.
Documents link where at most ``max_bits`` bits differ, and a document's class is all it
can reach over links.

Links are found without comparing all pairs.  Two fingerprints that differ in at most
``max_bits`` bits differ in at most one bit on some block, if there are enough blocks.
On each block the codewords of a Hamming code are the anchors: they cover the space with
radius 1.  A fingerprint's home is its nearest anchor, and it is also sent to every
anchor within the radius plus one.  Two fingerprints that differ in one bit of a block
therefore meet at each other's homes, and only there they are compared on all bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roomsense.llm.components import connected_components
from roomsense.llm.text import documents
from roomsense.sources.store import scratch_table

SHINGLE_WORDS = 3
MAX_BITS = 3
HASH_SEED = 42

_LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))
_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int64)


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of ``text``, unsigned.

    Words stand between ASCII white space, with A-Z in lower case.  A text with fewer
    words than a shingle is one shingle; a null text or one without words gives 0.
    """
    words = (text or "").encode().translate(_LOWER).split()
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)), strict=False))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), dtype=">u8")
    octets = hashes.view(np.uint8).reshape(-1, 8)
    ones = np.concatenate([np.bincount(octets[:, i], minlength=256) @ _BITS for i in range(8)])
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def fingerprint_column(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """:func:`fingerprint` of each text, as a signed long."""

    @F.pandas_udf("long")
    def of(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for part in texts:
            values = np.fromiter((fingerprint(t, shingle_words) for t in part), np.uint64, len(part))
            yield pd.Series(values.view(np.int64))

    return of(text)


def _anchors(fingerprints: DataFrame, max_bits: int) -> tuple[DataFrame, DataFrame]:
    """Where each fingerprint is at home and where it is sent besides, as ``block``,
    ``anchor`` and the fingerprint."""
    blocks = max_bits // 2 + 1
    checks = (64 // blocks + 1).bit_length() - 1  # of the longest Hamming code that fits
    length = (1 << checks) - 1  # bits of the code
    homes, visits = [], []
    for block in range(blocks):
        part = F.shiftrightunsigned("fingerprint", block * (64 // blocks)).bitwiseAND(F.lit((1 << length) - 1))
        wrong = F.lit(0)
        for check in range(checks):
            mask = sum(1 << (i - 1) for i in range(1, length + 1) if i >> check & 1)
            wrong = wrong + F.bit_count(part.bitwiseAND(F.lit(mask))) % 2 * (1 << check)
        homes.append(F.struct(F.lit(block).alias("block"), part.alias("part"), wrong.cast("int").alias("wrong")))
    parts = fingerprints.select("fingerprint", F.inline(F.array(*homes)))
    one = "shiftleft(1L, {0} - 1)"
    home = parts.select(
        "block",
        F.expr(f"if(wrong = 0, part, part ^ {one.format('wrong')})").alias("anchor"),
        "fingerprint",
    )
    pairs = F.expr(
        f"""transform(
            filter(sequence(1, {length}), i -> i < (i ^ wrong)),
            i -> part ^ {one.format('i')} ^ {one.format('(i ^ wrong)')})"""
    )
    visit = parts.select("block", F.explode(pairs).alias("anchor"), "fingerprint")
    return home, home.unionByName(visit)


def near_duplicate_classes(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS
) -> DataFrame:
    """The near-duplicate class of each document.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  Returns one row per
    row of ``docs``: ``doc_id``, ``fingerprint`` (signed long) and ``component_id``, the
    smallest id of the documents reached over links of at most ``max_bits`` differing
    bits, itself included.  Equal texts are always in one class; null texts and texts
    without words have fingerprint 0 and link like any other.  A class whose documents
    all lack an id has a null ``component_id``.
    """
    return _classified(docs.select("doc_id", "text"), shingle_words, max_bits).select("doc_id", "fingerprint", "component_id")


def _classified(docs: DataFrame, shingle_words: int, max_bits: int) -> DataFrame:
    """``docs`` with ``fingerprint``, ``component_id`` and ``class`` in place of ``text``.  Unlike
    the smallest id, ``class`` tells classes apart whose ids are missing or repeat."""
    hashed = scratch_table(docs.select("*", fingerprint_column(F.col("text"), shingle_words).alias("fingerprint")).drop("text"), "simhash")
    distinct = scratch_table(hashed.groupBy("fingerprint").agg(F.min("doc_id").alias("least")), "simhash-distinct")
    home, sent = _anchors(distinct.select("fingerprint"), max_bits)
    links = (
        home.withColumnRenamed("fingerprint", "a")
        .join(sent.withColumnRenamed("fingerprint", "b"), ["block", "anchor"])
        .where((F.col("a") != F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits))
        .select("a", "b")
    )
    joined = connected_components(links)
    linked = joined.unionByName(joined.select(F.col("root").alias("node"), "root").distinct())
    linked = linked.join(distinct, F.col("node") == F.col("fingerprint")).select("node", "root", "least")
    roots = linked.groupBy("root").agg(F.min("least").alias("component"))
    classes = distinct.join(linked.join(roots, "root").select("node", "component", F.col("root").alias("of_root")), F.col("fingerprint") == F.col("node"), "left")
    classes = classes.select(F.col("fingerprint").alias("of"), F.coalesce("component", "least").alias("component_id"), F.coalesce("of_root", "fingerprint").alias("class"))
    classes = scratch_table(classes, "simhash-classes")  # so that Spark can split a large group of copies in the join
    return hashed.join(classes, F.col("fingerprint") == F.col("of")).drop("of")


def near_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint (16 hexadecimal digits) and near-duplicate class of every document."""
    found = near_duplicate_classes(documents(spark, data_dir))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def keep_representatives(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row of ``docs`` per near-duplicate class: that of its smallest id.

    Rows without an id stay only for classes without any id.  Among rows with the same id,
    or without one, a hash of the text decides.
    """
    version = F.xxhash64(F.coalesce("text", F.lit("")))
    classes = _classified(docs.select("doc_id", "text", version.alias("version")), shingle_words, max_bits)
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "version"))
    kept = classes.groupBy("class").agg(first.alias("kept")).select("kept")
    same = F.col("row.doc_id").eqNullSafe(F.col("kept.doc_id")) & (F.col("version") == F.col("kept.version"))
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("id"), version.alias("version"))
    return rows.join(kept, same, "left_semi").dropDuplicates(["id", "version"]).select("row.*")
