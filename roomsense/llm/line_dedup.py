"""Removing passages that repeat across documents, by aligning their lines.

Every line that stands in several documents links each later one to the first document
that holds it, so a line in a million documents makes a million links and not their
square.  Links over the same two documents are the anchors of a patience diff: first the
longest series of lines that both have in the same order, then what has moved.  Anchors
that follow each other line by line in both documents form a block, and blocks long
enough to be a passage are deleted from the later document.

A paragraph that stands on one line counts as a line per sentence, so that an edit in it
hides only the sentence with the edit and not the paragraph.

A long line is rare by itself.  Short lines such as headings occur everywhere and are not
enough to make a passage, but are deleted inside a block.

Lines miss a passage that begins or ends within long sentences, or whose lines were first
held by different documents.  So runs of words, as long as the shortest passage, are
linked too, wherever they begin.  Winnowing picks them: of every ``RUN_STARTS`` neighbouring
runs that with the smallest hash, which is the same one in every document.  A passage
longer than a run by ``RUN_STARTS - 1`` words always holds a picked one and never stays whole.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructType

from roomsense.llm.text import documents
from roomsense.sources.store import scratch_table

#: Words from which an aligned block counts as a repeated passage.
MIN_WORDS = 30
#: Neighbouring runs of words of which one is linked: with 30 words a run, no 51 words stay.
RUN_STARTS = 22
#: What ends a sentence, at the end of a word.
MARKS = (".", "!", "?")
#: Characters a task takes at a time.
CHUNK_CHARS = 2_000_000

_BASE = 0x9E3779B97F4A7C15
_NONE = np.uint64((1 << 64) - 1)
_SPACE = np.array([chr(i).isspace() for i in range(128)] + [False] * 128)
_MARK = np.array([chr(i) in MARKS for i in range(256)])
_WIDE_SPACE = re.compile("[\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]")


def _powers(base: int, n: int) -> np.ndarray:
    """``base`` to the powers 0 to ``n``, modulo 2**64."""
    steps = np.full(n + 1, base, np.uint64)
    steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)


def _mixed(values: np.ndarray) -> np.ndarray:
    """Each value with all its bits spread over the whole."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def word_hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The hashes of all words of ``texts``, whose lowest bit tells whether the word ends a
    sentence; how many words come before each line break; and before the end of each text."""
    coded = [(_WIDE_SPACE.sub(" ", t) if _WIDE_SPACE.search(t) else t).encode() for t in texts]
    letters = np.frombuffer(b"\n".join([*coded, b""]), np.uint8)
    edges = np.flatnonzero(np.diff(_SPACE[letters], prepend=True, append=True))
    starts, stops = edges[::2], edges[1::2]
    upto = np.concatenate([np.zeros(1, np.uint64), np.cumsum(letters * _powers(_BASE, len(letters))[:-1], dtype=np.uint64)])
    hashes = _mixed((upto[stops] - upto[starts]) * _powers(pow(_BASE, -1, 1 << 64), len(letters))[starts])
    hashes = hashes & ~np.uint64(1) | _MARK[letters[stops - 1]]
    breaks = np.searchsorted(starts, np.flatnonzero(letters == 10))
    return hashes, breaks, np.searchsorted(starts, np.cumsum([len(t) + 1 for t in coded]))


def _sliding(values: np.ndarray, width: int, best: Callable) -> np.ndarray:
    """``best`` (minimum or maximum) of every ``width`` neighbouring values."""
    reach = 1
    while reach < width:
        step = min(reach, width - reach)
        values = best(values[:-step], values[step:])
        reach += step
    return values


def picked_runs(hashes: np.ndarray) -> np.ndarray:
    """Which runs to link, by their hashes; ``_NONE`` stands where no run begins."""
    around = np.full(RUN_STARTS - 1, _NONE)
    least = _sliding(np.concatenate([around, hashes, around]), RUN_STARTS, np.minimum)
    return np.flatnonzero((hashes == _sliding(least, RUN_STARTS, np.maximum)) & (hashes != _NONE))


def lines_and_runs(texts: list[str], min_words: int) -> tuple[np.ndarray, ...]:
    """The lines of ``texts`` and their picked runs of ``min_words`` words.

    Returns arrays of the text's number, the hash, the place and the number of words.  The
    place of a line is its number in the text, blank lines not counted; that of a run is
    ``~i`` if it begins at word ``i``, so runs have places below 0.
    """
    hashes, breaks, ends = word_hashes(texts)
    n = len(hashes)
    begins = np.concatenate([[0], ends[:-1]])
    back = _powers(pow(_BASE, -1, 1 << 64), n)
    upto = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * _powers(_BASE, n)[:n], dtype=np.uint64)])

    stops = np.zeros(n + 1, bool)
    stops[1:] = hashes & np.uint64(1)
    stops[breaks] = True
    stops[0] = False
    stops = np.flatnonzero(stops)
    starts = np.concatenate([[0], stops[:-1]])[: len(stops)]
    of_line = np.searchsorted(ends, starts, "right")
    line = np.arange(len(starts)) - np.searchsorted(starts, begins)[of_line]
    line_hashes = (upto[stops] - upto[starts]) * back[starts]

    first = np.arange(max(n - min_words + 1, 0))
    of_word = np.repeat(np.arange(len(texts)), ends - begins)
    runs = _mixed((upto[first + min_words] - upto[first]) * back[first])
    runs[of_word[first] != of_word[first + min_words - 1]] = _NONE
    picked = picked_runs(runs) if len(runs) else first
    return (
        np.concatenate([of_line, of_word[picked]]),
        np.concatenate([line_hashes, runs[picked]]).view(np.int64),
        np.concatenate([line, ~(picked - begins[of_word[picked]])]).astype(np.int32),
        np.concatenate([stops - starts, np.full(len(picked), min_words)]).astype(np.int32),
    )


def _places(docs: DataFrame, min_words: int) -> DataFrame:
    """:func:`lines_and_runs` of ``docs`` (``doc_id``, ``version``, ``text``), a row each."""

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(2).to_pylist()
            chunk = np.cumsum([len(t) for t in texts]) // CHUNK_CHARS
            for rows in np.split(np.arange(len(texts)), np.flatnonzero(np.diff(chunk)) + 1):
                if len(rows):
                    of_text, *found = lines_and_runs(texts[rows[0] : rows[-1] + 1], min_words)
                    ids = batch.select([0, 1]).take(pa.array(of_text + rows[0]))
                    yield pa.RecordBatch.from_arrays([*ids.columns, *map(pa.array, found)], names=schema.names)

    schema = StructType([docs.schema["doc_id"], docs.schema["version"]])
    schema = schema.add("hash", LongType()).add("place", IntegerType()).add("words", IntegerType())
    return docs.select("doc_id", "version", "text").mapInArrow(of, schema)


def longest_increasing(values: list[int]) -> list[int]:
    """Positions of a longest strictly increasing subsequence, by patience sorting."""
    tops: list[int] = []
    piles: list[int] = []
    below: list[int] = []
    for i, value in enumerate(values):
        pile = bisect_left(tops, value)
        below.append(piles[pile - 1] if pile else -1)
        if pile == len(tops):
            tops.append(value)
            piles.append(i)
        else:
            tops[pile], piles[pile] = value, i
    found, i = [], piles[-1] if piles else -1
    while i >= 0:
        found.append(i)
        i = below[i]
    return found[::-1]


Anchor = tuple[int, int, int]


def common_blocks(anchors: list[Anchor], min_words: int) -> list[int]:
    """Lines of the later document in blocks of at least ``min_words`` words.

    An anchor holds a line's number in the later and in the earlier document, and its
    words.
    """
    anchors = sorted(anchors)
    kept = longest_increasing([a[1] for a in anchors])
    chosen = set(kept)
    moved = sorted((a for i, a in enumerate(anchors) if i not in chosen), key=lambda a: (a[0] - a[1], a[0]))
    found, block = [], []
    for anchor in (*(anchors[i] for i in kept), None, *moved, None):
        if block and (anchor is None or anchor[0] != block[-1][0] + 1 or anchor[1] != block[-1][1] + 1):
            if sum(a[2] for a in block) >= min_words:
                found += [a[0] for a in block]
            block = []
        if anchor:
            block.append(anchor)
    return found


def _blocks_column(anchors: Column, min_words: int) -> Column:
    """Places to delete: lines in blocks, and all runs."""

    def places(row) -> list[int]:
        lines = [(a["place"], a["first_place"], a["words"]) for a in row if a["place"] >= 0]
        return common_blocks(lines, min_words) + [a["place"] for a in row if a["place"] < 0]

    @F.pandas_udf("array<int>")
    def of(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for part in parts:
            yield pd.Series([places(row) for row in part], dtype=object)

    return of(anchors)


def without_places(text: str, gone: set[int], min_words: int) -> tuple[str, int]:
    """``text`` without the lines and runs at the places in ``gone``, and how many lines that
    cuts.  What is left on either side of a cut stays on lines of its own if a line break
    stood between."""
    kept, cut_lines = [], set()
    line = end = 0  # of the word before
    left = 0  # words still to delete of a run
    cut = None  # where the present cut begins
    for i, word in enumerate(re.finditer(r"\S+", text)):
        start = word.start()
        if i and (text[end - 1] in MARKS or "\n" in text[end:start]):
            line += 1
        left = min_words if ~i in gone else left - 1
        if left > 0 or line in gone:
            cut_lines.add(line)
            cut = end if cut is None else cut
        else:
            if cut is None:
                kept.append(text[end:start])
            elif kept:
                between = text[cut:start]
                sides = between[: len(between) - len(between.lstrip())], between[len(between.rstrip()) :]
                space = max(sides, key=lambda side: side.count("\n"))
                kept.append("\n" if "\n" in between and "\n" not in space else space)
            cut = None
            kept.append(word[0])
        end = word.end()
    if cut is None:
        kept.append(text[end:])
    return "".join(kept), len(cut_lines)


def _without_places(text: Column, gone: Column, min_words: int) -> Column:
    @F.pandas_udf("text string, n_deleted int")
    def of(texts: pd.Series, gone: pd.Series) -> pd.DataFrame:
        cut = [(None, 0) if t is None else without_places(t, set(g), min_words) for t, g in zip(texts, gone, strict=True)]
        return pd.DataFrame(cut, columns=["text", "n_deleted"])

    return of(text, gone)


def remove_repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` without passages that an earlier document holds.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  Returns ``doc_id``,
    ``text`` without the passages, and ``n_deleted``, the number of lines that lost words,
    one row per row of ``docs``.

    Earlier means a smaller id; rows without an id come first, and among equal ids a hash
    of the text decides.  Equal rows are one document and keep their lines.  Texts are
    compared word by word, whatever white space stands between; blank lines don't end a
    block.  Null texts stay null.  What repeats only within one document stays.  Of a
    passage that begins or ends within a line, up to ``RUN_STARTS - 1`` words can stay at
    that end.
    """
    version = F.xxhash64(F.coalesce("text", F.lit("")))
    places = _places(docs.where("text is not null").select("doc_id", version.alias("version"), "text"), min_words)
    places = scratch_table(places, "lines")
    first = places.groupBy("hash").agg(F.min(F.struct("doc_id", "version", "place")).alias("first"), F.count("*").alias("n"))
    first = first.where("n > 1").select(
        "hash",
        F.col("first.doc_id").alias("first_id"),
        F.col("first.version").alias("first_version"),
        F.col("first.place").alias("first_place"),
    )
    first = scratch_table(first, "lines-first")
    earlier = F.col("doc_id").eqNullSafe(F.col("first_id")) & (F.col("version") == F.col("first_version"))
    pairs = (
        places.join(first.hint("merge"), "hash")  # repeated lines grow with the corpus: never broadcast them
        .where(~earlier)
        .groupBy("doc_id", "version", "first_id", "first_version")
        .agg(F.collect_set(F.struct("place", "first_place", "words")).alias("anchors"))  # once if a row repeats
        .where(F.aggregate("anchors", F.lit(0), lambda words, a: words + a["words"]) >= min_words)
    )
    gone = (
        pairs.select("doc_id", "version", F.explode(_blocks_column(F.col("anchors"), min_words)).alias("place"))
        .groupBy(F.col("doc_id").alias("gone_id"), F.col("version").alias("gone_version"))
        .agg(F.collect_set("place").alias("gone"))
    )
    gone = scratch_table(gone, "lines-gone")
    gone = gone.hint("shuffle_hash")  # grows with the corpus, one small row for a document
    same = F.col("doc_id").eqNullSafe(F.col("gone_id")) & (version == F.col("gone_version"))
    cut = F.col("gone").isNotNull()
    left = _without_places(F.when(cut, F.col("text")), F.coalesce("gone", F.array().cast("array<int>")), min_words)
    return docs.select("doc_id", "text").join(gone, same, "left").withColumn("left", left).select(
        "doc_id",
        F.when(cut, F.col("left.text")).otherwise(F.col("text")).alias("text"),
        F.when(cut, F.col("left.n_deleted")).otherwise(0).alias("n_deleted"),
    )


def passages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages that an earlier one holds."""
    return remove_repeated_passages(documents(spark, data_dir))
