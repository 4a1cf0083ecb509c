"""Phrases that a language repeats: word sequences found together more often than their
parts would meet by chance.

Every place in the text is a suffix: the word there and those that follow it in the same
piece.  Suffixes are sent to tasks by their leading words, so that a task holds every
occurrence of its phrases.  There pointers to them are sorted by multikey three-way
quicksort: at each depth the pointers are divided into those whose word is less than, equal
to and greater than a pivot's.  The sizes of the equal parts are the counts of phrases, and
a part smaller than the least count is abandoned.

Some words lead so many suffixes that one task could not hold them.  Suffixes that begin with
such words are sent by as many words as it takes to reach another one.  Counts of phrases
that are made of very frequent words only are then added up over tasks.

Words are handled as 64-bit hashes, the most common ones as small numbers.  In a vocabulary of ten million words, two share a hash
with a probability of about 3 in a million.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Set

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roomsense.llm.text import documents
from roomsense.sources.store import scratch_table

MAX_WORDS = 5
LEAST_COUNT = 100
TOP = 2_000
UNKNOWN = "und"
#: A word is very frequent if it leads more suffixes than this, or than this share of all.
HEAVY_WORDS, HEAVY_SHARE = 1_000_000, 0.001
#: Suffixes a task sorts at once, about; each takes 48 bytes.
TASK_SUFFIXES = 1_000_000
#: Bits of the map of frequent words: 2 MB, however many words there are.  Words that share a
#: bit with a frequent one are kept longer than needed, but counted exactly.
MAP_BITS = 24
#: Words with numbers of their own, by which suffixes take a third of the space.
NUMBERED = 65_000
#: Distinct words that a task counts before it passes the counts on, and bytes of text whose
#: suffixes it gathers at once.
HELD_WORDS, HELD_BYTES = 300_000, 5_000_000

_ENDS = b".,;:!?\n\x0b\x0c\r"
_CLEAN = bytes.maketrans(bytes(range(65, 91)) + _ENDS + b"\t", bytes(range(97, 123)) + b"\n" * len(_ENDS) + b" ")
GAP, END = 0, 1  # stand for no word and for the end of a piece


def words_of(text: bytes) -> list[bytes]:
    """The words of a UTF-8 text with A-Z in lower case.  The word ``\\n`` ends a piece, and
    empty words mean nothing."""
    return text.translate(_CLEAN).replace(b"\n", b" \n ").split(b" ")


def word_hash(word: bytes) -> int:
    """A hash of a word, as a signed number."""
    return xxhash.xxh64_intdigest(word) - (1 << 63)


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.coalesce("lang", F.lit(UNKNOWN)).alias("lang"), F.col("text").cast("binary").alias("text")).where(
        "text is not null"
    )


def count_words(docs: DataFrame) -> DataFrame:
    """``lang``, ``word``, its ``hash`` and the number ``n`` of its occurrences."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, Counter] = {}
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                held.setdefault(lang, Counter()).update(words_of(text))
                if sum(map(len, held.values())) > HELD_WORDS:
                    yield from flushed(held)
        yield from flushed(held)

    def flushed(held: dict[str, Counter]) -> Iterator[pa.RecordBatch]:
        for lang, counts in held.items():
            counts.pop(b"", None)
            counts.pop(b"\n", None)
            words = list(counts)
            columns = [[lang] * len(words), words, list(map(word_hash, words)), list(counts.values())]
            kinds = [pa.string(), pa.binary(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=["lang", "word", "hash", "n"])
        held.clear()

    parts = _texts(docs).mapInArrow(count, "lang string, word binary, hash long, n long")
    return parts.groupBy("lang", "hash").agg(F.max("word").cast("string").alias("word"), F.sum("n").alias("n"))


def frequent_map(words: DataFrame, least: int) -> np.ndarray:
    """A map of ``2 ** MAP_BITS`` bits with a 1 where a word with ``least`` occurrences falls."""
    place = F.shiftrightunsigned("hash", 64 - MAP_BITS) + 1
    parts = (
        words.where(F.col("n") >= least)
        .groupBy(F.bitmap_bucket_number(place).alias("part"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    )
    bits = np.zeros((1 << MAP_BITS - 15, 1 << 12), dtype=np.uint8)
    for row in parts.collect():  # at most 512 parts of 4 KB
        bits[row.part - 1] = np.frombuffer(row.bits, np.uint8)
    return bits.ravel()


class Keys(dict):
    """The key of each word: its number from 2 on if it is one of the ``numbered`` hashes, else
    its hash; ``END`` if it is not in the map of frequent words."""

    def __init__(self, numbered: list[int], frequent: np.ndarray):
        self.numbers = {value: k for k, value in enumerate(numbered, start=2)}
        self.frequent = frequent.tobytes()
        self.update({b"": GAP, b"\n": END})

    def of_hash(self, value: int) -> int:
        return self.numbers.get(value, value)

    def __missing__(self, word: bytes) -> int:
        if len(self) > HELD_WORDS:
            self.clear()
            self.update({b"": GAP, b"\n": END})
        value = word_hash(word)
        place = (value & (1 << 64) - 1) >> 64 - MAP_BITS
        self[word] = key = self.of_hash(value) if self.frequent[place >> 3] >> (place & 7) & 1 else END
        return key


def suffixes(keys: np.ndarray) -> np.ndarray:
    """``MAX_WORDS`` words in columns for each place where at least two follow one another;
    ``GAP`` where the piece has ended."""
    padded = np.concatenate([keys, np.full(MAX_WORDS, END)])
    rows = np.stack([padded[k : k + len(keys)] for k in range(MAX_WORDS)], axis=1)
    ended = np.logical_or.accumulate(rows == END, axis=1)
    rows[ended] = GAP
    return rows[~ended[:, 1]]


def _mixed(rows: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each row."""
    total = np.zeros(len(rows), dtype=np.uint64)
    for k in range(rows.shape[1]):
        total = (total ^ rows[:, k].view(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        total ^= total >> np.uint64(32)
    return total


def routing(rows: np.ndarray, heavy: np.ndarray) -> np.ndarray:
    """A hash of the words that each suffix is sent by: the first two, or if both are
    ``heavy``, those up to the first that is not."""
    leading = rows.copy()
    going = np.isin(rows[:, 0], heavy) & np.isin(rows[:, 1], heavy)
    for k in range(2, rows.shape[1]):
        leading[~going, k] = GAP
        going &= np.isin(rows[:, k], heavy)
    return _mixed(leading)


def pack(numbers: np.ndarray) -> bytes:
    """An array of numbers, compressed.  Their first bytes come first, then their second
    ones, and so on: most numbers are small."""
    planes = np.ascontiguousarray(numbers).view(np.uint8).reshape(-1, numbers.itemsize).T
    return zstandard.ZstdCompressor(level=1).compress(planes.tobytes())


def unpack(data: bytes, kind: str) -> np.ndarray:
    """The array that :func:`pack` has compressed."""
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.uint8)
    return np.ascontiguousarray(planes.reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


def gather_suffixes(docs: DataFrame, frequent: np.ndarray, numbered: list[int], heavy: dict[str, list[int]], tasks: int) -> DataFrame:
    """The suffixes of ``docs``, packed by ``lang`` and ``task``, with how often each occurs
    in a part of the text.  A word that is not ``frequent`` ends a piece."""
    tables = docs.sparkSession.sparkContext.broadcast((numbered, frequent))  # 3 MB

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = Keys(*tables.value)
        held: dict[str, list[np.ndarray]] = {}
        size = 0
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                words = words_of(text)
                found = np.fromiter(map(keys.__getitem__, words), np.int64, len(words))
                held.setdefault(lang, []).extend([found[found != GAP], np.array([END])])
                size += len(text)
                if size > HELD_BYTES:
                    yield from packed(held, keys)
                    size = 0
        yield from packed(held, keys)

    def packed(held: dict[str, list[np.ndarray]], keys: Keys) -> Iterator[pa.RecordBatch]:
        for lang, parts in held.items():
            rows = suffixes(np.concatenate(parts))
            if not len(rows):
                continue
            sent_by = routing(rows, np.array([keys.of_hash(h) for h in heavy.get(lang, [])], dtype=np.int64)) >> np.uint64(32)
            # Equal suffixes come together, and so do those with three words in common.
            alike = _mixed(rows[:, :3]) >> np.uint64(48) << np.uint64(16) | _mixed(rows) >> np.uint64(48)
            order = np.argsort(sent_by << np.uint64(32) | alike)
            rows = rows[order]
            first = np.flatnonzero(np.append(True, (rows[1:] != rows[:-1]).any(axis=1)))
            counts = np.diff(first, append=len(rows)).astype("<i4")
            rows = rows[first]
            task = (sent_by[order][first] * np.uint64(tasks) >> np.uint64(32)).astype(np.int32)
            starts = np.flatnonzero(np.diff(task, prepend=-1))
            spans = list(zip(starts, [*starts[1:], len(task)], strict=True))
            columns = [
                pa.array([lang] * len(spans), pa.string()),
                pa.array(task[starts]),
                pa.array([pack(rows[a:b].T) for a, b in spans], pa.binary()),
                pa.array([pack(counts[a:b]) for a, b in spans], pa.binary()),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=["lang", "task", "suffixes", "counts"])
        held.clear()

    return _texts(docs).mapInArrow(gather, "lang string, task int, suffixes binary, counts binary")


def sort_suffixes(
    rows: np.ndarray, counts: np.ndarray, least: int, heavy: Set[int] = frozenset()
) -> Iterator[tuple[np.ndarray, int]]:
    """The phrases of two and more words at the start of suffixes, with their counts, by
    multikey three-way quicksort of pointers.

    ``rows`` holds the suffixes' words, one depth after the other.  Phrases with fewer than
    ``least`` occurrences are abandoned, except those of ``heavy`` words only, of which other
    tasks may hold more."""
    waiting = [(np.arange(rows.shape[1]), 0)]
    while waiting:
        pointers, depth = waiting.pop()
        keys = rows[depth, pointers]
        pivot = keys[len(keys) // 2]
        equal, less = keys == pivot, keys < pivot
        for part, shared in ((pointers[less], depth), (pointers[~(less | equal)], depth), (pointers[equal], depth + 1)):
            if not len(part) or (shared > depth and pivot == GAP):
                continue
            count = int(counts[part].sum())
            words = rows[:shared, part[0]]
            if count < least and not (heavy and heavy.issuperset(words.tolist())):
                continue
            if depth and shared > depth:
                yield words, count
            if shared < len(rows):
                waiting.append((part, shared))


def count_phrases(docs: DataFrame, words: DataFrame, least: int = LEAST_COUNT) -> DataFrame:
    """Every phrase of 2 to ``MAX_WORDS`` words that occurs ``least`` times within the pieces
    of one language: ``lang``, ``hashes`` of its words, and its occurrences ``a``.

    ``words`` are the counts of :func:`count_words`."""
    total = words.agg(F.sum("n")).first()[0] or 0
    limit = max(least, min(HEAVY_WORDS, int(total * HEAVY_SHARE)))
    heavy: dict[str, list[int]] = {}
    for row in words.where(F.col("n") > limit).select("lang", "hash").collect():  # fewer than total / limit
        heavy.setdefault(row.lang, []).append(row.hash)
    common = words.groupBy("hash").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "hash").limit(NUMBERED)
    numbered = [row.hash for row in common.collect()]
    packed = gather_suffixes(docs, frequent_map(words, least), numbered, heavy, 1 + total // TASK_SUFFIXES)
    numbers = {value: k for k, value in enumerate(numbered, start=2)}
    sets = {lang: frozenset(numbers.get(h, h) for h in hashes) for lang, hashes in heavy.items()}
    hash_of = docs.sparkSession.sparkContext.broadcast(np.array([GAP, END, *numbered], dtype=np.int64))

    def count(part: pa.Table) -> pa.Table:
        lang = part.column("lang")[0].as_py()
        rows = [unpack(b.as_py(), "<i8").reshape(MAX_WORDS, -1) for b in part.column("suffixes")]
        counts = [unpack(b.as_py(), "<i4") for b in part.column("counts")]
        found = list(sort_suffixes(np.concatenate(rows, axis=1), np.concatenate(counts), least, sets.get(lang, frozenset())))
        known = hash_of.value
        columns = [
            pa.array([lang] * len(found), pa.string()),
            pa.array([[known[k] if 0 <= k < len(known) else k for k in keys] for keys, _ in found], pa.list_(pa.int64())),
            pa.array([n for _, n in found], pa.int64()),
        ]
        return pa.Table.from_arrays(columns, names=["lang", "hashes", "a"])

    parts = packed.groupBy("lang", "task").applyInArrow(count, "lang string, hashes array<long>, a long")
    return parts.groupBy("lang", "hashes").agg(F.sum("a").alias("a")).where(F.col("a") >= least)


def score_phrases(phrases: DataFrame, words: DataFrame) -> DataFrame:
    """``phrases`` that are no part of a longer one as frequent, with ``score`` and the
    counts ``l`` and ``r`` of the two parts it comes from; ``n`` words are in the language.

    A phrase is cut after each word in turn.  The score of a cut is 1000 times the phrase's
    frequency over that expected if its parts were independent; the lowest one counts."""
    # If any longer phrase is as frequent, one that is longer by a word is.
    shorter = F.array(F.slice("hashes", 1, F.size("hashes") - 1), F.slice("hashes", 2, F.size("hashes") - 1))
    covered = phrases.where(F.size("hashes") > 2).select("lang", F.explode(shorter).alias("hashes"), "a")
    cuts = F.transform(
        F.sequence(F.lit(1), F.size("hashes") - 1),
        lambda k: F.struct(
            k.alias("k"), F.slice("hashes", 1, k).alias("left"), F.slice("hashes", k + 1, F.size("hashes") - k).alias("right")
        ),
    )
    single = words.select("lang", F.array("hash").alias("part"), "n")
    known = single.unionByName(phrases.select("lang", F.col("hashes").alias("part"), F.col("a").alias("n")))
    sizes = words.groupBy("lang").agg(F.sum("n").alias("n"))
    parted = (
        phrases.join(covered, ["lang", "hashes", "a"], "left_anti")
        .select("lang", "hashes", "a", F.inline(cuts))
        .join(known.select("lang", F.col("part").alias("left"), F.col("n").alias("l")), ["lang", "left"])
        .join(known.select("lang", F.col("part").alias("right"), F.col("n").alias("r")), ["lang", "right"])
        .join(sizes, "lang")
    )
    score = F.expr(
        "(cast(1000 * a as decimal(19, 0)) * cast(n as decimal(18, 0))) div (cast(l as decimal(19, 0)) * cast(r as decimal(18, 0)))"
    )
    lowest = F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")
    return parted.groupBy("lang", "hashes", "a", "n").agg(lowest).select("lang", "hashes", "a", "n", "cut.score", "cut.l", "cut.r")


def mine_phrases(docs: DataFrame, least: int = LEAST_COUNT, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of each language in ``docs`` (``text``, ``lang``), by score, then
    occurrences, then the phrase: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n``
    and ``score``.

    A missing language is ``und``.  Null and empty texts have no words; repeated rows count
    each time.  Other columns are ignored."""
    words = scratch_table(count_words(docs), "word-counts")
    phrases = scratch_table(count_phrases(docs, words, least), "phrase-counts")
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"))
    leading = score_phrases(phrases, words).withColumn("rank", F.rank().over(best)).where(F.col("rank") <= top)
    spelled = (
        leading.select("*", F.posexplode("hashes").alias("place", "hash"))
        .join(words.select("lang", "hash", "word"), ["lang", "hash"])
        .groupBy("lang", "hashes", "a", "l", "r", "n", "score")
        .agg(F.sort_array(F.collect_list(F.struct("place", "word"))).alias("words"))
        .withColumn("phrase", F.array_join("words.word", " "))
    )
    ordered = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = spelled.withColumn("rank", F.row_number().over(ordered).cast("long")).where(F.col("rank") <= top)
    return ranked.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def phrases_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phrases that stand out in each language of the ``documents`` table."""
    return mine_phrases(documents(spark, data_dir))
