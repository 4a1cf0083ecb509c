"""Token ids on disk, with each document readable on its own.

A shard holds one zstandard frame per document: its token ids as little-endian unsigned
integers of 16 bits, or 32 for vocabularies beyond 65,536 ids.  One more frame holds the
documents' ids (signed 64 bits; a missing id is the smallest value).  A seek table ends
the file: a skippable frame with each frame's compressed size, size and checksum (the low
32 bits of XXH64), in the public seekable zstandard format.  Any zstandard tool can
decompress a shard whole; a reader that wants few documents fetches the seek table, the
ids and those documents' frames, and checks their checksums.

Shards and the documents in them are in ascending order of document id.
"""

from __future__ import annotations

import os
import re
import struct
import uuid
from collections.abc import Iterable, Iterator
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Encoding, Tokenizer

from roomsense.llm.text import documents
from roomsense.session import fresh_path

VOCABULARY = "byte_bpe_50k.json"
END_ID = 2
#: Pieces of text whose ids a worker remembers before it forgets the newer half; about 200 MB.
REMEMBERED = 1_000_000
#: Of these, the pieces it keeps when its task has ended: those met first, mostly common words.
#: About 120 MB, so that its next task need not encode them again.
KEPT = 600_000
NO_ID = -(1 << 63)

SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1
ENTRY, FOOTER = struct.Struct("<III"), struct.Struct("<IBI")

_SPACED = re.compile(r" (?:\s|(?<=\s ))")
_LINED = re.compile(r"\n(?:\s|(?<=\s\n))")
_WORD = re.compile(r" ?\S+")
#: A word that ends in a letter or digit, and marks after it.  An apostrophe may join what follows.
_MARKED = re.compile(r"( ?\S*[0-9A-Za-zÀ-ÖØ-öø-ɏ])([!-&(-/:-@\[-`{-~]+)")
_BEFORE_WORD = re.compile(r"(?<=\S)(?= \S)")


class Encoder:
    """Encodes texts with a byte-level vocabulary, remembering the ids of each word.

    Such vocabularies never join a word to a space that follows it, so a text's ids are
    those of its pieces when it is cut before single spaces and around single line breaks
    between words.  Marks after a word have ids of their own.
    """

    def __init__(self, vocabulary: str):
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.tokenizer.encode_special_tokens = True
        self.wide = self.tokenizer.get_vocab_size() > 1 << 16
        self.dtype = "<u4" if self.wide else "<u2"
        self.line_break = self._ids(self.tokenizer.encode("\n", add_special_tokens=False))[-1]
        self.known: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as bytes of ``dtype``."""
        cut = [self._pieces(text) for text in texts]
        if len(self.known) > REMEMBERED:
            self.known = dict(islice(self.known.items(), REMEMBERED // 2))  # common words were met first
        # Known pieces are looked up only once: with a large memory, that takes time.
        ids = [list(map(self.known.get, pieces)) for pieces in cut]
        missing = [[k for k, i in enumerate(found) if i is None] for found in ids]
        new = {pieces[k] for pieces, places in zip(cut, missing, strict=True) for k in places}
        ending = (piece for piece in new if not piece[-1:].isalnum())
        marked = {piece: found.groups() for piece in ending if (found := _MARKED.fullmatch(piece))}
        new = list(new.difference(marked).union(*marked.values()).difference(self.known))
        for start in range(0, len(new), 300):
            self._learn(new[start : start + 300])
        self.known.update((piece, self.known[word] + self.known[marks]) for piece, (word, marks) in marked.items())
        for pieces, found, places in zip(cut, ids, missing, strict=True):
            for k in places:
                found[k] = self.known[pieces[k]]
        return [b"".join(found) for found in ids]

    def forget(self) -> None:
        """Frees the memory of rarer pieces, for whatever the worker does next."""
        self.known = dict(islice(self.known.items(), KEPT))

    def _learn(self, pieces: list[str]) -> None:
        """Remembers the ids of ``pieces``.  Words are encoded together, one on a line,
        and told apart by the line breaks' ids; all else is encoded piece by piece."""
        words = [p for p in pieces if _WORD.fullmatch(p)]
        ids = self._ids(self.tokenizer.encode_batch_fast(["\n".join([*words, ""])], add_special_tokens=False)[0])
        ends = np.flatnonzero(ids == self.line_break)
        if len(ends) == len(words):
            data, width = ids.tobytes(), ids.itemsize
            starts = [0, *((ends + 1) * width).tolist()]
            self.known.update(zip(words, (data[a : b - width] for a, b in pairwise(starts)), strict=True))
        others = [p for p in pieces if p not in self.known]
        found = self.tokenizer.encode_batch_fast(others, add_special_tokens=False)
        self.known.update((p, self._ids(e).tobytes()) for p, e in zip(others, found, strict=True))

    def _ids(self, encoding: Encoding) -> np.ndarray:
        return np.array(encoding.ids, dtype=self.dtype)

    @staticmethod
    def _pieces(text: str) -> list[str]:
        if _SPACED.search(text) or "\0" in text:
            return _BEFORE_WORD.split(text)
        if not _LINED.search(text):
            text = text.replace("\n", "\0\n\0")
        return text.replace(" ", "\0 ").split("\0")


class ShardWriter:
    """Appends frames to an open file and ends it with the seek table."""

    def __init__(self, out):
        self.out, self.entries = out, []
        self.compressor = zstandard.ZstdCompressor(level=3)

    def add(self, data: bytes) -> None:
        frame = self.compressor.compress(data)
        self.entries.append(ENTRY.pack(len(frame), len(data), xxhash.xxh64_intdigest(data) & 0xFFFFFFFF))
        self.out.write(frame)

    def finish(self) -> None:
        table = b"".join(self.entries) + FOOTER.pack(len(self.entries), 1 << 7, SEEKABLE)
        self.out.write(struct.pack("<II", SKIPPABLE, len(table)) + table)


class ShardReader:
    """Reads single documents of a shard from an open, seekable file of ``size`` bytes."""

    def __init__(self, file, size: int, wide: bool):
        self.file, self.dtype = file, "<u4" if wide else "<u2"
        count, flags, magic = FOOTER.unpack(self._at(size - FOOTER.size, FOOTER.size))
        if magic != SEEKABLE or not flags >> 7:
            raise ValueError("not a shard with a seek table and checksums")
        table = self._at(size - FOOTER.size - count * ENTRY.size, count * ENTRY.size)
        self.sizes = np.frombuffer(table, dtype="<u4").reshape(-1, 3).astype(np.int64)
        self.offsets = np.concatenate([[0], np.cumsum(self.sizes[:, 0])])
        self.doc_ids = np.frombuffer(self._frame(count - 1), dtype="<i8")
        tokens = self.sizes[:-1, 1] // np.dtype(self.dtype).itemsize
        self.starts = np.concatenate([[0], np.cumsum(tokens)])

    def _at(self, offset: int, length: int) -> bytes:
        self.file.seek(offset)
        return self.file.read(length)

    def _frame(self, k: int) -> bytes:
        packed, size, checksum = map(int, self.sizes[k])
        data = zstandard.ZstdDecompressor().decompress(self._at(int(self.offsets[k]), packed), max_output_size=size)
        if xxhash.xxh64_intdigest(data) & 0xFFFFFFFF != checksum:
            raise ValueError(f"frame {k} is damaged")
        return data

    def ids(self, k: int) -> np.ndarray:
        """The token ids of the ``k``-th document."""
        return np.frombuffer(self._frame(k), dtype=self.dtype)


def load_vocabulary(folder: str | None = None, name: str = VOCABULARY) -> str:
    """The tokenizer file ``name`` in ``folder``, by default that of ``TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def write_token_shards(docs: DataFrame, folder: str, vocabulary: str, end_id: int = END_ID) -> DataFrame:
    """Encodes each text of ``docs`` (``doc_id``, ``text``), appends ``end_id`` and writes
    shards under the new folder ``folder``, which all executors must reach.

    Returns the list of shards, itself stored in the folder: ``shard``, ``path``,
    ``n_docs``, ``n_tokens``, ``first_id``, ``last_id`` and ``wide``.  A null or empty
    text gives only ``end_id``.  Documents without an id come first; repeated ids are
    kept, in order of their texts.  No documents give no shards.  A task that is run
    again writes a file of its own, and only the successful run's file is listed.
    """
    spark = docs.sparkSession
    vocabulary = spark.sparkContext.broadcast(vocabulary)  # a fixed file of a few megabytes

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next((b for b in batches if b.num_rows), None)
        if first is None:
            return
        encoder = _encoder(vocabulary.value)
        end = np.array([end_id], dtype=encoder.dtype).tobytes()
        shard = TaskContext.get().partitionId()
        files, path = FileSystem.from_uri(folder)
        files.create_dir(path)
        name = f"tokens-{shard:06d}-{uuid.uuid4().hex[:12]}.zst"
        doc_ids, size = [], 0
        with files.open_output_stream(f"{path}/{name}", compression=None) as out:
            writer = ShardWriter(out)
            for batch in _chain(first, batches):
                for start in range(0, batch.num_rows, 200):
                    part = batch.slice(start, 200)
                    for ids in encoder.encode([t or "" for t in part.column(1).to_pylist()]):
                        writer.add(ids + end)
                        size += len(ids) + len(end)
                    doc_ids += [NO_ID if i is None else i for i in part.column(0).to_pylist()]
            writer.add(np.array(doc_ids, dtype="<i8").tobytes())
            writer.finish()
        encoder.forget()
        row = [shard, f"{folder}/{name}", len(doc_ids), size // len(end), doc_ids[0], doc_ids[-1], encoder.wide]
        yield pa.RecordBatch.from_pylist([dict(zip(SHARDS.split(), row, strict=True))])

    SHARDS = "shard path n_docs n_tokens first_id last_id wide"
    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id")
    ordered = ordered.sortWithinPartitions("doc_id", "text")
    schema = "shard long, path string, n_docs long, n_tokens long, first_id long, last_id long, wide boolean"
    ordered.mapInArrow(write, schema).write.parquet(f"{folder}/shards")
    return spark.read.schema(schema).parquet(f"{folder}/shards")


_ENCODERS: dict[int, Encoder] = {}


def _encoder(vocabulary: str) -> Encoder:
    """The worker's encoder, kept from task to task."""
    key = hash(vocabulary)
    if key not in _ENCODERS:
        _ENCODERS[key] = Encoder(vocabulary)
    return _ENCODERS[key]


def _chain(first: pa.RecordBatch, rest: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    yield first
    yield from rest


def read_token_shards(shards: DataFrame, doc_ids: list[int] | None = None) -> DataFrame:
    """The documents in ``shards``, as :func:`write_token_shards` returns them.

    Returns ``doc_id``, ``start`` (token ids of all documents before it), ``n_tokens`` and
    ``ids`` (little-endian unsigned 32-bit integers).  With ``doc_ids``, a short list,
    only shards that may hold them are opened and only their frames are decompressed.
    """
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)  # one row per shard
    listed = shards.withColumn("offset", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))
    if doc_ids is not None:
        inside = [F.lit(i).between(F.col("first_id"), F.col("last_id")) for i in doc_ids]
        listed = listed.where(F.exists(F.array(F.lit(False), *inside), lambda x: x))
    wanted = None if doc_ids is None else np.array(sorted(set(doc_ids)), dtype=np.int64)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            files, path = FileSystem.from_uri(row["path"])
            with files.open_input_file(path) as file:
                shard = ShardReader(file, file.size(), row["wide"])
                rows = range(len(shard.doc_ids)) if wanted is None else np.flatnonzero(np.isin(shard.doc_ids, wanted))
                out, held = [], 0
                for k in map(int, rows):
                    ids = shard.ids(k)
                    doc_id = int(shard.doc_ids[k])
                    out.append((None if doc_id == NO_ID else doc_id, row["offset"] + int(shard.starts[k]), len(ids), ids.astype("<u4").tobytes()))
                    held += len(ids)
                    if held > 2_000_000:
                        yield _records(out)
                        out, held = [], 0
                yield _records(out)

    n = max(1, listed.count())
    schema = "doc_id long, start long, n_tokens long, ids binary"
    return listed.repartitionByRange(n, "shard").mapInArrow(read, schema)


def _records(rows: list[tuple]) -> pa.RecordBatch:
    kinds = {"doc_id": pa.int64(), "start": pa.int64(), "n_tokens": pa.int64(), "ids": pa.binary()}
    columns = list(zip(*rows, strict=True)) or [()] * len(kinds)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds.values(), strict=True)], names=list(kinds))


def token_digests(docs: DataFrame) -> DataFrame:
    """Writes ``docs`` as token shards to the session's shared work folder, reads them
    back, and returns each document's place, length and checksum."""
    shards = write_token_shards(docs, fresh_path(docs.sparkSession, "tokens"), load_vocabulary())
    return read_token_shards(shards).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def token_shards_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encodes every document into token shards and reports what they hold."""
    return token_digests(documents(spark, data_dir))
