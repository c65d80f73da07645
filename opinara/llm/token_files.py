"""Token ids of documents in one long array, with document boundaries in Elias-Fano code.

A token folder is a Parquet table of blocks. A block holds the ids of consecutive documents
as little-endian 32-bit integers, one after the other, and where each document ends. The ends
only grow, so Elias-Fano code stores them in about ``2 + log2(ids / documents)`` bits each and
still finds any one of them directly. Spark commits the blocks, so a folder holds each document
once however often a task was retried, on any store.
"""

from __future__ import annotations

import functools
import json
import os
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from opinara.llm.stages import small_batches, stored
from opinara.llm.words import slices, text_bytes

#: Ids after which a block is closed; a longer document has a block of its own.
BLOCK_IDS = 1 << 18
ENCODED_AT_ONCE = 1024
#: Pieces in one text for the tokenizer; it takes more time for each in longer texts.
JOINED = 32
#: Every how many ends the place of one is noted, from which a search starts.
SAMPLE = 256


@dataclass(frozen=True)
class Boundaries:
    """Growing integers in Elias-Fano code.

    The low ``width`` bits of each stand in ``low``. The rest, in unary, is ``high``: integer i
    sets bit ``i + (value >> width)``. ``samples`` has the places of set bits 0, 256, 512, ...
    """

    count: int
    width: int
    low: bytes
    high: bytes
    samples: np.ndarray

    @classmethod
    def encode(cls, values: np.ndarray) -> Boundaries:
        values = np.asarray(values, np.int64)
        count, most = len(values), int(values[-1]) if len(values) else 0
        width = max(0, (most // max(count, 1)).bit_length() - 1)
        low = (values[:, None] >> np.arange(width)) & 1
        places = (values >> width) + np.arange(count)
        high = np.zeros((int(places[-1]) if count else 0) + 1, np.uint8)
        high[places] = 1
        return cls(count, width, np.packbits(low.astype(np.uint8), bitorder="little").tobytes(),
                   np.packbits(high, bitorder="little").tobytes(), places[::SAMPLE].astype("<u4"))

    def select(self, i: int) -> int:
        """Integer ``i``, read from a few bytes only."""
        if not 0 <= i < self.count:
            raise IndexError(i)
        place, left = int(self.samples[i // SAMPLE]), i % SAMPLE
        byte, skip = divmod(place, 8)
        bits = self.high[byte] >> skip << skip
        while left >= bits.bit_count():
            left -= bits.bit_count()
            byte += 1
            bits = self.high[byte]
        for _ in range(left):
            bits &= bits - 1
        place = byte * 8 + (bits & -bits).bit_length() - 1
        begin = i * self.width
        word = int.from_bytes(self.low[begin // 8:(begin + self.width + 7) // 8], "little")
        return (place - i) << self.width | word >> begin % 8 & (1 << self.width) - 1

    def all(self) -> np.ndarray:
        """Every integer."""
        ones = np.flatnonzero(np.unpackbits(np.frombuffer(self.high, np.uint8), bitorder="little"))
        low = np.unpackbits(np.frombuffer(self.low, np.uint8), count=self.count * self.width, bitorder="little")
        bits = low.reshape(self.count, self.width).astype(np.int64) << np.arange(self.width)
        return (ones - np.arange(self.count) << self.width) + bits.sum(axis=1)


class WordEncoder:
    """Encodes whole texts, remembering the ids of words it has met.

    Byte-level tokenizers never join characters across certain places, such as a space after
    another character, so a text's ids are those of its pieces between them. Pieces repeat, and
    looking them up is many times faster than encoding them again. All pieces of a batch of
    texts are cut and looked up as one Arrow column. Tokenizers of other kinds encode whole
    texts. About ``room`` pieces are kept, in a few dozen bytes each.
    """

    def __init__(self, tokenizer_file: str, room: int = 500_000):
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        settings = json.loads(self.tokenizer.to_str())
        split = settings["pre_tokenizer"] or {}
        self.by_word = (split.get("type") == "ByteLevel" and split["use_regex"] and not split["add_prefix_space"] and not settings["normalizer"]
                        and not any(_CUT_AT(t["content"]) or t["content"].isalpha() or t["lstrip"] or t["rstrip"] or t["single_word"] for t in settings["added_tokens"]))
        self.newline = self._encode(["\n"])[0]
        self.by_word &= len(self.newline) == 1
        self.room = room
        self.known, self.ids, self.first = pa.array([], pa.string()), np.zeros(0, "<u4"), np.zeros(1, np.int64)

    def _encode(self, texts: list[str]) -> list[np.ndarray]:
        """Encode a few texts at a time: the tokenizer's own results are many times larger than ids."""
        return [np.array(found.ids, "<u4") for i in range(0, len(texts), ENCODED_AT_ONCE)
                for found in self.tokenizer.encode_batch_fast(texts[i:i + ENCODED_AT_ONCE], add_special_tokens=False)]

    def _encode_pieces(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of ``pieces``, one after the other, and how many each has.

        A run of letters goes straight to the vocabulary's merges, which saves the tokenizer's own
        search for words. Others without white space, but for one space before them, are joined by
        line ends, as one text takes less time than many short ones."""
        letters = pc.match_substring_regex(pieces, _LETTERS)
        plain = pc.and_not(pc.match_substring_regex(pieces, _PLAIN), letters)
        merge, joined = self.tokenizer.model.tokenize, pieces.filter(plain).to_pylist()
        found = [[token.id for token in merge(word.encode().decode("latin-1").translate(_BYTE_LETTERS))]
                 for word in pieces.filter(letters).to_pylist()]
        groups = [(letters, np.fromiter(chain.from_iterable(found), "<u4"), np.fromiter(map(len, found), np.int64))]
        ids = np.concatenate([np.zeros(0, "<u4"), *self._encode(["\n".join(joined[i:i + JOINED]) + "\n" for i in range(0, len(joined), JOINED)])])
        ends = np.flatnonzero(ids == self.newline[0])
        groups.append((plain, np.delete(ids, ends), np.diff(ends, prepend=-1) - 1))
        others = pc.invert(pc.or_(letters, plain))
        found = self._encode(pieces.filter(others).to_pylist())
        groups.append((others, np.concatenate([np.zeros(0, "<u4"), *found]), np.array([len(ids) for ids in found], np.int64)))

        counts = np.zeros(len(pieces), np.int64)
        for which, _, sizes in groups:
            counts[which.to_numpy(zero_copy_only=False)] = sizes
        out = np.empty(counts.sum(), "<u4")
        for which, ids, _ in groups:
            out[np.repeat(which.to_numpy(zero_copy_only=False), counts)] = ids
        return out, counts

    def _learn(self, pieces: pa.Array) -> np.ndarray:
        """The place of each of the distinct ``pieces`` among the known ones, which get those that are new."""
        places = pc.index_in(pieces, self.known)
        if places.null_count:
            new = pieces.filter(places.is_null())
            ids, counts = self._encode_pieces(new)
            places = places.fill_null(-1).to_numpy().astype(np.int64)
            places[places < 0] = len(self.known) + np.arange(len(new))
            self.known = pa.concat_arrays([self.known, new])
            self.ids = np.concatenate((self.ids, ids))
            self.first = np.concatenate((self.first, self.first[-1] + np.cumsum(counts)))
            return places
        return places.to_numpy().astype(np.int64)

    def _forget(self, used: np.ndarray) -> None:
        """Keep the pieces just ``used`` and the newest others, but no long ones."""
        if len(self.known) <= self.room and self.known.nbytes <= 32 * self.room:
            return
        keep = np.arange(len(self.known)) >= len(self.known) - self.room // 2
        keep[used] = True
        keep &= pc.binary_length(self.known).to_numpy() <= 32
        counts = np.diff(self.first)
        self.ids = self.ids[np.repeat(keep, counts)]
        self.first = np.concatenate(([0], np.cumsum(counts[keep])))
        self.known = self.known.filter(pa.array(keep))

    def encode(self, texts: pa.Array) -> list[bytes]:
        """The ids of each text as little-endian 32-bit integers; nulls are empty."""
        if not self.by_word:
            return [ids.tobytes() for ids in self._encode(texts.fill_null("").to_pylist())]
        data, offsets = text_bytes(texts)
        cuts = _cuts(data, offsets)
        pieces = pa.Array.from_buffers(pa.large_string(), len(cuts) - 1, [None, pa.py_buffer(cuts), pa.py_buffer(data)]).cast(pa.string()).dictionary_encode()
        places = self._learn(pieces.dictionary)
        order = places[pieces.indices.to_numpy()]
        counts = np.diff(self.first)[order]
        ends = np.concatenate(([0], np.cumsum(counts)))
        ids = self.ids[np.repeat(self.first[order] - ends[:-1], counts) + np.arange(ends[-1])]
        bounds = ends[np.searchsorted(cuts, offsets)].tolist()
        self._forget(places)
        return [ids[a:b].tobytes() for a, b in zip(bounds, bounds[1:])]


#: Characters at which texts are cut, so that no added token may hold them. Neither may one be
#: a mere word, as runs of letters are not searched for added tokens.
_CUT_AT = re.compile(r"[\s.,]").search
#: Letters of the Latin, Greek and Cyrillic alphabets, with or without a space before them.
_LETTERS = r"^ ?[A-Za-z\x{C0}-\x{D6}\x{D8}-\x{F6}\x{F8}-\x{24F}\x{3A3}-\x{3F5}\x{400}-\x{481}]+$"
#: How byte-level vocabularies write the bytes that are no visible characters.
_BYTE_LETTERS = {byte: 256 + i for i, byte in enumerate([*range(0x21), *range(0x7F, 0xA1), 0xAD])}
#: A piece without white space, but for one space before it.
_PLAIN = r"^ ?[^\s\v\x{1c}-\x{1f}\x{85}\p{Z}]+$"


def _bytes(*codes: int) -> np.ndarray:
    found = np.zeros(256, bool)
    found[list(codes)] = True
    return found


_ASCII_SPACE = _bytes(*range(0x09, 0x0E), *range(0x1C, 0x21))
_ASCII_WORD = _bytes(*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B))
_AFTER_WORD = _bytes(*b".,\n")
#: The last two bytes of all white space beyond ASCII, and of some other characters.
_SPACE_BEFORE_LAST, _SPACE_LAST = _bytes(0xC2, 0x80, 0x81, 0x9A), _bytes(*range(0x80, 0x8B), 0x9F, 0xA0, 0xA8, 0xA9, 0xAF)


def _cuts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where pieces begin in the texts' joined bytes, and the end of all: at each text, before a
    space after other characters, before a mark or line end after a letter or digit, and after a
    single line end. Leaving out such places does no harm."""
    cut = np.zeros(len(data) + 1, bool)
    cut[offsets] = True
    cut[-1] = True
    if len(data) > 2:
        before, last, this = data[:-2], data[1:-1], data[2:]
        space = _ASCII_SPACE[last] | _SPACE_LAST[last] & _SPACE_BEFORE_LAST[before]
        cut[2:-1] |= (this == 0x20) & ~space | _AFTER_WORD[this] & _ASCII_WORD[last]
        cut[2:-1] |= (last == 0x0A) & (before < 0x80) & (this < 0x80) & ~_ASCII_SPACE[before] & ~_ASCII_SPACE[this]
    return np.flatnonzero(cut)


@functools.lru_cache(maxsize=1)
def _encoder(tokenizer_file: str) -> WordEncoder:
    """One encoder for each Python worker. Tasks already use all cores; threads of their own would
    only take memory."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return WordEncoder(tokenizer_file)


_BLOCK = ("shard int, block int, doc_ids array<long>, ids binary, n_ids long, width int, low binary, high binary, samples binary")


def write_tokens(documents: DataFrame, path: str, tokenizer_file: str, end_id: int) -> None:
    """Encode ``documents`` (``doc_id``, ``text``) and write them to ``path`` by ascending id.

    Each document is followed by ``end_id``; null and empty texts are that id alone. Rows
    without a ``doc_id`` come first, rows with equal ids in the order of their texts. Strings
    that the tokenizer lists as special are encoded as such.
    ``tokenizer_file`` must be readable on every executor.
    """
    ordered = (documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
               .withColumn("shard", F.spark_partition_id()))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer_file)
        end = np.array([end_id], "<u4").tobytes()
        block, shard, docs, parts, size = 0, 0, [], [], 0

        def close() -> pa.RecordBatch:
            ends = Boundaries.encode(np.cumsum([len(p) // 4 for p in parts]))
            return pa.RecordBatch.from_pylist([{
                "shard": shard, "block": block, "doc_ids": docs, "ids": b"".join(parts), "n_ids": size,
                "width": ends.width, "low": ends.low, "high": ends.high, "samples": ends.samples.tobytes()}], schema=_ARROW)

        for batch in batches:
            for part in slices(batch):
                shard = part.column("shard")[0].as_py()
                found = encoder.encode(part.column("text"))
                for doc, ids in zip(part.column("doc_id").to_pylist(), found, strict=True):
                    n = len(ids) // 4 + 1
                    if docs and size + n > BLOCK_IDS:
                        yield close()
                        block, docs, parts, size = block + 1, [], [], 0
                    docs.append(doc)
                    parts.append(ids + end)
                    size += n
        if docs:
            yield close()
        pa.default_memory_pool().release_unused()  # Python workers outlive their tasks and go on to other work

    with small_batches(documents.sparkSession):
        ordered.mapInArrow(encode, _BLOCK).write.parquet(path)


_ARROW = pa.schema([("shard", pa.int32()), ("block", pa.int32()), ("doc_ids", pa.list_(pa.int64())), ("ids", pa.binary()),
                    ("n_ids", pa.int64()), ("width", pa.int32()), ("low", pa.binary()), ("high", pa.binary()), ("samples", pa.binary())])


def read_boundaries(block: dict) -> Boundaries:
    """The document ends of one block, given as a mapping of its columns."""
    return Boundaries(len(block["doc_ids"]), block["width"], bytes(block["low"]), bytes(block["high"]),
                      np.frombuffer(block["samples"], "<u4"))


def token_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read a token folder back: per document ``doc_id``, ``start`` (ids of all documents before
    it), ``n_tokens`` (with the end id) and ``ids_crc32`` (checksum of its ids' bytes)."""
    blocks = spark.read.schema(_BLOCK).parquet(path)
    # One row per shard: as many as the write had tasks.
    before = F.sum("n").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1))
    shards = blocks.groupBy("shard").agg(F.sum("n_ids").alias("n")).select("shard", F.coalesce(before, F.lit(0)).alias("shard_start"))
    earlier = F.sum("n_ids").over(Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1))
    starts = blocks.select("shard", "block", F.coalesce(earlier, F.lit(0)).alias("earlier")).join(shards, "shard").select(
        "shard", "block", (F.col("shard_start") + F.col("earlier")).alias("block_start"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(name)[i] for name in batch.schema.names}
                docs = row["doc_ids"].values
                ends = read_boundaries({"doc_ids": docs, "width": row["width"].as_py(), **{k: row[k].as_buffer() for k in ("low", "high", "samples")}}).all()
                first = np.concatenate(([0], ends[:-1]))
                ids = memoryview(row["ids"].as_buffer())
                sums = [zlib.crc32(ids[4 * a:4 * b]) for a, b in zip(first.tolist(), ends.tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["shard"].as_py()] * len(docs), pa.int32()), pa.array([row["block"].as_py()] * len(docs), pa.int32()),
                     docs, pa.array(first), pa.array(ends - first), pa.array(sums, pa.int64())],
                    ["shard", "block", "doc_id", "at", "n_tokens", "ids_crc32"])

    places = blocks.mapInArrow(read, "shard int, block int, doc_id long, at long, n_tokens long, ids_crc32 long")
    return (stored(places, "token-places")
            .join(starts, ["shard", "block"]).select("doc_id", (F.col("block_start") + F.col("at")).alias("start"), "n_tokens", "ids_crc32"))
