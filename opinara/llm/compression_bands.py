"""Quality rules: texts that compress far better or far worse than ordinary prose.

Repetitive text compresses well, random or garbled text hardly at all. Short texts always
compress less, so limits depend on length. Whole texts and chunks of fixed size are both
measured: a long text with ordinary parts and one bad stretch shows only in its chunks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opinara.llm.stages import row_type
from opinara.llm.words import SPACED, U64, find_words, mix, slices, window_hashes

CHUNK_BYTES = 4096
#: Text bytes from which a band holds, and the least and most compressed share of them. The most
#: is a little above what ordinary prose reaches; under 128 bytes that is what noise takes, too. The
#: least is below prose in scripts of three bytes a letter, and falls with length, as long texts
#: have more to refer back to.
BANDS = ((0, 0.0, 1.25), (128, 0.0, 0.95), (192, 0.0, 0.86), (256, 0.35, 0.84), (384, 0.35, 0.78), (512, 0.35, 0.73),
         (768, 0.35, 0.68), (1024, 0.30, 0.65), (1536, 0.30, 0.61), (2048, 0.22, 0.58), (4096, 0.18, 0.56),
         (16_384, 0.15, 0.56), (65_536, 0.13, 0.56))
#: Random text of 16 letters or more takes half its size or more, as short prose does. From there
#: on, by text bytes: the most that may stay open about a character when the one before is known.
RANDOM_SHARE = 0.5
MOST_OPEN = ((512, 0.735), (768, 0.78), (1024, 0.80), (2048, 0.84), (4096, 0.90))
#: Share of chunks outside the band of their size, or of random letters, that a text may have.
MAX_BAD_CHUNKS = 0.25

_LINES = np.arange(256) != 0x0A
_SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
_MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _sums(values: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Sums of ``values[edges[i]:edges[i + 1]]``."""
    return np.diff(np.concatenate(([0], np.cumsum(values, dtype=np.int64)))[edges])


def _seen_before(keys: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For keys within texts: which equal an earlier one, and which occur more than once."""
    _, first, which, n = np.unique(mix(keys ^ mix(owner.astype(U64) + U64(1))), return_index=True, return_inverse=True,
                                   return_counts=True)
    again = np.ones(len(keys), bool)
    again[first] = False
    return again, n[which] > 1


def word_measures(texts: pa.Array, window: int = 8) -> dict[str, np.ndarray]:
    """Counts of words, their characters, symbols, repeated lines and repeated words."""
    words = find_words(texts, SPACED, fold=False)
    data, n = words.data, len(texts)
    characters = (data & 0xC0) != 0x80
    lines = find_words(texts, _LINES, fold=False)
    with_word = np.searchsorted(words.start, lines.start) < np.searchsorted(words.start, lines.end)
    owner = lines.owner()[with_word]
    repeated_line, _ = _seen_before(lines.hash[with_word], owner)
    keys, first = window_hashes(words, window)
    of = np.repeat(np.arange(n), np.diff(first))
    _, twice = _seen_before(keys, of)
    at = (np.arange(len(keys)) - first[of] + words.first[of])[twice]
    steps = np.bincount(at, minlength=len(words.hash) + 1) - np.bincount(
        np.minimum(at + window, len(words.hash)), minlength=len(words.hash) + 1)
    return {"n_words": words.counts(), "word_chars": _sums(characters & SPACED[data], words.offsets),
            "n_symbols": _sums(_SYMBOLS[data], words.offsets), "n_dup_lines": np.bincount(owner[repeated_line], minlength=n),
            "n_repeat_words": _sums(np.cumsum(steps)[:-1] > 0, words.first)}


def in_band(size: int, packed: int) -> bool:
    """Whether ``size`` bytes of text that compress to ``packed`` are ordinary."""
    low, high = next((low, high) for least, low, high in reversed(BANDS) if size >= least)
    return low * size <= packed <= high * size


def _entropy(counts: np.ndarray) -> float:
    shares = counts[counts > 0] / counts.sum()
    return float(-(shares * np.log2(shares)).sum())


def random_letters(text: bytes, packed: int) -> bool:
    """Whether the characters of a text that compresses to ``packed`` follow each other at random.

    In words a character tells much about the next one, in random letters or digits nothing.
    """
    most = next((most for least, most in reversed(MOST_OPEN) if len(text) >= least), None)
    if most is None or packed < RANDOM_SHARE * len(text):
        return False
    data = np.frombuffer(text, np.uint8).astype(np.int64)
    single = _entropy(np.bincount(data))
    return _entropy(np.bincount(data[:-1] * 256 + data[1:])) - single > most * single


def compression_measures(text: bytes, compress) -> tuple[float, float]:
    """A text's compressed share, and the share of its chunks outside the band or of random
    letters; a last chunk under half the size counts with the one before."""
    whole = len(compress(text)) / max(len(text), 1)
    count = max(1, round(len(text) / CHUNK_BYTES))
    parts = [text[i * CHUNK_BYTES:(i + 1) * CHUNK_BYTES if i + 1 < count else None] for i in range(count)]
    sizes = [len(compress(p)) for p in parts]
    return whole, sum(not in_band(len(p), n) or random_letters(p, n) for p, n in zip(parts, sizes, strict=True)) / count


def measure_texts(documents: DataFrame) -> DataFrame:
    """Replace ``text`` by the word measures, ``n_bytes``, ``ratio`` and ``bad_chunks``.

    Null texts count as empty. Other columns stay.
    """
    kept = [f for f in documents.schema.fields if f.name != "text"]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compress = zstandard.ZstdCompressor(level=3, write_content_size=False).compress
        for batch in batches:
            for part in slices(batch):
                counts = word_measures(part.column("text"))
                texts = [(t.as_py() or "").encode() for t in part.column("text")]
                shares = np.array([compression_measures(t, compress) for t in texts]).reshape(-1, 2)
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(f.name) for f in kept), *(pa.array(counts[m], pa.int64()) for m in _MEASURES),
                     pa.array([len(t) for t in texts], pa.int64()), pa.array(shares[:, 0]), pa.array(shares[:, 1])],
                    [*(f.name for f in kept), *_MEASURES, "n_bytes", "ratio", "bad_chunks"])

    added = ", ".join([*(f"{m} long" for m in _MEASURES), "n_bytes long, ratio double, bad_chunks double"])
    return documents.mapInArrow(measure, row_type(kept, added))


def base_failed() -> Column:
    """Under 20 words, or over 30 % of them in windows that occur twice."""
    return (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))


def within_bands() -> Column:
    """Whether the whole text and enough of its chunks compress like prose."""
    size, ratio = F.col("n_bytes"), F.col("ratio")
    whole = F.lit(True)
    for least, low, high in BANDS:
        whole = F.when(size >= least, ratio.between(low, high)).otherwise(whole)
    return whole & (F.col("bad_chunks") <= MAX_BAD_CHUNKS)


def compression_rules(documents: DataFrame) -> DataFrame:
    """Judge each text (``doc_id``, ``text``; other columns are ignored).

    Returns one row per input row with the measures, ``base_failed`` and ``kept``. Null, empty
    and very short texts fail.
    """
    return (measure_texts(documents.select("doc_id", "text")).withColumn("base_failed", base_failed())
            .withColumn("kept", ~F.col("base_failed") & within_bands()))
