"""Words of many texts at once, as NumPy arrays over an Arrow string column.

Operators that compare word sequences need the same three things for every text: where
its words stand, a 64-bit hash of each word, and hashes of windows of words. Everything
here works on the UTF-8 bytes of a whole batch of texts, so no Python object is made per
word. Word separators are ASCII in every rule, which makes byte positions exact for any
text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

U64 = np.uint64
#: Bytes of text that one step works on; bounds the memory of a task.
STEP_BYTES = 1 << 21

_BASE = 0x9E3779B97F4A7C15 | 1
_MASK = (1 << 64) - 1


def _separators(codes) -> np.ndarray:
    is_word = np.ones(256, dtype=bool)
    is_word[list(codes)] = False
    return is_word


#: Words end at white space only: punctuation belongs to them.
SPACED = _separators([0x20, *range(0x09, 0x0E)])
#: Words are runs of ASCII letters, digits and any non-ASCII characters.
ALNUM = _separators([*range(0x00, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)])


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that each input bit reaches each output bit."""
    x = x ^ (x >> U64(30))
    x = x * U64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> U64(27))
    x = x * U64(0x94D049BB133111EB)
    return x ^ (x >> U64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=U64)
    out[0] = 1
    return np.multiply.accumulate(out)


_BLOCK = 1 << 16
_UP = _powers(_BASE, _BLOCK)
_DOWN = _powers(pow(_BASE, -1, 1 << 64), _BLOCK)
_BYTE = mix(np.arange(1, 257, dtype=U64) * U64(0xD1342543DE82EF95))
_FOLDED = _BYTE.copy()
_FOLDED[0x41:0x5B] = _BYTE[0x61:0x7B]


@dataclass
class Words:
    """Words of consecutive texts: ``first[i]:first[i + 1]`` are those of text ``i``.

    ``start`` and ``end`` are byte positions in ``data``, the texts' joined bytes, in which
    text ``i`` begins at ``offsets[i]``.
    """

    data: np.ndarray
    offsets: np.ndarray
    first: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def owner(self) -> np.ndarray:
        """The text of each word."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts())


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The joined UTF-8 bytes of the texts and each one's start (nulls are empty)."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, dtype=np.int64, count=len(texts) + 1, offset=8 * texts.offset)
    if data is None or at[0] == at[-1]:
        return np.zeros(0, dtype=np.uint8), at - at[0]
    return np.frombuffer(data, dtype=np.uint8)[at[0]:at[-1]], at - at[0]


def _prefix_sums(data: np.ndarray, byte_values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Polynomial hashes of ``data[starts[i]:ends[i]]``, block by block."""
    low, high = np.zeros(len(starts), dtype=U64), np.zeros(len(ends), dtype=U64)
    carry, scale, step = U64(0), 1, pow(_BASE, _BLOCK, 1 << 64)
    sums = np.zeros(_BLOCK + 1, dtype=U64)
    for begin in range(0, len(data), _BLOCK):
        part = data[begin:begin + _BLOCK]
        np.cumsum(byte_values[part] * _UP[:len(part)], out=sums[1:len(part) + 1])
        for edges, out in ((starts, low), (ends, high)):
            a, b = np.searchsorted(edges, (begin, begin + len(part)), side="right" if edges is ends else "left")
            out[a:b] = carry + U64(scale) * sums[edges[a:b] - begin]
        carry = carry + U64(scale) * sums[len(part)]
        scale = scale * step & _MASK
    unscale = _powers(pow(_BASE, -_BLOCK, 1 << 64), len(data) // _BLOCK + 1)
    return (high - low) * _DOWN[starts % _BLOCK] * unscale[starts // _BLOCK]


def find_words(texts: pa.Array, is_word: np.ndarray, fold: bool = True) -> Words:
    """Find and hash the words of each text; ``fold`` hashes A-Z as a-z."""
    data, offsets = text_bytes(texts)
    inside = is_word[data]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    edge = offsets[(offsets > 0) & (offsets < len(data))]
    opens[edge] = inside[edge]
    closes[edge - 1] = inside[edge - 1]
    start, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    with np.errstate(over="ignore"):
        raw = _prefix_sums(data, _FOLDED if fold else _BYTE, start, end)
        hashes = mix(raw + (end - start).astype(U64) * U64(0xA24BAED4963EE407))
    return Words(data, offsets, np.searchsorted(start, offsets), start, end, hashes)


def window_hashes(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's windows of ``size`` words, and where each text's begin.

    A text with fewer words, but at least one, has its whole sequence as one window.
    """
    counts = words.counts()
    n = len(words.hash)
    with np.errstate(over="ignore"):
        full = np.zeros(max(n - size + 1, 0), dtype=U64)
        for k in range(size):
            full += words.hash[k:k + len(full)] * _UP[k + 1]
        full = mix(full + U64(size))
    windows = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    first = np.concatenate(([0], np.cumsum(windows)))
    out = np.zeros(first[-1], dtype=U64)
    at = np.arange(first[-1]) - np.repeat(first[:-1] - words.first[:-1], windows)
    long_enough = np.repeat(counts >= size, windows)
    out[long_enough] = full[at[long_enough]]
    for i in np.flatnonzero((counts > 0) & (counts < size)):
        part = words.hash[words.first[i]:words.first[i + 1]]
        with np.errstate(over="ignore"):
            out[first[i]] = mix(np.sum(part * _UP[1:len(part) + 1], dtype=U64, keepdims=True) + U64(len(part)))[0]
    return out, first


def run_hashes(words: Words, first: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of the runs of words ``first[i]:end[i]``, which may differ in length."""
    n = len(words.hash) + 1
    with np.errstate(over="ignore"):
        sums = np.concatenate((np.zeros(1, U64), np.cumsum(words.hash * _powers(_BASE, n)[:-1], dtype=U64)))
        return mix((sums[end] - sums[first]) * _powers(pow(_BASE, -1, 1 << 64), n)[first] + (end - first).astype(U64))


def slices(batch: pa.RecordBatch, column: str = "text", step_bytes: int = STEP_BYTES) -> Iterator[pa.RecordBatch]:
    """Runs of rows with about ``step_bytes`` of text each; a longer text stands alone."""
    if not batch.num_rows:
        return
    sizes = np.diff(text_bytes(batch.column(column))[1])
    begin = total = 0
    for i, n in enumerate(sizes.tolist()):
        if total and total + n > step_bytes:
            yield batch.slice(begin, i - begin)
            begin, total = i, 0
        total += n
    yield batch.slice(begin)


def prefix_hashes(words: Words, size: int) -> np.ndarray:
    """Hashes of the first ``size`` bytes of each word, A-Z as a-z; a shorter word's own hash."""
    end = np.minimum(words.end, words.start + size)
    with np.errstate(over="ignore"):
        raw = _prefix_sums(words.data, _FOLDED, words.start, end)
        return mix(raw + (end - words.start).astype(U64) * U64(0xA24BAED4963EE407))
