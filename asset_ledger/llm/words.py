"""Word and shingle hashes of many texts at once, straight from Arrow buffers.

A word is a maximal run of bytes other than blank, tab, line feed, vertical
tab, form feed and carriage return; A-Z count as a-z.  The hash of a word is a
polynomial over random 64-bit values of its bytes, so equal words have equal
hashes in every task and on every machine, and all words of a batch are hashed
with a few numpy passes over its bytes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

SPACES = b" \t\n\x0b\x0c\r"
SHINGLE_WORDS = 5
# Bytes hashed at a time: keeps the work arrays inside the processor's cache.
_BLOCK = 1 << 17
_BASE = 0x9E3779B97F4A7C15
_U64 = np.uint64


def _random_values(n: int, seed: int) -> np.ndarray:
    return np.random.Generator(np.random.PCG64(seed)).integers(
        1, 2**64 - 1, n, dtype=np.uint64, endpoint=True)


def _byte_values() -> np.ndarray:
    values = _random_values(256, 11)
    values[65:91] = values[97:123]
    values[list(SPACES)] = 0
    return values


IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[list(SPACES)] = True
_BYTE_VALUES = _byte_values()
_SHINGLE_FACTORS = _random_values(64, 12) | _U64(1)


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0 to n-1 of the base and of its inverse modulo 2**64."""
    inverse = pow(_BASE, -1, 2**64)
    out = []
    for factor in (_BASE, inverse):
        table = np.full(n, factor, dtype=np.uint64)
        table[0] = 1
        out.append(np.multiply.accumulate(table))
    return out[0], out[1]


_POWERS = _powers(_BLOCK)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values in place, one to one, so that every bit depends on all."""
    x ^= x >> _U64(30)
    x *= _U64(0xBF58476D1CE4E5B9)
    x ^= x >> _U64(27)
    x *= _U64(0x94D049BB133111EB)
    x ^= x >> _U64(31)
    return x


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and where each text begins and ends.

    A null text has no bytes.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.fill_null("")
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if data is None:
        return np.empty(0, dtype=np.uint8), np.zeros(len(texts) + 1, dtype=np.int64)
    return np.frombuffer(data, dtype=np.uint8)[bounds[0]:bounds[-1]], bounds - bounds[0]


def word_starts(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Byte position of each word, and the range of words of each text."""
    space = IS_SPACE[data]
    begins = ~space
    begins[1:] &= space[:-1]
    first = bounds[:-1][bounds[:-1] < len(data)]
    begins[first] = ~space[first]
    starts = np.flatnonzero(begins)
    return starts, np.searchsorted(starts, bounds)


def word_hashes(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """64-bit hash of the word at each start."""
    out = np.empty(len(starts), dtype=np.uint64)
    a = 0
    while a < len(starts):
        low = starts[a]
        b = max(a + 1, int(np.searchsorted(starts, low + _BLOCK, side="right")) - 1)
        high = len(data) if b >= len(starts) else starts[b]
        if b == len(starts) - 1 and len(data) - low <= _BLOCK:
            b, high = len(starts), len(data)
        power, inverse = _POWERS if high - low <= _BLOCK else _powers(int(high - low))
        values = _BYTE_VALUES[data[low:high]]
        values *= power[:high - low]
        at = starts[a:b] - low
        out[a:b] = np.add.reduceat(values, at) * inverse[at]
        a = b
    return mix(out)


def shingles(hashes: np.ndarray, words: np.ndarray,
             size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words of each text, and each text's range.

    A text with fewer words, but at least one, has its whole sequence as its
    only shingle; a text without words has none.  Repeats are kept.
    """
    counts = np.diff(words)
    n_out = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    bounds = np.concatenate([[0], np.cumsum(n_out)])
    if not len(hashes):
        return np.empty(0, dtype=np.uint64), bounds
    runs = np.zeros(len(hashes), dtype=np.uint64)
    for j in range(min(size, len(hashes))):
        runs[:len(hashes) - j] += hashes[j:] * _SHINGLE_FACTORS[j]
    for t in np.flatnonzero((counts > 0) & (counts < size)):
        own = hashes[words[t]:words[t + 1]]
        runs[words[t]] = (own * _SHINGLE_FACTORS[:len(own)]).sum(dtype=np.uint64)
    keep = np.ones(len(hashes), dtype=bool)
    for j in range(1, size):
        last = words[1:] - j
        keep[last[last > words[:-1]]] = False
    return mix(runs[keep]), bounds


def batches_by_size(batch: pa.RecordBatch, column: str, limit: int = 4 << 20):
    """Slices of a batch whose texts hold about ``limit`` bytes, or one text."""
    _, bounds = text_bytes(batch.column(column))
    start = 0
    while start < batch.num_rows:
        end = max(start + 1, int(np.searchsorted(bounds, bounds[start] + limit, side="right")) - 1)
        yield batch.slice(start, end - start)
        start = end


def count_matrix(tokens: np.ndarray, bounds: np.ndarray, width: int) -> np.ndarray:
    """How often each text holds each token number below ``width``; one row for each text."""
    rows = len(bounds) - 1
    keys = np.repeat(np.arange(rows, dtype=np.int64) * width, np.diff(bounds)) + tokens
    return np.bincount(keys, minlength=rows * width).astype(np.float32).reshape(rows, width)


def small_batches(batches, column: str = "text", rows: int = 256):
    """Slices of at most ``rows`` rows and about 4 MB of text."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield from batches_by_size(batch.slice(start, rows), column)
