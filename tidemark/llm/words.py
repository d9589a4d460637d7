"""Words of whole columns of texts, as 64-bit hashes computed without a Python object per word.

A word is a run of bytes other than space and 0x09-0x0D. Its hash is a polynomial over its
bytes, read off prefix sums of the whole column, and then mixed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PIECE_BYTES = 1 << 20
_BASE = 0x5851F42D4C957F2D


def byte_set(*values: int) -> np.ndarray:
    """The given bytes as a table that says for each of the 256 whether it is among them."""
    table = np.zeros(256, dtype=bool)
    table[[*values]] = True
    return table


_SPACES = byte_set(0x20, *range(0x09, 0x0E))


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit numbers that spreads every input bit over the whole number."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
_FOLDED = _BYTES.copy()
_FOLDED[ord("A") : ord("Z") + 1] = _BYTES[ord("a") : ord("z") + 1]
_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """``base**0 .. base**(n-1)`` modulo 2**64, kept for the next call."""
    known = _powers.get(base)
    if known is None or len(known) < n:
        known = np.full(max(n, PIECE_BYTES + 1), base % 2**64, dtype=np.uint64)
        known[0] = 1
        known = _powers[base] = np.cumprod(known)
    return known[:n]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and the offsets of its rows; a null has no bytes."""
    texts = texts.cast(pa.large_binary())
    if texts.null_count:
        texts = texts.fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    return np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8), offsets


def word_hashes(texts: pa.Array, fold_case: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all words in order, and the number of words of each row.

    ``fold_case`` reads A-Z as a-z.
    """
    data, offsets = text_bytes(texts)
    parts, counts = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for first, last in _pieces(offsets):
        rows = offsets[first : last + 1] - offsets[first]
        hashes, n_words = _hash_piece(data[offsets[first] : offsets[last]], rows, _FOLDED if fold_case else _BYTES)
        parts.append(hashes)
        counts.append(n_words)
    return np.concatenate(parts), np.concatenate(counts)


def _pieces(offsets: np.ndarray) -> Iterator[tuple[int, int]]:
    """Row ranges of about ``PIECE_BYTES``; a longer text is a piece of its own."""
    first, n = 0, len(offsets) - 1
    while first < n:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + PIECE_BYTES, side="right")) - 1)
        yield first, min(last, n)
        first = last


@dataclass
class Words:
    """The words of some rows of a column of texts."""

    #: The first of these rows.
    row: int
    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    #: The first word of each row, and the number of words.
    firsts: np.ndarray


def split_words(texts: pa.Array, separators: np.ndarray) -> Iterator[Words]:
    """Runs of bytes other than ``separators``, with A-Z hashed as a-z, about ``PIECE_BYTES`` at a time."""
    data, offsets = text_bytes(texts)
    for first, last in _pieces(offsets):
        piece, rows = data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        starts, ends = word_spans(piece, rows, separators)
        hashes = hash_spans(piece, starts, ends) if len(starts) else np.zeros(0, np.uint64)
        yield Words(first, piece, starts, ends, hashes, np.searchsorted(starts, rows))


def joined_hashes(words: list[np.ndarray]) -> np.ndarray:
    """One hash for each run of words, given as the hashes of all first words, all second words and so on."""
    found = words[0]
    for following in words[1:]:
        found = mix(found * np.uint64(_BASE) + following)
    return found


def shingle_hashes(hashes: np.ndarray, n_words: int) -> np.ndarray:
    """One hash for the ``n_words`` words from each position on, also across the ends of rows."""
    total = max(0, len(hashes) - n_words + 1)
    return joined_hashes([hashes[i : i + total] for i in range(n_words)])


def _hash_piece(data: np.ndarray, rows: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(rows) - 1, np.int64)
    starts, ends = word_spans(data, rows, _SPACES)
    return hash_spans(data, starts, ends, table), np.diff(np.searchsorted(starts, rows))


def word_spans(data: np.ndarray, rows: np.ndarray, separators: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the words of some bytes start and end; ``rows`` are the offsets at which texts start, and the end."""
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    inside = ~separators[data]
    new_row = np.zeros(len(data) + 1, dtype=bool)
    new_row[rows] = True
    before = np.empty(len(data), dtype=bool)
    before[0] = True
    np.logical_or(~inside[:-1], new_row[1:-1], out=before[1:])
    starts = np.flatnonzero(inside & before)
    after = np.empty(len(data), dtype=bool)
    after[-1] = True
    np.logical_or(~inside[1:], new_row[1:-1], out=after[:-1])
    return starts, np.flatnonzero(inside & after) + 1


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, table: np.ndarray = _FOLDED) -> np.ndarray:
    """The hashes of words given by their spans; the usual table reads A-Z as a-z."""
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(table[data] * powers(_BASE, len(data)), out=sums[1:])
    hashes = (sums[ends] - sums[starts]) * powers(pow(_BASE, -1, 2**64), len(data) + 1)[starts]
    return mix(hashes)


def slices(batches: Iterator[pa.RecordBatch], n_bytes: int, column: str = "text") -> Iterator[pa.RecordBatch]:
    """Batches cut to about ``n_bytes`` in a column of texts or bytes; a longer value stands alone."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        sizes, at = np.cumsum(sizes, dtype=np.int64), 0
        while at < batch.num_rows:
            done = sizes[at - 1] if at else 0
            end = max(at + 1, int(np.searchsorted(sizes, done + n_bytes, side="right")))
            yield batch.slice(at, end - at)
            at = end
