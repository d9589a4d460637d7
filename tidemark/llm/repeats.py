"""Passages that a corpus repeats, found with prefix-partitioned suffix trees.

Every word of every text starts a suffix. Suffixes are dealt into groups by their first
words; a common prefix is lengthened until its group fits a task. A group's task builds the
part of the suffix tree below its prefixes down to the depth of a window: the suffixes that
meet in one internal node at that depth repeat the same passage. All but the earliest of them
are then removed. The path to a node is held as a 64-bit hash of its words, so that a suffix
takes a few bytes.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.words import mix, powers, slices, word_hashes

WINDOW_WORDS = 20
GROUP_SUFFIXES = 2_000_000
_BATCH_BYTES = 8 << 20
_WORD_BASE = 0x2545F4914F6CDD1D
_SUFFIXES = "group int, bucket int, codes binary, ids binary, versions binary, counts binary, starts binary"
_NAMES = ["group", "bucket", "codes", "ids", "versions", "counts", "starts"]
_NO_ID = -(2**63)


class _Suffixes:
    """The suffixes of a batch of texts that are at least one window long."""

    def __init__(self, texts: pa.Array, window: int):
        words, n_words = word_hashes(texts)
        first = np.cumsum(n_words) - n_words
        lengths = np.maximum(n_words - window + 1, 0)
        self.rows = np.repeat(np.arange(len(n_words)), lengths)
        self.starts = np.arange(len(self.rows)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        self._at = first[self.rows] + self.starts
        self._sums = np.zeros(len(words) + 1, np.uint64)
        np.cumsum(words * powers(_WORD_BASE, len(words)), out=self._sums[1:])
        self._scale = powers(pow(_WORD_BASE, -1, 2**64), len(words) + 1)[self._at]

    def prefix(self, n_words: int) -> np.ndarray:
        """Hashes of the first words of every suffix."""
        return mix((self._sums[self._at + n_words] - self._sums[self._at]) * self._scale)

    def paths(self, lengths: tuple[int, ...], bits: int) -> np.ndarray:
        """One digit of ``bits`` bits for each prefix length, the shortest first."""
        path = np.zeros(len(self.rows), np.int64)
        for length in lengths:
            path = (path << bits) | (self.prefix(length) >> np.uint64(64 - bits)).astype(np.int64)
        return path


def _prefix_lengths(window: int) -> tuple[int, ...]:
    return tuple(max(1, math.ceil(window / n)) for n in (8, 4, 2, 1))


def _count_paths(window: int, bits: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, _BATCH_BYTES):
            paths = _Suffixes(batch.column("text"), window).paths(_prefix_lengths(window), bits)
            found, counts = np.unique(paths, return_counts=True)
            yield pa.record_batch([pa.array(found), pa.array(counts)], ["path", "n"])

    return run


def group_prefixes(counts: np.ndarray, bits: int, capacity: int) -> np.ndarray:
    """The group of each path of four digits.

    A prefix whose suffixes exceed ``capacity`` is lengthened by a digit; prefixes beside
    each other share a group while they fit.
    """
    groups, last, load = np.zeros(len(counts), np.int32), 0, 0

    def place(first: int, size: int) -> None:
        nonlocal last, load
        total = int(counts[first : first + size].sum())
        if total > capacity and size > 1:
            for part in range(first, first + size, size >> bits):
                place(part, size >> bits)
            return
        if load and load + total > capacity:
            last, load = last + 1, 0
        groups[first : first + size] = last
        load += total

    place(0, len(counts))
    return groups


def _planes(values: np.ndarray) -> bytes:
    """Differences of neighbours, byte by byte, which compress well for rising numbers."""
    steps = np.diff(values, prepend=values.dtype.type(0))
    return np.ascontiguousarray(steps.view(np.uint8).reshape(-1, values.itemsize).T).tobytes()


def _unplanes(data: bytes, dtype: type) -> np.ndarray:
    size = np.dtype(dtype).itemsize
    steps = np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(size, -1).T).view(dtype).ravel()
    return np.cumsum(steps, dtype=dtype)


def _pack(group: int, bucket: int, codes: np.ndarray, ids: np.ndarray, versions: np.ndarray, starts: np.ndarray) -> tuple:
    """One row for many suffixes; those of a document stand together."""
    edge = np.flatnonzero((np.diff(ids) != 0) | (np.diff(versions) != 0)) + 1
    heads = np.append(0, edge)
    counts = np.diff(np.append(heads, len(ids))).astype(np.int32)
    return (
        group, bucket, codes.tobytes(), _planes(ids[heads]), versions[heads].astype(np.int32).tobytes(),
        _planes(counts), _planes(starts.astype(np.int32)),
    )


def _unpack(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    parts = []
    for _, _, codes, ids, versions, counts, starts in zip(*(table.column(n).to_pylist() for n in _NAMES)):
        counts = _unplanes(counts, np.int32)
        ids, versions = np.repeat(_unplanes(ids, np.int64), counts), np.repeat(np.frombuffer(versions, np.int32), counts)
        parts.append((np.frombuffer(codes, np.uint64), ids, versions, _unplanes(starts, np.int32)))
    return tuple(np.concatenate(column) for column in zip(*parts))


def _rows(rows: list[tuple]) -> pa.RecordBatch:
    types = [pa.int32(), pa.int32(), *[pa.binary()] * 5]
    columns = zip(*rows) if rows else [[]] * 7
    return pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], _NAMES)


def _later(codes: np.ndarray, ids: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Of the leaves below each deep node: which come after the earliest, and which are the earliest."""
    order = np.argsort(codes, kind="stable")
    sorted_codes = codes[order]
    heads = np.append(0, np.flatnonzero(sorted_codes[1:] != sorted_codes[:-1]) + 1)
    leaves = np.diff(np.append(heads, len(codes)))
    sorted_ids, sorted_starts = ids[order], starts[order]
    least_id = np.repeat(np.minimum.reduceat(sorted_ids, heads), leaves)
    same = sorted_ids == least_id
    least_start = np.repeat(np.minimum.reduceat(np.where(same, sorted_starts, np.iinfo(np.int32).max), heads), leaves)
    later = np.empty(len(codes), dtype=bool)
    later[order] = ~same | (sorted_starts > least_start)
    return later, ~later


def _by_bucket(group_of_bucket: np.ndarray, ids: np.ndarray, versions: np.ndarray, starts: np.ndarray) -> Iterator[tuple]:
    """Removed windows, packed by bucket of documents."""
    buckets = (mix(ids.view(np.uint64)) % np.uint64(len(group_of_bucket))).astype(np.int64)
    order = np.lexsort((starts, versions, ids, buckets))
    heads = np.append(0, np.flatnonzero(np.diff(buckets[order])) + 1) if len(ids) else []
    for part in np.split(order, heads[1:]) if len(ids) else []:
        bucket = int(buckets[part[0]])
        yield _pack(int(group_of_bucket[bucket]), bucket, np.zeros(0, np.uint64), ids[part], versions[part], starts[part])


def _deal(window: int, bits: int, groups: np.ndarray):
    """Suffixes by group; of those that a batch repeats, only the earliest, and the others as removed."""
    n_groups = int(groups.max()) + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, _BATCH_BYTES):
            batch = batch.sort_by("doc_id")
            found = _Suffixes(batch.column("text"), window)
            if not len(found.rows):
                continue
            ids = batch.column("doc_id").to_numpy()[found.rows]
            versions = batch.column("version").to_numpy()[found.rows]
            starts, codes = found.starts.astype(np.int32), found.prefix(window)
            later, first = _later(codes, ids, starts)
            rows = list(_by_bucket(np.arange(n_groups), ids[later], versions[later], starts[later]))
            group = groups[found.paths(_prefix_lengths(window), bits)[first]]
            order = np.argsort(group, kind="stable")
            kept, labels = np.flatnonzero(first)[order], group[order]
            heads = np.append(0, np.flatnonzero(np.diff(labels)) + 1)
            for label, part in zip(labels[heads].tolist(), np.split(kept, heads[1:])):
                rows.append(_pack(label, -1, codes[part], ids[part], versions[part], starts[part]))
            yield _rows(rows)

    return run


def _subtree(n_groups: int):
    """The deep nodes of one group: every leaf after the earliest is removed."""

    def run(table: pa.Table) -> pa.Table:
        settled = pc.greater_equal(table.column("bucket"), 0)
        done, suffixes = table.filter(settled), table.filter(pc.invert(settled))
        rows = []
        if suffixes.num_rows:
            codes, ids, versions, starts = _unpack(suffixes)
            later, _ = _later(codes, ids, starts)
            rows = list(_by_bucket(np.arange(n_groups), ids[later], versions[later], starts[later]))
        return pa.concat_tables([done.select(_NAMES).combine_chunks(), pa.Table.from_batches([_rows(rows)])])

    return run


def _by_document(table: pa.Table) -> pa.Table:
    """One row for each document of a bucket, with the starts of all its removed windows."""
    _, ids, versions, starts = _unpack(table)
    order = np.lexsort((starts, versions, ids))
    ids, versions, starts = ids[order], versions[order], starts[order]
    heads = np.append(0, np.flatnonzero((np.diff(ids) != 0) | (np.diff(versions) != 0)) + 1)
    offsets = pa.array(np.append(heads, len(ids)), pa.int32())
    return pa.table(
        {"doc_id": ids[heads], "version": versions[heads], "starts": pa.ListArray.from_arrays(offsets, pa.array(starts))}
    )


def repeated_windows(texts: DataFrame, window: int, group_suffixes: int) -> DataFrame:
    """``doc_id, version, starts``: the windows of each text that start earlier elsewhere."""
    n_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = max(4, math.ceil((math.log2(n_bytes / 6 / group_suffixes + 1) + 4) / 4))
    counts = np.zeros(1 << 4 * bits, np.int64)
    found = texts.select("text").mapInArrow(_count_paths(window, bits), "path long, n long")
    found = found.groupBy("path").agg(F.sum("n").alias("n")).toArrow()
    counts[found["path"].to_numpy()] = found["n"].to_numpy()
    groups = group_prefixes(counts, bits, group_suffixes)
    removed = (
        texts.mapInArrow(_deal(window, bits, groups), _SUFFIXES)
        .groupBy("group").applyInArrow(_subtree(int(groups.max()) + 1), _SUFFIXES)
    )
    return removed.groupBy("bucket").applyInArrow(_by_document, "doc_id long, version int, starts array<int>")


def _cut(window: int, keep_text: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, starts in zip(batch.column("text").cast(pa.binary()).to_pylist(), batch.column("starts").to_pylist()):
                words = (text or b"").split()
                n_words = len(words)
                if starts:
                    covered = np.zeros(n_words + 1, np.int64)
                    np.add.at(covered, starts, 1)
                    np.subtract.at(covered, np.array(starts) + window, 1)
                    words = [words[i] for i in np.flatnonzero(np.cumsum(covered[:-1]) == 0).tolist()]
                kept = b" ".join(words)
                rows.append((n_words, n_words - len(words), hashlib.sha256(kept).hexdigest(), kept if keep_text else None))
            n_words, n_removed, digests, kept = zip(*rows) if rows else ([],) * 4
            yield pa.record_batch(
                [
                    batch.column("doc_id"), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()),
                    pa.array(digests, pa.string()), pa.array(kept, pa.binary()).cast(pa.string()),
                ],
                ["doc_id", "n_words", "n_removed", "kept_sha256", "kept_text"],
            )

    return run


def remove_repeats(
    docs: DataFrame, window: int = WINDOW_WORDS, keep_text: bool = True, group_suffixes: int = GROUP_SUFFIXES
) -> DataFrame:
    """``doc_id, n_words, n_removed, kept_sha256, kept_text`` for every row of ``doc_id, text``.

    A word is removed when a window of ``window`` words covers it whose words also start
    earlier: in a smaller ``doc_id``, or earlier in the same document. Windows are judged on
    the texts as given. ``kept_text`` has the other words, joined by one space; it is null
    without ``keep_text``. A null or shorter text loses nothing. A null ``doc_id`` counts as
    smaller than any other. Rows that repeat a ``doc_id`` count as one document, in which two
    windows with the same start are equally early. An empty table gives no rows.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    texts = texts.withColumn("version", F.xxhash64("text").bitwiseAND(0xFFFF).cast("int"))
    known = texts.withColumn("doc_id", F.coalesce("doc_id", F.lit(_NO_ID)))
    found = repeated_windows(known, window, group_suffixes).withColumn(
        "doc_id", F.when(F.col("doc_id") != _NO_ID, F.col("doc_id"))
    )
    same = texts["doc_id"].eqNullSafe(found["doc_id"]) & (texts["version"] == found["version"])
    return texts.join(found, same, "left").select(texts["doc_id"], "text", "starts").mapInArrow(
        _cut(window, keep_text), "doc_id long, n_words long, n_removed long, kept_sha256 string, kept_text string"
    )
