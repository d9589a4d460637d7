"""Passages of a benchmark in documents, by a prefix-filtered join of word windows.

A window is some consecutive words of a benchmark item. A document can only hold it where it holds
every shingle of it, so one shingle is enough to find all candidates: the rarest one in the
documents. Only the places of such shingles are joined with the windows. A place is dropped when the
window would pass an end of the document; the others are compared word by word.

Tasks pick out shingles with a bitmap of fixed size, so that the benchmark may be of any size.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.key_filter import key_filter, may_hold
from tidemark.llm.staging import Staging
from tidemark.llm.words import Words, byte_set, shingle_hashes, slices, split_words

WINDOW_WORDS = 10
SHINGLE_WORDS = 3
#: All ASCII characters but digits and letters.
_SEPARATORS = byte_set(*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80))
_NO_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_SLICE_BYTES = 8 << 20
_HITS = "array<struct<shingle: long, position: int, before: int, context: string>>"


def _words(text: F.Column) -> F.Column:
    lowered = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.filter(F.split(lowered, _NO_WORD), lambda word: word != "")


def _windows(items: DataFrame, n_words: int) -> DataFrame:
    """``item_id, words``: every run of ``n_words`` words; an item of fewer is one window, one of none has none."""
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - n_words + 1, F.lit(1)))
    items = items.select(F.col("item_id").cast("string"), _words(F.col("text").cast("string")).alias("words")).where(F.size("words") > 0)
    return items.select("item_id", F.explode(F.transform(starts, lambda i: F.slice("words", i, n_words))).alias("words"))


def _shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``window, shingle, offset`` for all shingles of windows given as texts."""
    for batch in batches:
        windows = batch.column("window").to_numpy()
        for words in split_words(batch.column("text"), _SEPARATORS):
            for row, (first, end) in enumerate(zip(words.firsts[:-1], words.firsts[1:]), start=words.row):
                found = shingle_hashes(words.hashes[first:end], min(SHINGLE_WORDS, end - first)).view(np.int64)
                columns = [pa.array(np.full(len(found), windows[row])), pa.array(found), pa.array(np.arange(len(found), dtype=np.int32))]
                yield pa.record_batch(columns, ["window", "shingle", "offset"])


def _found(words: Words, lengths: list[int], bits: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Where shingles of the given lengths pass the filter, and their hashes."""
    for n in lengths:
        hashes = shingle_hashes(words.hashes, n)
        at = np.flatnonzero(may_hold(bits, hashes))
        at = at[at + n <= words.firsts[np.searchsorted(words.firsts, at, side="right")]]
        yield at, hashes[at]


def _count(docs: DataFrame, lengths: list[int], bits: np.ndarray) -> DataFrame:
    """``shingle, n``: how often the documents hold the shingles that pass the filter."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, _SLICE_BYTES):
            found = [hashes for words in split_words(batch.column("text"), _SEPARATORS) for _, hashes in _found(words, lengths, bits)]
            hashes, counts = np.unique(np.concatenate([np.zeros(0, np.uint64), *found]), return_counts=True)
            yield pa.record_batch([pa.array(hashes.view(np.int64)), pa.array(counts)], ["shingle", "n"])

    return docs.select("text").mapInArrow(run, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))


def _mark(docs: DataFrame, lengths: list[int], bits: np.ndarray, n_words: int) -> DataFrame:
    """``doc_id, n_words, hits``: every document with the places of shingles that pass the filter.

    A hit carries the words around it, as many as a window that holds the shingle can reach.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, _SLICE_BYTES):
            counts, n_hits = np.zeros(batch.num_rows, np.int64), np.zeros(batch.num_rows, np.int64)
            columns: list[list] = [[], [], [], []]
            for words in split_words(batch.column("text"), _SEPARATORS):
                text = words.data.tobytes()
                counts[words.row : words.row + len(words.firsts) - 1] = np.diff(words.firsts)
                at, hashes = map(np.concatenate, zip(*_found(words, lengths, bits)))
                order = np.argsort(at, kind="stable")
                at, hashes = at[order], hashes[order]
                row = np.searchsorted(words.firsts, at, side="right") - 1
                np.add.at(n_hits, words.row + row, 1)
                first = np.maximum(words.firsts[row], at - n_words + 1)
                last = np.minimum(words.firsts[row + 1], at + n_words) - 1
                spans = zip(words.starts[first].tolist(), words.ends[last].tolist())
                found = hashes.view(np.int64), (at - words.firsts[row]).astype(np.int32), (at - first).astype(np.int32)
                for column, values in zip(columns, [*found, [text[a:b] for a, b in spans]]):
                    column.extend(values)
            arrays = [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.int32(), pa.binary()))]
            hits = pa.StructArray.from_arrays([*arrays[:3], arrays[3].cast(pa.string())], ["shingle", "position", "before", "context"])
            offsets = pa.array(np.append(0, np.cumsum(n_hits)).astype(np.int32))
            yield pa.record_batch([batch.column("doc_id"), pa.array(counts), pa.ListArray.from_arrays(offsets, hits)], ["doc_id", "n_words", "hits"])

    return docs.mapInArrow(run, f"doc_id long, n_words long, hits {_HITS}")


def _occurrences(marked: DataFrame, prefixes: DataFrame) -> DataFrame:
    """``row, window, first, end``: where documents hold windows, as positions of words."""
    places = marked.select("row", F.explode("hits").alias("hit")).select("row", "hit.*").withColumn("around", _words(F.col("context")))
    start = F.col("before") - F.col("offset")
    inside = (start >= 0) & (start + F.size("words") <= F.size("around"))
    same = F.when(inside, F.slice("around", start + 1, F.size("words")) == F.col("words"))
    first = F.col("position") - F.col("offset")
    return places.join(prefixes, "shingle").where(same).select("row", "window", first.alias("first"), (first + F.size("words")).alias("end"))


def _covered(occurrences: DataFrame) -> DataFrame:
    """``row, n_hit, spans``: the words inside any occurrence, as ranges that do not touch."""
    before = Window.partitionBy("row").orderBy("first", "end")
    reached = F.max("end").over(before.rowsBetween(Window.unboundedPreceding, -1))
    ranges = occurrences.select("row", "first", "end").distinct().withColumn("new", F.coalesce((F.col("first") > reached).cast("int"), F.lit(1)))
    ranges = ranges.withColumn("range", F.sum("new").over(before)).groupBy("row", "range").agg(F.min("first").alias("first"), F.max("end").alias("end"))
    return ranges.groupBy("row").agg(
        F.sum(F.col("end") - F.col("first")).alias("n_hit"), F.array_sort(F.collect_list(F.struct("first", "end"))).alias("spans")
    )


def find_passages(docs: DataFrame, items: DataFrame, n_words: int = WINDOW_WORDS) -> DataFrame:
    """``doc_id, n_words, n_hit, spans, items`` for every row of ``doc_id, text``.

    ``items`` has ``item_id, text``. Words are runs of digits, letters and non-ASCII characters, with A-Z read
    as a-z. A word of a document is hit when it lies in a place that equals ``n_words`` consecutive words
    of an item, or all words of a shorter one. ``spans`` are the ranges of hit words, ``items`` the
    identifiers, as sorted strings, of the items found. A null text has no words. Rows are judged one by one,
    repeated ones and those without ``doc_id`` too. An item without ``item_id`` hits words but is not named;
    items that repeat an ``item_id`` are named once. Without documents there are no rows, without items no hits.
    """
    staging = Staging(docs.sparkSession, "passages")
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    members = staging.write(_windows(items, n_words).distinct())
    windows = staging.write(members.select("words").distinct().withColumn("window", F.monotonically_increasing_id()))
    shingles = windows.select("window", F.concat_ws(" ", "words").alias("text")).mapInArrow(_shingles, "window long, shingle long, offset int")
    shingles = staging.write(shingles)
    lengths = sorted(r[0] for r in windows.select(F.least(F.size("words"), F.lit(SHINGLE_WORDS))).distinct().collect()) or [SHINGLE_WORDS]

    # A window with a shingle that no document holds is nowhere; of the others, the rarest shingle is looked up.
    counted = shingles.join(_count(docs, lengths, key_filter(shingles, "shingle")), "shingle", "left").withColumn("n", F.coalesce("n", F.lit(0)))
    rarest = counted.groupBy("window").agg(F.min(F.struct("n", "offset", "shingle")).alias("rarest")).where("rarest.n > 0")
    prefixes = staging.write(rarest.select("window", "rarest.offset", "rarest.shingle").join(windows, "window"))
    marked = _mark(docs, lengths, key_filter(prefixes, "shingle"), n_words).withColumn("row", F.monotonically_increasing_id())
    marked = staging.write(marked)

    occurrences = staging.write(_occurrences(marked, prefixes))
    named = members.join(windows, "words").select("window", "item_id")
    found = occurrences.select("row", "window").distinct().join(named, "window").groupBy("row").agg(F.array_sort(F.collect_set("item_id")).alias("items"))
    result = marked.drop("hits").join(_covered(occurrences), "row", "left").join(found, "row", "left")
    empty = F.array().cast("array<struct<first: int, end: int>>")
    return result.select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"), F.coalesce("spans", empty).alias("spans"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
    )
