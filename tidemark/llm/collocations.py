"""Phrases whose words come together far more often than their parts suggest.

Phrases are counted one length after another. A phrase can only be common where both phrases of one
word less that it consists of are common, so tasks pass over all others with a bitmap of fixed size.

The counts are then kept as one stream sorted by the words from the first to the last. There every phrase
follows the phrases that it starts with, so that their counts are the ones read last. In the stream
sorted from the last word to the first, the same holds for the phrases that it ends with. Each stream
is cut into ranges, and a range begins with the counts that the ranges before it read last.

Words stand for themselves as 64-bit hashes of language and word. For ten million common words, two
of them share a hash with a chance of three in a million.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.key_filter import key_filter, may_hold
from tidemark.llm.staging import Staging
from tidemark.llm.words import Words, byte_set, joined_hashes, mix, shingle_hashes, slices, split_words

LONGEST = 4
LEAST_COUNT = 30
#: A phrase goes when a longer one holds it in at least this share of its places, in percent.
ABSORBED_PERCENT = 80
SCORE_UNIT = 2_000_000
NO_LANGUAGE = "und"
_BREAKS = byte_set(*b".,;:!?", *range(0x0A, 0x0E))
_SEPARATORS = _BREAKS | byte_set(0x20, 0x09)
_SLICE_BYTES = 16 << 20
#: Phrases whose counts a task adds up before it passes them on.
_HELD_PHRASES = 1 << 20
#: Places of phrases that a task gathers before it adds them to its counts, and counts that it passes on at once.
_GATHERED_PLACES = 1 << 18
_ROWS_AT_ONCE = 1 << 16
#: Stands in the places after a phrase's last word and comes before all words.
_NONE = -(2**63)
_COLUMNS = [f"w{i}" for i in range(1, LONGEST + 1)]


def _split(batch: pa.RecordBatch) -> Iterator[tuple[Words, np.ndarray, np.ndarray]]:
    """Words with their keys, and the number of the piece of text that each lies in."""
    names = batch.column("lang").dictionary_encode()
    seeds = np.array([xxhash.xxh64_intdigest(name.encode()) for name in names.dictionary.to_pylist()], dtype=np.uint64)
    seeds = seeds[names.indices.to_numpy()]
    for words in split_words(batch.column("text"), _SEPARATORS):
        counts = np.diff(words.firsts)
        rows = np.repeat(np.arange(len(counts)), counts)
        pieces = np.cumsum(_BREAKS[words.data], dtype=np.int64)[words.starts] + rows if len(rows) else rows
        yield words, mix(words.hashes ^ seeds[words.row + rows]), pieces


def _count_words(texts: DataFrame) -> DataFrame:
    """``lang, word, key, n`` for every word."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, _SLICE_BYTES):
            languages = batch.column("lang").to_pylist()
            for words, keys, _ in _split(batch):
                text = words.data.tobytes().lower()
                keys, at, counts = np.unique(keys, return_index=True, return_counts=True)
                spelt = [text[a:b] for a, b in zip(words.starts[at].tolist(), words.ends[at].tolist())]
                rows = words.row + np.searchsorted(words.firsts, at, side="right") - 1
                columns = [pa.array([languages[i] for i in rows], pa.string()), pa.array(spelt, pa.binary()).cast(pa.string())]
                yield pa.record_batch([*columns, pa.array(keys.view(np.int64)), pa.array(counts)], ["lang", "word", "key", "n"])

    found = texts.mapInArrow(run, "lang string, word string, key long, n long")
    return found.groupBy("lang", "word", "key").agg(F.sum("n").alias("n"))


def _phrase_counter(n_words: int, shorter: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """``mapInArrow`` body: ``key, w1.., n``, where a task names a phrase once for all its texts, as far as memory allows."""
    names = ["key", *_COLUMNS[:n_words], "n"]

    def rows(held: np.ndarray) -> Iterator[pa.RecordBatch]:
        for at in range(0, held.shape[1], _ROWS_AT_ONCE):
            yield pa.record_batch([pa.array(column[at : at + _ROWS_AT_ONCE].view(np.int64)) for column in held], names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        none = np.zeros((len(names), 0), np.uint64)
        held, gathered, places = none, [], 0
        for batch in slices(batches, _SLICE_BYTES):
            for _, keys, pieces in _split(batch):
                if len(keys) < n_words:
                    continue
                passes = may_hold(shorter, shingle_hashes(keys, n_words - 1))
                at = np.flatnonzero(passes[:-1] & passes[1:] & (pieces[: 1 - n_words] == pieces[n_words - 1 :]))
                phrases = [keys[at + i] for i in range(n_words)]
                gathered.append(_added_up(np.stack([joined_hashes(phrases), *phrases, np.ones(len(at), np.uint64)])))
                places += gathered[-1].shape[1]
                if places > _GATHERED_PLACES:
                    held, gathered, places = _added_up(np.concatenate([held, *gathered], axis=1)), [], 0
                if held.shape[1] > _HELD_PHRASES:
                    yield from rows(held)
                    held = none
        yield from rows(_added_up(np.concatenate([held, *gathered], axis=1)))

    return run


def _added_up(rows: np.ndarray) -> np.ndarray:
    """One column for each number in the first row, with the sum of the last row."""
    order = np.argsort(rows[0])
    keys = rows[0][order]
    firsts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])
    added = rows[:, order[firsts]]
    if len(firsts):
        added[-1] = np.add.reduceat(rows[-1][order], firsts)
    return added


def _count_phrases(texts: DataFrame, n_words: int, shorter: np.ndarray) -> DataFrame:
    """``key, w1.., n`` for phrases whose first and last ``n_words - 1`` words pass the filter."""
    names = ["key", *_COLUMNS[:n_words]]
    found = texts.mapInArrow(_phrase_counter(n_words, shorter), ", ".join(f"{name} long" for name in [*names, "n"]))
    return found.groupBy(*names).agg(F.sum("n").alias("n"))


def _common_phrases(texts: DataFrame, words: DataFrame, least: int, staging: Staging) -> DataFrame:
    """``size, w1..w4, n``: all phrases of up to four words that occur at least ``least`` times."""
    shorter = words.select("key", F.col("key").alias("w1"), "n")
    phrases = []
    for size in range(1, LONGEST + 1):
        if size > 1:
            counted = _count_phrases(texts, size, key_filter(shorter, "key"))
            shorter = staging.write(counted.where(F.col("n") >= least))
        rest = [F.lit(_NONE).alias(c) for c in _COLUMNS[size:]]
        phrases.append(shorter.select(F.lit(size).alias("size"), *_COLUMNS[:size], *rest, "n"))
    return staging.write(phrases[0].union(phrases[1]).union(phrases[2]).union(phrases[3]))


def _with_starts(phrases: DataFrame, order: list[str], name: str, staging: Staging) -> DataFrame:
    """Add the counts of the first one, two and three words in the given order of the words."""
    ranges = int(phrases.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    stream = staging.write(phrases.repartitionByRange(ranges, *order).withColumn("range", F.spark_partition_id()))
    sizes = range(1, LONGEST)
    ends = stream.groupBy("range").agg(*(F.max_by("n", F.when(F.col("size") == k, F.struct(*order))).alias(f"end{k}") for k in sizes))
    # One row for each range.
    earlier = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.select("range", *(F.last(f"end{k}", ignorenulls=True).over(earlier).alias(f"carried{k}") for k in sizes))
    so_far = Window.partitionBy("range").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    read = stream.select("*", *(F.last(F.when(F.col("size") == k, F.col("n")), ignorenulls=True).over(so_far).alias(f"read{k}") for k in sizes))
    counts = (F.when(F.col("size") > k, F.coalesce(f"read{k}", f"carried{k}")).alias(f"{name}{k}") for k in sizes)
    return read.join(F.broadcast(carried), "range").select(*phrases.columns, *counts)


def _from_end(i: int) -> Column:
    """The word that ``i`` words follow."""
    at = F.col("size") - i
    return F.when(at > 0, F.element_at(F.array(*_COLUMNS), F.greatest(at, F.lit(1)))).otherwise(_NONE)


def _exact(count: str) -> Column:
    """Sums and products of these don't overflow."""
    return F.col(count).cast("decimal(20,0)")


def _weakest_cut(size: int) -> Column:
    """The cut of a phrase with the lowest score, the first of equal ones: ``score, k, l, r``."""
    cuts = []
    for k in range(1, size):
        left, right = f"first{k}", f"last{size - k}"
        score = F.expr(f"(cast(n as decimal(20,0)) * {SCORE_UNIT}) div (cast({left} as decimal(20,0)) + cast({right} as decimal(20,0)))")
        cuts.append(F.struct(score.alias("score"), F.lit(k).alias("k"), F.col(left).alias("l"), F.col(right).alias("r")))
    return F.array_min(F.array(*cuts))


def _absorbed(phrases: DataFrame, percent: int) -> DataFrame:
    """``w1..w4`` of phrases that one with one more word holds in at least ``percent`` of their places.

    Longer phrases need no look: what they hold, a phrase with one more word holds at least as often.
    """
    parts = []
    for size in range(3, LONGEST + 1):
        longer, none = phrases.where(F.col("size") == size), [F.lit(_NONE)] * (LONGEST - size + 1)
        for count, words in ((f"first{size - 1}", _COLUMNS[: size - 1]), (f"last{size - 1}", _COLUMNS[1:size])):
            parts.append(longer.where(100 * _exact("n") >= percent * _exact(count)).select(*words, *none).toDF(*_COLUMNS))
    return parts[0].union(parts[1]).union(parts[2]).union(parts[3]).distinct()


def find_collocations(docs: DataFrame, top: int = 2000, least: int = LEAST_COUNT, absorbed_percent: int = ABSORBED_PERCENT) -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score``: the ``top`` phrases of every language in ``docs`` (``text, lang``).

    Texts are cut into pieces at punctuation and line ends, and those into words at spaces and tabs; A-Z are
    lower-cased. A phrase has two to four words of one piece and occurs ``a >= least`` times, overlaps
    included. Cut in two, its parts occur ``l`` and ``r`` times, and the cut scores ``2000000 a / (l + r)``; the
    weakest cut counts. Phrases that mostly stand within a longer one are left out. ``n`` counts all words of the
    language. Equal scores are ordered by ``a``, then by phrase. A null ``lang`` is ``und``, and a null text has no
    words. Repeated rows count each time. A table without such phrases gives no rows.
    """
    staging = Staging(docs.sparkSession, "collocations")
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit(NO_LANGUAGE)).alias("lang"), F.col("text").cast("string"))
    counted = staging.write(_count_words(texts))
    totals = counted.groupBy("lang").agg(F.sum("n").alias("total"))
    words = staging.write(counted.where(F.col("n") >= least))

    phrases = _common_phrases(texts, words, least, staging)
    phrases = _with_starts(phrases, _COLUMNS, "first", staging)
    turned = [f"v{i}" for i in range(1, LONGEST + 1)]
    phrases = phrases.select("*", *(_from_end(i).alias(name) for i, name in enumerate(turned)))
    phrases = staging.write(_with_starts(phrases, turned, "last", staging).drop(*turned))

    cut = F.when(F.col("size") == 2, _weakest_cut(2)).when(F.col("size") == 3, _weakest_cut(3)).otherwise(_weakest_cut(4))
    kept = phrases.where("size > 1").join(_absorbed(phrases, absorbed_percent).hint("merge"), _COLUMNS, "left_anti")
    kept = kept.select(*_COLUMNS, F.col("n").alias("a"), cut.alias("cut")).select(*_COLUMNS, "a", "cut.l", "cut.r", "cut.score")
    kept = kept.join(words.select("lang", F.col("key").alias("w1")), "w1")
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"))
    kept = staging.write(kept.withColumn("place", F.rank().over(best)).where(F.col("place") <= top).drop("place"))
    for i, column in enumerate(_COLUMNS):
        kept = kept.join(words.select(F.col("key").alias(column), F.col("word").alias(f"word{i}")), column, "left")
    kept = kept.withColumn("phrase", F.concat_ws(" ", *(f"word{i}" for i in range(LONGEST)))).join(totals, "lang")
    ranked = kept.withColumn("rank", F.row_number().over(best.orderBy(F.desc("score"), F.desc("a"), "phrase"))).where(F.col("rank") <= top)
    return ranked.select("lang", "rank", "phrase", "a", "l", "r", F.col("total").alias("n"), "score")
