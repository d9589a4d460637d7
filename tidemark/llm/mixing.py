"""A mix of sources with given shares, drawn in fixed-length blocks of words.

The words of each source are packed into blocks. The mix is a row of output shards; each draws
from a multinomial how many of its slots every source fills. A source's slots, counted over all
shards, run through its blocks in a pseudorandom order, a new one for each pass, so that every
block is taken about equally often. Draws never exceed what is left of a source's share.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.numbering import running_total
from tidemark.llm.staging import Staging
from tidemark.llm.words import mix

BLOCK_WORDS = 64
SHARD_SLOTS = 1 << 16
MOST_PASSES = 3
WORD = r"[^\x20\x09-\x0D]+"


def shares(sizes: list[int], weights: list[float], most_passes: int = MOST_PASSES) -> list[float]:
    """Split the sum of ``sizes`` by weight; no share exceeds ``most_passes`` times its size."""
    targets, left, open_ = [0.0] * len(sizes), float(sum(sizes)), [*range(len(sizes))]
    while open_:
        total = sum(weights[i] for i in open_)
        full = [i for i in open_ if left * weights[i] / total > most_passes * sizes[i]]
        if not full:
            for i in open_:
                targets[i] = left * weights[i] / total
            break
        for i in full:
            targets[i] = float(most_passes * sizes[i])
        left -= sum(targets[i] for i in full)
        open_ = [i for i in open_ if i not in full]
    return targets


def draw_shards(slots: np.ndarray, shard_slots: int, seed: int) -> np.ndarray:
    """How many slots of each shard go to each source; all columns add up to ``slots``."""
    rng, left, drawn = np.random.default_rng(seed), slots.astype(np.int64), []
    while left.sum():
        size, counts = min(shard_slots, int(left.sum())), np.zeros_like(left)
        while (missing := size - int(counts.sum())) > 0:
            rest = left - counts
            counts += rest if missing == rest.sum() else np.minimum(rng.multinomial(missing, rest / rest.sum()), rest)
        drawn.append(counts)
        left = left - counts
    return np.array(drawn, dtype=np.int64).reshape(len(drawn), len(slots))


def permute(index: np.ndarray, size: int, key: int) -> np.ndarray:
    """A pseudorandom permutation of ``0 .. size-1``, applied to ``index``.

    A Feistel network permutes the next power of four; values outside are sent on until they fall inside.
    """
    half = np.uint64(max(1, ((size - 1).bit_length() + 1) // 2))
    low = np.uint64((1 << int(half)) - 1)
    values, todo = index.astype(np.uint64), np.arange(len(index))
    while len(todo):
        left, right = values[todo] >> half, values[todo] & low
        for turn in range(4):
            left, right = right, left ^ (mix(right + np.uint64((key * 4 + turn) % 2**32 << 32)) & low)
        values[todo] = left << half | right
        todo = todo[values[todo] >= size]
    return values.astype(np.int64)


def _fill_slots(blocks: list[int], seed: int):
    """Each slot of a shard with its source and block."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, counts, firsts in zip(*(c.to_pylist() for c in batch.columns)):
                found = []
                for source, (count, first) in enumerate(zip(counts, firsts)):
                    index = np.arange(first, first + count)
                    for lap in np.unique(index // max(blocks[source], 1)).tolist():
                        inside = index[index // blocks[source] == lap] % blocks[source]
                        key = int(mix(np.array([seed * 1_000_003 + source * 64 + lap], np.uint64))[0]) % 2**30
                        found.append((source, permute(inside, blocks[source], key)))
                sources = np.repeat([s for s, _ in found], [len(b) for _, b in found]).astype(np.int64)
                places = permute(np.arange(len(sources)), len(sources), seed + shard)
                columns = np.full(len(sources), shard), places, sources, np.concatenate([b for _, b in found])
                yield pa.record_batch([*map(pa.array, columns)], ["shard", "slot", "source_no", "block"])

    return run


def mix_sources(docs: DataFrame, weights: tuple[float, ...], block_words: int = BLOCK_WORDS, seed: int = 11) -> tuple[DataFrame, DataFrame]:
    """The documents' part in the mix, and the pieces that it is made of, from ``doc_id, text, source``.

    The mix has as many words as the documents. Sources, in the order of their names and null last,
    have the given weights in turn; none gives more than three times its words, and what it can't
    give goes to the others.

    The first table has ``row, doc_id, size, source_size, target, taken`` for every row: its words,
    its source's words and share, and how many words the mix takes from it, repeats counted.
    The second has ``row, doc_id, first, last, times`` for each run of words within a block that is
    taken at least once. Texts without words, null ones included, have size zero and no
    piece. The same rows give the same mix. One row per source reaches the driver. An empty
    table gives no rows.
    """
    staging = Staging(docs.sparkSession, "mixing")
    n_words = F.coalesce(F.regexp_count(F.col("text").cast("string"), F.lit(WORD)), F.lit(0)).cast("long")
    sizes = staging.write(
        docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), F.col("source").cast("string"), n_words.alias("size"))
    )
    sources = sizes.groupBy("source").agg(F.sum("size").alias("size")).orderBy(F.asc_nulls_last("source")).collect()
    totals = [row["size"] for row in sources]
    targets = shares(totals, [weights[i % len(weights)] for i in range(len(totals))])
    blocks = [-(-total // block_words) for total in totals]
    slots = [round(target * n / total) if total else 0 for target, n, total in zip(targets, blocks, totals)]
    named = docs.sparkSession.createDataFrame(
        [(i, row["source"], row["size"], targets[i]) for i, row in enumerate(sources)],
        "source_no int, name string, source_size long, target double",
    )
    rows = sizes.join(named, F.col("source").eqNullSafe(F.col("name"))).drop("name", "source")

    drawn = draw_shards(np.array(slots, dtype=np.int64), SHARD_SLOTS, seed)
    firsts = np.cumsum(drawn, axis=0) - drawn
    shards = docs.sparkSession.createDataFrame(
        [(i, c.tolist(), f.tolist()) for i, (c, f) in enumerate(zip(drawn, firsts))], "shard int, counts array<long>, firsts array<long>"
    ).repartition(max(1, len(drawn)), "shard")
    filled = shards.mapInArrow(_fill_slots(blocks, seed), "shard long, slot long, source_no long, block long")
    times = filled.groupBy("source_no", "block").agg(F.count("*").alias("times"))

    placed = running_total(rows.where("size > 0"), "source_no", "doc_id", "size", "at")
    spans = placed.withColumn("block", F.explode(F.expr(f"sequence(at div {block_words}, (at + size - 1) div {block_words})")))
    # Both sides grow with the documents, which the planner cannot see.
    pieces = spans.join(times.hint("merge"), ["source_no", "block"]).select(
        "row", "doc_id",
        F.greatest(F.lit(0), F.col("block") * block_words - F.col("at")).alias("first"),
        F.least("size", (F.col("block") + 1) * block_words - F.col("at")).alias("last"),
        "times",
    )
    pieces = staging.write(pieces)
    taken = pieces.groupBy("row").agg(F.sum((F.col("last") - F.col("first")) * F.col("times")).alias("taken"))
    parts = rows.join(taken, "row", "left").select(
        "row", "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken")
    )
    return parts, pieces


def mixed_texts(docs: DataFrame, weights: tuple[float, ...], block_words: int = BLOCK_WORDS) -> DataFrame:
    """The mix as documents: the columns of ``docs``, with the words that each pass takes as ``text``.

    A document that is taken twice appears twice. A text taken whole stays as it was; otherwise its words are joined
    by one space. ``doc_id`` must be unique; ``n_chars``, where present, follows the new text.
    """
    _, pieces = mix_sources(docs, weights, block_words)
    runs = pieces.groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("first", "last", "times"))).alias("_runs"))
    columns = docs.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, texts = [], []
            for i, (text, spans) in enumerate(zip(batch.column("text"), batch.column("_runs"))):
                text, spans = text.as_py(), spans.as_py()
                words = text.encode().split()
                for lap in range(max(s["times"] for s in spans)):
                    kept = [w for s in spans if s["times"] > lap for w in words[s["first"] : s["last"]]]
                    rows.append(i)
                    texts.append(text if len(kept) == len(words) else b" ".join(kept).decode())
            taken = batch.take(pa.array(rows, pa.int64()))
            new = {"text": pa.array(texts, pa.string()), "n_chars": pa.array(map(len, texts), pa.int64())}
            yield pa.record_batch([new.get(c, taken.column(c)) for c in columns], columns)

    kinds = [(f.name, "bigint" if f.name == "n_chars" else f.dataType.simpleString()) for f in docs.schema]
    return docs.join(runs, "doc_id").mapInArrow(run, ", ".join(f"`{name}` {kind}" for name, kind in kinds))
