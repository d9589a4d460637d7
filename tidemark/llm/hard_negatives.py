"""Hard negatives: rows of another label that score nearly as high as an anchor's best rows of its own.

The search is exact and uses an inverted multi-index. Each half of the vectors has a codebook, and the two
nearest codes of a row name its cell. No row of a cell scores higher with an anchor than the sum of two
bounds, one for each half: the score of the code plus the anchor's length times the code's radius. A heap
visits an anchor's cells from the highest sum down and stops as soon as no window of scores that is asked for
can gain a row.

Every search runs twice. The first visits few cells and learns what the answers score at least; the second
visits all cells that can still hold an answer. Neighbouring cells form blocks of a bounded number of rows, a
crowded cell several, and a block is scored with all anchors that visit it at once.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.staging import Staging

#: A component x counts as the whole number floor(256 x).
SCALE = 256
#: The codebooks are fitted on so many rows at most, chosen by a hash of their identifier.
SAMPLE_ROWS = 20_000
BLOCK_ROWS = 8192
BLOCK_ANCHORS = 16_384
#: Greater components could make scores inexact.
_MOST = 1 << 17
_LOWEST, _HIGHEST = -(2**62), 2**62
_AT_ONCE = 256
_WINDOWS = "array<struct<id: long, low: long, high: long>>"


@dataclass
class Index:
    """Codebooks of the two halves with their radii, and the blocks that hold each cell's rows."""

    codes: list[np.ndarray]
    radii: list[np.ndarray]
    #: For each cell: the first of its blocks, the number of blocks and of rows.
    blocks: dict[tuple[int, int], tuple[int, int, int]]

    def cells(self, anchor: np.ndarray) -> Iterator[tuple[float, tuple[int, int]]]:
        """The filled cells with their bounds for an anchor, from the highest bound down."""
        bounds, order = [], []
        for half, codes, radii in zip(_halves(anchor[None, :]), self.codes, self.radii):
            bound = codes @ half[0] + np.linalg.norm(half) * radii
            order.append(np.argsort(-bound))
            bounds.append(bound[order[-1]])
        heap, seen = [(-bounds[0][0] - bounds[1][0], 0, 0)], {(0, 0)}
        while heap:
            bound, i, j = heapq.heappop(heap)
            cell = int(order[0][i]), int(order[1][j])
            if cell in self.blocks:
                yield -bound, cell
            for at in ((i + 1, j), (i, j + 1)):
                if at not in seen and at[0] < len(bounds[0]) and at[1] < len(bounds[1]):
                    seen.add(at)
                    heapq.heappush(heap, (-bounds[0][at[0]] - bounds[1][at[1]], *at))


def _halves(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    middle = (vectors.shape[1] + 1) // 2
    return vectors[:, :middle], vectors[:, middle:]


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows of a matrix; short ones end in zeros."""
    lengths = np.diff(column.offsets.to_numpy())
    matrix = np.zeros((len(column), width))
    matrix[np.arange(width) < lengths[:, None]] = column.flatten().to_numpy()
    return matrix


def _distances(vectors: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Squared distances, up to a term that is the same for all codes."""
    return (codes**2).sum(axis=1) - 2 * vectors @ codes.T


def _codebook(sample: np.ndarray, n_codes: int, rounds: int = 8) -> np.ndarray:
    """Lloyd's algorithm from codes spread over the sample; a single zero code without a sample."""
    if not len(sample):
        return np.zeros((1, sample.shape[1]))
    codes = sample[np.linspace(0, len(sample) - 1, min(n_codes, len(sample))).astype(int)].copy()
    for _ in range(rounds):
        nearest = _distances(sample, codes).argmin(axis=1)
        for i in np.unique(nearest):
            codes[i] = sample[nearest == i].mean(axis=0)
    return codes


def _assigned(rows: DataFrame, codes: list[np.ndarray], width: int) -> DataFrame:
    """Rows with the nearest code of each half and their distance from it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for half, book in zip(_halves(_matrix(batch.column("vector"), width)), codes):
                nearest = _distances(half, book).argmin(axis=1)
                found += [pa.array(nearest.astype(np.int32)), pa.array(np.linalg.norm(half - book[nearest], axis=1))]
            yield pa.record_batch([*batch.columns, *found], [*batch.schema.names, "code0", "distance0", "code1", "distance1"])

    schema = "id long, label long, anchor boolean, vector array<long>, code0 int, distance0 double, code1 int, distance1 double"
    return rows.mapInArrow(run, schema)


def _build(rows: DataFrame, staging: Staging) -> tuple[DataFrame, Index, int]:
    """All rows with their ``block``, the index and the length of the vectors."""
    n_rows, width = rows.agg(F.count("*"), F.max(F.size("vector"))).first()
    width = width or 1
    sample = rows.select("vector").orderBy(F.xxhash64("id"), "id").limit(SAMPLE_ROWS).toArrow().column("vector").combine_chunks()
    # About as many cells as rows in a cell.
    n_codes = min(256, max(2, round(n_rows**0.25)))
    codes = [_codebook(half, n_codes) for half in _halves(_matrix(sample, width))]
    rows = staging.write(_assigned(rows, codes, width))

    radii = [np.zeros(len(book)) for book in codes]
    for i in range(2):
        for code, radius in rows.groupBy(f"code{i}").agg(F.max(f"distance{i}")).collect():
            radii[i][code] = radius * (1 + 1e-9) + 1e-6
    blocks, block, filled = {}, 0, 0
    for i, j, n in sorted(rows.groupBy("code0", "code1").count().collect()):
        if filled and filled + n > BLOCK_ROWS:
            block, filled = block + 1, 0
        parts = -(-n // BLOCK_ROWS)
        blocks[i, j] = block, parts, n
        block, filled = (block + parts, 0) if parts > 1 else (block, filled + n)
    # At most 65,536 cells.
    table = staging.spark.createDataFrame([(*cell, *at[:2]) for cell, at in blocks.items()], "code0 int, code1 int, first int, parts int")
    part = F.pmod(F.xxhash64("id"), F.col("parts")).cast("int")
    placed = rows.join(F.broadcast(table), ["code0", "code1"]).select("id", "label", "anchor", "vector", (F.col("first") + part).alias("block"))
    return staging.write(placed), Index(codes, radii, blocks), width


def _visits(anchors: DataFrame, index: Index, width: int, first_rows: int | None) -> DataFrame:
    """Anchors with each ``block`` that they visit; with ``first_rows``, only until so many rows are seen."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, blocks = [], []
            for row, (anchor, windows) in enumerate(zip(_matrix(batch.column("vector"), width), batch.column("windows").to_pylist())):
                least, visited, seen = min(w["low"] for w in windows), set(), 0
                for bound, cell in index.cells(anchor):
                    if bound < least or (first_rows is not None and seen >= first_rows):
                        break
                    block, parts, n = index.blocks[cell]
                    visited |= {*range(block, block + parts)}
                    seen += n
                rows += [row] * len(visited)
                blocks += sorted(visited)
            taken = batch.take(pa.array(rows, pa.int64()))
            yield pa.record_batch([*taken.columns, pa.array(blocks, pa.int32())], [*taken.schema.names, "block"])

    return anchors.mapInArrow(run, f"id long, label long, vector array<long>, windows {_WINDOWS}, part int, block int")


def _score(anchors: pa.Table, rows: pa.Table, width: int, top: int, same_label: bool) -> Iterator[tuple[np.ndarray, ...]]:
    """The best rows of a block in every window: anchors, windows, rows and scores."""
    rows = rows.sort_by("id")
    ids, labels = rows.column("id").to_numpy(), rows.column("label").to_numpy()
    vectors = _matrix(rows.column("vector").combine_chunks(), width).T
    # Scores and identifiers as one number, so that of equal scores the smaller identifier comes first.
    places = np.arange(len(ids))[::-1]
    for start in range(0, anchors.num_rows, _AT_ONCE):
        some = anchors.slice(start, _AT_ONCE)
        own, own_label = some.column("id").to_numpy(), some.column("label").to_numpy()
        scores = (_matrix(some.column("vector").combine_chunks(), width) @ vectors).astype(np.int64)
        fits = (labels == own_label[:, None]) == same_label
        fits &= ids != own[:, None]
        ranks = np.where(fits, scores * len(ids) + places, _LOWEST)
        windows = some.column("windows").to_pylist()
        for k in range(max(map(len, windows))):
            with_window = np.array([i for i, w in enumerate(windows) if len(w) > k])
            window, low, high = (np.array([windows[i][k][name] for i in with_window]) for name in ("id", "low", "high"))
            score = scores[with_window]
            inside = np.where((score >= low[:, None]) & (score <= high[:, None]), ranks[with_window], _LOWEST)
            best = np.argpartition(-inside, min(top, len(ids)) - 1, axis=1)[:, :top]
            at, column = np.nonzero(np.take_along_axis(inside, best, axis=1) > _LOWEST)
            row = best[at, column]
            yield own[with_window[at]], window[at], ids[row], score[at, row]


def _best(visits: DataFrame, rows: DataFrame, n_parts: int, width: int, top: int, same_label: bool) -> DataFrame:
    """``anchor, window, rank, id, score``: the ``top`` rows of every window among the visited blocks."""

    def run(anchors: pa.Table, block: pa.Table) -> pa.Table:
        found = [(np.zeros(0, np.int64),) * 4]
        if anchors.num_rows and block.num_rows:
            found += _score(anchors, block, width, top, same_label)
        return pa.table([pa.array(np.concatenate(c)) for c in zip(*found)], ["anchor", "window", "id", "score"])

    copies = rows.select("id", "label", "vector", "block", F.explode(F.sequence(F.lit(0), F.lit(n_parts - 1))).alias("part"))
    pairs = visits.groupBy("block", "part").cogroup(copies.groupBy("block", "part"))
    order = Window.partitionBy("anchor", "window").orderBy(F.desc("score"), "id")
    found = pairs.applyInArrow(run, "anchor long, window long, id long, score long")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)


def _search(anchors: DataFrame, rows: DataFrame, index: Index, width: int, top: int, same_label: bool, staging: Staging) -> DataFrame:
    """The ``top`` rows of every window of scores: ``anchor, window, rank, id, score``."""
    n_parts = -(-anchors.count() // BLOCK_ANCHORS) or 1
    anchors = anchors.withColumn("part", F.pmod(F.xxhash64("id"), F.lit(n_parts)).cast("int"))
    first = _best(_visits(anchors, index, width, 50 * top), rows, n_parts, width, top, same_label)
    # A window that is full already needs no rows below its last one.
    reached = staging.write(first.where(F.col("rank") == top).select("anchor", F.struct("window", "score").alias("full")))
    reached = reached.groupBy("anchor").agg(F.map_from_entries(F.collect_list("full")).alias("full"))
    raised = F.transform("windows", lambda w: F.struct(
        w["id"].alias("id"), F.greatest(w["low"], F.try_element_at("full", w["id"])).alias("low"), w["high"].alias("high")
    ))
    anchors = anchors.join(reached, F.col("id") == F.col("anchor"), "left").withColumn("windows", raised).drop("anchor", "full")
    anchors = anchors.select("id", "label", "vector", "windows", "part")
    return staging.write(_best(_visits(anchors, index, width, None), rows, n_parts, width, top, same_label))


def _cleaned(rows: DataFrame) -> DataFrame:
    """Rows that can take part, once for each ``id``, with whole numbers for components."""
    values = F.col("vector").cast("array<double>")
    finite = F.forall(values, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    anchor = F.coalesce("anchor", F.lit(False)).alias("anchor")
    rows = rows.select(F.col("id").cast("long"), F.col("label").cast("long"), anchor, values.alias("vector"))
    rows = rows.where(F.col("id").isNotNull() & F.col("label").isNotNull() & finite)
    whole = F.transform("vector", lambda x: F.floor(x * SCALE))
    rows = rows.withColumn("vector", F.when(F.forall(whole, lambda x: F.abs(x) <= _MOST), whole).otherwise(
        F.raise_error(F.lit(f"a vector has a component beyond {_MOST // SCALE}"))
    ))
    return rows.groupBy("id").agg(F.min(F.struct("label", "anchor", "vector")).alias("row")).select("id", "row.*")


def mine(rows: DataFrame, n_positives: int = 5, n_negatives: int = 5, least_percent: int = 80) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``, over ``id, label, vector, anchor``.

    A score is the inner product of two vectors after every component x became floor(256 x). An anchor's
    positives are its ``n_positives`` best other rows of the same label. Each of them gets the ``n_negatives`` best
    rows of other labels that score at most as high as it and at least ``least_percent`` of that. Of equal scores the
    smaller ``id`` comes first. Rows take no part when ``id``, ``label``, ``vector`` or a component is null or not
    finite. Of rows that repeat an ``id``, the least counts. Shorter vectors end in zeros. A component beyond 512 is
    an error. Without anchors or negatives there are no rows.
    """
    staging = Staging(rows.sparkSession, "negatives")
    rows, index, width = _build(staging.write(_cleaned(rows)), staging)
    anchors = rows.where("anchor").select("id", "label", "vector")
    everything = F.array(F.struct(F.lit(0).alias("id"), F.lit(_LOWEST).alias("low"), F.lit(_HIGHEST).alias("high")))
    positives = _search(anchors.withColumn("windows", everything.cast(_WINDOWS)), rows, index, width, n_positives, True, staging)

    low = F.expr(f"(score * {least_percent} + 99) div 100")
    window = F.struct(F.col("id"), low.alias("low"), F.col("score").alias("high"))
    windows = positives.where("score >= 0").groupBy(F.col("anchor").alias("id")).agg(F.collect_list(window).alias("windows"))
    negatives = _search(anchors.join(windows, "id"), rows, index, width, n_negatives, False, staging)
    scores = positives.select("anchor", F.col("id").alias("window"), F.col("score").alias("positive_score"))
    return negatives.join(scores, ["anchor", "window"]).select(
        F.col("anchor").alias("anchor_id"), F.col("window").alias("positive_id"), "rank", F.col("id").alias("negative_id"),
        "positive_score", F.col("score").alias("negative_score"),
    )
