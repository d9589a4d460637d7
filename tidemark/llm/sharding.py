"""Shards of nearly equal bytes from a k-d tree over properties of the texts.

The documents are split again and again along the property in which they are spread widest, at
the weighted median, until each leaf is one shard. Equal texts have equal properties and stay
together. Texts whose copies would fill much of a shard are placed first, each in the emptiest
shard, and the tree shares out the rest. Copies that exceed a shard are parted by ``doc_id``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.numbering import running_total
from tidemark.llm.staging import Staging

ROW_BYTES = 16
#: Texts that weigh more with all copies than this part of a shard are placed before the tree is built.
HEAVY_SHARE = 1 / 100
_PROPERTIES = ("n_bytes", "n_chars", "text_crc32")
_CELLS, _ROUNDS = 4096, 3


@dataclass
class Split:
    """Where to look for the limit that parts the shards ``first .. last-1``."""

    first: int
    last: int
    property: int
    low: float
    width: float
    #: Bytes still to be found below the limit.
    missing: float

    @property
    def middle(self) -> int:
        return (self.first + self.last) // 2


def _coordinate(name: str) -> Column:
    """The property, with a fraction taken from the text's hash so that few texts tie."""
    return F.col(name) + F.col("fraction")


def _widest(rows: DataFrame, nodes: dict[int, int], room: list[float]) -> list[Split]:
    """For every node, named by its first shard, the property in which its documents are spread widest."""
    extents = [f(_coordinate(p)) for p in _PROPERTIES for f in (F.min, F.max)]
    found = {r[0]: r[1:] for r in rows.groupBy("node").agg(F.sum("size"), *extents).collect()}
    whole = [max((r[i + 1] for r in found.values()), default=0) - min((r[i] for r in found.values()), default=0) for i in (1, 3, 5)]
    splits = []
    for first, (weight, *ends) in found.items():
        if nodes[first] - first < 2:
            continue
        spread = [(ends[2 * i + 1] - ends[2 * i]) / (whole[i] or 1) for i in range(len(_PROPERTIES))]
        widest = spread.index(max(spread))
        split = Split(first, nodes[first], widest, ends[2 * widest], ends[2 * widest + 1] - ends[2 * widest] + 1e-3, 0.0)
        total = sum(room[first : split.last]) or 1
        split.missing = weight * sum(room[first : split.middle]) / total
        splits.append(split)
    return splits


def _with_splits(rows: DataFrame, splits: list[Split]) -> DataFrame:
    """Rows with their node's split; there are fewer splits than shards."""
    table = rows.sparkSession.createDataFrame(
        [(s.first, s.middle, s.property, s.low, s.width) for s in splits], "node int, middle int, property int, low double, width double"
    )
    position = F.element_at(F.array(*map(_coordinate, _PROPERTIES)), F.col("property") + 1)
    return rows.join(F.broadcast(table), "node", "left").withColumn("position", position)


def _find_medians(rows: DataFrame, splits: list[Split]) -> None:
    """Narrow every split down to the cell that holds its weighted median."""
    for _ in range(_ROUNDS):
        cell = F.floor((F.col("position") - F.col("low")) / F.col("width") * _CELLS)
        cells = _with_splits(rows, splits).withColumn("cell", cell).where(F.col("cell").between(0, _CELLS - 1))
        weights: dict[int, list[tuple[int, int]]] = {}
        for node, at, size in cells.groupBy("node", "cell").agg(F.sum("size")).collect():
            weights.setdefault(node, []).append((at, size))
        for split in splits:
            at = 0
            for at, size in sorted(weights.get(split.first, [])):
                if size > split.missing:
                    break
                split.missing -= size
            split.low, split.width = split.low + split.width * at / _CELLS, split.width / _CELLS


def _place_heavy(heavy: list, n_shards: int, target: float) -> tuple[list[tuple], list[float]]:
    """The heaviest first, each to the emptiest shard; copies beyond half a shard go in several parts."""
    loads, placed, parts = [0.0] * n_shards, [], []
    for row in heavy:
        n_parts = int(row["size"] // (target / 2)) + 1 if row["size"] > target else 1
        parts += [(row["size"] / n_parts, row["text_hash"], part, n_parts) for part in range(n_parts)]
    for size, text_hash, part, n_parts in sorted(parts, reverse=True):
        shard = loads.index(min(loads))
        loads[shard] += size
        placed.append((text_hash, part, n_parts, shard))
    return placed, loads


def shard_by_bytes(docs: DataFrame, n_shards: int) -> DataFrame:
    """``doc_id, size, text_crc32, shard, slot`` for every row of ``doc_id, text``.

    ``size`` is the text's UTF-8 bytes plus 16 for the row; shards get nearly equal sums of it.
    ``slot`` numbers the rows of a shard from 0 without gaps. Equal texts share a shard unless
    their copies weigh more than one. A null text has no bytes and counts as the empty text. A null
    ``doc_id`` is placed like any other. An empty table gives no rows.
    """
    staging = Staging(docs.sparkSession, "sharding")
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select(F.col("doc_id").cast("long"), text.alias("text"))
    rows = staging.write(rows.select(
        "doc_id", (F.octet_length("text") + ROW_BYTES).cast("long").alias("size"), F.crc32("text").alias("text_crc32"),
        F.octet_length("text").alias("n_bytes"), F.char_length("text").alias("n_chars"), F.xxhash64("text").alias("text_hash"),
    ))
    rows = rows.withColumn("fraction", F.col("text_hash").bitwiseAND(0xFFFFF) / float(1 << 20))
    target = (rows.agg(F.sum("size")).first()[0] or 0) / n_shards
    heavy = rows.groupBy("text_hash").agg(F.sum("size").alias("size"))
    heavy = heavy.where(F.col("size") > target * HEAVY_SHARE).collect()
    placed, loads = _place_heavy(heavy, n_shards, target)
    room = [max(0.0, target - load) for load in loads]

    # At most n_shards / HEAVY_SHARE texts are heavy, so this side always fits a task.
    parts = docs.sparkSession.createDataFrame(placed, "heavy_hash long, part int, n_parts int, heavy_shard int")
    chosen = (F.col("text_hash") == F.col("heavy_hash")) & (F.pmod(F.xxhash64("doc_id"), F.col("n_parts")) == F.col("part"))
    rows = rows.join(F.broadcast(parts), chosen, "left")

    light = rows.where("heavy_shard is null").drop("heavy_hash", "part", "n_parts", "heavy_shard").withColumn("node", F.lit(0))
    nodes = {0: n_shards}
    while splits := _widest(light, nodes, room):
        _find_medians(light, splits)
        above = F.col("position") >= F.col("low")
        light = staging.write(
            _with_splits(light, splits).withColumn("node", F.when(above, F.col("middle")).otherwise(F.col("node")))
            .drop("middle", "property", "low", "width", "position")
        )
        nodes |= {s.middle: s.last for s in splits} | {s.first: s.middle for s in splits}
    columns = ["doc_id", "size", "text_crc32"]
    sharded = light.select(*columns, F.col("node").alias("shard")).union(
        rows.where("heavy_shard is not null").select(*columns, "heavy_shard")
    ).withColumn("one", F.lit(1))
    return running_total(sharded, "shard", "doc_id", "one", "slot").select("doc_id", "size", "text_crc32", "shard", "slot")
