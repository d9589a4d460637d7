"""Groups of identical texts, found with an extendible-hash index.

Texts are placed by the leading bits of a 64-bit key. A directory maps these bits to buckets
and doubles until every bucket fits a task. Each bucket, a range of keys, has one owner
task. It chains the texts that share a key and compares their bytes, so a collision of keys
never joins two texts. The finished index holds one entry for each distinct text and lies in
the folder that all executors share.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.staging import Staging

BUCKET_BYTES = 32 << 20
_ENTRY = "bucket int, key long, text binary, keep_id long, copies long"
_INDEX = "key long, text_sha256 string, keep_id long, group_size long"


class Directory:
    """Maps the leading ``depth`` bits of a key to a bucket."""

    def __init__(self) -> None:
        self.depth = 0
        self.buckets = np.zeros(1, np.int32)

    def double(self) -> None:
        """Look at one more bit; both halves still lead to the same buckets."""
        self.depth += 1
        self.buckets = np.repeat(self.buckets, 2)

    def split(self, bucket: int) -> None:
        """Give the upper half of a bucket's cells to a new bucket."""
        cells = np.flatnonzero(self.buckets == bucket)
        self.buckets[cells[len(cells) // 2 :]] = self.buckets.max() + 1

    def find(self, keys: np.ndarray) -> np.ndarray:
        if not self.depth:
            return np.zeros(len(keys), np.int32)
        return self.buckets[(keys.view(np.uint64) >> np.uint64(64 - self.depth)).astype(np.int64)]


def build_directory(cells: np.ndarray, capacity: int) -> Directory:
    """Double and split until every bucket holds at most ``capacity`` or is a single cell.

    ``cells`` has the bytes under each value of the finest leading bits.
    """
    finest = len(cells).bit_length() - 1
    directory = Directory()
    while True:
        sizes = cells.reshape(len(directory.buckets), -1).sum(axis=1)
        loads = np.bincount(directory.buckets, weights=sizes)
        width = np.bincount(directory.buckets)
        overfull = np.flatnonzero(loads > capacity)
        if (width[overfull] == 1).any() and directory.depth < finest:
            directory.double()
            continue
        overfull = overfull[width[overfull] > 1]
        if not len(overfull):
            return directory
        for bucket in overfull:
            directory.split(bucket)


def _directory(keys: DataFrame, capacity: int) -> Directory:
    """Of all distinct keys; about eight cells for each bucket reach the driver."""
    distinct = keys.groupBy("key").agg(F.max("n_bytes").alias("n_bytes"))
    total = keys.agg(F.sum("n_bytes")).first()[0] or 0
    bits = max(1, (total // capacity).bit_length() + 3)
    sizes = distinct.groupBy(F.shiftrightunsigned("key", 64 - bits).alias("cell")).agg(F.sum("n_bytes").alias("n"))
    cells, found = np.zeros(1 << bits, np.int64), sizes.toArrow()
    cells[found["cell"].to_numpy()] = found["n"].to_numpy()
    return build_directory(cells, capacity)


def _entries(directory: Directory):
    """One entry for the copies of a text within a batch, so that common texts leave a task few times."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: dict[tuple, list] = {}
            for doc_id, key, text in zip(*(c.to_pylist() for c in batch.columns)):
                entry = found.setdefault((key, text), [doc_id, 0])
                entry[1] += 1
                if entry[0] is None or doc_id is not None and doc_id > entry[0]:
                    entry[0] = doc_id
            keys = np.array([key for key, _ in found], dtype=np.int64)
            yield pa.record_batch(
                [
                    pa.array(directory.find(keys)), pa.array(keys), pa.array([text for _, text in found], pa.binary()),
                    pa.array([e[0] for e in found.values()], pa.int64()), pa.array([e[1] for e in found.values()], pa.int64()),
                ],
                ["bucket", "key", "text", "keep_id", "copies"],
            )

    return run


def _chains(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Reads a task's buckets sorted by key and writes one row for each distinct text of a key."""
    names = ["key", "text_sha256", "keep_id", "group_size"]
    types = [pa.int64(), pa.string(), pa.int64(), pa.int64()]

    def table(rows: list[tuple]) -> pa.RecordBatch:
        return pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 4, types)], names)

    last, chain = None, {}
    for batch in batches:
        done = []
        for _, key, text, keep_id, copies in zip(*(c.to_pylist() for c in batch.columns)):
            if key != last:
                done += [(last, *entry) for entry in chain.values()]
                last, chain = key, {}
            if known := chain.get(text):
                ids = [i for i in (known[1], keep_id) if i is not None]
                chain[text] = (known[0], max(ids, default=None), known[2] + copies)
            else:
                chain[text] = (hashlib.sha256(text).hexdigest(), keep_id, copies)
        yield table(done)
    yield table([(last, *entry) for entry in chain.values()])


def exact_duplicates(docs: DataFrame, bucket_bytes: int = BUCKET_BYTES, key: Column | None = None) -> DataFrame:
    """``doc_id, keep_id, group_size, kept, text_sha256`` for every row of ``doc_id, text``.

    Texts are equal when their bytes are; a null text counts as empty. Of equal texts the
    row with the greatest ``doc_id`` is kept. Rows that repeat this ``doc_id`` with the same text
    are all marked as kept; a null ``doc_id`` is kept only where all its copies have none.
    An empty table gives no rows. ``key`` places the texts (a long; by default their XXH64).
    """
    staging = Staging(docs.sparkSession, "exact")
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    texts = texts.select("doc_id", (F.xxhash64("text") if key is None else key).cast("long").alias("key"), "text")
    keys = staging.write(
        texts.select("doc_id", "key", F.octet_length("text").alias("n_bytes"), F.sha2("text", 256).alias("text_sha256"))
    )
    entries = texts.withColumn("text", F.col("text").cast("binary")).mapInArrow(
        _entries(_directory(keys, bucket_bytes)), _ENTRY
    )
    index = staging.write(
        entries.repartition("bucket").sortWithinPartitions("bucket", "key").mapInArrow(_chains, _INDEX)
    )
    return keys.join(index, ["key", "text_sha256"]).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )
