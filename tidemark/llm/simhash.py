"""Near-duplicate texts by SimHash fingerprints that differ in few bits.

Fingerprints are compared only where they share a key. A fingerprint is cut into three
segments of at most 23 bits. The binary Golay code covers all 23-bit words: each is within
three bits of one codeword, and words up to two bits apart share a codeword among those
that lie within four bits of them. So the indices of the one or six codewords near a
segment find every segment at most two bits away. With at most four differing bits, either
one segment is equal and another is at most two bits away, or every segment is at most two
bits away. The keys hold these two cases and no others, in 33 and 36 bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, permutations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.components import connected_components
from tidemark.llm.staging import Staging

MAX_BITS = 4
#: The generator x^11 + x^9 + x^7 + x^6 + x^5 + x + 1 of the binary Golay code.
GOLAY_GENERATOR = 0b101011100011
_SEGMENTS = ((0, 22), (22, 21), (43, 21))
#: Keys shared by more fingerprints than this are settled by midpoints, not by comparing pairs.
CROWDED = 4096
_SMALL = 8


def fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """``doc_id, fingerprint`` (a long holding 64 bits) for every row of ``doc_id, text``.

    A-Z are lower-cased. A bit is set when over half of the shingles' XXH64 (seed 42) set
    it; repeated shingles count each time. A text of fewer words is one shingle. A text
    without words, or a null text, has the fingerprint zero.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [_fingerprint(t.as_py(), shingle_words) for t in batch.column("text").cast(pa.binary())]
            yield pa.record_batch([batch.column("doc_id"), pa.array(prints, pa.int64())], ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, fingerprint long"
    )


def _fingerprint(text: bytes | None, shingle_words: int) -> int:
    joined = b" ".join((text or b"").lower().split())
    if not joined:
        return 0
    gaps = np.flatnonzero(np.frombuffer(joined, np.uint8) == 0x20)
    starts, ends = np.append(0, gaps + 1), np.append(gaps, len(joined))
    last = min(shingle_words, len(starts)) - 1
    digest = xxhash.xxh64_intdigest
    counts, total, step = np.zeros(64, np.int64), len(starts) - last, 1 << 16
    for at in range(0, total, step):
        spans = zip(starts[at : min(at + step, total)].tolist(), ends[at + last : at + last + step].tolist())
        hashes = np.array([digest(joined[a:b], 42) for a, b in spans], dtype="<u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    bits = np.packbits(2 * counts > total, bitorder="little")
    return int(bits.view("<i8")[0])


def _syndrome(words: np.ndarray) -> np.ndarray:
    """The remainder of 23-bit polynomials divided by the generator."""
    rest = words.astype(np.int64)
    for bit in range(22, 10, -1):
        rest = np.where((rest >> bit) & 1, rest ^ (GOLAY_GENERATOR << (bit - 11)), rest)
    return rest


def _error_patterns() -> tuple[np.ndarray, np.ndarray]:
    """For each syndrome, the errors of up to four bits that lead to a near codeword, and their number."""
    patterns, counts = np.zeros((2048, 6), np.int64), np.zeros(2048, np.int64)
    for weight in range(5):
        errors = np.array([sum(1 << i for i in c) for c in combinations(range(23), weight)], dtype=np.int64)
        for error, syndrome in zip(errors.tolist(), _syndrome(errors).tolist()):
            if weight < 4 or counts[syndrome] and patterns[syndrome, 0].item().bit_count() == 3:
                patterns[syndrome, counts[syndrome]] = error
                counts[syndrome] += 1
    return patterns, counts


def near_codewords(words: np.ndarray, table: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Indices of the codewords near each 23-bit word (six columns), and which columns are in use."""
    patterns, counts = table
    syndromes = _syndrome(words)
    return (words[:, None] ^ patterns[syndromes]) >> 11, np.arange(6) < counts[syndromes][:, None]


def search_keys(prints: np.ndarray, table: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Keys of the fingerprints, and the row that each key belongs to."""
    bits = prints.view(np.uint64)
    parts = [((bits >> np.uint64(at)) & np.uint64((1 << n) - 1)).astype(np.int64) for at, n in _SEGMENTS]
    near, used = zip(*(near_codewords(p, table) for p in parts))
    rows = np.arange(len(prints))
    keys, owners = [], []
    for case, (i, j) in enumerate(permutations(range(3), 2), start=1):
        key = (np.int64(case) << 40) | (parts[i][:, None] << 12) | near[j]
        keys.append(key[used[j]])
        owners.append(np.broadcast_to(rows[:, None], key.shape)[used[j]])
    key = (near[0][:, :, None, None] << 24) | (near[1][:, None, :, None] << 12) | near[2][:, None, None, :]
    kept = used[0][:, :, None, None] & used[1][:, None, :, None] & used[2][:, None, None, :]
    keys.append(key[kept])
    owners.append(np.broadcast_to(rows[:, None, None, None], key.shape)[kept])
    return np.concatenate(keys), np.concatenate(owners)


def _with_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    table = _error_patterns()
    for batch in batches:
        prints = batch.column(0).to_numpy(zero_copy_only=False)
        for at in range(0, len(prints), 2000):
            keys, owners = search_keys(prints[at : at + 2000], table)
            yield pa.record_batch([pa.array(keys), pa.array(prints[at : at + 2000][owners])], ["key", "print"])


def _near(prints: np.ndarray, other: np.ndarray | np.int64, max_bits: int) -> np.ndarray:
    return np.bitwise_count((prints ^ other).view(np.uint64)) <= max_bits


def _spanning_links(prints: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Fewer links than fingerprints, which connect all that near pairs connect."""
    rest = prints
    while len(rest):
        reached, rest = rest[:1], rest[1:]
        while len(reached) and len(rest):
            at, reached = reached[0], reached[1:]
            near = _near(rest, at, max_bits)
            if near.any():
                found, rest = rest[near], rest[~near]
                yield np.full(len(found), at), found
                reached = np.concatenate([reached, found])


def _links_of_runs(keys: np.ndarray, prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between fingerprints within each run of equal keys."""
    edges = np.flatnonzero(np.diff(keys)) + 1
    starts, ends = np.append(0, edges), np.append(edges, len(keys))
    lengths = ends - starts
    left, right = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    small = np.repeat(lengths <= _SMALL, lengths)
    few_keys, few = keys[small], prints[small]
    for shift in range(1, _SMALL):
        a, b = few[:-shift], few[shift:]
        linked = (few_keys[:-shift] == few_keys[shift:]) & _near(a, b, max_bits)
        left.append(a[linked])
        right.append(b[linked])
    for run in np.flatnonzero(lengths > _SMALL):
        for a, b in _spanning_links(prints[starts[run] : ends[run]], max_bits):
            left.append(a)
            right.append(b)
    return np.concatenate(left), np.concatenate(right)


def _link_batch(left: np.ndarray, right: np.ndarray, crowded: bool) -> pa.RecordBatch:
    pairs = np.unique(np.stack([np.minimum(left, right), np.maximum(left, right)], axis=1), axis=0)
    flags = pa.array(np.full(len(pairs), crowded))
    return pa.record_batch([pa.array(pairs[:, 0].copy()), pa.array(pairs[:, 1].copy()), flags], ["a", "b", "crowded"])


def _links(max_bits: int):
    """Reads ``key, print`` sorted by key; a row marked ``crowded`` is a fingerprint of a crowded key."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, prints, crowded = np.zeros(0, np.int64), np.zeros(0, np.int64), None
        for batch in batches:
            keys = np.concatenate([keys, batch.column(0).to_numpy(zero_copy_only=False)])
            prints = np.concatenate([prints, batch.column(1).to_numpy(zero_copy_only=False)])
            if crowded is not None:
                more = int(np.searchsorted(keys, crowded, side="right"))
                yield _link_batch(prints[:more], prints[:more], True)
                keys, prints = keys[more:], prints[more:]
            if not len(keys):
                continue
            crowded, last = None, int(np.searchsorted(keys, keys[-1]))
            yield _link_batch(*_links_of_runs(keys[:last], prints[:last], max_bits), False)
            keys, prints = keys[last:], prints[last:]
            if len(keys) > CROWDED:
                crowded = keys[0]
                yield _link_batch(prints, prints, True)
                keys, prints = keys[:0], prints[:0]
        yield _link_batch(*_links_of_runs(keys, prints, max_bits), False)

    return run


def _midpoints(max_bits: int):
    """Every 64-bit word within half of the distance, for each fingerprint."""
    masks = [sum(1 << i for i in c) for n in range(max_bits // 2 + 1) for c in combinations(range(64), n)]
    masks = np.array(masks, dtype=np.uint64).view(np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                prints = batch.column(0).slice(at, 500).to_numpy(zero_copy_only=False)
                points = (prints[:, None] ^ masks).ravel()
                yield pa.record_batch([pa.array(points), pa.array(np.repeat(prints, len(masks)))], ["key", "print"])

    return run


def _stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Reads ``key, print`` sorted by key and links each fingerprint with the first of its key."""
    key = first = None
    for batch in batches:
        keys, prints = (batch.column(i).to_numpy(zero_copy_only=False) for i in range(2))
        if not len(keys):
            continue
        starts = np.append(0, np.flatnonzero(np.diff(keys)) + 1)
        heads = prints[starts]
        if keys[0] == key:
            heads[0] = first
        spread = np.repeat(heads, np.diff(np.append(starts, len(keys))))
        key, first = keys[-1], spread[-1]
        apart = spread != prints
        yield _link_batch(spread[apart], prints[apart], False)


def fingerprint_links(prints: DataFrame, staging: Staging, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``a, b`` that connect all distinct fingerprints at most ``max_bits`` bits apart.

    Near pairs are connected directly or through others, so that a group of many close
    fingerprints needs few links. Where more than ``CROWDED`` fingerprints share a key,
    each names all words within half of ``max_bits``: two fingerprints are near exactly when
    they name a common word, and the work grows with the number of fingerprints only.
    """
    if max_bits not in (0, 2, 4):
        raise ValueError("max_bits must be 0, 2 or 4")
    found = staging.write(
        prints.select("fingerprint").distinct().mapInArrow(_with_keys, "key long, print long")
        .repartition("key").sortWithinPartitions("key").mapInArrow(_links(max_bits), "a long, b long, crowded boolean")
        .distinct()
    )
    links, crowded = found.where("not crowded").select("a", "b"), found.where("crowded").select("a")
    if crowded.isEmpty():
        return links
    stars = (
        crowded.mapInArrow(_midpoints(max_bits), "key long, print long")
        .repartition("key").sortWithinPartitions("key").mapInArrow(_stars, "a long, b long, crowded boolean")
    )
    return links.union(stars.select("a", "b"))


def near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row of ``doc_id, text``.

    Documents are linked when their fingerprints differ in at most ``max_bits`` bits.
    ``component_id`` is the least ``doc_id`` that links lead to, the row's own included.
    ``fingerprint`` is written as 16 hexadecimal digits. Rows that repeat a ``doc_id`` are
    answered each; a null ``doc_id`` never names a component unless all its members lack one.
    An empty table gives no rows.
    """
    staging = Staging(docs.sparkSession, "simhash")
    prints = staging.write(fingerprints(docs, shingle_words))
    classes = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    components = connected_components(fingerprint_links(prints, staging, max_bits), staging)
    classes = classes.join(components, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component")
    )
    least = classes.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = classes.join(least, "component").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )
