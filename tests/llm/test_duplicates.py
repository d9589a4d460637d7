"""Exact copies, near copies and repeated passages against brute force."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tests.llm.conftest import rows
from tidemark.llm import exact, repeats, simhash
from tidemark.llm.components import connected_components
from tidemark.llm.staging import Staging


@pytest.mark.parametrize("options", [{}, {"bucket_bytes": 500}, {"key": "1"}], ids=["default", "many buckets", "one key for all"])
def test_exact_copies(docs, options):
    if "key" in options:
        options = {"key": F.expr(options["key"])}
    groups: dict[str, list[int]] = {}
    for doc_id, text, *_ in rows():
        groups.setdefault(text or "", []).append(doc_id)
    want = {(i, max(ids), len(ids), i == max(ids), hashlib.sha256(t.encode()).hexdigest()) for t, ids in groups.items() for i in ids}
    found = exact.exact_duplicates(docs, **options).collect()
    assert len(found) == len(rows()) and set(map(tuple, found)) == want


def test_directory_doubles_until_buckets_fit():
    directory = exact.build_directory(np.array([90, 5, 1, 1, 1, 1, 1, 1]), capacity=10)
    loads = np.bincount(np.repeat(directory.buckets, 8 >> directory.depth), weights=[90, 5, 1, 1, 1, 1, 1, 1])
    assert sorted(loads)[-1] == 90 and sorted(loads)[-2] <= 10


def _fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _components(prints: dict[int, int], bits: int = 4) -> dict[int, int]:
    found = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if found[b] < found[a] and (prints[a] ^ prints[b]).bit_count() <= bits:
                    found[a], changed = found[b], True
    return found


def test_near_copies(docs):
    prints = {doc_id: _fingerprint(text) for doc_id, text, *_ in rows()}
    want = {(i, format(prints[i], "016x"), c) for i, c in _components(prints).items()}
    assert {tuple(r) for r in simhash.near_duplicates(docs).collect()} == want


@pytest.mark.parametrize("crowded", [4096, 3], ids=["pairs", "midpoints"])
def test_close_fingerprints_are_connected(spark, monkeypatch, crowded):
    """Chains of fingerprints a few bits apart, compared in pairs and by midpoints."""
    monkeypatch.setattr(simhash, "CROWDED", crowded)
    rng, prints = np.random.default_rng(3), []
    for start in rng.integers(-(2**62), 2**62, 12):
        for _ in range(8):
            prints.append(int(start))
            for bit in rng.choice(63, rng.integers(1, 6), replace=False):
                start = int(start) ^ (1 << int(bit))
    prints = sorted(set(prints))
    staging = Staging(spark, "test")
    table = spark.createDataFrame([(p,) for p in prints], "fingerprint long").coalesce(1)
    found = connected_components(simhash.fingerprint_links(table, staging), staging)
    found = {p: p for p in prints} | {r["node"]: r["component"] for r in found.collect()}
    assert found == _components({p: p & (2**64 - 1) for p in prints})


def test_golay_keys_find_words_two_bits_apart():
    table, rng = simhash._error_patterns(), np.random.default_rng(1)
    words = rng.integers(0, 1 << 23, 500)
    other = words ^ (1 << rng.integers(0, 23, 500)) ^ (1 << rng.integers(0, 23, 500))
    (a, used_a), (b, used_b) = (simhash.near_codewords(w, table) for w in (words, other))
    assert all(set(x[u]) & set(y[v]) for x, u, y, v in zip(a, used_a, b, used_b))


@pytest.mark.parametrize("group", [2_000_000, 50])
def test_repeated_passages(docs, group):
    seen, want = set(), set()
    for doc_id, text, *_ in sorted(rows(), key=lambda r: r[0]):
        words, covered = (text or "").split(), set()
        for at in range(len(words) - 19):
            window = tuple(words[at : at + 20])
            covered |= set(range(at, at + 20)) if window in seen else set()
            seen.add(window)
        kept = " ".join(w for i, w in enumerate(words) if i not in covered)
        want.add((doc_id, len(words), len(covered), hashlib.sha256(kept.encode()).hexdigest(), kept))
    assert {tuple(r) for r in repeats.remove_repeats(docs, group_suffixes=group).collect()} == want


@pytest.mark.parametrize("operator", [exact.exact_duplicates, simhash.near_duplicates, repeats.remove_repeats])
def test_odd_and_empty_tables(odd, empty, operator):
    assert operator(odd).count() == odd.count()
    assert operator(empty).count() == 0
