"""Passages of a benchmark in documents, against a scan of every window at every word."""

from __future__ import annotations

import random
import re

import pytest

from tests.conftest import data_dir
from tidemark.llm import benchmark_overlap, queries

WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _words(text: str | None) -> list[bytes]:
    return WORD.findall((text or "").encode().lower())


def _brute(texts, items, n_words=10):
    """``(n_words, hit positions, item names)`` of every text."""
    windows: dict[tuple, set] = {}
    for name, text in items:
        words = _words(text)
        for i in range(max(1, len(words) - n_words + 1) if words else 0):
            windows.setdefault(tuple(words[i : i + n_words]), set()).add(name)
    lengths, results = {len(w) for w in windows}, []
    for text in texts:
        words, hit, names = _words(text), set(), set()
        for n in lengths:
            for i in range(len(words) - n + 1):
                if found := windows.get(tuple(words[i : i + n])):
                    hit |= {*range(i, i + n)}
                    names |= found - {None}
        results.append((len(words), sorted(hit), sorted(map(str, names))))
    return results


def _check(found, texts, items, n_words=10):
    want = sorted((i, *row) for i, row in enumerate(_brute(texts, items, n_words)))
    got = [(r.doc_id, r.n_words, [i for s in r.spans for i in range(s.first, s.end)], r.items) for r in found.collect()]
    assert sorted(got) == want
    assert all(r.n_hit == sum(s.end - s.first for s in r.spans) for r in found.collect())


@pytest.mark.parametrize("n_words", [1, 4, 10])
def test_passages_equal_a_full_scan(spark, n_words):
    """Made-up texts of few words, so that windows overlap, repeat and touch the ends of documents."""
    rng = random.Random(n_words)
    some = ["a", "b", "A", "c3", "é", "日本"]
    text = lambda most: "".join(rng.choice(some) + rng.choice([" ", ", ", "\n", "_"]) for _ in range(rng.randrange(most)))
    items = [(i % 25, text(14)) for i in range(30)] + [(None, "b b b"), (90, None), (91, " .,"), (92, "only here")]
    texts = [text(60) for _ in range(300)] + [None, "", "...", items[3][1], "x " * 3000 + items[4][1] + " y" * 3000]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string").repartition(3)
    table = spark.createDataFrame([(i, t, "clash") for i, t in items], "item_id long, text string, doc_id string")
    _check(benchmark_overlap.find_passages(docs, table, n_words), texts, items, n_words)


def test_odd_documents(spark, odd, empty):
    items = spark.createDataFrame([(1, "one"), (2, "two WORDS")], "item_id long, text string")
    found = benchmark_overlap.find_passages(odd, items).collect()
    assert len(found) == odd.count()
    assert sorted((r.doc_id or -1, r.n_hit, r.items) for r in found if r.n_hit) == [(-1, 1, ["1"]), (9, 1, ["1"]), (12, 2, ["2"])]
    assert benchmark_overlap.find_passages(empty, items).count() == 0
    assert benchmark_overlap.find_passages(odd, items.limit(0)).where("n_hit = 0 and size(items) = 0").count() == odd.count()


def test_contaminated_documents(spark):
    folder = data_dir("sf0.01")
    docs, items = (spark.read.parquet(f"{folder}/{t}.parquet").collect() for t in ("documents", "benchmark"))
    want = _brute([r.text for r in docs], [(r.item_id, r.text) for r in items])
    found = {r.doc_id: r for r in queries.contaminated_documents(spark, folder).collect()}
    assert len(found) == len(docs) and any(hit for _, hit, _ in want)
    for doc, (n_words, hit, names) in zip(docs, want):
        row = found[doc.doc_id]
        assert (row.n_words, row.n_hit, row.n_items, row.contaminated) == (n_words, len(hit), len(names), bool(hit))
