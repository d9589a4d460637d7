"""Collocations against counts of every phrase in plain Python."""

from __future__ import annotations

import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from tests.conftest import data_dir
from tidemark.llm import collocations, queries


def _brute(docs, top, least, percent):
    counts: dict[str, Counter] = {}
    for lang, text in docs:
        found = counts.setdefault("und" if lang is None else lang, Counter())
        for piece in re.split(rb"[.,;:!?\x0A-\x0D]", (text or "").encode().lower()):
            words = re.findall(rb"[^\x20\x09]+", piece)
            found.update(tuple(words[i : i + n]) for n in range(1, 5) for i in range(len(words) - n + 1))
    rows = []
    for lang, found in counts.items():
        total, common = sum(c for p, c in found.items() if len(p) == 1), {p: c for p, c in found.items() if c >= least}
        absorbed = set()
        for phrase, count in common.items():
            parts = {phrase[i : i + n] for n in range(2, len(phrase)) for i in range(len(phrase) - n + 1)}
            absorbed |= {p for p in parts if 100 * count >= percent * common[p]}
        scored = []
        for phrase, a in common.items():
            if len(phrase) > 1 and phrase not in absorbed:
                cuts = [(found[phrase[:k]], found[phrase[k:]]) for k in range(1, len(phrase))]
                score, _, left, right = min((2_000_000 * a // (x + y), k, x, y) for k, (x, y) in enumerate(cuts))
                scored.append((-score, -a, b" ".join(phrase), left, right))
        best = enumerate(sorted(scored)[:top], start=1)
        rows += [(lang, rank, phrase.decode(), -a, left, right, total, -score) for rank, (score, a, phrase, left, right) in best]
    return sorted(rows)


@pytest.mark.parametrize("top, least, percent", [(2000, 3, 80), (7, 2, 60), (50, 1, 100)])
def test_collocations_equal_counts_of_all_phrases(spark, top, least, percent):
    """Made-up texts of few words, with ties, repeated rows, a long text and texts without words."""
    rng = random.Random(least)
    some = ["a", "b", "A", "c", "é", "日本", "new york", "new york city hall", "-", "\x85"]
    text = lambda most: "".join(rng.choice(some) + rng.choice([" ", " ", " ", "\t", ". ", "\n", ""]) for _ in range(rng.randrange(most)))
    docs = [(rng.choice(["en", "de", "und", None]), text(40)) for _ in range(150)]
    docs += [docs[0], docs[0], ("en", None), (None, ""), ("fr", " .,"), ("de", text(3000)), ("", "a a a a a a")]
    table = spark.createDataFrame([(lang, t, 1, "x") for lang, t in docs], "lang string, text string, n long, key string").repartition(4)
    found = collocations.find_collocations(table, top, least, percent)
    assert sorted(map(tuple, found.collect())) == _brute(docs, top, least, percent)


def test_no_phrases(empty, odd):
    assert collocations.find_collocations(empty).count() == 0
    assert collocations.find_collocations(odd, least=10**6).count() == 0


def test_phrases_of_documents(spark):
    folder = data_dir("sf0.01")
    docs = [(r.lang, r.text) for r in spark.read.parquet(f"{folder}/documents.parquet").collect()]
    assert sorted(map(tuple, queries.phrases_by_language(spark, folder).collect())) == _brute(docs, 2000, 30, 80)


def test_a_task_passes_on_a_phrase_once():
    everything = np.full(1 << 20, 2**64 - 1, np.uint64)
    batches = [pa.record_batch({"lang": ["en"] * 2, "text": ["one two three", "two three. one two"]})] * 5
    counted = pa.Table.from_batches(collocations._phrase_counter(2, everything)(iter(batches))).column("n").to_pylist()
    assert sorted(counted) == [10, 10]


def test_counting_holds_little_more_than_its_counts():
    """On made-up texts of random words, where nearly every phrase is new."""
    everything, rng = np.full(1 << 20, 2**64 - 1, np.uint64), random.Random(5)
    texts = pa.array([" ".join(f"{rng.getrandbits(20):x}" for _ in range(10_000)) for _ in range(250)])
    batch = pa.record_batch({"lang": pa.array(["en"] * len(texts)), "text": texts})
    tracemalloc.start()
    try:
        counted = sum(pc.sum(rows.column("n")).as_py() for rows in collocations._phrase_counter(4, everything)(iter([batch])))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert counted == len(texts) * 9_997
    assert peak < 300 << 20
