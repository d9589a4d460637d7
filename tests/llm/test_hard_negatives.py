"""Hard negatives against all inner products."""

from __future__ import annotations

import math
import random

import pytest

from tests.conftest import data_dir
from tidemark.llm import hard_negatives, queries

SCHEMA = "id long, label int, vector array<double>, anchor boolean, score string"


def _brute(rows, n_positives=5, n_negatives=5, percent=80):
    table = []
    for row_id, label, vector, anchor in rows:
        if None not in (row_id, label, vector) and all(x is not None and math.isfinite(x) for x in vector):
            table.append((row_id, label, [math.floor(256 * x) for x in vector], anchor))
    found = []
    for anchor_id, label, vector, anchor in table:
        if not anchor:
            continue
        scored = sorted((-sum(x * y for x, y in zip(vector, v)), i, l) for i, l, v, _ in table if i != anchor_id)
        for positive, positive_id, _ in [s for s in scored if s[2] == label][:n_positives]:
            inside = [(s, i) for s, i, l in scored if l != label and 80 * -positive <= 100 * -s <= 100 * -positive]
            found += [(anchor_id, positive_id, rank, i, -positive, -s) for rank, (s, i) in enumerate(inside[:n_negatives], start=1)]
    return sorted(found)


def _table(spark, rows):
    return spark.createDataFrame([(*row, "clash") for row in rows], SCHEMA).repartition(3)


@pytest.mark.parametrize("block_rows, block_anchors", [(8192, 16_384), (40, 30)])
def test_negatives_equal_all_products(spark, monkeypatch, block_rows, block_anchors):
    """Made-up vectors around a few centres, with many equal ones, odd values and a crowded cell."""
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", block_rows)
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", block_anchors)
    rng = random.Random(7)
    centres = [[rng.gauss(0, 1) for _ in range(7)] for _ in range(6)]
    vectors = [[x + rng.gauss(0, 0.3) for x in rng.choice(centres)] for _ in range(400)] + [centres[0]] * 150
    rows = [(i, rng.randrange(4), v, i % 9 == 0) for i, v in enumerate(vectors)]
    odd = [None, [None] * 7, [math.nan] * 7, [math.inf] + [0.0] * 6, [0.0] * 7, [], [1.0, 2.0]]
    rows += [(1000 + i, 1, v, True) for i, v in enumerate(odd)] + [(2000, None, centres[1], True), (None, 1, centres[1], True), (2001, 9, centres[1], True)]
    assert sorted(map(tuple, hard_negatives.mine(_table(spark, [*rows, rows[3]])).collect())) == _brute(rows)


def test_few_rows(spark):
    assert hard_negatives.mine(_table(spark, [(1, 1, [1.0], True)]).limit(0)).count() == 0
    one = [(1, 1, [1.0], True), (2, 1, [1.0], False), (3, 2, [0.9], False)]
    assert hard_negatives.mine(_table(spark, one[:1])).count() == 0
    assert [tuple(r) for r in hard_negatives.mine(_table(spark, one)).collect()] == [(1, 2, 1, 3, 65536, 58880)]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_negatives_of_embeddings(spark, scale):
    folder = data_dir(scale)
    rows = []
    for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect():
        label = r.label if r.label is None or r.vec_id % 7 else (r.label + 1) % 10
        rows.append((r.vec_id, label, r.embedding, r.vec_id % 100 == 0))
    assert sorted(map(tuple, queries.hard_negatives_of_embeddings(spark, folder).collect())) == _brute(rows)
