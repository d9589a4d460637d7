"""Mixing, sharding and the whole pipeline."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from tests.conftest import data_dir
from tests.llm.conftest import rows
from tidemark.llm import mixing, sharding


def test_shares_stop_at_three_times_the_size():
    assert mixing.shares([10, 100, 100], [5, 2, 1]) == pytest.approx([30, 120, 60])
    assert mixing.shares([], []) == [] and mixing.shares([0, 0], [5, 2]) == [0, 0]


def test_permutation():
    for size in (1, 2, 5, 1000):
        assert sorted(mixing.permute(np.arange(size), size, 9)) == [*range(size)]


def test_mix(docs, odd, empty):
    found = mixing.mix_sources(docs, (5, 2, 1), block_words=8)[0].collect()
    assert len(found) == len(rows())
    sizes = {i: len((t or "").split()) for i, t, *_ in rows()}
    assert all(r["size"] == sizes[r.doc_id] and r.taken <= 3 * r["size"] for r in found)
    taken, targets = Counter(), {}
    for r in found:
        taken[r.source_size] += r.taken
        targets[r.source_size] = r.target
    assert sum(targets.values()) == pytest.approx(sum(sizes.values()))
    assert all(abs(taken[s] - target) <= 8 for s, target in targets.items())
    assert sorted(map(tuple, mixing.mix_sources(docs, (5, 2, 1), block_words=8)[0].drop("row").collect())) == sorted(tuple(r)[1:] for r in found)
    texts = mixing.mixed_texts(docs, (5, 2, 1), block_words=8)
    assert texts.columns == docs.columns and sum(len(r.text.split()) for r in texts.collect()) == sum(taken.values())
    assert mixing.mix_sources(odd, (5, 2, 1))[0].count() == odd.count()
    assert mixing.mix_sources(empty, (5, 2, 1))[0].count() == 0


def test_shards(spark, odd, empty):
    """Many small texts, one of which has copies that weigh more than a shard."""
    table = spark.createDataFrame([(i, "same" * 9 if i % 3 == 0 else f"text {i} " * (i % 13)) for i in range(3000)], "doc_id long, text string")
    found = sharding.shard_by_bytes(table, 7).toPandas()
    sizes = found.groupby("shard")["size"].sum()
    assert len(sizes) == 7 and sizes.max() < 1.1 * sizes.mean() and sizes.min() > 0.9 * sizes.mean()
    assert all(sorted(slots) == [*range(len(slots))] for _, slots in found.groupby("shard")["slot"])
    apart = found[found["size"] != 52].groupby("text_crc32")["shard"].nunique()
    assert apart.max() == 1
    assert sharding.shard_by_bytes(odd, 3).count() == odd.count()
    assert sharding.shard_by_bytes(empty, 3).count() == 0


def test_pipeline(spark):
    encoded = corpus_pipeline.run(spark, data_dir("sf0.001"))
    assert encoded.columns == ["doc_id", "ids"] and encoded.where("size(ids) = 0").count() == 0 < encoded.count()


def test_pipeline_stages_on_odd_rows(spark, empty):
    """Invented documents: copies, repeated rows, a shared identifier and rows without one."""
    texts = [" ".join(f"{name}{i * j % 89}" for i in range(60)) for j, name in enumerate(("river", "stone", "cloud", "grass"), 1)]
    found = [(1, texts[0]), (2, texts[0]), (2, texts[0]), (3, texts[1]), (3, texts[2]), (None, texts[3]), (None, texts[3]), (None, texts[1]), (4, None), (5, "")]
    docs = spark.createDataFrame([(i, t, "s", 7) for i, t in found], "doc_id long, text string, source string, _count long")
    folder = data_dir("sf0.001")

    def pairs(table):
        assert table.columns == docs.columns
        return sorted(((r.doc_id, r.text) for r in table.collect()), key=str)

    once = [(2, texts[0]), (3, texts[1]), (3, texts[2]), (None, texts[3])]
    alone = corpus_pipeline.drop_exact_copies(spark, docs, folder)
    assert pairs(alone) == sorted([*once, (5, "")], key=str)
    near = corpus_pipeline.drop_near_copies(spark, alone, folder)
    assert pairs(near) == pairs(alone)
    mixed = corpus_pipeline.mix_by_source(spark, near, folder)
    assert pairs(mixed) == sorted(once, key=str)
    assert corpus_pipeline.encode(spark, mixed, folder).count() == len(once)

    good = corpus_pipeline.drop_low_quality(spark, docs, folder)
    kept = pairs(good)
    assert all(kept.count(pair) in (0, found.count(pair)) for pair in found)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty, folder).count() == 0
