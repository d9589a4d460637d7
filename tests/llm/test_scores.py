"""Scores, fingerprints and token counts against brute force, the tokenizers library and held-out rows."""

from __future__ import annotations

import hashlib
import math
import os
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import regex
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.llm.conftest import rows
from tidemark.llm import bpe, class_lm, quality, unigram, weighted_sampling


def test_log_probabilities(docs, empty):
    tokens = {i: [*(t or "").encode().lower().split(), None] for i, t, *_ in rows()}
    counts = Counter(w for i, words in tokens.items() if i % 2 == 0 for w in words)
    total = sum(counts.values())
    scored = class_lm.score_texts(docs.withColumn("held_out", F.col("doc_id") % 2 == 1), core_words=30, n_classes=4, table_words=40)
    for row in scored.collect():
        words = tokens[row.doc_id]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(words), sum(w in counts for w in words), total)
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in words)
        assert row.base_score == pytest.approx(base) and row.score < 0
    assert class_lm.score_texts(empty.withColumn("held_out", F.lit(False))).count() == 0


def _alternating(spark):
    """Made-up texts in which words of two kinds take turns; all words are about equally common."""
    rng = np.random.default_rng(3)
    texts = [" ".join(f"{'ab'[(i + j) % 2]}{rng.integers(40)}" for j in range(60)) for i in range(120)]
    return spark.createDataFrame([(i, t, i % 6 == 0) for i, t in enumerate(texts)], "doc_id long, text string, held_out boolean")


def _scores(docs, **settings) -> list[float]:
    return [row.score for row in class_lm.score_texts(docs, core_words=4, n_classes=3, **settings).orderBy("doc_id").collect()]


def test_classes_rest_on_all_occurrences(spark):
    """However the texts are dealt to tasks."""
    table = _alternating(spark)
    assert _scores(table.coalesce(1)) == pytest.approx(_scores(table.repartition(5)))


def test_every_word_is_history(spark):
    """The previous word tells the kind of the next one, which halves the choice, though few words are in the core."""
    found = class_lm.score_texts(_alternating(spark), core_words=4, n_classes=3).where("held_out").collect()
    assert sum(r.score - r.base_score for r in found) > 0.2 * sum(r.n_tokens for r in found)


def test_words_outside_the_table_count_the_same(spark):
    table = _alternating(spark)
    assert _scores(table, table_words=10) == pytest.approx(_scores(table, table_words=1000))


def test_classes_follow_the_grammar():
    """Words that alternate between two kinds end up in two classes."""
    bigrams = np.zeros((20, 20), np.int64)
    bigrams[::2, 1::2] = bigrams[1::2, ::2] = 5
    classes = class_lm.exchange_classes(bigrams, 2)
    assert len(set(classes[::2])) == len(set(classes[1::2])) == 1 and classes[0] != classes[1]


def test_quality_rules(spark, odd, empty):
    """Made-up texts: plain sentences are good, strings of symbols are not."""
    texts = [(i, " ".join(("### $$ %%" if i % 3 == 0 else "a plain sentence") for _ in range(i % 7 + 1)), int(i % 3 != 0)) for i in range(300)]
    table = spark.createDataFrame(texts, "doc_id long, text string, label int")
    scored = quality.score_quality(table, table.where("doc_id < 200").select("doc_id", "label")).join(table, "doc_id")
    assert scored.where("doc_id >= 200 and (score > 0.5) <> (label = 1)").count() == 0
    labels = table.select("doc_id", "label")
    assert quality.score_quality(odd, labels.limit(0)).where("score = 0.5").count() == odd.count()
    assert quality.score_quality(empty, labels).count() == 0


def test_weighted_samples_estimate_similarity(spark):
    """The same pair of texts 150 times, each time in words of its own, so that all samples are independent."""
    a, b = "a a a b b c d e f g h".split(), "a b b b c d x y z".split()
    pairs = [(i, *(" ".join(f"{word}{i}" for word in words) for words in (a, b))) for i in range(150)]
    table = spark.createDataFrame([*pairs, (150, "", " \n"), (151, "b a b", " a b\tb ")], "id long, a string, b string")
    found = {row.id: row for row in weighted_sampling.fingerprints(table, ["id"], ["a", "b"]).collect()}
    left, right = Counter(a), Counter(b)
    want = sum((left & right).values()) / sum((left | right).values())
    same = [x == y for i in range(150) for x, y in zip(found[i].a, found[i].b)]
    assert abs(np.mean(same) - want) < 0.04
    assert found[150].a == found[150].b == [65535] * weighted_sampling.SAMPLES and found[151].a == found[151].b


def test_edited_texts(docs, odd, empty):
    texts = sorted(((i, t or "") for i, t, *_ in rows()), reverse=True)
    found = {r.doc_id: r for r in weighted_sampling.compare_with_edited(docs).collect()}
    assert len(found) == len(texts)
    for (doc_id, text), (_, following) in zip(texts, texts[1:] + texts[:1]):
        half = len(text) // 2
        edited = text[: len(text) - half] + following[:half]
        row = found[doc_id]
        assert row.n_chars == len(text) and row.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert row.near_edited == 1 or edited.split() != text.split()
    assert {*weighted_sampling.compare_with_edited(odd).collect()} == {*found.values()}
    assert weighted_sampling.compare_with_edited(empty).count() == 0


def _texts() -> list[str]:
    rng = np.random.default_rng(5)
    parts = ["a", "aa", "the", " ", "  ", "\n", "'s", "ing", "é", "日本", "🙂", "12", ".", "!!", "\x85", " ", "<|endoftext|>", "Th", "er"]
    return ["".join(rng.choice(parts, rng.integers(0, 30))) for _ in range(3000)] + ["a" * n for n in range(90)]


def test_bpe_equals_the_library(spark, odd):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library, vocabulary = Tokenizer.from_file(path), bpe.Vocabulary.load(path)
    texts = dict(enumerate([*_texts(), None, *(t for _, t, *_ in rows())]))
    table = spark.createDataFrame([*texts.items()], "doc_id long, text string")
    for row in bpe.decode_ids(bpe.encode_texts(table, vocabulary), vocabulary).collect():
        text = texts[row.doc_id] or ""
        assert row.ids == library.encode(text, add_special_tokens=False).ids and row.text == text
    assert bpe.encode_texts(odd, vocabulary).count() == odd.count()


def test_bpe_encoder_keeps_nothing_of_its_texts():
    encoder = bpe._Encoder(bpe.Vocabulary.load(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")))
    encoder.encode(pa.array(["first"]))
    tracemalloc.start()
    encoder.encode(pa.array([" ".join(f"q{i}z{i}" for i in range(50_000))]))
    held, _ = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert held < 1 << 20


def _splits(word, pieces, unknown):
    """Score and size of every way to split a word."""
    if not word:
        yield 0.0, 0
    for end in range(1, len(word) + 1):
        score = pieces.get(word[:end], unknown if end == 1 else None)
        if score is not None:
            yield from ((score + rest, n + 1) for rest, n in _splits(word[end:], pieces, unknown))


def test_token_counts_equal_all_splits(spark, odd, empty):
    """Made-up pieces with few different scores, so that many splits tie."""
    rng = np.random.default_rng(1)
    names = {"".join(rng.choice([*"abé"], rng.integers(1, 4))) for _ in range(25)} - {"b"}
    pieces = {lead + name: -float(rng.integers(1, 5)) / 2 * len(name) for name in sorted(names) for lead in ("", "▁")[rng.integers(2) :]} | {"▁": -2.0}
    unknown = min(pieces.values()) - 10
    texts = ["".join(rng.choice([*"aaabbé|", " ", "\n\t", "\u3000", "\x1c", "▁"], rng.integers(0, 22))) for _ in range(300)]
    table = spark.createDataFrame([*enumerate([*texts, " \u00a0\n", None])], "doc_id long, text string")
    found = {r.doc_id: r.n_pieces for r in unigram.count_tokens(table, [*pieces.items()]).collect()}
    assert found.pop(301) is None and found.pop(300) == 0
    for i, text in enumerate(texts):
        words = [w for w in regex.split(r"\p{White_Space}+", text) if w]
        assert found[i] == sum(min((-score, n) for score, n in _splits("▁" + word, pieces, unknown))[1] for word in words), text
    assert unigram.count_tokens(odd, [*pieces.items()]).count() == odd.count()
    assert unigram.count_tokens(empty, []).count() == 0
