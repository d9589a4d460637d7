"""A quality classifier made of few readable rules over statistics of a text.

Shallow trees propose rules: each path from the root is a conjunction of limits on
statistics. A logistic regression with an L1 penalty keeps the useful ones. The result
is a plain column expression, so scoring needs no model at run time.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.staging import Staging

SAMPLE_ROWS = 50_000
TREES, DEPTH = 24, 3
PENALTY = 0.0005
STATISTICS = (
    "log_bytes", "upper_share", "lower_share", "digit_share", "stop_share", "mark_share", "other_share", "space_share",
    "mean_word_bytes", "distinct_words", "repeated_lines", "top_word_share",
)
_GROUPS = {
    "upper": range(0x41, 0x5B), "lower": [*range(0x61, 0x7B), *range(0x80, 0x100)], "digit": range(0x30, 0x3A),
    "stop": b".,;:'\"-()", "mark": b"!?", "space": [0x20, *range(0x09, 0x0E)],
}
Rule = tuple[tuple[str, bool, float], ...]


def _statistics(text: bytes) -> tuple[float, ...]:
    words = text.split()
    if not words:
        return (float(np.log1p(len(text))), *[0.0] * (len(STATISTICS) - 1))
    counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    upper, lower, digit, stop, mark, space = (int(counts[[*_GROUPS[g]]].sum()) for g in ("upper", "lower", "digit", "stop", "mark", "space"))
    size, lines, distinct = len(text), [line for line in text.split(b"\n") if line], {}
    for word in words:
        distinct[word] = distinct.get(word, 0) + 1
    return (
        float(np.log1p(size)), upper / size, lower / size, digit / size, stop / size, mark / size,
        (size - upper - lower - digit - stop - mark - space) / size, space / size, (size - space) / len(words),
        len(distinct) / len(words), 1 - len(set(lines)) / len(lines), max(distinct.values()) / len(words),
    )


def text_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the statistics of the whole text for every row; a null text counts as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [_statistics(t.as_py() or b"") for t in batch.column("text").cast(pa.binary())]
            columns = np.array(rows, dtype=np.float64).reshape(-1, len(STATISTICS)).T
            yield pa.record_batch([batch.column("doc_id"), *map(pa.array, columns)], ["doc_id", *STATISTICS])

    schema = ", ".join(["doc_id long", *(f"{name} double" for name in STATISTICS)])
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, schema)


def _tree_rules(forest) -> list[Rule]:
    """Every path of every tree, without repeats, in the order found."""
    found: dict[Rule, None] = {}

    def walk(node, path: Rule) -> None:
        if path:
            found[tuple(sorted(path))] = None
        if node.numDescendants():
            name, limit = STATISTICS[node.split().featureIndex()], node.split().threshold()
            walk(node.leftChild(), (*path, (name, True, limit)))
            walk(node.rightChild(), (*path, (name, False, limit)))

    for tree in forest.trees:
        walk(tree._call_java("rootNode"), ())
    return [*found]


def holds(rule: Rule) -> Column:
    """The rule as a condition on the statistics columns."""
    return reduce(Column.__and__, (F.col(name) <= limit if below else F.col(name) > limit for name, below, limit in rule))


def fit_rules(sample: DataFrame, seed: int = 7) -> tuple[float, dict[Rule, float]]:
    """The intercept and the weights of the rules kept, from statistics and a ``label`` of 0 or 1.

    With fewer than two labels present there is nothing to tell apart: no rule is kept and the
    intercept stands for the one label, or for even odds without any.
    """
    counts = {row["label"]: row["count"] for row in sample.groupBy("label").count().collect()}
    if len(counts) < 2:
        return {(): 0.0, (0,): -5.0, (1,): 5.0}[tuple(int(label) for label in counts)], {}
    features = VectorAssembler(inputCols=[*STATISTICS], outputCol="features").transform(sample)
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, featureSubsetStrategy="onethird", seed=seed).fit(features)
    rules = _tree_rules(forest)
    names = [f"rule_{i}" for i in range(len(rules))]
    met = sample.select("label", *(holds(rule).cast("double").alias(name) for rule, name in zip(rules, names)))
    met = VectorAssembler(inputCols=names, outputCol="features").transform(met).select("label", "features")
    fitted = LogisticRegression(regParam=PENALTY, elasticNetParam=1.0, standardization=False, maxIter=60).fit(met)
    weights = fitted.coefficients.toArray().tolist()
    return fitted.intercept, {rule: weight for rule, weight in zip(rules, weights) if weight}


def compile_score(intercept: float, rules: dict[Rule, float]) -> Column:
    """The probability of label 1 as an expression on the statistics columns."""
    total = F.lit(float(intercept))
    for rule, weight in rules.items():
        total = total + F.when(holds(rule), weight).otherwise(0.0)
    return 1 / (1 + F.exp(-total))


def score_quality(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """``doc_id, score`` for every row of ``doc_id, text``, learnt from ``doc_id, label``.

    ``score`` runs from 0 to 1; higher means label 1 is likelier. Only the text's statistics
    are used. The rules are fitted on at most ``sample_rows`` labelled rows, taken in the order
    of a hash of ``doc_id``, and applied to all. Null and empty texts are scored like any
    other. Rows with a null label are not learnt from. An empty table gives no rows.
    """
    staging = Staging(docs.sparkSession, "quality")
    statistics = staging.write(text_statistics(docs))
    marked = labels.where("label is not null").select(F.col("doc_id").alias("labelled"), F.col("label").cast("double"))
    sample = statistics.join(marked, F.col("doc_id") == F.col("labelled")).orderBy(F.xxhash64("doc_id"), *STATISTICS, "label")
    sample = staging.write(sample.limit(sample_rows).drop("doc_id", "labelled"))
    return statistics.select("doc_id", compile_score(*fit_rules(sample)).alias("score"))
