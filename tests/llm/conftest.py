"""Small tables with odd rows for the text operators."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, key long, score string"


def rows() -> list[tuple]:
    """Invented texts: copies, near copies, shared passages, a null, an empty and a very long text."""
    shared = " ".join(f"shared{i}" for i in range(30))
    body = [" ".join(f"word{(i * j) % 97} of" for j in range(40)) for i in range(1, 12)]
    texts = [None, "", "   \n", "one", "Two words", *body, body[0], body[0], body[1] + " end", f"{body[2]} {shared}", f"start {shared} {shared}"]
    texts += ["é ß 日本 🙂 it's 12", "x" * 3000, " ".join(f"long{i % 211}" for i in range(20_000)), body[3].upper()]
    return [(i * 3, t, "en", None if i % 5 == 0 else f"s{i % 3}", len(t or ""), 1, "extra") for i, t in enumerate(texts)]


@pytest.fixture(scope="session")
def docs(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(rows(), SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def empty(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="session")
def odd(spark: SparkSession) -> DataFrame:
    """With a repeated row and rows without an identifier."""
    return spark.createDataFrame([*rows(), rows()[5], (None, "one", None, None, None, None, None), (None,) * 7], SCHEMA)
