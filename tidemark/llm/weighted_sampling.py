"""Fingerprints of texts by consistent weighted sampling of their words.

Each sample picks one word of a text, with its count as weight. The gamma and uniform numbers
behind the pick depend only on the word and the sample, so two texts pick the same with a
probability equal to their generalised Jaccard similarity: the sum of the smaller counts
over the sum of the greater ones.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.staging import Staging

SAMPLES = 32
PART_ROWS = 1000
MOST_PARTS = 100_000
_SPACE = r"[\x20\x09-\x0D]+"
#: The value of a sample is kept as a fixed-point number above the 16 bits that name the pick.
_LOWEST, _STEPS = 80, 1 << 34
_NO_WORD = 0xFFFF


def _pick(sample: int, count: str) -> Column:
    """A number that is least for the word that the sample picks; its low 16 bits name word and level.

    Null where ``count`` is zero, so that the least number passes over words that a text lacks.
    """

    def uniform(bits: Column, at: int, n: int) -> Column:
        return (F.shiftrightunsigned(bits, at).bitwiseAND((1 << n) - 1) + 0.5) / float(1 << n)

    one, two = F.xxhash64("word", F.lit(2 * sample)), F.xxhash64("word", F.lit(2 * sample + 1))
    gamma = -F.log(uniform(one, 0, 21) * uniform(one, 21, 21))
    other = -F.log(uniform(two, 0, 32) * uniform(two, 32, 32))
    shift = uniform(one, 42, 22)
    level = F.floor(F.log(count) / gamma + shift)
    value = F.log(other) - gamma * (level - shift + 1)
    name = F.pmod(F.xxhash64("word", level), F.lit(_NO_WORD))
    return F.shiftleft(((value + _LOWEST) * _STEPS).cast("long"), 16).bitwiseOR(name)


def fingerprints(texts: DataFrame, keys: Sequence[str], versions: Sequence[str], samples: int = SAMPLES) -> DataFrame:
    """``keys`` and, under the name of each column in ``versions``, the fingerprint of its text.

    ``keys`` must name each row. A fingerprint is an array of 16-bit numbers; a text without words
    has 65535 in every place. Where the rows are already partitioned by some of the keys, nothing is shuffled.

    The picks stand inside the aggregates, not in a projection before them: Spark then compiles
    each to a small method of its own, while one projection of them all is too long for Java's compiler.
    """
    each = F.array(*(F.struct(F.lit(i).alias("version"), F.col(name).alias("content")) for i, name in enumerate(versions)))
    words = texts.select(*keys, F.inline(each)).select(*keys, "version", F.explode(F.split("content", _SPACE)).alias("word"))
    words = words.select(*keys, "version", F.when(F.col("word") != "", F.xxhash64("word")).alias("word"))
    counts = words.groupBy(*keys, "word").agg(
        *(F.count(F.when(F.col("version") == i, F.col("word"))).alias(f"n_{i}") for i in range(len(versions)))
    )
    places = [(i, sample) for i in range(len(versions)) for sample in range(samples)]
    least = counts.groupBy(*keys).agg(*(F.min(_pick(sample, f"n_{i}")).alias(f"pick_{i}_{sample}") for i, sample in places))

    def chosen(i: int) -> Column:
        picks = (F.col(f"pick_{i}_{sample}").bitwiseAND(0xFFFF) for sample in range(samples))
        return F.array(*(F.coalesce(pick, F.lit(_NO_WORD)).cast("int") for pick in picks))

    return least.select(*keys, *(chosen(i).alias(name) for i, name in enumerate(versions)))


def likeness(a: str, b: str) -> Column:
    """The share of places in which two fingerprints agree."""
    return F.size(F.filter(F.zip_with(a, b, lambda x, y: x == y), lambda same: same)) / F.size(a)


def as_text(samples: str) -> Column:
    """Four hexadecimal digits for each sample."""
    return F.lower(F.array_join(F.transform(samples, lambda x: F.lpad(F.hex(x), 4, "0")), ""))


def with_next(docs: DataFrame, staging: Staging) -> DataFrame:
    """``part, doc_id, text, next_id, next_text``: each row with the next lower ``doc_id``, the last with the first.

    Rows are parted by ranges of ``doc_id``, so that no task sorts all of them. Only the first
    row of each part is looked up by the part above. Of rows that repeat a ``doc_id``, the greatest text stays.
    """
    ends = docs.agg(F.count("*"), F.min("doc_id"), F.max("doc_id")).first()
    parts = min(MOST_PARTS, ends[0] // PART_ROWS + 1)
    low, high = (ends[1] or 0), (ends[2] or 0)
    width = (high - low) // parts + 1
    docs = docs.withColumn("part", F.floor((F.col("doc_id") - low) / F.lit(width)).cast("long"))
    heads = docs.groupBy("part").agg(F.max("doc_id").alias("head_id"))
    # At most MOST_PARTS rows with two numbers each.
    heads = staging.write(heads)
    everything = Window.orderBy(F.desc("part"))
    follows = heads.select(
        F.col("part").alias("above"),
        F.coalesce(F.lead("head_id").over(everything), F.first("head_id").over(everything)).alias("head_id"),
    )
    first_texts = docs.join(F.broadcast(follows), F.col("doc_id") == F.col("head_id")).groupBy("above").agg(
        F.max("head_id").alias("head_id"), F.max("text").alias("head_text")
    )
    by_text, inside = (Window.partitionBy("part").orderBy(F.desc("doc_id"), *more) for more in ([F.desc("text")], []))
    repeats = F.coalesce(F.lag("doc_id").over(by_text) == F.col("doc_id"), F.lit(False))
    paired = docs.withColumn("repeats", repeats).where("not repeats").select("part", "doc_id", "text", F.lead("doc_id").over(inside).alias("next_id"), F.lead("text").over(inside).alias("next_text"))
    paired = paired.join(first_texts, F.col("part") == F.col("above"), "left")
    return paired.select("part", "doc_id", "text", F.coalesce("next_id", "head_id").alias("next_id"), F.coalesce("next_text", "head_text").alias("next_text"))


def compare_with_edited(docs: DataFrame, samples: int = SAMPLES) -> DataFrame:
    """Fingerprints of every text and of an edited copy, and how alike they are, from ``doc_id, text``.

    The edit replaces the second half of the characters by the start of the next document, in
    descending ``doc_id``; the first follows the last. Returns ``doc_id, n_chars, edited_sha256,
    fingerprint, edited_fingerprint, near_edited, near_next``. A null text counts as empty. Rows
    without ``doc_id`` are left out, and of rows that repeat one the greatest text counts, since neither has
    a place in the order. An empty table gives no rows.
    """
    staging = Staging(docs.sparkSession, "weighted-sampling")
    texts = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    half = F.floor(F.char_length("text") / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.char_length("text") - half), F.substring("next_text", F.lit(1), half))
    pairs = with_next(texts, staging).withColumn("edited", edited)
    facts = pairs.select("part", "doc_id", "next_id", F.char_length("text").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"))
    found = fingerprints(pairs, ["part", "doc_id"], ["text", "edited"], samples)
    prints = staging.write(facts.join(found, ["part", "doc_id"]))
    following = prints.select(F.col("doc_id").alias("next_id"), F.col("text").alias("following"))
    return prints.join(following, "next_id").select(
        "doc_id", "n_chars", "edited_sha256", as_text("text").alias("fingerprint"), as_text("edited").alias("edited_fingerprint"),
        likeness("text", "edited").alias("near_edited"), likeness("text", "following").alias("near_next"),
    )
