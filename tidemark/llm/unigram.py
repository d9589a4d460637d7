"""Token counts under a unigram vocabulary, without building the tokens.

An Aho-Corasick automaton finds every piece of the vocabulary in a word. The best path to each
position carries only its score and its number of pieces. The highest score wins, and of equal
ones the fewest pieces.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.words import slices

SPACE = "▁"
UNKNOWN_PENALTY = 10.0
_SLICE_BYTES = 4 << 20
_MOST_CACHED = 250_000
_SPACES = regex.compile(r"\p{White_Space}+")
#: Python takes these for white space, Unicode does not.
_SEPARATORS = re.compile("[\x1c-\x1f]")


def split_words(text: str) -> list[str]:
    """The parts of a text between runs of characters with Unicode's White_Space property."""
    return [word for word in _SPACES.split(text) if word] if _SEPARATORS.search(text) else text.split()


class Counter:
    """Counts the pieces of words; a character that is no piece may stand alone, well below the least score."""

    def __init__(self, pieces: list[tuple[str, float]]):
        self.automaton = ahocorasick.Automaton()
        for piece, score in pieces:
            self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        self.unknown = min((score for _, score in pieces), default=0.0) - UNKNOWN_PENALTY

    def count(self, word: str) -> int:
        ends: list[list[tuple[int, float]]] = [[] for _ in word]
        if len(self.automaton):
            for end, piece in self.automaton.iter(word):
                ends[end].append(piece)
        scores, counts = [0.0], [0]
        for end, found in enumerate(ends, start=1):
            best, count, single = None, 0, False
            for length, score in found:
                total, n = scores[end - length] + score, counts[end - length] + 1
                single = single or length == 1
                if best is None or total > best or (total == best and n < count):
                    best, count = total, n
            if not single:
                total, n = scores[end - 1] + self.unknown, counts[end - 1] + 1
                if best is None or total > best or (total == best and n < count):
                    best, count = total, n
            scores.append(best)
            counts.append(count)
        return counts[-1]


def count_tokens(docs: DataFrame, pieces: list[tuple[str, float]]) -> DataFrame:
    """``doc_id, n_pieces`` for every row of ``doc_id, text``, repeated rows and those without ``doc_id`` too.

    Words are parted by white space, and each begins with U+2581, as pieces at the start of a word do. A text
    without words has no pieces, a null text a null count. An empty table gives no rows.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter, known = Counter(pieces), {}
        for batch in slices(batches, _SLICE_BYTES):
            if len(known) > _MOST_CACHED:
                known = {}
            words = [None if text is None else split_words(text) for text in batch.column("text").to_pylist()]
            known.update((word, counter.count(SPACE + word)) for word in set().union(*filter(None, words)) - known.keys())
            counts = [None if row is None else sum(map(known.__getitem__, row)) for row in words]
            yield pa.record_batch([batch.column("doc_id"), pa.array(counts, pa.int64())], ["doc_id", "n_pieces"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, "doc_id long, n_pieces long")
