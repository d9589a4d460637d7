"""Byte-level BPE encoding and decoding of whole columns of texts.

Megabytes of text are cut into words at once, and each distinct word among them is encoded once.
Words of one length are merged side by side: in every round each word takes its earliest merge, and those
without any are done. So all words of a round have the same number of tokens left, and a round is a few
operations on whole arrays.
"""

from __future__ import annotations

import heapq
import json
import re
from collections.abc import Iterator
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.words import slices, text_bytes

_SPACE, _LETTER, _NUMBER, _OTHER = range(4)
_SLICE_BYTES = 4 << 20
_NEVER = np.iinfo(np.int32).max
#: Longer words are merged one at a time, with a queue.
_LONG_WORD = 64
#: Words merged side by side, few enough for their tokens to stay in a processor's cache.
_SIDE_BY_SIDE = 1 << 14
_DECODED_ROWS = 512


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in vocabulary files: itself where printable, else one from 256 up."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class Vocabulary:
    """The tokens and merges of a byte-level BPE tokenizer file."""

    def __init__(self, spec: dict):
        model, letters = spec["model"], _byte_letters()
        if model["type"] != "BPE" or (spec["pre_tokenizer"] or {}).get("type") != "ByteLevel" or spec["normalizer"]:
            raise ValueError("not a plain byte-level BPE tokenizer")
        if any(t[k] for t in spec["added_tokens"] for k in ("single_word", "lstrip", "rstrip")):
            raise ValueError("added tokens that take in their surroundings are not supported")
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        size = 1 + max([*model["vocab"].values(), *self.special.values()])
        self.tokens = [b""] * size
        for token, i in model["vocab"].items():
            self.tokens[i] = bytes(letters[c] for c in token)
        for token, i in self.special.items():
            self.tokens[i] = token.encode()
        merges = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        triples = [(model["vocab"][a], model["vocab"][b], model["vocab"][a + b]) for a, b in merges]
        #: The rank of each merge, and the token that the merge of each rank makes.
        self.ranks = {(a, b): rank for rank, (a, b, _) in enumerate(triples)}
        self.made = np.array([made for *_, made in triples], dtype=np.int32)
        keys = np.array([a * size + b for a, b in self.ranks], dtype=np.int64)
        order = np.argsort(keys)
        # A last key that no pair has, so that a search always ends at a key.
        self.merge_keys = np.append(keys[order], size * size)
        self.merge_ranks = np.append(np.array([*self.ranks.values()], dtype=np.int32)[order], np.int32(_NEVER))
        self.byte_ids = np.zeros(256, dtype=np.int32)
        for i in model["vocab"].values():
            if len(self.tokens[i]) == 1:
                self.byte_ids[self.tokens[i][0]] = i
        self.byte_ranks = self._ranks_of(np.repeat(self.byte_ids, 256), np.tile(self.byte_ids, 256))

    @classmethod
    def load(cls, path: str) -> Vocabulary:
        return cls(json.loads(Path(path).read_text(encoding="utf-8")))

    def _ranks_of(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The rank of the merge of each pair of tokens, ``_NEVER`` where there is none."""
        keys = a.astype(np.int64) * len(self.tokens) + b
        at = np.searchsorted(self.merge_keys, keys)
        return np.where(self.merge_keys[at] == keys, self.merge_ranks[at], np.int32(_NEVER))

    def encode_words(self, words: pa.Array) -> pa.ListArray:
        """The tokens of each word that the split pattern yields."""
        data, offsets = text_bytes(words)
        sizes, done = np.diff(offsets), []
        order = np.argsort(sizes, kind="stable")
        for alike in np.split(order, np.flatnonzero(np.diff(sizes[order])) + 1) if len(order) else ():
            length = sizes[alike[0]]
            if length > _LONG_WORD:
                done += [([i], self._merge_long(data[offsets[i] : offsets[i + 1]])) for i in alike]
                continue
            for first in range(0, len(alike), _SIDE_BY_SIDE):
                some = alike[first : first + _SIDE_BY_SIDE]
                done += [(some[which], ids) for which, ids in self._merge(data[offsets[some] + np.arange(length)[:, None]])]
        ends = np.zeros(len(words) + 1, np.int64)
        for which, ids in done:
            ends[1:][which] = len(ids)
        ends = np.cumsum(ends)
        tokens = np.zeros(ends[-1], np.int32)
        for which, ids in done:
            tokens[ends[which] + np.arange(len(ids))[:, None]] = ids
        return pa.ListArray.from_arrays(ends.astype(np.int32), pa.array(tokens))

    def _merge(self, letters: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Exact merging of words of one length, one in each column: always the earliest rule, and the leftmost of equal ones.

        Yields the columns that are done and their tokens, one round after another.
        """
        words, ids = np.arange(letters.shape[1]), self.byte_ids[letters]
        ranks = self.byte_ranks[letters[:-1].astype(np.int32) * 256 + letters[1:]]
        while len(ranks):
            best = ranks.min(axis=0)
            on = best != _NEVER
            if not on.all():
                yield words[~on], ids[:, ~on]
                words, ids, ranks, best = words[on], ids[:, on], ranks[:, on], best[on]
            if not len(words):
                return
            at, column, made = (ranks == best).argmax(axis=0), np.arange(len(words)), self.made[best]
            before = np.arange(len(ranks))[:, None] < at
            ids = np.where(before, ids[:-1], ids[1:])
            ids[at, column] = made
            ranks = np.where(before[:-1], ranks[:-1], ranks[1:])
            left, right = np.flatnonzero(at > 0), np.flatnonzero(at < len(ranks))
            ranks[at[left] - 1, left] = self._ranks_of(ids[at[left] - 1, left], made[left])
            ranks[at[right], right] = self._ranks_of(made[right], ids[at[right] + 1, right])
        yield words, ids

    def _merge_long(self, letters: np.ndarray) -> np.ndarray:
        """The same for one word with a queue, whose cost stays near the length of the word."""
        ids = self.byte_ids[letters].tolist()
        after, before = [*range(1, len(ids) + 1)], [*range(-1, len(ids) - 1)]
        queue = [(self.ranks[pair], i, pair) for i, pair in enumerate(zip(ids, ids[1:])) if pair in self.ranks]
        heapq.heapify(queue)
        while queue:
            rank, i, pair = heapq.heappop(queue)
            j = after[i]
            if j >= len(ids) or (ids[i], ids[j]) != pair:
                continue
            ids[i], ids[j], after[i] = int(self.made[rank]), -1, after[j]
            if after[i] < len(ids):
                before[after[i]] = i
            for k in (before[i], i):
                if k >= 0 and after[k] < len(ids) and (new := (ids[k], ids[after[k]])) in self.ranks:
                    heapq.heappush(queue, (self.ranks[new], k, new))
        return np.array([i for i in ids if i >= 0], dtype=np.int32)[:, None]


@cache
def _kinds() -> np.ndarray:
    """White space, letter, number or other, for every character."""
    kinds, characters = np.full(0x110000, _OTHER, np.uint8), "".join(map(chr, range(0x110000)))
    for kind, pattern in ((_SPACE, r"\p{White_Space}+"), (_LETTER, r"\p{L}+"), (_NUMBER, r"\p{N}+")):
        for run in regex.finditer(pattern, characters):
            kinds[run.start() : run.end()] = kind
    return kinds


def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The words of all texts, and the first word of each text, and the end.

    They are those of the published split pattern of this family of tokenizers::

        's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+
    """
    data, offsets = text_bytes(texts)
    data, rows = data[offsets[0] : offsets[-1]], offsets - offsets[0]
    if not len(data):
        return pa.array([], pa.binary()), np.zeros(len(rows), np.int64)
    characters = np.flatnonzero((data & 0xC0) != 0x80)
    codes = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
    kinds, new_text = _kinds()[codes], np.zeros(len(codes) + 1, dtype=bool)
    new_text[np.searchsorted(characters, rows)] = True
    starts = new_text[:-1].copy()
    starts[1:] |= kinds[1:] != kinds[:-1]
    # Before a visible character, the last white space stands alone, and a plain space belongs to the word.
    last = np.flatnonzero((kinds[:-1] == _SPACE) & (kinds[1:] != _SPACE) & ~new_text[1:-1])
    starts[last] = True
    starts[last[codes[last] == ord(" ")] + 1] = False
    quotes = np.flatnonzero((codes == ord("'")) & starts)
    for ending in ("s", "t", "re", "ve", "m", "ll", "d"):
        found = quotes
        for i, letter in enumerate(ending, 1):
            found = found[~new_text[found + i]]
            found = found[codes[found + i] == ord(letter)]
        starts[found + 1] = False
        after = found + len(ending) + 1
        starts[after[after < len(codes)]] = True
    cuts = np.append(characters[starts], len(data)).astype(np.int32)
    words = pa.Array.from_buffers(pa.binary(), len(cuts) - 1, [None, pa.py_buffer(cuts), pa.py_buffer(data)])
    return words, np.searchsorted(cuts, rows)


class _Encoder:
    """Encodes columns of texts with the added tokens in them."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        names = sorted(vocabulary.special, key=len, reverse=True)
        self.special = re.compile("(" + "|".join(map(re.escape, names)) + ")") if names else None

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """The token ids of each text; added tokens are found first."""
        if not self.special or not any(pc.any(pc.match_substring(texts, name)).as_py() for name in self.vocabulary.special):
            return self._encode_plain(texts)
        parts = [self.special.split(text) for text in texts.to_pylist()]
        added = np.array([i % 2 == 1 for row in parts for i in range(len(row))])
        plain = self._encode_plain(pa.array([part if i % 2 == 0 else "" for row in parts for i, part in enumerate(row)], pa.string()))
        offsets = plain.offsets.to_numpy()
        ids = np.insert(plain.values.to_numpy(), offsets[:-1][added], [self.vocabulary.special[name] for row in parts for name in row[1::2]])
        offsets = offsets + np.append(0, np.cumsum(added))
        return pa.ListArray.from_arrays(offsets[np.cumsum([0, *map(len, parts)])].astype(np.int32), pa.array(ids, pa.int32()))

    def _encode_plain(self, texts: pa.Array) -> pa.ListArray:
        words, firsts = _words(texts)
        words = words.dictionary_encode()
        tokens = self.vocabulary.encode_words(words.dictionary).take(words.indices)
        return pa.ListArray.from_arrays(tokens.offsets.take(pa.array(firsts)), tokens.values)


def encode_texts(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``doc_id, ids`` for every row of ``doc_id, text``: the token ids of the whole text.

    Added tokens are recognised in the text. A null or empty text has no tokens.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _Encoder(vocabulary)
        for batch in slices(batches, _SLICE_BYTES):
            yield pa.record_batch([batch.column("doc_id"), encoder.encode(batch.column("text"))], ["doc_id", "ids"])

    texts = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    return texts.mapInArrow(run, f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, ids array<int>")


def decode_ids(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``doc_id, ids, text`` for every row of ``doc_id, ids``; bytes that are not UTF-8 become U+FFFD."""
    tokens = vocabulary.tokens

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spelling = pa.array(tokens, pa.binary())
        for batch in batches:
            for first in range(0, batch.num_rows, _DECODED_ROWS):
                rows = batch.slice(first, _DECODED_ROWS)
                yield pa.record_batch([*rows.columns, _joined(rows.column("ids"), spelling)], ["doc_id", "ids", "text"])

    columns = encoded.select("doc_id", "ids")
    return columns.mapInArrow(run, f"doc_id {columns.schema['doc_id'].dataType.simpleString()}, ids array<int>, text string")


def _joined(ids: pa.ListArray, spelling: pa.Array) -> pa.Array:
    """The text of each row's tokens; a null row has none."""
    data, offsets = text_bytes(spelling.take(ids.flatten()))
    ends = offsets[np.append(0, np.cumsum(pc.fill_null(pc.list_value_length(ids), 0)))]
    texts = pa.Array.from_buffers(pa.large_binary(), len(ids), [None, pa.py_buffer(ends), pa.py_buffer(data)])
    try:
        return texts.cast(pa.large_string()).cast(pa.string())
    except pa.ArrowInvalid:
        return pa.array([text.decode("utf-8", "replace") for text in texts.to_pylist()], pa.string())
