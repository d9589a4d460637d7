"""Log-probabilities of texts under a class-based bigram model of words.

Exchange clustering puts every word into the class that makes its neighbours' classes
likeliest. The most common words, the core, are moved one at a time to start with; then each sweep counts
the classes before and after every word of the training texts and moves all words. A token is
predicted by the transition from the previous word's class to its own class and by its share of
that class, mixed with its share of all tokens.

Every task holds a table of the most common words. All other words, and the words
beside them, stay in distributed tables.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.staging import Staging
from tidemark.llm.words import slices, text_bytes, word_hashes

CORE_WORDS = 1000
CLASSES = 32
TABLE_WORDS = 200_000
SWEEPS = 4
CLASS_SHARE = 0.9
_SLICE_BYTES = 16 << 20
_BLOCK_ROWS = 1000
#: Stands for the end of a text; no word has this hash but by chance.
_END = np.uint64(0x656E64)
_BLOCKS = "block long, cells binary, counts binary"
#: The neighbours of a word outside the table, in lists.
_LISTS = ("before", "before_other", "after", "after_other")
_OTHERS = "word long, class int, n long, before array<int>, before_other array<long>, after array<int>, after_other array<long>"
_TEXTS = "row long, doc_id long, held_out boolean, places binary, others binary"
_SCORED = (
    "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
)


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, each text followed by its end, and the number of tokens of every text."""
    words, n_words = word_hashes(texts, fold_case=True)
    return np.insert(words, np.cumsum(n_words), _END), n_words + 1


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, _SLICE_BYTES):
        words, counts = np.unique(_tokens(batch.column("text"))[0], return_counts=True)
        yield pa.record_batch([pa.array(words.view(np.int64)), pa.array(counts)], ["word", "n"])


def _pack(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """One binary value for each run of numbers."""
    offsets = np.append(0, np.cumsum(sizes)) * values.itemsize
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.large_binary(), len(sizes), buffers).cast(pa.binary())


def _unpack(column: pa.Array, dtype: type) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = text_bytes(column)
    return data[offsets[0] : offsets[-1]].view(dtype), np.diff(offsets) // np.dtype(dtype).itemsize


def _encode(words: np.ndarray):
    """Texts as places in the table of words; -1 stands for the next one of the other words."""
    order = np.argsort(words)
    table = np.append(words[order], np.uint64(2**64 - 1))
    places = np.append(order, -1).astype(np.int32)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, _SLICE_BYTES):
            tokens, sizes = _tokens(batch.column("text"))
            at = np.searchsorted(table, tokens)
            found = np.where(table[at] == tokens, places[at], np.int32(-1))
            rest = np.add.reduceat(found < 0, np.cumsum(sizes) - sizes, dtype=np.int64) if len(sizes) else sizes
            columns = [batch.column(name) for name in ("row", "doc_id", "held_out")]
            columns += [_pack(found, sizes), _pack(tokens[found < 0], rest)]
            yield pa.record_batch(columns, ["row", "doc_id", "held_out", "places", "others"])

    return run


def _before(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The value before each one in its text; the end stands before the first word."""
    before = np.append(values[-1:], values[:-1])
    ends = np.cumsum(sizes)
    before[ends - sizes] = values[ends - 1]
    return before


def _after(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The value after each one in its text; the first word stands after the end."""
    after = np.append(values[1:], values[:1])
    ends = np.cumsum(sizes)
    after[ends - 1] = values[ends - sizes]
    return after


def _other_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each token outside the table with its neighbours: places in the table, or else hashes under ``.._other``."""
    for batch in slices(batches, _SLICE_BYTES, "places"):
        places, sizes = _unpack(batch.column("places"), np.int32)
        other, words = places < 0, np.zeros(len(places), np.int64)
        words[other] = _unpack(batch.column("others"), np.int64)[0]
        columns = [pa.array(words[other])]
        for beside in (_before, _after):
            place = beside(places, sizes)[other]
            columns += [pa.array(place, mask=place < 0), pa.array(beside(words, sizes)[other], mask=place >= 0)]
        yield pa.record_batch(columns, ["word", *_LISTS])


def _whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Rows sorted by ``key``, cut between its values."""
    kept: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy()
        if kept and kept[-1].column(key)[0].as_py() != keys[0]:
            yield pa.Table.from_batches(kept).combine_chunks()
            kept = []
        last = int(np.searchsorted(keys, keys[-1]))
        if last:
            yield pa.Table.from_batches([*kept, batch.slice(0, last)]).combine_chunks()
            kept = []
        kept.append(batch.slice(last))
    if kept:
        yield pa.Table.from_batches(kept).combine_chunks()


def _starts(keys: np.ndarray) -> np.ndarray:
    """Where the rows of each key begin, and the end of the last one's."""
    return np.append(np.flatnonzero(np.append(True, keys[1:] != keys[:-1])), len(keys))


def _gather(column: pa.ChunkedArray, starts: np.ndarray) -> pa.Array:
    """The values of each key's rows as one list, without nulls."""
    before = np.append(0, np.cumsum(column.is_valid().to_numpy()))
    values = column.drop_null().combine_chunks()
    return pa.ListArray.from_arrays(pa.array(before[starts].astype(np.int32)), values)


def _gather_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each word outside the table, not yet in a class, with all its neighbours."""
    for table in _whole_groups(batches, "word"):
        words = table["word"].to_numpy()
        starts = _starts(words)
        columns = [pa.array(words[starts[:-1]]), pa.array(np.full(len(starts) - 1, -1, np.int32)), pa.array(np.diff(starts))]
        columns += [*(_gather(table[side], starts) for side in _LISTS), pa.nulls(len(starts) - 1, pa.list_(pa.int32()))]
        yield pa.record_batch(columns, ["word", "class", "n", *_LISTS, "cells"])


def _gather_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each word's own row, with the cells that its neighbours have sent."""
    for table in _whole_groups(batches, "word"):
        cells = _gather(table["cell"], _starts(table["word"].to_numpy()))
        own = table.filter(table["class"].is_valid()).drop(["cell"]).append_column("cells", cells)
        yield from own.combine_chunks().to_batches()


def _blocks(counts: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The cells of a matrix that are not zero, some rows at a time."""
    for block, first in enumerate(range(0, len(counts), _BLOCK_ROWS)):
        yield from _block(block, counts[first : first + _BLOCK_ROWS].reshape(-1))


def _block(block: int, counts: np.ndarray) -> Iterator[pa.RecordBatch]:
    cells = np.flatnonzero(counts)
    if len(cells):
        values = [pa.array([x.tobytes()], pa.binary()) for x in (cells.astype(np.int32), counts[cells])]
        yield pa.record_batch([pa.array([block]), *values], ["block", "cells", "counts"])


def _sum_blocks(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(0, np.int64)
    for batch in batches:
        for cells, counts in zip(batch.column("cells"), batch.column("counts")):
            cells = np.frombuffer(cells.as_buffer(), np.int32)
            if cells[-1] >= len(total):
                total = np.append(total, np.zeros(cells[-1] + 1 - len(total), np.int64))
            total[cells] += np.frombuffer(counts.as_buffer(), np.int64)
    yield from _block(key[0].as_py(), total)


def _total(blocks: DataFrame, shape: tuple[int, int]) -> np.ndarray:
    """The sum of the matrices that all tasks have counted, first within groups of 64 tasks."""
    group = F.floor(F.spark_partition_id() / 64).alias("part")
    blocks = blocks.groupBy("block", group).applyInArrow(_sum_blocks, _BLOCKS).groupBy("block").applyInArrow(_sum_blocks, _BLOCKS).toArrow()
    total = np.zeros(shape, np.int64)
    for block, cells, counts in zip(blocks["block"].to_pylist(), blocks["cells"], blocks["counts"]):
        rows = total[block * _BLOCK_ROWS : (block + 1) * _BLOCK_ROWS].reshape(-1)
        rows[np.frombuffer(cells.as_buffer(), np.int32)] = np.frombuffer(counts.as_buffer(), np.int64)
    return total


def _core_bigrams(size: int):
    """How often each core word follows each other."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((size, size), np.int64)
        for batch in slices(batches, _SLICE_BYTES, "places"):
            places, sizes = _unpack(batch.column("places"), np.int32)
            before = _before(places, sizes)
            both = (places >= 0) & (places < size) & (before >= 0) & (before < size)
            counts += np.bincount(before[both].astype(np.int64) * size + places[both], minlength=size * size).reshape(size, size)
        yield from _blocks(counts)

    return run


def exchange_classes(bigrams: np.ndarray, n_classes: int, sweeps: int = 20) -> np.ndarray:
    """A class for each word, given how often word j follows word i.

    Words are moved one at a time to the class that makes the class bigrams likeliest, until
    a sweep moves none.
    """
    size = len(bigrams)
    classes = np.arange(size) % n_classes
    member = np.eye(n_classes, dtype=np.int64)[classes]
    after, before = bigrams @ member, (member.T @ bigrams).T
    joint = member.T @ after

    def weigh(x: np.ndarray) -> np.ndarray:
        return x * np.log(np.maximum(x, 1))

    for _ in range(sweeps):
        moved = 0
        for word in range(size):
            old, own = classes[word], bigrams[word, word]
            right, left = after[word].copy(), before[word].copy()
            right[old] -= own
            left[old] -= own
            joint[old] -= right
            joint[:, old] -= left
            joint[old, old] -= own
            now = weigh(joint)
            diagonal = np.diagonal(joint)
            gain = (weigh(joint + right) - now).sum(axis=1) - weigh(diagonal + right) + np.diagonal(now)
            gain += (weigh(joint + left[:, None]) - now).sum(axis=0) - weigh(diagonal + left) + np.diagonal(now)
            gain += weigh(diagonal + right + left + own) - np.diagonal(now)
            rows, columns = joint.sum(axis=1), joint.sum(axis=0)
            gain -= weigh(rows + right.sum() + own) - weigh(rows) + weigh(columns + left.sum() + own) - weigh(columns)
            new = int(np.argmax(gain))
            joint[new] += right
            joint[:, new] += left
            joint[new, new] += own
            if new != old:
                classes[word] = new
                moved += 1
                after[:, old] -= bigrams[:, word]
                after[:, new] += bigrams[:, word]
                before[:, old] -= bigrams[word]
                before[:, new] += bigrams[word]
        if not moved:
            break
    return classes


def _count_neighbours(classes: np.ndarray, n_classes: int):
    """For each word of the table, the classes of the table's words before it and, in further columns, after it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        width = 2 * n_classes
        counts = np.zeros((len(classes) + n_classes, width), np.int64)
        for batch in slices(batches, _SLICE_BYTES, "places"):
            places, sizes = _unpack(batch.column("places"), np.int32)
            before = _before(places, sizes)
            both = (places >= 0) & (before >= 0)
            first, second = before[both].astype(np.int64), places[both].astype(np.int64)
            for word, cell in ((second, classes[first]), (first, np.where(classes[second] < 0, -1, classes[second] + n_classes))):
                np.add.at(counts.reshape(-1), (word * width + cell)[cell >= 0], 1)
        yield from _blocks(counts)

    return run


def _lists(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All elements of a column of lists, and the row of each."""
    sizes = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    return column.flatten().to_numpy(zero_copy_only=False), np.repeat(np.arange(len(column)), sizes)


def _cells(batch: pa.RecordBatch, classes: np.ndarray, n_classes: int) -> np.ndarray:
    """For each word outside the table, the classes before and after it."""
    width, counts = 2 * n_classes, np.zeros(batch.num_rows * 2 * n_classes, np.int64)
    for name, shift in (("before", 0), ("after", n_classes)):
        words, rows = _lists(batch.column(name))
        found = classes[words]
        np.add.at(counts, (rows * width + found + shift)[found >= 0], 1)
    cells, rows = _lists(batch.column("cells"))
    np.add.at(counts, rows * width + cells.astype(np.int64), 1)
    return counts.reshape(-1, width)


def _count_others(classes: np.ndarray, n_classes: int):
    """What words outside the table add to their neighbours in it; the last rows sum them up by class."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((len(classes) + n_classes, 2 * n_classes), np.int64)
        for batch in batches:
            own = batch.column("class").to_numpy()
            for name, shift in (("before", n_classes), ("after", 0)):
                words, rows = _lists(batch.column(name))
                known = own[rows] >= 0
                np.add.at(counts, (words[known], own[rows[known]] + shift), 1)
            np.add.at(counts, len(classes) + own[own >= 0], _cells(batch, classes, n_classes)[own >= 0])
        yield from _blocks(counts)

    return run


def class_weights(joint: np.ndarray) -> np.ndarray:
    """What a neighbour of each class, before and then after a word, adds to the log-likelihood of each class for the word."""
    follows = np.log((joint + 1.0) / (joint.sum(axis=1, keepdims=True) + len(joint)))
    return np.concatenate([follows - np.log(joint.sum(axis=0) + 1.0), follows.T])


def _move(classes: np.ndarray, n_classes: int, weights: np.ndarray):
    """Put each word outside the table into its likeliest class, and send that to its neighbours outside the table."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            best = np.argmax(_cells(batch, classes, n_classes) @ weights, axis=1).astype(np.int32)
            own = {"class": pa.array(best)} | {name: batch.column(name) for name in ("word", "n", *_LISTS)}
            sent = [(words, best[rows] + shift) for side, shift in (("before_other", n_classes), ("after_other", 0)) for words, rows in [_lists(batch.column(side))]]
            words, cells = (np.concatenate(parts) for parts in zip(*sent))
            told = {"word": pa.array(words, pa.int64()), "cell": pa.array(cells, pa.int32())}
            types = {name: column.type for name, column in own.items()} | {"cell": pa.int32()}
            for columns, size in ((own, len(best)), (told, len(words))):
                arrays = [columns.get(name, pa.nulls(size, types[name])) for name in ("word", "class", "n", *_LISTS, "cell")]
                yield pa.record_batch(arrays, ["word", "class", "n", *_LISTS, "cell"])

    return run


def _grouped(rows: DataFrame, key: str) -> DataFrame:
    return rows.repartition(key).sortWithinPartitions(key)


@dataclass
class Model:
    """``known[h, c]`` times a word's count plus one is its probability in class c after class h.

    The last row and column stand for words that the training texts lack.
    """

    n_tokens: int
    unit: float
    known: np.ndarray


def build_model(joint: np.ndarray, sizes: np.ndarray, words: np.ndarray) -> Model:
    """From the class bigrams, and the tokens and distinct words of each class.

    A word never seen gets one ``unit`` of all tokens; a word seen n times has n + 1 of them.
    """
    n_classes, n_tokens = len(joint), int(sizes.sum())
    unit = 1 / (n_tokens + int(words.sum()) + 1)
    usual = sizes / max(n_tokens, 1)
    after = (joint + n_classes * usual) / (joint.sum(axis=1, keepdims=True) + n_classes)
    known = np.full((n_classes + 1, n_classes + 1), unit)
    known[:, :-1] = (1 - unit) * np.vstack([after, usual]) / np.maximum(sizes + words, 1)
    return Model(n_tokens, unit, known)


def _look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each token outside the table, with its text and its place among them."""
    for batch in slices(batches, _SLICE_BYTES, "places"):
        words, sizes = _unpack(batch.column("others"), np.int64)
        at = np.arange(len(words)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        rows = np.repeat(batch.column("row").to_numpy(), sizes)
        yield pa.record_batch([pa.array(rows), pa.array(at), pa.array(words)], ["row", "at", "word"])


def _gather_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text with what was found about its tokens outside the table."""
    for table in _whole_groups(batches, "row"):
        starts = _starts(table["row"].to_numpy())
        texts = table.filter(table["places"].is_valid()).select(["doc_id", "held_out", "places", "others"])
        for name in ("at", "n", "class"):
            texts = texts.append_column(name, _gather(table[name], starts))
        yield from texts.combine_chunks().to_batches()


def _score(counts: np.ndarray, classes: np.ndarray, model: Model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(_gather_texts(batches), _SLICE_BYTES, "places"):
            places, sizes = _unpack(batch.column("places"), np.int32)
            _, n_others = _unpack(batch.column("others"), np.int64)
            other = places < 0
            n, own = np.append(counts, 0)[places], np.append(classes, len(model.known) - 1)[places]
            (at, rows), (n_found, _), (found, _) = (_lists(batch.column(name)) for name in ("at", "n", "class"))
            where = np.flatnonzero(other)[(np.cumsum(n_others) - n_others)[rows] + at.astype(np.int64)]
            n[where], own[where] = n_found, found
            likely = CLASS_SHARE * model.known[_before(own, sizes), own] + (1 - CLASS_SHARE) * model.unit
            texts = np.repeat(np.arange(len(sizes)), sizes)
            known, base, score = (
                np.bincount(texts, x, len(sizes)) for x in (n > 0, np.log10((n + 1) * model.unit), np.log10((n + 1) * likely))
            )
            columns = [batch.column("doc_id"), batch.column("held_out"), pa.array(sizes), pa.array(known.astype(np.int64))]
            columns += [pa.array(np.full(len(sizes), model.n_tokens)), pa.array(base), pa.array(score)]
            yield pa.record_batch(columns, ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    return run


def score_texts(
    docs: DataFrame, core_words: int = CORE_WORDS, n_classes: int = CLASSES, table_words: int = TABLE_WORDS, sweeps: int = SWEEPS
) -> DataFrame:
    """Log-probabilities of every row of ``doc_id, text, held_out``, learnt where ``held_out`` is false.

    Returns ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score``. Tokens are
    words with A-Z lower-cased and one end per text; ``n_known`` of them occur in the training
    texts. ``base_score`` uses only the words' smoothed shares of all tokens, ``score`` the class model;
    both are log10 probabilities. A null or empty text is its end alone. Without training texts
    every token is equally unknown. An empty table gives no rows.

    ``table_words`` bounds the table that every task holds; all other words are joined. The first of the
    ``sweeps`` sees only neighbours in the core, the others see all.
    """
    if n_classes < 1 or sweeps < 1:
        raise ValueError("n_classes and sweeps must be positive")
    staging = Staging(docs.sparkSession, "class-lm")
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), F.col("held_out").cast("boolean"))
    vocabulary = rows.where("not held_out").select("text").mapInArrow(_count_words, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    top = vocabulary.orderBy(F.desc("n"), "word").limit(max(table_words, core_words)).toArrow()
    words, counts = top["word"].to_numpy().view(np.uint64), top["n"].to_numpy()
    texts = staging.write(rows.withColumn("row", F.monotonically_increasing_id()).mapInArrow(_encode(words), _TEXTS))
    train = texts.where("not held_out")

    n_core = min(core_words, len(words))
    bigrams = _total(train.select("places").mapInArrow(_core_bigrams(n_core), _BLOCKS), (n_core, n_core))
    classes = np.full(len(words), -1)
    classes[:n_core] = exchange_classes(bigrams, n_classes)
    neighbours = train.select("places", "others").mapInArrow(_other_words, "word long, before int, before_other long, after int, after_other long")
    others = staging.write(_grouped(neighbours, "word").mapInArrow(_gather_neighbours, f"{_OTHERS}, cells array<int>"))

    def count(others: DataFrame | None) -> tuple[np.ndarray, np.ndarray]:
        """The classes beside each word of the table, and the class bigrams of all tokens whose words have one."""
        blocks = train.select("places").mapInArrow(_count_neighbours(classes, n_classes), _BLOCKS)
        if others is not None:
            sides = others.select("class", "before", "after", "cells")
            blocks = blocks.union(sides.mapInArrow(_count_others(classes, n_classes), _BLOCKS))
        found = _total(blocks, (len(words) + n_classes, 2 * n_classes))
        owners = np.append(classes, np.arange(n_classes))
        joint = [found[owners == c, :n_classes].sum(axis=0) for c in range(n_classes)]
        return found[: len(words)], np.stack(joint, axis=1)

    for sweep in range(sweeps):
        # Words outside the table have no class before the first sweep.
        found, joint = count(others if sweep else None)
        weights = class_weights(joint)
        moved = others.mapInArrow(_move(classes, n_classes, weights), f"{_OTHERS}, cell int")
        last, others = others, staging.write(_grouped(moved, "word").mapInArrow(_gather_cells, f"{_OTHERS}, cells array<int>"))
        staging.drop(last)
        parts = (found[at : at + _BLOCK_ROWS] for at in range(0, len(found), _BLOCK_ROWS))
        classes = np.concatenate([np.zeros(0, np.int64), *(np.argmax(part @ weights, axis=1) for part in parts)])
        del found
    _, joint = count(others)

    sizes, distinct = np.bincount(classes, counts, n_classes).astype(np.int64), np.bincount(classes, minlength=n_classes)
    known = others.select("word", "n", "class")
    totals = known.groupBy("class").agg(F.sum("n").alias("n"), F.count("*").alias("words")).toArrow()
    np.add.at(sizes, totals["class"].to_numpy(), totals["n"].to_numpy())
    np.add.at(distinct, totals["class"].to_numpy(), totals["words"].to_numpy())
    model = build_model(joint, sizes, distinct)

    found = texts.mapInArrow(_look_up, "row long, at long, word long").join(known.hint("merge"), "word").drop("word")
    return _grouped(texts.unionByName(found, allowMissingColumns=True), "row").mapInArrow(_score(counts, classes, model), _SCORED)
