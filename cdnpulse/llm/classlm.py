"""Score texts with a bigram model over word classes.

Words are counted over all training texts.  Exchange clustering sorts every
word into a class so that classes predict each other well.  It starts from the
most frequent words and from groups of words by their last two bytes; then each
word moves by the classes of its own neighbours.  A text's probability is the
product of class transitions and of each word's probability in its class, so
rare words profit from their neighbours.  Only words never seen in training are
classed by their ending.

Counts and classes of frequent words travel to the tasks as one bounded table;
the other words meet theirs in a join.  While words move, what concerns a word is
sent to the part of the vocabulary that holds it, packed as arrays, since a row for
each neighbour would take most of the time.  Spark's driver holds class totals only.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cdnpulse.llm.lineage import without_shuffle_files
from cdnpulse.llm.textarrays import LOWER, find_words, release_memory, span_hashes, text_blocks, tidy
from cdnpulse.session import new_work_dir

#: Words whose counts are sent to every task: at most so many.
SHARED_WORDS = 200_000
#: Units that are clustered first: the end of a text, frequent words, endings, the rest.
CLUSTERED_WORDS, CLUSTERED_ENDINGS = 600, 422
CLASSES = 64
SWEEPS = 12
#: Sweeps in which every word moves.
WORD_SWEEPS = 3
#: A word's neighbours are counted in cells: classes before it, then after it.
#: Word hashes leave the bits of a cell free.
CELL_BITS = 7
CELLS = 2 * CLASSES
#: Distinct words a task holds before it hands on their counts.
HELD_WORDS = 250_000
#: Neighbours a task gathers before it hands on their counts.
HELD_NEIGHBOURS = 4_000_000
#: Words of the training texts per part of the vocabulary, on average.
PART_TOKENS = 1_000_000
#: Words that a task moves at once.
MOVED_WORDS = 10_000
BLOCK = 1 << 20


def _words(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Per block of texts: row of the first text, each word's hash, its ending,
    its text and the number of words per text."""
    for row, data, at in text_blocks(texts, BLOCK):
        data = LOWER[data]
        words = find_words(data, at)
        last = data[words.end - 1].astype(np.int32) if len(data) else np.zeros(0, np.int32)
        before = np.where(words.end - words.start > 1, data[words.end - 2], 0).astype(np.int32) if len(data) else last
        yield (row, span_hashes(data, words.start, words.end).view(np.int64) & -CELLS, before << 8 | last, words.text, words.per_text)


def store_words(texts: DataFrame) -> DataFrame:
    """The words of all texts, hashed once and kept for the many passes over them:
    a row for each block of texts with its distinct words as ``word, ending``, the
    ``place`` among them of each word in the texts, and ``per_text``, as arrays."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, word, ending, _, per_text in _words(batch.column(0)):
                word, first, place = np.unique(word, return_index=True, return_inverse=True)
                columns = word.astype("<i8"), ending[first].astype("<u2"), place.astype("<u4"), per_text.astype("<u4")
                yield _row(columns, ["word", "ending", "place", "per_text"])

    return _stored(texts.mapInArrow(tidy(run), "word binary, ending binary, place binary, per_text binary"))


def _row(columns: Iterable[np.ndarray], names: list[str]) -> pa.RecordBatch:
    """One row of whole arrays."""
    return pa.RecordBatch.from_arrays([pa.array([c.tobytes()], pa.binary()) for c in columns], names)


def _read_words(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """``word, ending, place, per_text`` of each stored block."""
    for batch in batches:
        for k in range(batch.num_rows):
            word, ending, place, per_text = (np.frombuffer(batch.column(c)[k].as_buffer(), kind)
                                             for c, kind in enumerate(("<i8", "<u2", "<u4", "<u4")))
            yield word, ending.astype(np.int32), place, per_text.astype(np.int64)


def count_words(words: DataFrame) -> DataFrame:
    """``word, ending, n`` over all stored words: hash, last two bytes and count."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, ...]] = []

        def merged() -> tuple[np.ndarray, ...]:
            word, ending, n = map(np.concatenate, zip(*held))
            word, first, kind = np.unique(word, return_index=True, return_inverse=True)
            return word, ending[first], np.bincount(kind, weights=n).astype(np.int64)

        def out() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(list(map(pa.array, merged())), ["word", "ending", "n"])

        for word, ending, place, _ in _read_words(batches):
            # Copies, so that no block stays in memory whole.
            held.append((word.copy(), ending, np.bincount(place, minlength=len(word))))
            if sum(len(h[0]) for h in held) > 2 * HELD_WORDS:
                held = [merged()]
                if len(held[0][0]) > HELD_WORDS:
                    yield out()
                    held = []
                    release_memory()
        if held:
            yield out()

    counts = words.mapInArrow(tidy(count), "word long, ending int, n long")
    return counts.groupBy("word").agg(F.max("ending").alias("ending"), F.sum("n").alias("n"))


def most_frequent(vocabulary: DataFrame, limit: int) -> pa.Table:
    """All words at least as frequent as some count, at most ``limit`` of them."""
    level = F.floor(F.log2("n") * 32).cast("int")
    sizes = vocabulary.groupBy(level.alias("level")).count().orderBy(F.desc("level")).collect()
    total, lowest = 0, None
    for level_value, n in sizes:
        total += n
        if total > limit:
            break
        lowest = level_value
    return vocabulary.where(level >= lowest if lowest is not None else F.lit(False)).toArrow()


@dataclass
class Units:
    """What is clustered: unit 0 ends a text, then frequent words, then the
    groups of other words by ending, and last the words of all other endings."""

    words: np.ndarray
    word_unit: np.ndarray
    ending_unit: np.ndarray

    @property
    def size(self) -> int:
        return 2 + CLUSTERED_WORDS + CLUSTERED_ENDINGS

    def of(self, word: np.ndarray, ending: np.ndarray) -> np.ndarray:
        unit = self.ending_unit[ending]
        if len(self.words):
            at = np.minimum(np.searchsorted(self.words, word), len(self.words) - 1)
            unit = np.where(self.words[at] == word, self.word_unit[at], unit)
        return unit


def count_pairs(stored: DataFrame, units: Units) -> np.ndarray:
    """How often each unit follows each other one, over all stored words."""
    size = units.size

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = np.zeros(size * size, np.int64)
        for word, ending, place, per_text in _read_words(batches):
            chain, _ = _chained(units.of(word, ending)[place], per_text)
            pairs += np.bincount(chain[:-1] * size + chain[1:], minlength=size * size)
        found = np.flatnonzero(pairs)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(pairs[found])], ["pair", "n"])

    sums = stored.mapInArrow(tidy(count), "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(size * size, np.int64)
    out[sums["pair"].to_numpy()] = sums["n"].to_numpy()
    return out.reshape(size, size)


def _chained(unit: np.ndarray, per_text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All texts in one chain, with unit 0 before the first and after each, and
    the text that every unit but the first belongs to."""
    chain = np.concatenate(([0], np.insert(unit, np.cumsum(per_text), 0)))
    return chain, np.repeat(np.arange(len(per_text)), per_text + 1)


def cluster_units(pairs: np.ndarray, n_classes: int = CLASSES, sweeps: int = SWEEPS) -> np.ndarray:
    """Class of every unit by the exchange method: each unit in turn moves to
    the class where it raises the likelihood of the class bigrams most, until a
    sweep moves none.  Unit 0 keeps class 0 for itself."""
    pairs = pairs.astype(np.float64)
    leaving, entering = pairs.sum(axis=1), pairs.sum(axis=0)
    order = np.argsort(-leaving[1:], kind="stable") + 1
    home = np.zeros(len(pairs), np.int64)
    home[order] = 1 + np.arange(len(order)) % (n_classes - 1)
    member = np.eye(n_classes)[home]
    to, back = pairs @ member, pairs.T @ member  # per unit: towards and from classes
    joint = member.T @ to
    own = np.diag(pairs)

    def part(x: np.ndarray) -> np.ndarray:
        return x * np.log(np.maximum(x, 1))

    for _ in range(sweeps):
        moved = 0
        for unit in order[leaving[order] > 0]:
            old = home[unit]
            ahead, behind = to[unit].copy(), back[unit].copy()
            ahead[old] -= own[unit]
            behind[old] -= own[unit]
            joint[old] -= ahead
            joint[:, old] -= behind
            joint[old, old] -= own[unit]
            now = part(joint)
            cells = np.arange(n_classes)
            rows, columns = part(joint + ahead) - now, part(joint + behind[:, None]) - now
            gain = rows.sum(axis=1) + columns.sum(axis=0) - rows[cells, cells] - columns[cells, cells]
            gain += part(joint[cells, cells] + ahead + behind + own[unit]) - now[cells, cells]
            left, right = joint.sum(axis=1), joint.sum(axis=0)
            gain -= part(left + leaving[unit]) - part(left) + part(right + entering[unit]) - part(right)
            gain[0] = -np.inf
            new = int(np.argmax(gain))
            joint[new] += ahead
            joint[:, new] += behind
            joint[new, new] += own[unit]
            if new != old:
                moved += 1
                home[unit] = new
                to[:, old] -= pairs[:, unit]
                to[:, new] += pairs[:, unit]
                back[:, old] -= pairs[unit]
                back[:, new] += pairs[unit]
        if not moved:
            break
    return home


@dataclass
class Shared:
    """The frequent words in order of their hashes, with count and class."""

    words: np.ndarray
    counts: np.ndarray
    classes: np.ndarray

    def find(self, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Place of each word, and whether it is there at all."""
        if not len(self.words):
            return np.zeros(len(word), np.int64), np.zeros(len(word), bool)
        at = np.minimum(np.searchsorted(self.words, word), len(self.words) - 1)
        return at, self.words[at] == word


def _shared(classes: DataFrame) -> Shared:
    found = most_frequent(classes, SHARED_WORDS)
    words, counts, home = (found[c].to_numpy() for c in ("word", "n", "class"))
    order = np.argsort(words)
    return Shared(words[order], counts[order], home[order])


def _stored(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept as Parquet in the shared work folder, without
    the shuffle files that it took."""
    path = new_work_dir(df.sparkSession, "classes")
    with without_shuffle_files(df.sparkSession):
        df.select("*").write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.parquet(path)


def _neighbours(block: tuple, shared: Shared) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each word of a block once for the token before it and once for the one
    after it: ``word | side``, that token's class, and its word where the class
    is not shared (class -1)."""
    word, _, place, per_text = block
    at, hit = shared.find(word)
    home = np.where(hit, shared.classes[at], -1) if len(shared.words) else np.full(len(word), -1)
    (words, _), (homes, _) = _chained(word[place], per_text), _chained(home[place], per_text)
    inside = np.ones(len(words), bool)
    inside[np.concatenate(([0], np.cumsum(per_text + 1)))] = False
    here = np.flatnonzero(inside)
    return (np.concatenate([words[here], words[here] | CLASSES]),
            np.concatenate([homes[here - 1], homes[here + 1]]), np.concatenate([words[here - 1], words[here + 1]]))


def _dealt(word: np.ndarray, values: np.ndarray, parts: int) -> pa.RecordBatch:
    """Values of sorted words, in a row for each part of the vocabulary: its distinct
    words as ``of``, how many values each has as ``size``, and the ``values``."""
    first = np.flatnonzero(np.diff(word, prepend=~word[:1]))
    ends = np.append(first, len(word))
    words, size = word[first], np.diff(ends).astype("<u4")
    bounds = np.searchsorted(_part(words, parts), np.arange(parts + 1))
    found = np.flatnonzero(np.diff(bounds))
    cut = [(bounds[k], bounds[k + 1]) for k in found]
    return pa.RecordBatch.from_arrays(
        [pa.array(found, pa.int32()), pa.array([words[a:b].tobytes() for a, b in cut], pa.binary()),
         pa.array([size[a:b].tobytes() for a, b in cut], pa.binary()),
         pa.array([values[ends[a]:ends[b]].tobytes() for a, b in cut], pa.binary())], ["part", "of", "size", "values"])


DEALT = "part int, of binary, size binary, values binary"


def _part(word: np.ndarray, parts: int) -> np.ndarray:
    """Part of the vocabulary that holds each word: equal ranges of the hashes."""
    return ((word >> 32) + (1 << 31)) * parts >> 32


def _counted(held: list[np.ndarray], parts: int) -> pa.RecordBatch:
    """Equal neighbours (``word | side | class``) counted and dealt to the parts as
    cells, ``count << 7 | side | class``; empties ``held``."""
    every = np.concatenate(held)
    held.clear()
    every.sort()  # in place, as this is most of what a task holds
    new = np.ones(len(every), bool)
    np.not_equal(every[1:], every[:-1], out=new[1:])
    start = np.flatnonzero(new)
    keys, n = every[start], np.diff(start, append=len(every))
    del every, new, start
    return _dealt(keys & -CELLS, (n << CELL_BITS | keys & CELLS - 1).astype("<i4"), parts)


def count_shared_neighbours(stored: DataFrame, shared: Shared, parts: int) -> DataFrame:
    """How often the classes of frequent words stand beside each word, as cells; a
    word can be in many rows."""
    sent = stored.sparkSession.sparkContext.broadcast(shared)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        for block in _read_words(batches):
            key, home, _ = _neighbours(block, sent.value)
            held.append((key | home)[home >= 0])
            if sum(map(len, held)) > HELD_NEIGHBOURS:
                yield _counted(held, parts)
                release_memory()
        if held:
            yield _counted(held, parts)

    return stored.mapInArrow(tidy(count), DEALT)


def list_rare_neighbours(stored: DataFrame, shared: Shared, parts: int) -> DataFrame:
    """Every other word with ``word | side`` of each word beside it as its values."""
    sent = stored.sparkSession.sparkContext.broadcast(shared)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []

        def out() -> pa.RecordBatch:
            rare, key = map(np.concatenate, zip(*held))
            held.clear()
            order = np.argsort(rare)
            return _dealt(rare[order], key[order].astype("<i8"), parts)

        for block in _read_words(batches):
            key, home, other = _neighbours(block, sent.value)
            held.append((other[home < 0], key[home < 0]))
            if sum(len(rare) for rare, _ in held) > HELD_NEIGHBOURS // 4:
                yield out()
                release_memory()
        if held:
            yield out()

    return stored.mapInArrow(tidy(find), DEALT)


VOCABULARY = {"word": "<i8", "ending": "<i4", "n": "<i8", "class": "<i4"}


def _vocabulary_parts(classes: DataFrame, parts: int) -> DataFrame:
    """The words of ``classes`` with their columns as arrays, dealt to the parts."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def out() -> Iterator[pa.RecordBatch]:
            rows = pa.Table.from_batches(held)
            held.clear()
            columns = [rows[c].to_numpy().astype(kind) for c, kind in VOCABULARY.items()]
            part = _part(columns[0], parts)
            order = np.argsort(part, kind="stable")
            found, first = np.unique(part[order], return_index=True)
            for k, own in zip(found, np.split(order, first[1:])):
                row = _row([c[own] for c in columns], list(VOCABULARY))
                yield row.add_column(0, "part", pa.array([k], pa.int32()))

        for batch in batches:
            held.append(batch)
            if sum(map(len, held)) > HELD_WORDS:
                yield from out()
        if held:
            yield from out()

    return classes.select(*VOCABULARY).mapInArrow(tidy(deal), "part int, " + ", ".join(f"{c} binary" for c in VOCABULARY))


def _with_vocabulary(classes: DataFrame, dealt: DataFrame, parts: int) -> DataFrame:
    """Everything about a part of the vocabulary in one task, part after part."""
    rows = _vocabulary_parts(classes, parts).unionByName(dealt, allowMissingColumns=True)
    return rows.repartition("part").sortWithinPartitions("part")


def _each_part(batches: Iterator[pa.RecordBatch], values: str) -> Iterator[tuple[dict[str, np.ndarray], np.ndarray, np.ndarray]]:
    """Per part: its vocabulary in order of the words, and of everything dealt to it
    the place of the word there and the value."""

    def whole(rows: list[dict]) -> tuple[dict[str, np.ndarray], np.ndarray, np.ndarray]:
        def column(name: str, kind: str) -> np.ndarray:
            return np.frombuffer(b"".join(row[name] for row in rows if row[name] is not None), kind)

        words = {name: column(name, kind) for name, kind in VOCABULARY.items()}
        order = np.argsort(words["word"])
        words = {name: c[order] for name, c in words.items()}
        place = np.repeat(np.searchsorted(words["word"], column("of", "<i8")), column("size", "<u4"))
        return words, place, column("values", values)

    rows: list[dict] = []
    for batch in batches:
        for row in batch.to_pylist():
            if rows and rows[0]["part"] != row["part"]:
                yield whole(rows)
                rows = []
            rows.append(row)
    if rows:
        yield whole(rows)


def count_rare_neighbours(classes: DataFrame, rare: DataFrame, parts: int) -> DataFrame:
    """How often the classes of the other words stand beside each word, as cells."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        for words, place, key in _each_part(batches, "<i8"):
            held.append(key | words["class"][place])
            if sum(map(len, held)) > HELD_NEIGHBOURS:
                yield _counted(held, parts)
                release_memory()
        if held:
            yield _counted(held, parts)

    return _with_vocabulary(classes, rare, parts).mapInArrow(tidy(count), DEALT)


def move_words(classes: DataFrame, neighbours: DataFrame, joint: np.ndarray, parts: int) -> DataFrame:
    """Every word of ``classes`` in the class where its neighbours make the class
    bigrams ``joint`` likeliest.  Rows without a word hold the new bigram totals:
    the pair of classes as ``class`` and its count as ``n``."""
    logs, size = np.log(joint + 0.5), np.log(joint.sum(axis=1) + 0.5) + np.log(joint.sum(axis=0) + 0.5)
    gains = np.concatenate([logs, logs.T]) - size / 2  # every word has as many neighbours before as after it

    def move(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((CLASSES, CLASSES))
        for words, place, cells in _each_part(batches, "<i4"):
            order = np.argsort(place, kind="stable")
            place, cells = place[order], cells[order]
            for first in range(0, len(words["word"]), MOVED_WORDS):
                own = {name: c[first:first + MOVED_WORDS] for name, c in words.items()}
                a, b = np.searchsorted(place, [first, first + MOVED_WORDS])
                counts = np.bincount((place[a:b] - first) * CELLS + (cells[a:b] & CELLS - 1), weights=cells[a:b] >> CELL_BITS,
                                     minlength=len(own["word"]) * CELLS).reshape(-1, CELLS)
                new = 1 + np.argmax((counts @ gains)[:, 1:], axis=1)
                member = np.eye(CLASSES)[new]
                totals += counts[:, :CLASSES].T @ member + member.T @ counts[:, CLASSES:]
                yield pa.RecordBatch.from_arrays([pa.array(own["word"]), pa.array(own["ending"]), pa.array(own["n"]),
                                                  pa.array(new, pa.int32())], list(VOCABULARY))
        pair = np.flatnonzero(totals)
        none = pa.nulls(len(pair), pa.int64())
        yield pa.RecordBatch.from_arrays([none, none.cast(pa.int32()), pa.array(totals.ravel()[pair].astype(np.int64)),
                                          pa.array(pair, pa.int32())], list(VOCABULARY))

    return _with_vocabulary(classes, neighbours, parts).mapInArrow(tidy(move), "word long, ending int, n long, class int")


def cluster_words(stored: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """``word, ending, n, class`` for every word of ``vocabulary``, by its
    neighbours among the stored words.

    Exchange clustering of the most frequent words and of endings gives each word
    its first class.  Then all words move to their best class, sweep by sweep."""
    top = vocabulary.orderBy(F.desc("n"), "word").limit(CLUSTERED_WORDS).toArrow()
    words, counts, endings = (top[c].to_numpy() for c in ("word", "n", "ending"))
    by_ending = vocabulary.groupBy("ending").agg(F.sum("n").alias("n")).toArrow()
    tokens = np.zeros(1 << 16)
    tokens[by_ending["ending"].to_numpy()] = by_ending["n"]
    parts = 1 + int(tokens.sum()) // PART_TOKENS
    tokens -= np.bincount(endings, weights=counts, minlength=1 << 16)
    ending_unit = np.full(1 << 16, 1 + CLUSTERED_WORDS + CLUSTERED_ENDINGS)
    ending_unit[np.argsort(-tokens, kind="stable")[:CLUSTERED_ENDINGS]] = 1 + CLUSTERED_WORDS + np.arange(CLUSTERED_ENDINGS)
    by_hash = np.argsort(words)
    units = Units(words[by_hash], 1 + by_hash, ending_unit)
    pairs = count_pairs(stored, units)
    unit_class = cluster_units(pairs)
    member = np.eye(CLASSES)[unit_class]
    joint = member.T @ pairs @ member

    def start(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            home = unit_class[units.of(batch.column(0).to_numpy(), batch.column(1).to_numpy())]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(home, pa.int32())], ["word", "ending", "n", "class"])

    classes = _stored(vocabulary.select("word", "ending", "n").mapInArrow(tidy(start), "word long, ending int, n long, class int"))
    shared = _shared(classes)
    rare = _stored(list_rare_neighbours(stored, shared, parts))
    for _ in range(WORD_SWEEPS):
        neighbours = count_shared_neighbours(stored, shared, parts).unionByName(count_rare_neighbours(classes, rare, parts))
        moved = _stored(move_words(classes, neighbours, joint, parts))
        classes = moved.where("word is not null")
        joint = np.zeros(CLASSES * CLASSES)
        for pair, n in moved.where("word is null").groupBy("class").agg(F.sum("n")).collect():
            joint[pair] = n
        joint = joint.reshape(CLASSES, CLASSES)
        shared = _shared(classes)
    return classes


def count_moves(chains: DataFrame) -> np.ndarray:
    """How often each class follows each other one in ``chain``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = np.zeros(CLASSES * CLASSES, np.int64)
        for batch in batches:
            chain, _ = _joined(batch.column(0))
            pairs += np.bincount(chain[:-1] * CLASSES + chain[1:], minlength=CLASSES * CLASSES)
        found = np.flatnonzero(pairs)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(pairs[found])], ["pair", "n"])

    out = np.zeros(CLASSES * CLASSES)
    for pair, n in chains.mapInArrow(tidy(count), "pair long, n long").groupBy("pair").agg(F.sum("n")).collect():
        out[pair] = n
    return out.reshape(CLASSES, CLASSES)


def _joined(chains: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Classes of all texts in one chain that starts with a text's end, and the
    number of tokens of each text."""
    return (np.frombuffer(b"\0" + b"".join(chains.to_pylist()), np.uint8).astype(np.int64),
            pc.binary_length(chains).to_numpy(zero_copy_only=False))


def score_texts(docs: DataFrame, training: Column, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Score every row of ``docs`` by a model of the rows where ``training``:
    ``doc_id, n_tokens, n_known, train_tokens, base_score, score``.

    A text's tokens are its words, lower-cased in ASCII, and one end.
    ``base_score`` is the log10 probability by smoothed word counts alone,
    ``score`` that of the class model.  Rows are scored one by one, repeated and
    null ids included; a null text is empty.  Without training rows every token
    counts as unknown.  Other columns are left out."""
    learn = docs.where(training).select(F.col(text).alias("text"))
    n_texts, stored = learn.count(), store_words(learn)
    classes = cluster_words(stored, _stored(count_words(stored)))
    shared = _shared(classes)
    types, tokens = np.zeros(CLASSES), np.zeros(CLASSES)
    for home, n_words, n in classes.groupBy("class").agg(F.count("*"), F.sum("n")).collect():
        types[home], tokens[home] = n_words, n
    # A word never seen goes where most words of its ending are.
    ending_class = np.full(1 << 16, max(1, int(np.argmax(types))))
    usual = classes.groupBy("ending", "class").count().groupBy("ending").agg(F.max(F.struct("count", "class"))["class"])
    for ending, home in usual.collect():
        ending_class[ending] = home
    sent = docs.sparkSession.sparkContext.broadcast((shared, np.log10(shared.counts + 0.5), ending_class))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (frequent, log_counts, by_ending), row_number = sent.value, TaskContext.get().partitionId() << 40
        for batch in batches:
            for row, word, ending, text_of, per_text in _words(batch.column(1)):
                n = len(per_text)
                at, hit = frequent.find(word)
                home = by_ending[ending]
                home[hit] = frequent.classes[at[hit]]
                raw = _chained(home, per_text)[0][1:].astype(np.uint8).tobytes()
                stops = np.cumsum(per_text + 1)
                place = np.arange(len(word)) - np.repeat(np.cumsum(per_text) - per_text, per_text)
                bounds = pa.array(np.concatenate(([0], np.cumsum(np.bincount(text_of[~hit], minlength=n)))), pa.int32())
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(row, n), batch.column(2).slice(row, n), pa.array(row_number + np.arange(n)),
                    pa.array(np.bincount(text_of[hit], minlength=n)),
                    pa.array(np.bincount(text_of[hit], weights=log_counts[at[hit]], minlength=n).astype(np.float64)),
                    pa.array([raw[a:b] for a, b in zip(stops - per_text - 1, stops)], pa.binary()),
                    pa.ListArray.from_arrays(bounds, pa.array(word[~hit])),
                    pa.ListArray.from_arrays(bounds, pa.array(place[~hit], pa.int64())),
                ], ["doc_id", "training", "row", "known", "logs", "chain", "rare", "place"])
                row_number += n

    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), F.coalesce(training, F.lit(False)).alias("training"))
    id_type = rows.schema["doc_id"].dataType.simpleString()
    coded = _stored(rows.mapInArrow(tidy(encode), f"doc_id {id_type}, training boolean, row long, known long, logs double, "
                                            "chain binary, rare array<long>, place array<long>"))

    # No frequent word is left among the rare ones, so no key of this join is hot.
    rare = coded.select("row", F.explode(F.arrays_zip("rare", "place")).alias("r")).select("row", "r.place", F.col("r.rare").alias("word"))
    rare = rare.join(classes.select("word", "n", "class"), "word").groupBy("row").agg(
        F.sum(F.log10(F.col("n") + 0.5)).alias("rare_logs"), F.count("*").alias("rare_known"),
        F.collect_list(F.col("place") * CLASSES + F.col("class")).alias("put"))
    unknown = F.size("rare") - F.coalesce("rare_known", F.lit(0))
    logs = F.col("logs") + F.coalesce("rare_logs", F.lit(0.0)) + unknown * float(np.log10(0.5))
    joined = coded.join(rare, "row", "left").select(
        "doc_id", "training", (F.col("known") + F.coalesce("rare_known", F.lit(0))).alias("known"), logs.alias("logs"), "chain", "put")

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chain, size = _joined(batch.column(4))
            put, per_text = batch.column(5).flatten().to_numpy(), pc.fill_null(pc.list_value_length(batch.column(5)), 0)
            chain[1 + np.repeat(np.cumsum(size) - size, per_text) + put // CLASSES] = put % CLASSES
            raw, stops = chain[1:].astype(np.uint8).tobytes(), np.cumsum(size)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:4], pa.array([raw[a:b] for a, b in zip(stops - size, stops)], pa.binary())],
                ["doc_id", "training", "known", "logs", "chain"])

    filled = _stored(joined.mapInArrow(tidy(fill), f"doc_id {id_type}, training boolean, known long, logs double, chain binary"))
    joint = count_moves(filled.where("training").select("chain")) + 0.5
    moves = np.log10(joint / joint.sum(axis=1, keepdims=True))
    # Each class keeps the weight of half a count for words never seen.  The end
    # of a text is the only token of its class, so it costs nothing there.
    moves[:, 1:] -= np.log10(tokens + 0.5 * (types + 1))[1:]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chain, size = _joined(batch.column(3))
            total = np.bincount(np.repeat(np.arange(len(size)), size), weights=moves[chain[:-1], chain[1:]], minlength=len(size))
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(size, pa.int64()), pa.array(total.astype(np.float64))],
                                             ["doc_id", "known", "logs", "n_tokens", "moves"])

    n_tokens, n_types = int(tokens.sum()) + n_texts, int(types.sum()) + (n_texts > 0)
    base_spread = float(np.log10(n_tokens + 0.5 * (n_types + 1)))
    scored = filled.select("doc_id", "known", "logs", "chain").mapInArrow(
        tidy(score), f"doc_id {id_type}, known long, logs double, n_tokens long, moves double")
    return scored.select(
        "doc_id", "n_tokens", (F.col("known") + int(n_tokens > 0)).alias("n_known"), F.lit(n_tokens).cast("long").alias("train_tokens"),
        (F.col("logs") + float(np.log10(n_texts + 0.5)) - F.col("n_tokens") * base_spread).alias("base_score"),
        (F.col("logs") + F.col("moves")).alias("score"))
