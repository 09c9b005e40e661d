"""A language model of word classes: Brown clustering by exchange, and its text scores.

Every word belongs to a class; the probability of a text is the product over its words of
P(class | class before) P(word | class). The most frequent words and the groups of words with
like endings are clustered by exchange on the Spark driver. Spark then moves every other word
seen often enough to the class that suits its neighbours best. Words seen too rarely, or
never, keep the class of their ending. Word counts cover the whole training text and are exact.

Counts and classes of frequent words travel with the tasks. Those of all others are joined to
their places in the texts, so a vocabulary of any size gives the same model.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vecpipe.llm.text import BYTE_CODES, Words, hashed_words, mix, ragged, text_slices

CLASSES = 64
OWN_WORDS = 768  # most frequent words, which the classes are built from
ENDINGS = 255  # groups of endings, which stand for all other words at first
LEARNED_COUNT = 5  # words seen this often get a class by their own neighbours
UNITS = OWN_WORDS + ENDINGS + 1  # the last is the end of a text
END = UNITS - 1
# Counts and classes of the most frequent words go to every task, up to this many words (4 MB).
MAX_SHARED = 1 << 18
JOINED = CLASSES + 1  # stands for the class of a word that is joined later
SMOOTHING = 0.1
MAX_CELLS = 1 << 21  # counts of words and neighbours that a task gathers before it passes them on


def ending(words: Words) -> np.ndarray:
    """Group of each word's ending: its last two bytes, hashed."""
    first, last, data = words.first, words.last, words.data
    before = np.where(last > first, BYTE_CODES[data[last - 1]], 0)
    return (mix(BYTE_CODES[data[last]] + np.uint64(3) * before) % np.uint64(ENDINGS)).astype(np.int64)


def lookup(keys: np.ndarray, asked: np.ndarray) -> np.ndarray:
    """Positions of values in sorted keys; -1 where absent."""
    if not len(keys):
        return np.full(len(asked), -1)
    at = np.minimum(np.searchsorted(keys, asked), len(keys) - 1)
    return np.where(keys[at] == asked, at, -1)


def word_counts(docs: DataFrame) -> DataFrame:
    """(word, ending, n) over all texts, words as hashes."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = []
            for start, stop in text_slices(batch.column(0)):
                words = hashed_words(batch.column(0).slice(start, stop - start))
                word, at, n = np.unique(words.hashes, return_index=True, return_counts=True)
                parts.append((word, ending(words)[at] if len(at) else at, n))
            if parts:
                word, end, n = map(np.concatenate, zip(*parts, strict=True))
                word, at, inverse = np.unique(word, return_index=True, return_inverse=True)
                n = np.bincount(inverse, n, minlength=len(word)).astype(np.int64)
                columns = [pa.array(word.view(np.int64)), pa.array(end[at].astype(np.int32)), pa.array(n)]
                yield pa.RecordBatch.from_arrays(columns, ["word", "ending", "n"])

    counted = docs.select("text").mapInArrow(count, "word long, ending int, n long")
    return counted.groupBy("word").agg(F.min("ending").alias("ending"), F.sum("n").alias("n"))


def unit_sequence(words: Words, own: np.ndarray, own_unit: np.ndarray) -> np.ndarray:
    """Units of a batch's words with an end before the first text and after each."""
    at = lookup(own, words.hashes)
    unit = np.where(at >= 0, own_unit[at] if len(own) else 0, OWN_WORDS + ending(words))
    return np.concatenate([[END], np.insert(unit, words.counts.cumsum(), END)])


def unit_pairs(docs: DataFrame, own: np.ndarray, own_unit: np.ndarray) -> np.ndarray:
    """How often each unit follows each other one, over all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(UNITS * UNITS, np.int64)
        for batch in batches:
            for start, stop in text_slices(batch.column(0)):
                unit = unit_sequence(hashed_words(batch.column(0).slice(start, stop - start)), own, own_unit)
                found += np.bincount(unit[:-1] * UNITS + unit[1:], minlength=len(found))
        cell = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(cell.astype(np.int32)), pa.array(found[cell])], ["cell", "n"])

    table = docs.select("text").mapInArrow(count, "cell int, n long").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    pairs = np.zeros(UNITS * UNITS)
    pairs[table["cell"].to_numpy()] = table["n"].to_numpy()
    return pairs.reshape(UNITS, UNITS)


def exchange_classes(pairs: np.ndarray, classes: int = CLASSES, rounds: int = 8) -> np.ndarray:
    """Assigns units to classes so that neighbouring classes tell most about each other.

    Each unit in turn moves to the class that raises the likelihood of the class pairs
    most, until a round moves none. The last unit keeps the last class for itself.
    """

    def f(x: np.ndarray) -> np.ndarray:
        return x * np.log(np.maximum(x, 1))

    units = len(pairs)
    by_count = np.argsort(-pairs[:-1].sum(axis=1), kind="stable")
    member = np.full(units, classes)
    member[by_count] = np.arange(units - 1) % classes
    own = np.eye(classes + 1)[member]
    after, before = pairs @ own, pairs.T @ own
    table = own.T @ after
    each = np.arange(classes + 1)
    for _ in range(rounds):
        moved = 0
        for u in by_count:
            old, same = member[u], pairs[u, u]
            right, left = after[u].copy(), before[u].copy()
            if not right.any() and not left.any():
                continue
            right[old] -= same
            left[old] -= same
            table[old] -= right
            table[:, old] -= left
            table[old, old] -= same
            gain = (f(table + right) - f(table)).sum(axis=1) + (f(table.T + left) - f(table.T)).sum(axis=1)
            own_cell = table[each, each]
            gain += f(own_cell + right + left + same) + f(own_cell) - f(own_cell + right) - f(own_cell + left)
            rows, columns = table.sum(axis=1), table.sum(axis=0)
            gain -= f(rows + right.sum() + same) - f(rows) + f(columns + left.sum() + same) - f(columns)
            new = int(gain[:-1].argmax())
            new = old if gain[new] <= gain[old] + 1e-9 else new
            table[new] += right
            table[:, new] += left
            table[new, new] += same
            if new != old:
                moved += 1
                member[u] = new
                after[:, old] -= pairs[:, u]
                after[:, new] += pairs[:, u]
                before[:, old] -= pairs[u]
                before[:, new] += pairs[u]
        if not moved:
            break
    return member


def class_sequence(words: Words, word: np.ndarray, word_class: np.ndarray, ending_class: np.ndarray) -> np.ndarray:
    """Classes of a batch's words, laid out as by ``unit_sequence``; ``word`` is sorted."""
    at = lookup(word, words.hashes)
    cls = np.where(at >= 0, word_class[at] if len(word) else 0, ending_class[ending(words)])
    return np.concatenate([[CLASSES], np.insert(cls, words.counts.cumsum(), CLASSES)])


def class_pairs(docs: DataFrame, word: np.ndarray, word_class: np.ndarray, ending_class: np.ndarray) -> np.ndarray:
    """How often each class follows each other one, over all texts; without pairs of a class joined later."""
    size = JOINED + 1

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(size * size, np.int64)
        for batch in batches:
            for start, stop in text_slices(batch.column(0)):
                cls = class_sequence(hashed_words(batch.column(0).slice(start, stop - start)), word, word_class, ending_class)
                found += np.bincount(cls[:-1] * size + cls[1:], minlength=len(found))
        cell = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(cell.astype(np.int32)), pa.array(found[cell])], ["cell", "n"])

    table = docs.select("text").mapInArrow(count, "cell int, n long").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    pairs = np.zeros(size * size)
    pairs[table["cell"].to_numpy()] = table["n"].to_numpy()
    return pairs.reshape(size, size)[:JOINED, :JOINED]


def neighbour_gains(pairs: np.ndarray) -> np.ndarray:
    """What a word in each class gains by each class c before it (row c) and after it (row ``CLASSES + 1 + c``)."""
    smooth = pairs + SMOOTHING
    told = np.log(smooth * smooth.sum() / smooth.sum(axis=1, keepdims=True) / smooth.sum(axis=0))
    return np.vstack([told[:, :CLASSES], told[:CLASSES].T])


def likeliest_classes(counted: DataFrame, gains: np.ndarray) -> DataFrame:
    """(word, class, n) from counts (word, beside, n) of the rows of ``gains``; n is how often the word occurs."""
    worth = np.hstack([gains, np.arange(len(gains))[:, None] < len(gains) // 2])
    word_type = counted.schema["word"].dataType.simpleString()
    dtype = np.int32 if word_type == "int" else np.int64

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, total = np.zeros(0, dtype), np.zeros((0, CLASSES + 1))

        def table(word: np.ndarray, total: np.ndarray) -> pa.RecordBatch:
            columns = [pa.array(word), pa.array(total[:, :CLASSES].argmax(axis=1)), pa.array(total[:, CLASSES].astype(np.int64))]
            return pa.RecordBatch.from_arrays(columns, ["word", "class", "n"])

        for batch in batches:
            at, beside, n = (column.to_numpy() for column in batch.columns)
            at, total = np.append(last, at), np.vstack([total, worth[beside] * n[:, None]])
            if len(at):
                first = np.flatnonzero(np.append(True, at[1:] != at[:-1]))
                at, total = at[first], np.add.reduceat(total, first)
                yield table(at[:-1], total[:-1])
                last, total = at[-1:], total[-1:]
        yield table(last, total)

    by_word = counted.repartition("word").sortWithinPartitions("word")
    return by_word.mapInArrow(choose, f"word {word_type}, class long, n long")


def neighbour_classes(
    docs: DataFrame, word: np.ndarray, word_class: np.ndarray, ending_class: np.ndarray, open_words: np.ndarray, pairs: np.ndarray
) -> np.ndarray:
    """Moves each open word to the class that makes the classes beside it likeliest.

    ``open_words`` marks the words to move, ``pairs`` counts the current classes. Tasks pass
    on how often each word has each class before and after it; a word's counts are then
    weighed where they meet, and only its class comes back.
    """
    size = CLASSES + 1

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells, n = np.zeros(0, np.int64), np.zeros(0, np.int64)

        def table() -> pa.RecordBatch:
            at, beside = np.divmod(cells, 2 * size)
            columns = [pa.array(at.astype(np.int32)), pa.array(beside.astype(np.int16)), pa.array(n.astype(np.int32))]
            return pa.RecordBatch.from_arrays(columns, ["word", "beside", "n"])

        for batch in batches:
            for start, stop in text_slices(batch.column(0)):
                words = hashed_words(batch.column(0).slice(start, stop - start))
                cls = class_sequence(words, word, word_class, ending_class)
                at = lookup(word, words.hashes)
                at = np.where((at >= 0) & open_words[at], at, -1) if len(word) else at
                at = np.insert(at, words.counts.cumsum(), -1)
                here = np.flatnonzero(at >= 0)
                new = np.concatenate([at[here] * 2 * size + cls[here], at[here] * 2 * size + size + cls[here + 2]])
                cells, inverse = np.unique(np.append(cells, new), return_inverse=True)
                n = np.bincount(inverse, np.append(n, np.ones(len(new), np.int64)), minlength=len(cells)).astype(np.int64)
                if len(cells) > MAX_CELLS:
                    yield table()
                    cells, n = cells[:0], n[:0]
        yield table()

    counted = docs.select("text").mapInArrow(count, "word int, beside short, n int")
    chosen = likeliest_classes(counted, neighbour_gains(pairs)).toArrow()
    moved = word_class.copy()
    moved[chosen["word"].to_numpy()] = chosen["class"].to_numpy()
    return moved


def other_classes(docs: DataFrame, word: np.ndarray, word_class: np.ndarray, ending_class: np.ndarray, pairs: np.ndarray) -> DataFrame:
    """(word, class) of all words not in ``word`` that are seen often enough, chosen as by ``neighbour_classes``."""
    size = CLASSES + 1

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in text_slices(batch.column(0)):
                words = hashed_words(batch.column(0).slice(start, stop - start))
                cls = class_sequence(words, word, word_class, ending_class)
                rare = np.flatnonzero(lookup(word, words.hashes) < 0)
                here = rare + 1 + np.repeat(np.arange(len(words.counts)), words.counts)[rare]
                found, at = np.unique(words.hashes[rare], return_inverse=True)
                cells = np.concatenate([at * 2 * size + cls[here - 1], at * 2 * size + size + cls[here + 1]])
                cells, n = np.unique(cells, return_counts=True)
                at, beside = np.divmod(cells, 2 * size)
                columns = [pa.array(found[at].view(np.int64)), pa.array(beside.astype(np.int16)), pa.array(n.astype(np.int32))]
                yield pa.RecordBatch.from_arrays(columns, ["word", "beside", "n"])

    counted = docs.select("text").mapInArrow(count, "word long, beside short, n int")
    return likeliest_classes(counted, neighbour_gains(pairs)).where(F.col("n") >= LEARNED_COUNT).select("word", "class")


def places(words: Words, cls: np.ndarray, rare: np.ndarray, ending_class: np.ndarray) -> np.ndarray:
    """The classes before and after each rare word and that of its ending, as one number; ``cls`` as by ``class_sequence``."""
    here = np.flatnonzero(rare)
    at = here + 1 + np.repeat(np.arange(len(words.counts)), words.counts)[here]
    return ((cls[at - 1] * (JOINED + 1) + cls[at + 1]) * (JOINED + 1) + ending_class[ending(words)[here]]).astype(np.int32)


def joined_words(texts: DataFrame, words: DataFrame) -> DataFrame:
    """(row, n, before, class, after) of each of the ``others`` of all texts, by their ``places``.

    ``words`` has the count and, if learned, the class of each word. Of two such words side
    by side, the pair is told by the second: ``after`` is then ``JOINED``.
    """
    size = JOINED + 1
    each = texts.select("row", "places", F.posexplode("others").alias("at", "word")).withColumn("place", F.get("places", "at"))
    found = each.drop("places").join(words, "word", "left")
    found = found.withColumn("class", F.coalesce("class", F.col("place") % size).cast("int"))
    before = F.floor(F.col("place") / (size * size)).cast("int")
    in_order = Window.partitionBy("row").orderBy("at")
    return found.select(
        "row", "n", F.when(before == JOINED, F.lag("class").over(in_order)).otherwise(before).alias("before"),
        "class", (F.floor(F.col("place") / size) % size).cast("int").alias("after"),
    )


def other_pairs(docs: DataFrame, word: np.ndarray, word_class: np.ndarray, ending_class: np.ndarray, words: DataFrame) -> np.ndarray:
    """Counts of the class pairs that ``class_pairs`` leaves out, where classes are joined."""

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in text_slices(batch.column(0)):
                found = hashed_words(batch.column(0).slice(start, stop - start))
                cls = class_sequence(found, word, word_class, np.full(ENDINGS, JOINED))
                rare = lookup(word, found.hashes) < 0
                text = np.repeat(np.arange(len(found.counts)), found.counts)
                offsets = pa.array(np.append(0, np.bincount(text[rare], minlength=len(found.counts)).cumsum()).astype(np.int32))
                lists = [found.hashes[rare].view(np.int64), places(found, cls, rare, ending_class)]
                yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(offsets, pa.array(x)) for x in lists], ["others", "places"])

    marked = docs.select("text").mapInArrow(mark, "others array<long>, places array<int>")
    marked = marked.withColumn("row", F.monotonically_increasing_id()).checkpoint()
    table = joined_words(marked, words).groupBy("before", "class", "after").agg(F.count("*").alias("n")).toArrow()
    before, cls, after, n = (table[c].to_numpy() for c in ("before", "class", "after", "n"))
    pairs = np.zeros((JOINED + 1, JOINED + 1))
    np.add.at(pairs, (before, cls), n)
    np.add.at(pairs, (cls, after), n)
    return pairs[:JOINED, :JOINED]


def class_scores(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", held_out=None) -> DataFrame:
    """Log10 probabilities of all texts under a class model of those not held out.

    ``held_out`` is a boolean column (by default: nothing is). Words are parted by spaces,
    with A-Z in lower case; each text ends with an end token. Every count is exact, and every
    word seen often enough has a class of its own.

    Returns a row per input row: id, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen
    in training), ``train_tokens``, ``base_score`` (the smoothed unigram model) and
    ``score``. A text without words is its end token alone.
    """
    flag = F.coalesce(held_out if held_out is not None else F.lit(False), F.lit(True))
    rows = docs.select(F.col(id_col).alias("id"), flag.alias("held_out"), F.col(text_col).alias("text"))
    training = rows.where("not held_out")
    counts = word_counts(training).checkpoint()
    texts = training.count()

    step = F.floor(4 * F.log2("n")).cast("int")
    groups = {r["step"]: r["words"] for r in counts.groupBy(step.alias("step")).agg(F.count("*").alias("words")).collect()}
    shared, least = 0, max(groups, default=0) + 1
    for s in sorted(groups, reverse=True):
        shared += groups[s]
        if shared > MAX_SHARED:
            break
        least = s
    frequent = counts.where(step >= least).toArrow().sort_by([("n", "descending"), ("word", "ascending")])
    word, n = frequent["word"].to_numpy().view(np.uint64), frequent["n"].to_numpy()

    own = word[:OWN_WORDS]
    own_unit = np.argsort(own)
    member = exchange_classes(unit_pairs(training, own[own_unit], own_unit))
    ending_class = member[OWN_WORDS:END]

    # Words with a class of their own; the others count with their endings.
    learned = int((n >= LEARNED_COUNT).sum())
    word_ending = frequent["ending"].to_numpy()
    word_class = ending_class[word_ending[:learned]] if learned else np.zeros(0, np.int64)
    own_learned = min(learned, OWN_WORDS)
    word_class[:own_learned] = member[:own_learned]
    order = np.argsort(word[:learned])
    known_word, word_class = word[:learned][order], word_class[order]
    pairs = class_pairs(training, known_word, word_class, ending_class)
    # Whether words beyond those sent to the tasks are learned too: their classes are joined.
    joins = any(4 * np.log2(LEARNED_COUNT) < s + 1 <= least for s in groups)
    words, rest_class = counts.select("word", "n"), ending_class
    if joins:
        others = other_classes(training, known_word, word_class, ending_class, pairs)
        words = counts.join(others, "word", "left").checkpoint()
        rest_class = np.full(ENDINGS, JOINED)
    word_class = neighbour_classes(training, known_word, word_class, ending_class, order >= OWN_WORDS, pairs)
    pairs = class_pairs(training, known_word, word_class, rest_class) + SMOOTHING
    if joins:
        pairs += other_pairs(training, known_word, word_class, ending_class, words)
    moves = np.log10(pairs / pairs.sum(axis=1, keepdims=True))

    by_ending = counts.groupBy("ending").agg(F.sum("n").alias("n"), F.count("*").alias("words")).toArrow()
    ending_n, ending_words = np.zeros(ENDINGS), np.zeros(ENDINGS)
    at = by_ending["ending"].to_numpy()
    ending_n[at], ending_words[at] = by_ending["n"].to_numpy(), by_ending["words"].to_numpy()
    tokens, kinds = ending_n.sum() + texts, ending_words.sum() + (texts > 0)
    ending_n -= np.bincount(word_ending[:learned], n[:learned], minlength=ENDINGS)
    ending_words -= np.bincount(word_ending[:learned], minlength=ENDINGS)
    class_n = np.bincount(ending_class, ending_n, CLASSES + 1) + np.bincount(word_class, n[:learned][order], CLASSES + 1)
    class_words = np.bincount(ending_class, ending_words, CLASSES + 1) + np.bincount(word_class, minlength=CLASSES + 1)
    if joins:
        moved = words.where("class is not null").groupBy("ending", "class").agg(F.sum("n").alias("n"), F.count("*").alias("words")).toArrow()
        start, to = ending_class[moved["ending"].to_numpy()], moved["class"].to_numpy()
        for total, part in ((class_n, moved["n"].to_numpy()), (class_words, moved["words"].to_numpy())):
            np.add.at(total, to, part)
            np.subtract.at(total, start, part)
    class_n[CLASSES], class_words[CLASSES] = texts, texts > 0
    # What each step from class to class is worth; 0 where one of them is joined later.
    worth = np.zeros((JOINED + 1, JOINED + 1))
    worth[:JOINED, :JOINED] = moves - np.log10(class_n + SMOOTHING * (class_words + 1))
    order = np.argsort(word)
    word, log_n = word[order], np.log10(n[order] + SMOOTHING)
    log_end = np.log10(texts + SMOOTHING)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in text_slices(batch.column(2)):
                part = batch.slice(start, stop - start)
                words = hashed_words(part.column(2))
                text = np.repeat(np.arange(len(part)), words.counts)
                cls = class_sequence(words, known_word, word_class, rest_class)
                steps = np.concatenate([[0.0], worth[cls[:-1], cls[1:]].cumsum()])
                begin, end = ragged(words.counts + 1)
                at = lookup(word, words.hashes)
                known, rare = at >= 0, at < 0
                logs = np.bincount(text, np.where(known, log_n[at] if len(word) else 0, 0), minlength=len(part)) + log_end
                offsets = np.concatenate([[0], np.bincount(text[rare], minlength=len(part)).cumsum()]).astype(np.int32)
                others = pa.ListArray.from_arrays(offsets, words.hashes[rare].view(np.int64))
                found = np.bincount(text[known], minlength=len(part)) + (texts > 0)
                columns = [part.column(0), part.column(1), pa.array(words.counts + 1), pa.array(found), pa.array(logs)]
                columns += [pa.array(steps[end] - steps[begin]), others]
                if joins:
                    columns.append(pa.ListArray.from_arrays(offsets, pa.array(places(words, cls, rare, ending_class))))
                yield pa.RecordBatch.from_arrays(columns, names)

    id_type = docs.schema[id_col].dataType.simpleString()
    schema = f"id {id_type}, held_out boolean, n_tokens long, known long, logs double, steps double, others array<long>"
    names = ["id", "held_out", "n_tokens", "known", "logs", "steps", "others"]
    if joins:
        schema, names = schema + ", places array<int>", [*names, "places"]
    scored = rows.mapInArrow(score, schema).withColumn("row", F.monotonically_increasing_id()).checkpoint()
    if joins:
        gain = F.lit(worth.ravel())
        others = joined_words(scored, words).withColumn(
            "steps", F.get(gain, F.col("before") * (JOINED + 1) + F.col("class")) + F.get(gain, F.col("class") * (JOINED + 1) + F.col("after"))
        )
    else:
        others = scored.select("row", F.explode("others").alias("word")).join(words, "word", "left").withColumn("steps", F.lit(0.0))
    others = others.groupBy("row").agg(
        F.count("n").alias("more_known"),
        F.sum(F.log10(F.coalesce("n", F.lit(0)) + SMOOTHING)).alias("more_logs"),
        F.sum("steps").alias("more_steps"),
    )
    logs = F.col("logs") + F.coalesce("more_logs", F.lit(0.0))
    return scored.drop("others").join(others, "row", "left").select(
        F.col("id").alias(id_col),
        "held_out",
        "n_tokens",
        (F.col("known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(int(tokens)).cast("long").alias("train_tokens"),
        (logs - F.col("n_tokens") * float(np.log10(tokens + SMOOTHING * (kinds + 1)))).alias("base_score"),
        (logs + F.col("steps") + F.coalesce("more_steps", F.lit(0.0))).alias("score"),
    )
