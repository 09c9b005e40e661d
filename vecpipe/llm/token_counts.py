"""Token counts that follow edits without encoding whole documents again.

A document's text is cut where a word ends and white space begins; pre-tokens never
cross such a place, so the counts of the parts add up. The parts are the leaves of a
segment tree whose nodes hold sums of characters and tokens. An edit encodes the leaves
that it touches, with the characters beside it, and updates the sums above them.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from vecpipe.llm.packing import encoder
from vecpipe.llm.text import text_slices

LEAF = 256  # characters of a leaf at least, save the last
CUT = re.compile(r"(?<=\S)(?=[ \n\t])")

TREE = "chars array<int>, tokens array<int>"
KINDS = [pa.string(), pa.list_(pa.int32()), pa.list_(pa.int32()), pa.int64(), pa.int64(), pa.int64()]


class TokenTree:
    """Sums of characters and tokens over a text's leaves; node i is above 2i and 2i+1."""

    def __init__(self, chars: np.ndarray, tokens: np.ndarray):
        self.chars, self.tokens = chars, tokens

    @classmethod
    def of(cls, text: str, count: Callable[[str], int]) -> TokenTree:
        ends = []
        while not ends or ends[-1] < len(text):
            cut = CUT.search(text, (ends[-1] if ends else 0) + LEAF)
            ends.append(cut.start() if cut else len(text))
        leaves = 1 << (len(ends) - 1).bit_length()
        chars, tokens = np.zeros(2 * leaves, np.int32), np.zeros(2 * leaves, np.int32)
        starts = [0, *ends[:-1]]
        chars[leaves : leaves + len(ends)] = np.subtract(ends, starts)
        tokens[leaves : leaves + len(ends)] = [count(text[a:b]) for a, b in zip(starts, ends, strict=True)]
        for i in range(leaves - 1, 0, -1):
            chars[i], tokens[i] = chars[2 * i] + chars[2 * i + 1], tokens[2 * i] + tokens[2 * i + 1]
        return cls(chars, tokens)

    def leaf(self, at: int) -> tuple[int, int]:
        """Node and start of the leaf with the character ``at``, or the last with any."""
        at, node, start = max(0, min(at, int(self.chars[1]) - 1)), 1, 0
        while 2 * node < len(self.chars):
            node *= 2
            if at - start >= self.chars[node]:
                start += int(self.chars[node])
                node += 1
        return node, start

    def _set(self, node: int, chars: int, tokens: int) -> None:
        more_chars, more_tokens = chars - self.chars[node], tokens - self.tokens[node]
        while node:
            self.chars[node] += more_chars
            self.tokens[node] += more_tokens
            node //= 2

    def edit(self, text: str, start: int, removed: int, inserted: str, count: Callable[[str], int]) -> tuple[str, int]:
        """Replaces ``removed`` characters from ``start``; returns the new text and how many
        characters were encoded."""
        start = max(0, min(start, len(text)))
        stop = min(start + max(0, removed), len(text))
        first, begin = self.leaf(start - 1)
        last, end = self.leaf(stop)
        end += int(self.chars[last])
        part = text[begin:start] + inserted + text[stop:end]
        for node in range(first + 1, last + 1):
            if self.chars[node]:
                self._set(node, 0, 0)
        self._set(first, len(part), count(part))
        return text[:start] + inserted + text[stop:], len(part)


def counter(ranks: dict[bytes, int]) -> Callable[[str], int]:
    encode = encoder(ranks)
    return lambda text: len(encode(text))


def token_trees(docs: DataFrame, ranks: dict[bytes, int], text_col: str = "text") -> DataFrame:
    """Adds the trees of the documents' texts, as columns ``chars`` and ``tokens``.

    ``tokens[1]`` is a text's token count. An empty or NULL text has a tree of one leaf
    with 0 tokens. Columns of these names are replaced.
    """
    docs = docs.drop("chars", "tokens")
    schema = T.StructType([*docs.schema.fields, *T.StructType.fromDDL(TREE).fields])
    at = docs.columns.index(text_col)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = counter(ranks)
        for batch in batches:
            for start, stop in text_slices(batch.column(at)):
                part = batch.slice(start, stop - start)
                trees = [TokenTree.of(text or "", count) for text in part.column(at).to_pylist()]
                found = [pa.array([getattr(t, name) for t in trees], pa.list_(pa.int32())) for name in ("chars", "tokens")]
                yield pa.RecordBatch.from_arrays([*part.columns, *found], schema.names)

    return docs.mapInArrow(build, schema)


def edited_counts(trees: DataFrame, ranks: dict[bytes, int], id_col: str = "doc_id", text_col: str = "text", edits_col: str = "edits") -> DataFrame:
    """Applies each document's edits and updates its tree.

    ``edits`` is an array of (start, removed, inserted), in characters of the text before
    any edit; later places are edited first, and places beyond the text mean its end.

    Returns a row per input row: id, edited ``text``, its tree, ``n_tokens`` before,
    ``edited_tokens`` after, and ``encoded_chars``, the characters that were encoded.
    NULL edits and NULL parts of an edit count as none, 0 or empty.
    """
    rows = trees.select(id_col, text_col, edits_col, "chars", "tokens")
    schema = T.StructType([trees.schema[id_col]]).add("text", "string")
    for field in T.StructType.fromDDL(f"{TREE}, n_tokens long, edited_tokens long, encoded_chars long").fields:
        schema = schema.add(field)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = counter(ranks)
        for batch in batches:
            for first, stop in text_slices(batch.column(1)):
                part, found = batch.slice(first, stop - first), []
                for text, edits, chars, tokens in zip(*(c.to_pylist() for c in part.columns[1:]), strict=True):
                    text, tree, encoded = text or "", TokenTree(np.array(chars, np.int32), np.array(tokens, np.int32)), 0
                    before = int(tree.tokens[1])
                    places = [(e["start"] or 0, e["removed"] or 0, e["inserted"] or "") for e in edits or [] if e]
                    for start, removed, inserted in sorted(places, key=lambda e: e[0], reverse=True):
                        text, size = tree.edit(text, start, removed, inserted, count)
                        encoded += size
                    found.append((text, tree.chars, tree.tokens, before, int(tree.tokens[1]), encoded))
                columns = [pa.array(c, f) for c, f in zip(zip(*found, strict=True), KINDS, strict=True)]
                yield pa.RecordBatch.from_arrays([part.column(0), *columns], schema.names)

    return rows.mapInArrow(apply, schema)
