"""Packing documents into token sequences of one length with little padding."""

from __future__ import annotations

import base64
from collections import defaultdict
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from vecpipe.llm.text import text_slices

ROWS_PER_BATCH = 2048

# How byte-level BPE vocabularies of this kind part a text before merging bytes.
PRE_TOKENS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def read_ranks(path: str) -> dict[bytes, int]:
    """Byte-level BPE ranks from a file with a base64 token and its id on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


# A token of its own wherever a text holds it; ranks files leave it out, its id follows theirs.
END_OF_TEXT = "<|endoftext|>"


def encoder(ranks: dict[bytes, int]) -> Callable[[str], np.ndarray]:
    """Function from a text to its token ids."""
    special = {END_OF_TEXT: max(ranks.values()) + 1}
    encoding = tiktoken.Encoding("ranks", pat_str=PRE_TOKENS, mergeable_ranks=ranks, special_tokens=special)
    return lambda text: encoding.encode_to_numpy(text, allowed_special="all")


class Piece(NamedTuple):
    doc: object
    start: int
    ids: np.ndarray
    doc_tokens: int


class Windows:
    """Sum-of-squares packing into windows of ``length`` tokens.

    ``levels[h]`` counts the open windows filled up to h. A piece goes where the sum of
    the squared counts grows least, which keeps all levels in use and so leaves a fitting
    gap for most pieces. Full windows leave at once.
    """

    def __init__(self, length: int):
        self.length = length
        self.levels = np.zeros(length + 1, np.int64)
        self.open: dict[int, list[list[Piece]]] = defaultdict(list)

    def add(self, piece: Piece) -> list[Piece] | None:
        """Places a piece of at most ``length`` tokens; returns a window that is full now."""
        size = len(piece.ids)
        level = self._best_level(size)
        window = self.open[level].pop() if level else []
        self.levels[level] -= level > 0
        window.append(piece)
        if level + size == self.length:
            return window
        self.levels[level + size] += 1
        self.open[level + size].append(window)
        return None

    def _best_level(self, size: int) -> int:
        before, after = self.levels[: self.length - size + 1], self.levels[size:]
        growth = 2 * (after - before) + 2
        growth[0] = 2 * after[0] + 1
        growth[-1] = 1 - 2 * before[-1] if len(growth) > 1 else 0
        growth[1:][before[1:] == 0] = np.iinfo(np.int64).max
        return len(growth) - 1 - int(growth[::-1].argmin())

    def rest(self) -> Iterator[list[Piece]]:
        """Closes the open windows: the emptiest are cut up to fill the gaps of the others."""
        left = [window for level in sorted(self.open, reverse=True) for window in self.open[level]]
        while left:
            window = left.pop(0)
            gap = self.length - sum(len(piece.ids) for piece in window)
            while gap and left:
                donor = left[-1]
                piece = donor.pop()
                if len(piece.ids) > gap:
                    cut = len(piece.ids) - gap
                    donor.append(piece._replace(ids=piece.ids[:cut]))
                    piece = piece._replace(start=piece.start + cut, ids=piece.ids[cut:])
                if not donor:
                    left.pop()
                window.append(piece)
                gap -= len(piece.ids)
            yield window


def packed(
    docs: DataFrame,
    ranks: dict[bytes, int],
    id_col: str = "doc_id",
    text_col: str = "text",
    length: int = 1024,
    end_id: int = 0,
) -> DataFrame:
    """Tokenizes documents and packs them into sequences of ``length`` tokens.

    Each document's tokens end with ``end_id``. What fills whole windows is cut off; the
    remainders are packed by ``Windows``. Every task packs the documents it reads, so
    nothing is shuffled, and pads one sequence at most.

    Returns a row per piece: id, ``start`` (tokens of its document before it), ``tokens``
    (ids as little-endian 32-bit integers), ``doc_tokens``, ``sequence_id`` (unique, with
    gaps) and ``offset`` in the sequence. An empty or NULL text is its end token alone.
    Equal rows are packed one by one.
    """
    id_type = docs.schema[id_col].dataType
    schema = (
        T.StructType().add(id_col, id_type).add("start", "long").add("tokens", "binary")
        .add("doc_tokens", "long").add("sequence_id", "long").add("offset", "long")
    )

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, windows = encoder(ranks), Windows(length)
        sequence, rows, arrow_id = TaskContext.get().partitionId() << 40, [], None

        def close(window: list[Piece]) -> None:
            nonlocal sequence
            offset = 0
            for piece in window:
                rows.append((piece.doc, piece.start, piece.ids.tobytes(), piece.doc_tokens, sequence, offset))
                offset += len(piece.ids)
            sequence += 1

        def flushed() -> pa.RecordBatch:
            kinds = [arrow_id, pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            columns = [pa.array(column, kind) for column, kind in zip(zip(*rows), kinds, strict=True)]
            rows.clear()
            return pa.RecordBatch.from_arrays(columns, schema.names)

        for batch in batches:
            arrow_id = batch.column(0).type
            for first, stop in text_slices(batch.column(1)):
                part = batch.slice(first, stop - first)
                for doc, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist(), strict=True):
                    ids = np.append(encode(text or ""), np.uint32(end_id)).astype("<u4", copy=False)
                    for start in range(0, len(ids), length):
                        full = windows.add(Piece(doc, start, ids[start : start + length], len(ids)))
                        if full:
                            close(full)
                        if len(rows) >= ROWS_PER_BATCH:
                            yield flushed()
        for window in windows.rest():
            close(window)
            if len(rows) >= ROWS_PER_BATCH:
                yield flushed()
        if rows:
            yield flushed()

    return docs.select(id_col, text_col).mapInArrow(pack, schema)
