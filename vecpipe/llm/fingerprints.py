"""Document fingerprints made of closed syncmers.

A window of ``WINDOW`` bytes is an anchor when the smallest of its inner substrings
(by hash) is the first or the last. That depends on the window alone, so an edit
changes only anchors that touch it, and texts with a passage in common share the
anchors within it, wherever it stands. A fingerprint keeps every distinct anchor, so it
grows with its text and a short passage shows between long texts too.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vecpipe.llm.text import mix, text_slices

WINDOW = 24  # bytes of a window, about five words
INNER = 8  # bytes of its inner substrings
SPAN = 1 << 18  # windows of a text examined at a time
SLICE = 1 << 21  # bytes of text whose fingerprints are held at a time


def anchors(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of all anchors of a text.

    A text shorter than a window is padded to one; if no window is an anchor, that with
    the smallest hash is. An empty text has none. A long text is worked through in spans.
    """
    if not text:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    text = text.ljust(WINDOW, b"\0")
    positions, hashes, least = [], [], []
    for start in range(0, len(text) - WINDOW + 1, SPAN):
        part = text[start : start + SPAN + WINDOW - 1]
        inner = mix(np.ndarray(len(part) - INNER + 1, "<u8", part, strides=(1,)) + np.uint64(1))
        span = WINDOW - INNER + 1
        low, width = inner, 1
        while 2 * width <= span:
            low, width = np.minimum(low[:-width], low[width:]), 2 * width
        low = np.minimum(low[: len(low) - span + width], low[span - width :])
        first, last = inner[: len(low)], inner[span - 1 :]
        at = np.flatnonzero((first == low) | (last == low))
        windows = mix(first + mix(inner[INNER : INNER + len(low)] + mix(last)))
        positions.append(at + start)
        hashes.append(windows[at])
        least.append((windows.min(), start + int(windows.argmin())))
    if not any(map(len, positions)):
        smallest, at = min(least)
        return np.array([at]), np.array([smallest])
    return np.concatenate(positions), np.concatenate(hashes)


def distinct_anchors(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Hashes (their low halves) of a text's distinct anchors, sorted, and the first position of each."""
    at, hashes = anchors(text)
    hashes, first = np.unique(hashes.astype(np.uint32), return_index=True)
    return hashes, at[first]


def in_hex(hashes: np.ndarray, positions: np.ndarray) -> str:
    """Distinct anchors as a fingerprint: the hash and position of each in hex."""
    return np.stack([hashes, positions], axis=1).astype(">u4").tobytes().hex()


def encoded(text: bytes) -> str:
    """The fingerprint of a text: all distinct anchors by hash, each with its first position."""
    return in_hex(*distinct_anchors(text))


def decoded(fingerprint: str) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and positions of a fingerprint's anchors."""
    pairs = np.frombuffer(bytes.fromhex(fingerprint), ">u4").reshape(-1, 2).astype(np.int64)
    return pairs[:, 0], pairs[:, 1]


def compared(one: tuple[np.ndarray, np.ndarray], other: tuple[np.ndarray, np.ndarray]) -> tuple[float, int | None]:
    """The share of anchors that two texts have in common, and how many bytes later most of
    those stand in the second."""
    (x, at_x), (y, at_y) = one, other
    if not len(x) + len(y):
        return 1.0, None
    shared, i, j = np.intersect1d(x, y, assume_unique=True, return_indices=True)
    moves, counts = np.unique(at_y[j].astype(np.int64) - at_x[i], return_counts=True)
    return 2 * len(shared) / (len(x) + len(y)), int(moves[counts.argmax()]) if len(moves) else None


@F.arrow_udf(T.StringType())
def fingerprint(texts: pa.Array) -> pa.Array:
    """Column of fingerprints of a text column. Equal texts have equal ones; that of an
    empty or NULL text is empty."""
    return pa.array([encoded((text or "").encode()) for text in texts.to_pylist()], pa.string())


@F.arrow_udf(T.DoubleType())
def likeness(a: pa.Array, b: pa.Array) -> pa.Array:
    """Column with the share (0 to 1) of anchors that two fingerprints have in common;
    1 when both are empty."""
    return pa.array([compared(decoded(x), decoded(y))[0] for x, y in zip(a.to_pylist(), b.to_pylist(), strict=True)], pa.float64())


@F.arrow_udf(T.LongType())
def shift(a: pa.Array, b: pa.Array) -> pa.Array:
    """Column saying how many bytes later most common anchors stand in the second text;
    NULL without common anchors."""
    return pa.array([compared(decoded(x), decoded(y))[1] for x, y in zip(a.to_pylist(), b.to_pylist(), strict=True)], pa.int64())


def versions_compared(rows: DataFrame, kept: list[str], text_col: str, version_col: str, neighbour_col: str) -> DataFrame:
    """Fingerprints of two versions of each text, compared with one another and with a neighbour.

    Returns the ``kept`` columns as they are, ``fingerprint``, ``version_fingerprint``,
    ``near_version``, ``version_shift`` and ``near_neighbour``, with likeness and shift as in
    the column functions above. One pass over the texts does it all, a few megabytes of text
    at a time, so memory does not depend on how many rows a batch has. NULL texts count as
    empty; other columns are not read.
    """
    added = (
        T.StructType().add("fingerprint", "string").add("version_fingerprint", "string")
        .add("near_version", "double").add("version_shift", "long").add("near_neighbour", "double")
    )
    names = [*kept, *added.names]
    types = [pa.string(), pa.string(), pa.float64(), pa.int64(), pa.float64()]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in text_slices(batch.column(0), SLICE):
                part, found = batch.slice(start, stop - start), []
                for texts in zip(*(c.to_pylist() for c in part.columns[:3]), strict=True):
                    text, version, neighbour = (distinct_anchors((t or "").encode()) for t in texts)
                    near, moved = compared(text, version)
                    found.append((in_hex(*text), in_hex(*version), near, moved, compared(text, neighbour)[0]))
                columns = [pa.array(values, kind) for values, kind in zip(zip(*found, strict=True), types, strict=True)]
                yield pa.RecordBatch.from_arrays([*part.columns[3:], *columns], names)

    texts = [F.col(name).alias(f"text_{k}") for k, name in enumerate((text_col, version_col, neighbour_col))]
    schema = T.StructType([*rows.select(*kept).schema, *added])
    return rows.select(*texts, *kept).mapInArrow(compare, schema)
