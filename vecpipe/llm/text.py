"""Words of documents: as Spark expressions, and as arrays of hashes for batch kernels."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

# Space, tab, line feed, vertical tab, form feed and carriage return part words.
SPACES = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"
SPACE_BYTES = [0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]

# Bytes of text that one step of a kernel works on; a longer word is taken whole.
SPAN = 1 << 19


def word_count(text: Column) -> Column:
    """Number of words of a text; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def kept_bytes(kept: bytes) -> bytes:
    """A translation table for ``terms``: A-Z as a-z, bytes neither in ``kept`` nor above 127 as spaces."""
    table = bytearray(b" " * 128 + bytes(range(128, 256)))
    for byte in kept:
        table[byte] = ord(chr(byte).lower())
    return bytes(table)


ASCII_LETTERS = bytes(range(ord("A"), ord("Z") + 1)) + bytes(range(ord("a"), ord("z") + 1))
LETTERS = kept_bytes(ASCII_LETTERS)
LETTERS_AND_DIGITS = kept_bytes(ASCII_LETTERS + b"0123456789")


def terms(text: str | None, table: bytes) -> list[bytes]:
    """The longest runs of kept characters of a text, as UTF-8 with A-Z in lower case."""
    return (text or "").encode().translate(table).split()


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads the bits of 64-bit integers, one to one (the splitmix64 finalizer)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def byte_codes() -> np.ndarray:
    """A random 64-bit code for each byte, 0 for spaces; A-Z as a-z."""
    codes = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    codes[ord("A") : ord("Z") + 1] = codes[ord("a") : ord("z") + 1]
    codes[SPACE_BYTES] = 0
    return codes


BYTE_CODES = byte_codes()
BASE = 0xD6E8FEB86659FD93


def powers(base: int, n: int) -> np.ndarray:
    """1, base, base^2, ... modulo 2^64."""
    factors = np.full(n, base, np.uint64)
    factors[0] = 1
    return factors.cumprod(dtype=np.uint64)


class Words(NamedTuple):
    """The words of a batch of texts, in order: their hashes, how many each text has, and
    the places of their first and last bytes in ``data``."""

    hashes: np.ndarray
    counts: np.ndarray
    first: np.ndarray
    last: np.ndarray
    data: np.ndarray


def hashed_words(texts: pa.Array) -> Words:
    """Hashes every word of a batch of texts, with A-Z as a-z, to 64 bits.

    A word's hash is a polynomial in the codes of its bytes, summed for all words of a
    span at once, so there is no Python step per word.
    """
    ended = pc.binary_join_element_wise(pc.fill_null(texts.cast(pa.string()), ""), "\n", "")
    _, offsets, data = ended.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(ended) + 1, 4 * ended.offset) if len(ended) else np.zeros(1, np.int32)
    data = np.frombuffer(data, np.uint8, int(offsets[-1])) if len(ended) else np.zeros(0, np.uint8)
    hashes, first, last = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    at, span, up = int(offsets[0]), SPAN, np.zeros(0, np.uint64)
    while at < len(data):
        part = BYTE_CODES[data[at : at + span]]
        inside = part != 0
        end = len(inside) - int(np.argmin(inside[::-1]))
        if inside[end - 1]:  # a word longer than the span
            span *= 2
            continue
        part, inside = part[:end], inside[:end]
        if len(up) < end:
            up, down = powers(BASE, max(end, SPAN)), powers(pow(BASE, -1, 1 << 64), max(end, SPAN))
        edges = np.flatnonzero(np.diff(inside, prepend=False))
        if len(edges):
            starts = edges[::2]
            hashes.append(mix(np.add.reduceat(part * up[:end], starts) * down[starts]))
            first.append(starts + at)
            last.append(edges[1::2] - 1 + at)
        at, span = at + end, SPAN
    first = np.concatenate(first)
    counts = np.diff(np.searchsorted(first, offsets))
    return Words(np.concatenate(hashes), counts, first, np.concatenate(last), data)


def ragged(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of consecutive runs with the given lengths."""
    ends = counts.cumsum()
    return ends - counts, ends


def text_slices(texts: pa.Array, limit: int = 1 << 22):
    """Row ranges of a batch with at most ``limit`` bytes of text each, or one row."""
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).cumsum()
    start = 0
    while start < len(texts):
        done = sizes[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(sizes, done + limit, side="right")))
        yield start, stop
        start = stop
