"""Near-duplicate documents by SimHash and an inverted index of byte positions.

A fingerprint has 64 bits, in 8 bytes. Two fingerprints that differ in at most two bits
share at least six bytes in their positions, so only pairs whose tally of shared bytes
reaches six can be linked. Lists of single bytes would each hold at least one in 256 of
all fingerprints, and tallying them would take a count for nearly every pair. So the
index has a list for every choice of six positions and the bytes there: a pair's tally
reaches six exactly when it meets in such a list. Two free bytes are left in a list, so
none has more than 65,536 members however many documents there are, and no pair is
written out.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from xxhash import xxh64_intdigest

from vecpipe.llm.components import connected_components
from vecpipe.llm.hot_keys import with_lookup
from vecpipe.llm.text import text_slices

WIDTH = 3  # words of a shingle
SEED = 42  # of the shingles' hashes
CHUNK = 1 << 16  # shingles hashed at a time
POSTED_PER_TASK = 50_000  # fingerprints that one task enters in the index
FREE = list(combinations(range(8), 2))  # the two byte positions that a list leaves free


def simhash(text: str | None, width: int = WIDTH) -> np.uint64:
    """Each bit is 1 if it is set in over half the hashes of the text's word runs.

    Repeated runs count each time. A text with fewer words than ``width`` is one run; one
    without words has fingerprint 0.
    """
    words = (text or "").encode().lower().split()
    joined, sizes = b" ".join(words), np.fromiter(map(len, words), np.int64, len(words))
    last = (sizes + 1).cumsum() - 1
    first, runs = last - sizes, max(min(1, len(words)), len(words) - width + 1)
    first, last = first[:runs], last[-runs:] if runs else last
    votes = np.zeros(64, np.int64)
    for k in range(0, runs, CHUNK):
        pieces = map(joined.__getitem__, map(slice, first[k : k + CHUNK].tolist(), last[k : k + CHUNK].tolist()))
        hashes = np.fromiter(map(xxh64_intdigest, pieces, repeat(SEED)), "<u8")
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return np.packbits(2 * votes > runs, bitorder="little").view("<u8")[0]


@F.arrow_udf(T.LongType())
def simhashes(texts: pa.Array) -> pa.Array:
    """Column of the fingerprints of a text column, as signed integers."""
    found = np.zeros(len(texts), np.uint64)
    for start, stop in text_slices(texts):
        found[start:stop] = [simhash(text) for text in texts.slice(start, stop - start).to_pylist()]
    return pa.array(found.view(np.int64))


def links_within(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Links (a, b) that join all members of each list that differ in at most two bits.

    ``batch`` has the number of the free positions and the members of each list. Two
    members differ in at most two bits exactly when some value of the free bytes is at most
    one bit away from both. So each member is entered under the 17 values around its own,
    and linked with the smallest member under each.
    """
    members = batch.column(1)
    fingerprints = members.flatten().to_numpy().view(np.uint64)
    sizes = members.value_lengths().to_numpy()
    low, high = np.repeat(np.array(FREE, np.uint64)[batch.column(0).to_numpy()] * np.uint64(8), sizes, axis=0).T
    free = fingerprints >> low & np.uint64(255) | (fingerprints >> high & np.uint64(255)) << np.uint64(8)
    place = np.repeat(np.arange(len(sizes), dtype=np.uint64) << np.uint64(16), sizes) | free
    around = np.concatenate([[0], 1 << np.arange(16)]).astype(np.uint64)
    places, member = (place[:, None] ^ around).ravel(), np.repeat(fingerprints, len(around))
    order = np.lexsort((member, places))
    places, member = places[order], member[order]
    starts = np.flatnonzero(np.diff(places, prepend=~places[:1]))
    smallest = np.repeat(member[starts], np.diff(starts, append=len(places)))
    apart = member != smallest
    links = np.unique(np.stack([member[apart], smallest[apart]], axis=1).view(np.int64), axis=0)
    return pa.RecordBatch.from_arrays([pa.array(links[:, 0]), pa.array(links[:, 1])], ["a", "b"])


def fingerprint_links(fingerprints: DataFrame) -> DataFrame:
    """Links (a, b) whose components are those of all pairs that differ in at most two bits.

    ``fingerprints`` has distinct values in column ``fingerprint``.
    """

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ends = batch.column(1).value_lengths().to_numpy().cumsum()
            start = 0
            while start < batch.num_rows:
                done = ends[start - 1] if start else 0
                stop = max(start + 1, int(np.searchsorted(ends, done + CHUNK, side="right")))
                yield links_within(batch.slice(start, stop - start))
                start = stop

    def bytes_but(free: tuple[int, int]) -> int:
        return ~sum(255 << 8 * k for k in free)

    def signed(mask: int) -> int:
        return int(np.uint64(mask & (1 << 64) - 1).view(np.int64))

    lists = F.array(*(
        F.struct(F.lit(k).alias("free"), F.col("fingerprint").bitwiseAND(F.lit(signed(bytes_but(free)))).alias("bytes"))
        for k, free in enumerate(FREE)
    ))
    fingerprints = fingerprints.repartition(fingerprints.count() // POSTED_PER_TASK + 1, "fingerprint")
    posted = fingerprints.select("fingerprint", F.explode(lists).alias("list")).select("fingerprint", "list.*")
    shared = posted.groupBy("free", "bytes").agg(F.collect_list("fingerprint").alias("members")).where(F.size("members") > 1)
    return shared.select("free", "members").mapInArrow(links, "a long, b long").distinct()


def simhash_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Groups documents whose fingerprints are linked by at most two differing bits.

    Words are parted by spaces and compared with A-Z in lower case. Returns a row per input
    row: id, ``fingerprint`` (16 hex digits) and ``component_id`` (smallest id that is
    reachable over links; NULL only if all ids of the group are). Texts without words,
    NULL included, have fingerprint 0 and are linked like any others. Other columns of
    ``docs`` are not read.
    """
    rows = docs.select(F.col(id_col).alias("id"), simhashes(F.col(text_col)).alias("fingerprint")).checkpoint()
    nodes = rows.groupBy("fingerprint").agg(F.min("id").alias("first_id"), F.count("*").alias("n")).checkpoint()
    groups = connected_components(fingerprint_links(nodes)).withColumnRenamed("node", "fingerprint")
    nodes = nodes.join(groups, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint")).checkpoint()
    firsts = nodes.groupBy("component").agg(F.min("first_id").alias("component_id"), F.count("*").alias("n"))
    named = with_lookup(nodes, firsts, "component", nodes.count()).select("fingerprint", "component_id", "n")
    found = with_lookup(rows, named, "fingerprint", rows.count())
    return found.select(
        F.col("id").alias(id_col), F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )
