"""Near-duplicate documents by MinHash with sequential Bayesian verification.

Texts are sets of word shingles. Those that agree on a band of their MinHash signatures
are candidates. A candidate pair's signatures are compared batch by batch, and the pair
is dropped as soon as the posterior probability that its sets are similar enough falls
below ``MISS``; the sets of the surviving pairs are compared exactly. Over all batches, one
pair in 20,000 with similarity 0.8 is dropped, and fewer of those that are more alike.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vecpipe.llm.columns import unused_names
from vecpipe.llm.components import connected_components
from vecpipe.llm.text import hashed_words, mix, ragged, text_slices

BANDS = 32
ROWS = 6  # hashes of a band: sets with similarity 0.8 share no band once in 17,000 pairs
BATCH = 32  # hashes compared before the next decision
MISS = 1e-5  # posterior probability below which a batch drops a pair
BLOCK = 256  # members of a bucket that are compared with one another in one step

HASHES = BANDS * ROWS
SHINGLE_CODES = mix(np.arange(1, 65, dtype=np.uint64) * np.uint64(0xA0761D6478BD642F)) | np.uint64(1)


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """For each text the sorted hashes of its distinct runs of ``width`` words.

    A text with fewer words is one run; one without words has none.
    """
    words = hashed_words(texts)
    for start, end in zip(*ragged(words.counts), strict=True):
        own = words.hashes[start:end]
        runs = max(1, len(own) - width + 1) if len(own) else 0
        total = np.zeros(runs, np.uint64)
        for k in range(min(width, len(own))):
            total += own[k : k + runs] * SHINGLE_CODES[k]
        yield np.unique(mix(total))


def halves(shingles: np.ndarray) -> np.ndarray:
    """High halves of 64-bit hashes, in the same order."""
    return (shingles >> np.uint64(32)).astype("<u4")


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """MinHash signatures (rows of ``HASHES`` 32-bit integers) of non-empty sets of halves."""
    values = np.concatenate(sets)
    starts = np.cumsum([0, *map(len, sets[:-1])])
    codes = mix(np.arange(1, 2 * HASHES + 1, dtype=np.uint64) * np.uint64(0xE7037ED1A0B428DB)).astype(np.uint32)
    found = np.empty((HASHES, len(sets)), np.uint32)
    for k in range(HASHES):
        found[k] = np.minimum.reduceat(values * (codes[2 * k] | np.uint32(1)) + codes[2 * k + 1], starts)
    return found.T


def band_keys(signature: np.ndarray) -> np.ndarray:
    """A 64-bit key for each band of each signature; keys of different bands differ."""
    bands = signature.reshape(len(signature), BANDS, ROWS).astype(np.uint64)
    return mix((bands * SHINGLE_CODES[:ROWS]).sum(axis=2, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64))


def least_matches(similarity: float, miss: float = MISS) -> np.ndarray:
    """For each number of compared batches the fewest equal hashes with which a pair stays.

    With m of n equal and all similarities as likely beforehand, the posterior density
    of similarity s is proportional to s^m (1-s)^(n-m).
    """
    s = (np.arange(4000) + 0.5) / 4000
    found = []
    for n in range(BATCH, HASHES + 1, BATCH):
        m = np.arange(n + 1)[:, None]
        density = m * np.log(s) + (n - m) * np.log1p(-s)
        density = np.exp(density - density.max(axis=1, keepdims=True))
        above = density[:, s >= similarity].sum(axis=1) / density.sum(axis=1)
        found.append(int(np.argmax(above >= miss)))
    return np.array(found)


def plausible(one: np.ndarray, other: np.ndarray, a: np.ndarray, b: np.ndarray, least: np.ndarray) -> np.ndarray:
    """Which of the pairs (row a[i] of one, row b[i] of other) pass every batch."""
    stay, equal = np.arange(len(a)), np.zeros(len(a), np.int64)
    for k, fewest in enumerate(least):
        cut = slice(k * BATCH, (k + 1) * BATCH)
        equal = equal + (one[a[stay], cut] == other[b[stay], cut]).sum(axis=1)
        passed = equal >= fewest
        stay, equal = stay[passed], equal[passed]
    return stay


def set_keys(sets: list[np.ndarray]) -> list[np.ndarray]:
    """Two 64-bit sums over each set's elements, which together tell sets apart."""
    return [np.array([mix(s + np.uint64(c)).sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64) for c in (1, 2)]


def text_bands(docs: DataFrame, width: int) -> DataFrame:
    """Per row of (id, text): id, ``n_shingles``, a 128-bit key of the shingle set and the
    band keys of its signature; the last two are NULL for an empty set."""
    schema = (
        T.StructType().add("id", docs.schema["id"].dataType).add("n_shingles", "long")
        .add("set_1", "long").add("set_2", "long").add("bands", T.ArrayType(T.LongType()))
    )

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in text_slices(batch.column(1), 1 << 20):
                sets = list(shingle_sets(batch.column(1).slice(start, stop - start), width))
                filled = np.array([len(s) > 0 for s in sets])
                some = [s for s in sets if len(s)]
                keys = band_keys(signatures(list(map(halves, some)))).view(np.int64) if some else np.zeros(0, np.int64)
                bands = pa.ListArray.from_arrays(np.arange(len(some) + 1, dtype=np.int32) * BANDS, keys.ravel())
                take = pa.array(filled.cumsum() - 1, mask=~filled)
                columns = [batch.column(0).slice(start, stop - start), pa.array([len(s) for s in sets], pa.int64())]
                columns += [pa.array(x).take(take) for x in set_keys(some)] + [bands.take(take)]
                yield pa.RecordBatch.from_arrays(columns, schema.names)

    return docs.mapInArrow(sign, schema)


def shingled_members(rows: DataFrame, nodes: DataFrame, width: int) -> DataFrame:
    """(node, signature, shingles, halves) of the given nodes, read from the texts again.

    A node's text is found by the smallest id that has it, and by its set's key where
    several texts share the id.
    """

    def shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in text_slices(batch.column(3), 1 << 20):
                part = batch.slice(start, stop - start)
                sets = list(shingle_sets(part.column(3), width))
                keys = set_keys(sets)
                same = (keys[0] == part.column(1).to_numpy()) & (keys[1] == part.column(2).to_numpy())
                own = [sets[i] for i in np.flatnonzero(same)]
                stored = signatures(list(map(halves, own))).astype("<u2") if own else []
                columns = [part.column(0).filter(pa.array(same)), pa.array([s.tobytes() for s in stored], pa.binary())]
                columns.append(pa.array([s.astype("<u8").tobytes() for s in own], pa.binary()))
                columns.append(pa.array([np.unique(halves(s)).tobytes() for s in own], pa.binary()))
                yield pa.RecordBatch.from_arrays(columns, ["node", "signature", "shingles", "halves"])

    wanted = nodes.select("node", "set_1", "set_2", "first_id")
    texts = rows.join(wanted, F.col("id").eqNullSafe(F.col("first_id"))).select("node", "set_1", "set_2", "text")
    return texts.mapInArrow(shingle, "node long, signature binary, shingles binary, halves binary").dropDuplicates(["node"])


def sets_alike(x: np.ndarray, y: np.ndarray, similarity: float) -> bool:
    """Whether the Jaccard similarity of two sets is at least ``similarity``."""
    if min(len(x), len(y)) < similarity * max(len(x), len(y)) - 1e-9:
        return False
    shared = len(np.intersect1d(x, y, assume_unique=True))
    return shared >= similarity * (len(x) + len(y) - shared) - 1e-9


def verified(pairs: DataFrame, members: DataFrame, similarity: float) -> DataFrame:
    """The pairs (a, b) of nodes whose shingle sets are at least ``similarity`` alike."""
    least = least_matches(similarity)

    @F.arrow_udf(T.BooleanType())
    def alike(sign_a: pa.Array, sign_b: pa.Array, set_a: pa.Array, set_b: pa.Array) -> pa.Array:
        a, b = (np.frombuffer(b"".join(x.to_pylist()), "<u2").reshape(len(x), HASHES) for x in (sign_a, sign_b))
        found, each = np.zeros(len(a), bool), np.arange(len(a))
        for i in plausible(a, b, each, each, least):
            x, y = np.frombuffer(set_a[i].as_py(), "<u8"), np.frombuffer(set_b[i].as_py(), "<u8")
            found[i] = sets_alike(x, y, similarity)
        return pa.array(found)

    a = members.select(F.col("node").alias("a"), F.col("signature").alias("sign_a"), F.col("shingles").alias("set_a"))
    b = members.select(F.col("node").alias("b"), F.col("signature").alias("sign_b"), F.col("shingles").alias("set_b"))
    size_a, size_b = F.octet_length("set_a"), F.octet_length("set_b")
    possible = F.least(size_a, size_b) >= similarity * F.greatest(size_a, size_b) - 1e-6
    return pairs.join(a, "a").join(b, "b").where(possible).where(alike("sign_a", "sign_b", "set_a", "set_b")).select("a", "b")


def mixed_buckets(buckets: DataFrame) -> DataFrame:
    """(key, main, blocks) of the buckets with several components: the most frequent one and
    the number of blocks. Of equally frequent ones the smallest is taken, so that all readers
    of this plan agree, however often it runs."""
    sizes = buckets.groupBy("key").agg(
        F.count("*").alias("n"), F.min("component").alias("low"), F.max("component").alias("high"),
        F.mode("component", deterministic=True).alias("main"),
    )
    return sizes.where("low < high").select("key", "main", F.ceil(F.col("n") / BLOCK).alias("blocks"))


def links_across(buckets: DataFrame, members: DataFrame, similarity: float) -> DataFrame:
    """Links (a, b) that join different components within buckets of candidates.

    ``buckets`` has (key, band, node, component). In each bucket, the members outside its
    most frequent component are compared with all others. Both sides are dealt to blocks
    of about ``BLOCK`` members and compared block by block, so no task holds a bucket. A
    pair is compared in the first band that it shares, and not once its components are
    joined within the block. Blocks carry the halves of the shingles' hashes, from which
    signatures follow too; the links found are then confirmed on the full sets.
    """
    least = least_matches(similarity)
    rows = buckets.join(mixed_buckets(buckets), "key").join(members.select("node", "halves"), "node")
    rows = rows.withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks"))).withColumn("apart", F.col("component") != F.col("main"))
    member = F.struct("node", "component", "apart", "halves")
    # Both sides are shuffled once, by bucket and block of the members asked.
    asked = rows.groupBy("key", "block").agg(F.collect_list(member).alias("all"))
    every_block = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    asking = rows.where("apart").select("key", "band", member.alias("member"), F.col("block").alias("own_block"), every_block.alias("block"))
    asking = asking.repartition("key", "block").groupBy("key", "block", "own_block").agg(
        F.first("band").alias("band"), F.collect_list("member").alias("some")
    )
    pairs = asking.join(asked, ["key", "block"]).select("band", "some", "all")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def parts(block: list[dict]) -> tuple:
            node, component, apart = (np.array([m[name] for m in block]) for name in ("node", "component", "apart"))
            sets = [np.frombuffer(m["halves"], "<u4") for m in block]
            return node, component, apart, signatures(sets), sets

        for batch in batches:
            for i in range(batch.num_rows):
                band = batch.column(0)[i].as_py()
                node, component, _, signature, sets = parts(batch.column(1)[i].as_py())
                nodes, components, apart, signatures_, others = parts(batch.column(2)[i].as_py())
                # Two members that are both apart meet twice; the smaller asks.
                asks = (component[:, None] != components[None]) & (~apart[None] | (node[:, None] < nodes[None]))
                a, b = np.nonzero(asks)
                stay = plausible(signature, signatures_, a, b, least)
                a, b = a[stay], b[stay]
                same = (signature[a, : band * ROWS] == signatures_[b, : band * ROWS]).reshape(len(a), band, ROWS)
                first = ~same.all(axis=2).any(axis=1)
                joined, found = {}, []

                def top(c: int, joined: dict = joined) -> int:
                    while c in joined:
                        c = joined[c]
                    return c

                for x, y in zip(a[first], b[first], strict=True):
                    one, other = top(component[x]), top(components[y])
                    if one != other and sets_alike(sets[x], others[y], similarity):
                        joined[one] = other
                        found.append((node[x], nodes[y]))
                links = np.array(found, np.int64).reshape(-1, 2)
                yield pa.RecordBatch.from_arrays([pa.array(links[:, 0]), pa.array(links[:, 1])], ["a", "b"])

    return verified(pairs.mapInArrow(compare, "a long, b long").distinct(), members, similarity)


def near_copies(
    docs: DataFrame, width: int = 5, similarity: float = 0.8, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Groups documents whose sets of ``width``-word shingles are linked by similarity.

    Words are parted by spaces and compared with A-Z in lower case. Two sets are linked
    when their Jaccard similarity is at least ``similarity``; groups are the connected
    components of all links. Texts with equal sets are one node. Within a bucket of
    candidates each node is first compared with the smallest one, which joins most groups
    of copies; then all pairs that are still apart are compared, in blocks.

    Returns a row per input row: id, ``n_shingles`` (size of the set), ``component_id``
    (smallest id of the group) and ``kept`` (whether that is the row's own id). A text
    without words has no shingles and is a group of its own. NULL ids sort last; rows
    with one id and text share their result.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    signed = text_bands(rows, width).checkpoint()
    nodes = signed.where("n_shingles > 0").groupBy("set_1", "set_2").agg(F.min("id").alias("first_id"), F.first("bands").alias("bands"))
    nodes = nodes.withColumn("node", F.monotonically_increasing_id()).checkpoint()

    banded = nodes.select("node", F.posexplode("bands").alias("band", "key"))
    shared = banded.groupBy("key").agg(F.min("node").alias("hub"), F.count("*").alias("n")).where("n > 1")
    banded = banded.join(shared, "key").select("key", "band", "node", "hub").checkpoint()

    members = nodes.join(banded.select("node").distinct(), "node", "left_semi")
    members = shingled_members(rows, members, width).checkpoint()
    stars = banded.where("node <> hub").select(F.col("node").alias("a"), F.col("hub").alias("b")).distinct()
    links = verified(stars, members, similarity).checkpoint()
    groups = connected_components(links).checkpoint()

    buckets = banded.join(groups, "node", "left").select("key", "band", "node", F.coalesce("component", "node").alias("component"))
    groups = connected_components(
        groups.toDF("a", "b").union(links_across(buckets, members, similarity))
    )

    nodes = nodes.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    firsts = nodes.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = nodes.join(firsts, "component").select("set_1", "set_2", "component_id")
    found = signed.select("id", "n_shingles", "set_1", "set_2").join(named, ["set_1", "set_2"], "left")
    component = F.when(F.col("n_shingles") == 0, F.col("id")).otherwise(F.col("component_id"))
    return found.select(
        F.col("id").alias(id_col), "n_shingles", component.alias("component_id"), F.col("id").eqNullSafe(component).alias("kept")
    )


def drop_near_copies(docs: DataFrame, width: int = 5, similarity: float = 0.8, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents with one of each group of near copies, that with the smallest id; all
    columns stay. Rows that share an id are one document here and stay or go together."""
    (kept_id,) = unused_names(docs, "_kept_id")
    kept = near_copies(docs, width, similarity, id_col, text_col).where("kept").select(F.col(id_col).alias(kept_id))
    return docs.join(kept, F.col(id_col).eqNullSafe(F.col(kept_id)), "left_semi")
