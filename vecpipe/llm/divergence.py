"""How much the sources of a language differ in their words.

Each source has a column with its count of every kept term. Most counts are equal: rare
terms are missing from most sources. The terms are reordered so that equal counts stand
together, each column is encoded as runs of one count, and two sources are compared by
the runs that the boundaries of both cut out: the difference of the shares within a run
times its length. Blocks of terms are encoded and compared apart and their sums added,
so a language of any vocabulary is spread over many tasks.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vecpipe.llm.hot_keys import with_lookup
from vecpipe.llm.text import LETTERS, terms, text_slices
from vecpipe.sources.storage import new_work_dir

SCALE = 1_000_000_000  # shares are whole billionths
SMOOTHING = 5  # added to every count
ENTRIES = 200_000  # distinct terms counted before a task passes its counts on
BLOCK_CELLS = 1 << 18  # counts of a block: its terms times the sources


def term_counts(docs: DataFrame) -> DataFrame:
    """(lang, source, term, count, docs): occurrences and documents of every term."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[tuple, tuple[Counter, Counter]] = {}

        def counted() -> pa.RecordBatch:
            rows = [(*group, term, n, docs[term]) for group, (counts, docs) in found.items() for term, n in counts.items()]
            lang, source, term, n, docs = zip(*rows, strict=True) if rows else ((),) * 5
            found.clear()
            columns = [pa.array(lang, pa.string()), pa.array(source, pa.string()), pa.array(term, pa.binary()).cast(pa.string())]
            return pa.RecordBatch.from_arrays([*columns, pa.array(n, pa.int64()), pa.array(docs, pa.int64())], names)

        for batch in batches:
            for start, stop in text_slices(batch.column(2)):
                for lang, source, text in zip(*(c.slice(start, stop - start).to_pylist() for c in batch.columns), strict=True):
                    counts, docs = found.setdefault((lang, source), (Counter(), Counter()))
                    words = Counter(terms(text, LETTERS))
                    counts.update(words)
                    docs.update(words.keys())
                if sum(len(counts) for counts, _ in found.values()) > ENTRIES:
                    yield counted()
        yield counted()

    names = ["lang", "source", "term", "count", "docs"]
    counted = docs.mapInArrow(count, "lang string, source string, term string, count long, docs long")
    return counted.groupBy("lang", "source", "term").agg(F.sum("count").alias("count"), F.sum("docs").alias("docs"))


def share(count: Column, size: Column) -> Column:
    """1 + floor(SCALE * (count + SMOOTHING) / size), exact for counts of any length."""
    scaled = (count + SMOOTHING).cast("decimal(20,0)") * F.lit(SCALE).cast("decimal(10,0)")
    return F.call_function("div", scaled, size.cast("decimal(20,0)")) + 1


def runs(column: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Ends of the runs of equal counts, and the share that each run's count has of ``size``."""
    ends = np.append(np.flatnonzero(np.diff(column)) + 1, len(column))
    values, which = np.unique(column[ends - 1], return_inverse=True)
    shares = np.array([1 + SCALE * (n + SMOOTHING) // size for n in values.tolist()], np.int64)
    return ends, shares[which]


def run_differences(counts: np.ndarray, sizes: list[int]) -> Iterator[tuple[int, int, int]]:
    """(a, b, sum of the differences of their shares over all terms) for each pair of columns.

    ``counts`` has a row for each source and a column for each term.
    """
    by_size = counts[np.argsort(counts.sum(axis=1), kind="stable")]
    counts = counts[:, np.lexsort(by_size)]  # the largest source decides first
    encoded = [runs(column, size) for column, size in zip(counts, sizes, strict=True)]
    for a, (ends_a, shares_a) in enumerate(encoded):
        for b, (ends_b, shares_b) in enumerate(encoded[:a]):
            ends = np.union1d(ends_a, ends_b)
            apart = np.abs(shares_a[np.searchsorted(ends_a, ends)] - shares_b[np.searchsorted(ends_b, ends)])
            yield a, b, int(apart @ np.diff(ends, prepend=0))


def pair_differences(cells: DataFrame, groups: DataFrame) -> DataFrame:
    """(lang, source, item, value): summed differences of every two sources of a language.

    ``cells`` has the counts above 0 (lang, source, term, count) of the kept terms and
    ``groups`` every source (lang, source, size) with the divisor of its shares.
    """
    widths = groups.groupBy("lang").agg(F.count("*").alias("sources"))
    blocks = cells.groupBy("lang").agg(F.approx_count_distinct("term").alias("terms"), F.count("*").alias("n")).join(widths, "lang")
    blocks = blocks.select("lang", "n", F.ceil(F.col("terms") * F.col("sources") / BLOCK_CELLS).alias("blocks"))
    dealt = with_lookup(cells, blocks, "lang", cells.count()).withColumn("block", F.pmod(F.xxhash64("term"), "blocks"))
    # Every block has a row with no term for each source, which brings the source's size.
    heads = groups.join(blocks, "lang").withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    columns = ["lang", "block", "source", "term", "count"]
    rows = dealt.select(columns).union(heads.select("lang", "block", "source", F.lit(None), F.col("size")))

    def compare(block: pa.Table) -> pa.Table:
        lang, source, term, count = (block.column(name) for name in ("lang", "source", "term", "count"))
        head = term.is_null()
        names, sizes = source.filter(head).to_pylist(), count.filter(head).to_pylist()
        cell = term.is_valid()
        which = term.filter(cell).combine_chunks().dictionary_encode()
        place = {name: k for k, name in enumerate(names)}
        at = np.array([place[name] for name in source.filter(cell).to_pylist()], np.int64)
        counts = np.zeros((len(names), len(which.dictionary)), np.int64)
        counts[at, which.indices.to_numpy()] = count.filter(cell).to_numpy()
        found = list(run_differences(counts, sizes)) if len(which) else []
        a, b, value = zip(*found, strict=True) if found else ((),) * 3
        one, other = pa.array([names[k] for k in a], pa.string()), pa.array([names[k] for k in b], pa.string())
        columns = [pa.array([lang[0].as_py()] * len(a), pa.string()), one, other, pa.array(value, pa.int64())]
        return pa.Table.from_arrays(columns, ["lang", "one", "other", "value"])

    compared = rows.groupBy("lang", "block").applyInArrow(compare, "lang string, one string, other string, value long")
    sums = compared.groupBy("lang", "one", "other").agg(F.sum("value").alias("value"))
    return sums.select("lang", F.col("one").alias("source"), F.col("other").alias("item"), "value").union(
        sums.select("lang", "other", "one", "value")
    )


def source_divergence(
    docs: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    source_col: str = "source",
    least_docs: int = 30,
    top_terms: int = 50,
) -> DataFrame:
    """Differences between the sources of each language, and the terms typical of each source.

    Terms are runs of letters, with A-Z in lower case. A language keeps those in at least
    ``least_docs`` of its documents. A term's share p in a source is 1 + floor(10^9 (count +
    5) / (N + 5 V)), with N the source's occurrences of the V kept terms; q is its share in
    the whole language. Returns (lang, source, part, item, value, rank) in two parts:

    * ``pair``: every other source of the language, with the difference of the shares summed
      over all kept terms (0 without any);
    * ``term``: the ``top_terms`` kept terms that occur in the source with p above q, by p - q.

    Ranks start at 1 in each source and part; equal values are ordered by item. NULL text,
    language and source count as empty strings; a source without terms is compared too.
    """
    empty = F.lit("")
    docs = docs.select(*(
        F.coalesce(F.col(name), empty).alias(alias) for name, alias in ((lang_col, "lang"), (source_col, "source"), (text_col, "text"))
    ))
    work = new_work_dir(docs.sparkSession, "divergence")

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{work}/{name}")
        return docs.sparkSession.read.parquet(f"{work}/{name}")

    counted = stored(term_counts(docs), "counted")
    terms_kept = counted.groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.sum("count").alias("in_lang"))
    # Few terms are frequent enough. Stored, their size is known, and Spark broadcasts them if it is small.
    terms_kept = stored(terms_kept.where(F.col("docs") >= least_docs).drop("docs"), "kept")
    cells = stored(counted.drop("docs").join(terms_kept, ["lang", "term"]), "cells")

    langs = terms_kept.groupBy("lang").agg(F.count("*").alias("v"), F.sum("in_lang").alias("lang_n"))
    sums = cells.groupBy("lang", "source").agg(F.sum("count").alias("occurrences"), F.count("*").alias("n"))
    groups = docs.select("lang", "source").distinct().join(sums, ["lang", "source"], "left").join(langs, "lang", "left")
    smoothed = SMOOTHING * F.coalesce("v", F.lit(0))
    groups = groups.select(
        "lang", "source", "n", (F.coalesce("occurrences", F.lit(0)) + smoothed).alias("size"),
        (F.coalesce("lang_n", F.lit(0)) + smoothed).alias("lang_size"),
    ).checkpoint()

    others = groups.select("lang", F.col("source").alias("item"))
    pairs = groups.select("lang", "source").join(others, "lang").where("source <> item")
    pairs = pairs.join(pair_differences(cells, groups), ["lang", "source", "item"], "left")
    pairs = pairs.select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value"))

    excess = share(F.col("count"), F.col("size")) - share(F.col("in_lang"), F.col("lang_size"))
    typical = with_lookup(cells, groups, ["lang", "source"], cells.count()).select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), excess.alias("value"))
    in_order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    rank = F.row_number().over(in_order).alias("rank")
    return pairs.select("*", rank).union(typical.where("value > 0").select("*", rank).where(F.col("rank") <= top_terms))
