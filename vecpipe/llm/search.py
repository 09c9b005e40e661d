"""Ranked lexical search with a limited number of accumulators.

A query's terms are taken one at a time, the rarest first. Each adds to the scores of the
documents that hold it. Once the terms that are left cannot lift a new document to the
kth best score so far, no document gets a new score; those that have one are still
updated with every term, so their scores are exact.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vecpipe.llm.text import LETTERS_AND_DIGITS, ragged, terms, text_slices
from vecpipe.sources.storage import new_work_dir

QUERIES_PER_PASS = 10_000


def postings(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """(id, n, terms, counts) of documents (id, text) that have terms: how many, and which of
    the vocabulary's occur how often."""

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in text_slices(batch.column(1)):
                sizes, found = [], []
                for text in batch.column(1).slice(start, stop - start).to_pylist():
                    words = terms(text, LETTERS_AND_DIGITS)
                    sizes.append(len(words))
                    found.append(Counter(map(vocabulary.get, words)))
                    found[-1].pop(None, None)
                ends = pa.array(np.cumsum([0, *map(len, found)]), pa.int32())
                which = pa.array([term for counts in found for term in counts], pa.int32())
                times = pa.array([n for counts in found for n in counts.values()], pa.int64())
                lists = [pa.ListArray.from_arrays(ends, values) for values in (which, times)]
                columns = [batch.column(0).slice(start, stop - start), pa.array(sizes, pa.int64()), *lists]
                yield pa.RecordBatch.from_arrays(columns, ["id", "n", "terms", "counts"])

    schema = f"id {docs.schema['id'].dataType.simpleString()}, n long, terms array<int>, counts array<long>"
    return docs.mapInArrow(post, schema).where("n > 0")


def best(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the k highest scores above 0, the highest first; of equal ones the first come first."""
    if len(scores) > k:
        least = max(1, np.partition(scores, -k)[-k])
        ids, scores = ids[scores >= least], scores[scores >= least]
    return ids[np.argsort(-scores, kind="stable")][:k]


def ranked(query: list[tuple[int, int]], index: dict[int, tuple[np.ndarray, np.ndarray]], scores: np.ndarray, k: int, least: int) -> np.ndarray:
    """Fills in the scores of one query and returns its k best documents.

    ``query`` has the terms, the rarest first, and their weights; ``index`` the documents of
    each term and its impact there. ``least`` is a score that k other documents reach.
    """
    query = [(*index[term], weight) for term, weight in query if term in index]
    left = [int(impacts.max()) * weight for _, impacts, weight in query]
    open_to_new = True
    for at, (docs, impacts, weight) in enumerate(query):
        if open_to_new:
            reachable = sum(left[at:])
            if reachable >= least and at:
                held = scores[scores > 0]
                least = max(least, int(np.partition(held, -k)[-k]) if len(held) >= k else 0)
            open_to_new = reachable >= least
        if not open_to_new:
            held = scores[docs] > 0
            docs, impacts = docs[held], impacts[held]
        scores[docs] += impacts * weight
    found = np.flatnonzero(scores)
    return best(found, scores[found], k)


def search_pass(docs: DataFrame, queries: list[tuple[int, str]], k: int, work: str) -> DataFrame:
    """(query, id, score) with at least the k best documents of each of a bounded number of queries."""
    asked = {number: Counter(terms(text, LETTERS_AND_DIGITS)) for number, text in queries}
    vocabulary = {term: place for place, term in enumerate(sorted(set().union(*asked.values())))}
    postings(docs, vocabulary).write.parquet(work)
    posted = docs.sparkSession.read.parquet(work)

    n_docs, n_terms = posted.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    held_by = dict(posted.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    weights = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) for t, df in held_by.items()}
    plans = {}
    for number, counts in asked.items():
        found = [(vocabulary[term], times) for term, times in counts.items() if weights.get(vocabulary[term])]
        plans[number] = [(t, times * weights[t]) for t, times in sorted(found, key=lambda x: (held_by[x[0]], x[0]))]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reached = np.zeros((len(plans), k), np.int64)  # the k best scores of each query so far
        for batch in batches:
            batch = batch.take(pc.array_sort_indices(batch.column(0)))
            lists, times = batch.column(2), batch.column(3).flatten().to_numpy()
            sizes, which = np.unique(batch.column(1).to_numpy(), return_inverse=True)
            m = np.array([75 + 25 * n * n_docs // n_terms for n in sizes.tolist()], np.int64)[which]
            of = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
            impacts = 1_000_000_000 * times // (1000 * times + 12 * m[of])
            flat = lists.flatten().to_numpy()
            order = np.argsort(flat, kind="stable")
            held, counts = np.unique(flat, return_counts=True)
            of, impacts = of[order], impacts[order]
            index = {t: (of[a:b], impacts[a:b]) for t, a, b in zip(held.tolist(), *ragged(counts), strict=True)}
            query, places, found = [], [], []
            for row, (number, plan) in enumerate(plans.items()):
                scores = np.zeros(batch.num_rows, np.int64)
                top = ranked(plan, index, scores, k, int(reached[row].min()))
                top = top[scores[top] >= reached[row].min()]
                reached[row] = np.sort(np.concatenate([reached[row], scores[top]]))[-k:]
                query += [number] * len(top)
                places.append(top)
                found.append(scores[top])
            ids = batch.column(0).take(pa.array(np.concatenate(places)))
            yield pa.RecordBatch.from_arrays([pa.array(query, pa.int64()), ids, pa.array(np.concatenate(found))], ["query", "id", "score"])

    return posted.mapInArrow(search, f"query long, id {posted.schema['id'].dataType.simpleString()}, score long")


def ranked_documents(
    docs: DataFrame,
    queries: DataFrame,
    k: int = 20,
    id_col: str = "doc_id",
    text_col: str = "text",
    query_id_col: str = "item_id",
    query_text_col: str = "text",
) -> DataFrame:
    """The ``k`` documents that match each query best: (query id, rank, document id, score).

    Terms are runs of letters and digits, with A-Z in lower case. With N documents that have
    terms, L terms in all of them, n in one, df documents that hold a term and tf its
    occurrences in one, a document's score is the sum over the query's terms, repeats
    included, of w (10^9 tf div (1000 tf + 12 m)), where w = floor(1000 ln((2N + 2) / (2df +
    1))) and m = 75 + 25 n N div L. Only scores above 0 count; of equal ones the smallest id
    comes first, NULL last. Equal queries with one id are one query; NULL texts match nothing.

    Queries are searched ``QUERIES_PER_PASS`` at a time, each time over all documents.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    asked = queries.select(F.col(query_id_col).alias("query_id"), F.col(query_text_col).alias("query_text")).distinct()
    asked = asked.withColumn("query", F.monotonically_increasing_id()).checkpoint()
    passes = asked.count() // QUERIES_PER_PASS + 1
    dealt = asked.withColumn("part", F.pmod(F.xxhash64("query"), F.lit(passes)))
    work, found = new_work_dir(spark, "search"), None
    for part in range(passes):
        batch = [tuple(row) for row in dealt.where(F.col("part") == part).select("query", "query_text").collect()]
        hits = search_pass(docs, batch, k, f"{work}/{part}")
        found = hits if found is None else found.union(hits)
    in_order = Window.partitionBy("query").orderBy(F.desc("score"), F.col("id").asc_nulls_last())
    top = found.withColumn("rank", F.row_number().over(in_order)).where(F.col("rank") <= k)
    return top.join(asked, "query").select(F.col("query_id").alias(query_id_col), "rank", F.col("id").alias(id_col), "score")
