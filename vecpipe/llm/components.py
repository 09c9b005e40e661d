"""Connected components of a graph whose links are rows of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vecpipe.llm.hot_keys import with_lookup

LINKS_PER_TASK = 100_000


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); component is its smallest node.

    Each round links all neighbours of a node to the smallest of them, first those above
    the node, then those below, until every component is a star around its smallest node.
    The number of rounds grows with the logarithm of a component's width. Rounds exchange
    only links, aggregated before they are shuffled, and both halves are checkpointed. The links of
    a node that has many of them are not brought together.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    state = (links.count(), None)
    while True:
        most = 3 * state[0]  # rows of either join
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"), F.count("*").alias("n"))
        links = with_lookup(both.where("a < b"), least, "a", most).select(F.col("b").alias("a"), F.col("low").alias("b"))
        # Each join names its input several times, so the second starts from stored rows.
        links = links.union(least.where("low < a").select("a", F.col("low"))).checkpoint()
        least = links.groupBy("a").agg(F.min("b").alias("low"), F.count("*").alias("n"))
        below = with_lookup(links, least, "a", most).where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        links = below.union(least.select("a", F.col("low"))).distinct().checkpoint()
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        # A small graph needs few tasks, whatever the session's partitions.
        links = links.coalesce(now[0] // LINKS_PER_TASK + 1)
        if now == state:
            break
        state = now
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        links.select("b", "b").distinct()
    )
