"""Filtering URLs by a list of hosts and folders of any length."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The filter has one 64-bit block for about four listed entries, up to this many blocks
# (a few MB). A longer list gives more false hits, which the exact join removes.
MAX_BLOCKS = 1 << 18
BITS_PER_ENTRY = 4

URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def canonical_host(url: Column) -> Column:
    """Host of a URL with A-Z in lower case; empty for NULL or without ``://``."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), URL, 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def canonical_path(url: Column) -> Column:
    """Path of a URL without query and fragment; empty for NULL or without ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), URL, 2)


def _block(host: str, path: str, blocks: int) -> Column:
    return F.pmod(F.xxhash64(host, path), F.lit(blocks))


def _bits(host: str, path: str) -> Column:
    """The bits of an entry within its block."""
    word = F.xxhash64(path, host)
    bits = F.lit(0).cast("long")
    for k in range(BITS_PER_ENTRY):
        at = F.shiftright(word, 6 * k).bitwiseAND(F.lit(63)).cast("int")
        bits = bits.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), at))
    return bits


def bloom_blocks(listed: DataFrame, blocks: int) -> DataFrame:
    """Blocked Bloom filter of listed (host, path) entries: block number and its bits."""
    return listed.groupBy(_block("host", "path", blocks).alias("block")).agg(
        F.bit_or(_bits("host", "path")).alias("block_bits")
    )


def judged_urls(pages: DataFrame, listed: DataFrame, id_col: str = "page_id", url_col: str = "url", default: str = "allow") -> DataFrame:
    """The verdict of the longest listed entry that fits each URL, else ``default``.

    ``listed`` has (host, path, verdict). An entry fits its host and all subdomains when
    the URL's path starts with the entry's. Every URL asks for its host and parent domains
    with the beginnings of its path that are as long as a listed path. A Bloom filter of
    bounded size drops nearly all questions without a listed answer before the shuffle;
    an exact join answers the rest.

    Returns a row per input row: id, ``host``, ``path``, ``rule`` (host and path of the
    entry, or NULL) and ``verdict``. Repeated entries count once (the first verdict by
    name); URLs that are NULL or lack ``://`` have empty host and path and fit no entry.
    """
    listed = listed.groupBy("host", "path").agg(F.min("verdict").alias("verdict"))
    size = listed.agg(F.count("*").alias("n"), F.collect_set(F.length("path")).alias("lengths")).first()
    blocks = min(MAX_BLOCKS, 1 << max(0, size["n"] // 4).bit_length())

    urls = pages.select(
        F.col(id_col).alias("id"), canonical_host(F.col(url_col)).alias("url_host"), canonical_path(F.col(url_col)).alias("url_path")
    )
    labels = F.split("url_host", r"\.")
    parents = F.transform(
        F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), ".")
    )
    lengths = F.array(*map(F.lit, sorted(size["lengths"]))).cast("array<int>")
    fitting = F.filter(lengths, lambda n: n <= F.length("url_path"))
    starts = F.transform(fitting, lambda n: F.substring(F.col("url_path"), F.lit(1), n))
    asked = (
        urls.where("url_host <> ''").select("url_host", "url_path").distinct()
        .withColumn("host", F.explode(parents))
        .withColumn("path", F.explode(starts))
    )
    possible = asked.withColumn("block", _block("host", "path", blocks)).join(
        F.broadcast(bloom_blocks(listed, blocks)), "block"
    ).where(F.col("block_bits").bitwiseAND(_bits("host", "path")) == _bits("host", "path"))
    rule = F.concat("host", "path")
    best = possible.join(listed, ["host", "path"]).groupBy("url_host", "url_path").agg(
        F.max(F.struct(F.length(rule).alias("n"), F.length("host").alias("h"), rule.alias("rule"), "verdict")).alias("best")
    )
    return urls.join(best, ["url_host", "url_path"], "left").select(
        F.col("id").alias(id_col),
        F.col("url_host").alias("host"),
        F.col("url_path").alias("path"),
        F.col("best.rule").alias("rule"),
        F.coalesce("best.verdict", F.lit(default)).alias("verdict"),
    )
