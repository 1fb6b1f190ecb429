"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from histload.llm.common import stored


def _smallest(links: DataFrame) -> DataFrame:
    """The smallest neighbour of every ``a``, found before anything is shuffled whole."""
    return links.groupBy("a").agg(F.min("b").alias("least"))


def _checksum(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def components(links: DataFrame) -> DataFrame:
    """The ``component`` of every ``id`` that has a link: the smallest id it can reach.

    ``links`` holds pairs ``a``, ``b`` in any order; repeated pairs, loops and
    nulls change nothing. Each pass hangs every node's larger neighbours, then
    its smaller ones, on the smallest of them, which halves the paths until
    only stars are left. A hot node's links are spread over tasks: its minimum
    is combined first, and the join that follows can be split.
    """
    links = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    seen = _checksum(links)
    while seen[0]:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = both.join(_smallest(both), "a").where("b > a").select(F.col("b").alias("a"), F.least("a", "least").alias("b")).distinct()
        smaller = larger.join(_smallest(larger), "a")
        hung = smaller.select(F.col("b").alias("a"), F.col("least").alias("b")).union(smaller.select("a", F.col("least").alias("b")))
        links = stored(hung.where("a <> b").distinct(), "links")
        now = _checksum(links)
        if now == seen:
            break
        seen = now
    return links.select(F.col("a").alias("id"), F.col("b").alias("component")).union(links.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())
