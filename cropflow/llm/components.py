"""Connected components of a graph given by its links, in rounds of joins and groupings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cropflow.session import materialize


BUSY = 64  # an id with more than this fraction of all links is busy, so there are few of them


def _with_least(links: DataFrame, least: DataFrame) -> DataFrame:
    """Each link (a, b) with the ``least`` of its a.

    The links of a busy id stay where they are and get its row by broadcast
    rather than meeting in one task. At most BUSY ids can be busy.
    """
    total = F.lit(links.count())
    busy = least.where(F.col("n") * BUSY > total).drop("n")
    others = least.where(F.col("n") * BUSY <= total).drop("n")
    few = links.join(F.broadcast(busy.select("a")), "a", "left_anti").join(others, "a")
    return links.join(F.broadcast(busy), "a").unionByName(few)


def _hang_larger(links: DataFrame) -> DataFrame:
    """Every node hangs its larger neighbours on its smallest neighbour, or itself if that is smaller."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"), F.count("*").alias("n"))
    return _with_least(both.where("b > a"), least).select(F.col("b").alias("a"), F.col("least").alias("b"))


def _hang_smaller(links: DataFrame) -> DataFrame:
    """Every node hangs itself and its smaller neighbours on the smallest of them."""
    least = links.groupBy("a").agg(F.min("b").alias("least"), F.count("*").alias("n"))
    moved = _with_least(links, least).select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.unionByName(least.select("a", F.col("least").alias("b"))).where("a <> b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component) for every id in the links (a, b); the component is its smallest id.

    Each round turns the links closer to stars around the smallest ids, which
    takes a number of rounds that grows with the logarithm of the longest
    chain. The rounds end when the links no longer change; loops and repeated
    links are allowed, and ids without any link are not returned.
    """
    down = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    now, before = materialize(down.distinct()), None
    while True:
        state = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
        now = materialize(_hang_smaller(_hang_larger(now)))
    roots = now.select(F.col("b").alias("id")).distinct().select("id", F.col("id").alias("component"))
    return now.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(roots)
