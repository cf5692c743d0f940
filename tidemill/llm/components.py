"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemill.llm.common import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node reachable, for every node but the roots.

    ``edges`` has two comparable columns, in any direction; loops and repeats are
    harmless. Two steps alternate until nothing changes: every node hands its
    smallest neighbour to its larger neighbours, then to its smaller ones. Both
    are a grouped minimum joined back, so a hub with many neighbours is reduced
    map-side and its join can be split. The number of passes grows with the
    logarithm of the longest chain; each is written out, the driver only
    compares one checksum.
    """
    a, b = edges.columns
    now = stored(_directed(edges.select(F.col(a).alias("a"), F.col(b).alias("b"))), "components")
    before = None
    while (mark := _checksum(now)) != before:
        before = mark
        now = stored(_to_smaller(_to_larger(now)), "components")
    return now.select(F.col("a").alias("node"), F.col("b").alias("root"))


def _directed(pairs: DataFrame) -> DataFrame:
    """Each edge once, from its larger to its smaller node."""
    return pairs.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct()


def _to_larger(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select("b", "a"))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return _directed(both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")))


def _to_smaller(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("a").agg(F.min("b").alias("m"))
    moved = edges.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return _directed(moved.union(least.select("a", F.col("m").alias("b"))))


def _checksum(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.xxhash64("a", "b") % 1_000_003)).first())
