"""Groups of things that links tie together, however long the chain between them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemill.session import run_dir


def connected_groups(links: DataFrame, member: str, group: str) -> DataFrame:
    """Every value of the two columns of ``links`` as ``member``, with the smallest value it is tied to as ``group``.

    The links' direction, repeats and links to itself make no difference; values must not be null.

    Every member points at a smaller one, at first at its smallest partner. In each pass all
    links of a member move to where it points (which cuts chains about in half) until
    every link leads from a member straight to the smallest of its group. A pass is two grouped minima
    joined back: hubs are reduced before the shuffle. Each pass is written to the shared folder, so
    a lost executor repeats one pass at most, and only a checksum reaches the driver.
    """
    a, b = (F.col(c) for c in links.columns)
    spark, folder = links.sparkSession, run_dir(links.sparkSession, "groups")

    def store(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    pairs = store(links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct(), "links")
    tied, before, passes = store(pairs.where("high != low"), "pass-0"), None, 0
    while (now := _checksum(tied)) != before:
        before, passes = now, passes + 1
        tied = store(_point_lower(_share_smallest(tied)), f"pass-{passes}")
    alone = pairs.select(F.explode(F.array("high", "low")).alias(member)).distinct()
    found = tied.select(F.col("high").alias(member), F.col("low").alias(group))
    return alone.join(found, member, "left").select(member, F.coalesce(group, member).alias(group))


def _share_smallest(tied: DataFrame) -> DataFrame:
    """Tie the larger partners of every member to the smallest of its partners and itself."""
    both = tied.union(tied.select("low", "high")).toDF("member", "partner")
    smallest = both.groupBy("member").agg(F.min("partner").alias("least")).select("member", F.least("member", "least").alias("low"))
    return both.where("partner > member").join(smallest, "member").select(F.col("partner").alias("high"), "low").distinct()


def _point_lower(tied: DataFrame) -> DataFrame:
    """Tie every member, and its other smaller partners, to its smallest partner."""
    smallest = tied.groupBy("high").agg(F.min("low").alias("least"))
    others = tied.join(smallest, "high").where("low != least").select(F.col("low").alias("high"), F.col("least").alias("low"))
    return others.union(smallest).distinct()


def _checksum(tied: DataFrame) -> tuple:
    mark = F.xxhash64("high", "low")
    return tuple(tied.agg(F.count(F.lit(1)), F.bit_xor(mark), F.sum(mark % 1_000_003)).first())
