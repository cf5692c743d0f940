"""Order-dependent operators over a global sequence (such as topic offsets).

A window without a partition key would run in a single task. Here the order is
cut into consecutive parts: each part is scanned by its own task, the per-part
results (one row per part) are combined in order, and each row adds the result
of all earlier parts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemill.session import run_dir

# Width of a block of ``running_max_before``: as its order values are unique
# integers, no block holds more rows than this, wherever they lie.
BLOCK_WIDTH = 50_000


def running_max_before(df: DataFrame, order_col: str, value_col: str, out: str, seed: Column | None = None,
                       width: int = BLOCK_WIDTH) -> DataFrame:
    """Add ``out``: the greatest ``value_col`` among rows with a smaller ``order_col``.

    ``order_col`` holds unique, non-null integers. ``seed`` (a literal column) is a
    value carried in from earlier input, such as previous micro-batches. Rows
    with no earlier value get ``seed`` (or null).
    """
    staged = df.withColumn("_blk", F.floor(F.col(order_col) / F.lit(width)))
    per_block = staged.groupBy("_blk").agg(F.max(value_col).alias("_bmax"))
    # One row per block, so this unpartitioned window is tiny.
    earlier = Window.orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    prior = per_block.select("_blk", F.max("_bmax").over(earlier).alias("_prior"))
    within = Window.partitionBy("_blk").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    joined = staged.withColumn("_inblk", F.max(value_col).over(within)).join(prior, "_blk")
    parts = [F.col("_inblk"), F.col("_prior")] + ([seed] if seed is not None else [])
    return joined.withColumn(out, F.greatest(*parts)).drop("_blk", "_inblk", "_prior")


def number_rows(df: DataFrame, keys: list[tuple[str, bool]], out: str, parts: int | None = None) -> DataFrame:
    """Add ``out``: the 1-based position of each row in the order ``keys``
    ((column, descending) pairs; nulls sort as the smallest value).

    Spark range-partitions and sorts the rows by the whole order (into ``parts``,
    by default the session's shuffle partitions). They are written once to the
    shared work folder with their place in their partition, so that places and
    partition sizes come from the same sort; then each row adds the sizes of the
    partitions before its own.
    """
    order = [F.col(k).desc_nulls_last() if descending else F.col(k).asc_nulls_first() for k, descending in keys]
    ranged = df.repartitionByRange(parts, *order) if parts else df.repartitionByRange(*order)
    # The id counts a partition's rows from 0 in its lower 33 bits; the partition's number is above them.
    placed = ranged.sortWithinPartitions(*order).withColumn("_id", F.monotonically_increasing_id())
    path = run_dir(df.sparkSession, "positions")
    placed.write.parquet(path)
    stored = df.sparkSession.read.schema(placed.schema).parquet(path).withColumn("_part", F.shiftright("_id", 33))
    # One row per partition, so this unpartitioned window is tiny.
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = stored.groupBy("_part").agg(F.count("*").alias("_size"))
    offsets = sizes.select("_part", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_before"))
    place = F.col("_id").bitwiseAND(F.lit((1 << 33) - 1))
    return stored.join(offsets, "_part").withColumn(out, F.col("_before") + place + 1).drop("_part", "_id", "_before")
