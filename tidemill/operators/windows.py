"""Window-based operators: latest row per key, moving averages, as-of lookups.

All windows are partitioned by a key, never global, so each runs as one
shuffle followed by a sort inside each task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _cols(cols: Sequence[Column | str]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """Keep one row per key: the first in ``order`` (give descending columns for 'latest').

    Null key values compare equal. Spark plans ``row_number() == 1`` with a
    partial group limit before the shuffle, so repeated deliveries of a key
    are thinned out map-side.
    """
    w = Window.partitionBy(*keys).orderBy(*_cols(order))
    return df.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def asof_carry(
    left: DataFrame,
    right: DataFrame,
    by: Sequence[str],
    left_time: str,
    right_time: str,
    right_order: Sequence[str],
    payload: Sequence[str],
    out: str,
) -> DataFrame:
    """For each left row, the latest right row at or before its time (null when none).

    The two sides are unioned and the right rows' payload is carried forward
    with ``last(ignorenulls=True)``; right rows sort before left rows at equal
    times, and among themselves by ``right_order``, so the last one wins.
    This is linear per key, unlike an inequality join. The chosen right row's
    payload arrives as one struct column ``out``.
    """
    lcols = left.columns
    l = left.select(
        *[F.col(c) for c in lcols],
        F.col(left_time).alias("_t"),
        F.lit(1).alias("_side"),
        *[F.lit(None).alias(f"_o{i}") for i in range(len(right_order))],
        F.lit(None).cast(right.select(F.struct(*payload)).schema[0].dataType).alias("_p"),
    )
    r = right.select(
        *[F.lit(None).cast(left.schema[c].dataType).alias(c) for c in lcols if c not in by],
        *[F.col(c) for c in by],
        F.col(right_time).alias("_t"),
        F.lit(0).alias("_side"),
        *[F.col(c).alias(f"_o{i}") for i, c in enumerate(right_order)],
        F.struct(*payload).alias("_p"),
    ).select(*l.columns)
    w = (
        Window.partitionBy(*by)
        .orderBy("_t", "_side", *[f"_o{i}" for i in range(len(right_order))])
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    both = l.unionByName(r)
    carried = both.withColumn(out, F.last("_p", ignorenulls=True).over(w))
    return carried.where("_side = 1").select(*lcols, out)
