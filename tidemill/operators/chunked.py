"""Ordered windows over groups that may be too large for one task.

A window partitioned by a key puts every row of one key value in one task; one
busy symbol on one day would then decide the run time. These operators never
gather a group's rows. They work on one row per distinct time of a group, or on
slices of time, and join the small result back to the rows. The plan is the same
at every size. Null key values are equal to each other, as in a window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemill.operators.windows import asof_carry

# Width of the slices of ``rows_window_avg``: a task gets one group's rows of one slice.
SLICE_SECONDS = 600


def join_equal(big: DataFrame, small: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add the columns of ``small`` (one row per key) to ``big``; nulls match nulls, as fields of a struct do."""
    keyed = small.select(F.struct(*keys).alias("_key"), *[c for c in small.columns if c not in keys])
    return big.withColumn("_key", F.struct(*keys)).join(keyed, "_key", "left").drop("_key")


def rows_window_avg(df: DataFrame, by: Sequence[str], order: Sequence[str], time_col: str, value: str, n: int,
                    out: str, slice_seconds: int = SLICE_SECONDS) -> DataFrame:
    """Mean of ``value`` over each row and the ``n - 1`` rows before it in ``order`` within ``by``.

    ``order`` starts with ``time_col`` and has no ties; ``n`` is at least 2. Each slice of
    ``slice_seconds`` runs as a window of its own. Its first rows also take the
    last values of the slices before it, of which each slice hands on at most ``n - 1``.
    """
    cols, mean = df.columns, df.select(F.avg(value)).schema[0].dataType
    part = F.floor(F.unix_micros(time_col) / F.lit(slice_seconds * 1_000_000)).alias("_slice")
    sliced = df.withColumn("_key", F.struct(*by, part))

    newest = Window.partitionBy("_key").orderBy(*[F.col(c).desc_nulls_last() for c in order])
    lasts = sliced.withColumn("_r", F.row_number().over(newest)).where(F.col("_r") < n)
    in_order = F.sort_array(F.collect_list(F.struct(F.struct(*order).alias("at"), F.col(value).alias("v"))))
    per_slice = lasts.groupBy("_key").agg(in_order["v"].alias("_last"))
    # Every slice has a row, so the n - 1 slices before one hold all the rows its frames reach.
    slices_before = Window.partitionBy(*[F.col("_key")[c] for c in by]).orderBy("_key._slice").rowsBetween(1 - n, -1)
    before = per_slice.select("_key", F.flatten(F.collect_list("_last").over(slices_before)).alias("_all"))
    # The frames reach back over n - 1 rows at most, so no more of them go on to the rows.
    before = before.select("_key", F.slice("_all", F.greatest(F.size("_all") - n + 2, F.lit(1)), n - 1).alias("_before"))

    run = Window.partitionBy("_key").orderBy(*order)
    frame = run.rowsBetween(1 - n, Window.currentRow)
    rows = sliced.withColumns({
        "_sum": F.sum(value).over(frame), "_count": F.count(value).over(frame), "_r": F.row_number().over(run),
    }).join(before, "_key")
    total = rows.schema["_sum"].dataType
    zero, missing = F.lit(0).cast(total), F.greatest(F.lit(n) - F.col("_r"), F.lit(0))
    taken = F.slice("_before", F.greatest(F.size("_before") - missing + 1, F.lit(1)), missing)
    carried = F.aggregate(taken, zero, lambda s, v: (s + F.coalesce(v.cast(total), zero)).cast(total))
    present = F.size(F.filter(taken, lambda v: v.isNotNull()))
    average = F.try_divide(F.coalesce("_sum", zero) + carried, F.col("_count") + present)
    return rows.select(*cols, average.cast(mean).alias(out))


def time_window_avg(df: DataFrame, by: Sequence[str], time_col: str, value: str, span_seconds: int, out: str) -> DataFrame:
    """Mean of ``value`` over rows of the same group whose time lies in ``[t - span, t]``.

    Sums and counts per distinct time are made before the shuffle; the window
    runs over those, so a task holds a group's distinct times, not its rows.
    """
    mean = df.select(F.avg(value)).schema[0].dataType
    totals = df.groupBy(*by, time_col).agg(F.sum(value).alias("_sum"), F.count(value).alias("_count"))
    span = Window.partitionBy(*by).orderBy(F.unix_micros(time_col)).rangeBetween(-span_seconds * 1_000_000, Window.currentRow)
    average = F.try_divide(F.sum("_sum").over(span), F.sum("_count").over(span)).cast(mean)
    return join_equal(df, totals.select(*by, time_col, average.alias(out)), [*by, time_col])


def asof_carry_by_time(left: DataFrame, right: DataFrame, by: Sequence[str], time_col: str,
                       right_order: Sequence[str], payload: Sequence[str], out: str) -> DataFrame:
    """``asof_carry`` (latest right row at or before each left row's time, within ``by``)
    over distinct times: the last right row of each time is carried forward to
    the times of the left rows, then joined to them.
    """
    last = F.max(F.struct(*dict.fromkeys([*right_order, *payload])))
    newest = right.groupBy(*by, time_col).agg(last.alias("_last")).select(*by, time_col, *[F.col("_last")[c].alias(c) for c in payload])
    times = left.select(*by, time_col).distinct()
    return join_equal(left, asof_carry(times, newest, by, time_col, time_col, [], payload, out), [*by, time_col])
