"""Descriptive statistics as grouped aggregates.

Each statistic is an aggregate expression evaluated per group with Spark's
partial (map-side) aggregation; wide results are unpivoted afterwards, so no
input row is ever multiplied.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def pearson(x: Column, y: Column) -> Column:
    """Pearson correlation over rows where both are non-null; null for fewer than two
    such rows or a constant side (where ``corr`` would divide by zero)."""
    both = x.isNotNull() & y.isNotNull()
    xs, ys = F.when(both, x.cast("double")), F.when(both, y.cast("double"))
    return F.try_divide(F.covar_samp(xs, ys), F.stddev_samp(xs) * F.stddev_samp(ys))


def percent_where(cond: Column) -> Column:
    """100 x matching rows / all rows, in one pass."""
    return F.lit(100.0) * F.try_divide(F.count_if(F.coalesce(cond, F.lit(False))), F.count(F.lit(1)))


def describe_by(df: DataFrame, keys: Sequence[str], fields: Sequence[str], quartiles: bool = False,
                approx_accuracy: int | None = None) -> DataFrame:
    """Per group and field: count, mean, std (sample), min, max, and optionally
    p25/p50/p75 (exact with linear interpolation, or approximate with the
    given accuracy). Returns ``*keys, field, count, mean, std, min, [p25, p50, p75,] max``."""
    aggs = []
    for f in fields:
        v = F.col(f).cast("double")
        aggs += [
            F.count(v).alias(f"{f}|count"),
            F.avg(v).alias(f"{f}|mean"),
            F.stddev_samp(v).alias(f"{f}|std"),
            F.min(v).alias(f"{f}|min"),
            F.max(v).alias(f"{f}|max"),
        ]
        if quartiles:
            probs = F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))
            if approx_accuracy:
                aggs.append(F.percentile_approx(v, probs, approx_accuracy).alias(f"{f}|q"))
            else:
                aggs.append(F.percentile(v, probs).alias(f"{f}|q"))
    wide = df.groupBy(*keys).agg(*aggs)

    def entry(f: str) -> Column:
        parts = [
            F.lit(f).alias("field"),
            F.col(f"`{f}|count`").alias("count"),
            F.col(f"`{f}|mean`").alias("mean"),
            F.col(f"`{f}|std`").alias("std"),
            F.col(f"`{f}|min`").alias("min"),
        ]
        if quartiles:
            q = F.col(f"`{f}|q`")
            parts += [F.get(q, 0).alias("p25"), F.get(q, 1).alias("p50"), F.get(q, 2).alias("p75")]
        parts.append(F.col(f"`{f}|max`").alias("max"))
        return F.struct(*parts)

    return wide.select(*keys, F.inline(F.array(*[entry(f) for f in fields])))


def round_money(c: Column, scale: int = 2) -> Column:
    """Round half-up to ``scale`` decimals as ``decimal(20, scale)``; null when out of range."""
    return F.round(c, scale).try_cast(T.DecimalType(20, scale))
