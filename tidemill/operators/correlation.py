"""Pearson correlation of every pair of series over the dates that both have."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SERIES_PER_BLOCK = 64
# Values this close, relative to their size plus one, differ by rounding alone.
ROUNDING = 1e-12


def correlate_pairs(series: DataFrame, per_block: int = SERIES_PER_BLOCK) -> DataFrame:
    """``a``, ``b`` (``a`` the smaller name), ``days`` and ``correlation`` for every two series.

    ``series`` has one row per ``name`` with ``points``, an array of (``day`` int, ``value`` double),
    possibly empty. Names are dealt into blocks, and each two blocks are compared by one task: it
    holds about twice ``per_block`` series, and a series is sent once per block instead of once per
    partner. The correlation is null below two common days or where one side does not vary.
    """
    blocks = -(-series.count() // per_block) or 1
    own = F.pmod(F.xxhash64("name"), F.lit(blocks)).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("other")
    dealt = series.select("name", F.col("points.day").alias("days"), F.col("points.value").alias("values"), own.alias("own"), other)
    pairs = dealt.groupBy(F.least("own", "other").alias("left"), F.greatest("own", "other").alias("right"))
    return pairs.applyInPandas(_compare_blocks, "a string, b string, days long, correlation double")


def _compare_blocks(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
    left, right = key
    rows = rows.sort_values("name", ignore_index=True)  # by code point, so a later row is the greater name
    all_days = np.unique(np.concatenate([np.asarray(d, dtype=np.int64) for d in rows["days"]]))
    table = np.full((len(rows), len(all_days)), np.nan)
    for i, (days, values) in enumerate(zip(rows["days"], rows["values"])):
        table[i, np.searchsorted(all_days, days)] = values
    own, names, found = rows["own"].to_numpy(), rows["name"].to_numpy(dtype=object), []
    for i in range(len(rows) - 1):
        partners = i + 1 + np.flatnonzero((own[i + 1:] != own[i]) | (left == right))
        found.append((np.full(len(partners), i), partners, *_correlate(table[i], table[partners])))
    if not found:
        return pd.DataFrame(columns=["a", "b", "days", "correlation"])
    a, b, days, correlation = map(np.concatenate, zip(*found))
    return pd.DataFrame({"a": list(names[a]), "b": list(names[b]), "days": days, "correlation": correlation})


def _correlate(one: np.ndarray, many: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Common days and correlation of one series with each of ``many``; missing values are NaN."""
    both = ~np.isnan(one) & ~np.isnan(many)
    days = both.sum(axis=1)
    x, x_varies = _centred(np.broadcast_to(one, many.shape), both, days)
    y, y_varies = _centred(many, both, days)
    defined = (days >= 2) & x_varies & y_varies
    scale = np.sqrt((x * x).sum(axis=1) * (y * y).sum(axis=1))
    found = np.divide((x * y).sum(axis=1), scale, out=np.full(len(many), np.nan), where=defined)
    return days, np.clip(found, -1.0, 1.0)


def _centred(values: np.ndarray, both: np.ndarray, days: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Deviations from the mean over common days, in units of the largest one; and whether there is any."""
    kept = np.where(both, values, 0.0)
    mean = kept.sum(axis=1) / np.maximum(days, 1)
    away = np.where(both, kept - mean[:, None], 0.0)
    largest = np.abs(away).max(axis=1, initial=0.0)
    varies = largest > ROUNDING * (1 + np.abs(kept).max(axis=1, initial=0.0))
    return away / np.where(varies, largest, 1.0)[:, None], varies
