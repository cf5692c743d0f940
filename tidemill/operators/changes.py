"""Keyed table changes applied a whole batch at a time.

Parquet has no ``MERGE``, so each operation returns the new table (to be
written as a fresh snapshot, never over the one being read) together with a
per-change outcome. All of them are joins and windows on the key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemill.operators.windows import latest_per_key


def upsert(target: DataFrame, changes: DataFrame, keys: Sequence[str], order: Sequence[Column],
           compare: Sequence[str] | None = None) -> DataFrame:
    """Insert or replace rows by key; the latest row per key in ``order`` wins,
    counting the target's own row, so a change older than the stored row does
    not overwrite it.

    ``changes`` has the target's columns. Returns the new table plus
    ``outcome``: ``inserted`` (key was absent), ``replaced`` (its row changed,
    judged on the ``compare`` columns, all by default) or ``unchanged``. One
    shuffle by key serves the union and both windows.
    """
    cols = target.columns
    seen = list(compare) if compare is not None else cols
    # The batch is first cut to its latest row per key (thinned before the
    # shuffle), so the window below sees at most two rows per key however
    # many changes one key received.
    latest = latest_per_key(changes.select(*cols), keys, order)
    both = target.select(*cols, F.lit(True).alias("_stored")).unionByName(
        latest.select(*cols, F.lit(False).alias("_stored"))
    )
    w = Window.partitionBy(*keys)
    had = F.max(F.col("_stored").cast("int")).over(w) == 1
    old_row = F.max(F.when(F.col("_stored"), F.struct(*seen))).over(w)
    marked = both.withColumns({"_had": had, "_old": old_row})
    best = latest_per_key(marked, keys, [*order, F.col("_stored").desc()])
    outcome = (
        F.when(~F.col("_had"), "inserted")
        .when(F.col("_old").eqNullSafe(F.struct(*seen)), "unchanged")
        .otherwise("replaced")
    )
    return best.select(*cols, outcome.alias("outcome"))


def insert_new(rows: DataFrame, unique: Sequence[str], order: Sequence[str], registry: DataFrame | None = None) -> DataFrame:
    """Admit rows in ascending ``order`` (column names that together identify a
    row); a row whose ``unique`` values were already admitted is rejected.

    The first row per unique value wins and every later one is a duplicate; so
    is every row whose values are already in ``registry`` (default: empty). The first row per group comes from a
    partial (map-side) minimum, joined back on the group key, so a group
    with very many requests is never gathered into one window. Adds
    ``accepted`` and ``reason``.
    """
    firsts = rows.groupBy(*unique).agg(F.min(F.struct(*order)).alias("_first"))
    renamed = firsts.select(*[F.col(c).alias(f"_u_{c}") for c in unique], "_first")
    cond = None
    for c in unique:
        term = F.col(c).eqNullSafe(F.col(f"_u_{c}"))
        cond = term if cond is None else cond & term
    if registry is not None:
        same = [F.col(f"_u_{c}").eqNullSafe(F.col(f"_r_{c}")) for c in unique]
        renamed = renamed.join(registry.select(*[F.col(c).alias(f"_r_{c}") for c in unique]), same, "left_anti")
    joined = rows.join(renamed, cond, "left")
    accepted = F.coalesce(F.col("_first") == F.struct(*order), F.lit(False))
    return joined.withColumn("accepted", accepted).drop(*[f"_u_{c}" for c in unique], "_first").withColumn(
        "reason", F.when(F.col("accepted"), F.lit(None).cast("string")).otherwise(F.lit("duplicate"))
    )


def update_existing(target: DataFrame, updates: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> tuple[DataFrame, DataFrame]:
    """Overwrite the non-key columns of matching rows; never insert.

    ``updates`` holds the key columns and the new values (named like the
    target's). Several updates to one key: the first in ``order`` wins.
    Returns ``(new_table with an 'updated' flag, updates whose key is unknown)``.
    """
    values = [c for c in updates.columns if c in target.columns and c not in keys]
    valid = updates.dropna(subset=list(keys)) if keys else updates
    winners = latest_per_key(valid, keys, order).select(*keys, F.struct(*values).alias("_u"))
    joined = target.join(winners, list(keys), "left")
    new = joined.select(
        *[F.when(F.col("_u").isNotNull(), F.col("_u")[c]).otherwise(F.col(c)).alias(c) if c in values else F.col(c)
          for c in target.columns],
        F.col("_u").isNotNull().alias("updated"),
    )
    unknown = updates.join(target.select(*keys), list(keys), "left_anti")
    return new, unknown


def delete_keys(target: DataFrame, keys_df: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Remove target rows whose key is listed; also return listed keys that matched nothing."""
    listed = keys_df.select(*keys).dropna().distinct()
    kept = target.join(listed, list(keys), "left_anti")
    unmatched = listed.join(target.select(*keys), list(keys), "left_anti")
    return kept, unmatched
