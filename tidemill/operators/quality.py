"""Data-quality audits: key uniqueness, foreign keys and declared column limits.

Parquet enforces no keys, so these run as ordinary aggregations and anti
joins and report the offending values instead of rejecting the load.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def check_unique(df: DataFrame, table: str, key: str) -> DataFrame:
    """Key values held by two or more rows, plus one null row when any key is null.

    Returns ``table_name, key_value (text), n``. One grouped count with
    map-side partial aggregation; only the offending groups leave it.
    """
    counted = df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    bad = counted.where(F.col(key).isNull() | (F.col("n") >= 2))
    return bad.select(F.lit(table).alias("table_name"), F.col(key).cast("string").alias("key_value"), "n")


def check_references(child: DataFrame, parent: DataFrame, relation: str, child_col: str, parent_col: str) -> DataFrame:
    """Non-null child values with no parent row: ``relation, value (text), n``.

    The child side is counted per value first, so the anti join sees one row
    per distinct value, not every child row.
    """
    counts = child.where(F.col(child_col).isNotNull()).groupBy(child_col).agg(F.count(F.lit(1)).alias("n"))
    parents = parent.select(F.col(parent_col).alias(child_col)).where(F.col(child_col).isNotNull())
    orphans = counts.join(parents, child_col, "left_anti")
    return orphans.select(F.lit(relation).alias("relation"), F.col(child_col).cast("string").alias("value"), "n")


def check_columns(df: DataFrame, max_lengths: Mapping[str, int], nullable: Sequence[str] | None = None) -> DataFrame:
    """Per declared column: ``column_name, max_length, violations`` (rows longer than the limit,
    and nulls in a column declared not nullable). One global aggregate."""
    nullable = set(max_lengths) if nullable is None else set(nullable)
    terms = []
    for c, limit in max_lengths.items():
        over = F.length(F.col(c)) > limit
        if c not in nullable:
            over = over | F.col(c).isNull()
        terms.append(F.count_if(F.coalesce(over, F.lit(False))).alias(c))
    wide = df.agg(*terms)
    rows = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.lit(limit).alias("max_length"), F.col(c).alias("violations"))
        for c, limit in max_lengths.items()
    ])
    return wide.select(F.inline(rows))
