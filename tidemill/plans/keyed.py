"""Keyed table maintenance jobs: upsert, update-only and delete, each writing
the new table as a fresh snapshot folder (never over the one being read)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession

from tidemill.operators.changes import delete_keys, update_existing, upsert
from tidemill.session import run_dir


def _snapshot(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def upsert_snapshot(spark: SparkSession, target: DataFrame, changes: DataFrame, keys: Sequence[str],
                    order: Sequence[Column], compare: Sequence[str] | None = None,
                    out_dir: str | None = None) -> DataFrame:
    """Apply ``changes`` to ``target`` (latest per key wins) into ``<out_dir>/snapshot``."""
    out = out_dir or run_dir(spark, "upsert")
    return _snapshot(upsert(target, changes, keys, order, compare), f"{out}/snapshot")


def update_snapshot(spark: SparkSession, target: DataFrame, updates: DataFrame, keys: Sequence[str],
                    order: Sequence[Column], report_cols: Sequence[str], out_dir: str | None = None) -> DataFrame:
    """Update existing keys only; unknown-key updates are written to ``<out_dir>/unknown``."""
    out = out_dir or run_dir(spark, "update_existing")
    new, unknown = update_existing(target, updates, keys, order)
    unknown.select(*report_cols).write.mode("errorifexists").parquet(f"{out}/unknown")
    return _snapshot(new, f"{out}/snapshot")


def delete_snapshot(spark: SparkSession, target: DataFrame, keys_df: DataFrame, keys: Sequence[str],
                    out_dir: str | None = None) -> DataFrame:
    """Delete listed keys; keys that matched nothing are written to ``<out_dir>/unmatched``."""
    out = out_dir or run_dir(spark, "delete_keys")
    kept, unmatched = delete_keys(target, keys_df, keys)
    unmatched.write.mode("errorifexists").parquet(f"{out}/unmatched")
    return _snapshot(kept, f"{out}/snapshot")
