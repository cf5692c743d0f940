"""Unions of differently shaped frames."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_tagged(frames: dict[str, DataFrame], tag: str = "rec_type") -> DataFrame:
    """``UNION ALL`` of frames with different columns: missing columns become
    null and each row carries the name of the frame it came from in ``tag``."""
    tagged = [df.withColumn(tag, F.lit(name)) for name, df in frames.items()]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tagged)
