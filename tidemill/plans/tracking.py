"""Stage status records for multi-stage batch jobs.

Each stage appends ``(job_id, job_status, updated_time)`` to a status table;
the current status of a job is its latest record (a keyed upsert applied at
read time, so concurrent writers never rewrite each other's files).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemill.operators.windows import latest_per_key

STATUS_SCHEMA = T.StructType(
    [
        T.StructField("job_id", T.StringType(), False),
        T.StructField("job_status", T.StringType(), False),
        T.StructField("updated_time", T.TimestampNTZType(), False),
    ]
)


def record_status(spark: SparkSession, path: str, job_id: str, status: str) -> None:
    """Append one status record for ``job_id``."""
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    spark.createDataFrame([(job_id, status, now)], STATUS_SCHEMA).write.mode("append").parquet(path)


def current_status(spark: SparkSession, path: str) -> DataFrame:
    """One row per job id: its latest status record."""
    log = spark.read.schema(STATUS_SCHEMA).parquet(path)
    return latest_per_key(log, ["job_id"], [F.col("updated_time").desc(), F.col("job_status").desc()])
