"""Database tables as DataFrames (needs the database's JDBC driver on the classpath)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict[str, str] | None = None,
              partition_column: str | None = None, lower: int | None = None, upper: int | None = None,
              partitions: int | None = None) -> DataFrame:
    """Read a table; with ``partition_column`` and bounds, in parallel range slices
    instead of one connection pulling the whole table."""
    props = dict(properties or {})
    if partition_column:
        return spark.read.jdbc(url, table, column=partition_column, lowerBound=lower, upperBound=upper,
                               numPartitions=partitions or spark.sparkContext.defaultParallelism, properties=props)
    return spark.read.jdbc(url, table, properties=props)


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
               batch_size: int = 10000) -> None:
    """Append rows to a table in batched inserts, one connection per partition."""
    props = {"batchsize": str(batch_size), **(properties or {})}
    df.write.mode("append").jdbc(url, table, properties=props)
