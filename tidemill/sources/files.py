"""File sources and sinks: Parquet tables, CSV, text lines, folders of logs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A Parquet table stored as ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def read_csv(spark: SparkSession, path: str, schema: T.StructType | str, header: bool = False, glob: str | None = None) -> DataFrame:
    """CSV with a declared schema; empty cells are null, malformed cells null.

    With ``glob``, every file whose name matches it, anywhere below ``path``.
    """
    reader = spark.read.schema(schema).option("header", header).option("mode", "PERMISSIVE")
    if glob:
        reader = reader.option("recursiveFileLookup", True).option("pathGlobFilter", glob)
    return reader.csv(path)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per raw line, with the file it came from."""
    return spark.read.text(path).withColumn("file_path", F.col("_metadata.file_path"))


def read_log_tree(spark: SparkSession, root: str, glob: str = "*.log") -> DataFrame:
    """Every line of every file matching ``glob`` anywhere below ``root``."""
    return (
        spark.read.option("recursiveFileLookup", True)
        .option("pathGlobFilter", glob)
        .text(root)
        .withColumn("file_path", F.col("_metadata.file_path"))
    )


def write_partitioned(df: DataFrame, path: str, by: Sequence[str], covering: DataFrame | None = None) -> None:
    """Publish ``df`` into a folder per value of ``by``.

    Only the partitions present in ``df`` are replaced (dynamic partition
    overwrite), so re-running one day rewrites that day and leaves the others.
    ``covering`` names further partitions (columns ``by``) to replace: those without a row in
    ``df`` end up empty. Each of its partitions gets a row marked ``filler``, which
    ``read_partitioned`` leaves out; write a table with ``covering`` always or never.

    Rows are gathered by partition first, so a task opens few folders; Spark splits large partitions over tasks.
    """
    if covering is not None:
        df = df.withColumn("filler", F.lit(False)).unionByName(
            covering.select(*by).distinct().withColumn("filler", F.lit(True)), allowMissingColumns=True
        )
    (
        df.hint("rebalance", *by).write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*by)
        .parquet(path)
    )


def read_partitioned(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """A table that ``write_partitioned`` wrote with ``covering``; ``schema`` keeps partition values from being guessed."""
    reader = spark.read if schema is None else spark.read.schema(T.StructType([*schema, T.StructField("filler", T.BooleanType())]))
    return reader.parquet(path).where("NOT filler").drop("filler")


def stored_partitions(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The partitions that a table has so far (columns as in ``schema``); none if it does not exist yet."""
    names = T.StructType.fromDDL(schema).names
    try:
        return spark.read.schema(schema).parquet(path).select(*names).distinct()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def write_csv(df: DataFrame, path: str, header: bool = True, by: Sequence[str] = (), mode: str = "errorifexists") -> None:
    """CSV report, optionally a folder per value of ``by``. An existing folder is
    an error unless ``mode`` says otherwise."""
    w = df.write.mode(mode).option("header", header)
    w = w.option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)  # text stays exact
    if by:
        w = w.partitionBy(*by)
    w.csv(path)


ROWS_PER_FILE = 5_000_000


def write_clustered(df: DataFrame, path: str, cluster_by: Sequence[str], sort_by: Sequence[str], partitions: int | None = None) -> None:
    """Lay a table out for lookups: rows range-partitioned by ``cluster_by``
    (so one key value lands in few files) and sorted within each file by
    ``sort_by``, which keeps Parquet min/max statistics tight for skipping.
    Without ``partitions``, one file per ``ROWS_PER_FILE`` rows (at least one
    per core).
    """
    n = partitions or max(df.sparkSession.sparkContext.defaultParallelism, -(-df.count() // ROWS_PER_FILE))
    laid = df.repartitionByRange(n, *cluster_by).sortWithinPartitions(*sort_by)
    laid.write.mode("errorifexists").parquet(path)


def write_bucketed(df: DataFrame, table: str, path: str, by: Sequence[str], buckets: int) -> None:
    """Store ``df`` below ``path`` as the catalog table ``table``, laid out for repeated joins on ``by``.

    Two tables with equal ``by`` types and ``buckets`` join, and each groups by these columns, without a
    shuffle. Every bucket is one sorted file, written and later joined by one task: choose ``buckets`` so that
    one fits a task. Where few keys hold much of a table, a plain shuffle join, which Spark can split, is better.
    Null keys are kept and share a bucket. An existing table is an error.
    """
    (
        df.repartition(buckets, *by).write.mode("errorifexists").option("path", path)
        .bucketBy(buckets, *by).sortBy(*by).saveAsTable(table)
    )


def spread_rows(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Spread a narrow scan over the cluster before CPU-heavy per-row work.

    A large input already arrives as thousands of file splits and is left
    alone; an input that scans as fewer partitions than the cluster has
    cores (one small file, one row group) is redistributed round-robin so
    the parsing that follows runs on every core. With ``by``, rows sharing
    those values stay together (so a later partitioned write opens few
    folders per task). Streams are left as they are.
    """
    if df.isStreaming:
        return df
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores, *by) if by else df.repartition(cores)
