"""Stream sources: a message topic, or a folder of Parquet files standing in for one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemill.session import apply_defaults

BYTES_PER_BATCH = 16 << 30
OFFSETS_PER_BATCH = 50_000_000
DISK_STATE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def disk_state_session(spark: SparkSession) -> SparkSession:
    """A session whose streams keep their state on the executors' disks, for state that grows with the input."""
    session = spark.newSession()
    apply_defaults(session)
    session.conf.set("spark.sql.shuffle.partitions", spark.conf.get("spark.sql.shuffle.partitions"))
    session.conf.set("spark.sql.streaming.stateStore.providerClass", DISK_STATE)
    session.conf.set("spark.sql.streaming.stateStore.rocksdb.allowFAllocate", "false")  # reserve no disk for each state partition
    return session


def read_topic(spark: SparkSession, servers: str, topic: str, starting: str = "earliest") -> DataFrame:
    """Subscribe to a Kafka topic: ``msg_offset, msg_partition, msg_ts, msg_key, value`` as text.

    Needs the Kafka connector on the classpath.
    """
    raw = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting)
        .option("maxOffsetsPerTrigger", OFFSETS_PER_BATCH)
        .load()
    )
    return raw.select(
        F.col("offset").alias("msg_offset"),
        F.col("partition").alias("msg_partition"),
        F.col("timestamp").cast(T.TimestampNTZType()).alias("msg_ts"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("value"),
    )


def _is_folder(spark: SparkSession, path: str) -> bool:
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def stream_table(spark: SparkSession, folder: str, name: str, max_files: int | None = None, max_bytes: int = BYTES_PER_BATCH) -> DataFrame:
    """Stream the Parquet table ``name`` of ``folder``: a folder of files, as Spark writes tables, or every file whose name matches (a glob).

    A backlog is read in several micro-batches of up to ``max_files`` files or, by default, ``max_bytes``.
    """
    table = f"{folder.rstrip('/')}/{name}"
    path, names = (table, {}) if _is_folder(spark, table) else (folder, {"pathGlobFilter": name})
    schema = spark.read.options(**names).parquet(path).schema
    limit = ("maxFilesPerTrigger", max_files) if max_files else ("maxBytesPerTrigger", max_bytes)
    return spark.readStream.schema(schema).options(**names).option(*limit).parquet(path)
