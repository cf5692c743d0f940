"""Exact duplicates by a stream whose keyed state never expires."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.llm.common import stored
from tidemill.session import run_dir

STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
FILES_PER_BATCH = 1000


def _rows(files: DataFrame) -> DataFrame:
    """Id, text (null as empty), digest and where the row is stored."""
    text = F.coalesce("text", F.lit(""))
    place = F.struct(F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))
    return files.select("doc_id", text.alias("text"), F.sha2(text.cast("binary"), 256).alias("digest"), place.alias("place"))


def remember_texts(spark: SparkSession, path: str, checkpoint: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Stream the files of a table that were not read before, and return all that the state holds.

    Per ``digest``: ``doc_id`` and ``place`` of the row with the largest id, and
    ``group_size``. The state lies on the executors' disks and in ``checkpoint``; a
    later call with the same checkpoint goes on where this one stopped, also
    after a failure. ``path`` is a Parquet file or folder.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)
    session.conf.set("spark.sql.streaming.stateStore.rocksdb.allowFAllocate", "false")  # else each state partition reserves megabytes
    session.conf.set("spark.sql.shuffle.partitions", spark.conf.get("spark.sql.shuffle.partitions"))
    exactly = path[:-1] + f"[{path[-1]}]"  # as a pattern, a single file can be streamed too
    files = session.readStream.schema(spark.read.parquet(path).schema).option("maxFilesPerTrigger", files_per_batch).parquet(exactly)
    state = _rows(files).groupBy("digest").agg(F.max(F.struct("doc_id", "place")).alias("last"), F.count("*").alias("group_size"))
    query = state.writeStream.format("noop").outputMode("update").option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    kept = spark.read.format("statestore").load(checkpoint)
    last, size = (F.col("value").getField(name) for name in kept.schema["value"].dataType.names)
    return kept.select("key.digest", last.getField("doc_id").alias("keep_id"), last.getField("place").alias("place"), size.alias("group_size"))


def exact_duplicates(spark: SparkSession, path: str, checkpoint: str | None = None) -> DataFrame:
    """For every row of a table of texts, the row that stays of all rows with the same text.

    Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``. The row
    with the largest id stays (of repeated ids, one). A null text equals an empty
    one. Where a digest has several rows, their bytes are compared with those of the
    row that stays; should two texts ever share a digest the job fails rather
    than drop one. Only the columns ``doc_id`` and ``text`` are read.
    """
    groups = remember_texts(spark, path, checkpoint or run_dir(spark, "exact"))
    groups = groups.select("digest", "keep_id", "group_size", F.col("place").alias("keep_place"))
    rows = _rows(spark.read.parquet(path))
    several = groups.where("group_size > 1").select("keep_place")
    staying = rows.join(several, F.col("place") == F.col("keep_place")).select("digest", F.col("text").alias("keep_text"))
    known = stored(groups.join(staying, "digest", "left"), "exact")
    same = (F.col("group_size") == 1) | (F.col("text") == F.col("keep_text"))
    return rows.join(known, "digest").select(
        "doc_id", "keep_id", "group_size", _checked(same, F.col("place") == F.col("keep_place")).alias("kept"), F.col("digest").alias("text_sha256")
    )


def _checked(same: Column, value: Column) -> Column:
    return F.when(same, value).otherwise(F.raise_error(F.lit("two different texts have the same digest")).cast("boolean"))


def run_exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Exact duplicates among all ``documents``."""
    return exact_duplicates(spark, f"{root.rstrip('/')}/documents.parquet")
