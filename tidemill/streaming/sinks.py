"""Stream sinks and the micro-batch runner.

File tables written from ``foreachBatch`` overwrite a ``batch_id`` partition,
so a batch replayed after a failure replaces its own rows instead of adding
them again: together with the checkpoint this gives exactly-once file
tables. Topics stay at-least-once and carry the batch id.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


class PlannedStop(Exception):
    """Raised by a micro-batch handler to end its stream before that batch."""


def run_until_stopped(query: StreamingQuery) -> None:
    """Wait for a stream to end; a ``PlannedStop`` is no failure."""
    try:
        query.awaitTermination()
    except StreamingQueryException as error:
        if PlannedStop.__name__ not in str(error):
            raise


def write_batch_table(df: DataFrame, path: str, batch_id: int, by: Sequence[str] = ()) -> None:
    """Write one micro-batch into ``path/batch_id=<id>``, replacing that batch only; with ``by``, in folders by those columns below it."""
    (
        df.withColumn("batch_id", F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id", *by)
        .parquet(path)
    )


def write_topic(df: DataFrame, batch_id: int, servers: str | None = None, topic: str | None = None,
                topic_col: str | None = None, folder: str | None = None) -> None:
    """Publish rows (``value`` text, optional ``key``) to a fixed or per-row topic.

    With ``servers`` the rows go to Kafka (needs the connector). Otherwise each
    topic is a folder of JSON-lines files below ``folder``, one partition per
    topic and batch, which is what the tests and local runs use.
    """
    cols = [c for c in ("key", "value") if c in df.columns]
    if servers:
        out = df.select(*cols, *([F.col(topic_col).alias("topic")] if topic_col else []))
        w = out.write.format("kafka").option("kafka.bootstrap.servers", servers)
        if topic and not topic_col:
            w = w.option("topic", topic)
        w.save()
        return
    if folder is None:
        raise ValueError("write_topic needs either servers or a folder")
    name = F.col(topic_col) if topic_col else F.lit(topic)
    (
        df.select(*cols, name.alias("topic"), F.lit(batch_id).cast("long").alias("batch_id"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("topic", "batch_id")
        .json(folder)
    )


def run_available(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Process everything available now in micro-batches, then stop.

    Offsets are committed to ``checkpoint`` after each batch, so a restart
    resumes where the last run stopped.
    """
    query = (
        stream.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def write_text_stream(stream: DataFrame, path: str, checkpoint: str, sep: str = ",") -> None:
    """Stream rows into text files, one line per row (columns joined by ``sep``)."""
    line = F.concat_ws(sep, *[F.col(c).cast("string") for c in stream.columns]).alias("value")
    query = (
        stream.select(line).writeStream.format("text")
        .option("path", path).option("checkpointLocation", checkpoint)
        .trigger(availableNow=True).start()
    )
    query.awaitTermination()
