"""Event counts per country: running totals and event-time tumbling windows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemill.functions.parse import epoch_timestamp
from tidemill.operators.ordered import running_max_before

WINDOW = "10 hours"
LATENESS_SECONDS = 12 * 3600


def running_count(decoded: DataFrame, key: str = "location_country", col: str = "event_id") -> DataFrame:
    """Unbounded count of non-null ``col`` per non-null ``key``; groups with count 0 stay."""
    return decoded.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(col).alias("count_events"))


def event_times(decoded: DataFrame) -> DataFrame:
    """Messages that can be counted in time windows, with ``event_time`` (UTC)."""
    return decoded.withColumn("event_time", epoch_timestamp("event_timestamp")).where(
        F.col("event_time").isNotNull() & F.col("location_country").isNotNull() & F.col("event_id").isNotNull()
    )


def drop_late(timed: DataFrame, order_col: str = "msg_offset", seed=None) -> DataFrame:
    """Drop messages whose event time is more than 12 hours before the greatest
    event time among messages earlier in ``order_col`` (plus ``seed``, the
    greatest event time of earlier micro-batches)."""
    marked = running_max_before(timed, order_col, "event_time", "_seen", seed=seed)
    late = F.col("event_time") < F.col("_seen") - F.expr(f"INTERVAL {LATENESS_SECONDS} SECONDS")
    return marked.where(~F.coalesce(late, F.lit(False))).drop("_seen")


def window_counts(kept: DataFrame) -> DataFrame:
    """Messages per 10-hour window (aligned to the epoch) and country."""
    return kept.groupBy(F.window("event_time", WINDOW).alias("w"), "location_country").agg(
        F.count(F.lit(1)).alias("n")
    ).select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "location_country", "n")


def tumbling_count_watermarked(timed_stream: DataFrame) -> DataFrame:
    """Spark's built-in variant for streams: a 12-hour watermark bounds the state
    and each window is emitted once, when the watermark passes its end. The
    watermark advances between micro-batches, not between messages."""
    return window_counts(timed_stream.withWatermark("event_time", f"{LATENESS_SECONDS} seconds"))


def events_by_account(valid_stream: DataFrame) -> DataFrame:
    """Per account and event id of a stream: its ``newest`` message, and whether the event ``is_new``.

    Spark keeps one state row per event, without expiry, so an event that is delivered again much
    later is still known. An event is new in the batch whose time is its only one; a batch's time
    is part of the checkpoint, so a batch that is repeated after a failure gives the same answer.
    """
    newest = F.struct("event_timestamp", "msg_offset", "event_id", "event_type", "location_country")
    seen = valid_stream.withColumn("batch_time", F.current_timestamp()).groupBy("account_id", "event_id").agg(
        F.max(newest).alias("newest"), F.min("batch_time").alias("first_batch"), F.max("batch_time").alias("last_batch")
    )
    return seen.select("account_id", "newest", (F.col("first_batch") == F.col("last_batch")).alias("is_new"))
