"""Daily market batch: raw feed lines to corrected trades and quotes, trade
moving averages, prior-day closes and quote analytics.

Stages (each a lazy plan; the job functions at the bottom publish them):

1. ``ingest_market``   feed lines -> 16-column T/Q/B events
2. ``eod_trades`` / ``eod_quotes``   keep the latest-arriving version of each event
3. ``trade_moving_average`` (30 trades) and ``trade_moving_average_30min`` (30 minutes)
4. ``prior_day_close``  previous calendar day's closing average per symbol and exchange
5. ``quote_analytics``  each quote against the day's last trade and the prior close;
   ``quote_analytics_asof`` the point-in-time variant (last trade at or before the quote)

The trading date is a column, so one run covers any number of days.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Collection

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemill.operators.ingest import EVENT_COLUMNS, PRICE_TYPE, TICK_FIELDS, parse_feed_lines
from tidemill.operators.chunked import asof_carry_by_time, join_equal, rows_window_avg, time_window_avg
from tidemill.operators.windows import asof_carry, latest_per_key
from tidemill.plans.tracking import current_status, record_status
from tidemill.session import run_dir
from tidemill.sources.files import (
    read_partitioned, read_table, spread_rows, stored_partitions, write_clustered, write_partitioned,
)

TRADE_KEY = ["trade_dt", "symbol", "exchange", "event_tm", "event_seq_nb", "execution_id"]
QUOTE_KEY = ["trade_dt", "symbol", "exchange", "event_tm", "event_seq_nb"]
TRADE_COLUMNS = [
    "trade_dt", "symbol", "exchange", "event_tm", "event_seq_nb", "arrival_tm",
    "execution_id", "trade_pr", "trade_size",
]
QUOTE_COLUMNS = [
    "trade_dt", "symbol", "exchange", "event_tm", "event_seq_nb", "arrival_tm",
    "bid_pr", "bid_size", "ask_pr", "ask_size",
]
AVERAGE_COLUMNS = [
    "trade_dt", "symbol", "exchange", "event_tm", "event_seq_nb", "execution_id", "trade_pr", "mov_avg_pr",
]
ANALYTICS_COLUMNS = [
    "trade_dt", "symbol", "event_tm", "event_seq_nb", "exchange", "bid_pr", "bid_size", "ask_pr",
    "ask_size", "last_trade_pr", "last_mov_avg_pr", "bid_pr_mv", "ask_pr_mv",
]
# Trades of one symbol and day are averaged in this order, exchanges pooled.
TRADE_ORDER = ["event_tm", "event_seq_nb", "exchange", "execution_id"]
MOVING_ROWS = 30
MOVING_SPAN_SECONDS = 30 * 60
AVG_TYPE = T.DecimalType(11, 7)
SPREAD_TYPE = T.DecimalType(8, 3)


# ---------------------------------------------------------------- stage plans

def ingest_market(lines: DataFrame) -> DataFrame:
    """Feed lines (``line_id, file_date, feed, line``) to tagged events, one per line."""
    parsed = parse_feed_lines(spread_rows(lines.select("line_id", "file_date", "feed", "line"), ["file_date"]))
    return parsed.select("line_id", "file_date", *EVENT_COLUMNS)


def ingest_audit(lines: DataFrame) -> DataFrame:
    """Per file day and feed: lines read, and how many became trades, quotes and
    bad lines; ``balanced`` confirms that every line landed in exactly one of them."""
    staged = lines.select("line_id", "file_date", "feed", "line", F.col("feed").alias("source_feed"))
    parsed = parse_feed_lines(spread_rows(staged, ["file_date"]))
    counts = parsed.groupBy("file_date", F.col("source_feed").alias("feed")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("partition") == "T").alias("trades"),
        F.count_if(F.col("partition") == "Q").alias("quotes"),
        F.count_if(F.col("partition") == "B").alias("bad"),
    )
    return counts.withColumn("balanced", F.col("lines") == F.col("trades") + F.col("quotes") + F.col("bad"))


def eod_trades(events: DataFrame) -> DataFrame:
    """Latest-arriving version of each trade; ties to the higher price, then size."""
    trades = events.where(F.col("partition") == "T").select(*TRADE_COLUMNS)
    order = [F.col("arrival_tm").desc(), F.col("trade_pr").desc_nulls_last(), F.col("trade_size").desc_nulls_last()]
    return latest_per_key(trades, TRADE_KEY, order)


def eod_quotes(events: DataFrame) -> DataFrame:
    """Latest-arriving version of each quote; ties to the higher bid, ask, sizes."""
    quotes = events.where(F.col("partition") == "Q").select(*QUOTE_COLUMNS)
    order = [
        F.col("arrival_tm").desc(),
        F.col("bid_pr").desc_nulls_last(),
        F.col("ask_pr").desc_nulls_last(),
        F.col("bid_size").desc_nulls_last(),
        F.col("ask_size").desc_nulls_last(),
    ]
    return latest_per_key(quotes, QUOTE_KEY, order)


def trade_moving_average(trades: DataFrame) -> DataFrame:
    """Each trade with the mean price of it and up to 29 earlier trades of its symbol and day."""
    base = trades.select(*AVERAGE_COLUMNS[:-1])
    out = rows_window_avg(base, ["trade_dt", "symbol"], TRADE_ORDER, "event_tm", "trade_pr", MOVING_ROWS, "mov_avg_pr")
    return out.withColumn("mov_avg_pr", F.col("mov_avg_pr").cast(AVG_TYPE)).select(*AVERAGE_COLUMNS)


def trade_moving_average_30min(trades: DataFrame) -> DataFrame:
    """Each trade with the mean price over the trailing 30 minutes of its symbol and day."""
    base = trades.select(*AVERAGE_COLUMNS[:-1])
    out = time_window_avg(base, ["trade_dt", "symbol"], "event_tm", "trade_pr", MOVING_SPAN_SECONDS, "mov_avg_pr")
    return out.withColumn("mov_avg_pr", F.col("mov_avg_pr").cast(AVG_TYPE)).select(*AVERAGE_COLUMNS)


def prior_day_close(averages: DataFrame) -> DataFrame:
    """Per (day + 1, symbol, exchange): the moving average at the day's last trade.

    The day's last trades are those at the symbol's latest event time; each
    exchange among them contributes its trade with the highest sequence
    number. Computed as a per-exchange aggregate, then a window over that small
    table for the symbol's latest time, so the averages are read once and no
    trade-level window is needed.
    """
    per_exchange = averages.groupBy("trade_dt", "symbol", "exchange").agg(
        F.max(F.struct("event_tm", "event_seq_nb", "execution_id", "mov_avg_pr")).alias("_last")
    )
    day_last = F.max("_last.event_tm").over(Window.partitionBy("trade_dt", "symbol"))
    return (
        per_exchange.where("trade_dt IS NOT NULL AND symbol IS NOT NULL")
        .withColumn("_day_tm", day_last)
        .where(F.col("_last.event_tm") == F.col("_day_tm"))
        .select(
            F.date_add("trade_dt", 1).alias("trade_dt"),
            "symbol",
            "exchange",
            F.col("_last.mov_avg_pr").cast(AVG_TYPE).alias("last_pr"),
        )
    )


def quote_analytics(quotes: DataFrame, averages: DataFrame, prior: DataFrame) -> DataFrame:
    """Each quote with the day's last trade price and average, and moves against the prior close.

    The day's last trades are the priced trades at the latest event time of
    (day, symbol), whatever the quote's own time; price and average each take
    their maximum among them, floored at 0, and are 0 when the symbol has no
    trade that day. Both lookups are equi-joins on small per-day tables.
    """
    zero_pr = F.lit(0).cast(PRICE_TYPE)
    zero_avg = F.lit(0).cast(AVG_TYPE)
    day_last = (
        averages.where(F.col("trade_pr").isNotNull())
        .groupBy("trade_dt", "symbol")
        .agg(
            F.max(F.struct("event_tm", "trade_pr")).alias("_p"),
            F.max(F.struct("event_tm", "mov_avg_pr")).alias("_a"),
        )
        .select("trade_dt", "symbol", F.col("_p.trade_pr").alias("_ltp"), F.col("_a.mov_avg_pr").alias("_lma"))
    )
    joined = quotes.join(day_last, ["trade_dt", "symbol"], "left").join(prior, ["trade_dt", "symbol", "exchange"], "left")
    return joined.select(
        "trade_dt", "symbol", "event_tm", "event_seq_nb", "exchange", "bid_pr", "bid_size", "ask_pr", "ask_size",
        F.coalesce(F.greatest(F.col("_ltp"), zero_pr), zero_pr).alias("last_trade_pr"),
        F.coalesce(F.greatest(F.col("_lma"), zero_avg), zero_avg).alias("last_mov_avg_pr"),
        (F.col("bid_pr") - F.col("last_pr")).alias("bid_pr_mv"),
        (F.col("ask_pr") - F.col("last_pr")).alias("ask_pr_mv"),
    )


def exchange_prior_close(trades: DataFrame, quote_days: DataFrame) -> DataFrame:
    """For each (trade_dt, symbol, exchange) in ``quote_days``: the last trade price of
    that exchange on its latest earlier day with a trade there.

    Both inputs are one row per day and key, so the as-of step runs on small
    tables; the result is equi-joined back to the quotes.
    """
    daily_last = trades.groupBy("trade_dt", "symbol", "exchange").agg(
        F.max(F.struct("event_tm", "event_seq_nb", "execution_id", "trade_pr")).alias("_last")
    ).select("trade_dt", "symbol", "exchange", F.col("_last.trade_pr").alias("trade_pr"))
    # A quote day must see only strictly earlier days: shift each trade day by
    # one so "at or before" on the shifted day means "before" on the real day.
    shifted = daily_last.withColumn("_avail", F.date_add("trade_dt", 1))
    found = asof_carry(
        quote_days, shifted, ["symbol", "exchange"], "trade_dt", "_avail", ["trade_dt"], ["trade_pr"], "_prior"
    )
    return found.select("trade_dt", "symbol", "exchange", F.col("_prior.trade_pr").alias("last_pr"))


def quote_analytics_asof(trades: DataFrame, quotes: DataFrame) -> DataFrame:
    """Each quote with the last trade at or before it (any exchange of its symbol
    and day), that trade's trailing 30-minute average, and bid and ask moves
    against the exchange's prior close. Null where nothing precedes.
    """
    averages = trade_moving_average_30min(trades)
    with_last = asof_carry_by_time(
        quotes.select(*QUOTE_COLUMNS),
        averages,
        ["trade_dt", "symbol"],
        "event_tm",
        ["event_seq_nb", "exchange", "execution_id"],
        ["trade_pr", "mov_avg_pr"],
        "_last",
    )
    quote_days = quotes.select("trade_dt", "symbol", "exchange").distinct()
    prior = exchange_prior_close(trades, quote_days)
    joined = with_last.join(prior, ["trade_dt", "symbol", "exchange"], "left")
    return joined.select(
        "trade_dt", "symbol", "event_tm", "event_seq_nb", "exchange", "bid_pr", "bid_size", "ask_pr", "ask_size",
        F.col("_last.trade_pr").alias("last_trade_pr"),
        F.col("_last.mov_avg_pr").alias("last_mov_avg_pr"),
        (F.col("bid_pr") - F.col("last_pr")).alias("bid_pr_mv"),
        (F.col("ask_pr") - F.col("last_pr")).alias("ask_pr_mv"),
    )


def minute_bars(trades: DataFrame) -> DataFrame:
    """Price bars of corrected trades: one per symbol and minute with a priced trade, exchanges pooled.

    The first and last trade of a minute go by sequence number, exchange and execution id.
    """
    one = F.struct("event_seq_nb", "exchange", "execution_id", "trade_pr")
    bars = trades.where(F.col("trade_pr").isNotNull()).groupBy("trade_dt", "symbol", F.col("event_tm").alias("ts")).agg(
        F.min(one).alias("first"), F.max("trade_pr").alias("high"), F.min("trade_pr").alias("low"), F.max(one).alias("last"),
        F.sum(F.col("trade_size").cast("long")).alias("volume"),
    )
    return bars.select(
        "trade_dt", "symbol", "ts", F.col("first.trade_pr").alias("open"), "high", "low", F.col("last.trade_pr").alias("close"), "volume"
    )


def trade_execution_quality(trades: DataFrame, quotes: DataFrame) -> DataFrame:
    """Each trade against the best bid and offer that all exchanges together showed at that time.

    Every exchange counts with its latest quote of the symbol and day at or before the trade;
    a price there that is null or not above 0 is no bid or offer. Quotes are carried forward per
    exchange to the distinct trade times of their symbol, so a task holds neither all trades
    nor all quotes of a busy symbol. A market has a handful of exchanges, which bounds the times looked up.
    """
    newest = quotes.groupBy("trade_dt", "symbol", "exchange", "event_tm").agg(
        F.max(F.struct("event_seq_nb", "bid_pr", "ask_pr")).alias("_newest")
    ).select("trade_dt", "symbol", "exchange", "event_tm", "_newest.bid_pr", "_newest.ask_pr")
    # Exchanges are gathered as structs, since a set of plain values leaves out null.
    exchanges = quotes.groupBy("trade_dt", "symbol").agg(F.collect_set(F.struct("exchange")).alias("_exchanges"))
    times = join_equal(trades.select("trade_dt", "symbol", "event_tm").distinct(), exchanges, ["trade_dt", "symbol"])
    shown = asof_carry(
        times.select("trade_dt", "symbol", "event_tm", F.inline("_exchanges")), newest,
        ["trade_dt", "symbol", "exchange"], "event_tm", "event_tm", [], ["bid_pr", "ask_pr"], "_quote",
    )
    bid, ask = F.col("_quote.bid_pr"), F.col("_quote.ask_pr")
    best = shown.groupBy("trade_dt", "symbol", "event_tm").agg(
        F.max(F.when(bid > 0, bid)).alias("best_bid_pr"), F.min(F.when(ask > 0, ask)).alias("best_ask_pr")
    )
    price, best_bid, best_ask = F.col("trade_pr"), F.col("best_bid_pr"), F.col("best_ask_pr")
    complete = price.isNotNull() & best_bid.isNotNull() & best_ask.isNotNull()
    return join_equal(trades.select(*TRADE_KEY, "trade_pr"), best, ["trade_dt", "symbol", "event_tm"]).select(
        *TRADE_KEY, "trade_pr", "best_bid_pr", "best_ask_pr",
        F.abs(price + price - best_bid - best_ask).cast(SPREAD_TYPE).alias("effective_spread"),
        F.when(complete, (price > best_ask) | (price < best_bid)).alias("traded_through"),
    )


ANALYTICS_VALUES = ["bid_pr", "ask_pr", "last_trade_pr", "last_mov_avg_pr", "bid_pr_mv", "ask_pr_mv"]


def known_within(events: DataFrame, days: int) -> DataFrame:
    """The events whose line had arrived ``days`` days after their trade day."""
    return events.where(F.col("file_date") <= F.date_add("trade_dt", days))


def quote_restatements(events: DataFrame) -> DataFrame:
    """Quotes whose analytics, published at the end of their trade day, no longer hold.

    The run for a day knows the lines delivered up to that day. It takes the quotes and trades
    of the day as of the day itself, and the close of the day before as known one day later.
    So two versions of the trades give what was published on every day at once, and all
    events give what holds now. Quotes that were not published are ``added``, the others ``changed``.
    """
    on_the_day = trade_moving_average(eod_trades(known_within(events, 0)))
    a_day_later = trade_moving_average(eod_trades(known_within(events, 1)))
    published = quote_analytics(eod_quotes(known_within(events, 0)), on_the_day, prior_day_close(a_day_later))
    now = trade_moving_average(eod_trades(events))
    restated = quote_analytics(eod_quotes(events), now, prior_day_close(now))
    old = published.select(*QUOTE_KEY, F.struct(*ANALYTICS_VALUES).alias("old"))
    both = join_equal(restated, old, QUOTE_KEY).where(~F.col("old").eqNullSafe(F.struct(*ANALYTICS_VALUES)))
    change = F.when(F.col("old").isNull(), "added").otherwise("changed")
    return both.select(*QUOTE_KEY, change.alias("change"), *ANALYTICS_VALUES, *(F.col("old")[c].alias(f"old_{c}") for c in ANALYTICS_VALUES))


# ---------------------------------------------------------------- the batch job

EVENT_TAGS = ("T", "Q", "B")
ONE_DAY = dt.timedelta(days=1)


class MarketBatch:
    """Runs the stages against stored tables, publishing each one.

    Layout below ``out_dir``: ``events/partition=*/file_date=*``,
    ``trades/trade_dt=*``, ``quotes/trade_dt=*``, ``trade_averages/trade_dt=*``,
    ``quote_analytics/trade_dt=*`` and the ``job_status`` table. Reading each
    stage back from storage also cuts the lineage between stages.

    ``run`` takes the delivery of some file days through all stages and renews only the
    trade days that it touches. The methods of single stages renew every day unless they
    are given trade days. Either way nothing of a replaced day stays, also if it has no rows any more.
    """

    def __init__(self, spark: SparkSession, out_dir: str, run_id: str = "market"):
        self.spark = spark
        self.out = out_dir.rstrip("/")
        self.run_id = run_id

    def path(self, name: str) -> str:
        return f"{self.out}/{name}"

    def _status(self, stage: str, status: str) -> None:
        record_status(self.spark, self.path("job_status"), f"{self.run_id}:{stage}", status)

    def _publish(self, stage: str, df: DataFrame, by: list[str], covering: DataFrame) -> DataFrame:
        try:
            write_partitioned(df, self.path(stage), by, covering)
        except Exception:
            self._status(stage, "failed")
            raise
        self._status(stage, "success")
        return self.read(stage)

    def _publish_days(self, stage: str, df: DataFrame, days: Collection[dt.date] | None) -> DataFrame:
        """Replace the trade days ``days`` of a stage, or all that it has and gets."""
        if days is None:
            covering = stored_partitions(self.spark, self.path(stage), "trade_dt date")
        else:
            covering = self.spark.createDataFrame([(day,) for day in days], "trade_dt date")
        return self._publish(stage, df, ["trade_dt"], covering)

    def read(self, stage: str) -> DataFrame:
        return read_partitioned(self.spark, self.path(stage))

    def ingest(self, lines: DataFrame, file_days: Collection[dt.date] | None = None, all_days: bool = False,
               seen: Observation | None = None) -> DataFrame:
        """Store the events of ``lines``, replacing all that was stored for their days and for ``file_days``.

        With ``all_days``, ``file_days`` has every day of ``lines``, so they are not read for their days.
        ``seen`` gets the ``trade_days`` of the events that have a file day, noted while they are written.
        """
        events, days = ingest_market(lines), None if all_days else lines.select("file_date")
        if file_days is not None:
            named = self.spark.createDataFrame([(day,) for day in file_days], "file_date date")
            days = named if days is None else days.union(named)
        if seen is not None:
            trade_day = F.when(F.col("file_date").isNotNull(), F.col("trade_dt"))
            events = events.observe(seen, F.collect_set(trade_day).alias("trade_days"))
        tags = F.explode(F.array(*map(F.lit, EVENT_TAGS))).alias("partition")
        self._publish("events", events, ["partition", "file_date"], days.distinct().select("file_date", tags))
        return self.events()

    def events(self) -> DataFrame:
        return self.read("events").select("line_id", "file_date", *EVENT_COLUMNS)

    def correct_trades(self, days: Collection[dt.date] | None = None) -> DataFrame:
        return self._publish_days("trades", eod_trades(_on(self.events(), days)), days).select(*TRADE_COLUMNS)

    def correct_quotes(self, days: Collection[dt.date] | None = None) -> DataFrame:
        return self._publish_days("quotes", eod_quotes(_on(self.events(), days)), days).select(*QUOTE_COLUMNS)

    def correct(self) -> tuple[DataFrame, DataFrame]:
        return self.correct_trades(), self.correct_quotes()

    def averages(self, trades: DataFrame, days: Collection[dt.date] | None = None) -> DataFrame:
        out = self._publish_days("trade_averages", trade_moving_average(_on(trades, days)), days).select(*AVERAGE_COLUMNS)
        out.createOrReplaceTempView("trade_averages")
        return out

    def analytics(self, quotes: DataFrame, averages: DataFrame, days: Collection[dt.date] | None = None) -> DataFrame:
        used = averages if days is None else _on(averages, {*days, *(day - ONE_DAY for day in days)})
        result = quote_analytics(_on(quotes, days), used, prior_day_close(used))
        return self._publish_days("quote_analytics", result, days).select(*ANALYTICS_COLUMNS)

    def minute_bars(self, trades: DataFrame, days: Collection[dt.date] | None = None) -> DataFrame:
        return self._publish_days("minute_bars", minute_bars(_on(trades, days)), days)

    def execution_quality(self, trades: DataFrame, quotes: DataFrame, days: Collection[dt.date] | None = None) -> DataFrame:
        return self._publish_days("execution_quality", trade_execution_quality(_on(trades, days), _on(quotes, days)), days)

    def _trade_days(self, file_days: Collection[dt.date]) -> set[dt.date]:
        """The trade days that the stored events of some file days belong to."""
        try:
            found = self.events().where(F.col("file_date").isin(list(file_days)) & F.col("trade_dt").isNotNull())
            return {row.trade_dt for row in found.select("trade_dt").distinct().collect()}
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return set()

    def run(self, lines: DataFrame, file_days: Collection[dt.date] | None = None) -> DataFrame:
        """Take the delivery of ``file_days`` (default: the days of ``lines``) through every stage.

        The delivery replaces what those file days held. Trades and quotes are corrected
        again for every trade day that the old or new lines belong to, since late lines count for
        their own day; analytics also for the day after each, which uses its close. Files of
        all other days stay as they are. Returns the analytics of all days.

        The lines of given ``file_days`` are often picked from a larger table by a costly query. They are
        kept on the executors' disks until their events are stored, so that this query runs once.
        """
        lines = lines.select("line_id", "file_date", "feed", "line")
        if file_days is not None:
            lines.persist(StorageLevel.DISK_ONLY)
        try:
            days = set(file_days or ()) | {row.file_date for row in lines.select("file_date").distinct().collect()}
            touched, seen = self._trade_days(days), Observation()
            self.ingest(lines, days, all_days=True, seen=seen)
        finally:
            if file_days is not None:
                lines.unpersist()
        touched.update(seen.get["trade_days"])
        trades, quotes = self.correct_trades(touched), self.correct_quotes(touched)
        averages = self.averages(trades, touched)
        next_days = {day + ONE_DAY for day in touched} - touched
        follow = {row.trade_dt for row in _on(quotes, next_days).select("trade_dt").distinct().collect()}
        return self.analytics(quotes, averages, touched | follow)


def _on(df: DataFrame, days: Collection[dt.date] | None) -> DataFrame:
    """The rows of some trade days; of all days for None."""
    return df if days is None else df.where(F.col("trade_dt").isin(sorted(days)))


def _batch(spark: SparkSession, root: str, job: str, out_dir: str | None) -> tuple[MarketBatch, DataFrame]:
    batch = MarketBatch(spark, out_dir or run_dir(spark, job), run_id=job)
    batch.ingest(read_table(spark, root, "tick_lines"))
    return batch, batch.events()


def run_market_ingest(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Ingest ``<root>/tick_lines.parquet``; the stored events, one row per line."""
    return _batch(spark, root, "market_ingest", out_dir)[1]


def run_ingest_audit(spark: SparkSession, root: str) -> DataFrame:
    """Line accounting of the feed files under ``root``."""
    return ingest_audit(read_table(spark, root, "tick_lines"))


def run_eod_trades(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    batch, _ = _batch(spark, root, "eod_trades", out_dir)
    return batch.correct_trades()


def run_eod_quotes(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    batch, _ = _batch(spark, root, "eod_quotes", out_dir)
    return batch.correct_quotes()


def run_trade_moving_average(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    batch, _ = _batch(spark, root, "trade_moving_average", out_dir)
    return batch.averages(batch.correct_trades())


def run_trade_moving_average_30min(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    batch, _ = _batch(spark, root, "trade_moving_average_30min", out_dir)
    return trade_moving_average_30min(batch.correct_trades())


def run_prior_day_close(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    batch, _ = _batch(spark, root, "prior_day_close", out_dir)
    return prior_day_close(batch.averages(batch.correct_trades()))


def run_quote_analytics(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """The whole daily batch: ingest, correct, average, attach to quotes."""
    batch, _ = _batch(spark, root, "quote_analytics", out_dir)
    trades, quotes = batch.correct()
    return batch.analytics(quotes, batch.averages(trades))


def run_market_stage_status(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Run the whole daily batch and return the current status of each of its
    stages (``job_id`` is ``<run>:<stage>``), as recorded while it ran."""
    out = out_dir or run_dir(spark, "market_stage_status")
    run_quote_analytics(spark, root, out)
    return current_status(spark, f"{out}/job_status")


def run_quote_analytics_asof(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    batch, _ = _batch(spark, root, "quote_analytics_asof", out_dir)
    trades, quotes = batch.correct()
    return quote_analytics_asof(trades, quotes)


def run_trade_minute_bars(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Minute price bars built from the corrected trades, stored by day."""
    batch, _ = _batch(spark, root, "trade_minute_bars", out_dir)
    return batch.minute_bars(batch.correct_trades()).select("trade_dt", "symbol", "ts", "open", "high", "low", "close", "volume")


def run_trade_execution_quality(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Every corrected trade against the best bid and offer of its time, stored by day."""
    batch, _ = _batch(spark, root, "trade_execution_quality", out_dir)
    return batch.execution_quality(*batch.correct()).select(
        *TRADE_KEY, "trade_pr", "best_bid_pr", "best_ask_pr", "effective_spread", "traded_through"
    )


def run_quote_restatements(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Published quote analytics that late lines and corrections have since made stale."""
    return quote_restatements(_batch(spark, root, "quote_restatements", out_dir)[1])


def run_trades_clustered_layout(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Rewrite corrected trades clustered by symbol and sorted by time within files."""
    batch, _ = _batch(spark, root, "trades_clustered_layout", out_dir)
    trades = batch.correct_trades()
    # Ranges of (symbol, day, time): one symbol's rows sit in few neighbouring
    # files, and a very busy symbol is split over several of them.
    layout = ["symbol", "trade_dt", "event_tm"]
    write_clustered(trades, batch.path("trades_by_symbol"), layout, layout)
    return spark.read.parquet(batch.path("trades_by_symbol")).select(*TRADE_COLUMNS)


# ---------------------------------------------------------------- the same questions in SQL (DuckDB)
# The stages in plain SQL over ``tick_lines``, used by the tests. Averages are
# computed exactly in integer thousandths and rounded half-up to 7 decimals.

_FIELDS = TICK_FIELDS
_PRICE_OK = "({x} IS NULL OR (regexp_full_match({x}, '[+-]?([0-9]+([.][0-9]{{0,3}})?|[.][0-9]{{1,3}})') " \
            "AND abs(TRY_CAST({x} AS DECIMAL(38,3))) < 10000))"
_SIZE_OK = "({x} IS NULL OR TRY_CAST(CASE WHEN regexp_full_match({x}, '[+-]?[0-9]+') THEN {x} END AS INTEGER) IS NOT NULL)"
_DATE = "CASE WHEN regexp_full_match({x}, '[0-9]{{1,2}}-[0-9]{{1,2}}-[0-9]{{4}}') THEN CAST(try_strptime({x}, '%m-%d-%Y') AS DATE) END"
_TIME = ("CASE WHEN regexp_full_match({x}, '[0-9]{{1,2}}-[0-9]{{1,2}}-[0-9]{{4}} [0-9]{{1,2}}:[0-9]{{1,2}}') "
         "THEN try_strptime({x}, '%m-%d-%Y %H:%M') END")

MARKET_INGEST_SQL = (
    """
WITH l AS (
  SELECT line_id, file_date, feed,
         CASE WHEN starts_with(line, chr(65279)) THEN substr(line, 2) ELSE line END AS clean FROM tick_lines),
p AS (
  SELECT *, string_split(clean, ',') AS parts,
         CASE WHEN feed = 'json' AND json_valid(clean) AND json_type(clean) = 'OBJECT' THEN clean ELSE '{}' END AS j
  FROM l),
r AS (
  SELECT line_id, file_date, clean,
         CASE WHEN feed = 'json' THEN len(list_filter(""" + str(_FIELDS) + """, lambda k: NOT list_contains(json_keys(j), k))) = 0
              ELSE len(parts) >= 14 END AS complete,
"""
    + ",\n".join(
        ("{}" if f in ("symbol", "exchange") else "NULLIF({}, '')").format(
            f"CASE WHEN feed = 'json' THEN json_extract_string(j, '$.{f}') ELSE parts[{i + 1}] END"
        ) + f" AS {f}"
        for i, f in enumerate(_FIELDS)
    )
    + """
  FROM p),
t AS (
  SELECT *, """ + _DATE.format(x="trade_dt") + """ AS d_trade_dt,
         """ + _TIME.format(x="event_tm") + """ AS d_event_tm,
         """ + _TIME.format(x="arrival_tm") + """ AS d_arrival_tm,
         TRY_CAST(CASE WHEN regexp_full_match(event_seq_nb, '[+-]?[0-9]+') THEN event_seq_nb END AS INTEGER) AS d_seq
  FROM r),
g AS (
  SELECT *, coalesce(complete AND d_trade_dt IS NOT NULL AND d_event_tm IS NOT NULL AND d_arrival_tm IS NOT NULL
         AND d_seq IS NOT NULL AND rec_type IN ('T', 'Q') AND """
    + " AND ".join(_PRICE_OK.format(x=f) for f in ("trade_pr", "bid_pr", "ask_pr"))
    + " AND "
    + " AND ".join(_SIZE_OK.format(x=f) for f in ("trade_size", "bid_size", "ask_size"))
    + """, false) AS good FROM t)
SELECT line_id, file_date,
       CASE WHEN good THEN d_trade_dt END AS trade_dt,
       CASE WHEN good THEN rec_type END AS rec_type,
       CASE WHEN good THEN symbol END AS symbol,
       CASE WHEN good THEN exchange END AS exchange,
       CASE WHEN good THEN execution_id END AS execution_id,
       CASE WHEN good THEN d_event_tm END AS event_tm,
       CASE WHEN good THEN d_seq END AS event_seq_nb,
       CASE WHEN good THEN d_arrival_tm END AS arrival_tm,
       CASE WHEN good THEN CAST(trade_pr AS DECIMAL(7,3)) END AS trade_pr,
       CASE WHEN good THEN CAST(trade_size AS INTEGER) END AS trade_size,
       CASE WHEN good THEN CAST(bid_pr AS DECIMAL(7,3)) END AS bid_pr,
       CASE WHEN good THEN CAST(bid_size AS INTEGER) END AS bid_size,
       CASE WHEN good THEN CAST(ask_pr AS DECIMAL(7,3)) END AS ask_pr,
       CASE WHEN good THEN CAST(ask_size AS INTEGER) END AS ask_size,
       CASE WHEN good THEN rec_type ELSE 'B' END AS partition,
       CASE WHEN good THEN '' ELSE clean END AS bad_line
FROM g
"""
)

INGEST_AUDIT_SQL = """
WITH e AS (""" + MARKET_INGEST_SQL + """)
SELECT e.file_date, l.feed, count(*) AS lines, count(*) FILTER (WHERE partition = 'T') AS trades,
       count(*) FILTER (WHERE partition = 'Q') AS quotes, count(*) FILTER (WHERE partition = 'B') AS bad,
       count(*) = count(*) FILTER (WHERE partition IN ('T', 'Q', 'B')) AS balanced
FROM e JOIN tick_lines l ON l.line_id = e.line_id
GROUP BY ALL
"""

EOD_TRADES_SQL = """
WITH e AS (""" + MARKET_INGEST_SQL + """)
SELECT trade_dt, symbol, exchange, event_tm, event_seq_nb, arrival_tm, execution_id, trade_pr, trade_size
FROM e WHERE partition = 'T'
QUALIFY row_number() OVER (PARTITION BY trade_dt, symbol, exchange, event_tm, event_seq_nb, execution_id
                           ORDER BY arrival_tm DESC, trade_pr DESC NULLS LAST, trade_size DESC NULLS LAST) = 1
"""

EOD_QUOTES_SQL = """
WITH e AS (""" + MARKET_INGEST_SQL + """)
SELECT trade_dt, symbol, exchange, event_tm, event_seq_nb, arrival_tm, bid_pr, bid_size, ask_pr, ask_size
FROM e WHERE partition = 'Q'
QUALIFY row_number() OVER (PARTITION BY trade_dt, symbol, exchange, event_tm, event_seq_nb
                           ORDER BY arrival_tm DESC, bid_pr DESC NULLS LAST, ask_pr DESC NULLS LAST,
                                    bid_size DESC NULLS LAST, ask_size DESC NULLS LAST) = 1
"""

# Half-up rounding of s/n (s in thousandths) to 7 decimals, as decimal(11,7).
_ROUND7 = ("CAST(CAST(sign({s}) * ((abs({s}) * 20000 + {n}) // (2 * {n})) AS DECIMAL(18,0)) * 0.0000001 "
           "AS DECIMAL(11,7))")

TRADE_MOVING_AVERAGE_SQL = """
WITH t AS (""" + EOD_TRADES_SQL + """),
w AS (SELECT *,
        sum(CAST(trade_pr * 1000 AS BIGINT)) OVER win AS s, count(trade_pr) OVER win AS n
      FROM t WINDOW win AS (PARTITION BY trade_dt, symbol
                            ORDER BY event_tm, event_seq_nb, exchange NULLS FIRST, execution_id NULLS FIRST
                            ROWS BETWEEN 29 PRECEDING AND CURRENT ROW))
SELECT trade_dt, symbol, exchange, event_tm, event_seq_nb, execution_id, trade_pr,
       CASE WHEN n > 0 THEN """ + _ROUND7.format(s="s", n="n") + """ END AS mov_avg_pr
FROM w
"""

TRADE_MOVING_AVERAGE_30MIN_SQL = """
WITH t AS (""" + EOD_TRADES_SQL + """),
w AS (SELECT *,
        sum(CAST(trade_pr * 1000 AS BIGINT)) OVER win AS s, count(trade_pr) OVER win AS n
      FROM t WINDOW win AS (PARTITION BY trade_dt, symbol ORDER BY event_tm
                            RANGE BETWEEN INTERVAL 30 MINUTES PRECEDING AND CURRENT ROW))
SELECT trade_dt, symbol, exchange, event_tm, event_seq_nb, execution_id, trade_pr,
       CASE WHEN n > 0 THEN """ + _ROUND7.format(s="s", n="n") + """ END AS mov_avg_pr
FROM w
"""

PRIOR_DAY_CLOSE_SQL = """
WITH m AS (""" + TRADE_MOVING_AVERAGE_SQL + """),
last_tm AS (SELECT trade_dt, symbol, max(event_tm) AS tm FROM m GROUP BY ALL)
SELECT CAST(m.trade_dt + INTERVAL 1 DAY AS DATE) AS trade_dt, m.symbol, m.exchange, m.mov_avg_pr AS last_pr
FROM m JOIN last_tm l ON m.trade_dt = l.trade_dt AND m.symbol IS NOT DISTINCT FROM l.symbol AND m.event_tm = l.tm
QUALIFY row_number() OVER (PARTITION BY m.trade_dt, m.symbol, m.exchange
                           ORDER BY m.event_seq_nb DESC, m.execution_id DESC NULLS LAST) = 1
"""

QUOTE_ANALYTICS_SQL = """
WITH q AS (""" + EOD_QUOTES_SQL + """),
m AS (""" + TRADE_MOVING_AVERAGE_SQL + """),
priced AS (SELECT * FROM m WHERE trade_pr IS NOT NULL),
last_tm AS (SELECT trade_dt, symbol, max(event_tm) AS tm FROM priced GROUP BY ALL),
day_last AS (SELECT p.trade_dt, p.symbol, max(p.trade_pr) AS ltp, max(p.mov_avg_pr) AS lma
             FROM priced p JOIN last_tm l ON p.trade_dt = l.trade_dt AND p.symbol = l.symbol AND p.event_tm = l.tm
             GROUP BY ALL),
prior AS (""" + PRIOR_DAY_CLOSE_SQL + """)
SELECT q.trade_dt, q.symbol, q.event_tm, q.event_seq_nb, q.exchange, q.bid_pr, q.bid_size, q.ask_pr, q.ask_size,
       CAST(greatest(coalesce(d.ltp, 0), 0) AS DECIMAL(7,3)) AS last_trade_pr,
       CAST(greatest(coalesce(d.lma, 0), 0) AS DECIMAL(11,7)) AS last_mov_avg_pr,
       q.bid_pr - p.last_pr AS bid_pr_mv, q.ask_pr - p.last_pr AS ask_pr_mv
FROM q
LEFT JOIN day_last d ON d.trade_dt = q.trade_dt AND d.symbol = q.symbol
LEFT JOIN prior p ON p.trade_dt = q.trade_dt AND p.symbol = q.symbol AND p.exchange = q.exchange
"""

QUOTE_ANALYTICS_ASOF_SQL = """
WITH q AS (""" + EOD_QUOTES_SQL + """),
m AS (""" + TRADE_MOVING_AVERAGE_30MIN_SQL + """),
t AS (""" + EOD_TRADES_SQL + """),
hit AS (
  SELECT q.*, m.trade_pr AS last_trade_pr, m.mov_avg_pr AS last_mov_avg_pr
  FROM q LEFT JOIN m ON m.trade_dt = q.trade_dt AND m.symbol = q.symbol AND m.event_tm <= q.event_tm
  QUALIFY row_number() OVER (PARTITION BY q.trade_dt, q.symbol, q.exchange, q.event_tm, q.event_seq_nb
                             ORDER BY m.event_tm DESC NULLS LAST, m.event_seq_nb DESC NULLS LAST,
                                      m.exchange DESC NULLS LAST, m.execution_id DESC NULLS LAST) = 1),
daily_last AS (
  SELECT trade_dt, symbol, exchange, trade_pr FROM t
  QUALIFY row_number() OVER (PARTITION BY trade_dt, symbol, exchange
                             ORDER BY event_tm DESC, event_seq_nb DESC, execution_id DESC NULLS LAST) = 1),
prior AS (
  SELECT k.trade_dt, k.symbol, k.exchange, d.trade_pr AS last_pr
  FROM (SELECT DISTINCT trade_dt, symbol, exchange FROM q) k
  LEFT JOIN daily_last d ON d.symbol = k.symbol AND d.exchange = k.exchange AND d.trade_dt < k.trade_dt
  QUALIFY row_number() OVER (PARTITION BY k.trade_dt, k.symbol, k.exchange ORDER BY d.trade_dt DESC NULLS LAST) = 1)
SELECT h.trade_dt, h.symbol, h.event_tm, h.event_seq_nb, h.exchange, h.bid_pr, h.bid_size, h.ask_pr, h.ask_size,
       h.last_trade_pr, h.last_mov_avg_pr, h.bid_pr - p.last_pr AS bid_pr_mv, h.ask_pr - p.last_pr AS ask_pr_mv
FROM hit h LEFT JOIN prior p ON p.trade_dt = h.trade_dt AND p.symbol = h.symbol AND p.exchange = h.exchange
"""


TRADE_MINUTE_BARS_SQL = """
WITH t AS (""" + EOD_TRADES_SQL + """)
SELECT trade_dt, symbol, event_tm AS ts,
       first(trade_pr ORDER BY event_seq_nb, exchange NULLS FIRST, execution_id NULLS FIRST) AS open, max(trade_pr) AS high, min(trade_pr) AS low,
       last(trade_pr ORDER BY event_seq_nb, exchange NULLS FIRST, execution_id NULLS FIRST) AS close, CAST(sum(trade_size) AS BIGINT) AS volume
FROM t WHERE trade_pr IS NOT NULL GROUP BY ALL
"""


TRADE_EXECUTION_QUALITY_SQL = """
WITH t AS (""" + EOD_TRADES_SQL + """),
q AS (""" + EOD_QUOTES_SQL + """),
times AS (SELECT DISTINCT trade_dt, symbol, event_tm FROM t),
shown AS (
  SELECT times.*, q.bid_pr, q.ask_pr
  FROM times JOIN q ON q.trade_dt = times.trade_dt AND q.symbol IS NOT DISTINCT FROM times.symbol AND q.event_tm <= times.event_tm
  QUALIFY row_number() OVER (PARTITION BY times.trade_dt, times.symbol, times.event_tm, q.exchange
                             ORDER BY q.event_tm DESC, q.event_seq_nb DESC) = 1),
best AS (SELECT trade_dt, symbol, event_tm, max(bid_pr) FILTER (WHERE bid_pr > 0) AS bid, min(ask_pr) FILTER (WHERE ask_pr > 0) AS ask
         FROM shown GROUP BY ALL)
SELECT t.trade_dt, t.symbol, t.exchange, t.event_tm, t.event_seq_nb, t.execution_id, t.trade_pr,
       bid AS best_bid_pr, ask AS best_ask_pr, CAST(abs(2 * t.trade_pr - bid - ask) AS DECIMAL(8,3)) AS effective_spread,
       CASE WHEN t.trade_pr IS NOT NULL AND bid IS NOT NULL AND ask IS NOT NULL
            THEN t.trade_pr > ask OR t.trade_pr < bid END AS traded_through
FROM t LEFT JOIN best b ON b.trade_dt = t.trade_dt AND b.symbol IS NOT DISTINCT FROM t.symbol AND b.event_tm = t.event_tm
"""


def _known_within(sql: str, days: int) -> str:
    """One of the statements above over the lines delivered up to ``days`` days after each trade day."""
    return sql.replace("FROM e WHERE partition", f"FROM e WHERE file_date <= trade_dt + {days} AND partition")


QUOTE_RESTATEMENTS_SQL = """
WITH restated AS (""" + QUOTE_ANALYTICS_SQL + """),
published AS (""" + _known_within(QUOTE_ANALYTICS_SQL.replace(PRIOR_DAY_CLOSE_SQL, _known_within(PRIOR_DAY_CLOSE_SQL, 1)), 0) + """)
SELECT r.trade_dt, r.symbol, r.exchange, r.event_tm, r.event_seq_nb,
       CASE WHEN p.trade_dt IS NULL THEN 'added' ELSE 'changed' END AS change,
       """ + ", ".join(f"r.{c}" for c in ANALYTICS_VALUES) + ", " + ", ".join(f"p.{c} AS old_{c}" for c in ANALYTICS_VALUES) + """
FROM restated r LEFT JOIN published p ON p.trade_dt = r.trade_dt AND p.symbol IS NOT DISTINCT FROM r.symbol
     AND p.exchange IS NOT DISTINCT FROM r.exchange AND p.event_tm = r.event_tm AND p.event_seq_nb = r.event_seq_nb
WHERE p.trade_dt IS NULL OR """ + " OR ".join(f"r.{c} IS DISTINCT FROM p.{c}" for c in ANALYTICS_VALUES) + """
"""
