"""Market batch stages against their SQL statements, plus made-up feed lines."""

from __future__ import annotations

import pytest

from tidemill.plans import market
from tests.compare import assert_same_rows

CASES = [
    (market.run_market_ingest, market.MARKET_INGEST_SQL),
    (market.run_ingest_audit, market.INGEST_AUDIT_SQL),
    (market.run_eod_trades, market.EOD_TRADES_SQL),
    (market.run_eod_quotes, market.EOD_QUOTES_SQL),
    (market.run_trade_moving_average, market.TRADE_MOVING_AVERAGE_SQL),
    (market.run_trade_moving_average_30min, market.TRADE_MOVING_AVERAGE_30MIN_SQL),
    (market.run_prior_day_close, market.PRIOR_DAY_CLOSE_SQL),
    (market.run_quote_analytics, market.QUOTE_ANALYTICS_SQL),
    (market.run_quote_analytics_asof, market.QUOTE_ANALYTICS_ASOF_SQL),
    (market.run_trades_clustered_layout, market.EOD_TRADES_SQL),
    (market.run_trade_minute_bars, market.TRADE_MINUTE_BARS_SQL),
    (market.run_trade_execution_quality, market.TRADE_EXECUTION_QUALITY_SQL),
    (market.run_quote_restatements, market.QUOTE_RESTATEMENTS_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
@pytest.mark.parametrize("fn,sql", CASES, ids=[f.__name__ for f, _ in CASES])
def test_matches_sql(spark, data_dir, sf, fn, sql):
    root = f"{data_dir}/{sf}"
    assert assert_same_rows(fn(spark, root), root, sql) > 0


def test_stage_status(spark, data_dir, out_dir):
    rows = market.run_market_stage_status(spark, f"{data_dir}/sf0.001", out_dir).collect()
    stages = {r["job_id"].split(":")[1]: r["job_status"] for r in rows}
    assert stages == {s: "success" for s in ("events", "trades", "quotes", "trade_averages", "quote_analytics")}


def test_rerunning_a_day_replaces_it(spark, data_dir, out_dir):
    """Ingesting one day twice into the same batch folder leaves one copy of that day."""
    from pyspark.sql import functions as F

    lines = spark.read.parquet(f"{data_dir}/sf0.001/tick_lines.parquet")
    first_day = lines.agg(F.min("file_date")).first()[0]
    batch = market.MarketBatch(spark, out_dir)
    batch.ingest(lines)
    before = batch.events().groupBy("file_date").count().collect()
    batch.ingest(lines.where(F.col("file_date") == first_day))
    after = batch.events().groupBy("file_date").count().collect()
    assert sorted(map(tuple, before)) == sorted(map(tuple, after))
    trades = batch.correct_trades().count()
    assert batch.correct_trades().count() == trades


def test_corrected_file_leaves_no_old_bad_line(spark, out_dir):
    """A day ingested again with its bad line mended keeps no row of the first run; other days stay."""
    from datetime import date

    from pyspark.sql import functions as F

    # Made up for the test: one line that is no event, then the same line as a readable trade.
    trade = "8-5-2020,T,SYMA,EXA,x1,8-5-2020 9:30,1,8-5-2020 9:31,10.5,100,,,,"
    batch = market.MarketBatch(spark, out_dir)
    source = spark.createDataFrame([(1, date(2020, 8, 5)), (2, date(2020, 8, 6))], "line_id long, file_date date")
    broken = source.select("line_id", "file_date", F.lit("csv").alias("feed"), F.lit("no event").alias("line"))
    first = {(r.line_id, r.partition) for r in batch.ingest(broken).collect()}
    assert first == {(1, "B"), (2, "B")}
    batch.ingest(broken.where("line_id = 1").withColumn("line", F.lit(trade)))
    after = [(r.line_id, r.partition) for r in batch.events().orderBy("line_id").collect()]
    assert after == [(1, "T"), (2, "B")]


def _made_up_lines(spark, rows):
    """Feed lines made up for the test: (line_id, file day, trade day, minute), all trades of one symbol but for quotes at minute 0."""
    from datetime import date

    def line(i, day, minute):
        head = f"3-{day}-2024,{'T' if minute else 'Q'},SYMA,EXA,{'x%d' % i if minute else ''},3-{day}-2024 9:{30 + minute},{i},3-{day}-2024 16:00,"
        return head + (f"{10 + i},100,,,," if minute else ",,10,1,11,1")

    made = [(i, date(2024, 3, file_day), "csv", line(i, day, minute)) for i, file_day, day, minute in rows]
    return spark.createDataFrame(made, "line_id long, file_date date, feed string, line string")


def test_a_rerun_removes_days_and_leaves_others_untouched(spark, out_dir):
    """A trade day whose only lines vanish from a file day ends up empty in every store; unrelated days keep their files."""
    import glob
    from datetime import date

    lines = _made_up_lines(spark, [(1, 4, 4, 5), (2, 4, 4, 0), (3, 6, 5, 5), (4, 6, 5, 0), (5, 6, 6, 0), (6, 8, 8, 5), (7, 8, 8, 0)])
    batch = market.MarketBatch(spark, out_dir)
    batch.run(lines)
    stores = ("trades", "quotes", "trade_averages", "quote_analytics")
    files = lambda day: {f for store in stores for f in glob.glob(f"{out_dir}/{store}/trade_dt={day}/*.parquet")}
    days = lambda store: {r.trade_dt.day for r in batch.read(store).select("trade_dt").distinct().collect()}
    moves = {r.trade_dt.day: r.bid_pr_mv for r in batch.read("quote_analytics").collect()}
    assert moves[6] is not None and days("trades") == {4, 5, 8}
    before = {day: files(f"2024-03-0{day}") for day in (4, 5, 6, 8)}
    batch.run(lines.where("line_id = 5"))
    assert (days("trades"), days("quotes"), days("trade_averages"), days("quote_analytics")) == ({4, 8}, {4, 6, 8}, {4, 8}, {4, 6, 8})
    assert {r.trade_dt.day: r.bid_pr_mv for r in batch.read("quote_analytics").collect()}[6] is None
    assert all(files(f"2024-03-0{day}") == before[day] for day in (4, 8)) and files("2024-03-05").isdisjoint(before[5])
    batch.run(lines.limit(0), [date(2024, 3, 8)])
    assert days("trades") == {4} and days("quotes") == {4, 6}
    # Single stages replace vanished days too.
    batch.ingest(lines.where("line_id = 6"), [date(2024, 3, 4)])
    assert {r.trade_dt.day for r in batch.correct_trades().collect()} == {8}


def test_running_a_named_day_selects_its_lines_once(spark, out_dir):
    """The query that picks the lines of a named file day runs once, however often the batch needs them."""
    from datetime import date

    from pyspark.sql import functions as F

    lines = _made_up_lines(spark, [(1, 4, 4, 5), (2, 4, 4, 0), (3, 5, 5, 5), (4, 5, 4, 9)])
    batch = market.MarketBatch(spark, out_dir)
    batch.run(lines)
    looked_at = spark.sparkContext.accumulator(0)

    def wanted(i):
        looked_at.add(1)
        return i != 3

    batch.run(lines.where("line_id > 2").where(F.udf(wanted, "boolean")("line_id")), [date(2024, 3, 5)])
    assert looked_at.value == 2
    assert {r.event_seq_nb for r in batch.read("trades").collect()} == {1, 4}


def test_lines_without_a_file_day_renew_no_trade_day(spark, out_dir):
    """Their events are stored and replaced together, but only lines with a file day have trade days corrected."""
    from datetime import date

    lines = _made_up_lines(spark, [(1, 4, 4, 5), (2, 5, 5, 5), (3, 5, 6, 5)])
    undated = lines.selectExpr("line_id", "if(line_id = 2, null, file_date) AS file_date", "feed", "line")
    batch = market.MarketBatch(spark, out_dir)
    for file_days in (None, [date(2024, 3, 4)]):
        batch.run(undated, file_days)
        assert sorted((r.line_id, r.file_date is None) for r in batch.events().collect()) == [(1, False), (2, True), (3, False)]
        assert {r.trade_dt.day for r in batch.read("trades").collect()} == {4, 6}


def test_on_time_lines_leave_nothing_to_restate(spark):
    lines = _made_up_lines(spark, [(1, 4, 4, 5), (2, 4, 4, 0), (3, 5, 5, 0), (4, 5, 4, 9)])
    events = market.ingest_market(lines)
    assert market.quote_restatements(events.where("line_id < 4")).isEmpty()
    # A trade that comes a day late changes its own day; the next day's run already knew it.
    assert [(r.event_seq_nb, r.change) for r in market.quote_restatements(events).collect()] == [(2, "changed")]


def test_best_bid_and_offer_of_all_exchanges(spark):
    """Made-up quotes: a withdrawn bid hides the older one, later quotes and other symbols do not count, nulls are equal."""
    import datetime as dt
    from decimal import Decimal

    day, at = dt.date(2024, 3, 4), lambda minute: dt.datetime(2024, 3, 4, 10, minute)
    quotes = [
        (day, "AAA", "X", at(1), 1, "10.1", "10.5"), (day, "AAA", "X", at(2), 2, None, "10.4"), (day, "AAA", None, at(1), 1, "9.9", "0"),
        (day, "AAA", "Y", at(5), 1, "20", "20.1"), (day, None, "X", at(1), 1, "5", "6"),
    ]
    trades = [(day, "AAA", "X", at(0)), (day, "AAA", "Z", at(1)), (day, "AAA", "Z", at(3)), (day, None, "X", at(3)), (day, "BBB", "X", at(3))]
    money = lambda rows: [(*row[:5], *[None if v is None else Decimal(v) for v in row[5:]]) for row in rows]
    quotes = spark.createDataFrame(
        money(quotes), "trade_dt date, symbol string, exchange string, event_tm timestamp, event_seq_nb int, bid_pr decimal(7,3), ask_pr decimal(7,3)")
    trades = spark.createDataFrame(
        [(*t, 1, None, Decimal("10.45")) for t in trades],
        "trade_dt date, symbol string, exchange string, event_tm timestamp, event_seq_nb int, execution_id string, trade_pr decimal(7,3)")
    got = {(r.symbol, r.event_tm.minute): tuple(None if v is None else float(v) for v in r[7:]) for r in market.trade_execution_quality(trades, quotes).collect()}
    assert got == {
        ("AAA", 0): (None, None, None, None), ("AAA", 1): (10.1, 10.5, 0.3, 0.0), ("AAA", 3): (9.9, 10.4, 0.6, 1.0),
        (None, 3): (5.0, 6.0, 9.9, 1.0), ("BBB", 3): (None, None, None, None),
    }
