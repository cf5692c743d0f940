"""Windows over slices and distinct times give the same answers as one window per group."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tidemill.operators.chunked import rows_window_avg, time_window_avg


@pytest.fixture(scope="module")
def trades(spark, data_dir):
    from tidemill.plans import market

    lines = spark.read.parquet(f"{data_dir}/sf0.001/tick_lines.parquet")
    return market.eod_trades(market.ingest_market(lines)).cache()


@pytest.fixture(scope="module")
def quotes(spark, data_dir):
    from tidemill.plans import market

    lines = spark.read.parquet(f"{data_dir}/sf0.001/tick_lines.parquet")
    return market.eod_quotes(market.ingest_market(lines)).select(*market.QUOTE_COLUMNS).cache()


ORDER = ["event_tm", "event_seq_nb", "exchange", "execution_id"]


@pytest.mark.parametrize("seconds", [1, 60, 600, 10**6])
def test_rows_window(spark, trades, seconds):
    w = Window.partitionBy("trade_dt", "symbol").orderBy(*ORDER).rowsBetween(-29, 0)
    want = trades.withColumn("m", F.avg("trade_pr").over(w))
    got = rows_window_avg(trades, ["trade_dt", "symbol"], ORDER, "event_tm", "trade_pr", 30, "m", slice_seconds=seconds)
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_time_window(spark, trades):
    w = Window.partitionBy("trade_dt", "symbol").orderBy(F.unix_micros("event_tm")).rangeBetween(-1800 * 10**6, 0)
    want = trades.withColumn("m", F.avg("trade_pr").over(w))
    got = time_window_avg(trades, ["trade_dt", "symbol"], "event_tm", "trade_pr", 1800, "m")
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_asof(spark, trades, quotes):
    from tidemill.operators.chunked import asof_carry_by_time
    from tidemill.operators.windows import asof_carry

    args = (["trade_dt", "symbol"], "event_tm")
    order = ["event_seq_nb", "exchange", "execution_id"]
    want = asof_carry(quotes, trades, args[0], "event_tm", "event_tm", order, ["trade_pr", "execution_id"], "x")
    got = asof_carry_by_time(quotes, trades, args[0], "event_tm", order, ["trade_pr", "execution_id"], "x")
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_rows_window_with_nulls_in_the_order(spark):
    """Made-up trades whose exchange and execution id are often null (the order stays unique, as after correction)."""
    import datetime as dt

    rows = []
    for i in range(200):
        t = dt.datetime(2024, 3, 4, 9, 30) + dt.timedelta(minutes=i // 7)
        # Pairs share a time and sequence number; a null exchange sorts first within the pair.
        rows.append((dt.date(2024, 3, 4), "S", None if i % 2 == 0 else "E1", t, i // 2,
                     None, float(i % 11)))
    df = spark.createDataFrame(rows, "trade_dt date, symbol string, exchange string, event_tm timestamp, "
                                     "event_seq_nb int, execution_id string, trade_pr double")
    w = Window.partitionBy("trade_dt", "symbol").orderBy(*ORDER).rowsBetween(-29, 0)
    want = df.withColumn("m", F.avg("trade_pr").over(w))
    for seconds in (60, 420):
        got = rows_window_avg(df, ["trade_dt", "symbol"], ORDER, "event_tm", "trade_pr", 30, "m", slice_seconds=seconds)
        assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_one_busy_minute_ties_and_nulls(spark):
    """Made-up trades: most of a day in one minute, null symbols, prices and times, and one group of a single row."""
    import datetime as dt

    start = dt.datetime(2024, 3, 4, 9, 30)
    rows = [(None if i % 3 == 0 else "S", start + dt.timedelta(minutes=max(0, i - 350)), i, None if i % 5 == 0 else i / 4)
            for i in range(400)]
    rows += [("S", None, 400, 1.0), ("S", None, 401, None), ("ALONE", start, 402, None)]
    df = spark.createDataFrame(rows, "symbol string, event_tm timestamp, event_seq_nb int, trade_pr double")
    order = ["event_tm", "event_seq_nb"]
    group = Window.partitionBy("symbol")
    want = df.withColumn("m", F.avg("trade_pr").over(group.orderBy(*order).rowsBetween(-29, 0)))
    got = rows_window_avg(df, ["symbol"], order, "event_tm", "trade_pr", 30, "m", slice_seconds=300)
    assert sorted(map(str, got.collect())) == sorted(map(str, want.collect()))
    want = df.withColumn("m", F.avg("trade_pr").over(group.orderBy(F.unix_micros("event_tm")).rangeBetween(-1800 * 10**6, 0)))
    got = time_window_avg(df, ["symbol"], "event_tm", "trade_pr", 1800, "m")
    assert sorted(map(str, got.collect())) == sorted(map(str, want.collect()))
