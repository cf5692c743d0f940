"""Invariants: corrections and upserts are idempotent, and results do not depend
on how many shuffle partitions the session uses."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tidemill.operators.changes import upsert
from tidemill.plans import market


@pytest.fixture(scope="module")
def events(spark, data_dir):
    lines = spark.read.parquet(f"{data_dir}/odd/tick_lines.parquet")
    return market.ingest_market(lines).cache()


def _same(a, b):
    return a.count() == b.count() and a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_every_line_lands_once(spark, data_dir, events):
    lines = spark.read.parquet(f"{data_dir}/odd/tick_lines.parquet")
    counts = {r["partition"]: r["count"] for r in events.groupBy("partition").count().collect()}
    assert sum(counts.values()) == lines.count() and set(counts) <= {"T", "Q", "B"}


def test_correction_is_idempotent(spark, events):
    once = market.eod_trades(events)
    again = market.eod_trades(once.withColumn("partition", F.lit("T")))
    assert _same(once, again)


def test_upsert_is_idempotent(spark):
    target = spark.createDataFrame([("a", 1, 10), ("b", 2, 20)], "k string, v int, t int")
    changes = spark.createDataFrame([("a", 5, 30), ("c", 7, 5), ("c", 8, 6)], "k string, v int, t int")
    order = [F.col("t").desc()]
    first = upsert(target, changes, ["k"], order).drop("outcome")
    second = upsert(first, changes, ["k"], order)
    assert _same(first, second.drop("outcome"))
    assert {r["outcome"] for r in second.collect()} == {"unchanged"}


@pytest.mark.parametrize("parts", ["1", "13"])
def test_partition_count_does_not_change_results(spark, events, parts):
    base = market.quote_analytics(market.eod_quotes(events), market.trade_moving_average(market.eod_trades(events)),
                                  market.prior_day_close(market.trade_moving_average(market.eod_trades(events))))
    want = base.collect()
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", parts)
    try:
        trades = market.eod_trades(events)
        averages = market.trade_moving_average(trades)
        got = market.quote_analytics(market.eod_quotes(events), averages, market.prior_day_close(averages)).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert sorted(map(tuple, got), key=str) == sorted(map(tuple, want), key=str)


def test_insert_into_a_registry_with_rows(spark):
    """Made-up registry and requests: known keys are rejected, null keys equal each other, first requests win."""
    from tidemill.operators.changes import insert_new

    registry = spark.createDataFrame([("a", 1), (None, 1), ("a", 1)], "k string, kind int")
    rows = spark.createDataFrame([("a", 1, 1), ("a", 2, 2), ("a", 2, 3), (None, 1, 4), (None, 2, 5)], "k string, kind int, at int")
    got = insert_new(rows, ["k", "kind"], ["at"], registry)
    assert {r["at"]: r["reason"] for r in got.collect()} == {1: "duplicate", 2: None, 3: "duplicate", 4: "duplicate", 5: None}
    assert {r["at"] for r in insert_new(rows, ["k", "kind"], ["at"]).where("accepted").collect()} == {1, 2, 4, 5}


def test_running_max_with_an_outlying_offset(spark):
    """Made-up offsets, one of them far away; any block width gives the same maxima."""
    from tidemill.operators.ordered import running_max_before

    offsets = [*range(20), 10**12]
    df = spark.createDataFrame([(o, o * 7 % 11) for o in offsets], "o long, v int")
    want = {o: max([3, *(p * 7 % 11 for p in offsets if p < o)]) for o in offsets}
    for width in (1, 6, 5_000_000):
        got = running_max_before(df, "o", "v", "m", seed=F.lit(3), width=width)
        assert {r["o"]: r["m"] for r in got.collect()} == want
