"""Messages and files whose text is only nearly right. All values are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tidemill.functions.parse import epoch_timestamp, json_object
from tidemill.operators.changes import delete_keys, update_existing
from tidemill.plans import prices
from tidemill.sources.files import write_csv
from tidemill.streaming.payments import route_payments

LOG = ('{"event_id": "%s", "account_id": "7", "event_type": "click", "device": "IOS", '
       '"location_country": "FR", "event_timestamp": "%s"}')


def test_json_object_is_one_object_and_nothing_else(spark):
    texts = ['{"a": 1}', ' {"a": {"b": [1]}} ', "{}", '{"a": 1} tail', '{"a": 1}, {"a": 2}', "{'a': 1}", "[1]", "5", '{"a": 1', "", None]
    df = spark.createDataFrame(list(enumerate(texts)), "i int, t string")
    kept = {r.i for r in df.where(json_object("t").isNotNull()).collect()}
    assert kept == {0, 1, 2}


def test_times_beyond_a_timestamp_are_null(spark):
    texts = ["1709251200", "1709251200000000", "9223372036854775807", "99999999999999999999", "-1", "1.5"]
    got = [r[0] is not None for r in spark.createDataFrame([(t,) for t in texts], "t string").select(epoch_timestamp("t").cast("string")).collect()]
    assert got == [True, False, False, False, True, False]


def test_payment_with_text_after_the_object_is_invalid(spark):
    values = ['{"amount": 950}', '{"amount": 950} tail', "{'amount': 950}", '{"amount": 5}']
    df = spark.createDataFrame(list(enumerate(values)), "msg_offset long, value string")
    assert [r.route for r in route_payments(df).orderBy("msg_offset").collect()] == ["fraud", "invalid", "invalid", "legit"]


def test_csv_keeps_outer_spaces(spark, out_dir):
    rows = [(" Ardent", 1), ("Ardent ", 2), ("Ardent", 3)]
    write_csv(spark.createDataFrame(rows, "make string, n int"), f"{out_dir}/makes")
    back = spark.read.schema("make string, n int").option("header", True).csv(f"{out_dir}/makes")
    assert sorted(map(tuple, back.collect())) == sorted(rows)


@pytest.mark.parametrize("job", [prices.run_land_minute_bars, prices.run_minute_bar_stats])
def test_numeric_tickers_stay_text(spark, out_dir, job):
    row = ("landing/2024-03-04/0700_data.csv", dt.datetime(2024, 3, 4, 9, 30), 1.0, 2.0, 1.0, 2.0, 5)
    schema = "file_name string, ts timestamp_ntz, open double, high double, low double, close double, volume long"
    spark.createDataFrame([row], schema).write.parquet(f"{out_dir}/minute_bars.parquet")
    assert {r.symbol for r in job(spark, out_dir).collect()} == {"0700"}


def test_a_null_in_any_key_column_is_no_key(spark):
    table = spark.createDataFrame([(1, 1, "a")], "k long, l long, v string")
    keys = spark.createDataFrame([(1, None), (None, 1), (2, 2)], "k long, l long")
    assert [tuple(r) for r in delete_keys(table, keys, ["k", "l"])[1].collect()] == [(2, 2)]
    changes = keys.withColumn("v", F.lit("b"))
    assert update_existing(table, changes, ["k", "l"], [F.col("v")])[0].first().v == "a"
