"""File sources and sinks: log trees, partitioned rewrites, clustered layouts, text streams."""

from __future__ import annotations

from pyspark.sql import functions as F

from tidemill.operators.sets import union_tagged
from tidemill.sources.files import read_log_tree, write_bucketed, write_clustered, write_partitioned
from tidemill.streaming.sinks import write_text_stream


def test_log_tree_reads_nested_files(spark, tmp_path):
    # Made-up log lines in a nested folder layout.
    for rel, text in {"a/t1/2024/1.log": "x ERROR y\n", "a/t2/2024/2.log": "ok\n", "a/t2/2024/skip.txt": "no\n"}.items():
        p = tmp_path / rel
        p.parent.mkdir(parents=True, exist_ok=True)
        p.write_text(text)
    rows = read_log_tree(spark, str(tmp_path)).collect()
    assert sorted(r["value"] for r in rows) == ["ok", "x ERROR y"]
    assert all(r["file_path"].endswith(".log") for r in rows)


def test_rerunning_a_day_replaces_only_that_day(spark, tmp_path):
    path = str(tmp_path / "t")
    day1 = spark.createDataFrame([("2024-01-01", 1), ("2024-01-02", 2)], "d string, v int")
    write_partitioned(day1, path, ["d"])
    write_partitioned(spark.createDataFrame([("2024-01-02", 3)], "d string, v int"), path, ["d"])
    got = sorted((r["d"].isoformat() if hasattr(r["d"], "isoformat") else r["d"], r["v"])
                 for r in spark.read.parquet(path).collect())
    assert got == [("2024-01-01", 1), ("2024-01-02", 3)]


def test_clustered_layout_keeps_rows_and_groups_keys(spark, tmp_path):
    df = spark.range(2000).select((F.col("id") % 37).alias("k"), F.col("id").alias("t"))
    path = str(tmp_path / "c")
    write_clustered(df, path, ["k"], ["k", "t"], partitions=4)
    back = spark.read.parquet(path)
    assert back.exceptAll(df).count() == 0 and df.exceptAll(back).count() == 0
    files = back.select("k", F.col("_metadata.file_path").alias("f")).distinct()
    assert files.groupBy("k").count().agg(F.max("count")).first()[0] <= 2


def test_text_stream(spark, tmp_path):
    src = tmp_path / "src"
    spark.createDataFrame([("a", 1), ("b", 2)], "c string, n int").write.parquet(str(src))
    stream = spark.readStream.schema("c string, n int").parquet(str(src))
    write_text_stream(stream, str(tmp_path / "out"), str(tmp_path / "ck"))
    assert sorted(r["value"] for r in spark.read.text(str(tmp_path / "out")).collect()) == ["a,1", "b,2"]


def test_union_tagged(spark):
    t = spark.createDataFrame([(1, 2.5)], "id int, trade_pr double")
    q = spark.createDataFrame([(2, 3.5)], "id int, bid_pr double")
    rows = {r["rec_type"]: r for r in union_tagged({"T": t, "Q": q}).collect()}
    assert rows["T"]["bid_pr"] is None and rows["Q"]["trade_pr"] is None


def test_landed_csv_files_get_symbol_and_day(spark, tmp_path):
    from tidemill.plans.prices import land_minute_bars, read_landed_csv
    from tidemill.sources.files import read_lines

    # Made-up landed minute bars: two symbols, two days.
    for day, sym, close in (("2024-03-04", "AAA", 1.5), ("2024-03-04", "BBB", 2.5), ("2024-03-05", "AAA", 3.5)):
        folder = tmp_path / "landing" / day
        folder.mkdir(parents=True, exist_ok=True)
        (folder / f"{sym}_data.csv").write_text(
            f"ts,open,high,low,close,volume\n{day} 09:30:00,1.0,2.0,0.5,{close},100\n")
    schema = "ts timestamp_ntz, open double, high double, low double, close double, volume long"
    landed = land_minute_bars(read_landed_csv(spark, str(tmp_path / "landing"), schema))
    got = sorted((r["symbol"], r["day"].isoformat(), r["close"]) for r in landed.collect())
    assert got == [("AAA", "2024-03-04", 1.5), ("AAA", "2024-03-05", 3.5), ("BBB", "2024-03-04", 2.5)]
    lines = read_lines(spark, str(tmp_path / "landing" / "2024-03-04" / "AAA_data.csv")).collect()
    assert len(lines) == 2 and lines[0]["file_path"].endswith("AAA_data.csv")


def test_bucketed_tables_join_without_a_shuffle(spark, out_dir):
    orders = spark.range(600).selectExpr("IF(id % 50 = 0, NULL, id % 40) AS k", "id AS o")
    people = spark.range(30).selectExpr("id AS k", "concat('p', id) AS name")
    names = {"bucketed_orders": orders, "bucketed_people": people}
    broadcast_limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for name, df in names.items():
            write_bucketed(df, name, f"{out_dir}/{name}", ["k"], 4)
        stored = [spark.table(name) for name in names]
        joined, plain = stored[0].join(stored[1], "k", "left"), orders.join(people, "k", "left")
        plans = [df._jdf.queryExecution().executedPlan().toString() for df in (joined, stored[0].groupBy("k").count(), plain)]
        assert ["Exchange" in plan for plan in plans] == [False, False, True]
        assert joined.exceptAll(plain).isEmpty() and plain.exceptAll(joined).isEmpty()
        assert stored[0].select("_metadata.file_path").distinct().count() <= 4
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
        for name in names:
            spark.sql(f"DROP TABLE IF EXISTS {name}")
