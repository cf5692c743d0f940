"""Physical-plan checks: filters and column pruning reach the scan, stored days are
pruned by partition, parsing runs without Python, and no large stage funnels into
a single partition."""

from __future__ import annotations

from tidemill.plans import market, registrar, reports


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_ingest_has_no_python_stage(spark, data_dir):
    lines = spark.read.parquet(f"{data_dir}/sf0.001/tick_lines.parquet")
    plan = _plan(market.ingest_market(lines))
    for marker in ("PythonUDF", "ArrowEvalPython", "BatchEvalPython", "MapInPandas"):
        assert marker not in plan


def test_stored_days_are_pruned(spark, data_dir, out_dir):
    batch = market.MarketBatch(spark, out_dir)
    batch.ingest(spark.read.parquet(f"{data_dir}/sf0.001/tick_lines.parquet"))
    trades = market.eod_trades(batch.events())
    plan = trades._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(partition" in plan and "(partition#" in plan
    assert "bad_line" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_lookup_filter_is_pushed_to_the_scan(spark, data_dir):
    student = spark.read.parquet(f"{data_dir}/sf0.001/customer.parquet").selectExpr("c_custkey AS id", "c_name AS name")
    plan = _plan(registrar.student_by_id({"student": student}, 7))
    assert "PushedFilters: [IsNotNull(c_custkey), EqualTo(c_custkey,7)]" in plan
    assert "ReadSchema: struct<c_custkey:bigint,c_name:string>" in plan


def test_no_single_partition_exchange_in_the_daily_batch(spark, data_dir):
    lines = spark.read.parquet(f"{data_dir}/sf0.001/tick_lines.parquet")
    events = market.ingest_market(lines)
    trades, quotes = market.eod_trades(events), market.eod_quotes(events)
    averages = market.trade_moving_average(trades)
    df = market.quote_analytics(quotes, averages, market.prior_day_close(averages))
    assert "SinglePartition" not in _plan(df)


def test_error_positions_use_ranges(spark, data_dir):
    lines = spark.read.parquet(f"{data_dir}/sf0.001/task_log_lines.parquet")
    plan = _plan(reports.error_messages(lines)).splitlines()
    # The one step in a single task orders the parts' sizes, not the messages.
    windows = [line for line in plan if " Window [" in line]
    assert len(windows) == 1 and "[_part#" in windows[0]
    single = [i for i, line in enumerate(plan) if "SinglePartition" in line]
    assert len(single) == 1 and "HashAggregate(keys=[_part#" in plan[single[0] + 1]


def test_repeated_passages_are_shuffled_once(spark):
    """The search for the first holder of a passage and the join with it read one shuffle."""
    from tidemill.llm.lines import drop_repeated_lines

    docs = spark.createDataFrame([(1, "a b c d e"), (2, "x b c d y")], "doc_id long, text string")
    limits = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {name: spark.conf.get(name) for name in limits}
    try:
        for name, value in limits.items():
            spark.conf.set(name, value)
        left = drop_repeated_lines(docs, min_words=3)
        plan = _plan(left)
        assert {r.doc_id: r.text for r in left.collect()} == {1: "a b c d e", 2: "x y"}
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert plan.count("- Exchange hashpartitioning(run#") == 1
    assert plan.count("ReusedExchange [run#") == 1


def test_prior_close_reads_the_averages_once(spark, tmp_path):
    """One pass finds each exchange's last trade; rows without a symbol have no close, those without an exchange do."""
    rows = [("A", "X", 5, 1.0), ("A", "Y", 5, 2.0), ("A", "Z", 4, 3.0), ("A", None, 5, 4.0), (None, "X", 5, 5.0)]
    made = spark.createDataFrame(rows, "symbol string, exchange string, minute int, price double").selectExpr(
        "DATE '2024-03-04' AS trade_dt", "symbol", "exchange", "timestamp_seconds(60 * minute) AS event_tm", "1 AS event_seq_nb",
        "'x' AS execution_id", "CAST(price AS decimal(7,3)) AS trade_pr", "CAST(price AS decimal(11,7)) AS mov_avg_pr",
    )
    made.write.parquet(f"{tmp_path}/averages")
    closes = market.prior_day_close(spark.read.parquet(f"{tmp_path}/averages"))
    assert _plan(closes).count("FileScan") == 1
    assert {(r.symbol, r.exchange, int(r.last_pr)) for r in closes.collect()} == {("A", "X", 1), ("A", "Y", 2), ("A", None, 4)}
