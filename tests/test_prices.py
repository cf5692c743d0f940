"""Daily and minute price-bar queries against their SQL statements."""

from __future__ import annotations

import pytest

from tidemill.plans import prices
from tests.compare import assert_same_rows

CASES = [
    (prices.run_high_volume_ratio, prices.HIGH_VOLUME_RATIO_SQL),
    (prices.run_peak_high_day, prices.PEAK_HIGH_DAY_SQL),
    (prices.run_mean_close, prices.MEAN_CLOSE_SQL),
    (prices.run_volume_range, prices.VOLUME_RANGE_SQL),
    (prices.run_days_close_below, prices.DAYS_CLOSE_BELOW_SQL),
    (prices.run_percent_high_above, prices.PERCENT_HIGH_ABOVE_SQL),
    (prices.run_high_volume_correlation, prices.HIGH_VOLUME_CORRELATION_SQL),
    (prices.run_yearly_max_high, prices.YEARLY_MAX_HIGH_SQL),
    (prices.run_monthly_mean_close, prices.MONTHLY_MEAN_CLOSE_SQL),
    (prices.run_describe_daily_bars, prices.DESCRIBE_DAILY_BARS_SQL),
    (prices.run_land_minute_bars, prices.LAND_MINUTE_BARS_SQL),
    (prices.run_minute_bar_stats, prices.MINUTE_BAR_STATS_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
@pytest.mark.parametrize("fn,sql", CASES, ids=[f.__name__ for f, _ in CASES])
def test_matches_sql(spark, data_dir, sf, fn, sql):
    root = f"{data_dir}/{sf}"
    assert assert_same_rows(fn(spark, root), root, sql) > 0


def test_quartiles_within_rank_error(spark, data_dir):
    """Approximate quartiles are values of the group whose rank is within 1% of the exact one."""
    from pyspark.sql import functions as F

    root = f"{data_dir}/sf0.001"
    landed = prices.land_minute_bars(spark.read.parquet(f"{root}/minute_bars.parquet"))
    approx = prices.minute_bar_quartiles_approx(landed).collect()
    values = {}
    for r in landed.collect():
        for f in prices.MINUTE_FIELDS:
            if r[f] is not None:
                values.setdefault((r["symbol"], r["day"], f), []).append(float(r[f]))
    assert approx
    for row in approx:
        vals = sorted(values[(row["symbol"], row["day"], row["field"])])
        n = len(vals)
        assert row["count"] == n
        for q, v in ((0.25, row["p25"]), (0.5, row["p50"]), (0.75, row["p75"])):
            import math

            exact = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks, "quartile must be a value of the group"
            assert min(abs(r - exact) for r in ranks) <= math.ceil(0.01 * n)
    del F


def test_infer_schema(spark, tmp_path):
    df = spark.createDataFrame([("AAA", "2024-01-02", 1.5, 10)], "symbol string, date string, close double, volume long")
    df.write.option("header", True).csv(str(tmp_path / "bars"))
    out = {r["column_name"]: r["data_type"] for r in prices.infer_csv_schema(spark, str(tmp_path / "bars")).collect()}
    assert out == {"symbol": "string", "date": "date", "close": "double", "volume": "int"}


def test_a_symbol_missing_from_a_rerun_leaves_no_rows(spark, tmp_path):
    """Made-up bars of two symbols and days; one day lands again with one symbol."""
    columns = "file_name string, ts timestamp_ntz, open double, high double, low double, close double, volume long"
    bar = lambda day, symbol: (f"landing/2024-01-0{day}/{symbol}_data.csv", None, 1.0, 1.0, 1.0, 1.0, 1)
    for name, bars in (("a", [bar(2, "AAA"), bar(2, "BBB"), bar(3, "BBB")]), ("b", [bar(2, "AAA")])):
        spark.createDataFrame(bars, columns).write.parquet(str(tmp_path / name / "minute_bars.parquet"))
        out = prices.run_land_minute_bars(spark, str(tmp_path / name), str(tmp_path / "out"))
    assert {(r.symbol, r.day.day) for r in out.collect()} == {("AAA", 2), ("BBB", 3)}


def test_return_correlations_match_sql(spark, data_dir):
    root = f"{data_dir}/sf0.1"  # the smaller tables have a single symbol
    assert assert_same_rows(prices.run_return_correlations(spark, root), root, prices.RETURN_CORRELATIONS_SQL) > 0


def test_correlations_over_many_blocks(spark):
    """Made-up series with gaps: every pair once, whatever the blocks, equal to a plain computation."""
    import numpy as np

    from tidemill.operators.correlation import correlate_pairs

    rng = np.random.default_rng(7)
    series = {f"s{i}": {d: float(v) for d, v in enumerate(rng.normal(size=40)) if rng.random() < 0.7} for i in range(9)}
    series |= {"flat": {d: 0.1 + d * 1e-17 for d in range(40)}, "none": {}, "one": {3: 1.0}, "Z é": {d: 1e200 * d for d in range(5)}}
    frame = spark.createDataFrame([(k, list(v.items())) for k, v in series.items()], "name string, points array<struct<day:int,value:double>>")
    for per_block in (2, 64):
        got = {(r.a, r.b): (r.days, r.correlation) for r in correlate_pairs(frame, per_block).collect()}
        assert len(got) == len(series) * (len(series) - 1) // 2
        for (a, b), (days, found) in got.items():
            common = sorted(series[a].keys() & series[b].keys())
            assert a < b and days == len(common)
            if days < 2 or "flat" in (a, b):
                assert found is None
            else:
                scaled = [[series[n][d] / max(map(abs, series[n].values())) for d in common] for n in (a, b)]
                assert found == pytest.approx(np.corrcoef(scaled)[0, 1], abs=1e-9)


def test_returns_skip_unusable_prices(spark):
    """Made-up bars: no return next to a zero, infinite, missing or NaN price; a repeated bar counts once."""
    prices_of = [1.0, 2.0, 2.0, 0.0, 3.0, float("inf"), 3.0, float("nan"), 4.0, None, 4.0, 5.0]
    days = [1, 2, 2, 3, 4, 5, 6, 7, 8, 9, 10, 20]
    frame = spark.createDataFrame([("A", f"2024-01-{d:02d}", p) for d, p in zip(days, prices_of)], "symbol string, date string, adj_close double")
    rows = prices.daily_returns(frame.withColumn("date", frame.date.cast("date"))).collect()
    assert {r.date.day: r["return"] for r in rows if r["return"] is not None} == {2: 1.0, 20: 0.25}
