"""Price-history jobs: per-symbol questions over daily bars, and landing and
describing per-symbol minute bars.

Daily bars: ``symbol, date, open, high, low, close, adj_close, volume``.
Minute bars arrive as files ``landing/<day>/<SYMBOL>_data.csv`` whose name
carries the symbol: ``file_name, ts, open, high, low, close, volume``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemill.operators.correlation import correlate_pairs
from tidemill.operators.stats import describe_by, pearson, percent_where, round_money
from tidemill.session import run_dir
from tidemill.sources.files import read_csv, read_partitioned, read_table, stored_partitions, write_partitioned

BAR_FIELDS = ["open", "high", "low", "close", "volume", "adj_close"]
MINUTE_FIELDS = ["open", "high", "low", "close", "volume"]
CLOSE_BELOW = 60
HIGH_ABOVE = 80
QUARTILE_ACCURACY = 10000  # relative rank error 1/10000


def high_volume_ratio(bars: DataFrame) -> DataFrame:
    """High / volume per bar; null when the volume is null or 0."""
    return bars.select("symbol", "date", F.try_divide(F.col("high"), F.col("volume").cast("double")).alias("hv_ratio"))


def peak_high_day(bars: DataFrame) -> DataFrame:
    """Dates of the highest and of the lowest high per symbol; ties to the earliest date."""
    return bars.groupBy("symbol").agg(
        F.min_by("date", F.struct(-F.col("high"), F.col("date"))).alias("high_date"),
        F.min_by("date", F.struct(F.col("high"), F.col("date"))).alias("low_high_date"),
    )


def mean_close(bars: DataFrame) -> DataFrame:
    return bars.groupBy("symbol").agg(F.avg("close").alias("mean_close"))


def volume_range(bars: DataFrame) -> DataFrame:
    return bars.groupBy("symbol").agg(F.min("volume").alias("min_volume"), F.max("volume").alias("max_volume"))


def days_close_below(bars: DataFrame, price: float = CLOSE_BELOW) -> DataFrame:
    return bars.groupBy("symbol").agg(F.count_if(F.coalesce(F.col("close") < price, F.lit(False))).alias("n"))


def percent_high_above(bars: DataFrame, price: float = HIGH_ABOVE) -> DataFrame:
    return bars.groupBy("symbol").agg(percent_where(F.col("high") > price).alias("pct"))


def high_volume_correlation(bars: DataFrame) -> DataFrame:
    return bars.groupBy("symbol").agg(pearson(F.col("high"), F.col("volume")).alias("corr"))


def yearly_max_high(bars: DataFrame) -> DataFrame:
    return bars.groupBy("symbol", F.year("date").alias("year")).agg(F.max("high").alias("max_high"))


def monthly_mean_close(bars: DataFrame) -> DataFrame:
    """Mean close per symbol and calendar month, the same month of different years merged."""
    return bars.groupBy("symbol", F.month("date").alias("month")).agg(F.avg("close").alias("mean_close"))


def describe_daily_bars(bars: DataFrame) -> DataFrame:
    """Per symbol and field: count, mean, sample deviation, min and max, rounded to cents."""
    d = describe_by(bars, ["symbol"], BAR_FIELDS)
    return d.select(
        "symbol", "field", "count",
        *[round_money(F.col(c)).alias(n) for c, n in (("mean", "mean"), ("std", "stddev"), ("min", "min"), ("max", "max"))],
    )


def daily_returns(bars: DataFrame) -> DataFrame:
    """``symbol``, ``date`` and the day's return on the adjusted close of the bar before; null where either price is not a finite number above 0."""
    price, in_order = F.col("adj_close"), Window.partitionBy("symbol").orderBy("date")
    usable = F.when((price > 0) & (price < F.lit(float("inf"))), price)  # NaN counts as greater than infinity
    days = bars.select("symbol", "date", usable.alias("price")).dropDuplicates(["symbol", "date"])
    return days.select("symbol", "date", (F.col("price") / F.lag("price").over(in_order) - 1).alias("return"))


def return_correlations(bars: DataFrame) -> DataFrame:
    """How the daily returns of every two symbols move together, over the dates on which both have one.

    A symbol's history has at most one bar a day, which bounds the array that stands for it.
    """
    point = F.struct(F.unix_date("date").alias("day"), F.col("return").alias("value"))
    series = daily_returns(bars).groupBy(F.col("symbol").alias("name")).agg(
        F.collect_list(F.when(F.col("return").isNotNull(), point)).alias("points")
    )
    return correlate_pairs(series).withColumnsRenamed({"a": "symbol_a", "b": "symbol_b"})


def infer_csv_schema(spark: SparkSession, path: str) -> DataFrame:
    """Read headered CSV files with inferred types; one row per column: name, type, position."""
    df = spark.read.option("header", True).option("inferSchema", True).csv(path)
    rows = [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)]
    return spark.createDataFrame(rows, "position int, column_name string, data_type string")


def land_minute_bars(bars: DataFrame) -> DataFrame:
    """Symbol from the file name, day from its folder; other columns unchanged."""
    name = F.col("file_name")
    leaf = F.substring_index(name, "/", -1)
    folder = F.substring_index(F.substring_index(name, "/", -2), "/", 1)
    return bars.select(
        F.regexp_replace(leaf, r"_data\.csv\z", "").alias("symbol"),
        F.try_to_date(folder, "yyyy-MM-dd").alias("day"),
        "ts", "open", "high", "low", "close", "volume",
    )


def read_landed_csv(spark: SparkSession, landing_root: str, schema: str) -> DataFrame:
    """Landed per-symbol CSV files below ``landing_root`` with their ``file_name``."""
    return (
        read_csv(spark, landing_root, schema, header=True, glob="*_data.csv")
        .withColumn("file_name", F.col("_metadata.file_path"))
    )


def minute_bar_stats(landed: DataFrame) -> DataFrame:
    """Per symbol, day and field: count, mean, std, min, exact interpolated quartiles, max.

    Exact quartiles hold one group's values in memory; a group is one symbol's
    minutes of one day, so its size is bounded by the length of a day.
    """
    return describe_by(landed, ["symbol", "day"], MINUTE_FIELDS, quartiles=True)


def minute_bar_quartiles_approx(landed: DataFrame, accuracy: int = QUARTILE_ACCURACY) -> DataFrame:
    """Approximate quartiles from fixed-size sketches, for histories of any length."""
    d = describe_by(landed, ["symbol", "day"], MINUTE_FIELDS, quartiles=True, approx_accuracy=accuracy)
    return d.where(F.col("count") > 0).select("symbol", "day", "field", "count", "p25", "p50", "p75")


# ---------------------------------------------------------------- jobs

def _bars(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "daily_bars")


def run_land_minute_bars(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Promote landed minute bars into the curated area, a folder per day and symbol.

    A day that lands again is replaced whole, so a symbol it no longer has leaves no rows.
    """
    out = out_dir or run_dir(spark, "land_minute_bars")
    landed = land_minute_bars(read_table(spark, root, "minute_bars"))
    before = stored_partitions(spark, f"{out}/curated", "day date, symbol string")
    replaced = before.join(landed.select("day").distinct(), "day", "left_semi")
    write_partitioned(landed, f"{out}/curated", ["day", "symbol"], replaced)
    return read_partitioned(spark, f"{out}/curated", landed.schema).select("symbol", "day", "ts", "open", "high", "low", "close", "volume")


def run_minute_bar_stats(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Statistics per symbol and day, written as one file per symbol and day."""
    out = out_dir or run_dir(spark, "minute_bar_stats")
    stats = minute_bar_stats(land_minute_bars(read_table(spark, root, "minute_bars")))
    (
        stats.repartition("symbol", "day").write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic").partitionBy("symbol", "day").parquet(f"{out}/stats")
    )
    cols = ["symbol", "day", "field", "count", "mean", "std", "min", "p25", "p50", "p75", "max"]
    return spark.read.schema(stats.schema).parquet(f"{out}/stats").select(*cols)


def run_minute_bar_quartiles_approx(spark: SparkSession, root: str) -> DataFrame:
    return minute_bar_quartiles_approx(land_minute_bars(read_table(spark, root, "minute_bars")))


def run_high_volume_ratio(spark: SparkSession, root: str) -> DataFrame:
    return high_volume_ratio(_bars(spark, root))


def run_peak_high_day(spark: SparkSession, root: str) -> DataFrame:
    return peak_high_day(_bars(spark, root))


def run_mean_close(spark: SparkSession, root: str) -> DataFrame:
    return mean_close(_bars(spark, root))


def run_volume_range(spark: SparkSession, root: str) -> DataFrame:
    return volume_range(_bars(spark, root))


def run_days_close_below(spark: SparkSession, root: str) -> DataFrame:
    return days_close_below(_bars(spark, root))


def run_percent_high_above(spark: SparkSession, root: str) -> DataFrame:
    return percent_high_above(_bars(spark, root))


def run_return_correlations(spark: SparkSession, root: str) -> DataFrame:
    return return_correlations(read_table(spark, root, "daily_bars"))


def run_high_volume_correlation(spark: SparkSession, root: str) -> DataFrame:
    return high_volume_correlation(_bars(spark, root))


def run_yearly_max_high(spark: SparkSession, root: str) -> DataFrame:
    return yearly_max_high(_bars(spark, root))


def run_monthly_mean_close(spark: SparkSession, root: str) -> DataFrame:
    return monthly_mean_close(_bars(spark, root))


def run_describe_daily_bars(spark: SparkSession, root: str) -> DataFrame:
    return describe_daily_bars(_bars(spark, root))


# ---------------------------------------------------------------- the same questions in SQL (DuckDB)
# The same questions in plain SQL over the tables, used by the tests.

HIGH_VOLUME_RATIO_SQL = """
SELECT symbol, date, CASE WHEN volume IS NULL OR volume = 0 THEN NULL ELSE high / volume END AS hv_ratio
FROM daily_bars
"""

PEAK_HIGH_DAY_SQL = """
SELECT symbol, arg_min(date, (-high, date)) AS high_date, arg_min(date, (high, date)) AS low_high_date
FROM daily_bars GROUP BY symbol
"""

MEAN_CLOSE_SQL = "SELECT symbol, avg(close) AS mean_close FROM daily_bars GROUP BY symbol"

VOLUME_RANGE_SQL = "SELECT symbol, min(volume) AS min_volume, max(volume) AS max_volume FROM daily_bars GROUP BY symbol"

DAYS_CLOSE_BELOW_SQL = "SELECT symbol, count(*) FILTER (WHERE close < 60) AS n FROM daily_bars GROUP BY symbol"

PERCENT_HIGH_ABOVE_SQL = """
SELECT symbol, 100.0 * count(*) FILTER (WHERE high > 80) / count(*) AS pct FROM daily_bars GROUP BY symbol
"""

HIGH_VOLUME_CORRELATION_SQL = """
SELECT symbol,
       CASE WHEN count(*) FILTER (WHERE high IS NOT NULL AND volume IS NOT NULL) < 2
              OR stddev_samp(CASE WHEN volume IS NOT NULL THEN high END) = 0
              OR stddev_samp(CASE WHEN high IS NOT NULL THEN volume END) = 0 THEN NULL
            ELSE corr(high, volume) END AS corr
FROM daily_bars GROUP BY symbol
"""

YEARLY_MAX_HIGH_SQL = "SELECT symbol, CAST(year(date) AS INTEGER) AS year, max(high) AS max_high FROM daily_bars GROUP BY ALL"

MONTHLY_MEAN_CLOSE_SQL = (
    "SELECT symbol, CAST(month(date) AS INTEGER) AS month, avg(close) AS mean_close FROM daily_bars GROUP BY ALL"
)

DESCRIBE_DAILY_BARS_SQL = """
WITH v AS (
  UNPIVOT (SELECT symbol, open, high, low, close, CAST(volume AS DOUBLE) AS volume, adj_close FROM daily_bars)
  ON open, high, low, close, volume, adj_close INTO NAME field VALUE x
), f AS (SELECT DISTINCT symbol FROM daily_bars),
names AS (SELECT unnest(['open','high','low','close','volume','adj_close']) AS field)
SELECT f.symbol, names.field, count(v.x) AS count,
       CAST(round(avg(v.x), 2) AS DECIMAL(20,2)) AS mean,
       CAST(round(stddev_samp(v.x), 2) AS DECIMAL(20,2)) AS stddev,
       CAST(round(min(v.x), 2) AS DECIMAL(20,2)) AS min,
       CAST(round(max(v.x), 2) AS DECIMAL(20,2)) AS max
FROM f CROSS JOIN names LEFT JOIN v ON v.symbol = f.symbol AND v.field = names.field
GROUP BY ALL
"""

LAND_MINUTE_BARS_SQL = """
SELECT regexp_replace(split_part(file_name, '/', -1), '_data\\.csv$', '') AS symbol,
       TRY_CAST(split_part(file_name, '/', -2) AS DATE) AS day,
       ts, open, high, low, close, volume
FROM minute_bars
"""

MINUTE_BAR_STATS_SQL = """
WITH landed AS (""" + LAND_MINUTE_BARS_SQL + """),
keys AS (SELECT DISTINCT symbol, day FROM landed),
names AS (SELECT unnest(['open','high','low','close','volume']) AS field),
v AS (UNPIVOT (SELECT symbol, day, open, high, low, close, CAST(volume AS DOUBLE) AS volume FROM landed)
      ON open, high, low, close, volume INTO NAME field VALUE x)
SELECT k.symbol, k.day, names.field, count(v.x) AS count, avg(v.x) AS mean, stddev_samp(v.x) AS std,
       min(v.x) AS min, quantile_cont(v.x, 0.25) AS p25, quantile_cont(v.x, 0.5) AS p50,
       quantile_cont(v.x, 0.75) AS p75, max(v.x) AS max
FROM keys k CROSS JOIN names LEFT JOIN v ON v.symbol IS NOT DISTINCT FROM k.symbol AND v.day IS NOT DISTINCT FROM k.day
  AND v.field = names.field
GROUP BY ALL
"""

RETURN_CORRELATIONS_SQL = """
WITH bars AS (SELECT DISTINCT symbol, date, CASE WHEN isfinite(adj_close) AND adj_close > 0 THEN adj_close END AS price FROM daily_bars),
r AS (SELECT symbol, date, price / lag(price) OVER (PARTITION BY symbol ORDER BY date) - 1 AS ret FROM bars),
s AS (SELECT DISTINCT symbol FROM bars),
common AS (SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, a.ret AS x, b.ret AS y
         FROM r a JOIN r b ON b.date = a.date AND a.symbol < b.symbol WHERE a.ret IS NOT NULL AND b.ret IS NOT NULL)
SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, count(x) AS days,
       CASE WHEN count(x) >= 2 AND max(x) > min(x) AND max(y) > min(y) THEN corr(x, y) END AS correlation
FROM s a JOIN s b ON a.symbol < b.symbol LEFT JOIN common ON symbol_a = a.symbol AND symbol_b = b.symbol
GROUP BY ALL
"""
