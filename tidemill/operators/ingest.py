"""Typing of raw market feed lines (CSV and JSON lines) into tagged events.

Every input line lands in exactly one output row: a trade (``T``), a quote
(``Q``) or a bad line (``B``) that keeps its raw text. All parsing is done with
Spark expressions, so ingest has no Python stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemill.functions.parse import empty_to_null, json_object, strict_decimal, strict_int, strip_bom

# The 14 positional fields of a feed record, in file order.
TICK_FIELDS = [
    "trade_dt", "rec_type", "symbol", "exchange", "execution_id", "event_tm", "event_seq_nb",
    "arrival_tm", "trade_pr", "trade_size", "bid_pr", "bid_size", "ask_pr", "ask_size",
]
PRICE_FIELDS = ["trade_pr", "bid_pr", "ask_pr"]
SIZE_FIELDS = ["trade_size", "bid_size", "ask_size"]
DATE_PATTERN = "M-d-yyyy"
TIME_PATTERN = "M-d-yyyy H:m"
PRICE_TYPE = T.DecimalType(7, 3)
PRICE_LIMIT = 10000

EVENT_COLUMNS = [
    "trade_dt", "rec_type", "symbol", "exchange", "execution_id", "event_tm", "event_seq_nb",
    "arrival_tm", "trade_pr", "trade_size", "bid_pr", "bid_size", "ask_pr", "ask_size",
    "partition", "bad_line",
]

_JSON_SCHEMA = T.StructType([T.StructField(f, T.StringType()) for f in TICK_FIELDS])


def _csv_fields(parts: Column) -> Column:
    """Struct of the first 14 fields of a split line; null when there are fewer."""
    fields = F.struct(*[F.get(parts, i).alias(f) for i, f in enumerate(TICK_FIELDS)])
    return F.when(F.size(parts) >= len(TICK_FIELDS), fields)


def _json_fields(line: Column) -> Column:
    """Struct of the 14 keys as text; null when the JSON is unreadable or lacks a key."""
    line = json_object(line)
    keys = F.json_object_keys(line)
    declared = F.array(*[F.lit(f) for f in TICK_FIELDS])
    complete = keys.isNotNull() & (F.size(F.array_except(declared, keys)) == 0)
    return F.when(complete, F.from_json(line, _JSON_SCHEMA))


def parse_feed_lines(lines: DataFrame, line_col: str = "line", feed_col: str = "feed") -> DataFrame:
    """Type raw feed lines into the 16 event columns, keeping all other input columns.

    ``feed`` is ``csv`` or ``json``. A line is good when its dates and times
    parse (``M-d-yyyy`` and ``M-d-yyyy H:mm``, padding optional), the sequence
    number is an integer, the record type is exactly ``T`` or ``Q``, every
    non-empty price is a number below 10000 in absolute value with at most
    three decimals and every non-empty size an integer. Empty text becomes
    null, but symbol and exchange stay as they are. Good rows get
    ``partition`` = record type and an empty ``bad_line``; bad rows get null
    fields, ``partition`` ``B`` and the line (without byte-order mark).
    """
    is_json = F.col(feed_col) == "json"
    # Each step is its own column so that the split array and the decoded
    # struct are computed once per line, not once per field that reads them.
    staged = lines.withColumn("_clean", strip_bom(F.col(line_col)))
    staged = staged.withColumns({
        "_parts": F.when(~is_json, F.split(F.col("_clean"), ",", -1)),
        "_json": F.when(is_json, _json_fields(F.col("_clean"))),
    })
    staged = staged.withColumn("_raw", F.when(is_json, F.col("_json")).otherwise(_csv_fields(F.col("_parts"))))

    txt = {f: empty_to_null(F.col("_raw")[f]) for f in TICK_FIELDS}
    typed = {
        "trade_dt": F.try_to_date(txt["trade_dt"], DATE_PATTERN),
        "rec_type": txt["rec_type"],
        "symbol": F.col("_raw")["symbol"],
        "exchange": F.col("_raw")["exchange"],
        "execution_id": txt["execution_id"],
        "event_tm": F.try_to_timestamp(txt["event_tm"], F.lit(TIME_PATTERN)),
        "event_seq_nb": strict_int(txt["event_seq_nb"]),
        "arrival_tm": F.try_to_timestamp(txt["arrival_tm"], F.lit(TIME_PATTERN)),
    }
    for f in PRICE_FIELDS:
        typed[f] = strict_decimal(txt[f], 7, 3, max_abs=PRICE_LIMIT)
    for f in SIZE_FIELDS:
        typed[f] = strict_int(txt[f])

    # Typed values are their own columns, computed once and read by both the
    # validity test and the output; this also keeps each generated method small.
    staged = staged.withColumns({f"_t_{f}": c for f, c in typed.items()})
    t = {f: F.col(f"_t_{f}") for f in typed}
    good = (
        F.col("_raw").isNotNull()
        & t["trade_dt"].isNotNull()
        & t["event_tm"].isNotNull()
        & t["arrival_tm"].isNotNull()
        & t["event_seq_nb"].isNotNull()
        & F.coalesce(t["rec_type"].isin("T", "Q"), F.lit(False))
    )
    for f in PRICE_FIELDS + SIZE_FIELDS:
        good = good & (txt[f].isNull() | t[f].isNotNull())

    staged = staged.withColumn("_good", good)
    g = F.col("_good")
    out = {f: F.when(g, c) for f, c in t.items()}
    out["partition"] = F.when(g, F.col("_raw")["rec_type"]).otherwise(F.lit("B"))
    out["bad_line"] = F.when(g, F.lit("")).otherwise(F.col("_clean"))
    keep = [c for c in lines.columns if c not in (line_col, feed_col) and c not in out]
    return staged.select(*keep, *[out[c].alias(c) for c in EVENT_COLUMNS])
