"""Feed-line typing, one made-up line per rule."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from tidemill.plans.market import ingest_market

BOM = "\ufeff"
# Made-up feed lines: a good trade and quote, then one fault each.
CSV = {
    1: BOM + "3-4-2024,T,ABC,EXA,X1,3-4-2024 9:32,10,3-4-2024 9:33,12.5,100,,,,",
    2: "03-04-2024,Q,ABC,EXB,,03-04-2024 09:05,11,3-4-2024 9:6,,,12.4,10,12.6,20,extra",
    3: "3-4-2024,T,ABC,EXA,X2,3-4-2024 9:32,seq12,3-4-2024 9:33,12.5,100,,,,",
    4: "3-4-2024,E,ABC,EXA,X3,3-4-2024 9:32,13,3-4-2024 9:33,12.5,100,,,,",
    5: "3-4-2024,T,ABC,EXA,X4,3-4-2024 9:32,14,3-4-2024 9:33,abc,100,,,,",
    6: "3-4-2024,T,ABC,EXA,X5,3-4-2024 9:32,15,3-4-2024 9:33,0,100,,,,",
    7: "3-4-2024,T,ABC,EXA,X6,3-4-2024 9:32,16,3-4-2024 9:33,10000.000,100,,,,",
    8: "3-4-2024,T,ABC,EXA,X7,2024-03-04 09:32,17,3-4-2024 9:33,12.5,100,,,,",
    9: "3-4-2024,T,ABC,EXA,X8,3-4-2024 9:32,18",
    10: "3-4-2024,T,ABC,EXA,X9,3-4-2024 9:32,19,3-4-2024 9:33,12.3456,100,,,,",
}
JSON = {
    11: '{"trade_dt": "3-4-2024", "rec_type": "Q", "symbol": "ABC", "exchange": "EXA", "execution_id": "", '
        '"event_tm": "3-4-2024 9:40", "event_seq_nb": "20", "arrival_tm": "3-4-2024 9:41", "trade_pr": "", '
        '"trade_size": "", "bid_pr": 12.1, "bid_size": "5", "ask_pr": "12.3", "ask_size": 6}',
    12: '{"trade_dt": "3-4-2024", "rec_type": "Q", "symbol": "ABC", "exchange": "EXA", "execution_id": "", '
        '"event_tm": "3-4-2024 9:40", "event_seq_nb": 21, "arrival_tm": "3-4-2024 9:41", "trade_pr": "", '
        '"trade_size": "", "bid_pr": 12.1, "bid_size": 5, "ask_pr": 12.3}',
    13: '{"trade_dt": "3-4-2024", "rec_type": "T", "symbol": "ABC", "exchange": "EXA", "execution_id": "X1", "event_',
}


def test_each_rule(spark):
    rows = [(i, dt.date(2024, 3, 4), "csv", line) for i, line in CSV.items()]
    rows += [(i, dt.date(2024, 3, 4), "json", line) for i, line in JSON.items()]
    lines = spark.createDataFrame(rows, "line_id long, file_date date, feed string, line string")
    got = {r["line_id"]: r for r in ingest_market(lines).collect()}
    tags = {i: got[i]["partition"] for i in got}
    assert tags == {1: "T", 2: "Q", 3: "B", 4: "B", 5: "B", 6: "T", 7: "B", 8: "B", 9: "B", 10: "B",
                    11: "Q", 12: "B", 13: "B"}
    assert got[1]["bad_line"] == "" and got[1]["trade_pr"] == Decimal("12.500")
    assert got[1]["event_tm"] == dt.datetime(2024, 3, 4, 9, 32) and got[1]["bid_pr"] is None
    assert got[2]["arrival_tm"] == dt.datetime(2024, 3, 4, 9, 6) and got[2]["execution_id"] is None
    assert got[6]["trade_pr"] == Decimal("0.000")
    assert got[3]["bad_line"] == CSV[3] and got[3]["symbol"] is None and got[3]["event_seq_nb"] is None
    assert got[11]["bid_pr"] == Decimal("12.100") and got[11]["ask_size"] == 6 and got[11]["event_seq_nb"] == 20
    assert got[13]["bad_line"] == JSON[13]


def test_empty_symbol_stays_and_empty_execution_id_is_null(spark):
    rows = [(1, dt.date(2024, 3, 4), "csv", CSV[1].replace("ABC,EXA,X1", ",,"))]
    row = ingest_market(spark.createDataFrame(rows, "line_id long, file_date date, feed string, line string")).first()
    assert (row.partition, row.symbol, row.exchange, row.execution_id) == ("T", "", "", None)
