"""Relational reports and key audits against their SQL statements."""

from __future__ import annotations

import pytest

from tidemill.plans import audits, reports
from tests.compare import assert_same_rows

CASES = [
    (reports.run_accident_vehicle_rows, reports.ACCIDENT_VEHICLE_ROWS_SQL),
    (reports.run_accidents_by_make_year, reports.ACCIDENTS_BY_MAKE_YEAR_SQL),
    (reports.run_answers_per_month, reports.ANSWERS_PER_MONTH_SQL),
    (reports.run_ticket_sales_load, reports.TICKET_SALES_LOAD_SQL),
    (reports.run_popular_events, reports.POPULAR_EVENTS_SQL),
    (reports.run_error_line_count, reports.ERROR_LINE_COUNT_SQL),
    (reports.run_error_messages, reports.ERROR_MESSAGES_SQL),
    (reports.run_recurring_errors, reports.RECURRING_ERRORS_SQL),
    (audits.run_check_unique_keys, audits.CHECK_UNIQUE_KEYS_SQL),
    (audits.run_check_references, audits.CHECK_REFERENCES_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
@pytest.mark.parametrize("fn,sql", CASES, ids=[f.__name__ for f, _ in CASES])
def test_matches_sql(spark, data_dir, sf, fn, sql):
    root = f"{data_dir}/{sf}"
    assert assert_same_rows(fn(spark, root), root, sql) > 0


def test_error_messages_made_up_lines(spark):
    """Made-up log lines: token at the end, 'ERROR:' not counted, quote cut, no quote kept whole."""
    rows = [
        ("a.log", 1, "[2024-01-01 10:00:00,000] {x.py:1} ERROR - failed on 'col_1' raised"),
        ("a.log", 2, "[2024-01-01 11:00:00,000] {x.py:2} INFO - state is ERROR"),
        ("a.log", 3, "[2024-01-01 12:00:00,000] {x.py:3} ERROR: not a token"),
        ("b.log", 1, "[2024-01-01 11:00:00,000] {x.py:4} ERROR - whole line kept"),
    ]
    df = spark.createDataFrame(rows, "file_path string, line_no int, value string")
    assert reports.error_line_count(df).first()["n"] == 3
    got = [tuple(r) for r in reports.error_messages(df).orderBy("position").collect()]
    assert got == [
        (1, "a.log", 2, "[2024-01-01 11:00:00,000] {x.py:2} INFO - state is ERROR"),
        (2, "b.log", 1, "[2024-01-01 11:00:00,000] {x.py:4} ERROR - whole line kept"),
        (3, "a.log", 1, "[2024-01-01 10:00:00,000] {x.py:1} ERROR - failed o"),
    ]


def test_ticket_load_reports_count(spark, data_dir, out_dir):
    sales = spark.read.parquet(f"{data_dir}/odd/ticket_sales.parquet")
    assert reports.load_sales(spark, sales, f"{out_dir}/sales") == sales.count()


def test_accidents_never_leak_between_vehicles(spark):
    # Made-up vehicle histories: one with two accidents, one never sold, one sale without a year.
    rows = [
        (1, "I", "V1", "Ardent Motor", 2015), (2, "A", "V1", None, None), (3, "A", "V1", None, None),
        (4, "A", "V2", None, None), (5, "I", "V3", "Norvik", None), (6, "A", "V3", None, None),
    ]
    df = spark.createDataFrame(rows, "incident_id long, incident_type string, vin string, make string, year int")
    got = {tuple(r) for r in reports.accidents_by_make_year(reports.accident_vehicle_rows(df)).collect()}
    assert got == {("Ardent Motor-2015", 2), (None, 2)}


@pytest.mark.parametrize("parts", [1, 3, 16])
def test_positions_split_a_repeated_leading_value(spark, parts):
    """Made-up rows where one leading value covers most rows; positions stay a dense 1..n order."""
    from tidemill.operators.ordered import number_rows

    rows = [("same", f"f{i % 7}", i) for i in range(300)] + [("zz", "a", 1), (None, "b", 2), ("aa", None, 3)]
    df = spark.createDataFrame(rows, "k string, f string, n int")
    got = number_rows(df, [("k", True), ("f", False), ("n", False)], "pos", parts=parts)
    ordered = [tuple(r)[:3] for r in got.orderBy("pos").collect()]
    want = [tuple(r) for r in df.orderBy(df.k.desc_nulls_last(), df.f.asc_nulls_first(), df.n.asc()).collect()]
    assert ordered == want
    assert sorted(r["pos"] for r in got.collect()) == list(range(1, len(rows) + 1))


def test_make_year_report_round_trips_awkward_makes(spark, out_dir):
    """Made-up makes with a comma, a quote and a line break survive the CSV report."""
    from tidemill.plans.reports import accidents_by_make_year
    from tidemill.sources.files import write_csv

    rows = [("Ardent, Motor", 2015), ('Say "Hi"', 2016), ("Two\nLines", 2017), (None, 2018)]
    accidents = spark.createDataFrame(rows, "make string, year int")
    report = accidents_by_make_year(accidents)
    write_csv(report, f"{out_dir}/r", header=True)
    back = spark.read.schema("make_year string, n bigint").option("header", True).option("multiLine", True).csv(
        f"{out_dir}/r")
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, report.collect()), key=str)


def test_vehicle_history_from_csv_records(spark, tmp_path):
    """Made-up incidents with awkward text, a repeated record, an unknown type and equal dates, read from headerless CSV."""
    text = 'said "stop",\r\nthen C:\\ "'
    rows = [
        (3, "A", "V1", None, None, None, "2020-01-02", text), (2, "R", "V1", None, None, None, "2020-01-02", None),
        (1, "I", "V1", "Norvik", "N1", 2015, "2019-05-01", ""), (1, "I", "V1", "Norvik", "N1", 2015, "2019-05-01", ""),
        (4, "x", "v1", None, None, None, "2021-01-01", " kept "),
    ]
    frame = spark.createDataFrame(rows, reports.INCIDENT_RECORD)
    frame.write.options(escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False).csv(str(tmp_path / "records"))
    got = {r.vin: (*r[1:7], [tuple(i) for i in r.history]) for r in reports.run_vehicle_history(spark, str(tmp_path / "records")).collect()}
    assert got == {
        "V1": ("Norvik", "N1", 2015, 1, 1, 1, [("2019-05-01", "I", ""), ("2020-01-02", "R", None), ("2020-01-02", "A", text)]),
        "v1": (None, None, None, 0, 0, 0, [("2021-01-01", "x", " kept ")]),
    }


def test_errors_that_differ_in_numbers_are_one(spark):
    """Made-up log lines: numbers, a line without a time, an impossible date, a path without folders."""
    import datetime as dt

    rows = [
        ("logs/d/t/1/a.log", 1, "[2024-01-02 10:00:00,250] {x.py:1} ERROR - lost row 17 of 20 - again"),
        ("logs/d/t/1/a.log", 2, "[2024-01-01 10:00:00,000] {x.py:1} ERROR - lost row 5 of 6 - again"),
        ("logs/d/t/2/b.log", 1, "[2024-02-30 10:00:00,000] {x.py:1} ERROR - lost row 5 of 6 - again"),
        ("c.log", 1, "state is ERROR"),
    ]
    got = {tuple(r) for r in reports.recurring_errors(spark.createDataFrame(rows, "file_path string, line_no int, value string")).collect()}
    assert got == {
        ("d", "t", "lost row # of # - again", 3, 2, dt.datetime(2024, 1, 1, 10), dt.datetime(2024, 1, 2, 10, 0, 0, 250000)),
        (None, None, "state is ERROR", 1, 1, None, None),
    }
