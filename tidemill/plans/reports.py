"""Relational reports: vehicle accidents, answers per month, ticket sales and
task-log errors."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemill.functions.text import has_token, make_key
from tidemill.operators.chunked import join_equal
from tidemill.operators.ordered import number_rows
from tidemill.session import run_dir
from tidemill.sources.files import read_table, write_csv

ERROR_TOKEN = "ERROR"
POPULAR_YEAR = 2024
POPULAR_MONTHS = (9, 10)
POPULAR_K = 3


# ---------------------------------------------------------------- vehicle accidents

def accident_vehicle_rows(incidents: DataFrame) -> DataFrame:
    """One row per accident, with make and year taken from its vehicle's rows.

    Make and year are the greatest non-null values of all rows with the same VIN,
    in practice the sale row's. They are gathered to one row per VIN first, so a
    VIN with very many rows is never held by one task.
    """
    vehicles = incidents.groupBy("vin").agg(F.max("make").alias("make"), F.max("year").alias("year"))
    accidents = incidents.where(F.col("incident_type") == "A").select("incident_id", "vin")
    return join_equal(accidents, vehicles, ["vin"])


def accidents_by_make_year(accidents: DataFrame) -> DataFrame:
    """Accident count per ``make-year`` label; accidents lacking either form one null label."""
    label = make_key("-", "make", "year")
    return accidents.groupBy(label.alias("make_year")).agg(F.count(F.lit(1)).alias("n"))


def run_accident_vehicle_rows(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    out = out_dir or run_dir(spark, "accident_vehicle_rows")
    accident_vehicle_rows(read_table(spark, root, "incidents")).write.mode("errorifexists").parquet(f"{out}/accidents")
    return spark.read.parquet(f"{out}/accidents")


def run_accidents_by_make_year(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Stage 1 writes the per-accident rows; stage 2 writes the report as CSV."""
    out = out_dir or run_dir(spark, "accidents_by_make_year")
    accidents = run_accident_vehicle_rows(spark, root, out)
    report = accidents_by_make_year(accidents)
    write_csv(report, f"{out}/report", header=True)
    # Quoted values may hold line breaks, so the report is read back in multi-line mode.
    return spark.read.schema("make_year string, n bigint").option("header", True).option("multiLine", True).csv(
        f"{out}/report")


INCIDENT_RECORD = (
    "incident_id bigint, incident_type string, vin string, make string, model string, year int, incident_date string, description string"
)


def read_incident_records(spark: SparkSession, path: str) -> DataFrame:
    """Incidents delivered as headerless CSV records, every text exactly as sent.

    Quotes inside a value are doubled, quoted values may hold line breaks, and nothing
    between two commas is null while two quotes are an empty text. Spark would read both as null if
    its null marker were the empty text, so the marker is a character that no value holds.
    """
    exact = {"escape": '"', "multiLine": True, "lineSep": "\n", "nullValue": "\0"}
    return spark.read.schema(INCIDENT_RECORD).options(**exact).csv(path)


def vehicle_history(incidents: DataFrame) -> DataFrame:
    """One row per vehicle: make, model and year, how often it was sold, damaged and repaired, and its incidents in order.

    Copies of an incident collapse in each task, before the one shuffle by VIN. The
    counts come from the collected history, so each incident is held once.
    """
    incident = F.struct("incident_date", "incident_id", "incident_type", "description")
    vehicles = incidents.groupBy("vin").agg(
        *[F.max(c).alias(c) for c in ("make", "model", "year")], F.sort_array(F.collect_set(incident)).alias("_incidents")
    )

    def count(kind: str) -> Column:
        return F.size(F.filter("_incidents", lambda i: i["incident_type"] == kind)).cast("long")

    entry = lambda i: F.struct(*[i[c].alias(c) for c in ("incident_date", "incident_type", "description")])
    return vehicles.select(
        "vin", "make", "model", "year", count("I").alias("sales"), count("A").alias("accidents"), count("R").alias("repairs"),
        F.transform("_incidents", entry).alias("history"),
    )


def run_vehicle_history(spark: SparkSession, path: str) -> DataFrame:
    """The history report from a file or folder of headerless CSV incident records."""
    return vehicle_history(read_incident_records(spark, path))


# ---------------------------------------------------------------- answers per month

def answers_per_month(posts: DataFrame) -> DataFrame:
    """Answers per question and calendar month (years merged), with the question's date and title.

    Answers are aggregated before the join, so the join sees one row per
    question and month; Spark broadcasts the smaller side only when its size
    estimate allows.
    """
    answers = posts.where(F.col("post_type") == "answer").where(F.col("parent_id").isNotNull())
    counts = answers.groupBy(F.col("parent_id").alias("question_id"), F.month("creation_date").alias("month")).agg(
        F.count(F.lit(1)).alias("cnt")
    )
    questions = posts.where(F.col("post_type") == "question").select(
        F.col("post_id").alias("question_id"), "creation_date", "title"
    )
    return counts.join(questions, "question_id").select("question_id", "creation_date", "title", "month", "cnt")


def run_answers_per_month(spark: SparkSession, root: str) -> DataFrame:
    return answers_per_month(read_table(spark, root, "posts"))


# ---------------------------------------------------------------- ticket sales

# Declared column types of the sales table; money keeps its cents.
SALES_TYPES = [
    ("ticket_id", "bigint"), ("trans_date", "date"), ("event_id", "bigint"), ("event_name", "string"),
    ("event_date", "date"), ("event_type", "string"), ("event_city", "string"), ("customer_id", "bigint"),
    ("price", "decimal(10,2)"), ("num_tickets", "int"),
]
SALES_COLUMNS = [c for c, _ in SALES_TYPES]


def load_sales(spark: SparkSession, sales: DataFrame, path: str) -> int:
    """Write the typed sales table; return the number of rows loaded, counted while writing."""
    from pyspark.sql import Observation

    typed = sales.select(*[F.col(c).cast(t).alias(c) for c, t in SALES_TYPES])
    obs = Observation("sales_load")
    typed.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists").parquet(path)
    return int(obs.get["rows"])


def run_ticket_sales_load(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    out = out_dir or run_dir(spark, "ticket_sales_load")
    loaded = load_sales(spark, read_table(spark, root, "ticket_sales"), f"{out}/sales")
    spark.createDataFrame([(loaded,)], "rows_loaded long").write.mode("errorifexists").parquet(f"{out}/load_report")
    return spark.read.parquet(f"{out}/sales").select(*SALES_COLUMNS)


def popular_events(sales: DataFrame, year: int = POPULAR_YEAR, months: tuple[int, ...] = POPULAR_MONTHS,
                   k: int = POPULAR_K) -> DataFrame:
    """Names of the ``k`` events with the most tickets among events held in ``months`` of ``year``."""
    held = sales.where((F.year("event_date") == year) & F.month("event_date").isin(*months))
    totals = held.groupBy("event_name").agg(F.coalesce(F.sum("num_tickets"), F.lit(0)).alias("tickets"))
    top = totals.orderBy(F.col("tickets").desc(), F.col("event_name").asc()).limit(k)
    # At most k rows remain, so numbering them needs no partitioning.
    w = Window.orderBy(F.col("tickets").desc(), F.col("event_name").asc())
    return top.select(F.row_number().over(w).alias("rank"), "event_name")


def run_popular_events(spark: SparkSession, root: str) -> DataFrame:
    return popular_events(read_table(spark, root, "ticket_sales"))


# ---------------------------------------------------------------- task-log errors

def error_lines(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Lines holding the token ``ERROR`` (split on single spaces, case-sensitive)."""
    return lines.where(has_token(F.col(value_col), ERROR_TOKEN))


def error_line_count(lines: DataFrame) -> DataFrame:
    return lines.agg(F.count_if(has_token(F.col("value"), ERROR_TOKEN)).alias("n"))


def error_messages(lines: DataFrame) -> DataFrame:
    """Error lines cut before the first single quote (minus the two characters
    before it), numbered newest first by the text before the first ``]``."""
    v = F.col("value")
    before_quote = F.substring_index(v, "'", 1)
    cut = F.expr("substring(substring_index(value, '''', 1), 1, greatest(length(substring_index(value, '''', 1)) - 2, 0))")
    message = F.when(v.contains("'"), cut).otherwise(v)
    del before_quote
    errs = error_lines(lines).select("file_path", "line_no", message.alias("message"))
    keyed = errs.withColumn("_sort", F.substring_index(F.col("message"), "]", 1))
    numbered = number_rows(keyed, [("_sort", True), ("file_path", False), ("line_no", False)], "position")
    return numbered.select("position", "file_path", "line_no", "message")


def recurring_errors(lines: DataFrame) -> DataFrame:
    """Errors that differ only in numbers, counted per task, with the files they occur in and when they were first and last seen.

    The message is the text after the first `` - `` with every run of digits as ``#``. Lines
    without a valid time at their start count, but say nothing about when.
    """
    v, part = F.col("value"), F.split("file_path", "/")
    text = F.when(v.contains(" - "), F.expr("substring(value, locate(' - ', value) + 3)")).otherwise(v)
    stamp = F.regexp_extract(v, r"^\[([0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2},[0-9]{3})\]", 1)
    errors = error_lines(lines).select(
        F.get(part, F.lit(1)).alias("dag"), F.get(part, F.lit(2)).alias("task"), F.regexp_replace(text, "[0-9]+", "#").alias("message"),
        "file_path", F.translate(stamp, ",", ".").try_cast("timestamp_ntz").alias("seen"),
    )
    per_file = errors.groupBy("dag", "task", "message", "file_path").agg(
        F.count(F.lit(1)).alias("lines"), F.min("seen").alias("first_seen"), F.max("seen").alias("last_seen")
    )
    return per_file.groupBy("dag", "task", "message").agg(
        F.sum("lines").alias("lines"), F.count("file_path").alias("files"),
        F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"),
    )


def run_recurring_errors(spark: SparkSession, root: str) -> DataFrame:
    return recurring_errors(read_table(spark, root, "task_log_lines"))


def run_error_line_count(spark: SparkSession, root: str) -> DataFrame:
    return error_line_count(read_table(spark, root, "task_log_lines"))


def run_error_messages(spark: SparkSession, root: str) -> DataFrame:
    return error_messages(read_table(spark, root, "task_log_lines"))


# ---------------------------------------------------------------- the same questions in SQL (DuckDB)

ACCIDENT_VEHICLE_ROWS_SQL = """
SELECT i.incident_id, i.vin, v.make, v.year
FROM incidents i
LEFT JOIN (SELECT vin, max(make) AS make, max(year) AS year FROM incidents GROUP BY vin) v ON v.vin = i.vin
WHERE i.incident_type = 'A'
"""

ACCIDENTS_BY_MAKE_YEAR_SQL = """
SELECT make || '-' || CAST(year AS VARCHAR) AS make_year, count(*) AS n
FROM (""" + ACCIDENT_VEHICLE_ROWS_SQL + """) GROUP BY 1
"""

VEHICLE_HISTORY_SQL = """
SELECT vin, max(make) AS make, max(model) AS model, max(year) AS year,
       count(*) FILTER (WHERE incident_type = 'I') AS sales, count(*) FILTER (WHERE incident_type = 'A') AS accidents,
       count(*) FILTER (WHERE incident_type = 'R') AS repairs,
       list(row(incident_date, incident_type, description) ORDER BY incident_date, incident_id) AS history
FROM (SELECT DISTINCT * FROM incidents) GROUP BY vin
"""

ANSWERS_PER_MONTH_SQL = """
SELECT q.post_id AS question_id, q.creation_date, q.title, a.month, a.cnt
FROM (SELECT parent_id, CAST(month(creation_date) AS INTEGER) AS month, count(*) AS cnt
      FROM posts WHERE post_type = 'answer' AND parent_id IS NOT NULL GROUP BY ALL) a
JOIN posts q ON q.post_id = a.parent_id AND q.post_type = 'question'
"""

TICKET_SALES_LOAD_SQL = """
SELECT ticket_id, trans_date, event_id, event_name, event_date, event_type, event_city, customer_id,
       CAST(price AS DECIMAL(10,2)) AS price, CAST(num_tickets AS INTEGER) AS num_tickets
FROM ticket_sales
"""

POPULAR_EVENTS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY tickets DESC, event_name) AS INTEGER) AS rank, event_name
FROM (SELECT event_name, coalesce(sum(num_tickets), 0) AS tickets FROM ticket_sales
      WHERE year(event_date) = 2024 AND month(event_date) IN (9, 10) GROUP BY event_name)
ORDER BY tickets DESC, event_name LIMIT 3
"""

ERROR_LINE_COUNT_SQL = "SELECT count(*) AS n FROM task_log_lines WHERE list_contains(string_split(value, ' '), 'ERROR')"

ERROR_MESSAGES_SQL = """
WITH e AS (
  SELECT file_path, line_no,
         CASE WHEN contains(value, '''') THEN
              substr(split_part(value, '''', 1), 1, greatest(length(split_part(value, '''', 1)) - 2, 0))
         ELSE value END AS message
  FROM task_log_lines WHERE list_contains(string_split(value, ' '), 'ERROR'))
SELECT row_number() OVER (ORDER BY split_part(message, ']', 1) DESC, file_path, line_no) AS position,
       file_path, line_no, message
FROM e
"""

RECURRING_ERRORS_SQL = r"""
SELECT string_split(file_path, '/')[2] AS dag, string_split(file_path, '/')[3] AS task,
       regexp_replace(CASE WHEN contains(value, ' - ') THEN substr(value, strpos(value, ' - ') + 3) ELSE value END, '[0-9]+', '#', 'g') AS message,
       count(*) AS lines, count(DISTINCT file_path) AS files, min(seen) AS first_seen, max(seen) AS last_seen
FROM (SELECT *, TRY_CAST(replace(NULLIF(regexp_extract(
                value, '^\[([0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2},[0-9]{3})\]', 1), ''), ',', '.') AS TIMESTAMP) AS seen
      FROM task_log_lines)
WHERE list_contains(string_split(value, ' '), 'ERROR') GROUP BY ALL
"""
