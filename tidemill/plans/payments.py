"""Jobs over the payments topic: routing, and the rings of accounts behind flagged payments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.operators.groups import connected_groups
from tidemill.session import run_dir
from tidemill.sources.files import read_table
from tidemill.streaming.payments import payment_parties, route_payments
from tidemill.streaming.sinks import run_available, write_batch_table, write_topic
from tidemill.streaming.sources import stream_table


def routing_stream(stream: DataFrame, out_dir: str, servers: str | None = None) -> None:
    """Publish each message to the topic named by its route; the routed rows are
    also kept per batch in ``<out_dir>/routed`` for audit."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        write_topic(batch.select("value", "route"), batch_id, servers=servers, topic_col="route",
                    folder=f"{out_dir}/topics")
        write_batch_table(batch, f"{out_dir}/routed", batch_id)
        batch.unpersist()

    run_available(route_payments(stream), handle, f"{out_dir}/_checkpoint")


def run_payment_routing(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    out = out_dir or run_dir(spark, "payment_routing")
    routing_stream(stream_table(spark, root, "payment_msgs.parquet"), out)
    return spark.read.parquet(f"{out}/routed").select("msg_offset", "route", "value")


def fraud_rings(messages: DataFrame) -> DataFrame:
    """The groups of accounts that payments flagged as fraud tie together, directly or through others.

    One row per account of such a payment; a ring is named by its smallest account.
    """
    flagged = route_payments(messages).where(F.col("route") == "fraud")
    rings = connected_groups(payment_parties(flagged), "account", "ring")
    sizes = rings.groupBy("ring").agg(F.count(F.lit(1)).alias("ring_accounts"))
    return rings.join(sizes, "ring").select("account", "ring", "ring_accounts")


def run_fraud_rings(spark: SparkSession, root: str) -> DataFrame:
    return fraud_rings(read_table(spark, root, "payment_msgs"))


# ---------------------------------------------------------------- the same questions in SQL (DuckDB)

PAYMENT_ROUTING_SQL = """
SELECT msg_offset,
       CASE WHEN json_type(j) <> 'OBJECT'
              OR coalesce(json_type(j, '$.amount'), 'NULL') NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'invalid'
            WHEN TRY_CAST(json_extract(j, '$.amount') AS DOUBLE) >= 900 THEN 'fraud'
            ELSE 'legit' END AS route,
       value
FROM (SELECT *, CASE WHEN json_valid(value) THEN value ELSE 'null' END AS j FROM payment_msgs)
"""

FRAUD_RINGS_SQL = """
WITH RECURSIVE fraud AS (
  SELECT json_extract_string(value, '$.source') AS a, json_extract_string(value, '$.target') AS b
  FROM (""" + PAYMENT_ROUTING_SQL + """)
  WHERE route = 'fraud' AND json_type(value, '$.source') = 'VARCHAR' AND json_type(value, '$.target') = 'VARCHAR'),
links AS (SELECT a, b FROM fraud UNION SELECT b, a FROM fraud UNION SELECT a, a FROM fraud UNION SELECT b, b FROM fraud),
reach AS (SELECT a, b FROM links UNION SELECT r.a, l.b FROM reach r JOIN links l ON l.a = r.b)
SELECT a AS account, min(b) AS ring, count(*) AS ring_accounts FROM reach GROUP BY a
"""
