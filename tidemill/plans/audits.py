"""Key audits over the raw tables: duplicate or null primary keys, and
foreign keys without a parent row."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.operators.quality import check_references, check_unique
from tidemill.sources.files import read_table

# Declared primary keys: (table, key column).
DECLARED_KEYS = [
    ("incidents", "incident_id"),
    ("ticket_sales", "ticket_id"),
    ("ledger_events", "seq"),
    ("ledger_accounts", "account"),
]


def check_unique_keys(tables: dict[str, DataFrame]) -> DataFrame:
    parts = [check_unique(tables[t], t, k) for t, k in DECLARED_KEYS]
    return reduce(DataFrame.unionByName, parts)


def check_foreign_keys(events: DataFrame, accounts: DataFrame, posts: DataFrame) -> DataFrame:
    answers = posts.where(F.col("post_type") == "answer")
    return check_references(
        events, accounts, "ledger_events.account->ledger_accounts.account", "account", "account"
    ).unionByName(check_references(answers, posts, "posts.parent_id->posts.post_id", "parent_id", "post_id"))


def run_check_unique_keys(spark: SparkSession, root: str) -> DataFrame:
    return check_unique_keys({t: read_table(spark, root, t) for t, _ in DECLARED_KEYS})


def run_check_references(spark: SparkSession, root: str) -> DataFrame:
    return check_foreign_keys(
        read_table(spark, root, "ledger_events"), read_table(spark, root, "ledger_accounts"), read_table(spark, root, "posts")
    )


# ---------------------------------------------------------------- the same questions in SQL (DuckDB)

CHECK_UNIQUE_KEYS_SQL = """
SELECT 'incidents' AS table_name, CAST(incident_id AS VARCHAR) AS key_value, count(*) AS n FROM incidents
  GROUP BY incident_id HAVING count(*) >= 2 OR incident_id IS NULL
UNION ALL SELECT 'ticket_sales', CAST(ticket_id AS VARCHAR), count(*) FROM ticket_sales
  GROUP BY ticket_id HAVING count(*) >= 2 OR ticket_id IS NULL
UNION ALL SELECT 'ledger_events', CAST(seq AS VARCHAR), count(*) FROM ledger_events
  GROUP BY seq HAVING count(*) >= 2 OR seq IS NULL
UNION ALL SELECT 'ledger_accounts', account, count(*) FROM ledger_accounts
  GROUP BY account HAVING count(*) >= 2 OR account IS NULL
"""

CHECK_REFERENCES_SQL = """
SELECT 'ledger_events.account->ledger_accounts.account' AS relation, e.account AS value, count(*) AS n
FROM ledger_events e WHERE e.account IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM ledger_accounts a WHERE a.account = e.account) GROUP BY e.account
UNION ALL
SELECT 'posts.parent_id->posts.post_id', CAST(c.parent_id AS VARCHAR), count(*)
FROM posts c WHERE c.post_type = 'answer' AND c.parent_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM posts p WHERE p.post_id = c.parent_id) GROUP BY c.parent_id
"""
