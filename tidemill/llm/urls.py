"""Allow and block rules for urls, found in a trie of host labels and path segments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemill.llm.common import lower_ascii, map_rows
from tidemill.sources import read_table

RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)
MOST_RULES = 1_000_000


class Trie:
    """Rules by reversed host label, then by path segment; the last, open piece of a path is kept at its node."""

    def __init__(self, rules: list[tuple[str, str, str]]):
        self.hosts: dict = {}
        for verdict, host, path in rules:
            node = self.hosts
            for label in reversed(host.split(".")):
                node = node.setdefault(label, {})
            node = node.setdefault("", {})  # no label of a rule is empty
            *segments, start = path.split("/")
            for segment in segments:
                node = node.setdefault(segment + "/", {})
            known = node.setdefault(None, {})
            if known.get(start, ("allow",))[0] == "allow":
                known[start] = (verdict, host + path)

    def find(self, host: str, path: str) -> tuple[str, str] | None:
        """Verdict and text of the longest rule for this host or a parent of it whose path begins the url's path."""
        best = None
        segments = path.split("/")
        node = self.hosts
        for label in reversed(host.split(".")):
            node = node.get(label) if label else None
            if node is None:
                break
            below = node.get("")
            for segment in segments:
                if below is None:
                    break
                for start, rule in below.get(None, {}).items():
                    if segment.startswith(start) and (best is None or len(rule[1]) > len(best[1])):
                        best = rule
                below = below.get(segment + "/")
        return best


def judge_urls(
    pages: DataFrame, rules=RULES, default: str = "allow", id_col: str = "page_id", url_col: str = "url"
) -> DataFrame:
    """The id, ``host``, ``path``, ``rule`` and ``verdict`` of every row of ``pages``.

    A rule (verdict, host, path) holds for its host and all subdomains where the
    url's path begins with the rule's. The longest rule wins; of equal ones, block.
    Without a rule ``rule`` is null and ``verdict`` is ``default``. A null url, or one
    without ``://``, has an empty host and path. The trie goes to every task, so there
    may be at most ``MOST_RULES`` rules.
    """
    rules = list(rules)
    if len(rules) > MOST_RULES:
        raise ValueError(f"{len(rules)} rules; at most {MOST_RULES} can be sent to every task")
    trie = Trie(rules)
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    url = F.coalesce(F.col(url_col), F.lit(""))
    host, path = lower_ascii(F.regexp_extract(url, parts, 1)), F.regexp_extract(url, parts, 2)
    split = pages.select(F.struct(F.col(id_col).alias("id"), host.alias("host"), path.alias("path")).alias("page"))
    split = split.select("page", "page.host", "page.path")

    def make():
        def row(host: str, path: str) -> tuple[str | None, str]:
            verdict, rule = trie.find(host, path) or (default, None)
            return rule, verdict

        return row

    judged = map_rows(split, ["page", "host", "path"], [("rule", T.StringType()), ("verdict", T.StringType())], make)
    return judged.select(F.col("page.id").alias(id_col), "page.host", "page.path", "rule", "verdict")


def run_url_rules(spark: SparkSession, root: str) -> DataFrame:
    """The verdict on every url of ``pages``."""
    return judge_urls(read_table(spark, root, "pages"))
