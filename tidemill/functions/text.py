"""Small text predicates and builders."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def has_token(c: Column | str, token: str, sep: str = " ") -> Column:
    """True when splitting on ``sep`` gives a piece exactly equal to ``token``."""
    c = F.col(c) if isinstance(c, str) else c
    return F.array_contains(F.split(c, _regex_quote(sep), -1), token)


def is_alpha(c: Column | str) -> Column:
    """Non-empty and made only of Unicode letters; null input gives false."""
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(c.rlike(r"^\p{L}+\z"), F.lit(False))


def make_key(sep: str, *cols: Column | str) -> Column:
    """Composite label such as ``make-year``; null when any part is null."""
    parts = [F.col(c) if isinstance(c, str) else c for c in cols]
    out = parts[0].cast("string")
    for p in parts[1:]:
        out = F.concat(out, F.lit(sep), p.cast("string"))
    return out


def _regex_quote(s: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() else ch for ch in s)
