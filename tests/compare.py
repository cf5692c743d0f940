"""Compare a Spark result with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb


def duck_rows(sf_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(sf_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return "nan" if math.isnan(v) else _Approx(v)
    if isinstance(v, decimal.Decimal):
        return v.normalize()
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


class _Approx(float):
    """A float that groups with, and equals, floats within a relative 1e-9."""

    def __eq__(self, other):
        return isinstance(other, float) and math.isclose(self, other, rel_tol=1e-9, abs_tol=1e-9)

    def __hash__(self):
        return 0


def _key(row):
    return tuple("~" if isinstance(x, _Approx) else x for x in row)


def _match(got: list[tuple], expected: list[tuple]) -> tuple[list, list]:
    """Pair rows exactly on their non-float values and approximately on floats."""
    buckets: dict = {}
    for r in expected:
        buckets.setdefault(_key(r), []).append(r)
    extra = []
    for r in got:
        cands = buckets.get(_key(r), [])
        for i, c in enumerate(cands):
            if all(a == b for a, b in zip(r, c)):
                cands.pop(i)
                break
        else:
            extra.append(r)
    missing = [r for rs in buckets.values() for r in rs]
    return missing, extra


def assert_same_rows(df, sf_dir: str, sql: str) -> int:
    """Multiset equality of ``df`` and the SQL result, column by column in ``df``'s order."""
    cols, expected = duck_rows(sf_dir, sql)
    idx = [cols.index(c) for c in df.columns]
    expected = [tuple(_norm(r[i]) for i in idx) for r in expected]
    got = [tuple(_norm(x) for x in r) for r in df.collect()]
    missing, extra = _match(got, expected)
    if missing or extra:
        raise AssertionError(
            f"{len(got)} rows vs {len(expected)} expected\nmissing: {missing[:5]}\nextra: {extra[:5]}"
        )
    return len(got)
