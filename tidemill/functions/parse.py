"""Parsing of untrusted text: read everything as text, validate, then cast.

ANSI mode is on, so a plain ``cast`` of bad text raises; these helpers use
regular expressions and ``try_cast`` and give null instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_INT_TEXT = r"^[+-]?[0-9]+\z"
MAX_EPOCH_SECONDS = (2**63 - 1) // 1_000_000  # timestamps are 64-bit microseconds


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_bom(c: Column | str) -> Column:
    """Drop one leading byte-order mark."""
    return F.regexp_replace(_col(c), r"^\uFEFF", "")


def empty_to_null(c: Column | str) -> Column:
    """Empty text becomes null; anything else is kept as is."""
    return F.nullif(_col(c), F.lit(""))


def strict_int(c: Column | str, type_name: str = "int") -> Column:
    """Integer text (optional sign, digits only) to an integer; else null.

    Unlike a cast, surrounding blanks and a fractional part are rejected,
    and values that overflow the type give null.
    """
    c = _col(c)
    return F.when(c.rlike(_INT_TEXT), c.try_cast(type_name))


def strict_decimal(c: Column | str, precision: int, scale: int, max_abs: int | None = None) -> Column:
    """Decimal text with at most ``scale`` fraction digits to ``decimal(precision, scale)``.

    Text with more fraction digits, or at or above ``max_abs`` in absolute
    value, gives null rather than being rounded or overflowing.
    """
    c = _col(c)
    shape = rf"^[+-]?([0-9]+(\.[0-9]{{0,{scale}}})?|\.[0-9]{{1,{scale}}})\z"
    wide = c.try_cast(T.DecimalType(min(38, precision + 10), scale))
    ok = c.rlike(shape) & wide.isNotNull()
    if max_abs is not None:
        ok = ok & (F.abs(wide) < F.lit(max_abs))
    return F.when(ok, c.try_cast(T.DecimalType(precision, scale)))


def epoch_timestamp(c: Column | str) -> Column:
    """Integer epoch seconds as text to a timestamp; anything else, or a time no timestamp can hold, gives null."""
    seconds = strict_int(c, "long")
    return F.timestamp_seconds(F.when(seconds.between(-MAX_EPOCH_SECONDS, MAX_EPOCH_SECONDS), seconds))


def json_object(c: Column | str) -> Column:
    """The text if it is exactly one JSON object, else null.

    Parsed as the only element of an array: Spark's parser stops after the first
    value, and would accept an object that other text follows.
    """
    c = _col(c)
    only = F.from_json(F.concat(F.lit("["), c, F.lit("]")), "array<map<string,string>>", {"allowSingleQuotes": "false"})
    return F.when((F.size(only) == 1) & only[0].isNotNull(), c)


def json_text_fields(c: Column | str, fields: Sequence[str]) -> Column:
    """Decode a JSON object into a struct of text fields.

    A number becomes its text (``0`` gives ``'0'``); an absent key, or text
    that is not a JSON object, gives null fields.
    """
    schema = T.StructType([T.StructField(f, T.StringType()) for f in fields])
    return F.from_json(json_object(c), schema)


def missing_json_keys(c: Column | str, fields: Sequence[str]) -> Column:
    """The declared keys absent from a JSON object, in declared order.

    All of them when the text is not a JSON object. A key present with a
    null value is not missing.
    """
    keys = F.json_object_keys(json_object(c))
    declared = F.array(*[F.lit(f) for f in fields])
    return F.when(keys.isNull(), declared).otherwise(F.array_except(declared, keys))
