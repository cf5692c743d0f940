"""Column expressions shared by the jobs.

Everything here returns a ``pyspark.sql.Column`` built from Spark's own
functions, so it stays inside whole-stage code generation.
"""

from tidemill.functions.parse import (
    empty_to_null,
    json_text_fields,
    missing_json_keys,
    strict_decimal,
    strict_int,
    strip_bom,
)
from tidemill.functions.text import has_token, is_alpha, make_key

__all__ = [
    "empty_to_null",
    "json_text_fields",
    "missing_json_keys",
    "strict_decimal",
    "strict_int",
    "strip_bom",
    "has_token",
    "is_alpha",
    "make_key",
]
