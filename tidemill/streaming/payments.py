"""Payment routing: each payment message goes to the fraud, legit or invalid topic."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemill.functions.parse import json_object

FRAUD_THRESHOLD = 900  # amounts at or above this are routed to fraud
ROUTES = ("fraud", "legit", "invalid")


def payment_route(value: Column, threshold: float = FRAUD_THRESHOLD) -> Column:
    """``invalid`` unless the value is a JSON object whose ``amount`` is a JSON number
    (a quoted amount is invalid); then ``fraud`` at or above ``threshold``, else ``legit``."""
    amount = F.variant_get(F.try_parse_json(json_object(value)), "$.amount", "variant")
    kind = F.schema_of_variant(amount)
    numeric = kind.rlike(r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)\z")
    exact = F.try_variant_get(amount, "$", "decimal(38,6)")
    approx = F.try_variant_get(amount, "$", "double")
    over = F.coalesce(exact >= F.lit(threshold), approx >= F.lit(float(threshold)))
    return F.when(~F.coalesce(numeric, F.lit(False)), "invalid").when(over, "fraud").otherwise("legit")


def route_payments(messages: DataFrame, threshold: float = FRAUD_THRESHOLD) -> DataFrame:
    """``msg_offset, route, value``; the payload is passed on unchanged."""
    return messages.select("msg_offset", payment_route(F.col("value"), threshold).alias("route"), "value")


def payment_parties(messages: DataFrame) -> DataFrame:
    """The payments whose ``source`` and ``target`` are both JSON strings, with the two as exact text."""
    payment = F.try_parse_json(json_object(F.col("value")))
    sides = messages.select(*[F.variant_get(payment, f"$.{side}", "variant").alias(side) for side in ("source", "target")])
    both = (F.schema_of_variant("source") == "STRING") & (F.schema_of_variant("target") == "STRING")
    return sides.where(both).select(*[F.variant_get(side, "$", "string").alias(side) for side in ("source", "target")])
