"""Order payloads: a JSON object of order id to amount, parsed natively with ``VARIANT``.

Only strict JSON counts (RFC 8259: one value, no ``NaN``, single quotes,
trailing commas or empty text).  A key repeated inside one object keeps its
last value, as JSON parsers conventionally do.  Amounts are read as exact
decimals (an exponent form such as ``12.34e1`` is 123.40).
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

AMOUNT_TYPE = "decimal(38,2)"
NUMERIC_TYPES = "^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL\\(.*\\))$"


def enable_last_duplicate_key(spark: SparkSession) -> None:
    """Let a repeated key inside one JSON object keep its last value instead of failing the parse."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    spark.conf.set("spark.sql.mapKeyDedupPolicy", "LAST_WIN")


def parse_payload(payload: Column) -> Column:
    """The payload as a ``VARIANT``, or null when it is not one strict JSON value.

    ``try_parse_json`` stops after the first value and ignores what follows, so
    the payload is parsed inside brackets: it is one value if it can stand alone
    both in an array and as a field of an object.
    """
    items = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), payload, F.lit("]"))), "$", "array<variant>")
    # Filtering a list of the one array names it once, so the payload is not parsed again for each use.
    single = F.get(F.filter(F.array(items), lambda a: F.size(a) == 1), F.lit(0))
    return F.when(stands_as_field(payload), F.get(single, F.lit(0)))


def stands_as_field(payload: Column) -> Column:
    """Whether the payload can be the value of a field of a JSON object."""
    return F.try_parse_json(F.concat(F.lit('{"v":'), payload, F.lit("}"))).isNotNull()


def payload_entries(parsed: Column) -> Column:
    """The top-level object as ``map<string, variant>``; null for anything but an object."""
    return F.try_variant_get(parsed, "$", "map<string,variant>")


def payload_reason(payload: Column, parsed: Column | None = None) -> Column:
    """Why a payload cannot be totalled: null, not_json, not_object or non_numeric_value; null when valid.

    ``parsed`` is the payload already parsed with ``parse_payload``, when the
    caller holds it, so the text is parsed once.
    """
    parsed = parse_payload(payload) if parsed is None else parsed
    entries = payload_entries(parsed)
    all_numbers = F.forall(F.map_values(entries),
                           lambda v: F.schema_of_variant(v).rlike(NUMERIC_TYPES))
    return (F.when(payload.isNull(), F.lit("null"))
            .when(parsed.isNull(), F.lit("not_json"))
            .when(entries.isNull(), F.lit("not_object"))
            .when(~all_numbers, F.lit("non_numeric_value")))


def order_amounts(payload: Column, parsed: Column | None = None) -> Column:
    """``map<string, decimal(38,2)>`` of order id to amount for a valid payload; null for amounts that do not fit.

    A ``VARIANT`` holds exponent forms as doubles, so amounts are read from the
    text.  That gives nothing when any value is no fitting number, also one that
    a later value of the same order overrules; then the parsed values are used.
    Building the map anew leaves the last value of a repeated key.
    """
    exact = F.map_from_entries(F.map_entries(F.from_json(payload, f"map<string,{AMOUNT_TYPE}>")))
    entries = payload_entries(parse_payload(payload) if parsed is None else parsed)
    return F.coalesce(exact, F.transform_values(entries, lambda _, v: F.try_variant_get(v, "$", AMOUNT_TYPE)))


def map_total(amounts: Column) -> Column:
    """Sum of the map's values; an empty map gives 0, a sum or value that does not fit null."""
    return F.aggregate(F.map_values(amounts), F.lit(0).cast(AMOUNT_TYPE),
                       lambda total, x: F.try_add(total, x).cast(AMOUNT_TYPE))
