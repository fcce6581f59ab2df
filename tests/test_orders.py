"""Order payload parsing and totals against Python's strict JSON parser."""

from __future__ import annotations

import datetime as dt
import json
import os
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from ledgerline.functions.json_orders import enable_last_duplicate_key, map_total, order_amounts, payload_reason


def _reject_constant(name):
    raise ValueError(f"not strict JSON: {name}")


def expected(payload):
    """(reason, {order: amount}) with the rules written out in plain Python."""
    if payload is None:
        return "null", None
    try:
        value = json.loads(payload, parse_float=Decimal, parse_int=Decimal, parse_constant=_reject_constant)
    except (ValueError, json.JSONDecodeError):
        return "not_json", None
    if not isinstance(value, dict):
        return "not_object", None
    if not all(isinstance(v, Decimal) for v in value.values()):
        return "non_numeric_value", None
    return None, {k: v.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP) for k, v in value.items()}


def test_edge_payloads(spark):
    enable_last_duplicate_key(spark)
    # Made-up payloads, several deliberately malformed.
    cases = ['{"1001": 301.27, "1002": 433.21, "1003": 502.22}', "{}", '{"a":1,"a":2}', "{x", None,
             "[1, 2]", "null", '{"a": "3"}', "{'a': 1}", '{"a": NaN}', '{"a": 1,}', "", '{"a": 12.34e1}',
             '{\n "a": -5.500\n}', '{"a":1} trailing', '{"a":1},', '{"a":1}{"b":2}', '1], [2', '{"a":1}  \n',
             '{"a": 1234567890123456.78e0}', '{"a": 1, "a": 123456789012345678.9e-1}']
    df = spark.createDataFrame([(c,) for c in cases], "p string")
    got = df.select(payload_reason(F.col("p")).alias("r"), map_total(order_amounts(F.col("p"))).alias("t")).collect()
    for case, row in zip(cases, got):
        reason, amounts = expected(case)
        assert row.r == reason, case
        if reason is None:
            assert row.t == sum(amounts.values(), Decimal("0")), case
    assert got[0].t == Decimal("1236.70")
    assert got[1].t == Decimal("0") and got[2].t == Decimal("2")


def _stored_batches(sf_dir, spark):
    rows = spark.read.parquet(os.path.join(sf_dir, "order_batches.parquet")).collect()
    return {r.batch_id: (r.run_date, r.payload) for r in rows}
