"""Decoding of the JSON order log into typed orders, with a quarantine.

Each record is classified exactly once: it either decodes into an order or
gets a ``reject_reason`` naming the first rule it fails. Valid and rejected
rows together cover every log position, so nothing is lost silently and
processing never stops on a bad record.

Rules: the value is UTF-8 text of one JSON object; ``orderId`` and
``customerId`` are strings; ``quantity`` is a JSON integer in int range;
``price`` is a JSON number, or a string holding one, exact in
``decimal(24,6)``. ``eventType`` and ``status`` are strings defaulting to
``ORDER_CREATED`` and ``PENDING``; ``timestamp`` is text
``yyyy-MM-dd'T'HH:mm:ss`` defaulting to the processing time. An explicit null
or a value of another type rejects; unknown fields are ignored; strings are
kept exactly as sent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions import json_fields as J
from orderlens.functions.times import now_wall_time
from orderlens.schemas import DEFAULT_EVENT_TYPE, DEFAULT_STATUS, ORDER_EVENT_COLUMNS

ORDER_FIELDS = ["orderId", "customerId", "quantity", "price", "eventType", "status", "timestamp"]
# Fields whose text the validity rules read; the others are output values only.
_RULE_FIELDS = ["quantity", "price", "timestamp"]


def classify_json_orders(log: DataFrame, now=None, keep_value: bool = True) -> DataFrame:
    """Every log row with its decoded order fields and a ``reject_reason``.

    ``reject_reason`` is null for valid orders. Log columns are kept, with the
    key as text and the log time as ``record_ts``; ``value`` is kept for
    rejected rows only (when ``keep_value``). No deduplication here.
    """
    base = log.select(
        "topic",
        "partition",
        "offset",
        F.col("key").cast("string").alias("key"),
        F.col("timestamp").alias("record_ts"),
        "value",
    )
    f = {name: J.JsonField(name, eager=name in _RULE_FIELDS) for name in ORDER_FIELDS}
    parsed = J.parse_documents(base, "value", ORDER_FIELDS, eager=_RULE_FIELDS)
    typed = J.evaluate_once(
        parsed,
        _quantity=f["quantity"].as_int(),
        _price=f["price"].decimal(24, 6),
        _order_ts=f["timestamp"].wire_time(),
    )
    reason = F.coalesce(
        J.payload_reason(F.col("value")),
        J.required_string(f["orderId"]),
        J.required_string(f["customerId"]),
        J.required_int(f["quantity"], F.col("_quantity")),
        J.required_decimal(f["price"], F.col("_price"), 24, 6),
        J.optional_string(f["eventType"]),
        J.optional_string(f["status"]),
        J.optional_wire_time(f["timestamp"], F.col("_order_ts")),
    )
    value_col = F.when(reason.isNotNull(), F.col("value")) if keep_value else F.lit(None).cast("binary")
    return typed.select(
        "topic",
        "partition",
        "offset",
        "key",
        "record_ts",
        value_col.alias("value"),
        f["orderId"].text().alias("order_id"),
        f["customerId"].text().alias("customer_id"),
        F.col("_quantity").alias("quantity"),
        F.col("_price").alias("price"),
        F.coalesce(f["eventType"].text(), F.lit(DEFAULT_EVENT_TYPE)).alias("event_type"),
        F.coalesce(f["status"].text(), F.lit(DEFAULT_STATUS)).alias("status"),
        F.coalesce(F.col("_order_ts"), now_wall_time(now)).alias("order_ts"),
        reason.alias("reject_reason"),
    )


def valid_orders(classified: DataFrame, keep_topic: bool = False, columns: list[str] | None = None) -> DataFrame:
    """Decoded orders, one per log position.

    Rows sharing a position are exact copies, so a hash ``distinct`` over the
    position and the decoded columns removes repeated landings (and only
    those). ``columns`` narrows the result to what a job needs (position
    columns are always kept): the shuffle then carries only those columns and
    fields nobody reads are never extracted.
    """
    wanted = [c for c in ORDER_EVENT_COLUMNS if columns is None or c in columns or c in ("partition", "offset")]
    cols = (["topic"] if keep_topic else []) + wanted
    return (
        classified.filter(F.col("reject_reason").isNull())
        .select(["topic"] + wanted)
        .distinct()
        .select(cols)
    )


def rejected_records(classified: DataFrame) -> DataFrame:
    """Records that do not decode, one per log position, with the raw value."""
    return (
        classified.filter(F.col("reject_reason").isNotNull())
        .select("topic", "partition", "offset", "key", "record_ts", "value", "reject_reason")
        .distinct()
        .drop("topic")
    )


def json_orders(log: DataFrame, now=None, columns: list[str] | None = None) -> DataFrame:
    """The valid orders of a JSON order log (optionally only some columns)."""
    return valid_orders(classify_json_orders(log, now, keep_value=False), columns=columns)


def json_order_rejects(log: DataFrame, now=None) -> DataFrame:
    """The quarantined records of a JSON order log."""
    return rejected_records(classify_json_orders(log, now))


# The decoding rules as a DuckDB statement over a view ``order_log``:
# the valid orders, one per log position (payload time left out, as its
# default is the processing clock). JSON numbers are compared through their
# shortest decimal text, which is exact for prices of up to 16 digits.
JSON_ORDERS_SQL = r"""
SELECT "partition", "offset", key, record_ts, order_id, customer_id, quantity, price, event_type, status
FROM (
  SELECT *,
    json_extract_string(t, '$.orderId') AS order_id,
    json_extract_string(t, '$.customerId') AS customer_id,
    try_cast(json_extract_string(t, '$.quantity') AS INTEGER) AS quantity,
    CASE WHEN json_type(t, '$.price') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
           OR (json_type(t, '$.price') = 'VARCHAR'
               AND regexp_matches(json_extract_string(t, '$.price'), '^-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$'))
         THEN json_extract_string(t, '$.price') END AS price_text,
    coalesce(json_extract_string(t, '$.eventType'), 'ORDER_CREATED') AS event_type,
    coalesce(json_extract_string(t, '$.status'), 'PENDING') AS status,
    json_extract_string(t, '$.timestamp') AS ts_text
  FROM (
    SELECT DISTINCT "partition", "offset", try(decode(key)) AS key, "timestamp" AS record_ts,
           CASE WHEN value IS NOT NULL THEN try(decode(value)) END AS t
    FROM order_log
  )
  WHERE t IS NOT NULL AND json_valid(t) AND json_type(t) = 'OBJECT'
) d,
LATERAL (SELECT try_cast(price_text AS DECIMAL(24,6)) AS price,
                try_cast(price_text AS DECIMAL(38,16)) AS wide_price)
WHERE json_type(t, '$.orderId') = 'VARCHAR'
  AND json_type(t, '$.customerId') = 'VARCHAR'
  AND json_type(t, '$.quantity') IN ('BIGINT', 'UBIGINT') AND quantity IS NOT NULL
  AND price IS NOT NULL AND wide_price = price
  AND (json_type(t, '$.eventType') IS NULL OR json_type(t, '$.eventType') = 'VARCHAR')
  AND (json_type(t, '$.status') IS NULL OR json_type(t, '$.status') = 'VARCHAR')
  AND (json_type(t, '$.timestamp') IS NULL
       OR (json_type(t, '$.timestamp') = 'VARCHAR'
           AND regexp_matches(ts_text, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-5][0-9]$')
           AND try_cast(replace(ts_text, 'T', ' ') AS TIMESTAMP) IS NOT NULL))
"""
