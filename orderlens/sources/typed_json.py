"""Decoding of a mixed JSON log whose record type is named by a header.

The type is the simple name (after the last dot) of the first ``__TypeId__``
header. Known types decode with their own required fields; records of
unknown types, without the header, or that do not decode under their type
are left out. Fields a type lacks are null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions import json_fields as J
from orderlens.functions.times import now_wall_time
from orderlens.schemas import DEFAULT_STATUS, SEVERITIES, TYPE_HEADER
from orderlens.sources.logs import header_value

_FIELDS = ["orderId", "customerId", "quantity", "price", "eventType", "status", "timestamp", "reason", "severity"]

ORDER_EVENT = "OrderEvent"
CREATE_ORDER_REQUEST = "CreateOrderRequest"
FRAUD_ALERT = "FraudAlert"


def typed_json_decode(log: DataFrame, now=None) -> DataFrame:
    """Records of the known types that decode, one per log position."""
    type_id = header_value(F.col("headers"), TYPE_HEADER)
    base = log.select(
        "topic",
        "partition",
        "offset",
        "value",
        F.element_at(F.split(type_id, r"\."), -1).alias("type_name"),
    ).filter(F.col("type_name").isin(ORDER_EVENT, CREATE_ORDER_REQUEST, FRAUD_ALERT))
    rule_fields = ["quantity", "price", "timestamp", "severity"]
    f = {name: J.JsonField(name, eager=name in rule_fields) for name in _FIELDS}
    parsed = J.parse_documents(base, "value", _FIELDS, eager=rule_fields)
    typed = J.evaluate_once(
        parsed,
        _quantity=f["quantity"].as_int(),
        _price=f["price"].decimal(24, 6),
        _ts=f["timestamp"].wire_time(),
    )
    quantity, price, ts = F.col("_quantity"), F.col("_price"), F.col("_ts")
    payload = J.payload_reason(F.col("value"))
    order_event_reason = F.coalesce(
        payload,
        J.required_string(f["orderId"]),
        J.required_string(f["customerId"]),
        J.required_int(f["quantity"], quantity),
        J.required_decimal(f["price"], price, 24, 6),
        J.optional_string(f["eventType"]),
        J.optional_string(f["status"]),
        J.optional_wire_time(f["timestamp"], ts),
    )
    request_reason = F.coalesce(
        payload,
        J.required_string(f["customerId"]),
        J.required_int(f["quantity"], quantity),
        J.required_decimal(f["price"], price, 24, 6),
    )
    alert_reason = F.coalesce(
        payload,
        J.required_string(f["orderId"]),
        J.required_string(f["customerId"]),
        J.required_string(f["reason"]),
        J.required_choice(f["severity"], SEVERITIES),
        J.required_wire_time(f["timestamp"], ts),
    )
    kind = F.col("type_name")
    is_event, is_request, is_alert = kind == ORDER_EVENT, kind == CREATE_ORDER_REQUEST, kind == FRAUD_ALERT
    reason = F.when(is_event, order_event_reason).when(is_request, request_reason).otherwise(alert_reason)
    decoded = typed.filter(reason.isNull()).select(
        "topic",
        "partition",
        "offset",
        "type_name",
        F.when(is_event | is_alert, f["orderId"].text()).alias("order_id"),
        f["customerId"].text().alias("customer_id"),
        F.when(is_event | is_request, quantity).alias("quantity"),
        F.when(is_event | is_request, price).alias("price"),
        F.when(is_alert, f["reason"].text()).alias("reason"),
        F.when(is_alert, f["severity"].text()).alias("severity"),
        F.when(is_event, F.coalesce(f["status"].text(), F.lit(DEFAULT_STATUS))).alias("status"),
        F.when(is_event, F.coalesce(ts, now_wall_time(now))).when(is_alert, ts).alias("event_ts"),
    )
    return decoded.distinct().drop("topic")
