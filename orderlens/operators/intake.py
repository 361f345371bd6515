"""Order intake: order-creation requests become order events or entities.

Plain (``json`` route) requests need all three body fields; Avro-route
requests take defaults for missing ones. Price text must be a plain number
(optional minus, digits, optional fraction and exponent, nothing else) and
is never rounded: it must be exact in the target decimal. Requests that fail
are returned by ``order_request_rejects`` with a reason. Ids are random
UUIDs, so created rows must be persisted before anything else reads them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.functions.numbers import NUMBER_TEXT, exact_decimal
from orderlens.functions.times import ntz_from_micros, truncate_millis
from orderlens.schemas import (
    DEFAULT_EVENT_TYPE,
    DEFAULT_STATUS,
    ENTITY_DEFAULT_CUSTOMER,
    ENTITY_DEFAULT_PRICE,
    ENTITY_DEFAULT_QUANTITY,
    ENTITY_VERSION,
)

JSON_ROUTE = "json"
AVRO_ROUTE = "avro"


def _json_reason() -> Column:
    price = F.col("price")
    return (
        F.when(F.col("customer_id").isNull(), F.lit("missing customerId"))
        .when(F.col("quantity").isNull(), F.lit("missing quantity"))
        .when(price.isNull(), F.lit("missing price"))
        .when(~price.rlike(NUMBER_TEXT), F.lit("price is not a number"))
        .when(exact_decimal(price, 24, 6).isNull(), F.lit("price not exact in decimal(24,6)"))
    )


def _entity_price() -> Column:
    return F.coalesce(F.col("price"), F.lit(ENTITY_DEFAULT_PRICE))


def _avro_reason() -> Column:
    price = _entity_price()
    return F.when(~price.rlike(NUMBER_TEXT), F.lit("price is not a number")).when(
        exact_decimal(price, 10, 2).isNull(), F.lit("price not exact at two decimals within ten digits")
    )


def create_orders(requests: DataFrame) -> DataFrame:
    """Order events for valid ``json``-route requests; new id, default type and status.

    The payload time is the receive time as UTC wall time, whole seconds.
    """
    valid = requests.filter((F.col("route") == JSON_ROUTE) & _json_reason().isNull())
    received_us = F.unix_micros(F.col("received_at"))
    return valid.select(
        "request_id",
        F.expr("uuid()").alias("order_id"),
        "customer_id",
        "quantity",
        exact_decimal(F.col("price"), 24, 6).alias("price"),
        F.lit(DEFAULT_EVENT_TYPE).alias("event_type"),
        F.lit(DEFAULT_STATUS).alias("status"),
        ntz_from_micros(received_us - F.pmod(received_us, F.lit(1_000_000))).alias("order_ts"),
    )


def create_order_entities(requests: DataFrame) -> DataFrame:
    """Order entities for valid ``avro``-route requests, defaults applied, version 1."""
    valid = requests.filter((F.col("route") == AVRO_ROUTE) & _avro_reason().isNull())
    created = truncate_millis(F.col("received_at"))
    return valid.select(
        "request_id",
        F.expr("uuid()").alias("order_id"),
        F.coalesce(F.col("customer_id"), F.lit(ENTITY_DEFAULT_CUSTOMER)).alias("customer_id"),
        F.coalesce(F.col("quantity"), F.lit(ENTITY_DEFAULT_QUANTITY)).cast("int").alias("quantity"),
        exact_decimal(_entity_price(), 10, 2).alias("price"),
        F.lit(DEFAULT_STATUS).alias("status"),
        created.alias("created_at"),
        created.alias("updated_at"),
        F.lit(ENTITY_VERSION).cast("bigint").alias("version"),
    )


def order_request_rejects(requests: DataFrame) -> DataFrame:
    """Requests that produce no order or entity, with the rule they fail."""
    route = F.col("route")
    reason = (
        F.when(route == JSON_ROUTE, _json_reason())
        .when(route == AVRO_ROUTE, _avro_reason())
        .otherwise(F.lit("unknown route"))
    )
    return requests.select("request_id", "route", reason.alias("reject_reason")).filter(
        F.col("reject_reason").isNotNull()
    )
