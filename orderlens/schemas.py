"""Record schemas, column lists and rule constants shared by every job.

Column names are snake_case; the camelCase names of the wire formats appear
only where JSON or Avro payloads are read or written.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Broker record shape of every log table (the Kafka source layout).
LOG_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField(
            "headers",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("key", T.StringType()),
                        T.StructField("value", T.BinaryType()),
                    ]
                )
            ),
        ),
    ]
)

POSITION = ["topic", "partition", "offset"]

ORDER_REQUEST_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("route", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("price", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

SCHEMA_REGISTRY_SCHEMA = T.StructType(
    [
        T.StructField("schema_id", T.IntegerType()),
        T.StructField("subject", T.StringType()),
        T.StructField("version", T.IntegerType()),
        T.StructField("schema_json", T.StringType()),
    ]
)

STATS_CALL_SCHEMA = T.StructType(
    [
        T.StructField("call_id", T.LongType()),
        T.StructField("source", T.StringType()),
        T.StructField("called_at", T.TimestampType()),
    ]
)

# Exact decimal types: JSON prices, Avro prices, and sums of JSON prices.
JSON_PRICE = T.DecimalType(24, 6)
AVRO_PRICE = T.DecimalType(10, 2)
SALES_TOTAL = T.DecimalType(34, 6)

# Typed order event columns (JSON path, and the Avro path after conversion).
ORDER_EVENT_COLUMNS = [
    "partition",
    "offset",
    "key",
    "record_ts",
    "order_id",
    "customer_id",
    "quantity",
    "price",
    "event_type",
    "status",
    "order_ts",
]

# Schema of a landed order table: the order event columns plus the micro-batch that wrote them.
LANDED_ORDER_SCHEMA = T.StructType(
    [
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("key", T.StringType()),
        T.StructField("record_ts", T.TimestampType()),
        T.StructField("order_id", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("price", T.DecimalType(24, 6)),
        T.StructField("event_type", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("order_ts", T.TimestampNTZType()),
        T.StructField("batch_id", T.IntegerType()),
    ]
)

# Schema of a landed Avro entity table, plus the micro-batch that wrote each row.
LANDED_ENTITY_SCHEMA = T.StructType(
    [
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("key", T.StringType()),
        T.StructField("record_ts", T.TimestampType()),
        T.StructField("schema_id", T.IntegerType()),
        T.StructField("order_id", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("price", T.DecimalType(10, 2)),
        T.StructField("status", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("updated_at", T.TimestampType()),
        T.StructField("version", T.LongType()),
        T.StructField("batch_id", T.IntegerType()),
    ]
)

# Decoded Avro order entity columns.
ENTITY_COLUMNS = [
    "partition",
    "offset",
    "key",
    "record_ts",
    "schema_id",
    "order_id",
    "customer_id",
    "quantity",
    "price",
    "status",
    "created_at",
    "updated_at",
    "version",
]

ALERT_COLUMNS = [
    "partition",
    "offset",
    "key",
    "order_id",
    "customer_id",
    "reason",
    "severity",
    "alert_ts",
]

# Order event defaults applied when a JSON payload omits the field.
DEFAULT_EVENT_TYPE = "ORDER_CREATED"
DEFAULT_STATUS = "PENDING"

# The five order states, in the order of the Avro enum symbols.
ORDER_STATUSES = ["PENDING", "CONFIRMED", "SHIPPED", "DELIVERED", "CANCELLED"]

# Defaults of the Avro-route order request when a body field is not sent.
ENTITY_DEFAULT_CUSTOMER = "CUST-123"
ENTITY_DEFAULT_QUANTITY = 5
ENTITY_DEFAULT_PRICE = "99.99"
ENTITY_VERSION = 1

# Subject under which Avro order schemas are registered.
ORDER_SUBJECT = "orders-avro-value"

# Header that names the Java type of a JSON payload, and the names it uses.
TYPE_HEADER = "__TypeId__"
ORDER_EVENT_TYPE_ID = "com.acme.orders.model.OrderEvent"

# High-value and fraud thresholds (exact decimals).
HIGH_VALUE_PRICE = "1000"
FRAUD_CRITICAL_PRICE = "10000"
FRAUD_HIGH_PRICE = "5000"
FRAUD_QUANTITY = 100
FRAUD_TOTAL = "10000"

# Alert reasons and severities, exact strings.
REASON_SINGLE = "High single order value"
REASON_QUANTITY = "High quantity order"
REASON_TOTAL = "High total order value"
SEVERITIES = ["LOW", "MEDIUM", "HIGH", "CRITICAL"]

NOTIFICATION_CHANNEL = "SMS"

# Window sizes in microseconds and the implicit retention of closed windows.
WINDOW_10S = 10_000_000
WINDOW_1H = 3_600_000_000
GRACE_24H = 86_400_000_000

# Report span: the last five minutes against the five before.
REPORT_PERIOD_SECONDS = 300

# Topics written by the log writers.
HIGH_VALUE_TOPIC = "high-value-orders"
FRAUD_ALERT_TOPIC = "fraud-alerts"
ORDER_TOPIC = "orders"
AVRO_ORDER_TOPIC = "orders-avro"
