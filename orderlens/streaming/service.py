"""The whole order service as streaming queries over shared folders.

Requests become orders or entities with a new id, which are appended to the
JSON or the Avro order log. From there on everything follows the logs: landed
orders, 10-second counts and hourly sales of both logs, and the logs of
high-value orders and fraud alerts. Each query resumes from its own checkpoint;
ids are written down before anyone reads them, so that a repeated batch keeps them.
"""

from __future__ import annotations

import os
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderlens.operators import intake, reports
from orderlens.plans import batch as batch_jobs
from orderlens.schemas import (
    AVRO_ORDER_TOPIC,
    FRAUD_ALERT_TOPIC,
    HIGH_VALUE_TOPIC,
    LANDED_ENTITY_SCHEMA,
    LANDED_ORDER_SCHEMA,
    ORDER_EVENT_TYPE_ID,
    ORDER_REQUEST_SCHEMA,
    ORDER_TOPIC,
)
from orderlens.sources import sinks as table_sinks
from orderlens.sources.logs import file_stream, read_log
from orderlens.streaming import jobs, publish, sinks
from orderlens.streaming.feeds import Pace, follow_log

_CREATED = {intake.JSON_ROUTE: "created_orders", intake.AVRO_ROUTE: "created_entities"}
_LOGS = {ORDER_TOPIC: "order_log", AVRO_ORDER_TOPIC: "avro_order_log", HIGH_VALUE_TOPIC: "high_value_log", FRAUD_ALERT_TOPIC: "alert_log"}


class OrderService(NamedTuple):
    """A started service: its queries and where it keeps its tables."""

    spark: SparkSession
    queries: list[StreamingQuery]
    run_dir: str
    storage: str

    def stop(self) -> None:
        for query in self.queries:
            query.stop()

    def log(self, topic: str) -> DataFrame:
        """The records of one of the service's logs."""
        path = os.path.join(self.run_dir, _LOGS[topic])
        if not table_sinks.holds_files(self.spark, path):
            path = []
        return read_log(self.spark, path, self.storage)

    def sales(self, topic: str) -> DataFrame:
        """Current hourly sales per customer of the JSON or the Avro order log."""
        return jobs.read_sales(self.spark, os.path.join(self.run_dir, topic, "sales_1h"))

    def counts(self, topic: str) -> DataFrame:
        """Current 10-second counts per order id of the JSON or the Avro order log."""
        return jobs.read_counts(self.spark, os.path.join(self.run_dir, topic, "counts_10s"))

    def order_count_comparison(self, topic: str, as_of) -> DataFrame:
        """The last five minutes of orders against the five before, from what has landed so far."""
        name, schema = ("orders", LANDED_ORDER_SCHEMA) if topic == ORDER_TOPIC else ("entities", LANDED_ENTITY_SCHEMA)
        landed = self.spark.read.schema(schema).parquet(os.path.join(self.run_dir, topic, name))
        return reports.order_count_comparison(landed, as_of)

    def outcomes(self) -> DataFrame:
        """What became of every request taken in so far."""
        read = lambda name: self.spark.read.parquet(os.path.join(self.run_dir, name))
        nothing = F.lit(None).cast("string")
        taken = read("refused").select("request_id", "route", F.lit(False).alias("accepted"), nothing.alias("order_id"))
        for route, name in _CREATED.items():
            taken = taken.unionByName(read(name).select("request_id", F.lit(route).alias("route"), F.lit(True).alias("accepted"), "order_id"))
        key = F.col("key").cast("string").alias("order_id")
        high = self.log(HIGH_VALUE_TOPIC).select(key, F.lit(True).alias("high"))
        alert = F.from_json(F.col("value").cast("string"), "reason string, severity string")
        alerts = self.log(FRAUD_ALERT_TOPIC).select(key, alert.alias("alert"))
        rows = taken.join(high, "order_id", "left").join(alerts, "order_id", "left")
        return rows.select(
            "request_id", "route", "accepted", "order_id", F.coalesce("high", F.lit(False)).alias("high_value"), "alert.reason", "alert.severity"
        )


def _start_intake(requests: DataFrame, registry: DataFrame, run_dir: str, pace: Pace, storage: str) -> StreamingQuery:
    """Create orders and entities from requests, append them to their logs, and keep refused requests with a reason."""

    def created(batch: DataFrame, batch_id: int, route: str, create) -> DataFrame:
        table = os.path.join(run_dir, _CREATED[route])
        sinks.write_once(create(batch), batch_id, table)
        return sinks.read_batch(batch.sparkSession, table, batch_id)

    def write(batch: DataFrame, batch_id: int) -> None:
        sinks.write_once(intake.order_request_rejects(batch), batch_id, os.path.join(run_dir, "refused"))
        orders = created(batch, batch_id, intake.JSON_ROUTE, intake.create_orders)
        entities = created(batch, batch_id, intake.AVRO_ROUTE, intake.create_order_entities)
        records = {
            ORDER_TOPIC: (batch_jobs.created_order_records(orders), table_sinks.headers_column(F.lit(ORDER_EVENT_TYPE_ID))),
            AVRO_ORDER_TOPIC: (batch_jobs.created_entity_records(entities, registry), None),
        }
        for topic, (rows, headers) in records.items():
            path = os.path.join(run_dir, _LOGS[topic])
            table_sinks.append_to_log(rows, path, topic, headers=headers, batch=("intake", batch_id), storage=storage)

    return jobs.start(requests, os.path.join(run_dir, "_checkpoints", "intake"), write, pace)


def start_order_service(
    spark: SparkSession, requests_path: str, registry: DataFrame, run_dir: str, pace: Pace = Pace(), storage: str = "parquet"
) -> OrderService:
    """Start all queries of the service over the requests that arrive at ``requests_path``.

    With a trigger in ``pace`` they run until ``stop``, and start again from where
    they were with the same ``run_dir``. Without one they take what is there
    and stop. ``storage`` is the format of all logs.
    """
    requests = file_stream(spark, requests_path, ORDER_REQUEST_SCHEMA, pace.limits())
    queries = [_start_intake(requests, registry, run_dir, pace, storage)]
    if pace.stops:
        queries[0].awaitTermination()
    logs = {topic: os.path.join(run_dir, name) for topic, name in _LOGS.items()}
    started, tables = jobs.json_topology(spark, follow_log(spark, logs[ORDER_TOPIC], pace, storage), os.path.join(run_dir, ORDER_TOPIC), pace)
    queries += started
    avro_log = follow_log(spark, logs[AVRO_ORDER_TOPIC], pace, storage)
    queries += jobs.avro_topology(spark, avro_log, registry, os.path.join(run_dir, AVRO_ORDER_TOPIC), pace)[0]
    landed = jobs.landed_order_stream(spark, tables["orders"], pace)
    feeds = publish.start_order_feeds(landed, logs, os.path.join(run_dir, "_checkpoints", "feeds"), pace, storage=storage)
    service = OrderService(spark, [*queries, feeds], run_dir, storage)
    if pace.stops:
        jobs.await_all(service.queries)
    return service
