"""Feeds that other readers consume: high-value orders and fraud alerts as JSON logs of their own."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderlens.operators import rules
from orderlens.plans import batch as batch_jobs
from orderlens.schemas import FRAUD_ALERT_TOPIC, HIGH_VALUE_TOPIC
from orderlens.sources.sinks import SOURCE_HEADER, append_to_log
from orderlens.streaming import jobs
from orderlens.streaming.feeds import Feed, Pace


def start_order_feeds(
    orders: Feed, logs: dict[str, str], checkpoint: str, pace: Pace = Pace(), now=None, storage: str = "parquet"
) -> StreamingQuery:
    """Append high-value orders and alerts to the log folder of their topic in ``logs``.

    A header names the log position of the order that a record was made from.
    Each batch is appended once, by the commit lists of the logs.
    """
    origin = F.array(F.struct(F.lit(SOURCE_HEADER).alias("key"), F.encode(batch_jobs.source_position(), "UTF-8").alias("value")))

    def write(batch: DataFrame, batch_id: int) -> None:
        published = {
            HIGH_VALUE_TOPIC: batch_jobs.high_value_records(batch),
            FRAUD_ALERT_TOPIC: batch_jobs.fraud_alert_records(rules.fraud_alerts(batch, now)),
        }
        for topic, records in published.items():
            append_to_log(records, logs[topic], topic, headers=origin, batch=("order-feeds", batch_id), storage=storage)

    return jobs.start(orders, checkpoint, write, pace)
