"""Tumbling-window aggregates, the late-record policy and exact replays.

Windows are epoch-aligned and half-open ``[start, end)``, assigned by the
log record time (never the payload time). Empty windows have no row.

Late records: a windowed store closes a window once the stream time (the
largest record time seen so far in the record's log partition, in offset
order, among records that reach that aggregate) reaches ``window_start +
24 h``. ``late_record_policy`` replays that rule exactly on a batch table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.times import floor_instant
from orderlens.schemas import GRACE_24H, SALES_TOTAL, WINDOW_1H, WINDOW_10S
from orderlens.sources.json_orders import JSON_ORDERS_SQL
from orderlens.sources.sinks import materialize as checkpoint_rows

# Offsets per block of the exact replay: bounds the rows one window task sorts.
REPLAY_BLOCK_OFFSETS = 1 << 20


def _window_duration(micros: int) -> str:
    return f"{micros // 1_000_000} seconds"


def order_counts(orders: DataFrame, size_micros: int = WINDOW_10S, time_col: str = "record_ts") -> DataFrame:
    """Orders per record key per window; null keys are left out."""
    w = F.window(time_col, _window_duration(size_micros))
    return (
        orders.filter(F.col("key").isNotNull())
        .groupBy(F.col("key"), w.alias("window"))
        .agg(F.count(F.lit(1)).alias("order_count"))
        .select("key", F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "order_count")
    )


def customer_sales(orders: DataFrame, size_micros: int = WINDOW_1H, time_col: str = "record_ts") -> DataFrame:
    """Exact sum of price (quantity ignored) and order count per customer per window.

    Records with a null key still count. The partial aggregation before the
    shuffle collapses a hot customer's rows to one per task and window.
    """
    w = F.window(time_col, _window_duration(size_micros))
    return (
        orders.groupBy(F.col("customer_id"), w.alias("window"))
        .agg(F.sum("price").cast(SALES_TOTAL).alias("total_sales"), F.count(F.lit(1)).alias("order_count"))
        .select(
            "customer_id",
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            "total_sales",
            "order_count",
        )
    )


def late_record_policy(
    orders: DataFrame,
    block_offsets: int = REPLAY_BLOCK_OFFSETS,
    carry: list[str] | None = None,
    materialize: bool = False,
    started: DataFrame | None = None,
) -> DataFrame:
    """Mark each order late or not for the 10-second counts and the hourly sales.

    Stream time is a running maximum per log partition in offset order. It is
    computed in two passes so that no task has to hold a whole log partition:
    the maxima of fixed offset blocks, a running maximum over that small block
    table, and a running maximum within each block. For the counts only keyed
    orders advance stream time, and ``late_10s`` is null for unkeyed orders.
    Columns named in ``carry`` are passed through, so callers need not join
    the flags back to their orders. With ``materialize`` the orders are
    checkpointed first, so an expensive input (a decode of the raw log) is
    computed once for both passes. ``started`` gives the stream times that log
    partitions had reached before these orders: ``partition, time_10s, time_1h``.
    """
    ts = F.col("record_ts")
    keyed = F.col("key").isNotNull()
    extra = [c for c in (carry or []) if c not in ("partition", "offset", "record_ts")]
    rows = orders.select(
        "partition",
        "offset",
        "record_ts",
        *extra,
        keyed.alias("_keyed"),
        F.floor(F.col("offset") / F.lit(block_offsets)).alias("_block"),
    )
    if materialize:
        rows = checkpoint_rows(rows)
    upto = Window.partitionBy("partition", "_block").orderBy("offset").rowsBetween(Window.unboundedPreceding, 0)
    within = rows.select(
        "*",
        F.max(F.when(F.col("_keyed"), ts)).over(upto).alias("_r10"),
        F.max(ts).over(upto).alias("_r1h"),
    )
    # Block maxima come from the same windowed rows, so both branches share one shuffle.
    block_max = within.groupBy("partition", "_block").agg(
        F.max("_r10").alias("_m10"), F.max("_r1h").alias("_m1h")
    )
    earlier = Window.partitionBy("partition").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    block_prefix = block_max.select(
        "partition",
        "_block",
        F.max("_m10").over(earlier).alias("_p10"),
        F.max("_m1h").over(earlier).alias("_p1h"),
    )
    joined = within.join(block_prefix, ["partition", "_block"], "left")
    before_10s = before_1h = F.lit(None).cast("timestamp")
    if started is not None:
        joined = joined.join(started, "partition", "left")
        before_10s, before_1h = F.col("time_10s"), F.col("time_1h")
    stream_10s = F.greatest(F.col("_p10"), F.col("_r10"), before_10s)
    stream_1h = F.greatest(F.col("_p1h"), F.col("_r1h"), before_1h)

    def closed(size: int, stream_time):
        start = F.unix_micros(floor_instant(ts, size))
        return start + F.lit(GRACE_24H) <= F.unix_micros(stream_time)

    return joined.select(
        "partition",
        "offset",
        "record_ts",
        *extra,
        F.when(F.col("_keyed"), closed(WINDOW_10S, stream_10s)).alias("late_10s"),
        closed(WINDOW_1H, stream_1h).alias("late_1h"),
    )


def with_late_flags(
    orders: DataFrame,
    block_offsets: int = REPLAY_BLOCK_OFFSETS,
    materialize: bool = False,
    started: DataFrame | None = None,
) -> DataFrame:
    """Orders with their ``late_10s`` and ``late_1h`` flags."""
    return late_record_policy(orders, block_offsets, carry=orders.columns, materialize=materialize, started=started)


def order_counts_replay(
    orders: DataFrame, block_offsets: int = REPLAY_BLOCK_OFFSETS, materialize: bool = False
) -> DataFrame:
    """10-second counts as the live store holds them: late records dropped."""
    kept = with_late_flags(orders, block_offsets, materialize).filter(F.col("late_10s") == F.lit(False))
    return order_counts(kept, WINDOW_10S)


def customer_sales_replay(
    orders: DataFrame, block_offsets: int = REPLAY_BLOCK_OFFSETS, materialize: bool = False
) -> DataFrame:
    """Hourly sales as the live store holds them: late records dropped."""
    kept = with_late_flags(orders, block_offsets, materialize).filter(~F.col("late_1h"))
    return customer_sales(kept, WINDOW_1H)


def late_drop_summary(flags: DataFrame) -> DataFrame:
    """Orders and late orders per log partition."""
    return flags.groupBy("partition").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count(F.when(F.col("late_10s"), True)).alias("late_10s_orders"),
        F.count(F.when(F.col("late_1h"), True)).alias("late_1h_orders"),
    )


def redelivered_orders(orders: DataFrame) -> DataFrame:
    """Order ids seen at two or more log positions, with first and last record time."""
    return (
        orders.groupBy("order_id")
        .agg(
            F.count(F.lit(1)).alias("deliveries"),
            F.min("record_ts").alias("first_record_ts"),
            F.max("record_ts").alias("last_record_ts"),
        )
        .filter(F.col("deliveries") >= 2)
    )


# Equivalent DuckDB statements over a view ``order_log`` (see JSON_ORDERS_SQL).
ORDER_COUNT_10S_SQL = f"""
WITH orders AS ({JSON_ORDERS_SQL})
SELECT key, to_timestamp((epoch_us(record_ts) // 10000000) * 10) AS window_start,
       to_timestamp((epoch_us(record_ts) // 10000000) * 10 + 10) AS window_end, count(*) AS order_count
FROM orders WHERE key IS NOT NULL
GROUP BY ALL
"""

CUSTOMER_SALES_1H_SQL = f"""
WITH orders AS ({JSON_ORDERS_SQL})
SELECT customer_id, to_timestamp((epoch_us(record_ts) // 3600000000) * 3600) AS window_start,
       to_timestamp((epoch_us(record_ts) // 3600000000) * 3600 + 3600) AS window_end,
       CAST(sum(price) AS DECIMAL(34,6)) AS total_sales, count(*) AS order_count
FROM orders
GROUP BY ALL
"""

LATE_RECORD_POLICY_SQL = f"""
WITH orders AS ({JSON_ORDERS_SQL}),
timed AS (
  SELECT *, epoch_us(record_ts) AS us,
    max(CASE WHEN key IS NOT NULL THEN epoch_us(record_ts) END)
      OVER (PARTITION BY "partition" ORDER BY "offset" ROWS UNBOUNDED PRECEDING) AS s10,
    max(epoch_us(record_ts)) OVER (PARTITION BY "partition" ORDER BY "offset" ROWS UNBOUNDED PRECEDING) AS s1h
  FROM orders
)
SELECT "partition", "offset", record_ts,
  CASE WHEN key IS NULL THEN NULL ELSE (us // 10000000) * 10000000 + 86400000000 <= s10 END AS late_10s,
  (us // 3600000000) * 3600000000 + 86400000000 <= s1h AS late_1h
FROM timed
"""

ORDER_COUNT_10S_REPLAY_SQL = f"""
WITH flags AS ({LATE_RECORD_POLICY_SQL}),
orders AS ({JSON_ORDERS_SQL})
SELECT o.key, to_timestamp((epoch_us(o.record_ts) // 10000000) * 10) AS window_start,
       to_timestamp((epoch_us(o.record_ts) // 10000000) * 10 + 10) AS window_end, count(*) AS order_count
FROM orders o JOIN flags f USING ("partition", "offset")
WHERE o.key IS NOT NULL AND NOT f.late_10s
GROUP BY ALL
"""

CUSTOMER_SALES_1H_REPLAY_SQL = f"""
WITH flags AS ({LATE_RECORD_POLICY_SQL}),
orders AS ({JSON_ORDERS_SQL})
SELECT o.customer_id, to_timestamp((epoch_us(o.record_ts) // 3600000000) * 3600) AS window_start,
       to_timestamp((epoch_us(o.record_ts) // 3600000000) * 3600 + 3600) AS window_end,
       CAST(sum(o.price) AS DECIMAL(34,6)) AS total_sales, count(*) AS order_count
FROM orders o JOIN flags f USING ("partition", "offset")
WHERE NOT f.late_1h
GROUP BY ALL
"""

LATE_DROP_SUMMARY_SQL = f"""
WITH flags AS ({LATE_RECORD_POLICY_SQL})
SELECT "partition", count(*) AS orders, count(*) FILTER (WHERE late_10s) AS late_10s_orders,
       count(*) FILTER (WHERE late_1h) AS late_1h_orders
FROM flags GROUP BY "partition"
"""

REDELIVERED_ORDERS_SQL = f"""
WITH orders AS ({JSON_ORDERS_SQL})
SELECT order_id, count(*) AS deliveries, min(record_ts) AS first_record_ts, max(record_ts) AS last_record_ts
FROM orders GROUP BY order_id HAVING count(*) >= 2
"""
