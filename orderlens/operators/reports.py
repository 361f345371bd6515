"""Point-in-time reports over the windowed tables.

``order_count_comparison`` answers "orders in the last five minutes against
the five minutes before" at one instant ``as_of``. Periods select whole
10-second windows by their start, both ends inclusive, so a window starting
exactly at ``as_of - 300 s`` counts in both periods; only orders whose record
time is at or before ``as_of`` count.

``order_count_report`` answers many such calls at once. Rather than pairing
calls with orders, it counts orders in epoch-aligned buckets of several sizes
(10 s down to 1 ms) and answers each call from at most about a hundred bucket
lookups, an equi-join whose size does not depend on how many orders fall in a
window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.functions.times import epoch_micros, instant_literal, truncate_millis
from orderlens.schemas import REPORT_PERIOD_SECONDS, WINDOW_10S
from orderlens.sources.json_orders import JSON_ORDERS_SQL

_PERIOD = REPORT_PERIOD_SECONDS * 1_000_000


def window_range_scan(window_table: DataFrame, start, end) -> DataFrame:
    """Rows whose ``window_start`` lies in ``[start, end]``, both inclusive."""
    return window_table.filter(F.col("window_start").between(instant_literal(start), instant_literal(end)))


def period_order_count(window_table: DataFrame, start, end) -> DataFrame:
    """One row: the range and the summed ``order_count`` of its windows (0 if none)."""
    scanned = window_range_scan(window_table, start, end)
    return scanned.agg(F.coalesce(F.sum("order_count"), F.lit(0)).cast("bigint").alias("order_count")).select(
        instant_literal(start).alias("from_ts"), instant_literal(end).alias("to_ts"), "order_count"
    )


def _comparison_columns(as_of: Column, current: Column, previous: Column) -> list[Column]:
    change = current - previous
    pct = (
        F.when(previous > 0, change.cast("double") / previous.cast("double") * F.lit(100.0))
        .when(current > 0, F.lit(100.0))
        .otherwise(F.lit(0.0))
    )
    return [
        F.timestamp_micros(F.unix_micros(as_of) - F.lit(_PERIOD)).alias("current_window_start"),
        as_of.alias("current_window_end"),
        current.cast("bigint").alias("current_order_count"),
        F.timestamp_micros(F.unix_micros(as_of) - F.lit(2 * _PERIOD)).alias("previous_window_start"),
        F.timestamp_micros(F.unix_micros(as_of) - F.lit(_PERIOD)).alias("previous_window_end"),
        previous.cast("bigint").alias("previous_order_count"),
        change.cast("bigint").alias("change_count"),
        pct.alias("change_percentage"),
        (change > 0).alias("is_increasing"),
    ]


def order_count_comparison(orders: DataFrame, as_of) -> DataFrame:
    """Five-minute order count against the five minutes before, at ``as_of``.

    ``orders`` are keyed records with ``key`` and ``record_ts``; null keys are
    left out. One scan with two conditional counts; the time filter reaches the
    Parquet scan when ``orders`` comes straight from a log table.
    """
    at = truncate_millis(instant_literal(as_of))
    at_us = F.unix_micros(at)
    ts_us = F.unix_micros(F.col("record_ts"))
    start_us = ts_us - F.pmod(ts_us, F.lit(WINDOW_10S))
    relevant = orders.filter(
        F.col("key").isNotNull()
        & (F.col("record_ts") <= at)
        & (F.col("record_ts") >= F.timestamp_micros(at_us - F.lit(2 * _PERIOD + WINDOW_10S)))
    )
    counts = relevant.agg(
        F.count(F.when(start_us.between(at_us - F.lit(_PERIOD), at_us), True)).alias("current"),
        F.count(F.when(start_us.between(at_us - F.lit(2 * _PERIOD), at_us - F.lit(_PERIOD)), True)).alias("previous"),
    )
    return counts.select(_comparison_columns(at, F.col("current"), F.col("previous")))


_HOUR = 3600 * 1_000_000
_MOST_RANGES = 100


def asked_times(calls: DataFrame, source: str, time: Column) -> Column:
    """A filter on record times that keeps all that the calls to one log can count.

    The hours that calls touch are merged into at most 100 ranges, closing the
    smallest gaps first, so that the filter stays small enough for the Parquet scan.
    """
    at = F.unix_micros("called_at")
    first, last = ((x / _HOUR).cast("bigint") for x in (at - F.lit(2 * _PERIOD + WINDOW_10S), at))
    hours = calls.filter(F.col("source") == source).select(F.explode(F.sequence(first - 1, last + 1)).alias("hour"))
    asked = sorted(r["hour"] for r in hours.distinct().collect())
    if not asked:
        return F.lit(False)
    gaps = sorted(range(1, len(asked)), key=lambda k: asked[k - 1] - asked[k])[: _MOST_RANGES - 1]
    starts = [0, *sorted(k for k in gaps if asked[k] - asked[k - 1] > 1), len(asked)]
    wanted = F.lit(False)
    for a, b in zip(starts[:-1], starts[1:], strict=True):
        low, stop = (F.timestamp_micros(F.lit(hour * _HOUR)) for hour in (asked[a], asked[b - 1] + 1))
        wanted |= (time >= low) & (time < stop)
    return wanted


# Bucket sizes (microseconds) used to decompose a report's time ranges.
_LEVELS = [10_000_000, 1_000_000, 100_000, 10_000, 1_000]
_EXACT = 0


def bucket_counts(orders: DataFrame, source: Column) -> DataFrame:
    """Keyed order counts per ``(source, level, bucket)``.

    Level ``L > 0`` counts orders in the epoch-aligned bucket of ``L``
    microseconds starting at ``bucket``; level 0 counts orders whose record
    time is exactly the whole millisecond ``bucket``. Orders are first counted
    per millisecond, so every coarser level is built from a table whose size
    is bounded by the time span, not by the number of orders.
    """
    ts_us = F.unix_micros(F.col("record_ts"))
    per_ms = (
        orders.filter(F.col("key").isNotNull())
        .select(
            source.alias("source"),
            (ts_us - F.pmod(ts_us, F.lit(1_000))).alias("_ms"),
            (F.pmod(ts_us, F.lit(1_000)) == 0).alias("_whole"),
        )
        .groupBy("source", "_ms")
        .agg(F.count(F.lit(1)).alias("_n"), F.count(F.when(F.col("_whole"), True)).alias("_n_exact"))
    )
    level_rows = F.explode(
        F.array(
            F.struct(F.lit(_EXACT).alias("level"), F.col("_ms").alias("bucket"), F.col("_n_exact").alias("n")),
            *[
                F.struct(
                    F.lit(size).alias("level"),
                    (F.col("_ms") - F.pmod(F.col("_ms"), F.lit(size))).alias("bucket"),
                    F.col("_n").alias("n"),
                )
                for size in _LEVELS
            ],
        )
    )
    return (
        per_ms.select("source", level_rows.alias("c"))
        .select("source", "c.level", "c.bucket", "c.n")
        .groupBy("source", "level", "bucket")
        .agg(F.sum("n").alias("n"))
        .filter(F.col("n") > 0)
    )


def _probe_range(level: int, first: Column, stop: Column) -> Column:
    """Buckets of ``level`` covering ``[first, stop)``; both multiples of the level."""
    last = stop - F.lit(level)
    return F.when(
        last >= first,
        F.transform(
            F.sequence(first, last, F.lit(level).cast("bigint")),
            lambda b: F.struct(F.lit(level).alias("level"), b.alias("bucket")),
        ),
    ).otherwise(F.array().cast("array<struct<level:int,bucket:bigint>>"))


def _ceil(us: Column, unit: int) -> Column:
    return us + F.pmod(-us, F.lit(unit))


def _floor(us: Column, unit: int) -> Column:
    return us - F.pmod(us, F.lit(unit))


def report_probes(anchors: DataFrame) -> DataFrame:
    """Bucket lookups answering each ``(source, as_of)`` anchor.

    current = orders in ``[ceil10(as_of - 300 s), as_of]``: whole 10 s windows
    up to the one holding ``as_of``, then finer buckets inside that window,
    then orders exactly at ``as_of``. previous = whole 10 s windows starting
    in ``[as_of - 600 s, as_of - 300 s]``.
    """
    a = F.unix_micros(F.col("as_of"))
    w = _floor(a, WINDOW_10S)
    cur = F.concat(
        _probe_range(10_000_000, _ceil(a - F.lit(_PERIOD), WINDOW_10S), w),
        _probe_range(1_000_000, w, _floor(a, 1_000_000)),
        _probe_range(100_000, _floor(a, 1_000_000), _floor(a, 100_000)),
        _probe_range(10_000, _floor(a, 100_000), _floor(a, 10_000)),
        _probe_range(1_000, _floor(a, 10_000), a),
        F.array(F.struct(F.lit(_EXACT).alias("level"), a.alias("bucket"))),
    )
    prev = _probe_range(
        10_000_000, _ceil(a - F.lit(2 * _PERIOD), WINDOW_10S), _floor(a - F.lit(_PERIOD), WINDOW_10S) + F.lit(WINDOW_10S)
    )
    tagged = F.concat(
        F.transform(cur, lambda p: F.struct(F.lit("current").alias("period"), p["level"].alias("level"), p["bucket"].alias("bucket"))),
        F.transform(prev, lambda p: F.struct(F.lit("previous").alias("period"), p["level"].alias("level"), p["bucket"].alias("bucket"))),
    )
    return anchors.select("source", "as_of", F.explode(tagged).alias("p")).select(
        "source", "as_of", "p.period", "p.level", "p.bucket"
    )


def order_count_report(calls: DataFrame, counts: DataFrame) -> DataFrame:
    """The period comparison for every call ``(call_id, source, called_at)``.

    ``counts`` comes from ``bucket_counts`` over the orders of every source.
    Calls sharing a source and instant are answered once.
    """
    anchored = calls.select("call_id", "source", truncate_millis(F.col("called_at")).alias("as_of"))
    anchors = anchored.select("source", "as_of").distinct()
    probes = report_probes(anchors)
    hits = probes.join(counts, ["source", "level", "bucket"], "left")
    answers = hits.groupBy("source", "as_of").agg(
        F.coalesce(F.sum(F.when(F.col("period") == "current", F.col("n"))), F.lit(0)).alias("current"),
        F.coalesce(F.sum(F.when(F.col("period") == "previous", F.col("n"))), F.lit(0)).alias("previous"),
    )
    result = anchored.join(answers, ["source", "as_of"], "left")
    return result.select(
        "call_id",
        "source",
        *_comparison_columns(F.col("as_of"), F.coalesce("current", F.lit(0)), F.coalesce("previous", F.lit(0))),
    )


def customer_sales_range_report(orders: DataFrame, start, end) -> DataFrame:
    """Sales per customer over the hourly windows starting in ``[start, end]``.

    Summing the windows equals summing their orders, so the orders are
    filtered on record time directly (a filter the Parquet scan can use) and
    aggregated once per customer.
    """
    hour = 3_600_000_000
    first = -(-epoch_micros(start) // hour) * hour
    stop = (epoch_micros(end) // hour) * hour + hour
    ts = F.col("record_ts")
    return (
        orders.filter((ts >= F.timestamp_micros(F.lit(first))) & (ts < F.timestamp_micros(F.lit(stop))))
        .groupBy("customer_id")
        .agg(F.sum("price").cast("decimal(38,6)").alias("total_sales"), F.count(F.lit(1)).alias("order_count"))
    )



# Equivalent DuckDB statements over a view ``order_log`` (see JSON_ORDERS_SQL),
# with the default anchors of the batch jobs: the newest record time of the log.
_ANCHOR_SQL = 'SELECT epoch_us(max("timestamp")) AS end_us FROM order_log'

WINDOW_RANGE_SCAN_SQL = f"""
WITH orders AS ({JSON_ORDERS_SQL}), anchor AS ({_ANCHOR_SQL}),
counts AS (
  SELECT key, (epoch_us(record_ts) // 10000000) * 10 AS ws, count(*) AS order_count
  FROM orders WHERE key IS NOT NULL GROUP BY ALL
)
SELECT key, to_timestamp(ws) AS window_start, to_timestamp(ws + 10) AS window_end, order_count
FROM counts, anchor
WHERE ws * 1000000 BETWEEN end_us - 300000000 AND end_us
"""

PERIOD_ORDER_COUNT_SQL = f"""
WITH orders AS ({JSON_ORDERS_SQL}), anchor AS ({_ANCHOR_SQL})
SELECT make_timestamptz(end_us - 300000000) AS from_ts, make_timestamptz(end_us) AS to_ts,
  (SELECT count(*) FROM orders
   WHERE key IS NOT NULL
     AND (epoch_us(record_ts) // 10000000) * 10000000 BETWEEN end_us - 300000000 AND end_us) AS order_count
FROM anchor
"""

ORDER_COUNT_COMPARISON_SQL = f"""
WITH orders AS ({JSON_ORDERS_SQL}),
anchor AS (SELECT (end_us // 1000) * 1000 AS a FROM ({_ANCHOR_SQL})),
counted AS (
  SELECT
    count(*) FILTER (WHERE ws BETWEEN a - 300000000 AND a) AS cur,
    count(*) FILTER (WHERE ws BETWEEN a - 600000000 AND a - 300000000) AS prev
  FROM (SELECT (epoch_us(record_ts) // 10000000) * 10000000 AS ws, epoch_us(record_ts) AS us
        FROM orders WHERE key IS NOT NULL), anchor
  WHERE us <= a
)
SELECT make_timestamptz(a - 300000000) AS current_window_start, make_timestamptz(a) AS current_window_end,
  cur AS current_order_count, make_timestamptz(a - 600000000) AS previous_window_start,
  make_timestamptz(a - 300000000) AS previous_window_end, prev AS previous_order_count,
  cur - prev AS change_count,
  CASE WHEN prev > 0 THEN CAST(cur - prev AS DOUBLE) / CAST(prev AS DOUBLE) * 100.0
       WHEN cur > 0 THEN 100.0 ELSE 0.0 END AS change_percentage,
  cur - prev > 0 AS is_increasing
FROM counted, anchor
"""

CUSTOMER_SALES_RANGE_REPORT_SQL = f"""
WITH orders AS ({JSON_ORDERS_SQL}), anchor AS ({_ANCHOR_SQL})
SELECT customer_id, CAST(sum(price) AS DECIMAL(38,6)) AS total_sales, count(*) AS order_count
FROM orders, anchor
WHERE (epoch_us(record_ts) // 3600000000) * 3600000000 BETWEEN end_us - 86400000000 AND end_us
GROUP BY customer_id
"""
