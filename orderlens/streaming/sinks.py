"""Tables that streams write batch by batch.

Every batch is a folder ``batch_id=<n>``, complete once it stands in the
table's commit list (see ``sources.commits``). A batch that runs again after a
failure replaces what it left unfinished, or does nothing if it was committed.

* Tables of log positions hold each position once. Their commits say how far
  every log partition has come, so that earlier batches are only read when
  positions come again.
* Window tables hold what each batch adds to its windows. From time to time the
  batches are merged into one folder per day, and readers take the merged
  days and the few batches since.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.sources import commits

#: Batches of a window table between two merges.
MERGE_EVERY = 16
_DAY = 24 * 3600 * 1_000_000


def _batch_folder(table_dir: str, batch_id: int) -> str:
    return f"{table_dir}/batch_id={batch_id}"


def is_written(spark: SparkSession, table_dir: str, batch_id: int) -> bool:
    return commits.committed(spark, table_dir, batch_id) is not None


def write_once(rows: DataFrame, batch_id: int, table_dir: str, **facts: Any) -> None:
    """Write and commit a batch, unless it was committed before."""
    if not is_written(rows.sparkSession, table_dir, batch_id):
        rows.write.mode("overwrite").parquet(_batch_folder(table_dir, batch_id))
        commits.commit(rows.sparkSession, table_dir, batch_id, **facts)


def read_batch(spark: SparkSession, table_dir: str, batch_id: int) -> DataFrame:
    return spark.read.parquet(_batch_folder(table_dir, batch_id))


# Tables of log positions ----------------------------------------------------------


def _earlier_positions(spark: SparkSession, table_dir: str, batch_id: int, repeated: Column) -> DataFrame:
    held = spark.read.parquet(table_dir).filter((F.col("batch_id") < batch_id) & repeated)
    return held.select("partition", "offset").distinct()


def split_once(batch: DataFrame, batch_id: int, tables: dict[str, tuple[Column, list]]) -> None:
    """Write each log position of a batch once to the first table whose condition it meets.

    ``tables`` maps a folder to its condition and its columns. ``batch`` has
    ``partition`` and ``offset``; rows that share a position are copies. The
    last folder's commit stands for all of them.
    """
    spark, folders = batch.sparkSession, list(tables)
    if is_written(spark, folders[-1], batch_id):
        return
    rows = batch.distinct().persist()
    before = (commits.committed(spark, folders[-1], batch_id - 1) or {}).get("ends", {})
    spans = rows.groupBy("partition").agg(F.min("offset").alias("low"), F.max("offset").alias("high")).collect()
    new, repeated = rows, F.lit(False)
    for span in spans:
        if span["low"] <= before.get(str(span["partition"]), -1):
            repeated |= (F.col("partition") == span["partition"]) & F.col("offset").between(span["low"], span["high"])
    if any(span["low"] <= before.get(str(span["partition"]), -1) for span in spans):
        for folder in folders:
            new = new.join(_earlier_positions(spark, folder, batch_id, repeated), ["partition", "offset"], "left_anti")
    ends = before | {str(s["partition"]): max(s["high"], before.get(str(s["partition"]), -1)) for s in spans}
    for folder, (condition, columns) in tables.items():
        write_once(new.filter(condition).select(columns), batch_id, folder, ends=ends)
    rows.unpersist()


def append_once(batch: DataFrame, batch_id: int, table_dir: str) -> None:
    """Write the log positions of a batch that no earlier batch holds."""
    split_once(batch, batch_id, {table_dir: (F.lit(True), batch.columns)})


def read_table(spark: SparkSession, table_dir: str, columns: list[str]) -> DataFrame:
    """A table without its batch column."""
    return spark.read.parquet(table_dir).select(columns)


# Tables in parts ------------------------------------------------------------------


def merge_parts(
    rows: DataFrame, number: int, table_dir: str, part: Column, combine: Callable[[DataFrame], DataFrame], name: str = "part"
) -> None:
    """Merge ``rows`` into the parts of a table that they touch; the other parts keep their files.

    ``part`` gives a row's part, a whole number, and ``combine`` makes the new
    rows of a part from the old and the added ones. The commit names the folder
    of every part, ``<name>=<part>``. Merge ``number`` is done once.
    """
    spark = rows.sparkSession
    if is_written(spark, table_dir, number):
        return
    parts = (commits.newest(spark, table_dir) or {}).get("parts", {})
    touched = [str(r["part"]) for r in rows.select(part.alias("part")).distinct().collect()]
    held = [parts[p] for p in touched if p in parts]
    merged = rows.unionByName(spark.read.parquet(*held)) if held else rows
    target = f"{table_dir}/upto={number}"
    combine(merged).withColumn(name, part).write.mode("overwrite").partitionBy(name).parquet(target)
    commits.commit(spark, table_dir, number, parts=parts | {p: f"{target}/{name}={p}" for p in touched})


def read_parts(spark: SparkSession, table_dir: str) -> DataFrame | None:
    """All rows of a table written by ``merge_parts``, or None if it has none."""
    parts = (commits.newest(spark, table_dir) or {}).get("parts", {})
    return spark.read.parquet(*parts.values()) if parts else None


# Window tables --------------------------------------------------------------------


class Windows(NamedTuple):
    """A kind of window table: what names a window, its sums with their types, and the clock that closes it."""

    key: list[str]
    sums: dict[str, str]
    clock: str

    def total(self, rows: DataFrame) -> DataFrame:
        return rows.groupBy(self.key).agg(*[F.sum(name).cast(kind).alias(name) for name, kind in self.sums.items()])


def stream_times(spark: SparkSession, table_dir: str, batch_id: int) -> dict[str, dict[str, int | None]]:
    """Stream time (epoch microseconds) that each log partition had reached before a batch, per clock."""
    return (commits.committed(spark, table_dir, batch_id - 1) or {}).get("times", {})


def times_after(orders: DataFrame, before: dict[str, dict[str, int | None]]) -> dict[str, dict[str, int | None]]:
    """Stream times after a batch of orders. For the counts only orders with a key move time on."""
    at = F.unix_micros("record_ts")
    reached = orders.groupBy("partition").agg(
        F.max(F.when(F.col("key").isNotNull(), at)).alias("time_10s"), F.max(at).alias("time_1h")
    )
    after = dict(before)
    for row in reached.collect():
        old = before.get(str(row["partition"]), {})
        known = {clock: [t for t in (old.get(clock), row[clock]) if t is not None] for clock in ("time_10s", "time_1h")}
        after[str(row["partition"])] = {clock: max(times, default=None) for clock, times in known.items()}
    return after


def times_frame(spark: SparkSession, times: dict[str, dict[str, int | None]]) -> DataFrame | None:
    """``partition, time_10s, time_1h`` as a small table, or None without any."""
    rows = [(int(partition), t["time_10s"], t["time_1h"]) for partition, t in times.items()]
    if not rows:
        return None
    table = spark.createDataFrame(rows, "partition int, time_10s long, time_1h long")
    return table.select("partition", *[F.timestamp_micros(c).alias(c) for c in ("time_10s", "time_1h")])


def _merged(spark: SparkSession, table_dir: str) -> tuple[int, dict[str, str]]:
    """The last merged batch, and the folder of each merged day (days since the epoch)."""
    state = commits.newest(spark, f"{table_dir}/_merged")
    return (state["part"], state["parts"]) if state else (-1, {})


def _since(spark: SparkSession, table_dir: str, merged: int) -> list[int]:
    """Committed batches after the last merged one. Batches are numbered without gaps."""
    batches = []
    while is_written(spark, table_dir, merged + len(batches) + 1):
        batches.append(merged + len(batches) + 1)
    return batches


def _window_day() -> Column:
    return F.floor(F.unix_micros("window_start") / _DAY).cast("int")


def merge_windows(spark: SparkSession, table_dir: str, windows: Windows) -> int:
    """Add all batches since the last merge to the days they touch; returns the last merged batch.

    Other days keep their folders. Merged batches stay in place, but readers no longer open them.
    """
    merged, days = _merged(spark, table_dir)
    batches = _since(spark, table_dir, merged)
    if not batches:
        return merged
    added = spark.read.parquet(*[_batch_folder(table_dir, b) for b in batches]).select(*windows.key, *windows.sums)
    merge_parts(added, batches[-1], f"{table_dir}/_merged", _window_day(), windows.total, "day")
    return batches[-1]


def read_windows(spark: SparkSession, table_dir: str, windows: Windows, first_day: int | None = None) -> DataFrame:
    """The current value of every window, from the merged days (``first_day`` on) and the batches since."""
    merged, days = _merged(spark, table_dir)
    paths = [path for day, path in days.items() if first_day is None or int(day) >= first_day]
    paths += [_batch_folder(table_dir, b) for b in _since(spark, table_dir, merged)]
    if not paths:
        return windows.total(spark.read.parquet(table_dir)).limit(0)
    return windows.total(spark.read.parquet(*paths).select(*windows.key, *windows.sums))


def read_live_windows(spark: SparkSession, table_dir: str, windows: Windows, retention_hours: int = 24) -> DataFrame:
    """Windows that started less than ``retention_hours`` of stream time ago.

    Every log partition has its own stream time. A window is served until the
    slowest of them has passed it, as its orders may still arrive there.
    """
    merged, _ = _merged(spark, table_dir)
    last = [merged, *_since(spark, table_dir, merged)][-1]
    reached = [t[windows.clock] for t in stream_times(spark, table_dir, last + 1).values() if t[windows.clock] is not None]
    if not reached:
        return read_windows(spark, table_dir, windows)
    oldest = min(reached) - retention_hours * 3_600_000_000
    current = read_windows(spark, table_dir, windows, first_day=oldest // _DAY)
    return current.filter(F.col("window_start") > F.timestamp_micros(F.lit(oldest)))
