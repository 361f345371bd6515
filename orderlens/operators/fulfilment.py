"""How long orders stay in each status, from the changes of the orders table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.sources.change_events import HISTORY_BLOCK, with_next
from orderlens.sources.sinks import materialize

#: Width of the duration cells in which ranks are counted first.
CELL_MILLIS = 60_000


def status_stays(changes: DataFrame, block: int = HISTORY_BLOCK) -> DataFrame:
    """``status, outcome, next_status, millis`` of every stay of an order in one status.

    ``changes`` are those of ``change_events.row_changes``. A stay lasts until
    the order moves to another status or is deleted; an open one has no
    duration. A missing status is a status of its own.
    """
    deleted = F.col("op") == "d"
    state = F.struct(deleted.alias("deleted"), F.when(~deleted, F.col("status")).alias("status"))
    rows = materialize(changes.select("id", "lsn", "changed_at", state.alias("state")))
    turns = with_next(rows, F.col("state"), "earlier", block, backwards=True)
    turns = materialize(turns.where(~F.col("earlier").eqNullSafe(F.col("state"))).drop("earlier"))
    stays = with_next(turns, F.struct("state", "changed_at"), "then", block).where(~F.col("state.deleted"))
    outcome = F.when(F.col("then").isNull(), "open").when(F.col("then.state.deleted"), "deleted").otherwise("moved")
    return stays.select(
        F.col("state.status").alias("status"),
        outcome.alias("outcome"),
        F.col("then.state.status").alias("next_status"),
        (F.unix_millis("then.changed_at") - F.unix_millis("changed_at")).alias("millis"),
    )


def fulfilment_times(stays: DataFrame, cell: int = CELL_MILLIS) -> DataFrame:
    """Number, median and 95th percentile (seconds) of the stays per status, outcome and next status.

    The percentiles are exact. Stays are counted per duration, and durations
    are ranked within cells after the cells themselves, so that no task ranks
    all stays of a frequent status.
    """
    group = F.struct("status", "outcome", "next_status").alias("group")
    place = F.coalesce(F.floor(F.col("millis") / cell), F.lit(0)).alias("cell")
    counts = stays.groupBy(group, place, "millis").agg(F.count(F.lit(1)).alias("n"))
    whole = Window.partitionBy("group")
    earlier = whole.orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    cells = counts.groupBy("group", "cell").agg(F.sum("n").alias("in_cell")).select(
        "group", "cell", F.coalesce(F.sum("in_cell").over(earlier), F.lit(0)).alias("before"), F.sum("in_cell").over(whole).alias("stays")
    )
    upto = F.col("before") + F.sum("n").over(Window.partitionBy("group", "cell").orderBy("millis"))
    ranked = counts.join(cells, ["group", "cell"]).withColumn("upto", upto)
    # The shortest duration up to which this many stays lie.
    seconds_at = lambda rank: F.min(F.when(F.col("upto") >= rank, F.col("millis"))) / 1000
    middle = (seconds_at(F.floor((F.col("stays") + 1) / 2)) + seconds_at(F.floor(F.col("stays") / 2) + 1)) / 2
    return ranked.groupBy("group").agg(
        F.sum("n").alias("stays"), middle.alias("median_seconds"), seconds_at(F.ceil(F.col("stays") * 95 / 100)).alias("p95_seconds")
    ).select("group.*", "stays", "median_seconds", "p95_seconds")
