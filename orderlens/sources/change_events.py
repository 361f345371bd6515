"""Change events of the orders table: decoding, the current rows and every past version.

A change event is a JSON object with ``op`` (``c``, ``r``, ``u`` or ``d``), the
integers ``source.lsn`` and ``source.ts_ms``, and a row image: ``before`` for a
delete, else ``after``. Changes of a row follow each other by ``lsn``, whatever
the order of delivery; of copies with one ``lsn`` the larger position counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions import json_fields as J
from orderlens.functions.numbers import NUMBER_TEXT, exact_decimal

ROW_COLUMNS = ["id", "lsn", "customer_id", "quantity", "price", "status", "created_at", "updated_at"]
#: Log numbers per block when looking for the next change of a row.
HISTORY_BLOCK = 1 << 20
_IMAGE_FIELDS = ["id", "customer_id", "quantity", "price", "status", "created_at", "updated_at"]
# Epoch microseconds of the first and last instant of the years 1 to 9999.
_FIRST_INSTANT, _LAST_INSTANT = -62_135_596_800_000_000, 253_402_300_799_999_999


def _instant(number: Column, micros: int) -> Column:
    """The instant of a count of units of ``micros`` microseconds since the epoch, or null if out of range."""
    return F.when(
        number.between(-(-_FIRST_INSTANT // micros), _LAST_INSTANT // micros), F.timestamp_micros(number * F.lit(micros))
    )


def _reason(f: J.JsonField, right_type: Column, value: str, required: bool = False) -> Column:
    """Why a field is unusable, or null; only required fields may not be absent or null."""
    missing = F.lit(f"missing {f.name}") if required else F.lit(None)
    return (
        F.when(f.absent | f.is_null, missing)
        .when(~right_type, F.lit(f"{f.name} has the wrong type"))
        .when(F.col(value).isNull(), F.lit(f"{f.name} out of range"))
    )


def classify_changes(log: DataFrame) -> DataFrame:
    """Every record but tombstones with its change and row image, or a ``reject_reason``."""
    records = log.filter(F.col("value").isNotNull()).select(
        "partition", "offset", F.col("timestamp").alias("record_ts"), "value"
    )
    envelope = J.parse_documents(records, "value", ["op", "source", "before", "after"], eager=["op"])
    op, source = J.JsonField("op"), F.col("_node_source")
    image = J.evaluate_once(
        envelope, _image=F.when(op.text() == "d", F.col("_node_before")).otherwise(F.col("_node_after"))
    )
    nodes = {n: F.variant_get(F.col("_image"), f"$.{n}", "variant") for n in _IMAGE_FIELDS}
    nodes |= {n: F.variant_get(source, f"$.{n}", "variant") for n in ("lsn", "ts_ms")}
    found = J.evaluate_once(image, **{f"_node_{n}": node for n, node in nodes.items()})
    kinds = {f"_kind_{n}": F.schema_of_variant(F.col(f"_node_{n}")) for n in nodes}
    texts = {f"_text_{n}": F.try_variant_get(F.col(f"_node_{n}"), "$", "string") for n in nodes}
    f = {n: J.JsonField(n) for n in nodes}
    whole = {n: F.when(f[n].is_integer, f[n].text().try_cast("bigint")) for n in nodes}
    is_price = f["price"].is_string & f["price"].text().rlike(NUMBER_TEXT)
    typed = J.evaluate_once(
        J.evaluate_once(found, **kinds, **texts),
        _id=whole["id"],
        _lsn=whole["lsn"],
        _changed_at=_instant(whole["ts_ms"], 1000),
        _quantity=f["quantity"].as_int(),
        _price=F.when(is_price, exact_decimal(f["price"].text(), 24, 6)),
        _created_at=_instant(whole["created_at"], 1),
        _updated_at=_instant(whole["updated_at"], 1),
    )
    reason = F.coalesce(
        J.payload_reason(F.col("value")),
        J.required_choice(op, ["c", "r", "u", "d"]),
        _reason(f["lsn"], f["lsn"].is_integer, "_lsn", required=True),
        _reason(f["ts_ms"], f["ts_ms"].is_integer, "_changed_at", required=True),
        _reason(f["id"], f["id"].is_integer, "_id", required=True),
        _reason(f["customer_id"], f["customer_id"].is_string, "_text_customer_id"),
        _reason(f["quantity"], f["quantity"].is_integer, "_quantity"),
        _reason(f["price"], is_price, "_price"),
        _reason(f["status"], f["status"].is_string, "_text_status"),
        _reason(f["created_at"], f["created_at"].is_integer, "_created_at"),
        _reason(f["updated_at"], f["updated_at"].is_integer, "_updated_at"),
    )
    return typed.select(
        "partition",
        "offset",
        "record_ts",
        F.when(reason.isNotNull(), F.col("value")).alias("value"),
        op.text().alias("op"),
        F.col("_id").alias("id"),
        F.col("_lsn").alias("lsn"),
        F.col("_changed_at").alias("changed_at"),
        F.col("_text_customer_id").alias("customer_id"),
        F.col("_quantity").alias("quantity"),
        F.col("_price").alias("price"),
        F.col("_text_status").alias("status"),
        F.col("_created_at").alias("created_at"),
        F.col("_updated_at").alias("updated_at"),
        reason.alias("reject_reason"),
    )


def _last_by(changes: DataFrame, key: list[str]) -> DataFrame:
    """Per key the change with the largest ``lsn``, then offset, then partition."""
    order = ["lsn", "offset", "partition"]
    rest = ["op", "changed_at", *[c for c in ROW_COLUMNS if c not in ("id", "lsn")]]
    last = changes.groupBy(key).agg(F.max(F.struct(*order, *rest)).alias("last"))
    return last.select("id", *[F.col(f"last.{c}").alias(c) for c in [*order, *rest]])


def newest_changes(changes: DataFrame) -> DataFrame:
    """The last change of every row, deletes included."""
    return _last_by(changes, ["id"])


def live_rows(newest: DataFrame) -> DataFrame:
    """Of the last change of every row, those that leave a row in the table."""
    return newest.filter(F.col("op") != "d").select(ROW_COLUMNS)


def current_rows(changes: DataFrame) -> DataFrame:
    """The rows that the table holds after all changes."""
    return live_rows(newest_changes(changes))


def row_changes(changes: DataFrame) -> DataFrame:
    """Every change of every row once, deletes included."""
    return _last_by(changes, ["id", "lsn"])


def with_next(changes: DataFrame, value: Column, name: str, block: int = HISTORY_BLOCK, backwards: bool = False) -> DataFrame:
    """Adds as ``name`` the ``value`` of the row's next change (or the one before), null if there is none.

    It is found within blocks of ``block`` log numbers, and for the last change
    of a block from the first one of the row's next block, so that no task
    holds all changes of a row that changes often. ``value`` is never null.
    """
    number = F.bitwise_not("lsn") if backwards else F.col("lsn")
    placed = changes.withColumn("_number", number).withColumn("_block", F.floor(F.col("_number") / block))
    within = Window.partitionBy("id", "_block").orderBy("_number")
    placed = placed.select("*", value.alias("_value"), F.lead(value).over(within).alias("_next"), F.row_number().over(within).alias("_rank"))
    after = F.lead("_value").over(Window.partitionBy("id").orderBy("_block")).alias("_after")
    borders = placed.filter(F.col("_rank") == 1).select("id", "_block", after)
    found = placed.join(borders, ["id", "_block"]).withColumn(name, F.coalesce("_next", "_after"))
    return found.drop("_number", "_block", "_value", "_next", "_rank", "_after")


def row_history(changes: DataFrame, block: int = HISTORY_BLOCK) -> DataFrame:
    """Every version of every row with the time span in which it held; ``valid_to`` is null for current rows."""
    versions = with_next(row_changes(changes), F.col("changed_at"), "valid_to", block).filter(F.col("op") != "d")
    return versions.select(*ROW_COLUMNS, F.col("changed_at").alias("valid_from"), "valid_to")


def created_rows(changes: DataFrame) -> DataFrame:
    """Per id the row as it was created: the creation or first reading with the smallest offset, then partition."""
    rest = ["record_ts", "changed_at", "customer_id", "quantity", "price", "status", "created_at"]
    first = F.min_by(F.struct("offset", "partition", *rest), F.struct("offset", "partition")).alias("first")
    return changes.filter(F.col("op").isin("c", "r")).groupBy("id").agg(first).select("id", "first.*")
