"""Avro binary encoding as Spark SQL expressions.

The writer runs entirely in the JVM: each field of the writer schema becomes
an expression producing its bytes, and the record is their concatenation.
Integers are zig-zag varints, strings and bytes are length-prefixed, enums
are their symbol index, and decimals are the shortest big-endian two's
complement of the unscaled value.
"""

from __future__ import annotations

import json

from pyspark.sql import Column
from pyspark.sql import functions as F


def varint(unsigned_long: Column) -> Column:
    """Base-128 varint bytes of a long read as an unsigned 64-bit value."""
    tmp = unsigned_long
    n_bytes = F.ceil(F.length(F.bin(tmp)) / F.lit(7)).cast("int")
    return F.unhex(
        F.concat_ws(
            "",
            F.transform(
                F.sequence(F.lit(0), n_bytes - 1),
                lambda i: F.lpad(
                    F.hex(
                        F.call_function("shiftrightunsigned", tmp, i * 7).bitwiseAND(F.lit(127))
                        .bitwiseOR(F.when(i < n_bytes - 1, F.lit(128)).otherwise(F.lit(0)))
                    ),
                    2,
                    "0",
                ),
            ),
        )
    )


def zigzag(value: Column) -> Column:
    v = value.cast("bigint")
    return F.shiftleft(v, 1).bitwiseXOR(F.shiftright(v, 63))


def encode_long(value: Column) -> Column:
    return varint(zigzag(value))


def encode_bytes(payload: Column) -> Column:
    return F.concat(encode_long(F.octet_length(payload)), payload)


def encode_string(text: Column) -> Column:
    return encode_bytes(F.encode(text, "UTF-8"))


def encode_enum(symbol: Column, symbols: list[str]) -> Column:
    index = F.array_position(F.array(*[F.lit(s) for s in symbols]), symbol) - 1
    return encode_long(index)


def twos_complement(unscaled: Column) -> Column:
    """Shortest big-endian two's complement bytes of a long."""
    magnitude = F.when(unscaled < 0, F.bitwise_not(unscaled)).otherwise(unscaled)
    n_bytes = F.ceil((F.length(F.bin(magnitude)) + 1) / F.lit(8)).cast("int")
    return F.unhex(F.right(F.lpad(F.hex(unscaled), 16, "0"), n_bytes * 2))


def encode_decimal(value: Column, scale: int) -> Column:
    unscaled = (value * F.lit(10**scale)).cast("bigint")
    return encode_bytes(twos_complement(unscaled))


def _null_branch(branches: list) -> int | None:
    for i, b in enumerate(branches):
        if b == "null" or (isinstance(b, dict) and b.get("type") == "null"):
            return i
    return None


def _encode_value(value: Column | None, avro_type, named: dict) -> Column:
    if isinstance(avro_type, str) and avro_type in named:
        avro_type = named[avro_type]
    if isinstance(avro_type, list):
        null_index = _null_branch(avro_type)
        others = [i for i in range(len(avro_type)) if i != null_index]
        if value is None:
            if null_index is None:
                raise ValueError("field without a value in a union without null")
            return encode_long(F.lit(null_index))
        if len(others) != 1:
            raise ValueError("only unions of null and one type are written")
        body = F.concat(encode_long(F.lit(others[0])), _encode_value(value, avro_type[others[0]], named))
        if null_index is None:
            return body
        return F.when(value.isNull(), encode_long(F.lit(null_index))).otherwise(body)
    if value is None:
        raise ValueError("the row lacks a required field")
    if isinstance(avro_type, dict):
        kind = avro_type.get("type")
        logical = avro_type.get("logicalType")
        if kind == "enum":
            named[avro_type["name"]] = avro_type
            return encode_enum(value, avro_type["symbols"])
        if kind == "bytes" and logical == "decimal":
            return encode_decimal(value, int(avro_type.get("scale", 0)))
        if kind == "long" and logical == "timestamp-millis":
            return encode_long(F.unix_millis(value))
        if kind == "long" and logical == "timestamp-micros":
            return encode_long(F.unix_micros(value))
        return _encode_value(value, kind, named)
    if avro_type in ("int", "long"):
        return encode_long(value)
    if avro_type == "string":
        return encode_string(value)
    if avro_type == "bytes":
        return encode_bytes(value)
    if avro_type == "boolean":
        return F.when(value, F.unhex(F.lit("01"))).otherwise(F.unhex(F.lit("00")))
    raise ValueError(f"unsupported Avro type for writing: {avro_type!r}")


def encode_record(schema_json: str, columns: dict[str, Column]) -> Column:
    """Avro binary body of a record; ``columns`` maps field names to values.

    Fields the mapping lacks are written as null, which the schema must allow.
    """
    schema = json.loads(schema_json)
    named: dict = {}
    parts = []
    for field in schema["fields"]:
        parts.append(_encode_value(columns.get(field["name"]), field["type"], named))
    return F.concat(*parts)


def frame(schema_id: int, body: Column) -> Column:
    """Registry wire frame: magic byte 0, 4-byte big-endian schema id, body."""
    header = bytes([0]) + int(schema_id).to_bytes(4, "big")
    return F.concat(F.unhex(F.lit(header.hex())), body)
