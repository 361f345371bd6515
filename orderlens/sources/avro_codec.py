"""Avro binary record reader used inside ``mapInArrow`` tasks.

Spark's Avro functions are not always installed, so decoding of framed
record bodies happens here, one Arrow batch at a time on the executors. The
reader resolves fields by name: the writer schema says how to walk the
bytes, and only the wanted fields are kept, so added or reordered fields are
harmless. This module depends on the standard library, numpy and pyarrow only.
"""

from __future__ import annotations

import json

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


class AvroError(ValueError):
    """A record body that does not match its writer schema."""


class _Reader:
    __slots__ = ("buf", "pos")

    def __init__(self, buf: bytes):
        self.buf = buf
        self.pos = 0

    def long(self) -> int:
        shift = 0
        result = 0
        buf = self.buf
        while True:
            if self.pos >= len(buf):
                raise AvroError("truncated body")
            b = buf[self.pos]
            self.pos += 1
            result |= (b & 0x7F) << shift
            if not b & 0x80:
                break
            shift += 7
            if shift > 63:
                raise AvroError("varint too long")
        return (result >> 1) ^ -(result & 1)

    def raw(self, n: int) -> bytes:
        if n < 0:
            raise AvroError("negative length")
        end = self.pos + n
        if end > len(self.buf):
            raise AvroError("truncated body")
        out = self.buf[self.pos : end]
        self.pos = end
        return out

    def bytes_(self) -> bytes:
        return self.raw(self.long())

    def string(self) -> bytes:
        """A string's UTF-8 bytes; fields that are kept are decoded (and checked) later."""
        return self.bytes_()


_PRIMITIVES = {"null", "boolean", "int", "long", "float", "double", "bytes", "string"}


def _resolve(avro_type, named: dict):
    """Normalise a schema node into a small tuple tree, registering named types."""
    if isinstance(avro_type, str):
        if avro_type in _PRIMITIVES:
            return (avro_type, None)
        if avro_type in named:
            return named[avro_type]
        raise AvroError(f"unknown type {avro_type}")
    if isinstance(avro_type, list):
        return ("union", [_resolve(t, named) for t in avro_type])
    kind = avro_type.get("type")
    if kind == "record":
        node = ("record", [])
        named[avro_type["name"]] = node
        for f in avro_type["fields"]:
            node[1].append((f["name"], _resolve(f["type"], named)))
        return node
    if kind == "enum":
        node = ("enum", list(avro_type["symbols"]))
        named[avro_type["name"]] = node
        return node
    if kind == "fixed":
        node = ("fixed", int(avro_type["size"]))
        named[avro_type["name"]] = node
        return node
    if kind == "array":
        return ("array", _resolve(avro_type["items"], named))
    if kind == "map":
        return ("map", _resolve(avro_type["values"], named))
    if kind == "bytes" and avro_type.get("logicalType") == "decimal":
        return ("decimal", int(avro_type.get("scale", 0)))
    return _resolve(kind, named)


def parse_schema(schema_json: str):
    """Parse a writer schema into the tree the reader walks."""
    node = _resolve(json.loads(schema_json), {})
    if node[0] != "record":
        raise AvroError("writer schema is not a record")
    return node


def _read(r: _Reader, node):
    kind, arg = node
    if kind == "null":
        return None
    if kind in ("int", "long"):
        return r.long()
    if kind == "string":
        return ("string", r.string())
    if kind == "bytes":
        return r.bytes_()
    if kind == "decimal":
        raw = r.bytes_()
        return ("decimal", int.from_bytes(raw, "big", signed=True) if raw else 0, arg)
    if kind == "enum":
        index = r.long()
        if not 0 <= index < len(arg):
            raise AvroError("enum index out of range")
        return arg[index]
    if kind == "boolean":
        b = r.raw(1)[0]
        if b > 1:
            raise AvroError("bad boolean")
        return b == 1
    if kind == "float":
        r.raw(4)
        return None
    if kind == "double":
        r.raw(8)
        return None
    if kind == "fixed":
        return r.raw(arg)
    if kind == "union":
        index = r.long()
        if not 0 <= index < len(arg):
            raise AvroError("union index out of range")
        return _read(r, arg[index])
    if kind == "record":
        return {name: _read(r, sub) for name, sub in arg}
    if kind in ("array", "map"):
        out = []
        while True:
            count = r.long()
            if count == 0:
                break
            if count < 0:
                count = -count
                r.long()
            for _ in range(count):
                if kind == "map":
                    r.string()
                out.append(_read(r, arg))
        return out
    raise AvroError(f"unsupported type {kind}")


def read_record(body: bytes, schema) -> dict:
    """Decode one record body; the whole body must be consumed."""
    r = _Reader(body)
    record = _read(r, schema)
    if r.pos != len(body):
        raise AvroError("trailing bytes after record")
    return record


# Output columns of the entity decoder, as Arrow types.
ENTITY_ARROW_FIELDS = [
    ("order_id", pa.string()),
    ("customer_id", pa.string()),
    ("quantity", pa.int32()),
    ("price_unscaled", pa.int64()),
    ("status", pa.string()),
    ("created_ms", pa.int64()),
    ("updated_ms", pa.int64()),
    ("version", pa.int64()),
    ("decode_error", pa.string()),
]

_INT_MIN, _INT_MAX = -(2**31), 2**31 - 1
_PRICE_LIMIT = 10**10  # decimal(10,2): at most ten digits in all
# Epoch milliseconds of 0001-01-01T00:00:00Z and 9999-12-31T23:59:59.999Z.
_MIN_MILLIS, _MAX_MILLIS = -62_135_596_800_000, 253_402_300_799_999


def entity_from_record(record: dict, statuses: list[str]) -> tuple:
    """Pick the order entity fields by name and check their ranges."""

    def need(name):
        if name not in record:
            raise AvroError(f"missing field {name}")
        value = record[name]
        if value is None:
            raise AvroError(f"null field {name}")
        return value

    order_id, customer_id = need("orderId"), need("customerId")
    if not (isinstance(order_id, tuple) and order_id[0] == "string"):
        raise AvroError("id field is not a string")
    if not (isinstance(customer_id, tuple) and customer_id[0] == "string"):
        raise AvroError("id field is not a string")
    try:
        order_id, customer_id = order_id[1].decode("utf-8"), customer_id[1].decode("utf-8")
    except UnicodeDecodeError as exc:
        raise AvroError("string is not UTF-8") from exc
    quantity = need("quantity")
    if isinstance(quantity, bool) or not isinstance(quantity, int) or not _INT_MIN <= quantity <= _INT_MAX:
        raise AvroError("quantity is not an int")
    price = need("price")
    if not (isinstance(price, tuple) and price[0] == "decimal"):
        raise AvroError("price is not a decimal")
    _, unscaled, scale = price
    if scale < 2:
        unscaled *= 10 ** (2 - scale)
    elif scale > 2:
        unscaled, rest = divmod(unscaled, 10 ** (scale - 2))
        if rest:
            raise AvroError("price has more than two decimals")
    if not -_PRICE_LIMIT < unscaled < _PRICE_LIMIT:
        raise AvroError("price does not fit decimal(10,2)")
    status = need("status")
    if isinstance(status, tuple) and status[0] == "string":
        try:
            status = status[1].decode("utf-8")
        except UnicodeDecodeError as exc:
            raise AvroError("string is not UTF-8") from exc
    if status not in statuses:
        raise AvroError("status is not an order state")
    created, updated, version = need("createdAt"), need("updatedAt"), need("version")
    for v in (created, updated, version):
        if isinstance(v, bool) or not isinstance(v, int):
            raise AvroError("time or version is not a long")
    for v in (created, updated):
        if not _MIN_MILLIS <= v <= _MAX_MILLIS:
            raise AvroError("time outside years 1 to 9999")
    return (order_id, customer_id, quantity, unscaled, status, created, updated, version, None)


# Columnar decoding -----------------------------------------------------------
#
# All records of one writer schema in a batch are walked together: every step
# (a varint, a length-prefixed string, an enum index, a decimal) is a handful
# of numpy operations over the whole group instead of a Python loop per
# record. Records the columnar reader cannot settle (decimals longer than
# eight bytes, strings that are not UTF-8) and schemas with nested types go
# through the record-at-a-time reader above, which defines the rules.

_ERRORS = [
    None,
    "truncated body",
    "varint too long",
    "negative length",
    "enum index out of range",
    "union index out of range",
    "trailing bytes after record",
    "bad boolean",
]
_TRUNCATED, _LONG_VARINT, _NEG_LEN, _BAD_ENUM, _BAD_UNION, _TRAILING, _BAD_BOOL = range(1, 8)
_FALLBACK = -1

# Wanted fields and the kind the columnar reader expects for each.
_WANTED = {
    "orderId": "string",
    "customerId": "string",
    "quantity": "long",
    "price": "decimal",
    "status": "enum",
    "createdAt": "long",
    "updatedAt": "long",
    "version": "long",
}


class _Group:
    """Cursor state for the records of one writer schema."""

    def __init__(self, data, starts, ends):
        self.data = data
        self.pos = starts.copy()
        self.end = ends
        self.err = np.zeros(len(starts), dtype=np.int16)

    def fail(self, mask, code):
        hit = (self.err == 0) & mask
        if hit.any():
            self.err[hit] = code

    def live(self, mask):
        return mask & (self.err == 0)

    def varint(self, mask):
        mask = self.live(mask)
        result = np.zeros(len(self.pos), dtype=np.uint64)
        active = mask.copy()
        used = np.zeros(len(self.pos), dtype=np.int64)
        for k in range(10):
            if not active.any():
                break
            at = self.pos + k
            lost = active & (at >= self.end)
            if lost.any():
                self.fail(lost, _TRUNCATED)
                active &= ~lost
            b = self.data[np.where(active, at, 0)].astype(np.uint64) * active
            result |= (b & np.uint64(0x7F)) << np.uint64(7 * k)
            used += active
            active &= (b & np.uint64(0x80)) != 0
        if active.any():
            self.fail(active, _LONG_VARINT)
        self.pos = np.where(mask, self.pos + used, self.pos)
        return (result >> np.uint64(1)).astype(np.int64) ^ -((result & np.uint64(1)).astype(np.int64))

    def skip(self, mask, size):
        mask = self.live(mask)
        ok = mask & (self.pos + size <= self.end)
        self.fail(mask & ~ok, _TRUNCATED)
        start = self.pos
        self.pos = np.where(ok, self.pos + size, self.pos)
        return start, ok

    def bytes_(self, mask):
        length = self.varint(mask)
        mask = self.live(mask)
        self.fail(mask & (length < 0), _NEG_LEN)
        mask = self.live(mask)
        size = np.where(mask, length, 0)
        start, ok = self.skip(mask, size)
        return start, np.where(ok, size, 0)

    def read(self, node, mask):
        """Read one value of ``node`` for the rows in ``mask``; returns (kind, payload)."""
        kind, arg = node
        if kind == "null":
            return "null", None
        if kind in ("int", "long"):
            return "long", self.varint(mask)
        if kind in ("string", "bytes"):
            return kind, self.bytes_(mask)
        if kind == "decimal":
            return "decimal", (self.bytes_(mask), arg)
        if kind == "enum":
            index = self.varint(mask)
            self.fail(self.live(mask) & ((index < 0) | (index >= len(arg))), _BAD_ENUM)
            return "enum", (index, arg)
        if kind == "boolean":
            start, ok = self.skip(mask, 1)
            self.fail(ok & (self.data[np.where(ok, start, 0)] > 1), _BAD_BOOL)
            return "boolean", None
        if kind == "float":
            self.skip(mask, 4)
            return "float", None
        if kind == "double":
            self.skip(mask, 8)
            return "double", None
        if kind == "fixed":
            self.skip(mask, arg)
            return "fixed", None
        if kind == "union":
            branch = self.varint(mask)
            live = self.live(mask)
            self.fail(live & ((branch < 0) | (branch >= len(arg))), _BAD_UNION)
            values = []
            for i, sub in enumerate(arg):
                values.append((i, self.read(sub, self.live(mask) & (branch == i)), sub[0]))
            return "union", (branch, values)
        raise AvroError(f"unsupported type {kind}")


def _columnar_supported(schema) -> bool:
    def flat(node):
        kind, arg = node
        if kind in ("record", "array", "map"):
            return False
        if kind == "union":
            return all(flat(s) for s in arg)
        return True

    for name, node in schema[1]:
        if not flat(node):
            return False
        if name in _WANTED:
            kinds = [s[0] for s in node[1] if s[0] != "null"] if node[0] == "union" else [node[0]]
            expected = _WANTED[name]
            accepted = {"long": ("int", "long"), "string": ("string",), "decimal": ("decimal",), "enum": ("enum",)}
            if len(kinds) != 1 or kinds[0] not in accepted[expected]:
                return False
    return True


def _strings(data, start, length, valid):
    length = np.where(valid, length, 0)
    offsets = np.zeros(len(length) + 1, dtype=np.int64)
    np.cumsum(length, out=offsets[1:])
    index = np.repeat(start - offsets[:-1], length) + np.arange(offsets[-1], dtype=np.int64)
    raw = data[index].tobytes()
    arr = pa.Array.from_buffers(pa.binary(), len(length), [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(raw)])
    return arr.cast(pa.string())


def _decimal_values(data, start, length):
    """Two's complement big-endian integers of up to eight bytes."""
    acc = np.zeros(len(start), dtype=np.uint64)
    for j in range(8):
        within = j < length
        b = np.where(within, data[np.where(within, start + j, 0)], 0).astype(np.uint64)
        acc = np.where(within, (acc << np.uint64(8)) | b, acc)
    first = np.where(length > 0, data[np.where(length > 0, start, 0)], 0)
    negative = (length > 0) & (first >= 0x80)
    short = np.minimum(length, 7).astype(np.uint64) * np.uint64(8)
    signed = acc.view(np.int64)
    adjust = np.where(negative & (length < 8), (np.uint64(1) << short).view(np.int64), 0)
    return signed - adjust


def decode_group(data, starts, ends, schema, statuses):
    """Decode records of one writer schema; returns (columns, messages, fallback mask)."""
    g = _Group(data, starts, ends)
    everyone = np.ones(len(starts), dtype=bool)
    found = {}
    for name, node in schema[1]:
        payload = g.read(node, everyone)
        if name in _WANTED:
            found[name] = payload
    g.fail(g.pos != g.end, _TRAILING)

    n = len(starts)
    out = {}
    fallback = np.zeros(n, dtype=bool)
    msgs = np.array([_ERRORS[c] if c > 0 else None for c in range(len(_ERRORS))], dtype=object)[g.err]
    pending = g.err == 0

    def set_msg(mask, text):
        nonlocal pending
        hit = pending & mask
        msgs[hit] = text
        pending = pending & ~hit

    def unwrap(payload):
        kind, value = payload
        if kind != "union":
            return kind, value, np.zeros(n, dtype=bool)
        branch, options = value
        for _, (sub_kind, sub_value), raw_kind in options:
            if raw_kind != "null":
                return sub_kind, sub_value, np.isin(branch, [i for i, _, k in options if k == "null"])
        return "null", None, np.ones(n, dtype=bool)

    values = {}
    for name in ["orderId", "customerId", "quantity", "price", "status", "createdAt", "updatedAt", "version"]:
        if name not in found:
            set_msg(everyone, f"missing field {name}")
            values[name] = None
            continue
        kind, value, is_null = unwrap(found[name])
        set_msg(is_null, f"null field {name}")
        values[name] = (kind, value)
        if name == "customerId" and values["orderId"]:
            for field, col in (("orderId", "order_id"), ("customerId", "customer_id")):
                start, length = values[field][1]
                try:
                    out[col] = _strings(data, start, length, pending)
                except (pa.ArrowInvalid, UnicodeDecodeError):
                    fallback |= pending
                    out[col] = pa.nulls(n, pa.string())
        elif name == "quantity":
            set_msg((value < _INT_MIN) | (value > _INT_MAX), "quantity is not an int")
            out["quantity"] = np.where(pending, value, 0).astype(np.int32)
        elif name == "price":
            (start, length), scale = value
            fallback |= pending & (length > 8)
            unscaled = _decimal_values(data, start, np.minimum(length, 8))
            if scale < 2:
                limit = _PRICE_LIMIT // 10 ** (2 - scale)
                set_msg(~((unscaled > -limit) & (unscaled < limit)), "price does not fit decimal(10,2)")
                unscaled = np.where(pending, unscaled, 0) * 10 ** (2 - scale)
            elif scale > 2:
                step = 10 ** (scale - 2)
                set_msg(np.mod(unscaled, step) != 0, "price has more than two decimals")
                unscaled = np.floor_divide(unscaled, step)
            set_msg(~((unscaled > -_PRICE_LIMIT) & (unscaled < _PRICE_LIMIT)), "price does not fit decimal(10,2)")
            out["price_unscaled"] = unscaled
        elif name == "status":
            index, symbols = value
            names = np.array(symbols + [None], dtype=object)
            symbol = names[np.where((index >= 0) & (index < len(symbols)), index, len(symbols))]
            set_msg(~np.isin(symbol, statuses), "status is not an order state")
            out["status"] = symbol
        elif name == "createdAt":
            out["created_ms"] = value
        elif name == "updatedAt":
            out["updated_ms"] = value
        elif name == "version":
            out["version"] = value
    if "created_ms" in out and "updated_ms" in out:
        bad = np.zeros(n, dtype=bool)
        for col in ("created_ms", "updated_ms"):
            bad |= (out[col] < _MIN_MILLIS) | (out[col] > _MAX_MILLIS)
        set_msg(bad, "time outside years 1 to 9999")
    msgs[fallback] = None
    return out, msgs, fallback


def _entity_arrays(out, msgs, n):
    ok = np.array([m is None for m in msgs], dtype=bool)
    mask = ~ok
    arrays = []
    for name, typ in ENTITY_ARROW_FIELDS[:-1]:
        value = out.get(name)
        if value is None:
            arrays.append(pa.nulls(n, typ))
        elif isinstance(value, pa.Array):
            arrays.append(pc.if_else(pa.array(ok), value, pa.scalar(None, typ)))
        else:
            arrays.append(pa.array(value, type=typ, mask=mask, from_pandas=False) if value.dtype != object
                          else pa.array(list(np.where(ok, value, None)), type=typ))
    arrays.append(pa.array(list(msgs), type=pa.string()))
    return arrays


def _row_arrays(rows):
    columns = list(zip(*rows)) if rows else [[] for _ in ENTITY_ARROW_FIELDS]
    return [pa.array(list(v), type=t) for (_, t), v in zip(ENTITY_ARROW_FIELDS, columns)]


def decode_entities(batches, schemas: dict[int, str], statuses: list[str], columnar: bool = True):
    """``mapInArrow`` body: decode ``body`` by ``schema_id`` into entity columns.

    Input batches carry ``schema_id`` and ``body`` (the bytes after the frame)
    plus pass-through columns, which are returned unchanged. Writer schemas
    come from ``schemas`` or, when the batch has one, a ``schema_json`` column
    (parsed once per id and task).
    """
    parsed = {}

    def schema_for(sid, text):
        if sid not in parsed:
            try:
                parsed[sid] = parse_schema(text) if text is not None else None
            except (AvroError, ValueError, KeyError, TypeError):
                parsed[sid] = None
        return parsed[sid]

    for sid, text in schemas.items():
        schema_for(sid, text)
    empty = (None,) * (len(ENTITY_ARROW_FIELDS) - 1)
    dropped = {"body", "schema_json"}
    for batch in batches:
        n = batch.num_rows
        ids_arr = batch.column("schema_id")
        ids = np.array(ids_arr.fill_null(-(2**31)).to_numpy(zero_copy_only=False), dtype=np.int64)
        has_id = np.array(ids_arr.is_valid().to_numpy(zero_copy_only=False), dtype=bool)
        body = batch.column("body")
        if "schema_json" in batch.schema.names:
            texts = batch.column("schema_json").to_pylist()
            for sid, text, ok in zip(ids.tolist(), texts, has_id.tolist()):
                if ok and sid not in parsed:
                    schema_for(sid, text)
        has_body = np.array(body.is_valid().to_numpy(zero_copy_only=False), dtype=bool)
        offsets = np.frombuffer(body.buffers()[1], dtype=np.int32, count=n + 1, offset=body.offset * 4).astype(np.int64)
        data_buf = body.buffers()[2]
        # Never without a byte: masked reads look at place 0 even if all bodies are empty.
        filled = data_buf is not None and data_buf.size > 0
        data = np.frombuffer(data_buf, dtype=np.uint8) if filled else np.zeros(1, dtype=np.uint8)

        groups, parts = [], []
        slow = []
        no_schema = ~(has_body & has_id)
        for sid in np.unique(ids[~no_schema]).tolist():
            rows = np.nonzero((ids == sid) & ~no_schema)[0]
            schema = parsed.get(sid)
            if schema is None:
                groups.append(rows)
                parts.append(_row_arrays([empty + ("unknown writer schema",)] * len(rows)))
                continue
            if not (columnar and _columnar_supported(schema)):
                slow.extend((int(r), schema) for r in rows)
                continue
            out, msgs, fallback = decode_group(data, offsets[rows], offsets[rows + 1], schema, statuses)
            fast = ~fallback
            if fast.any():
                keep = np.nonzero(fast)[0]
                arrays = _entity_arrays(out, msgs, len(rows))
                groups.append(rows[keep])
                parts.append([a.take(pa.array(keep)) for a in arrays])
            slow.extend((int(r), schema) for r in rows[fallback])
        if no_schema.any():
            rows = np.nonzero(no_schema)[0]
            groups.append(rows)
            parts.append(_row_arrays([empty + ("no record body",)] * len(rows)))
        if slow:
            rows, decoded = [], []
            for r, schema in slow:
                raw = data[offsets[r] : offsets[r + 1]].tobytes()
                try:
                    decoded.append(entity_from_record(read_record(raw, schema), statuses))
                except AvroError as exc:
                    decoded.append(empty + (str(exc),))
                rows.append(r)
            groups.append(np.array(rows, dtype=np.int64))
            parts.append(_row_arrays(decoded))

        arrays = [batch.column(i) for i in range(batch.num_columns) if batch.schema.names[i] not in dropped]
        out_names = [name for name in batch.schema.names if name not in dropped]
        if groups:
            order = np.concatenate(groups)
            inverse = np.empty(n, dtype=np.int64)
            inverse[order] = np.arange(n)
            take = pa.array(inverse)
            for k, (name, _) in enumerate(ENTITY_ARROW_FIELDS):
                arrays.append(pa.concat_arrays([p[k] for p in parts]).take(take))
                out_names.append(name)
        else:
            for name, typ in ENTITY_ARROW_FIELDS:
                arrays.append(pa.array([], type=typ))
                out_names.append(name)
        yield pa.RecordBatch.from_arrays(arrays, names=out_names)
