"""Plain-Python versions of the decoding and window rules, used as test oracles.

They work record by record on collected rows of small test tables, with the
standard ``json`` module and exact ``Decimal`` arithmetic.
"""

from __future__ import annotations

import datetime as dt
import json
import re
from decimal import ROUND_DOWN, Decimal, InvalidOperation, localcontext

WIRE_TIME = re.compile(r"^(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})$")
NUMBER_TEXT = re.compile(r"^-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?")
INT_MIN, INT_MAX = -(2**31), 2**31 - 1


class Reject(Exception):
    pass


def _pairs(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise Reject("duplicate key")
    return dict(pairs)


def _no_constant(name):
    raise Reject("non-standard number")


def parse_object(value: bytes | None):
    if value is None or len(value) == 0:
        raise Reject("no value")
    try:
        text = value.decode("utf-8")
    except UnicodeDecodeError:
        raise Reject("not utf-8")
    try:
        obj = json.loads(text, parse_float=Decimal, object_pairs_hook=_pairs, parse_constant=_no_constant)
    except (ValueError, RecursionError):
        raise Reject("malformed")
    if not isinstance(obj, dict):
        raise Reject("not an object")
    return obj


def exact(value: Decimal, scale: int, int_digits: int) -> Decimal:
    """``value`` at ``scale`` decimals when that loses nothing and it fits."""
    with localcontext() as ctx:
        ctx.prec = 200
        if not value.is_finite():
            raise Reject("not finite")
        if abs(value) >= Decimal(10) ** int_digits:
            raise Reject("too large")
        q = Decimal(1).scaleb(-scale)
        try:
            fixed = value.quantize(q, rounding=ROUND_DOWN)
        except InvalidOperation:
            raise Reject("inexact")
        if fixed != value:
            raise Reject("inexact")
        return fixed


def _string(obj, name, required=True, default=None):
    if name not in obj:
        if required:
            raise Reject(f"missing {name}")
        return default
    v = obj[name]
    if not isinstance(v, str):
        raise Reject(f"bad {name}")
    return v


def _int(obj, name):
    v = obj.get(name, None)
    if name not in obj or v is None or isinstance(v, bool) or not isinstance(v, int):
        raise Reject(f"bad {name}")
    if not INT_MIN <= v <= INT_MAX:
        raise Reject(f"range {name}")
    return v


def _price(obj, name, scale=6, int_digits=18):
    if name not in obj:
        raise Reject("missing price")
    v = obj[name]
    if isinstance(v, bool) or v is None:
        raise Reject("bad price")
    if isinstance(v, int):
        d = Decimal(v)
    elif isinstance(v, Decimal):
        d = v
    elif isinstance(v, str) and NUMBER_TEXT.fullmatch(v):
        d = Decimal(v)
    else:
        raise Reject("bad price")
    return exact(d, scale, int_digits)


def wire_time(text: str) -> dt.datetime:
    m = WIRE_TIME.match(text)
    if not m:
        raise Reject("time pattern")
    try:
        return dt.datetime(*[int(g) for g in m.groups()])
    except ValueError:
        raise Reject("time value")


def decode_order(value: bytes | None, now: dt.datetime) -> dict:
    """The JSON order rules; raises Reject for invalid payloads."""
    obj = parse_object(value)
    order = {
        "order_id": _string(obj, "orderId"),
        "customer_id": _string(obj, "customerId"),
        "quantity": _int(obj, "quantity"),
        "price": _price(obj, "price"),
        "event_type": _string(obj, "eventType", False, "ORDER_CREATED"),
        "status": _string(obj, "status", False, "PENDING"),
    }
    if "timestamp" in obj:
        ts = obj["timestamp"]
        if not isinstance(ts, str):
            raise Reject("bad timestamp")
        order["order_ts"] = wire_time(ts)
    else:
        order["order_ts"] = now
    return order


def micros(ts: dt.datetime) -> int:
    if ts.tzinfo is not None:
        ts = ts.astimezone(dt.timezone.utc).replace(tzinfo=None)
    d = ts - dt.datetime(1970, 1, 1)
    return (d.days * 86400 + d.seconds) * 1_000_000 + d.microseconds


def late_flags(orders: list[dict]) -> dict:
    """Running stream time per partition in offset order, as the live stores apply it."""
    out = {}
    by_part: dict = {}
    for o in orders:
        by_part.setdefault(o["partition"], []).append(o)
    for rows in by_part.values():
        rows.sort(key=lambda o: o["offset"])
        s10 = s1h = None
        for o in rows:
            t = micros(o["record_ts"])
            s1h = t if s1h is None else max(s1h, t)
            if o["key"] is not None:
                s10 = t if s10 is None else max(s10, t)
            w10 = t - t % 10_000_000
            w1h = t - t % 3_600_000_000
            day = 86_400_000_000
            late10 = None if o["key"] is None else (w10 + day <= s10)
            out[(o["partition"], o["offset"])] = (late10, w1h + day <= s1h)
    return out


def comparison(record_times_us: list[int], as_of_us: int) -> tuple[int, int]:
    """Current and previous five-minute counts from keyed orders' record times."""
    a = as_of_us - as_of_us % 1000
    cur = prev = 0
    for t in record_times_us:
        if t > a:
            continue
        w = t - t % 10_000_000
        if a - 300_000_000 <= w <= a:
            cur += 1
        if a - 600_000_000 <= w <= a - 300_000_000:
            prev += 1
    return cur, prev

