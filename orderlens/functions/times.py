"""Time helpers that do not depend on the session time zone.

Log and entity times are instants (``timestamp``); payload times are wall-clock
values (``timestamp_ntz``) read and written in UTC. Every conversion here goes
through epoch microseconds so that results are the same whatever
``spark.sql.session.timeZone`` says.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F



def _to_utc_naive(value) -> _dt.datetime:
    if isinstance(value, str):
        text = value.strip().replace("Z", "+00:00")
        value = _dt.datetime.fromisoformat(text)
    if isinstance(value, _dt.date) and not isinstance(value, _dt.datetime):
        value = _dt.datetime(value.year, value.month, value.day)
    if value.tzinfo is not None:
        value = value.astimezone(_dt.timezone.utc).replace(tzinfo=None)
    return value


def epoch_micros(value) -> int:
    """Epoch microseconds of an int (already micros), datetime or ISO text; naive values are UTC."""
    if isinstance(value, int):
        return value
    naive = _to_utc_naive(value)
    delta = naive - _dt.datetime(1970, 1, 1)
    return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds


def instant_literal(value) -> Column:
    """A ``timestamp`` literal for an instant; naive datetimes and text are UTC."""
    return F.timestamp_micros(F.lit(epoch_micros(value)))


def wall_time_literal(value) -> Column:
    """A ``timestamp_ntz`` literal from a datetime or text, read as UTC wall time."""
    naive = _to_utc_naive(value)
    return F.lit(naive.isoformat(sep=" ")).cast("timestamp_ntz")


def now_wall_time(now=None) -> Column:
    """The processing clock as UTC wall time, or a fixed value or column when given."""
    if isinstance(now, Column):
        return now
    if now is None:
        return ntz_from_micros(F.unix_micros(F.current_timestamp()))
    return wall_time_literal(now)


def ntz_from_micros(micros: Column) -> Column:
    """UTC wall time (``timestamp_ntz``) of epoch microseconds."""
    return F.timestamp_add("MICROSECOND", micros, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


def instant_of_wall_time(wall: Column) -> Column:
    """The instant that a UTC wall-clock time names."""
    return F.concat(wall.cast("string"), F.lit("Z")).try_cast("timestamp")


def utc_wall_time(instant: Column) -> Column:
    """An instant as UTC wall-clock time, microseconds kept."""
    return ntz_from_micros(F.unix_micros(instant))


def floor_micros(micros: Column, unit: int) -> Column:
    return micros - F.pmod(micros, F.lit(unit))


def floor_instant(instant: Column, unit_micros: int) -> Column:
    """Truncate an instant to an epoch-aligned multiple of ``unit_micros``."""
    return F.timestamp_micros(floor_micros(F.unix_micros(instant), unit_micros))


def truncate_millis(instant: Column) -> Column:
    return F.timestamp_millis(F.unix_millis(instant))


def wire_time_text(wall: Column) -> Column:
    """Format wall time as ``yyyy-MM-dd'T'HH:mm:ss``, dropping fractions."""
    return F.format_string(
        "%04d-%02d-%02dT%02d:%02d:%02d",
        F.year(wall),
        F.month(wall),
        F.dayofmonth(wall),
        F.hour(wall),
        F.minute(wall),
        F.second(wall),
    )


# Shape of ``yyyy-MM-dd'T'HH:mm:ss`` with every digit replaced by ``#``.
_WIRE_TIME_SHAPE = "####-##-##T##:##:##"


def parse_wire_time(text: Column) -> Column:
    """Parse ``yyyy-MM-dd'T'HH:mm:ss`` text to wall time; null unless it fits exactly.

    The shape is checked by mapping digits to ``#`` (no regular expression),
    so the cast only sees ``yyyy-MM-dd HH:mm:ss``; it returns null for
    impossible values such as February 30, hour 24 or second 60.
    """
    shape = F.translate(text, "0123456789", "##########") == F.lit(_WIRE_TIME_SHAPE)
    iso = F.concat(F.substring(text, 1, 10), F.lit(" "), F.substring(text, 12, 8))
    return F.when(shape, iso.try_cast("timestamp_ntz"))
