"""Strict, typed field access on JSON text, evaluated in the JVM.

The payload is parsed once into a variant. Each field is then checked for
presence, explicit null and JSON type before its value is taken, so a string
``"3"`` is never mistaken for the number ``3`` and an absent field is told
apart from ``null``.

Work is staged so that every step runs once per record: the parse, the
field lookups, the type names and texts, and finally the typed values. Each
stage is produced by a one-row ``inline``, which the optimizer does not
merge into later filters; without that, a filter on the reject reason would
be pushed below the projection and repeat the whole decode.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.functions.numbers import NUMBER_TEXT, exact_decimal
from orderlens.functions.times import parse_wire_time

_INTEGER_TYPES = ["BIGINT", "INT", "SMALLINT", "TINYINT"]
_FLOAT_TYPES = ["DOUBLE", "FLOAT"]
# The next number outside of strings, after all that comes before it. Possessive, so that long texts need no stack.
_NEXT_NUMBER = r'\G((?:[^"0-9\-]++|"(?:[^"\\]++|\\.)*+")*+)(-?[0-9][0-9.eE+\-]*+)'


def evaluate_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns computed exactly once per row (see the module notes)."""
    names = list(columns)
    packed = F.inline(F.array(F.struct(*[columns[n].alias(n) for n in names])))
    return df.select("*", packed)


def _object(text: Column, wrapped: Column) -> Column:
    """``wrapped`` (the parse of ``[ text, hash of text ]``) holds exactly one value before the hash, a JSON object.

    The parser stops at the first closing bracket. Text after the payload's
    first value therefore hides the hash or moves it, even if it closes the
    bracket itself. A value that parses and starts with ``{`` is an object.
    """
    starts = text.startswith("{") | text.rlike(r"^[ \t\r\n]+\{")
    single = (
        F.variant_get(wrapped, "$[0]", "variant").isNotNull()
        & F.coalesce(F.try_variant_get(wrapped, "$[1]", "bigint") == F.xxhash64(text), F.lit(False))
        & F.variant_get(wrapped, "$[2]", "variant").isNull()
    )
    return wrapped.isNotNull() & single & starts


def parse_documents(df: DataFrame, value: str, names: list[str], eager: list[str] | None = None) -> DataFrame:
    """Parse a payload column once and expose each named top-level field.

    Adds ``_json`` (the parse of the payload wrapped in brackets, null when it
    is not JSON), ``_is_object`` (exactly one value, an object), and
    per field ``_node_<name>`` (its variant), ``_kind_<name>`` (its JSON type
    name: null when absent, ``VOID`` for an explicit null) and, for the fields
    in ``eager`` (default: all), ``_text_<name>`` (the string, or a number as
    written). Other texts are taken lazily by ``JsonField.text``, so queries
    that never output them do not compute them.
    """
    text = F.col(value).cast("string")
    wrapped = F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), F.xxhash64(text).cast("string"), F.lit("]")))
    parsed = evaluate_once(df, _json=F.when(F.is_valid_utf8(text), wrapped))
    doc = F.col("_json")
    nodes = evaluate_once(
        parsed,
        _is_object=_object(text, doc),
        **{f"_node_{n}": F.variant_get(doc, f"$[0].{n}", "variant") for n in names},
    )
    typed = {}
    for n in names:
        node = F.col(f"_node_{n}")
        typed[f"_kind_{n}"] = F.schema_of_variant(node)
        if eager is None or n in eager:
            typed[f"_text_{n}"] = F.try_variant_get(node, "$", "string")
    return evaluate_once(nodes, **typed)


def written_number(text: Column, name: str) -> Column:
    """The digits of a top-level number of a JSON object as they stand in its text.

    The parser turns numbers with an exponent, or with very many digits, into
    binary ones, which round. Here all numbers are put in quotes before parsing.
    """
    quoted = F.regexp_replace(text.cast("string"), _NEXT_NUMBER, '$1"$2"')
    return F.try_variant_get(F.try_parse_json(quoted), f"$.{name}", "string")


class JsonField:
    """Presence, type and typed value of one top-level field (see ``parse_documents``).

    ``payload`` is the column that was parsed.
    """

    def __init__(self, name: str, eager: bool = True, payload: str = "value"):
        self.name = name
        self.payload = payload
        self.kind = F.col(f"_kind_{name}")
        node = F.col(f"_node_{name}")
        self.raw = F.col(f"_text_{name}") if eager else F.try_variant_get(node, "$", "string")

    @property
    def absent(self) -> Column:
        return self.kind.isNull()

    @property
    def is_null(self) -> Column:
        return self.kind == F.lit("VOID")

    @property
    def is_string(self) -> Column:
        return self.kind == F.lit("STRING")

    @property
    def is_integer(self) -> Column:
        return self.kind.isin(*_INTEGER_TYPES)

    @property
    def is_number(self) -> Column:
        return self.kind.isin(*_INTEGER_TYPES, *_FLOAT_TYPES) | self.kind.startswith("DECIMAL")

    def text(self) -> Column:
        """The string value, or the number as written for numeric fields."""
        return self.raw

    def as_int(self) -> Column:
        return F.when(self.is_integer, self.raw.try_cast("int"))

    def number_text(self) -> Column:
        """Number text of a JSON number, digit by digit, or of a string holding a plain number."""
        return (
            F.when(self.kind.isin(*_FLOAT_TYPES), written_number(F.col(self.payload), self.name))
            .when(self.is_number, self.raw)
            .when(self.is_string & self.raw.rlike(NUMBER_TEXT), self.raw)
        )

    def decimal(self, precision: int, scale: int) -> Column:
        return exact_decimal(self.number_text(), precision, scale)

    def wire_time(self) -> Column:
        return F.when(self.is_string, parse_wire_time(self.raw))


# Reject reasons over typed columns: each is null when the rule holds.


def required_string(f: JsonField) -> Column:
    return (
        F.when(f.absent, F.lit(f"missing {f.name}"))
        .when(f.is_null, F.lit(f"null {f.name}"))
        .when(~f.is_string, F.lit(f"{f.name} is not a string"))
    )


def optional_string(f: JsonField) -> Column:
    return F.when(f.absent, F.lit(None)).when(f.is_null, F.lit(f"null {f.name}")).when(
        ~f.is_string, F.lit(f"{f.name} is not a string")
    )


def required_int(f: JsonField, value: Column) -> Column:
    return (
        F.when(f.absent, F.lit(f"missing {f.name}"))
        .when(f.is_null, F.lit(f"null {f.name}"))
        .when(~f.is_integer, F.lit(f"{f.name} is not a JSON integer"))
        .when(value.isNull(), F.lit(f"{f.name} out of int range"))
    )


def required_decimal(f: JsonField, value: Column, precision: int, scale: int) -> Column:
    return (
        F.when(f.absent, F.lit(f"missing {f.name}"))
        .when(f.is_null, F.lit(f"null {f.name}"))
        .when(f.number_text().isNull(), F.lit(f"{f.name} is not a number"))
        .when(value.isNull(), F.lit(f"{f.name} not exact in decimal({precision},{scale})"))
    )


def optional_wire_time(f: JsonField, value: Column) -> Column:
    return (
        F.when(f.absent, F.lit(None))
        .when(f.is_null, F.lit(f"null {f.name}"))
        .when(~f.is_string, F.lit(f"{f.name} is not a string"))
        .when(value.isNull(), F.lit(f"{f.name} not in yyyy-MM-dd'T'HH:mm:ss"))
    )


def required_wire_time(f: JsonField, value: Column) -> Column:
    return F.when(f.absent, F.lit(f"missing {f.name}")).otherwise(optional_wire_time(f, value))


def required_choice(f: JsonField, choices: list[str]) -> Column:
    return F.coalesce(
        required_string(f),
        F.when(~f.raw.isin(*choices), F.lit(f"{f.name} not one of {', '.join(choices)}")),
    )


def payload_reason(value: Column) -> Column:
    """Why a record payload is not one JSON object, or null when it is one.

    Needs the ``_json`` and ``_is_object`` columns of ``parse_documents``.
    """
    return (
        F.when(F.col("_is_object"), F.lit(None).cast("string"))
        .when(value.isNull(), F.lit("tombstone"))
        .when(F.octet_length(value) == 0, F.lit("empty value"))
        .when(~F.is_valid_utf8(value.cast("string")), F.lit("value is not UTF-8"))
        .when(F.col("_json").isNull(), F.lit("malformed JSON"))
        .when(~F.col("_is_object"), F.lit("value is not one JSON object"))
    )
