"""Exact decimal parsing of untrusted number text.

Prices must never be rounded: a value is accepted only when the target
decimal type holds it exactly. Casting text to a decimal rounds half-up, so
every parse is checked against the digits that the cast would have dropped.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain number: optional minus sign, digits, optional fraction, optional exponent.
NUMBER_TEXT = r"^-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"

# Number text without an exponent, and with one (as JSON parsers write "1.0E-7").
_PLAIN = r"^-?[0-9]*(\.[0-9]*)?\z"
_EXPONENT = r"^-?([0-9]*)(?:\.([0-9]*))?[eE]([+-]?[0-9]+)\z"


def exact_decimal(text: Column, precision: int, scale: int) -> Column:
    """``text`` (a well-formed number) as ``decimal(precision, scale)`` when exact, else null.

    Plain text with at most 18 decimals is compared with an exact parse at 18
    decimals, which needs no regular expression; longer fractions are
    rejected if a non-zero digit follows the ``scale``-th decimal. Exponent
    text ``<digits>[.<digits>]e<exp>`` has ``len(fraction) - trailing zeros -
    exp`` decimal places, which must not exceed ``scale``. Text that
    overflows the integer digits gives null.
    """
    target = text.try_cast(f"decimal({precision},{scale})")
    wide = text.try_cast("decimal(38,18)")
    has_exponent = (F.instr(text, "e") + F.instr(text, "E")) > 0
    dot = F.instr(text, ".")
    fraction_digits = F.when(dot > 0, F.length(text) - dot).otherwise(F.lit(0))
    dropped = rf"^-?[0-9]*\.[0-9]{{{scale}}}[0-9]*[1-9]" if scale > 0 else r"^-?[0-9]*\.[0-9]*[1-9]"

    def part(i: int) -> Column:
        return F.regexp_extract(text, _EXPONENT, i)

    digits = F.concat(part(1), part(2))
    significant = F.regexp_replace(digits, "0+$", "")
    zeros = F.length(digits) - F.length(significant)
    places = F.try_subtract((F.length(part(2)) - zeros).cast("bigint"), part(3).try_cast("bigint"))
    exponent_exact = text.rlike(_EXPONENT) & F.coalesce(
        (F.length(significant) == 0) | (places <= F.lit(scale)), F.lit(False)
    )
    exact = (
        F.when(has_exponent, exponent_exact)
        .when(fraction_digits <= 18, wide == target)
        .otherwise(text.rlike(_PLAIN) & ~text.rlike(dropped))
    )
    zero = F.lit(0).cast(f"decimal({precision},{scale})")
    exponent_zero = has_exponent & text.rlike(_EXPONENT) & (F.length(significant) == 0)
    return F.when(exponent_zero, zero).when(exact & target.isNotNull(), target)
