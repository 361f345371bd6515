"""Find personal data: patterns propose spans, checksums confirm them, context adjusts their score.

All work is done by SQL expressions. Patterns are written so that matching
takes time in proportion to the text: runs are taken whole (possessive
quantifiers) and are only tried from their first character.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_BLOCK = 512  # array elements summed at a time by _starts


@dataclass(frozen=True)
class Kind:
    """One kind of personal data.

    ``hint`` is text that every match contains (None: a digit); ``base`` is the score of a
    confirmed match and ``context`` the words before it that raise the score.
    """

    name: str
    pattern: str
    hint: str | None
    base: float
    context: tuple[str, ...]


_LOCAL = "[A-Za-z0-9._%+-]"
#: The kinds every search reports, in report order.
BASE_KINDS = (
    Kind(
        "email",
        rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
        0.8,
        ("mail", "contact", "write to"),
    ),
    Kind("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", None, 0.6, ("ip", "address", "host", "server")),
    Kind("card", r"[0-9](?:[\x20-]?[0-9])++", None, 0.7, ("card", "visa", "credit", "payment", "karte", "carte")),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", "+", 0.6, ("phone", "call", "tel", "mobile", "fax")),
)
#: Countries by the length of their account numbers, which tells where a number ends and the next word begins.
IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK FI FK FO GL NL SD",
    19: "MK SI",
    20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST",
    26: "DZ IR IS TR",
    27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG",
    29: "BR EG PS QA UA",
    30: "JO KW MU YE",
    31: "MT SC",
    32: "LC",
    33: "RU",
}


def _iban_pattern(length: int, countries: str) -> str:
    """Numbers of ``length`` characters, written in one piece or in groups of four."""
    groups, rest = divmod(length - 4, 4)
    last = rf"\x20?[A-Z0-9]{{{rest}}}" if rest else ""
    return rf"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?:\x20?[A-Z0-9]{{4}}){{{groups}}}{last}"


#: Account numbers, confirmed by their mod-97 checksum.
IBAN = Kind(
    "iban",
    r"(?<![A-Za-z0-9])(?=[A-Z]{2}[0-9]{2})(?:"
    + "|".join(_iban_pattern(*entry) for entry in IBAN_COUNTRIES.items())
    + ")(?![A-Za-z0-9])",
    None,
    0.8,
    ("iban", "account", "bank", "konto", "compte", "cuenta"),
)
ALL_KINDS = (*BASE_KINDS, IBAN)
CONTEXT_CHARS = 40
CONTEXT_BONUS = 0.2

_OCTET = "0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"


def _running_totals(values: Column) -> Column:
    """Totals before each element and after the last one."""
    return F.aggregate(
        values, F.array(F.lit(0)), lambda sums, x: F.concat(sums, F.array(F.element_at(sums, -1) + x))
    )


def _starts(lengths: Column) -> Column:
    """Total of all elements before each one, in blocks so that long arrays stay cheap."""
    blocks = F.transform(
        F.sequence(F.lit(0), F.floor((F.size(lengths) - 1) / _BLOCK).cast("int")),
        lambda b: F.slice(lengths, b * _BLOCK + 1, _BLOCK),
    )
    totals = _running_totals(F.transform(blocks, lambda b: F.aggregate(b, F.lit(0), lambda s, x: s + x)))
    return F.flatten(
        F.transform(
            F.arrays_zip(blocks.alias("block"), F.slice(totals, F.lit(1), F.size(blocks)).alias("before")),
            lambda z: F.transform(
                F.slice(_running_totals(z["block"]), F.lit(1), F.size(z["block"])), lambda s: s + z["before"]
            ),
        )
    )


def _steps(matches: Column, pieces: Column) -> Column:
    """What each match adds to its start: the text between it and the match before, and that match."""
    steps = F.transform(
        F.slice(pieces, F.lit(1), F.size(matches)),
        lambda piece, i: F.length(piece) + F.when(i > 0, F.length(F.get(matches, i - 1))).otherwise(0),
    )
    return F.concat(steps, F.array(F.lit(0)))


def _mod97(text: Column) -> Column:
    """Remainder of an account number by its rule: first four characters last, letters as 10 to 35."""
    compact = F.replace(text, F.lit(" "), F.lit(""))
    turned = F.concat(F.substring(compact, 5, 40), F.substring(compact, 1, 4))
    codes = F.transform(F.sequence(F.lit(1), F.length(turned)), lambda i: F.ascii(turned.substr(i, F.lit(1))))
    return F.aggregate(
        codes,
        F.lit(0),
        lambda rest, c: F.when(c >= 65, (rest * 100 + c - 55) % 97).otherwise((rest * 10 + c - 48) % 97),
    )


def _confirmed(kind: Kind, match: Column) -> Column:
    digits = F.regexp_replace(match, "[^0-9]", "")
    if kind.name == "ip":
        return match.rlike(rf"^{_OCTET}(?:\.{_OCTET}){{3}}$")
    if kind.name == "card":
        return F.length(digits).between(16, 19) & F.call_function("luhn_check", digits)
    if kind.name == "phone":
        return F.length(digits).between(8, 15)
    if kind.name == "iban":
        return _mod97(match) == 1
    return F.lit(True)


_SPAN = "array<struct<kind:string,start:int,end:int,score:double>>"


def _spans(kind: Kind, matches: Column, positions: Column, pieces: Column) -> Column:
    found = F.transform(
        F.arrays_zip(matches.alias("match"), positions.alias("start"), pieces.alias("before")),
        lambda z: F.struct(
            F.lit(kind.name).alias("kind"),
            z["start"].alias("start"),
            (z["start"] + F.length(z["match"])).alias("end"),
            F.when(
                F.lower(F.right(z["before"], F.lit(CONTEXT_CHARS))).rlike(rf"\b(?:{'|'.join(kind.context)})\b"),
                F.lit(min(1.0, kind.base + CONTEXT_BONUS)),
            )
            .otherwise(F.lit(kind.base))
            .alias("score"),
            _confirmed(kind, z["match"]).alias("ok"),
        ),
    )
    return F.transform(F.filter(found, lambda s: s["ok"]), lambda s: s.dropFields("ok"))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Every row's ``doc_id`` with ``findings``: kind, start, end and score of each span of personal data.

    Positions count code points from 0, ends exclusive. Findings are ordered
    by kind (``ALL_KINDS``), then start. A match that fails its check is
    dropped and its text is not searched again. Null and empty texts have no
    findings; repeated rows are reported each; other columns are ignored.
    """
    rows = docs.select("doc_id", F.coalesce(F.col("text"), F.lit("")).alias("text"))
    rows = rows.withColumn("digits", F.col("text").rlike("[0-9]"))
    nothing = F.array().cast("array<string>")
    for kind in ALL_KINDS:
        search = F.regexp_extract_all("text", F.lit(kind.pattern), F.lit(0))
        hint = F.col("text").contains(kind.hint) if kind.hint else F.col("digits")
        rows = rows.withColumn(f"m_{kind.name}", F.when(hint, search).otherwise(nothing))
    # The text between matches gives their positions; only texts with matches are split.
    for kind in ALL_KINDS:
        matches = F.col(f"m_{kind.name}")
        rows = rows.withColumn(
            f"p_{kind.name}", F.when(F.size(matches) > 0, F.split("text", kind.pattern, -1)).otherwise(nothing)
        )
    for kind in ALL_KINDS:
        matches, pieces = F.col(f"m_{kind.name}"), F.col(f"p_{kind.name}")
        rows = rows.withColumn(f"l_{kind.name}", F.when(F.size(matches) > 0, _steps(matches, pieces)))
    for kind in ALL_KINDS:
        matches, pieces = F.col(f"m_{kind.name}"), F.col(f"p_{kind.name}")
        positions = F.slice(_starts(F.col(f"l_{kind.name}")), F.lit(2), F.size(matches))
        spans = _spans(kind, matches, positions, F.slice(pieces, F.lit(1), F.size(matches)))
        rows = rows.withColumn(f"s_{kind.name}", F.when(F.size(matches) > 0, spans).otherwise(F.array()).cast(_SPAN))
    return rows.select("doc_id", F.concat(*[F.col(f"s_{k.name}") for k in ALL_KINDS]).alias("findings"))


def _of_kind(name: str) -> Column:
    return F.filter("findings", lambda s: s["kind"] == name)


def span_list(findings: Column) -> Column:
    """Findings as text: ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(findings, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data_report(docs: DataFrame) -> DataFrame:
    """Counts per kind, a digest of the base kinds' spans and the full span list of every document."""
    found = find_personal_data(docs)
    base_names = [k.name for k in BASE_KINDS]
    base = F.filter("findings", lambda s: s["kind"].isin(base_names))
    counts = [F.size(_of_kind(name)).cast("long").alias(f"n_{name}") for name in base_names]
    return found.select(
        "doc_id",
        *counts,
        F.sha2(span_list(base).cast("binary"), 256).alias("base_sha256"),
        span_list(F.col("findings")).alias("spans"),
        F.transform("findings", lambda s: s["score"]).alias("span_scores"),
    )
