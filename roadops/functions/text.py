"""Text, flag and number transforms as native Column expressions.

Each helper builds a Spark expression that runs inside whole-stage code generation; none
is a Python UDF.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from roadops.functions.times import col

# Lane directions looked for in a detector's lane name, in the order they are tried.
LANE_DIRECTIONS = ("SB", "NB", "EB", "WB")


def lane_direction(name: Column | str, directions: Sequence[str] = LANE_DIRECTIONS) -> Column:
    """The first direction found as a substring of the upper-cased lane name, else NULL."""
    upper = F.upper(col(name))
    expr = F.lit(None).cast("string")
    for d in reversed(directions):
        expr = F.when(upper.contains(d), F.lit(d)).otherwise(expr)
    return expr


def md5_of_parts(*parts: Column) -> Column:
    """Lower-case hex MD5 of the parts' text joined with no separator; NULL parts read ``None``."""
    return F.md5(F.concat(*[F.coalesce(p.cast("string"), F.lit("None")) for p in parts]))


# Sign controller markup: page break, line break, and the formatting tags that are removed.
SIGN_PAGE_BREAK = "[np]"
SIGN_LINE_BREAK = "[nl]"
SIGN_FORMAT_TAGS = ("[pt40o0]", "[pt30o0]", "[fo13]", "[fo2]", "[jl3]", "[pt30]")


def clean_sign_message(text: Column | str) -> Column:
    """Sign markup as plain text: page breaks become newlines, line breaks spaces, format tags go."""
    c = F.replace(col(text), F.lit(SIGN_PAGE_BREAK), F.lit("\n"))
    c = F.replace(c, F.lit(SIGN_LINE_BREAK), F.lit(" "))
    for tag in SIGN_FORMAT_TAGS:
        c = F.replace(c, F.lit(tag), F.lit(""))
    return c


def strip_markup(text: Column | str) -> Column:
    """Delete every ``<br />``, then every ``<``, then every ``>``; tag names stay."""
    c = F.replace(col(text), F.lit("<br />"), F.lit(""))
    c = F.replace(c, F.lit("<"), F.lit(""))
    return F.replace(c, F.lit(">"), F.lit(""))


# XML character escapes, applied ampersand first so that each character is escaped once.
XML_ESCAPES = (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"), ("'", "&apos;"))


def escape_xml_ascii(text: Column | str, legacy: bool = False) -> Column:
    """Drop characters above U+007F, then escape the five XML characters.

    ``legacy`` escapes ``&`` last, as older messages did, so ``<`` becomes ``&amp;lt;``.
    """
    c = F.regexp_replace(col(text), r"[^\x00-\x7F]", "")
    order = list(XML_ESCAPES[1:]) + [XML_ESCAPES[0]] if legacy else list(XML_ESCAPES)
    for raw, escaped in order:
        c = F.replace(c, F.lit(raw), F.lit(escaped))
    return c


def join_nonempty(a: Column | str, b: Column | str, sep: str = " - ") -> Column:
    """``a - b`` when both are set, the one that is set, or empty text."""
    return F.concat_ws(sep, F.nullif(col(a), F.lit("")), F.nullif(col(b), F.lit("")))


_PART_SEP = "\u0001"


def split_incident_title(title: Column | str) -> tuple[Column, Column]:
    """Address and issue of an incident title ``<address>    <issue>``.

    Each run of four spaces splits (left to right); inside a part other white space
    collapses to one space and the ends are trimmed; empty parts are dropped.  The address
    is part 1 with ``/`` as ``&``; the issue is part 2 with every hyphen removed, trimmed.
    """
    parts = F.split(F.replace(col(title), F.lit("    "), F.lit(_PART_SEP)), _PART_SEP)
    cleaned = F.transform(parts, lambda p: F.trim(F.regexp_replace(p, r"\s+", " ")))
    kept = F.filter(cleaned, lambda p: p != "")
    address = F.replace(F.get(kept, 0), F.lit("/"), F.lit("&"))
    issue = F.trim(F.replace(F.get(kept, 1), F.lit("-"), F.lit("")))
    return address, issue


def extract_geocode(description: Column | str) -> tuple[Column, Column]:
    """Latitude and longitude from ``<address> | <lat> | <lon> | <time>``; NULL when blank."""
    parts = F.split(col(description), r"\|")
    lat = F.trim(F.get(parts, 1))
    lon = F.trim(F.get(parts, 2))
    return F.nullif(lat, F.lit("")).try_cast("double"), F.nullif(lon, F.lit("")).try_cast("double")


def flag_lenient(text: Column | str) -> Column:
    """False only for ``no`` in any case; anything else, NULL included, is true."""
    return ~F.coalesce(F.lower(col(text)) == "no", F.lit(False))


def flag_exact(text: Column | str) -> Column:
    """True for ``Yes``, false for ``No``, NULL otherwise (case matters)."""
    c = col(text)
    return F.when(c == "Yes", F.lit(True)).when(c == "No", F.lit(False))


def flag_numeric(flag: Column | str) -> Column:
    """A boolean as 1 or 0; NULL stays NULL."""
    return col(flag).cast("int")


def truncate_coordinate(value: Column | str, chars: int = 10) -> Column:
    """Keep the first ``chars`` characters of the number's decimal text, sign included."""
    # As a decimal the text never has an exponent.
    return F.substring(col(value).try_cast("decimal(38,20)").cast("string"), 1, chars).try_cast("double")


def blank_to_null(c: Column | str) -> Column:
    return F.nullif(col(c), F.lit(""))


def trim_whitespace(c: Column | str) -> Column:
    """Strip all leading and trailing white space (``trim`` alone removes only spaces)."""
    return F.regexp_replace(col(c), r"^\s+|\s+$", "")
