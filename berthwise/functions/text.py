"""Column expressions for cleaning scraped text: stripping, number parsing, vessel keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regex with UNICODE_CHARACTER_CLASS, so \s covers every Unicode white space
# character, the no-break space included (plain trim() only removes ASCII spaces).
_EDGE_SPACE = r"(?U)^\s+|\s+$"
_TRAILING_UNIT = r"(?U)\s+[tm]$"
_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_VESSEL_NUMBER = r"^[0-9]{1,9}$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_text(c: str | Column) -> Column:
    """Remove leading and trailing Unicode whitespace (tabs, line breaks, no-break spaces)."""
    return F.regexp_replace(_col(c), _EDGE_SPACE, "")


def parse_measure(c: str | Column) -> Column:
    """Scraped number text to double.

    After stripping, empty text or '-' is unknown; ',' thousands separators are
    removed, as is a trailing unit 't' or 'm' written after whitespace. Whatever
    does not then read as a decimal number is null.
    """
    s = strip_text(c)
    s = F.regexp_replace(s, ",", "")
    s = F.regexp_replace(s, _TRAILING_UNIT, "")
    return F.when(s.rlike(_DECIMAL), s.cast("double"))


def parse_whole(c: str | Column) -> Column:
    """Scraped number text to a whole number, null when the value has a fraction."""
    d = parse_measure(c)
    return F.when(
        (d == F.floor(d)) & (F.abs(d) < F.lit(9.0e18)), d.cast("decimal(38,0)").cast("bigint")
    )


def normalize_vessel_key(c: str | Column) -> Column:
    """Requested vessel key text to its number.

    Surrounding whitespace and one trailing '.0' (left by a float round trip) are
    removed; the rest must be one to nine digits, otherwise the key is null.
    """
    s = F.regexp_replace(strip_text(c), r"\.0$", "")
    return F.when(s.rlike(_VESSEL_NUMBER), s.cast("bigint"))


def whole_key(c: str | Column) -> Column:
    """Like ``normalize_vessel_key`` for a whole number of any length; null beyond a bigint."""
    s = normalized_key_text(c)
    return F.when(s.rlike(r"^[0-9]+$"), s.try_cast("bigint"))


def normalized_key_text(c: str | Column) -> Column:
    """The key text after stripping whitespace and one trailing '.0' (not validated)."""
    return F.regexp_replace(strip_text(c), r"\.0$", "")
