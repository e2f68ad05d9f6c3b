"""Text cleansing and loose-type conversion used when staging raw data."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Width, in UTF-8 bytes, of a text column whose width is not declared.
DEFAULT_TEXT_WIDTH = 256

# White space removed from the end of staged text: space, tab, newline, carriage
# return, form feed and vertical tab.
TRAILING_WHITESPACE = " \t\n\r\f\u000b"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_blanks(c: Column | str) -> Column:
    """Empty or whitespace-only text becomes null; trailing white space is removed.

    Trimming a set of characters is slow, so only text whose last byte may be white space is trimmed.
    """
    c = _col(c)
    last = F.substring(c.cast("binary"), -1, 1)
    return F.when(last > F.lit(bytearray(b" ")), c).otherwise(F.nullif(F.rtrim(c, F.lit(TRAILING_WHITESPACE)), F.lit("")))


def repair_text(c: Column | str) -> Column:
    """Replace invalid UTF-8 byte sequences by U+FFFD."""
    return F.make_valid_utf8(_col(c))


def fit_to_bytes(c: Column | str, width: int = DEFAULT_TEXT_WIDTH) -> Column:
    """Cut text to at most ``width`` UTF-8 bytes without splitting a character.

    When the byte after the cut continues a character (``10xxxxxx``), the cut
    moves back to that character's first byte, at most three bytes back.
    """
    c = _col(c)
    b = c.cast("binary")
    lo, hi = F.lit(bytearray(b"\x80")), F.lit(bytearray(b"\xbf"))

    def cont(pos: int) -> Column:
        byte = F.substring(b, pos, 1)
        return (byte >= lo) & (byte <= hi)

    back = (F.when(~cont(width + 1), F.lit(0)).when(~cont(width), F.lit(1))
            .when(~cont(width - 1), F.lit(2)).otherwise(F.lit(3)))
    return F.when(F.octet_length(c) <= F.lit(width), c).otherwise(
        F.substring(b, F.lit(1), F.lit(width) - back).cast("string"))


def cleanse_text(c: Column | str, width: int = DEFAULT_TEXT_WIDTH) -> Column:
    """Staging cleanse of one text column: repair, blanks to null, trim the end, fit the width."""
    return fit_to_bytes(clean_blanks(repair_text(_col(c))), width)


def to_int_rounded(c: Column | str) -> Column:
    """Number or numeric text to INT, rounding half away from zero; bad input gives null."""
    return F.round(_col(c).try_cast("decimal(38,9)"), 0).try_cast("int")


def signed_int(c: Column | str) -> Column:
    """Signed integer text such as ``+2`` or ``-1`` to INT; anything else gives null."""
    return F.regexp_replace(F.trim(_col(c)), r"^\+", "").try_cast("int")


def to_json_text(c: Column | str) -> Column:
    """An array as compact JSON text like ``["G","U"]``; null stays null."""
    c = _col(c)
    return F.when(c.isNull(), F.lit(None).cast("string")).otherwise(F.to_json(c))


def cleanse_frame(df, columns):
    """Select ``columns`` — ``(name, expression, width)`` triples, ``width`` None for
    non-text — cleansing the text ones in two projections.

    The first projection repairs and blank-cleans each text value, the second fits
    it to its byte width. Keeping them apart lets Spark evaluate each regular
    expression once per value and keeps generated code small for wide tables.
    """
    first = [(clean_blanks(repair_text(e)) if w else e).alias(n) for n, e, w in columns]
    staged = df.select(*first)
    return staged.select(*[(fit_to_bytes(F.col(n), w) if w else F.col(n)).alias(n) for n, _, w in columns])


def conform_column(c: Column | str, target: str) -> Column:
    """Loose value (often text) to a target type; values that do not fit give null.

    Integral and scale-0 decimal targets go through a wide decimal and round half
    away from zero, so ``'3.0'`` becomes 3 and ``2.5`` becomes 3 (a direct cast
    would give null or truncate). Text is trimmed of outer spaces before numeric
    and date casts.
    """
    c = _col(c)
    t = target.lower().strip()
    text_or_value = F.when(c.cast("string").isNotNull(), F.trim(c.cast("string")))
    if t in ("int", "integer", "bigint", "long", "smallint", "tinyint", "short", "byte") or (
            t.startswith("decimal") and t.replace(" ", "").endswith(",0)")):
        return F.round(text_or_value.try_cast("decimal(38,9)"), 0).try_cast(t)
    if t in ("double", "float", "boolean", "date", "timestamp", "timestamp_ntz") or t.startswith("decimal"):
        return text_or_value.try_cast(t)
    return c.cast(t)
