"""Key expressions: hashed keys, matching keys, field splitting, JSON arrays and recodes."""

from __future__ import annotations

from typing import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def hash_key(*parts: Column | str, sep: str | None = None) -> Column:
    """Lower-case hex MD5 of the parts' text, concatenated.

    With no separator the parts run together; any null part makes the key null.
    Callers format dates and times as text first (``date_text``/``timestamp_text``).
    """
    cols = [_col(p).cast("string") for p in parts]
    if sep is not None:
        joined = []
        for i, c in enumerate(cols):
            if i:
                joined.append(F.lit(sep))
            joined.append(c)
        cols = joined
    return F.md5(F.concat(*cols))


def normalize_key(c: Column | str) -> Column:
    """Fold case and strip outer spaces, for matching names across feeds."""
    return F.lower(F.trim(_col(c)))


def split_field(c: Column | str, delimiter: str, n: Column | int, strip: str = "") -> Column:
    """The n-th (1-based) piece of ``c`` split on ``delimiter``, spaces trimmed.

    Characters in ``strip`` are removed first. A piece past the end is ``''``;
    a null input stays null.
    """
    c = _col(c)
    for ch in strip:
        c = F.replace(c, F.lit(ch), F.lit(""))
    n = F.lit(n) if isinstance(n, int) else n
    return F.trim(F.split_part(c, F.lit(delimiter), n))


def json_array_length(c: Column | str) -> Column:
    """Element count of JSON array text; null when the text is not a JSON array."""
    return F.json_array_length(_col(c))


def json_array_get(c: Column | str, index: int) -> Column:
    """0-based element of JSON array text as a string; null when out of range."""
    return F.get(F.from_json(_col(c), "array<string>"), F.lit(index))


def map_values(c: Column | str, mapping: Mapping[str, str]) -> Column:
    """Recode through a small literal dictionary; unknown or null values give null."""
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.try_element_at(F.create_map(*pairs), _col(c))
