"""Epoch conversion and calendar parts, independent of the session time zone.

Instants are kept as TIMESTAMP_NTZ holding UTC wall-clock time; building them by
interval arithmetic from the epoch means no session zone can shift them.
"""

from __future__ import annotations

from typing import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH = "timestamp_ntz'1970-01-01 00:00:00'"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_millis(ms: Column | str) -> Column:
    """Epoch milliseconds to a UTC TIMESTAMP_NTZ that keeps the milliseconds."""
    ms = _col(ms).cast("bigint")
    days = F.floor(ms / F.lit(86_400_000)).cast("int")
    rest = (ms - days.cast("bigint") * F.lit(86_400_000)).cast("decimal(18,3)") / F.lit(1000)
    return F.expr(_EPOCH) + F.make_dt_interval(days, F.lit(0), F.lit(0), rest)


def epoch_seconds(ms: Column | str) -> Column:
    """Epoch milliseconds to a UTC TIMESTAMP_NTZ cut down to the whole second."""
    ms = _col(ms).cast("bigint")
    return epoch_millis(ms - F.pmod(ms, F.lit(1000)))


def parse_dates(text: Column | str, formats: Iterable[str] = ("yyyy-MM-dd",)) -> Column:
    """Date text to DATE, trying each format in turn; unparseable text gives null."""
    text = _col(text)
    return F.coalesce(*[F.try_to_date(text, f) for f in formats])


def calendar_parts(ts: Column | str) -> dict[str, Column]:
    """hour, day of month, ISO-8601 week, month and calendar year of a timestamp."""
    ts = _col(ts)
    return {
        "hour": F.hour(ts).cast("int"),
        "day": F.dayofmonth(ts).cast("int"),
        "week": F.weekofyear(ts).cast("int"),
        "month": F.month(ts).cast("int"),
        "year": F.year(ts).cast("int"),
    }


def weekday_monday0(ts: Column | str) -> Column:
    """Day of week with Monday = 0 and Sunday = 6."""
    return F.weekday(_col(ts)).cast("int")


def weekday_sunday0(ts: Column | str) -> Column:
    """Day of week with Sunday = 0 and Saturday = 6."""
    return (F.dayofweek(_col(ts)) - F.lit(1)).cast("int")


def is_weekday(ts: Column | str) -> Column:
    """True from Monday to Friday."""
    return ~F.dayofweek(_col(ts)).isin(1, 7)


def date_text(d: Column | str) -> Column:
    """A date as ``yyyy-MM-dd`` text."""
    return F.date_format(_col(d), "yyyy-MM-dd")


def timestamp_text(ts: Column | str) -> Column:
    """A timestamp as ``yyyy-MM-dd HH:mm:ss`` text."""
    return F.date_format(_col(ts), "yyyy-MM-dd HH:mm:ss")
