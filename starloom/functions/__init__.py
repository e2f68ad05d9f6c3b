"""Column expressions: time conversion, calendar parts, keys, text cleansing and casts.

Every function returns a built-in Spark ``Column`` expression, so work stays inside
whole-stage code generation; none of them is a Python UDF.
"""

from starloom.functions.timefns import (
    epoch_millis, epoch_seconds, parse_dates, calendar_parts, weekday_monday0,
    weekday_sunday0, is_weekday, date_text, timestamp_text,
)
from starloom.functions.keys import hash_key, normalize_key, split_field, json_array_length, json_array_get, map_values
from starloom.functions.cleanse import (
    clean_blanks, fit_to_bytes, repair_text, cleanse_text, cleanse_frame, to_int_rounded, to_json_text,
    signed_int,
)

__all__ = [
    "epoch_millis", "epoch_seconds", "parse_dates", "calendar_parts", "weekday_monday0",
    "weekday_sunday0", "is_weekday", "date_text", "timestamp_text", "hash_key",
    "normalize_key", "split_field", "json_array_length", "json_array_get", "map_values",
    "clean_blanks", "fit_to_bytes", "repair_text", "cleanse_text", "cleanse_frame", "to_int_rounded",
    "to_json_text", "signed_int",
]
