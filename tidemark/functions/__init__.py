"""Column expressions used throughout the jobs. All are built-in Spark expressions,
so they stay inside whole-stage code generation."""

from tidemark.functions.exprs import (
    clean_name,
    decimal_text,
    elapsed_whole,
    epoch_micros,
    haversine_km,
    lerp,
    seconds_between,
    time_bucket,
    typed_attribute,
    unquote_json,
    utc_date,
)

__all__ = [
    "clean_name",
    "decimal_text",
    "elapsed_whole",
    "epoch_micros",
    "haversine_km",
    "lerp",
    "seconds_between",
    "time_bucket",
    "typed_attribute",
    "unquote_json",
    "utc_date",
]
