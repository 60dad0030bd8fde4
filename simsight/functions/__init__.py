"""Column expressions shared by the jobs (all JVM-side built-ins)."""

from simsight.functions.columns import (
    FAILED,
    SUCCESS,
    as_instant,
    as_wall_clock,
    descending_text,
    event_time_sql,
    is_failed,
    is_success,
    model_key,
    parse_event_time,
    percent,
    smdp_host,
)

__all__ = [
    "FAILED",
    "SUCCESS",
    "as_instant",
    "as_wall_clock",
    "descending_text",
    "event_time_sql",
    "is_failed",
    "is_success",
    "model_key",
    "parse_event_time",
    "percent",
    "smdp_host",
]
