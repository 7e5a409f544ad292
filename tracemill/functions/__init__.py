"""Column expressions used across the jobs; all are built-in Spark functions."""

from tracemill.functions.text import descending_text, utf8_text
from tracemill.functions.time import (
    day_of,
    hour_of,
    instant_micros,
    instant_of,
    is_iso_instant,
    latency_ms,
    micros_between_ms,
)

__all__ = [
    "day_of",
    "descending_text",
    "hour_of",
    "instant_micros",
    "instant_of",
    "is_iso_instant",
    "latency_ms",
    "micros_between_ms",
    "utf8_text",
]
