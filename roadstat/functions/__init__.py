"""Column expressions shared by the jobs; all are built-in Spark functions."""

from roadstat.functions.counts import bounded_rate, parse_count, sanitize_clip
from roadstat.functions.periods import (
    calendar_parts,
    is_valid_period,
    parse_panel_date,
    period_date,
)

__all__ = [
    "bounded_rate",
    "calendar_parts",
    "is_valid_period",
    "parse_count",
    "parse_panel_date",
    "period_date",
    "sanitize_clip",
]
