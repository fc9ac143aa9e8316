"""Column expressions shared by the operators: code and text rules, arithmetic."""

from fxlake.functions.rules import (
    DECIMAL_PATTERN,
    ISO_DATE_PATTERN,
    normalize_code,
    parse_iso_date,
    rate_value,
    rate_verdict,
    trimmed,
)
from fxlake.functions.numeric import (
    pct_change,
    rounded,
    weekdays_through,
    weekdays_between,
    delay_hours,
)

__all__ = [
    "DECIMAL_PATTERN",
    "ISO_DATE_PATTERN",
    "normalize_code",
    "parse_iso_date",
    "rate_value",
    "rate_verdict",
    "trimmed",
    "pct_change",
    "rounded",
    "weekdays_through",
    "weekdays_between",
    "delay_hours",
]
