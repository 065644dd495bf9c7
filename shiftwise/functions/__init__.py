"""Column expressions shared by the jobs; all built-in, so they stay in codegen."""

from shiftwise.functions.text import (
    PLACEHOLDER_TOKENS, blank_looking, normalised_text, wildcard_regex,
)
from shiftwise.functions.clock import calendar_date, clock_hour, is_padded_clock, pad_clock, day_minutes
from shiftwise.functions.numeric import (
    above, exact_decimal, exact_mean, is_finite, round_half_away,
)

__all__ = [
    "PLACEHOLDER_TOKENS", "blank_looking", "normalised_text",
    "calendar_date", "clock_hour", "is_padded_clock", "pad_clock", "day_minutes",
    "above", "exact_decimal", "exact_mean", "wildcard_regex", "is_finite", "round_half_away",
]
