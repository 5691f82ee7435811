"""Column expressions shared by every job."""

from capacity_engine.functions.calendar import (
    add_minutes,
    day_of_week,
    hour_of_day,
    minute_of_day,
    register_functions,
    week_index,
)
from capacity_engine.functions.capacity import (
    integer_ms,
    is_integer_text,
    thirteen_digit_ms,
    with_capacity,
)

__all__ = [
    "add_minutes",
    "day_of_week",
    "hour_of_day",
    "integer_ms",
    "is_integer_text",
    "minute_of_day",
    "register_functions",
    "thirteen_digit_ms",
    "week_index",
    "with_capacity",
]
