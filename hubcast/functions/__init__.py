"""Column expressions shared by the operators: weeks, levels, paths, flags."""

from hubcast.functions.levels import (
    STANDARD_LEVELS,
    is_standard_level,
    level_number,
    level_text,
)
from hubcast.functions.weeks import (
    is_true_text,
    iso_week_sunday,
    isoyw_text,
    last_weekday_on_or_before,
    monday_week_sunday,
    nearest_weekday,
    utc_date,
    valid_iso_week,
)

__all__ = [
    "STANDARD_LEVELS",
    "is_standard_level",
    "level_number",
    "level_text",
    "is_true_text",
    "iso_week_sunday",
    "isoyw_text",
    "last_weekday_on_or_before",
    "monday_week_sunday",
    "nearest_weekday",
    "utc_date",
    "valid_iso_week",
]
