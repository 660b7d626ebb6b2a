"""Column functions: parsing, durations, labels and file-name fields."""

from tripline.functions.columns import (
    date_bound,
    duration_seconds,
    file_feed,
    file_month,
    file_month_end,
    file_month_start,
    file_name_from_path,
    file_year,
    is_missing,
    normalise_base,
    parse_timestamp,
    to_day,
    to_nullable_int,
    truncate_to_day,
    whole_hours,
    zone_label,
)

__all__ = [
    "date_bound",
    "duration_seconds",
    "file_feed",
    "file_month",
    "file_month_end",
    "file_month_start",
    "file_name_from_path",
    "file_year",
    "is_missing",
    "normalise_base",
    "parse_timestamp",
    "to_day",
    "to_nullable_int",
    "truncate_to_day",
    "whole_hours",
    "zone_label",
]
