"""Column expressions shared by the operators."""

from repopulse.functions.dates import (
    date_key,
    days_between,
    hour_boundaries,
    iso_day,
    weekday_sunday_zero,
)
from repopulse.functions.files import file_batch, file_folder, file_order, file_name
from repopulse.functions.text import cut, is_truthy_flag, resolve_column

__all__ = [
    "cut",
    "date_key",
    "days_between",
    "file_batch",
    "file_folder",
    "file_name",
    "file_order",
    "hour_boundaries",
    "is_truthy_flag",
    "iso_day",
    "resolve_column",
    "weekday_sunday_zero",
]
