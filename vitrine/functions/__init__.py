"""Column expressions: time parsing, calendar parts, exact money and text rules."""

from vitrine.functions.money import (
    money,
    rounded_ratio,
    to_cents,
)
from vitrine.functions.text import classify_tax_id, normalize_status
from vitrine.functions.timestamps import (
    calendar_columns,
    date_key,
    iso_weekday,
    parse_iso_timestamp,
    parse_iso_date,
    week_start,
)

__all__ = [
    "calendar_columns",
    "classify_tax_id",
    "date_key",
    "iso_weekday",
    "money",
    "normalize_status",
    "parse_iso_date",
    "parse_iso_timestamp",
    "rounded_ratio",
    "to_cents",
    "week_start",
]
