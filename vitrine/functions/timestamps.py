"""Lenient ISO-8601 parsing and calendar parts.

The operational API sends times as text in several ISO forms: ``T`` or a space
between date and time, with or without a fraction, with ``Z``, a ``±hh:mm``
offset or no zone (meaning UTC), or a bare date (meaning midnight). Anything
else, including impossible dates, becomes null. Spark's own cast is lenient
(it also takes a bare year), so the text must first match the ISO shape.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted text: a date, optionally followed by a time with optional fraction
# and an optional UTC designator or offset.
ISO_TIMESTAMP_PATTERN = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"
    r"([T ][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?)?$"
)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_iso_timestamp(c) -> Column:
    """Text to a zone-less UTC timestamp; null unless it is ISO-8601.

    Values that are already timestamps pass through. Requires the session time
    zone to be UTC (see ``vitrine.session.use_utc``) so offsets become UTC.
    """
    c = _col(c)
    parsed = F.when(c.rlike(ISO_TIMESTAMP_PATTERN), c.try_cast("timestamp"))
    return parsed.cast("timestamp_ntz")


def parse_iso_date(c) -> Column:
    """UTC calendar date of an ISO-8601 text value, else null."""
    return F.to_date(parse_iso_timestamp(c))


def date_key(d) -> Column:
    """yyyyMMdd integer of a date (or timestamp).

    Built from one reference to ``d`` so an expensive input (a parse) is
    evaluated once per row.
    """
    return F.date_format(_col(d), "yyyyMMdd").cast("int")


def iso_weekday(d) -> Column:
    """ISO day of week: Monday 1 to Sunday 7."""
    return (F.weekday(_col(d)) + 1).cast("int")


def week_start(d) -> Column:
    """The Monday on or before the date."""
    d = _col(d)
    return F.date_sub(d, F.weekday(d))


def calendar_columns(day, weekend_days=(5, 6, 7)) -> list[Column]:
    """The nine calendar columns of the date dimension for a date column.

    ``weekend_days`` are ISO weekdays; the default counts Friday as weekend,
    as the operational calendar always has.
    """
    d = _col(day)
    weekday = iso_weekday(d)
    return [
        date_key(d).alias("date_key"),
        d.alias("full_date"),
        F.year(d).cast("int").alias("year"),
        F.quarter(d).cast("int").alias("quarter"),
        F.month(d).cast("int").alias("month"),
        F.weekofyear(d).cast("int").alias("week"),
        F.dayofmonth(d).cast("int").alias("day"),
        weekday.alias("weekday"),
        weekday.isin(list(weekend_days)).alias("is_weekend"),
    ]
