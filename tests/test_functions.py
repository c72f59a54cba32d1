"""Column expressions: ISO parsing, calendar parts, tax-id types and exact rounding."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from vitrine.functions import calendar_columns, classify_tax_id, parse_iso_timestamp, rounded_ratio


def test_iso_parsing(spark):
    cases = [
        ("2024-01-05", dt.datetime(2024, 1, 5)),
        ("2024-01-05T10:00:00", dt.datetime(2024, 1, 5, 10)),
        ("2024-01-05 10:00:00.123456", dt.datetime(2024, 1, 5, 10, 0, 0, 123456)),
        ("2024-01-05T10:00:00-03:00", dt.datetime(2024, 1, 5, 13)),
        ("2024-01-05T23:30:00Z", dt.datetime(2024, 1, 5, 23, 30)),
        ("2024-01-05T22:00:00-03:00", dt.datetime(2024, 1, 6, 1)),
        ("2024", None), ("", None), (" ", None), ("bad", None), ("31/02/2024", None),
        ("0000-00-00", None), ("N/A", None), ("2024-02-31", None), (None, None),
    ]
    df = spark.createDataFrame(cases, "v string, expected timestamp_ntz")
    rows = df.select("expected", parse_iso_timestamp("v").alias("got")).collect()
    assert [r["got"] for r in rows] == [r["expected"] for r in rows]


def test_calendar_parts(spark):
    # ISO week with the calendar year, Friday counted as weekend by default.
    days = [dt.date(2024, 1, 1), dt.date(2024, 1, 5), dt.date(2024, 12, 30), dt.date(2025, 1, 1)]
    df = spark.createDataFrame([(d,) for d in days], "d date").select(*calendar_columns("d"))
    got = [(r.date_key, r.year, r.week, r.weekday, r.is_weekend) for r in df.orderBy("full_date").collect()]
    assert got == [
        (20240101, 2024, 1, 1, False),
        (20240105, 2024, 1, 5, True),
        (20241230, 2024, 1, 1, False),
        (20250101, 2025, 1, 3, False),
    ]
    saturday_sunday = spark.createDataFrame([(dt.date(2024, 1, 5),)], "d date").select(*calendar_columns("d", (6, 7)))
    assert saturday_sunday.first().is_weekend is False


def test_tax_id_types(spark):
    ids = ["12345678901", "12345678000199", "123.456.789-01", "123456789", None, "12.345.678/0001-99"]
    df = spark.createDataFrame([(i,) for i in ids], "t string")
    got = [r[0] for r in df.select(classify_tax_id("t")).collect()]
    assert got == [
        "Pessoa Física", "Pessoa Jurídica", "Pessoa Jurídica", "Não Classificado", "Não Classificado",
        "Não Classificado",
    ]


def test_rounded_ratio_is_exact_half_away_from_zero(spark):
    rows = [(201, 200, 100), (-201, 200, 100), (1, 8, 100), (-1, 8, 100), (5, 0, 100), (None, 3, 100), (3549, 770000, 10000)]
    df = spark.createDataFrame(rows, "n long, d long, m int")
    got = [r[0] for r in df.select(rounded_ratio(F.col("n"), F.col("d"), 100)).collect()[:6]]
    assert got == [Decimal("1.01"), Decimal("-1.01"), Decimal("0.13"), Decimal("-0.13"), None, None]
    pct = df.select(rounded_ratio(F.col("n"), F.col("d"), 10000)).collect()[6][0]
    assert pct == Decimal("0.46")
