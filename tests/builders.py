"""Small landing tables built in tests (all values made up for the tests)."""

from __future__ import annotations

import datetime as dt

from vitrine.sources.schemas import CHECKOUTS, PRODUCT_CATALOG, PRODUCT_GROUPS, SHOPPERS, SHOPS, STOCK_READINGS

T0 = dt.datetime(2024, 1, 6, 0, 5)


def catalog(spark):
    rows = [
        (4107, "Rede de dormir", "algodao", 8, 80.0, 32.0, True, T0, 0),
        (5210, "Lanterna", None, 9, 140.0, 63.0, False, T0, 1),
        (6033, "Panela de barro", "3 litros", 9, 260.0, 117.0, True, T0, 2),
    ]
    return spark.createDataFrame(rows, PRODUCT_CATALOG)


def groups(spark):
    return spark.createDataFrame([(8, "Varanda", None), (9, "Casa", "utilidades")], PRODUCT_GROUPS)


def shops(spark):
    return spark.createDataFrame(
        [(1, "Loja Central", "Rua A", "X", "Y", None, None, T0, 0), (2, "Loja Dois", "Rua B", "X", "Y", None, None, T0, 1)],
        SHOPS,
    )


def shoppers(spark):
    return spark.createDataFrame(
        [(7, "Ana", "12345678901", "a@x.example", None, "Rua C", T0, 0)], SHOPPERS
    )


def item(product, qty, unit, total):
    return (product, qty, unit, total, None)


def checkouts(spark):
    rows = [
        (1, "2024-01-05", None, None, 1, 7, "completed", [item(4107, 2, 100.0, 200.0), item(5210, 1, None, None)], T0),
        (2, "2024-01-09T10:00:00", None, None, 1, 7, "completed", [item(6033, 3, 180.0, 540.0)], T0 + dt.timedelta(days=4)),
        (3, "2024-01-10", None, None, 2, 7, "completed", [], T0 + dt.timedelta(days=5)),
        (4, "bad", None, None, 2, 7, "completed", [item(999, 1, 0.0, 0.0)], T0 + dt.timedelta(days=5)),
    ]
    return spark.createDataFrame(rows, CHECKOUTS)


def stock(spark):
    rows = [
        (11, 1, 4107, 10, "2024-01-05T08:00:00", T0, 0),
        (12, 1, 4107, 4, "2024-01-06T08:00:00", T0 + dt.timedelta(days=1), 1),
        (13, 1, 4107, 9, "2024-01-07T08:00:00", T0 + dt.timedelta(days=2), 2),
        (21, 2, 5210, 2, "2024-01-06T09:00:00", T0 + dt.timedelta(days=1), 3),
        (22, 2, 5210, 0, "2024-01-07T09:00:00", T0 + dt.timedelta(days=2), 4),
    ]
    return spark.createDataFrame(rows, STOCK_READINGS)
