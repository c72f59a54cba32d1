"""Payload shapes and records against a plain-Python reading of each body."""

from __future__ import annotations

import json
import os

import pytest

from vitrine.sources.payloads import build_payload_records, build_payload_validation
from vitrine.sources.raw import RawTables
from vitrine.sources.schemas import API_PAYLOADS


def python_shape(body):
    if body is None:
        return "null", 0, []
    try:
        v = json.loads(body.strip())
    except ValueError:
        return "invalid_json", 0, []
    if isinstance(v, list):
        if not v:
            return "empty", 0, []
        if all(isinstance(x, dict) for x in v):
            return "records", len(v), v
        return "other", 0, []
    if isinstance(v, dict):
        data = v.get("data")
        if isinstance(data, list) and not data:
            return "empty", 0, []
        if isinstance(data, list) and all(isinstance(x, dict) for x in data):
            return "envelope", len(data), data
        if not v:
            return "empty", 0, []
        lens = {len(x) if isinstance(x, list) else -1 for x in v.values()}
        if len(lens) == 1 and min(lens) >= 1:
            n = lens.pop()
            return "columns", n, [{k: col[i] for k, col in v.items()} for i in range(n)]
        return "other", 0, []
    return "other", 0, []


# Made-up bodies covering every shape, including odd ones.
BODIES = [
    '[{"id": 1, "a": "x"}, {"id": 2}]', '{"data": [{"id": 1}]}', '{"data": []}', '{"id": [1, 2], "name": ["a", "b"]}',
    "[]", "{}", '"invalid"', '[{"id": 1', " [1, {\"a\": 2}] ", "5", "null", '[{"id": 1}, null]',
    '{"a": [1], "b": [1, 2]}', '{"a": 1}', '[{"id": "7"}, {"id": 7.5}, {"id": -3}]', None, '{"data": [1, 2]}',
    '  \n[{"id": 10, "nested": {"k": [1, 2]}}]\n  ', "",
]


def _check(rows_by_id, bodies):
    for pid, body in bodies:
        shape, count, records = python_shape(body)
        got = rows_by_id[pid]
        assert (got.shape, got.record_count, got.is_valid) == (shape, count, shape in ("records", "envelope", "columns")), body
        assert got.reason == (None if got.is_valid else shape)


def test_shapes_of_made_up_bodies(spark):
    rows = [(i, "customers", None, None, 1, 200, None, b) for i, b in enumerate(BODIES)]
    df = spark.createDataFrame(rows, API_PAYLOADS)
    got = {r.payload_id: r for r in build_payload_validation(df).collect()}
    _check(got, list(enumerate(BODIES)))
    recs = build_payload_records(df).collect()
    by_payload = {}
    for r in recs:
        by_payload.setdefault(r.payload_id, []).append(r)
    for pid, body in enumerate(BODIES):
        _, _, expected = python_shape(body)
        mine = sorted(by_payload.get(pid, []), key=lambda r: r.record_pos)
        assert [json.loads(r.record_json) for r in mine] == expected
        ids = [r.record_id for r in mine]
        assert ids == [x.get("id") if isinstance(x.get("id"), int) and not isinstance(x.get("id"), bool) else None for x in expected]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_shapes_of_landed_payloads(spark, data_dir, scale):
    folder = os.path.join(data_dir, scale)
    payloads = RawTables(spark, folder).api_payloads
    bodies = [(r.payload_id, r.body) for r in payloads.select("payload_id", "body").collect()]
    got = {r.payload_id: r for r in build_payload_validation(payloads).collect()}
    _check(got, bodies)
