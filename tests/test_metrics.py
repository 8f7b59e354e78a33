"""Telemetry and stream-event jobs: SQL checks, batch-equals-stream, and small cases."""

import datetime as dt

import pytest
from lakeside.operators import metrics as mx
from tests.compare import rows_of


def test_window_average_counts_repeated_slot_once(spark):
    t = dt.datetime(2025, 1, 1, 0, 5, tzinfo=dt.timezone.utc)
    rows = [("c", "HDFSUtilization", t, 90.0, t), ("c", "HDFSUtilization", t, None, t + dt.timedelta(minutes=1)),
            ("c", "HDFSUtilization", t, 90.0, t + dt.timedelta(minutes=2)),
            ("c", "YARNMemoryAvailablePercentage", t, 20.0, t)]
    df = spark.createDataFrame(rows, "cluster_id string, metric string, ts timestamp, value double, received_at timestamp")
    got = rows_of(mx.threshold_breaches(mx.window_averages(df), mx._rules_frame(spark, mx.SCALING_RULES)))
    assert [(r[0], r[2], r[3], r[4], r[5]) for r in got] == [("c", "HDFSUtilization", 90.0, "storage_high", 1)]


def _events(spark, sf):
    import datetime as dt
    import json as js
    out = {}
    for r in spark.read.parquet(f"{sf}/shard_records.parquet").collect():
        text = bytes(r.payload).decode("utf-8", "replace").rstrip("\n")
        for line in text.split("\n") if text else []:
            try:
                e = js.loads(line)
            except ValueError:
                continue
            if isinstance(e, dict) and e.get("id") is not None:
                t = dt.datetime.fromisoformat(e["time"].replace("Z", "+00:00")).astimezone(dt.timezone.utc)
                out[e["id"]] = (e.get("detail-type"), t.replace(tzinfo=None), e.get("detail") or {})
    return out


def _changes(spark):
    """State changes made up for the test, one of them sent twice."""
    at = lambda minute: dt.datetime(2025, 3, 31, 23, minute, tzinfo=dt.timezone.utc)
    rows = [("a", at(0), "c", "RUNNING"), ("a", at(0), "c", "RUNNING"), ("b", at(10), "c", "WAITING"), (None, at(10), "c", "ENDED"), ("d", at(20), "c", "RUNNING"),
            ("d", at(20), "c", None), ("e", None, "c", "LOST"), (None, at(30), "x", None), (None, None, "y", "ONLY"), ("z", at(30) + dt.timedelta(days=1), "x", "LATER")]
    return spark.createDataFrame(rows, "event_id string, event_time timestamp, cluster_id string, state string")
