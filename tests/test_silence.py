"""Alerts about silent feeds, with the stream stopped after every few rows."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from orderlens.streaming.revenue import feed_streams
from orderlens.streaming.silence import read_silent_feed_alerts, start_silent_feed_alerts

START = dt.datetime(2022, 1, 1)
#: Made-up landings, in days after the start.
LANDED = {"csv": [0, 0, 10, 41, 73, 80, 200], "json": [5, 36, 37.5, 90, 91], "avro": []}


def expected():
    clock = max(day for days in LANDED.values() for day in days)
    return {(source, START + dt.timedelta(a), START + dt.timedelta(a + 31)) for source, days in LANDED.items()
            for a, b in zip(days, [*days[1:], clock]) if b - a > 31}


@pytest.mark.parametrize("size", [1, 3, 20])
def test_each_silence_is_told_once(spark, scratch_dir, size):
    schema = spark.createDataFrame([], "loaded_at timestamp, order_id long").schema
    paths = {source: os.path.join(scratch_dir, source) for source in LANDED}
    rows = sorted((day, source) for source, days in LANDED.items() for day in days)
    for path in paths.values():
        os.makedirs(path)
    for at in range(0, len(rows), size):
        for source, path in paths.items():
            part = [(START + dt.timedelta(day), 1) for day, owner in rows[at:at + size] if owner == source]
            if part:
                spark.createDataFrame(part, schema).coalesce(1).write.mode("append").parquet(path)
        query = start_silent_feed_alerts(feed_streams(spark, paths, dict.fromkeys(paths, schema)),
                                         os.path.join(scratch_dir, "alerts"), os.path.join(scratch_dir, "checkpoint"))
        query.awaitTermination()
    found = [tuple(row) for row in read_silent_feed_alerts(spark, os.path.join(scratch_dir, "alerts")).collect()]
    assert sorted(found) == sorted(expected()) and len(found) == 4
