"""The order history against a replay of all deliveries up to a moment."""

from __future__ import annotations

import collections
import datetime as dt

import pytest

from orderlens.operators.orders import stored_rows
from orderlens.plans.landing import order_history
from orderlens.sources import history
from orderlens.sources.landing import checked_deliveries, delivered_rows
from orderlens.sources.tables import read_feed_files, read_feeds

LANDED = "order_date date, zip string, country string, order_id bigint, order_lines string, source_file string, loaded_at timestamp"


def replay(landed, valid, delivered, moment):
    """The records held at ``moment``, counted."""
    latest = {}
    for name, arrived in valid:
        if arrived <= moment:
            latest[name] = max(arrived, latest.get(name, arrived))
    rows = [row for row in landed if row.loaded_at <= moment and row.source_file not in latest]
    rows += [row for row in delivered if latest.get(row.source_file) == row.loaded_at]
    return collections.Counter(tuple(row[name] for name in history.RECORD) for row in rows)


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_any_moment_equals_a_replay(spark, data_root, which):
    folder = f"{data_root}/{which}"
    checked = checked_deliveries(read_feed_files(spark, folder)).where("reason is null").cache()
    valid, delivered = [tuple(row) for row in checked.select("file_name", "arrived_at").collect()], delivered_rows(checked).collect()
    landed = stored_rows(read_feeds(spark, folder, feeds=("csv", "json"))).collect()
    for _ in range(2):
        found = order_history(spark, folder).cache()
    arrivals = sorted(arrived for _, arrived in valid)
    for moment in (dt.datetime(2015, 1, 1), dt.datetime(2020, 5, 5), arrivals[0], arrivals[len(arrivals) // 2], arrivals[-1]):
        then = collections.Counter(map(tuple, history.orders_as_of(found, moment).collect()))
        assert then == replay(landed, valid, delivered, moment)


def test_unchanged_orders_keep_one_row(spark):
    """Made-up deliveries: an order stays, leaves and returns, and changes its number of copies."""
    day, at = dt.date(2023, 11, 5), lambda hour: dt.datetime(2023, 11, 6, hour)
    text = lambda *ids: "Date,Zip,Country,OrderID,OrderLines\r\n" + "".join(f"2023-11-05,1,Peru,{i},[]\r\n" for i in ids)
    files = [("a", "csv", at(3), text(1, 2)), ("a", "csv", at(4), "broken"), ("a", "csv", at(5), text(1, 1)), ("a", "csv", at(5), text(1, 1)),
             ("a", "csv", at(7), text(1, 1, 2)), ("b", "csv", at(1), text(9))]
    landed = spark.createDataFrame([(day, "1", "Peru", 1, "[]", "a", at(1)), (day, "1", "Peru", 3, "[]", "a", at(2)),
                                    (day, "1", "Peru", 4, "[]", "a", at(3)), (day, None, None, None, None, "c", at(2))], LANDED)
    found = history.order_history(spark.createDataFrame(files, "file_name string, feed string, arrived_at timestamp, content string"),
                                  {"csv": landed, "json": landed.limit(0)})
    assert sorted(((row.source_file, row.order_id or 0, row.valid_from.hour, row.valid_to and row.valid_to.hour, row.copies)
                   for row in found.collect()), key=str) == [
        ("a", 1, 1, 5, 1), ("a", 1, 5, None, 2), ("a", 2, 3, 5, 1), ("a", 2, 7, None, 1), ("a", 3, 2, 3, 1), ("b", 9, 1, None, 1),
        ("c", 0, 2, None, 1)]
