"""The report on repeated deliveries, over files made up for the test and
against a brute-force comparison of all files in a folder."""

from __future__ import annotations

import collections
import datetime as dt
import json

from orderlens.plans.landing import corrected_delivery_report
from orderlens.sources.corrections import corrected_deliveries
from orderlens.sources.landing import checked_deliveries, delivered_rows
from orderlens.sources.tables import read_feed_files, read_feeds

STORED = "order_date date, zip string, country string, order_id bigint, order_lines string, source_file string, loaded_at timestamp"
DAY = dt.date(2023, 11, 5)


def at(hour):
    return dt.datetime(2023, 11, 6, hour)


def orders(**lines):
    """A JSON delivery with one order per keyword: ``o7`` is order 7."""
    return json.dumps([{"Date": str(DAY), "Zip": "01234", "OrderID": int(key[1:].rstrip("_")), "OrderLines": text}
                       for key, text in lines.items()])


def test_versions_are_compared_with_the_one_before(spark):
    landed = spark.createDataFrame(
        [(DAY, "01234", None, 1, "[]", "a", at(0)), (DAY, "01234", None, 2, "[]", "a", at(0)),
         (DAY, "01234", None, None, "[]", "a", at(0)), (DAY, "01234", None, 9, "[]", "other", at(0))], STORED)
    marked = '[{"Corrected":true},{"Corrected":"true"},{"Corrected":false},{"ProductID":1},{"Corrected":true}]'
    files = [
        ("a", "json", at(1), orders(o2="[]", o3=marked, o3_=marked)),      # 1 gone, 3 new and there twice
        ("a", "json", at(1), orders(o2="[]", o3=marked, o3_=marked)),      # logged twice
        ("a", "json", at(2), "[broken"),                                   # skipped
        ("a", "json", at(3), orders(o3=marked, o2=None)),                  # 2 changed; order and repeats do not matter
        ("a", "json", at(4), ""),                                          # an empty file has no orders
        ("a", "json", at(5), ""),
        ("new", "json", at(1), orders(o5="[]")),                           # nothing to compare with
        ("new", "json", at(2), orders(o5="[]")),
        (None, "json", at(2), orders(o5="[]"))]
    feed_files = spark.createDataFrame(files, "file_name string, feed string, arrived_at timestamp, content string")
    found = {(row.file_name, row.arrived_at): tuple(row)[3:]
             for row in corrected_deliveries(feed_files, {"json": landed.drop("country"), "csv": landed.limit(0)}).collect()}
    assert found == {
        ("a", at(1)): ([1], [], [3], 4), ("a", at(3)): ([], [2], [], 2), ("a", at(4)): ([2, 3], [], [], 0),
        ("a", at(5)): ([], [], [], 0), ("new", at(2)): ([], [], [], 0)}
    assert corrected_deliveries(feed_files.limit(0), {"json": landed}).count() == 0


def test_report_matches_brute_force(spark, small_dir):
    valid = checked_deliveries(read_feed_files(spark, small_dir)).where("reason is null")
    versions = collections.defaultdict(dict)
    for row in valid.select("file_name", "arrived_at").collect():
        versions[row.file_name][row.arrived_at] = collections.defaultdict(set)
    for row in delivered_rows(valid).collect():
        versions[row.source_file][row.loaded_at][row.order_id].add((row.order_date, row.zip, row.country, row.order_lines))
    first = dt.datetime(1, 1, 1)
    for feed, table in read_feeds(spark, small_dir, feeds=("csv", "json")).items():
        for row in table.collect():
            if row.source_file in versions:
                country = row.country if feed == "csv" else None
                versions[row.source_file].setdefault(first, collections.defaultdict(set))[row.order_id].add(
                    (row.order_date, row.zip, country, row.order_lines))
    expected = {}
    for name, contents in versions.items():
        times = sorted(contents)
        for earlier, later in zip(times, times[1:]):
            old, new = contents[earlier], contents[later]
            expected[name, later] = (sorted(old.keys() - new), sorted(key for key in old.keys() & new if old[key] != new[key]),
                                     sorted(new.keys() - old))
    found = corrected_delivery_report(spark, small_dir).collect()
    assert {(row.file_name, row.arrived_at): tuple(row)[3:6] for row in found} == expected and len(found) == len(expected) > 0
    assert any(row.corrected_lines for row in found)
