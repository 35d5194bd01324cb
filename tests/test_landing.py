"""Landing deliveries: compared with a brute-force landing written with
Python's csv and json modules, and checked on hand-made deliveries."""

from __future__ import annotations

import csv
import datetime as dt
import io
import json
import os
import re
from collections import Counter

import duckdb
import pytest

from orderlens.plans.landing import land_order_files
from orderlens.sources.landing import land_order_files as land

DATE = re.compile(r"^\d{4}-\d{2}-\d{2}$")
INT = re.compile(r"^[+-]?\d+$")
HEADER = ["Date", "Zip", "Country", "OrderID", "OrderLines"]


def _date(text):
    if text is None or not DATE.match(text):
        return None
    try:
        return dt.date.fromisoformat(text)
    except ValueError:
        return None


def _lines_ok(text):
    if text is None or text == "":
        return True
    try:
        return isinstance(json.loads(text), list)
    except ValueError:
        return False


def _parse(feed, content):
    """Records of a delivery as (date, zip, country, order_id, lines), or None if invalid."""
    text = content[1:] if content.startswith("﻿") else content
    out = []
    if feed == "csv":
        lines = re.split(r"\r?\n", text)
        data = [x for x in lines[1:] if x != ""]
        if not data and lines[0] in ("", ",".join(HEADER)):
            return []
        if lines[0] != ",".join(HEADER):
            return None
        for line in data:
            if line.count('"') % 2:
                return None
            recs = list(csv.reader(io.StringIO(line)))
            if len(recs) != 1 or len(recs[0]) != 5:
                return None
            d, z, c, o, ol = recs[0]
            if _date(d) is None or not INT.match(o) or not _lines_ok(ol):
                return None
            out.append((_date(d), z or None, c or None, int(o), ol or None))
        return out
    if not text.strip():
        return []
    try:
        items = json.loads(text)
    except ValueError:
        return None
    if not isinstance(items, list):
        return None
    for it in items:
        oid = it.get("OrderID")
        oid = None if oid is None else str(oid)
        d = it.get("Date")
        if _date(d) is None or oid is None or not INT.match(oid) or not _lines_ok(it.get("OrderLines")):
            return None
        out.append((_date(d), it.get("Zip"), None, int(oid), it.get("OrderLines")))
    return out


def brute_force_landing(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    deliveries = con.execute(
        f"SELECT DISTINCT file_name, feed, arrived_at, content FROM read_parquet('{folder}/feed_files.parquet')"
    ).fetchall()
    latest = {}
    for name, feed, arrived, content in deliveries:
        if name not in latest or arrived > latest[name][1]:
            latest[name] = (feed, arrived, content)
    rows = Counter()
    replaced = set()
    for name, (feed, arrived, content) in latest.items():
        recs = _parse(feed, content)
        if recs is None:
            continue
        replaced.add(name)
        for d, z, c, o, ol in recs:
            rows[(feed, d, z, c, o, ol, name, arrived.replace(tzinfo=None))] += 1
    for feed, table, country in (("csv", "product_sales_csv", "country"), ("json", "product_sales_json", "NULL")):
        for r in con.execute(
                f"SELECT order_date, zip, {country}, order_id, order_lines, source_file, loaded_at "
                f"FROM read_parquet('{folder}/{table}.parquet')").fetchall():
            if r[5] not in replaced:
                rows[(feed, *r[:6], r[6].replace(tzinfo=None))] += 1
    return rows


def _spark_rows(df):
    return Counter((r.source, r.order_date, r.zip, r.country, r.order_id, r.order_lines, r.source_file,
                    r.loaded_at.replace(tzinfo=None)) for r in df.collect())


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_landing_matches_brute_force_and_reruns(spark, data_root, which):
    folder = os.path.join(data_root, which)
    want = brute_force_landing(folder)
    first = _spark_rows(land_order_files(spark, folder))
    assert first == want
    assert _spark_rows(land_order_files(spark, folder)) == want


def test_hand_made_deliveries(spark, scratch_dir):
    # Made-up deliveries for the test: a re-delivery that removes an order, a
    # file with a bad date, a truncated CSV and a header-only file.
    t0 = dt.datetime(2024, 1, 10, 8, 0, 0)
    t1 = dt.datetime(2024, 1, 20, 8, 0, 0)
    bom = "﻿"
    good = bom + "Date,Zip,Country,OrderID,OrderLines\r\n" \
        '2023-12-01, 0501,Japan,7,"[{""ProductID"":1,""Revenue"":2.5}]"\r\n' \
        "2023-12-02,,JAPAN ,8,\r\n"
    fixed = bom + "Date,Zip,Country,OrderID,OrderLines\r\n" \
        '2023-12-01, 0501,Japan,7,"[{""ProductID"":1,""Revenue"":2.5,""Corrected"":true}]"\r\n'
    bad_date = bom + "Date,Zip,Country,OrderID,OrderLines\r\n12/01/2023,1,Peru,9,\r\n"
    truncated = bom + 'Date,Zip,Country,OrderID,OrderLines\r\n2023-12-03,1,Peru,10,"[{""ProductID'
    header_only = bom + "Date,Zip,Country,OrderID,OrderLines\r\n"
    js = bom + '[\n  {"Date": "2023-12-05", "Zip": "00123", "OrderID": 11, "OrderLines": "[]"},\n' \
        '  {"Date": "2023-12-06", "Zip": null, "OrderID": 12, "OrderLines": null}\n]'
    files = spark.createDataFrame(
        [("a.csv", "csv", t0, good), ("a.csv", "csv", t1, fixed), ("a.csv", "csv", t1, fixed),
         ("b.csv", "csv", t0, bad_date), ("c.csv", "csv", t0, truncated), ("d.csv", "csv", t0, header_only),
         ("old.csv", "csv", t0, header_only), ("e.json", "json", t0, js), ("f.json", "json", t0, "")],
        "file_name string, feed string, arrived_at timestamp, content string")
    base_csv = spark.createDataFrame(
        [(dt.date(2023, 11, 1), "1", "Peru", 1, "[]", "old.csv", t0),
         (dt.date(2023, 11, 2), "2", "Peru", 2, "[]", "kept.csv", t0)],
        "order_date date, zip string, country string, order_id bigint, order_lines string, "
        "source_file string, loaded_at timestamp")
    base_json = spark.createDataFrame(
        [], "order_date date, zip string, order_id bigint, order_lines string, source_file string, loaded_at timestamp")
    out = land(spark, files, {"csv": base_csv, "json": base_json}, os.path.join(scratch_dir, "landing"))
    got = sorted((r.source_file, r.order_id, r.zip, r.country, r.order_lines) for r in out.collect())
    assert got == [
        ("a.csv", 7, " 0501", "Japan", '[{"ProductID":1,"Revenue":2.5,"Corrected":true}]'),
        ("e.json", 11, "00123", None, "[]"),
        ("e.json", 12, None, None, None),
        ("kept.csv", 2, "2", "Peru", "[]"),
    ]
    quarantine = spark.read.parquet(os.path.join(scratch_dir, "landing", "quarantine"))
    assert sorted(r.file_name for r in quarantine.collect()) == ["b.csv", "c.csv"]


def test_redelivery_that_empties_a_month(spark, scratch_dir):
    # Made-up deliveries: the only file of October 2023 is re-delivered empty.
    t0 = dt.datetime(2023, 11, 5, 8, 0, 0)
    base_csv = spark.createDataFrame(
        [(dt.date(2023, 10, 3), "1", "Peru", 1, "[]", "gone.csv", t0),
         (dt.date(2023, 11, 2), "2", "Peru", 2, "[]", "kept.csv", t0)],
        "order_date date, zip string, country string, order_id bigint, order_lines string, "
        "source_file string, loaded_at timestamp")
    base_json = spark.createDataFrame(
        [], "order_date date, zip string, order_id bigint, order_lines string, source_file string, loaded_at timestamp")
    schema = "file_name string, feed string, arrived_at timestamp, content string"
    root = os.path.join(scratch_dir, "landing")
    first = land(spark, spark.createDataFrame([], schema), {"csv": base_csv, "json": base_json}, root)
    assert sorted(r.source_file for r in first.collect()) == ["gone.csv", "kept.csv"]
    emptied = spark.createDataFrame(
        [("gone.csv", "csv", dt.datetime(2023, 12, 1), "Date,Zip,Country,OrderID,OrderLines\r\n")], schema)
    second = land(spark, emptied, {"csv": base_csv, "json": base_json}, root)
    assert sorted(r.source_file for r in second.collect()) == ["kept.csv"]


def test_long_and_damaged_deliveries(spark):
    """Made-up deliveries: very many lines in one order, and text after an array."""
    import json

    from orderlens.sources.landing import checked_deliveries

    lines = json.dumps([{"ProductID": k, "Units": 1, "Revenue": 2} for k in range(5000)])
    quoted = lines.replace('"', '""')
    order = json.dumps([{"Date": "2023-11-01", "Zip": "1", "OrderID": 1, "OrderLines": "[]"}])
    files = {
        ("a.csv", "csv"): (f'Date,Zip,Country,OrderID,OrderLines\r\n2023-11-01,1,A,1,"{quoted}"\r\n', True),
        ("b.csv", "csv"): ('Date,Zip,Country,OrderID,OrderLines\r\n2023-11-01,1,A,1,"[] junk"\r\n', False),
        ("c.json", "json"): (order, True), ("d.json", "json"): (order + " []", False)}
    rows = [(name, feed, k, text) for k, ((name, feed), (text, _)) in enumerate(files.items())]
    frame = spark.createDataFrame(rows, "file_name string, feed string, n int, content string").selectExpr(
        "file_name", "feed", "timestamp_seconds(n) AS arrived_at", "content")
    found = {row.file_name: row.reason is None for row in checked_deliveries(frame).select("file_name", "reason").collect()}
    assert found == {name: valid for (name, _), (_, valid) in files.items()}


def test_line_breaks_in_fields_and_field_counts(spark, scratch_dir):
    """Made-up files: a line break in a quoted field, and records of four and six fields."""
    from orderlens.sources.files import read_orders_csv, read_orders_json

    head = "Date,Zip,Country,OrderID,OrderLines\r\n"
    texts = {"a": head + '2023-11-01,1,"Two\r\nlines",7,"[]"\r\n2023-11-02,,B,8,\r\n', "b": head + "2023-11-01,1,A,7\r\n",
             "c": head + "2023-11-01,1,A,7,[],x\r\n", "d": head}
    os.makedirs(os.path.join(scratch_dir, "csv"))
    os.makedirs(os.path.join(scratch_dir, "json"))
    for name, text in texts.items():
        with open(os.path.join(scratch_dir, "csv", name), "w", encoding="utf-8-sig", newline="") as file:
            file.write(text)
    for name, tail in {"a": "\n", "b": " []"}.items():
        with open(os.path.join(scratch_dir, "json", name), "w", encoding="utf-8") as file:
            file.write('[{"Date": "2023-11-01", "Zip": "", "OrderID": 1, "OrderLines": "[]"}]' + tail)
    rows = read_orders_csv(spark, os.path.join(scratch_dir, "csv")).orderBy("order_id").collect()
    assert [(r.zip, r.country, r.order_id, r.order_lines) for r in rows] == [("1", "Two\r\nlines", 7, "[]"), (None, "B", 8, None)]
    rows = read_orders_json(spark, os.path.join(scratch_dir, "json")).collect()
    assert [(r.file_name[-1], r.zip, r.order_id) for r in rows] == [("a", "", 1)]


def test_rerun_follows_its_inputs(spark, scratch_dir):
    """Made-up deliveries: a corrected order moves to another month, then the
    input table grows; each rerun equals a run into fresh tables."""
    columns = "order_date date, zip string, country string, order_id bigint, order_lines string, source_file string, loaded_at timestamp"
    t0 = dt.datetime(2023, 12, 1)
    json_feed = spark.createDataFrame([], columns)
    base = [(dt.date(2023, 9, 3), "1", "Peru", 1, "[]", "kept.csv", t0)]
    head = "Date,Zip,Country,OrderID,OrderLines\r\n"
    files = [("a.csv", "csv", t0, head + "2023-10-05,1,A,7,\r\n")]
    schema = "file_name string, feed string, arrived_at timestamp, content string"
    for step in range(3):
        if step == 1:
            files.append(("a.csv", "csv", t0 + dt.timedelta(1), head + "2023-11-05,1,A,7,\r\n"))
        if step == 2:
            base.append((dt.date(2023, 8, 3), "1", "Peru", 2, "[]", "new.csv", t0))
        landed = {"csv": spark.createDataFrame(base, columns), "json": json_feed}
        again, fresh = (land(spark, spark.createDataFrame(files, schema), landed, os.path.join(scratch_dir, name))
                        for name in ("again", f"fresh{step}"))
        assert _spark_rows(again) == _spark_rows(fresh)
        assert sum(_spark_rows(again).values()) == len(base) + 1
