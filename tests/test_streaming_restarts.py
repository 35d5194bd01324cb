"""A batch that is replayed after its job stopped during a partition overwrite
leaves the same tables."""

from __future__ import annotations

import datetime as dt
import os

from orderlens.sources.landing import land_order_files
from orderlens.streaming.landing import apply_deliveries, initialize_landed, read_landed
from orderlens.streaming.revenue import merge_changes


def _lose(folder: str) -> None:
    """Stand for a stop in the middle of an overwrite: the old files are gone."""
    os.rename(folder, os.path.join(os.path.dirname(os.path.dirname(folder)), "_lost_" + os.path.basename(folder)))


def test_revenue_month_lost_during_the_swap(spark, scratch_dir):
    table, schema = f"{scratch_dir}/r/table", "year int, month int, country string, lines bigint, revenue decimal(28,4)"
    merge_changes(spark, spark.createDataFrame([(2023, 1, "A", 1, None), (2023, 1, "B", 2, None)], schema), table, f"{scratch_dir}/0")
    change = spark.createDataFrame([(2023, 1, "A", 5, None)], schema)
    merge_changes(spark, change, table, f"{scratch_dir}/1")
    _lose(f"{table}/year=2023")
    merge_changes(spark, change, table, f"{scratch_dir}/1")
    assert sorted((r.country, r.lines) for r in spark.read.parquet(table).collect()) == [("A", 5), ("B", 2)]


def test_landed_months_and_manifest_lost_during_the_swap(spark, scratch_dir):
    # Made-up deliveries: a new file, and one that empties the only file of September.
    root, t0 = f"{scratch_dir}/tables", dt.datetime(2023, 12, 1)
    columns = "order_date date, zip string, country string, order_id bigint, order_lines string, source_file string, loaded_at timestamp"
    base = [(dt.date(2023, 9, 3), "1", "Peru", 1, "[]", "gone.csv", t0), (dt.date(2023, 10, 3), "1", "Peru", 2, "[]", "kept.csv", t0)]
    initialize_landed({"csv": spark.createDataFrame(base, columns), "json": spark.createDataFrame([], columns)}, root)
    head = "Date,Zip,Country,OrderID,OrderLines\r\n"
    batch = spark.createDataFrame([("a.csv", "csv", t0, head + "2023-10-05,1,A,7,\r\n"), ("gone.csv", "csv", t0, head)],
                                  "file_name string, feed string, arrived_at timestamp, content string")
    want = [("a.csv", 7), ("kept.csv", 2)]
    for lost in (None, "orders_csv/month_start=2023-10-01", "files_csv"):
        if lost:
            _lose(f"{root}/{lost}")
        apply_deliveries(spark, batch, root, f"{scratch_dir}/staged/0", 0)
        assert sorted((r.source_file, r.order_id) for r in read_landed(spark, root).collect()) == want


def test_staged_months_are_put_in_place_without_a_shuffle(spark, scratch_dir):
    # Made-up rows and delivery: two files share a month, and one of them is delivered again.
    root, t0 = f"{scratch_dir}/tables", dt.datetime(2023, 12, 1)
    columns = "order_date date, zip string, country string, order_id bigint, order_lines string, source_file string, loaded_at timestamp"
    base = [(dt.date(2023, 10, day), "1", "Peru", day, "[]", f"{day % 2}.csv", t0) for day in range(1, 9)]
    initialize_landed({"csv": spark.createDataFrame(base, columns), "json": spark.createDataFrame([], columns)}, root)
    batch = spark.createDataFrame([("1.csv", "csv", t0, "Date,Zip,Country,OrderID,OrderLines\r\n2023-10-05,1,A,70,\r\n")],
                                  "file_name string, feed string, arrived_at timestamp, content string")
    apply_deliveries(spark, batch, root, f"{scratch_dir}/staged/0", 0)
    context = spark.sparkContext
    context.setJobGroup("replay", "put the staged copy in place again")
    try:
        apply_deliveries(spark, batch, root, f"{scratch_dir}/staged/0", 0)
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    tracker = context.statusTracker()
    stages = {stage for job in tracker.getJobIdsForGroup("replay") for stage in tracker.getJobInfo(job).stageIds}
    # Only a write that reads its files directly, not by way of a shuffle, is named after the call that writes.
    written = [stage for stage in stages if tracker.getStageInfo(stage).name.startswith("parquet")]
    assert len(written) == 2  # one for the orders and one for the file manifest
    assert sorted(r.order_id for r in read_landed(spark, root).collect()) == [2, 4, 6, 8, 70]


def test_stream_applies_deliveries_older_than_the_landed_rows(spark, scratch_dir):
    # Made-up deliveries: one arrived before its file's rows were loaded, a second one before the first.
    t0, columns = dt.datetime(2023, 12, 1), "order_date date, zip string, country string, order_id bigint, order_lines string, source_file string, loaded_at timestamp"
    landed = {"csv": spark.createDataFrame([(dt.date(2023, 10, 3), "1", "Peru", 1, "[]", "a.csv", t0 + dt.timedelta(9))], columns),
              "json": spark.createDataFrame([], columns)}
    text = lambda key: f"Date,Zip,Country,OrderID,OrderLines\r\n2023-10-05,1,A,{key},\r\n"
    schema = "file_name string, feed string, arrived_at timestamp, content string"
    files = [("a.csv", "csv", t0 + dt.timedelta(1), text(7)), ("a.csv", "csv", t0, text(6))]
    initialize_landed(landed, root := f"{scratch_dir}/tables")
    for number, file in enumerate(files):
        apply_deliveries(spark, spark.createDataFrame([file], schema), root, f"{scratch_dir}/staged/{number}", number)
        assert [r.order_id for r in read_landed(spark, root).collect()] == [7]
    batch = land_order_files(spark, spark.createDataFrame(files, schema), landed, f"{scratch_dir}/batch")
    assert [r.order_id for r in batch.collect()] == [7]
