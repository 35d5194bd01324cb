"""A feed that lands weeks behind the others keeps all its rows."""

from __future__ import annotations

import os

from orderlens.streaming.dedup import start_order_dedup, write_new_rows

SCHEMA = ("order_date date, zip string, order_id bigint, order_lines string, source_file string, loaded_at timestamp")


def test_late_rows_stay_and_repeats_go_across_restarts(spark, scratch_dir):
    source, out, checkpoint = (os.path.join(scratch_dir, name) for name in ("in", "out", "checkpoint"))
    for arrivals in (["2023-06-01", "2023-06-01"], ["2023-05-01"], ["2023-06-02", "2023-05-01", "2023-06-01"]):
        spark.createDataFrame([(day,) for day in arrivals], "day string").selectExpr(
            "date'2023-01-01' AS order_date", "'1' AS zip", "1L AS order_id", "'[]' AS order_lines", "'f' AS source_file",
            "timestamp(day) AS loaded_at").write.mode("append").parquet(source)
        stream = spark.readStream.schema(SCHEMA).parquet(source)
        start_order_dedup({"json": stream}, out, checkpoint).awaitTermination()
    days = sorted(str(row.loaded_at.date()) for row in spark.read.parquet(out).collect())
    assert days == ["2023-05-01", "2023-06-01", "2023-06-02"]


def test_a_replayed_batch_adds_nothing(spark, scratch_dir):
    out, checkpoint = f"{scratch_dir}/out", f"{scratch_dir}/checkpoint"
    rows = lambda *keys: spark.createDataFrame([(key,) for key in keys], "key long").selectExpr(
        "'json' AS source", "date'2023-01-01' AS order_date", "string(null) AS zip", "string(null) AS country", "key AS order_id",
        "'[]' AS order_lines", "'f' AS source_file", "timestamp'2023-02-01' AS loaded_at")
    for number, keys in ((0, (1, 1, 2)), (1, (2, 3, 3, 4)), (1, (2, 3, 3, 4)), (0, (1, 1, 2)), (2, (1, 4, 5))):
        write_new_rows(rows(*keys), number, out, checkpoint)
    assert sorted((row.batch, row.order_id) for row in spark.read.parquet(out).collect()) == [(0, 1), (0, 2), (1, 3), (1, 4), (2, 5)]
