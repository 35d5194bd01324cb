"""File readers on hand-made files. The orders and catalogue rows here are
made up for the tests."""

from __future__ import annotations

import os

from orderlens.sources.files import (
    TASKS_PER_CORE, read_orders_avro, read_orders_csv, read_orders_json, read_portfolio_files, write_orders_avro,
)


def _write(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as fh:
        fh.write(text)


def test_csv_reader_keeps_text_and_drops_bad_files(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "csv")
    _write(folder, "good.csv", "﻿Date,Zip,Country,OrderID,OrderLines\r\n"
           '2023-01-02, 0123,Côte d\'Ivoire,5,"[{""ProductID"":1,""Revenue"":2.5}]"\r\n'
           "2023-01-03,,Peru,6,\r\n")
    _write(folder, "bad_date.csv", "Date,Zip,Country,OrderID,OrderLines\r\n01/02/2023,1,Peru,7,\r\n")
    _write(folder, "bad_id.csv", "Date,Zip,Country,OrderID,OrderLines\r\n2023-01-02,1,Peru,N/A,\r\n")
    _write(folder, "cut.csv", 'Date,Zip,Country,OrderID,OrderLines\r\n2023-01-02,1,Peru,8,"[{""Prod')
    _write(folder, "header_only.csv", "Date,Zip,Country,OrderID,OrderLines\r\n")
    rows = sorted((os.path.basename(r.file_name), str(r.order_date), r.zip, r.country, r.order_id, r.order_lines)
                  for r in read_orders_csv(spark, folder).collect())
    assert rows == [
        ("good.csv", "2023-01-02", " 0123", "Côte d'Ivoire", 5, '[{"ProductID":1,"Revenue":2.5}]'),
        ("good.csv", "2023-01-03", None, "Peru", 6, None),
    ]


def test_json_reader_drops_truncated_and_empty_files(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "json")
    _write(folder, "good.json", '﻿[\n    {\n        "Date": "2023-01-02",\n        "Zip": "00501",\n'
           '        "OrderID": 9,\n        "OrderLines": "[{\\"ProductID\\":1}]"\n    }\n]')
    _write(folder, "cut.json", '[\n    {\n        "Date": "2023-01-02",\n        "Zip": "1",')
    _write(folder, "empty.json", "")
    rows = [(os.path.basename(r.file_name), r.zip, r.order_id, r.order_lines)
            for r in read_orders_json(spark, folder).collect()]
    assert rows == [("good.json", "00501", 9, '[{"ProductID":1}]')]


def test_many_small_files_share_tasks_and_are_parsed_once(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "many")
    most = TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    for k in range(most + 50):
        _write(folder, f"{k}.json", f'[{{"Date": "2023-01-02", "Zip": "1", "OrderID": {k}, "OrderLines": "[]"}}]')
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1m")  # a task for each file, if left to Spark
    try:
        rows = read_orders_json(spark, folder)
        assert rows.rdd.getNumPartitions() <= most
        assert sorted(r.order_id for r in rows.collect()) == list(range(most + 50))
        assert rows._jdf.queryExecution().optimizedPlan().toString().count("from_json(") == 1
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_avro_round_trip_with_text_dates(spark, scratch_dir, small_dir):
    table = spark.read.parquet(os.path.join(small_dir, "product_sales_avro.parquet"))
    path = os.path.join(scratch_dir, "avro")
    from pyspark.sql import functions as F
    write_orders_avro(table.withColumn("order_date", F.date_format("order_date", "yyyy-MM-dd")), path)
    back = read_orders_avro(spark, path)
    assert back.exceptAll(table.select(*back.columns)).count() == 0
    assert table.select(*back.columns).exceptAll(back).count() == 0


def test_portfolio_in_csv_and_parquet(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "catalogue")
    _write(folder, "p.csv", "product_id,product_name\n1,Lamp\n2,\n,Orphan\n")
    csv_rows = sorted(read_portfolio_files(spark, folder, "csv").collect(), key=lambda r: (r[0] is None, r[0]))
    assert [tuple(r) for r in csv_rows] == [(1, "Lamp"), (2, None), (None, "Orphan")]
    pq = os.path.join(scratch_dir, "catalogue_pq")
    read_portfolio_files(spark, folder, "csv").write.parquet(pq)
    assert read_portfolio_files(spark, pq).count() == 3
