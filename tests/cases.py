"""Builders for small made-up feed tables written as Parquet, so the jobs can
be run on hand-made cases. All rows built here are invented for the tests."""

from __future__ import annotations

import datetime as dt
import json
import os

FEED_SCHEMA = ("order_date date, zip string, order_id bigint, order_lines string, "
               "source_file string, loaded_at timestamp")
CSV_SCHEMA = ("order_date date, zip string, country string, order_id bigint, order_lines string, "
              "source_file string, loaded_at timestamp")


def lines_json(*lines) -> str:
    """JSON array text for (product_id, units, revenue) tuples."""
    return json.dumps([
        {"ProductID": p, "Date": "2000-01-01", "Units": u, "Revenue": r, "OrderLine": i + 1}
        for i, (p, u, r) in enumerate(lines)
    ], separators=(",", ":"))


def write_tables(spark, folder, csv=(), json_rows=(), avro=(), portfolio=()):
    """Write the three feeds and the catalogue into ``folder``.

    ``csv`` rows: (date, zip, country, order_id, order_lines); US rows:
    (date, zip, order_id, order_lines).
    """
    loaded = dt.datetime(2030, 1, 1)
    spark.createDataFrame([(*r, "f.csv", loaded) for r in csv], CSV_SCHEMA).write.mode("overwrite").parquet(
        os.path.join(folder, "product_sales_csv.parquet"))
    for name, rows in (("product_sales_json", json_rows), ("product_sales_avro", avro)):
        spark.createDataFrame([(*r, "f.json", loaded) for r in rows], FEED_SCHEMA).write.mode("overwrite").parquet(
            os.path.join(folder, f"{name}.parquet"))
    spark.createDataFrame(list(portfolio), "product_id int, product_name string").write.mode("overwrite").parquet(
        os.path.join(folder, "product_portfolio.parquet"))
    return folder


def d(text: str) -> dt.date:
    return dt.date.fromisoformat(text)
