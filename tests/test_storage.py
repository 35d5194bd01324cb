"""Written tables: reruns replace instead of appending, and the incremental
revenue table equals a full recompute however the loads are split."""

from __future__ import annotations

import datetime as dt
import os

from cases import d, lines_json, write_tables
from orderlens.operators.joins import materialized, temporary_results
from orderlens.operators.orders import count_copies, split_repeats
from orderlens.plans import storage
from orderlens.session import shared_dir
from orderlens.sources.tables import read_feeds
from support import assert_same_rows


def test_rewrites_do_not_duplicate(spark, small_dir):
    for job, sql in ((storage.materialize_order_lines, storage.MATERIALIZE_ORDER_LINES_SQL),
                     (storage.land_feed_tables, storage.LAND_FEED_TABLES_SQL),
                     (storage.orders_deduplicated, storage.ORDERS_DEDUPLICATED_SQL)):
        job(spark, small_dir)
        assert_same_rows(job(spark, small_dir), small_dir, sql)


def test_each_folder_has_landed_tables_of_its_own(spark, small_dir, odd_dir):
    for folder in (small_dir, odd_dir):
        storage.land_feed_tables(spark, folder)
    for folder in (small_dir, odd_dir):
        assert spark.table(storage.landed_name(folder, "csv")).count() == spark.read.parquet(
            os.path.join(folder, "product_sales_csv.parquet")).count()


def test_incremental_runs_equal_full_recompute(spark, small_dir, scratch_dir):
    feeds = read_feeds(spark, small_dir)
    table, state = os.path.join(scratch_dir, "t"), os.path.join(scratch_dir, "s")
    for until in (dt.datetime(2018, 6, 1), dt.datetime(2021, 3, 1), dt.datetime(2021, 3, 1),
                  dt.datetime(2023, 9, 1), None):
        out = storage.refresh_monthly_country_revenue(spark, feeds, table, state, until=until)
    assert_same_rows(out, small_dir, storage.INCREMENTAL_MONTHLY_COUNTRY_REVENUE_SQL)


def test_a_run_that_stopped_is_completed_by_the_next(spark, scratch_dir):
    """Made-up orders. The first attempt to swap in January 2022 stops with the month
    removed and no mark recorded; the countries it did not touch are to survive."""
    row = lambda month, country, revenue: (d(f"2022-{month:02d}-03"), "1", country, 1, lines_json((1, 1, revenue)))
    write_tables(spark, scratch_dir, csv=[row(1, "Peru", 5), row(1, None, 2), row(2, "Peru", 7)])
    table, state = os.path.join(scratch_dir, "t"), os.path.join(scratch_dir, "s")

    def refresh():
        found = storage.refresh_monthly_country_revenue(spark, read_feeds(spark, scratch_dir), table, state)
        return sorted((r.month, str(r.country), r.lines, float(r.revenue)) for r in found.collect())

    first = [(1, "None", 1, 2.0), (1, "Peru", 1, 5.0), (2, "Peru", 1, 7.0)]
    assert refresh() == first
    late = spark.createDataFrame([(*row(1, "Peru", 1), "g.csv", dt.datetime(2031, 1, 1))], spark.read.parquet(f"{scratch_dir}/product_sales_csv.parquet").schema)
    late.write.mode("append").parquet(f"{scratch_dir}/product_sales_csv.parquet")
    assert refresh() == (second := [(1, "None", 1, 2.0), (1, "Peru", 2, 6.0), (2, "Peru", 1, 7.0)])
    os.rename(f"{table}/year=2022/month=1", f"{scratch_dir}/_lost_month")
    os.rename(state, f"{scratch_dir}/_lost_marks")
    os.makedirs(state)
    marks = sorted(storage.read_high_water_marks(spark, f"{scratch_dir}/_lost_marks"))
    spark.createDataFrame([(marks[0],)], "loaded_at timestamp").write.mode("append").parquet(state)
    assert refresh() == second


def test_untouched_countries_are_not_recomputed(spark, scratch_dir):
    """Made-up orders: a stored figure is changed by hand, to see whether it is kept."""
    row = lambda country: (d("2022-01-03"), "1", country, 1, lines_json((1, 1, 5)))
    write_tables(spark, scratch_dir, csv=[row("Peru"), row("Chile")])
    table, state, path = os.path.join(scratch_dir, "t"), os.path.join(scratch_dir, "s"), f"{scratch_dir}/product_sales_csv.parquet"

    def land(country, when):
        spark.createDataFrame([(*row(country), "g.csv", when)], spark.read.parquet(path).schema).write.mode("append").parquet(path)

    land("Fiji", dt.datetime(2030, 6, 1))
    storage.refresh_monthly_country_revenue(spark, read_feeds(spark, scratch_dir), table, state)
    marked = spark.createDataFrame([("Peru", 1, None, 2022, 1), ("Chile", 99, None, 2022, 1)], storage.REVENUE_SCHEMA)
    marked.write.mode("overwrite").partitionBy("year", "month").parquet(table)
    land("Peru", dt.datetime(2031, 1, 1))
    found = storage.refresh_monthly_country_revenue(spark, read_feeds(spark, scratch_dir), table, state)
    assert {r.country: r.lines for r in found.where("country <> 'Fiji'").collect()} == {"Peru": 2, "Chile": 99}


def test_temporary_results_are_removed(spark):
    folder = f"{shared_dir(spark)}/orderlens/intermediate"
    with temporary_results(spark):
        lasting = materialized(materialized(spark.range(5)), lasting=True)
        assert any(name.startswith("run-") for name in os.listdir(folder))
    assert lasting.count() == 5 and not any(name.startswith("run-") for name in os.listdir(folder))


def test_only_rows_that_may_repeat_are_grouped(spark):
    rows = [(None, "a"), ("a", None), ("b", "x"), ("b", "x"), ("c", "x"), (None, None), (None, None), (None, None)]
    frame = spark.createDataFrame(rows, "k string, v string")
    once, again = split_repeats(frame, ["k", "v"])
    assert ("c", "x") in {tuple(row) for row in once.collect()}
    assert sorted(map(str, (tuple(row) for part in (once, again) for row in part.collect()))) == sorted(map(str, rows))
    assert split_repeats(frame, ["k", "v"], max_rows=0)[1].count() == len(rows)
    assert {tuple(row) for row in count_copies(frame, ["k", "v"]).collect()} == {
        (None, "a", 1), ("a", None, 1), ("b", "x", 2), ("c", "x", 1), (None, None, 3)}


def test_a_result_stays_readable_when_its_table_is_replaced(spark, scratch_dir):
    path = f"{scratch_dir}/table"
    results = []
    for rows in (3, 5, 4):
        storage.write_table(spark.range(rows), path)
        results.append(storage.stored_table(spark, path))
        assert [result.count() for result in results] == [rows] * len(results)
