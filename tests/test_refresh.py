"""The combined run against each question asked of the landed and cleaned orders."""

from __future__ import annotations

import os

from cases import d, lines_json, write_tables
from orderlens.operators.joins import materialized
from orderlens.operators.orders import order_lines
from orderlens.plans import growth, questions, storage
from orderlens.plans.common import catalog_ids_of, orders_of
from orderlens.plans.landing import land_order_files
from orderlens.plans.refresh import answer_all, refresh_all_answers
from orderlens.sources.tables import FEED_TABLES


def test_answers_equal_the_single_questions(spark, odd_dir, scratch_dir):
    landed = land_order_files(spark, odd_dir)
    feeds = {"csv": landed.where("source = 'csv'"), "json": landed.where("source = 'json'").drop("country"),
             "avro": spark.read.parquet(os.path.join(odd_dir, "product_sales_avro.parquet"))}
    orders = storage.cleaned_orders(spark, feeds, os.path.join(scratch_dir, "orders"))
    for source, table in FEED_TABLES.items():
        rows = orders.where(f"source = '{source}'")
        (rows if source == "csv" else rows.drop("country")).write.parquet(os.path.join(scratch_dir, f"{table}.parquet"))
    spark.read.parquet(os.path.join(odd_dir, "product_portfolio.parquet")).write.parquet(os.path.join(scratch_dir, "product_portfolio.parquet"))
    for _ in range(2):
        found = refresh_all_answers(spark, odd_dir)
    total = 0
    for name in ("top_zip_sales_per_order", "country_market_share", "monthly_top_country_product", "monthly_portfolio_share",
                 "product_longest_sales_gap", "monthly_ytd_growth_leader"):
        answer = getattr(growth if "ytd" in name else questions, name)(spark, scratch_dir)
        own = found.where(f"question = '{name}'")
        assert sorted(map(str, own.select(answer.columns).collect())) == sorted(map(str, answer.collect()))
        total += answer.count()
    assert found.count() == total


def test_monthly_answers_do_not_read_the_lines_again(spark, scratch_dir):
    """Made-up orders with repeated rows, no lines, and null countries, products and revenues."""
    row = lambda month, country, *lines: (d(f"202{month % 3}-0{month % 2 + 1}-03"), "1", country, 7, lines_json(*lines))
    csv = [row(month, country, (product, 1, revenue), (product, 1, None), (None, 1, 2), (3, 1, None))
           for month in range(6) for country, product, revenue in (("Peru", 1, 5), ("Chile", 2, 4 + month), (None, 1, 9))]
    write_tables(spark, scratch_dir, csv=csv + csv[:2] + [row(1, "Fiji")], portfolio=[(1, "a"), (3, "b"), (None, "c")])
    orders, catalog = orders_of(spark, scratch_dir), catalog_ids_of(spark, scratch_dir)
    lines = materialized(order_lines(orders))
    found = answer_all(orders, lines, catalog)
    for name, answer in (("country_market_share", questions.market_share(lines)), ("monthly_top_country_product", questions.top_country_product(lines)),
                         ("monthly_portfolio_share", questions.portfolio_share(lines, catalog)),
                         ("monthly_ytd_growth_leader", growth.monthly_ytd_growth_leader(spark, scratch_dir))):
        assert sorted(map(str, found[name].collect())) == sorted(map(str, answer.collect())) != []
        assert not set(found[name].inputFiles()) & set(lines.inputFiles())
