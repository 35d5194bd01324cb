"""Hand-made cases: the worked examples of each question, ties, nulls,
quoted numbers and stale feeds, where the two readings of a question differ."""

from __future__ import annotations

from decimal import Decimal

from cases import d, lines_json, write_tables
from orderlens.plans import feeds, growth, products, questions


def test_longest_gap_worked_example(spark, scratch_dir):
    write_tables(spark, scratch_dir, json_rows=[
        (d("2022-01-01"), "1", 1, lines_json((7, 1, 1.0))),
        (d("2022-02-01"), "1", 2, lines_json((7, 1, 1.0))),
        (d("2022-10-01"), "1", 3, lines_json((7, 1, 1.0))),
        # three lines of one product on one day qualify with a gap of 0
        (d("2022-03-03"), "1", 4, lines_json((8, 1, 1.0), (8, 1, 1.0), (8, 2, 1.0))),
        # two lines only: not sold more than two times
        (d("2022-03-03"), "1", 5, lines_json((9, 1, 1.0))),
        (d("2022-05-03"), "1", 6, lines_json((9, 1, 1.0))),
    ])
    got = {r.product_id: r.longest_gap_days for r in questions.product_longest_sales_gap(spark, scratch_dir).collect()}
    assert got == {7: 242, 8: 0}


def test_sale_gaps_keep_same_day_repeats(spark, scratch_dir):
    write_tables(spark, scratch_dir, json_rows=[
        (d("2022-01-01"), "1", 1, lines_json((7, 1, 1.0), (7, 1, 1.0))),
        (d("2022-01-01"), "1", 1, lines_json((7, 1, 1.0))),
        (d("2022-01-05"), "1", 2, lines_json((7, 1, 1.0))),
    ])
    got = sorted((r.order_date.isoformat(), r.previous_date.isoformat(), r.gap_days)
                 for r in products.product_sale_gaps(spark, scratch_dir).collect())
    assert got == [("2022-01-01", "2022-01-01", 0), ("2022-01-01", "2022-01-01", 0), ("2022-01-05", "2022-01-01", 4)]


def test_ytd_growth_worked_example(spark, scratch_dir):
    rows = []
    oid = 0
    for month in range(1, 13):
        if month != 6:
            oid += 1
            rows.append((d(f"2021-{month:02d}-10"), "1", "Peru", oid, lines_json((1, 1, 10))))
    for month in (1, 2):
        oid += 1
        rows.append((d(f"2022-{month:02d}-10"), "1", "Peru", oid, lines_json((1, 1, 20))))
    write_tables(spark, scratch_dir, csv=rows)
    got = {(r.year, r.month): r.growth for r in growth.country_ytd_growth(spark, scratch_dir).collect()}
    assert got == {(2022, 1): 1.0, (2022, 2): 1.0}
    # the calendar counts June as a month with zero revenue
    ytd = {(r.year, r.month): r.ytd for r in growth.country_ytd_revenue(spark, scratch_dir).collect()}
    assert ytd[(2021, 6)] == Decimal("50") and ytd[(2021, 12)] == Decimal("110")
    # with June missing, twelve recorded rows back from 2022-02 is 2021-01,
    # and 2022-01 has only eleven rows before it
    ref = {(r.year, r.month): r.prior_ytd for r in growth.country_ytd_growth_reference(spark, scratch_dir).collect()}
    assert ref == {(2022, 2): Decimal("10")}


def test_top_country_product_keeps_ties_and_skips_nulls(spark, scratch_dir):
    write_tables(spark, scratch_dir, csv=[
        (d("2022-01-01"), "1", "A", 1, lines_json((1, 1, 5), (2, 1, 5))),
        (d("2022-01-02"), "1", "B", 2, lines_json((3, 1, 10))),
        (d("2022-01-03"), "1", None, 3, lines_json((4, 1, 99))),
        (d("2022-01-03"), "1", "C", 4, '[{"ProductID":5,"Revenue":null}]'),
    ])
    got = sorted((r.country, r.product_id) for r in questions.monthly_top_country_product(spark, scratch_dir).collect())
    assert got == [("A", 1), ("A", 2), ("B", 3)]


def test_order_lines_read_text_then_convert(spark, scratch_dir):
    write_tables(spark, scratch_dir, json_rows=[
        (d("2022-01-01"), "00501", 1,
         '[{"ProductID": "5", "Units": "2", "Revenue": 12, "OrderLine": 2}, {"ProductID":6,"OrderLine":1}]'),
        (d("2022-01-01"), None, 2, "[]"),
        (d("2022-01-01"), None, 3, None),
    ])
    got = [(r.line_pos, r.order_line, r.product_id, r.units, r.revenue, r.country)
           for r in feeds.order_lines_table(spark, scratch_dir).orderBy("line_pos").collect()]
    assert got == [(0, 2, 5, 2, Decimal("12.0000"), "United States"), (1, 1, 6, None, None, "United States")]


def test_latest_month_readings_differ_on_a_stale_feed(spark, scratch_dir):
    write_tables(spark, scratch_dir,
                 json_rows=[(d("2023-12-31"), "1", 1, lines_json((1, 1, 4))),
                            (d("2022-12-01"), "2", 2, lines_json((1, 1, 4)))],
                 avro=[(d("2023-08-31"), "3", 3, lines_json((1, 1, 9))),
                       (d("2022-12-05"), "4", 4, lines_json((1, 1, 9)))])
    intended = [r.order_id for r in feeds.latest_month_orders(spark, scratch_dir).collect()]
    assert intended == [1]
    reference = sorted(r.order_id for r in feeds.latest_month_orders_reference(spark, scratch_dir).collect())
    # greatest month (12) and greatest year (2023) taken separately: the stale
    # feed finds no December 2023 and contributes nothing
    assert reference == [1]
    top = questions.top_zip_sales_per_order(spark, scratch_dir).collect()
    assert [(r.zip, r.sales_per_order) for r in top] == [("1", 4.0)]


def test_zip_per_order_counts_orders_not_lines(spark, scratch_dir):
    write_tables(spark, scratch_dir, json_rows=[
        (d("2023-12-01"), "9", 1, lines_json((1, 1, 10), (2, 1, 10))),
        (d("2023-12-02"), "8", 2, lines_json((1, 1, 15))),
    ])
    top = questions.top_zip_sales_per_order(spark, scratch_dir).collect()
    assert [(r.zip, r.sales_per_order) for r in top] == [("9", 20.0)]
    ref = questions.top_zip_sales_per_order_reference(spark, scratch_dir).collect()
    assert [(r.zip, r.sales_per_order) for r in ref] == [("8", 15.0)]


def test_portfolio_share_readings(spark, scratch_dir):
    write_tables(spark, scratch_dir,
                 json_rows=[(d("2023-01-01"), "1", 1, lines_json((1, 1, 1), (2, 1, 1), (3, 1, 1)))],
                 portfolio=[(1, "a"), (1, "a"), (2, None), (None, "x"), (4, "d")])
    got = questions.monthly_portfolio_share(spark, scratch_dir).collect()
    assert [(r.known_share, r.portfolio_share) for r in got] == [(2 / 3, 2 / 3)]
    ref = questions.monthly_portfolio_share_reference(spark, scratch_dir).collect()
    assert [r.known_share for r in ref] == [0.0]


def test_market_share_sums_to_100_per_year(spark, small_dir):
    shares = questions.country_market_share(spark, small_dir).groupBy("year").sum("market_share").collect()
    assert all(abs(r[1] - 100.0) < 1e-6 for r in shares)


def test_sale_gaps_in_small_chunks_match_sql(spark, small_dir, monkeypatch):
    from orderlens.operators import metrics
    from support import assert_same_rows
    monkeypatch.setattr(metrics, "REPEAT_CHUNK", 2)
    assert_same_rows(products.product_sale_gaps(spark, small_dir), small_dir, products.PRODUCT_SALE_GAPS_SQL)
