"""Every query with an exact answer, compared with DuckDB SQL over the same
tables: on the small scale tables and on the copy with nulls and repeats."""

from __future__ import annotations

import pytest

from orderlens.plans import feeds, growth, products, questions
from support import assert_same_rows

CASES = [
    (questions, "top_zip_sales_per_order"), (questions, "top_zip_sales_per_order_reference"),
    (questions, "country_market_share"), (questions, "monthly_top_country_product"),
    (questions, "monthly_portfolio_share"),
    (questions, "monthly_portfolio_share_reference"), (questions, "product_longest_sales_gap"),
    (growth, "monthly_ytd_growth_leader"), (growth, "monthly_ytd_growth_leader_reference"),
    (growth, "country_ytd_revenue"), (growth, "country_ytd_revenue_reference"), (growth, "country_ytd_growth"),
    (growth, "country_ytd_growth_reference"), (growth, "country_ytd_growth_ranking"),
    (growth, "rolling_12m_revenue_by_country"), (growth, "country_missing_months"),
    (growth, "country_yoy_monthly_growth"), (growth, "country_yearly_revenue"),
    (products, "portfolio_products"), (products, "scan_portfolio"), (products, "product_share_of_country_revenue"),
    (products, "monthly_top_product_per_country"), (products, "monthly_catalog_match_counts"),
    (products, "monthly_country_portfolio_share"), (products, "frequent_product_lines"),
    (products, "product_sale_gaps"), (products, "product_monthly_revenue"), (products, "top_products_per_year"),
    (products, "product_cumulative_revenue_share"), (products, "product_sales_summary"),
    (products, "product_days_since_last_sale"), (products, "monthly_distinct_products"),
    (products, "unknown_products_sold"), (products, "portfolio_products_never_sold"),
    (products, "monthly_new_products"),
    (feeds, "unify_orders"), (feeds, "order_lines_table"), (feeds, "latest_month_orders"),
    (feeds, "latest_month_orders_reference"), (feeds, "monthly_order_metrics"),
    (feeds, "zip_sales_per_order_monthly"), (feeds, "zip_monthly_revenue_by_country"), (feeds, "top_zips_per_country_year"),
    (feeds, "country_revenue_rank_monthly"), (feeds, "daily_revenue_by_country"), (feeds, "feed_monthly_totals"),
    (feeds, "average_order_value_by_feed_year"), (feeds, "basket_size_distribution"),
    (feeds, "feed_date_bounds"), (feeds, "stale_feed_alert"),
    (feeds, "duplicate_orders_report"), (feeds, "order_id_collisions"),
    (feeds, "order_line_quality_report"), (feeds, "late_arrivals_report"), (feeds, "zip_country_overlap"),
    (feeds, "country_label_variants"),
]


@pytest.mark.parametrize("module,name", CASES, ids=[n for _, n in CASES])
def test_matches_sql_on_small_tables(spark, small_dir, module, name):
    sql = getattr(module, name.upper() + "_SQL")
    assert_same_rows(getattr(module, name)(spark, small_dir), small_dir, sql)


@pytest.mark.parametrize("module,name", CASES, ids=[n for _, n in CASES])
def test_matches_sql_on_odd_tables(spark, odd_dir, module, name):
    sql = getattr(module, name.upper() + "_SQL")
    assert_same_rows(getattr(module, name)(spark, odd_dir), odd_dir, sql)


SORTED = [(questions, "country_market_share"), (questions, "monthly_portfolio_share"),
          (questions, "monthly_portfolio_share_reference"), (growth, "monthly_ytd_growth_leader"),
          (growth, "monthly_ytd_growth_leader_reference")]


@pytest.mark.parametrize("module,name", SORTED, ids=[n for _, n in SORTED])
def test_sorted_results_keep_their_order(spark, small_dir, module, name):
    sql = getattr(module, name.upper() + "_SQL")
    assert_same_rows(getattr(module, name)(spark, small_dir), small_dir, sql, ordered=True)
