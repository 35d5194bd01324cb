"""Plan checks: every query stays on the JVM (no Python evaluation), every
window has a partition key, and each feed's order lines are parsed once."""

from __future__ import annotations

import re

import pytest

from orderlens.plans import approx, feeds, growth, products, questions

JOBS = [
    (questions, "top_zip_sales_per_order"), (questions, "country_market_share"),
    (questions, "monthly_top_country_product"), (questions, "monthly_portfolio_share"),
    (questions, "product_longest_sales_gap"), (growth, "monthly_ytd_growth_leader"),
    (products, "product_sale_gaps"), (products, "frequent_product_lines"), (feeds, "feed_monthly_totals"),
    (feeds, "order_line_quality_report"), (approx, "approx_top_products"),
    (approx, "approx_order_value_quantiles"),
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("module,name", JOBS, ids=[n for _, n in JOBS])
def test_plan_stays_in_the_jvm(spark, small_dir, module, name):
    plan = _plan(getattr(module, name)(spark, small_dir))
    assert not re.search(r"BatchEvalPython|ArrowEvalPython|FlatMapGroupsInPandas|MapInPandas", plan)
    assert not re.search(r"Window \[.*\], \[\], \[", plan), "window without a partition key"


def test_lines_are_parsed_once_per_feed(spark, small_dir):
    plan = _plan(questions.country_market_share(spark, small_dir))
    assert plan.count("from_json") == 1
    assert "ReadSchema: struct<order_date:date,order_lines:string>" in plan
