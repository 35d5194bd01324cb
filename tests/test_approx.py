"""Approximate jobs against exact answers computed with DuckDB: every group
present, every estimate inside its stated error."""

from __future__ import annotations

import pytest

from orderlens.plans import approx
from orderlens.plans.common import LINES_CTE, ORDERS_CTE
from orderlens.plans.feeds import ORDER_FACTS_CTE
from support import duckdb_rows


@pytest.fixture(params=["small", "odd"])
def folder(request, small_dir, odd_dir):
    return small_dir if request.param == "small" else odd_dir


def test_distinct_products_within_five_percent(spark, folder):
    got = {(r.year, r.month, r.country): r.products_est
           for r in approx.approx_monthly_distinct_products(spark, folder).collect()}
    _, rows = duckdb_rows(folder, f"""WITH {LINES_CTE} SELECT year, month, country, count(DISTINCT product_id)
        FROM lines WHERE product_id IS NOT NULL GROUP BY year, month, country""")
    exact = {(y, m, c): n for y, m, c, n in rows}
    assert set(got) == set(exact)
    assert all(abs(got[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_distinct_zips_within_five_percent(spark, folder):
    got = {(r.country, r.year): r.zips_est for r in approx.approx_distinct_zips_per_country(spark, folder).collect()}
    _, rows = duckdb_rows(folder, f"""WITH {ORDERS_CTE} SELECT country, CAST(year(order_date) AS INTEGER),
        count(DISTINCT zip) FROM orders WHERE zip IS NOT NULL GROUP BY ALL""")
    exact = {(c, y): n for c, y, n in rows}
    assert set(got) == set(exact)
    assert all(abs(got[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_quantiles_within_rank_error(spark, folder):
    _, rows = duckdb_rows(folder, f"""WITH {ORDER_FACTS_CTE}
        SELECT source, CAST(year(order_date) AS INTEGER), CAST(value AS DOUBLE) FROM facts WHERE value IS NOT NULL""")
    values = {}
    for source, year, value in rows:
        values.setdefault((source, year), []).append(value)
    got = approx.approx_order_value_quantiles(spark, folder).collect()
    assert {(r.source, r.year) for r in got} == set(values)
    for r in got:
        vals = values[(r.source, r.year)]
        assert r.orders == len(vals)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            below = sum(1 for x in vals if x <= v)
            above = sum(1 for x in vals if x >= v)
            assert below >= (q - 0.01) * len(vals) and above >= (1 - q - 0.01) * len(vals)


def test_heavy_hitters_bounds(spark, folder):
    _, rows = duckdb_rows(folder, f"""WITH {LINES_CTE}
        SELECT year, product_id, CAST(sum(revenue) AS DOUBLE) FROM lines
        WHERE product_id IS NOT NULL AND revenue IS NOT NULL GROUP BY year, product_id""")
    totals, revenue = {}, {}
    for year, pid, r in rows:
        totals[year] = totals.get(year, 0.0) + r
        revenue[(year, pid)] = r
    got = {(r.year, r.product_id): r.revenue_est for r in approx.approx_top_products(spark, folder).collect()}
    for (year, pid), r in revenue.items():
        if r >= 0.01 * totals[year]:
            assert (year, pid) in got
    for (year, pid), est in got.items():
        assert revenue[(year, pid)] >= 0.005 * totals[year]
        assert abs(est - revenue[(year, pid)]) <= 0.001 * totals[year]
