"""Forecasts, level changes, growth drivers and revisions, over the small tables
and over made-up series."""

from __future__ import annotations

import collections
import itertools

import numpy as np

from cases import d, lines_json, write_tables
from orderlens.operators.forecast import level_changes, one_month_forecast
from orderlens.plans import growth, trends
from orderlens.plans.common import lines_of
from support import assert_same_rows


def test_revisions_match_sql(spark, small_dir, odd_dir):
    for folder in (small_dir, odd_dir):
        assert assert_same_rows(trends.monthly_revenue_revisions(spark, folder), folder, trends.MONTHLY_REVENUE_REVISIONS_SQL)


def test_forecast_beats_the_month_of_last_year(spark, small_dir, odd_dir):
    for folder in (small_dir, odd_dir):
        rows = trends.country_revenue_forecast(spark, folder).collect()
        revenue = collections.Counter()
        for row in growth.country_ytd_revenue(spark, folder).collect():
            revenue[row.country, row.year, row.month] = float(row.revenue)
        assert len(rows) == 85 * len({key[0] for key in revenue})
        off = guess = 0
        for row in rows:
            year, month = row.month_start.year, row.month_start.month
            if row.actual is None:
                assert (year, month) == (2024, 1)
                continue
            assert float(row.actual) == revenue[row.country, year, month]
            off += abs(row.forecast - revenue[row.country, year, month])
            guess += abs(revenue[row.country, year - 1, month] - revenue[row.country, year, month])
        assert off < 0.9 * guess


def test_forecasts_ignore_later_months(spark):
    rng = np.random.default_rng(1)
    rows = [(key, m, float(rng.integers(0, 9)) if key else 0.0) for key in range(3) for m in range(5, 50)]
    later = [(key, m, value if m < 40 else value * 7 + m) for key, m, value in rows]
    first, second = ({(row.key, row.m): row.forecast for row in one_month_forecast(
        spark.createDataFrame(part, "key int, m int, value double"), "key", "value").collect()} for part in (rows, later))
    assert all(first[key] == second[key] for key in first if key[1] <= 40)
    assert any(first[key] != second[key] for key in first if key[1] > 40)
    assert all((value is None) == (m < 17) for (_, m), value in first.items())


def brute_force_changes(values):
    n, costs = len(values), {}
    charge = 3 * np.mean(np.diff(values) ** 2) / 2 * np.log(n)
    for count in range(n // 12):
        for cut in itertools.combinations(range(12, n - 11), count):
            edges = [0, *cut, n]
            if all(b - a >= 12 for a, b in zip(edges, edges[1:])):
                costs[cut] = sum(((values[a:b] - values[a:b].mean()) ** 2).sum() for a, b in zip(edges, edges[1:])) + count * charge
    low = min(costs.values())
    return list(min((cut for cut, cost in costs.items() if cost <= low * (1 + 1e-9)), key=lambda cut: (len(cut), cut)))


def test_level_changes_match_every_cut():
    rng = np.random.default_rng(5)
    found = 0
    for trial in range(30):
        steps = np.repeat(rng.integers(0, 4, 5) * 6.0, 12)[:rng.integers(20, 56)]
        values = steps + rng.normal(0, 1, len(steps)).round(trial % 3)
        expected = brute_force_changes(values)
        assert level_changes(values) == level_changes(values * 1e6) == expected
        found += len(expected)
    assert found > 10
    assert level_changes(np.full(60, 0.1)) == level_changes(np.arange(23.0)) == level_changes(np.empty(0)) == []
    assert level_changes(np.repeat([1.0, 5.0], 20)) == [20]


def test_level_changes_per_country(spark, small_dir):
    series = collections.defaultdict(list)
    for row in growth.country_ytd_revenue(spark, small_dir).orderBy("year", "month").collect():
        series[row.country].append((d(f"{row.year}-{row.month:02d}-01"), float(row.revenue)))
    expected = set()
    for country, rows in series.items():
        values = np.array([value for _, value in rows])
        edges = [0, *level_changes(values), len(values)]
        expected |= {(country, rows[b][0], round(values[a:b].mean(), 6), round(values[b:c].mean(), 6))
                     for a, b, c in zip(edges, edges[1:], edges[2:])}
    found = trends.country_revenue_level_changes(spark, small_dir).collect()
    assert {(row[0], row[1], round(row[2], 6), round(row[3], 6)) for row in found} == expected and found


def test_drivers_of_growth(spark, scratch_dir):
    """Made-up sales: a kept product, a dropped one, a new one, one without units, one without id."""
    write_tables(spark, scratch_dir, csv=[
        (d("2021-01-05"), "1", "Peru", 1, lines_json((1, 2, 10), (2, 1, 4), (4, 0, 3), (None, 1, 1), (6, 5, None))),
        (d("2021-02-05"), "1", "Peru", 2, lines_json((3, 1, 5))),
        (d("2022-01-05"), "1", "Peru", 3, lines_json((1, 3, 18), (3, 1, 7), (4, 1, 5), (None, 2, 1), (6, 1, 2))),
        (d("2022-02-05"), "1", None, 4, lines_json((1, 3, 18)))])
    found = {(row.year, row.month): tuple(map(float, row[3:])) for row in trends.ytd_growth_drivers(spark, scratch_dir).collect()}
    assert found == {(2022, 1): (33, 18, 9, -4, 6, 4), (2022, 2): (33, 23, 2, -4, 6, 6)}


def test_drivers_match_brute_force(spark, small_dir):
    totals = collections.defaultdict(lambda: [0.0, 0])
    for row in lines_of(spark, small_dir).where("revenue is not null and country is not null").collect():
        for month in range(row.month, 13):
            total = totals[row.country, row.year, month, row.product_id]
            total[0] += float(row.revenue)
            total[1] += row.units or 0
    groups = collections.defaultdict(set)
    for country, year, month, product in totals:
        groups[country, year, month].add(product)
    for row in trends.ytd_growth_drivers(spark, small_dir).collect():
        new = dropped = by_units = price = 0
        now, before = ((row.country, year, row.month) for year in (row.year, row.year - 1))
        for product in groups[now] | groups[before]:
            (r1, u1), (r0, u0) = totals.get((*now, product), (0, 0)), totals.get((*before, product), (0, 0))
            if product not in groups[before]:
                new += r1
            elif product not in groups[now]:
                dropped -= r0
            else:
                effect = r0 * (u1 - u0) / u0 if u0 else 0
                by_units, price = by_units + effect, price + r1 - r0 - effect
        assert np.allclose(row[5:], (new, dropped, by_units, price), atol=1e-3)
        assert abs(sum(row[5:]) - float(row.ytd - row.prior_ytd)) < 1e-3
