"""Products bought together and products that sell alike, against SQL and brute force."""

from __future__ import annotations

import collections
import itertools

import numpy as np

from cases import lines_json
from orderlens.operators.baskets import bought_together, order_products, product_pairs
from orderlens.operators.similarity import most_similar
from orderlens.plans import baskets
from orderlens.plans.common import lines_of
from support import assert_same_rows


def test_pairs_match_sql(spark, small_dir, odd_dir):
    for folder in (small_dir, odd_dir):
        assert assert_same_rows(baskets.products_bought_together(spark, folder), folder, baskets.PRODUCTS_BOUGHT_TOGETHER_SQL)


def test_large_orders_are_paired_block_by_block(spark):
    """Made-up orders: repeated products, null ids, one product, none, and a large order."""
    orders = [[3, 1, 3, None], [1, 3], [7], [], [None], None, [*range(40, 0, -1)], [*range(40, 0, -1)]]
    rows = [(None if ids is None else lines_json(*((i, 1, 1) for i in ids)),) for ids in orders]
    frame = spark.createDataFrame(rows, "order_lines string")
    expected = collections.Counter(pair for ids in orders for pair in itertools.combinations(sorted({*(ids or [])} - {None}), 2))
    for block in (1, 7, 40, 512):
        pairs = product_pairs(order_products(frame), block).groupBy("product_a", "product_b").count().collect()
        assert {(row[0], row[1]): row[2] for row in pairs} == expected
    found = {(row.product_a, row.product_b): row for row in bought_together(frame).collect()}
    assert found[1, 3][2:] == (4, 4, 4, 4 * 5 / 16)
    assert bought_together(frame.limit(0)).count() == 0


def test_similar_curves_match_all_pairs(spark):
    rng = np.random.default_rng(3)
    rows = rng.integers(0, 5, (60, 9)) * (rng.random((60, 9)) < 0.4) - (np.arange(60)[:, None] % 13 == 0)
    rows = rows[np.abs(rows).sum(axis=1) > 0].astype(float)
    frame = spark.createDataFrame([(k, [x * 10.0**(k % 5) for x in row]) for k, row in enumerate(rows.tolist())], "id int, curve array<double>")
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    alike = unit @ unit.T
    np.fill_diagonal(alike, -1)
    for block in (7, 1000):
        found = collections.defaultdict(dict)
        for row in most_similar(frame, "id", "curve", 4, block).collect():
            found[row.id][row.similar_id] = row.similarity
        for k, own in enumerate(alike):
            best = np.sort(own[own > 1e-12])[::-1][:4]
            assert np.allclose(sorted(found[k].values(), reverse=True), best)
            assert all(abs(own[other] - value) < 1e-9 for other, value in found[k].items())


def test_curves_hold_every_month(spark, small_dir):
    found = {row.product_id: row.curve for row in baskets.sales_curves(lines_of(spark, small_dir)).collect()}
    lines = lines_of(spark, small_dir).where("product_id is not null and revenue is not null").select("product_id", "order_date", "revenue")
    expected = collections.defaultdict(lambda: [0.0] * 96)
    for row in lines.collect():
        expected[row.product_id][(row.order_date.year - 2016) * 12 + row.order_date.month - 1] += float(row.revenue)
    assert found.keys() == {key for key, curve in expected.items() if any(curve)}
    assert all(np.allclose(curve, expected[key]) for key, curve in found.items())
    best = baskets.similar_product_sales(spark, small_dir).groupBy("product_id").count().collect()
    assert max(row[1] for row in best) == 10
