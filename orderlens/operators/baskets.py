"""Which products are bought together in one order.

An order with n products has n * (n - 1) / 2 pairs. Orders are first reduced to
their distinct products and stored, so that the order text is parsed once. The
pairs of an ordinary order are made where it is; a very large order is cut into
blocks of products, and each two blocks are paired in a task of their own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.lines import parse_lines, typed_field
from .joins import checked_small_side, materialized

#: Products in one block of a large order. Two blocks make at most 4 ** 9 pairs.
BLOCK_PRODUCTS = 512


def order_products(orders: DataFrame) -> DataFrame:
    """Per order row with any product: ``products``, its distinct ids in order."""
    ids = F.transform(parse_lines(F.col("order_lines"), ("ProductID",)), lambda line: typed_field(line, "ProductID"))
    products = F.array_sort(F.array_distinct(F.filter(ids, lambda product: product.isNotNull())))
    return orders.select(products.alias("products")).where(F.size("products") > 0)


def _pairs(rows: DataFrame, first: Column, second: Column) -> DataFrame:
    """Each product of ``first`` with every larger one of ``second``."""
    one = rows.select(F.explode(first).alias("product_a"), second.alias("_others"))
    larger = F.filter("_others", lambda product: product > F.col("product_a"))
    return one.select("product_a", F.explode(larger).alias("product_b"))


def product_pairs(baskets: DataFrame, block: int = BLOCK_PRODUCTS) -> DataFrame:
    """One row per order and pair of its products, ``product_a < product_b``."""
    products = F.col("products")
    small = _pairs(baskets.where((F.size(products) > 1) & (F.size(products) <= block)), products, products)
    blocks = F.transform(F.sequence(F.lit(0), F.floor(F.greatest(F.size(products) - 1, F.lit(0)) / block).cast("int")),
                         lambda k: F.slice(products, k * block + 1, F.lit(block)))
    large = baskets.where(F.size(products) > block).select(blocks.alias("blocks"))
    large = large.select("blocks", F.posexplode("blocks").alias("k", "first"))
    large = large.select("first", F.explode(F.slice("blocks", F.col("k") + 1, F.size("blocks"))).alias("second"))
    # An explicit number keeps adaptive execution from merging the blocks again.
    parts = int(baskets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    large = large.repartition(parts, F.xxhash64("first", "second"))
    return small.unionByName(_pairs(large, F.col("first"), F.col("second")))


def bought_together(orders: DataFrame) -> DataFrame:
    """Per pair of products that share an order: ``orders_both``, the orders of each
    (``orders_a``, ``orders_b``) and ``lift``, how many times more often they
    meet than if bought independently.

    Every order row counts, repeated ones too; a product on several lines of an
    order counts once there, and null ids not at all.
    """
    baskets = materialized(order_products(orders))
    total = baskets.count()
    pairs = product_pairs(baskets).groupBy("product_a", "product_b").agg(F.count("*").alias("orders_both"))
    sold = checked_small_side(baskets.select(F.explode("products").alias("product")).groupBy("product").agg(F.count("*").alias("n")))
    for side in ("a", "b"):
        pairs = pairs.join(sold.select(F.col("product").alias(f"product_{side}"), F.col("n").alias(f"orders_{side}")), f"product_{side}")
    lift = F.col("orders_both").cast("double") * F.lit(float(total)) / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return pairs.select("product_a", "product_b", "orders_both", "orders_a", "orders_b", lift.alias("lift"))
