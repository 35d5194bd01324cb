"""Order-level jobs and feed health reports: the unified orders and lines,
the latest month, order metrics by country, zip and day, and reports on
repeats, id collisions, late landings and irregular line content.

Reports that need per-order line facts (size, units, revenue) compute them
from the order's array in place, with higher-order functions, instead of
exploding the lines and grouping them back.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from ..functions.lines import REVENUE_SUM_TYPE, parse_lines
from ..operators.metrics import rank_desc, ratio, revenue_sum
from ..operators.orders import (
    LINE_COLUMNS, ORDER_COLUMNS, latest_month, latest_month_per_source, order_lines, stored_rows,
)
from ..sources.tables import read_feeds
from .common import LINES_CTE, ORDERS_CTE, lines_of, orders_of

#: Keys a well-formed order line may carry.
KNOWN_LINE_KEYS = ("ProductID", "Date", "Units", "Revenue", "OrderLine")


def _order_facts(orders: DataFrame, *cols: str) -> DataFrame:
    """Per order row: ``n_lines`` (0 for null or []), ``units``, ``null_revenue_lines``,
    ``value`` (revenue sum, null without any non-null revenue) and ``revenue``
    (the same sum, 0 without lines)."""
    arr = parse_lines(F.col("order_lines"), ("Units", "Revenue"))
    zero = F.lit(0).cast(REVENUE_SUM_TYPE)
    with_arr = orders.select(*cols, arr.alias("_a"))
    a = F.col("_a")
    known_rev = F.filter(a, lambda x: x["Revenue"].isNotNull())
    return with_arr.select(
        *cols,
        F.coalesce(F.size(a), F.lit(0)).alias("n_lines"),
        F.aggregate(a, F.lit(None).cast("bigint"),
                    lambda acc, x: F.when(x["Units"].isNull(), acc)
                    .otherwise(F.coalesce(acc, F.lit(0).cast("bigint")) + x["Units"].cast("int"))).alias("units"),
        F.coalesce(F.size(F.filter(a, lambda x: x["Revenue"].isNull())), F.lit(0)).alias("null_revenue_lines"),
        F.when(F.size(known_rev) > 0,
               F.aggregate(known_rev, zero, lambda acc, x: (acc + x["Revenue"].cast("decimal(18,4)")).cast(REVENUE_SUM_TYPE))
               ).alias("value"),
    ).withColumn("revenue", F.coalesce(F.col("value"), zero))


def unify_orders(spark: SparkSession, folder: str) -> DataFrame:
    """The three feeds as one order table; US rows labelled 'United States'."""
    return orders_of(spark, folder).select(*ORDER_COLUMNS)


def order_lines_table(spark: SparkSession, folder: str) -> DataFrame:
    """Every order's JSON array flattened into typed lines."""
    return lines_of(spark, folder).select(*LINE_COLUMNS)


def latest_month_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Orders in the calendar month of the greatest order date of all feeds."""
    return latest_month(orders_of(spark, folder)).select(*ORDER_COLUMNS)


def latest_month_orders_reference(spark: SparkSession, folder: str) -> DataFrame:
    """Each feed's orders in its greatest month number of its greatest year,
    taken separately."""
    return latest_month_per_source(orders_of(spark, folder)).select(*ORDER_COLUMNS)


def monthly_order_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Orders, lines, units, revenue and average order value per country and month."""
    lines = lines_of(spark, folder, keys=("Units", "Revenue"))
    m = lines.groupBy("year", "month", "country").agg(
        F.count_if(F.col("line_pos") == 0).alias("orders"), F.count(F.lit(1)).alias("lines"),
        F.sum("units").cast("bigint").alias("units"), revenue_sum().alias("revenue"))
    return m.withColumn("avg_order_value", ratio(F.col("revenue"), F.col("orders")))


def zip_sales_per_order_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue per order for every zip in every month (countries not separated)."""
    lines = lines_of(spark, folder, keys=("Revenue",))
    m = lines.groupBy("year", "month", "zip").agg(
        F.count_if(F.col("line_pos") == 0).alias("orders"), revenue_sum().alias("revenue"))
    return m.withColumn("sales_per_order", ratio(F.col("revenue"), F.col("orders")))


def zip_monthly_revenue_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue per order for every zip within each country and month.

    The zip questions group zips without country; a zip shared by two
    countries is a different place in each, so this keeps them apart.
    """
    lines = lines_of(spark, folder, keys=("Revenue",))
    m = lines.groupBy("year", "month", "country", "zip").agg(
        F.count_if(F.col("line_pos") == 0).alias("orders"), revenue_sum().alias("revenue"))
    return m.withColumn("sales_per_order", ratio(F.col("revenue"), F.col("orders")))


def top_zips_per_country_year(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` zips with the most revenue per country and year, ties kept."""
    lines = lines_of(spark, folder, keys=("Revenue",)).where(
        F.col("country").isNotNull() & F.col("zip").isNotNull() & F.col("revenue").isNotNull())
    sums = lines.groupBy("country", "year", "zip").agg(revenue_sum().alias("revenue"))
    ranked = sums.withColumn("rank", rank_desc(["country", "year"], "revenue"))
    return ranked.where(F.col("rank") <= k)


def country_revenue_rank_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Countries ranked by revenue within every month, with their share."""
    lines = lines_of(spark, folder, keys=("Revenue",)).where(
        F.col("country").isNotNull() & F.col("revenue").isNotNull())
    sums = lines.groupBy("year", "month", "country").agg(revenue_sum().alias("revenue"))
    total = F.sum("revenue").over(Window.partitionBy("year", "month"))
    return sums.select("year", "month", "country", "revenue",
                       rank_desc(["year", "month"], "revenue").alias("rank"),
                       ratio(F.col("revenue"), total, 100.0).alias("share_pct"))


def daily_revenue_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Daily orders, lines and revenue per country."""
    lines = lines_of(spark, folder, keys=("Revenue",))
    return lines.groupBy("order_date", "country").agg(
        F.count_if(F.col("line_pos") == 0).alias("orders"), F.count(F.lit(1)).alias("lines"),
        revenue_sum().alias("revenue"))


def feed_monthly_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Per feed and month: order rows, empty orders, lines, null-revenue lines
    and revenue, to reconcile the flattening with the raw feeds."""
    facts = _order_facts(orders_of(spark, folder), "source", "order_date")
    return facts.groupBy("source", F.year("order_date").alias("year"), F.month("order_date").alias("month")).agg(
        F.count(F.lit(1)).alias("orders"), F.count_if(F.col("n_lines") == 0).alias("empty_orders"),
        F.sum("n_lines").cast("bigint").alias("lines"),
        F.sum("null_revenue_lines").cast("bigint").alias("null_revenue_lines"),
        F.sum("revenue").cast(REVENUE_SUM_TYPE).alias("revenue"))


def average_order_value_by_feed_year(spark: SparkSession, folder: str) -> DataFrame:
    """Average, smallest and largest order value per feed and year.

    Orders without any revenue have a null value; the aggregates skip nulls,
    so no filter sits between the parse and the aggregate (a filter would be
    pushed below the projection and parse the lines a second time).
    """
    facts = _order_facts(orders_of(spark, folder), "source", "order_date")
    out = facts.groupBy("source", F.year("order_date").alias("year")).agg(
        F.count("value").alias("orders"), F.avg(F.col("value").cast("double")).alias("avg_value"),
        F.min("value").alias("min_value"), F.max("value").alias("max_value"))
    return out.where(F.col("orders") > 0)


def basket_size_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """How many order rows have each number of lines, per feed and year."""
    facts = _order_facts(orders_of(spark, folder), "source", "order_date")
    return facts.groupBy("source", F.year("order_date").alias("year"), F.col("n_lines").alias("lines_per_order")).agg(
        F.count(F.lit(1)).alias("orders"), F.coalesce(F.sum("units"), F.lit(0)).cast("bigint").alias("units"))


def feed_date_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """Per feed: rows, date range, latest month and last load time."""
    rows = stored_rows(read_feeds(spark, folder))
    return rows.groupBy("source").agg(
        F.count(F.lit(1)).alias("rows"), F.min("order_date").alias("min_date"),
        F.max("order_date").alias("max_date"), F.trunc(F.max("order_date"), "month").alias("latest_month_start"),
        F.max(F.year("order_date")).alias("max_year"), F.max(F.month("order_date")).alias("max_month"),
        F.max("loaded_at").alias("last_loaded_at"))


def stale_feed_alert(spark: SparkSession, folder: str) -> DataFrame:
    """Per feed, how many months its last order lies behind the newest feed's; a
    feed that is behind, or has no rows, is stale, and its own latest month must
    not be taken for that of all orders."""
    last = reduce(DataFrame.unionByName, (
        feed.agg(F.max("order_date").alias("last_order_date")).select(F.lit(name).alias("source"), "last_order_date")
        for name, feed in read_feeds(spark, folder).items()))
    month = F.year("last_order_date") * 12 + F.month("last_order_date")
    newest = F.max(month).over(Window.partitionBy())
    behind = last.withColumn("months_behind", newest - month)
    return behind.withColumn("is_stale", F.coalesce(F.col("months_behind") > 0, F.lit(True)))


def duplicate_orders_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per feed: rows, distinct rows, exact repeats and order ids carried by
    differing rows. Rows are compared by a digest, so no order text is shuffled."""
    rows = stored_rows(read_feeds(spark, folder))
    values = F.struct(*(F.unix_micros(name).alias(name) if name == "loaded_at" else F.col(name) for name in rows.columns))
    digest = F.sha2(F.to_json(values), 256).alias("_digest")
    distinct = rows.select("source", "order_id", digest).groupBy("source", "order_id", "_digest").agg(F.count(F.lit(1)).alias("_copies"))
    per_id = distinct.groupBy("source", "order_id").agg(
        F.count(F.lit(1)).alias("_variants"), F.sum("_copies").alias("_rows"))
    return per_id.groupBy("source").agg(
        F.sum("_rows").cast("bigint").alias("rows"), F.sum("_variants").cast("bigint").alias("distinct_rows"),
        (F.sum("_rows") - F.sum("_variants")).cast("bigint").alias("repeated_rows"),
        F.count_if(F.col("_variants") >= 2).alias("reused_ids"))


def order_id_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Order ids found in more than one feed."""
    rows = stored_rows(read_feeds(spark, folder))
    per_source = rows.groupBy("order_id", "source").agg(F.count(F.lit(1)).alias("_n"))
    per_id = per_source.groupBy("order_id").agg(
        F.array_sort(F.collect_list("source")).alias("sources"), F.sum("_n").cast("bigint").alias("rows"))
    return per_id.where(F.size("sources") >= 2)


def _key_value_is_text(element: Column, key: str) -> Column:
    """The element's ``key`` holds a JSON string (the element is compact JSON
    text as re-serialized by the parser)."""
    return element.contains(f'"{key}":"')


def order_line_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per feed, counts of null or empty arrays and of irregular line elements.

    Each element is kept as its compact JSON text, so a quoted number, a
    missing key and an explicit null stay distinguishable; all counts are
    taken per order with higher-order functions, then summed per feed.
    """
    rows = stored_rows(read_feeds(spark, folder)).select("source", "order_lines")
    a = F.from_json("order_lines", ArrayType(StringType()))
    allowed = F.array(*[F.lit(k) for k in KNOWN_LINE_KEYS])

    def count(pred) -> Column:
        return F.coalesce(F.size(F.filter(F.col("_a"), pred)), F.lit(0))

    def misnumbered(x: Column, i: Column) -> Column:
        return ~F.get_json_object(x, "$.OrderLine").try_cast("int").eqNullSafe(i + 1)

    per_order = rows.select("source", F.col("order_lines").isNull().alias("_null"), a.alias("_a")).select(
        "source",
        F.col("_null").cast("int").alias("null_arrays"),
        (F.size("_a") == 0).cast("int").alias("empty_arrays"),
        F.coalesce(F.size("_a"), F.lit(0)).alias("lines"),
        count(lambda x: _key_value_is_text(x, "ProductID")).alias("quoted_product_id"),
        count(lambda x: _key_value_is_text(x, "Units")).alias("quoted_units"),
        count(lambda x: ~F.array_contains(F.json_object_keys(x), "Revenue")).alias("missing_revenue"),
        count(lambda x: x.contains('"Revenue":null')).alias("null_revenue"),
        count(lambda x: F.size(F.array_except(F.json_object_keys(x), allowed)) > 0).alias("extra_keys"),
        F.coalesce(F.exists(F.transform("_a", misnumbered), lambda b: b), F.lit(False)).cast("int")
         .alias("misnumbered_orders"),
    )
    measures = [c for c in per_order.columns if c != "source"]
    return per_order.groupBy("source").agg(*[F.sum(c).cast("bigint").alias(c) for c in measures])


def late_arrivals_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per feed and order month: rows, rows landed over 30 days late, and the
    longest delay."""
    rows = stored_rows(read_feeds(spark, folder))
    # Whole UTC days since the epoch, whatever the session time zone.
    landed_day = F.floor(F.unix_seconds("loaded_at") / 86400)
    delay = (landed_day - F.unix_date("order_date")).cast("int")
    return rows.groupBy("source", F.year("order_date").alias("year"), F.month("order_date").alias("month")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(delay > 30).alias("late_rows"),
        F.max(delay).alias("max_delay_days"))


def zip_country_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Zips found under two or more countries."""
    orders = orders_of(spark, folder).where(F.col("zip").isNotNull() & F.col("country").isNotNull())
    per_pair = orders.groupBy("zip", "country").agg(F.count(F.lit(1)).alias("_n"))
    per_zip = per_pair.groupBy("zip").agg(
        F.array_sort(F.collect_list("country")).alias("countries"), F.sum("_n").cast("bigint").alias("orders"))
    return per_zip.where(F.size("countries") >= 2)


def normalized_label(col: Column) -> Column:
    """Lower-cased text with surrounding white space removed."""
    return F.lower(F.regexp_replace(col, r"^\s+|\s+$", ""))


def country_label_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Country spellings that differ only by case or surrounding spaces."""
    csv = read_feeds(spark, folder, feeds=("csv",))["csv"].where(F.col("country").isNotNull())
    per_value = csv.groupBy("country").agg(F.count(F.lit(1)).alias("_n"))
    per_norm = per_value.groupBy(normalized_label(F.col("country")).alias("normalized")).agg(
        F.array_sort(F.collect_list("country")).alias("variants"), F.sum("_n").cast("bigint").alias("rows"))
    return per_norm.where(F.size("variants") >= 2)


#: DuckDB: per order row, facts of its line array.
ORDER_FACTS_CTE = LINES_CTE + """,
order_rows AS (SELECT row_number() OVER () AS rid, * FROM orders),
facts AS (
  SELECT o.rid, o.source, o.order_date, o.order_lines,
         coalesce(json_array_length(o.order_lines), 0) AS n_lines,
         (SELECT sum(CAST(json_extract_string(o.order_lines, '$[' || i || '].Units') AS INTEGER))
            FROM range(CAST(coalesce(json_array_length(o.order_lines), 0) AS BIGINT)) t(i)) AS units,
         (SELECT count(*) FROM range(CAST(coalesce(json_array_length(o.order_lines), 0) AS BIGINT)) t(i)
            WHERE json_extract_string(o.order_lines, '$[' || i || '].Revenue') IS NULL) AS null_revenue_lines,
         (SELECT sum(CAST(json_extract_string(o.order_lines, '$[' || i || '].Revenue') AS DECIMAL(18,4)))
            FROM range(CAST(coalesce(json_array_length(o.order_lines), 0) AS BIGINT)) t(i)) AS value
  FROM order_rows o
)"""

#: DuckDB: the three feeds with all stored columns.
STORED_CTE = """stored AS (
  SELECT 'csv' AS source, order_date, zip, country, order_id, order_lines, source_file, loaded_at FROM product_sales_csv
  UNION ALL SELECT 'json', order_date, zip, NULL, order_id, order_lines, source_file, loaded_at FROM product_sales_json
  UNION ALL SELECT 'avro', order_date, zip, NULL, order_id, order_lines, source_file, loaded_at FROM product_sales_avro
)"""

UNIFY_ORDERS_SQL = f"WITH {ORDERS_CTE} SELECT * FROM orders"

ORDER_LINES_TABLE_SQL = f"WITH {LINES_CTE} SELECT * FROM lines"

LATEST_MONTH_ORDERS_SQL = f"""WITH {ORDERS_CTE}
SELECT * FROM orders WHERE order_date >= (SELECT date_trunc('month', max(order_date)) FROM orders)"""

LATEST_MONTH_ORDERS_REFERENCE_SQL = f"""WITH {ORDERS_CTE},
b AS (SELECT source, max(month(order_date)) AS m, max(year(order_date)) AS y FROM orders GROUP BY source)
SELECT o.* FROM orders o JOIN b ON o.source = b.source AND month(o.order_date) = b.m AND year(o.order_date) = b.y"""

MONTHLY_ORDER_METRICS_SQL = f"""WITH {LINES_CTE}
SELECT year, month, country, count(*) FILTER (WHERE line_pos = 0) AS orders, count(*) AS lines,
       sum(units) AS units, sum(revenue) AS revenue,
       CAST(sum(revenue) AS DOUBLE) / count(*) FILTER (WHERE line_pos = 0) AS avg_order_value
FROM lines GROUP BY year, month, country"""

ZIP_SALES_PER_ORDER_MONTHLY_SQL = f"""WITH {LINES_CTE}
SELECT year, month, zip, count(*) FILTER (WHERE line_pos = 0) AS orders, sum(revenue) AS revenue,
       CAST(sum(revenue) AS DOUBLE) / count(*) FILTER (WHERE line_pos = 0) AS sales_per_order
FROM lines GROUP BY year, month, zip"""

ZIP_MONTHLY_REVENUE_BY_COUNTRY_SQL = f"""WITH {LINES_CTE}
SELECT year, month, country, zip, count(*) FILTER (WHERE line_pos = 0) AS orders, sum(revenue) AS revenue,
       CAST(sum(revenue) AS DOUBLE) / count(*) FILTER (WHERE line_pos = 0) AS sales_per_order
FROM lines GROUP BY year, month, country, zip"""

TOP_ZIPS_PER_COUNTRY_YEAR_SQL = f"""WITH {LINES_CTE},
z AS (SELECT country, year, zip, sum(revenue) AS revenue FROM lines
      WHERE country IS NOT NULL AND zip IS NOT NULL AND revenue IS NOT NULL GROUP BY country, year, zip),
r AS (SELECT *, CAST(rank() OVER (PARTITION BY country, year ORDER BY revenue DESC) AS INTEGER) AS rank FROM z)
SELECT * FROM r WHERE rank <= 10"""

COUNTRY_REVENUE_RANK_MONTHLY_SQL = f"""WITH {LINES_CTE},
c AS (SELECT year, month, country, sum(revenue) AS revenue FROM lines
      WHERE country IS NOT NULL AND revenue IS NOT NULL GROUP BY year, month, country)
SELECT year, month, country, revenue,
       CAST(rank() OVER (PARTITION BY year, month ORDER BY revenue DESC) AS INTEGER) AS rank,
       100 * CAST(revenue AS DOUBLE) / CAST(sum(revenue) OVER (PARTITION BY year, month) AS DOUBLE) AS share_pct
FROM c"""

DAILY_REVENUE_BY_COUNTRY_SQL = f"""WITH {LINES_CTE}
SELECT order_date, country, count(*) FILTER (WHERE line_pos = 0) AS orders, count(*) AS lines,
       sum(revenue) AS revenue FROM lines GROUP BY order_date, country"""

FEED_MONTHLY_TOTALS_SQL = f"""WITH {ORDER_FACTS_CTE}
SELECT source, CAST(year(order_date) AS INTEGER) AS year, CAST(month(order_date) AS INTEGER) AS month,
       count(*) AS orders, count(*) FILTER (WHERE n_lines = 0) AS empty_orders, sum(n_lines) AS lines,
       sum(null_revenue_lines) AS null_revenue_lines, coalesce(sum(value), 0) AS revenue
FROM facts GROUP BY source, year(order_date), month(order_date)"""

AVERAGE_ORDER_VALUE_BY_FEED_YEAR_SQL = f"""WITH {ORDER_FACTS_CTE}
SELECT source, CAST(year(order_date) AS INTEGER) AS year, count(*) AS orders,
       avg(CAST(value AS DOUBLE)) AS avg_value, min(value) AS min_value, max(value) AS max_value
FROM facts WHERE value IS NOT NULL GROUP BY source, year(order_date)"""

BASKET_SIZE_DISTRIBUTION_SQL = f"""WITH {ORDER_FACTS_CTE}
SELECT source, CAST(year(order_date) AS INTEGER) AS year, CAST(n_lines AS INTEGER) AS lines_per_order,
       count(*) AS orders, coalesce(sum(units), 0) AS units
FROM facts GROUP BY source, year(order_date), n_lines"""

FEED_DATE_BOUNDS_SQL = f"""WITH {STORED_CTE}
SELECT source, count(*) AS rows, min(order_date) AS min_date, max(order_date) AS max_date,
       CAST(date_trunc('month', max(order_date)) AS DATE) AS latest_month_start,
       max(year(order_date)) AS max_year, max(month(order_date)) AS max_month, max(loaded_at) AS last_loaded_at
FROM stored GROUP BY source"""

STALE_FEED_ALERT_SQL = """WITH last AS (
  SELECT 'csv' AS source, max(order_date) AS last_order_date FROM product_sales_csv
  UNION ALL SELECT 'json', max(order_date) FROM product_sales_json
  UNION ALL SELECT 'avro', max(order_date) FROM product_sales_avro)
SELECT source, last_order_date,
       CAST(date_diff('month', last_order_date, (SELECT max(last_order_date) FROM last)) AS INTEGER) AS months_behind,
       coalesce(date_diff('month', last_order_date, (SELECT max(last_order_date) FROM last)) > 0, true) AS is_stale
FROM last"""

DUPLICATE_ORDERS_REPORT_SQL = f"""WITH {STORED_CTE},
d AS (SELECT DISTINCT * FROM stored),
v AS (SELECT source, order_id, count(*) AS variants FROM d GROUP BY source, order_id)
SELECT s.source, s.rows, s.distinct_rows, s.rows - s.distinct_rows AS repeated_rows, r.reused_ids
FROM (SELECT source, count(*) AS rows, (SELECT count(*) FROM d WHERE d.source = st.source) AS distinct_rows
      FROM stored st GROUP BY source) s
JOIN (SELECT source, count(*) FILTER (WHERE variants >= 2) AS reused_ids FROM v GROUP BY source) r USING (source)"""

ORDER_ID_COLLISIONS_SQL = f"""WITH {STORED_CTE}
SELECT order_id, list_sort(list(DISTINCT source)) AS sources, count(*) AS rows
FROM stored GROUP BY order_id HAVING count(DISTINCT source) >= 2"""

ORDER_LINE_QUALITY_REPORT_SQL = f"""WITH {STORED_CTE},
e AS (SELECT s.source, s.order_lines, i,
             json_extract(s.order_lines, '$[' || i || ']') AS el
      FROM stored s, range(CAST(coalesce(json_array_length(s.order_lines), 0) AS BIGINT)) t(i)),
ef AS (SELECT source, order_lines,
              json_type(el, '$.ProductID') = 'VARCHAR' AS qp,
              json_type(el, '$.Units') = 'VARCHAR' AS qu,
              NOT list_contains(json_keys(el), 'Revenue') AS mr,
              json_type(el, '$.Revenue') = 'NULL' AS nr,
              len(list_filter(json_keys(el), lambda k: k NOT IN ('ProductID', 'Date', 'Units', 'Revenue', 'OrderLine'))) > 0 AS xk,
              TRY_CAST(json_extract_string(el, '$.OrderLine') AS INTEGER) IS DISTINCT FROM CAST(i + 1 AS INTEGER) AS mis
       FROM e),
per_source AS (SELECT source, count(*) FILTER (WHERE order_lines IS NULL) AS null_arrays,
                      count(*) FILTER (WHERE json_array_length(order_lines) = 0) AS empty_arrays
               FROM stored GROUP BY source),
el_counts AS (SELECT source, count(*) AS lines, count(*) FILTER (WHERE qp) AS quoted_product_id,
                     count(*) FILTER (WHERE qu) AS quoted_units, count(*) FILTER (WHERE mr) AS missing_revenue,
                     count(*) FILTER (WHERE nr) AS null_revenue, count(*) FILTER (WHERE xk) AS extra_keys
              FROM ef GROUP BY source),
mis AS (SELECT source, count(*) AS misnumbered_orders FROM (
          SELECT s.source FROM (SELECT row_number() OVER () AS rid, * FROM stored) s
          WHERE EXISTS (SELECT 1 FROM range(CAST(coalesce(json_array_length(s.order_lines), 0) AS BIGINT)) t(i)
            WHERE TRY_CAST(json_extract_string(s.order_lines, '$[' || i || '].OrderLine') AS INTEGER)
                  IS DISTINCT FROM CAST(i + 1 AS INTEGER))) GROUP BY source)
SELECT p.source, p.null_arrays, p.empty_arrays, coalesce(c.lines, 0) AS lines,
       coalesce(c.quoted_product_id, 0) AS quoted_product_id, coalesce(c.quoted_units, 0) AS quoted_units,
       coalesce(c.missing_revenue, 0) AS missing_revenue, coalesce(c.null_revenue, 0) AS null_revenue,
       coalesce(c.extra_keys, 0) AS extra_keys, coalesce(m.misnumbered_orders, 0) AS misnumbered_orders
FROM per_source p LEFT JOIN el_counts c USING (source) LEFT JOIN mis m USING (source)"""

LATE_ARRIVALS_REPORT_SQL = f"""WITH {STORED_CTE},
d AS (SELECT source, order_date, CAST(CAST(loaded_at AS DATE) - order_date AS INTEGER) AS delay FROM stored)
SELECT source, CAST(year(order_date) AS INTEGER) AS year, CAST(month(order_date) AS INTEGER) AS month,
       count(*) AS rows, count(*) FILTER (WHERE delay > 30) AS late_rows, max(delay) AS max_delay_days
FROM d GROUP BY source, year(order_date), month(order_date)"""

ZIP_COUNTRY_OVERLAP_SQL = f"""WITH {ORDERS_CTE}
SELECT zip, list_sort(list(DISTINCT country)) AS countries, count(*) AS orders FROM orders
WHERE zip IS NOT NULL AND country IS NOT NULL GROUP BY zip HAVING count(DISTINCT country) >= 2"""

COUNTRY_LABEL_VARIANTS_SQL = """SELECT lower(regexp_replace(country, '^\\s+|\\s+$', '', 'g')) AS normalized,
       list_sort(list(DISTINCT country)) AS variants, count(*) AS rows
FROM product_sales_csv WHERE country IS NOT NULL
GROUP BY lower(regexp_replace(country, '^\\s+|\\s+$', '', 'g')) HAVING count(DISTINCT country) >= 2"""
