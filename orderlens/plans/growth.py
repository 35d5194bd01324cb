"""Country time series: year-to-date revenue, growth against the previous
year, growth leaders and rankings, trailing sums and missing months.

Lines are reduced to one row per country and month first; the calendar fill
and every window then work on a few hundred rows per country.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.calendar import (
    fill_calendar, growth, month_index, monthly_sums, prior_row_value, prior_year_value, trailing_sum,
    year_to_date,
)
from ..operators.joins import materialized
from ..operators.metrics import rank_desc, ratio, revenue_sum, top_per_group
from ..operators.orders import order_lines
from .common import LINES_CTE, lines_of, orders_of


def _last_month(monthly: DataFrame):
    """Month index of the latest month with any line, as a scalar subquery on the
    stored aggregate of all countries, the null one included."""
    return monthly.agg(F.max(month_index(F.col("year"), F.col("month")))).scalar()


def calendar_of(every: DataFrame) -> DataFrame:
    """Per non-null country, every month from its first month with lines to the
    data's last month, with revenue (0 when none) and ytd. ``every`` holds the
    monthly sums of all countries, as a stored table."""
    monthly = (every.where(F.col("country").isNotNull())
               .withColumn("revenue", F.coalesce("revenue", F.lit(0).cast("decimal(28,4)"))))
    filled = fill_calendar(monthly, ["country"], _last_month(every))
    return year_to_date(filled, ["country"])


def country_calendar(orders: DataFrame) -> DataFrame:
    """The complete calendar of the countries in ``orders``."""
    return calendar_of(materialized(monthly_sums(order_lines(orders, keys=("Revenue",)), ["country"])))


def growth_rows(calendar: DataFrame) -> DataFrame:
    """YTD growth against the same calendar month a year earlier; months whose
    prior YTD is missing or zero are dropped."""
    ytd = prior_year_value(calendar, ["country"], "ytd", "prior_ytd")
    return (ytd.where(F.col("prior_ytd").isNotNull() & (F.col("prior_ytd") != 0))
               .select("country", "year", "month", "ytd", "prior_ytd", growth("ytd", "prior_ytd").alias("growth")))


def ytd_growth_rows(orders: DataFrame) -> DataFrame:
    return growth_rows(country_calendar(orders))


def growth_leaders(rows: DataFrame) -> DataFrame:
    """Per month, the countries with the highest growth (ties kept)."""
    return (top_per_group(rows, ["year", "month"], "growth")
            .select("year", "month", "country", F.col("growth").alias("ytd_growth"))
            .orderBy("year", "month", "country"))


def recorded_ytd(lines: DataFrame) -> DataFrame:
    """YTD over recorded months only (a null country is one country)."""
    return year_to_date(monthly_sums(lines, ["country"]), ["country"])


def recorded_ytd_growth(lines: DataFrame) -> DataFrame:
    """Growth against the YTD twelve recorded rows earlier, whatever its date.
    A zero prior cannot be divided by and stops the job."""
    rows = prior_row_value(recorded_ytd(lines), ["country"], "ytd", "prior_ytd", 12)
    g = F.when(F.col("prior_ytd") == 0, F.raise_error(F.lit("prior year-to-date revenue is zero"))).otherwise(
        growth("ytd", "prior_ytd"))
    return rows.where("_has_prior").select("country", "year", "month", "ytd", "prior_ytd", g.alias("growth"))


def country_ytd_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly and year-to-date revenue per country on a complete calendar."""
    return country_calendar(orders_of(spark, folder)).select(
        "country", "year", "month", "revenue", "ytd")


def country_ytd_revenue_reference(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly and year-to-date revenue over months that have sales only."""
    return recorded_ytd(lines_of(spark, folder, keys=("Revenue",))).select(
        "country", "year", "month", "revenue", "ytd")


def country_ytd_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Each country's YTD growth against the same month of the previous year."""
    return ytd_growth_rows(orders_of(spark, folder))


def country_ytd_growth_reference(spark: SparkSession, folder: str) -> DataFrame:
    """YTD growth against the value twelve recorded months earlier."""
    return recorded_ytd_growth(lines_of(spark, folder, keys=("Revenue",)))


def country_ytd_growth_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Every country ranked by YTD growth in every month (equal growth shares a rank)."""
    g = ytd_growth_rows(orders_of(spark, folder))
    return g.select("year", "month", "country", "growth",
                    rank_desc(["year", "month"], "growth").alias("rank"))


def monthly_ytd_growth_leader(spark: SparkSession, folder: str) -> DataFrame:
    """Per month, the countries with the highest YTD growth (ties kept)."""
    return growth_leaders(ytd_growth_rows(orders_of(spark, folder)))


def monthly_ytd_growth_leader_reference(spark: SparkSession, folder: str) -> DataFrame:
    """The leader as computed against twelve recorded months earlier."""
    return growth_leaders(recorded_ytd_growth(lines_of(spark, folder, keys=("Revenue",))))


def rolling_12m_revenue_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Trailing twelve-month revenue per country over a complete calendar."""
    cal = country_calendar(orders_of(spark, folder))
    return trailing_sum(cal, ["country"], "revenue", 12, "rolling_12m").select(
        "country", "year", "month", "revenue", "rolling_12m")


def country_missing_months(spark: SparkSession, folder: str) -> DataFrame:
    """Months without any line of a country, between its first month and the
    data's last month."""
    lines = order_lines(orders_of(spark, folder), keys=())
    counts = materialized(lines.groupBy("country", "year", "month").agg(F.count(F.lit(1)).alias("n")))
    filled = fill_calendar(counts.where(F.col("country").isNotNull()), ["country"], _last_month(counts), value="n")
    return filled.where(F.col("n") == 0).select("country", "year", "month")


def country_yoy_monthly_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Each country's month against the same month a year earlier, for months
    where either has lines.

    Every monthly sum is sent twice, once as the current value of its month
    and once as the prior value of the month a year later; one aggregate then
    lines them up, including months that only have a prior.
    """
    lines = lines_of(spark, folder, keys=("Revenue",)).where(F.col("country").isNotNull())
    zero = F.lit(0).cast("decimal(28,4)")
    monthly = (monthly_sums(lines, ["country"])
               .select("country", month_index(F.col("year"), F.col("month")).alias("_m"),
                       F.coalesce("revenue", zero).alias("revenue")))
    none = F.lit(None).cast("decimal(28,4)")
    both = monthly.select("country", F.explode(F.array(
        F.struct(F.col("_m").alias("m"), F.col("revenue").alias("cur"), none.alias("prior")),
        F.struct((F.col("_m") + 12).alias("m"), none.alias("cur"), F.col("revenue").alias("prior")))).alias("_e"))
    paired = both.groupBy("country", F.col("_e.m").alias("_m")).agg(
        F.sum("_e.cur").alias("revenue"), F.sum("_e.prior").alias("prior_revenue"))
    return paired.select(
        "country",
        F.floor(F.col("_m") / 12).cast("int").alias("year"),
        (F.col("_m") % 12 + 1).cast("int").alias("month"),
        F.coalesce("revenue", zero).cast("decimal(28,4)").alias("revenue"),
        F.coalesce("prior_revenue", zero).cast("decimal(28,4)").alias("prior_revenue"),
    ).withColumn("growth", growth("revenue", "prior_revenue"))


def country_yearly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly revenue, orders and units per country, with the change against
    the previous year."""
    lines = lines_of(spark, folder, keys=("Units", "Revenue"))
    yearly = lines.groupBy("country", "year").agg(
        revenue_sum().alias("revenue"),
        F.count_if(F.col("line_pos") == 0).alias("orders"),
        F.sum("units").cast("bigint").alias("units"))
    w = Window.partitionBy("country").orderBy("year").rangeBetween(-1, -1)
    yearly = yearly.withColumn("prior_revenue", F.max("revenue").over(w))
    return yearly.select("country", "year", "revenue", "orders", "units", "prior_revenue",
                         ratio(F.col("revenue") - F.col("prior_revenue"), F.col("prior_revenue")).alias("growth"))


#: DuckDB: complete monthly calendar per country with ytd and growth.
COUNTRY_CALENDAR_CTE = LINES_CTE + """,
last_month AS (SELECT max(year * 12 + month - 1) AS m FROM lines),
monthly AS (SELECT country, CAST(year * 12 + month - 1 AS BIGINT) AS m, coalesce(sum(revenue), 0) AS revenue,
            count(*) AS n FROM lines WHERE country IS NOT NULL GROUP BY country, year, month),
firsts AS (SELECT country, min(m) AS f FROM monthly GROUP BY country),
cal AS (SELECT country, unnest(range(f, CAST((SELECT m FROM last_month) + 1 AS BIGINT))) AS m FROM firsts),
filled AS (SELECT c.country, CAST(c.m // 12 AS INTEGER) AS year, CAST(c.m % 12 + 1 AS INTEGER) AS month, c.m,
           coalesce(mo.revenue, 0) AS revenue, coalesce(mo.n, 0) AS n
           FROM cal c LEFT JOIN monthly mo ON c.country = mo.country AND c.m = mo.m),
ytd AS (SELECT *, sum(revenue) OVER (PARTITION BY country, year ORDER BY month) AS ytd FROM filled),
growth AS (SELECT a.country, a.year, a.month, a.ytd, b.ytd AS prior_ytd,
           CAST(a.ytd - b.ytd AS DOUBLE) / CAST(b.ytd AS DOUBLE) AS growth
           FROM ytd a JOIN ytd b ON a.country = b.country AND b.m = a.m - 12 WHERE b.ytd <> 0)"""

#: DuckDB: ytd and growth over recorded months only.
RECORDED_YTD_CTE = LINES_CTE + """,
r AS (SELECT country, year, month, sum(revenue) AS revenue FROM lines GROUP BY country, year, month),
rytd AS (SELECT *, sum(revenue) OVER (PARTITION BY country, year ORDER BY month) AS ytd,
         row_number() OVER (PARTITION BY country ORDER BY year, month) AS rn
         FROM r),
rytd2 AS (SELECT country, year, month, revenue, ytd, rn,
          lag(ytd, 12) OVER (PARTITION BY country ORDER BY year, month) AS prior_ytd FROM rytd),
rgrowth AS (SELECT country, year, month, ytd, prior_ytd,
            CAST(ytd - prior_ytd AS DOUBLE) / CAST(prior_ytd AS DOUBLE) AS growth FROM rytd2 WHERE rn > 12)"""

COUNTRY_YTD_REVENUE_SQL = f"WITH {COUNTRY_CALENDAR_CTE} SELECT country, year, month, revenue, ytd FROM ytd"

COUNTRY_YTD_REVENUE_REFERENCE_SQL = f"WITH {RECORDED_YTD_CTE} SELECT country, year, month, revenue, ytd FROM rytd2"

COUNTRY_YTD_GROWTH_SQL = f"WITH {COUNTRY_CALENDAR_CTE} SELECT country, year, month, ytd, prior_ytd, growth FROM growth"

COUNTRY_YTD_GROWTH_REFERENCE_SQL = f"WITH {RECORDED_YTD_CTE} SELECT country, year, month, ytd, prior_ytd, growth FROM rgrowth"

COUNTRY_YTD_GROWTH_RANKING_SQL = f"""WITH {COUNTRY_CALENDAR_CTE}
SELECT year, month, country, growth,
       CAST(rank() OVER (PARTITION BY year, month ORDER BY growth DESC) AS INTEGER) AS rank FROM growth"""

MONTHLY_YTD_GROWTH_LEADER_SQL = f"""WITH {COUNTRY_CALENDAR_CTE}
SELECT g.year, g.month, g.country, g.growth AS ytd_growth FROM growth g
WHERE g.growth = (SELECT max(growth) FROM growth g2 WHERE g2.year = g.year AND g2.month = g.month)
ORDER BY g.year, g.month, g.country NULLS FIRST"""

MONTHLY_YTD_GROWTH_LEADER_REFERENCE_SQL = f"""WITH {RECORDED_YTD_CTE},
mx AS (SELECT year, month, max(growth) AS m FROM rgrowth GROUP BY year, month)
SELECT g.year, g.month, g.country, g.growth AS ytd_growth FROM rgrowth g
JOIN mx ON g.year = mx.year AND g.month = mx.month AND g.growth = mx.m
ORDER BY g.year, g.month, g.country NULLS FIRST"""

ROLLING_12M_REVENUE_BY_COUNTRY_SQL = f"""WITH {COUNTRY_CALENDAR_CTE}
SELECT country, year, month, revenue,
       sum(revenue) OVER (PARTITION BY country ORDER BY m RANGE BETWEEN 11 PRECEDING AND CURRENT ROW) AS rolling_12m
FROM filled"""

COUNTRY_MISSING_MONTHS_SQL = f"WITH {COUNTRY_CALENDAR_CTE} SELECT country, year, month FROM filled WHERE n = 0"

COUNTRY_YOY_MONTHLY_GROWTH_SQL = f"""WITH {LINES_CTE},
m AS (SELECT country, year * 12 + month - 1 AS m, coalesce(sum(revenue), 0) AS revenue
      FROM lines WHERE country IS NOT NULL GROUP BY country, year, month),
j AS (SELECT coalesce(a.country, b.country) AS country, coalesce(a.m, b.m + 12) AS m,
             coalesce(a.revenue, 0) AS revenue, coalesce(b.revenue, 0) AS prior_revenue
      FROM m a FULL JOIN m b ON a.country = b.country AND a.m = b.m + 12)
SELECT country, CAST(m // 12 AS INTEGER) AS year, CAST(m % 12 + 1 AS INTEGER) AS month, revenue, prior_revenue,
       CASE WHEN prior_revenue <> 0 THEN CAST(revenue - prior_revenue AS DOUBLE) / CAST(prior_revenue AS DOUBLE) END AS growth
FROM j"""

COUNTRY_YEARLY_REVENUE_SQL = f"""WITH {LINES_CTE},
y AS (SELECT country, year, sum(revenue) AS revenue, count(*) FILTER (WHERE line_pos = 0) AS orders,
      sum(units) AS units FROM lines GROUP BY country, year)
SELECT a.country, a.year, a.revenue, a.orders, a.units, b.revenue AS prior_revenue,
       CASE WHEN b.revenue <> 0 THEN CAST(a.revenue - b.revenue AS DOUBLE) / CAST(b.revenue AS DOUBLE) END AS growth
FROM y a LEFT JOIN y b ON a.country IS NOT DISTINCT FROM b.country AND b.year = a.year - 1"""
