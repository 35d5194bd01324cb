"""Where each country's revenue is heading: forecasts, lasting changes of level,
what drove its growth, and how far first figures could be trusted."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.lines import REVENUE_SUM_TYPE
from ..operators.calendar import month_index, monthly_sums
from ..operators.forecast import lasting_changes, one_month_forecast
from ..operators.joins import materialized
from ..operators.metrics import ratio
from ..operators.orders import order_lines
from .common import LINES_CTE, lines_of, orders_of
from .growth import calendar_of, country_calendar, growth_rows


def revenue_revisions(lines: DataFrame) -> DataFrame:
    """Per order month and month of landing (in UTC): ``lines`` and
    ``revenue_added`` then, ``revenue_known`` by then, and ``known_share``, its
    share of all revenue the order month has today."""
    landed_day = F.date_from_unix_date(F.floor(F.unix_seconds("loaded_at") / 86400).cast("int"))
    steps = lines.groupBy(F.trunc("order_date", "month").alias("order_month"), F.trunc(landed_day, "month").alias("loaded_month")).agg(
        F.count("*").alias("lines"), F.coalesce(F.sum("revenue"), F.lit(0)).cast(REVENUE_SUM_TYPE).alias("revenue_added"))
    month = Window.partitionBy("order_month")
    known = F.sum("revenue_added").over(month.orderBy("loaded_month")).cast(REVENUE_SUM_TYPE)
    return steps.withColumns({"revenue_known": known, "_all": F.sum("revenue_added").over(month)}).select(
        "order_month", "loaded_month", "lines", "revenue_added", "revenue_known",
        ratio(F.col("revenue_known"), F.col("_all")).alias("known_share"))


def monthly_revenue_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """How each month's revenue grew as late files were landed."""
    lines = order_lines(orders_of(spark, folder, extra=("loaded_at",)), keys=("Revenue",), carry=("loaded_at",))
    return revenue_revisions(lines)


def country_revenue_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Each country's revenue forecast one month ahead, for every month after the
    first year of the data and for the month after its last."""
    orders = orders_of(spark, folder)
    m = month_index(F.year("order_date"), F.month("order_date"))
    first, last = orders.agg(F.min(m), F.max(m)).first()
    monthly = monthly_sums(order_lines(orders, keys=("Revenue",)).where("country is not null"), ["country"])
    known = F.map_from_entries(F.collect_list(F.struct(month_index(F.col("year"), F.col("month")).alias("m"),
                                                       F.coalesce("revenue", F.lit(0)).cast(REVENUE_SUM_TYPE).alias("revenue"))))
    months = F.sequence(F.lit(first or 0), F.lit((last or 0) + 1))
    series = monthly.groupBy("country").agg(known.alias("known")).select("country", "known", F.explode(months).alias("m"))
    zero = F.lit(0).cast(REVENUE_SUM_TYPE)
    series = series.withColumn("actual", F.when(F.col("m") <= last, F.coalesce(F.try_element_at("known", "m"), zero)))
    found = one_month_forecast(series.withColumn("value", F.col("actual").cast("double")), "country", "value")
    start = F.make_date(F.floor(F.col("m") / 12).cast("int"), F.pmod("m", F.lit(12)) + 1, F.lit(1))
    return found.where(F.col("m") >= (first or 0) + 12).select("country", start.alias("month_start"), "actual", "forecast")


def country_revenue_level_changes(spark: SparkSession, folder: str) -> DataFrame:
    """The months in which a country's revenue moved to a lastingly different level,
    apart from seasonal peaks and single odd months."""
    changes = lasting_changes(country_calendar(orders_of(spark, folder)), "country", "revenue")
    return changes.withColumnsRenamed({"before": "revenue_before", "after": "revenue_after"})


def growth_effects(products: DataFrame) -> DataFrame:
    """Split the change of year-to-date revenue by cause, per country and month.

    ``products`` has ``revenue`` and ``units`` per country, product and month. New
    products had no sales in the same months of the year before, dropped ones
    none this year. For the others the effect of units is what the change in
    units sold would have brought at last year's price; the rest is price.
    """
    year = F.explode(F.array(F.struct("year", F.lit(True).alias("now")), F.struct((F.col("year") + 1).alias("year"), F.lit(False).alias("now"))))
    sides = products.select("country", "product_id", "month", F.col("revenue").cast("double").alias("revenue"), "units", year.alias("y"))
    sides = sides.select("country", "product_id", "revenue", "units", "y.*", F.explode(F.sequence("month", F.lit(12))).alias("month"))

    def total(value: str, now: bool) -> Column:
        return F.sum(F.when(F.col("now") == now, F.col(value)))

    both = sides.groupBy("country", "product_id", "year", "month").agg(
        total("revenue", True).alias("r1"), total("units", True).alias("u1"),
        total("revenue", False).alias("r0"), total("units", False).alias("u0"))
    units = F.when(F.col("u0") != 0, F.col("r0") * (F.col("u1") - F.col("u0")) / F.col("u0")).otherwise(0.0)
    effects = {"new_products": F.when(F.col("r0").isNull(), F.col("r1")), "dropped_products": F.when(F.col("r1").isNull(), -F.col("r0")),
               "units_effect": units, "price_effect": F.col("r1") - F.col("r0") - units}
    return both.groupBy("country", "year", "month").agg(
        *(F.coalesce(F.sum(effect), F.lit(0.0)).alias(name) for name, effect in effects.items()))


def ytd_growth_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """Each country's year-to-date growth, split into new products, dropped
    products, units sold and price."""
    lines = lines_of(spark, folder, keys=("ProductID", "Units", "Revenue"))
    priced = F.col("revenue").isNotNull()
    products = materialized(lines.groupBy("country", "product_id", "year", "month").agg(
        F.sum("revenue").cast(REVENUE_SUM_TYPE).alias("revenue"), F.sum(F.when(priced, F.coalesce("units", F.lit(0)))).alias("units")))
    grown = growth_rows(calendar_of(materialized(monthly_sums(products, ["country"]))))
    effects = growth_effects(products.where("country is not null and revenue is not null"))
    none = {name: F.coalesce(name, F.lit(0.0)) for name in ("new_products", "dropped_products", "units_effect", "price_effect")}
    return grown.drop("growth").join(effects, ["country", "year", "month"], "left").withColumns(none)


#: DuckDB: how each month's revenue became known.
MONTHLY_REVENUE_REVISIONS_SQL = f"""WITH {LINES_CTE.replace("order_id, order_lines FROM", "order_id, order_lines, loaded_at FROM")
                                        .replace("SELECT source, order_date", "SELECT loaded_at, source, order_date")},
steps AS (SELECT CAST(date_trunc('month', order_date) AS DATE) AS order_month,
                 CAST(date_trunc('month', loaded_at) AS DATE) AS loaded_month,
                 count(*) AS lines, coalesce(sum(revenue), 0) AS revenue_added FROM lines GROUP BY ALL)
SELECT *, sum(revenue_added) OVER (PARTITION BY order_month ORDER BY loaded_month) AS revenue_known,
       CAST(revenue_known AS DOUBLE) / nullif(CAST(sum(revenue_added) OVER (PARTITION BY order_month) AS DOUBLE), 0) AS known_share
FROM steps"""
