"""Month-series operators: complete calendars, year-to-date sums, growth
against the previous year and trailing windows.

All of them run after the lines are reduced to one row per key and month, so
every window partition holds one key's months, bounded by the calendar.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .metrics import ratio, revenue_sum


def month_index(year: Column, month: Column) -> Column:
    """Months since year 0: consecutive calendar months differ by one."""
    return year * 12 + month - 1


def monthly_sums(lines: DataFrame, keys: Sequence[str], value: str = "revenue") -> DataFrame:
    """Sum of ``value`` per keys and (year, month); null when all are null."""
    return lines.groupBy(*keys, "year", "month").agg(revenue_sum(value).alias(value))


def fill_calendar(monthly: DataFrame, keys: Sequence[str], last_index: Column, value: str = "revenue") -> DataFrame:
    """One row per key and calendar month from the key's first month through
    ``last_index`` (a month index), ``value`` 0 where the key had no row.

    Each key's months (at most one row per calendar month, so bounded by the
    calendar, however many lines the key has) are gathered into one map and
    the full calendar is generated from it: no join back to the aggregate.
    """
    idx = monthly.select(*keys, month_index(F.col("year"), F.col("month")).alias("_m"), value)
    per_key = idx.groupBy(*keys).agg(
        F.min("_m").alias("_first"), F.map_from_entries(F.collect_list(F.struct("_m", value))).alias("_v"))
    months = per_key.select(*keys, "_v", F.explode(F.sequence(F.col("_first"), last_index)).alias("_m"))
    zero = F.lit(0).cast(monthly.schema[value].dataType)
    return months.select(
        *keys,
        (F.floor(F.col("_m") / 12)).cast("int").alias("year"),
        (F.col("_m") % 12 + 1).cast("int").alias("month"),
        F.coalesce(F.try_element_at(F.col("_v"), F.col("_m")), zero).alias(value),
    )


def year_to_date(monthly: DataFrame, keys: Sequence[str], value: str = "revenue", ytd: str = "ytd") -> DataFrame:
    """Running sum of ``value`` from January through each month, per key and
    year (nulls add nothing)."""
    w = (Window.partitionBy(*keys, "year").orderBy("month")
         .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    return monthly.withColumn(ytd, F.sum(value).over(w).cast(monthly.schema[value].dataType))


def prior_year_value(df: DataFrame, keys: Sequence[str], value: str, prior: str) -> DataFrame:
    """The key's ``value`` in the same calendar month one year earlier, by
    month arithmetic (a missing month gives null)."""
    w = (Window.partitionBy(*keys).orderBy(month_index(F.col("year"), F.col("month")))
         .rangeBetween(-12, -12))
    return df.withColumn(prior, F.max(value).over(w))


def prior_row_value(df: DataFrame, keys: Sequence[str], value: str, prior: str, rows_back: int = 12) -> DataFrame:
    """The key's ``value`` ``rows_back`` recorded rows earlier, whatever its
    date, with ``_has_prior`` telling whether such a row exists."""
    w = Window.partitionBy(*keys).orderBy("year", "month")
    return (df.withColumn(prior, F.lag(value, rows_back).over(w))
              .withColumn("_has_prior", F.row_number().over(w) > rows_back))


def growth(current: str, prior: str) -> Column:
    """(current - prior) / prior as a fraction; null for a null or zero prior."""
    return ratio(F.col(current) - F.col(prior), F.col(prior))


def trailing_sum(df: DataFrame, keys: Sequence[str], value: str, months: int, out: str) -> DataFrame:
    """Sum of ``value`` over this month and the ``months - 1`` months before it."""
    w = (Window.partitionBy(*keys).orderBy(month_index(F.col("year"), F.col("month")))
         .rangeBetween(-(months - 1), 0))
    return df.withColumn(out, F.sum(value).over(w).cast(df.schema[value].dataType))
