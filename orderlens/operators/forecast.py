"""One-month-ahead forecasts of monthly series, and lasting changes of their level.

Both work on one row per key and month, so what a task holds of a key is
bounded by the calendar.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .calendar import month_index

#: How much of the seasonal pattern a forecast may follow, the first guess first.
SEASON_WEIGHTS = (0.5, 0.25, 0.75, 0.0, 1.0)
#: Shortest period with a level of its own, in months.
SHORTEST_PERIOD = 12
#: Costs that differ by less than this share are equal.
TIED = 1e-9


def one_month_forecast(series: DataFrame, key: str, value: str) -> DataFrame:
    """Add ``forecast`` to the rows of a complete calendar (``key``, month index
    ``m``, ``value``), using only months before the row's own; null in a key's
    first twelve months.

    The forecast is the mean of the last twelve months, moved towards the usual
    share of the calendar month in the year around it. How far it is moved is
    fitted per key: to the weight whose forecasts have been off least so far.
    """
    months = Window.partitionBy(key).orderBy("m")
    same_month = Window.partitionBy(key, F.pmod("m", F.lit(12))).orderBy("m")
    past = months.rowsBetween(Window.unboundedPreceding, -1)
    around = F.avg(value).over(months.rowsBetween(-6, 6))
    rows = series.withColumn("_level", F.avg(value).over(months.rowsBetween(-12, -1)))
    rows = rows.withColumn("_share", F.when(around != 0, F.col(value) / around).otherwise(1.0))
    usual = F.avg("_share").over(same_month.rowsBetween(Window.unboundedPreceding, -1))
    rows = rows.withColumn("_season", F.when(F.row_number().over(months) > 12, usual))

    def guess(weight: float) -> Column:
        return F.col("_level") * (1 + F.lit(weight) * (F.col("_season") - 1))

    rows = rows.withColumn("_guesses", F.array(*map(guess, SEASON_WEIGHTS)))
    missed = [F.coalesce(F.sum(F.abs(F.col("_guesses")[k] - F.col(value))).over(past), F.lit(0.0)) for k in range(len(SEASON_WEIGHTS))]
    best = F.array_min(F.array(*(F.struct(error.alias("error"), F.lit(k).alias("k")) for k, error in enumerate(missed))))["k"]
    return rows.withColumn("forecast", F.get("_guesses", best)).drop("_level", "_share", "_season", "_guesses")


def level_changes(values: np.ndarray) -> list[int]:
    """Where new periods begin in a series cut at the lowest cost.

    The cost is the squared distance of all values from their period's mean, plus
    a charge per change that grows with the noise between neighbours. Of tied
    cuts the one with fewest changes wins, then the earliest.
    """
    n, low = len(values), SHORTEST_PERIOD
    if n < 2 * low or values.min() == values.max():
        return []
    values = (values - values.mean()) / np.abs(values).max()
    charge = 3 * np.mean(np.diff(values) ** 2) / 2 * np.log(n)
    sums, squares = (np.concatenate([[0], np.cumsum(x)]) for x in (values, values**2))

    def cost(i: int, j: np.ndarray) -> np.ndarray:
        return squares[j] - squares[i] - (sums[j] - sums[i]) ** 2 / (j - i)

    # rest[k][i]: the lowest cost of the values from i on with k more changes.
    rest = [np.array([cost(i, np.array([n]))[0] if n - i >= low else np.inf for i in range(n + 1)])]
    for _ in range(n // low - 1):
        rest.append(np.array([min(cost(i, ends := np.arange(i + low, n)) + rest[-1][ends], default=np.inf)
                              if i + low < n else np.inf for i in range(n + 1)]))
    totals = np.array([row[0] + k * charge for k, row in enumerate(rest)])
    limit = totals.min() * (1 + TIED)
    changes = int(np.flatnonzero(totals <= limit)[0])
    found, begin, spent = [], 0, changes * charge
    for k in range(changes - 1, -1, -1):
        ends = np.arange(begin + low, n)
        step = cost(begin, ends)
        pick = int(np.flatnonzero(spent + step + rest[k][ends] <= limit)[0])
        begin, spent = int(ends[pick]), spent + step[pick]
        found.append(begin)
    return found


def lasting_changes(series: DataFrame, key: str, value: str) -> DataFrame:
    """The changes of level in each key's complete monthly series (``year``,
    ``month``, ``value``): ``month_start`` and the mean ``value`` of the periods
    before and after."""

    def search(table: pa.Table) -> pa.Table:
        table = table.sort_by("m")
        values = table["value"].to_numpy()
        edges = [0, *level_changes(values), len(values)]
        means = [values[a:b].mean() for a, b in zip(edges, edges[1:])]
        begins = table.take(pa.array(edges[1:-1], pa.int64()))
        return pa.table({key: begins[key], "month_start": begins["month_start"],
                         "before": pa.array(means[:-1], pa.float64()), "after": pa.array(means[1:], pa.float64())})

    rows = series.select(key, month_index(F.col("year"), F.col("month")).alias("m"),
                         F.make_date("year", "month", F.lit(1)).alias("month_start"), F.col(value).cast("double").alias("value"))
    return rows.groupBy(key).applyInArrow(
        search, f"{key} {series.schema[key].dataType.simpleString()}, month_start date, before double, after double")
