"""Grouped measures reused by the analyses: shares of a total, ranks, the best
rows of each group, catalogue matching, frequency filters and gaps between
events. Every operator takes column names and returns a lazy DataFrame."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.lines import REVENUE_SUM_TYPE
from .joins import checked_small_side


def ratio(numerator: Column, denominator: Column, scale: float = 1.0) -> Column:
    """``scale * numerator / denominator`` in double; null when either side is
    null or the denominator is zero (instead of raising)."""
    num = numerator.cast("double")
    den = denominator.cast("double")
    return F.when(den != 0, F.lit(scale) * num / den)


def revenue_sum(col: str = "revenue") -> Column:
    """Exact decimal sum of line revenue; nulls add nothing."""
    return F.sum(col).cast(REVENUE_SUM_TYPE)


def share_of_total(df: DataFrame, within: Sequence[str], by: Sequence[str], value: str = "revenue",
                   share_col: str = "share_pct") -> DataFrame:
    """Each ``by`` member's percentage of its ``within`` group's total.

    One aggregate at member level; the group total is a window over those few
    rows, so the lines are shuffled once.
    """
    member = df.groupBy(*within, *by).agg(revenue_sum(value).alias(value))
    total = F.sum(value).over(Window.partitionBy(*within))
    return member.withColumn(share_col, ratio(F.col(value), total, 100.0))


def rank_desc(within: Sequence[str], value: str) -> Column:
    """1 + number of rows of the group with a strictly greater ``value``."""
    return F.rank().over(Window.partitionBy(*within).orderBy(F.col(value).desc()))


def top_per_group(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """The rows holding each group's greatest ``value``, all ties kept.

    Rows with a null key or value never win (as in an equality join to the
    group maximum). A rank filter lets Spark cut each group early.
    """
    cond = F.col(value).isNotNull()
    for key in keys:
        cond = cond & F.col(key).isNotNull()
    kept = df.where(cond)
    return kept.withColumn("_r", rank_desc(keys, value)).where(F.col("_r") == 1).drop("_r")


def flag_in(df: DataFrame, ids: DataFrame, key: str, flag: str = "known") -> DataFrame:
    """Add a boolean ``flag``: the row's ``key`` equals some key of ``ids``
    (a null key never does). ``ids`` must hold distinct keys."""
    marked = ids.select(F.col(key).alias("_id"), F.lit(True).alias(flag))
    return (df.join(marked, df[key] == marked["_id"], "left")
              .drop("_id")
              .withColumn(flag, F.coalesce(F.col(flag), F.lit(False))))


def catalog_match_counts(lines: DataFrame, ids: DataFrame, period: Sequence[str],
                         item: str = "product_id") -> DataFrame:
    """Per period, distinct items sold that are in the catalogue and that are not.

    Distinct (period, item) pairs are taken first, so the join with the
    catalogue sees at most periods x items rows, not lines.
    """
    sold = lines.where(F.col(item).isNotNull()).select(*period, item).distinct()
    return (flag_in(sold, ids, item)
            .groupBy(*period)
            .agg(F.count_if(F.col("known")).alias("known_sold"),
                 F.count_if(~F.col("known")).alias("unknown_sold")))


def daily_counts(df: DataFrame, key: str, date_col: str) -> DataFrame:
    """Rows per (key, date) for non-null keys. Reducing to one row per key and
    day bounds what any later per-key window holds by the calendar, however
    skewed the key is."""
    return (df.where(F.col(key).isNotNull())
              .groupBy(key, date_col)
              .agg(F.count(F.lit(1)).alias("n")))


def frequent_keys_only(df: DataFrame, key: str, more_than: int = 2) -> DataFrame:
    """Rows whose non-null ``key`` occurs on more than ``more_than`` rows.

    The counts are one partial aggregate per key (a hot key costs one row per
    task). The frequent keys are then checked for size and broadcast to a
    semi join, so the rows themselves are never shuffled.
    """
    counts = (df.where(F.col(key).isNotNull()).groupBy(key)
                .agg(F.count(F.lit(1)).alias("_n"))
                .where(F.col("_n") > more_than).select(key))
    return df.join(checked_small_side(counts), key, "left_semi")


def day_steps(daily: DataFrame, key: str, date_col: str) -> DataFrame:
    """For each (key, day) after the key's first day, the previous day with
    rows and the days between them."""
    w = Window.partitionBy(key).orderBy(date_col)
    return (daily.withColumn("previous_date", F.lag(date_col).over(w))
                 .withColumn("gap_days", F.datediff(F.col(date_col), F.col("previous_date"))))


#: Most rows one generator call emits for the repeats of one key and day.
REPEAT_CHUNK = 4096


def event_gaps(df: DataFrame, key: str, date_col: str) -> DataFrame:
    """Days since the key's previous event, for every event after its first.

    Equivalent to a lag over the key's events sorted by date, but computed on
    one row per key and day: the first event of a day follows the previous
    day with events; the other events of that day follow an event on the same
    day (gap 0). No task ever holds all events of a hot key, and a day's
    repeats are generated in chunks of ``REPEAT_CHUNK`` from one pass.
    """
    steps = day_steps(daily_counts(df, key, date_col), key, date_col)
    first = F.when(F.col("previous_date").isNull(), F.lit(1)).otherwise(F.lit(0))
    last = F.col("n") - 1
    chunks = (steps.where(F.col("previous_date").isNotNull() | (F.col("n") > 1))
                   .withColumn("_c", F.explode(F.sequence(F.lit(0), F.floor(last / REPEAT_CHUNK).cast("long")))))
    # An explicit number keeps adaptive execution from merging the few chunk rows
    # of a best seller back into one task, which would then write all its events.
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    chunks = chunks.repartition(parts, key, date_col, "_c")
    lo = F.greatest(F.col("_c") * REPEAT_CHUNK, first)
    hi = F.least(F.col("_c") * REPEAT_CHUNK + REPEAT_CHUNK - 1, last)
    events = chunks.withColumn("_i", F.explode(F.sequence(lo.cast("long"), hi.cast("long"))))
    is_first = F.col("_i") == 0
    return events.select(
        key, date_col,
        F.when(is_first, F.col("previous_date")).otherwise(F.col(date_col)).alias("previous_date"),
        F.when(is_first, F.col("gap_days")).otherwise(F.lit(0)).alias("gap_days"))


def longest_gap(df: DataFrame, key: str, date_col: str, more_than: int = 2) -> DataFrame:
    """Longest days between consecutive events of keys with more than
    ``more_than`` events; events on one day are 0 apart."""
    daily = daily_counts(df, key, date_col)
    steps = day_steps(daily, key, date_col)
    return (steps.groupBy(key)
                 .agg(F.sum("n").alias("_events"), F.max("gap_days").alias("_gap"))
                 .where(F.col("_events") > more_than)
                 .select(key, F.coalesce(F.col("_gap"), F.lit(0)).cast("int").alias("longest_gap_days")))
