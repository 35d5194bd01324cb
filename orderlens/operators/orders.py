"""Order-level operators: stacking the feeds, flattening lines, finding the
latest month and collapsing exact repeats."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.lines import LINE_FIELDS, parse_lines, typed_field
from .joins import BROADCAST_MAX_ROWS, materialized

#: Country given to feeds that carry none (both US feeds).
DEFAULT_COUNTRY = "United States"

#: Columns of the unified order rows.
ORDER_COLUMNS = ("source", "order_date", "zip", "country", "order_id", "order_lines")

#: Columns of a landed feed table, country included.
STORED_COLUMNS = ("order_date", "zip", "country", "order_id", "order_lines", "source_file", "loaded_at")

#: Columns of the flattened order lines.
LINE_COLUMNS = (
    "source", "order_date", "zip", "country", "order_id", "year", "month",
    "line_pos", "order_line", "product_id", "units", "revenue",
)


def stored_rows(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Stack the feeds with all stored columns and a ``source`` column.

    Feeds without a country get a null country: this is the data as stored,
    used for de-duplication and landing, not for country analysis.
    """
    parts = []
    for source, df in feeds.items():
        country = F.col("country") if "country" in df.columns else F.lit(None).cast("string")
        parts.append(df.select(
            F.lit(source).alias("source"), "order_date", "zip", country.alias("country"),
            "order_id", "order_lines", "source_file", "loaded_at"))
    return _union_all(parts)


def unify_orders(
    feeds: Mapping[str, DataFrame],
    default_country: str = DEFAULT_COUNTRY,
    extra: Sequence[str] = (),
) -> DataFrame:
    """Align feeds to one schema and stack them, keeping every row.

    ``source`` is the feed name. Rows of a feed without a country column are
    labelled ``default_country``; stored countries are kept exactly (case,
    spaces and nulls). ``extra`` names stored columns to carry along.
    """
    parts = []
    for source, df in feeds.items():
        country = F.col("country") if "country" in df.columns else F.lit(default_country)
        parts.append(df.select(
            F.lit(source).alias("source"), "order_date", "zip", country.alias("country"),
            "order_id", "order_lines", *extra))
    return _union_all(parts)


def order_lines(orders: DataFrame, keys: Sequence[str] = tuple(LINE_FIELDS), strict: bool = True,
                carry: Sequence[str] = ()) -> DataFrame:
    """Flatten each order row's JSON array into one row per element.

    Repeated order rows give repeated lines; null or empty arrays give none.
    ``line_pos`` is the 0-based array position; ``year`` and ``month`` come from
    the order date. ``keys`` limits which line keys are parsed (the rest come
    out null), so a query that needs only revenue parses only revenue.
    ``carry`` names further order columns to keep.
    """
    parsed = orders.select(
        "source", "order_date", "zip", "country", "order_id", *carry,
        F.posexplode(parse_lines(F.col("order_lines"), keys, strict)).alias("line_pos", "line"),
    )
    line = F.col("line")
    fields = [
        typed_field(line, key) if key in keys
        else F.lit(None).cast(LINE_FIELDS[key][1]).alias(LINE_FIELDS[key][0])
        for key in ("OrderLine", "ProductID", "Units", "Revenue")
    ]
    return parsed.select(
        "source", "order_date", "zip", "country", "order_id",
        F.year("order_date").alias("year"), F.month("order_date").alias("month"),
        F.col("line_pos").cast("int").alias("line_pos"), *fields, *carry,
    )


def latest_month(orders: DataFrame, date_col: str = "order_date") -> DataFrame:
    """Keep the rows in the calendar month of the greatest date in ``orders``.

    The month start is found first (a scan of the date column alone) and
    applied as a literal date range, which Parquet uses to skip row groups and
    a month-partitioned table uses to skip whole folders.
    """
    start = orders.agg(F.trunc(F.max(date_col), "month")).first()[0]
    if start is None:
        return orders.where(F.lit(False))
    return orders.where(F.col(date_col) >= F.lit(start))


def latest_month_per_source(orders: DataFrame, date_col: str = "order_date",
                            source_col: str = "source") -> DataFrame:
    """Each source's 'latest month' found as the greatest month number and the
    greatest year taken separately (a stale source can select a month it has
    no rows in). The bounds are one row per source; each source's month then
    becomes a literal date range that reaches the scan."""
    bounds = orders.groupBy(source_col).agg(
        F.max(F.month(date_col)).alias("m"), F.max(F.year(date_col)).alias("y")).collect()
    cond = F.lit(False)
    for row in bounds:
        if row["y"] is None:
            continue
        first = dt.date(row["y"], row["m"], 1)
        after = dt.date(row["y"] + (row["m"] == 12), row["m"] % 12 + 1, 1)
        cond = cond | ((F.col(source_col) == row[source_col])
                       & (F.col(date_col) >= F.lit(first)) & (F.col(date_col) < F.lit(after)))
    return orders.where(cond)


def split_repeats(rows: DataFrame, columns: Sequence[str], max_rows: int = BROADCAST_MAX_ROWS) -> tuple[DataFrame, DataFrame]:
    """``rows`` in two parts: those that surely have no equal in ``columns``, and
    those that may have one. Equal rows are always in the second part.

    Only hashes of eight bytes are shuffled and held in memory for this, so work on
    repeats need not move or hold the text of all the other rows. With more than
    ``max_rows`` repeated hashes, all rows are in the second part.
    """
    hashed = rows.withColumn("_hash", F.xxhash64(*columns))
    repeated = materialized(hashed.groupBy("_hash").agg(F.count("*").alias("n")).where("n > 1").select("_hash"))
    if repeated.count() > max_rows:
        return rows.where(F.lit(False)), rows
    once, again = (hashed.join(F.broadcast(repeated), "_hash", kind).select(rows.columns) for kind in ("left_anti", "left_semi"))
    return once, again


def count_copies(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Collapse rows equal in every one of ``columns`` (nulls equal), counting
    copies. Only rows that may have an equal are grouped."""
    once, again = split_repeats(rows.select(*columns), columns)
    return once.withColumn("copies", F.lit(1).cast("long")).unionByName(
        again.groupBy(*columns).agg(F.count(F.lit(1)).alias("copies")))


def _union_all(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
