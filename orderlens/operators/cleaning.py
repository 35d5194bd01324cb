"""Cleaning of order rows: one spelling per country, repaired zip codes and no
repeated rows.

What counts as right is learnt from the rows themselves. Country labels and zip
lengths are counted once per spelling; that small table then carries, for every
spelling found, its right form and the usual length of the country's zips.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .joins import checked_small_side, materialized
from .orders import split_repeats


def trimmed(text: Column) -> Column:
    """``text`` without white space around it; null when nothing is left."""
    bare = F.regexp_replace(text, r"(?U)^\s+|\s+$", "")
    return F.when(bare != "", bare)


def short_zip(text: Column) -> Column:
    """A trimmed zip without the four digits that may follow its first five."""
    bare = trimmed(text)
    return F.when(bare.rlike(r"^[0-9]{5}-[0-9]{4}\z"), F.substring(bare, 1, 5)).otherwise(bare)


def is_digits(text: Column) -> Column:
    return F.coalesce(text.rlike(r"^[0-9]+\z"), F.lit(False))


def country_rules(orders: DataFrame) -> DataFrame:
    """Per trimmed country label: ``clean_country``, the spelling on most rows among
    those that differ only in letter case (ties: the lowest by code point), and
    ``zip_length``, the commonest length of that country's all-digit zips (ties:
    the longer), null if it has none."""
    bare = orders.select(trimmed(F.col("country")).alias("label"), short_zip(F.col("zip")).alias("zip"))
    counts = materialized(
        bare.select("label", F.when(is_digits(F.col("zip")), F.length("zip")).alias("size"))
        .where("label is not null").groupBy("label", "size").agg(F.count("*").alias("n")))
    folded = F.lower("label").alias("folded")
    labels = counts.groupBy("label").agg(F.sum("n").alias("n"))
    spelling = labels.groupBy(folded).agg(F.min(F.struct(-F.col("n"), "label"))["label"].alias("clean_country"))
    sizes = counts.where("size is not null").groupBy(folded, "size").agg(F.sum("n").alias("n"))
    usual = sizes.groupBy("folded").agg(F.max(F.struct("n", "size"))["size"].alias("zip_length"))
    return (labels.select("label", folded).join(spelling, "folded").join(usual, "folded", "left")
            .select("label", "clean_country", "zip_length"))


def with_rules(rows: DataFrame, rules: DataFrame) -> DataFrame:
    """``rows`` with countries and zips put right by the ``country_rules``."""
    columns = rows.columns
    rows = rows.withColumns({"country": trimmed(F.col("country")), "zip": short_zip(F.col("zip"))})
    joined = rows.join(rules, F.col("country") == F.col("label"), "left")
    too_short = is_digits(F.col("zip")) & (F.length("zip") < F.col("zip_length"))
    return joined.withColumns({
        "country": F.coalesce("clean_country", "country"),
        "zip": F.when(too_short, F.lpad("zip", F.col("zip_length"), F.lit("0"))).otherwise(F.col("zip"))}).select(columns)


def clean_orders(orders: DataFrame) -> DataFrame:
    """``orders`` with trimmed and uniformly spelt countries, zips without their
    four-digit suffix and with the leading zeros they have lost, and each row once.

    A zip gets zeros only if it consists of digits and its country is known.
    Rows are the same when they agree in every column, nulls included; rows
    that share an order id and differ elsewhere all stay.
    """
    rules = checked_small_side(country_rules(orders))
    # Rows that cleaning makes equal agree in all other columns before it, so repeats
    # are looked for there and each row is cleaned once.
    once, again = split_repeats(orders, [name for name in orders.columns if name not in ("country", "zip")])
    return with_rules(once, rules).unionByName(with_rules(again, rules).distinct())
