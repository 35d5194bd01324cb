"""Parsing and checking the text of delivered order files.

A delivery is judged whole: one broken record makes all of it invalid. Every
field is read as text first, so zips keep their zeros and spaces as written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

#: Header of a CSV delivery, in file order.
CSV_HEADER = ("Date", "Zip", "Country", "OrderID", "OrderLines")

#: Keys of one order object in a JSON delivery.
JSON_KEYS = ("Date", "Zip", "OrderID", "OrderLines")

_CSV_SCHEMA = ", ".join(f"{name} STRING" for name in CSV_HEADER)
_JSON_SCHEMA = ArrayType(StructType([StructField(k, StringType()) for k in JSON_KEYS]))
#: A quoted field. The possessive quantifiers keep no way back, so that a field of
#: any length is matched without recursion.
_QUOTED = r'"(?:[^"]++|"")*+"'
#: A record: everything up to a line break that is not inside a quoted field.
_RECORD = rf'(?:[^"\r\n]++|{_QUOTED})++'


def valid_date(text: Column) -> Column:
    """``text`` is a real calendar date written yyyy-MM-dd."""
    return text.rlike(r"^\d{4}-\d{2}-\d{2}$") & F.try_to_date(text, "yyyy-MM-dd").isNotNull()


def valid_integer(text: Column) -> Column:
    """``text`` is a whole number that fits a bigint."""
    return text.rlike(r"^[+-]?\d+$") & text.try_cast("bigint").isNotNull()


def _without_bom(content: Column) -> Column:
    return F.regexp_replace(content, "^﻿", "")


def _quote_count(text: Column) -> Column:
    return F.length(text) - F.length(F.regexp_replace(text, '"', ""))


def _is_json_array(text: Column) -> Column:
    """Whether the text is one JSON array and nothing else: set into an array
    before another element, it must be one of two elements."""
    alone = F.json_array_length(F.concat(F.lit("["), text, F.lit(",0]"))) == 2
    return F.json_array_length(text).isNotNull() & F.coalesce(alone, F.lit(False))


def _lines_ok(text: Column) -> Column:
    """Null, empty, or the text of one JSON array."""
    return text.isNull() | (text == "") | _is_json_array(text)


def _first_failure(checks: list[tuple[Column, str]]) -> Column:
    """The reason of the first failing check, or null when all pass."""
    out = F.lit(None).cast("string")
    for ok, reason in reversed(checks):
        out = F.when(~F.coalesce(ok, F.lit(False)), F.lit(reason)).otherwise(out)
    return out


def parse_csv_deliveries(deliveries: DataFrame, check_lines: bool = True) -> DataFrame:
    """Per CSV delivery: ``records`` (array of text structs) and ``reason``
    (null when valid)."""
    text = _without_bom(F.col("content"))
    lines = F.regexp_extract_all(text, F.lit(_RECORD), F.lit(0))
    data = F.slice(lines, 2, F.greatest(F.size(lines), F.lit(1)))
    header = F.coalesce(F.try_element_at(lines, F.lit(1)), F.lit(""))
    parsed = deliveries.select(
        "*", header.alias("_header"), data.alias("_data"),
        F.transform(data, lambda x: F.from_csv(x, _CSV_SCHEMA, {"escape": '"'})).alias("records"))
    data_col = F.col("_data")
    recs = F.col("records")
    checks = [
        ((F.col("_header") == ",".join(CSV_HEADER)) | ((F.col("_header") == "") & (F.size(data_col) == 0)),
         "header is not " + ",".join(CSV_HEADER)),
        (_quote_count(text) % 2 == 0, "text ends inside a quoted field"),
        (F.forall(data_col, lambda x: F.size(F.split(F.regexp_replace(x, _QUOTED, ""), ",")) == len(CSV_HEADER)),
         "a record does not have five fields"),
        (F.forall(recs, lambda r: r["Date"].isNotNull() & valid_date(r["Date"])), "Date is not yyyy-MM-dd"),
        (F.forall(recs, lambda r: r["OrderID"].isNotNull() & valid_integer(r["OrderID"])), "OrderID is not an integer"),
    ]
    if check_lines:
        checks.append((F.forall(recs, lambda r: _lines_ok(r["OrderLines"])), "OrderLines is not a JSON array"))
    return parsed.withColumn("reason", _first_failure(checks)).drop("_header", "_data")


def parse_json_deliveries(deliveries: DataFrame, check_lines: bool = True) -> DataFrame:
    """Per JSON delivery: ``records`` and ``reason`` (null when valid)."""
    text = _without_bom(F.col("content"))
    empty = F.trim(text) == ""
    records = F.when(empty, F.array().cast(_JSON_SCHEMA)).otherwise(F.from_json(text, _JSON_SCHEMA))
    parsed = deliveries.select("*", records.alias("records"))
    recs = F.col("records")
    checks = [
        (recs.isNotNull() & (empty | _is_json_array(text)), "text is not a JSON array of orders"),
        (F.forall(recs, lambda r: r["Date"].isNotNull() & valid_date(r["Date"])), "Date is not yyyy-MM-dd"),
        (F.forall(recs, lambda r: r["OrderID"].isNotNull() & valid_integer(r["OrderID"])), "OrderID is not an integer"),
    ]
    if check_lines:
        checks.append((F.forall(recs, lambda r: _lines_ok(r["OrderLines"])), "OrderLines is not a JSON array"))
    return parsed.withColumn("reason", _first_failure(checks))
