"""Column expressions for the JSON order lines embedded in each order.

Each order row carries ``order_lines``: the text of a JSON array whose elements
have the keys ``ProductID``, ``Date``, ``Units``, ``Revenue`` and ``OrderLine``.
Senders sometimes quote numbers (``"5"``), so every field is parsed as text and
converted afterwards, the way a text-then-cast reader would; a quoted number then
converts like a bare one and a missing key or JSON null gives null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

#: Line keys that are read, with the column name and Spark type each becomes.
LINE_FIELDS = {
    "OrderLine": ("order_line", "int"),
    "ProductID": ("product_id", "int"),
    "Units": ("units", "int"),
    "Revenue": ("revenue", "decimal(18,4)"),
}

#: Revenue type of a single line and of sums of lines.
REVENUE_TYPE = "decimal(18,4)"
REVENUE_SUM_TYPE = "decimal(28,4)"


def lines_schema(keys=tuple(LINE_FIELDS)) -> ArrayType:
    """Array-of-struct schema that reads the given keys as text."""
    return ArrayType(StructType([StructField(k, StringType()) for k in keys]))


def parse_lines(text: Column, keys=tuple(LINE_FIELDS), strict: bool = True) -> Column:
    """Parse JSON array text into an array of structs of text fields.

    With ``strict`` a malformed array fails the job rather than silently
    dropping the order; ``order_line_quality_report`` finds such rows.
    """
    options = {"mode": "FAILFAST"} if strict else {}
    return F.from_json(text, lines_schema(keys), options)


def typed_field(line: Column, key: str) -> Column:
    """One line field converted to its column type and renamed."""
    name, dtype = LINE_FIELDS[key]
    return line[key].cast(dtype).alias(name)
