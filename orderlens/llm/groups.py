"""Joins of rows with facts about their group, safe for groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A key with more than this share of all rows is joined by broadcast. Fewer
#: than 1 / HOT_SHARE keys can be that frequent, which bounds the broadcast.
HOT_SHARE = 1 / 1000


def join_group_facts(rows: DataFrame, facts: DataFrame, keys: list[str], size: str) -> DataFrame:
    """Add to each row what ``facts`` says about its ``keys``.

    ``facts`` has one row per key, with the number of its rows in ``size``.
    Rows of the most frequent keys meet their facts by broadcast where they
    are; all others by a shuffle in which no key is frequent. Both inputs are
    read twice, so they should be stored tables.
    """
    limit = facts.agg(F.sum(size)).first()[0] or 0
    hot = F.broadcast(facts.where(F.col(size) > limit * HOT_SHARE))
    rest = facts.where(F.col(size) <= limit * HOT_SHARE)
    return (rows.join(hot, keys)
            .unionByName(rows.join(hot.select(keys), keys, "left_anti").join(rest, keys)))
