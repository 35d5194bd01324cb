"""Property tests: on random small feeds (made up by the test, with nulls,
quoted numbers, repeats and empty arrays) the jobs agree with their SQL, and
results do not depend on the number of shuffle partitions."""

from __future__ import annotations

import datetime as dt
import json
import tempfile

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from cases import write_tables
from orderlens.plans import growth, products, questions
from support import assert_same_rows

COUNTRIES = ["Peru", "peru ", "Japan", None]


@st.composite
def line(draw):
    item = {}
    pid = draw(st.one_of(st.none(), st.integers(1, 6)))
    if pid is not None:
        item["ProductID"] = str(pid) if draw(st.booleans()) else pid
    item["Units"] = draw(st.integers(1, 5))
    rev = draw(st.one_of(st.none(), st.integers(0, 5000).map(lambda c: c / 100)))
    if draw(st.booleans()):
        item["Revenue"] = rev
    item["OrderLine"] = 1
    return item


@st.composite
def order(draw):
    day = dt.date(2021, 1, 1) + dt.timedelta(days=draw(st.integers(0, 800)))
    lines = draw(st.lists(line(), max_size=3))
    text = draw(st.sampled_from([json.dumps(lines), None])) if not lines else json.dumps(lines)
    return day, draw(st.sampled_from(["1", "01", None])), draw(st.sampled_from(COUNTRIES)), \
        draw(st.integers(1, 30)), text


FEEDS = st.tuples(st.lists(order(), min_size=1, max_size=25), st.lists(order(), max_size=15))

JOBS = [(questions, "country_market_share"), (questions, "monthly_top_country_product"),
        (questions, "product_longest_sales_gap"), (growth, "monthly_ytd_growth_leader"),
        (growth, "country_ytd_growth_reference"), (products, "product_sale_gaps")]


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(feeds=FEEDS)
def test_random_feeds_match_sql(spark, feeds):
    csv, us = feeds
    folder = tempfile.mkdtemp(prefix="orderlens-prop-")
    write_tables(spark, folder, csv=csv, json_rows=[(d, z, o, t) for d, z, _, o, t in us],
                 portfolio=[(1, "a"), (2, "b")])
    for module, name in JOBS:
        try:
            df = getattr(module, name)(spark, folder)
            assert_same_rows(df, folder, getattr(module, name.upper() + "_SQL"))
        except Exception as exc:
            # the recorded-row growth stops on a zero prior, as its SQL would divide by zero
            if name == "country_ytd_growth_reference" and "zero" in str(exc):
                continue
            raise


def test_results_do_not_depend_on_partitioning(spark, small_dir):
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        results = []
        for partitions in ("1", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            results.append(sorted(map(tuple, questions.monthly_top_country_product(spark, small_dir).collect())))
        assert results[0] == results[1]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
