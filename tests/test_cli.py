"""The command-line runner finds every job and writes a result."""

from __future__ import annotations

import os

from orderlens.__main__ import jobs, main


def test_lists_the_core_jobs():
    names = set(jobs())
    assert {"country_market_share", "top_zip_sales_per_order", "monthly_ytd_growth_leader",
            "land_order_files", "materialize_order_lines"} <= names


def test_writes_a_result(spark, tiny_dir, scratch_dir):
    out = os.path.join(scratch_dir, "share")
    main(["country_market_share", tiny_dir, "--out", out])
    assert spark.read.parquet(out).count() > 0
