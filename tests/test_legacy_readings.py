"""Hand-made cases for the legacy SQL readings, which differ from the questions
asked. All sales are made up."""

from __future__ import annotations

import pytest

from cases import d, lines_json, write_tables
from orderlens.plans import growth, questions


@pytest.mark.parametrize(("second_country", "expected"), [
    # The runner-up's best product equals another product of the winner.
    (50, [(1, "X", 1), (1, "X", 2), (2, "Y", 3)]),
    # Two countries share the best product revenue, which doubles the winner's row.
    (100, [(1, "X", 1), (1, "X", 1), (2, "Y", 3)])])
def test_product_maxima_are_matched_without_the_country(spark, scratch_dir, second_country, expected):
    write_tables(spark, scratch_dir, csv=[
        (d("2022-01-05"), "1", "X", 1, lines_json((1, 1, 100), (2, 1, 50))),
        (d("2022-01-06"), "1", "Y", 2, lines_json((3, 1, second_country))),
        (d("2022-02-06"), "1", "Y", 3, lines_json((3, 1, 10)))])
    rows = questions.monthly_top_country_product_reference(spark, scratch_dir).collect()
    assert sorted((row.month, row.country, row.product_id) for row in rows) == expected


def test_tied_countries_repeat_each_other(spark, scratch_dir):
    write_tables(spark, scratch_dir, csv=[
        (d("2022-01-05"), "1", "X", 1, lines_json((1, 1, 100))), (d("2022-01-06"), "1", "Y", 2, lines_json((2, 1, 100)))])
    rows = questions.monthly_top_country_product_reference(spark, scratch_dir).collect()
    assert sorted((row.country, row.product_id) for row in rows) == [("X", 1), ("X", 1), ("Y", 2), ("Y", 2)]


def test_growth_from_zero_fails_only_in_the_legacy_reading(spark, scratch_dir):
    months = [f"2022-{month:02d}-10" for month in range(1, 13)] + ["2023-01-10"]
    write_tables(spark, scratch_dir, csv=[
        (d(day), "1", "X", number, lines_json((1, 1, 5 if number else 0))) for number, day in enumerate(months)])
    assert growth.monthly_ytd_growth_leader(spark, scratch_dir).collect() == []
    with pytest.raises(Exception, match="prior year-to-date revenue is zero"):
        growth.monthly_ytd_growth_leader_reference(spark, scratch_dir).collect()
