"""Cleaned orders against a brute-force version, on the tables and on made-up ties."""

from __future__ import annotations

import collections
import re

import pytest

from cases import d, write_tables
from orderlens.operators.cleaning import clean_orders
from orderlens.operators.joins import materialized
from orderlens.operators.orders import unify_orders
from orderlens.plans import storage
from orderlens.sources.tables import read_feeds


def brute_force(rows):
    """The cleaned rows of (source, order_date, zip, country, ...) tuples."""
    bare = lambda text: (text or "").strip() or None
    spellings, lengths = collections.defaultdict(collections.Counter), collections.defaultdict(collections.Counter)
    rows = [(row[0], row[1], bare(row[2]), bare(row[3]), *row[4:]) for row in rows]
    rows = [(*row[:2], row[2][:5] if row[2] and re.fullmatch("[0-9]{5}-[0-9]{4}", row[2]) else row[2], *row[3:]) for row in rows]
    for row in rows:
        if row[3]:
            spellings[row[3].lower()][row[3]] += 1
            if row[2] and re.fullmatch("[0-9]+", row[2]):
                lengths[row[3].lower()][len(row[2])] += 1
    cleaned = set()
    for source, date, code, country, *rest in rows:
        if country:
            found = lengths[country.lower()]
            if code and re.fullmatch("[0-9]+", code):
                code = code.zfill(max(found, key=lambda size: (found[size], size)))
            names = spellings[country.lower()]
            country = min(names, key=lambda name: (-names[name], name))
        cleaned.add((source, date, code, country, *rest))
    return cleaned


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_cleaned_orders_match_brute_force(spark, data_root, which):
    folder = f"{data_root}/{which}"
    rows = [tuple(row) for row in unify_orders(read_feeds(spark, folder), extra=("source_file", "loaded_at")).collect()]
    for _ in range(2):
        found = [tuple(row) for row in storage.clean_orders(spark, folder).collect()]
    assert len(found) == len(set(found)) and set(found) == brute_force(rows)


def test_ties_and_odd_labels(spark, scratch_dir):
    """Made-up labels: tied spellings, an accent, blanks, tied zip lengths, and a null country."""
    csv = [(" peru", "1234"), ("Peru\t", "00123-4567"), ("PERU", " 7 "), ("ÉIRE", "D02"), ("Éire", ""), ("éire ", None), ("éire", "5"),
           (None, "12"), ("  ", "12"), ("Peru", "123456-7890"), ("Peru", "123456")]
    rows = [(d("2022-01-01"), code, country, k % 3, "[]") for k, (country, code) in enumerate(csv)]
    write_tables(spark, scratch_dir, csv=rows + rows[:4], json_rows=[(d("2022-01-01"), "501", 1, None), (d("2022-01-02"), "00501", 1, None)])
    given = [tuple(row) for row in unify_orders(read_feeds(spark, scratch_dir), extra=("source_file", "loaded_at")).collect()]
    found = [tuple(row) for row in storage.clean_orders(spark, scratch_dir).collect()]
    assert len(found) == len(set(found)) and set(found) == brute_force(given)
    assert {row[2] for row in found if row[0] == "json"} == {"00501"}


def test_repeats_are_found_before_any_text_is_cleaned(spark, scratch_dir):
    """Made-up orders: some are equal only once cleaned, others differ in one column or are null in all."""
    day, csv = d("2022-01-01"), []
    for country, code, number, lines in (("Peru", "0123", 1, "[]"), (" PERU", "123", 1, "[]"), ("Peru", "0123", 2, "[]"), ("Peru", "0123", 1, None),
                                         ("Peru", "9999", 1, "[]"), (None, None, None, None), (" ", "", None, None), ("Peru ", "0123", 3, "[]")):
        csv.append((day, code, country, number, lines))
    write_tables(spark, scratch_dir, csv=csv)
    found = clean_orders(materialized(unify_orders(read_feeds(spark, scratch_dir), extra=("source_file", "loaded_at"))))
    assert sorted(map(str, (tuple(row)[2:6] for row in found.collect()))) == sorted(map(str, [
        ("0123", "Peru", 1, "[]"), ("0123", "Peru", 2, "[]"), ("0123", "Peru", 1, None), ("9999", "Peru", 1, "[]"), (None, None, None, None),
        ("0123", "Peru", 3, "[]")]))
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "regexp_replace" in plan and "regexp_replace" not in plan.split("Join LeftSemi")[1]
