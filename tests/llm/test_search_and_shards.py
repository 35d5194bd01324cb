"""Ranked search and sharding against brute force, over made-up texts."""

from __future__ import annotations

import collections
import math
import random
import re
import zlib

import pytest
from pyspark.sql import functions as F

from orderlens.llm import lexical_search, sharding
from orderlens.llm.files import new_folder

DOCS = "doc_id long, text string, item string, block long, shard int"
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def made_up_texts() -> list[tuple[int | None, str | None]]:
    """Common and rare words, repeated ids, missing ids, copies and odd texts."""
    rng = random.Random(8)
    words = [f"w{k}" for k in range(60)] + ["É", "é", "ß1", "x" * 5000]
    texts = [" ".join(rng.choices(words, [1 / (k + 1) for k in range(64)], k=rng.randint(1, 90))) for _ in range(300)]
    texts += [None, "", " ,;\n", "W1 W2! w1-w2 É", "common " * 5000] + ["w50 w51"] * 30
    return [(None if k % 97 == 5 else k % 290, text) for k, text in enumerate(texts)]


@pytest.fixture(scope="module")
def texts():
    return made_up_texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(key, text, "i", 1, 2) for key, text in texts], DOCS).repartition(4)


def terms_of(text: str | None) -> list[str]:
    return TERM.findall(re.sub("[A-Z]", lambda sign: sign[0].lower(), text or ""))


def brute_force(texts, items, best):
    counts = [(key, collections.Counter(terms_of(text))) for key, text in texts]
    n_docs, n_terms = sum(bool(count) for _, count in counts), sum(count.total() for _, count in counts)
    found = set()
    for item, terms in items.items():
        weight = {term: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * sum(term in count for _, count in counts) + 1))) for term in terms}
        scored = []
        for key, count in counts:
            m = 10 + 90 * count.total() * n_docs // n_terms
            score = sum(w * (1_000_000_000 * count[term] // (1000 * count[term] + 8 * m)) for term, w in weight.items())
            if score > 0:
                scored.append((-score, -1 if key is None else key))
        found |= {(item, rank, None if key < 0 else key, -score) for rank, (score, key) in enumerate(sorted(scored)[:best], 1)}
    return found


@pytest.mark.parametrize(("postings", "best", "group"), [(10**6, 10, 64), (200, 3, 2)])
def test_search_equals_scoring_everything(spark, docs, texts, monkeypatch, postings, best, group):
    monkeypatch.setattr(lexical_search, "BLOCK_POSTINGS", postings)
    monkeypatch.setattr(lexical_search, "GROUP_ITEMS", group)
    rng = random.Random(2)
    rows = [(str(k), " ".join(f"W{rng.randrange(70)}" for _ in range(rng.randint(1, 20)))) for k in range(12)]
    rows += [("odd", "É common common ß1"), ("two", "w50"), ("two", "w51"), ("none", "absent"), ("empty", ""), ("null", None), (None, "w3")]
    items = collections.defaultdict(set)
    for item, text in rows:
        items[item] |= set(terms_of(text))
    found = lexical_search.search(docs, spark.createDataFrame(rows, "item string, text string"), best).collect()
    assert len(found) == len({tuple(row) for row in found})
    assert {tuple(row) for row in found} == brute_force(texts, items, best)


def test_search_in_empty_tables(spark, docs):
    items = spark.createDataFrame([("a", "w1")], "item string, text string")
    assert lexical_search.search(docs.limit(0), items).count() == 0
    assert lexical_search.search(docs, items.limit(0)).count() == 0


def test_shards_are_even_and_gapless(spark, docs, texts):
    folder = new_folder(spark, "tests")
    rows = sharding.slotted(docs).cache()
    owner = sharding.store_new_map(rows, folder, 5)
    found = sharding.place(rows, owner).collect()
    assert sorted((str(row.doc_id), row.size, row.text_crc32) for row in found) == sorted(
        (str(key), len((text or "").encode()) + 8, zlib.crc32((text or "").encode())) for key, text in texts)
    filled, slots = collections.Counter(), collections.defaultdict(list)
    for row in found:
        filled[row.shard] += row.size
        slots[row.shard].append(row.slot)
    assert all(sorted(own) == list(range(len(own))) for own in slots.values()) and len(slots) == 5
    assert max(filled.values()) < 1.02 * min(filled.values())
    sharding.write_shards(docs, owner, written := f"{folder}/written")
    again = spark.read.parquet(written).select("doc_id", F.coalesce("text", F.lit("")), "shard").collect()
    assert sorted((str(key), zlib.crc32(text.encode()), shard) for key, text, shard in again) == sorted(
        (str(row.doc_id), row.text_crc32, row.shard) for row in found)
    empty = sharding.slotted(docs.limit(0))
    assert sharding.place(empty, sharding.store_new_map(empty, new_folder(spark, "tests"), 3)).count() == 0


def test_a_map_is_edited_not_made_anew(spark):
    rng = random.Random(1)
    sizes = [rng.randint(0, 2000) for _ in range(2000)]
    first = sharding.rebalanced(sizes, 8)
    assert sharding.rebalanced(sizes, 8, first) == first
    grown = sharding.rebalanced(sizes, 9, first)
    moved = [k for k in range(2000) if grown[k] != first[k]]
    assert sum(sizes[k] for k in moved) < 1.1 * sum(sizes) / 9
    assert sum(sizes[k] for k in moved if grown[k] == 8) > 0.98 * sum(sizes[k] for k in moved)
    fewer = sharding.rebalanced(sizes, 7, first)
    for owner, shards in ((grown, 9), (fewer, 7)):
        filled = [sum(size for size, own in zip(sizes, owner) if own == shard) for shard in range(shards)]
        assert max(filled) - min(filled) < 0.005 * sum(filled) / shards
    folder = new_folder(spark, "tests")
    frame = spark.createDataFrame(list(enumerate(sizes)), "virtual_slot int, size long")
    assert sharding.latest_map(folder) is None
    for version, shards in enumerate((8, 9), 1):
        owner = sharding.store_new_map(frame, folder, shards, slots=2000)
        assert sharding.latest_map(folder) == (version, owner)
    assert owner == grown
