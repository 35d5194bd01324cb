"""The operators on document texts, against brute force over small tables that
each test builds. All texts are made up."""

from __future__ import annotations

import collections
import hashlib
import os
import random
import re

import numpy as np
import pytest
from tokenizers import Tokenizer

from orderlens.llm import decontaminate, exact_dedup, near_dedup, packing, quality, repeats, token_files
from orderlens.llm.components import connected_components
from orderlens.llm.encoding import default_vocabulary
from orderlens.llm.files import new_folder

COLUMNS = "doc_id long, text string, digest string, members long, bucket string"


def made_up_texts() -> list[str | None]:
    """Near copies of one text, exact copies, and odd cases."""
    rng = random.Random(4)
    word = lambda: "".join(rng.choice("abcdeéß") for _ in range(rng.randint(1, 7)))
    base = [word() for _ in range(120)]
    texts: list[str | None] = [None, "", "  \n\t ", "one", "One", "two words", "Und " * 400, "Und " * 400, "x" * 30000]
    for edits in range(40):
        near = list(base)
        for _ in range(edits % 9):
            near[rng.randrange(len(near))] = word()
        texts.append(" ".join(near))
    texts += [" ".join(base).upper(), " ".join(base), "  ".join(base), " ".join(base[:60])]
    texts += [" ".join(word() for _ in range(rng.randint(1, 90))) for _ in range(30)]
    return texts


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    return {7 * number + 1: text for number, text in enumerate(made_up_texts())}


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The texts over several partitions, with columns named like inner ones."""
    rows = [(key, text, "d", 1, "b") for key, text in texts.items()]
    random.Random(1).shuffle(rows)
    frame = spark.createDataFrame(rows, COLUMNS).repartition(5)
    path = new_folder(spark, "tests")
    frame.write.mode("append").parquet(path)
    return spark.read.parquet(path)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], COLUMNS)


def lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda sign: sign[0].lower(), text or "")


def test_exact_duplicates_keep_the_smallest_id(docs, texts, no_docs):
    groups = collections.defaultdict(list)
    for key, text in texts.items():
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(key)
    expected = {(key, keys[0], len(keys), key == keys[0], hashlib.sha256(text.encode()).hexdigest())
                for text, keys in groups.items() for key in keys}
    for fan_in in (2, 8):
        assert {tuple(row) for row in exact_dedup.duplicate_groups(docs, fan_in=fan_in).collect()} == expected
    left = exact_dedup.drop_exact_duplicates(docs)
    assert left.columns == docs.columns and left.count() == len(groups)
    assert exact_dedup.duplicate_groups(no_docs).count() == 0


def shingle_sets(texts: list[str | None], shingle: int) -> list[frozenset]:
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
        sets.append(frozenset(tuple(words[k:k + shingle]) for k in range(max(1, len(words) - shingle + 1))) if words else frozenset())
    return sets


def near_groups(sets: list[frozenset], percent: int) -> list[int]:
    """The first row that each row can reach through similar sets."""
    group = list(range(len(sets)))
    for _ in sets:  # until no link joins two groups
        before = list(group)
        for a, one in enumerate(sets):
            for b, other in enumerate(sets[:a]):
                common = len(one & other)
                if one and other and 100 * common >= percent * (len(one) + len(other) - common):
                    group[a] = group[b] = min(group[a], group[b])
        if group == before:
            break
    return group


@pytest.mark.parametrize(("shingle", "percent", "block"), [(3, 85, 4096), (5, 80, 4096), (3, 85, 6)])
def test_near_duplicates_match_all_pairs(docs, texts, monkeypatch, shingle, percent, block):
    monkeypatch.setattr(near_dedup, "BLOCK_ROWS", block)
    keys, sets = list(texts), shingle_sets(list(texts.values()), shingle)
    group = near_groups(sets, percent)
    found = near_dedup.near_duplicate_groups(docs, shingle, percent).collect()
    assert {row.doc_id: row.component_id for row in found} == {key: keys[first] for key, first in zip(keys, group)}
    assert {row.doc_id: row.n_shingles for row in found} == {key: len(own) for key, own in zip(keys, sets)}


def test_near_copies_go_by_their_own_text(spark, no_docs):
    """Made-up texts: near copies without an id, others that share an id with a clean text, and blank ones."""
    words = [f"w{k}" for k in range(60)]
    near = [" ".join([*words[:k], "x", *words[k + 1:]]) for k in (0, 1, 58, 59)]
    lone = [" ".join(reversed(text.split())) for text in near[:2]]
    rows = [(5, near[0]), (5, "clean"), (9, near[1]), (9, "other"), (None, near[2]), (None, "third"), (3, near[3]), (None, lone[0]), (None, lone[1]),
            (None, lone[1]), (7, "clean"), (8, None), (None, None), (None, " "), (11, "fine"), (11, "fine")]
    frame = spark.createDataFrame([(key, text, "c") for key, text in rows], "doc_id long, text string, component string")
    left = [(row.doc_id, row.text) for row in near_dedup.drop_near_duplicates(frame).collect()]
    expected = [(5, "clean"), (9, "other"), (None, "third"), (3, near[3]), (8, None), (None, None), (None, " "), (11, "fine"), (11, "fine")]
    assert sum(text in lone for _, text in left) == 1
    assert sorted(map(str, (row for row in left if row[1] not in lone))) == sorted(map(str, expected))
    assert near_dedup.drop_near_duplicates(no_docs).count() == 0


def test_sketches_agree_like_their_sets():
    rng = np.random.default_rng(2)
    values = rng.integers(0, 2**63, 3000, dtype=np.uint64)
    hashes = np.concatenate([values[:2000], values[1000:3000], values[:3]])
    drawn = near_dedup.sketch(hashes, np.array([0, 2000, 4000, 4003]), 400)
    assert abs((drawn[0] == drawn[1]).mean() - 1 / 3) < 0.1
    assert (drawn < 2**64 - 1).all()


def test_components_of_a_long_chain_and_a_star(spark):
    edges = [(k, k + 1) for k in range(10, 40)] + [(100, k) for k in range(101, 150)] + [(5, 5)]
    found = {row.node: row.component for row in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**{k: 10 for k in range(10, 41)}, **{k: 100 for k in range(100, 150)}}


@pytest.mark.parametrize("block", [500_000, 5])
def test_contamination_matches_every_window(spark, docs, texts, monkeypatch, block):
    monkeypatch.setattr(decontaminate, "BLOCK_ROWS", block)
    long_text = next(text for text in texts.values() if text and len(text.split()) == 120)
    items = {1: " ".join(long_text.split()[20:50]), 2: "Two, words!", 3: None, 4: "...", 10: "zzz not there at all"}
    rows = [*items.items(), (None, items[1])]
    find = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))
    windows = collections.defaultdict(set)
    for key, text in items.items():
        words = find(text)
        size = min(13, len(words))
        for k in range(len(words) - size + 1 if words else 0):
            windows[tuple(words[k:k + size])].add(str(key))
    found = decontaminate.find_contamination(docs, spark.createDataFrame(rows, "item_id long, text string")).collect()
    assert len(found) == len(texts) and decontaminate.find_contamination(docs.limit(0), spark.createDataFrame(rows, "item_id long, text string")).count() == 0
    for row in found:
        words, hit, expected = find(texts[row.doc_id]), set(), set()
        for window, keys in windows.items():
            for k in range(len(words) - len(window) + 1):
                if tuple(words[k:k + len(window)]) == window:
                    hit |= {*range(k, k + len(window))}
                    expected |= keys
        assert (row.n_words, row.n_hit, row["items"]) == (len(words), len(hit), sorted(expected))
        assert row.contaminated == (bool(hit) and 20 * len(hit) >= len(words))


def test_rows_are_dropped_by_their_own_text(spark):
    item = " ".join(f"w{k}" for k in range(20))
    rows = [(None, item), (None, "clean"), (5, item), (5, "other"), (6, "other"), (None, "other"), (None, "clean"), (6, "last"), (7, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    listed = lambda frame: sorted(map(str, map(tuple, frame.collect())))
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    assert listed(decontaminate.drop_contaminated(docs, benchmark)) == sorted(str(row) for row in rows if row[1] != item)
    assert listed(exact_dedup.drop_exact_duplicates(docs)) == sorted(
        map(str, [(5, item), (None, "clean"), (5, "other"), (6, "last"), (7, None)]))


def without_repeats(texts):
    """What is removed from each text, string by string."""
    seen, expected = {}, {}
    for key, text in sorted(texts.items()):
        data = (text or "").encode()
        gone = [False] * len(data)
        for k in range(len(data) - 49):
            if seen.setdefault(data[k:k + 50], key) < key:
                gone[k:k + 50] = [True] * 50
        spans = sum(now and not before for before, now in zip([False, *gone], gone))
        expected[key] = (len(data), sum(gone), spans, bytes(value for value, cut in zip(data, gone) if not cut))
    return expected


def found_repeats(docs):
    return {row.doc_id: (row.n_bytes, row.n_removed, row.n_spans, bytes(row.kept)) for row in repeats.remove_repeats(docs).collect()}


def test_repeated_passages_match_every_string(docs, texts, no_docs):
    assert found_repeats(docs) == without_repeats(texts)
    assert repeats.remove_repeats(no_docs).count() == 0


def test_a_common_phrase_does_not_hide_repeats(spark, monkeypatch):
    """Made-up texts that all have one phrase, some with the same words around it, in many small blocks."""
    monkeypatch.setattr(repeats, "FREQUENT", 20)
    monkeypatch.setattr(repeats, "BLOCK_BYTES", 5000)
    rng = random.Random(3)
    phrase = "all rights reserved by whoever wrote this"
    around = ["".join(rng.choices("abcdefg ", k=30)) for _ in range(40)]
    texts = {k: rng.choice(around)[rng.randrange(9):] + phrase + rng.choice(around)[:rng.randrange(31)] + f" {k} " + phrase for k in range(400)}
    frame = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(3)
    frame.write.parquet(path := new_folder(spark, "tests") + "/docs")
    expected = without_repeats(texts)
    assert found_repeats(spark.read.parquet(path)) == expected and sum(row[1] > 0 for row in expected.values()) > 100


@pytest.fixture(scope="module")
def ids(texts) -> dict[int, list[int]]:
    tokenizer = Tokenizer.from_file(default_vocabulary())
    return {key: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2] for key, text in texts.items()}


def test_token_files_hold_every_text(spark, docs, ids, no_docs):
    folder = new_folder(spark, "tests")
    token_files.write_token_files(docs, folder, default_vocabulary())
    rows = token_files.read_token_files(spark, folder).orderBy("start").collect()
    assert [row.doc_id for row in rows] == sorted(ids)
    before = 0
    for row in rows:
        assert np.frombuffer(row.tokens, "<u4").tolist() == ids[row.doc_id]
        assert (row.start, row.n_tokens) == (before, len(ids[row.doc_id]))
        before += row.n_tokens
    token_files.write_token_files(no_docs, empty := new_folder(spark, "tests"), default_vocabulary())
    assert token_files.read_token_files(spark, empty).count() == 0


def test_packing_places_every_id_once(docs, ids):
    pieces = packing.pack_documents(docs, default_vocabulary(), length=64).collect()
    parts, sequences = collections.defaultdict(dict), collections.defaultdict(list)
    for piece in pieces:
        parts[piece.doc_id][piece.start] = np.frombuffer(piece.ids, "<u4").tolist()
        sequences[piece.sequence_id].append((piece.offset, piece.length))
    assert {key: [value for start in sorted(part) for value in part[start]] for key, part in parts.items()} == ids
    padding = 0
    for rows in sequences.values():
        size = 0
        for offset, length in sorted(rows):
            assert offset == size
            size += length
        assert size <= 64
        padding += 0 if size & (size - 1) == 0 else 64 - size
    assert padding < 0.03 * sum(map(len, ids.values()))


def test_quality_is_learnt_from_other_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    labels = {row.doc_id: row.quality for row in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    rows = [row for row in quality.document_quality(spark, folder).collect() if row.held_out and labels.get(row.doc_id) is not None]
    assert len(rows) > 50 and np.mean([row.predicted == labels[row.doc_id] for row in rows]) > 0.95


def test_quality_scores_odd_texts(docs, texts, no_docs):
    machine = quality.fit(quality.Features(np.empty(0, np.int32), np.empty(0, np.float32), np.zeros(1, np.int64)), np.empty(0))
    found = quality.score_documents(docs, machine).collect()
    assert len(found) == len(texts) and all(0 <= row.score <= 1 for row in found)
    assert quality.drop_low_quality(docs, machine, threshold=0).columns == docs.columns
    assert quality.score_documents(no_docs, machine).count() == 0


def test_scores_equal_the_sum_over_all_pairs():
    rng = np.random.default_rng(4)
    machine = quality.Machine(np.float32([0.3]), rng.normal(size=40).astype(np.float32), rng.normal(size=(40, quality.RANK)).astype(np.float32))
    columns, sizes = rng.permuted(np.tile(np.arange(40), (5, 1)), axis=1)[:, :12].astype(np.int32), [12, 3, 1, 7, 12]
    values = rng.normal(size=(5, 12)).astype(np.float32)
    rows = quality.Features(np.concatenate([row[:size] for row, size in zip(columns, sizes)]),
                            np.concatenate([row[:size] for row, size in zip(values, sizes)]), np.cumsum([0, *sizes]))
    found = quality.scores(machine, rows)[0]
    for row, size in enumerate(sizes):
        own, x = columns[row][:size], values[row][:size]
        total = machine.bias[0] + machine.linear[own] @ x
        for i in range(size):
            for j in range(i):
                total += machine.factors[own[i]] @ machine.factors[own[j]] * x[i] * x[j]
        assert abs(found[row] - total) < 1e-3


def test_missing_and_repeated_ids_keep_their_tokens(spark, no_docs):
    rows = [(None, "a b"), (None, "c"), (4, "d e f"), (4, "d e f"), (4, None), (-9, "g")]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    tokenizer = Tokenizer.from_file(default_vocabulary())
    expected = sorted((str(key), [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]) for key, text in rows)
    token_files.write_token_files(frame, folder := new_folder(spark, "tests"), default_vocabulary())
    read = token_files.read_token_files(spark, folder).orderBy("start").collect()
    assert sorted((str(row.doc_id), np.frombuffer(row.tokens, "<u4").tolist()) for row in read) == expected
    pieces = packing.pack_documents(frame, default_vocabulary()).collect()
    assert sorted((str(row.doc_id), np.frombuffer(row.ids, "<u4").tolist()) for row in pieces if row.length == row.doc_tokens) == expected
    assert packing.pack_documents(no_docs, default_vocabulary()).count() == 0
