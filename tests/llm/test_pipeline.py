"""The whole corpus pipeline on made-up documents, against brute force for each step."""

from __future__ import annotations

import collections
import os
import random
import re

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from orderlens.llm import quality
from orderlens.llm.encoding import default_vocabulary
from orderlens.llm.files import new_folder
from .test_texts import near_groups, shingle_sets

COLUMNS = "doc_id long, text string, lang string, component string"


def made_up_rows():
    rng = random.Random(12)
    words = [f"word{k}" for k in range(3000)]
    clean = [" ".join(rng.choices(words, k=rng.randint(30, 90))) + "." for _ in range(60)]
    item = " ".join(rng.choices(words, k=40))
    near = [re.sub("word", "Word", text) + " end" for text in clean[:10]]  # few words differ
    texts = clean + clean[:8] + near + [f"{clean[20]} {item}", f"{clean[21]} {item}"] + [None, "", "@@ ## 1 1 1 1 !!"]
    rng.shuffle(texts)
    ids = [None if k % 11 == 3 else k % 70 for k in range(len(texts))]  # some are missing, some are shared
    return list(zip(ids, texts)), item


def test_survivors_match_brute_force(spark):
    rows, item = made_up_rows()
    folder = new_folder(spark, "tests")
    spark.createDataFrame([(key, text, "en", "c") for key, text in rows], COLUMNS).repartition(3).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, item), (None, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    # Without labels all scores are one half, so every document passes the first step.
    stored = [(row.doc_id, row.text) for row in spark.read.parquet(f"{folder}/documents.parquet").collect()]
    assert quality.THRESHOLD <= 0.5 and len(stored) == len(rows)

    order = lambda row: (row[0] is None, row[0] or 0)
    groups = collections.defaultdict(list)
    for row in stored:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", row[1] or "")].append(row)
    left = [min(group, key=order) for group in groups.values()]
    near = collections.defaultdict(list)
    for row, group in zip(left, near_groups(shingle_sets([text for _, text in left], 5), 80)):
        near[group].append(row)
    # A group without any id keeps one row, whichever it is.
    left = [min(group, key=order) for group in near.values()]
    left = [row for row in left if item not in (row[1] or "")]

    pieces = corpus_pipeline.run(spark, folder).collect()
    tokenizer = Tokenizer.from_file(default_vocabulary())
    sizes = collections.Counter((str(key), len(tokenizer.encode(text or "", add_special_tokens=False).ids) + 1) for key, text in left)
    found = collections.Counter((str(piece.doc_id), piece.doc_tokens) for piece in pieces if piece.start == 0)
    assert found == sizes and sum(len(piece.ids) // 4 for piece in pieces) == sum(size * count for (_, size), count in sizes.items())
    assert np.frombuffer(pieces[0].ids, "<u4").size == pieces[0].length and os.path.isdir(folder)
