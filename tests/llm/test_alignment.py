"""Token alignment against a byte-by-byte brute force, over made-up texts."""

from __future__ import annotations

import collections
import hashlib
import os
import random

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from orderlens.llm import alignment


def made_up_texts() -> list[str | None]:
    rng = random.Random(6)
    word = lambda: "".join(rng.choice("abcdeéßñ'") for _ in range(rng.randint(1, 9)))
    texts = [" ".join(word() for _ in range(rng.randint(1, 60))) for _ in range(60)]
    texts += [None, "", " ", "a  b", "a\tb\n", "\n", "ﬁne ½", "<s>x</s><|endoftext|>", "<0x41>", "▁", "x" * 3000, "1234567 don't I'LL we've",
              "漢字 кот 😀 é", "   x", "x   ", "the the the"]
    return texts + texts[:5]


def test_fast_ids_equal_the_tokenizer():
    folder = os.environ["TOKENIZER_DIR"]
    plain = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    plain.encode_special_tokens = True
    rng = random.Random(1)
    signs = [chr(c) for c in range(0x180)] + list(" \n'stx1") * 20
    texts = [" " + (text or "") for text in made_up_texts()] + ["".join(rng.choices(signs, k=60)) for _ in range(3000)]
    assert alignment.vocabularies(folder)[0].encode(texts) == [plain.encode(text, add_special_tokens=False).ids for text in texts]


@pytest.mark.parametrize("step", [1, 2, 3, 7, 1000])
def test_pieces_join_to_the_whole_merge(step):
    rng = np.random.default_rng(step)
    for _ in range(40):
        last = int(rng.integers(1, 40))
        a, b = (np.unique(np.append(rng.integers(1, last + 1, rng.integers(0, 30)), last)) for _ in range(2))
        found = alignment.merge_ends(a, b, step)
        links = {*zip(range(len(a)), found.partner.tolist()), *zip(found.extra_a.tolist(), found.extra_b.tolist())}
        starts_a, starts_b = np.append(0, a[:-1]), np.append(0, b[:-1])
        assert links == {(i, j) for i in range(len(a)) for j in range(len(b)) if starts_a[i] < b[j] and starts_b[j] < a[i]}
        assert len(found.partner) + len(found.extra_a) == len(links)
        assert a[found.closes].tolist() == sorted({*a.tolist()} & {*b.tolist()})


def brute_force(texts):
    folder = os.environ["TOKENIZER_DIR"]
    first, second = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json")), SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    first.encode_special_tokens = True
    rows, counts = [], collections.Counter()
    for text in texts:
        a, b = first.encode(" " + (text or ""), add_special_tokens=False).ids, second.encode(text or "")
        size_a = [len(first.id_to_token(k)) for k in a]  # one sign per byte
        bytes_b = [bytes([int(second.id_to_piece(k)[3:5], 16)]) if second.is_byte(k) else second.id_to_piece(k).replace("▁", " ").encode() for k in b]
        if not text or b"".join(bytes_b) != (" " + text).encode():
            rows.append(None)
            continue
        owner_a = [k for k, size in enumerate(size_a) for _ in range(size)]
        owner_b = [k for k, piece in enumerate(bytes_b) for _ in piece]
        links = sorted({*zip(owner_a, owner_b)})
        groups, ends = [([], [])], {*np.cumsum(size_a).tolist()} & {*np.cumsum([*map(len, bytes_b)]).tolist()}
        for at, (i, j) in enumerate(zip(owner_a, owner_b)):
            if at in ends:
                groups.append(([], []))
            for side, k in zip(groups[-1], (i, j)):
                if k not in side:
                    side.append(k)
        written = ";".join(",".join(str(a[k]) for k in side_a) + "|" + ",".join(str(b[k]) for k in side_b) for side_a, side_b in groups)
        pairs = [(a[i], b[j]) for i, j in links]
        counts.update(pairs)
        rows.append((len(a), len(b), len(groups), pairs, hashlib.sha256(written.encode()).hexdigest()))
    best = collections.Counter()
    for (_, b), count in counts.items():
        best[b] = max(best[b], count)
    return [(0, 0, 0, 0, 0, 0, "") if row is None else (
        *row[:3], len(row[3]), sum(counts[pair] == best[pair[1]] for pair in row[3]), sum(counts[pair] for pair in row[3]), row[4]) for row in rows]


@pytest.mark.parametrize("size", [300, 4_000_000])
def test_documents_match_brute_force(spark, monkeypatch, size):
    monkeypatch.setattr(alignment, "BLOCK_BYTES", size)
    monkeypatch.setattr(alignment, "SLICE_BYTES", size // 3)
    texts = made_up_texts()
    rows = [(None if k == 7 else k // 2, text, 1, "p") for k, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, block long, pair string")
    found = alignment.align_tokenizers(docs.repartition(3), os.environ["TOKENIZER_DIR"]).collect()
    expected = [(key, *row) for (key, *_), row in zip(rows, brute_force(texts))]
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, expected))
    assert alignment.align_tokenizers(docs.limit(0), os.environ["TOKENIZER_DIR"]).count() == 0
