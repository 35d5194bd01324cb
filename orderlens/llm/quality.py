"""Document quality scores from a factorisation machine.

Features are hashed words, statistics of the text's structure and its length.
The machine scores each feature and, through a short vector per feature, each
pair of features; the sum over all pairs costs time linear in the number of
features (half of the square of the sum minus the sum of the squares).
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.joins import materialized
from ..sources.tables import read_table
from .files import lean
from .words import SPACED, Texts, hash_words, text_slices

#: Hashed word features; the structure features follow them.
WORD_BUCKETS = 2**16
#: Each structure statistic is cut into this many steps, one feature each.
STEPS = 12
#: Length of the vector through which features interact.
RANK = 6
#: Labelled documents that a model is fitted on at most.
MAX_TRAINING_ROWS = 8000
#: Documents with a score below this are rejected.
THRESHOLD = 0.3
#: One in this many documents is held out from training.
FOLDS = 5


class Features(NamedTuple):
    """Sparse rows: row i has the features ``first[i]`` to ``first[i + 1] - 1``."""

    columns: np.ndarray
    values: np.ndarray
    first: np.ndarray


class Machine(NamedTuple):
    bias: np.ndarray
    linear: np.ndarray
    factors: np.ndarray


def _structure(texts: Texts, words) -> np.ndarray:
    """Statistics from 0 to 1 per text: shares of bytes by kind, repetition,
    word and line length, and text length."""
    data, bounds = texts
    size = np.maximum(np.diff(bounds), 1)

    def share(flags: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(flags)])
        return (sums[bounds[1:]] - sums[bounds[:-1]]) / size

    upper = (data >= 65) & (data <= 90)
    letter = upper | ((data >= 97) & (data <= 122)) | (data >= 128)
    digit, space = (data >= 48) & (data <= 57), (data == 32) | ((data >= 9) & (data <= 13))
    mark = (data == 44) | (data == 46)
    count = np.maximum(np.diff(words.first), 1)
    text = np.repeat(np.arange(len(size)), np.diff(words.first))
    order = np.lexsort((words.hashes, text))
    new = np.ones(len(order), dtype=bool)
    new[1:] = (words.hashes[order][1:] != words.hashes[order][:-1]) | (text[order][1:] != text[order][:-1])
    distinct = np.bincount(text[order][new], minlength=len(size))
    follows = np.zeros(len(text), dtype=bool)
    follows[1:] = (words.hashes[1:] == words.hashes[:-1]) & (text[1:] == text[:-1])
    return np.column_stack([
        share(upper), share(digit), share(~(letter | digit | space | mark)), share(mark), share(space),
        distinct / count, np.bincount(text[follows], minlength=len(size)) / count,
        np.minimum(size / count / 20, 1), np.minimum(share(data == 10) * 20, 1), np.minimum(np.log2(size) / 20, 1)])


def features(texts: Texts) -> Features:
    """Features of each text; a text without words has only structure."""
    words = hash_words(texts, SPACED)
    rows = len(texts.bounds) - 1
    text = np.repeat(np.arange(rows), np.diff(words.first))
    keys = np.unique(text * WORD_BUCKETS + (words.hashes % np.uint64(WORD_BUCKETS)).astype(np.int64))
    counts = np.bincount(keys // WORD_BUCKETS, minlength=rows)
    stats = _structure(texts, words)
    steps = np.minimum((np.sqrt(np.clip(stats, 0, 1)) * STEPS).astype(np.int64), STEPS - 1)
    columns = WORD_BUCKETS + steps + STEPS * np.arange(stats.shape[1])
    row = np.concatenate([keys // WORD_BUCKETS, np.repeat(np.arange(rows), stats.shape[1])])
    column = np.concatenate([keys % WORD_BUCKETS, columns.ravel()])
    value = np.concatenate([1 / np.sqrt(np.maximum(counts, 1))[keys // WORD_BUCKETS],
                            np.full(columns.size, 1 / np.sqrt(stats.shape[1]))])
    order = np.argsort(row, kind="stable")
    return Features(column[order].astype(np.int32), value[order].astype(np.float32),
                    np.concatenate([[0], np.cumsum(np.bincount(row, minlength=rows))]))


N_FEATURES = WORD_BUCKETS + STEPS * 10


def scores(machine: Machine, x: Features) -> tuple[np.ndarray, np.ndarray]:
    """The raw score of each row, and the sums of its weighted factors."""
    weighted = machine.factors[x.columns] * x.values[:, None]
    sums = np.add.reduceat(weighted, x.first[:-1])
    squares = np.add.reduceat(weighted**2, x.first[:-1])
    linear = np.add.reduceat(machine.linear[x.columns] * x.values, x.first[:-1])
    return machine.bias[0] + linear + 0.5 * (sums**2 - squares).sum(axis=1), sums


def _rows(x: Features, chosen: np.ndarray) -> Features:
    sizes = np.diff(x.first)[chosen]
    first = np.concatenate([[0], np.cumsum(sizes)])
    at = np.arange(first[-1]) - np.repeat(first[:-1] - x.first[chosen], sizes)
    return Features(x.columns[at], x.values[at], first)


def fit(x: Features, good: np.ndarray, updates: int = 800, batch: int = 64, rate: float = 0.1,
        decay: float = 1e-4) -> Machine:
    """Fit by gradient descent on the log loss, with step sizes that shrink per
    weight (Adagrad). Without rows, every score is one half."""
    rng = np.random.default_rng(11)
    machine = Machine(np.zeros(1, np.float32), np.zeros(N_FEATURES, np.float32),
                      rng.normal(0, 0.05, (N_FEATURES, RANK)).astype(np.float32))
    seen = [np.full_like(part, 1e-4) for part in machine]
    for _ in range(-(-updates * batch // len(good)) if len(good) else 0):
        order = rng.permutation(len(good))
        for at in range(0, len(order), batch):
            chosen = order[at:at + batch]
            part = _rows(x, chosen)
            raw, sums = scores(machine, part)
            error = ((1 / (1 + np.exp(-np.clip(raw, -30, 30))) - good[chosen]) / len(chosen)).astype(np.float32)
            each = np.repeat(error, np.diff(part.first)) * part.values
            rows = np.repeat(np.arange(len(chosen)), np.diff(part.first))
            columns, where = np.unique(part.columns, return_inverse=True)
            linear = np.bincount(where, each, len(columns)) + decay * machine.linear[columns]
            pairs = each[:, None] * (sums[rows] - machine.factors[part.columns] * part.values[:, None])
            factors = np.stack([np.bincount(where, pairs[:, k], len(columns)) for k in range(RANK)], axis=1)
            factors += decay * machine.factors[columns]
            for weights, past, gradient, index in (
                    (machine.bias, seen[0], error.sum(keepdims=True), slice(None)),
                    (machine.linear, seen[1], linear, columns), (machine.factors, seen[2], factors, columns)):
                past[index] += gradient**2
                weights[index] -= rate * gradient / np.sqrt(past[index])
    return machine


def fit_on_labels(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> Machine:
    """Fit on up to ``max_rows`` labelled documents outside the held-out fold.

    A larger set of labels is thinned by a hash of the id. Labels other than 0
    and 1, and ids without a document, are left out.
    """
    chosen = (labels.where(F.col("quality").isin(0, 1) & ~held_out(F.col("doc_id")))
              .groupBy("doc_id").agg(F.min("quality").alias("quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows))
    picked = docs.select("doc_id", "text").join(F.broadcast(materialized(chosen)), "doc_id")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, texts in text_slices(batch["text"]):
                x = features(texts)
                count = len(x.first) - 1
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch["doc_id"].slice(row, count), "quality": batch["quality"].slice(row, count),
                    "columns": [x.columns[a:b].tobytes() for a, b in zip(x.first, x.first[1:])],
                    "values": [x.values[a:b].tobytes() for a, b in zip(x.first, x.first[1:])]})

    rows = picked.mapInArrow(lean(extract), "doc_id long, quality int, columns binary, values binary").toPandas()
    rows = rows.sort_values("doc_id", kind="stable")
    sizes = rows["columns"].map(len).to_numpy(np.int64) // 4
    x = Features(np.frombuffer(b"".join(rows["columns"]), np.int32), np.frombuffer(b"".join(rows["values"]), np.float32),
                 np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64))
    return fit(x, rows["quality"].to_numpy(np.float32))


def held_out(doc_id):
    """Whether a document is kept from training: one in ``FOLDS``, by its id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % FOLDS == 0, F.lit(False))


def score_documents(docs: DataFrame, machine: Machine, threshold: float = THRESHOLD) -> DataFrame:
    """Per document: its id, ``held_out``, ``score`` from 0 to 1 (higher is
    better) and ``predicted``, 1 where the score reaches ``threshold``.

    Whole texts are scored; a null text counts as empty and is scored by its
    structure alone. Rows are independent, so repeated ids simply repeat.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, texts in text_slices(batch["text"]):
                raw, _ = scores(machine, features(texts))
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch["doc_id"].slice(row, len(raw)),
                    "score": (1 / (1 + np.exp(-np.clip(raw, -30, 30)))).astype(np.float64)})

    scored = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(lean(score), "doc_id long, score double")
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= threshold).cast("int").alias("predicted"))


def drop_low_quality(docs: DataFrame, machine: Machine, threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` without those whose score is below ``threshold``."""

    def good(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw = [scores(machine, features(texts))[0] for _, texts in text_slices(batch["text"])]
            if raw:
                yield batch.filter(pa.array(1 / (1 + np.exp(-np.clip(np.concatenate(raw), -30, 30))) >= threshold))

    return docs.mapInArrow(lean(good), docs.schema)


def document_quality(spark, folder: str) -> DataFrame:
    """Fit on the labels of a folder of tables and score all its documents."""
    docs = read_table(spark, folder, "documents")
    return score_documents(docs, fit_on_labels(docs, read_table(spark, folder, "labels")))
