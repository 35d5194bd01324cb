"""The best documents for every item of a query set, by the words they share.

Scores follow BM25 in whole numbers, so they are the same on any machine and in
any order of addition. The search is pipelined by term: hashing gives every term
one of ``OWNERS`` owners, and the postings of each owner form a stage of their
own. A bundle holds the terms of an item with the scores of the documents found
so far (its accumulators). It passes through one owner after the other, which
adds the contributions of its own terms.

Documents are cut into blocks, and bundles visit the owners separately for each
block, so the work spreads over blocks however common a term is. Between stages
a document leaves the bundle only if even the greatest possible rest of its score
cannot bring it among the block's best; results are exact.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..operators.joins import checked_small_side, materialized
from ..sources.tables import read_table
from .words import ALPHANUMERIC, find_in, hash_words, text_slices

#: Stages that a bundle passes through.
OWNERS = 3
#: A block ends once it has this many postings or documents.
BLOCK_POSTINGS, BLOCK_DOCS = 1_000_000, 20_000
#: Items in the same group meet a block through one key. Up to so many are broadcast.
GROUP_ITEMS, BROADCAST_ITEMS = 64, 10_000
NO_ID = -2**63

BLOCK_SQL = ("block long, owner int, n_docs long, n_terms long, ids binary, sizes binary, terms binary, counts binary, docs binary, "
             "times binary")
BUNDLE_SQL = "block long, item string, terms array<long>, weights array<long>, tops array<long>, docs binary, scores binary"


def owner_of(terms: np.ndarray) -> np.ndarray:
    return ((terms >> np.uint64(32)) * np.uint64(OWNERS) >> np.uint64(32)).astype(np.int64)


def item_terms(items: DataFrame) -> DataFrame:
    """The distinct terms of each item: ``item`` and ``term``, a hash."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, texts in text_slices(batch["text"]):
                words = hash_words(texts, ALPHANUMERIC)
                owner = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first)) + row
                yield pa.RecordBatch.from_pydict({"item": batch["item"].take(pa.array(owner)), "term": words.hashes.view(np.int64)})

    return items.mapInArrow(run, "item string, term long").distinct()


@functools.lru_cache(maxsize=1)
def read_terms(files: tuple[str, ...]) -> np.ndarray:
    """The terms that any item has, sorted."""
    parts = [np.empty(0, np.uint64)]
    for path in files:
        filesystem, name = pyarrow.fs.FileSystem.from_uri(path)
        parts.append(pq.read_table(name, filesystem=filesystem)["term"].to_numpy().view(np.uint64))
    return np.sort(np.concatenate(parts))


def index_blocks(docs: DataFrame, files: tuple[str, ...]) -> DataFrame:
    """Postings of the items' terms, one row per block of documents and owner: the
    documents' ids and sizes, and for each term the documents that have it and how
    often. ``n_docs`` and ``n_terms`` count the documents with terms and all their terms."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted, number = read_terms(files), TaskContext.get().partitionId() << 32
        ids, sizes, codes, times = [], [], [], []

        def block() -> pa.RecordBatch:
            code, count = np.concatenate(codes), np.concatenate(times).astype(np.int32)
            order = np.argsort(code, kind="stable")  # by term, then by document
            place, doc, count = code[order] >> 32, (code[order] & 0xFFFFFFFF).astype(np.int32), count[order]
            size = np.concatenate(sizes)
            edges = np.searchsorted(owner_of(wanted[place]), np.arange(OWNERS + 1))
            rows = []
            for owner, (a, b) in enumerate(zip(edges, edges[1:])):
                found, counts = np.unique(place[a:b], return_counts=True)
                rows.append((number, owner, np.count_nonzero(size), size.sum(), np.concatenate(ids).tobytes(), size.tobytes(),
                             wanted[found].tobytes(), counts.tobytes(), doc[a:b].tobytes(), count[a:b].tobytes()))
            return pa.RecordBatch.from_pydict(dict(zip((part.split()[0] for part in BLOCK_SQL.split(", ")), map(list, zip(*rows))))).cast(
                pa.schema([("block", pa.int64()), ("owner", pa.int32()), ("n_docs", pa.int64()), ("n_terms", pa.int64()),
                           *((name, pa.binary()) for name in ("ids", "sizes", "terms", "counts", "docs", "times"))]))

        for batch in batches:
            keys = batch["doc_id"].fill_null(NO_ID).to_numpy()
            for row, texts in text_slices(batch["text"]):
                words = hash_words(texts, ALPHANUMERIC)
                size = np.diff(words.first)
                doc = np.repeat(np.arange(len(size)), size) + sum(map(len, ids))
                known = find_in(wanted, words.hashes)
                code, count = np.unique(np.searchsorted(wanted, words.hashes[known]) << 32 | doc[known], return_counts=True)
                for part, value in zip((ids, sizes, codes, times), (keys[row:row + len(size)], size, code, count)):
                    part.append(value)
                if sum(map(len, codes)) >= BLOCK_POSTINGS or sum(map(len, ids)) >= BLOCK_DOCS:
                    yield block()
                    ids, sizes, codes, times = [], [], [], []
                    number += 1
        if ids:
            yield block()

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, BLOCK_SQL)


def contributions(block: dict, n_docs: int, n_terms: int) -> np.ndarray:
    """What each posting of a block adds to a score, before the term's weight."""
    size, times = np.frombuffer(block["sizes"], np.int64), np.frombuffer(block["times"], np.int32).astype(np.int64)
    length = 10 + 90 * size * n_docs // max(n_terms, 1)
    return 1_000_000_000 * times // (1000 * times + 8 * length[np.frombuffer(block["docs"], np.int32)])


def term_facts(blocks: DataFrame, n_docs: int, n_terms: int) -> DataFrame:
    """Per ``term``: its ``weight``, and ``top``, the most that it contributes anywhere."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (row for batch in batches for at in range(len(batch)) for row in batch.slice(at, 1).to_pylist()):
            counts = np.frombuffer(block["counts"], np.int64)
            if len(counts):
                top = np.maximum.reduceat(contributions(block, n_docs, n_terms), np.cumsum(counts) - counts)
                yield pa.RecordBatch.from_pydict({"term": np.frombuffer(block["terms"], np.int64), "documents": counts, "top": top})

    found = blocks.mapInArrow(run, "term long, documents long, top long").groupBy("term").agg(
        F.sum("documents").alias("documents"), F.max("top").alias("top"))
    share = F.lit(2.0 * n_docs + 2) / (2.0 * F.col("documents") + 1)
    return found.select("term", F.floor(1000 * F.log(share)).cast("long").alias("weight"), "top")


def visit_owner(owner: int, n_docs: int, n_terms: int, best: int):
    """The function that adds one owner's contributions to the bundles of a block."""
    last = owner == OWNERS - 1

    def run(bundles: pa.Table, postings: pa.Table) -> pa.Table:
        out = []
        if len(bundles):
            block = postings.to_pylist()[0]
            ids, docs = np.frombuffer(block["ids"], np.int64), np.frombuffer(block["docs"], np.int32)
            terms, counts = np.frombuffer(block["terms"], np.uint64), np.frombuffer(block["counts"], np.int64)
            begins, adds = np.cumsum(counts) - counts, contributions(block, n_docs, n_terms)
        for bundle in (row for at in range(len(bundles)) for row in bundles.slice(at, 1).to_pylist()):
            own, weights = np.array(bundle["terms"], np.int64).view(np.uint64), np.array(bundle["weights"], np.int64)
            score = np.zeros(len(ids), np.int64)
            score[np.frombuffer(bundle["docs"], np.int32)] = np.frombuffer(bundle["scores"], np.int64)
            here = find_in(terms, own)
            for k, weight in zip(np.searchsorted(terms, own[here]), weights[here]):
                part = slice(begins[k], begins[k] + counts[k])  # a term has each document once
                score[docs[part]] += weight * adds[part]
            rest = (weights * np.array(bundle["tops"], np.int64))[owner_of(own) > owner].sum()
            found = np.flatnonzero(score)
            if len(found) > best:
                found = found[score[found] + rest >= np.partition(score[found], -best)[-best]]
            if last:
                found = found[np.lexsort((ids[found], -score[found]))][:best]
                out += zip([bundle["item"]] * len(found), ids[found].tolist(), score[found].tolist())
            else:
                out.append((*(bundle[name] for name in ("block", "item", "terms", "weights", "tops")),
                            found.astype(np.int32).tobytes(), score[found].tobytes()))
        longs = pa.list_(pa.int64())
        schema = (pa.schema({"item": pa.string(), "doc_id": pa.int64(), "score": pa.int64()}) if last else
                  pa.schema({"block": pa.int64(), "item": pa.string(), "terms": longs, "weights": longs, "tops": longs,
                             "docs": pa.binary(), "scores": pa.binary()}))
        return pa.table([pa.array(column, field.type) for column, field in zip(list(zip(*out)) or [[]] * len(schema), schema)], schema=schema)

    return run


def search(docs: DataFrame, items: DataFrame, best: int = 10) -> DataFrame:
    """The ``best`` documents of each item: ``item``, ``rank`` from 1, ``doc_id`` and
    ``score``; fewer where fewer share a term with it.

    Terms are runs of ASCII letters, digits and non-ASCII characters, without regard
    to the case of A-Z; an item counts each of its terms once. Equal scores are
    ranked by id, a null id first. Null and empty texts have no terms. Rows of
    ``items`` that repeat an id are one item; repeated documents each have a rank.
    """
    terms = materialized(item_terms(items))
    files = tuple(sorted(materialized(terms.select("term").distinct()).inputFiles()))
    blocks = materialized(index_blocks(docs, files))
    n_docs, n_terms = (value or 0 for value in blocks.where("owner = 0").agg(F.sum("n_docs"), F.sum("n_terms")).first())
    known = terms.join(term_facts(blocks, n_docs, n_terms), "term").groupBy("item").agg(F.collect_list(F.struct("term", "weight", "top")).alias("t"))
    known = materialized(known.select("item", F.col("t.term").alias("terms"), F.col("t.weight").alias("weights"), F.col("t.top").alias("tops")))
    groups = -(-known.count() // GROUP_ITEMS) or 1
    known = checked_small_side(known.withColumn("group", F.pmod(F.xxhash64("item"), F.lit(groups))), BROADCAST_ITEMS)
    none = F.lit(b"")
    bundles = (blocks.where("owner = 0").select("block", F.explode(F.expr(f"sequence(0L, {groups - 1}L)")).alias("group"))
               .join(known, "group").select("block", "item", "terms", "weights", "tops", none.alias("docs"), none.alias("scores")))
    for owner in range(OWNERS):
        postings = blocks.where(F.col("owner") == owner).withColumnRenamed("block", "at")
        schema = BUNDLE_SQL if owner < OWNERS - 1 else "item string, doc_id long, score long"
        bundles = bundles.groupBy("block").cogroup(postings.groupBy("at")).applyInArrow(visit_owner(owner, n_docs, n_terms, best), schema)
    rank = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "doc_id"))
    doc_id = F.when(F.col("doc_id") != NO_ID, F.col("doc_id")).alias("doc_id")
    return bundles.withColumn("rank", rank).where(F.col("rank") <= best).select("item", "rank", doc_id, "score")


def benchmark_matches(spark, folder: str) -> DataFrame:
    """The ten best documents for every benchmark item of a folder of tables."""
    items = read_table(spark, folder, "benchmark").select(F.col("item_id").cast("string").alias("item"), "text")
    return search(read_table(spark, folder, "documents"), items).select(F.col("item").cast("long").alias("item_id"), "rank", "doc_id", "score")
