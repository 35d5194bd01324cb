"""Find benchmark passages in training documents by winnowing.

A benchmark window is ``WINDOW`` consecutive words of an item. Its fingerprint
is the smallest hash among the shorter runs of words inside it, and the windows
of a document are fingerprinted the same way. Neighbouring windows mostly share
their fingerprint, so a document has few to look up, and yet every window it
shares with an item has the item's fingerprint: no shared span of a window's
length is missed. Each fingerprint hit is then extended to the windows around
it, which must agree as a whole.

A benchmark of ordinary size is one block of windows that every task reads. A larger
one is first joined with the fingerprints that the documents have, which leaves
the windows that can occur in them at all; if these still fill several blocks,
a task reads one after the other for many texts at a time.
"""

from __future__ import annotations

import functools
import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.joins import materialized
from ..sources.tables import read_table
from .files import lean
from .words import ALPHANUMERIC, Texts, find_in, hash_words, shingle_hashes, text_slices, within_texts

#: Words in a window. An item of fewer words is one window.
WINDOW = 13
#: Words in the runs that fingerprints are chosen from.
GRAM = 8
#: A document is contaminated when at least one word in this many is hit.
WORDS_PER_HIT = 20
#: Benchmark windows in one block of the index (24 bytes each, plus item ids).
BLOCK_ROWS = 500_000
#: Slices of text that are compared with a block before the next one is read.
SLICES_PER_BLOCK = 16


def fingerprints(hashes: np.ndarray, window: int) -> np.ndarray:
    """The smallest hash of a run of words within each window of ``window`` words."""
    gram = min(GRAM, window)
    grams = shingle_hashes(hashes, gram)
    count = len(hashes) - window + 1
    if count <= 0:
        return np.empty(0, dtype=np.uint64)
    return functools.reduce(np.minimum, (grams[k:k + count] for k in range(window - gram + 1)))


def document_fingerprints(docs: DataFrame, sizes: list[int]) -> DataFrame:
    """The distinct fingerprints of all windows of these sizes in documents."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, texts in text_slices(batch["text"]):
                words = hash_words(texts, ALPHANUMERIC)
                for size in sizes:
                    found = np.unique(fingerprints(words.hashes, size))
                    yield pa.RecordBatch.from_pydict({"size": np.full(len(found), size, np.int32), "fingerprint": found.view(np.int64)})

    return docs.select("text").mapInArrow(lean(run), "size int, fingerprint long").distinct()


def index_benchmark(docs: DataFrame, benchmark: DataFrame, id_col: str = "item_id", text_col: str = "text") -> list[str]:
    """Store the windows of all items that may occur in ``docs`` in blocks and return
    the blocks' files."""

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, texts in text_slices(batch["text"]):
                words = hash_words(texts, ALPHANUMERIC)
                counts = np.diff(words.first)
                for size in np.unique(np.minimum(counts[counts > 0], WINDOW)):
                    at, text = within_texts(words.first, size)
                    used = (counts[text] == size) | (size == WINDOW)
                    at, text = at[used], text[used]
                    yield pa.RecordBatch.from_pydict({
                        "size": np.full(len(at), size, np.int32),
                        "fingerprint": fingerprints(words.hashes, size)[at].view(np.int64),
                        "window": shingle_hashes(words.hashes, size)[at].view(np.int64),
                        "item": batch["item"].take(pa.array(text + row))})

    items = benchmark.select(F.col(id_col).cast("string").alias("item"), F.col(text_col).alias("text"))
    index = items.mapInArrow(lean(windows), "size int, fingerprint long, window long, item string").distinct()
    index = materialized(index)
    rows = index.count()
    if rows > BLOCK_ROWS:
        sizes = [row["size"] for row in index.select("size").distinct().collect()]  # at most WINDOW
        index = materialized(index.join(document_fingerprints(docs, sizes), ["size", "fingerprint"], "left_semi"))
        rows = index.count()
    return sorted(materialized(index.repartition(max(1, -(-rows // BLOCK_ROWS)))).inputFiles())


@functools.lru_cache(maxsize=1)
def read_block(path: str) -> dict[int, tuple[np.ndarray, np.ndarray, pa.Array]]:
    """One block by window size: its distinct fingerprints, and its windows in
    order with the item of each."""
    filesystem, name = pyarrow.fs.FileSystem.from_uri(path)
    table = pq.read_table(name, filesystem=filesystem)
    sizes = table["size"].to_numpy()
    block = {}
    for size in np.unique(sizes):
        part = table.filter(pa.array(sizes == size)).combine_chunks()
        window = part["window"].to_numpy().view(np.uint64)
        order = np.argsort(window, kind="stable")
        block[int(size)] = (np.unique(part["fingerprint"].to_numpy().view(np.uint64)), window[order],
                            part["item"].take(pa.array(order)))
    return block


class Search:
    """The words of some texts, and what was found of the benchmark in them so far."""

    def __init__(self, texts: Texts):
        self.words = hash_words(texts, ALPHANUMERIC)
        self.covered = np.zeros(len(self.words.hashes) + 1, dtype=np.int64)
        self.items: dict[int, set[str]] = {}

    def compare(self, block: dict[int, tuple[np.ndarray, np.ndarray, pa.Array]]) -> None:
        words = self.words
        for size, (prints, windows, items) in block.items():
            own = fingerprints(words.hashes, size)
            if not len(own):
                continue
            changes = np.flatnonzero(np.concatenate([[True], own[1:] != own[:-1]]))
            hit = np.repeat(find_in(prints, own[changes]), np.diff(np.append(changes, len(own))))
            at = np.flatnonzero(hit)
            text = np.searchsorted(words.first, at, side="right") - 1
            inside = at + size <= words.first[text + 1]
            at, text = at[inside], text[inside]
            full = shingle_hashes(words.hashes, size)[at]
            same = find_in(windows, full)
            at, text, full = at[same], text[same], full[same]
            np.add.at(self.covered, at, 1)
            np.add.at(self.covered, at + size, -1)
            low, high = np.searchsorted(windows, full), np.searchsorted(windows, full, side="right")
            for number, a, b in set(zip(text.tolist(), low.tolist(), high.tolist())):
                self.items.setdefault(number, set()).update(items.slice(a, b - a).to_pylist())

    def counts(self) -> tuple[np.ndarray, np.ndarray]:
        """Per text its words, and how many of them are inside a benchmark window."""
        first = self.words.first
        hits = np.concatenate([[0], np.cumsum(np.cumsum(self.covered)[:-1] > 0)])
        return np.diff(first).astype(np.int64), (hits[first[1:]] - hits[first[:-1]]).astype(np.int64)


def searched(batches: Iterator[pa.RecordBatch], files: list[str]) -> Iterator[tuple[pa.RecordBatch, Search]]:
    """Slices of the batches with what is found in their texts."""
    slices = ((batch.slice(row, len(texts.bounds) - 1), texts) for batch in batches for row, texts in text_slices(batch["text"]))
    while some := list(itertools.islice(slices, SLICES_PER_BLOCK if len(files) > 1 else 1)):
        searches = [Search(texts) for _, texts in some]
        for path in files:
            for search in searches:
                search.compare(read_block(path))
        yield from ((part, search) for (part, _), search in zip(some, searches))


def is_contaminated(n_words, n_hit, words_per_hit: int):
    """The verdict on documents, from columns or arrays."""
    return (n_hit > 0) & (n_hit * words_per_hit >= n_words)


def find_contamination(docs: DataFrame, benchmark: DataFrame, words_per_hit: int = WORDS_PER_HIT) -> DataFrame:
    """Per document: its id, ``n_words``, ``n_hit`` (words inside a benchmark
    window), ``items`` (sorted ids of the items with windows in it) and
    ``contaminated``.

    Words are runs of ASCII letters, digits and non-ASCII characters, without
    regard to the case of A-Z. Null or empty texts have no words and are clean;
    null or empty items match nothing, and items without an id count by their
    words but are not listed. Repeated rows are each judged alike.
    """
    files = index_benchmark(docs, benchmark)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, search in searched(batches, files):
            n_words, n_hit = search.counts()
            yield pa.RecordBatch.from_pydict({
                "doc_id": part["doc_id"], "n_words": n_words, "n_hit": n_hit,
                "items": pa.array([sorted(search.items.get(i, set()) - {None}) for i in range(len(n_words))], pa.list_(pa.string()))})

    found = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        lean(scan), "doc_id long, n_words long, n_hit long, items array<string>")
    return found.withColumn("contaminated", is_contaminated(F.col("n_words"), F.col("n_hit"), words_per_hit))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, words_per_hit: int = WORDS_PER_HIT) -> DataFrame:
    """``docs`` without the contaminated ones. Each row is judged by its own
    text, so ids may be missing or repeated."""
    files = index_benchmark(docs, benchmark)

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, search in searched(batches, files):
            yield part.filter(pa.array(~is_contaminated(*search.counts(), words_per_hit)))

    return docs.mapInArrow(lean(clean), docs.schema)


def document_contamination(spark, folder: str) -> DataFrame:
    """Benchmark passages in all documents of a folder of tables, with the item
    ids as a count and a digest."""
    found = find_contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), "contaminated")
