"""Remove passages that an earlier document has too, by sorting suffixes.

A byte is removed when it lies in a string of ``SPAN`` bytes that also starts in
a document with a smaller id. Sorting every suffix of a corpus at once would
take many times its size, so the work is cut in two ways:

- A cover sample keeps, for each string of ``SPAN`` bytes, the position of its
  smallest short substring. Equal strings have equal ones at the same place. A
  string whose sample occurs in no other document cannot repeat and is left out.
- The others are dealt into buckets by their sample, and suffixes are sorted one
  bucket at a time: by their first ``COVER`` bytes, and where these tie, by the
  ranks of positions that a difference cover selects. For any two positions, some
  distance below ``COVER`` leads to a selected position from both, so two long
  equal passages are compared by looking up two numbers.

Documents are read once and kept in the shared folder as blocks of bounded size;
only samples, candidate strings and removed spans move between machines. A sample
that very many documents have, such as a common phrase, does not fill one bucket:
its strings are dealt one by one, by all of their bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .files import located, new_folder, replacing
from .words import Texts, find_in, mix, powers, text_slices, whole_texts, within_texts

#: Bytes in a repeated string.
SPAN = 50
#: Bytes in the substrings that samples are chosen from.
GRAM = 24
#: Bytes compared before ranks are looked up, and positions below it whose
#: differences, modulo ``COVER``, take every value.
COVER, SELECTED = 16, (0, 1, 2, 5, 8)
#: Buckets per shuffle partition; one bucket is sorted at a time.
BUCKETS_PER_PARTITION = 24
#: A block ends once it has this many bytes of text.
BLOCK_BYTES = 4_000_000
#: A sample in more documents than this has its strings dealt one by one.
FREQUENT = 50_000
#: The lowest bits of a sample, which tell in how many documents of a block it is.
_COUNT = np.uint64(31)
NO_ID = -2**63

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)
_VALUES = np.random.default_rng(3).integers(1, 2**63, 256, dtype=np.uint64)
_DISTANCE = np.array([[next(d for d in range(COVER) if (i + d) % COVER in SELECTED and (j + d) % COVER in SELECTED)
                       for j in range(COVER)] for i in range(COVER)])


class Runs(NamedTuple):
    """Neighbouring strings with the same sample: where the first one starts, how
    many there are, their text, the sample's hash and a digest of them all."""

    start: np.ndarray
    count: np.ndarray
    text: np.ndarray
    key: np.ndarray
    digest: np.ndarray


def sampled_runs(texts: Texts) -> Runs:
    """All strings of ``SPAN`` bytes within texts, in runs with the same sample."""
    data, size = texts.data, len(texts.data)
    start, text = within_texts(texts.bounds, SPAN)
    if not len(start):
        none = np.empty(0, dtype=np.int64)
        return Runs(none, none, none, none.view(np.uint64), none.view(np.uint64))
    sums = np.zeros(size + 1, dtype=np.uint64)
    np.cumsum(_VALUES[data] * powers(_BASE, size), out=sums[1:])
    back = powers(_BASE_INVERSE, size + 1)
    grams = mix((sums[GRAM:] - sums[:-GRAM]) * back[:size + 1 - GRAM])
    low = np.uint64(2**32 - 1)
    least = (grams & ~low) | np.arange(len(grams), dtype=np.uint64)  # the first of equal ones is the smallest
    width, wanted = 1, SPAN - GRAM + 1
    while 2 * width <= wanted:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    least = np.minimum(least[:size - SPAN + 1], least[wanted - width:][:size - SPAN + 1])
    sample = (least[start] & low).astype(np.int64)
    new = np.ones(len(start), dtype=bool)
    new[1:] = (sample[1:] != sample[:-1]) | (text[1:] != text[:-1])
    first = np.flatnonzero(new)
    count = np.diff(np.append(first, len(start)))
    start, text, sample = start[first], text[first], sample[first]
    whole = (sums[start + count + SPAN - 1] - sums[start]) * back[start]
    place = ((sample - start) * 64 + count).astype(np.uint64)
    return Runs(start, count, text, grams[sample], mix(whole ^ mix(place)))


def string_digests(data: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Hash the strings of ``SPAN`` bytes at ``start`` by all of their bytes."""
    out = np.zeros(len(start), dtype=np.uint64)
    for k in range(SPAN):
        out = out * np.uint64(_BASE) + _VALUES[data[start + k]]
    return mix(out)


def sort_suffixes(data: np.ndarray, start: np.ndarray) -> np.ndarray:
    """``start`` in an order that puts suffixes with the same first ``SPAN`` bytes
    next to each other."""
    size = len(data)
    word = np.concatenate([data, np.zeros(SPAN + 3 * COVER, np.uint8)]).astype(np.uint64)
    for width in (1, 2, 4):
        word = (word[:-width] << np.uint64(8 * width)) | word[width:]
    chosen = np.flatnonzero(np.isin(np.arange(COVER), SELECTED))
    sample = (np.arange(0, size + COVER, COVER)[:, None] + chosen).ravel()
    rank = np.zeros(size + 6 * COVER, dtype=np.int64)

    def ranked(*keys: np.ndarray) -> None:
        order = np.lexsort(keys[::-1])
        differs = np.zeros(len(order), dtype=bool)
        for key in keys:
            differs[1:] |= key[order][1:] != key[order][:-1]
        rank[sample[order]] = np.cumsum(differs) + 1

    ranked(word[sample], word[sample + 8])
    for depth in (COVER, 2 * COVER):  # ranks by 16, 32 and then 64 bytes
        ranked(rank[sample] << 32 | rank[sample + depth])

    first, second = word[start], word[start + 8]
    order = np.lexsort((second, first))
    out, first, second = start[order], first[order], second[order]
    new = np.ones(len(out), dtype=bool)
    new[1:] = (first[1:] != first[:-1]) | (second[1:] != second[:-1])
    group = np.flatnonzero(new)[np.cumsum(new) - 1]
    open_ = np.flatnonzero(~(new & np.append(new[1:], True)))
    while len(open_):  # each tied group is split by its first suffix
        at, pivot = out[open_], out[group[open_]]
        distance = _DISTANCE[at % COVER, pivot % COVER]
        side = np.sign(rank[at + distance] - rank[pivot + distance])
        order = np.lexsort((side, group[open_]))
        out[open_], side, owner = at[order], side[order], group[open_]
        new = np.ones(len(open_), dtype=bool)
        new[1:] = (side[1:] != side[:-1]) | (owner[1:] != owner[:-1])
        group[open_] = open_[np.flatnonzero(new)][np.cumsum(new) - 1]
        open_ = open_[(side != 0) & ~(new & np.append(new[1:], True))]
    return out


def earlier_strings(data: np.ndarray, start: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """Which of the strings at ``start`` (ascending) also start in a smaller document."""
    order = sort_suffixes(data, start)
    same = np.ones(len(order), dtype=bool)
    word = data.astype(np.uint64)
    for width in (1, 2, 4):
        word = (word[:-width] << np.uint64(8 * width)) | word[width:]
    for step in (*range(0, SPAN - 8, 8), SPAN - 8):
        part = word[order + step]
        same[1:] &= part[1:] == part[:-1]
    same[0] = False
    row = np.empty(len(data), dtype=np.int64)
    row[start] = np.arange(len(start))
    row = row[order]
    least = np.minimum.reduceat(doc[row], np.flatnonzero(~same))[np.cumsum(~same) - 1]
    out = np.empty(len(start), dtype=bool)
    out[row] = doc[row] > least
    return out


def ragged(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its size, one after the other."""
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


def joined(column: pa.ChunkedArray, dtype=np.int64) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype=dtype)


def by_bucket(key: np.ndarray, buckets: int) -> Iterator[tuple[int, np.ndarray]]:
    """The rows of each bucket."""
    bucket = (key >> np.uint64(8)) % np.uint64(buckets)
    order = np.argsort(bucket, kind="stable")
    edges = np.searchsorted(bucket[order], np.arange(buckets + 1, dtype=np.uint64))
    return ((k, order[edges[k]:edges[k + 1]]) for k in range(buckets))


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Per document: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (removed
    runs) and ``kept``, the remaining bytes of the text in UTF-8.

    Strings are judged on the given texts, whatever else is removed, and never
    cross documents. Null texts count as empty, a null id as the smallest, and
    rows that repeat an id as one document's parts, which do not remove each
    other. ``docs`` should be a stored table: a task that is repeated has to see
    the same rows.
    """
    spark = docs.sparkSession
    folder = new_folder(spark, "repeats")
    buckets = BUCKETS_PER_PARTITION * int(spark.conf.get("spark.sql.shuffle.partitions"))

    def read_block(block: int) -> pa.Table:
        filesystem, path = located(f"{folder}/{block}.parquet")
        return pq.read_table(path, filesystem=filesystem).combine_chunks()

    def runs_of(column: pa.Array) -> Iterator[tuple[int, int, Runs]]:
        done = 0
        for row, texts in text_slices(column):
            yield row, done, sampled_runs(texts)
            done += len(texts.data)

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Store blocks and send the samples of their strings to their buckets. The
        lowest bits hold the power of two reached by the block's documents with it."""
        number, parts, size = TaskContext.get().partitionId() << 32, [], 0

        def stored() -> pa.RecordBatch:
            with replacing(f"{folder}/{number}.parquet") as file:
                pq.write_table(pa.Table.from_batches(parts), file, compression="zstd", use_dictionary=False)
            keys = [np.empty(0, np.uint64)]
            for _, _, runs in (found for part in parts for found in runs_of(part["text"])):
                order = np.lexsort((runs.text, runs.key))
                key, text = runs.key[order], runs.text[order]
                new = np.ones(len(key), dtype=bool)
                new[1:] = (key[1:] != key[:-1]) | (text[1:] != text[:-1])
                keys.append(key[new] & ~_COUNT)
            key, count = np.unique(np.concatenate(keys), return_counts=True)
            key |= np.log2(count).astype(np.uint64)
            sent = [(bucket, key[rows].tobytes()) for bucket, rows in by_bucket(key, buckets) if len(rows)] or [(0, b"")]
            return pa.RecordBatch.from_pydict({
                "bucket": [bucket for bucket, _ in sent], "block": np.full(len(sent), number), "keys": pa.array([own for _, own in sent], pa.binary())})

        for batch in batches:
            for row, texts in text_slices(batch["text"]):
                parts.append(batch.slice(row, len(texts.bounds) - 1))
                size += len(texts.data)
                if size >= BLOCK_BYTES:
                    yield stored()
                    number, parts, size = number + 1, [], 0
        if parts:
            yield stored()

    def shared_samples(table: pa.Table) -> pa.Table:
        """Tell each block which of its samples occur in two documents, with the lowest
        bit set if in very many."""
        key = np.sort(joined(table["keys"], np.uint64))
        begins = np.flatnonzero(np.append(True, key[1:] & ~_COUNT != key[:-1] & ~_COUNT)) if len(key) else np.empty(0, np.int64)
        counts = np.add.reduceat(np.uint64(1) << (key & _COUNT), begins) if len(key) else key
        every = key[begins] & ~_COUNT
        shared, frequent = every[counts > 1], every[counts > FREQUENT]
        found = []
        for keys in table["keys"].to_pylist():
            own = np.frombuffer(keys, dtype=np.uint64) & ~_COUNT
            own = own[find_in(shared, own)]
            found.append((own | find_in(frequent, own)).tobytes())
        return pa.table({"block": table["block"], "keys": pa.array(found, pa.binary())})

    def candidates(table: pa.Table) -> pa.Table:
        """Send a block's strings with shared samples to their buckets. Of runs that
        several of its documents have, only the smallest document's go; for the
        others it is certain that they repeat. Runs that one document repeats go
        once, and ``sources`` names the run whose result the others take over."""
        block, shared = table["block"][0].as_py(), np.sort(joined(table["keys"], np.uint64))
        stored = read_block(block)
        ids = stored["doc_id"].combine_chunks().fill_null(NO_ID).to_numpy()
        parts = []
        for row, done, runs in runs_of(stored["text"]):
            key = runs.key & ~_COUNT
            used, often = find_in(shared, key), find_in(shared, key | np.uint64(1))
            parts.append((runs.start[used] + done, runs.count[used], ids[runs.text[used] + row], runs.key[used], runs.digest[used]))
            if often.any():
                start, own = ragged(runs.start[often], runs.count[often]) + done, np.repeat(runs.text[often], runs.count[often])
                digest = string_digests(whole_texts(stored["text"]).data, start)
                parts.append((start, np.ones_like(start), ids[own + row], digest, digest))
        start, count, doc, key, digest = map(np.concatenate, zip(*parts))
        _, first, same = np.unique(digest, return_index=True, return_inverse=True)
        source, certain = first[same], doc > doc[first][same]
        copies = ~certain & (source != np.arange(len(source)))
        data = whole_texts(stored["text"]).data
        rows = [(-1, block, b"", start[certain].tobytes(), count[certain].tobytes(), b"", b""),
                (-1, block, b"", start[copies].tobytes(), count[copies].tobytes(), b"", start[source[copies]].tobytes())]
        own = np.flatnonzero(~certain & ~copies)
        for bucket, chosen in by_bucket(key[own], buckets):
            if len(chosen):
                chosen = own[chosen]
                text = data[ragged(start[chosen], count[chosen] + SPAN - 1)]
                rows.append((bucket, block, doc[chosen].tobytes(), start[chosen].tobytes(), count[chosen].tobytes(), text.tobytes(), b""))
        names = ("bucket", "block", "docs", "starts", "counts", "text", "sources")
        return pa.table({name: pa.array(column) for name, column in zip(names, zip(*rows))})

    def removed_strings(table: pa.Table) -> pa.Table:
        """Find the strings to remove in one bucket. A run that a smaller document
        has as a whole repeats for certain; the suffixes of the others are sorted."""
        if table["bucket"][0].as_py() < 0:
            return table.select(["block", "starts", "counts", "sources"])
        doc, count, start = joined(table["docs"]), joined(table["counts"]), joined(table["starts"])
        data, sizes = joined(table["text"], np.uint8), count + SPAN - 1
        begin = np.cumsum(sizes) - sizes
        sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(_VALUES[data] * powers(_BASE, len(data)), out=sums[1:])
        digest = mix((sums[begin + sizes] - sums[begin]) * powers(_BASE_INVERSE, len(data) + 1)[begin])
        order = np.lexsort((doc, digest))
        new = np.ones(len(order), dtype=bool)
        new[1:] = digest[order][1:] != digest[order][:-1]
        least = np.empty_like(doc)
        least[order] = doc[order][new][np.cumsum(new) - 1]
        open_ = doc == least
        del sums, order
        data, size, number = data[ragged(begin[open_], sizes[open_])], sizes[open_], count[open_]
        repeats = np.ones(count.sum(), dtype=bool)
        repeats[np.repeat(open_, count)] = earlier_strings(
            data, ragged(np.cumsum(size) - size, number), np.repeat(doc[open_], number))
        block = np.repeat(np.repeat(table["block"].to_numpy(), [len(x) // 8 for x in table["starts"].to_pylist()]), count)
        place, block = ragged(start, count)[repeats], block[repeats]
        new = np.ones(len(place), dtype=bool)
        new[1:] = (place[1:] != place[:-1] + 1) | (block[1:] != block[:-1])
        first = np.flatnonzero(new)
        length = np.diff(np.append(first, len(place)))
        begin, owner = place[first], block[first]
        blocks = np.unique(owner)
        return pa.table({"block": blocks, "starts": pa.array([begin[owner == k].tobytes() for k in blocks], pa.binary()),
                         "counts": pa.array([length[owner == k].tobytes() for k in blocks], pa.binary()),
                         "sources": pa.array([b""] * len(blocks), pa.binary())})

    def clean(table: pa.Table) -> pa.Table:
        """Cut the removed strings out of a block's documents."""
        stored = read_block(table["block"][0].as_py())
        data, bounds = whole_texts(stored["text"])
        sizes = np.diff(bounds)
        repeats = np.zeros(len(data) + 1, dtype=bool)  # strings, by where they start
        for with_source in (False, True):
            part = table.filter(pc.not_equal(table["sources"], b"") if with_source else pc.equal(table["sources"], b""))
            count = joined(part["counts"])
            place = ragged(joined(part["starts"]), count)
            repeats[place] |= repeats[ragged(joined(part["sources"]), count)] if with_source else True
        change = np.diff(repeats.astype(np.int8), prepend=0)
        ends = np.flatnonzero(change < 0)
        reach = np.zeros(len(data) + 1, dtype=np.int8)
        reach[np.flatnonzero(change > 0)] += 1
        reach[ends + SPAN - 1] -= 1
        gone = np.cumsum(reach[:-1], dtype=np.int8) > 0
        begins = gone.copy()
        begins[1:] &= ~gone[:-1]
        edges = bounds[:-1][sizes > 0]
        begins[edges] = gone[edges]
        removed, spans = (np.searchsorted(np.flatnonzero(flags), bounds) for flags in (gone, begins))
        kept, edge = data[~gone].tobytes(), bounds - removed
        return pa.table({"doc_id": stored["doc_id"], "n_bytes": sizes, "n_removed": np.diff(removed), "n_spans": np.diff(spans),
                         "kept": pa.array([kept[a:b] for a, b in zip(edge, edge[1:])], pa.binary())})

    ordered = docs.select(F.col("doc_id").cast("long"), "text").sortWithinPartitions("doc_id")
    samples = ordered.mapInArrow(sample, "bucket long, block long, keys binary")
    shared = samples.groupBy("bucket").applyInArrow(shared_samples, "block long, keys binary")
    strings = shared.groupBy("block").applyInArrow(
        candidates, "bucket long, block long, docs binary, starts binary, counts binary, text binary, sources binary")
    spread = F.when(F.col("bucket") < 0, -1 - F.col("block")).otherwise(F.col("bucket")).alias("bucket")
    removed = strings.select(spread, "block", "docs", "starts", "counts", "text", "sources").groupBy("bucket").applyInArrow(
        removed_strings, "block long, starts binary, counts binary, sources binary")
    return removed.groupBy("block").applyInArrow(
        clean, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def documents_without_repeats(spark, folder: str) -> DataFrame:
    """Remove repeated passages from all documents of a folder of tables; what is
    left of each text is given by its digest."""
    found = remove_repeats(read_table(spark, folder, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
