"""Near-duplicate documents by fast similarity sketches.

Every text is the set of its word shingles. A sketch has a fixed number of
coordinates. In each round, a hash drops every shingle into one coordinate, which
keeps the smallest value of the earliest round that reached it; rounds end once
all coordinates are filled, and the last rounds fill one given coordinate each,
so none stays empty. Two sketches agree in a share of coordinates that is
closely concentrated around the similarity of the sets.

The work runs on one row per distinct set, which goes by a digest of its own, so
documents may lack an id or share one:

1. documents that agree in a band of coordinates share a bucket, and sketches
   within a bucket are compared in full; links between them form clusters;
2. the whole shingle sets of each cluster meet, and only documents whose sets
   are similar enough are linked;
3. groups are the connected components of these links.

Buckets and clusters emit a forest of links, never all pairs, and rows already
linked through others are not compared again. Large ones are cut into blocks. Each
block is compared with the first one; after that, only rows that are still apart
from the largest group found meet all the other blocks.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from ..operators.joins import checked_small_side, materialized
from ..sources.tables import read_table
from .components import connected_components
from .files import lean
from .groups import join_group_facts
from .words import SPACED, Texts, find_in, hash_words, mix, shingle_hashes, text_slices, within_texts

#: Coordinates that must agree for two documents to share a bucket.
BAND_ROWS = 5
#: Bands are added until a pair at the threshold shares no bucket this rarely.
MISS_RATE = 1e-6
#: Rows of a bucket or cluster compared within one task.
BLOCK_ROWS = 4096


def bands_for(threshold: float) -> int:
    return math.ceil(math.log(MISS_RATE) / math.log(1 - threshold**BAND_ROWS))


def shingle_sets(texts: Texts, shingle: int) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct shingles of each text, and where each text's begin.
    A text of fewer words is one shingle; one without words has none."""
    words = hash_words(texts, SPACED)
    counts = np.diff(words.first)
    hashes, owners = [], []
    for size in [*np.unique(counts[(counts > 0) & (counts < shingle)]), shingle]:
        at, text = within_texts(words.first, size)
        used = (counts[text] == size) | (size == shingle)
        hashes.append(shingle_hashes(words.hashes, size)[at[used]])
        owners.append(text[used])
    hashes, owner = np.concatenate(hashes), np.concatenate(owners)
    order = np.lexsort((hashes, owner))
    hashes, owner = hashes[order], owner[order]
    new = np.ones(len(hashes), dtype=bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    return hashes[new], np.searchsorted(owner[new], np.arange(len(counts) + 1))


def set_digests(hashes: np.ndarray, first: np.ndarray) -> list[np.ndarray]:
    """Two independent 64-bit digests of each set."""
    sums = (np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(hashes ^ np.uint64(salt)))]) for salt in (1, 2))
    return [(total[first[1:]] - total[first[:-1]]).view(np.int64) for total in sums]


def sketch(hashes: np.ndarray, first: np.ndarray, size: int) -> np.ndarray:
    """The sketch of each set, one row of ``size`` coordinates per set; an empty
    set has the largest value everywhere."""
    rows, empty = len(first) - 1, np.uint64(2**64 - 1)
    out = np.full(rows * size, empty, dtype=np.uint64)
    owner = np.repeat(np.arange(rows), np.diff(first))
    open_ = np.diff(first) > 0
    for turn in range(2 * size):
        if turn:
            open_[open_] = (out.reshape(rows, size)[open_] == empty).any(axis=1)
            left = open_[owner]
            hashes, owner = hashes[left], owner[left]
            if not len(owner):
                break
        drawn = mix(hashes + np.uint64(turn * 0xD6E8FEB86659FD93 % 2**64))
        place = turn - size if turn >= size else ((drawn & np.uint64(0xFFFFFFFF)) * np.uint64(size) >> np.uint64(32)).astype(np.int64)
        np.minimum.at(out, owner * size + place, (np.uint64(turn) << np.uint64(53)) | (drawn >> np.uint64(11)))
    return out.reshape(rows, size)


def sketches(docs: DataFrame, shingle: int, bands: int) -> DataFrame:
    """Per document: the size and a digest of its shingle set, one byte per
    sketch coordinate, and a key per band."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, texts in text_slices(batch["text"]):
                hashes, first = shingle_sets(texts, shingle)
                rows = len(first) - 1
                set1, set2 = set_digests(hashes, first)
                drawn = sketch(hashes, first, bands * BAND_ROWS)
                keys = np.stack([shingle_hashes(part.ravel(), BAND_ROWS)[::BAND_ROWS] + np.uint64(band)
                                 for band, part in enumerate(np.split(drawn, bands, axis=1))], axis=1)
                short = (mix(drawn) & np.uint64(255)).astype(np.uint8)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch["doc_id"].slice(row, rows), "n_shingles": np.diff(first).astype(np.int64),
                    "set1": set1, "set2": set2,
                    "sketch": pa.array([x.tobytes() for x in short], pa.binary()),
                    "bands": pa.ListArray.from_arrays(np.arange(0, (rows + 1) * bands, bands, dtype=np.int32),
                                                      mix(keys).ravel().view(np.int64))})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        lean(run), "doc_id long, n_shingles long, set1 long, set2 long, sketch binary, bands array<long>")


def whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Rows sorted by ``key`` in tables that never cut a group."""
    kept: list[pa.RecordBatch] = []
    for batch in batches:
        if not len(batch):
            continue
        values = batch[key].to_numpy()
        last = int(np.searchsorted(values, values[-1]))
        if last or kept and kept[-1][key][0].as_py() != values[0]:
            done = [*kept, batch.slice(0, last)]
            if sum(map(len, done)):
                yield pa.Table.from_batches(done)
            kept = []
        kept.append(batch.slice(last))
    if kept:
        yield pa.Table.from_batches(kept)


class Forest:
    """Groups of row numbers that grow as rows are linked."""

    def __init__(self, size: int):
        self.parent = np.arange(size)

    def root(self, x: int) -> int:
        parent = self.parent
        while parent[x] != x:
            parent[x] = x = parent[parent[x]]
        return x

    def link(self, a: np.ndarray, b: np.ndarray) -> None:
        new = self.parent[a] != self.parent[b]
        for x, y in zip(a[new].tolist(), b[new].tolist()):
            x, y = self.root(x), self.root(y)
            if x != y:
                self.parent[max(x, y)] = min(x, y)

    def roots_of(self, rows: np.ndarray) -> np.ndarray:
        found = self.parent[rows]
        while (self.parent[found] != found).any():
            found = self.parent[found]
        self.parent[rows] = found
        return found

    def roots(self) -> np.ndarray:
        while (self.parent[self.parent] != self.parent).any():
            self.parent = self.parent[self.parent]
        return self.parent.copy()


def link_similar_sketches(table: pa.Table, least: float) -> np.ndarray:
    """The row each row is linked to, comparing all sketches within a part. Rows
    already linked through others are not compared again."""
    part, count = table["part"].to_numpy(), table.num_rows
    codes = np.frombuffer(b"".join(table["sketch"].to_pylist()), dtype=np.uint8).reshape(count, -1)
    begin, end = np.searchsorted(part, part), np.searchsorted(part, part, side="right")
    forest, rows, step = Forest(count), np.arange(count), 1
    roots = rows
    while len(rows := rows[rows + step < end[rows]]):
        apart = rows[roots[rows] != roots[rows + step]]
        for at in range(0, len(apart), 65536):
            some = apart[at:at + 65536]
            alike = some[(codes[some] == codes[some + step]).mean(axis=1) >= least]
            forest.link(alike, alike + step)
        if step & (step - 1) == 0 or step % 64 == 0:
            roots = forest.roots()
            other = np.append(0, np.cumsum(roots != roots[begin]))
            rows = rows[other[end[rows]] > other[begin[rows]]]  # parts with more than one group left
        step += 1
    return forest.roots()


def shared_sizes(own: np.ndarray, sets: list[np.ndarray]) -> np.ndarray:
    """How many values each of some non-empty sets has in common with ``own``."""
    begins = np.cumsum([0, *map(len, sets[:-1])])
    return np.add.reduceat(find_in(own, np.concatenate(sets)).astype(np.int64), begins)


def link_similar_sets(table: pa.Table, percent: int) -> np.ndarray:
    """The row each row is linked to, by the exact similarity of whole sets.

    Every row is compared with a few pivots, and lies near one of them or becomes
    one itself. One minus the similarity is a distance, so a row whose distance
    from a pivot differs too much from another row's cannot be similar to it. Only
    the rest is compared, as far as it is not linked through others already.
    """
    part, forest = table["part"].to_numpy(), Forest(table.num_rows)
    begins = np.flatnonzero(np.concatenate([[True], part[1:] != part[:-1]]))
    reach = 1 - percent / 100 + 1e-9
    for begin, end in zip(begins, np.append(begins[1:], len(part))):
        sets = [np.frombuffer(x, dtype=np.uint64) for x in table["shingles"][begin:end].to_pylist()]
        sizes = np.array([len(x) for x in sets])
        pivots: list[int] = []
        pivot_of, distance = np.zeros(len(sets), np.int64), np.zeros(len(sets))

        def compare(row: int, others: np.ndarray) -> np.ndarray:
            """Link a row with those of the others that are similar; their distances."""
            common = shared_sizes(sets[row], [sets[k] for k in others])
            union = sizes[row] + sizes[others] - common
            alike = others[100 * common >= percent * union]
            forest.link(alike + begin, np.full(len(alike), row + begin))
            return 1 - common / union

        for row in range(len(sets)):
            away = compare(row, np.array(pivots)) if pivots else np.empty(0)
            left = np.flatnonzero(np.abs(away[pivot_of[:row]] - distance[:row]) <= reach) if row else np.empty(0, np.int64)
            while len(left):
                roots = forest.roots_of(left + begin)
                left = left[roots != forest.root(row + begin)]
                compare(row, left[:256]) if len(left) else None
                left = left[256:]
            if len(away) and away.min() <= reach:
                pivot_of[row], distance[row] = away.argmin(), away.min()
            else:
                pivot_of[row] = len(pivots)
                pivots.append(row)
    return forest.roots()


def links(rows: DataFrame, link: Callable[[pa.Table], np.ndarray]) -> DataFrame:
    """Compare the rows of each ``part`` and return the links found."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "part"):
            ids, roots = table["node"].to_numpy(), link(table)
            linked = ids != ids[roots]
            yield pa.RecordBatch.from_pydict({"a": ids[linked], "b": ids[roots][linked]})

    return rows.repartition("part").sortWithinPartitions("part", "node").mapInArrow(lean(run), "a long, b long")


def links_within(members: DataFrame, key: str, attach: Callable[[DataFrame], DataFrame], link: Callable[[pa.Table], np.ndarray]) -> DataFrame:
    """Links that join all similar rows of each group, directly or through others.

    ``members`` is a stored table of ``node``, ``key`` and the size of its group in
    ``members``; ``attach`` adds what ``link`` compares to rows of ``node`` and
    ``part``. Groups of up to two blocks are compared in one step.
    """
    blocks = F.ceil(F.col("members") / BLOCK_ROWS)
    own = F.pmod(F.xxhash64("node"), blocks)
    with_first = F.when(own == 0, F.sequence(F.least(F.lit(1).cast("long"), blocks - 1), blocks - 1)).otherwise(F.array(own))
    found = materialized(links(attach(members.select("node", key, F.explode(with_first).alias("block"))
                                      .select("node", F.xxhash64(key, "block").alias("part"))), link))
    if (members.agg(F.max("members")).first()[0] or 0) <= 2 * BLOCK_ROWS:
        return found
    groups = connected_components(found)
    large = members.where(F.col("members") > 2 * BLOCK_ROWS).join(groups, "node", "left")
    large = materialized(large.select("node", key, "members", own.alias("block"), F.coalesce("component", "node").alias("group")))
    sizes = large.groupBy(key, "group").agg(F.count("*").alias("n"))
    # One row per group of more than two blocks.
    main = checked_small_side(sizes.groupBy(key).agg(F.max_by("group", "n").alias("main"), (F.sum("n") - F.max("n")).alias("apart")))
    large = large.join(main.where("apart > 0"), key)
    parts = F.ceil(F.col("apart") / BLOCK_ROWS)
    apart = large.where("group <> main").select("node", key, F.pmod(F.xxhash64("node", F.lit(1)), parts).alias("some"),
                                                F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)).alias("block"))
    every = large.select("node", key, F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)).alias("some"), "block")
    met = apart.unionByName(every).select("node", F.xxhash64(key, "some", "block", F.lit(1)).alias("part")).distinct()
    return found.unionByName(links(attach(met), link))


def near_duplicate_groups(docs: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """Per document: its id, ``n_shingles`` (the size of its set), ``component_id``
    (the smallest id reachable through links, its own included), ``kept`` (whether
    that is its own id), and digests of its set (``set1``) and of its component.

    Documents are linked when their sets share at least ``percent`` percent of
    their union. Words stand between ASCII white space and ignore the case of
    A-Z. Null, empty and blank texts have no shingles and are linked with
    nothing. Repeated rows share their result. Rows are judged by their own texts,
    whatever their ids; a component without any id has a null ``component_id``.
    """
    threshold = percent / 100
    bands = bands_for(threshold)
    tolerance = 5 * math.sqrt(threshold * (1 - threshold) / (bands * BAND_ROWS))
    drawn = materialized(sketches(docs, shingle, bands))
    sets = ["set1", "set2", "n_shingles"]
    linkable = drawn.where("n_shingles > 0")
    classes = materialized(linkable.groupBy(*sets).agg(F.min("doc_id").alias("first_id"), F.count("*").alias("copies")))
    codes = materialized(linkable.select(F.col("set1").alias("node"), "sketch", "bands").dropDuplicates(["node"]))
    entries = materialized(codes.select("node", F.explode("bands").alias("bucket")).distinct())
    buckets = entries.groupBy("bucket").agg(F.count("*").alias("members")).where("members > 1")
    entries = materialized(join_group_facts(entries, materialized(buckets), ["bucket"], "members"))
    alike = links_within(entries, "bucket", lambda rows: rows.join(codes.drop("bands"), "node"),
                         lambda table: link_similar_sketches(table, threshold - tolerance))
    clusters = materialized(connected_components(alike).withColumnRenamed("component", "cluster"))
    members = materialized(join_group_facts(clusters, materialized(clusters.groupBy("cluster").agg(F.count("*").alias("members"))),
                                            ["cluster"], "members"))

    def whole_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, texts in text_slices(batch["text"]):
                hashes, begin = shingle_sets(texts, shingle)
                sizes = np.diff(begin)
                part = pa.RecordBatch.from_pydict({
                    "digest": set_digests(hashes, begin)[0], "node": batch["node"].slice(row, len(sizes)), "part": batch["part"].slice(row, len(sizes)),
                    "shingles": pa.array([hashes[a:b].tobytes() for a, b in zip(begin, begin[1:])], pa.binary())})
                # Another text may have the same id.
                same = pc.equal(part["digest"], pc.coalesce(part["node"], part["digest"]))
                used = part.filter(pc.and_(same, pa.array(sizes > 0)))
                yield pa.RecordBatch.from_pydict({"node": used["digest"], "part": used["part"], "shingles": used["shingles"]})

    texts, whole = docs.select(F.col("doc_id").cast("long"), "text"), "node long, part long, shingles binary"
    unnamed = not classes.where("first_id is null").isEmpty()

    def with_sets(rows: DataFrame) -> DataFrame:
        wanted = checked_small_side(rows.join(classes.select(F.col("set1").alias("node"), F.col("first_id").alias("doc_id")), "node"))
        found = texts.join(wanted, "doc_id").mapInArrow(lean(whole_sets), whole)
        if unnamed:  # these texts can only be found by their own digest
            none = F.lit(None).cast("long")
            others = texts.where("doc_id is null").select("text", none.alias("node"), none.alias("part")).mapInArrow(lean(whole_sets), whole)
            found = found.unionByName(others.drop("part").dropDuplicates(["node"]).join(wanted.where("doc_id is null").drop("doc_id"), "node"))
        return found

    linked = materialized(connected_components(links_within(members, "cluster", with_sets, lambda table: link_similar_sets(table, percent))))
    ids = linked.join(classes.select(F.col("set1").alias("node"), "first_id"), "node").groupBy("component").agg(
        F.min("first_id").alias("component_id"), F.count("*").alias("size"))
    linked = join_group_facts(linked, materialized(ids), ["component"], "size").select(F.col("node").alias("set1"), "component", "component_id")
    facts = classes.join(linked, "set1", "left").select(
        *sets, "copies", F.coalesce("component", "set1").alias("component"),
        F.when(F.col("component").isNull(), F.col("first_id")).otherwise(F.col("component_id")).alias("component_id"))
    found = join_group_facts(linkable.select("doc_id", *sets), materialized(facts), sets, "copies")
    columns = ["doc_id", "n_shingles", "component_id", "set1", "component"]
    alone = drawn.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"), "set1", F.lit(None).cast("long").alias("component"))
    return found.select(columns).unionByName(alone).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def drop_near_duplicates(docs: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each group of near-duplicates, that with the
    smallest id. Of a group without any id one row stays. Documents go by their own
    text, so another one with the same id stays; repeated rows all stay or all go.
    """
    found = materialized(near_duplicate_groups(docs, shingle, percent).withColumn("first", F.col("kept") & (
        F.col("component_id").isNotNull() | F.col("component").isNull() | (F.col("set1") == F.col("component")))))
    ids = found.where("doc_id is not null").groupBy("doc_id").agg(F.bool_or("first").alias("some"), F.bool_and("first").alias("every"))
    ids = checked_small_side(ids.where("not every"))
    named = docs.where(F.col("doc_id").isNotNull())
    left = named.join(ids, "doc_id", "left_anti").select(docs.columns)
    mixed = ids.where("some").select("doc_id")
    lone = found.where("doc_id is null")
    if mixed.isEmpty() and lone.isEmpty():
        return left

    def with_digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, texts in text_slices(batch["text"]):
                hashes, first = shingle_sets(texts, shingle)
                yield batch.slice(row, len(first) - 1).append_column("_set", pa.array(set_digests(hashes, first)[0]))

    schema = StructType([*docs.schema.fields, StructField("_set", LongType())])
    unsure = named.join(mixed, "doc_id", "left_semi").select(docs.columns).mapInArrow(lean(with_digest), schema)
    kept = found.where("first").select("doc_id", F.col("set1").alias("_set"), "component").distinct()
    unsure = unsure.join(kept.drop("component"), ["doc_id", "_set"], "left_semi")
    unnamed = docs.where(F.col("doc_id").isNull()).mapInArrow(lean(with_digest), schema).join(
        kept.where("doc_id is null").select("_set", F.col("component").alias("_component")), "_set")
    # Blank texts belong to no group and all stay.
    unnamed = unnamed.where("_component is null").unionByName(unnamed.where("_component is not null").dropDuplicates(["_set"]))
    return left.unionByName(unsure.select(docs.columns)).unionByName(unnamed.select(docs.columns))


def document_near_duplicates(spark, folder: str) -> DataFrame:
    """Near-duplicates among all documents of a folder of tables: at least 85%
    of all three-word shingles in common."""
    found = near_duplicate_groups(read_table(spark, folder, "documents"), shingle=3, percent=85)
    return found.select("doc_id", "n_shingles", "component_id", "kept")
