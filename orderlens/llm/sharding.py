"""Deal documents into shards of nearly equal size through fixed virtual slots.

Every record hashes to one of thousands of slots, and never leaves it. Only the
map from slots to shards decides where a slot's records lie. It is made from the
bytes per slot, stored in numbered versions, and edited rather than made anew
when data grows or shards are added, so that few records have to move.
"""

from __future__ import annotations

import heapq
import json

from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.joins import materialized
from ..sources.tables import read_table
from .files import located, new_folder, replacing

#: Virtual slots. Their sizes are the only thing that goes through the driver.
SLOTS = 8192
#: Bytes that a record takes besides its text.
RECORD_BYTES = 8
#: How far the largest and the smallest shard may be apart after rebalancing, as a
#: share of the mean, unless single slots are larger than that.
TOLERANCE = 0.001


def slot_of(doc_id: Column, text_crc32: Column, slots: int) -> Column:
    """The virtual slot of a record. The text's checksum counts too, so that records
    without an id, or with a repeated one, do not crowd one slot."""
    return F.pmod(F.xxhash64(doc_id.cast("long"), text_crc32), F.lit(slots)).cast("int")


def checksum(text: Column) -> Column:
    return F.crc32(F.coalesce(text, F.lit("")).cast("binary"))


def slotted(docs: DataFrame, slots: int = SLOTS) -> DataFrame:
    """Per record its ``doc_id``, ``size`` in bytes (null text: none), ``text_crc32``
    and ``virtual_slot``, which depends on nothing but the record."""
    rows = docs.select(F.col("doc_id").cast("long"), (F.coalesce(F.octet_length("text"), F.lit(0)) + RECORD_BYTES).cast("long").alias("size"),
                       checksum(F.col("text")).alias("text_crc32"))
    return rows.withColumn("virtual_slot", slot_of(F.col("doc_id"), F.col("text_crc32"), slots))


def rebalanced(slot_bytes: list[int], shards: int, current: list[int] | None = None) -> list[int]:
    """The shard of each slot. Slots stay in their ``current`` shard unless moving one
    evens out the fullest and the emptiest shard; without a current map the
    largest slots are dealt first, each to the emptiest shard."""
    owner = [shard if shard < shards else None for shard in current or []] + [None] * (len(slot_bytes) - len(current or []))
    filled = [0] * shards
    for slot, shard in enumerate(owner):
        if shard is not None:
            filled[shard] += slot_bytes[slot]
    heap = [(size, shard) for shard, size in enumerate(filled)]
    heapq.heapify(heap)
    for slot in sorted((k for k, shard in enumerate(owner) if shard is None), key=lambda k: (-slot_bytes[k], k)):
        size, owner[slot] = heapq.heappop(heap)
        heapq.heappush(heap, (size + slot_bytes[slot], owner[slot]))
    filled = [size for size, _ in sorted(heap, key=lambda entry: entry[1])]
    held = [sorted((slot_bytes[slot], slot) for slot in range(len(owner)) if owner[slot] == shard) for shard in range(shards)]
    while True:
        full, empty = max(range(shards), key=filled.__getitem__), min(range(shards), key=filled.__getitem__)
        gap = filled[full] - filled[empty]
        # The slot that comes closest to halving the gap; moving it has to narrow the gap.
        movable = [entry for entry in held[full] if 0 < entry[0] < gap]
        if gap <= TOLERANCE * sum(filled) / shards or not movable:
            return owner
        size, slot = entry = min(movable, key=lambda entry: (abs(2 * entry[0] - gap), entry))
        held[full].remove(entry)
        held[empty].append(entry)
        filled[full], filled[empty], owner[slot] = filled[full] - size, filled[empty] + size, empty


def latest_map(folder: str) -> tuple[int, list[int]] | None:
    """The newest version of the map stored in ``folder``, and its number."""
    filesystem, path = located(folder)
    versions = sorted(info.path for info in filesystem.get_file_info(fs.FileSelector(path, allow_not_found=True)) if info.path.endswith(".json"))
    if not versions:
        return None
    with filesystem.open_input_file(versions[-1]) as file:
        stored = json.loads(file.read())
    return stored["version"], stored["shards"]


def store_new_map(rows: DataFrame, folder: str, shards: int, slots: int = SLOTS) -> list[int]:
    """Adapt the newest map in ``folder`` to the bytes that ``rows`` have per slot and
    to the number of shards, store it as the next version, and return it."""
    sizes = [0] * slots
    for slot, size in rows.groupBy("virtual_slot").agg(F.sum("size")).collect():  # one row per slot
        sizes[slot] = size
    version, current = latest_map(folder) or (0, None)
    owner = rebalanced(sizes, shards, current)
    with replacing(f"{folder}/{version + 1:08d}.json") as file:
        file.write(json.dumps({"version": version + 1, "shards": owner}).encode())
    return owner


def place(rows: DataFrame, owner: list[int]) -> DataFrame:
    """Add the ``shard`` of each row, and ``slot``, its place in there from 0 on.

    A place is the number of the shard's rows in lower virtual slots plus that in
    the own one. So rows are only ordered within virtual slots, which are small.
    """
    spark = rows.sparkSession
    counts = dict(rows.groupBy("virtual_slot").count().collect())  # one row per slot
    before, table = [0] * (max(owner) + 1), []
    for slot, shard in enumerate(owner):
        table.append((slot, shard, before[shard]))
        before[shard] += counts.get(slot, 0)
    slots = F.broadcast(spark.createDataFrame(table, "virtual_slot int, shard int, first long"))  # one row per slot
    own = F.row_number().over(Window.partitionBy("virtual_slot").orderBy("doc_id", "text_crc32", "size"))
    return rows.withColumn("own", own).join(slots, "virtual_slot").withColumn("slot", F.col("first") + F.col("own") - 1).drop("own", "first")


def write_shards(docs: DataFrame, owner: list[int], folder: str) -> None:
    """Write the documents as Parquet files, in one sub-folder ``shard=<number>`` per
    shard. A column that is called ``shard`` already is left out."""
    docs = docs.drop("shard")
    slot = slot_of(F.col("doc_id"), checksum(F.col("text")), len(owner))
    shards = F.broadcast(docs.sparkSession.createDataFrame(list(enumerate(owner)), "virtual_slot int, shard int"))
    rows = docs.withColumn("virtual_slot", slot).join(shards, "virtual_slot").drop("virtual_slot")
    rows.hint("rebalance", "shard").write.partitionBy("shard").parquet(folder)


def sharded_documents(spark: SparkSession, folder: str, shards: int = 24) -> DataFrame:
    """Deal all documents of a folder of tables into shards of nearly equal size."""
    rows = materialized(slotted(read_table(spark, folder, "documents")))
    owner = store_new_map(rows, new_folder(spark, "shard_maps"), shards)
    return place(rows, owner).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"),
        "virtual_slot")
