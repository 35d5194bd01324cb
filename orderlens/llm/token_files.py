"""Token ids of a corpus as flat binary files.

A corpus becomes shards in ascending order of document id. Each shard has three
flat little-endian files:

- ``<shard>.tokens``: the ids of all its documents, 16 bits each, or 32 bits for
  vocabularies that need them;
- ``<shard>.ends``: per document, a 64-bit count of the shard's ids up to its end;
- ``<shard>.docs``: per document, its 64-bit id (the smallest integer for null).

``index.json`` lists the shards with the number of ids before each, a running
sum over the shards, so that a document's place in the whole corpus is known
without reading any other shard. Files are read by memory-mapping.
"""

from __future__ import annotations

import itertools
import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .encoding import WordEncoder, default_vocabulary
from .files import batched, located, mapped, new_folder, replacing

#: Id that ends every document.
END_ID = 2
NO_ID = -2**63


def write_token_files(docs: DataFrame, folder: str, vocabulary: str, end_id: int = END_ID) -> None:
    """Encode every whole text (null: empty), ended by ``end_id``, into ``folder``.

    Documents are ordered by id, nulls first, and by text where ids repeat. An
    empty table gives an index without shards.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(vocabulary)
        width = "<u2" if max(encoder.tokenizer.get_vocab_size(), end_id + 1) <= 2**16 else "<u4"
        name = f"{TaskContext.get().partitionId():06d}"
        ends, ids = [0], []
        with replacing(f"{folder}/{name}.tokens") as tokens:
            for batch in batches:
                ids.append(batch["doc_id"].fill_null(NO_ID).to_numpy().astype("<i8").tobytes())
                for encoded in encoder.encode_column(batch["text"], end_id):
                    tokens.write(np.frombuffer(encoded, dtype="<u4").astype(width).tobytes())
                    ends.append(ends[-1] + len(encoded) // 4)
        if len(ends) > 1:
            with replacing(f"{folder}/{name}.ends") as file:
                file.write(np.array(ends[1:], dtype="<u8").tobytes())
            with replacing(f"{folder}/{name}.docs") as file:
                file.write(b"".join(ids))
            yield from batched([(name, len(ends) - 1, ends[-1], width)], pa.schema(
                {"shard": pa.string(), "documents": pa.int64(), "tokens": pa.int64(), "width": pa.string()}))

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id")
    shards = sorted(ordered.sortWithinPartitions("doc_id", "text").mapInArrow(
        write, "shard string, documents long, tokens long, width string").collect())
    before = itertools.accumulate((shard.tokens for shard in shards), initial=0)
    filesystem, path = located(f"{folder}/index.json")
    with filesystem.open_output_stream(path) as file:
        file.write(json.dumps([{**shard.asDict(), "before": start} for shard, start in zip(shards, before)]).encode())


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of ``folder``: ``doc_id``, ``start`` (ids before it in the
    whole corpus), ``n_tokens`` and ``tokens`` (its ids as little-endian 32-bit
    integers)."""
    filesystem, path = located(f"{folder}/index.json")
    with filesystem.open_input_file(path) as file:
        shards = json.loads(file.read())

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in itertools.chain.from_iterable(batch.to_pylist() for batch in batches):
            name = f"{folder}/{shard['shard']}"
            tokens, ends = mapped(f"{name}.tokens", shard["width"]), mapped(f"{name}.ends", "<u8")
            begin = 0
            for doc_id, end in zip(mapped(f"{name}.docs", "<i8").tolist(), ends.tolist()):
                yield (None if doc_id == NO_ID else doc_id, shard["before"] + begin, end - begin,
                       tokens[begin:end].astype("<u4").tobytes())
                begin = end

    schema = "shard string, documents long, tokens long, width string, before long"
    rows = spark.createDataFrame(shards, schema).repartition(max(1, len(shards)), "shard")
    columns = pa.schema({"doc_id": pa.int64(), "start": pa.int64(), "n_tokens": pa.int64(), "tokens": pa.binary()})
    return rows.mapInArrow(lambda batches: batched(read(batches), columns),
                           "doc_id long, start long, n_tokens long, tokens binary")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write the token files of all documents of a folder of tables and return
    each document's place and a checksum of its ids, as read back from them."""
    target = new_folder(spark, "token_files")
    write_token_files(read_table(spark, folder, "documents"), target, default_vocabulary())
    return read_token_files(spark, target).select(
        "doc_id", "start", "n_tokens", F.crc32("tokens").alias("ids_crc32"))
