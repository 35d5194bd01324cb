"""Pack tokenised documents into training sequences of a fixed length.

Each partition keeps a bounded number of sequences open. A document goes to the
open sequence that it fills best; when none has room, the fullest is completed
and leaves. What is still open when the partitions end is merged in rounds, a
few partitions at a time, so that no task ever holds many sequences.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.joins import materialized
from ..sources.tables import read_table
from .encoding import WordEncoder, default_vocabulary
from .files import batched, lean
from .token_files import END_ID

#: Tokens in a sequence.
SEQUENCE_LENGTH = 4096
#: Sequences a partition keeps open.
OPEN_SEQUENCES = 32
#: A completed sequence with at least this much room takes the head of the next
#: document; less room is padded, so that no shorter fragments arise.
SHORTEST_FRAGMENT = 16
#: Partitions whose open sequences are merged by one task.
MERGED_PARTITIONS = 16

PIECES = pa.schema({"doc_id": pa.int64(), "start": pa.int64(), "length": pa.int64(), "ids": pa.binary(),
                    "doc_tokens": pa.int64(), "sequence_id": pa.int64(), "offset": pa.int64(), "open": pa.bool_()})
PIECES_SQL = ("doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long, "
              "open boolean")


class Piece(NamedTuple):
    """Some of a document's ids, four bytes each."""

    doc_id: int | None
    start: int
    ids: bytes
    doc_tokens: int

    def cut(self, tokens: int) -> tuple[Piece, Piece]:
        return (self._replace(ids=self.ids[:4 * tokens]),
                self._replace(ids=self.ids[4 * tokens:], start=self.start + tokens))


class Packer:
    """Places pieces and returns the rows of completed sequences."""

    def __init__(self, length: int, number: int):
        self.length, self.number = length, number
        self.open: list[tuple[int, list[Piece]]] = []  # room left, and pieces

    def rows(self, pieces: list[Piece], still_open: bool = False) -> Iterator[tuple]:
        at = 0
        for piece in pieces:
            size = len(piece.ids) // 4
            yield piece.doc_id, piece.start, size, piece.ids, piece.doc_tokens, self.number, at, still_open
            at += size
        self.number += 1

    def place(self, piece: Piece) -> Iterator[tuple]:
        while len(piece.ids) >= 4 * self.length:
            full, piece = piece.cut(self.length)
            yield from self.rows([full])
        while size := len(piece.ids) // 4:
            fitting = [k for k, (room, _) in enumerate(self.open) if room >= size]
            if fitting:
                best = min(fitting, key=lambda k: self.open[k][0])
                room, pieces = self.open.pop(best)
                if room == size:
                    yield from self.rows([*pieces, piece])
                else:
                    self.open.append((room - size, [*pieces, piece]))
                return
            if len(self.open) < OPEN_SEQUENCES:
                self.open.append((self.length - size, [piece]))
                return
            room, pieces = self.open.pop(min(range(len(self.open)), key=lambda k: self.open[k][0]))
            if room >= SHORTEST_FRAGMENT:
                head, piece = piece.cut(room)
                pieces = [*pieces, head]
            yield from self.rows(pieces)

    def rest(self) -> Iterator[tuple]:
        for _, pieces in self.open:
            yield from self.rows(pieces, still_open=True)


def merge_open(pieces: Iterator[Piece], length: int, number: int, last: bool) -> Iterator[tuple]:
    """Pour pieces into full sequences; what remains stays open or, in the
    ``last`` round, becomes sequences whose lengths are powers of two, which
    need no padding."""
    packer, held, size = Packer(length, number), [], 0
    for piece in pieces:
        while size + len(piece.ids) // 4 >= length:
            head, piece = piece.cut(length - size)
            yield from packer.rows([*held, head])
            held, size = [], 0
        if piece.ids:
            held.append(piece)
            size += len(piece.ids) // 4
    while last and size:
        want = size = 1 << size.bit_length() - 1
        part = []
        while want:
            piece = held.pop(0)
            if len(piece.ids) > 4 * want:
                piece, after = piece.cut(want)
                held.insert(0, after)
            part.append(piece)
            want -= len(piece.ids) // 4
        yield from packer.rows(part)
        size = sum(len(piece.ids) for piece in held) // 4
    if held:
        yield from packer.rows(held, still_open=True)


def pack_documents(docs: DataFrame, vocabulary: str, length: int = SEQUENCE_LENGTH, end_id: int = END_ID) -> DataFrame:
    """The pieces of all sequences: ``doc_id``, ``start`` (ids of the document
    before the piece), ``length``, ``ids`` (little-endian 32-bit integers),
    ``doc_tokens``, ``sequence_id`` and ``offset`` (place in the sequence).

    Every id of every document, ended by ``end_id``, is in exactly one piece. A
    null text counts as empty and is its end id alone; repeated rows are packed
    as often as they occur. Sequences are to be padded to ``length``, unless
    they hold a power of two of tokens.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        encoder = WordEncoder(vocabulary)
        packer = Packer(length, TaskContext.get().partitionId() << 32)
        for batch in batches:
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), encoder.encode_column(batch["text"], end_id)):
                yield from packer.place(Piece(doc_id, 0, ids, len(ids) // 4))
        yield from packer.rest()

    packed = materialized(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        lean(lambda batches: batched(pack(batches), PIECES)), PIECES_SQL))
    done, turn = packed.where("not open"), 0
    groups = 1 + (packed.agg(F.max(F.shiftright("sequence_id", 32))).first()[0] or 0)
    while True:
        turn, groups = turn + 1, -(-groups // MERGED_PARTITIONS)
        packed = materialized(merge_round(packed.where("open"), length, turn, groups == 1))
        done = done.unionByName(packed.where("not open"))
        if groups == 1:
            return done.drop("open")


def merge_round(pieces: DataFrame, length: int, turn: int, last: bool) -> DataFrame:
    """Merge the open sequences of each few neighbouring partitions."""

    def merge(table: pa.Table) -> pa.Table:
        number = turn << 56 | table["group"][0].as_py() << 32
        rows = (Piece(row["doc_id"], row["start"], row["ids"], row["doc_tokens"]) for row in table.to_pylist())
        return pa.Table.from_batches(batched(merge_open(rows, length, number, last), PIECES), PIECES)

    group = F.expr(f"((sequence_id & {(1 << 56) - 1}) >> 32) div {MERGED_PARTITIONS}")
    return pieces.withColumn("group", group).groupBy("group").applyInArrow(merge, PIECES_SQL)


def packed_documents(spark, folder: str) -> DataFrame:
    """Pack all documents of a folder of tables; each piece with a checksum of
    its ids."""
    return pack_documents(read_table(spark, folder, "documents"), default_vocabulary()).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
