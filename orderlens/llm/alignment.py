"""Which tokens of two tokenizers cover the same text, and which pair up most often.

Two tokenizers cut the same bytes into tokens. Where a token of both ends at the
same byte, a group ends: the smallest stretch that both cut into whole tokens.
Within groups, tokens whose bytes overlap are linked.

Links come from merging the two sorted lists of token ends. Binary searches along
evenly spaced diagonals of the merge cut it into pieces of equal work that do not
depend on each other, however long a text is; an end that both sides have may
lie on the edge of two pieces, which is stitched by looking one end back.

Each text is encoded once and its ids are kept in blocks in the shared folder.
Only the number of links per pair of ids and block moves between machines.
"""

from __future__ import annotations

import functools
import hashlib
import os
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from ..operators.joins import materialized
from ..sources.tables import read_table
from .files import located, new_folder, replacing

#: Ends of both sides in one piece of a merge.
PIECE_ENDS = 1 << 18
#: Bytes of text whose tokens are linked at once, and those in one block.
SLICE_BYTES, BLOCK_BYTES = 500_000, 4_000_000

#: How the byte-level vocabulary's tokenizer cuts texts before merging bytes: endings
#: after an apostrophe, then runs of letters, of digits and of other signs, each
#: with the space before it, and white space.
CUTS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Texts of these characters are cut alike by every version of Unicode.
LATIN = re.compile("[\x00-ſ]*")


class ByteVocabulary:
    """Token ids and bytes of a byte-level vocabulary file."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        # Printable bytes stand for themselves, the others for the characters from 256 on.
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
        hidden = [byte for byte in range(256) if byte not in shown]
        byte_of = {chr(byte): byte for byte in shown} | {chr(256 + k): byte for k, byte in enumerate(hidden)}
        special = {token.content for token in self.tokenizer.get_added_tokens_decoder().values()}
        known = {bytes(map(byte_of.__getitem__, token)): number for token, number in self.tokenizer.get_vocab().items() if token not in special}
        self.pieces = [b""] * self.tokenizer.get_vocab_size()
        for piece, number in known.items():
            self.pieces[number] = piece
        self.fast = tiktoken.Encoding("bytes", pat_str=CUTS, mergeable_ranks=known, special_tokens={})

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [self.fast.encode_ordinary(text) if LATIN.fullmatch(text) else self.tokenizer.encode(text, add_special_tokens=False).ids
                for text in texts]


class PieceVocabulary:
    """Token ids and bytes of a sentence-piece model, which puts a space before texts."""

    def __init__(self, path: str):
        self.model = SentencePieceProcessor(model_file=path)
        self.pieces = [bytes([int(piece[3:5], 16)]) if self.model.is_byte(k) else piece.replace("▁", " ").encode()
                       for k, piece in enumerate(map(self.model.id_to_piece, range(self.model.get_piece_size())))]

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self.model.encode(texts, num_threads=1)


@functools.lru_cache(maxsize=1)
def vocabularies(folder: str) -> tuple[ByteVocabulary, PieceVocabulary]:
    return ByteVocabulary(os.path.join(folder, "byte_bpe_50k.json")), PieceVocabulary(os.path.join(folder, "piece_bpe_32k.model"))


class Tokens(NamedTuple):
    """The ids of adjacent texts, and where each text's begin."""

    ids: np.ndarray
    first: np.ndarray


def encode_both(texts: list[str | None], folder: str) -> tuple[list[bytes], list[bytes]]:
    """The ids of each text from both vocabularies as 32-bit integers; none where the
    tokens of either do not spell the text with a space before it."""
    bytewise, piecewise = vocabularies(folder)
    given = [text or "" for text in texts]
    out: tuple[list[bytes], list[bytes]] = [], []
    for text, a, b in zip(given, bytewise.encode([" " + text for text in given]), piecewise.encode(given)):
        spelt = (" " + text).encode()
        same = text and all(b"".join(map(side.pieces.__getitem__, ids)) == spelt for side, ids in ((bytewise, a), (piecewise, b)))
        for side, ids in zip(out, (a, b)):
            side.append(np.array(ids if same else [], np.int32).tobytes())
    return out


def diagonal_cuts(a: np.ndarray, b: np.ndarray, step: int) -> tuple[np.ndarray, np.ndarray]:
    """Where each piece of the merge of ``a`` and ``b`` begins in both; of equal ends
    that in ``a`` comes first."""
    diagonal = np.append(np.arange(0, len(a) + len(b), step), len(a) + len(b))
    low, high = np.maximum(diagonal - len(b), 0), np.minimum(diagonal, len(a))
    while (open_ := low < high).any():
        middle = (low + high) // 2
        ahead = np.zeros(len(diagonal), dtype=bool)
        ahead[open_] = a[middle[open_]] <= b[(diagonal - middle - 1)[open_]]
        low, high = np.where(open_ & ahead, middle + 1, low), np.where(open_ & ~ahead, middle, high)
    return low, diagonal - low


class Links(NamedTuple):
    """Overlapping tokens. Every A token is linked with ``partner``, the B token at its
    last byte; the B tokens in ``extra_b`` end within the A tokens in ``extra_a``.
    ``closes`` tells which A tokens end a group."""

    partner: np.ndarray
    closes: np.ndarray
    extra_a: np.ndarray
    extra_b: np.ndarray


def merge_ends(a: np.ndarray, b: np.ndarray, step: int = PIECE_ENDS) -> Links:
    """Link the tokens that end at ``a`` with those that end at ``b``, piece by piece.
    Both lists are ascending and have the same last end."""
    parts = []
    cuts = np.stack(diagonal_cuts(a, b, step), axis=1)
    for (i0, j0), (i1, j1) in zip(cuts, cuts[1:]):
        ends = a[i0:i1]
        partner = j0 + np.searchsorted(b[j0:j1], ends)
        at = i0 + np.searchsorted(a[i0:i1], b[j0:j1])
        inside = np.ones(j1 - j0, dtype=bool)
        seen = at < i1
        inside[seen] = a[at[seen]] != b[j0:j1][seen]
        if i0 and j1 > j0:  # the end may have been the last one of the piece before
            inside[0] &= a[i0 - 1] != b[j0]
        parts.append((partner, b[partner] == ends, at[inside], j0 + np.flatnonzero(inside)))
    return Links(*map(np.concatenate, zip(*parts))) if parts else Links(*(np.empty(0, kind) for kind in (int, bool, int, int)))


def linked(a: Tokens, b: Tokens, folder: str) -> Links:
    """The links of adjacent texts."""
    ends = [np.cumsum(piece_sizes(folder)[side][tokens.ids]) for side, tokens in enumerate((a, b))]
    return merge_ends(*ends)


@functools.lru_cache(maxsize=1)
def piece_sizes(folder: str) -> list[np.ndarray]:
    return [np.array(list(map(len, side.pieces))) for side in vocabularies(folder)]


def pair_codes(a: Tokens, b: Tokens, links: Links) -> tuple[np.ndarray, np.ndarray]:
    """Each link's pair of ids as one number, for both kinds of links."""
    ids_a, ids_b = a.ids.astype(np.int64) << 32, b.ids.astype(np.int64)
    return ids_a | ids_b[links.partner], ids_a[links.extra_a] | ids_b[links.extra_b]


def group_digests(a: Tokens, b: Tokens, links: Links) -> list[str]:
    """Per text the SHA-256 of its groups, written like ``a1,a2|b1;a3|b2,b3``."""
    closes_b = np.ones(len(b.ids), dtype=bool)
    closes_b[links.extra_b] = False
    last_a, last_b = np.flatnonzero(links.closes), np.flatnonzero(closes_b)
    group_a, group_b = (np.cumsum(closes) - closes for closes in (links.closes, closes_b))
    place_a = np.arange(len(a.ids)) + np.append(0, last_b + 1)[group_a]
    place_b = np.arange(len(b.ids)) + last_a[group_b] + 1
    total = len(a.ids) + len(b.ids)
    ids, sign = np.empty(total, np.int64), np.empty(total, np.uint8)
    ids[place_a], ids[place_b] = a.ids, b.ids
    sign[place_a] = np.where(links.closes, ord("|"), ord(","))
    sign[place_b] = np.where(closes_b, ord(";"), ord(","))
    bounds = a.first + b.first
    sign[bounds[1:][np.diff(bounds) > 0] - 1] = 0
    digits = np.arange(ids.max(initial=0) + 1).astype(bytes)
    rows = np.column_stack([digits[ids].view(np.uint8).reshape(total, -1), sign])
    size = np.append(0, np.cumsum(np.count_nonzero(rows, axis=1)))[bounds]
    text = rows[rows > 0].tobytes()
    return [hashlib.sha256(text[begin:end]).hexdigest() if end > begin else "" for begin, end in zip(size, size[1:])]


def token_slices(table: pa.Table) -> Iterator[tuple[int, Tokens, Tokens]]:
    """The stored ids of a block, a few texts at a time, with the first one's row."""
    sizes = np.cumsum([len(a) for a in table["a"].to_pylist()])
    row = 0
    while row < len(table):
        start = sizes[row - 1] if row else 0
        end = max(row + 1, int(np.searchsorted(sizes, start + 4 * SLICE_BYTES)))
        part = table.slice(row, end - row)
        yield row, *(Tokens(np.frombuffer(b"".join(ids), np.int32), np.cumsum([0, *(len(x) // 4 for x in ids)]))
                     for ids in (part["a"].to_pylist(), part["b"].to_pylist()))
        row = end


def align_tokenizers(docs: DataFrame, vocabulary_folder: str) -> DataFrame:
    """Per document: its ``doc_id``, its tokens from both vocabularies (``n_a``, ``n_b``),
    ``n_groups``, ``n_links``, and over its links ``n_best``, how many join a B id with
    the A id that it is linked with most often in all documents, ``count_sum``, the
    sum of their pairs' links in all documents, and ``groups_sha256``.

    Null and empty texts have no tokens, nor do texts that a tokenizer changes;
    their digest is empty. Repeated rows count and are returned each.
    """
    blocks = new_folder(docs.sparkSession, "aligned")
    columns = pa.schema({"doc_id": pa.int64(), "a": pa.binary(), "b": pa.binary()})

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, parts, held = TaskContext.get().partitionId() << 32, [], 0

        def stored() -> pa.RecordBatch:
            with replacing(f"{blocks}/{number}.parquet") as file:
                pq.write_table(pa.Table.from_batches(parts), file, compression="zstd", use_dictionary=False)
            found = [(np.array([-1]), np.array([0]))]  # every block has a row
            for _, a, b in token_slices(pa.Table.from_batches(parts)):
                found.append(np.unique(np.concatenate(pair_codes(a, b, linked(a, b, vocabulary_folder))), return_counts=True))
            pair, same = np.unique(np.concatenate([pair for pair, _ in found]), return_inverse=True)
            links = np.zeros(len(pair), np.int64)
            np.add.at(links, same, np.concatenate([count for _, count in found]))
            return pa.RecordBatch.from_pydict({"block": np.full(len(pair), number), "pair": pair, "links": links})

        for batch in batches:
            row = 0
            sizes = np.cumsum(np.append(0, pc.binary_length(batch["text"]).fill_null(0).to_numpy()))
            while row < len(batch):
                end = max(row + 1, int(np.searchsorted(sizes, sizes[row] + SLICE_BYTES, side="right")) - 1)
                part = batch.slice(row, end - row)
                a, b = encode_both(part["text"].to_pylist(), vocabulary_folder)
                parts.append(pa.RecordBatch.from_arrays([part["doc_id"], pa.array(a, pa.binary()), pa.array(b, pa.binary())], schema=columns))
                held, row = held + int(sizes[end] - sizes[row]), end
                if held >= BLOCK_BYTES:
                    yield stored()
                    number, parts, held = number + 1, [], 0
        if parts:
            yield stored()

    def measure(known: pa.Table) -> pa.Table:
        """Add up what is known of the pairs in a block, for each of its documents."""
        filesystem, path = located(f"{blocks}/{known['block'][0].as_py()}.parquet")
        table, known = pq.read_table(path, filesystem=filesystem), known.sort_by("pair")
        pair, total, best = (known[name].to_numpy() for name in ("pair", "total", "best"))
        facts = (np.ones(len(pair), np.int64), (total == best).astype(np.int64), total)
        out = []
        for row, a, b in token_slices(table):
            links = linked(a, b, vocabulary_folder)
            extra = np.searchsorted(links.extra_a, a.first)
            own, more = (np.searchsorted(pair, codes) for codes in pair_codes(a, b, links))
            sums = [np.diff(np.append(0, np.cumsum(fact[own]))[a.first]) + np.diff(np.append(0, np.cumsum(fact[more]))[extra]) for fact in facts]
            groups = np.diff(np.append(0, np.cumsum(links.closes))[a.first])
            out.append(pa.table([table["doc_id"].slice(row, len(groups)), np.diff(a.first), np.diff(b.first), groups, *sums, group_digests(a, b, links)],
                                names=["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]))
        return pa.concat_tables(out)

    pairs = materialized(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, "block long, pair long, links long"))
    totals = pairs.groupBy("pair").agg(F.sum("links").alias("total"))
    # An id has at most as many partners as the other vocabulary has ids.
    best = F.max("total").over(Window.partitionBy(F.col("pair").bitwiseAND(F.lit(2**32 - 1))))
    return pairs.join(totals.withColumn("best", best), "pair").groupBy("block").applyInArrow(
        measure, "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string")


def document_alignment(spark, folder: str) -> DataFrame:
    """Align the tokens of two public vocabularies in all documents of a folder of
    tables. The environment variable ``TOKENIZER_DIR`` names the vocabularies' folder."""
    return align_tokenizers(read_table(spark, folder, "documents"), os.environ["TOKENIZER_DIR"])
