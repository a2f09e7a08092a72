"""Alignment of the tokens that two tokenizers make of the same texts.

Each tokenizer's tokens form a sparse matrix with a row per token and a column per byte of the text. The product of one
with the transpose of the other links the tokens that share bytes. Byte positions where tokens of both sides end cut the
tokens into groups; token-by-group matrices, multiplied alike, link all tokens of a group. The matrices are kept in
compressed rows, and products are made row by row (Gustavson's algorithm), for as many rows at once as fit in memory.

A link's corpus-wide count is the number of documents that hold its pair of token ids linked. Documents are taken in
blocks: a block sends each of its id pairs once, and gets their counts back, so the shuffle is smaller than the texts.

A text is tokenized with a space in front, and strings of special tokens are plain text. Null and empty texts, and
texts whose tokens don't give back their bytes on either side, have no tokens. Every row is a document of its own.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankstats.llm.tokens import encode_pieces, encode_texts
from rankstats.llm.words import saved, small_batches

#: Entries of a product that are made at once.
PRODUCT_ENTRIES = 1 << 21
#: A pair of token ids is stored as one number: the first id, then so many bits for the second.
ID_BITS = 32
COUNTED = ("n_a", "n_b", "n_groups", "n_links", "n_group_links", "groups_sha256")


class Rows(NamedTuple):
    """A sparse 0/1 matrix in compressed rows: row i has ones in columns[starts[i]:starts[i + 1]]."""

    starts: np.ndarray
    columns: np.ndarray


def transposed(matrix: Rows, width: int) -> Rows:
    rows = np.repeat(np.arange(len(matrix.starts) - 1), np.diff(matrix.starts))
    sizes = np.bincount(matrix.columns, minlength=width)
    return Rows(np.concatenate([[0], np.cumsum(sizes)]), rows[np.argsort(matrix.columns, kind="stable")])


def product(a: Rows, b: Rows) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The entries (row, column, value) of a·b, a run of rows at a time: row i adds up the rows of b that row i of a names."""
    sizes = np.diff(b.starts)[a.columns]
    before = np.concatenate([[0], np.cumsum(sizes)])[a.starts]
    start = 0
    while start < len(a.starts) - 1:
        end = max(start + 1, int(np.searchsorted(before, before[start] + PRODUCT_ENTRIES, side="right")) - 1)
        first, last = a.starts[start], a.starts[end]
        own = sizes[first:last]
        rows = np.repeat(np.repeat(np.arange(start, end), np.diff(a.starts[start : end + 1])), own)
        at = np.arange(own.sum()) + np.repeat(b.starts[a.columns[first:last]] - (np.cumsum(own) - own), own)
        columns = b.columns[at]
        # Equal entries lie side by side, since both matrices keep the order of the text.
        new = np.flatnonzero(np.concatenate([[True], (rows[1:] != rows[:-1]) | (columns[1:] != columns[:-1])])[: len(rows)])
        yield rows[new], columns[new], np.diff(np.append(new, len(rows)))
        start = end


def read_file(folder: str | None, name: str) -> bytes:
    """A vocabulary file from the folder, or else from the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


class Tokenizer(NamedTuple):
    """The bytes of each token id: id i has flat[starts[i]:starts[i + 1]]."""

    starts: np.ndarray
    flat: np.ndarray

    @classmethod
    def of(cls, tokens: list[bytes]) -> Tokenizer:
        return cls(np.concatenate([[0], np.cumsum([len(t) for t in tokens])]), np.frombuffer(b"".join(tokens), np.uint8))

    def lengths(self, ids: np.ndarray) -> np.ndarray:
        return np.diff(self.starts)[ids]

    def spelled(self, ids: np.ndarray) -> np.ndarray:
        size = self.lengths(ids)
        return self.flat[np.arange(size.sum()) + np.repeat(self.starts[ids] - (np.cumsum(size) - size), size)]


@lru_cache(maxsize=2)
def _byte_level(ranks: bytes) -> Tokenizer:
    lines = [line.split() for line in ranks.splitlines()]
    tokens = {int(rank): base64.b64decode(token) for token, rank in lines}
    return Tokenizer.of([tokens.get(i, b"") for i in range(max(tokens) + 1)])


@lru_cache(maxsize=2)
def _pieces(model: bytes) -> tuple[sentencepiece.SentencePieceProcessor, Tokenizer, dict[str, list[int]]]:
    """The processor of a model, the bytes of its ids, and the pieces of text whose ids this process remembers."""
    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    own = []
    for i in range(processor.get_piece_size()):
        piece = processor.id_to_piece(i)
        unseen = processor.is_control(i) or processor.is_unknown(i)
        own.append(b"" if unseen else bytes([int(piece[3:-1], 16)]) if processor.is_byte(i) else piece.replace("\u2581", " ").encode())
    return processor, Tokenizer.of(own), {}


def piece_ids(texts: pa.Array, model: bytes) -> tuple[np.ndarray, np.ndarray]:
    """As ``encode_texts``, for texts that start with a space, which the model adds by itself.

    No piece holds a space behind another character, so texts without double spaces can be cut before each space.
    """
    processor, _, known = _pieces(model)
    space = [processor.piece_to_id("\u2581")]
    return encode_pieces(texts, lambda text: space if text == " " else processor.encode(text.removeprefix(" ")), known, "  ")


class Side(NamedTuple):
    """One tokenizer's tokens of some documents: document i has ids[offsets[i]:offsets[i + 1]]; ends are in bytes."""

    offsets: np.ndarray
    ids: np.ndarray
    ends: np.ndarray

    @property
    def documents(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))


def _true_to(texts: pa.Array, tokenizer: Tokenizer, offsets: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Which texts consist of exactly their tokens' bytes."""
    spelled = tokenizer.spelled(ids).tobytes()
    ends = np.concatenate([[0], np.cumsum(tokenizer.lengths(ids))])[offsets].tolist()
    return np.array([spelled[a:b] == t for a, b, t in zip(ends, ends[1:], texts.cast(pa.binary()).to_pylist())], bool)


def both_sides(texts: pa.Array, ranks: bytes, model: bytes) -> tuple[Side, Side]:
    """The tokens of all texts that both tokenizers give back."""
    texts = pc.fill_null(texts.cast(pa.string()), "")
    texts = pc.if_else(pc.equal(texts, ""), "", pc.binary_join_element_wise("", texts, " "))
    encoded = [(_byte_level(ranks), *encode_texts(texts, ranks)), (_pieces(model)[1], *piece_ids(texts, model))]
    good = np.logical_and(*(_true_to(texts, *own) for own in encoded))
    sides = []
    for tokenizer, offsets, ids in encoded:
        sizes = np.diff(offsets)
        ids = ids[np.repeat(good, sizes)].astype(np.int64)
        sides.append(Side(np.concatenate([[0], np.cumsum(sizes * good)]), ids, np.cumsum(tokenizer.lengths(ids))))
    return sides[0], sides[1]


def overlap_links(a: Side, b: Side) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(token of a, token of b, shared bytes) of all tokens that share bytes."""
    width = int(a.ends[-1]) if len(a.ends) else 0
    of_bytes = lambda side: Rows(np.concatenate([[0], side.ends]), np.arange(width))
    return product(of_bytes(a), transposed(of_bytes(b), width))


def token_groups(a: Side, b: Side) -> tuple[np.ndarray, np.ndarray, int]:
    """The group of each token of a and of b, and the number of groups."""
    ends = np.intersect1d(a.ends, b.ends, assume_unique=True)
    return np.searchsorted(ends, a.ends), np.searchsorted(ends, b.ends), len(ends)


def group_links(a_groups: np.ndarray, b_groups: np.ndarray, groups: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(token of a, token of b, 1) of all tokens that share a group."""
    by_group = lambda own: Rows(np.arange(len(own) + 1), own)
    return product(by_group(a_groups), transposed(by_group(b_groups), groups))


@lru_cache(maxsize=1)
def _numerals(limit: int) -> pa.Array:
    """All ids below the limit as text, with each of the three marks that may follow one."""
    return pa.array([f"{i}{mark}" for mark in ",|;" for i in range(limit)])


def group_digests(a: Side, b: Side, a_groups: np.ndarray, b_groups: np.ndarray, groups: int, limit: int) -> list[str]:
    """SHA-256 of each document's groups, written as ``a1,a2|b1;a3|b2,b3``; an empty text if it has no tokens."""
    a_sizes, b_sizes = np.bincount(a_groups, minlength=groups), np.bincount(b_groups, minlength=groups)
    # Every group lists its tokens of a, then those of b; the last ones of each side have a mark of their own.
    order = np.empty(len(a.ids) + len(b.ids), np.int64)
    order[np.arange(len(a.ids)) + (np.cumsum(b_sizes) - b_sizes)[a_groups]] = a.ids + limit * (np.diff(a_groups, append=groups) > 0)
    order[np.arange(len(b.ids)) + np.cumsum(a_sizes)[b_groups]] = b.ids + 2 * limit * (np.diff(b_groups, append=groups) > 0)
    _, ends, data = _numerals(limit).take(pa.array(order)).buffers()
    ends, data = np.frombuffer(ends, np.int32)[a.offsets + b.offsets].tolist(), memoryview(data or b"")
    return [hashlib.sha256(data[x : y - 1]).hexdigest() if y > x else "" for x, y in zip(ends, ends[1:])]


def align(texts: pa.Array, ranks: bytes, model: bytes) -> tuple[pd.DataFrame, np.ndarray, np.ndarray, np.ndarray]:
    """Counts and group digest of each text, and how often each pair of ids is linked in it: (text, pair, links)."""
    a, b = both_sides(texts, ranks, model)
    a_groups, b_groups, groups = token_groups(a, b)
    owner, counted = a.documents, pd.DataFrame({"n_a": np.diff(a.offsets), "n_b": np.diff(b.offsets)})
    per_text = lambda tokens: np.bincount(owner[tokens], minlength=len(counted))
    counted["n_groups"] = per_text(np.flatnonzero(np.diff(a_groups, append=groups)))
    counted["n_group_links"] = sum((per_text(i) for i, _, _ in group_links(a_groups, b_groups, groups)), 0)
    limit = max(len(_byte_level(ranks).starts), len(_pieces(model)[1].starts))
    counted["groups_sha256"] = group_digests(a, b, a_groups, b_groups, groups, limit)
    links = [(owner[i], (a.ids[i] << ID_BITS) + b.ids[j]) for i, j, _ in overlap_links(a, b)] or [(np.zeros(0, np.int64),) * 2]
    text, pair = map(np.concatenate, zip(*links))
    counted["n_links"] = np.bincount(text, minlength=len(counted))
    codes, pairs = pd.factorize(pair)
    keys, times = np.unique(text * max(1, len(pairs)) + codes, return_counts=True)
    text, codes = np.divmod(keys, max(1, len(pairs)))
    return counted, text, pairs[codes], times


def _blocks(doc_id: str, text: str, ranks: bytes, model: bytes):
    """One row per block: its documents with their counts, its id pairs, and which document holds which pair how often."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 32
        for number, batch in enumerate(small_batches(batches, text, 1 << 21)):
            counted, own, pair, times = align(batch.column(text), ranks, model)
            codes, pairs = pd.factorize(pair)
            documents = pa.StructArray.from_arrays([batch.column(doc_id), *(pa.array(counted[c]) for c in COUNTED)], ["id", *COUNTED])
            held = np.bincount(codes, minlength=len(pairs))
            ends = np.searchsorted(own, np.arange(1, len(batch) + 1))
            columns = [documents, *(pa.array(v.astype(np.int64)) for v in (pairs, held)), *(pa.array(v.astype(np.int32)) for v in (ends, codes, times))]
            lists = [pa.ListArray.from_arrays(pa.array([0, len(c)], pa.int32()), c) for c in columns]
            yield pa.record_batch([pa.array([first + number]), *lists], ["block", "documents", "pairs", "held", "ends", "codes", "times"])

    return run


def _scored(key: tuple, block: pa.Table, counts: pa.Table) -> pa.Table:
    """Each document's sums over its links, given the counts of the block's pairs."""
    documents = pa.concat_arrays(block["documents"].chunks).flatten()
    ends, codes, times = (pa.concat_arrays(block[c].chunks).flatten().to_numpy() for c in ("ends", "codes", "times"))
    place, own = counts["place"].to_numpy(), np.zeros((2, len(counts)), np.int64)
    own[0, place], own[1, place] = counts["best"].to_numpy(), counts["n"].to_numpy()
    sums = np.concatenate([np.zeros((2, 1), np.int64), np.cumsum(own[:, codes] * times, axis=1)], axis=1)
    best, total = np.diff(sums[:, np.concatenate([[0], ends])], axis=1)
    return pa.table([*documents.flatten(), pa.array(best), pa.array(total)], ["id", *COUNTED, "n_best", "count_sum"])


def aligned_tokens(documents: DataFrame, tokenizer_dir: str | None = None, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Every document's tokens on both sides, groups, links, links within groups and group digest.

    n_best counts the links whose pair of ids is in as many documents as any pair with the same first id; count_sum adds
    up the links' counts.
    """
    ranks, model = (read_file(tokenizer_dir, name) for name in ("byte_bpe_50k.tiktoken", "piece_bpe_32k.model"))
    kept = documents.select(doc_id, text)
    fields = f"id {kept.schema[0].dataType.simpleString()}, n_a long, n_b long, n_groups long, n_links long, n_group_links long, groups_sha256 string"
    stored = "block long, documents array<struct<{}>>, pairs array<long>, held array<long>, ends array<int>, codes array<int>, times array<int>"
    blocks = saved(kept.mapInArrow(_blocks(doc_id, text, ranks, model), stored.format(fields.replace(" ", ": ").replace(",: ", ", "))), "token-links")
    pairs = blocks.select("block", F.posexplode(F.arrays_zip("pairs", "held")).alias("place", "own")).select("block", "place", "own.*")
    counts = pairs.groupBy("pairs").agg(F.sum("held").alias("n"))
    first = F.shiftright("pairs", ID_BITS)
    most = counts.groupBy(first.alias("first")).agg(F.max("n").alias("most"))
    counts = counts.join(most, first == F.col("first")).select("pairs", "n", (F.col("n") == F.col("most")).cast("long").alias("best"))
    known = pairs.join(counts, "pairs").select(F.col("block").alias("of_block"), "place", "n", "best")
    scored = blocks.select("block", "documents", "ends", "codes", "times").groupBy("block").cogroup(known.groupBy("of_block"))
    return scored.applyInArrow(_scored, f"{fields}, n_best long, count_sum long").withColumnRenamed("id", doc_id)
