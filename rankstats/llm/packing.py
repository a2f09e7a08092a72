"""Packing documents into training sequences of a fixed number of tokens.

Documents longer than a sequence are cut into full pieces and one shorter first piece. All pieces are dealt at random
into groups of about ``GROUP_PIECES``. Each group is packed by best fit, longest piece first, and then improved by
local search: pieces move between underfull sequences, or are exchanged one for one or two for one, wherever that
raises the sum of squared fills, so that the fuller sequences fill up and the emptiest run empty. A group leaves about
one sequence underfull, one in thousands.

Null and empty texts are documents of just the end token. Repeated rows are packed as often as they occur. An empty
table needs no sequences.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankstats.llm.tokens import encode_texts, read_vocabulary
from rankstats.llm.words import saved, small_batches

GROUP_PIECES = 20_000


def best_fit(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """The sequence of each piece: the fullest one with room, longest piece first."""
    where = np.zeros(len(sizes), np.int64)
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms, used = 0, 0  # bit r of rooms: some sequence has room r left
    for piece in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[piece])
        fits = rooms >> size
        if fits:
            room = size + (fits & -fits).bit_length() - 1
            own = by_room[room].pop()
            if not by_room[room]:
                rooms &= ~(1 << room)
        else:
            room, own, used = capacity, used, used + 1
        where[piece] = own
        by_room[room - size].append(own)
        rooms |= 1 << (room - size)
    return where


def _sets(pieces: list[int], sizes: list[int]) -> dict[int, tuple[int, ...]]:
    """Nothing, one piece or two pieces of a sequence, by total size."""
    single = {sizes[p]: (p,) for p in pieces}
    pairs = pieces if len(pieces) <= 32 else [p for (p,) in single.values()]
    return {sizes[a] + sizes[b]: (a, b) for a, b in combinations(pairs, 2)} | single | {0: ()}


def improve(sizes: np.ndarray, where: np.ndarray, capacity: int) -> np.ndarray:
    """Local search between underfull sequences until no exchange raises the sum of squared fills.

    Each pass goes from the fullest sequence to the emptiest. A sequence takes, from one that ends up less full, the
    set of at most two pieces that fills it most, and gives back nothing or a smaller set.
    """
    where = where.copy()
    size, fill = sizes.tolist(), np.bincount(where, weights=sizes).astype(np.int64).tolist()
    members: dict[int, list[int]] = {}
    for piece, own in enumerate(where.tolist()):
        if fill[own] < capacity:
            members.setdefault(own, []).append(piece)
    changed = len(members) > 1
    while changed:
        changed = False
        sets = {own: _sets(pieces, size) for own, pieces in members.items()}
        order = sorted(members, key=lambda own: -fill[own])
        offers: list[list[int]] = [[] for _ in range(capacity + 1)]  # by total size, the emptiest sequence last
        for own in order:
            for total in sets[own]:
                offers[total].append(own)
        there = sum(1 << total for total, owners in enumerate(offers) if owners and total)
        moved: set[int] = set()
        for target in order:
            if target in moved:
                continue
            best = (0, 0, 0, target)
            for given, pieces in sets[target].items():
                most = given + capacity - fill[target]
                left = there & ((2 << min(most, capacity)) - 1)
                while (total := left.bit_length() - 1) > given + best[0]:
                    while offers[total] and offers[total][-1] in moved:
                        offers[total].pop()
                    source = offers[total][-1] if offers[total] else target
                    if source != target and fill[target] + total - given > fill[source] and len(pieces) + len(sets[source][total]) <= 3:
                        best = (total - given, given, total, source)
                    left ^= 1 << total
            gain, given, total, source = best
            if gain:
                back, taken = sets[target][given], sets[source][total]
                members[target] = [p for p in members[target] if p not in back] + list(taken)
                members[source] = [p for p in members[source] if p not in taken] + list(back)
                fill[target] += gain
                fill[source] -= gain
                moved |= {target, source}
                changed = True
        for own in moved:
            where[members[own]] = own
            if fill[own] in (0, capacity):
                del members[own]
    return where


def _pack(capacity: int):
    def run(key: tuple, pieces: pd.DataFrame) -> pd.DataFrame:
        sizes = pieces["length"].to_numpy()
        where = improve(sizes, best_fit(sizes, capacity), capacity)
        order = np.argsort(where, kind="stable")
        pieces, sizes, where = pieces.iloc[order], sizes[order], where[order]
        before = np.cumsum(sizes) - sizes
        first = np.searchsorted(where, where)
        return pieces.drop(columns="_group").assign(sequence_id=(int(key[0]) << 32) + where, offset=before - before[first])

    return run


def token_pieces(documents: DataFrame, capacity: int, end_token: int, vocabulary: bytes, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Each document's pieces: id, piece, start, length and the CRC-32 of the ids as little-endian 32-bit numbers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, text):
            offsets, ids = encode_texts(batch.column(text), vocabulary)
            rows = []
            for i, (a, b) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist())):
                own = np.append(ids[a:b], np.uint32(end_token)).astype("<u4")
                cuts = [0, *range(len(own) % capacity or capacity, len(own) + 1, capacity)]
                rows += [(i, k, x, y - x, zlib.crc32(own[x:y].tobytes())) for k, (x, y) in enumerate(zip(cuts, cuts[1:]))]
            row, piece, start, length, crc = np.array(rows, np.int64).reshape(-1, 5).T
            yield pa.record_batch([batch.column(doc_id).take(pa.array(row)), pa.array(piece.astype(np.int32)), *map(pa.array, (start, length, crc))], [doc_id, "piece", "start", "length", "ids_crc32"])

    kept = documents.select(doc_id, text)
    return kept.mapInArrow(run, f"`{doc_id}` {kept.schema[0].dataType.simpleString()}, piece int, start long, length long, ids_crc32 long")


def packed_sequences(documents: DataFrame, capacity: int = 1024, end_token: int = 2, tokenizer_dir: str | None = None, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Every piece of every document with its sequence_id and its offset there."""
    pieces = saved(token_pieces(documents, capacity, end_token, read_vocabulary(tokenizer_dir), doc_id, text), "token-pieces")
    groups = max(1, round(pieces.count() / GROUP_PIECES))
    # Numbered over a stored table, so a task that runs again deals its pieces to the same groups.
    dealt = pieces.withColumn("_group", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(groups)))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema) + ", sequence_id long, offset long"
    return dealt.groupBy("_group").applyInPandas(_pack(capacity), schema)
