"""Near-duplicate documents by SimHash fingerprints within a few bits of each other.

Every text becomes a 64-bit fingerprint of its word shingles. Equal fingerprints are merged first, so copies cost one
row each and no pairs. Different fingerprints within ``max_bits`` agree on at least ``BLOCKS - max_bits`` of the
blocks that the 64 bits are cut into; each choice of that many blocks gives a key, and only fingerprints that share a
key are compared. Comparison uses a table of distances to fixed reference fingerprints: by the triangle inequality
two fingerprints are at least as far apart as any one of these distances differs, so most pairs are discarded on the
largest difference and only the rest are compared bit by bit.

A key that many fingerprints share is cut into blocks that are compared two by two in separate tasks. Each comparison
returns only enough links to keep connected what is connected, never all pairs.

Null and empty texts have fingerprint zero and are linked like any other. Rows with a null id get their group's id but
never name it. Repeated rows are returned as often as they occur; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankstats.llm.words import saved
from rankstats.operators.graph import connected_components

BLOCKS = 7
#: Fingerprints of one key that are compared in one task: at most twice this many.
BLOCK_ROWS = 8192
#: Reference fingerprints: alternating runs of 1, 2, 4, ... bits, which lie half of all bits apart, and two odd mixes.
REFERENCES = np.array(
    [0, 0x5555555555555555, 0x3333333333333333, 0x0F0F0F0F0F0F0F0F, 0x00FF00FF00FF00FF, 0x0000FFFF0000FFFF, 0x00000000FFFFFFFF, 0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F],
    np.uint64,
)


def fingerprint(text: str | None, shingle_words: int) -> int:
    """Bit i is set if it is set in over half of the shingles' XXH64 hashes; a text without words gives zero."""
    joined = b" ".join((text or "").encode("utf-8", "surrogatepass").lower().split())
    if not joined:
        return 0
    spaces = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32)
    starts, ends = [0, *(spaces + 1).tolist()], [*spaces.tolist(), len(joined)]
    n = min(shingle_words, len(starts))
    shingles = map(joined.__getitem__, map(slice, starts, ends[n - 1 :]))
    hashes = np.frombuffer(b"".join(map(xxhash.xxh64_digest, shingles, repeat(42))), np.uint8).reshape(-1, 8)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        ones += np.unpackbits(hashes[at : at + (1 << 16)], axis=1).sum(axis=0, dtype=np.int32)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def fingerprints(documents: DataFrame, doc_id: str, text: str, shingle_words: int) -> DataFrame:
    """(id, fingerprint as a signed 64-bit number) of every document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t.as_py(), shingle_words) for t in batch.column(text)], np.uint64)
            yield pa.record_batch([batch.column(doc_id), pa.array(found.view(np.int64))], [doc_id, "fingerprint"])

    kept = documents.select(doc_id, text)
    return kept.mapInArrow(run, f"`{doc_id}` {kept.schema[0].dataType.simpleString()}, fingerprint long")


def _distances(values: np.ndarray) -> np.ndarray:
    return np.bitwise_count(values[:, None] ^ REFERENCES).astype(np.int8)


def _near(values: np.ndarray, table: np.ndarray, a: np.ndarray, b: np.ndarray, max_bits: int) -> np.ndarray:
    """Which of the pairs (a, b) lie within max_bits, discarding by the distance table first."""
    left = np.flatnonzero(np.abs(table[a] - table[b]).max(axis=1, initial=0) <= max_bits)
    return left[np.bitwise_count(values[a[left]] ^ values[b[left]]) <= max_bits]


def linked_pairs(values: np.ndarray, offsets: np.ndarray, max_bits: int, all_pairs_up_to: int = 32) -> tuple[np.ndarray, np.ndarray]:
    """Positions of linked values inside each group offsets[i]:offsets[i + 1], enough to connect what is connected."""
    table, sizes = _distances(values), np.diff(offsets)
    small = np.repeat(np.where(sizes <= all_pairs_up_to, offsets[1:], 0), sizes)
    froms, tos = [], []
    for step in range(1, int(min(all_pairs_up_to, sizes.max(initial=0)))):
        a = np.flatnonzero(np.arange(len(values)) + step < small)
        a = a[_near(values, table, a, a + step, max_bits)]
        froms.append(a)
        tos.append(a + step)
    for start, end in zip(offsets[:-1][sizes > all_pairs_up_to], offsets[1:][sizes > all_pairs_up_to]):
        waiting, reached = np.arange(start, end), []
        while len(waiting):  # walk the links outwards; each value is compared with those not reached yet
            if not reached:
                reached, waiting = [waiting[0]], waiting[1:]
            at = reached.pop()
            near = _near(values, table, np.full(len(waiting), at), waiting, max_bits)
            froms.append(np.full(len(near), at))
            tos.append(waiting[near])
            reached.extend(waiting[near])
            waiting = np.delete(waiting, near)
    join = lambda parts: np.concatenate(parts) if parts else np.zeros(0, np.int64)
    return join(froms), join(tos)


def _links(max_bits: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            group = batch.column("members")
            members, offsets = group.flatten(), group.offsets.to_numpy()
            values = members.field("fingerprint").to_numpy(zero_copy_only=False).view(np.uint64)
            a, b = linked_pairs(values, offsets.astype(np.int64) - offsets[0], max_bits)
            heads = members.field("head")
            yield pa.record_batch([heads.take(pa.array(a)), heads.take(pa.array(b))], ["u", "v"])

    return run


def _block_masks(max_bits: int) -> list[int]:
    """For each choice of BLOCKS - max_bits blocks, the bits that they cover."""
    bounds = [64 * i // BLOCKS for i in range(BLOCKS + 1)]
    blocks = [(1 << b) - (1 << a) for a, b in zip(bounds, bounds[1:])]
    signed = lambda x: x - (1 << 64) if x >> 63 else x
    return [signed(sum(c)) for c in combinations(blocks, BLOCKS - max_bits)]


def near_links(heads: DataFrame, max_bits: int) -> DataFrame:
    """Links (u, v) between heads of distinct fingerprints (fingerprint, head) that connect all within max_bits."""
    if not 0 <= max_bits < BLOCKS:
        raise ValueError(f"max_bits must be from 0 to {BLOCKS - 1}")
    keys = [F.xxhash64(F.lit(i), F.col("fingerprint").bitwiseAND(F.lit(mask))) for i, mask in enumerate(_block_masks(max_bits))]
    keyed = heads.select("fingerprint", "head", F.explode(F.array(*keys)).alias("key")).repartition("key")
    shared = keyed.groupBy("key").agg(F.count("*").alias("n")).filter("n > 1")
    parts = F.ceil(F.col("n") / BLOCK_ROWS).cast("int")
    own = F.pmod(F.xxhash64("fingerprint", "key"), F.col("parts")).cast("int")
    groups = (
        keyed.join(shared, "key")
        .withColumn("parts", parts)
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .groupBy("key", F.least("own", "other").alias("a"), F.greatest("own", "other").alias("b"))
        .agg(F.sort_array(F.collect_list(F.struct("fingerprint", "head"))).alias("members"))
        .filter(F.size("members") > 1)
    )
    return groups.select("members").mapInArrow(_links(max_bits), "u long, v long").distinct()


def simhash_groups(documents: DataFrame, shingle_words: int = 4, max_bits: int = 4, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Every document's id, fingerprint (16 hexadecimal digits) and component_id.

    A component holds the documents that are connected through links of at most ``max_bits`` differing bits; its id is
    the smallest document id in it. Ids must be whole numbers.
    """
    own = saved(fingerprints(documents, doc_id, text, shingle_words), "fingerprints")
    heads = own.groupBy("fingerprint").agg(F.min(doc_id).cast("long").alias("head"))
    links = near_links(heads.filter("head IS NOT NULL"), max_bits)
    components = connected_components(links).withColumnRenamed("node", "head")
    named = heads.join(components, "head", "left").select("fingerprint", F.coalesce("component", "head").alias("component_id"))
    return own.join(named, "fingerprint").select(doc_id, F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def one_of_each(documents: DataFrame, groups: DataFrame, doc_id: str = "doc_id", row: str = "doc_id") -> DataFrame:
    """One row of each group, that with the smallest id; null ids come last.

    ``row`` names the column that the groups were made with. It must tell all rows apart, also those that share an id.
    """
    order = F.struct(F.col(doc_id).isNull().alias("unnamed"), F.col(doc_id).alias("id"), F.col(row).alias("row"))
    members = documents.select(F.col(row).alias("_member"), order.alias("_order"))
    named = groups.select(F.col(row).alias("_grouped"), "component_id")
    first = members.join(named, F.col("_member") == F.col("_grouped")).groupBy("component_id").agg(F.min("_order").alias("_first"))
    return documents.join(first.select(F.col("_first.row").alias("_kept")), F.col(row) == F.col("_kept"), "left_semi")
