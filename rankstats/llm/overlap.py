"""Benchmark decontamination by winnowed fingerprints.

From each run of words, winnowing keeps the smallest hash of every few consecutive word n-grams. Any shared span of
``window_words`` words then has a kept n-gram in common on both sides, so a join of the kept fingerprints finds every
such span. Each fingerprint carries the hashes of the full windows around its n-gram; comparing them extends a hit to
whole windows of equal words. A benchmark item with fewer words than a window counts as one window of its own length;
its fingerprint is the hash of the whole item, looked up at every position.

Documents send only those fingerprints to the join that pass a bitmap of the benchmark's fingerprints. The bitmap has
a fixed size whatever the benchmark's, and it lets every true match through.

Null and empty texts have no words: such documents are clean and such items match nothing. Repeated items count once
per item id; an item without an id marks words but is not named. Every row is a document of its own, also if its id is
null or repeated. Without items every document is clean.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankstats.llm.words import ALPHANUMERIC, mixed, saved, small_batches, split_words, word_hashes

#: Words per n-gram; with windows of 13 words the smallest of each 7 consecutive n-grams is kept.
GRAM_WORDS = 7
BITMAP_BITS = 1 << 22
FINGERPRINT = pa.struct([("fingerprint", pa.int64()), ("length", pa.int32()), ("first", pa.int64()), ("windows", pa.list_(pa.int64()))])
FINGERPRINT_SQL = "array<struct<fingerprint: bigint, length: int, first: bigint, windows: array<bigint>>>"


def _gram_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of each run of ``size`` words, by its first word; runs that would pass the end are left out."""
    count = max(0, len(hashes) - size + 1)
    total = np.full(count, size, np.uint64)
    for k in range(size):
        total = total * np.uint64(0xD6E8FEB86659FD93) + hashes[k : k + count]
    return mixed(total)


def _rolling(values: np.ndarray, size: int, pick: np.ufunc) -> np.ndarray:
    """pick over each run of ``size`` values, by its first one."""
    done = 1
    while done < size:
        step = min(done, size - done)
        values = pick(values[:-step], values[step:]) if len(values) > step else values[:0]
        done += step
    return values


def _padded(values: np.ndarray, length: int) -> np.ndarray:
    return np.concatenate([values, np.zeros(length - len(values), values.dtype)])


def winnowed(hashes: np.ndarray, room: np.ndarray, window_words: int, gram_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Positions of the kept n-grams, their hashes, and the hashes of the whole windows around each.

    ``room`` says how many words its text still has from each word on. A window that would leave the text has hash 0.
    """
    n, around = len(hashes), window_words - gram_words + 1
    grams = _padded(_gram_hashes(hashes, gram_words), n)
    windows = np.where(room >= window_words, _padded(_gram_hashes(hashes, window_words), n), 0)
    least = np.where(room >= window_words, _padded(_rolling(grams, around, np.minimum), n), 0)
    largest = _rolling(np.concatenate([np.zeros(around - 1, np.uint64), least]), around, np.maximum)
    kept = np.flatnonzero((largest == grams) & (largest > 0))
    near = kept[:, None] - np.arange(around)
    return kept, grams[kept], np.where(near >= 0, windows[np.maximum(near, 0)], 0)


def _fingerprints(key: str, text: str, window_words: int, gram_words: int, short: list[int] | None, bitmap: np.ndarray | None):
    """Rows (key, number of words, fingerprints). short: lengths of short items to look for; None: these are the items."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, text):
            words = split_words(batch.column(text), ALPHANUMERIC)
            hashes, offsets = word_hashes(words.vocabulary)[words.codes], words.offsets
            size = np.diff(offsets)
            at = np.arange(len(hashes))
            room = np.repeat(offsets[1:], size) - at
            found = []
            kept, grams, windows = winnowed(hashes, room, window_words, gram_words)
            if bitmap is not None:
                passed = _has(bitmap, grams)
                kept, grams, windows = kept[passed], grams[passed], windows[passed]
            found.append((kept, np.full(len(kept), window_words), grams, windows))
            for length in short if short is not None else np.unique(size[(size > 0) & (size < window_words)]).tolist():
                whole = _gram_hashes(hashes, length)
                here = np.flatnonzero(room[: len(whole)] >= length)
                if short is None:
                    here = here[np.isin(here, offsets[:-1][size == length])]
                else:
                    here = here[_has(bitmap, whole[here])]
                found.append((here, np.full(len(here), length), whole[here], whole[here][:, None]))
            place = np.concatenate([f[0] for f in found])
            order = np.argsort(place, kind="stable")
            row = np.searchsorted(offsets, place[order], side="right") - 1
            counts = [f[3].shape[1] for f in found for _ in range(len(f[0]))]
            flat = [w for f in found for w in f[3]]
            first = place - offsets[np.searchsorted(offsets, place, side="right") - 1] if len(place) else place
            prints = pa.StructArray.from_arrays(
                [
                    pa.array(np.concatenate([f[2] for f in found]).view(np.int64)),
                    pa.array(np.concatenate([f[1] for f in found]).astype(np.int32)),
                    pa.array(first.astype(np.int64)),
                    pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)), pa.array(np.concatenate(flat).view(np.int64) if flat else np.zeros(0, np.int64))),
                ],
                fields=list(FINGERPRINT),
            ).take(pa.array(order))
            ends = np.searchsorted(row, np.arange(len(size) + 1)).astype(np.int32)
            yield pa.record_batch([batch.column(key), pa.array(size.astype(np.int64)), pa.ListArray.from_arrays(pa.array(ends), prints)], [key, "n_words", "prints"])

    return run


def _has(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    bit = hashes % np.uint64(BITMAP_BITS)
    return (bitmap[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8)) & 1 == 1


def _print_table(table: DataFrame, key: str, text: str, *how) -> DataFrame:
    kept = table.select(F.col(key).alias("_key"), F.col(text).alias("_text"))
    return kept.mapInArrow(_fingerprints("_key", "_text", *how), f"_key {kept.schema[0].dataType.simpleString()}, n_words long, prints {FINGERPRINT_SQL}")


def _covered(spans: Column) -> Column:
    """Positions covered by an array of (first, length), each counted once."""
    zero = F.struct(F.lit(0).cast("long").alias("end"), F.lit(0).cast("long").alias("total"))
    step = lambda done, s: F.struct(
        F.greatest(done["end"], s["first"] + s["length"]).alias("end"),
        (done["total"] + F.greatest(F.lit(0), s["first"] + s["length"] - F.greatest(done["end"], s["first"]))).alias("total"),
    )
    return F.aggregate(F.array_sort(spans), zero, step, lambda done: done["total"])


def benchmark_overlap(documents: DataFrame, items: DataFrame, doc_id: str = "doc_id", item_id: str = "item_id", text: str = "text", window_words: int = 13, gram_words: int = GRAM_WORDS) -> DataFrame:
    """Per document: its number of words, how many of them lie in a window of a benchmark item, and these items' ids.

    Words are runs of ASCII letters, digits and all non-ASCII characters, compared with A-Z in lower case. Columns:
    the id, n_words, n_hit and item_ids (an array of strings in order).
    """
    item_prints = saved(_print_table(items, item_id, text, window_words, gram_words, None, None).select("_key", F.inline("prints")), "benchmark")
    short = [r[0] for r in item_prints.select("length").distinct().collect() if r[0] < window_words]
    # At most BITMAP_BITS numbers reach this process, however large the benchmark is.
    unsigned = F.pmod("fingerprint", F.lit(BITMAP_BITS)).cast("int")
    bits = item_prints.select(unsigned.alias("bit")).distinct().toPandas()["bit"].to_numpy(np.int64)
    bitmap = np.packbits(np.bincount(bits, minlength=BITMAP_BITS).astype(bool), bitorder="little")
    # Stored with the fingerprints, a row's number stays the same whenever it is read.
    rows = documents.select(F.struct(F.col(doc_id).alias("id"), F.monotonically_increasing_id().alias("row")).alias("_key"), text)
    own = saved(_print_table(rows, "_key", text, window_words, gram_words, short, bitmap).select("_key.*", "n_words", "prints"), "document-fingerprints")
    hits = own.filter(F.size("prints") > 0).select(F.col("row").alias("_doc"), F.inline("prints"))
    items_by_print = item_prints.select("fingerprint", "length", F.col("windows").alias("_theirs"), F.col("_key").cast("string").alias("_item")).distinct()
    same = F.filter(
        F.transform("windows", lambda w, i: F.when((w != 0) & (w == F.col("_theirs")[i]), F.struct((F.col("first") - i).alias("first"), F.col("length").cast("long").alias("length")))),
        lambda s: s.isNotNull(),
    )
    matched = hits.join(items_by_print, ["fingerprint", "length"]).select("_doc", "_item", F.explode(same).alias("span"))
    by_doc = matched.groupBy("_doc").agg(F.collect_set("span").alias("spans"), F.array_sort(F.collect_set("_item")).alias("item_ids"))
    counted = own.select("id", "row", "n_words").join(by_doc, F.col("row") == F.col("_doc"), "left")
    return counted.select(
        F.col("id").alias(doc_id),
        "n_words",
        F.coalesce(_covered(F.col("spans")), F.lit(0).cast("long")).alias("n_hit"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
    )


def is_contaminated(words_per_hit: int = 20) -> Column:
    """Whether at least one in ``words_per_hit`` of a document's words comes from benchmark items."""
    return (F.col("n_hit") > 0) & (words_per_hit * F.col("n_hit") >= F.col("n_words"))


def without_contaminated(documents: DataFrame, overlap: DataFrame, doc_id: str = "doc_id") -> DataFrame:
    """The documents that aren't contaminated, with all their columns. ``doc_id`` must tell all rows apart."""
    found = overlap.filter(is_contaminated()).select(F.col(doc_id).alias("_found"))
    return documents.join(found, documents[doc_id] == F.col("_found"), "left_anti")
