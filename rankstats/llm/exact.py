"""Exact duplicates, with the most frequent texts taken out before the shuffle.

Texts are compared by their SHA-256 digest. Misra-Gries summaries, one per task, point out every digest that could hold
more than one in ``counters`` rows; these few are counted exactly, and their winners are broadcast, so that their rows
are settled where they lie. No group among the remaining digests is large, so an ordinary shuffle settles them.

Null texts count as empty. Every row is a document of its own: of rows with equal texts the one with the largest id
stays, a null id being the smallest, and of several such rows exactly one. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rankstats.llm.words import ROW, saved

#: Counters of a summary. At most this many digests and one are broadcast, at under 100 bytes each.
COUNTERS = 10_000


def misra_gries(summary: pa.Table, counters: int) -> pa.Table:
    """Merge the counts of equal digests and keep at most ``counters`` of them, each lowered by the largest one dropped.

    A digest's count ends up too low by at most 1 / (counters + 1) of all rows.
    """
    merged = summary.group_by("digest").aggregate([("rows", "sum")]).rename_columns(["digest", "rows"])
    if len(merged) <= counters:
        return merged
    rows = merged["rows"].to_numpy()
    rows = rows - np.partition(rows, len(rows) - counters - 1)[len(rows) - counters - 1]
    return merged.set_column(1, "rows", pa.array(rows)).filter(pa.array(rows > 0))


def frequent_digests(digests: DataFrame, counters: int = COUNTERS) -> DataFrame:
    """At most ``counters`` + 1 digests, among them each that more than 2 / (counters + 1) of all rows hold."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        summary = pa.table({"digest": pa.array([], pa.binary()), "rows": pa.array([], pa.int64())})
        for batch in batches:
            own = pa.table({"digest": batch.column("digest").cast(pa.binary()), "rows": pa.array(np.ones(len(batch), np.int64))})
            summary = misra_gries(pa.concat_tables([summary, own]), counters)
        yield from summary.combine_chunks().to_batches()

    sums = digests.select("digest").mapInArrow(run, "digest binary, rows long").groupBy("digest").agg(F.sum("rows").alias("rows"))
    return sums.filter(F.col("rows") * (counters + 1) > digests.count()).select("digest")


def exact_duplicates(documents: DataFrame, doc_id: str = "doc_id", text: str = "text", counters: int = COUNTERS) -> DataFrame:
    """Every row's id, keep_id (the id of the row that stays), group_size, kept and text_sha256."""
    digest = F.unhex(F.sha2(F.coalesce(F.col(text), F.lit("")), 256)).alias("digest")
    own = saved(documents.select(F.col(doc_id).alias("_id"), digest, F.monotonically_increasing_id().alias(ROW)), "digests")
    best, size = F.max(F.struct("_id", ROW)), F.count("*")
    frequent = frequent_digests(own, counters)
    winners = saved(own.join(F.broadcast(frequent), "digest").groupBy("digest").agg(best.alias("_best"), size.alias("group_size")), "frequent-texts")
    settled = own.join(F.broadcast(winners), "digest")
    group = Window.partitionBy("digest")
    others = own.join(F.broadcast(winners), "digest", "left_anti").withColumns({"_best": best.over(group), "group_size": size.over(group)})
    return settled.unionByName(others).select(
        F.col("_id").alias(doc_id),
        F.col("_best._id").alias("keep_id"),
        "group_size",
        (F.col(ROW) == F.col(f"_best.{ROW}")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )
