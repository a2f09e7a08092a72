"""From raw documents to packed training sequences, in five stages.

Each stage takes what the one before it kept. Low-quality texts go first, then all but one document of each group of
near-duplicates, then documents that contain benchmark passages; personal data is masked in the rest, and the masked
texts are packed into sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rankstats.llm import overlap, packing, personal, quality, simhash
from rankstats.llm.queries import table
from rankstats.llm.words import ROW, numbered, saved


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that a classifier, trained on the folder's labels, rates below 0.3."""
    model = quality.train_quality(docs, table(spark, sf_dir, "labels"))
    return quality.keep_good(docs, model, 0.3)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of near-duplicates, that with the smallest id."""
    rows = numbered(docs)
    groups = simhash.simhash_groups(rows, shingle_words=4, max_bits=4, doc_id=ROW)
    return simhash.one_of_each(rows, groups, row=ROW).drop(ROW)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents of which a twentieth or more comes from benchmark items."""
    rows = numbered(docs)
    found = overlap.benchmark_overlap(rows, table(spark, sf_dir, "benchmark"), doc_id=ROW)
    return overlap.without_contaminated(rows, found, doc_id=ROW).drop(ROW)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask personal data in the texts."""
    return personal.mask_personal_data(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the texts into sequences of 1024 tokens."""
    return packing.packed_sequences(docs)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("SimHash near-dedup", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("personal data", mask_personal_data),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents; each stage's result is written and read again."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.lower().replace(" ", "-"))
    return docs
