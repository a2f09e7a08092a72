"""The operators applied to whole tables of a folder, each returning one row per document, page, query or piece."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rankstats.llm import alignment, counts, exact, language, licenses, neighbors, overlap, packing, personal, quality, search, simhash, urls
from rankstats.session import configure


#: Sites to allow or block whatever their addresses look like.
URL_RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A whole table of the folder."""
    return configure(spark).read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def fold(doc_id: Column) -> Column:
    """One of five fixed parts of the documents, by the CRC-32 of the id as text."""
    return F.crc32(doc_id.cast("string")) % 5


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality score and prediction, learnt from the labels of four of the five parts."""
    documents, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    model = quality.train_quality(documents, labels.filter(fold(F.col("doc_id")) != 0))
    scores = quality.quality_scores(documents, model)
    return scores.select("doc_id", (fold(F.col("doc_id")) == 0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint and the group of near-duplicates it belongs to."""
    return simhash.simhash_groups(table(spark, folder, "documents"), shingle_words=4, max_bits=4)


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document lie in 13-word windows of benchmark items, and whether that spoils it."""
    found = overlap.benchmark_overlap(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        overlap.is_contaminated().alias("contaminated"),
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pieces, packed into sequences of at most 1024 tokens."""
    return packing.packed_sequences(table(spark, folder, "documents"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, a digest and the places of personal data and revealing terms in every document."""
    documents = table(spark, folder, "documents").select("doc_id", "text")
    marked = personal.with_spans(documents, personal.revealing_terms(documents), "all_spans")
    base = F.filter("all_spans", lambda s: s["rank"] < personal.TERM_RANK)
    return marked.select(
        "doc_id",
        *(personal.counted(F.col("all_spans"), kind).alias(f"n_{kind}") for kind in personal.PATTERNS),
        F.sha2(personal.spelled(base), 256).alias("base_sha256"),
        personal.spelled(F.col("all_spans")).alias("spans"),
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's host, path, fitting rule and verdict."""
    return urls.judge_urls(table(spark, folder, "pages"), URL_RULES)


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's number of tokens, before and after its personal data is masked."""
    documents = table(spark, folder, "documents")
    # Where matches of two kinds overlap, the first one is masked.
    spans = personal.apart(personal.pattern_spans(F.coalesce("text", F.lit(""))))
    edits = F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), F.concat(F.lit("["), s["kind"], F.lit("]")).alias("text")))
    return counts.counts_after_edits(documents.select("doc_id", "text", edits.alias("edits")))


def license_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's licence sentences and licences."""
    return licenses.license_scan(table(spark, folder, "documents"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every fiftieth vector, among all others."""
    return neighbors.nearest_vectors(table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)


def language_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's score under a language model of four of the five parts."""
    held_out = fold(F.col("doc_id")) == 1
    return language.language_scores(table(spark, folder, "documents"), ~held_out).withColumn("held_out", held_out)


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty documents that best match each benchmark item."""
    return search.ranked_search(table(spark, folder, "documents"), table(spark, folder, "benchmark"), limit=20)


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers line up in every document."""
    return alignment.aligned_tokens(table(spark, folder, "documents"))


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's group of equal texts and whether it is the one that stays."""
    return exact.exact_duplicates(table(spark, folder, "documents"))
