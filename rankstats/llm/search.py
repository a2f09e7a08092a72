"""Ranked search of whole texts for a set of queries, by bit-sliced Bloom signatures.

The words of each block of documents go into a Bloom filter per document, once for every ``LEVELS`` frequency that the
word reaches there. The filters are stored as slices: one row per filter bit, one column per document. The rows of a
query word, taken together, tell all documents that may hold the word, and how often at most; a filter can report too
much but never too little. The sum of the words' weights under these frequencies bounds each document's score from
above. Each task keeps the best documents it has scored so far; only a document whose bound can't reach them is
passed over, every other one is scored exactly from its word counts. So the result is that of scoring all documents.

Scores are in whole numbers. With N documents that have words, L words in them, n words in a document and df documents
that hold a word, the word weighs ``1000 * ln((2N + 2) / (2df + 1))``, rounded down, and adds its weight times
``10^9 * tf / (1000 * tf + 12 * (75 + 25nN / L))``, rounded down, for each time the query names it.

Queries are worked off in groups of at most about ``GROUP_BYTES`` of text, each against all documents. Words are runs
of letters and digits, A-Z in lower case. Null and empty texts have no words: such documents are never found, and such
queries find nothing. Repeated rows count as documents and as queries of their own; rows that tie on score and id are in
any order, null ids last. Ids of documents must be whole numbers.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rankstats.llm.words import ALPHANUMERIC, Words, mixed, saved, small_batches, split_words, word_hashes

#: Word frequencies that the filters tell apart; a document at one level has the word less often than the next level.
LEVELS = np.array([1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 16, 20, 24, 32, 48, 64, 96, 128, 256, 512, 1024, 4096, 1 << 14, 1 << 17, 1 << 20, 1 << 40])
#: Filter bits that each entry sets, and the bits of a filter for each entry that it may hold.
HASHES, BITS_PER_ENTRY = 4, 16
#: A seed for each of these hashes.
SEEDS = np.arange(1, HASHES + 1, dtype=np.uint64) * np.uint64(0xD6E8FEB86659FD93)
#: Text of the queries that are sent to all tasks at once.
GROUP_BYTES = 1 << 22
#: Query words looked up at once in a block of documents.
LOOKUP_WORDS = 2048
NO_ID = np.iinfo(np.int64).max


class Counts(NamedTuple):
    """Distinct words of each document: keys are document * size of the vocabulary + word, in order."""

    keys: np.ndarray
    times: np.ndarray
    lengths: np.ndarray


def count_words(words: Words) -> Counts:
    lengths = np.diff(words.offsets)
    keys, times = np.unique(np.repeat(np.arange(len(lengths)), lengths) * max(1, len(words.vocabulary)) + words.codes, return_counts=True)
    return Counts(keys, times, lengths)


def contribution(times: np.ndarray, damping: np.ndarray) -> np.ndarray:
    """What a word adds per unit of weight if it occurs so often, for the length term of its document."""
    return 1_000_000_000 * times // (1000 * times + 12 * damping)


class Signatures:
    """The Bloom filters of some documents, sliced by bit, for documents of about the same number of entries."""

    def __init__(self, documents: np.ndarray, own: np.ndarray, entries: np.ndarray, most: int):
        self.documents, self.bits = documents, BITS_PER_ENTRY * most
        slices = np.zeros((self.bits, len(documents)), bool)
        for k in range(HASHES):
            slices[self._rows(entries, k), own] = True
        self.slices = np.packbits(slices, axis=1)

    def _rows(self, entries: np.ndarray, k: int) -> np.ndarray:
        """The filter bit that the k-th hash of each entry sets."""
        return ((mixed(entries + SEEDS[k]) >> np.uint64(32)) % np.uint64(self.bits)).astype(np.int64)

    def levels(self, hashes: np.ndarray) -> np.ndarray:
        """For each word and document, how many levels the word may have reached there."""
        reached = np.zeros((len(hashes), len(self.documents)), np.uint8)
        left, may = np.arange(len(hashes)), np.full((len(hashes), self.slices.shape[1]), 255, np.uint8)
        for level in range(len(LEVELS) - 1):
            entries = level_entries(hashes[left], level)
            for k in range(HASHES):
                may &= self.slices[self._rows(entries, k)]
            some = may.any(axis=1)
            left, may = left[some], may[some]
            if not len(left):
                break
            reached[left] += np.unpackbits(may, axis=1, count=len(self.documents))
        return reached


def level_entries(hashes: np.ndarray, level: np.ndarray | int) -> np.ndarray:
    return mixed(hashes ^ (np.atleast_1d(level).astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15))


def signatures(counts: Counts, hashes: np.ndarray) -> Iterator[Signatures]:
    """Filters for all documents with words; those with up to 64, 128, 256, ... entries share a size."""
    document, word = np.divmod(counts.keys, max(1, len(hashes)))
    reached = np.searchsorted(LEVELS, counts.times, side="right")
    size = np.bincount(document, weights=reached, minlength=len(counts.lengths)).astype(np.int64)
    step = np.where(size > 0, np.ceil(np.log2(np.maximum(size, 64))).astype(int), 0)
    entry = np.repeat(np.arange(len(word)), reached)
    level = np.arange(len(entry)) - np.repeat(np.cumsum(reached) - reached, reached)
    entries, owner = level_entries(hashes[word[entry]], level), document[entry]
    for own in np.unique(step[step > 0]):
        documents = np.flatnonzero(step == own)
        of_step = step[owner] == own
        yield Signatures(documents, np.searchsorted(documents, owner[of_step]), entries[of_step], 1 << int(own))


class Queries(NamedTuple):
    """Query i has words codes[offsets[i]:offsets[i + 1]] of the vocabulary."""

    offsets: np.ndarray
    codes: np.ndarray
    vocabulary: pa.Array

    def groups(self) -> Iterator[tuple[int, int]]:
        """Runs of queries with about ``LOOKUP_WORDS`` words together, or one longer query."""
        start = 0
        while start < len(self.offsets) - 1:
            end = max(start + 1, int(np.searchsorted(self.offsets, self.offsets[start] + LOOKUP_WORDS, side="right")) - 1)
            yield start, end
            start = end


def _totals(text: str, vocabulary: pa.Array):
    """Per task: how many documents hold each query word, then how many have words (word -1) and how many words (-2)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holding, totals = np.zeros(len(vocabulary), np.int64), np.zeros(2, np.int64)
        for batch in small_batches(batches, text):
            words = split_words(batch.column(text), ALPHANUMERIC)
            counts = count_words(words)
            of_query = pc.index_in(words.vocabulary, value_set=vocabulary).fill_null(-1).to_numpy()
            found = of_query[counts.keys % max(1, len(words.vocabulary))]
            holding += np.bincount(found[found >= 0], minlength=len(vocabulary))
            totals += [np.count_nonzero(counts.lengths), counts.lengths.sum()]
        some = np.flatnonzero(holding)
        yield pa.record_batch([pa.array(np.concatenate([some, [-1, -2]])), pa.array(np.concatenate([holding[some], totals]))], ["word", "n"])

    return run


class Best:
    """The best documents found so far for each query: scores, then ids, best first."""

    def __init__(self, queries: int, limit: int):
        self.limit = limit
        self.scores, self.ids = np.zeros((queries, limit), np.int64), np.full((queries, limit), NO_ID)

    def may_enter(self, query: int, bounds: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """Positions of documents that could still rank among the query's best, the highest bounds first."""
        last, last_id = self.scores[query, -1], self.ids[query, -1]
        some = np.flatnonzero((bounds > last) | ((bounds == last) & (bounds > 0) & (ids < last_id)))
        return some[np.argsort(-bounds[some], kind="stable")]

    def add(self, query: int, scores: np.ndarray, ids: np.ndarray) -> None:
        scores, ids = np.append(self.scores[query], scores), np.append(self.ids[query], ids)
        order = np.lexsort((ids, -scores))[: self.limit]
        self.scores[query], self.ids[query] = scores[order], ids[order]


def search_block(best: Best, queries: Queries, weights: np.ndarray, words: Words, ids: np.ndarray, totals: tuple[int, int]) -> None:
    """Rank a block of documents for all queries."""
    counts, size = count_words(words), max(1, len(words.vocabulary))
    damping = 75 + 25 * counts.lengths * totals[0] // max(1, totals[1])
    place = pc.index_in(queries.vocabulary, value_set=words.vocabulary).fill_null(-1).to_numpy()
    query_hashes = word_hashes(queries.vocabulary)
    for filters in signatures(counts, word_hashes(words.vocabulary)):
        documents = filters.documents
        # What a word adds at most, by the level it has reached: it occurs less often than the next level says.
        added = np.vstack([np.zeros(len(documents), np.int64), contribution(LEVELS[1:, None] - 1, damping[documents])])
        for first, last in queries.groups():
            codes, own = np.unique(queries.codes[queries.offsets[first] : queries.offsets[last]], return_inverse=True)
            most = np.take_along_axis(added, filters.levels(query_hashes[codes]), axis=0) * weights[codes, None]
            for query in range(first, last):
                start, end = queries.offsets[query : query + 2] - queries.offsets[first]
                bounds = most[own[start:end]].sum(axis=0)
                terms = queries.codes[queries.offsets[query] : queries.offsets[query + 1]]
                for _ in range(2):  # the likeliest ones first: their scores rule out most of the others
                    some = best.may_enter(query, bounds, ids[documents])
                    some = some if _ else some[: best.limit]
                    if len(some):
                        scores = exact_scores(counts, size, documents[some], place[terms], weights[terms], damping[documents[some]])
                        best.add(query, scores, ids[documents[some]])
                        bounds[some] = 0


def exact_scores(counts: Counts, size: int, documents: np.ndarray, words: np.ndarray, weights: np.ndarray, damping: np.ndarray) -> np.ndarray:
    """The scores of some documents for the words of a query; a word that no document of the block holds is -1."""
    words, weights = words[words >= 0], weights[words >= 0]
    wanted = documents[:, None] * size + words
    at = np.minimum(np.searchsorted(counts.keys, wanted), max(0, len(counts.keys) - 1))
    times = np.where(counts.keys[at] == wanted, counts.times[at], 0) if len(counts.keys) else np.zeros_like(wanted)
    return (contribution(times, damping[:, None]) * weights).sum(axis=1)


def _search_group(documents: DataFrame, queries: pd.DataFrame, limit: int) -> DataFrame:
    """(query, doc_id, score) of each task's best documents for one group of queries."""
    spark = documents.sparkSession
    words = split_words(pa.array(queries["text"], pa.string()), ALPHANUMERIC)
    own = Queries(words.offsets, words.codes, words.vocabulary)
    sums = documents.select("text").mapInArrow(_totals("text", own.vocabulary), "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    counted = {r.word: r.n for r in sums.collect()}  # one row per query word
    totals = counted.pop(-1, 0), counted.pop(-2, 0)
    weights = np.array([math.floor(1000 * math.log((2 * totals[0] + 2) / (2 * counted.get(i, 0) + 1))) for i in range(len(own.vocabulary))], np.int64)
    sent = spark.sparkContext.broadcast((own, weights, totals))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, weights, totals = sent.value
        best = Best(len(own.offsets) - 1, limit)
        for batch in small_batches(batches, "text"):
            ids = batch.column("doc_id").fill_null(NO_ID - 1).to_numpy()
            search_block(best, own, weights, split_words(batch.column("text"), ALPHANUMERIC), ids, totals)
        query, place = np.nonzero(best.scores)
        ids = best.ids[query, place]
        yield pa.record_batch([pa.array(query), pa.array(ids, mask=ids == NO_ID - 1), pa.array(best.scores[query, place])], ["query", "doc_id", "score"])

    return documents.mapInArrow(run, "query long, doc_id long, score long")


def ranked_search(
    documents: DataFrame, queries: DataFrame, limit: int = 20, doc_id: str = "doc_id", text: str = "text", query_id: str = "item_id", query_text: str = "text"
) -> DataFrame:
    """The ``limit`` best documents of each query with a score above 0: the query's id, rank, doc_id and score."""
    kept = documents.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    own = saved(queries.select(F.col(query_id).alias("id"), F.coalesce(F.col(query_text), F.lit("")).alias("text"), F.monotonically_increasing_id().alias("row")), "search-queries")
    size = own.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups = 1 + size // GROUP_BYTES
    found = []
    for group in range(groups):
        part = own.filter(F.pmod(F.xxhash64("row"), F.lit(groups)) == group).select("row", "text").toPandas()
        best = _search_group(kept, part, limit)
        rows = documents.sparkSession.createDataFrame(part[["row"]].reset_index(names="query"), "query long, row long")
        found.append(best.join(F.broadcast(rows), "query").drop("query"))
    order = F.col("score").desc(), F.col("doc_id").asc_nulls_last()
    # Every task sends its best ones. They are thinned out in parts first, so that a query's rows don't all meet in one task.
    some = reduce(DataFrame.unionByName, found).withColumn("_part", F.pmod(F.spark_partition_id(), F.lit(64)))
    some = some.withColumn("_at", F.row_number().over(Window.partitionBy("row", "_part").orderBy(*order))).filter(F.col("_at") <= limit)
    ranked = some.withColumn("rank", F.row_number().over(Window.partitionBy("row").orderBy(*order))).filter(F.col("rank") <= limit)
    return ranked.join(own.select("row", "id"), "row").select(F.col("id").alias(query_id), "rank", "doc_id", "score")
