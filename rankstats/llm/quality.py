"""Text quality from supervised subword embeddings.

A text is the average of learned vectors of its words, their character n-grams and its word pairs, all hashed into a
fixed number of buckets, followed by a softmax over two classes. Vectors and output weights are trained together by stochastic
gradient descent in numpy on a bounded sample of labelled texts. The average and the output layer are linear, so a
trained model folds into one number per bucket, and texts are scored batch by batch from their distinct words.

Null and empty texts have no words; they are scored from the end-of-text feature that every text carries. Rows with
repeated or null ids are scored one by one like any other. Labels that are null, or whose text is missing, teach
nothing; without any label every text scores 0.5.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankstats.llm.words import Words, mixed, small_batches, split_words, word_hashes

BUCKETS = 1 << 16
#: Buckets of their own: the end that every text has, and a word that follows itself, whichever word it is.
END_OF_TEXT, REPEATED = 0, 1
#: Labelled texts to learn from at most. Their features are at most BUCKETS numbers each.
SAMPLE_TEXTS = 2000


class Model(NamedTuple):
    """The log odds of the good class that each bucket adds, before averaging, and their constant part."""

    weights: np.ndarray
    bias: float


def subwords(vocabulary: pa.Array, shortest: int = 3, longest: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """(word number, bucket) of every word and of its character n-grams, where a space marks either end of a word."""
    spelled = f" {' '.join(vocabulary.to_pylist())} ".encode("utf-32-le", "surrogatepass")
    chars = np.frombuffer(spelled, np.uint32).astype(np.uint64)
    spaces = np.cumsum(chars == 32)
    owners, grams = [np.arange(len(vocabulary))], [word_hashes(vocabulary)]
    for n in range(shortest, longest + 1):
        count = len(chars) - n + 1
        if count <= 0:
            break
        total = np.full(count, n, np.uint64)
        for k in range(n):
            total = total * np.uint64(0x100000001B3) + chars[k : k + count]
        within = np.flatnonzero(spaces[n - 2 : n - 2 + count] == spaces[:count])
        owners.append(spaces[within] - 1)
        grams.append(mixed(total[within]))
    return np.concatenate(owners), _bucket(np.concatenate(grams))


def word_pairs(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """(bucket of each word with the one after it, whether there is one in the same text)."""
    hashes = word_hashes(words.vocabulary)[words.codes]
    after = np.append(hashes[1:], np.uint64(0))[: len(hashes)]
    last = np.zeros(len(hashes), bool)
    last[words.offsets[1:][np.diff(words.offsets) > 0] - 1] = True
    return np.where(after == hashes, REPEATED, _bucket(mixed(hashes * np.uint64(0xD6E8FEB86659FD93) + after))), ~last


def _bucket(hashes: np.ndarray) -> np.ndarray:
    return (hashes % np.uint64(BUCKETS - 2)).astype(np.int64) + 2


def _features(doc_id: str, text: str, label: str):
    """Each text's distinct buckets and their shares of its average."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, text, 1 << 20):
            words = split_words(batch.column(text))
            owner, bucket = subwords(words.vocabulary)
            bucket = bucket[np.argsort(owner, kind="stable")]
            sizes = np.bincount(owner, minlength=len(words.vocabulary))
            starts = np.cumsum(sizes) - sizes
            pairs, paired = word_pairs(words)
            rows = []
            for a, b in zip(words.offsets, words.offsets[1:]):
                own, times = np.unique(words.codes[a:b], return_counts=True)
                size = sizes[own]
                at = np.arange(size.sum()) + np.repeat(starts[own] - (np.cumsum(size) - size), size)
                total = np.bincount(bucket[at], weights=np.repeat(times, size), minlength=BUCKETS)
                total += np.bincount(pairs[a:b][paired[a:b]], minlength=BUCKETS)
                total[END_OF_TEXT] += 1
                found = np.flatnonzero(total)
                rows.append((found.astype(np.int32), (total[found] / total.sum()).astype(np.float32)))
            parts = [pa.array([r[0] for r in rows], pa.list_(pa.int32())), pa.array([r[1] for r in rows], pa.list_(pa.float32()))]
            yield pa.record_batch([batch.column(doc_id), batch.column(label), *parts], ["place", "label", "buckets", "shares"])

    return run


def fit(examples: list[tuple[int, np.ndarray, np.ndarray]], dimensions: int = 8, epochs: int = 5, rate: float = 0.5, seed: int = 1) -> Model:
    """Train bucket vectors and the softmax layer by stochastic gradient descent over (label, buckets, shares)."""
    rng = np.random.default_rng(seed)
    vectors = rng.uniform(-1 / dimensions, 1 / dimensions, (BUCKETS, dimensions)).astype(np.float32)
    output, bias = np.zeros((dimensions, 2), np.float32), np.zeros(2, np.float32)
    steps, done = max(1, epochs * len(examples)), 0
    for _ in range(epochs):
        for i in rng.permutation(len(examples)):
            label, buckets, shares = examples[i]
            own = vectors[buckets]
            hidden = shares @ own
            scores = np.exp((z := hidden @ output + bias) - z.max())
            error = scores / scores.sum()
            error[label] -= 1
            error *= rate * (1 - done / steps)
            # A bucket's share is small, so its step is scaled up by the number of buckets that the text averages over.
            vectors[buckets] = own - np.outer(shares * min(len(buckets), 50), output @ error)
            output -= np.outer(hidden, error)
            bias -= error
            done += 1
    return Model(vectors @ (output[:, 1] - output[:, 0]), float(bias[1] - bias[0]))


def train_quality(documents: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", label: str = "quality", sample_texts: int = SAMPLE_TEXTS) -> Model:
    """Learn label 1 against 0 from at most ``sample_texts`` labelled texts, drawn by a hash of their ids."""
    place = F.xxhash64(doc_id)
    chosen = (
        labels.filter(F.col(label).isin(0, 1) & F.col(doc_id).isNotNull())
        .select(F.col(doc_id).alias("_id"), place.alias("_place"), F.col(label).cast("int").alias("_label"))
        .orderBy("_place", "_id", "_label")
        .limit(sample_texts)
    )
    texts = documents.select(F.col(doc_id).alias("_id"), F.col(text).alias("_text"))
    # The sample has a fixed size, so sending it to every task, and its features to one, is safe.
    sample = texts.join(F.broadcast(chosen), "_id").select("_place", "_text", "_label")
    features = sample.mapInArrow(_features("_place", "_text", "_label"), "place long, label int, buckets array<int>, shares array<float>")
    trained = features.repartition(1).mapInArrow(_train, "weights array<float>, bias double").first()
    return Model(np.array(trained["weights"], np.float32), trained["bias"])


def _train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    examples = []
    for batch in batches:
        buckets, shares = batch.column("buckets"), batch.column("shares")
        starts = buckets.offsets.to_numpy() - buckets.offsets[0].as_py()
        flat, part = buckets.flatten().to_numpy(), shares.flatten().to_numpy()
        for place, label, a, b in zip(batch.column("place").to_pylist(), batch.column("label").to_pylist(), starts, starts[1:]):
            examples.append((place, label, flat[a:b], part[a:b]))
    examples.sort(key=lambda e: (e[0], e[1], len(e[2])))
    model = fit([e[1:] for e in examples])
    yield pa.record_batch([pa.array([model.weights], pa.list_(pa.float32())), pa.array([model.bias])], ["weights", "bias"])


def score_texts(texts: pa.Array, model: Model) -> np.ndarray:
    """The probability of the good class for each text."""
    words = split_words(texts)
    owner, bucket = subwords(words.vocabulary)
    added = np.bincount(owner, weights=model.weights[bucket], minlength=len(words.vocabulary))[words.codes]
    count = np.bincount(owner, minlength=len(words.vocabulary))[words.codes]
    pairs, paired = word_pairs(words)
    added, count = added + model.weights[pairs] * paired, count + paired
    added, count = (np.concatenate([[0], np.cumsum(x)])[words.offsets] for x in (added, count))
    odds = (np.diff(added) + model.weights[END_OF_TEXT]) / (np.diff(count) + 1) + model.bias
    return 1 / (1 + np.exp(-odds))


def quality_scores(documents: DataFrame, model: Model, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(id, score from 0 to 1) of every document; higher means that the good label is likelier."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, text):
            yield pa.record_batch([batch.column(doc_id), pa.array(score_texts(batch.column(text), model))], [doc_id, "score"])

    kept = documents.select(doc_id, text)
    return kept.mapInArrow(run, f"`{doc_id}` {kept.schema[0].dataType.simpleString()}, score double")


def keep_good(documents: DataFrame, model: Model, least: float, text: str = "text") -> DataFrame:
    """The documents that score at least ``least``, with all their columns."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, text):
            yield batch.filter(pa.array(score_texts(batch.column(text), model) >= least))

    return documents.mapInArrow(run, documents.schema)
