"""Language-model scores by deleted interpolation of word n-grams.

A token's probability mixes the maximum-likelihood estimates of the word pair, of the single word and of any word at
all. How much each counts depends on how often the context word occurs; the weights of each class of context frequency
are learnt by expectation maximisation on deleted counts, that is, with each training token left out of the counts
that predict it.

Counts cover the whole corpus and don't fit into one process. Documents are dealt into blocks by their ids. Every block
sends each distinct n-gram once, with its count, to the bucket that its hash falls into; buckets add up the counts and
answer each block. So a word that makes up a tenth of the corpus costs one entry a block, and there are no hot keys.

Tokens are the words between ASCII white space, with A-Z in lower case, and one end token. Null and empty texts consist
of just the end token. Documents with a null or repeated id are scored one by one; an empty table gives an empty
result. Without any training text all words are equally unknown.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankstats.llm.words import LOWER_ASCII, mixed, saved, split_words, word_hashes

BLOCK_DOCUMENTS = 4096
#: Classes of context frequency: none, then by powers of two.
CLASSES = 24
#: Steps per power of two in the table of deleted probabilities that the weights are learnt from.
STEPS = 8
END = np.uint64(0x5851F42D4C957F2D)
#: Bits of a key besides those that name its bucket; the more documents, the more buckets and so bits.
KEY_BITS = 48


class Grams(NamedTuple):
    """A block's distinct n-grams in order, and for every token its own, its pair's and its context's number."""

    keys: np.ndarray
    word: np.ndarray
    pair: np.ndarray
    context: np.ndarray
    ends: np.ndarray


def grams(texts: pd.Series) -> Grams:
    """Number a block's words and word pairs. Each text's first token follows an end token. Odd keys are words."""
    unpack = zstandard.ZstdDecompressor().decompress
    words = split_words(pa.array([unpack(t) for t in texts], pa.binary()), LOWER_ASCII)
    ends = words.offsets[1:] + np.arange(len(texts))
    # Words are hashed and sorted once each, not once a token; the last code is the end token's.
    hashes = np.append(word_hashes(words.vocabulary), END)
    codes = np.full(len(words.codes) + len(texts), len(hashes) - 1, np.int32)
    inside = np.ones(len(codes), bool)
    inside[ends] = False
    codes[inside] = words.codes
    del words, inside
    # The texts are not needed any more, and other tasks of the machine can use their memory.
    pa.default_memory_pool().release_unused()
    one = np.uint64(1)
    singles, single = np.unique(mixed(hashes) | one, return_inverse=True)
    pairs = hashes[codes]
    pairs += np.concatenate([[END], pairs[:-1]]) * np.uint64(0xD6E8FEB86659FD93)
    pairs, pair = np.unique(mixed(pairs) & ~one, return_inverse=True)
    keys = np.concatenate([singles, pairs])
    order = np.argsort(keys)
    place = np.empty(len(keys), np.int32)
    place[order] = np.arange(len(keys), dtype=np.int32)
    word = place[single][codes]
    return Grams(keys[order], word, place[len(singles) + pair], np.concatenate([[word[ends[-1]]], word[:-1]]), ends)


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compress the texts, which are kept on disk until they are scored."""
    pack = zstandard.ZstdCompressor(level=3).compress
    for batch in batches:
        texts = pa.array([pack((t or "").encode()) for t in batch.column("text").to_pylist()], pa.binary())
        yield pa.record_batch([batch.column("id"), texts, batch.column("learn")], ["id", "text", "learn"])


def _planes(values: np.ndarray, width: int) -> bytes:
    """The lowest ``width`` bytes of each number, all first bytes before all second ones, which compresses better."""
    return values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes()


def _numbers(planes: pd.Series, width: int) -> np.ndarray:
    """The numbers of several rows, one after another."""
    parts = [np.frombuffer(p, np.uint8).reshape(width, -1).T for p in planes]
    whole = np.zeros((sum(map(len, parts)), 8), np.uint8)
    whole[:, :width] = np.concatenate(parts)
    return whole.reshape(-1).view("<u8")


def _send(bucket_bits: int):
    """Rows (bucket, block, keys, counts): the block's n-grams and how often its training texts hold them."""

    def run(docs: pd.DataFrame) -> pd.DataFrame:
        own = grams(docs["text"])
        learn = np.repeat(docs["learn"].to_numpy(), np.diff(np.concatenate([[-1], own.ends])))
        counts = np.bincount(own.word[learn], minlength=len(own.keys)) + np.bincount(own.pair[learn], minlength=len(own.keys))
        bounds = np.searchsorted((own.keys >> np.uint64(64 - bucket_bits)) if bucket_bits else own.keys * np.uint64(0), np.arange((1 << bucket_bits) + 1))
        short = _short(own.keys, bucket_bits)
        parts = [(b, int(docs["block"].iloc[0]), _planes(short[x:y], KEY_BITS // 8), _planes(counts[x:y], 4)) for b, (x, y) in enumerate(zip(bounds, bounds[1:]))]
        return pd.DataFrame(parts, columns=["bucket", "block", "keys", "counts"])

    return run


def _short(keys: np.ndarray, bucket_bits: int) -> np.ndarray:
    """The KEY_BITS bits after those of the bucket, the last bit being the key's own."""
    high = (keys << np.uint64(bucket_bits)) >> np.uint64(64 - KEY_BITS)
    return (high & ~np.uint64(1)) | (keys & np.uint64(1))


def _answer(parts: pd.DataFrame) -> pd.DataFrame:
    """Rows (block, bucket, counts, tokens, words): each block's n-grams counted over all blocks."""
    keys, number = np.unique(_numbers(parts["keys"], KEY_BITS // 8), return_inverse=True)
    total = np.bincount(number, weights=_numbers(parts["counts"], 4), minlength=len(keys)).astype(np.int64)
    is_word = keys % np.uint64(2) == 1
    ends = np.cumsum([len(c) // 4 for c in parts["counts"]])
    answers = [_planes(a, 5) for a in np.split(total[number], ends[:-1])]
    return pd.DataFrame({"block": parts["block"], "bucket": parts["bucket"], "counts": answers, "tokens": total[is_word].sum(), "words": int((total[is_word] > 0).sum())})


class Counts(NamedTuple):
    """For every token how often its pair, its context and itself occur in training; all tokens and all words there."""

    pair: np.ndarray
    context: np.ndarray
    word: np.ndarray
    tokens: int
    words: int


def _counts(own: Grams, answers: pd.DataFrame) -> Counts:
    answers = answers.sort_values("bucket")
    total = _numbers(answers["counts"], 5).astype(np.int64)
    # Two pairs can share a key, rarely; a pair still never counts more than its context.
    return Counts(np.minimum(total[own.pair], total[own.context]), total[own.context], total[own.word], int(answers["tokens"].sum()), int(answers["words"].sum()))


def _class(context: np.ndarray) -> np.ndarray:
    """Contexts that never occur have a class of their own: pairs say nothing there, so they get no weight."""
    return np.minimum(np.log2(np.maximum(context, 1)).astype(np.int64) + (context > 0), CLASSES - 1)


def _deleted(docs: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
    """How many training tokens have which deleted probabilities: rows (class, pair, word, n), in steps of log2."""
    own = grams(docs["text"])
    c = _counts(own, answers)
    learn = np.repeat(docs["learn"].to_numpy(), np.diff(np.concatenate([[-1], own.ends])))
    pair, context, word = c.pair[learn] - 1, c.context[learn] - 1, c.word[learn] - 1
    step = lambda n, of: np.where(n > 0, np.round(-STEPS * np.log2(np.maximum(n, 1) / np.maximum(of, 1))), -1).astype(np.int64)
    cells = (_class(context) << 40) + ((step(pair, context) + 1) << 20) + step(word, c.tokens - 1) + 1
    cells, n = np.unique(cells, return_counts=True)
    return pd.DataFrame({"cell": cells, "n": n, "words": c.words})


def learn_weights(cells: np.ndarray, n: np.ndarray, words: int, rounds: int = 50) -> np.ndarray:
    """Weights of pair, word and any word for each class, by expectation maximisation."""
    chance = lambda step: np.where(step > 0, 2.0 ** (-(step - 1) / STEPS), 0)
    kinds = np.stack([chance((cells >> 20) & 0xFFFFF), chance(cells & 0xFFFFF), np.full(len(cells), 1 / (words + 1))], axis=1)
    group = cells >> 40
    weights = np.full((CLASSES, 3), 1 / 3)
    for _ in range(rounds):
        parts = weights[group] * kinds
        parts *= (n / parts.sum(axis=1))[:, None]
        # One token of each kind besides keeps every weight above zero.
        weights = 1.0 + np.stack([np.bincount(group, parts[:, k], CLASSES) for k in range(3)], axis=1)
        weights /= weights.sum(axis=1, keepdims=True)
    return weights


def _score(weights: np.ndarray):
    def run(docs: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        own = grams(docs["text"])
        c = _counts(own, answers)
        mix = weights[_class(c.context)]
        chance = mix[:, 0] * c.pair / np.maximum(c.context, 1) + mix[:, 1] * c.word / max(c.tokens, 1) + mix[:, 2] / (c.words + 1)
        base = np.log10((c.word + 0.5) / (c.tokens + 0.5 * (c.words + 1)))
        starts = np.concatenate([[0], own.ends[:-1] + 1])
        by_text = lambda values: np.add.reduceat(values, starts)
        return pd.DataFrame(
            {"id": docs["id"], "n_tokens": own.ends - starts + 1, "n_known": by_text((c.word > 0).astype(np.int64)), "train_tokens": c.tokens, "base_score": by_text(base), "score": by_text(np.log10(chance))}
        )

    return run


def language_scores(documents: DataFrame, learn: Column, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Every document's score under a model of the documents for which ``learn`` holds.

    Columns: the id, n_tokens, n_known (tokens that occur in training), train_tokens, base_score (by single words with
    half a count added to each) and score; scores are log10 probabilities of the whole text.
    """
    blocks = max(1, round(documents.count() / BLOCK_DOCUMENTS))
    bucket_bits = max(0, blocks - 1).bit_length()
    texts = documents.select(F.col(doc_id).alias("id"), F.col(text).alias("text"), F.coalesce(learn, F.lit(False)).alias("learn"))
    packed = texts.mapInArrow(_packed, f"id {texts.schema[0].dataType.simpleString()}, text binary, learn boolean")
    dealt = packed.withColumn("block", F.pmod(F.xxhash64("id", "text"), F.lit(blocks)).cast("int"))
    dealt = dealt.repartition(blocks, "block").persist(StorageLevel.DISK_ONLY)
    sent = dealt.groupBy("block").applyInPandas(_send(bucket_bits), "bucket int, block int, keys binary, counts binary")
    answers = saved(sent.groupBy("bucket").applyInPandas(_answer, "block int, bucket int, counts binary, tokens long, words long"), "gram-counts")
    both = lambda: dealt.groupBy("block").cogroup(answers.groupBy("block"))
    cells = both().applyInPandas(_deleted, "cell long, n long, words long").groupBy("cell").agg(F.sum("n").alias("n"), F.max("words").alias("words")).toPandas()
    weights = learn_weights(cells["cell"].to_numpy(np.int64), cells["n"].to_numpy(np.float64), int(cells["words"].max()) if len(cells) else 0)
    kind = dealt.schema["id"].dataType.simpleString()
    scores = saved(both().applyInPandas(_score(weights), f"id {kind}, n_tokens long, n_known long, train_tokens long, base_score double, score double"), "language-scores")
    dealt.unpersist()
    return scores.withColumnRenamed("id", doc_id)
