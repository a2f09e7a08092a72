"""Nearest vectors by cosine over balanced posting lists.

A bounded sample is split in halves again and again, each time at the median between two centres, until the parts are
small; the parts' means are the centroids, so posting lists come out balanced. Centroids are linked to their nearest
ones, and this graph is searched in memory. A vector goes to its nearest centroid's list, and if it lies near a
boundary also to the lists of other centroids that are hardly farther. A query reads the lists whose centroids are at
most a set ratio farther than its nearest one. Lists are read in parts of bounded size, each compared with all queries
that want it, and every reported score is computed on the original vectors in double precision.

Vectors that are null, zero, hold null or non-finite components, or have another length than most take no part. Of
equal vectors only the smallest ids that any query can return are stored, so copies don't fill up lists. Queries that
find too few neighbours in their lists are compared with all vectors. Rows without an id take no part; an empty table
gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rankstats.llm.words import saved

SAMPLE_VECTORS = 32_768
LIST_VECTORS = 256
MOST_LISTS = 4096
#: A query reads one in so many lists. On a million random vectors of 64 dimensions this finds 0.95 of the neighbours.
LISTS_PER_READ = 16
#: Rows of one list, and queries that read it, that are compared in one task.
PART_VECTORS = 20_000


class Centroids(NamedTuple):
    """Unit centroids, for each the numbers of its nearest ones, and where searches start."""

    points: np.ndarray
    links: np.ndarray
    starts: np.ndarray


def unit(vectors: np.ndarray) -> np.ndarray:
    """Vectors scaled to length one."""
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def balanced_centroids(sample: np.ndarray, lists: int, links: int = 24, seed: int = 1) -> Centroids:
    """Halve the sample until there are ``lists`` parts, and link the parts' centroids."""
    rng, parts = np.random.default_rng(seed), [sample]
    while len(parts) < lists:
        parts.sort(key=len)
        part = parts.pop()
        if len(part) < 2:
            parts.append(part)
            break
        a, b = part[rng.choice(len(part), 2, replace=False)]
        for _ in range(8):
            side = part @ (a - b)
            order = np.argsort(-side, kind="stable")
            half = len(part) // 2
            a, b = part[order[:half]].mean(axis=0), part[order[half:]].mean(axis=0)
        parts += [part[order[:half]], part[order[half:]]]
    points = np.array([p.mean(axis=0) for p in parts])
    points = (points / np.maximum(np.linalg.norm(points, axis=1, keepdims=True), 1e-9)).astype(np.float32)
    near = np.argsort(-(points @ points.T), axis=1, kind="stable")[:, : links + 1]
    # A few links to centroids anywhere keep all parts of the graph reachable.
    far = rng.integers(0, len(points), (len(points), 4))
    return Centroids(points, np.hstack([near, far]), np.linspace(0, len(points) - 1, min(len(points), 48)).astype(np.int64))


def search_centroids(vectors: np.ndarray, centroids: Centroids, width: int) -> tuple[np.ndarray, np.ndarray]:
    """(numbers, distances) of up to ``width`` near centroids per vector, nearest first, by walks along the graph."""
    points, count = centroids.points, len(centroids.points)
    found = np.broadcast_to(centroids.starts, (len(vectors), len(centroids.starts)))
    seen = np.zeros((len(vectors), count), bool)
    score = np.full((len(vectors), count), -2, np.float32)
    rows = np.arange(len(vectors))[:, None]
    width = min(width, count)
    for _ in range(count):
        fresh = ~seen[rows, found]
        if not fresh.any():
            break
        at, column = np.nonzero(fresh)
        which = found[at, column]
        score[at, which] = np.einsum("ij,ij->i", vectors[at], points[which])
        seen[at, which] = True
        best = np.argpartition(-score, width - 1, axis=1)[:, :width]
        best = np.where(score[rows, best] > -2, best, centroids.starts[0])
        found = centroids.links[best[:, : max(8, width)]].reshape(len(vectors), -1)
    best = np.argsort(-score, axis=1, kind="stable")[:, :width]
    return best, np.sqrt(np.maximum(0, 2 - 2 * score[rows, best]))


def _choose(id_column: str, centroids: Centroids, width: int, ratio: float):
    """Rows (list, id, embedding) for every list whose centroid is at most ``ratio`` times as far as the nearest."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, 1024):
                batch = whole.slice(start, 1024)
                vectors = unit(_matrix(batch.column("embedding"))).astype(np.float32)
                lists, distance = search_centroids(vectors, centroids, width)
                row, column = np.nonzero(distance <= ratio * distance[:, :1] + 1e-6)
                kept = batch.take(pa.array(row))
                yield pa.record_batch([pa.array(lists[row, column].astype(np.int32)), kept.column(id_column), kept.column("embedding")], ["list", id_column, "embedding"])

    return run


def _matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)


def nearest(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> pd.DataFrame:
    """Each query's k nearest of some vectors, itself left out; ties go to smaller ids."""
    own, norms = np.linalg.norm(queries, axis=1), np.linalg.norm(vectors, axis=1)
    found = []
    for start in range(0, len(queries), 256):
        rough = (queries[start : start + 256] / own[start : start + 256, None]) @ (vectors / norms[:, None]).T
        for i, scores in enumerate(rough, start):
            scores[ids == query_ids[i]] = -np.inf
            least = np.partition(scores, -k)[-k] if len(scores) > k else -2
            near = np.flatnonzero(scores >= least - 1e-9)
            exact = (vectors[near] * queries[i]).sum(axis=1) / (norms[near] * own[i])
            best = np.lexsort((ids[near], -exact))[:k]
            found.append(pd.DataFrame({"query_id": query_ids[i], "vec_id": ids[near][best], "score": exact[best]}))
    return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})


def _compare(k: int):
    def run(queries: pd.DataFrame, postings: pd.DataFrame) -> pd.DataFrame:
        if queries.empty or postings.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        stack = lambda rows: np.stack(rows["embedding"].to_numpy()).astype(np.float64)
        return nearest(stack(queries), queries["query_id"].to_numpy(), stack(postings), postings["vec_id"].to_numpy(), k)

    return run


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: all components are finite and not all are zero."""
    finite = F.forall(vector, lambda x: F.coalesce((F.abs(x) < float("inf")) & ~F.isnan(x), F.lit(False)))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 5, vec_id: str = "vec_id", embedding: str = "embedding", boundary_ratio: float = 1.1, search_ratio: float = 1.4, least_width: int = 64) -> DataFrame:
    """(query_id, rank, vec_id, score): the k nearest vectors found for each row where ``is_query`` holds.

    ``boundary_ratio`` and ``search_ratio`` say how much farther than the nearest centroid another one may lie for a
    vector to be stored in its list, and for a query to read it. A query reads at most one in ``LISTS_PER_READ`` lists, or
    ``least_width`` where that is more, so it sees the same share of a large table whatever its size.
    """
    own = vectors.select(F.col(vec_id).cast("long").alias("vec_id"), F.col(embedding).alias("embedding"), F.coalesce(is_query, F.lit(False)).alias("_query"))
    own = own.filter(usable(F.col("embedding")) & F.col("vec_id").isNotNull())
    length, asking = own.agg(F.mode(F.size("embedding"), deterministic=True), F.count_if("_query")).first()
    own = own.filter(F.size("embedding") == (length or 0))
    # Of equal vectors a query returns at most the k smallest ids, besides its own.
    copies = Window.partitionBy("embedding").orderBy("vec_id")
    stored = saved(own.select("vec_id", "embedding").withColumn("_copy", F.row_number().over(copies)).filter(F.col("_copy") <= k + 1).drop("_copy"), "vectors")
    queries = own.filter("_query").select(F.col("vec_id").alias("query_id"), "embedding")
    count = stored.count()
    drawn = stored.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_VECTORS).select("embedding").toPandas()
    if not count:
        return queries.select("query_id", F.lit(0).alias("rank"), F.lit(0).cast("long").alias("vec_id"), F.lit(0.0).alias("score")).limit(0)
    lists = min(MOST_LISTS, max(1, round(count / LIST_VECTORS)))
    centroids = balanced_centroids(unit(np.stack(drawn["embedding"].to_numpy()).astype(np.float64)), lists)
    kind = stored.schema["embedding"].dataType.simpleString()
    parts = max(1, round(4 * count / lists / PART_VECTORS))
    postings = stored.mapInArrow(_choose("vec_id", centroids, 8, boundary_ratio), f"list int, vec_id long, embedding {kind}")
    postings = saved(postings.withColumn("part", F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int")), "posting-lists")
    width = max(least_width, lists // LISTS_PER_READ)
    # Both the rows of a list and the queries that read it are split, and every part of one meets every part of the other.
    asked_parts = max(1, round(2 * asking * min(width, lists) / lists / PART_VECTORS))
    every = lambda count, name: F.explode(F.sequence(F.lit(0), F.lit(count - 1))).alias(name)

    def search(asked: DataFrame) -> DataFrame:
        asked = asked.withColumn("asked_part", F.pmod(F.xxhash64("query_id"), F.lit(asked_parts)).cast("int"))
        key = "list", "part", "asked_part"
        pairs = asked.select("*", every(parts, "part")).groupBy(*key).cogroup(postings.select("*", every(asked_parts, "asked_part")).groupBy(*key))
        found = pairs.applyInPandas(_compare(k), "query_id long, vec_id long, score double").distinct()
        order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")

    result = saved(search(queries.mapInArrow(_choose("query_id", centroids, width, search_ratio), f"list int, query_id long, embedding {kind}")), "neighbours")
    complete = result.filter(F.col("rank") == min(k, count - 1)).select("query_id")
    short = queries.join(complete, "query_id", "left_anti")
    if count == 1 or short.isEmpty():
        return result
    everywhere = short.select(F.explode(F.sequence(F.lit(0), F.lit(len(centroids.points) - 1))).alias("list"), "query_id", "embedding")
    return result.join(short.select("query_id"), "query_id", "left_anti").unionByName(search(everywhere))
