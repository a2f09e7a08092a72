"""Ranked search, token alignment and exact duplicates against plain versions. All texts are made up."""

import hashlib
import os
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

import brute
from rankstats.llm import alignment, exact, search

TEXTS = [
    (1, "The quick brown fox; the QUICK brown dog."),
    (2, "the quick brown fox the quick brown dog"),
    (2, "A second text under the same id, with a fox."),
    (None, "No id, but a fox and a dog."),
    (None, "No id, but a fox and a dog."),
    (3, None),
    (4, ""),
    (5, " "),
    (6, "..., --- !"),
    (7, "fox " * 3000 + "dog"),
    (8, "É ünï 中文 fox퟿ \n\n  x  y \t<|endoftext|> </s> it's 12345"),
    (9, "a▁b fox"),
    (10, "  two spaces in front and one behind "),
] + [(i, f"dog {'fox ' * (i % 7)}and {i % 5} more words") for i in range(20, 90)]


@pytest.fixture(scope="module")
def documents(spark):
    """Columns named like the results' must not get in the way."""
    return spark.createDataFrame([(i, t, 0, "x") for i, t in TEXTS], "doc_id long, text string, score int, digest string").repartition(5)


def test_ranked_search_equals_scoring_every_document(spark, documents, monkeypatch):
    queries = [(1, "Fox!"), (2, "quick DOG dog unheard-of"), (3, None), (4, "..."), (5, "and 3 more É"), (None, "brown"), (1, "more words " * 40)]
    items = spark.createDataFrame(queries, "item_id long, text string")
    by_id = lambda rows: sorted(map(tuple, rows), key=str)
    for limit in (1, 20, 200):
        assert by_id(search.ranked_search(documents, items, limit).collect()) == by_id(brute.ranked(TEXTS, queries, limit))
    monkeypatch.setattr(search, "GROUP_BYTES", 16)
    assert by_id(search.ranked_search(documents, items).collect()) == by_id(brute.ranked(TEXTS, queries))
    assert search.ranked_search(documents.limit(0), items).count() == search.ranked_search(documents, items.limit(0)).count() == 0


def test_signatures_never_report_too_little():
    rng = np.random.default_rng(3)
    texts = pa.array([" ".join(f"w{i}" for i in rng.zipf(1.3, n) % 5000) for n in (0, 1, 30, 500, 20_000, 60, 60)])
    words = search.split_words(texts)
    hashes, counts = search.word_hashes(words.vocabulary), search.count_words(words)
    times = np.zeros((len(texts), len(hashes)), np.int64)
    times[np.divmod(counts.keys, len(hashes))] = counts.times
    seen, excess = 0, []
    for filters in search.signatures(counts, hashes):
        true = np.searchsorted(search.LEVELS, times[filters.documents].T, side="right")
        excess.append((filters.levels(hashes) - true).ravel())
        seen += len(filters.documents)
    excess = np.concatenate(excess)
    assert seen == 6 and excess.min() == 0 and (excess > 0).mean() < 0.01


def test_aligned_tokens_equal_a_plain_alignment(documents, monkeypatch):
    columns = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    want = sorted(brute.aligned(TEXTS, os.environ["TOKENIZER_DIR"]), key=str)
    assert sorted(map(tuple, alignment.aligned_tokens(documents).select(columns).collect()), key=str) == want
    assert alignment.aligned_tokens(documents.limit(0)).count() == 0


def test_products_of_sparse_matrices(monkeypatch):
    monkeypatch.setattr(alignment, "PRODUCT_ENTRIES", 7)
    cuts = lambda n: np.concatenate([[0], np.sort(np.random.default_rng(n).choice(np.arange(1, 40), n, replace=False)), [40]])
    a, b = (alignment.Rows(cuts(n), np.arange(40)) for n in (9, 15))
    full = lambda m: np.array([np.isin(np.arange(40), m.columns[s:e]) for s, e in zip(m.starts, m.starts[1:])], int)
    got = np.zeros((10, 16), int)
    for i, j, n in alignment.product(a, alignment.transposed(b, 40)):
        got[i, j] += n
    assert (got == full(a) @ full(b).T).all()


@pytest.mark.parametrize("counters", [1, 3, 10_000])
def test_one_row_of_each_text_stays(documents, counters):
    found = exact.exact_duplicates(documents, counters=counters).collect()
    groups = defaultdict(list)
    for i, t in TEXTS:
        groups[hashlib.sha256((t or "").encode()).hexdigest()].append(i)
    assert len(found) == len(TEXTS)
    for digest, ids in groups.items():
        rows = [r for r in found if r.text_sha256 == digest]
        last = max((i for i in ids if i is not None), default=None)
        assert sorted((r.doc_id for r in rows), key=str) == sorted(ids, key=str)
        assert all((r.keep_id, r.group_size) == (last, len(ids)) for r in rows)
        assert [r.doc_id for r in rows if r.kept] == [last]
    assert exact.exact_duplicates(documents.limit(0)).count() == 0


def test_summaries_keep_every_frequent_digest():
    rng = np.random.default_rng(1)
    drawn = np.concatenate([np.full(3000, 7), np.full(1500, 8), rng.integers(100, 9000, 5500)])
    rng.shuffle(drawn)
    summary = pa.table({"digest": pa.array([], pa.binary()), "rows": pa.array([], pa.int64())})
    for part in np.split(drawn, 20):
        own = pa.table({"digest": pa.array([str(v).encode() for v in part], pa.binary()), "rows": pa.array(np.ones(len(part), np.int64))})
        summary = exact.misra_gries(pa.concat_tables([summary, own]), 9)
    kept = dict(zip(summary["digest"].to_pylist(), summary["rows"].to_pylist()))
    assert len(kept) <= 9 and 3000 >= kept[b"7"] >= 3000 - 1000 and 1500 >= kept[b"8"] >= 1500 - 1000
