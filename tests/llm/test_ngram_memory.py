"""Numbering a block's n-grams takes little memory besides the numbers themselves."""

import tracemalloc

import numpy as np
import pandas as pd
import zstandard

from rankstats.llm.language import grams


def test_numbering_ngrams_takes_little_memory_a_token():
    words = np.random.default_rng(1).zipf(1.3, 400_000) % 50_000
    pack = zstandard.ZstdCompressor().compress
    texts = pd.Series([pack(" ".join(map(str, part)).encode()) for part in np.split(words, 400)])
    tracemalloc.start()
    own = grams(texts)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(own.word) == 400_400
    assert peak < 85 * len(own.word)
