"""Words of whole Arrow batches, split and numbered at once, and the small table helpers the operators share."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankstats.session import saved

#: The column of ``numbered`` tables.
ROW = "_row"
#: Lower-cases A-Z and leaves every other byte.
LOWER_ASCII = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
#: Lower-cases A-Z and turns all other ASCII but letters and digits into spaces.
ALPHANUMERIC = bytes(b if chr(b).isalnum() or b > 127 else 32 for b in LOWER_ASCII)


class Words(NamedTuple):
    """The words of some texts: text i has codes[offsets[i]:offsets[i + 1]], which number into the vocabulary."""

    offsets: np.ndarray
    codes: np.ndarray
    vocabulary: pa.Array


def split_words(texts: pa.Array, table: bytes | None = None) -> Words:
    """Split at ASCII white space, after mapping each byte through the table; a null text has no words."""
    texts = pc.fill_null(texts.cast(pa.string()), "")
    _, ends, data = texts.buffers()
    ends = np.frombuffer(ends, np.int32)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int32)
    data = bytes(memoryview(data)[ends[0] : ends[-1]]) if data is not None else b""
    data = data.translate(table) if table else data
    texts = pa.StringArray.from_buffers(len(texts), pa.py_buffer((ends - ends[0]).astype(np.int32)), pa.py_buffer(data))
    lists = pc.ascii_split_whitespace(texts)
    words = lists.flatten()
    real = pc.not_equal(pc.binary_length(words), 0)
    before = np.concatenate([[0], np.cumsum(real.to_numpy(zero_copy_only=False))])
    numbered = words.filter(real).dictionary_encode()
    return Words(before[lists.offsets.to_numpy()], numbered.indices.to_numpy(), numbered.dictionary)


def word_hashes(vocabulary: pa.Array) -> np.ndarray:
    """64-bit hashes of words, the same in every process."""
    return pd.util.hash_array(vocabulary.to_numpy(zero_copy_only=False).astype(object), categorize=False)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit sums so that any part of them can serve as a hash."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return values ^ (values >> np.uint64(29))


def small_batches(batches: Iterator[pa.RecordBatch], text: str, limit: int = 1 << 22) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds at most about ``limit`` bytes of text, or one longer row."""
    for batch in batches:
        size = np.cumsum(pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False))
        start = 0
        while start < len(size):
            done = size[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(size, done + limit, side="right")))
            yield batch.slice(start, end - start)
            start = end


def numbered(df: DataFrame) -> DataFrame:
    """A stored copy of a table with the column ``ROW``: a number of its own for each row, also for repeated ones."""
    return saved(df.withColumn(ROW, F.monotonically_increasing_id()), "numbered-rows")
