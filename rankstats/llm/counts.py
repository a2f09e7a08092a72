"""Token counts that survive edits.

Each document keeps a segment tree: its leaves are runs of whole pre-tokens of about ``LEAF_CHARS`` characters, and
every node holds the characters and tokens below it. After edits only the leaves that they touch, with the characters
next to them, are encoded again, and the sums on the way to the root are updated; the root is the new count.

Leaves are cut before a single space between two other characters, where a token always ends. Such a cut stays right
as long as these three characters do, so an edit also touches a leaf that begins or ends within two characters of it.

Null and empty texts have no tokens. Edits must not overlap; null edits count as none. Every row is a document of its
own, also if its id is null or repeated.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankstats.llm.tokens import encode_texts, encoder, read_vocabulary
from rankstats.llm.words import saved, small_batches

LEAF_CHARS = 512
EDITS = "array<struct<start: int, end: int, text: string>>"


def cut_leaves(text: str, size: int = LEAF_CHARS) -> list[str]:
    """Cut a text into runs of whole pre-tokens of at least ``size`` characters."""
    leaves, start, at = [], 0, size
    while (at := text.find(" ", at)) > 0 and at + 1 < len(text):
        if text[at - 1].isspace() or text[at + 1].isspace():
            at += 1
            continue
        leaves.append(text[start:at])
        start, at = at, at + size
    return [*leaves, text[start:]]


def build_tree(leaves: np.ndarray) -> np.ndarray:
    """A heap of sums: node 1 is the root, node i has the children 2i and 2i + 1, the leaves come last."""
    width = 1 << max(0, len(leaves) - 1).bit_length()
    tree = np.zeros(2 * width, np.int64)
    tree[width : width + len(leaves)] = leaves
    while width > 1:
        width //= 2
        tree[width : 2 * width] = tree[2 * width : 4 * width : 2] + tree[2 * width + 1 : 4 * width : 2]
    return tree


def leaf_at(chars: np.ndarray, position: int) -> tuple[int, int]:
    """The leaf that holds a character, as a node, and the characters before that leaf."""
    node, before, width = 1, 0, len(chars) // 2
    position = min(max(position, 0), int(chars[1]) - 1)
    while node < width:
        node *= 2
        if position >= before + chars[node]:
            before += int(chars[node])
            node += 1
    return node, before


def recount(text: str, chars: np.ndarray, tokens: np.ndarray, edits: list[tuple[int, int, str]], count) -> tuple[int, int]:
    """(new number of tokens, characters encoded again) after replacing text[start:end] of each edit."""
    tokens, again = tokens.copy(), 0
    groups: list[list] = []  # runs of leaves with the edits that touch them
    for start, end, new in sorted(edits) if len(text) else ():
        first, last = leaf_at(chars, start - 2)[0], leaf_at(chars, end + 1)[0]
        if groups and first <= groups[-1][1]:
            groups[-1][1] = max(last, groups[-1][1])
            groups[-1][2].append((start, end, new))
        else:
            groups.append([first, last, [(start, end, new)]])
    for first, last, own in groups:
        at = begin = _before(chars, first)
        stop, parts = _before(chars, last) + int(chars[last]), []
        for start, end, new in own:
            parts += [text[at:start], new]
            at = end
        changed = "".join([*parts, text[at:stop]])
        again += len(changed)
        for node in range(first, last + 1):
            change = (count(changed) if node == first else 0) - int(tokens[node])
            while node:
                tokens[node] += change
                node //= 2
    return (int(tokens[1]), again) if len(text) else (count("".join(e[2] for e in edits)), sum(len(e[2]) for e in edits))


def _before(chars: np.ndarray, node: int) -> int:
    """Characters before a leaf: those of all left siblings on the way to the root."""
    total = 0
    while node > 1:
        total += int(chars[node - 1]) if node % 2 else 0
        node //= 2
    return total


def token_trees(documents: DataFrame, vocabulary: bytes, doc_id: str = "doc_id", text: str = "text", edits: str = "edits") -> DataFrame:
    """Every document's id and trees of characters and tokens, with text and edits where there are edits."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            leaves = [cut_leaves(t or "") for t in batch.column("text").to_pylist()]
            offsets, _ = encode_texts(pa.array([leaf for own in leaves for leaf in own], pa.string()), vocabulary)
            ends = np.cumsum([len(own) for own in leaves])[:-1]
            tokens = [build_tree(own) for own in np.split(np.diff(offsets), ends)]
            chars = [build_tree(np.array([len(leaf) for leaf in own])) for own in leaves]
            edited = pc.fill_null(pc.greater(pc.list_value_length(batch.column("edits")), 0), False).to_numpy(zero_copy_only=False)
            kept = [batch.column(c).take(pa.array(np.arange(len(batch)), mask=~edited)) for c in ("text", "edits")]
            yield pa.record_batch([batch.column("id"), pa.array(chars, pa.list_(pa.int64())), pa.array(tokens, pa.list_(pa.int64())), *kept], ["id", "chars", "tokens", "text", "edits"])

    own = documents.select(F.col(doc_id).alias("id"), F.col(text).alias("text"), F.col(edits).cast(EDITS).alias("edits"))
    return own.mapInArrow(run, f"id {own.schema[0].dataType.simpleString()}, chars array<long>, tokens array<long>, text string, edits {EDITS}")


def counts_after_edits(documents: DataFrame, tokenizer_dir: str | None = None, doc_id: str = "doc_id", text: str = "text", edits: str = "edits") -> DataFrame:
    """Every document's number of tokens before and after its edits, and how many characters were encoded again.

    The column ``edits`` holds an array of structs start, end and text for each document.
    """
    vocabulary = read_vocabulary(tokenizer_dir)
    trees = saved(token_trees(documents, vocabulary, doc_id, text, edits), "token-trees")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(vocabulary)
        for batch in batches:
            before = batch.column("n_tokens").to_pylist()
            found = [(n, 0) for n in before]
            edited = batch.filter(pc.is_valid(batch.column("edits")))
            at = np.flatnonzero(pc.is_valid(batch.column("edits")).to_numpy(zero_copy_only=False))
            for i, t, c, k, own in zip(at, *(edited.column(n).to_pylist() for n in ("text", "chars", "tokens", "edits"))):
                found[i] = recount(t or "", np.array(c), np.array(k), [(e["start"], e["end"], e["text"]) for e in own], lambda s: len(encode(s)))
            after, again = (pa.array([f[j] for f in found], pa.int64()) for j in (0, 1))
            yield pa.record_batch([batch.column("id"), batch.column("n_tokens"), after, again], ["id", "n_tokens", "n_tokens_after", "n_chars_again"])

    needed = [F.when(F.col("edits").isNotNull(), F.col(c)).alias(c) for c in ("chars", "tokens")]
    own = trees.select("id", F.get("tokens", F.lit(1)).alias("n_tokens"), *needed, "text", "edits")
    kind = own.schema[0].dataType.simpleString()
    return own.mapInArrow(run, f"id {kind}, n_tokens long, n_tokens_after long, n_chars_again long").withColumnRenamed("id", doc_id)
