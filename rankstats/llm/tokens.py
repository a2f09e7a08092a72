"""Token ids of whole Arrow batches under a byte-level BPE vocabulary.

A boundary between tokens always lies before a single space that stands between two other characters, so texts are cut
there, each distinct piece is encoded once per batch, and the ids are put together in numpy. Texts with longer runs of
white space around a space are encoded whole. The strings of added tokens, such as an end mark, become those tokens'
ids; they hold no spaces, so no cut goes through them.
"""

from __future__ import annotations

import base64
import json
import os
from collections.abc import Callable
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_SPACE = r"[\s\x{0b}\x{1c}-\x{1f}\x{85}\p{Z}]"
_LONG_SPACE = f"{_SPACE} (?:{_SPACE}|$)"


def read_vocabulary(folder: str | None = None, name: str = "byte_bpe_50k.tiktoken") -> bytes:
    """A vocabulary file of ranks, from the folder or else from the one that TOKENIZER_DIR names.

    The added tokens of the JSON file beside it, if there is one, follow as lines with the third field ``added``.
    """
    path = os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
    with open(path, "rb") as file:
        ranks = file.read()
    described = os.path.splitext(path)[0] + ".json"
    if not os.path.exists(described):
        return ranks
    with open(described, encoding="utf-8") as file:
        added = json.load(file)["added_tokens"]
    return b"\n".join([ranks.rstrip(b"\n"), *(b"%s %d added" % (base64.b64encode(t["content"].encode()), t["id"]) for t in added)])


#: Pieces of text whose ids each process remembers: the first ones seen, among them all frequent words.
KNOWN_PIECES = 300_000


@lru_cache(maxsize=2)
def _known(vocabulary: bytes) -> dict[str, list[int]]:
    return {}


@lru_cache(maxsize=2)
def encoding(vocabulary: bytes) -> tiktoken.Encoding:
    """The encoder of a vocabulary, built once per process."""
    lines = [line.split() for line in vocabulary.splitlines()]
    added = {base64.b64decode(line[0]).decode(): int(line[1]) for line in lines if len(line) == 3}
    ranks = {base64.b64decode(line[0]): int(line[1]) for line in lines if len(line) == 2}
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=added)


def encoder(vocabulary: bytes) -> Callable[[str], list[int]]:
    """A function from a text to its ids, those of added tokens among them."""
    own = encoding(vocabulary)
    added = own.special_tokens_set
    return lambda text: own.encode(text, allowed_special="all") if any(t in text for t in added) else own.encode_ordinary(text)


def encode_texts(texts: pa.Array, vocabulary: bytes) -> tuple[np.ndarray, np.ndarray]:
    """(offsets, ids): text i has ids[offsets[i]:offsets[i + 1]]; a null text has none."""
    return encode_pieces(texts, encoder(vocabulary), _known(vocabulary), _LONG_SPACE)


def encode_pieces(texts: pa.Array, encode: Callable[[str], list[int]], known: dict[str, list[int]], uncut: str) -> tuple[np.ndarray, np.ndarray]:
    """As ``encode_texts``, by any function that encodes a piece; texts that match the pattern ``uncut`` are one piece."""
    texts = pc.fill_null(texts.cast(pa.string()), "")
    whole = pc.match_substring_regex(texts, uncut).to_numpy(zero_copy_only=False)
    lists = pc.split_pattern(pc.if_else(pa.array(whole), "", texts), " ")
    pieces, offsets = lists.flatten().dictionary_encode(), lists.offsets.to_numpy()
    codes, words = pieces.indices.to_numpy().copy(), pieces.dictionary.to_pylist()
    # The first piece of a text has no space before it; a text that must stay whole is its own first piece.
    starts = [t if w else words[c] for t, w, c in zip(texts.to_pylist() if whole.any() else words[:1] * len(whole), whole, codes[offsets[:-1]])]
    codes[offsets[:-1]] = len(words) + np.arange(len(starts))
    encoded = [known.get(w) or encode(" " + w) for w in words]
    if len(known) < KNOWN_PIECES:
        known.update(zip(words[: KNOWN_PIECES - len(known)], encoded))
    encoded += map(encode, starts)
    size = np.fromiter(map(len, encoded), np.int64, len(encoded))
    flat = np.fromiter(chain.from_iterable(encoded), np.uint32, size.sum())
    own = size[codes]
    ends = np.cumsum(own)
    ids = flat[np.arange(own.sum()) + np.repeat((np.cumsum(size) - size)[codes] - (ends - own), own)]
    return np.concatenate([[0], ends])[offsets], ids
