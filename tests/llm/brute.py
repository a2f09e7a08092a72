"""Plain single-process versions of the operators, to compare their results with."""

import bisect
import hashlib
import itertools
import math
import re
import zlib
from collections import Counter, defaultdict

import sentencepiece
import tokenizers
import xxhash


def components(ids, linked):
    """The smallest id reachable from each id, for a test of whether two positions are linked."""
    parent = list(range(len(ids)))

    def root(i):
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    for i in range(len(ids)):
        for j in range(i):
            if linked(i, j):
                parent[root(i)] = root(j)
    least = defaultdict(lambda: float("inf"))
    for i, own in enumerate(ids):
        least[root(i)] = min(least[root(i)], own)
    return [least[root(i)] for i in range(len(ids))]


def fingerprint(text, size=4):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    n = min(size, len(words))
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + n]).encode(), 42) for i in range(len(words) - n + 1)]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def overlap(text, items, window=13):
    """(words, words hit, ids of the items with windows in the text)"""
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    words, hit, found = split(text), set(), set()
    places = defaultdict(list)
    for i, w in enumerate(words):
        places[w].append(i)
    for item_id, item in items:
        own = split(item)
        n = min(window, len(own))
        for s in range(len(own) - n + 1) if own else ():
            for p in places.get(own[s], ()):
                if words[p : p + n] == own[s : s + n]:
                    hit.update(range(p, p + n))
                    found.add(str(item_id))
    return len(words), len(hit), sorted(found)


def _luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def personal(text):
    """The pattern spans of a text as kind:start:end."""
    digits = lambda m: re.sub("[^0-9]", "", m)
    kinds = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(digits(m)) <= 19 and _luhn(digits(m))),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
    ]
    found = [(m.start(), rank, m.end(), kind) for rank, (kind, pattern, good) in enumerate(kinds) for m in re.finditer(pattern, text or "") if good(m[0])]
    return ",".join(f"{kind}:{start}:{end}" for start, _, end, kind in sorted(found))


def crc32_of_ids(ids):
    return zlib.crc32(b"".join(i.to_bytes(4, "little") for i in ids))


def ranked(documents, queries, limit=20):
    """(query id, rank, document id, score) of the best documents by word weights, all scored one by one."""
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    words = [(i, Counter(split(t))) for i, t in documents]
    full, total = sum(1 for _, w in words if w), sum(w.total() for _, w in words)
    df = Counter(t for _, w in words for t in w)
    found = []
    for query, text in queries:
        scores = []
        for i, own in words:
            m = 75 + 25 * own.total() * full // max(1, total)
            score = sum(math.floor(1000 * math.log((2 * full + 2) / (2 * df[t] + 1))) * (10**9 * own[t] // (1000 * own[t] + 12 * m)) for t in split(text))
            if score > 0:
                scores.append((-score, i is None, i or 0, i))
        found += [(query, rank + 1, i, -score) for rank, (score, _, _, i) in enumerate(sorted(scores, key=lambda s: s[:3])[:limit])]
    return found


def aligned(documents, tokenizer_dir):
    """The rows of aligned token counts, from whole texts, one pair of tokens after the other."""
    first = tokenizers.Tokenizer.from_file(f"{tokenizer_dir}/byte_bpe_50k.json")
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=f"{tokenizer_dir}/piece_bpe_32k.model")
    printed = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {chr(b): b for b in printed} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in printed)}
    piece = lambda i: bytes([int(second.id_to_piece(i)[3:-1], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode()

    def spans(ids, spelled):
        ends = [*itertools.accumulate(map(len, spelled), initial=0)]
        return list(zip(ids, ends, ends[1:]))

    rows = []
    for doc_id, text in documents:
        a, b = first.encode(" " + (text or ""), add_special_tokens=False).ids, second.encode(text or "")
        a_bytes, b_bytes = [bytes(letters[c] for c in first.id_to_token(i)) for i in a], [piece(i) for i in b]
        if not text or not b"".join(a_bytes) == b"".join(b_bytes) == (" " + text).encode():
            rows.append((doc_id, [], [], [], []))
            continue
        a, b = spans(a, a_bytes), spans(b, b_bytes)
        links = [(x, y) for x, s, e in a for y, f, g in b[bisect.bisect_right(b, s, key=lambda t: t[2]) : bisect.bisect_left(b, e, key=lambda t: t[1])]]
        cuts = sorted({e for _, _, e in a} & {e for _, _, e in b})
        groups = [([], []) for _ in cuts]
        for side, tokens in enumerate((a, b)):
            for i, _, e in tokens:
                groups[bisect.bisect_left(cuts, e)][side].append(str(i))
        rows.append((doc_id, a, b, groups, links))
    counts = Counter(pair for *_, links in rows for pair in set(links))
    most = defaultdict(int)
    for (x, _), n in counts.items():
        most[x] = max(most[x], n)
    spelled = lambda groups: hashlib.sha256(";".join("|".join(map(",".join, g)) for g in groups).encode()).hexdigest() if groups else ""
    return [
        (i, len(a), len(b), len(g), len(l), sum(counts[p] == most[p[0]] for p in l), sum(counts[p] for p in l), spelled(g)) for i, a, b, g, l in rows
    ]


def ratio(url, good, bad, least=8, longest=4, smoothing=4.0, letters=43):
    """Log-likelihood difference per character of two smoothed Markov models that share their contexts."""

    def follows(texts, context):
        return [t[i] for t in texts for i in range(1, len(t)) if t[:i].endswith(context)]

    def chance(texts, context, letter):
        after = follows(texts, context)
        shorter = chance(texts, context[1:], letter) if context else 1 / letters
        return (after.count(letter) + smoothing * shorter) / (len(after) + smoothing)

    total = 0.0
    for i in range(1, len(url)):
        context = url[max(0, i - longest) : i]
        while len(follows(good + bad, context)) < least and context:
            context = context[1:]
        total += math.log(chance(good, context, url[i]) / chance(bad, context, url[i]))
    return total / (len(url) - 1)
