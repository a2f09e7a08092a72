"""The operators against plain versions, on small rows with odd cases. All texts, addresses and numbers are made up."""

import os
import time

import numpy as np
import pyarrow as pa
import pytest
import tokenizers
from pyspark.sql import functions as F

import brute
import corpus_pipeline
from rankstats.llm import counts, language, licenses, neighbors, overlap, packing, personal, quality, simhash, urls
from rankstats.llm.tokens import encode_texts, read_vocabulary

TALE = "the quick brown fox jumps over a lazy dog while seven wise owls watch from an old oak tree at night"
TEXTS = [
    None,
    "",
    "   ",
    "one",
    TALE,
    TALE,
    TALE + " again",
    "Another text that shares nothing with the first, apart from É and ünïcödé letters.",
    " ".join(f"w{i % 977}" for i in range(30_000)),
    "Mail ann@x.example.com or +1 (202) 555-0101, card 4111 1111 1111 1111, host 10.0.0.255 or 10.0.0.256.",
    "a@b.co_x@d.org 1.2.3.4.5 " + "9" * 400 + " +12",
    "two  spaces\n\n and   lines \n it's",
]


@pytest.fixture(scope="module")
def documents(spark):
    """Odd texts with extra columns, one of them named like a result."""
    rows = [(i, t, "src", None, "x") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, score double, spans string")


@pytest.fixture(scope="module")
def none(documents):
    return documents.limit(0)


def test_simhash_groups(spark, documents, none):
    near = [(100 + i, TALE.replace("owls", w)) for i, w in enumerate(("owls", "bats", "cats", "hens"))]
    table = documents.select("doc_id", "text").unionByName(spark.createDataFrame(near, "doc_id long, text string"))
    rows = table.collect()
    prints = [brute.fingerprint(r.text) for r in rows]
    groups = brute.components([r.doc_id for r in rows], lambda i, j: (prints[i] ^ prints[j]).bit_count() <= 4)
    want = {(r.doc_id, f"{p:016x}", g) for r, p, g in zip(rows, prints, groups)}
    assert {tuple(r) for r in simhash.simhash_groups(table).collect()} == want
    assert simhash.simhash_groups(none).count() == 0
    kept = simhash.one_of_each(documents, simhash.simhash_groups(documents))
    assert kept.columns == documents.columns and {r.doc_id for r in kept.collect()} >= {0, 3, 4} and kept.filter("doc_id = 5").isEmpty()


def test_one_row_stays_of_repeated_and_null_ids(spark):
    other = "nothing here is like any of the other texts in this table of ours"
    rows = [(7, TALE), (3, TALE), (3, TALE), (3, TALE), (None, TALE), (None, other), (None, other)]
    kept = corpus_pipeline.drop_near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert kept.columns == ["doc_id", "text"] and sorted(map(tuple, kept.collect()), key=str) == [(3, TALE), (None, other)]


def test_links_connect_large_groups():
    rng = np.random.default_rng(5)
    centre = rng.integers(0, 1 << 63, 6, dtype=np.uint64)
    values = np.unique(np.concatenate([c ^ (np.uint64(1) << rng.integers(0, 64, (300, 3)).astype(np.uint64)).sum(axis=1, dtype=np.uint64) for c in centre]))
    a, b = simhash.linked_pairs(values, np.array([0, len(values)]), 4)
    assert (np.bitwise_count(values[a] ^ values[b]) <= 4).all() and len(a) < len(values)
    linked = set(zip(a.tolist(), b.tolist()))
    got = brute.components(range(len(values)), lambda i, j: (i, j) in linked or (j, i) in linked)
    assert got == brute.components(range(len(values)), lambda i, j: int(values[i] ^ values[j]).bit_count() <= 4)


def test_benchmark_overlap(spark, documents, none):
    items = [(1, TALE), (2, "one"), (2, "ONE!"), (3, None), (4, ""), (None, "wise owls watch"), (5, " ".join(f"w{i}" for i in range(20, 40))), (6, "fox jumps over the moon")]
    table = spark.createDataFrame(items, "item_id long, text string")
    named = [(i, t) for i, t in items if i is not None]
    for r in overlap.benchmark_overlap(documents, table).collect():
        n, hit, _ = brute.overlap(TEXTS[r.doc_id], items)
        assert (r.n_words, r.n_hit, r.item_ids) == (n, hit, brute.overlap(TEXTS[r.doc_id], named)[2])
    assert overlap.benchmark_overlap(none, table).count() == 0
    clean = overlap.benchmark_overlap(documents, table.limit(0))
    assert clean.filter("n_hit > 0").isEmpty() and overlap.without_contaminated(documents, clean).count() == len(TEXTS)


def test_repeated_and_null_ids_are_judged_by_row(spark, scratch):
    passage = " ".join(f"item{i}" for i in range(13))
    spoilt, clean = " ".join([passage, *(f"w{i}" for i in range(187))]), " ".join(f"v{i}" for i in range(900))
    rows = [(1, spoilt), (1, spoilt), (2, spoilt), (2, clean), (None, spoilt), (None, clean)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    found = overlap.benchmark_overlap(table, spark.read.parquet(f"{scratch}/benchmark.parquet"))
    assert sorted((str(r.doc_id), r.n_words, r.n_hit) for r in found.collect()) == sorted((str(i), len(t.split()), 13 * (t == spoilt)) for i, t in rows)
    kept = corpus_pipeline.drop_contaminated(spark, table, scratch)
    assert kept.columns == table.columns and sorted(map(str, kept.collect())) == sorted(map(str, table.filter(F.col("text") == clean).collect()))


def test_personal_data(documents, none):
    marked = personal.with_spans(documents, personal.revealing_terms(documents), "found")
    for r in marked.select("doc_id", personal.spelled(F.col("found")).alias("found")).collect():
        assert r.found == brute.personal(TEXTS[r.doc_id])
    text = personal.mask_personal_data(documents).filter("doc_id = 9").first().text
    assert text == "Mail [email] or [phone], card [card], host [ip] or 10.0.0.256."
    assert personal.mask_personal_data(none).columns == documents.columns


def test_terms_that_reveal_an_entity(spark):
    about = [f"{a} the gardener Quillfeather wrote from q@x.example.com {b}" for a, b in (("today", "late"), ("so", "early"), ("then", "soon"), ("once", "again"))]
    others = [f"the gardener {i} wrote nothing" for i in range(60)]
    table = spark.createDataFrame(list(enumerate(about + others)), "doc_id long, text string")
    terms = {r.doc_id: r.terms for r in personal.revealing_terms(table).collect()}
    assert set(terms) == {0, 1, 2, 3} and all("quillfeather" in t and "gardener" not in t for t in terms.values())
    assert "[term]" in personal.mask_personal_data(table).filter("doc_id = 0").first().text


def test_terms_far_from_a_rare_entity(spark):
    words = [f"{a}{b}" for a in ("tal", "mor", "ven", "sil") for b in ("ka", "do", "mi", "ru", "pe", "lo", "ba", "ni")]
    filler = lambda seed: " ".join(words[(seed * 7 + k * (seed % 5 + 1)) % 32] for k in range(30))
    # Made-up people: one writes two letters, another's single letter is copied with a word changed beside the address.
    letters = [f"Quillfeather began. {filler(i)} write to q@x.example.com {filler(i + 3)}" for i in (1, 2)]
    copies = [f"Dunwhistle began. {filler(9)} {w} to d@x.example.com about brambleholt and thornwick" for w in ("write", "mail", "send")]
    table = spark.createDataFrame(list(enumerate(letters + copies + [f"began {filler(i)} to write about mail" for i in range(300)])), "doc_id long, text string")
    assert {r.doc_id: r.terms for r in personal.revealing_terms(table).collect()} == {0: ["quillfeather"], 1: ["quillfeather"]}


def test_capitalised_terms_of_any_script_are_masked(spark):
    table = spark.createDataFrame([(1, "Élodie, ИВАНОВА and Anna")], "doc_id long, text string")
    terms = spark.createDataFrame([(1, ["anna", "élodie", "иванова"])], "doc_id long, terms array<string>")
    marked = personal.with_spans(table, terms, "found")
    assert marked.select(personal.masked(F.col("text"), F.col("found"))).first()[0] == "[term], [term] and [term]"


def test_token_ids_and_packing(documents, none):
    reference = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    want = [reference.encode(t or "", add_special_tokens=False).ids for t in TEXTS]
    offsets, ids = encode_texts(pa.array(TEXTS), read_vocabulary())
    assert [ids[a:b].tolist() for a, b in zip(offsets, offsets[1:])] == want
    rows = packing.packed_sequences(documents, capacity=100).collect()
    by_sequence = {}
    for r in rows:
        own = [*want[r.doc_id], 2]
        assert r.ids_crc32 == brute.crc32_of_ids(own[r.start : r.start + r.length])
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert sum(r.length for r in rows) == sum(len(w) + 1 for w in want)
    for placed in by_sequence.values():
        ends = [0, *(o + n for o, n in sorted(placed))]
        assert [o for o, _ in sorted(placed)] == ends[:-1] and ends[-1] <= 100
    assert packing.packed_sequences(none).count() == 0


def test_added_tokens_in_texts(spark):
    texts = ["<|endoftext|>", "one<|endoftext|>two", "one <|endoftext|> two  <|endoftext|>\n", "a b <|endoftext|><|endoftext|> c", "<|endoftext", "x " * 400 + "<|endoftext|> y"]
    reference = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    length = lambda t: len(reference.encode(t, add_special_tokens=False).ids)
    offsets, ids = encode_texts(pa.array(texts), read_vocabulary())
    assert [ids[a:b].tolist() for a, b in zip(offsets, offsets[1:])] == [reference.encode(t, add_special_tokens=False).ids for t in texts]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    edited = table.selectExpr("*", "array(named_struct('start', 0, 'end', 1, 'text', 'z<|endoftext|>')) AS edits")
    for r in counts.counts_after_edits(edited).collect():
        assert (r.n_tokens, r.n_tokens_after) == (length(texts[r.doc_id]), length("z<|endoftext|>" + texts[r.doc_id][1:]))


def test_local_search_empties_sequences():
    sizes = np.random.default_rng(1).integers(210, 300, 2000)
    first = packing.best_fit(sizes, 1024)
    better = packing.improve(sizes, first, 1024)
    assert np.bincount(better, weights=sizes).max() <= 1024
    assert len(np.unique(better)) < 0.95 * len(np.unique(first))


def test_counts_after_edits(spark, documents):
    edits = {4: [(4, 9, "slow"), (40, 40, " very")], 8: [(9000, 9100, ""), (20_000, 20_001, "x y  z")], 11: [(3, 5, " ")], 1: []}
    rows = [(i, [{"start": s, "end": e, "text": t} for s, e, t in own]) for i, own in edits.items()]
    table = spark.createDataFrame(rows, "doc_id long, edits array<struct<start: int, end: int, text: string>>")
    reference = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    length = lambda t: len(reference.encode(t, add_special_tokens=False).ids)
    for r in counts.counts_after_edits(documents.join(table, "doc_id", "left")).collect():
        text = TEXTS[r.doc_id] or ""
        changed = text
        for start, end, new in sorted(edits.get(r.doc_id, []), reverse=True):
            changed = changed[:start] + new + changed[end:]
        assert (r.n_tokens, r.n_tokens_after) == (length(text), length(changed))
        assert r.n_chars_again < 5000


def test_rows_with_one_id_are_counted_apart(spark):
    rows = [(1, TALE, None), (1, "mail me", [(0, 4, "please write to")]), (None, "one two", [(0, 3, "")]), (None, None, None), (1, "mail me", [])]
    found = counts.counts_after_edits(spark.createDataFrame(rows, f"doc_id long, text string, edits {counts.EDITS}"))
    encode = lambda t: len(encode_texts(pa.array([t]), read_vocabulary())[1])
    want = [(1, encode(TALE), encode(TALE)), (1, 2, encode("please write to me")), (None, 2, encode(" two")), (None, 0, 0), (1, 2, 2)]
    assert sorted((tuple(r)[:3] for r in found.collect()), key=str) == sorted(want, key=str)


def test_batches_of_long_texts_are_cut(spark):
    """More text than is handled at once, with and without edits."""
    long = "word " * 600_000
    rows = [(i, long if i % 2 else "mail me", [(0, 4, "x")] if i % 3 == 0 else None) for i in range(8)]
    table = spark.createDataFrame(rows, f"doc_id long, text string, edits {counts.EDITS}").coalesce(1)
    found = {r.doc_id: (r.n_tokens, r.n_tokens_after) for r in counts.counts_after_edits(table).collect()}
    assert found[1][0] == found[3][0] > 600_000 and found[2] == found[6] == (2, 2) and found[0] == (2, 2)


def test_many_matches_in_one_text_take_time_in_proportion(spark):
    """Addresses and numbers are made up."""
    text = lambda n: "é " + " ".join(f"u{i}@x.example.com anna 10.0.0.{i % 300}" for i in range(n)) + " end"
    terms = spark.createDataFrame([(1, ["anna"])], "doc_id long, terms array<string>")
    seconds = []
    for n in (10, 4_000, 40_000):
        table = spark.createDataFrame([(1, text(n))], "doc_id long, text string")
        start = time.monotonic()
        row = personal.with_spans(table, terms, "found").select(personal.masked(F.col("text"), F.col("found")).alias("text"), F.size("found").alias("n")).first()
        seconds.append(time.monotonic() - start)
        assert row.text == "é " + " ".join("[email] [term] " + ("[ip]" if i % 300 < 256 else f"10.0.0.{i % 300}") for i in range(n)) + " end"
    assert seconds[2] < 25 * max(seconds[1], 0.5)


def test_quality_on_held_out_texts(spark, none):
    words = [f"{a}{b}" for a in ("sun", "moon", "tree", "lake") for b in ("light", "rise", "side", "top")]
    rng = np.random.default_rng(2)
    good = [" ".join(rng.choice(words, 40)) for _ in range(120)]
    bad = [" ".join(w + "%%%" for w in rng.choice(words, 40)) for _ in range(60)] + [" ".join([w] * 20) for w in rng.choice(words, 60)]
    rows = [(i, t, int(i < 120)) for i, t in enumerate(good + bad)] + [(900, None, 1), (901, "", None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = quality.train_quality(table, table.filter("doc_id % 3 <> 0"))
    found = quality.quality_scores(table, model).join(table, "doc_id").filter("doc_id % 3 = 0 AND doc_id < 900").collect()
    assert np.mean([(r.score >= 0.5) == (r.quality == 1) for r in found]) > 0.95
    assert quality.keep_good(table, model, 0.0).columns == table.columns
    assert quality.keep_good(table, model, 0.0).count() == len(rows)
    assert quality.quality_scores(none, model).count() == 0


def test_language_scores(documents, none):
    learn = F.col("doc_id") != 7
    tokens = {i: [*(t or "").lower().encode().split(), None] for i, t in enumerate(TEXTS)}
    seen = [w for i, own in tokens.items() if i != 7 for w in own]
    for r in language.language_scores(documents, learn).collect():
        own = tokens[r.doc_id]
        base = sum(np.log10((seen.count(w) + 0.5) / (len(seen) + 0.5 * (len(set(seen)) + 1))) for w in own) if len(own) < 1000 else r.base_score
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(w in set(seen) for w in own), len(seen))
        assert r.base_score == pytest.approx(base) and -np.inf < r.score < 0
    assert language.language_scores(none, learn).count() == 0


def test_nearest_vectors(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(1500, 16)).astype(np.float32)
    vectors[::3] = vectors[0]
    odd = [(2000, None), (2001, [0.0] * 16), (2002, [float("nan")] * 16), (2003, [1.0]), (2004, [None] * 16), (None, [1.0] * 16)]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + odd
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = {}
    for r in neighbors.nearest_vectors(table, F.col("vec_id") % 50 == 0).collect():
        found.setdefault(r.query_id, {})[r.rank] = r.vec_id
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    right = 0
    for q in range(0, 1500, 50):
        score = np.round(unit @ unit[q], 12)
        score[q] = -2
        best = np.lexsort((np.arange(1500), -score))[:5]
        right += len(set(best) & set(found[q].values()))
        if q % 3 == 0:
            assert [found[q][k] for k in range(1, 6)] == best.tolist()
    assert right >= 0.9 * 5 * 30
    assert neighbors.nearest_vectors(table.limit(0), F.col("vec_id") == 0).count() == 0
    assert neighbors.nearest_vectors(table.filter("vec_id < 3"), F.col("vec_id") == 0).count() == 2


def test_url_verdicts(spark):
    rules = {"org/": "allow", "example.org/es/": "block", "com/": "block"}
    odd = [None, "", "no scheme", "http://A.Example.ORG/es/1?x#y", "http://a.example.org/Es/", "http://example.org", "HTTP://x.net/p q"]
    name = lambda i: chr(97 + i % 26) + chr(97 + i // 26)
    many = [f"http://{name(i)}site.example.org/news/{i}" for i in range(200)] + [f"http://{name(i)}spam.example.com/win-{i}" for i in range(200)]
    table = spark.createDataFrame(list(enumerate([*odd, *many, "http://qqspam.example.net/win-3", "http://qqsite.example.net/news/3"])), "page_id long, url string")
    rows = {r.page_id: r for r in urls.judge_urls(table, rules).collect()}
    assert len(rows) == len(odd) + 402
    assert [(rows[i].host, rows[i].path, rows[i].rule) for i in range(7)] == [
        ("", "", None), ("", "", None), ("", "", None), ("a.example.org", "/es/1", "example.org/es/"), ("a.example.org", "/Es/", "org/"), ("example.org", "", None), ("x.net", "/p q", None)
    ]
    assert rows[3].verdict == "block" and (rows[407].verdict, rows[408].verdict) == ("block", "allow")
    assert urls.judge_urls(table.limit(0), rules).count() == 0


def test_rare_words_decide_verdicts(spark):
    words = ["tiger", "apple", "house", "river", "cloud", "stone", "bread", "light", "grass", "mouse"]
    word = lambda side, i: "qzxjk" if side == "b" and i % 50 == 0 else words[i % 10]
    made = [f"http://example.org/{side}/{word(side, i)}/{i % 7}" for side in "ab" for i in range(3000)]
    table = spark.createDataFrame(list(enumerate([*made, "http://example.org/A/tiger/3", "http://example.org/A/qzxjk/3"])), "page_id long, url string")
    rules = {"example.org/a/": "allow", "example.org/b/": "block"}
    found = {r.page_id: r for r in urls.judge_urls(table, rules).filter("page_id >= 6000").collect()}
    assert [(found[i].rule, found[i].verdict) for i in (6000, 6001)] == [(None, "allow"), (None, "block")]


def test_ratio_against_a_plain_model(spark):
    good, bad = ["^abab$", "^abba$", "^aab$"] * 6, ["^bbbb$", "^baba$"] * 5
    table = spark.createDataFrame([(s, s in good) for s in good + bad], "spelled string, accepted boolean")
    tried = ["^abb$", "^c$", "^bbab$", "^ab-ab$"]
    spelled = spark.createDataFrame([(s, s) for s in tried], "id string, spelled string")
    found = {r.id: r.ratio for r in urls.ratio_scores(spelled, urls.train_ratio(table), "id").collect()}
    assert found == pytest.approx({s: brute.ratio(s, good, bad) for s in tried})


def test_license_scan(spark, none):
    texts = {
        0: ["Apache-2.0"],
        1: ["MIT"],
        2: ["CC-BY-NC", "GPL-3.0"],
        3: [],
        4: [],
    }
    rows = [
        (0, "Some text.\nLicensed under the Apache License, Version 2.0."),
        (1, "Permission is hereby granted, free of charge, to any person obtaining a copy of this software. The above copyright notice and this permission notice shall be included in all copies. THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND"),
        (2, "This work is licensed under the GNU General Public License, version 3.\nLicensed under CC BY-NC 4.0."),
        (3, "We talk about a license here."),
        (4, None),
    ]
    found = licenses.license_scan(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id: r.licenses for r in found.collect()} == texts
    assert licenses.license_scan(none).count() == 0


MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
IMPLIED."""
ISC = """Permission to use, copy, modify, and distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies."""
BSD = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation.
{}
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS"
AND ANY EXPRESS OR IMPLIED WARRANTIES ARE DISCLAIMED."""
NAMES = """3. Neither the name of the copyright holder nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission.
"""
GPL = """This program is free software{} you can redistribute it and/or modify
it under the terms of the GNU {}General Public License as published by
the Free Software Foundation{} either version {} of the License, or
(at your option) any later version."""
APACHE = """Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License.
You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software
distributed under the License is distributed on an "AS IS" BASIS."""


@pytest.mark.parametrize("mark", ["", " * ", "# ", "// ", "dnl "])
def test_standard_licence_notices(spark, mark):
    notices = {
        "MIT": MIT,
        "ISC": ISC,
        "BSD-2-Clause": BSD.format(""),
        "BSD-3-Clause": BSD.format(NAMES),
        "GPL-3.0": GPL.format(":", "", ",", 3),
        "GPL-2.0": GPL.format(";", "", ";", 2),
        "LGPL": GPL.format(";", "Lesser ", ";", "2.1"),
        "AGPL-3.0": GPL.format(":", "Affero ", ",", 3),
        "Apache-2.0": APACHE,
        "CC-BY-NC-SA": "This work is under a Creative Commons\nAttribution-NonCommercial-ShareAlike 4.0 licence.",
    }
    rows = [(name, "\n".join(mark + line for line in f"A file of ours\n{notice}\nint x;".split("\n"))) for name, notice in notices.items()]
    found = licenses.license_scan(spark.createDataFrame(rows, "doc_id string, text string")).collect()
    assert {r.doc_id: r.licenses for r in found} == {name: [name] for name in notices}


def test_licence_sentences(spark):
    texts = {
        "SPDX-License-Identifier: MIT": ["MIT"],
        "// SPDX-License-Identifier: GPL-2.0-or-later\nint x;": ["GPL-2.0"],
        "MIT License\n\nCopyright (c) 2020 Ann Example\n": ["MIT"],
        "                    GNU GENERAL PUBLIC LICENSE\n                       Version 3, 29 June 2007\n": ["GPL-3.0"],
        "Apache License\nVersion 2.0, January 2004\n": ["Apache-2.0"],
        "Dual-licensed under MIT or Apache-2.0": ["Apache-2.0", "MIT"],
        "This is free and unencumbered software released into the public domain.": ["Unlicense"],
        "This program and the accompanying materials are made available under the\nterms of the Eclipse Public License 2.0": ["EPL-2.0"],
        "Distributed under the Boost Software License, Version 1.0.": ["BSL-1.0"],
        "This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0. If a copy": ["MPL-2.0"],
        "MIT License Copyright (c) 2020 Ann Example " + " ".join(MIT.split()): ["MIT"],
        "Copyright 2021 Ann Example, all rights reserved.": ["All rights reserved"],
        "The image is CC BY-SA 4.0 by Ann.": ["CC-BY-SA"],
        "Please cc by Friday everyone on the team": [],
        "The robot was released under MIT supervision last week.": [],
        "We talked about the MIT License and the GPL over lunch.": [],
        "Her driving licence was issued under the old rules.": [],
        "He asked permission to use the hall. The software is provided to schools.": [],
        "x " * 200_000 + "licence": [],
    }
    table = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    found = {r.doc_id: r.licenses for r in licenses.license_scan(table).collect()}
    assert {t[:200]: found[i] for i, t in enumerate(texts)} == {t[:200]: names for t, names in texts.items()}
