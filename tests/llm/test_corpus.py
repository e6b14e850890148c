"""Each corpus operator against its plain definition, on small tables with odd rows."""

import os
import random
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))

import plain
from giftlens.llm import bpe, jaccard, language, lattice, licenses, lines, mixing, passages, pii, quality
from giftlens.llm.components import connected_components

SCHEMA = "doc_id long, text string, lang string, source string, words string, shingle long"


def _made_up_documents():
    """Random words; copies, near copies, shared lines, nulls, blanks and one long text, all made up for the test."""
    rng = random.Random(4)
    vocabulary = ["".join(rng.choice("abcdeéßx") for _ in range(rng.randint(1, 8))) for _ in range(400)]
    text = lambda n: "\n".join(" ".join(rng.choice(vocabulary) for _ in range(12)) for _ in range(n // 12 + 1))
    base, shared = text(120), "This Footer stands below very many pages of the site."
    near = []
    for _ in range(12):
        w = base.split(" ")
        w[rng.randrange(len(w))] = "changed"
        near.append(" ".join(w))
    texts = [None, "", " \t\n", "one", "one two", "One two", "a\n\na", "same words " * 60, "x" * 900, base, base, *near, text(4000)]
    texts += [text(60) + "\n" + (shared.upper() if i % 2 else f"  {shared} ") for i in range(7)]
    texts += [text(rng.randint(1, 200)) for _ in range(20)]
    return [(i * 3 % 101, t, None if i % 9 == 0 else "en", f"s{i % 3}" if i % 7 else None, "clash", 1) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def rows():
    return _made_up_documents()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def ranks():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def test_tokens_equal_tiktoken_and_decode_back(spark, docs, rows, ranks):
    import tiktoken

    reference = tiktoken.Encoding("test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=bpe.read_ranks(ranks), special_tokens={})
    odd = [(1000, "²³½ 漢字かな 🙂🙂 \x85 it's  \t\n 12٣"), (1001, "=" * 700 + " " * 333 + "a"), (1002, "ha" * 500)]
    both = docs.select("doc_id", "text").union(spark.createDataFrame(odd, "doc_id long, text string"))
    got = {r.doc_id: r for r in bpe.round_trip(both, ranks).collect()}
    for doc, text in [*((r[0], r[1]) for r in rows), *odd]:
        assert list(got[doc].token_ids) == reference.encode_ordinary(text or "")
        assert bytes(got[doc].decoded) == (text or "").encode()
    again = bpe.decode(bpe.encode(both, ranks), ranks)
    assert {r.doc_id: bytes(r.decoded) for r in again.collect()} == {k: bytes(r.decoded) for k, r in got.items()}


def test_near_duplicates_lose_no_link(docs, rows):
    for percent, width in ((85, 4), (80, 5), (50, 2)):
        got = sorted(tuple(r) for r in jaccard.near_duplicates(docs, percent, width).collect())
        assert got == sorted(plain.near_duplicates([r[:2] for r in rows], percent, width))


def test_quality_counts_and_verdicts(docs, rows):
    got = {r.doc_id: r for r in quality.judge(docs).collect()}
    for doc, text, *_ in rows:
        r = got[doc]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == plain.quality(text)
        assert r.kept == (not r.base_failed and not r.failed_rules)


def test_personal_data(spark):
    texts = [  # all made up
        None, "", "mail a.b@c-d.example.org, a@b a@b.c_d@e.fg x@y.z.", "1.2.3.4.5 256.1.1.1 010.000.1.255 1.2.3",
        "4111 1111 1111 1111 and 4111-1111-1111-1112 or 79927398713", "+1 (555) 010-9999 +12 +1-2-3-4-5-6-7-8-9. é🙂+441632960000",
        'password=b7db7aa4a5fcc783 token = "1beb58b8af68854f0e01" ordinary words, section 1234567890 here',
    ]
    got = {r.doc_id: r for r in pii.find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    for i, text in enumerate(texts):
        assert [tuple(s) for s in got[i].base] == plain.personal_data(text)
        assert set(map(tuple, got[i].base)) <= set(map(tuple, got[i].spans))


def test_labelers_that_agree_are_trusted():
    posterior = pii.estimate_reliability({"111": 50, "000": 400, "011": 10, "100": 20})
    assert posterior["111"] > 0.9 and posterior["000"] < 0.1 and posterior["011"] > posterior["100"]
    weights = pii.train_classifier({"11": (50.0, 1.0), "00": (1.0, 400.0), "10": (2.0, 30.0)})
    assert sum(weights) > 0 > weights[-1]


def test_near_vectors(spark):
    rng = random.Random(2)
    base = [[rng.gauss(0, 1) for _ in range(16)] for _ in range(6)]
    rows = [(i, [x + rng.gauss(0, 0.12) for x in base[i % 6]], i % 2) for i in range(60)]
    rows += [(100, None, 1), (101, [0.0] * 16, 1), (102, [None] + [1.0] * 15, 1), (103, [float("nan")] + [1.0] * 15, 1),
             (104, base[0], None), (105, [], 1)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    assert sorted(map(tuple, lattice.near_duplicate_vectors(df).collect())) == sorted(plain.near_vectors(rows, 0.93))


def test_repeated_passages(docs, rows):
    got = {r.doc_id: r for r in passages.drop_repeated_passages(docs, length=60, sequence=20).collect()}
    for (doc, text, *_), kept in zip(rows, plain.without_repeats([r[1] for r in rows], 60)):
        assert bytes(got[doc].kept) == kept
        assert got[doc].n_removed == len((text or "").encode()) - len(kept)


def test_shared_lines(docs, rows):
    cleaned = lines.drop_shared_lines(docs)
    assert cleaned.columns == [*docs.columns, "n_lines", "n_dropped"]
    got = {r.doc_id: r for r in cleaned.collect()}
    footer = "this footer"
    for (doc, text, *_), (_, kept) in zip(rows, plain.without_shared_lines([r[:2] for r in rows])):
        assert got[doc].text == kept
        assert got[doc].n_lines == (text or "").count("\n") + 1
    assert sum(footer in r.text.lower() for r in got.values()) == 1


def test_languages(spark):
    rng = random.Random(1)
    letters = {"aa": "abcdefg", "bb": "hijklmn"}
    text = lambda lang: " ".join("".join(rng.choice(letters[lang]) for _ in range(5)) for _ in range(80))
    df = spark.createDataFrame([(i, text(lang), lang) for i in range(60) for lang in letters], "doc_id long, text string, lang string")
    model = language.fit(df.where("doc_id < 40"))
    found = language.predict(df.where("doc_id >= 40"), model).collect()
    assert all(r.lang_pred == r.lang and 0 <= r.score <= 1 for r in found)
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 !")], "doc_id long, text string")
    assert {(r.lang_pred, r.score) for r in language.predict(odd, model).collect()} == {("und", 0.0)}
    unlabelled = language.fit(df.selectExpr("text", "cast(null as string) as lang"))
    assert {r.lang_pred for r in language.predict(df, unlabelled).collect()} == {"und"}


def test_mixing_repeats_small_sources_and_loses_nothing(spark):
    rows = [(i, "w " * 10, "big" if i % 10 else "small") for i in range(4000)] + [(9999, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mixing.mix_sources(docs, max_repeats=2.5).collect()
    copies = {s: sum(r.source == s for r in mixed) for s in ("big", "small", None)}
    assert copies["big"] == 3600 and abs(copies["small"] - 1000) < 60 and copies[None] == 1
    assert {r.doc_id for r in mixed} == {r[0] for r in rows} and all(0 <= r.mix_order <= 1 for r in mixed)
    plan = {r.source: r.weight for r in mixing.source_plan(docs, entropy=0.5).collect()}
    import math
    assert abs(-sum(w * math.log(w) for w in plan.values() if w) - 0.5) < 0.01


def test_licenses(spark):
    grant, limits = licenses.SENTENCES["bsd-grant"][0], licenses.SENTENCES["bsd-endorse"][0]
    texts = [None, "", "Released under the MIT License.", "Words. Licensed under the Apache License, Version 2.0.\nMore",
             f"{grant}. {limits}.", f"{limits}. {grant}.", "I read about the MIT License once."]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.licenses for r in licenses.find_licenses(df).collect()}
    assert got == {0: [], 1: [], 2: ["MIT"], 3: ["Apache-2.0"], 4: ["BSD-3-Clause"], 5: ["BSD-2-Clause"], 6: []}


def test_licenses_in_wrapped_original_notices(spark):
    mit = """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so{}

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY,
FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT."""
    gnu = """ * This {} is free software; you can redistribute it and/or
 * modify it under the terms of the GNU {}General Public
 * License as published by the Free Software Foundation; either
 * version {} of the License, or (at your option) any later version."""
    bsd = """# Redistribution and use in source and binary forms, with or without
# modification, are permitted provided that the following conditions are met:
# 3. Neither the name of Example Inc. nor the names of its contributors may be
#    used to endorse or promote products derived from this software without
#    specific prior written permission."""
    cases = [
        (mit.format(", subject to the following conditions:\n\nThe above copyright notice"), ["MIT"]), (mit.format("."), ["MIT-0"]),
        (gnu.format("program", "", "2"), ["GPL-2.0-or-later"]), (gnu.format("program", "", "3"), ["GPL-3.0-or-later"]),
        (gnu.format("library", "Lesser ", "2.1"), ["LGPL-2.1-or-later"]), (bsd, ["BSD-3-Clause"]),
        ("This project is licensed under the MIT License - see the LICENSE file for details", ["MIT"]),
        ("This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0. If a copy", ["MPL-2.0"]),
        ("Permission to use, copy, modify, and/or distribute this software for any\npurpose with or without fee is hereby "
         "granted, provided that the above\ncopyright notice and this permission notice appear in all copies.", ["ISC"]),
        ("                    GNU GENERAL PUBLIC LICENSE\n                       Version 2, June 1991\n\n Copyright", ["GPL-2.0"]),
        ("Text is available under the Creative Commons Attribution-ShareAlike 4.0\nInternational License; more", ["CC-BY-SA-4.0"]),
        ("The data are released under CC0 1.0.", ["CC0-1.0"]), ("// SPDX-License-Identifier: LGPL-3.0-only\nint x;", ["LGPL-3.0"]),
        ("Dual licensed under MIT or Apache-2.0", ["Apache-2.0", "MIT"]), ("Released under the GPLv3+", ["GPL-3.0-or-later"]),
        ("It is not released under the MIT License. MIT\nis a university; the GPL is a family.", []),
    ]
    df = spark.createDataFrame([(i, text) for i, (text, _) in enumerate(cases)], "doc_id long, text string")
    got = {r.doc_id: r.licenses for r in licenses.find_licenses(df).collect()}
    assert got == {i: expected for i, (_, expected) in enumerate(cases)}


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(200)] + [(500, 400), (500, 500)], "a long, b long")
    got = {r.node: r.component for r in connected_components(links).collect()}
    assert got == {**{i: 0 for i in range(201)}, 400: 400, 500: 400}


def test_empty_tables(spark, no_docs, ranks):
    assert bpe.round_trip(no_docs, ranks).count() == jaccard.near_duplicates(no_docs).count() == quality.judge(no_docs).count() == 0
    assert pii.find_personal_data(no_docs).count() == passages.drop_repeated_passages(no_docs).count() == 0
    assert lines.drop_shared_lines(no_docs).count() == mixing.mix_sources(no_docs).count() == licenses.find_licenses(no_docs).count() == 0
    assert language.predict(no_docs, language.fit(no_docs)).count() == 0
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert lattice.near_duplicate_vectors(vectors).count() == 0


def test_ordinary_credentials_are_found(spark):
    jwt = "eyJhbGciOiJIUzI1NiJ9.eyJzdWIiOiIxMjM0NTY3In0.dBjftJeZ4CVP-mB92K27"
    cases = [  # all made up
        ("password: hunter2", "hunter2"), ("password=SummerHoliday", "SummerHoliday"), ('pwd = "Tr0ub4dor&3", next', "Tr0ub4dor&3"),
        (f"token: {jwt}.", jwt), ("DB2_PASSWORD=hunter2", "hunter2"), ("/page?token=abc123&lang=en", "abc123"),
        ('passphrase = "correct horse battery"', "correct horse battery"), ("monkey: banana", None), ("password: a1@example.org", None),
        ("see https://example.org/page/12345 and section 1234567890", None),
    ]
    df = spark.createDataFrame([(i, text) for i, (text, _) in enumerate(cases)], "doc_id long, text string")
    for r in pii.find_personal_data(df).collect():
        text, secret = cases[r.doc_id]
        assert [text[s.start:s.end] for s in r.spans if s.kind == "secret"] == ([secret] if secret else [])


def test_more_languages_than_bits_in_a_word(spark):
    rng = random.Random(5)
    text = lambda i: " ".join("".join(chr(0x4E00 + 20 * i + rng.randrange(8)) for _ in range(4)) for _ in range(60))
    df = spark.createDataFrame([(text(i), f"l{i:03}") for i in range(130) for _ in range(3)], "text string, lang string")
    assert all(r.lang_pred == r.lang for r in language.predict(df, language.fit(df)).collect())


def test_a_near_copy_without_an_id_links_others(spark):
    text = lambda first: " ".join(f"w{i}" for i in range(first, first + 20))
    df = spark.createDataFrame([(1, text(0)), (None, text(1)), (3, text(2)), (4, text(50))], "doc_id long, text string")
    got = {(r.doc_id, r.component_id) for r in jaccard.near_duplicates(df, 85, 1).collect()}
    assert got == {(1, 1), (None, 1), (3, 1), (4, 4)}
