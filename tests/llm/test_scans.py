"""Secret and licence scans against plain Python.  All credentials here are made up."""

import math
import random
import re
import string

from pyspark.sql import functions as F

from tidemark.llm.licenses import FULL_TEXTS, TEMPLATES, with_licenses
from tidemark.llm.secret_scan import RandomnessScreen, _p_value, fit_randomness_screen, listed, redacted, secret_spans

ASSIGN = re.compile(r'''((?ai:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)''')
PATTERNS = [("assign", ASSIGN, lambda m: len(m[2]) >= 6), ("access", re.compile("AKIA[A-Z0-9]+"), lambda m: len(m[0]) >= 20),
            ("hex", re.compile("[0-9a-f]+"), lambda m: len(m[0]) >= 24)]

TEXTS = [
    None, "", "é password = 'hunter22' and token: token: abcdefgh", "TOKEN=abc", "AKIA" + "Q7" * 9, "AKIAQ7",
    "x" + "0123456789abcdef" * 2 + "g 😀 API_KEY:" + "fe" * 20, "secret=a password=bcdefg",
]


def expected(text):
    found = [(m.start(), i, m.end(), kind) for i, (kind, pattern, good) in enumerate(PATTERNS)
             for m in pattern.finditer(text or "") if good(m)]
    return ",".join(f"{kind}:{a}:{b}" for a, _, b, kind in sorted(found))


def test_pattern_spans_match_python(spark, odd_texts):
    texts = TEXTS + list(odd_texts.values())
    docs = spark.createDataFrame(list(enumerate(texts)), "i int, text string")
    rows = docs.select("i", listed(secret_spans(F.col("text"), RandomnessScreen())).alias("s")).collect()
    for i, spans in rows:
        assert ",".join(s for s in spans.split(",") if "random" not in s) == expected(texts[i])


def test_random_tokens_are_found_and_words_are_not(spark):
    random_token = "Zk3vQ9xT1mNpL7wRb2YcHs8D"
    words = ["thequickbrownfoxjumpsoverthelazydog2", "ANDTHENTHEREWASNOTHING1", "articles/2021/some-long-title-of-a-page"]
    docs = spark.createDataFrame([(f"a {w} b",) for w in [random_token, *words * 20]], "text string")
    screen = fit_randomness_screen(docs)
    found = docs.distinct().select("text", listed(secret_spans(F.col("text"), screen)).alias("s")).where("s <> ''").collect()
    assert [tuple(r) for r in found] == [(f"a {random_token} b", "random:2:26")]
    assert fit_randomness_screen(docs.limit(0)).cutoffs == {}


def test_redaction(spark):
    docs = spark.createDataFrame([("é token=abcdef0 and " + "0f" * 12 + ".",), ("plain",), (None,)], "text string")
    spans = secret_spans(F.col("text"), RandomnessScreen())
    assert [r[0] for r in docs.select(redacted(F.col("text"), spans)).collect()] == ["é [secret] and [secret].", "plain", None]


def test_redaction_of_many_overlapping_spans(spark):
    rnd = random.Random(4)
    texts = ["".join(rnd.choices("aé😀 ", k=300)) for _ in range(6)]
    rows = []
    for text in texts:
        at = sorted((a, min(300, a + rnd.randint(1, 12))) for a in rnd.choices(range(299), k=rnd.choice([1, 2, 40])))
        done, parts = 0, []
        for a, b in at:
            parts += [text[done:a], "[secret]"] if a >= done else []
            done = max(done, b)
        rows.append((text, at, "".join(parts) + text[done:]))
    df = spark.createDataFrame(rows, "text string, spans array<struct<start:int,end:int>>, expected string")
    assert df.where(redacted(F.col("text"), F.col("spans")) != F.col("expected")).count() == 0


def plain_p_value(token, alphabet):
    """The battery's verdict on one token by its textbook formulas."""
    v, k, n = [alphabet.index(c) for c in token], len(alphabet), len(token)
    tail = lambda z: math.erfc(z / math.sqrt(2)) / 2
    chi = sum(sum(c * 8 // k == j for c in v) ** 2 for j in range(8)) * 8 / n - n
    uniform = tail(((chi / 7) ** (1 / 3) - (1 - 2 / 63)) / math.sqrt(2 / 63))
    high = sum(c >= k / 2 for c in v)
    runs = 1 + sum((a >= k / 2) != (b >= k / 2) for a, b in zip(v, v[1:]))
    product = 2 * high * (n - high)
    spread = product * (product - n) / (n * n * (n - 1))
    few = 2 * tail(abs(runs - 1 - product / n) / math.sqrt(spread)) if spread > 0 else 0
    mean = sum(v) / n
    variance = sum((c - mean) ** 2 for c in v)
    serial = sum((a - mean) * (b - mean) for a, b in zip(v, v[1:])) / variance if variance else 0
    related = 2 * tail(abs(serial + 1 / n) * math.sqrt(n)) if variance else 0
    return min(1, 3 * min(uniform, few, related))


def test_randomness_battery_matches_its_formulas_for_any_length(spark):
    rnd = random.Random(8)
    hexadecimal, base64 = string.digits + "abcdef", string.ascii_uppercase + string.ascii_lowercase + string.digits + "+/"
    tokens = [("".join(rnd.choices(a, k=n)), a) for n in (20, 57, 100_000) for a in (hexadecimal, base64)] + [("0" * 30, hexadecimal), ("ab" * 20, hexadecimal)]
    found = spark.createDataFrame([(t,) for t, _ in tokens], "token string").select(_p_value(F.col("token"))).collect()
    for (token, alphabet), (value,) in zip(tokens, found):
        assert abs(value - plain_p_value(token, alphabet)) < 1e-5


def test_a_text_with_very_many_matches(spark):
    text = " ".join(f"token=made{i:06}" for i in range(30_000))
    spans = secret_spans(F.col("text"), RandomnessScreen())
    docs = spark.createDataFrame([(text,)], "text string").select("text", F.explode(F.array(spans)).alias("spans"))
    row = docs.select(F.size("spans").alias("n"), F.get("spans", F.lit(29_999))["end"].alias("end"), redacted(F.col("text"), F.col("spans")).alias("clean")).first()
    assert (row.n, row.end) == (30_000, len(text)) and row.clean == " ".join(["[secret]"] * 30_000)


def test_licenses(spark, odd_docs):
    by_name = dict(TEMPLATES)
    texts = [f"some words here\n{by_name['GPL-3.0-only']}", f"a\n\n{by_name['ISC'].replace(' ', chr(10), 3)}\n\nb", "released under the MIT agreement",
             "RELEASED under the (MIT) license", "the general public likes this version", None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    found = {r.doc_id: r.licenses for r in with_licenses(docs).collect()}
    assert found == {0: "GPL-3.0-only", 1: "ISC", 2: "", 3: "MIT", 4: "", 5: "", 6: ""}
    assert {r.n_licenses for r in with_licenses(odd_docs).collect()} == {0}


def test_random_tokens_need_neither_digit_nor_letter(spark):
    tokens = ["GMPXMVbyXHUfymCDaloV", "73019482655810937264"]  # made up for this test
    words = ["thequickbrownfoxjumpsoverthelazydog", "articles/some-long-title-of-a-page", "-" * 30, "0" * 24]
    docs = spark.createDataFrame([(w,) for w in [*tokens, *words * 20]], "text string")
    screen = fit_randomness_screen(docs)
    found = docs.distinct().where(F.exists(secret_spans(F.col("text"), screen), lambda s: s["kind"] == "random")).collect()
    assert {r.text for r in found} == set(tokens)


def test_licenses_inside_longer_texts(spark):
    full = dict(FULL_TEXTS)
    notice = "it under the terms of the GNU {} Public License as published by the Free Software Foundation; either version {} of the License, or (at your option) any later version."
    free = "This program is free software; you can redistribute it and/or modify "
    cases = [("Copyright 2020 Example Inc. Released under the MIT License. See the LICENSE file.", "MIT"),
             ("Copyright 2020 Example Inc. " + " ".join(full["MIT"].split()) + " more words " * 200, "MIT"),
             ("Released under the MIT License. Licensed under the Apache License, Version 2.0.", "Apache-2.0,MIT"),
             ("// SPDX-License-Identifier: GPL-2.0+", "GPL-2.0-or-later")]
    cases += [(f"words before {free}{notice.format(title, version)} words after", f"{name}-or-later") for name, title, version in (
        ("GPL-2.0", "General", "2"), ("GPL-3.0", "General", "3"), ("LGPL-2.1", "Lesser General", "2.1"),
        ("LGPL-3.0", "Lesser General", "3"), ("AGPL-3.0", "Affero General", "3"))]
    cases += [("some words before " + " ".join(body.split()) + " and after", name) for name, body in FULL_TEXTS]
    docs = spark.createDataFrame([(i, text) for i, (text, _) in enumerate(cases)], "doc_id int, text string").repartition(4)
    found = {r.doc_id: r.licenses for r in with_licenses(docs).collect()}
    assert [found[i] for i in range(len(cases))] == [name for _, name in cases]
