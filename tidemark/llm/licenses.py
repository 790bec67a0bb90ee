"""Licence scan: every stretch of a text held against licence notices and full texts, in DataFrame functions only.

Texts are normalised to lower-case words.  Likeness is the Dice coefficient over word
bigrams, taken between a template and windows of about its size, wherever they lie in the
text.  Of templates that match at the same place the one that explains most words counts, so
relatives are told apart and a notice quoted inside a full licence text is not a second licence.
"""

from __future__ import annotations

import json
import math
import re
from functools import reduce
from operator import or_
from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import once, with_computed


def _gnu_notices() -> list[tuple[str, str]]:
    """The usual notices of each version of the GNU licences."""
    found = []
    for name, title, version in (
        ("GPL-1.0", "General", "1"), ("GPL-2.0", "General", "2"), ("GPL-3.0", "General", "3"),
        ("LGPL-2.0", "Library General", "2"), ("LGPL-2.1", "Lesser General", "2.1"), ("LGPL-3.0", "Lesser General", "3"),
        ("AGPL-3.0", "Affero General", "3"),
    ):
        free = "This program is free software: you can redistribute it and/or modify it under the terms of the GNU"
        by = "as published by the Free Software Foundation"
        found += [
            (f"{name}-only", f"This work is licensed under the GNU {title} Public License, version {version}."),
            (f"{name}-or-later", f"This work is licensed under the GNU {title} Public License, version {version} or later."),
            (f"{name}-or-later", f"""This work is licensed under the GNU {title} Public License, version {version} or
             (at your option) any later version."""),
            (f"{name}-only", f"{free} {title} Public License version {version} {by}."),
            (f"{name}-only", f"{free} {title} Public License {by}, version {version} of the License."),
            (f"{name}-or-later", f"""{free} {title} Public License {by}, either version {version} of the License, or
             (at your option) any later version."""),
        ]
    return found


def _creative_commons_notices() -> list[tuple[str, str]]:
    kinds = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial",
             "BY-ND": "Attribution-NoDerivatives", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
             "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}
    return [notice for kind, title in kinds.items() for version, place in (("3.0", "Unported"), ("4.0", "International"))
            for notice in ((f"CC-{kind}-{version}", f"Licensed under CC {kind} {version}."), (
                f"CC-{kind}-{version}", f"This work is licensed under a Creative Commons {title} {version} {place} License."))]


#: Licence notices, by SPDX identifier; one identifier may have several.
NOTICES = (
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
     associated documentation files (the "Software"), to deal in the Software without restriction, including without
     limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
     Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:"""),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except
     in compliance with the License. You may obtain a copy of the License at
     http://www.apache.org/licenses/LICENSE-2.0"""),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("MPL-1.1", """The contents of this file are subject to the Mozilla Public License Version 1.1 (the "License");
     you may not use this file except in compliance with the License."""),
    ("EPL-2.0", """This program and the accompanying materials are made available under the terms of the Eclipse Public
     License 2.0"""),
    ("EPL-1.0", """This program and the accompanying materials are made available under the terms of the Eclipse Public
     License v1.0"""),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("ISC", """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
     hereby granted, provided that the above copyright notice and this permission notice appear in all copies."""),
    ("BSD", """Redistribution and use in source and binary forms, with or without modification, are permitted provided
     that the following conditions are met:"""),
    *_gnu_notices(), *_creative_commons_notices(),
)
#: Full licence texts; the file names are SPDX identifiers.
FULL_TEXTS = tuple((p.stem, p.read_text()) for p in sorted((Path(__file__).parent / "license_texts").glob("*.txt")))
TEMPLATES = NOTICES + FULL_TEXTS + tuple(
    (name, f"SPDX-License-Identifier: {name}") for name in sorted({n for n, _ in NOTICES + FULL_TEXTS} - {"BSD"}))

#: Templates with more bigrams are looked for at some places with these words, spread over the whole text.
_LONG, _PLACES, _LEGAL_WORDS = 300, 24, ("license", "copyright", "liability", "warranty")
_SHARED_WORDS = {"license", "licensed", "copyright", "software", "permission", "conditions", "warranty", "liability", "identifier",
                 "cc", "creative", "foundation", "redistribute", "distribution", "damages", "notice", "public"}
_TEMPLATE_TYPE = "array<struct<license:string,size:int,bigrams:array<string>,anchors:array<struct<at:int,bigram:string>>>>"
_MATCH_TYPE = "array<struct<weight:int,license:string,start:int,end:int,score:double>>"


def _bigrams(text: str) -> list[str]:
    """Word bigrams in their order, repeats included."""
    words = re.findall("[a-z0-9]+", text.lower())
    return [f"{a} {b}" for a, b in zip(words, words[1:])]


def _telling_words(bigrams: list[str], least: float) -> set[str]:
    """Words of which any text that is ``least`` like the template must have one.

    Such a text shares at least ``least / (2 - least)`` of the template's bigrams, so one
    of any larger part of them.  Words that many templates share are taken first, so that
    few have to be looked for, and then long words, which are rare.
    """
    may_miss = len(bigrams) - math.ceil(len(bigrams) * least / (2 - least) - 1e-9)
    words, covered = set(), set()
    for word in sorted({w for b in bigrams for w in b.split()}, key=lambda w: (w not in _SHARED_WORDS, -len(w), w)):
        if len(covered) > may_miss:
            break
        new = {b for b in bigrams if word in b.split()} - covered
        if new:
            words.add(word)
            covered |= new
    return words


def _anchors(bigrams: list[str], least: float) -> tuple[set[str], list[dict]]:
    """Telling words of a template, and the bigrams with such a word, each with its first place."""
    if len(set(bigrams)) <= _LONG:
        words = _telling_words(sorted(set(bigrams)), least)
        return words, [{"at": bigrams.index(b), "bigram": b} for b in sorted(set(bigrams)) if words & set(b.split())]
    words = set(_LEGAL_WORDS)
    single = [i for i, b in enumerate(bigrams) if words & set(b.split()) and bigrams.count(b) == 1]
    spread = single[::max(1, len(single) // _PLACES)]
    return words, [{"at": i, "bigram": bigrams[i]} for i in spread]


def license_matches(text: Column, templates=TEMPLATES, least: float = 0.8) -> Column:
    """Licences named or quoted in a text: array of (weight, license, start, end, score), heaviest first.

    Wherever the text has a telling bigram of a template, windows that would put it in its place
    are compared: of the template's size, and a fifth shorter and a quarter longer for texts with
    words left out or put in.  A match needs a likeness of ``least``.  Its weight is the number of
    shared bigrams less those that only one side has; matches that lie by half or more
    within a heavier one are left out.  Null and empty texts have no matches.
    """
    telling, known = set(), []
    for name, body in templates:
        bigrams = _bigrams(body)
        words, anchors = _anchors(bigrams, least)
        telling |= words
        known.append({"license": name, "size": len(bigrams), "bigrams": sorted(set(bigrams)), "anchors": anchors})
    anchors = sorted({a["bigram"] for t in known for a in t["anchors"]})
    # As JSON each is one literal, which the optimizer parses once for the whole query.
    table = F.from_json(F.lit(json.dumps(known)), _TEMPLATE_TYPE)
    all_anchors = F.from_json(F.lit(json.dumps(anchors)), "array<string>")

    def windows(x: Column, t: Column) -> Column:
        """Matches of one template in a text of bigrams ``all``, of which ``hits`` are anchors."""
        starts = F.array_distinct(F.flatten(F.transform(t["anchors"], lambda a: F.transform(
            F.filter(x["hits"], lambda h: h["bigram"] == a["bigram"]), lambda h: F.greatest(h["at"] - a["at"], F.lit(0))))))

        def compare(start: Column, stretch: float) -> Column:
            part = F.slice(x["all"], start + 1, F.ceil(t["size"] * stretch).cast("int"))
            return once(F.struct(F.size(part).alias("length"), F.size(F.array_distinct(part)).alias("own"),
                                 F.size(F.array_intersect(part, t["bigrams"])).alias("shared")), lambda c: F.struct(
                (3 * c["shared"] - c["own"] - F.size(t["bigrams"])).alias("weight"), t["license"].alias("license"),
                start.alias("start"), (start + c["length"] + 1).alias("end"),
                (2.0 * c["shared"] / (c["own"] + F.size(t["bigrams"]))).alias("score")))

        found = F.flatten(F.transform(starts, lambda s: F.array(*[compare(s, r) for r in (1.0, 0.8, 1.25)])))
        return F.filter(found, lambda m: m["score"] >= least)

    def scan(x: Column) -> Column:
        present = F.filter(table, lambda t: F.arrays_overlap(
            F.transform(t["anchors"], lambda a: a["bigram"]), F.transform(x["hits"], lambda h: h["bigram"])))
        # No window can share more with a template than the whole text does.
        present = F.filter(present, lambda t: F.size(F.array_intersect(x["all"], t["bigrams"]))
                           >= F.size(t["bigrams"]) * (least / (2 - least)) - 1e-9)
        found = F.flatten(F.transform(present, lambda t: windows(x, t)))
        return F.aggregate(F.sort_array(found, asc=False), F.array().cast(_MATCH_TYPE), _unless_covered)

    def with_hits(bigrams: Column) -> Column:
        hits = once(F.array_intersect(bigrams, all_anchors), lambda some: F.filter(
            F.transform(bigrams, lambda b, i: F.struct(i.alias("at"), b.alias("bigram"))),
            lambda h: F.array_contains(some, h["bigram"])))
        return F.struct(bigrams.alias("all"), hits.alias("hits"))

    def search(low: Column) -> Column:
        # "GPL-2.0+" stands for "or later".
        plain = F.regexp_replace(F.regexp_replace(low, "(?<=gpl-?v?[0-9.]{1,4})[+]", " or later"), "[^a-z0-9]+", " ")
        pairs = once(F.split(F.trim(plain), " "), lambda w: F.zip_with(
            F.slice(w, 1, F.size(w) - 1), F.slice(w, 2, F.size(w)), lambda a, b: F.concat_ws(" ", a, b)))
        return once(once(pairs, with_hits), scan)

    telling = sorted(w for w in telling if not any(v in w for v in telling - {w}))
    return once(F.lower(text), lambda low: F.when(reduce(or_, [F.contains(low, F.lit(w)) for w in telling]), search(low))
                .otherwise(F.array().cast(_MATCH_TYPE)))


def _unless_covered(kept: Column, match: Column) -> Column:
    """``kept`` and ``match``, unless half of the shorter of it and a kept one lies in both."""
    def covers(k: Column) -> Column:
        shared = F.least(k["end"], match["end"]) - F.greatest(k["start"], match["start"])
        return 2 * shared >= F.least(k["end"] - k["start"], match["end"] - match["start"])

    return F.when(F.exists(kept, covers), kept).otherwise(F.concat(kept, F.array(match)).cast(_MATCH_TYPE))


def with_licenses(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``key``, the licences found (sorted, each once) and the best likeness (null: none)."""
    found = with_computed(docs.select(key, text), "found", license_matches(F.col(text)))
    names = F.array_sort(F.array_distinct(F.transform("found", lambda m: m["license"])))
    return found.select(key, F.size(names).cast("long").alias("n_licenses"), F.array_join(names, ",").alias("licenses"),
                        F.array_max(F.transform("found", lambda m: m["score"])).alias("best_score"))
