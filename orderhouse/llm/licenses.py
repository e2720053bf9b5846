"""Labelling licensed text: named licences and copies of licence notices.

Phrases such as "mit license" name a licence outright. Notices are found by an exact similarity
join of text blocks with notice templates: a block matches when it contains at least ``threshold``
of a template's distinct words. The words of all templates are ordered by the number of documents
that hold them, rarest first, and a block is reduced to those words in that order. Three filters
come before the full comparison, and none of them can lose a match:

* prefix: a matching block can miss only so many words, so it holds one of the template's first few;
* length: it has at least as many words as the threshold asks for;
* position: as many are left from the first word that both share, since none before it counts.

The templates become one constant of the plan, however many there are: the join runs inside the scan
of the documents and shuffles nothing. Only the word counts are aggregated.
"""

from __future__ import annotations

import json
import math
import re
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
#: Opening sentences of common notices.
TEMPLATES = (
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files, to deal in the software without restriction"),
    ("apache", "You may not use this file except in compliance with the license. You may obtain a copy of the license at"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
            "General Public License as published by the Free Software Foundation"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
            "that the following conditions are met"),
    ("cc-by", "This work is licensed under a Creative Commons Attribution International License"),
    ("cc-by-sa", "This work is licensed under a Creative Commons Attribution-ShareAlike International License"),
    ("cc-by-nc", "This work is licensed under a Creative Commons Attribution-NonCommercial International License"),
    ("cc0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work"),
    ("lgpl", "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser "
             "General Public License as published by the Free Software Foundation"),
    ("agpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero "
             "General Public License as published by the Free Software Foundation"),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was "
            "not distributed with this file, You can obtain one at"),
    ("epl", "This program and the accompanying materials are made available under the terms of the Eclipse Public License "
            "which accompanies this distribution, and is available at"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
            "granted, provided that the above copyright notice and this permission notice appear in all copies"),
    ("unlicense", "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, "
                  "publish, use, compile, sell, or distribute this software"),
    ("zlib", "This software is provided as-is, without any express or implied warranty. In no event will the authors be "
             "held liable for any damages arising from the use of this software"),
    ("boost", "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software "
              "and accompanying documentation covered by this license to use, reproduce, display, distribute, execute"),
    ("ofl", "This Font Software is licensed under the SIL Open Font License, Version 1.1"),
)
#: Licences whose notices differ from another one's in a word or two. Of each such family a block gets the best match.
FAMILIES = {"lgpl": "gpl", "agpl": "gpl", "cc-by-sa": "cc-by", "cc-by-nc": "cc-by"}
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
BLOCK_END = r"\n\s*\n"


def _words(text: Column | str) -> Column:
    """Words in lower case; letters outside A-Z keep apart or together exactly as before."""
    return F.regexp_extract_all(F.lower(text), F.lit(WORD), F.lit(0))


def _template_words(text: str) -> list[str]:
    return sorted(set(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.lower())))


def word_frequencies(documents: DataFrame, words: Sequence[str]) -> dict[str, int]:
    """Number of documents that hold each of the given words, over all documents."""
    held = F.array_intersect(_words("text"), F.array(*map(F.lit, words)))
    rows = documents.select(F.explode(held).alias("word")).groupBy("word").count().collect()
    return {w: 0 for w in words} | {r["word"]: r["count"] for r in rows}


def _constant(templates: Sequence[tuple[str, str]], order: dict[str, int], threshold: float) -> Column:
    """All templates as one constant array: family, label, words, how many are needed, and the prefix."""
    known = []
    for label, text in templates:
        words = sorted(_template_words(text), key=order.__getitem__)
        if words:
            needed = math.ceil(threshold * len(words) - 1e-9)
            known.append({"family": FAMILIES.get(label, label), "label": label, "words": words, "needed": needed,
                          "prefix": words[:len(words) - needed + 1]})
    return F.from_json(F.lit(json.dumps(known)), "array<struct<family: string, label: string, words: array<string>, "
                                                 "needed: int, prefix: array<string>>>")


def _matches(block: Column, known: Column) -> Column:
    """(family, share, size, label) of every template that the block contains; the block's words are in global order."""
    def passes(t: Column) -> Column:
        shared = F.get(F.array_intersect(block, t["prefix"]), F.lit(0))
        left = F.size(block) - F.array_position(block, shared) + 1
        return (F.size(block) >= t["needed"]) & shared.isNotNull() & (left >= t["needed"]) & (
            F.size(F.array_intersect(block, t["words"])) >= t["needed"])

    def scored(t: Column) -> Column:
        size = F.size(F.array_intersect(block, t["words"]))
        return F.struct(t["family"].alias("family"), (size / F.size(t["words"])).alias("share"), size.alias("size"),
                        t["label"].alias("label"))

    return F.transform(F.filter(known, passes), scored)


def _best_of_families(matches: Column) -> Column:
    """Without the matches that another one of the same family beats."""
    return F.filter(matches, lambda m: ~F.exists(matches, lambda o: (o["family"] == m["family"]) & (o > m)))


def label_licenses(documents: DataFrame, templates: Sequence[tuple[str, str]] = TEMPLATES,
                   threshold: float = 0.8) -> DataFrame:
    """One row per document: doc_id, n_words, n_phrases, first_word, last_word, phrase_labels,
    labels, score.

    Places count words from 0 and are null without a phrase. Labels are distinct, sorted and
    comma-joined; ``labels`` adds those of notices. ``score`` is 1 with a phrase, else the best
    containment that reaches ``threshold``, else 0. A null text counts as empty: no words, no
    labels, score 0.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    last_words = F.array(*(F.lit(w) for w in sorted({p.split()[-1] for p in PHRASES})))
    vocabulary = sorted({w for _, t in templates for w in _template_words(t)})
    counts = word_frequencies(documents, vocabulary) if vocabulary else {}
    order = {w: i for i, w in enumerate(sorted(vocabulary, key=lambda w: (counts[w], w)))}

    known = _constant(templates, order, threshold)
    # The words of the prefixes are rare: texts without any skip the block comparison.
    rare = F.flatten(F.transform(known, lambda t: t["prefix"]))
    base = documents.select("doc_id", text.alias("_text"), _words(text).alias("_words"))

    def places(phrase: str) -> Column:
        words = phrase.split()
        return F.filter(F.sequence(F.lit(0), F.size("_words") - 1), lambda i: reduce(
            lambda a, b: a & b, (F.get("_words", i + k) == w for k, w in enumerate(words))))

    none = F.array().cast("array<int>")
    found = base.select("*", F.when(F.arrays_overlap("_words", last_words), F.array(*map(places, PHRASES))).otherwise(
        F.array(*[none] * len(PHRASES))).alias("_places"))
    ranked = F.from_json(F.lit(json.dumps(sorted(order, key=order.__getitem__))), "array<string>")
    blocks = F.transform(F.split("_text", BLOCK_END), lambda b: F.array_intersect(ranked, _words(b)))
    found = found.select("*", F.when(F.arrays_overlap("_words", rare), blocks).alias("_blocks")).select(
        "*", F.flatten(F.transform("_blocks", lambda b: _best_of_families(_matches(b, known)))).alias("_notices"))

    labels = list(PHRASES.values())
    phrase_labels = F.array(*(F.when(F.size(F.get("_places", F.lit(i))) > 0, F.lit(x)) for i, x in enumerate(labels)))
    notice_labels = F.coalesce(F.transform("_notices", lambda m: m["label"]), none.cast("array<string>"))

    def joined(c: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.array_compact(c))), ",")

    every = F.flatten("_places")
    best = F.coalesce(F.array_max(F.transform("_notices", lambda m: m["share"])), F.lit(0.0))
    return found.select(
        "doc_id", F.size("_words").cast("bigint").alias("n_words"), F.size(every).cast("bigint").alias("n_phrases"),
        F.array_min(every).cast("bigint").alias("first_word"), F.array_max(every).cast("bigint").alias("last_word"),
        joined(phrase_labels).alias("phrase_labels"), joined(F.concat(phrase_labels, notice_labels)).alias("labels"),
        F.when(F.size(every) > 0, 1.0).otherwise(best).alias("score"))
