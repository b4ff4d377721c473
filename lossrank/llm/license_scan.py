"""Licence detection with a positional index of rare template words.

Document frequencies over the whole corpus rank the words of all licence
templates.  The index keeps the rarest words of each template with their distance
to the template's key phrase.  In a file, only places of indexed words are looked
at: each votes for the place where a key phrase would start, and there the phrase
must stand word by word.  The score is the share of the template's indexed
weight found at the right relative positions.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lossrank.llm.tables import read_table, staged, text_or_empty

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# What stands between words once A-Z are lower-case.
GAP = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
INDEX_WORDS = 8


@dataclass(frozen=True)
class Template:
    """Words that mark a licence; ``key`` must be part of ``text``.  ``base`` phrases are counted."""

    label: str
    text: str
    key: str
    base: bool = False


# Phrases whose every place is counted, then the notices that common licences ask to put into files.
TEMPLATES = [
    Template("mit", "mit license", "mit license", True),
    Template("apache", "apache license", "apache license", True),
    Template("gpl", "general public license", "general public license", True),
    Template("mit", """
        permission is hereby granted free of charge to any person obtaining a copy of this software and associated
        documentation files the software to deal in the software without restriction including without limitation the
        rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit
        persons to whom the software is furnished to do so subject to the following conditions the above copyright
        notice and this permission notice shall be included in all copies or substantial portions of the software""",
             "permission is hereby granted free of charge"),
    Template("apache", """
        licensed under the apache license version 2 0 the license you may not use this file except in compliance with
        the license you may obtain a copy of the license at http www apache org licenses license 2 0 unless required by
        applicable law or agreed to in writing software distributed under the license is distributed on an as is basis
        without warranties or conditions of any kind either express or implied""",
             "you may not use this file except in compliance with the license"),
    Template("gpl", """
        this program is free software you can redistribute it and or modify it under the terms of the gnu general public
        license as published by the free software foundation either version 3 of the license or at your option any later
        version this program is distributed in the hope that it will be useful but without any warranty""",
             "under the terms of the gnu general public license"),
    Template("lgpl", "gnu lesser general public license", "lesser general public license"),
    Template("bsd", """
        redistribution and use in source and binary forms with or without modification are permitted provided that the
        following conditions are met 1 redistributions of source code must retain the above copyright notice this list
        of conditions and the following disclaimer 2 redistributions in binary form must reproduce the above copyright
        notice this list of conditions and the following disclaimer in the documentation and or other materials
        provided with the distribution""",
             "redistribution and use in source and binary forms"),
    Template("isc", """
        permission to use copy modify and or distribute this software for any purpose with or without fee is hereby
        granted provided that the above copyright notice and this permission notice appear in all copies""",
             "permission to use copy modify and or distribute this software"),
    Template("mpl", """
        this source code form is subject to the terms of the mozilla public license v 2 0 if a copy of the mpl was not
        distributed with this file you can obtain one at https mozilla org mpl 2 0""", "mozilla public license"),
    Template("epl", """
        this program and the accompanying materials are made available under the terms of the eclipse public license
        2 0 which is available at https www eclipse org legal epl 2 0""", "eclipse public license"),
    Template("unlicense", """
        this is free and unencumbered software released into the public domain anyone is free to copy modify publish use
        compile sell or distribute this software either in source code form or as a compiled binary for any purpose
        commercial or non commercial and by any means""", "free and unencumbered software"),
    Template("cc-by", "licensed under cc by 4 0", "licensed under cc by 4 0"),
    Template("cc-by-sa", "licensed under cc by sa 4 0", "cc by sa"),
    Template("cc-by-nc", "licensed under cc by nc 4 0", "cc by nc"),
    Template("cc-by", "creative commons attribution 4 0 international license", "creative commons attribution 4 0"),
]


def file_words(text: Column) -> Column:
    """Words of a text: runs of letters, digits and anything beyond ASCII, with A-Z in lower case."""
    return F.array_remove(F.split(F.translate(text, UPPER, LOWER), GAP), "")


def _let(value: Column, body) -> Column:
    """``body(value)`` with the value computed once."""
    return F.transform(F.array(value), body)[0]


def document_frequencies(texts: DataFrame, words: list[str]) -> tuple[int, dict[str, int]]:
    """Number of texts, and of those with each of the given words, over the whole table."""
    present = F.array_distinct(F.filter(file_words(F.col("text")), lambda w: w.isin(words)))
    # An empty name counts every text once; the result has one row per given word at most.
    counts = (texts.select(F.explode(F.concat(F.array(F.lit("")), present)).alias("word"))
              .groupBy("word").count().collect())
    found = {r["word"]: r["count"] for r in counts}
    return found.pop("", 0), found


def rare_word_index(templates: list[Template], total: int, frequency: dict[str, int],
                    size: int = INDEX_WORDS) -> list[dict]:
    """The rarest words of each template: word, template number, distance to the key phrase, share of weight."""
    index = []
    for number, template in enumerate(templates):
        words, key = template.text.split(), template.key.split()
        start = next(i for i in range(len(words)) if words[i:i + len(key)] == key)
        weight = {i: 1 + math.log((total + 1) / (frequency.get(w, 0) + 1)) for i, w in enumerate(words)}
        # A word of the key phrase is always indexed, so that no place of the phrase is missed.
        anchor = max(range(start, start + len(key)), key=lambda i: (weight[i], -i))
        others = sorted((i for i in weight if i != anchor), key=lambda i: (-weight[i], i))
        chosen = [anchor, *others[:size - 1]]
        mass = sum(weight[i] for i in chosen)
        index += [{"word": words[i], "template": number, "offset": i - start, "share": weight[i] / mass} for i in chosen]
    return index


def scan_licenses(texts: DataFrame, templates: list[Template] | None = None) -> DataFrame:
    """Replace ``text`` (not null) by ``n_words`` and ``matches``.

    ``matches`` has a struct for each place of a key phrase: ``template`` (its
    number), ``start`` (first word of the phrase, from 0) and ``score``.
    """
    templates = templates or TEMPLATES
    vocabulary = sorted({w for t in templates for w in t.text.split()})
    index = rare_word_index(templates, *document_frequencies(texts, vocabulary))
    indexed = sorted({entry["word"] for entry in index})
    postings = F.array(*[F.struct(F.lit(e["word"]).alias("word"), F.lit(e["template"]).alias("template"),
                                  F.lit(e["offset"]).alias("offset"), F.lit(e["share"]).alias("share")) for e in index])
    keys = F.array(*[F.array(*[F.lit(w) for w in t.key.split()]) for t in templates])
    span = 1 << 40

    def places(words: Column) -> Column:
        hits = F.filter(F.sequence(F.lit(0), F.greatest(F.size(words) - 1, F.lit(0))),
                        lambda i: F.get(words, i).isin(indexed))
        votes = F.flatten(F.transform(hits, lambda i: F.transform(
            F.filter(postings, lambda p: (p["word"] == F.get(words, i)) & (p["offset"] <= i)),
            lambda p: p["template"] * F.lit(span) + i - p["offset"])))
        starts = F.transform(F.array_distinct(votes), lambda v: F.struct(
            F.floor(v / span).cast("int").alias("template"), (v % span).cast("int").alias("start")))
        verified = F.filter(starts, lambda s: _let(F.get(keys, s["template"]), lambda key: F.slice(
            words, s["start"] + 1, F.size(key)) == key))
        return F.transform(verified, lambda s: F.struct(
            s["template"].alias("template"), s["start"].alias("start"),
            F.aggregate(F.filter(postings, lambda p: (p["template"] == s["template"])
                                 & (s["start"] + p["offset"] >= 0)
                                 & (F.get(words, s["start"] + p["offset"]) == p["word"])),
                        F.lit(0.0), lambda total, p: total + p["share"]).alias("score")))

    found = _let(file_words(F.col("text")), lambda words: F.struct(
        F.size(words).cast("long").alias("n_words"), places(words).alias("matches")))
    return texts.withColumn("__found", found).drop("text").select("*", "__found.*").drop("__found")


def licensed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Licence labels of every document.

    Returns ``doc_id``, ``n_words``, ``n_base`` (places of the base phrases "MIT
    License", "Apache License" and "General Public License"), ``first_word`` and
    ``last_word`` (first and last such place, null without any), ``base_labels``,
    ``labels`` (those and the labels of all other templates) and ``score`` (best
    match, 0 without any).  A missing text counts as empty.
    """
    texts = read_table(spark, folder, "documents").select("doc_id", text_or_empty().alias("text"))
    found = staged(scan_licenses(texts), "license-places")
    is_base = F.array(*[F.lit(t.base) for t in TEMPLATES])
    names = F.array(*[F.lit(t.label) for t in TEMPLATES])
    base = F.filter("matches", lambda m: F.get(is_base, m["template"]))

    def labels(matches: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(
            F.transform(matches, lambda m: F.get(names, m["template"])))), ",")

    return found.withColumn("base", base).select(
        "doc_id", "n_words", F.size("base").cast("long").alias("n_base"),
        F.array_min("base.start").cast("long").alias("first_word"),
        F.array_max("base.start").cast("long").alias("last_word"),
        labels(F.col("base")).alias("base_labels"), labels(F.col("matches")).alias("labels"),
        F.least(F.lit(1.0), F.coalesce(F.array_max("matches.score"), F.lit(0.0))).alias("score"))
