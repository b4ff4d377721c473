"""The licence scan against a plain search for every key phrase."""

from __future__ import annotations

import math
import re

from lossrank.llm import license_scan
from lossrank.llm.license_scan import INDEX_WORDS, TEMPLATES


def _words(text: str) -> list[str]:
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def _plain(texts: list[str]) -> list[tuple]:
    """Number of words and all places with their scores, by trying every template at every word."""
    files = [_words(t) for t in texts]
    found = [set() for _ in files]
    for number, template in enumerate(TEMPLATES):
        words, key = template.text.split(), template.key.split()
        start = min(i for i in range(len(words)) if words[i:i + len(key)] == key)
        weight = [1 + math.log((len(files) + 1) / (sum(w in f for f in files) + 1)) for w in words]
        first = max(range(start, start + len(key)), key=lambda i: (weight[i], -i))
        rare = [first] + sorted(set(range(len(words))) - {first}, key=lambda i: (-weight[i], i))[:INDEX_WORDS - 1]
        for file, places in zip(files, found):
            for at in range(len(file)):
                if file[at:at + len(key)] == key:
                    hit = [i for i in rare if 0 <= at + i - start < len(file) and file[at + i - start] == words[i]]
                    places.add((number, at, round(sum(weight[i] for i in hit) / sum(weight[i] for i in rare), 9)))
    return [(len(f), p) for f, p in zip(files, found)]


def test_places_and_scores_match_a_plain_search(spark):
    notices = [f"/* {t.text.strip().capitalize()}. */ int x;" for t in TEMPLATES]
    # Made-up files: notices cut short, changed, repeated and in the middle of other text.
    texts = notices + [n[:len(n) // 2] for n in notices] + [
        "", "mit", "MIT-License, mit license; MIT LICENSE!", "é MIT License é", "licensed under\ncc by\nsa 4.0",
        " ".join(notices), "the software and the license of the program " * 50, "Apache License", notices[3].replace("software", "work")]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: (r["n_words"], {(m["template"], m["start"], round(m["score"], 9)) for m in r["matches"]})
             for r in license_scan.scan_licenses(rows).collect()}
    assert [found[i] for i in range(len(texts))] == _plain(texts)
    for i, template in enumerate(TEMPLATES):
        assert max(s for n, _, s in found[i][1] if n == i) == 1.0, template.label


def test_labels_and_best_score_of_documents(spark, tmp_path):
    texts = [TEMPLATES[4].text, "see the MIT license and the gnu lesser general public license", "no words on rights", None]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    out = {r["doc_id"]: r for r in license_scan.licensed_documents(spark, str(tmp_path)).collect()}
    assert [(out[i]["base_labels"], out[i]["labels"]) for i in range(4)] == [
        ("apache", "apache"), ("gpl,mit", "gpl,lgpl,mit"), ("", ""), ("", "")]
    for i, (_, places) in enumerate(_plain([t or "" for t in texts])):
        assert abs(out[i]["score"] - max((s for _, _, s in places), default=0.0)) < 1e-8
