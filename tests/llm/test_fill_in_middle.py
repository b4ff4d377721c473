"""Fill-in-the-middle texts against a plain Python version, and their exact restoration."""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from lossrank.llm import fill_in_middle


def _plain(doc_id, text):
    """The same cut, written out with lists."""
    text = text or ""
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    draws = [int(digest[8 * i:8 * i + 8], 16) for i in range(4)]
    first, second = sorted(d % (len(units) + 1) for d in draws[:2])
    prefix, middle, suffix = ("".join(part) for part in (units[:first], units[first:second], units[second:]))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or draws[2] % 100 >= 90:
        return len(units), "plain", None, None, text
    if draws[3] % 100 < 20:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def _check(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string, cut int")
    cut = fill_in_middle.fill_in_middle(docs)
    cut = cut.withColumn("restored", fill_in_middle.restored_text(cut["output"], cut["form"]))
    order = lambda r: (str(r[0]), str(r[1]))
    got = sorted(((r["doc_id"], r["text"], r["n"], r["form"], r["prefix_chars"], r["middle_chars"], r["output"], r["restored"])
                  for r in cut.collect()), key=order)
    want = sorted(((d, t or "", *_plain(d, t), t or "") for d, t, *_ in rows), key=order)
    assert got == want


def test_odd_texts(spark):
    # Made-up texts: missing, blank, one letter run, other scripts, markers, and what only looks like them.
    texts = [None, "", " ", "a", "x" * 5000, "é日本語 ß 🙂 word", "a <P> b", "<S>", "half <P and S> and <", "M>>M<<", "a\nb\r\n\tc " * 200,
             "word " * 3000]
    rows = [(i, t, "clash", 1) for i, t in enumerate(texts * 6)]
    _check(spark, [*rows, rows[5], rows[5], (None, "no key here", None, None)])


def test_documents(spark, sf0001):
    docs = pd.read_parquet(f"{sf0001}/documents.parquet")
    _check(spark, [(int(d), t, None, None) for d, t in zip(docs.doc_id, docs.text)])
    out = fill_in_middle.middle_filling_texts(spark, sf0001).toPandas().set_index("doc_id")
    for doc, text in zip(docs.doc_id, docs.text):
        sha = [hashlib.sha256(t.encode()).hexdigest() for t in (_plain(doc, text)[-1], text or "")]
        assert [out.output_sha256[doc], out.restored_sha256[doc]] == sha


@pytest.mark.parametrize("piece", [1, 7, 1 << 20])
def test_pieces_do_not_change_the_boundaries(monkeypatch, piece):
    monkeypatch.setattr(fill_in_middle, "PIECE", piece)
    texts = ["", "ab cd", "", "é1", "ef", "gh ij", ""]
    draws = np.arange(7), np.array([3, 1, 4, 1, 5, 9, 2])
    found = fill_in_middle.cut_texts(pa.array(texts), *draws)
    for text, a, b, row in zip(texts, *draws, found):
        units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
        first, second = sorted((a % (len(units) + 1), b % (len(units) + 1)))
        assert tuple(row) == (len(units), len("".join(units[:first])), len("".join(units[first:second])))


def test_rank_index_is_exact():
    draw = np.random.default_rng(4)
    steps = np.concatenate([draw.integers(1, 9, 20_000), draw.integers(1, 3000, 500), np.ones(3000, int), [10**7, 1, 10**7]])
    offsets = np.cumsum(steps)
    index = fill_in_middle.RankIndex()
    for part in np.split(offsets, [0, 1, 5000, 5002]):
        index.append(part)
    ranks = draw.permutation(len(offsets))
    assert (index.lookup(ranks) == offsets[ranks]).all()
    assert len(index.slope[0]) < len(offsets) / 10


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert fill_in_middle.fill_in_middle(docs).count() == 0
