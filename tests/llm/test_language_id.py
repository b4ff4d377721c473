"""Language identification: held-out accuracy, what may be learned from, and odd texts."""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd

from lossrank.llm import language_id


def test_held_out_documents(spark, sf001):
    docs = pd.read_parquet(f"{sf001}/documents.parquet").set_index("doc_id")
    out = language_id.document_languages(spark, sf001).toPandas()
    assert sorted(out.doc_id) == sorted(docs.index) and out.score.between(0, 1).all()
    assert (out.held_out == [zlib.crc32(str(d).encode()) % 5 == 0 for d in out.doc_id]).all()
    known = out[out.held_out & docs.lang.loc[out.doc_id].notna().to_numpy()]
    assert (known.lang_pred.to_numpy() == docs.lang.loc[known.doc_id]).mean() > 0.97


def test_odd_texts(spark, tmp_path):
    # Made-up texts in two languages; held-out rows carry a wrong language, which must not matter.
    greek, latin = "καλη μερα σε ολο τον κοσμο", "lorem ipsum dolor sit amet"
    held = lambda i: zlib.crc32(str(i).encode()) % 5 == 0
    rows = [(i, f"{greek if i % 2 else latin} {i}", "wrong" if held(i) else "el" if i % 2 else "la") for i in range(200)]
    odd = [None, "", " 12 - 3!", "dolor", "ΜΕΡΑ", "ipsum " * 400_000, "日本語"]
    rows += [(1000 + i, t, None) for i, t in enumerate(odd)] + [(1003, "dolor", None), (None, "dolor sit", "never")]
    spark.createDataFrame(rows, "doc_id long, text string, lang string").write.parquet(f"{tmp_path}/documents.parquet")
    out = language_id.document_languages(spark, str(tmp_path)).toPandas()
    assert len(out) == len(rows)
    first = out[out.doc_id < 1000].set_index("doc_id").lang_pred
    assert (first.sort_index() == [("el" if i % 2 else "la") for i in range(200)]).all()
    later = out[out.doc_id >= 1000].groupby("doc_id").agg(list)
    assert later.lang_pred.iloc[:4].tolist() == [["und"], ["und"], ["und"], ["la", "la"]]
    assert later.lang_pred[1005] == ["la"] and later.rejected[1006] == [True]
    assert later.score.iloc[:3].tolist() == [[0.0]] * 3


def test_nothing_to_learn(spark):
    docs = spark.createDataFrame([(1, "some text", None), (2, None, "en")], "doc_id long, text string, lang string")
    assert language_id.learn_languages(docs) is None
    rows = language_id.identify_languages(docs, None).collect()
    assert [(r["found"]["lang"], r["found"]["score"]) for r in rows] == [("und", 0.0)] * 2
    assert language_id.identify_languages(docs.limit(0), None).count() == 0


def test_long_texts_are_read_whole(monkeypatch):
    text = np.frombuffer("Ein längerer Text, mit Umlauten: äöü.".encode(), np.uint8)
    whole = language_id.letter_runs(text)
    monkeypatch.setattr(language_id, "PIECE", 5)
    assert (language_id.letter_runs(text) == whole).all()
