"""Saved models: the last complete version is loaded, whatever an interrupted save has left."""

from __future__ import annotations

import shutil

import pytest

from lossrank.operators.features import learn_features
from lossrank.operators.model import fit_pd
from lossrank.sources.model_store import load_model, save_model


def test_interrupted_save_leaves_the_old_model(spark, tmp_path):
    rows = spark.createDataFrame([(1.0, "a", 1), (2.0, None, 0), (4.0, "b", 1), (0.5, "a", 0)], "x double, t string, y_pd int")
    model, folder = fit_pd(rows, learn_features(rows)), str(tmp_path / "models")
    with pytest.raises(ValueError, match="no model"):
        load_model(spark, folder)
    save_model(spark, folder, model, 0.25, [(1, "x", "numeric")])
    second = save_model(spark, folder, model, 0.5, [(1, "x", "numeric")])
    assert load_model(spark, folder).lgd == 0.5
    # A save that ended early: some of its tables are there, but no line in the list of versions.
    shutil.copytree(f"{second}/categories", f"{folder}/model-unfinished/categories")
    stored = load_model(spark, folder)
    assert stored.lgd == 0.5
    scores = [sorted(r["pd_pred"] for r in m.score(rows).collect()) for m in (model, stored.model)]
    assert scores[0] == scores[1]
