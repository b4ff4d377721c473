"""Whitened embeddings against an eigendecomposition of the plain covariance."""

from __future__ import annotations

import numpy as np
import pandas as pd

from lossrank import workers
from lossrank.llm import whitening


def _table(spark, folder, rows):
    spark.createDataFrame(rows, "vec_id long, embedding array<float>, component int").write.parquet(f"{folder}/embeddings.parquet")
    return whitening.whitened_embeddings(spark, str(folder)).toPandas()


def _check(out, ids, vectors, components):
    x = np.floor(64 * np.asarray(vectors, np.float32).astype(float)).astype(int) + 1_000_000
    n, sums = len(x), x.sum(axis=0)
    centred = x - sums / n
    variances, directions = np.linalg.eigh(centred.T @ centred / n)
    variances, directions = variances[::-1][:components], directions[:, ::-1][:, :components]
    want = centred @ directions / np.sqrt(variances)
    wide = out.pivot(index="vec_id", columns="component", values="whitened")
    assert list(wide.columns) == list(range(1, components + 1))
    got = wide.loc[ids].to_numpy()
    assert np.allclose(got * np.sign((got * want).sum(axis=0)), want, atol=1e-8)
    assert np.allclose(got.T @ got / n, np.eye(components), atol=1e-10) and out.identity_error.max() < 1e-10
    deviation = ((n * x - sums) ** 2).sum(axis=1)
    assert (out.groupby("vec_id").deviation.first().loc[ids].to_numpy() == deviation).all() and (out.n == n).all()
    explained = out.groupby("component").explained.first().to_numpy()
    assert np.allclose(explained, variances / np.trace(centred.T @ centred / n), rtol=1e-9)


def test_embeddings(spark, sf0001):
    rows = pd.read_parquet(f"{sf0001}/embeddings.parquet").dropna(subset="embedding")
    _check(whitening.whitened_embeddings(spark, sf0001).toPandas(), rows.vec_id, np.stack(rows.embedding), 32)


def test_unusable_vectors_are_left_out(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(workers, "FAN_IN", 2)  # partial sums are added in stages
    draw = np.random.default_rng(2)
    vectors = (draw.normal(size=(300, 5)) * [1, 2, 3, 40, 500]).astype(np.float32)
    rows = [(i, v.tolist(), i) for i, v in enumerate(vectors)]
    odd = [None, [], [1.0] * 4, [1.0, None, 1.0, 1.0, 1.0], [float("nan")] * 5, [float("inf"), 0.0, 0.0, 0.0, 0.0]]
    out = _table(spark, tmp_path, rows + [(1000 + i, v, None) for i, v in enumerate(odd)])
    _check(out, range(300), vectors, 5)


def test_directions_without_variance(spark, tmp_path):
    values = np.random.default_rng(3).normal(size=50)
    out = _table(spark, tmp_path / "a", [(i, [v, v, 2.0], 0) for i, v in enumerate(values.tolist())])
    assert set(out.component) == {1} and np.isclose(out.explained.iloc[0], 1)
    assert _table(spark, tmp_path / "b", [(i, [1.0, 2.0], 0) for i in range(3)]).empty
    assert _table(spark, tmp_path / "c", []).empty
