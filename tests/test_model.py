"""The logistic PD model against an independent Newton solve of the same objective."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from lossrank import workers
from lossrank.config import DEFAULT
from lossrank.operators import logistic
from lossrank.operators.calibration import fit_calibrated
from lossrank.operators.features import learn_features
from lossrank.operators.logistic import Fit
from lossrank.operators.model import fit_models, fit_pd
from lossrank.operators.split import calibration_folds
from lossrank.plans import model_jobs
from lossrank.plans.prepare import prepare
from lossrank.sources.listings import read_listings


def _matrix(train: pd.DataFrame, spec, rows: pd.DataFrame | None = None) -> np.ndarray:
    """The feature matrix as the layout defines it, built column by column."""
    rows = train if rows is None else rows
    columns = [rows[c].astype(float).fillna(train[c].astype(float).median()).to_numpy() for c in spec.numeric]
    for c in spec.categorical:
        values = rows[c].fillna(train[c].mode()[0])
        columns += [(values == v).to_numpy(float) for v in sorted(train[c].dropna().unique())]
    return np.column_stack(columns)


def _newton(X: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Damped Newton steps with the whole matrix, on scaled columns; intercept first."""
    width = np.maximum(np.abs(X).max(axis=0), 1e-9)
    Xb = np.hstack([np.ones((len(X), 1)), X / width])
    penalty = np.concatenate([[0.0], 1 / width ** 2])
    w = np.zeros(Xb.shape[1])

    def value(w):
        return np.logaddexp(0, Xb @ w).sum() - y @ (Xb @ w) + 0.5 * penalty @ w ** 2

    for _ in range(200):
        p = 0.5 * (1 + np.tanh(Xb @ w / 2))
        step = np.linalg.solve((Xb * (p * (1 - p))[:, None]).T @ Xb + np.diag(penalty), Xb.T @ (p - y) + penalty * w)
        size = 1.0
        while value(w - size * step) > value(w) + 1e-9:
            size /= 2
        w = w - size * step
        if np.max(np.abs(size * step)) < 1e-10:
            break
    w[1:] /= width
    return w


def _assert_same_weights(got: np.ndarray, want: np.ndarray) -> None:
    diff = np.abs(got - want)
    wrong = (diff > 1e-6) & (diff > 1e-4 * np.abs(want))
    assert not wrong.any(), (int(wrong.sum()), float(diff.max()))


@pytest.fixture(scope="module")
def train(spark, sf001):
    return prepare(read_listings(spark, sf001), DEFAULT).train.drop("split").persist()


@pytest.mark.parametrize("snapshot", [False, True])
def test_coefficients_match_newton(train, snapshot):
    # With the snapshot fields the two classes are almost separable.
    cfg = DEFAULT.with_(include_snapshot=snapshot)
    spec = learn_features(train, cfg)
    got = fit_pd(train, spec, cfg).coefficients().toPandas().set_index("index")["coefficient"].sort_index()
    assert list(got.index) == list(range(-1, spec.size))
    rows = train.toPandas()
    _assert_same_weights(got.to_numpy(), _newton(_matrix(rows, spec), rows["y_pd"].to_numpy(float)))


def test_fits_with_shared_passes_equal_fits_of_their_own(train):
    spec = learn_features(train, DEFAULT)
    left_out = ("BorrowerAPR", "BorrowerState")
    model = fit_models(calibration_folds(train), spec, [Fit(), Fit(held_out=1), Fit(left_out=spec.ranges(left_out))])
    rows = calibration_folds(train).toPandas()
    matrix, label = _matrix(rows, spec), rows["y_pd"].to_numpy(float)
    weights = np.array([[*(w for _, w in model.numbers.values())]]).reshape(len(spec.numeric), 3)
    some = (rows["fold"] != 1).to_numpy()
    _assert_same_weights(weights[:, 1], _newton(matrix[some], label[some])[1:1 + len(spec.numeric)])
    kept = np.ones(matrix.shape[1], bool)
    for start, end in spec.ranges(left_out):
        kept[start:end] = False
    want = np.zeros(matrix.shape[1])
    want[kept] = _newton(matrix[:, kept], label)[1:]
    _assert_same_weights(weights[:, 2], want[:len(spec.numeric)])


def test_weights_do_not_depend_on_how_rare_categories_are_fitted(train, monkeypatch):
    spec, folds = learn_features(train, DEFAULT), calibration_folds(train).persist()
    fits = [Fit(), Fit(held_out=1), Fit(left_out=spec.ranges(["BorrowerAPR", "Occupation"])), Fit(left_out=spec.ranges(["FirstRecordedCreditLine"]))]

    def weights() -> np.ndarray:
        model = fit_models(folds, spec, fits)
        categories = np.array([row["weights"] for row in model.categories.orderBy("index").collect()])
        return np.vstack([model.intercepts, [w for _, w in model.numbers.values()], categories])

    plain = weights()
    monkeypatch.setattr(logistic, "MANY_RARE", 100)
    # Small portions part the rows of a category.
    for rare_rows, portion in ((1000, 10_000), (5, 3)):
        monkeypatch.setattr(logistic, "RARE_ROWS", rare_rows)
        monkeypatch.setattr(logistic, "BLOCK_ROWS", portion)
        _assert_same_weights(weights(), plain)
    folds.unpersist()


def test_scores_and_unseen_categories(spark, sf001, train):
    prep = prepare(read_listings(spark, sf001), DEFAULT)
    rows, test = train.toPandas(), prep.test.toPandas().sort_values(["ListingNumber", "PlatformScore", "Investors"], ignore_index=True)
    spec = learn_features(train, DEFAULT)
    weights = _newton(_matrix(rows, spec), rows["y_pd"].to_numpy(float))
    want = 1 / (1 + np.exp(-weights[0] - _matrix(rows, spec, test) @ weights[1:]))
    got = model_jobs.score_pd(spark, sf001).toPandas()
    assert sorted(got["ListingNumber"]) == sorted(test["ListingNumber"])
    assert np.allclose(np.sort(got["pd_pred"]), np.sort(want), atol=1e-6)
    assert np.isclose(got.groupby("ListingNumber")["pd_pred"].sum(), test.assign(p=want).groupby("ListingNumber")["p"].sum(), atol=1e-6).all()


def _pooled(scores: np.ndarray, labels: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Isotonic least squares by pooling neighbours, interpolated between scores."""
    knots, start = np.unique(scores, return_inverse=True)
    blocks = []
    for i in range(len(knots)):
        blocks.append([labels[start == i].sum(), (start == i).sum(), 1])
        while len(blocks) > 1 and blocks[-2][0] * blocks[-1][1] >= blocks[-1][0] * blocks[-2][1]:
            last = blocks.pop()
            blocks[-1] = [a + b for a, b in zip(blocks[-1], last)]
    return np.interp(at, knots, np.concatenate([[total / n] * width for total, n, width in blocks]))


def test_calibrated_scores(spark, sf001):
    prep = prepare(read_listings(spark, sf001), DEFAULT)
    folds = calibration_folds(prep.train.drop("split")).persist()
    spec = learn_features(folds.drop("fold"), DEFAULT)
    rows, test = folds.toPandas(), prep.test.drop("split")
    want, plain = np.zeros(test.count()), test.toPandas()
    matrix, label, there = _matrix(rows, spec), rows["y_pd"].to_numpy(float), _matrix(rows, spec, plain)
    for fold in range(3):
        held = (rows["fold"] == fold).to_numpy()
        weights = _newton(matrix[~held], label[~held])
        want += _pooled(matrix[held] @ weights[1:], label[held], there @ weights[1:]) / 3
    got = fit_calibrated(folds, spec, DEFAULT).score(test).toPandas()
    assert got["pd_pred"].between(0, 1).all()
    # Margins next to a step of the map may fall on either side of it.
    assert np.mean(np.abs(np.sort(got["pd_pred"]) - np.sort(want)) > 1e-4) < 0.01


def test_many_tasks_add_up_in_stages(train, monkeypatch):
    monkeypatch.setattr(workers, "FAN_IN", 2)
    spec = learn_features(train, DEFAULT)
    whole = fit_pd(train.coalesce(1), spec).intercepts[0]
    assert np.isclose(fit_pd(train.repartition(7), spec).intercepts[0], whole, rtol=1e-5)


def test_one_class_is_an_error(spark):
    rows = spark.createDataFrame([(1.0, "a", 1), (2.0, "b", 1)], "x double, t string, y_pd int")
    with pytest.raises(ValueError, match="one class"):
        fit_pd(rows, learn_features(rows))


def test_odd_columns(spark):
    """A text column with a dot in its name, an empty column, NaN, and a test value unknown in train."""
    rows = spark.createDataFrame([(1.0, "a", None, 1), (float("nan"), None, None, 0), (4.0, "b", None, 1), (None, "a", None, 0)],
                                 "x double, `t.u` string, gone string, y_pd int")
    spec = learn_features(rows)
    assert (spec.numeric, spec.medians, spec.categorical, spec.size) == (["x"], {"x": 2.5}, ["t.u"], 3)
    model = fit_pd(rows, spec)
    scored = model.score(spark.createDataFrame([(2.5, "new"), (2.5, "a"), (None, None)], "x double, `t.u` string"))
    new, known, filled = (r["pd_pred"] for r in scored.collect())
    assert np.isclose(new, 1 / (1 + np.exp(-model.intercepts[0] - 2.5 * model.numbers["x"][1][0])))
    assert known == filled
