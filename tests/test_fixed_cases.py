"""Cases with extreme values, repeated rows and interrupted writes."""

from __future__ import annotations

import math
import os

import numpy as np
from pyspark.sql import functions as F

from lossrank.operators import ordering
from lossrank.operators.calibration import fit_isotonic
from lossrank.plans import model_jobs
from lossrank.streaming.feed import process_batch


def test_order_statistics_end_on_infinity_and_refine(spark, monkeypatch):
    monkeypatch.setattr(ordering, "FINISH_ROWS", 50)  # so that ranges are narrowed step by step
    values = [-math.inf] * 3 + [x ** 3 for x in np.random.default_rng(1).normal(size=2000)] + [1e308, -1e308] + [math.inf] * 4
    rows = spark.createDataFrame([("x", float(v)) for v in values], "name string, v double")
    ranks = [0, 2, 3, 700, 1004, 2004, 2005, 2008]
    assert ordering.kth_values(rows, {"x": ranks}, buckets=16) == {("x", r): sorted(values)[r] for r in ranks}


def test_isotonic_fit_pools_equal_scores(spark):
    scores, labels = [0.1, 0.1, 0.1, 0.2, 0.3, 0.3], [0, 1, 1, 0, 1, 1]
    model = fit_isotonic(spark.createDataFrame(list(zip(scores, labels)), "s double, y_pd int"), "s")
    # 0.1 (mean 2/3, three rows) and 0.2 (mean 0, one row) violate the order and share their mean.
    assert [model.predict(s) for s in (0.1, 0.2, 0.3)] == [0.5, 0.5, 1.0]


def test_layout_and_vocabulary_agree_with_the_model(spark, sf0001):
    from lossrank.operators.features import learn_features

    train = model_jobs._train(spark, sf0001, model_jobs.DEFAULT)
    spec = learn_features(train)
    layout = [tuple(r) for r in model_jobs.feature_layout(spark, sf0001).orderBy("index").collect()]
    slots = {(r["name"], r["index"]): r["value"] for r in spec.slots.collect()}
    assert layout == [(i, c, None) for i, c in enumerate(spec.numeric)] + sorted((i, c, v) for (c, i), v in slots.items())
    vocabulary = {(r["column_name"], r["slot"]): r["category"] for r in model_jobs.one_hot_vocabulary(spark, sf0001).collect()}
    assert vocabulary == {(c, i - spec.first[c]): v for (c, i), v in slots.items()}


def test_reloaded_model_scores_conflicting_copies_alike(spark, sf0001):
    rows = model_jobs.model_store(spark, sf0001)
    assert rows.count() > 0
    assert rows.where(F.abs(F.col("pd_pred") - F.col("reloaded_pd_pred")) > 1e-12).isEmpty()


def test_batch_runs_again_after_an_interrupted_first_write(spark, sf0001, tmp_path):
    out = str(tmp_path / "feed")
    os.makedirs(os.path.join(out, "events", "batch_id=0", "_temporary"))
    batch = spark.read.parquet(f"{sf0001}/loan_events.parquet")
    process_batch(batch, 0, out)
    process_batch(batch, 1, out)  # every event is known by now
    log = spark.read.parquet(f"{out}/events")
    assert log.count() == batch.select("event_id").distinct().count()
