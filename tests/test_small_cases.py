"""Hand-built rows with known answers, odd rows included."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from lossrank.config import DEFAULT
from lossrank.operators import metrics
from lossrank.operators.calibration import fit_isotonic
from lossrank.operators.features import exact_medians, modes_from_counts, category_counts
from lossrank.operators.labels import add_labels, resolved_cohort, usable_rows
from lossrank.operators.ordering import kth_values, prefix_sums, rank_bands, row_ranks
from lossrank.operators.split import (
    cutoff_position,
    fold_sizes,
    guarded_split,
    stratified_quotas,
    stratified_split,
)

LABEL_ROWS = [
    # (key, status, preferred exposure, loss)
    ("r1", "Completed", 1000.0, 0.0),
    ("r2", "Chargedoff", 1000.0, 400.0),
    ("r3", "Defaulted", 1000.0, 1500.0),
    ("r4", "Defaulted", 1000.0, -50.0),
    ("r5", "Chargedoff", 1000.0, None),
    ("r6", "Chargedoff", 0.0, 300.0),
    ("r7", "Chargedoff", None, 300.0),
    ("r8", "Completed", 1000.0, 250.0),
    ("r9", "Current", 1000.0, 0.0),
    ("r10", None, 1000.0, 0.0),
    ("r11", "chargedoff", 1000.0, 400.0),
]


def _labels_df(spark, with_preferred=True):
    rows = [(k, s, e, 1100, l) for k, s, e, l in LABEL_ROWS]
    df = spark.createDataFrame(rows, "ListingKey string, LoanStatus string, PlatformPrincipalBorrowed double, "
                                     "LoanOriginalAmount bigint, LP_NetPrincipalLoss double")
    return df if with_preferred else df.drop("PlatformPrincipalBorrowed")


def test_labels_and_lgd(spark):
    got = {r["ListingKey"]: r for r in usable_rows(_labels_df(spark)).collect()}
    assert set(got) == {"r1", "r2", "r3", "r4", "r5", "r6", "r8"}
    expect = {"r1": (0, 0, 0), "r2": (1, 0.4, 400), "r3": (1, 1, 1000), "r4": (1, 0, 0), "r5": (1, 0, 0),
              "r6": (1, 0, 0), "r8": (0, 0, 0)}
    for k, (y, lgd, el) in expect.items():
        assert got[k]["y_pd"] == y and math.isclose(got[k]["y_lgd"], lgd) and math.isclose(got[k]["y_el"], el)
    assert got["r5"]["loss"] is None
    mean = usable_rows(_labels_df(spark)).where("y_pd = 1").agg(F.avg("y_lgd")).first()[0]
    assert math.isclose(mean, 0.28)


def test_exposure_falls_back_per_table(spark):
    got = {r["ListingKey"]: r["ead"] for r in usable_rows(_labels_df(spark, False)).collect()}
    assert "r7" in got and all(v == 1100 for v in got.values())


def test_missing_columns_fail(spark):
    df = _labels_df(spark)
    with pytest.raises(ValueError):
        add_labels(df.drop("LoanStatus"))
    with pytest.raises(ValueError):
        add_labels(df.drop("LP_NetPrincipalLoss"))
    with pytest.raises(ValueError):
        add_labels(df.drop("PlatformPrincipalBorrowed", "LoanOriginalAmount"))
    assert resolved_cohort(df).count() == 8


METRIC_ROWS = [("A", 0.9, 1000.0, 1, 400.0), ("B", 0.6, 4000.0, 0, 0.0), ("C", 0.6, 2000.0, 1, 1500.0),
               ("D", 0.3, 4000.0, 1, 100.0), ("E", 0.3, 500.0, 0, 0.0), ("F", 0.1, 1000.0, 0, 0.0)]


def _scored(spark, rows=METRIC_ROWS):
    df = spark.createDataFrame(rows, "ListingKey string, pd_pred double, ead double, y_pd int, y_el double")
    return df.withColumn("el_pred", F.col("pd_pred") * F.lit(0.5) * F.col("ead"))


def test_ranking_and_metrics(spark):
    scored = _scored(spark)
    top = [r["ListingKey"] for r in metrics.top_k(scored, 6).orderBy("rank").collect()]
    assert top == ["B", "C", "D", "A", "E", "F"]
    auc, ap = metrics.quality_values(scored)
    assert math.isclose(auc, 7 / 9) and math.isclose(ap, 34 / 45)
    assert math.isclose(metrics.brier(scored).first()["brier"], 14 / 75)
    by_k = {r["k"]: r for r in metrics.at_k_values(scored, [0, 1, 2, 3, 500])}
    assert by_k[0]["loss_at_k"] == 0 and by_k[0]["capture_at_k"] == 0 and by_k[0]["lift_at_k"] is None
    assert by_k[1]["loss_at_k"] == 0 and by_k[1]["lift_at_k"] == 0
    assert by_k[2]["loss_at_k"] == 1500 and math.isclose(by_k[2]["capture_at_k"], 0.75)
    assert math.isclose(by_k[2]["lift_at_k"], 2.25)
    assert math.isclose(by_k[3]["capture_at_k"], 0.8) and math.isclose(by_k[3]["lift_at_k"], 1.6)
    assert by_k[500]["capture_at_k"] == 1 and math.isclose(by_k[500]["lift_at_k"], 1.0)
    with pytest.raises(ValueError):
        metrics.top_k(scored, -1)


def test_one_class_metrics_are_null(spark):
    scored = _scored(spark, [r for r in METRIC_ROWS if r[0] in "BEF"])
    v = metrics.evaluation_values(scored, 500)
    assert v["auc"] is None and v["ap"] is None and v["capture_at_k"] is None and v["lift_at_k"] is None
    assert v["brier"] is not None


def test_average_precision_is_step_wise(spark):
    rows = [(str(i), s, 1.0, y, 0.0) for i, (s, y) in enumerate([(0.1, 0), (0.4, 0), (0.35, 1), (0.8, 1)])]
    auc, ap = metrics.quality_values(_scored(spark, rows))
    assert math.isclose(auc, 0.75) and math.isclose(ap, 5 / 6)


def test_order_statistics_and_prefix_sums(spark):
    import random

    rnd = random.Random(7)
    values = [rnd.choice([0.0, 1.0, 2.5]) if i % 3 else rnd.uniform(-1e6, 1e6) for i in range(3000)]
    df = spark.createDataFrame([("a", v) for v in values], "name string, v double")
    ranks = [0, 1, 1499, 1500, 2999]
    got = kth_values(df, {"a": ranks}, buckets=16)
    ordered = sorted(values)
    assert all(got[("a", r)] == ordered[r] for r in ranks)
    sums = prefix_sums(spark.createDataFrame([(float(i), 1.0) for i in range(500)], "s double, x double"),
                       "s", ["x"], descending=True, rows_per_bucket=37)
    assert all(r["x_cum"] == 500 - r["s"] for r in sums.collect())


def test_row_ranks_split_identical_rows(spark):
    rows = [(1, 5)] * 40 + [(1, 3)] * 5 + [(0, 9)] * 7
    df = spark.createDataFrame(rows, "c int, v int")
    ranked = row_ranks(df, "c", [F.col("v").asc()], partitions=4).collect()
    by_class = {}
    for r in ranked:
        by_class.setdefault(r["c"], []).append((r["rank0"], r["v"]))
    for c, items in by_class.items():
        items.sort()
        assert [x for x, _ in items] == list(range(len(items)))
        assert [v for _, v in items] == sorted(v for _, v in items)


def test_split_rules():
    assert cutoff_position(1000, 0.07) == 929
    assert cutoff_position(1000, 0.2) == 800
    assert fold_sizes(10, 3) == [4, 3, 3]
    assert stratified_quotas({0: 700, 1: 300}, 0.2) == {0: 140, 1: 60}
    q = stratified_quotas({0: 5, 1: 6}, 0.2)
    assert sum(q.values()) == 3


def test_guarded_split_branches(spark):
    import datetime as dt

    base = dt.datetime(2010, 1, 1)
    rows = [(f"k{i}", base + dt.timedelta(days=i), i % 3 == 0) for i in range(1000)]
    df = spark.createDataFrame([(k, t, int(y)) for k, t, y in rows], "ListingKey string, listing_ts timestamp_ntz, y_pd int")
    res = guarded_split(df, DEFAULT)
    sides = {r["split"]: r["count"] for r in res.frame.groupBy("split").count().collect()}
    assert res.method == "time" and sides == {"train": 800, "test": 200}
    small = df.limit(495)
    res = guarded_split(small, DEFAULT)
    assert res.method == "stratified"
    same_day = df.withColumn("listing_ts", F.lit(base).cast("timestamp_ntz"))
    assert guarded_split(same_day, DEFAULT).method == "stratified"


def test_stratified_split_is_repeatable(spark):
    rows = [(f"k{i}", int(i % 10 < 3)) for i in range(1000)]
    df = spark.createDataFrame(rows, "ListingKey string, y_pd int")
    a = stratified_split(df, DEFAULT)
    b = stratified_split(df.repartition(7), DEFAULT)
    ta = {r["ListingKey"] for r in a.where("split = 'test'").collect()}
    tb = {r["ListingKey"] for r in b.where("split = 'test'").collect()}
    assert ta == tb and len(ta) == 200
    assert a.where("split = 'test' AND y_pd = 1").count() == 60
    with pytest.raises(ValueError):
        stratified_split(spark.createDataFrame([("a", 1), ("b", 0), ("c", 0)], "ListingKey string, y_pd int"), DEFAULT)


def test_fills(spark):
    df = spark.createDataFrame([(1.0, "b"), (2.0, "a"), (3.0, "b"), (10.0, "a"), (None, None)], "x double, t string")
    assert exact_medians(df, ["x"]) == {"x": 2.5}
    modes = {r["name"]: r["value"] for r in modes_from_counts(category_counts(df, ["t"])).collect()}
    assert modes == {"t": "a"}


def test_isotonic_pools_equal_scores(spark):
    df = spark.createDataFrame([(1.0, 0), (2.0, 1), (2.0, 0), (3.0, 0), (4.0, 1)], "s double, y_pd int")
    model = fit_isotonic(df, "s")
    probe = spark.createDataFrame([(0.0,), (1.5,), (2.5,), (3.5,), (9.0,)], "s double")
    got = [r["prediction"] for r in model.transform(probe).orderBy("s").collect()]
    for g, e in zip(got, [0, 1 / 6, 1 / 3, 2 / 3, 1]):
        assert math.isclose(g, e, abs_tol=1e-12)


def test_bands_sort_only_ties(spark):
    values = [None, 1.0, 1.0, 1.0, 2.0, 2.0, 5.0, 7.0] * 3
    rows = spark.createDataFrame([(i % 2, v, i) for i, v in enumerate(values)], "y int, v double, i int").repartition(3)
    got = {r["i"]: r["band"] for r in rank_bands(rows, "y", F.col("v"), [F.col("i").asc()], {0: [2, 7], 1: [0, 5, 99]}, "band").collect()}
    for c, cuts in ((0, [2, 7]), (1, [0, 5, 99])):
        order = sorted((i for i in range(len(values)) if i % 2 == c), key=lambda i: (values[i] is not None, values[i] or 0, i))
        assert [got[i] for i in order] == [sum(cut <= rank for cut in cuts) for rank in range(len(order))]
