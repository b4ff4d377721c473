"""What tasks send to the driver, and in which portions they read their rows."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from lossrank.operators import logistic
from lossrank.operators.features import learn_features
from lossrank.operators.logistic import Fit
from lossrank.operators.model import fit_models
from lossrank.workers import ship_library, sum_over_tasks


@pytest.fixture
def collected(spark, monkeypatch) -> list[int]:
    """The bytes of vectors in each table that reaches the driver."""
    kind, sizes = type(spark.range(1)), []
    collect = kind.collect

    def counted(df):
        rows = collect(df)
        sizes.append(sum(len(v) for row in rows for v in row if isinstance(v, (bytes, bytearray))))
        return rows

    monkeypatch.setattr(kind, "collect", counted)
    return sizes


def test_the_driver_gets_one_vector_of_all_tasks(spark, collected):
    ship_library(spark)

    def vector(batches):
        ids = [i for batch in batches for i in batch.column("id").to_pylist()]
        return np.arange(10_000) * float(sum(ids)) if ids else np.empty(0)

    for rows in (spark.range(0, 40, 1, 20), spark.range(0, 40, 1, 1), spark.range(0, 3, 1, 7)):
        total = sum(row["id"] for row in rows.collect())
        collected.clear()
        assert np.array_equal(sum_over_tasks(rows, vector), np.arange(10_000) * float(total))
        assert collected == [80_000]
    assert sum_over_tasks(spark.range(0, 0, 1, 3), vector) is None


def _loans(spark, n_parts: int):
    rows = [(float(i % 7), f"job {i % 50}", int(i % 3 == 0)) for i in range(600)]
    return spark.createDataFrame(rows, "x double, t string, y_pd int").repartition(n_parts, "t").persist()


def test_fits_with_shared_passes_send_as_much_from_many_tasks_as_from_one(spark, collected):
    sent, weights = [], []
    for n_parts in (1, 6):
        loans = _loans(spark, n_parts)
        spec = learn_features(loans)
        collected.clear()
        weights.append(fit_models(loans, spec, [Fit(), Fit(left_out=spec.ranges(["t"])), Fit(left_out=spec.ranges(["x"]))]).intercepts)
        sent.append(max(collected))
    assert np.allclose(*weights) and sent[0] == sent[1]


def test_passes_of_a_fit_send_nothing_for_rare_categories(spark, collected):
    sent = []
    for n_jobs in (5000, 9000):
        rows = [(float(i % 7), f"job {i % n_jobs}", int(i % 3 == 0)) for i in range(10_000)]
        loans = spark.createDataFrame(rows, "x double, t string, y_pd int").persist()
        spec = learn_features(loans)
        collected.clear()
        fit_models(loans, spec, [Fit(), Fit(left_out=spec.ranges(["x"]))])
        # All but the counts of the categories and their weights at the end.
        sent.append(max(sorted(collected)[:-2]))
    assert sent[0] == sent[1]


def test_a_fit_reads_many_rows_in_small_portions(spark, monkeypatch):
    largest = []

    def sizes(batches):
        yield pa.RecordBatch.from_pydict({"size": [max(batch.nbytes for batch in batches)]})

    def watched(rows, work):
        largest.append(max(row["size"] for row in rows.mapInArrow(sizes, "size long").collect()))
        return sum_over_tasks(rows, work)

    monkeypatch.setattr(logistic, "sum_over_tasks", watched)
    loans, setting = _loans(spark, 1), "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "50")
    try:
        fit_models(loans, learn_features(loans), [Fit()])
    finally:
        spark.conf.set(setting, before)
    assert max(largest) < 50 * 40  # all 600 rows take over 8,000 bytes
