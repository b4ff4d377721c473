"""Profiles, feature roles, folds and approximate medians against plain computations."""

from __future__ import annotations

from collections import Counter

import pandas as pd
import pyarrow.parquet as pq
import pyarrow.types as pat
import pytest

from lossrank.config import DEFAULT
from lossrank.operators.split import fold_sizes
from lossrank.plans import label_jobs, model_jobs, report_jobs
from lossrank.plans.prepare import prepare
from lossrank.sources.listings import read_listings


@pytest.fixture(scope="module")
def book(sf0001):
    return pq.read_table(f"{sf0001}/listings.parquet")


@pytest.fixture(scope="module")
def train(spark, sf0001):
    return prepare(read_listings(spark, sf0001)).train.drop("split").toPandas()


def test_feature_columns_leave_outcomes_out(spark, sf0001, book):
    rows = model_jobs.feature_columns(spark, sf0001).collect()
    found = {r["column_name"]: r for r in rows}
    assert not found.keys() & {"ListingKey", "ListingNumber", "LoanKey", "LoanNumber", "MemberKey", "LoanStatus", "ClosedDate",
                               "EstimatedLoss", "PlatformPrincipalOutstanding", "ListingCreationDate", *DEFAULT.snapshot_fields}
    assert not [c for c in found if c.startswith("LP_")]
    assert {"Term", "BorrowerRate", "BorrowerState"} <= found.keys()
    for name, row in found.items():
        assert book.column_names[row["position"] - 1] == name
        kind = book.schema.field(name).type
        assert (row["kind"] == "categorical") == (pat.is_string(kind) or pat.is_large_string(kind))


def test_keyword_columns_and_missing_values(spark, sf0001, book):
    filled = {c: len(book) - book[c].null_count for c in book.column_names}
    words = ("status", "loss", "principal", "outstanding", "balance", "delinq", "charge", "recovery", "closed", "date")
    got = [tuple(r) for r in report_jobs.profile_columns(spark, sf0001).collect()]
    assert sorted(got) == sorted((w, c, n) for w in words for c, n in filled.items() if w in c.lower())
    worst = sorted(filled, key=lambda c: (-(1 - filled[c] / len(book)), c))[:10]
    rows = report_jobs.column_missingness(spark, sf0001).orderBy("rank").collect()
    assert [r["column_name"] for r in rows] == worst
    assert [r["missing_rate"] for r in rows] == pytest.approx([1 - filled[c] / len(book) for c in worst])


def test_column_types_and_whole_profile(spark, sf0001, book):
    numeric = sum(pat.is_integer(f.type) or pat.is_floating(f.type) for f in book.schema)
    assert tuple(report_jobs.column_type_audit(spark, sf0001).first()) == (numeric, len(book.column_names) - numeric)
    profile = {(r["section"], r["item"]): r["value"] for r in report_jobs.loan_data_profile(spark, sf0001).collect()}
    assert profile["shape", "raw"] == f"{len(book)} rows x {len(book.column_names)} columns"
    assert profile["types", "numeric"] == str(numeric)
    for status, n in Counter(book["LoanStatus"].to_pylist()).items():
        assert profile["status_counts", str(status)] == str(n)


def test_folds_follow_listing_order(spark, sf0001, train):
    expected = Counter()
    for outcome, rows in train.groupby("y_pd"):
        ordered = rows.sort_values(["listing_ts", "ListingKey"], kind="stable")["ListingNumber"].tolist()
        folds = [fold for fold, size in enumerate(fold_sizes(len(ordered), 3)) for _ in range(size)]
        expected.update((number, outcome, fold) for number, fold in zip(ordered, folds))
    assert Counter(tuple(r) for r in label_jobs.calibration_folds(spark, sf0001).collect()) == expected


def test_approximate_medians_are_middle_values(spark, sf0001, train):
    rows = model_jobs.approx_feature_medians(spark, sf0001).collect()
    assert {r["column_name"] for r in rows} == {r["column_name"] for r in model_jobs.impute_median(spark, sf0001).collect()}
    for row in rows:
        values = sorted(pd.to_numeric(train[row["column_name"]].dropna()).astype(float))
        assert row["fill_value"] in (values[(len(values) - 1) // 2], values[len(values) // 2])
