"""Lists for the collections team against SQL and plain computations."""

from __future__ import annotations

from collections import defaultdict

import pandas as pd
import pytest

from lossrank.plans import collection_jobs, model_jobs
from lossrank.plans.event_jobs import loan_events_upsert
from lossrank.plans.ranking import run_expected_loss
from lossrank.session import fresh_dir
from lossrank.sources.listings import read_listings
from tests.oracle import assert_matches


def test_next_years_loss_matches_sql(spark, sf001, odd_dir):
    for folder in filter(None, (sf001, odd_dir)):
        assert_matches(collection_jobs.near_term_loss_ranking(spark, folder), folder, collection_jobs.NEAR_TERM_LOSS_RANKING_SQL)


def test_chances_follow_the_ages_of_a_segment(spark):
    loans = [("A", 36, 2, 1), ("A", 36, 2, 0), ("A", 36, 5, 1), ("A", 36, 20, 0), ("A", None, 3, 1), ("B", 36, 1, 0)]
    hazards = collection_jobs.hazard_table(spark.createDataFrame(loans, "grade string, Term int, age int, bad int"))
    found = {(r["grade"], r["Term"], r["age"]): (r["at_risk"], r["defaults"]) for r in hazards.collect()}
    assert found == {("A", 36, 2): (4, 1), ("A", 36, 5): (2, 1), ("A", 36, 20): (1, 0), ("A", None, 3): (1, 1), ("B", 36, 1): (1, 0)}
    chances = {(r["grade"], r["Term"], r["age"]): r["pd_year"] for r in collection_jobs.default_chances(hazards).collect()}
    expected = {("A", 36, a): 1 - 0.75 * 0.5 if a < 2 else 0.5 for a in range(5)} | {("A", None, a): 1.0 for a in range(3)}
    assert chances == pytest.approx(expected)


def test_copies_of_a_listing_are_one_loan(spark):
    scored = spark.createDataFrame(
        [("m1", "a", 0.2, 0.5, 1000), ("m1", "a", 0.2, 0.5, 1000), ("m1", "b", 0.1, 0.5, 2000), ("m2", "c", 0.4, 0.5, 3000),
         ("m3", "d", 0.4, 0.5, 500), (None, None, 0.5, 0.5, 100)],
        "MemberKey string, ListingKey string, pd_pred double, lgd_pred double, LoanOriginalAmount bigint")
    state = spark.createDataFrame([("a", 400.0), ("b", None), ("c", 0.0)], "ListingKey string, PrincipalOutstanding double")
    rows = {r["MemberKey"]: tuple(r)[1:] for r in collection_jobs.borrower_losses(scored, state).collect()}
    assert rows.keys() == {"m1", "m2", "m3", None}
    assert rows["m1"] == pytest.approx((2, 2400.0, 140.0)) and rows["m2"] == (1, 0.0, 0.0)
    assert rows["m3"] == pytest.approx((1, 500.0, 100.0)) and rows[None] == pytest.approx((1, 100.0, 25.0))


def test_open_book_and_contact_list_agree(spark, sf001):
    model = fresh_dir(spark, "contact-model")
    run_expected_loss(read_listings(spark, sf001), out_dir=model)
    book = model_jobs.score_open_book(spark, sf001, model_dir=model).toPandas()
    source = pd.read_parquet(f"{sf001}/listings.parquet")
    status = source.LoanStatus.fillna("")
    is_open = status.isin(["Current", "FinalPaymentInProgress"]) | status.str.fullmatch(r"Past Due \([^)]+\)")
    assert len(book) == is_open.sum() and list(book["rank"]) == list(range(1, len(book) + 1))
    ranked = book.el_pred.dropna()
    assert ranked.is_monotonic_decreasing and book.el_pred.isna().to_numpy()[len(ranked):].all()
    assert (ranked - (book.pd_pred * book.lgd_pred * book.ead)[ranked.index]).abs().max() < 1e-6

    pd_of = book.groupby("ListingKey").pd_pred.max()
    outstanding = {r["ListingKey"]: r["PrincipalOutstanding"] for r in loan_events_upsert(spark, sf001).collect()}
    borrowers = defaultdict(lambda: [0, 0.0, 0.0])
    for (member, key), amount in source[is_open].groupby(["MemberKey", "ListingKey"]).LoanOriginalAmount.max().items():
        balance = outstanding.get(key)
        balance = float(amount) if balance is None else balance
        for i, value in enumerate((1, balance, pd_of[key] * book.lgd_pred[0] * balance)):
            borrowers[member][i] += value
    calls = collection_jobs.borrower_contact_list(spark, sf001, model_dir=model).toPandas()
    assert set(calls.MemberKey) == set(borrowers) and len(calls) == len(borrowers)
    assert sorted(calls["rank"]) == list(range(1, len(calls) + 1))
    assert calls.sort_values("rank").expected_loss.is_monotonic_decreasing
    for row in calls.itertuples():
        assert (row.open_loans, row.balance, row.expected_loss) == pytest.approx(tuple(borrowers[row.MemberKey]), rel=1e-6)
