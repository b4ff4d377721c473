"""Loan state from batches of the servicing feed."""

from __future__ import annotations

import os
import tempfile

from lossrank.plans.event_jobs import latest_version, read_loan_state, upsert_loan_state
from lossrank.streaming.feed import FEED_SCHEMA


def _event(event_id, loan, day, received, status=None, paid=None):
    return (event_id, loan, f"2012-01-{day:02d}", f"2012-02-{received:02d}", "update", status, None, None, paid, None, "feed", None)


# Made-up events: a late one, copies, and copies of one event that name different loans.
EVENTS = [_event(1, "a", 1, 3, "Current", 10.0), _event(2, "a", 5, 5, "Completed"), _event(3, "b", 2, 9, "Current", 7.0),
          _event(1, "a", 1, 8, "Current", 10.0), _event(4, "a", 3, 20, "Past Due (1-15 days)", 5.0),
          _event(3, "c", 2, 4, "Defaulted", 7.0), _event(5, "d", 9, 9), _event(5, "d", 9, 9)]
EXPECTED = {"a": ("Completed", 15.0, 3), "c": ("Defaulted", 7.0, 1), "d": (None, 0.0, 1)}


def _feed(spark, rows):
    schema = FEED_SCHEMA.replace("timestamp", "string")
    return spark.createDataFrame(rows, schema).selectExpr(
        *[f"CAST({c} AS timestamp) AS {c}" if c in ("event_time", "received_at") else c for c in
          (part.strip().split(" ")[0] for part in schema.split(","))])


def _state(spark, folder):
    return {r["ListingKey"]: (r["LoanStatus"], r["total_paid"], r["n_events"]) for r in read_loan_state(spark, folder).collect()}


def test_any_order_and_cut_gives_the_same_state(spark):
    for batches in ([EVENTS], [EVENTS[:3], EVENTS[3:]], [EVENTS[4:], EVENTS[:4]], [EVENTS[i:i + 2] for i in (6, 2, 0, 4)]):
        folder = os.path.join(tempfile.mkdtemp(prefix="state-"), "loans")
        for batch in batches:
            upsert_loan_state(spark, _feed(spark, batch), folder)
        assert _state(spark, folder) == EXPECTED


def test_a_batch_writes_only_what_it_changes(spark):
    folder = os.path.join(tempfile.mkdtemp(prefix="state-"), "loans")
    upsert_loan_state(spark, _feed(spark, EVENTS), folder)
    assert upsert_loan_state(spark, _feed(spark, EVENTS), folder) == 0 == latest_version(spark, folder)
    assert upsert_loan_state(spark, _feed(spark, [_event(6, "d", 10, 11, "Current"), EVENTS[0]]), folder) == 1
    assert spark.read.parquet(folder + "/v1/log").count() == 1
    assert [r["ListingKey"] for r in spark.read.parquet(folder + "/v1/partials").collect()] == ["d"]
    assert _state(spark, folder) == EXPECTED | {"d": ("Current", 0.0, 2)}
