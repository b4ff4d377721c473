"""Servicing-feed aggregates: de-duplication, current loan state and point-in-time state.

Every aggregate here is a max / min over an ordering struct, a sum or a
count, so Spark combines it map-side before the shuffle (a loan or event id
holding a third of the feed is still spread over many tasks), and partial
results from separate batches merge into the same answer in any order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EVENT_COLUMNS = ("event_id", "ListingKey", "event_time", "received_at", "event_type", "LoanStatus",
                 "PrincipalOutstanding", "DaysDelinquent", "PaymentAmount", "NetPrincipalLoss", "source", "note")
RESOLVED_STATUSES = ("Completed", "Chargedoff", "Defaulted")


def dedup_events(events: DataFrame) -> DataFrame:
    """One row per event_id: the copy with the earliest received_at.

    Redelivered copies are identical apart from received_at; should two
    different rows share an id and a receipt time, the smallest row (columns
    compared in table order, NULL first) is kept so the choice is repeatable.
    """
    cols = [c for c in events.columns if c not in ("event_id", "received_at")]
    best = events.groupBy("event_id").agg(F.min(F.struct(F.col("received_at"), *[F.col(c) for c in cols])).alias("e"))
    return best.select("event_id", *[F.col(f"e.{c}").alias(c) for c in ["received_at", *cols]]) \
        .select(*events.columns)


def _order(*extra: Column) -> list[Column]:
    return [F.col("event_time"), F.col("received_at"), F.col("event_id"), *extra]


def _latest_non_null(value: str) -> Column:
    """Struct of the latest event (by time, receipt, id) whose ``value`` is not NULL."""
    s = F.struct(*_order(), F.col(value).alias("v"))
    return F.max(F.when(F.col(value).isNotNull(), s))


def state_partials(events: DataFrame) -> DataFrame:
    """Per loan, mergeable partial state of de-duplicated events."""
    return events.groupBy("ListingKey").agg(
        F.max(F.struct(*_order())).alias("latest"),
        _latest_non_null("LoanStatus").alias("status"),
        _latest_non_null("PrincipalOutstanding").alias("outstanding"),
        _latest_non_null("DaysDelinquent").alias("dpd"),
        _latest_non_null("NetPrincipalLoss").alias("loss"),
        F.coalesce(F.sum("PaymentAmount"), F.lit(0.0)).alias("total_paid"),
        F.count("*").alias("n_events"))


def finalize_state(partials: DataFrame) -> DataFrame:
    """Current state per loan from partial state."""
    return partials.select(
        "ListingKey",
        F.col("latest.event_time").alias("last_event_time"),
        F.col("status.v").alias("LoanStatus"),
        F.col("outstanding.v").alias("PrincipalOutstanding"),
        F.col("dpd.v").cast("int").alias("DaysDelinquent"),
        F.col("total_paid").cast("double").alias("total_paid"),
        F.col("loss.v").cast("double").alias("net_loss"),
        F.col("n_events").cast("bigint").alias("n_events"))


def state_as_of(events: DataFrame, as_of: Column) -> DataFrame:
    """Loan state from events both happened and received before ``as_of``.

    The latest such event (by time, receipt, id) gives status, delinquency and
    balance as delivered, NULLs included.
    """
    known = dedup_events(events.where((F.col("event_time") < as_of) & (F.col("received_at") < as_of)))
    latest = F.struct(*_order(), F.col("LoanStatus"), F.col("DaysDelinquent"), F.col("PrincipalOutstanding"))
    agg = known.groupBy("ListingKey").agg(
        F.max(latest).alias("l"),
        F.count("*").cast("bigint").alias("n_events"),
        F.coalesce(F.sum("PaymentAmount"), F.lit(0.0)).alias("paid"))
    return agg.select("ListingKey", F.col("l.event_time").alias("as_of_event_time"),
                      F.col("l.LoanStatus").alias("LoanStatus"), F.col("l.DaysDelinquent").alias("DaysDelinquent"),
                      F.col("l.PrincipalOutstanding").alias("PrincipalOutstanding"), "n_events",
                      F.col("paid").cast("double").alias("paid"))


def status_partials(events: DataFrame) -> DataFrame:
    """Per loan, the latest event with a status, as a mergeable struct."""
    s = F.struct(*_order(), F.col("LoanStatus"))
    return events.where(F.col("LoanStatus").isNotNull()).groupBy("ListingKey").agg(F.max(s).alias("s"))


def resolution_partials(events: DataFrame) -> DataFrame:
    """Per loan, the earliest resolving event (by time, then id), as a mergeable struct."""
    s = F.struct(F.col("event_time"), F.col("event_id"), F.col("LoanStatus"), F.col("NetPrincipalLoss"))
    return events.where(F.col("LoanStatus").isin(*RESOLVED_STATUSES)).groupBy("ListingKey").agg(F.min(s).alias("r"))


def is_late(max_delay_days: int) -> Column:
    # In microseconds, so a day has 24 hours in every session time zone.
    return F.unix_micros("received_at") - F.unix_micros("event_time") > int(max_delay_days) * 86_400_000_000


def daily_partials(events: DataFrame, max_delay_days: int = 7) -> DataFrame:
    """Per (UTC day, event type) counts and sums of on-time events."""
    on_time = events.where(~is_late(max_delay_days))
    # UTC calendar day, independent of the session time zone.
    day = F.date_from_unix_date(F.floor(F.unix_micros("event_time") / F.lit(86_400_000_000)).cast("int"))
    return on_time.groupBy(day.alias("day"), "event_type").agg(
        F.count("*").alias("events"),
        F.coalesce(F.sum("PaymentAmount"), F.lit(0.0)).alias("paid"),
        F.coalesce(F.sum("NetPrincipalLoss"), F.lit(0.0)).alias("loss"))
