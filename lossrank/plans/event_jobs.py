"""Jobs over the servicing feed: batch loan state, point-in-time state and streams."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lossrank.config import DEFAULT, RankConfig
from lossrank.operators.events import (
    EVENT_COLUMNS,
    dedup_events,
    finalize_state,
    state_as_of,
    state_partials,
)
from lossrank.session import fresh_dir
from lossrank.sources.listings import read_listings, read_table
from lossrank.streaming import feed
from lossrank.streaming.scoring import run_scoring_stream, scored_table

AS_OF = "2013-01-01 00:00:00"


def _events(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "loan_events")


def upsert_loan_state(spark: SparkSession, events: DataFrame, state_dir: str) -> int:
    """Apply a batch of feed rows to the loan-state table under ``state_dir``.

    Version ``v<k>`` holds what one batch changed: the events it added or replaced
    by an earlier copy, and the recomputed state of the loans they touch.  Nothing
    written before is written again, and a batch that changes nothing makes no
    version.  Any order or cut of the feed gives the same state, also when copies
    of an event name different loans.  Returns the latest version.
    """
    base = state_dir.rstrip("/")
    current = latest_version(spark, base)
    version = 0 if current is None else current + 1
    batch = events.select(*EVENT_COLUMNS)
    if current is None:
        changed = dedup_events(batch)
    else:
        batch = batch.withColumn("is_new", F.lit(True))
        logged = _versions(spark, base, current, "log").join(batch.select("event_id"), "event_id", "left_semi")
        # Of equal copies the logged one wins, as false sorts before true.
        changed = dedup_events(logged.withColumn("is_new", F.lit(False)).unionByName(batch)).where("is_new").drop("is_new")
    changed.write.mode("overwrite").parquet(f"{base}/v{version}/log")
    log = _versions(spark, base, version, "log")
    if current is None:
        partials = state_partials(log)
    else:
        changed = spark.read.parquet(f"{base}/v{version}/log")
        if changed.isEmpty():
            return current
        touched = log.join(changed.select("event_id"), "event_id", "left_semi").select("ListingKey").distinct()
        ids = log.join(touched, "ListingKey", "left_semi").select("event_id")
        theirs = dedup_events(log.join(ids, "event_id", "left_semi"))
        # A loan whose last event went to another loan keeps a row without state.
        partials = touched.join(state_partials(theirs), "ListingKey", "left")
    partials.withColumn("version", F.lit(version)).write.mode("overwrite").parquet(f"{base}/v{version}/partials")
    spark.createDataFrame([(version,)], "version int").coalesce(1).write.mode("overwrite") \
        .parquet(f"{base}/v{version}/_committed")
    return version


def _versions(spark: SparkSession, base: str, last: int, table: str) -> DataFrame:
    """Rows of one table from all versions up to ``last``."""
    return spark.read.parquet(*[f"{base}/v{v}/{table}" for v in range(last + 1)])


def latest_version(spark: SparkSession, base: str) -> int | None:
    """Highest committed state version under ``base``, or None."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(base)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return None
    versions = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if name.startswith("v") and name[1:].isdigit() and fs.exists(
                jvm.org.apache.hadoop.fs.Path(status.getPath(), "_committed")):
            versions.append(int(name[1:]))
    return max(versions) if versions else None


def read_loan_state(spark: SparkSession, state_dir: str) -> DataFrame:
    base = state_dir.rstrip("/")
    version = latest_version(spark, base)
    if version is None:
        raise ValueError(f"no loan state under {base}")
    partials = _versions(spark, base, version, "partials")
    state = F.struct(*[c for c in partials.columns if c not in ("ListingKey", "version")])
    latest = partials.groupBy("ListingKey").agg(F.max_by(state, "version").alias("state"))
    return finalize_state(latest.select("ListingKey", "state.*").where("n_events IS NOT NULL"))


def loan_events_upsert(spark: SparkSession, folder: str, cfg: RankConfig = DEFAULT,
                       state_dir: str | None = None) -> DataFrame:
    """Merge the feed into one current-state row per loan (orphan keys included)."""
    state_dir = state_dir or fresh_dir(spark, "loan_state")
    upsert_loan_state(spark, _events(spark, folder), state_dir)
    return read_loan_state(spark, state_dir)


def loan_state_as_of(spark: SparkSession, folder: str, cfg: RankConfig = DEFAULT, as_of: str = AS_OF) -> DataFrame:
    """Loan state as known at ``as_of`` (events happened and received before it)."""
    # The trailing 'Z' reads the text as UTC whatever the session time zone.
    return state_as_of(_events(spark, folder), F.lit(as_of + "Z").cast("timestamp"))


def _run_feed(spark: SparkSession, folder: str, label: str, *views: str) -> str:
    """Stream the whole feed table, one file or many, into a new folder."""
    out_dir = fresh_dir(spark, label)
    feed.run_feed_stream(spark, feed.table_source(folder), out_dir, out_dir + "/_checkpoint",
                         files_per_batch=None, views=views)
    return out_dir


def loan_events_stream_ingest(spark: SparkSession, folder: str, cfg: RankConfig = DEFAULT) -> DataFrame:
    """Stream the feed, drop redelivered events and return the appended event table."""
    return feed.event_log(spark, _run_feed(spark, folder, "loan_events_stream_ingest"))


def loan_status_stream(spark: SparkSession, folder: str, cfg: RankConfig = DEFAULT) -> DataFrame:
    """Latest known status per loan from the stream; late, older events never win."""
    return feed.status_view(spark, _run_feed(spark, folder, "loan_status_stream", "status"))


def resolution_stream(spark: SparkSession, folder: str, cfg: RankConfig = DEFAULT) -> DataFrame:
    """Each loan once, at its first completed, charged-off or defaulted event."""
    return feed.resolution_view(spark, _run_feed(spark, folder, "resolution_stream", "resolution"))


def daily_event_counts_stream(spark: SparkSession, folder: str, cfg: RankConfig = DEFAULT) -> DataFrame:
    """Daily on-time activity per event type; events over seven days late go to a side table."""
    return feed.daily_view(spark, _run_feed(spark, folder, "daily_event_counts_stream", "daily"))


def listing_stream_scoring(spark: SparkSession, folder: str, cfg: RankConfig = DEFAULT,
                           model_dir: str | None = None) -> DataFrame:
    """Stream listings through a saved PD model and LGD into an appended scored table.

    Without ``model_dir`` the default run is trained and saved first.
    """
    from lossrank.plans.ranking import run_expected_loss

    out_dir = fresh_dir(spark, "listing_stream_scoring")
    listings = read_listings(spark, folder)
    if model_dir is None:
        model_dir = out_dir + "/model"
        run_expected_loss(listings, cfg, out_dir=model_dir)
    run_scoring_stream(spark, feed.table_source(folder, "listings"), listings.schema, model_dir, out_dir + "/scored",
                       out_dir + "/_checkpoint", cfg)
    return scored_table(spark, out_dir + "/scored")


# DuckDB statements of what the jobs above return (used by the tests).
_COPY_ORDER = ("received_at, ListingKey NULLS FIRST, event_time NULLS FIRST, event_type NULLS FIRST, "
               "LoanStatus NULLS FIRST, PrincipalOutstanding NULLS FIRST, DaysDelinquent NULLS FIRST, "
               "PaymentAmount NULLS FIRST, NetPrincipalLoss NULLS FIRST, source NULLS FIRST, note NULLS FIRST")
_DEDUP = """
d AS (SELECT * FROM loan_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY """ + _COPY_ORDER + """) = 1)"""


def _latest(where: str, name: str) -> str:
    return f"""
{name} AS (SELECT * FROM d WHERE {where}
           QUALIFY row_number() OVER (PARTITION BY ListingKey ORDER BY event_time DESC, received_at DESC,
                                      event_id DESC) = 1)"""


def outcome_reconciliation(spark: SparkSession, folder: str, cfg: RankConfig = DEFAULT) -> DataFrame:
    """Final outcome and loss of every resolved loan in the loan book against the servicing feed.

    ``verdict`` is ``absent`` (not in the book), ``unconfirmed`` (the feed has no
    outcome), ``agrees``, ``differs`` or ``open`` (resolved in the feed only).
    """
    resolved = cfg.resolved_statuses

    def latest(value: str, known: Column) -> Column:
        return F.max(F.when(known, F.struct("event_time", "event_id", F.col(value).alias("value"))))["value"]

    feed_side = _events(spark, folder).groupBy("ListingKey").agg(
        latest("LoanStatus", F.col("LoanStatus").isin(*resolved)).alias("feed_status"),
        latest("NetPrincipalLoss", F.col("NetPrincipalLoss").isNotNull()).alias("feed_loss"))
    book = read_listings(spark, folder).groupBy("ListingKey").agg(
        F.count("*").alias("book_rows"), F.max(cfg.loss_col).alias("book_loss"),
        F.collect_set(F.when(F.col(cfg.status_col).isin(*resolved), F.col(cfg.status_col))).alias("outcomes"))
    is_resolved = F.coalesce(F.size("outcomes") > 0, F.lit(False))
    verdict = (F.when(F.col("book_rows").isNull(), "absent").when(F.col("feed_status").isNull(), "unconfirmed")
               .when(F.array_contains("outcomes", F.col("feed_status")), "agrees").when(is_resolved, "differs").otherwise("open"))
    return feed_side.join(book, "ListingKey", "full").where(F.col("feed_status").isNotNull() | is_resolved).select(
        "ListingKey", verdict.alias("verdict"), "feed_status", F.coalesce("book_rows", F.lit(0)).cast("bigint").alias("book_rows"),
        "feed_loss", "book_loss", (F.col("feed_loss") - F.col("book_loss")).alias("loss_gap"))



LOAN_EVENTS_UPSERT_SQL = "WITH " + ",".join([
    _DEDUP, _latest("true", "l0"), _latest("LoanStatus IS NOT NULL", "l1"),
    _latest("PrincipalOutstanding IS NOT NULL", "l2"), _latest("DaysDelinquent IS NOT NULL", "l3"),
    _latest("NetPrincipalLoss IS NOT NULL", "l4"),
    """
agg AS (SELECT ListingKey, coalesce(sum(PaymentAmount), 0.0) AS total_paid, count(*) AS n_events
        FROM d GROUP BY ListingKey)"""]) + """
SELECT a.ListingKey, l0.event_time AS last_event_time, l1.LoanStatus, l2.PrincipalOutstanding,
       l3.DaysDelinquent, a.total_paid, l4.NetPrincipalLoss AS net_loss, a.n_events
FROM agg a JOIN l0 USING (ListingKey) LEFT JOIN l1 USING (ListingKey) LEFT JOIN l2 USING (ListingKey)
LEFT JOIN l3 USING (ListingKey) LEFT JOIN l4 USING (ListingKey)"""

LOAN_STATE_AS_OF_SQL = f"""
WITH k AS (SELECT * FROM loan_events WHERE event_time < TIMESTAMPTZ '{AS_OF}+00'
                                      AND received_at < TIMESTAMPTZ '{AS_OF}+00'),
d AS (SELECT * FROM k QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY {_COPY_ORDER}) = 1),
l AS (SELECT * FROM d QUALIFY row_number() OVER (PARTITION BY ListingKey
                                                ORDER BY event_time DESC, received_at DESC, event_id DESC) = 1),
a AS (SELECT ListingKey, count(*) AS n_events, coalesce(sum(PaymentAmount), 0.0) AS paid FROM d GROUP BY 1)
SELECT l.ListingKey, l.event_time AS as_of_event_time, l.LoanStatus, l.DaysDelinquent, l.PrincipalOutstanding,
       a.n_events, a.paid
FROM l JOIN a USING (ListingKey)"""

LOAN_EVENTS_STREAM_INGEST_SQL = "WITH " + _DEDUP + """
SELECT event_id, ListingKey, event_time, received_at, event_type, LoanStatus, PrincipalOutstanding, DaysDelinquent,
       PaymentAmount, NetPrincipalLoss, source, note FROM d"""

LOAN_STATUS_STREAM_SQL = "WITH " + _DEDUP + "," + _latest("LoanStatus IS NOT NULL", "l") + """
SELECT ListingKey, LoanStatus, event_time AS status_time FROM l"""

RESOLUTION_STREAM_SQL = "WITH " + _DEDUP + """
SELECT ListingKey, event_id, LoanStatus, event_time, NetPrincipalLoss FROM d
WHERE LoanStatus IN ('Completed', 'Chargedoff', 'Defaulted')
QUALIFY row_number() OVER (PARTITION BY ListingKey ORDER BY event_time, event_id) = 1"""

DAILY_EVENT_COUNTS_STREAM_SQL = "WITH " + _DEDUP + """
SELECT CAST(timezone('UTC', event_time) AS DATE) AS day, event_type, count(*) AS events,
       coalesce(sum(PaymentAmount), 0.0) AS paid, coalesce(sum(NetPrincipalLoss), 0.0) AS loss
FROM d WHERE received_at <= event_time + INTERVAL 7 DAY GROUP BY 1, 2"""

OUTCOME_RECONCILIATION_SQL = """
WITH final AS (SELECT * FROM loan_events WHERE LoanStatus IN ('Completed', 'Chargedoff', 'Defaulted')),
outcome AS (SELECT ListingKey, LoanStatus AS feed_status FROM final
  QUALIFY row_number() OVER (PARTITION BY ListingKey ORDER BY event_time DESC, event_id DESC, LoanStatus DESC) = 1),
loss AS (SELECT ListingKey, NetPrincipalLoss AS feed_loss FROM loan_events WHERE NetPrincipalLoss IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY ListingKey ORDER BY event_time DESC, event_id DESC, NetPrincipalLoss DESC) = 1),
wanted AS (SELECT ListingKey FROM final
  UNION SELECT ListingKey FROM listings WHERE LoanStatus IN ('Completed', 'Chargedoff', 'Defaulted'))
SELECT w.ListingKey,
  CASE WHEN count(l.ListingKey) = 0 THEN 'absent' WHEN any_value(feed_status) IS NULL THEN 'unconfirmed'
    WHEN bool_or(l.LoanStatus = feed_status) THEN 'agrees'
    WHEN bool_or(l.LoanStatus IN ('Completed', 'Chargedoff', 'Defaulted')) THEN 'differs' ELSE 'open' END AS verdict,
  any_value(feed_status) AS feed_status, count(l.ListingKey) AS book_rows, any_value(feed_loss) AS feed_loss,
  max(LP_NetPrincipalLoss) AS book_loss, any_value(feed_loss) - max(LP_NetPrincipalLoss) AS loss_gap
FROM wanted w LEFT JOIN outcome o USING (ListingKey) LEFT JOIN loss USING (ListingKey) LEFT JOIN listings l USING (ListingKey)
GROUP BY w.ListingKey"""
