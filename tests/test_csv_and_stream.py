"""CSV line parsing against Python's csv module; streaming batch independence and restart."""

from __future__ import annotations

import csv
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from lossrank.functions.numbers import MISSING_TOKENS
from lossrank.plans import csv_jobs, event_jobs
from lossrank.plans.ranking import run_expected_loss
from lossrank.sources.csv_lines import header_names, split_lines
from lossrank.sources.listings import read_table
from lossrank.streaming import feed


def test_split_matches_python_csv(spark, sf001):
    lines = read_table(spark, sf001, "loan_csv_lines")
    got = {(r["file_name"], r["line_no"]): r["fields"] for r in split_lines(lines).collect()}
    for r in lines.where("line_no != 1").collect():
        expected = [None if f in MISSING_TOKENS else f for f in next(csv.reader([r["line"]]))]
        assert got[(r["file_name"], r["line_no"])] == expected, r["line"]


def test_odd_text_fields(spark):
    # Made-up export lines for the test, with quoting, tokens and bad numbers.
    rows = [("f.csv", 1, "ListingKey,LoanOriginalAmount,PlatformPrincipalBorrowed,LP_NetPrincipalLoss"),
            ("f.csv", 2, 'K1,1e3,"1,000",12d'),
            ("f.csv", 3, '"a ""q"", b",NA, 5,NaN'),
            ("f.csv", 4, "K3,7,8")]
    lines = spark.createDataFrame(rows, "file_name string, line_no bigint, line string")
    names = header_names(lines)
    parsed = {r["line_no"]: r["fields"] for r in split_lines(lines).collect()}
    assert parsed[3][0] == 'a "q", b' and parsed[3][1] is None
    from lossrank.functions.numbers import parse_double_text

    vals = spark.createDataFrame([("1e3",), ("1,000",), ("12d",), ("NaN",), (" 5",), ("-2.5E-1",)], "t string") \
        .select(parse_double_text(F.col("t")).alias("v")).collect()
    assert [r["v"] for r in vals] == [1000.0, None, None, None, None, -0.25]
    assert len(names) == 4 and len(parsed[4]) == 3


def test_unclosed_quotes_run_to_the_end_of_the_line(spark):
    # Lines made up for the test, most of them cut off inside a quoted field.
    texts = ['a,b,"c,d', ',"",', '"a ""q, r', 'a,"b","c ""d"",e', '""""', '"x,y",z', ""]
    lines = spark.createDataFrame([("f.csv", i + 2, t) for i, t in enumerate(texts)], "file_name string, line_no bigint, line string")
    got = {r["line_no"]: r["fields"] for r in split_lines(lines).collect()}
    for i, text in enumerate(texts):
        expected = next(csv.reader([text]), []) or [""]
        assert got[i + 2] == [None if f in MISSING_TOKENS else f for f in expected], text


def test_ingest_quarantines_bad_lines(spark, sf001):
    out = tempfile.mkdtemp(prefix="ingest-")
    loans = csv_jobs.loan_csv_ingest(spark, sf001, out_dir=out)
    quarantine = spark.read.parquet(out + "/quarantine")
    lines = read_table(spark, sf001, "loan_csv_lines")
    assert loans.count() + quarantine.count() == lines.where("line_no != 1").count()


def _split_feed(spark, folder: str, parts: int) -> str:
    """The feed cut into ``parts`` files in received_at order, as a stream source."""
    src = tempfile.mkdtemp(prefix="feed-src-")
    events = read_table(spark, folder, "loan_events")
    ordered = events.withColumn("_m", F.unix_micros("received_at"))
    cuts = ordered.approxQuantile("_m", [i / parts for i in range(1, parts)], 0.0)
    edges = [None, *cuts, None]
    for i in range(parts):
        part = ordered
        if edges[i] is not None:
            part = part.where(F.col("_m") >= edges[i])
        if edges[i + 1] is not None:
            part = part.where(F.col("_m") < edges[i + 1])
        part.drop("_m").coalesce(1).write.parquet(os.path.join(src, f"part{i:03d}"))
    return src


def test_stream_results_do_not_depend_on_batches(spark, sf001):
    out_one = tempfile.mkdtemp(prefix="feed-one-")
    feed.run_feed_stream(spark, feed.table_source(sf001), out_one, out_one + "/_ckpt")
    src = _split_feed(spark, sf001, 4)
    out_many = tempfile.mkdtemp(prefix="feed-many-")
    # Two runs over the same checkpoint: the second finds nothing new (a restart).
    feed.run_feed_stream(spark, src, out_many, out_many + "/_ckpt", file_glob="*.parquet", recursive=True)
    feed.run_feed_stream(spark, src, out_many, out_many + "/_ckpt", file_glob="*.parquet", recursive=True)
    assert spark.read.parquet(out_many + "/events").select("batch_id").distinct().count() > 1
    for view in (feed.event_log, feed.status_view, feed.resolution_view, feed.daily_view):
        a = view(spark, out_one)
        b = view(spark, out_many)
        assert a.count() == b.count()
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.mark.parametrize("job", [event_jobs.loan_events_stream_ingest, event_jobs.loan_status_stream, event_jobs.resolution_stream,
                                 event_jobs.daily_event_counts_stream], ids=lambda j: j.__name__)
def test_streams_read_tables_of_many_files(spark, sf0001, tmp_path, job):
    read_table(spark, sf0001, "loan_events").repartition(5).write.parquet(f"{tmp_path}/loan_events.parquet")
    whole, parts = job(spark, sf0001), job(spark, str(tmp_path))
    rounded = lambda df: df.select(*[F.round(c, 4).alias(c) if t == "double" else c for c, t in df.dtypes])
    assert whole.count() > 0
    assert rounded(whole).exceptAll(rounded(parts)).isEmpty() and rounded(parts).exceptAll(rounded(whole)).isEmpty()


def test_streamed_listings_are_scored_like_a_table(spark, sf0001, tmp_path):
    read_table(spark, sf0001, "listings").repartition(3).write.parquet(f"{tmp_path}/listings.parquet")
    run = run_expected_loss(read_table(spark, sf0001, "listings"), out_dir=f"{tmp_path}/model")
    scored = event_jobs.listing_stream_scoring(spark, str(tmp_path), model_dir=f"{tmp_path}/model")
    want = run.trained.model.score(read_table(spark, sf0001, "listings")).select("ListingNumber", F.round("pd_pred", 9).alias("p"))
    got = scored.select("ListingNumber", F.round("pd_pred", 9).alias("p"))
    assert got.count() == want.count() and want.exceptAll(got).isEmpty()


def test_upsert_is_idempotent_and_order_free(spark, sf001):
    events = read_table(spark, sf001, "loan_events")
    whole = event_jobs.loan_events_upsert(spark, sf001)
    state = tempfile.mkdtemp(prefix="state-")
    halves = events.randomSplit([0.5, 0.5], seed=3)
    for part in (halves[1], halves[0], halves[1]):
        event_jobs.upsert_loan_state(spark, part, state)
    stepwise = event_jobs.read_loan_state(spark, state)
    assert whole.exceptAll(stepwise).count() == 0 and stepwise.exceptAll(whole).count() == 0
