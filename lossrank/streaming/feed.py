"""The servicing feed as a stream: de-duplicated event log plus incremental views.

One streaming query reads the feed (file source, in arrival order) and, per
micro-batch, in ``foreachBatch``:

1. keeps one copy per event_id within the batch (earliest received_at) and
   drops ids already logged by earlier batches;
2. writes the new events to ``events/batch_id=<id>``;
3. writes mergeable per-batch partial aggregates (latest status per loan,
   first resolution per loan, on-time daily counts per type) and late events
   to their own ``batch_id`` partitions.

Each batch overwrites only its own partitions, so a batch replayed after a
restart (the checkpoint names which batches committed) replaces its earlier
attempt instead of adding to it.  Views merge the partials with max / min /
sum, which do not depend on how the feed was cut into batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lossrank.operators.events import (
    EVENT_COLUMNS,
    daily_partials,
    dedup_events,
    is_late,
    resolution_partials,
    status_partials,
)

FEED_SCHEMA = ("event_id bigint, ListingKey string, event_time timestamp, received_at timestamp, "
               "event_type string, LoanStatus string, PrincipalOutstanding double, DaysDelinquent int, "
               "PaymentAmount double, NetPrincipalLoss double, source string, note string")
LATE_AFTER_DAYS = 7
# What can be kept up to date beside the event log.
VIEWS = ("status", "resolution", "daily")


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def _write_partition(df: DataFrame, table: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{table}/batch_id={batch_id}")


def process_batch(batch: DataFrame, batch_id: int, out_dir: str, views: tuple[str, ...] = VIEWS) -> None:
    """Apply one micro-batch of raw feed rows to the event log and to the partial tables of the wanted views."""
    spark = batch.sparkSession
    events_table = f"{out_dir}/events"
    fresh = dedup_events(batch.select(*EVENT_COLUMNS))
    if _exists(spark, events_table):
        # With a given schema a log without files, as an interrupted first batch leaves it, is empty.
        # Copies of an event share its time, so only the batch's own span of the log is read.
        first, last = fresh.agg(F.min(F.unix_micros("event_time")), F.max(F.unix_micros("event_time"))).first()
        seen = spark.read.schema(FEED_SCHEMA + ", batch_id bigint").parquet(events_table) \
            .where((F.col("batch_id") < batch_id) & F.col("event_time").between(
                F.timestamp_micros(F.lit(first).cast("long")), F.timestamp_micros(F.lit(last).cast("long")))).select("event_id")
        fresh = fresh.join(seen, "event_id", "left_anti")
    fresh = fresh.persist()
    try:
        _write_partition(fresh, events_table, batch_id)
        if "status" in views:
            _write_partition(status_partials(fresh), f"{out_dir}/status_partials", batch_id)
        if "resolution" in views:
            _write_partition(resolution_partials(fresh), f"{out_dir}/resolution_partials", batch_id)
        if "daily" in views:
            _write_partition(daily_partials(fresh, LATE_AFTER_DAYS), f"{out_dir}/daily_partials", batch_id)
            _write_partition(fresh.where(is_late(LATE_AFTER_DAYS)), f"{out_dir}/late_events", batch_id)
    finally:
        fresh.unpersist()


def run_feed_stream(spark: SparkSession, source: str, out_dir: str, checkpoint: str,
                    file_glob: str | None = None, files_per_batch: int | None = 1, recursive: bool = False,
                    views: tuple[str, ...] = VIEWS) -> None:
    """Process everything available in ``source`` and stop (restartable via ``checkpoint``).

    Files are taken oldest first, ``files_per_batch`` per micro-batch; the feed
    is expected to land in files in arrival order.  Without a number all files that
    are there form one batch, whatever their order.
    """
    reader = spark.readStream.schema(FEED_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    stream = reader.parquet(source)
    query = (stream.writeStream
             .foreachBatch(lambda df, bid: process_batch(df, bid, out_dir, views))
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()


def event_log(spark: SparkSession, out_dir: str) -> DataFrame:
    """The de-duplicated event table: one row per event_id."""
    return spark.read.parquet(f"{out_dir}/events").select(*EVENT_COLUMNS)


def status_view(spark: SparkSession, out_dir: str) -> DataFrame:
    parts = spark.read.parquet(f"{out_dir}/status_partials")
    return parts.groupBy("ListingKey").agg(F.max("s").alias("s")).select(
        "ListingKey", F.col("s.LoanStatus").alias("LoanStatus"), F.col("s.event_time").alias("status_time"))


def resolution_view(spark: SparkSession, out_dir: str) -> DataFrame:
    parts = spark.read.parquet(f"{out_dir}/resolution_partials")
    return parts.groupBy("ListingKey").agg(F.min("r").alias("r")).select(
        "ListingKey", F.col("r.event_id").alias("event_id"), F.col("r.LoanStatus").alias("LoanStatus"),
        F.col("r.event_time").alias("event_time"), F.col("r.NetPrincipalLoss").alias("NetPrincipalLoss"))


def daily_view(spark: SparkSession, out_dir: str) -> DataFrame:
    parts = spark.read.parquet(f"{out_dir}/daily_partials")
    return parts.groupBy("day", "event_type").agg(
        F.sum("events").cast("bigint").alias("events"), F.sum("paid").cast("double").alias("paid"),
        F.sum("loss").cast("double").alias("loss"))


def late_events(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(f"{out_dir}/late_events").select(*EVENT_COLUMNS)


def table_source(folder: str, table: str = "loan_events") -> str:
    """The path that streams one Parquet table, whether it is a single file or a folder of part files.

    Spark takes a plain path for a folder; a pattern, here one that only this name fits, may match either.
    """
    return f"{folder.rstrip('/')}/{table}.parque[t]"
