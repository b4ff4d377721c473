"""Score listings as they stream in with a saved PD model and LGD."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lossrank.config import DEFAULT, RankConfig
from lossrank.functions.columns import col_of
from lossrank.sources.model_store import load_model


def run_scoring_stream(spark: SparkSession, source: str, schema, model_dir: str, out_table: str,
                       checkpoint: str, cfg: RankConfig = DEFAULT, file_glob: str | None = None) -> None:
    """Append ListingNumber, ListingKey, pd_pred, lgd_pred, ead and el_pred per new listing.

    Scoring keeps no state (each listing is joined with the model's weights), so the
    file sink with a checkpoint gives each listing exactly one scored row even
    across restarts.
    """
    stored = load_model(spark, model_dir)
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    listings = reader.parquet(source)
    exposure = next(c for c in cfg.exposure_cols if c in listings.columns)
    scored = stored.model.score(listings.withColumn("ead", col_of(exposure).cast("double")))
    out = scored.select("ListingNumber", "ListingKey", "pd_pred", F.lit(stored.lgd).alias("lgd_pred"), "ead") \
        .withColumn("el_pred", F.col("pd_pred") * F.col("lgd_pred") * F.col("ead"))
    query = (out.writeStream.format("parquet").option("path", out_table)
             .option("checkpointLocation", checkpoint).outputMode("append")
             .trigger(availableNow=True).start())
    query.awaitTermination()


def scored_table(spark: SparkSession, out_table: str) -> DataFrame:
    return spark.read.parquet(out_table)
