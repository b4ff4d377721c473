"""The ranked-accounts CSV for the collections team, and small result files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

EXPORT_COLUMNS = ("ListingKey", "LoanStatus", "pd_pred", "lgd_pred", "ead", "el_pred", "y_pd", "y_lgd", "y_el")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath, jvm


def write_single_csv(df: DataFrame, folder: str, file_name: str, order_col: str) -> str:
    """Write ``df`` as exactly one CSV file ``<folder>/<file_name>`` with a header.

    Only for results of bounded size (a top-K list): the rows are gathered into
    one partition, sorted by ``order_col`` and written by one task; the part
    file is then renamed through the Hadoop file system API.
    """
    spark = df.sparkSession
    staging = folder.rstrip("/") + "/_staging_" + file_name
    (df.repartition(1).sortWithinPartitions(order_col).drop(order_col)
       .write.mode("overwrite").option("header", True).option("escape", '"').csv(staging))
    fs, staging_path, jvm = _fs(spark, staging)
    parts = [s.getPath() for s in fs.listStatus(staging_path) if s.getPath().getName().startswith("part-")]
    if len(parts) != 1:
        raise RuntimeError(f"expected one part file, found {len(parts)}")
    target = jvm.org.apache.hadoop.fs.Path(folder.rstrip("/") + "/" + file_name)
    if fs.exists(target):
        fs.delete(target, False)
    if not fs.rename(parts[0], target):
        raise RuntimeError("could not move the CSV part file into place")
    fs.delete(staging_path, True)
    return target.toString()


def export_ranked_accounts(ranked: DataFrame, folder: str, k: int) -> str:
    """Write ``top_<k>_ranked_accounts.csv``: header, no index, rows in rank order.

    ``ListingKey`` is left out only when the ranking has no such column.
    """
    cols = [c for c in EXPORT_COLUMNS if c in ranked.columns]
    out = ranked.select("rank", *cols)
    return write_single_csv(out, folder, f"top_{k}_ranked_accounts.csv", "rank")


def read_ranked_accounts(spark: SparkSession, path: str) -> DataFrame:
    """Read an exported ranking back with typed columns and ``row_no`` = data line number.

    The file holds at most K rows and is one input split, so reading keeps
    line order and the numbering window is bounded by K.
    """
    schema = ("ListingKey string, LoanStatus string, pd_pred double, lgd_pred double, ead double, "
              "el_pred double, y_pd int, y_lgd double, y_el double")
    header = spark.read.option("header", True).csv(path).columns
    if "ListingKey" not in header:
        schema = schema.split(", ", 1)[1]
    rows = spark.read.schema(schema).option("header", True).option("escape", '"').csv(path)
    w = Window.orderBy("_line")
    return rows.withColumn("_line", F.monotonically_increasing_id()) \
        .withColumn("row_no", F.row_number().over(w).cast("int")).drop("_line")


def write_value(spark: SparkSession, folder: str, name: str, value: float) -> str:
    """Store one named number as a one-row Parquet table ``<folder>/<name>``."""
    path = folder.rstrip("/") + "/" + name
    spark.createDataFrame([(name, float(value))], "name string, value double") \
        .coalesce(1).write.mode("overwrite").parquet(path)
    return path
