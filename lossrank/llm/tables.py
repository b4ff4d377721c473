"""Reading the document table and keeping intermediate tables in the shared folder."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import wraps

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lossrank.session import checkpoint_dir, fresh_dir

#: Identifies a row inside one job; ``keeps_columns`` lets input columns have this name too.
ROW = "__row"
#: Columns of a document table that jobs read by name.
READ = ("doc_id", "text", "source")


# Lists that collect the folders of staged tables, innermost last.
_collecting: list[list[str]] = []


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def staged(df: DataFrame, label: str) -> DataFrame:
    """Write a table to the shared checkpoint folder and read it back.

    The written rows cut the lineage: values that depend on how the input was
    split (row ids, partition ids) stay fixed, also when an executor is lost.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, label, parent=checkpoint_dir(spark))
    if _collecting:
        _collecting[-1].append(path)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def staged_folders() -> Iterator[list[str]]:
    """Collect the folders of all tables staged inside the block."""
    _collecting.append(made := [])
    try:
        yield made
    finally:
        _collecting.pop()


def release(docs: DataFrame, folders: list[str]) -> None:
    """Delete folders that ``staged_folders`` collected, except those that ``docs`` still reads."""
    spark = docs.sparkSession
    read = docs.inputFiles()
    for folder in folders:
        if not any(folder.rsplit("/", 1)[-1] in file for file in read):
            path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
    folders.clear()


def with_row(docs: DataFrame) -> DataFrame:
    """All columns plus a unique row id; stage the result before using the id twice."""
    return docs.withColumn(ROW, F.monotonically_increasing_id())


def text_or_empty(column: str = "text") -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def keeps_columns(stage: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Let a stage that returns the columns of ``docs`` take columns of any name.

    Columns that it does not read get plain names while it works, so names with
    dots, or those of its own helper columns, do no harm.
    """
    @wraps(stage)
    def renamed(docs: DataFrame, *more, **options) -> DataFrame:
        plain = [c if c in READ else f"column{i}" for i, c in enumerate(docs.columns)]
        return stage(docs.toDF(*plain), *more, **options).select(*plain).toDF(*docs.columns)
    return renamed
