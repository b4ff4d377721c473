"""Work in Python workers: shipping this library to them, and adding up what they find."""

from __future__ import annotations

import os
import shutil
import tempfile
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

import lossrank

# Vectors that one task adds up.
FAN_IN = 16
# Numbers in one slice of a vector.
SLICE = 4096

_shipped: set[str] = set()


def ship_library(spark: SparkSession) -> None:
    """Send the package to the executors, once per application, as ``--py-files`` would."""
    context = spark.sparkContext
    if context.applicationId in _shipped:
        return
    root = os.path.dirname(os.path.dirname(os.path.abspath(lossrank.__file__)))
    if os.path.isdir(root):  # else it was itself installed from a shipped archive
        archive = os.path.join(tempfile.mkdtemp(prefix="lossrank-lib-"), "lossrank-lib")
        context.addPyFile(shutil.make_archive(archive, "zip", root, "lossrank"))
    _shipped.add(context.applicationId)


def sum_over_tasks(rows: DataFrame, work: Callable[[Iterator[pa.RecordBatch]], np.ndarray]) -> np.ndarray | None:
    """The sum of the vectors that ``work`` makes of each task's rows; None without any.

    A task that has nothing to add returns an empty vector.  The vectors of many tasks
    are cut into slices that other tasks add up, so the driver gets one vector
    whatever the number of tasks.
    """
    n_tasks = rows.rdd.getNumPartitions()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = np.asarray(work(batches), float)
        starts = range(0, len(part), SLICE)
        if starts:
            yield pa.RecordBatch.from_arrays([
                pa.array(starts, pa.int64()), pa.array([TaskContext.get().partitionId()] * len(starts), pa.int32()),
                pa.array([part[start:start + SLICE].tobytes() for start in starts], pa.binary())], names=["start", "task", "total"])

    def add(parts: pa.Table) -> pa.Table:
        # In the order of the tasks, so that a repeated run rounds alike.
        total = sum(np.frombuffer(part.as_py()) for part in parts.sort_by("task").column("total"))
        return pa.table({"start": parts.column("start")[:1], "task": parts.column("task")[:1], "total": pa.array([total.tobytes()], pa.binary())})

    schema = "start long, task int, total binary"
    parts = rows.mapInArrow(run, schema)
    if n_tasks > 1:
        parts = parts.repartition(-(-n_tasks // FAN_IN), "start").groupBy("start").applyInArrow(add, schema)
    found = {row["start"]: np.frombuffer(row["total"]) for row in parts.select("start", "total").collect()}
    return np.concatenate([found[start] for start in sorted(found)]) if found else None
