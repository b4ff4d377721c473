"""From raw documents to packed training sequences.

Each stage takes the table that the one before it wrote; all but the last return
the columns of ``documents``.  A stage's result must be written before the next
stage is called, which deletes the intermediate tables of the one before.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from lossrank.llm.exact_dedup import drop_exact_copies
from lossrank.llm.mixing import mixed_documents
from lossrank.llm.near_dedup import drop_near_copies
from lossrank.llm.packing import packed_pieces
from lossrank.llm.quality_net import drop_poor_documents
from lossrank.llm.tables import read_table, release, staged, staged_folders
from lossrank.llm.tokens import tokenizer_path

_intermediate: list[str] = []


def _stage(work: Callable[[SparkSession, DataFrame, str], DataFrame]) -> Callable[[SparkSession, DataFrame, str], DataFrame]:
    @wraps(work)
    def stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        release(docs, _intermediate)
        with staged_folders() as made:
            result = work(spark, docs, sf_dir)
        _intermediate.extend(made)
        return result
    return stage


@_stage
def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop what the quality network rejects; it learns from the labelled documents in ``sf_dir``."""
    return drop_poor_documents(docs, read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels"))


@_stage
def keep_one_of_equal_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return drop_exact_copies(docs)


@_stage
def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return drop_near_copies(docs)


@_stage
def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents until every source has its share of the words."""
    return mixed_documents(docs)


@_stage
def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of documents with their token ids, placed in sequences of at most 4096 tokens."""
    return packed_pieces(docs, tokenizer_path())


STAGES = [
    ("quality classifier", keep_good_documents),
    ("exact dedup", keep_one_of_equal_texts),
    ("near dedup", keep_one_of_near_copies),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
