"""Small document tables with odd rows, made up for the tests."""

from __future__ import annotations

import pytest

ODD_TEXTS = [None, "", "   \n", "one two", "One  TWO\n", "one two", "word " * 3000, "x" * 20_000,
             "Released under the MIT License.", "the gnu general public license, mit license mit license",
             "don't ÀÉ ß 日本語 <|endoftext|>", "line a\nline a\nline b\n\n\n"]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Missing keys, sources and texts, repeated rows, and extra columns with common names."""
    rows = [(i, t, f"s{i % 3}" if i % 4 else None, "kept", 1.5) for i, t in enumerate(ODD_TEXTS)]
    rows += [(3, "one two", "s0", "kept", 1.5), (3, "one two", "s0", "kept", 1.5), (None, "one two", None, None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, name string, score double")


@pytest.fixture(scope="session")
def odd_folder(spark, odd_docs, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("odd"))
    odd_docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(3, 1), (4, 0)], "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    return folder


@pytest.fixture(scope="session")
def empty_folder(spark, odd_docs, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("none"))
    odd_docs.limit(0).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    return folder
