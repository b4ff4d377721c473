"""Token files of tables in which one id holds most rows."""

from __future__ import annotations

import numpy as np

from lossrank.llm import token_files
from lossrank.llm.tokens import tokenizer_path


def test_rows_of_one_id_are_spread_over_files(spark, tmp_path):
    rows = spark.range(0, 3000, 1, 6).selectExpr("IF(id < 2900, 7L, id) AS doc_id", "concat('text number ', id) AS text")
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")  # small parts would be read by one task
    try:
        files = token_files.write_token_files(rows, str(tmp_path / "tokens"), tokenizer_path())
    finally:
        spark.conf.set(setting, before)
    stored = token_files.read_token_files(files, str(tmp_path / "tokens")).toPandas().sort_values("start")
    assert files.count() > 4 and len(stored) == 3000
    assert stored.doc_id.is_monotonic_increasing and (stored.doc_id == 7).sum() == 2900
    lengths = stored.ids.map(len).to_numpy() // 4
    assert (stored.start.to_numpy() == np.cumsum(lengths) - lengths).all()
    assert stored.ids.map(bytes).nunique() == 3000
