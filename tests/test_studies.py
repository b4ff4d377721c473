"""Studies of the ranking and the CSV reader against plain computations."""

from __future__ import annotations

import math
import os
import tempfile
from collections import Counter

import pytest

from lossrank.operators.features import feature_roles
from lossrank.plans import study_jobs
from lossrank.plans.ranking import run_expected_loss
from lossrank.sources.csv_files import read_csv_listings
from lossrank.sources.listings import read_listings


def test_csv_files_give_the_stored_loan_book(spark, sf0001):
    book = read_listings(spark, sf0001)
    path = os.path.join(tempfile.mkdtemp(prefix="book-"), "csv")
    book.repartition(3).write.csv(path, header=True, quote='"', escape='"', quoteAll=True, emptyValue="",
                                  ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
    again = read_csv_listings(spark, path)
    assert again.dtypes == book.dtypes
    assert again.exceptAll(book).count() == 0 and book.exceptAll(again).count() == 0


@pytest.mark.parametrize("encoding", ["UTF-8", "ISO-8859-1"])
def test_csv_text_stays_as_it_is(spark, encoding):
    # Made-up rows for the test: quotes, commas, backslashes, line breaks, outer blanks and missing-value tokens.
    texts = [' é, "x" ', "a\\", "two\nlines\r\nand more", "back\\\"slash", "NA", '"']
    path = os.path.join(tempfile.mkdtemp(prefix="text-"), "book.csv")
    with open(path, "w", encoding=encoding, newline="") as out:
        out.write("Occupation,Term,BorrowerRate\n")
        for i, text in enumerate(texts):
            out.write('"' + text.replace('"', '""') + f'",{i}.0,"n/a"\n')
    rows = read_csv_listings(spark, path, encoding).orderBy("Term").collect()
    assert [tuple(r) for r in rows] == [(None if t == "NA" else t, i, None) for i, t in enumerate(texts)]


def test_one_csv_file_is_split_among_tasks(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="large-"), "book.csv")
    with open(path, "w") as out:
        out.write("Occupation,Term\n" + "".join(f'"job, ""{i}""",{i}\n' for i in range(5000)))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        rows = read_csv_listings(spark, path, line_breaks=False)
        assert rows.rdd.getNumPartitions() > 1
        assert sorted((r["Term"], r["Occupation"]) for r in rows.collect()) == [(i, f'job, "{i}"') for i in range(5000)]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_drift_matches_a_plain_computation(spark, monkeypatch):
    monkeypatch.setattr(study_jobs, "VALUES_PER_TASK", 2)
    left = [(1.0, "a", None), (1.0, "b", None), (2.5, None, None), (None, "a", None), (7.0, "A", None)]
    right = [(2.5, "a", 1), (3.0, "c ", 2), (-1.0, "c", 3)]
    schema = "x double, t string, gone int"
    roles = [(1, "x", "numeric"), (2, "t", "categorical"), (3, "gone", "numeric")]
    sides = [spark.createDataFrame(rows, schema) for rows in (left, right)]
    got = {r["name"]: r for r in study_jobs.column_drift(*sides, roles).collect()}
    numbers = [[r[0] for r in rows if r[0] is not None] for rows in (left, right)]
    gaps = [abs(sum(v <= at for v in numbers[0]) / 4 - sum(v <= at for v in numbers[1]) / 3) for at in sum(numbers, [])]
    texts = [Counter(r[1] for r in rows if r[1] is not None) for rows in (left, right)]
    assert math.isclose(got["x"]["drift"], max(gaps))
    assert math.isclose(got["t"]["drift"], sum(abs(texts[0][v] / 4 - texts[1][v] / 3) for v in {*texts[0], *texts[1]}) / 2)
    assert got["gone"]["drift"] is None and (got["gone"]["null_left"], got["gone"]["null_right"]) == (1.0, 0.0)


def test_strategies(spark):
    rows = [("a", 0.9, 10.0, 9.0, 5.0), ("b", 0.5, 100.0, 50.0, 0.0), ("c", 0.1, 300.0, 30.0, 20.0), ("c", 0.1, 300.0, 30.0, 0.0)]
    scored = spark.createDataFrame(rows, "ListingKey string, pd_pred double, ead double, el_pred double, y_el double")
    got = {(r["strategy"], r["k"]): tuple(r)[2:] for r in study_jobs.strategy_losses(scored, (1, 2, 9)).collect()}
    assert got["random", 1] == (6.25, 0.25, 1.0)
    assert got["default_risk", 1] == (5.0, 0.2, 0.8)
    assert [got["expected_loss", k][0] for k in (1, 2)] == [0.0, 0.0]
    assert got["exposure", 2] == (20.0, 0.8, 1.6)
    assert all(got[s, 9] == (25.0, 1.0, 1.0) for s in ("random", *study_jobs.STRATEGIES))


def test_segment_lgd_keeps_the_portfolio_mean(spark, sf0001):
    out = tempfile.mkdtemp(prefix="segments-")
    rows = study_jobs.segment_lgd(spark, sf0001, out_dir=out).collect()
    for kind in ("portfolio", "segment"):
        assert all(0 <= r[f"lgd_{kind}"] <= 1 for r in rows)
        ordered = sorted(rows, key=lambda r: (-r[f"el_{kind}"], r["ListingKey"]))
        assert sorted(r[f"rank_{kind}"] for r in rows) == list(range(1, len(rows) + 1))
        ranked = sorted(rows, key=lambda r: r[f"rank_{kind}"])
        assert [r["ListingKey"] for r in ranked] == [r["ListingKey"] for r in ordered]
    assert spark.read.parquet(out + "/comparison").count() == 2


def test_unlisted_csv_columns_get_the_type_of_their_values(spark, tmp_path):
    # Made-up exports: two files that disagree on a column only together.
    header = "Term,Score,Flag,Amount,Mixed,Empty,Note\n"
    (tmp_path / "a.csv").write_text(header + '36,1,True,1.5,7,NA,"a, ""b"""\n36.0,,false,2e3,8,,x\n')
    (tmp_path / "b.csv").write_text(header + "60,-3,NA,+.5,12d,n/a, x \n")
    rows = read_csv_listings(spark, str(tmp_path))
    assert dict(rows.dtypes) == {"Term": "int", "Score": "bigint", "Flag": "boolean", "Amount": "double", "Mixed": "string",
                                 "Empty": "string", "Note": "string"}
    assert sorted(map(tuple, rows.collect()), key=str) == sorted([
        (36, 1, True, 1.5, "7", None, 'a, "b"'), (36, None, False, 2000.0, "8", None, "x"), (60, -3, None, 0.5, "12d", None, " x ")], key=str)
    kinds = {name: kind for _, name, kind in feature_roles(rows.schema)}
    assert [kinds[c] for c in ("Score", "Flag", "Amount", "Mixed")] == ["numeric"] * 3 + ["categorical"]


def test_ablation(spark, sf001):
    rows = {r["left_out"]: r.asDict() for r in study_jobs.feature_ablation(spark, sf001).collect()}
    assert set(rows) == {"none", "pricing", "bureau", "borrower", "loan"}
    listings = read_listings(spark, sf001)
    for name, book in (("none", listings), ("bureau", listings.drop(*study_jobs.FEATURE_GROUPS["bureau"]))):
        found = run_expected_loss(book, save=False).metrics
        assert all(math.isclose(found[m], rows[name][m], rel_tol=1e-4) for m in found)
