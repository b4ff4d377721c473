"""Lists for the collections team: loss expected within a year, and borrowers to call."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lossrank.config import DEFAULT, RankConfig
from lossrank.functions.columns import col_of, nan_to_null
from lossrank.functions.dates import ntz_to_micros, parse_timestamp
from lossrank.operators.labels import exposure_column, resolved_cohort
from lossrank.operators.ordering import row_ranks
from lossrank.operators.scoring import empirical_lgd, with_grade
from lossrank.plans.event_jobs import loan_events_upsert
from lossrank.plans.model_jobs import open_loans, scored_open_loans
from lossrank.plans.prepare import prepare
from lossrank.plans.reference_sql import LISTING_TS, SPLIT, with_ctes
from lossrank.session import fresh_dir
from lossrank.sources.listings import read_listings

# The day up to which the loan book is known.
BOOK_DATE = "2015-01-01"
PERIOD_DAYS = 30
# Periods ahead that count as the next year.
HORIZON = 12


def loan_age(start: Column, end: Column) -> Column:
    """Whole 30-day periods between two date texts; NULL without both dates or if they are in the wrong order."""
    span = ntz_to_micros(parse_timestamp(end)) - ntz_to_micros(parse_timestamp(start))
    return F.when(span >= 0, F.floor(span / F.lit(PERIOD_DAYS * 86_400_000_000)).cast("int"))


def hazard_table(loans: DataFrame) -> DataFrame:
    """``grade``, ``Term``, ``age``, loans at risk, defaults and hazard, from one row per loan with ``age`` and ``bad``.

    A loan is at risk at every age up to its own.  Ages at which no loan ended or
    stands have no row; their hazard is 0.
    """
    ended = loans.groupBy("grade", "Term", "age").agg(F.count("*").alias("n"), F.sum("bad").alias("defaults"))
    # One row per age of a segment, however many loans it has.
    older = Window.partitionBy("grade", "Term").orderBy(F.col("age").desc())
    return ended.select("grade", "Term", "age", F.sum("n").over(older).alias("at_risk"), "defaults") \
        .withColumn("hazard", F.col("defaults") / F.col("at_risk"))


def default_chances(hazards: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """``grade``, ``Term``, ``age`` and the chance ``pd_year`` of a default in the ``horizon`` periods after that age."""
    reached = hazards.where("defaults > 0").select(
        "grade", "Term", F.explode(F.sequence(F.col("age") - horizon, F.col("age") - 1)).alias("from"), "age", "hazard")
    # At most ``horizon`` hazards per group, multiplied by age so that reruns agree to the last digit.
    ahead = F.array_sort(F.collect_list(F.struct("age", "hazard")))
    return reached.where(F.col("from") >= 0).groupBy("grade", "Term", F.col("from").alias("age")).agg(
        (1 - F.aggregate(ahead, F.lit(1.0), lambda left, h: left * (1 - h["hazard"]))).alias("pd_year"))


def near_term_loss_ranking(spark: SparkSession, folder: str, cfg: RankConfig = DEFAULT,
                           out_dir: str | None = None) -> DataFrame:
    """Open loans ranked by the loss expected within the next year.

    How default risk changes with a loan's age is read from all resolved and open
    loans of the same grade and term.  The hazards are written to ``<out_dir>/hazards``.
    """
    listings = read_listings(spark, folder)
    lgd = empirical_lgd(prepare(listings, cfg, columns=[], persist=False).train, cfg)[1]
    start = F.col("LoanOriginationDate")
    ended = resolved_cohort(listings, cfg).withColumn("age", loan_age(start, F.col("ClosedDate"))) \
        .withColumn("bad", col_of(cfg.status_col).isin(*cfg.bad_statuses).cast("int"))
    book = open_loans(listings, cfg).withColumn("age", loan_age(start, F.lit(BOOK_DATE))).withColumn("bad", F.lit(0))
    loans = with_grade(ended.unionByName(book), cfg).where("age IS NOT NULL").select(
        "grade", F.col("Term").cast("int").alias("Term"), "age", "bad")
    path = (out_dir or fresh_dir(spark, "near_term_loss_ranking")).rstrip("/") + "/hazards"
    hazard_table(loans).write.parquet(path)
    chances = default_chances(spark.read.parquet(path)).select(
        F.col("grade").alias("_grade"), F.col("Term").alias("_term"), F.col("age").alias("_age"), "pd_year")
    rows = with_grade(book, cfg).where("age IS NOT NULL").select(
        "ListingNumber", "ListingKey", "grade", F.col("Term").cast("int").alias("Term"), "age",
        nan_to_null(col_of(exposure_column(listings, cfg))).alias("ead")).where("ead IS NOT NULL")
    same = (F.col("grade") == F.col("_grade")) & F.col("Term").eqNullSafe(F.col("_term")) & (F.col("age") == F.col("_age"))
    scored = rows.join(chances, same, "left").withColumn("pd_year", F.coalesce("pd_year", F.lit(0.0))) \
        .withColumn("el_year", F.col("pd_year") * F.lit(lgd) * F.col("ead"))
    order = [F.col("el_year").desc(), F.col("ListingKey").asc_nulls_last(), F.col("ListingNumber").asc_nulls_last()]
    return row_ranks(scored, None, order, rank_col="_r").select(
        (F.col("_r") + 1).cast("bigint").alias("rank"), "ListingNumber", "ListingKey", "grade", "Term", "age", "pd_year", "ead",
        "el_year")


def borrower_losses(scored: DataFrame, state: DataFrame) -> DataFrame:
    """``MemberKey``, open loans, their balance and expected loss, from scored open listings and the loans' state.

    Rows with the same borrower and ``ListingKey`` are one loan.  A loan that the
    servicing feed does not know, or not the balance of, counts with its original amount.
    """
    loans = scored.groupBy("MemberKey", "ListingKey").agg(
        F.max("pd_pred").alias("pd_pred"), F.max("lgd_pred").alias("lgd_pred"), F.max("LoanOriginalAmount").alias("amount"))
    balances = state.select("ListingKey", "PrincipalOutstanding")
    return loans.join(balances, "ListingKey", "left") \
        .withColumn("balance", F.coalesce("PrincipalOutstanding", F.col("amount").cast("double"))) \
        .groupBy("MemberKey").agg(
            F.count("*").alias("open_loans"), F.sum("balance").alias("balance"),
            F.sum(F.col("pd_pred") * F.col("lgd_pred") * F.col("balance")).alias("expected_loss"))


def borrower_contact_list(spark: SparkSession, folder: str, cfg: RankConfig = DEFAULT,
                          model_dir: str | None = None) -> DataFrame:
    """All borrowers with open loans, ranked by expected loss on their current balances.

    Without ``model_dir`` the default run is trained and saved first.
    """
    scored = scored_open_loans(spark, folder, cfg, model_dir).select(
        "MemberKey", "ListingKey", "pd_pred", "lgd_pred", "LoanOriginalAmount")
    borrowers = borrower_losses(scored, loan_events_upsert(spark, folder, cfg))
    order = [F.col("expected_loss").desc_nulls_last(), F.col("MemberKey").asc_nulls_last()]
    return row_ranks(borrowers, None, order, rank_col="_r").select(
        (F.col("_r") + 1).cast("bigint").alias("rank"), *borrowers.columns)


NEAR_TERM_LOSS_RANKING_SQL = with_ctes(SPLIT + f""",
lgd AS (SELECT coalesce(avg(y_lgd), 0.45) AS lgd FROM train WHERE y_pd = 1),
dates AS (SELECT *, {LISTING_TS.replace("ListingCreationDate", "LoanOriginationDate")} AS t0,
                 {LISTING_TS.replace("ListingCreationDate", "ClosedDate")} AS t1,
                 LoanStatus IN ('Completed', 'Chargedoff', 'Defaulted') AS is_resolved
          FROM listings
          WHERE LoanStatus IN ('Completed', 'Chargedoff', 'Defaulted', 'Current', 'FinalPaymentInProgress')
             OR regexp_full_match(LoanStatus, 'Past Due \\([^)]+\\)')),
spans AS (SELECT *, epoch_us(CASE WHEN is_resolved THEN t1 ELSE TIMESTAMP '{BOOK_DATE}' END) - epoch_us(t0) AS span FROM dates),
loans AS (SELECT *, coalesce(PlatformRating, CreditGrade, 'NONE') AS grade,
                 CAST(span // (30 * 86400000000) AS INTEGER) AS age
          FROM spans WHERE span >= 0),
hazards AS (SELECT a.grade, a.Term, a.age, a.bad / (SELECT count(*) FROM loans b WHERE b.grade = a.grade
                   AND b.Term IS NOT DISTINCT FROM a.Term AND b.age >= a.age) AS hazard
            FROM (SELECT grade, Term, age, count(*) FILTER (LoanStatus IN ('Chargedoff', 'Defaulted')) AS bad
                  FROM loans GROUP BY ALL) a),
chances AS (SELECT s.grade, s.Term, s.age, 1 - coalesce(product(1 - h.hazard ORDER BY h.age), 1.0) AS pd_year
            FROM (SELECT DISTINCT grade, Term, age FROM loans) s
            LEFT JOIN hazards h ON h.grade = s.grade AND h.Term IS NOT DISTINCT FROM s.Term
                               AND h.age BETWEEN s.age + 1 AND s.age + {HORIZON}
            GROUP BY ALL),
scored AS (SELECT l.ListingNumber, l.ListingKey, l.grade, CAST(l.Term AS INTEGER) AS Term, l.age, c.pd_year,
                  CAST(l.PlatformPrincipalBorrowed AS DOUBLE) AS ead, c.pd_year * lgd.lgd * l.PlatformPrincipalBorrowed AS el_year
           FROM loans l JOIN chances c ON c.grade = l.grade AND c.Term IS NOT DISTINCT FROM l.Term AND c.age = l.age
           CROSS JOIN lgd
           WHERE NOT l.is_resolved AND l.PlatformPrincipalBorrowed IS NOT NULL)""", """
SELECT row_number() OVER (ORDER BY el_year DESC, ListingKey, ListingNumber) AS rank, * FROM scored""")
