"""Shared building blocks of the DuckDB SQL that states what the jobs return.

The jobs themselves run on Spark; these texts are an independent statement of
the same rules, used by the test-suite to check the jobs on small tables.  The
tables are DuckDB views named after the Parquet files (``listings`` ...).
"""

# Listing creation text -> zone-less UTC timestamp: a date, a date and time with
# optional fraction, or ISO 8601 with 'T' and an optional offset.
LISTING_TS = r"""
CASE WHEN regexp_full_match(ListingCreationDate, '\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2}(\.\d+)?)?')
       OR regexp_full_match(ListingCreationDate, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:?\d{2})?')
     THEN CASE WHEN regexp_matches(ListingCreationDate, '[+-]\d{2}:?\d{2}$')
               THEN timezone('UTC', try_cast(ListingCreationDate AS TIMESTAMPTZ))
               ELSE try_cast(regexp_replace(ListingCreationDate, 'Z$', '') AS TIMESTAMP) END
END"""

# Resolved rows with labels (null exposures kept), then usable rows, the exact
# time cutoff, the split, the train LGD and the grade-rate stand-in scores.
LABELLED = f"""
base AS (SELECT *, {LISTING_TS} AS listing_ts FROM listings),
resolved AS (SELECT * FROM base WHERE LoanStatus IN ('Completed', 'Chargedoff', 'Defaulted')),
lab1 AS (SELECT *, CAST(CASE WHEN LoanStatus IN ('Chargedoff', 'Defaulted') THEN 1 ELSE 0 END AS INTEGER) AS y_pd,
                CAST(PlatformPrincipalBorrowed AS DOUBLE) AS ead,
                CAST(LP_NetPrincipalLoss AS DOUBLE) AS loss
         FROM resolved),
lab2 AS (SELECT *, CASE WHEN y_pd = 1
                        THEN least(greatest(coalesce(CASE WHEN ead = 0 THEN NULL ELSE loss / ead END, 0.0), 0.0), 1.0)
                        ELSE 0.0 END AS y_lgd
         FROM lab1),
labelled AS (SELECT *, y_pd * y_lgd * ead AS y_el FROM lab2),
usable AS (SELECT * FROM labelled WHERE ead IS NOT NULL)"""

SPLIT = LABELLED + """,
dated AS (SELECT * FROM usable WHERE listing_ts IS NOT NULL),
pos AS (SELECT count(*) AS n_dated,
               greatest(1, least(CAST(floor(CAST(count(*) AS DOUBLE) * (CAST(1.0 AS DOUBLE) - CAST(0.2 AS DOUBLE))) AS BIGINT),
                                 count(*) - 1)) AS position
        FROM dated),
ordered AS (SELECT listing_ts, row_number() OVER (ORDER BY listing_ts) - 1 AS rn FROM dated),
cut AS (SELECT pos.n_dated, pos.position, (SELECT o.listing_ts FROM ordered o WHERE o.rn = pos.position) AS cutoff
        FROM pos),
split AS (SELECT d.*, CASE WHEN d.listing_ts < c.cutoff THEN 'train' ELSE 'test' END AS split
          FROM dated d CROSS JOIN cut c),
train AS (SELECT * FROM split WHERE split = 'train'),
test AS (SELECT * FROM split WHERE split = 'test')"""

SCORED = SPLIT + """,
lgd AS (SELECT coalesce(avg(y_lgd), 0.45) AS lgd_pred, count(*) AS n_defaults FROM train WHERE y_pd = 1),
rates AS (SELECT coalesce(PlatformRating, CreditGrade, 'NONE') AS grade, avg(y_pd) AS rate FROM train GROUP BY 1),
scored AS (SELECT t.ListingNumber, t.ListingKey, t.LoanStatus, coalesce(t.PlatformRating, t.CreditGrade, 'NONE') AS grade,
                  coalesce(r.rate, 0.0) AS pd_pred, l.lgd_pred, t.ead,
                  coalesce(r.rate, 0.0) * l.lgd_pred * t.ead AS el_pred, t.y_pd, t.y_lgd, t.y_el
           FROM test t LEFT JOIN rates r ON coalesce(t.PlatformRating, t.CreditGrade, 'NONE') = r.grade
           CROSS JOIN lgd l),
ranked AS (SELECT *, row_number() OVER (ORDER BY el_pred DESC, ListingKey ASC) AS rnk FROM scored),
totals AS (SELECT count(*) AS n, coalesce(sum(y_el), 0.0) AS total FROM scored)"""


def with_ctes(ctes: str, select: str) -> str:
    return "WITH " + ctes.strip() + "\n" + select.strip()


def at_k_select(k: int) -> str:
    """loss, capture and lift at one capacity k over the ``ranked`` and ``totals`` CTEs."""
    return f"""
SELECT CAST({k} AS INTEGER) AS k,
       CAST(coalesce((SELECT sum(y_el) FROM ranked WHERE rnk <= {k}), 0.0) AS DOUBLE) AS loss_at_k,
       CASE WHEN t.total > 0 THEN coalesce((SELECT sum(y_el) FROM ranked WHERE rnk <= {k}), 0.0) / t.total END
         AS capture_at_k,
       CASE WHEN least({k}, t.n) > 0 AND t.total > 0
            THEN (coalesce((SELECT sum(y_el) FROM ranked WHERE rnk <= {k}), 0.0) / least({k}, t.n)) / (t.total / t.n)
       END AS lift_at_k
FROM totals t"""
