"""Each job against an independent DuckDB statement of its result."""

from __future__ import annotations

import pytest

from lossrank.plans import event_jobs as E
from lossrank.plans import label_jobs as L
from lossrank.plans import report_jobs as R
from lossrank.plans import scoring_jobs as S
from tests.oracle import assert_matches

CASES = [
    (L.resolved_cohort, L.RESOLVED_COHORT_SQL),
    (L.label_default, L.LABEL_DEFAULT_SQL),
    (L.label_exposure, L.LABEL_EXPOSURE_SQL),
    (L.label_lgd, L.LABEL_LGD_SQL),
    (L.label_realized_loss, L.LABEL_REALIZED_LOSS_SQL),
    (L.usable_rows, L.USABLE_ROWS_SQL),
    (L.parse_listing_date, L.PARSE_LISTING_DATE_SQL),
    (L.time_cutoff, L.TIME_CUTOFF_SQL),
    (L.approx_time_cutoff, L.TIME_CUTOFF_SQL),
    (L.time_split, L.TIME_SPLIT_SQL),
    (S.empirical_lgd, S.EMPIRICAL_LGD_SQL),
    (S.score_expected_loss, S.SCORE_EXPECTED_LOSS_SQL),
    (S.top_k_accounts, S.TOP_K_ACCOUNTS_SQL),
    (S.rating_rate_ranking, S.RATING_RATE_RANKING_SQL),
    (S.ranked_accounts_export, S.RANKED_ACCOUNTS_EXPORT_SQL),
    (S.roc_auc, S.ROC_AUC_SQL),
    (S.average_precision, S.AVERAGE_PRECISION_SQL),
    (S.brier_score, S.BRIER_SCORE_SQL),
    (S.loss_at_k, S.LOSS_AT_K_SQL),
    (S.capture_at_k, S.CAPTURE_AT_K_SQL),
    (S.lift_at_k, S.LIFT_AT_K_SQL),
    (S.capture_curve, S.CAPTURE_CURVE_SQL),
    (S.evaluation_record, S.EVALUATION_RECORD_SQL),
    (S.decile_lift_table, S.DECILE_LIFT_TABLE_SQL),
    (S.calibration_by_grade, S.CALIBRATION_BY_GRADE_SQL),
    (S.lgd_by_grade, S.LGD_BY_GRADE_SQL),
    (R.status_value_counts, R.STATUS_VALUE_COUNTS_SQL),
    (R.listing_date_audit, R.LISTING_DATE_AUDIT_SQL),
    (R.default_rate_by_vintage, R.DEFAULT_RATE_BY_VINTAGE_SQL),
    (R.loss_by_state, R.LOSS_BY_STATE_SQL),
    (R.duplicate_listing_audit, R.DUPLICATE_LISTING_AUDIT_SQL),
    (R.exposure_fallback_audit, R.EXPOSURE_FALLBACK_AUDIT_SQL),
    (R.listing_validation, R.LISTING_VALIDATION_SQL),
    (R.profile_shape, R.PROFILE_SHAPE_SQL),
    (R.label_field_coverage, R.LABEL_FIELD_COVERAGE_SQL),
    (E.loan_events_upsert, E.LOAN_EVENTS_UPSERT_SQL),
    (E.outcome_reconciliation, E.OUTCOME_RECONCILIATION_SQL),
    (E.loan_state_as_of, E.LOAN_STATE_AS_OF_SQL),
    (E.loan_events_stream_ingest, E.LOAN_EVENTS_STREAM_INGEST_SQL),
    (E.loan_status_stream, E.LOAN_STATUS_STREAM_SQL),
    (E.resolution_stream, E.RESOLUTION_STREAM_SQL),
    (E.daily_event_counts_stream, E.DAILY_EVENT_COUNTS_STREAM_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql_sf001(spark, sf001, job, sql):
    assert_matches(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql_odd(spark, odd_dir, job, sql):
    if odd_dir is None:
        pytest.skip("no odd-row tables")
    assert_matches(job(spark, odd_dir), odd_dir, sql)
