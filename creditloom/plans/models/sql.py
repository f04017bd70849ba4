"""DuckDB queries for the models' training and scoring data."""

from creditloom.plans.sql import (
    LOANS,
    LOSS_STATUSES_SQL,
    RISKY_STATUSES_SQL,
    fold_case_and_accents,
    with_updated_source,
    try_parse_date,
)

_SPLIT = f"if({try_parse_date('decision_date')} < DATE '2017-01-01', 'train', 'test')"

DEFAULT_LABELS = f"""
    SELECT loan_id, if(label IS NULL OR {try_parse_date("decision_date")} IS NULL, 'score', {_SPLIT}) AS split, label
    FROM (SELECT *, CASE WHEN status IN {LOSS_STATUSES_SQL} THEN 1 WHEN status = 'Fully Paid' THEN 0 END AS label FROM {LOANS})
"""

PRICED_LOANS = f"""
    SELECT loan_id, {_SPLIT} AS split, int_rate FROM {LOANS} WHERE {try_parse_date("decision_date")} IS NOT NULL AND int_rate > 0
"""

PRICING_INPUTS = f"SELECT loan_id, COLUMNS(['int_rate', 'dti', 'revol_util', 'inq_last_6mths'])::DOUBLE FROM {LOANS}"

INDEBTED_LOANS = f"""
    SELECT coalesce(status IN {RISKY_STATUSES_SQL}, false)::INT AS risky,
           COLUMNS(['dti', 'open_acc', 'revol_bal', 'revol_util'])::DOUBLE
    FROM {LOANS} WHERE dti >= 0 AND dti < 100 AND COLUMNS(['open_acc', 'revol_bal', 'revol_util']) IS NOT NULL
"""

SEGMENTED_APPLICANTS = """
    SELECT application_id, ln(annual_inc), dti::DOUBLE, revol_util::DOUBLE, open_acc::DOUBLE FROM applicant_snapshot
    WHERE annual_inc > 0 AND dti >= 0 AND dti < 100 AND revol_util IS NOT NULL AND open_acc IS NOT NULL
"""

OPEN_LOANS = with_updated_source(f"""
    SELECT loan_id, grade_code AS segment, purpose_code AS purpose, state_code AS region, status AS loan_status,
           out_prncp AS exposure
    FROM {LOANS} WHERE out_prncp > 0 AND coalesce({fold_case_and_accents("status")}, '') NOT IN ('fully paid', 'charged off')
    """)
