"""DuckDB reference queries for each streaming job's result after it has processed all input."""

from creditloom.plans.ingest.sql import CHECKED_TUPLES
from creditloom.plans.sql import (
    LOANS,
    RISKY_STATUSES_SQL,
    UPDATES,
    bad,
    canonical_code,
    count_where,
    date_id,
    sum_money,
    with_updated_source,
    try_parse_date,
    total,
    utc_day,
)

STREAM_DUMP_INGEST = f"""
    SELECT key_value AS application_id, fields[2] AS emp_title, fields[3]::BIGINT AS emp_length_id,
           fields[4]::BIGINT AS home_ownership_id, file_name
    FROM {CHECKED_TUPLES} WHERE source_table = 'employment' AND is_sound
    QUALIFY row_number() OVER (PARTITION BY key_value ORDER BY file_name, tuple_no) = 1
"""

STREAM_UPSERT_PERFORMANCE = f"""
    SELECT loan_id, update_id, {canonical_code("loan_status", "v")} AS loan_status_code,
           if(is_blank, NULL, {date_id("last_pymnt_d")}) AS last_payment_date_id,
           if(is_blank, NULL, {date_id("next_pymnt_d")}) AS next_payment_date_id,
           if(is_blank, NULL, total_pymnt) AS total_pymnt, if(is_blank, NULL, recoveries) AS recoveries,
           if(is_blank, NULL, out_prncp) AS out_prncp
    FROM (
        SELECT *, {bad("last_pymnt_d", "next_pymnt_d")} AS is_blank
        FROM (FROM {LOANS} UNION ALL BY NAME FROM {UPDATES} WHERE NOT is_deleted) WHERE NOT {bad("decision_date")}
        QUALIFY row_number() OVER (PARTITION BY loan_id ORDER BY exported_at DESC NULLS LAST, update_id DESC) = 1
    ) v
"""

STREAM_DAILY_STATUS = f"""
    SELECT {utc_day("exported_at")} AS export_day, status AS loan_status, count(*) AS updates,
           count(DISTINCT loan_id) AS loans, {count_where("pymnt_plan <> 0")} AS on_payment_plan,
           max(exported_at) AS last_exported_at
    FROM {UPDATES} WHERE NOT is_deleted GROUP BY 1, 2
"""

STREAM_DELINQUENCY_ALERTS = f"""
    SELECT update_id, loan_id, exported_at, status AS loan_status, out_prncp,
           lag(update_id) OVER in_order AS previous_update_id
    FROM {UPDATES} WINDOW in_order AS (PARTITION BY loan_id ORDER BY exported_at, update_id)
    QUALIFY status IN {RISKY_STATUSES_SQL} AND NOT is_deleted AND lag(status = 'Current' AND NOT is_deleted) OVER in_order
"""

STREAM_STATE_EXPOSURE = with_updated_source(f"""
    SELECT state_code, count(*) AS loans, {count_where(f"status IN {RISKY_STATUSES_SQL}")} AS risky_loans,
           {total("funded_amount")} AS funded, {sum_money("out_prncp")} AS outstanding
    FROM {LOANS} GROUP BY 1
    """)

STREAM_APPLICATION_DECISIONS = f"""
    SELECT a.application_id, loan_id, applied AS application_date, (decided - applied)::INT AS days_to_decision
    FROM (SELECT application_id, {try_parse_date("application_date")} AS applied FROM application WHERE applied IS NOT NULL) a
    LEFT JOIN (SELECT *, {try_parse_date("decision_date")} AS decided FROM loan) l
    ON l.application_id = a.application_id AND decided - applied BETWEEN 0 AND 30
"""
