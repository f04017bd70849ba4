"""DuckDB queries that compute the results of the history jobs."""

from creditloom.plans.sql import (
    LATEST_UPDATES,
    LOANS,
    UPDATES,
    code,
    count_where,
    sum_money,
    utc_day,
    utc_month,
)
from creditloom.sources.schema import UPDATE_PAYLOAD

LATEST_LOAN_VERSION = f"""
    SELECT loan_id, update_id, exported_at, is_deleted, application_id, loan_status_id, funded_amount, int_rate,
           total_pymnt, out_prncp, deliveries, versions
    FROM {LATEST_UPDATES} JOIN (
        SELECT loan_id, count(*) AS deliveries, count(DISTINCT update_id) AS versions FROM loan_update GROUP BY 1
    ) USING (loan_id)
"""

_CHANGED_COLUMNS = ", ".join(
    f"if(u.{f.name} IS DISTINCT FROM o.{f.name}, '{f.name}', NULL)"
    for f in UPDATE_PAYLOAD
)

EXPORT_CHANGE_REPORT = f"""
    SELECT loan_id,
           CASE WHEN is_deleted THEN if(is_known, 'deleted', 'never_loaded') WHEN NOT is_known THEN 'new'
                WHEN len(differing) > 0 THEN 'changed' ELSE 'same' END AS change,
           if(change = 'changed', differing, []) AS changed_columns
    FROM (
        SELECT u.loan_id, is_deleted, o.loan_id IS NOT NULL AS is_known,
               list_sort(list_distinct([{_CHANGED_COLUMNS}])) AS differing
        FROM {LATEST_UPDATES} u LEFT JOIN {LOANS} o ON o.loan_id = u.loan_id
    )
"""

LOAN_STATUS_HISTORY = f"""
    SELECT loan_id, row_number() OVER (PARTITION BY loan_id ORDER BY min(place))::INT AS version, status AS loan_status,
           min(exported_at) AS valid_from, arg_max_null(next_export, place) AS valid_to, count(*) AS updates
    FROM (
        SELECT *, row_number() OVER in_order AS place, lead(exported_at) OVER in_order AS next_export,
               row_number() OVER (PARTITION BY loan_id, is_deleted, status ORDER BY exported_at, update_id) AS alike
        FROM {UPDATES} WINDOW in_order AS (PARTITION BY loan_id ORDER BY exported_at, update_id)
    ) WHERE NOT is_deleted GROUP BY loan_id, status, place - alike
"""

LATE_UPDATE_AUDIT = f"""
    WITH updates AS (
        SELECT update_id, loan_id, exported_at, received_at, count(*) AS copies,
               epoch_us(received_at) - epoch_us(exported_at) AS delay
        FROM loan_update GROUP BY 1, 2, 3, 4
    )
    SELECT {utc_day("received_at")} AS received_day, sum(copies)::BIGINT AS deliveries, count(*) AS updates,
           {count_where("delay > 86400e6")} AS late, {count_where("is_stale")} AS stale,
           floor(max(delay) / 1e6)::BIGINT AS max_delay_seconds
    FROM (
        SELECT *, EXISTS (
            FROM updates o
            WHERE o.loan_id = u.loan_id AND o.received_at < u.received_at AND o.exported_at > u.exported_at
        ) AS is_stale FROM updates u
    ) GROUP BY 1
"""

PORTFOLIO_MONTH_END = f"""
    SELECT month, status AS loan_status, count(*) AS loans, {sum_money("out_prncp")} AS outstanding
    FROM (
        SELECT * FROM (SELECT DISTINCT {utc_month("exported_at")} AS month FROM loan_update) JOIN (
            SELECT loan_id, status, out_prncp, is_deleted, exported_at, update_id FROM {UPDATES}
            UNION ALL SELECT loan_id, status, out_prncp, false, NULL, NULL FROM {LOANS}
        ) ON coalesce({utc_month("exported_at")}, DATE '0001-01-01') <= month
        QUALIFY row_number() OVER (PARTITION BY month, loan_id ORDER BY exported_at DESC NULLS LAST, update_id DESC) = 1
    ) WHERE NOT is_deleted GROUP BY 1, 2
"""

_STATUS_TRANSITIONS = f"""(
    WITH statements AS (
        SELECT *, {utc_month("exported_at")} AS month FROM {UPDATES}
        QUALIFY row_number() OVER (PARTITION BY loan_id, month ORDER BY exported_at DESC, update_id DESC) = 1
    )
    SELECT b.month, a.status AS from_status, b.status AS to_status, a.out_prncp, {code("grade", "a")} AS grade_code
    FROM statements a JOIN statements b ON b.loan_id = a.loan_id AND b.month = a.month + INTERVAL 1 MONTH
    WHERE NOT (a.is_deleted OR b.is_deleted) AND a.status IS NOT NULL AND b.status IS NOT NULL
)"""

STATUS_ROLL_RATES = f"""
    SELECT month, from_status, to_status, count(*) AS moves, {sum_money("out_prncp")} AS balance,
           count(*) / sum(count(*)) OVER (PARTITION BY month, from_status) AS roll_rate
    FROM {_STATUS_TRANSITIONS} GROUP BY 1, 2, 3
"""

LIFETIME_CHARGEOFF_CHANCE = f"""
    WITH RECURSIVE moves AS MATERIALIZED {_STATUS_TRANSITIONS},
    statuses AS (SELECT DISTINCT [grade_code] AS grade, unnest([from_status, to_status]) AS status FROM moves),
    exits AS (
        SELECT [grade_code] AS grade, from_status AS status, to_status,
               count(*) / sum(count(*)) OVER (PARTITION BY grade_code, from_status) AS p
        FROM moves WHERE from_status NOT IN ('Charged Off', 'Fully Paid') GROUP BY grade_code, from_status, to_status
    ), steps AS MATERIALIZED (
        FROM exits UNION ALL SELECT grade, status, status, 1 FROM statuses ANTI JOIN exits USING (grade, status)
    ), walk(grade, start, status, months, p) AS (
        SELECT grade, status, status, 0, 1::DOUBLE FROM statuses
        UNION ALL
        SELECT grade, start, to_status, months + 1, sum(walk.p * steps.p)
        FROM walk JOIN steps USING (grade, status) WHERE months < 60 GROUP BY 1, 2, 3, 4
    )
    SELECT grade[1] AS grade_code, start AS loan_status, months AS horizon_months,
           sum(if(status = 'Charged Off', p, 0)) AS chargeoff_chance
    FROM walk WHERE months IN (12, 36, 60) GROUP BY 1, 2, 3
"""
