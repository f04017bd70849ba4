"""DuckDB reference queries for the portfolio reports with exact, deterministic results."""

from creditloom.plans.sql import (
    LOANS,
    LOSS_STATUSES_SQL,
    RISKY_STATUSES_SQL,
    code,
    count_where,
    fold_case_and_accents,
    sum_money,
    try_parse_date,
    term_months,
    total,
)

VINTAGE_LOSS_CURVES = f"""
    SELECT date_trunc('quarter', decided)::DATE AS vintage, month::INT AS months_on_book, count(*) AS loans,
           {total("funded_amount")} AS funded, {count_where("lost_at <= month")} AS lost_loans,
           {sum_money("if(lost_at <= month, loss, 0)")} AS net_loss, net_loss::DOUBLE / funded AS loss_rate
    FROM (
        SELECT {try_parse_date("decision_date")} AS decided, funded_amount,
               funded_amount - coalesce(total_rec_prncp, 0) - coalesce(recoveries, 0) AS loss,
               if(status IN {LOSS_STATUSES_SQL}, least(greatest(date_diff('month', decided, {try_parse_date("last_pymnt_d")}), 0), 60), NULL)
                   AS lost_at,
               unnest(range(61)) AS month
        FROM {LOANS} WHERE decided IS NOT NULL AND funded_amount > 0
    ) GROUP BY 1, 2
"""

CHARGEOFF_RECOVERY = f"""
    SELECT grade_code, purpose_code, count(*) AS loans, {sum_money("owed")} AS unpaid, {sum_money("net")} AS net_recovered,
           1 - net_recovered::DOUBLE / unpaid::DOUBLE AS loss_given_default,
           median(net::DOUBLE / owed::DOUBLE) AS median_recovery
    FROM (
        SELECT *, funded_amount - total_rec_prncp AS owed,
               coalesce(recoveries, 0) - coalesce(collection_recovery_fee, 0) AS net
        FROM {LOANS} WHERE status IN {LOSS_STATUSES_SQL} AND owed > 0
    ) GROUP BY 1, 2
"""

REALIZED_RETURNS = f"""
    SELECT grade_code, months AS term_months, count(*) AS loans, {count_where(f"status IN {LOSS_STATUSES_SQL}")} AS lost_loans,
           {total("funded_amount")} AS funded, {sum_money("installment * months")} AS promised,
           {sum_money("total_pymnt")} - {sum_money("collection_recovery_fee")} AS received,
           promised::DOUBLE / funded - 1 AS promised_return, received::DOUBLE / funded - 1 AS realized_return
    FROM (SELECT *, {term_months("o")} AS months FROM {LOANS} o)
    WHERE (status IN {LOSS_STATUSES_SQL} OR status = 'Fully Paid') AND funded_amount > 0 AND installment > 0 AND months > 0
        AND total_pymnt IS NOT NULL
    GROUP BY 1, 2
"""

HARDSHIP_OUTCOMES = f"""
    SELECT cases.*, peer_chargeoff_rate
    FROM (
        SELECT grade_code, {code("hardship_type", "h")} AS hardship_type_code,
               {code("hardship_status", "h")} AS hardship_status_code, count(*) AS cases,
               {sum_money("hardship_amount")} AS relief_amount, avg(hardship_dpd) AS avg_days_past_due,
               {count_where(f"status IN {LOSS_STATUSES_SQL}")} / count(*) AS chargeoff_rate
        FROM hardship_case h JOIN {LOANS} USING (loan_id) GROUP BY 1, 2, 3
    ) cases LEFT JOIN (
        SELECT grade_code, {count_where(f"status IN {LOSS_STATUSES_SQL}")} / count(*) AS peer_chargeoff_rate
        FROM {LOANS} ANTI JOIN hardship_case USING (loan_id) GROUP BY 1
    ) peers ON peers.grade_code IS NOT DISTINCT FROM cases.grade_code
"""

SETTLEMENT_OUTCOMES = f"""
    SELECT year(settled)::INT AS year, {code("settlement_status", "s")} AS settlement_status_code, count(*) AS cases,
           {sum_money("settlement_amount")} AS settled_amount, avg(settlement_percentage) AS avg_percentage,
           avg(settled - {try_parse_date("decision_date")}) AS avg_days_to_settle,
           {count_where(try_parse_date("hardship_start_date") + " <= settled")} AS after_hardship
    FROM (SELECT *, {try_parse_date("settlement_date")} AS settled FROM settlement_case WHERE settled IS NOT NULL) s
    JOIN loan USING (loan_id) LEFT JOIN hardship_case USING (loan_id) GROUP BY 1, 2
"""

HARDSHIP_ACTIVE_DAILY = f"""
    SELECT day, state_code, count(*) AS active, {count_where("day = first_day")} AS started,
           {count_where("day = last_day")} AS ended, {sum_money("hardship_amount")} AS relief_amount
    FROM (
        SELECT state_code, hardship_amount, {try_parse_date("hardship_start_date")} AS first_day,
               {try_parse_date("hardship_end_date")} AS last_day,
               unnest(generate_series(first_day, last_day, INTERVAL 1 DAY))::DATE AS day
        FROM hardship_case JOIN {LOANS} USING (loan_id)
    ) GROUP BY 1, 2
"""

BORROWER_EXPOSURE = f"""
    SELECT a.borrower_id, count(DISTINCT a.application_id) AS applications, count(DISTINCT a.state) AS states,
           count(loan_id) AS loans, {count_where(f"status IN {RISKY_STATUSES_SQL}")} AS risky_loans,
           {total("funded_amount")} AS funded, {sum_money("out_prncp")} AS outstanding,
           rank() OVER (ORDER BY outstanding DESC) AS exposure_rank
    FROM (
        SELECT *, {code("state", "d")} AS state FROM application LEFT JOIN application_address d USING (application_id)
    ) a
    LEFT JOIN {LOANS} o ON o.application_id = a.application_id GROUP BY 1
"""

BORROWER_PRIOR_APPLICATIONS = f"""
    SELECT application_id, borrower_id, count(*) OVER last_year AS prior_applications,
           coalesce(sum(funded) OVER last_year, 0)::BIGINT AS prior_funded,
           (day - max(day) OVER ever_before)::INT AS days_since_previous
    FROM (SELECT *, {try_parse_date("application_date")} - DATE '1970-01-01' AS day FROM application WHERE day IS NOT NULL)
    LEFT JOIN (SELECT application_id, sum(funded_amount) AS funded FROM {LOANS} GROUP BY 1) USING (application_id)
    WINDOW last_year AS (PARTITION BY borrower_id ORDER BY day RANGE BETWEEN 365 PRECEDING AND 1 PRECEDING),
           ever_before AS (PARTITION BY borrower_id ORDER BY day RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
"""

CAPACITY_DECILES = f"""
    SELECT decile::INT AS decile, count(*) AS loans, min(yearly)::DOUBLE / 12 AS min_capacity,
           max(yearly)::DOUBLE / 12 AS max_capacity, {count_where(f"status IN {RISKY_STATUSES_SQL}")} / count(*) AS risky_rate
    FROM (
        SELECT status, annual_inc - 12 * installment AS yearly,
               1 + 10 * (rank() OVER (ORDER BY yearly) - 1) // count(*) OVER () AS decile
        FROM {LOANS} WHERE yearly IS NOT NULL
    ) GROUP BY 1
"""

RISK_FACTOR_CORRELATIONS = f"""
    WITH wide AS (
        SELECT loan_id, (status IN {RISKY_STATUSES_SQL})::INT::DOUBLE AS risky,
               COLUMNS('^(annual_inc|delinq_2yrs|dti|funded_amount|inq_last_6mths)$')::DOUBLE,
               COLUMNS('^(int_rate|open_acc|pub_rec|revol_bal|revol_util)$')::DOUBLE
        FROM {LOANS} UNION ALL BY NAME SELECT NULL::BIGINT AS loan_id
    ), long AS (FROM wide UNPIVOT INCLUDE NULLS (x FOR variable IN (COLUMNS(* EXCLUDE (loan_id)))))
    SELECT a.variable AS variable_a, b.variable AS variable_b, count(a.x + b.x) AS observations,
           nullif(corr(a.x, b.x), 'NaN'::DOUBLE) AS correlation
    FROM long a JOIN long b ON a.loan_id IS NOT DISTINCT FROM b.loan_id AND a.variable < b.variable GROUP BY 1, 2
"""

APPLICANT_MIX_DRIFT = f"""
    WITH counts AS (
        SELECT attribute, year, [category] AS category, count(*) AS n FROM (
            SELECT year({try_parse_date("application_date")})::INT AS year,
                   unnest(['grade', 'purpose', 'state', 'home_ownership']) AS attribute,
                   unnest([grade_code, purpose_code, state_code, {code("home_ownership", "o")}]) AS category
            FROM {LOANS} o WHERE year IS NOT NULL
        ) GROUP BY ALL
    ), shares AS (
        SELECT attribute, year, n, m,
               (coalesce(n, 0) + 0.5)::DOUBLE / (sum(n) OVER whole + 0.5 * count(*) OVER whole) AS p,
               (coalesce(m, 0) + 0.5)::DOUBLE / (sum(m) OVER whole + 0.5 * count(*) OVER whole) AS q
        FROM counts FULL JOIN (SELECT attribute, year + 1 AS year, category, n AS m FROM counts)
        USING (attribute, year, category) WINDOW whole AS (PARTITION BY attribute, year)
    )
    SELECT attribute, year, {total("n")} AS loans, {total("m")} AS previous_loans, count(*)::INT AS categories,
           sum((p - q) * ln(p / q)) AS stability_index
    FROM shares WHERE p + q IS NOT NULL GROUP BY 1, 2
"""

_INTEREST = "(2 * balance * rate + 120000) // 240000"

SCHEDULED_CASH_FLOW = f"""
    WITH RECURSIVE schedule AS (
        SELECT grade_code, (out_prncp * 100)::HUGEINT AS balance, (int_rate * 100)::HUGEINT AS rate,
               (installment * 100)::HUGEINT AS due, 0 AS month_no, 0::HUGEINT AS charged, 0::HUGEINT AS repaid
        FROM {LOANS} WHERE status = 'Current' AND balance > 0 AND rate >= 0 AND due > {_INTEREST}
        UNION ALL
        SELECT grade_code, greatest(balance + {_INTEREST} - due, 0), rate, due, month_no + 1, {_INTEREST},
               least(balance, due - {_INTEREST})
        FROM schedule WHERE balance > 0 AND month_no < 120
    )
    SELECT grade_code, month_no, count(*) AS loans, {sum_money("charged::DECIMAL(30) * 0.01")} AS interest,
           {sum_money("repaid::DECIMAL(30) * 0.01")} AS principal, {sum_money("balance::DECIMAL(30) * 0.01")} AS closing_balance
    FROM schedule WHERE month_no > 0 GROUP BY 1, 2
"""

LOAN_IMPLIED_RATE = f"""
    WITH RECURSIVE loans AS MATERIALIZED (
        FROM (SELECT loan_id, {term_months("o")} AS term_months, int_rate, funded_amount, installment FROM {LOANS} o)
        WHERE term_months > 0 AND funded_amount > 0 AND installment > 0
    ), bisection AS (
        SELECT loan_id, term_months AS n, funded_amount / installment::DOUBLE AS worth,
               0::DOUBLE AS x, 32::DOUBLE AS step
        FROM loans WHERE term_months * installment::DECIMAL(20, 2) > funded_amount
        UNION ALL
        SELECT loan_id, n, worth,
               x + if(list_sum([(1 + exp(x)) ** -k FOR k IN range(1, n + 1)]) > worth, step, -step), step / 2
        FROM bisection WHERE step > 1e-12
    )
    SELECT loan_id, term_months, int_rate, 1200 * exp(x) AS implied_rate
    FROM loans LEFT JOIN (FROM bisection WHERE step <= 1e-12) USING (loan_id)
"""

FREQUENT_EMP_TITLES = f"""
    SELECT title, count(*) AS estimate, sum(count(*)) OVER ()::BIGINT AS total
    FROM (SELECT trim({fold_case_and_accents("emp_title")}, ' ') AS title FROM employment) WHERE title <> ''
    GROUP BY title QUALIFY 200 * estimate >= total
"""
