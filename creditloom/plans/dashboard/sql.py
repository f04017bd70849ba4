"""DuckDB queries equivalent to the dashboard jobs."""

from creditloom.plans.ingest.sql import with_dump_tables
from creditloom.plans.sql import (
    LOANS,
    LOSS_STATUSES_SQL,
    RISKY_STATUSES_SQL,
    code,
    count_where,
    divide_half_even,
    try_parse_date,
    union_all_sql,
    term_months,
)

ANALYTIC_FRAME = f"""
    SELECT loan_id, application_id, coalesce(status, 'Unspecified') AS loan_status,
           coalesce(grade_code, 'NA') AS grade_code,
           if(has_application, coalesce(purpose_code, 'other'), NULL) AS purpose,
           if(has_employment, coalesce({code("emp_length", "o")}, 'Sin dato'), NULL) AS emp_length_label,
           if(has_employment, coalesce({code("home_ownership", "o", "display_name")}, 'Sin información'), NULL)
               AS home_ownership,
           if(has_address, coalesce(state_code, 'NA'), NULL) AS state_code,
           if(has_address, coalesce({code("state", "o", "display_name")}, 'Sin dato'), NULL) AS state_name,
           {try_parse_date("application_date")} AS application_date, year({try_parse_date("o.application_date")})::INT AS year,
           requested_amount, funded_amount, funded_amount_inv, installment, int_rate, annual_inc, dti,
           inq_last_6mths, delinq_2yrs, mths_since_recent_inq, total_acc, open_acc, revol_bal, revol_util,
           last_pymnt_d, total_pymnt, total_rec_prncp, recoveries, out_prncp,
           CASE WHEN annual_inc >= 150000 THEN '>150k' WHEN annual_inc >= 120000 THEN '120-150k'
                WHEN annual_inc >= 80000 THEN '80-120k' WHEN annual_inc >= 60000 THEN '60-80k'
                WHEN annual_inc >= 40000 THEN '40-60k' WHEN annual_inc < 40000 THEN '<40k'
                ELSE 'Sin dato' END AS income_bracket,
           total_pymnt::DOUBLE / nullif(funded_amount, 0) AS performance_score,
           out_prncp::DOUBLE / nullif(funded_amount, 0) AS residual_balance_ratio
    FROM {LOANS} o
"""


def _mean_sql(column: str, scale: int = 2) -> str:
    return divide_half_even(f"sum({column})", f"count({column})", scale)


def _fraction_sql(condition: str) -> str:
    return divide_half_even(count_where(condition), "count(loan_id)", 4)


_ANSWERS = f"""
    WITH frame AS MATERIALIZED ({ANALYTIC_FRAME}),
    q1 AS (
        SELECT row_number() OVER (ORDER BY year)::INT AS position, year, {_mean_sql("funded_amount")} AS avg_funded,
               {_mean_sql("int_rate")} AS avg_rate, {_fraction_sql("grade_code IN ('D', 'E', 'F', 'G')")} AS high_risk_share
        FROM frame WHERE year BETWEEN 2010 AND 2020 AND funded_amount + int_rate IS NOT NULL GROUP BY year
    ), q2 AS (
        SELECT row_number() OVER (ORDER BY sum(funded_amount) / count(*) DESC, income_bracket, emp_length_label,
                   state_name, grade_code, home_ownership)::INT AS position,
               income_bracket, emp_length_label AS emp_length, state_name AS state, grade_code AS grade,
               home_ownership AS home, {_mean_sql("funded_amount")} AS avg_funded, {_mean_sql("annual_inc")} AS avg_income,
               {divide_half_even("round(avg(performance_score) * 1e12)", "1e12", 4)} AS perf_index, count(*) AS loans
        FROM frame
        WHERE loan_status IN ('Fully Paid', 'Current') AND funded_amount > 0 AND total_pymnt >= 0.85 * funded_amount
          AND annual_inc IS NOT NULL AND state_name IS NOT NULL AND home_ownership IS NOT NULL
        GROUP BY 2, 3, 4, 5, 6 HAVING count(*) >= 15 QUALIFY position <= 8
    ), q3 AS (
        SELECT row_number() OVER (ORDER BY count(*) DESC, purpose)::INT AS position, purpose,
               {_fraction_sql(f"loan_status IN {RISKY_STATUSES_SQL} AND loan_status <> 'Charged Off'")} AS delinquency_rate,
               {_fraction_sql(f"loan_status IN {LOSS_STATUSES_SQL}")} AS chargeoff_rate, count(*) AS loans
        FROM frame WHERE purpose IS NOT NULL GROUP BY purpose HAVING count(*) >= 30 QUALIFY position <= 10
    ), indebted AS (
        SELECT * FROM frame WHERE dti + open_acc + revol_bal IS NOT NULL
    ), q4 AS (
        SELECT (low // 5 + 1)::INT AS position, low || '-' || high AS bucket, {_mean_sql("open_acc")} AS avg_open_acc,
               {divide_half_even("sum(revol_bal)", "1000 * count(revol_bal)", 2)} AS avg_revol_bal,
               {_fraction_sql(f"loan_status IN {RISKY_STATUSES_SQL}")} AS delinquency_rate
        FROM (SELECT range AS low, if(low = 45, 100, low + 5) AS high FROM range(0, 50, 5) WHERE EXISTS (FROM indebted))
        LEFT JOIN indebted ON dti >= low AND dti < high GROUP BY low, high
    ), states AS (
        SELECT state_name AS state, {divide_half_even("coalesce(sum(funded_amount), 0)", "1000000", 2)} AS funded_millions,
               coalesce({divide_half_even("sum(recoveries)", "sum(total_rec_prncp)", 4)}, 0) AS recovery_rate,
               {_fraction_sql(f"loan_status IN {RISKY_STATUSES_SQL}")} AS default_rate,
               CASE WHEN row_number() OVER (
                        ORDER BY {count_where(f"loan_status IN {RISKY_STATUSES_SQL}")} / count(*) DESC, state_name) <= 5
                    THEN 'alto_riesgo'
                    WHEN row_number() OVER (ORDER BY coalesce(sum(funded_amount), 0) DESC, state_name) <= 10
                    THEN 'alto_volumen' END AS segment
        FROM frame WHERE state_name IS NOT NULL GROUP BY state_name HAVING count(*) >= 30
    ), q5 AS (
        SELECT row_number() OVER (ORDER BY state)::INT AS position, * FROM states WHERE segment IS NOT NULL
    )
"""


def _answer_sql(section: str) -> str:
    return f"{_ANSWERS} SELECT * EXCLUDE (position) FROM {section} ORDER BY position"


YEARLY_RISK_APPETITE = _answer_sql("q1")
BEST_PAYING_PROFILES = _answer_sql("q2")
PURPOSE_DELINQUENCY = _answer_sql("q3")
DTI_DELINQUENCY = _answer_sql("q4")
STATE_VOLUME_RISK = _answer_sql("q5")


def _change_sql(fact_name: str, column: str, divisor: str) -> str:
    return f"""
        SELECT '{fact_name}' AS fact, min(year) || '-' || max(year) AS label,
               (arg_max({column}, year) - arg_min({column}, year)) / nullif(arg_min({divisor}, year), 0) AS value
        FROM q1 HAVING count(*) > 1
    """


def _extremum_sql(
    fact_name: str,
    section: str,
    label_column: str,
    value_column: str,
    sort_direction: str,
) -> str:
    return f"""
        SELECT '{fact_name}', {label_column}, {value_column} FROM {section} WHERE {value_column} IS NOT NULL
        ORDER BY 3 {sort_direction}, position LIMIT 1
    """


INSIGHT_FACTS = _ANSWERS + union_all_sql(
    [
        _change_sql("funded_change", "avg_funded", "avg_funded"),
        _change_sql("rate_change", "avg_rate", "avg_rate"),
        _change_sql("risk_change", "high_risk_share", "1"),
        "SELECT 'leading_profile', state, avg_funded FROM q2 WHERE position = 1",
        _extremum_sql("worst_purpose", "q3", "purpose", "delinquency_rate", "DESC"),
        _extremum_sql("best_purpose", "q3", "purpose", "chargeoff_rate", "ASC"),
        _extremum_sql("peak_bucket", "q4", "bucket", "delinquency_rate", "DESC"),
        _extremum_sql("base_bucket", "q4", "bucket", "delinquency_rate", "ASC"),
        _extremum_sql("worst_state", "q5", "state", "default_rate", "DESC"),
        _extremum_sql("best_state", "q5", "state", "default_rate", "ASC"),
    ]
)


def _chart_series_sql(chart: str, label_column: str, **series_exprs: str) -> str:
    return union_all_sql(f"""
        SELECT '{chart}' AS chart, position, '{name}' AS series, {label_column}::VARCHAR AS label, {value_expr} AS value
        FROM {chart}
        """ for name, value_expr in series_exprs.items())


CHART_POINTS = _ANSWERS + union_all_sql(
    [
        _chart_series_sql(
            "q1",
            "year",
            avg_funded="avg_funded",
            avg_rate="avg_rate",
            risk_pct="100 * high_risk_share",
        ),
        _chart_series_sql(
            "q2",
            "state",
            x="avg_funded",
            y="100 * perf_index",
            r="least(24, greatest(6, 2.5 * sqrt(loans)))",
        ),
        _chart_series_sql(
            "q3",
            "purpose",
            delinquency_pct="100 * delinquency_rate",
            chargeoff_pct="100 * chargeoff_rate",
        ),
        _chart_series_sql(
            "q4", "bucket", avg_open_acc="avg_open_acc", avg_revol_bal="avg_revol_bal"
        ),
        _chart_series_sql("q4", "bucket", delinquency_pct="100 * delinquency_rate"),
        _chart_series_sql(
            "q5",
            "state",
            x="funded_millions",
            y="100 * recovery_rate",
            r="greatest(6, 400 * default_rate)",
        ),
    ]
)

_ITEMS = union_all_sql(
    f"SELECT 'q{n}' AS section, position, to_json(q{n}) AS item FROM q{n}"
    for n in range(1, 6)
)

METRICS_DOCUMENT = f"""
    {_ANSWERS}
    SELECT section, position, field, if(json_type(item -> field) = 'VARCHAR', item ->> field, NULL) AS text_value,
           if(text_value IS NULL, item ->> field, NULL)::DOUBLE AS number_value
    FROM (SELECT *, unnest(json_keys(item)) AS field FROM ({_ITEMS})) WHERE field <> 'position'
    UNION ALL SELECT 'meta', 1, 'records', NULL, count(*) FROM loan
"""

METRICS_FROM_DUMPS = with_dump_tables(
    METRICS_DOCUMENT, "is_complete AND key_value IS NOT NULL"
)

VW_LOAN_FACT = f"""
    SELECT loan_id, application_id, application_date, status AS loan_status_code, grade_code,
           {code("sub_grade", "o")} AS sub_grade_code, {term_months("o")} AS term_months, requested_amount,
           funded_amount, int_rate, last_pymnt_d, next_pymnt_d, out_prncp, total_pymnt, state_code,
           {code("zip3", "o")} AS zip3
    FROM {LOANS} o WHERE has_application
"""

VW_BORROWER_CAPACITY = """
    SELECT application_id, annual_inc, dti, installment,
           ((((annual_inc * 100)::HUGEINT * 10000 + 6 * sign(annual_inc)) // 12)::DECIMAL(30, 0) * 0.000001
               - installment)::DECIMAL(20, 6) AS est_disposable_monthly
    FROM application LEFT JOIN applicant_snapshot USING (application_id)
    LEFT JOIN loan USING (application_id) LEFT JOIN loan_terms USING (loan_id)
"""
