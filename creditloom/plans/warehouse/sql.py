"""DuckDB reference queries for the warehouse jobs.

Surrogate keys match those assigned by a load into an empty warehouse.
"""

from creditloom.plans.sql import (
    LOANS,
    bad,
    canonical_code,
    count_where,
    date_id,
    fold_case_and_accents,
    sum_money,
    with_updated_source,
    try_parse_date,
    union_all_sql,
    term_months,
    total,
)
from creditloom.plans.warehouse.model import (
    CODE_LOOKUPS,
    FLAT_LOOKUPS,
    VALIDATED_DATE_COLUMNS,
    dimension_table,
)

_ALL_DATES = union_all_sql(
    f"SELECT {try_parse_date(c)} AS d FROM {table}"
    for table, columns in VALIDATED_DATE_COLUMNS.items()
    for c in columns
)

DIM_DATE = f"""
    SELECT strftime(d, '%Y%m%d')::INT AS date_id, d AS full_date, year(d)::SMALLINT AS year,
           quarter(d)::TINYINT AS quarter, 'Q' || quarter(d) AS quarter_name, month(d)::TINYINT AS month,
           monthname(d) AS month_name, day(d)::TINYINT AS day, (dayofweek(d) + 1)::TINYINT AS day_of_week,
           dayname(d) AS day_name, week(d)::TINYINT AS week_of_year
    FROM (
        SELECT unnest(generate_series(
            greatest(coalesce(min(d) - 365, DATE '2007-01-01'), DATE '0001-01-01'),
            least(coalesce(max(d) + 365, DATE '2030-12-31'), DATE '9999-12-31'),
            INTERVAL 1 DAY))::DATE AS d
        FROM ({_ALL_DATES})
    )
"""


def _select_flat_members(order_by: str) -> str:
    return f"""(
        SELECT *, row_number() OVER (PARTITION BY lookup_name ORDER BY {order_by})::INT AS surrogate_key
        FROM (
            SELECT * REPLACE (CASE WHEN lookup_name = 'emp_length' THEN emp_years END AS emp_years),
                   count(*) OVER (PARTITION BY lookup_name, {fold_case_and_accents("code")}) AS source_ids
            FROM lookup_code WHERE lookup_name IN {FLAT_LOOKUPS}
            QUALIFY row_number() OVER (PARTITION BY lookup_name, {fold_case_and_accents("code")} ORDER BY {order_by}) = 1
        )
    )"""


DIM_CODES = f"SELECT lookup_name, code, emp_years, source_ids, surrogate_key FROM {_select_flat_members('code_id')}"

DIM_CODES_INCREMENTAL = f"""
    SELECT lookup_name, code, emp_years, added_in, source_ids - 1 AS ignored, surrogate_key
    FROM {_select_flat_members("added_in, code_id")}
"""

_SUB_GRADES = """(
    SELECT * FROM lookup_code
    WHERE lookup_name = 'sub_grade' AND grade_id IN (SELECT code_id FROM lookup_code WHERE lookup_name = 'grade')
)"""

DIM_SUB_GRADE = f"""
    SELECT s.code AS sub_grade_code, g.code AS grade_code,
           row_number() OVER (ORDER BY s.code_id)::INT AS sub_grade_key, g.surrogate_key AS grade_key
    FROM (
        SELECT s.*, {canonical_code("grade", "s")} AS parent FROM {_SUB_GRADES} s
        QUALIFY row_number() OVER (PARTITION BY {fold_case_and_accents("s.code")} ORDER BY s.code_id) = 1
    ) s
    JOIN ({DIM_CODES}) g ON g.lookup_name = 'grade' AND g.code = s.parent
"""

DIM_LOCATION = f"""
    SELECT *, state_code IS NOT NULL AND zip3 IS NOT NULL AS is_complete,
           row_number() OVER (ORDER BY {fold_case_and_accents("state_code")} NULLS FIRST, {fold_case_and_accents("zip3")} NULLS FIRST)::INT
               AS location_key
    FROM (
        SELECT DISTINCT {canonical_code("state", "d")} AS state_code, {canonical_code("zip3", "d")} AS zip3
        FROM application_address d
    )
"""

DIM_EMP_TITLE = f"""
    SELECT row_number() OVER (ORDER BY min(application_id)) AS emp_title_id,
           arg_min(emp_title, application_id) AS emp_title, min(application_id) AS first_application_id,
           count(*) AS applications, count(DISTINCT e.emp_title) AS spellings
    FROM employment e WHERE e.emp_title IS NOT NULL GROUP BY {fold_case_and_accents("e.emp_title")}
"""

_ORIGINATED = f"(SELECT * FROM {LOANS} WHERE NOT {bad('decision_date')} AND {try_parse_date('application_date')} IS NOT NULL)"

FACT_ORIGINATIONS = f"""
    SELECT loan_id, application_id, {date_id("application_date")} AS application_date_id,
           {date_id("decision_date")} AS decision_date_id,
           {canonical_code("purpose", "o")} AS purpose_code,
           {canonical_code("application_type", "o")} AS application_type_code,
           {canonical_code("verification_status", "o")} AS verification_status_code,
           {canonical_code("policy_code", "o")} AS policy_code,
           {canonical_code("disbursement_method", "o")} AS disbursement_method_code,
           {canonical_code("grade", "o")} AS grade_code, {canonical_code("sub_grade", "o", _SUB_GRADES)} AS sub_grade_code,
           {canonical_code("term", "o")} AS term_code, {canonical_code("home_ownership", "o")} AS home_ownership_code,
           {canonical_code("emp_length", "o")} AS emp_length_code,
           {canonical_code("state", "o")} AS state_code, {canonical_code("zip3", "o")} AS zip3,
           requested_amount, funded_amount, funded_amount_inv, installment, int_rate,
           COLUMNS('^(annual_inc|dti|inq_last|delinq_2|mths_since_(last_delinq|recent)|pub_rec|.*_acc|revol_)')
    FROM {_ORIGINATED} o
"""


def _filter_invalid_dates(table: str) -> str:
    return f"(SELECT * FROM {table} WHERE NOT {bad(*VALIDATED_DATE_COLUMNS[table])})"


FACT_PERFORMANCE = f"""
    SELECT l.loan_id, {canonical_code("loan_status", "l")} AS loan_status_code,
           {date_id("last_pymnt_d")} AS last_payment_date_id, {date_id("next_pymnt_d")} AS next_payment_date_id,
           p.* EXCLUDE (loan_id, last_pymnt_d, next_pymnt_d),
           {canonical_code("settlement_status", "s")} AS settlement_status_code, debt_settlement_flag,
           settlement_amount, settlement_percentage, {date_id("settlement_date")} AS settlement_date_id,
           {canonical_code("hardship_type", "h")} AS hardship_type_code,
           {canonical_code("hardship_status", "h")} AS hardship_status_code,
           {canonical_code("hardship_loan_status", "h")} AS hardship_loan_status_code, hardship_amount,
           {date_id("hardship_start_date")} AS hardship_start_date_id,
           {date_id("hardship_end_date")} AS hardship_end_date_id,
           {date_id("payment_plan_start_date")} AS payment_plan_start_date_id,
           deferral_term, hardship_length, hardship_dpd
    FROM {_filter_invalid_dates("loan")} l
    LEFT JOIN {_filter_invalid_dates("payment_status_snapshot")} p ON p.loan_id = l.loan_id
    LEFT JOIN {_filter_invalid_dates("settlement_case")} s ON s.loan_id = l.loan_id
    LEFT JOIN {_filter_invalid_dates("hardship_case")} h ON h.loan_id = l.loan_id
"""

STAR_BOOLEAN_EXPORT = f"""
    SELECT * REPLACE (pymnt_plan <> 0 AS pymnt_plan, debt_settlement_flag <> 0 AS debt_settlement_flag)
    FROM ({FACT_PERFORMANCE})
"""


def _merged(statement: str, key: str = "loan_id") -> str:
    return f"""
        WITH earlier AS MATERIALIZED ({statement}), later AS MATERIALIZED ({with_updated_source(statement)})
        SELECT *, 'inserted' AS action FROM later ANTI JOIN earlier USING ({key})
        UNION ALL SELECT *, 'kept' FROM earlier ANTI JOIN later USING ({key})
        UNION ALL SELECT *, 'unchanged' FROM (FROM later INTERSECT FROM earlier)
        UNION ALL SELECT *, 'updated' FROM (FROM later EXCEPT FROM earlier) SEMI JOIN earlier USING ({key})
    """


UPSERT_ORIGINATIONS = _merged(FACT_ORIGINATIONS)
UPSERT_PERFORMANCE = _merged(FACT_PERFORMANCE)

_FACTS = [
    ("fact_originations", FACT_ORIGINATIONS, "funded_amount"),
    ("fact_performance_snapshot", FACT_PERFORMANCE, "total_pymnt"),
]
_DIMENSIONS = ", ".join(
    f"('{name}', '{dimension_table(name)}')"
    for name in ("date", *CODE_LOOKUPS, "location")
)
_MEMBERS = f"""
    SELECT subject, [subject, a, b]::VARCHAR AS member FROM (
        SELECT lookup_name AS subject, code AS a, NULL AS b FROM ({DIM_CODES})
        UNION ALL SELECT 'sub_grade', sub_grade_code, NULL FROM ({DIM_SUB_GRADE})
        UNION ALL SELECT 'location', state_code, zip3 FROM ({DIM_LOCATION})
        UNION ALL SELECT 'date', date_id::VARCHAR, NULL FROM ({DIM_DATE})
    )
"""


def _aggregate_by_table(count_exprs: str, transform_query) -> str:
    dimension_query = f"""
        SELECT table_name, {count_exprs} count(member) AS row_count, NULL::DECIMAL(38, 2) AS control_total
        FROM (VALUES {_DIMENSIONS}) d(subject, table_name)
        LEFT JOIN ({transform_query(_MEMBERS, "member")}) USING (subject) GROUP BY table_name
    """
    fact_queries = [
        f"SELECT '{name}', {count_exprs} count(*), {sum_money(amount_column)} FROM ({transform_query(query, 'loan_id')})"
        for name, query, amount_column in _FACTS
    ]
    return union_all_sql([dimension_query, *fact_queries])


WAREHOUSE_FULL_LOAD = _aggregate_by_table("", lambda query, _key: query)

_ACTIONS = ("inserted", "updated", "unchanged", "kept")
_ACTION_COUNTS = "".join(
    f"count(*) FILTER (action = '{name}') AS {name}, " for name in _ACTIONS
)

WAREHOUSE_UPSERT_LOAD = _aggregate_by_table(_ACTION_COUNTS, _merged)

WAREHOUSE_DELTA_LOAD = (
    f"SELECT table_name, row_count, control_total FROM ({WAREHOUSE_UPSERT_LOAD})"
)

WAREHOUSE_FULL_RELOAD = union_all_sql(f"""
    SELECT '{name}' AS table_name, loan_id,
           CASE action WHEN 'inserted' THEN 'added' WHEN 'kept' THEN 'removed' ELSE 'changed' END AS change,
           b.{amount_column}::DECIMAL(16, 2) AS amount_before,
           CASE WHEN action <> 'kept' THEN m.{amount_column} END::DECIMAL(16, 2) AS amount_after
    FROM ({_merged(query)}) m LEFT JOIN ({query}) b USING (loan_id) WHERE action <> 'unchanged'
    """ for name, query, amount_column in _FACTS)

WAREHOUSE_RECONCILIATION = f"""
    SELECT grade AS grade_code, count(*) AS source_loans, {total("funded_amount")} AS source_funded,
           {count_where("fate = 0")} AS fact_loans, {total("if(fate = 0, funded_amount, 0)")} AS fact_funded,
           {count_where("fate = 1")} AS bad_decision_date, {count_where("fate = 2")} AS no_application,
           {count_where("fate = 3")} AS bad_application_date,
           {total("if(fate > 0, funded_amount, 0)")} AS dropped_funded
    FROM (
        SELECT funded_amount, {canonical_code("grade", "o")} AS grade,
               CASE WHEN {bad("decision_date")} THEN 1 WHEN NOT has_application THEN 2
                    WHEN {bad("application_date")} THEN 3 ELSE 0 END AS fate
        FROM {LOANS} o
    ) GROUP BY grade
"""


def _build_exclusion_sql(reason: str, table: str, key: str) -> str:
    columns = VALIDATED_DATE_COLUMNS[table]
    invalid_column_cases = " ".join(
        f"WHEN {bad('x.' + column)} THEN '{column}'" for column in columns
    )
    invalid_value_cases = " ".join(
        f"WHEN {bad('x.' + column)} THEN x.{column}" for column in columns
    )
    return f"""
        SELECT l.loan_id, '{reason}' AS reason, CASE {invalid_column_cases} END AS column_name,
               CASE {invalid_value_cases} END AS bad_value
        FROM loan l JOIN {table} x USING ({key}) WHERE column_name IS NOT NULL
    """


LOAD_EXCLUSIONS = union_all_sql(
    [
        _build_exclusion_sql("decision", "loan", "loan_id"),
        _build_exclusion_sql("application", "application", "application_id"),
        _build_exclusion_sql("payment", "payment_status_snapshot", "loan_id"),
        _build_exclusion_sql("settlement", "settlement_case", "loan_id"),
        _build_exclusion_sql("hardship", "hardship_case", "loan_id"),
        "SELECT loan_id, 'no_application', NULL, NULL FROM loan ANTI JOIN application USING (application_id)",
    ]
)

STAR_YEARLY_TREND = f"""
    SELECT decision_date_id // 10000 AS year, count(*) AS loans, avg(funded_amount) AS avg_funded,
           avg(int_rate) AS avg_rate
    FROM ({FACT_ORIGINATIONS}) WHERE decision_date_id IS NOT NULL GROUP BY 1 ORDER BY 1
"""

_DELINQUENCY_RATE_SQL = (
    count_where(
        f"regexp_matches({fold_case_and_accents('status')}, '^(charged off$|default$|late)')"
    )
    + " / count(*)"
)

STAR_DELINQUENCY_BY_PURPOSE = f"""
    SELECT purpose AS purpose_code, count(*) AS loans, {_DELINQUENCY_RATE_SQL} AS delinquency_rate
    FROM (SELECT status, {canonical_code("purpose", "o")} AS purpose FROM {_ORIGINATED} o)
    WHERE purpose IS NOT NULL GROUP BY 1 ORDER BY 3 DESC, 1
"""

STAR_SQL_TERM_TENURE = f"""
    SELECT term_months, original_text,
           (SELECT first(emp_years ORDER BY code_id) FROM lookup_code
            WHERE lookup_name = 'emp_length' AND code = original_text) AS years,
           count(*) AS loans, {total("funded_amount")} AS funded, avg(int_rate) AS avg_rate,
           {_DELINQUENCY_RATE_SQL} AS delinquency_rate
    FROM (
        SELECT *, {term_months("o")} AS term_months, {canonical_code("emp_length", "o")} AS original_text
        FROM {_ORIGINATED} o
    ) GROUP BY 1, 2
"""

STAR_TIME_GRADE_ROLLUP = f"""
    SELECT ['month', 'quarter', 'year', 'all'][bit_count(grouping(year, quarter, month)) + 1] AS time_level,
           year, quarter, month, grouping(grade) = 1 AS all_grades, grade AS grade_code, count(*) AS loans,
           count(DISTINCT borrower_id) AS borrowers, {total("funded_amount")} AS funded,
           sum(int_rate * funded_amount)::DOUBLE / nullif(sum(funded_amount) FILTER (int_rate IS NOT NULL), 0)
               AS weighted_rate
    FROM (
        SELECT *, {try_parse_date("decision_date")} AS d, year(d)::INT AS year, quarter(d)::INT AS quarter,
               month(d)::INT AS month, {canonical_code("grade", "o")} AS grade
        FROM {_ORIGINATED} o WHERE decision_date IS NOT NULL
    ) GROUP BY ROLLUP (year, quarter, month), ROLLUP (grade) HAVING count(*) > 0
"""

STAR_GEO_ROLLUP = f"""
    SELECT *, rank() OVER (PARTITION BY level, if(level = 'zip3', state_code, NULL) ORDER BY funded DESC)::INT
               AS funded_rank
    FROM (
        SELECT ['zip3', 'state', 'all'][bit_count(grouping(state, zip3)) + 1] AS level, state AS state_code, zip3,
               count(*) AS loans, {total("funded_amount")} AS funded, {sum_money("balance")} AS outstanding,
               {_DELINQUENCY_RATE_SQL} AS delinquency_rate
        FROM (
            SELECT *, {canonical_code("state", "o")} AS state, {canonical_code("zip3", "o")} AS zip3,
                   if({bad("last_pymnt_d", "next_pymnt_d")}, NULL, out_prncp) AS balance
            FROM {_ORIGINATED} o
        ) GROUP BY ROLLUP (state, zip3) HAVING count(*) > 0
    )
"""

TOTALS_BY_YEAR_AND_PURPOSE = f"""
    SELECT application_date_id // 10000 AS year, purpose_code, count(*) AS loans, {total("funded_amount")} AS funded,
           {sum_money("total_pymnt")} AS paid,
           count(DISTINCT [state_code, zip3]) FILTER (state_code || zip3 IS NOT NULL) AS locations
    FROM ({FACT_ORIGINATIONS}) JOIN ({FACT_PERFORMANCE}) USING (loan_id) GROUP BY 1, 2
"""
