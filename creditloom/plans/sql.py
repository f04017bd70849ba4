"""Shared SQL fragments for the DuckDB reference queries that tests compare job output against.

The queries read views named after the source tables. They implement the definitions as directly as
possible, are not optimized for scale, and share no logic with the Spark jobs.
"""

from creditloom.sources.schema import LOOKUPS, UPDATED_TABLES

RISKY_STATUSES_SQL = "('In Grace Period', 'Late (16-30 days)', 'Late (31-120 days)', 'Default', 'Charged Off')"
LOSS_STATUSES_SQL = "('Default', 'Charged Off')"


def try_parse_date(column: str) -> str:
    matches_format = f"regexp_full_match({column}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')"
    return f"(CASE WHEN {matches_format} AND {column} > '0001-01-01' THEN try_cast({column} AS DATE) END)"


def bad(*columns: str) -> str:
    return (
        "("
        + " OR ".join(
            f"({column} IS NOT NULL AND {try_parse_date(column)} IS NULL)"
            for column in columns
        )
        + ")"
    )


def date_id(column: str) -> str:
    return f"strftime({try_parse_date(column)}, '%Y%m%d')::INT"


def fold_case_and_accents(column: str) -> str:
    return f"lower(strip_accents({column}))"


def utc_day(column: str) -> str:
    return f"make_timestamp(epoch_us({column}))::DATE"


def utc_month(column: str) -> str:
    return f"date_trunc('month', {utc_day(column)})::DATE"


def code(lookup: str, alias: str, column: str = "code") -> str:
    """Build a scalar subquery that selects the catalog's ``column`` for the lookup ID in table ``alias``."""
    condition = f"k.lookup_name = '{lookup}' AND k.code_id = {alias}.{lookup}_id"
    return f"(SELECT k.{column} FROM lookup_code k WHERE {condition})"


def canonical_code(lookup: str, alias: str, relation: str = "lookup_code") -> str:
    condition = f"c.lookup_name = '{lookup}' AND {fold_case_and_accents('c.code')} = {fold_case_and_accents(code(lookup, alias))}"
    return f"(SELECT arg_min(c.code, c.code_id) FROM {relation} c WHERE {condition})"


def parse_term_months(term_code: str) -> str:
    return f"try_cast(regexp_extract({term_code}, '^[0-9]{{1,3}}$') AS INT)"


def term_months(alias: str) -> str:
    return parse_term_months(code("term", alias))


def count_where(condition: str) -> str:
    return f"(count(*) FILTER ({condition}))"


def total(value: str) -> str:
    return f"coalesce(sum({value}), 0)::BIGINT"


def sum_money(value: str) -> str:
    return f"coalesce(sum({value}), 0)::DECIMAL(38, 2)"


def divide_half_even(numerator: str, denominator: str, scale: int) -> str:
    """Build SQL that divides amounts with up to two decimals, rounding half to even in integer arithmetic."""
    dividend = f"abs(({numerator}) * {10 ** (scale + 2)})::HUGEINT"
    divisor = f"nullif(abs(({denominator}) * 100), 0)::HUGEINT"
    round_up = (
        f"(2 * ({dividend} % {divisor}) + {dividend} // {divisor} % 2 > {divisor})::INT"
    )
    return f"(sign({numerator}) * sign({denominator}) * ({dividend} // {divisor} + {round_up}) / {10**scale})::DOUBLE"


def union_all_sql(queries) -> str:
    return "\nUNION ALL\n".join(f"({query})" for query in queries)


def select_table_stats(table_name: str, query: str) -> str:
    return f"""
        SELECT '{table_name}' AS table_name, count(*) AS row_count, {total("nulls")} AS null_values
        FROM (SELECT list_sum([*COLUMNS(*)]) AS nulls FROM (SELECT (COLUMNS(*) IS NULL)::INT FROM ({query})))
    """


CATALOG = f"(SELECT * FROM lookup_code WHERE lookup_name IN {LOOKUPS})"

UPDATES = f"(SELECT u.*, {code('loan_status', 'u')} AS status FROM (SELECT DISTINCT * FROM loan_update) u)"

LATEST_UPDATES = f"""(
    SELECT * FROM {UPDATES}
    QUALIFY row_number() OVER (PARTITION BY loan_id ORDER BY exported_at DESC, update_id DESC) = 1
)"""

# Denormalized loans: each loan joined to its 1:1 tables and commonly used lookup codes.
LOANS = f"""(
    SELECT l.*, t.* EXCLUDE (loan_id), p.* EXCLUDE (loan_id), a.* EXCLUDE (application_id),
           s.* EXCLUDE (application_id), d.* EXCLUDE (application_id), e.* EXCLUDE (application_id),
           a.application_id IS NOT NULL AS has_application, d.application_id IS NOT NULL AS has_address,
           e.application_id IS NOT NULL AS has_employment,
           {code("loan_status", "l")} AS status, {code("grade", "l")} AS grade_code,
           {code("purpose", "a")} AS purpose_code, {code("state", "d")} AS state_code
    FROM loan l
    LEFT JOIN loan_terms t ON t.loan_id = l.loan_id
    LEFT JOIN payment_status_snapshot p ON p.loan_id = l.loan_id
    LEFT JOIN application a ON a.application_id = l.application_id
    LEFT JOIN applicant_snapshot s ON s.application_id = l.application_id
    LEFT JOIN application_address d ON d.application_id = l.application_id
    LEFT JOIN employment e ON e.application_id = l.application_id
)"""


def with_updated_source(query: str) -> str:
    """Wrap the query in CTEs that apply each loan's latest update to the source tables."""
    ctes = ", ".join(f"""{table.name} AS MATERIALIZED (
            SELECT * FROM main.{table.name} ANTI JOIN loan_update USING (loan_id)
            UNION ALL SELECT {", ".join(table.columns)} FROM {LATEST_UPDATES} WHERE NOT is_deleted
        )""" for table in UPDATED_TABLES)
    return f"WITH {ctes} SELECT * FROM ({query})"
