"""DuckDB reference queries for the data-quality jobs."""

from creditloom.plans.ingest.sql import CHECKED_TUPLES, try_cast_field
from creditloom.plans.sql import (
    CATALOG,
    LATEST_UPDATES,
    LOANS,
    LOSS_STATUSES_SQL,
    bad,
    code,
    count_where,
    fold_case_and_accents,
    try_parse_date,
    union_all_sql,
)
from creditloom.sources.schema import SOURCE_TABLES

DQ_PRIMARY_KEYS = f"""
    SELECT source_table, key_value, count(*) AS tuples, count(DISTINCT file_name) AS files,
           count(DISTINCT fields) AS variants, min(file_name) AS first_file
    FROM {CHECKED_TUPLES} WHERE is_complete GROUP BY 1, 2 HAVING count(*) > 1 OR key_value IS NULL
"""

DQ_COLUMN_CONFORMANCE = (
    f"WITH complete AS MATERIALIZED (FROM {CHECKED_TUPLES} WHERE is_complete) "
    + union_all_sql(
        f"""
    SELECT '{name}' AS source_table, '{field.name}' AS column_name, count(*) AS checked,
           count(*) - count(fields[{index + 1}]) AS nulls, if({field.required}, nulls, 0) AS null_violations,
           count(fields[{index + 1}]) - count({try_cast_field(index, field)}) AS misfits,
           max(length(fields[{index + 1}]))::INT AS max_length
    FROM complete c WHERE c.source_table = '{name}'
    """
        for name, table in SOURCE_TABLES.items()
        for index, field in enumerate(table.fields)
    )
)

# One (table name, SQL relation to check, lookup name) entry per lookup foreign key column.
_CODE_REFERENCES = [
    (name, name, lookup)
    for name, table in SOURCE_TABLES.items()
    for lookup in table.lookups
] + [("lookup_code", "(FROM lookup_code WHERE lookup_name = 'sub_grade')", "grade")]


def _build_foreign_key_check(
    table: str, relation: str, column: str, parent_keys: str
) -> str:
    return f"""
        SELECT '{table}' AS child_table, '{column}' AS child_column, count({column}) AS checked,
               count(orphan) AS orphan_rows, count(DISTINCT orphan) AS orphan_values, min(orphan) AS min_orphan
        FROM (SELECT {column}, if({column} IN ({parent_keys}), NULL, {column}) AS orphan FROM {relation})
    """


DQ_FOREIGN_KEYS = union_all_sql(
    [
        _build_foreign_key_check(
            "loan", "loan", "application_id", "SELECT application_id FROM application"
        ),
        *(
            _build_foreign_key_check(
                name, name, table.key, f"SELECT {table.key} FROM {table.parent}"
            )
            for name, table in SOURCE_TABLES.items()
            if table.parent
        ),
        *(
            _build_foreign_key_check(
                table,
                relation,
                f"{lookup}_id",
                f"SELECT code_id FROM lookup_code WHERE lookup_name = '{lookup}'",
            )
            for table, relation, lookup in _CODE_REFERENCES
        ),
    ]
)

DQ_UNIQUE_CODES = f"""
    SELECT scope, min(id) AS first_id, arg_min(text, id) AS spelling, count(*) AS row_count,
           count(DISTINCT text) AS spellings
    FROM (
        SELECT lookup_name AS scope, code_id AS id, code AS text FROM {CATALOG}
        UNION ALL SELECT 'application', application_id, external_application_key FROM application
    ) GROUP BY scope, {fold_case_and_accents("text")} HAVING count(*) > 1
"""

DQ_DATE_GUARDS = union_all_sql(f"""
    SELECT '{name}' AS source_table, '{column}' AS column_name, count(*) AS row_count,
           {count_where(f"{column} IS NULL")} AS null_dates, {count_where(bad(column))} AS bad_dates,
           {count_where(f"{column} = '0000-00-00'")} AS zero_dates, count({try_parse_date(column)}) AS strict_kept,
           {count_where(f"NOT {bad(column)}")} AS lenient_kept,
           min({try_parse_date(column)}) AS min_date, max({try_parse_date(column)}) AS max_date
    FROM {name}
    """ for name, table in SOURCE_TABLES.items() for column in table.dates)

DQ_SOURCE_PROFILE = union_all_sql(f"""
    SELECT '{name}' AS source_table, '{field.name}' AS column_name, count(*) AS row_count,
           {count_where("size IS NULL")} AS nulls,
           {count_where(f"{field.required} AND size IS NULL OR size > {field.max_length or 'NULL'}")} AS violations,
           min(size)::DECIMAL(38, 2) AS least, max(size)::DECIMAL(38, 2) AS greatest
    FROM (SELECT {f"length({field.name})" if field.max_length else field.name} AS size FROM {name})
    """ for name, table in SOURCE_TABLES.items() for field in table.fields)

_VIOLATION_CONDITIONS = {
    "decided_after_application": f"{try_parse_date('decision_date')} < {try_parse_date('application_date')}",
    "paid_after_decision": f"{try_parse_date('last_pymnt_d')} < {try_parse_date('decision_date')}",
    "next_payment_after_last": f"{try_parse_date('next_pymnt_d')} < {try_parse_date('last_pymnt_d')}",
    "settled_after_decision": f"{try_parse_date('settlement_date')} < {try_parse_date('decision_date')}",
    "hardship_ends_after_start": f"{try_parse_date('hardship_end_date')} < {try_parse_date('hardship_start_date')}",
    "sub_grade_within_grade": f"{code('sub_grade', 'o', 'grade_id')} <> o.grade_id",
    "funded_within_request": "funded_amount > requested_amount",
    "investors_within_funded": "funded_amount_inv > funded_amount",
    "principal_within_funded": "total_rec_prncp + out_prncp > funded_amount",
    "last_payment_not_negative": "last_pymnt_amnt < 0",
    "repaid_loan_owes_nothing": "if(status = 'Fully Paid', out_prncp <> 0, NULL)",
    "recovered_only_after_loss": f"if(recoveries > 0, status NOT IN {LOSS_STATUSES_SQL}, NULL)",
}

DQ_BUSINESS_RULES = union_all_sql(f"""
    SELECT '{rule}' AS rule, count(is_broken) AS checked, {count_where("is_broken")} AS violations,
           min(loan_id) FILTER (is_broken) AS first_loan_id
    FROM (
        SELECT loan_id, {condition} AS is_broken
        FROM {LOANS} o LEFT JOIN settlement_case USING (loan_id) LEFT JOIN hardship_case USING (loan_id)
    )
    """ for rule, condition in _VIOLATION_CONDITIONS.items())

CASCADE_DELETE = f"""
    WITH purged_loan_id AS (
        SELECT loan_id AS id FROM loan WHERE loan_id IN (SELECT loan_id FROM {LATEST_UPDATES} WHERE is_deleted)
    ), purged_application_id AS (
        SELECT application_id AS id FROM application JOIN loan USING (application_id)
        GROUP BY 1 HAVING bool_and(loan_id IN (FROM purged_loan_id))
    )
""" + union_all_sql(
    f"""
    SELECT '{name}' AS source_table, count(*) AS rows_before, count(id) AS rows_deleted,
           count(*) - count(id) AS rows_after
    FROM {name} LEFT JOIN purged_{table.key} ON id = {table.key}
    """ for name, table in SOURCE_TABLES.items()
)

_REFERENCED_IDS = union_all_sql(
    f"SELECT '{lookup}' AS lookup, {lookup}_id AS id FROM {relation}"
    for _, relation, lookup in _CODE_REFERENCES
)

RESTRICT_DELETE = f"""
    SELECT lookup_name, code_id, code, count(id) AS referencing_rows, count(id) = 0 AS may_delete
    FROM {CATALOG} LEFT JOIN ({_REFERENCED_IDS}) ON lookup = lookup_name AND id = code_id GROUP BY 1, 2, 3
"""
