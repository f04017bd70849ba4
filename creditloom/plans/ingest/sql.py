"""DuckDB reference queries for the ingest jobs. These queries split dumps into statements line by line."""

from pyspark.sql.types import DecimalType, StringType

from creditloom.plans.sql import (
    count_where,
    fold_case_and_accents,
    parse_term_months,
    try_parse_date,
    union_all_sql,
    select_table_stats,
    total,
)
from creditloom.plans.warehouse.sql import TOTALS_BY_YEAR_AND_PURPOSE
from creditloom.sources.normalized import NORMALIZED_TABLES
from creditloom.sources.schema import (
    LOOKUPS,
    PAYMENT_STATUS_SNAPSHOT,
    SOURCE_TABLES,
    Field,
    Table,
)

_NAMES = list(SOURCE_TABLES)
_VALUE_PATTERN = (
    r"(?:NULL|[-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?|''(?:[^''\\\n]|\\.|'''')*'')"
)
_TUPLE_PATTERN = rf"\(\s*{_VALUE_PATTERN}\s*(?:,\s*{_VALUE_PATTERN}\s*)*\)"
_INSERT_PREFIX_PATTERN = r"(?i:INSERT INTO)\s*`[^`\n]+`\s*(?i:VALUES)"

STATEMENTS = rf"""(
    WITH lines AS (
        SELECT file_name, batch_id, source_table, generate_subscripts(parts, 1) AS line_no,
               trim(unnest(parts), ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS line
        FROM (SELECT *, string_split(sql_text, chr(10)) AS parts FROM dump_file WHERE source_table IN {_NAMES})
    ), numbered AS (
        SELECT *, sum((line ILIKE 'INSERT INTO%')::INT) OVER (PARTITION BY file_name ORDER BY line_no) AS statement_no
        FROM lines
    ), inside AS (
        SELECT * FROM numbered WHERE statement_no > 0
        QUALIFY line_no <= min(if(line LIKE '%;', line_no, 1e18)) OVER (PARTITION BY file_name, statement_no)
    )
    SELECT file_name, batch_id, source_table, statement_no, string_agg(line, chr(10) ORDER BY line_no) AS text,
           regexp_full_match(text, '{_INSERT_PREFIX_PATTERN}\s*(?:{_TUPLE_PATTERN}\s*(?:,\s*{_TUPLE_PATTERN}\s*)*)?;') AS is_well_formed
    FROM inside GROUP BY 1, 2, 3, 4
)"""

_UNQUOTED = r"""
    CASE WHEN v = 'NULL' THEN NULL WHEN v NOT LIKE '''%' THEN v ELSE coalesce(array_to_string([
        CASE c WHEN '\n' THEN chr(10) WHEN '\r' THEN chr(13) WHEN '\t' THEN chr(9) WHEN '\0' THEN chr(0)
            ELSE if(c[1] IN ('\', ''''), c[2:], c) END
        FOR c IN regexp_extract_all(v[2:-2], '\\.|''''|[^\\'']+')], ''), '') END
"""

TUPLES = f"""(
    SELECT file_name, batch_id, source_table,
           row_number() OVER (PARTITION BY file_name ORDER BY statement_no, place) AS tuple_no,
           [{_UNQUOTED} FOR v IN regexp_extract_all(tuple, '{_VALUE_PATTERN}')] AS fields
    FROM (
        SELECT * EXCLUDE (found), unnest(found) AS tuple, generate_subscripts(found, 1) AS place
        FROM (
            SELECT * EXCLUDE (text), regexp_extract_all(regexp_replace(text, '^{_INSERT_PREFIX_PATTERN}', ''), '{_TUPLE_PATTERN}') AS found
            FROM {STATEMENTS} WHERE is_well_formed
        )
    )
)"""


def try_cast_field(index: int, field: Field) -> str:
    """Return SQL that casts the tuple value at ``index`` to the field's type, or to null if it is invalid."""
    value = f"fields[{index + 1}]"
    if isinstance(field.type, StringType):
        return f"if(length({value}) <= {field.max_length}, {value}, NULL)"
    fraction_pattern = (
        rf"(\.[0-9]{{1,{field.type.scale}}})?"
        if isinstance(field.type, DecimalType)
        else ""
    )
    cast_expr = f"try_cast({value} AS {field.type.simpleString()})"
    return f"if(regexp_full_match({value}, '-?[0-9]+{fraction_pattern}'), {cast_expr}, NULL)"


def _is_valid_tuple(fields: tuple[Field, ...]) -> str:
    return " AND ".join(
        f"({try_cast_field(index, field)} IS NOT NULL OR {not field.required} AND fields[{index + 1}] IS NULL)"
        for index, field in enumerate(fields)
    )


def _case_by_table(build_expr) -> str:
    cases = " ".join(
        f"WHEN '{name}' THEN {build_expr(table.fields)}"
        for name, table in SOURCE_TABLES.items()
    )
    return f"CASE source_table {cases} END"


CHECKED_TUPLES = f"""(
    SELECT *, len(fields) = {_case_by_table(len)} AS is_complete, is_complete AND {_case_by_table(_is_valid_tuple)} AS is_sound,
           {_case_by_table(lambda fields: try_cast_field(0, fields[0]))} AS key_value
    FROM {TUPLES}
)"""


def with_dump_tables(query: str, predicate: str) -> str:
    """Wrap ``query`` with one CTE per source table, keeping the first tuple per key that matches ``predicate``."""
    table_ctes = ", ".join(f"""{name} AS MATERIALIZED (
            SELECT {", ".join(f"{try_cast_field(i, field)} AS {field.name}" for i, field in enumerate(table.fields))}
            FROM chosen WHERE source_table = '{name}'
        )""" for name, table in SOURCE_TABLES.items())
    return f"""
        WITH chosen AS MATERIALIZED (
            SELECT * FROM {CHECKED_TUPLES} WHERE {predicate}
            QUALIFY row_number() OVER (PARTITION BY source_table, key_value ORDER BY file_name, tuple_no) = 1
        ), {table_ctes} SELECT * FROM ({query})
    """


DUMP_TUPLES = f"SELECT file_name, source_table, tuple_no, fields FROM {TUPLES}"

_PAYMENT_VALUES = {
    field.name: (
        try_parse_date(try_cast_field(index, field))
        if field.is_date
        else try_cast_field(index, field)
    )
    for index, field in enumerate(PAYMENT_STATUS_SNAPSHOT.fields)
}

DUMP_COERCED_PAYMENTS = f"""
    SELECT file_name, tuple_no, {", ".join(f"{value} AS {name}" for name, value in _PAYMENT_VALUES.items())},
           (list_count(fields) - {" - ".join(f"({name} IS NOT NULL)::INT" for name in _PAYMENT_VALUES)})::INT AS coerced
    FROM {TUPLES} WHERE source_table = 'payment_status_snapshot' AND len(fields) = 14
"""

SOURCE_LOAD_ORDERED = f"""
    WITH contents AS (
        SELECT batch_id, source_table, count(*) AS tuples,
               NOT bool_and(is_sound) OR count(DISTINCT key_value) < count(*) AS has_bad_tuple
        FROM {CHECKED_TUPLES} GROUP BY ALL
    ), tables AS (
        SELECT batch_id, source_table, list_position({_NAMES}, source_table) AS position, tuples,
               CASE WHEN (batch_id, source_table) NOT IN (SELECT (batch_id, source_table) FROM dump_file) THEN 'missing'
                    WHEN has_bad_tuple OR (batch_id, source_table) IN (
                        SELECT (batch_id, source_table) FROM {STATEMENTS} WHERE NOT is_well_formed) THEN 'failed'
               END AS problem
        FROM (
            SELECT DISTINCT batch_id, unnest({_NAMES}) AS source_table
            FROM dump_file f WHERE f.source_table IN {_NAMES}
        )
        LEFT JOIN contents USING (batch_id, source_table)
    )
    SELECT batch_id, source_table, position, status, if(status = 'loaded', coalesce(tuples, 0), 0) AS rows_loaded
    FROM (
        SELECT *, if(count(problem) OVER earlier > 0, 'skipped', coalesce(problem, 'loaded')) AS status FROM tables
        WINDOW earlier AS (PARTITION BY batch_id ORDER BY position ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
    )
"""

_LOAD_EVENTS = union_all_sql(
    [
        "SELECT source_table, 'file' AS kind, 0 AS nulls FROM dump_file",
        f"SELECT source_table, 'broken', 0 FROM {STATEMENTS} WHERE NOT is_well_formed",
        f"""
        SELECT source_table,
               CASE WHEN NOT is_sound THEN 'rejected'
                    WHEN row_number() OVER same_key = 1 THEN 'loaded' ELSE 'duplicate' END,
               len(fields) - list_count(fields)
        FROM {CHECKED_TUPLES}
        WINDOW same_key AS (PARTITION BY source_table, key_value, is_sound ORDER BY file_name, tuple_no)
        """,
    ]
)

SOURCE_LOAD_QUARANTINE = f"""
    SELECT source_table, {count_where("kind = 'file'")} AS files, {count_where("kind = 'broken'")} AS broken_statements,
           {count_where("kind NOT IN ('file', 'broken')")} AS tuples, {count_where("kind = 'rejected'")} AS rejected,
           {count_where("kind = 'duplicate'")} AS duplicates, {count_where("kind = 'loaded'")} AS loaded,
           {total("if(kind = 'loaded', nulls, 0)")} AS null_values
    FROM (SELECT unnest({_NAMES}) AS source_table) LEFT JOIN ({_LOAD_EVENTS}) USING (source_table)
    GROUP BY source_table
"""

DUMPS_TO_WAREHOUSE = with_dump_tables(TOTALS_BY_YEAR_AND_PURPOSE, "is_sound")

_EXTRA_LOOKUP_COLUMNS = {
    "emp_length": "emp_years",
    "sub_grade": "grade_id",
    "term": parse_term_months("code"),
}
_FINANCIAL_COLUMNS = "annual_inc, annual_inc_joint, dti, dti_joint"
_NORMALIZED_ROWS = {
    **{name: f"FROM {name}" for name in SOURCE_TABLES if name != "applicant_snapshot"},
    **{
        f"dim_{lookup}": f"SELECT {_EXTRA_LOOKUP_COLUMNS.get(lookup, 'code')} FROM lookup_code WHERE lookup_name = '{lookup}'"
        for lookup in LOOKUPS
    },
    "dim_initial_list_status": "SELECT 1 WHERE false",
    "dim_emp_title": f"SELECT DISTINCT {fold_case_and_accents('emp_title')} FROM employment WHERE emp_title IS NOT NULL",
    "borrower": "SELECT DISTINCT borrower_id, NULL AS external_key FROM application",
    "listing": "SELECT DISTINCT listing_id, NULL AS status, NULL AS url FROM application WHERE listing_id IS NOT NULL",
    "applicant_financials_snapshot": f"SELECT {_FINANCIAL_COLUMNS} FROM applicant_snapshot",
    "credit_history_snapshot": f"SELECT * EXCLUDE ({_FINANCIAL_COLUMNS}) FROM applicant_snapshot",
}

SOURCE_NORMALIZE = union_all_sql(
    select_table_stats(name, query) for name, query in _NORMALIZED_ROWS.items()
)


def _to_sql_literal(field: Field) -> str:
    if field.max_length is None:
        return f"coalesce({field.name}::VARCHAR, 'NULL')"
    quotes_escaped = rf"""regexp_replace({field.name}, '[\\''"]', '\\\0', 'g')"""
    escaped = rf"replace(replace(replace({quotes_escaped}, chr(10), '\n'), chr(13), '\r'), chr(0), '\0')"
    return f"coalesce(chr(39) || {escaped} || chr(39), 'NULL')"


SOURCE_DUMP_EXPORT = union_all_sql(f"""
    SELECT '{name}' AS source_table, {table.key} AS key_value,
           '(' || concat_ws(',', {", ".join(map(_to_sql_literal, table.fields))}) || ')' AS tuple_text
    FROM {name}
    """ for name, table in SOURCE_TABLES.items())


def _select_restored_table(table: Table) -> str:
    columns = ", ".join(
        f"{try_cast_field(index, field)} AS {field.name}"
        for index, field in enumerate(table.fields)
    )
    return f"(SELECT {columns} FROM restored WHERE source_table = '{table.name}')"


# Join order matters: a table with a foreign key must precede the table it references.
_LOAN_RELATED_TABLES = [
    "application",
    *(
        name
        for name in reversed(NORMALIZED_TABLES)
        if name not in ("application", "loan")
    ),
]
_LOAN_RELATED_JOINS = "\n".join(
    f"LEFT JOIN {_select_restored_table(table)} AS {table.name} USING ({table.key})"
    for table in map(
        NORMALIZED_TABLES.get, sorted(_LOAN_RELATED_TABLES, key="dim_sub_grade".__eq__)
    )
)


def _select_label(lookup: str) -> str:
    matching_entries = (
        f"lookup_code k WHERE k.lookup_name = '{lookup}' AND k.code = {lookup}_code"
    )
    return f"(SELECT first(k.display_name ORDER BY k.code_id) FROM {matching_entries}) AS {lookup}_name"


# Loans restored from the normalized database's dumps. Assumes the dumps are valid.
RESTORED_LOANS = f"""
    WITH dump_file AS (
        SELECT {{'file': file_id, 'of': source_table}} AS file_name, 0 AS batch_id, 'loan' AS source_table, sql_text
        FROM normalized_dump
    ), restored AS MATERIALIZED (SELECT file_name.of AS source_table, fields FROM {TUPLES})
    SELECT loan_id, application_id, application_date, decision_date, external_borrower_key, url,
           initial_list_status_code, purpose_code, application_type_code, verification_status_code, policy_code,
           disbursement_method_code, loan_status_code, grade_code, sub_grade_code, term_months, emp_title,
           original_text, years, home_ownership_code, {_select_label("home_ownership")}, state_code, {_select_label("state")}, zip3,
           annual_inc, dti, open_acc, revol_util, funded_amount, int_rate, total_pymnt, settlement_status_code,
           settlement_amount, hardship_type_code, hardship_status_code, hardship_loan_status_code, hardship_amount
    FROM {_select_restored_table(NORMALIZED_TABLES["loan"])} AS loan
    {_LOAN_RELATED_JOINS}
"""
