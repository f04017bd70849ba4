"""The fully normalized layout of a loan database: 31 tables, with one table per lookup.

Jobs use the compact layout in ``schema``, which differs in three ways: all lookups share one catalog,
an applicant's financials and credit history share one row, and ``employment`` stores the job title inline.
``plans.ingest.layouts`` converts in both directions.
"""

from pyspark.sql.types import ByteType, IntegerType

from creditloom.sources.schema import (
    APPLICANT_SNAPSHOT,
    APPLICATION,
    APPLICATION_ADDRESS,
    EMPLOYMENT,
    LOAN,
    SOURCE_TABLES,
    Field,
    Layout,
    Table,
    code_column,
    id_column,
    id_field,
    build_layout,
    text_field,
)

# Declared maximum length of each lookup's code. The term lookup is numeric, so it has none.
_CODE_LENGTHS = {
    "application_type": 16,
    "disbursement_method": 16,
    "emp_length": 32,
    "grade": 1,
    "hardship_loan_status": 64,
    "hardship_status": 64,
    "hardship_type": 64,
    "home_ownership": 16,
    "initial_list_status": 8,
    "loan_status": 64,
    "policy_code": 16,
    "purpose": 64,
    "settlement_status": 64,
    "state": 16,
    "sub_grade": 2,
    "term": None,
    "verification_status": 32,
    "zip3": 3,
}
_FINANCIAL_COLUMNS = ("annual_inc", "annual_inc_joint", "dti", "dti_joint")


def stored_code_column(lookup: str) -> str:
    """Return the name of the code column in a lookup's dimension table."""
    return {"emp_length": "original_text", "term": "term_months"}.get(
        lookup, code_column(lookup)
    )


def _build_lookup_table(lookup: str) -> Table:
    key_field = id_field(id_column(lookup), required=True)
    code_field = text_field(
        stored_code_column(lookup), _CODE_LENGTHS[lookup], required=True
    )
    field_overrides = {
        "emp_length": (key_field, Field("years", ByteType()), code_field),
        "sub_grade": (key_field, code_field, id_field("grade_id", required=True)),
        "term": (key_field, Field(code_field.name, IntegerType(), required=True)),
    }
    return Table(f"dim_{lookup}", field_overrides.get(lookup, (key_field, code_field)))


def _build_snapshot_table(name: str, *, financial: bool) -> Table:
    key_field, *measures = APPLICANT_SNAPSHOT.fields
    selected_fields = [
        field for field in measures if (field.name in _FINANCIAL_COLUMNS) == financial
    ]
    return Table(name, (key_field, *selected_fields), parent=APPLICATION.name)


LOOKUP_TABLES = {lookup: _build_lookup_table(lookup) for lookup in _CODE_LENGTHS}

BORROWER = Table(
    "borrower",
    (id_field("borrower_id", required=True), text_field("external_borrower_key", 64)),
)

LISTING = Table(
    "listing",
    (
        id_field("listing_id", required=True),
        id_field("initial_list_status_id"),
        text_field("url", 512),
    ),
)

EMP_TITLES = Table(
    "dim_emp_title",
    (
        id_field("emp_title_id", required=True),
        text_field("emp_title", 512, required=True),
    ),
)

EMPLOYMENT_WITH_TITLE_ID = Table(
    EMPLOYMENT.name,
    tuple(
        id_field("emp_title_id") if field.name == "emp_title" else field
        for field in EMPLOYMENT.fields
    ),
    parent=APPLICATION.name,
)

FINANCIALS = _build_snapshot_table("applicant_financials_snapshot", financial=True)
CREDIT_HISTORY = _build_snapshot_table("credit_history_snapshot", financial=False)

NORMALIZED_TABLES: Layout = build_layout(
    BORROWER,
    *sorted(
        [*LOOKUP_TABLES.values(), EMP_TITLES],
        key=lambda table: (table.name == "dim_sub_grade", table.name),
    ),
    LISTING,
    APPLICATION,
    LOAN,
    FINANCIALS,
    APPLICATION_ADDRESS,
    CREDIT_HISTORY,
    EMPLOYMENT_WITH_TITLE_ID,
    *(table for table in SOURCE_TABLES.values() if table.parent == LOAN.name),
)
