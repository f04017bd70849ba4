"""Source schemas: nine keyed tables, the code catalog, the update feed and the dump files."""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql.types import (
    BooleanType,
    ByteType,
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

LOOKUPS = (
    "purpose",
    "application_type",
    "verification_status",
    "policy_code",
    "disbursement_method",
    "grade",
    "sub_grade",
    "term",
    "home_ownership",
    "emp_length",
    "loan_status",
    "settlement_status",
    "hardship_type",
    "hardship_status",
    "hardship_loan_status",
    "state",
    "zip3",
)


def id_column(lookup: str) -> str:
    """Return the name of the foreign key column that references a lookup."""
    return f"{lookup}_id"


def code_column(lookup: str) -> str:
    """Return the column name used for a lookup's code in reports."""
    return lookup if lookup in ("policy_code", "zip3") else f"{lookup}_code"


@dataclass(frozen=True)
class Field:
    """A column definition with the constraints declared by the source database."""

    name: str
    type: DataType
    required: bool = False
    max_length: int | None = None
    is_date: bool = False


@dataclass(frozen=True)
class Table:
    """A table whose first column is its primary key. A side table shares that key with its ``parent``."""

    name: str
    fields: tuple[Field, ...]
    parent: str | None = None

    @property
    def key(self) -> str:
        return self.fields[0].name

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def dates(self) -> list[str]:
        """Names of the columns that store dates as strings."""
        return [field.name for field in self.fields if field.is_date]

    @property
    def lookups(self) -> list[str]:
        """Names of the lookups that the table references."""
        return [lookup for lookup in LOOKUPS if id_column(lookup) in self.columns]

    @cached_property
    def schema(self) -> StructType:
        return StructType(
            [StructField(field.name, field.type) for field in self.fields]
        )


# Table definitions by name, in restore order: parent tables precede their dependents.
Layout = Mapping[str, Table]


def build_layout(*tables: Table) -> Layout:
    return {table.name: table for table in tables}


def id_field(name: str, required: bool = False) -> Field:
    return Field(name, LongType(), required)


def text_field(
    name: str, max_length: int | None = None, required: bool = False
) -> Field:
    return Field(name, StringType(), required, max_length)


def date_field(name: str, required: bool = False) -> Field:
    return Field(name, StringType(), required, max_length=10, is_date=True)


def decimal_field(name: str, precision: int, scale: int = 2) -> Field:
    return Field(name, DecimalType(precision, scale))


APPLICATION = Table(
    "application",
    (
        id_field("application_id", required=True),
        id_field("borrower_id", required=True),
        text_field("source_system_code", 1, required=True),
        text_field("external_application_key", 32, required=True),
        date_field("application_date", required=True),
        id_field("verification_status_id"),
        id_field("purpose_id"),
        id_field("application_type_id"),
        id_field("policy_code_id"),
        id_field("disbursement_method_id"),
        id_field("listing_id"),
    ),
)

LOAN = Table(
    "loan",
    (
        id_field("loan_id", required=True),
        id_field("application_id", required=True),
        id_field("decision_id"),
        date_field("decision_date"),
        id_field("loan_status_id"),
        id_field("sub_grade_id"),
        id_field("grade_id"),
        id_field("term_id"),
    ),
)

APPLICANT_SNAPSHOT = Table(
    "applicant_snapshot",
    (
        id_field("application_id", required=True),
        decimal_field("annual_inc", 14),
        decimal_field("annual_inc_joint", 14),
        decimal_field("dti", 6),
        decimal_field("dti_joint", 6),
        date_field("earliest_cr_line"),
        date_field("last_credit_pull_d"),
        Field("inq_last_6mths", ShortType()),
        Field("delinq_2yrs", ShortType()),
        Field("mths_since_last_delinq", ShortType()),
        Field("mths_since_last_record", ShortType()),
        Field("mths_since_recent_inq", ShortType()),
        Field("pub_rec", ShortType()),
        Field("total_acc", ShortType()),
        Field("open_acc", ShortType()),
        Field("revol_bal", IntegerType()),
        decimal_field("revol_util", 6, 1),
    ),
    parent="application",
)

APPLICATION_ADDRESS = Table(
    "application_address",
    (
        id_field("application_id", required=True),
        id_field("state_id"),
        id_field("zip3_id"),
    ),
    parent="application",
)

EMPLOYMENT = Table(
    "employment",
    (
        id_field("application_id", required=True),
        text_field("emp_title", 512),
        id_field("emp_length_id"),
        id_field("home_ownership_id"),
    ),
    parent="application",
)

HARDSHIP_CASE = Table(
    "hardship_case",
    (
        id_field("loan_id", required=True),
        id_field("hardship_type_id"),
        id_field("hardship_status_id"),
        id_field("hardship_loan_status_id"),
        decimal_field("hardship_amount", 14),
        date_field("hardship_start_date"),
        date_field("hardship_end_date"),
        date_field("payment_plan_start_date"),
        Field("deferral_term", ShortType()),
        Field("hardship_length", ShortType()),
        Field("hardship_dpd", ShortType()),
    ),
    parent="loan",
)

LOAN_TERMS = Table(
    "loan_terms",
    (
        id_field("loan_id", required=True),
        Field("requested_amount", IntegerType()),
        Field("funded_amount", IntegerType()),
        Field("funded_amount_inv", IntegerType()),
        decimal_field("installment", 14),
        decimal_field("int_rate", 6),
    ),
    parent="loan",
)

PAYMENT_STATUS_SNAPSHOT = Table(
    "payment_status_snapshot",
    (
        id_field("loan_id", required=True),
        date_field("last_pymnt_d"),
        date_field("next_pymnt_d"),
        decimal_field("last_pymnt_amnt", 14),
        decimal_field("total_pymnt", 16),
        decimal_field("total_pymnt_inv", 16),
        decimal_field("total_rec_prncp", 16),
        decimal_field("total_rec_int", 16),
        decimal_field("total_rec_late_fee", 14),
        decimal_field("recoveries", 14),
        decimal_field("collection_recovery_fee", 14),
        decimal_field("out_prncp", 16),
        decimal_field("out_prncp_inv", 16),
        Field("pymnt_plan", ByteType()),
    ),
    parent="loan",
)

SETTLEMENT_CASE = Table(
    "settlement_case",
    (
        id_field("loan_id", required=True),
        id_field("settlement_status_id"),
        Field("debt_settlement_flag", ByteType()),
        date_field("debt_settlement_flag_date"),
        decimal_field("settlement_amount", 14),
        date_field("settlement_date"),
        decimal_field("settlement_percentage", 6),
        text_field("settlement_term", 64),
    ),
    parent="loan",
)

SOURCE_TABLES = build_layout(
    APPLICATION,
    LOAN,
    APPLICANT_SNAPSHOT,
    APPLICATION_ADDRESS,
    EMPLOYMENT,
    HARDSHIP_CASE,
    LOAN_TERMS,
    PAYMENT_STATUS_SNAPSHOT,
    SETTLEMENT_CASE,
)

LOOKUP_CODE = Table(
    "lookup_code",
    (
        id_field("code_id", required=True),
        text_field("lookup_name", required=True),
        text_field("code", required=True),
        text_field("display_name"),
        id_field("grade_id"),
        Field("emp_years", ByteType()),
        Field("added_in", IntegerType(), required=True),
    ),
)

# Each update carries a full row image of the loan's records in these tables.
UPDATED_TABLES = (LOAN, LOAN_TERMS, PAYMENT_STATUS_SNAPSHOT)
UPDATE_PAYLOAD = tuple(field for table in UPDATED_TABLES for field in table.fields[1:])
UPDATE_ORDER = ("exported_at", "update_id")

LOAN_UPDATE = Table(
    "loan_update",
    (
        id_field("update_id", required=True),
        id_field("loan_id", required=True),
        Field("exported_at", TimestampType(), required=True),
        Field("received_at", TimestampType(), required=True),
        Field("is_deleted", BooleanType(), required=True),
        *UPDATE_PAYLOAD,
    ),
)

DUMP_FILE = Table(
    "dump_file",
    (
        text_field("file_name", required=True),
        id_field("batch_id", required=True),
        text_field("source_table", required=True),
        text_field("sql_text", required=True),
    ),
)

BOOK_TABLES = build_layout(*SOURCE_TABLES.values(), LOOKUP_CODE)
ALL_TABLES = build_layout(*BOOK_TABLES.values(), LOAN_UPDATE, DUMP_FILE)


def find_table_by_column(column: str) -> Table:
    """Return the source table that contains the given non-key column."""
    return next(
        table for table in SOURCE_TABLES.values() if column in table.columns[1:]
    )
