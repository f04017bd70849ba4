"""Star schema definition. Joins, dimensions and checks are all derived from a fact table's column list."""

from dataclasses import dataclass, replace

from pyspark.sql.types import (
    ByteType,
    DataType,
    DateType,
    IntegerType,
    ShortType,
    StringType,
    StructField,
    StructType,
)

from creditloom.sources.schema import (
    LOOKUPS,
    SOURCE_TABLES,
    id_column,
    find_table_by_column,
)

# Shared table name used to load, validate and report on all code dimensions together.
CODES_TABLE = "dim_codes"
CALENDAR_TABLE = "dim_date"
LOCATION_TABLE = "dim_location"
LOCATION_KEY = "location_key"
LOCATION_LOOKUPS = ("state", "zip3")
CODE_LOOKUPS = tuple(lookup for lookup in LOOKUPS if lookup not in LOCATION_LOOKUPS)
FLAT_LOOKUPS = tuple(lookup for lookup in CODE_LOOKUPS if lookup != "sub_grade")

# Maps each date key in the fact tables to its source column.
DATE_SOURCES = {
    "application_date_id": "application_date",
    "decision_date_id": "decision_date",
    "last_payment_date_id": "last_pymnt_d",
    "next_payment_date_id": "next_pymnt_d",
    "settlement_date_id": "settlement_date",
    "hardship_start_date_id": "hardship_start_date",
    "hardship_end_date_id": "hardship_end_date",
    "payment_plan_start_date_id": "payment_plan_start_date",
}

# Date columns, by source table, that must pass validation before a row is loaded into a fact table.
VALIDATED_DATE_COLUMNS = {
    table.name: dates
    for table in SOURCE_TABLES.values()
    if (dates := [column for column in table.dates if column in DATE_SOURCES.values()])
}


def _build_schema(**columns: type[DataType]) -> StructType:
    return StructType(
        [StructField(name, data_type()) for name, data_type in columns.items()]
    )


# All code dimensions share this schema so that a single job can read or extend them all.
MEMBER_SCHEMA = _build_schema(
    lookup_name=StringType,
    surrogate_key=IntegerType,
    code=StringType,
    folded_code=StringType,
    emp_years=ByteType,
    grade_key=IntegerType,
    added_in=IntegerType,
)
MEMBER_NATURAL_KEY = ("lookup_name", "folded_code")
MEMBER_UNIQUE_KEYS = (("lookup_name", "surrogate_key"), MEMBER_NATURAL_KEY)

LOCATION_SCHEMA = _build_schema(
    location_key=IntegerType,
    state_code=StringType,
    zip3=StringType,
    folded_state=StringType,
    folded_zip3=StringType,
)
LOCATION_NATURAL_KEY = ("folded_state", "folded_zip3")
LOCATION_UNIQUE_KEYS = ((LOCATION_KEY,), LOCATION_NATURAL_KEY)

CALENDAR_SCHEMA = _build_schema(
    date_id=IntegerType,
    full_date=DateType,
    year=ShortType,
    quarter=ByteType,
    quarter_name=StringType,
    month=ByteType,
    month_name=StringType,
    day=ByteType,
    day_of_week=ByteType,
    day_name=StringType,
    week_of_year=ByteType,
)
CALENDAR_UNIQUE_KEYS = (("date_id",),)


def _dimension_name(lookup: str) -> str:
    return "employment_length" if lookup == "emp_length" else lookup


def dimension_table(lookup: str) -> str:
    return f"dim_{_dimension_name(lookup)}"


def key_column(lookup: str) -> str:
    return f"{_dimension_name(lookup)}_key"


LOOKUP_BY_KEY_COLUMN = {key_column(lookup): lookup for lookup in CODE_LOOKUPS}
DIMENSION_TABLES = (
    CALENDAR_TABLE,
    *(dimension_table(lookup) for lookup in CODE_LOOKUPS),
    LOCATION_TABLE,
)


@dataclass(frozen=True)
class Fact:
    """A fact table with one row per loan. Load reports sum ``control_column`` as a control total."""

    name: str
    columns: tuple[str, ...]
    control_column: str
    needs_application: bool

    def only(self, *columns: str) -> "Fact":
        """Return a copy limited to ``loan_id`` and ``columns``, for a single-report data mart or a partial upsert."""
        return replace(
            self,
            columns=tuple(
                name for name in self.columns if name == "loan_id" or name in columns
            ),
        )

    @property
    def lookups(self) -> list[str]:
        return [
            LOOKUP_BY_KEY_COLUMN[column]
            for column in self.columns
            if column in LOOKUP_BY_KEY_COLUMN
        ]

    @property
    def has_location(self) -> bool:
        return LOCATION_KEY in self.columns

    @property
    def source_dates(self) -> list[str]:
        return [
            DATE_SOURCES[column] for column in self.columns if column in DATE_SOURCES
        ]

    @property
    def required_columns(self) -> list[str]:
        return [
            column
            for column in self.columns
            if column in ("loan_id", "application_id", "application_date_id")
        ]

    @property
    def foreign_keys(self) -> dict[str, str]:
        """Mapping from each foreign key column to the dimension table it references."""
        dimension_by_key = {
            key: dimension_table(lookup) for key, lookup in LOOKUP_BY_KEY_COLUMN.items()
        }
        dimension_by_key |= dict.fromkeys(DATE_SOURCES, CALENDAR_TABLE) | {
            LOCATION_KEY: LOCATION_TABLE
        }
        return {
            column: dimension_by_key[column]
            for column in self.columns
            if column in dimension_by_key
        }

    @property
    def side_tables(self) -> list[str]:
        """The source tables that must be joined to ``loan``."""
        source_columns = {
            key: id_column(lookup) for key, lookup in LOOKUP_BY_KEY_COLUMN.items()
        }
        source_columns |= DATE_SOURCES | {LOCATION_KEY: id_column("state")}
        required_tables = {
            find_table_by_column(source_columns.get(column, column)).name
            for column in self.columns
            if column != "loan_id"
        }
        if self.needs_application:
            required_tables.add("application")
        return [name for name in SOURCE_TABLES if name in required_tables - {"loan"}]


# Fact table definitions, with columns listed in storage order.
ORIGINATIONS = Fact(
    "fact_originations",
    tuple("""
        loan_id application_id application_date_id decision_date_id
        purpose_key application_type_key verification_status_key policy_code_key disbursement_method_key
        grade_key sub_grade_key term_key home_ownership_key employment_length_key location_key
        requested_amount funded_amount funded_amount_inv installment int_rate
        annual_inc annual_inc_joint dti dti_joint inq_last_6mths delinq_2yrs mths_since_last_delinq
        mths_since_recent_inq pub_rec total_acc open_acc revol_bal revol_util
        """.split()),
    control_column="funded_amount",
    needs_application=True,
)

PERFORMANCE = Fact(
    "fact_performance_snapshot",
    tuple("""
        loan_id loan_status_key
        last_payment_date_id next_payment_date_id last_pymnt_amnt total_pymnt total_pymnt_inv total_rec_prncp
        total_rec_int total_rec_late_fee recoveries collection_recovery_fee out_prncp out_prncp_inv pymnt_plan
        settlement_status_key debt_settlement_flag settlement_amount settlement_percentage settlement_date_id
        hardship_type_key hardship_status_key hardship_loan_status_key hardship_amount hardship_start_date_id
        hardship_end_date_id payment_plan_start_date_id deferral_term hardship_length hardship_dpd
        """.split()),
    control_column="total_pymnt",
    needs_application=False,
)

FACTS = (ORIGINATIONS, PERFORMANCE)
