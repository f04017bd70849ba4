"""The analytic frame: a denormalized table with one labelled row per loan, used by all dashboard questions."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditloom.functions.credit import income_bracket
from creditloom.functions.dates import real_date
from creditloom.functions.numbers import ratio
from creditloom.sources.book import LoanBook, has_row
from creditloom.sources.schema import (
    SOURCE_TABLES,
    code_column,
    id_column,
    find_table_by_column,
)

NO_DATA_LABEL = "Sin dato"


@dataclass(frozen=True)
class _LabelLookup:
    """The catalog column that labels a lookup id, and the default label for a null or unmatched id."""

    lookup: str
    shows: str
    default: str

    @property
    def table(self) -> str:
        return find_table_by_column(id_column(self.lookup)).name

    @property
    def listed_as(self) -> str:
        return (
            code_column(self.lookup)
            if self.shows == "code"
            else f"{self.lookup}_{self.shows}"
        )

    def text(self) -> Column:
        """Return the label column. Loans with no row in the source table get null rather than the default."""
        label = F.coalesce(self.listed_as, F.lit(self.default))
        return label if self.table == "loan" else F.when(has_row(self.table), label)


# Label columns and the defaults displayed on the dashboard.
_LABEL_LOOKUPS = {
    "loan_status": _LabelLookup("loan_status", "code", "Unspecified"),
    "grade_code": _LabelLookup("grade", "code", "NA"),
    "purpose": _LabelLookup("purpose", "code", "other"),
    "emp_length_label": _LabelLookup("emp_length", "code", NO_DATA_LABEL),
    "home_ownership": _LabelLookup("home_ownership", "display_name", "Sin información"),
    "state_code": _LabelLookup("state", "code", "NA"),
    "state_name": _LabelLookup("state", "display_name", NO_DATA_LABEL),
}

# Maps each derived column to its source columns and the function that computes it.
_DERIVED_COLUMNS: dict[str, tuple[tuple[str, ...], Callable[..., Column]]] = {
    "application_date": (("application_date",), real_date),
    "year": (("application_date",), lambda date_str: F.year(real_date(date_str))),
    "income_bracket": (
        ("annual_inc",),
        lambda income: F.coalesce(income_bracket(income), F.lit(NO_DATA_LABEL)),
    ),
    "performance_score": (("total_pymnt", "funded_amount"), ratio),
    "residual_balance_ratio": (("out_prncp", "funded_amount"), ratio),
}

FRAME_COLUMNS = (
    "loan_id",
    "application_id",
    *_LABEL_LOOKUPS,
    *"""
    application_date year requested_amount funded_amount funded_amount_inv installment int_rate
    annual_inc dti inq_last_6mths delinq_2yrs mths_since_recent_inq total_acc open_acc revol_bal revol_util
    last_pymnt_d total_pymnt total_rec_prncp recoveries out_prncp
    income_bracket performance_score residual_balance_ratio
    """.split(),
)


def build_loan_frame(
    book: LoanBook, columns: Sequence[str] = FRAME_COLUMNS
) -> DataFrame:
    """Build the analytic frame with the requested columns, joining only the tables they require."""
    labels = {name: label for name, label in _LABEL_LOOKUPS.items() if name in columns}
    value_columns = [
        name for name in columns if name not in labels and name != "loan_id"
    ]
    source_columns = [
        source
        for name in value_columns
        for source in (
            _DERIVED_COLUMNS[name][0] if name in _DERIVED_COLUMNS else [name]
        )
    ]
    required_tables = {
        find_table_by_column(source).name for source in source_columns
    } | {label.table for label in labels.values()}
    code_lookups = [label.lookup for label in labels.values() if label.shows == "code"]

    loans = book.loans_with(
        *(name for name in SOURCE_TABLES if name in required_tables - {"loan"}),
        codes=code_lookups,
    )
    for label in labels.values():
        if label.shows != "code":
            loans = book.catalog.attach(
                loans, label.lookup, **{label.listed_as: F.col(label.shows)}
            )
    column_exprs = {name: label.text() for name, label in labels.items()}
    column_exprs |= {
        name: _derive_column(name) for name in _DERIVED_COLUMNS if name in columns
    }
    return loans.select(
        *(
            column_exprs[name].alias(name) if name in column_exprs else name
            for name in columns
        )
    )


def _derive_column(name: str) -> Column:
    source_columns, derive = _DERIVED_COLUMNS[name]
    return derive(*(F.col(source) for source in source_columns))
