"""Features for the supervised models, limited to data available at decision time to avoid leakage."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from creditloom.functions.dates import real_date
from creditloom.sources.schema import code_column

TRAIN, TEST, SCORE = "train", "test", "score"
TEST_START_DATE = "2017-01-01"

_BUREAU_COUNTS = (
    "inq_last_6mths",
    "delinq_2yrs",
    "mths_since_last_delinq",
    "mths_since_recent_inq",
    "pub_rec",
    "total_acc",
    "open_acc",
)


@dataclass(frozen=True)
class Features:
    """A model's numeric features by name, and the lookups whose codes are its categorical features."""

    measures: Mapping[str, Column]
    lookups: Sequence[str]

    @property
    def number_columns(self) -> list[str]:
        return [f"x_{name}" for name in self.measures]

    @property
    def code_columns(self) -> list[str]:
        return [code_column(lookup) for lookup in self.lookups]

    def columns(self) -> list[Column | str]:
        """Return the columns to select from joined loans: ``number_columns`` cast to double, and ``code_columns``."""
        numeric_features = zip(self.number_columns, self.measures.values(), strict=True)
        return [
            *(value.cast("double").alias(name) for name, value in numeric_features),
            *self.code_columns,
        ]


def time_split(test_start_date: str) -> Column:
    """Assign an out-of-time train/test split by decision date to mirror production use; null if the date is missing."""
    decision_date = real_date("decision_date")
    return F.when(decision_date < F.lit(test_start_date).cast("date"), TRAIN).when(
        decision_date.isNotNull(), TEST
    )


def build_applicant_features() -> dict[str, Column]:
    """Build amount, income and credit history features. Sentinel values such as an income of -1 become null."""
    income = F.when(F.col("annual_inc") > 0, F.col("annual_inc").cast("double"))
    return {
        "log_amount": F.log("requested_amount"),
        "log_income": F.log(income),
        "amount_to_income": F.col("requested_amount") / income,
        "dti": F.when(F.col("dti").between(0, 100), F.col("dti")),
        "revol_util": F.col("revol_util"),
        "log_revol_bal": F.log1p("revol_bal"),
        **{name: F.col(name) for name in _BUREAU_COUNTS},
    }
