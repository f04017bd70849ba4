"""Validation rules that check whether a dump value fits its column without rounding or truncation."""

import json
from dataclasses import asdict, dataclass
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ByteType,
    DecimalType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
)

from creditloom.sources.schema import Field, Layout

_INTEGER_BITS = {ByteType(): 8, ShortType(): 16, IntegerType(): 32, LongType(): 64}
_RULES_TYPE = (
    "map<string, array<struct<name: string, required: boolean, max_length: int, scale: int,"
    " safe_digits: int, low: decimal(38,6), high: decimal(38,6)>>>"
)


@dataclass(frozen=True)
class Rule:
    """Constraints for one column. String columns set ``max_length``; numeric columns set the other limits.

    A number with at most ``safe_digits`` integer digits is always in range.
    """

    name: str
    required: bool
    max_length: int | None = None
    scale: int | None = None
    safe_digits: int | None = None
    low: str | None = None
    high: str | None = None

    @classmethod
    def of(cls, field: Field) -> "Rule":
        if isinstance(field.type, StringType):
            return cls(field.name, field.required, max_length=field.max_length)
        if isinstance(field.type, DecimalType):
            scale = field.type.scale
            high = Decimal(10**field.type.precision - 1).scaleb(-scale)
            low = -high
        else:
            scale = 0
            high = 2 ** (_INTEGER_BITS[field.type] - 1) - 1
            low = -high - 1
        safe_digits = len(str(int(high) + 1)) - 1
        return cls(
            field.name,
            field.required,
            scale=scale,
            safe_digits=safe_digits,
            low=str(low),
            high=str(high),
        )


def get_column_rules(layout: Layout) -> Column:
    """Return the rules for the row's ``source_table``, in column order.

    Rules are encoded as data so that one small expression can validate all tables in a single pass.
    """
    rules = {
        name: [asdict(Rule.of(field)) for field in table.fields]
        for name, table in layout.items()
    }
    return F.try_element_at(
        F.from_json(F.lit(json.dumps(rules)), _RULES_TYPE), "source_table"
    )


def satisfies_rule(value: Column, rule: Column) -> Column:
    """Check whether a string-encoded value satisfies its column's rule. Return null for null input."""
    decimal_point_pos = F.instr(value, ".")
    integer_digits = F.when(decimal_point_pos > 0, decimal_point_pos - 1).otherwise(
        F.length(value)
    )
    in_range = F.coalesce(
        value.try_cast("decimal(38,6)").between(rule["low"], rule["high"]), F.lit(False)
    )
    is_valid_number = (
        value.rlike(r"\A-?[0-9]++(?:\.[0-9]++)?\z")
        & (
            (decimal_point_pos == 0)
            | (F.length(value) - decimal_point_pos <= rule["scale"])
        )
        & ((integer_digits <= rule["safe_digits"]) | in_range)
    )
    is_valid_length = F.length(value) <= rule["max_length"]
    return F.when(
        value.isNotNull(),
        F.when(rule["scale"].isNull(), is_valid_length).otherwise(is_valid_number),
    )
