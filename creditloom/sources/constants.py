"""Literal tables defined in code, such as parameters or rows that a report must always include."""

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType


def literal_array(rows: Iterable[Sequence], schema: StructType | str) -> Column:
    """Encode a small number of rows as a literal array of structs."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    rows_json = json.dumps([dict(zip(schema.names, row, strict=True)) for row in rows])
    return F.from_json(F.lit(rows_json), ArrayType(schema))


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from a plan literal. Unlike ``createDataFrame``, this starts no Python workers."""
    return spark.range(0, 1, numPartitions=1).select(
        F.inline(literal_array(rows, schema))
    )


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame. ``limit(0)`` lets the optimizer eliminate joins and unions with it."""
    return create_literal_df(spark, [], schema).limit(0)
