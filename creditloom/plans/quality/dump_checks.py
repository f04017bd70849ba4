"""Pre-load validation of dump tuples against the source schema."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloom.functions.numbers import zero_if_null
from creditloom.operators.skew import join_parents
from creditloom.runtime.scratch import materialize
from creditloom.sources import dumps
from creditloom.sources.column_rules import satisfies_rule, get_column_rules
from creditloom.sources.constants import create_literal_df
from creditloom.sources.schema import SOURCE_TABLES, Layout


def find_primary_key_violations(
    files: DataFrame, layout: Layout = SOURCE_TABLES
) -> DataFrame:
    """Report duplicate primary keys among complete tuples, plus null or invalid keys per table.

    ``variants`` is 1 for exact duplicates and higher for conflicting rows; tuples are compared by their
    SHA-256 digests. Most keys are unique, so keys are counted first, and the more expensive distinct
    counts run only on tuples with duplicate or null keys.
    """
    key_columns = ["source_table", "key_value"]
    digest = F.unhex(F.sha2(F.to_json("raw_fields"), 256)).alias("digest")
    coerced_tuples = dumps.coerced(files, layout).withColumnRenamed("key", "key_value")
    tuples = materialize(
        coerced_tuples.select(*key_columns, "file_name", digest), "tuples"
    )
    duplicate_keys = (
        tuples.groupBy(*key_columns).count().filter(F.col("count") > 1).drop("count")
    )
    duplicate_tuples = join_parents(
        tuples, [duplicate_keys], key_columns, spread_by="file_name", how="inner"
    )
    return (
        duplicate_tuples.unionByName(tuples.filter(F.col("key_value").isNull()))
        .groupBy(*key_columns)
        .agg(
            F.count("*").alias("tuples"),
            F.count_distinct("file_name").alias("files"),
            F.count_distinct("digest").alias("variants"),
            F.min("file_name").alias("first_file"),
        )
    )


def check_column_conformance(
    files: DataFrame, layout: Layout = SOURCE_TABLES
) -> DataFrame:
    """Report nulls, NOT NULL violations, invalid values and the maximum length for each source column."""
    value = F.col("value")
    is_invalid = ~F.col("is_plain") & ~satisfies_rule(value, F.get("rules", "position"))
    column_stats = (
        dumps.parse_complete_tuples(files, layout)
        .withColumn("rules", F.when(~F.col("is_plain"), get_column_rules(layout)))
        .select(
            "source_table",
            "is_plain",
            "rules",
            F.posexplode_outer("fields").alias("position", "value"),
        )
        .groupBy("source_table", "position")
        .agg(
            F.count("*").alias("checked"),
            F.count_if(value.isNull()).alias("nulls"),
            F.count_if(is_invalid).alias("misfits"),
            F.max(F.length(value)).alias("max_length"),
        )
    )
    schema_columns = create_literal_df(
        files.sparkSession,
        [
            (table.name, position, field.name, field.required)
            for table in layout.values()
            for position, field in enumerate(table.fields)
        ],
        "source_table string, position int, column_name string, required boolean",
    )
    return schema_columns.join(
        column_stats, ["source_table", "position"], "left"
    ).select(
        "source_table",
        "column_name",
        zero_if_null("checked").alias("checked"),
        zero_if_null("nulls").alias("nulls"),
        zero_if_null(F.when(F.col("required"), F.col("nulls"))).alias(
            "null_violations"
        ),
        zero_if_null("misfits").alias("misfits"),
        "max_length",
    )
