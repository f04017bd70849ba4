"""Parses SQL dump text (``INSERT INTO `t` VALUES (...),(...);``) into rows using Spark's regex functions.

A statement starts at a line that begins with ``INSERT INTO`` and ends at the first line that ends in
a semicolon. One that does not match the grammar below is *malformed* (``BROKEN_STATEMENT``) and yields
no tuples. A tuple is *complete* if it has one value per column, and *valid* if, in addition, every value
satisfies its column's rule and no required value is NULL.

Nearly all tuples are also *simple* (``is_plain``): trivially valid, with no escapes or commas inside their
strings. These take a fast path: one regex per table recognizes them, and they are split on commas. Only
the remaining tuples are tokenized and validated value by value.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditloom.functions.evaluation import evaluate_once
from creditloom.operators.sizing import repartition_across_cores
from creditloom.sources.column_rules import Rule, satisfies_rule, get_column_rules
from creditloom.sources.schema import SOURCE_TABLES, Layout, Table

DUMP_ORDER = ("file_name", "tuple_no")
BROKEN_STATEMENT = "broken statement"

# Optional offset columns for rows that contain only part of a file.
STATEMENTS_BEFORE = "statements_before"
TUPLES_BEFORE = "tuples_before"

_SOURCE_COLUMNS = ("file_name", "batch_id", "source_table")
_OFFSET_COLUMNS = (STATEMENTS_BEFORE, TUPLES_BEFORE)

# Dump grammar. Possessive quantifiers (*+, ++) prevent stack overflows in Java's regex engine on long lines.
_INLINE_SPACE_PATTERN = r"[^\S\n]*+"
_STATEMENT_START_PATTERN = rf"^{_INLINE_SPACE_PATTERN}(?i:INSERT INTO)"
_STRING_PATTERN = r"'(?:[^'\\\n]++|\\[^\n]|'')*+'"
_NUMBER_PATTERN = r"[-+]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][-+]?+[0-9]++)?+"
_VALUE_PATTERN = rf"\s*+(?:{_NUMBER_PATTERN}|{_STRING_PATTERN}|NULL)\s*+"
_TUPLE_PATTERN = rf"\({_VALUE_PATTERN}(?:,{_VALUE_PATTERN})*+\)\s*+"
_VALUES_LIST_PATTERN = rf"(?:{_TUPLE_PATTERN}(?:,\s*+{_TUPLE_PATTERN})*+)?+;"

# Matches every statement; the group captures the tuples of a well-formed one and is empty otherwise.
_STATEMENT_BODY_PATTERN = rf"(?dm){_STATEMENT_START_PATTERN}(?:\s*+`[^`\n]++`\s*+(?i:VALUES)\s*+({_VALUES_LIST_PATTERN}){_INLINE_SPACE_PATTERN}$)?"
_STATEMENT_TEXT_PATTERN = rf"(?dms){_STATEMENT_START_PATTERN}.*?(?:;{_INLINE_SPACE_PATTERN}$|(?={_STATEMENT_START_PATTERN})|\z)"
# Simpler patterns for text that is known to be well-formed.
_TUPLE_CONTENT_PATTERN = rf"\(((?:[^')]++|{_STRING_PATTERN})*+)\)"
_TOKEN_PATTERN = rf"[^\s,']++|{_STRING_PATTERN}"

_CONTROL_ESCAPES = {"r": "\r", "t": "\t", "0": "\0"}


def filter_files_by_layout(
    files_df: DataFrame, layout: Layout = SOURCE_TABLES
) -> DataFrame:
    """Keep only the dump files for tables in the layout."""
    return files_df.filter(F.col("source_table").isin(*layout))


def parse(files_df: DataFrame, layout: Layout = SOURCE_TABLES) -> DataFrame:
    """One row per tuple and per broken statement, in a single pass over the files.

    A tuple has its ``tuple_no`` within the file, its ``fields`` as text, and the flag ``is_plain``. A
    broken statement has its ``statement_no`` and its ``statement`` instead.
    """
    text = F.col("text")
    is_tuple = F.col("tuple_no").isNotNull()
    is_simple = F.col("is_plain")
    split_fields = F.transform(
        F.split(F.replace(text, F.lit("'")), ","),
        lambda token: F.when(token != "NULL", token),
    )
    tokenized_fields = F.transform(_extract_all(text, _TOKEN_PATTERN), _parse_token)
    return (
        _explode_statements(
            repartition_across_cores(filter_files_by_layout(files_df, layout))
        )
        .withColumn("is_plain", is_tuple & _is_simple_tuple(text, layout))
        .select(
            *_SOURCE_COLUMNS,
            "tuple_no",
            evaluate_once(
                F.when(is_simple, split_fields).when(is_tuple, tokenized_fields)
            ).alias("fields"),
            "is_plain",
            "statement_no",
            F.when(~is_tuple, text).alias("statement"),
        )
    )


def tuples(files_df: DataFrame, layout: Layout = SOURCE_TABLES) -> DataFrame:
    """Return the tuples of all well-formed statements without validating them."""
    return (
        parse(files_df, layout)
        .filter(F.col("tuple_no").isNotNull())
        .drop("statement_no", "statement")
    )


def parse_complete_tuples(
    files_df: DataFrame, layout: Layout = SOURCE_TABLES
) -> DataFrame:
    """Return the tuples with one value per table column, whether or not the values are valid."""
    return tuples(files_df, layout).filter(
        F.col("is_plain") | (F.size("fields") == F.size(get_column_rules(layout)))
    )


def checked(files_df: DataFrame, layout: Layout = SOURCE_TABLES) -> DataFrame:
    """Parse and validate dumps, recording each row's first error in ``fault``. Valid tuples get a ``key`` instead."""

    def get_field_error(value: Column, rule: Column) -> Column:
        missing_error = F.when(
            rule["required"], F.concat(rule["name"], F.lit(" is required"))
        )
        invalid_error = F.concat(rule["name"], F.lit(" does not fit"))
        return F.when(value.isNull(), missing_error).when(
            ~satisfies_rule(value, rule), invalid_error
        )

    rules = get_column_rules(layout)
    first_error = (
        F.when(F.col("tuple_no").isNull(), BROKEN_STATEMENT)
        .when(F.size("fields") != F.size(rules), "wrong number of values")
        .otherwise(
            F.get(F.array_compact(F.zip_with("fields", rules, get_field_error)), 0)
        )
    )
    validated_df = (
        parse(files_df, layout)
        .withColumn("fault", F.when(~F.col("is_plain"), first_error))
        .drop("is_plain")
    )
    return validated_df.withColumn("key", F.when(F.col("fault").isNull(), _key()))


def coerced(files_df: DataFrame, layout: Layout = SOURCE_TABLES) -> DataFrame:
    """Return complete tuples with invalid values nulled in ``key`` and ``fields``, and originals in ``raw_fields``."""
    coerced_fields = F.zip_with(
        "raw_fields",
        get_column_rules(layout),
        lambda value, rule: F.when(satisfies_rule(value, rule), value),
    )
    return (
        parse_complete_tuples(files_df, layout)
        .withColumnRenamed("fields", "raw_fields")
        .withColumn(
            "fields",
            evaluate_once(
                F.when(F.col("is_plain"), F.col("raw_fields")).otherwise(coerced_fields)
            ),
        )
        .withColumn("key", _key())
    )


def cast_to_schema(
    tuples_df: DataFrame, table: Table, *passthrough_columns: str
) -> DataFrame:
    """Cast one table's tuples to its columns by position. The fields must already satisfy the column rules."""
    cast_exprs = [
        f"try_cast(get(fields, {index}) AS {field.type.simpleString()}) AS {field.name}"
        for index, field in enumerate(table.fields)
    ]
    return tuples_df.filter(F.col("source_table") == table.name).selectExpr(
        *cast_exprs, *passthrough_columns
    )


def starts_statement(line: Column) -> Column:
    return line.rlike(f"(?d){_STATEMENT_START_PATTERN}")


def extract_tuple_texts(text: Column) -> Column:
    """Extract the raw text of each tuple in the well-formed statements, including its parentheses."""
    return _extract_all(
        F.array_join(_extract_all(text, _STATEMENT_BODY_PATTERN, group=1), ""),
        _TUPLE_CONTENT_PATTERN,
    )


def _explode_statements(files_df: DataFrame) -> DataFrame:
    """The ``text`` of each broken statement, and of each tuple without its parentheses, with their numbers."""
    bodies = F.col("bodies")
    index = F.col("index")
    statement_count = F.col("statements")
    offsets = [
        F.expr(f"ifnull({name}, 0)" if name in files_df.columns else "0").alias(name)
        for name in _OFFSET_COLUMNS
    ]
    metadata_columns = (*_SOURCE_COLUMNS, *_OFFSET_COLUMNS)
    # Only extract statement text from files that contain a malformed statement.
    statement_texts = _extract_all(
        F.when(F.array_contains(bodies, ""), F.col("sql_text")).otherwise(""),
        _STATEMENT_TEXT_PATTERN,
    )
    malformed_texts = F.transform(
        statement_texts,
        lambda text, i: F.when(F.get(bodies, i) == "", F.rtrim(text, F.lit("\n"))),
    )
    tuple_contents = _extract_all(
        F.array_join(bodies, ""), _TUPLE_CONTENT_PATTERN, group=1
    )
    return (
        files_df.withColumn(
            "bodies", _extract_all(F.col("sql_text"), _STATEMENT_BODY_PATTERN, group=1)
        )
        .select(
            *_SOURCE_COLUMNS,
            *offsets,
            malformed_texts.alias("broken"),
            tuple_contents.alias("tuples"),
        )
        .select(
            *metadata_columns,
            F.size("broken").alias("statements"),
            F.concat("broken", "tuples").alias("pieces"),
        )
        # With a plain posexplode, Spark would add an empty-array filter that parses each file again.
        .select(
            *metadata_columns,
            "statements",
            F.posexplode_outer("pieces").alias("index", "text"),
        )
        .filter(F.col("text").isNotNull())
        .select(
            *_SOURCE_COLUMNS,
            F.when(index < statement_count, F.col(STATEMENTS_BEFORE) + index + 1)
            .cast("bigint")
            .alias("statement_no"),
            F.when(
                index >= statement_count,
                F.col(TUPLES_BEFORE) + index - statement_count + 1,
            )
            .cast("bigint")
            .alias("tuple_no"),
            "text",
        )
    )


def _is_simple_tuple(text: Column, layout: Layout) -> Column:
    def matches_table_pattern(table: Table) -> Column:
        pattern = ",".join(
            _simple_value_pattern(Rule.of(field)) for field in table.fields
        )
        return F.when(
            F.col("source_table") == table.name, text.rlike(rf"\A{pattern}\z")
        )

    return F.coalesce(*map(matches_table_pattern, layout.values()))


def _simple_value_pattern(rule: Rule) -> str:
    if rule.scale is None:
        alternatives = [rf"'(?!NULL')[^'\\,]{{0,{rule.max_length}}}+'"]
    else:
        fraction_pattern = rf"(?:\.[0-9]{{1,{rule.scale}}}+)?+" if rule.scale else ""
        number_pattern = rf"-?+[0-9]{{1,{rule.safe_digits}}}+{fraction_pattern}"
        alternatives = [number_pattern, f"'{number_pattern}'"]
    return f"(?:{'|'.join(alternatives if rule.required else [*alternatives, 'NULL'])})"


def _key() -> Column:
    return F.get("fields", 0).try_cast("bigint")


def _extract_all(text: Column, pattern: str, group: int = 0) -> Column:
    return F.regexp_extract_all(text, F.lit(pattern), group)


def _parse_token(token: Column) -> Column:
    unquoted = token.substr(F.lit(2), F.length(token) - 2)
    return (
        F.when(~token.startswith("'"), F.when(token != "NULL", token))
        .when(token.contains("\\"), _unescape(unquoted))
        .otherwise(F.replace(unquoted, F.lit("''"), F.lit("'")))
    )


def _unescape(text: Column) -> Column:
    """Decode escape sequences.

    Quoted strings never contain a raw newline, so it is used as a sentinel to prevent double unescaping.
    """
    text = F.replace(text, F.lit("\\\\"), F.lit("\nb"))
    text = F.regexp_replace(text, r"\\'|''", "'")
    control_replacements = [
        (f"\\{letter}", character) for letter, character in _CONTROL_ESCAPES.items()
    ]
    for old, new in [
        *control_replacements,
        ("\\n", "\nn"),
        ("\\", ""),
        ("\nb", "\\"),
        ("\nn", "\n"),
    ]:
        text = F.replace(text, F.lit(old), F.lit(new))
    return text
