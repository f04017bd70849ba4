"""Build the dashboard's JSON document: five query results, their insights and source metadata."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from creditloom.operators.merge import union_all
from creditloom.plans.dashboard import insights
from creditloom.plans.dashboard.frame import build_loan_frame
from creditloom.plans.dashboard.questions import QUESTIONS, SORT_KEY, Question
from creditloom.runtime.files import FileSystem
from creditloom.runtime.scratch import materialize
from creditloom.sources.book import LoanBook


def compute_answers(book: LoanBook) -> DataFrame:
    """Return one row with each answer as a sorted array (``q1`` to ``q5``) and the loan count, ``records``.

    The source tables are joined once for all questions. Every array is a top-k or a fixed set of groups,
    so the row holds a few dozen items regardless of input size.
    """
    columns = list(
        dict.fromkeys(column for question in QUESTIONS for column in question.columns)
    )
    loans = materialize(build_loan_frame(book, columns), "frame")
    answer_dfs = [
        _collect_sorted_list(question.answer(loans), question.section)
        for question in QUESTIONS
    ]
    combined_df = union_all([*answer_dfs, loans.agg(F.count("*").alias("records"))])
    return combined_df.agg(
        *(
            F.first(column, ignorenulls=True).alias(column)
            for column in combined_df.columns
        )
    )


def write_document(book: LoanBook, source_path: str, output_file: str) -> DataFrame:
    """Write the document as UTF-8 JSON, atomically replacing any existing file, then read it back and return it."""
    sections = [
        F.struct(
            F.col(q.section).alias(q.list_name),
            F.col("insights")[q.section].alias("insight"),
        ).alias(q.section)
        for q in QUESTIONS
    ]
    meta = F.struct("records", F.lit(source_path).alias("source_path")).alias("meta")
    document = insights.with_insights(compute_answers(book)).select(*sections, meta)
    json_text = document.select(
        F.to_json(F.struct("*"), {"pretty": "true", "ignoreNullFields": "false"})
    ).first()[0]
    FileSystem(book.spark, output_file).write_text(
        output_file, json_text + "\n", replace=True
    )
    return book.spark.read.json(
        output_file, document.schema, multiLine=True, mode="FAILFAST"
    )


def flatten(document: DataFrame) -> DataFrame:
    """Flatten the document to one row per field of each array item, plus one row for the record count."""

    def flatten_question(question: Question) -> Column:
        array_path = f"{question.section}.{question.list_name}"
        return _flatten_section(
            question.section, array_path, document.select(F.inline(array_path)).schema
        )

    meta_rows = _flatten_section(
        "meta", "array(meta)", document.select("meta.records").schema
    )
    return document.select(
        F.inline(F.concat(*map(flatten_question, QUESTIONS), meta_rows))
    )


def _collect_sorted_list(df: DataFrame, output_column: str) -> DataFrame:
    item = F.struct(*(column for column in df.columns if column != SORT_KEY)).alias(
        "item"
    )
    return df.agg(
        F.sort_array(F.collect_list(F.struct(SORT_KEY, item)))["item"].alias(
            output_column
        )
    )


def _flatten_section(section: str, array_expr: str, item_schema: StructType) -> Column:
    def build_row_sql(field: StructField) -> str:
        value_expr = f"item.{field.name}"
        text_expr, number_expr = (
            (value_expr, "NULL")
            if field.dataType == StringType()
            else ("NULL", value_expr)
        )
        return f"""struct(
            '{section}' AS section,
            index + 1 AS position,
            '{field.name}' AS field,
            string({text_expr}) AS text_value,
            double({number_expr}) AS number_value
        )"""

    return F.expr(
        f"flatten(transform({array_expr}, (item, index) -> array({', '.join(map(build_row_sql, item_schema))})))"
    )
