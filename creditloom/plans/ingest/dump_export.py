"""Export source tables as SQL dumps that can be loaded into a database or restored later."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from creditloom.operators.merge import union_all
from creditloom.sources.book import LoanBook
from creditloom.sources.constants import create_literal_df
from creditloom.sources.dumps import extract_tuple_texts
from creditloom.sources.schema import SOURCE_TABLES, Field, Table
from creditloom.sources.store import FileFormat, TableStore

KEYS_PER_STATEMENT = 1000

# Only the CSV writer can name its files *.sql. Its separator and quote are characters that dumps always escape.
_RAW_TEXT_OPTIONS = {
    "sep": "\r",
    "quote": "\0",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
SQL_FILE_FORMAT = FileFormat(
    "csv",
    {**_RAW_TEXT_OPTIONS, "extension": "sql", "encoding": "UTF-8", "lineSep": "\n"},
)

# Escape sequences for string literals. The backslash must come first to avoid double escaping.
_ESCAPES = {"\\": r"\\", "'": r"\'", '"': r"\"", "\n": r"\n", "\r": r"\r", "\0": r"\0"}
_IDS_PER_TASK = 2**33


def export_dumps(book: LoanBook, output_dir: str) -> TableStore:
    """Publish the nine source tables as ``.sql`` files in one commit, fully replacing any previous export.

    Each file contains rows from one table and starts with that table's DDL. Empty tables also get a file.
    """
    book.require(SOURCE_TABLES)
    store = TableStore(book.spark, output_dir, SQL_FILE_FORMAT)
    store.commit(
        replace=store.stage_all(
            {
                name: _build_dump_statements(book[name], table)
                for name, table in SOURCE_TABLES.items()
            }
        )
    )
    return store


def read_exported_tuples(store: TableStore) -> DataFrame:
    """Return the raw text of every exported tuple, with its table and key."""
    lines = union_all(
        store.spark.read.text(store.locations(name)).withColumn(
            "source_table", F.lit(name)
        )
        for name in store.names
    )
    tuples = lines.select(
        "source_table",
        F.explode(extract_tuple_texts(F.col("value"))).alias("tuple_text"),
    )
    key = F.regexp_extract("tuple_text", r"\A\((-?[0-9]+)", 1).try_cast("bigint")
    return tuples.select("source_table", key.alias("key_value"), "tuple_text")


def build_table_ddl(table: Table) -> str:
    """Build the ``CREATE TABLE`` statement. Dates are declared as text so that invalid dates survive a round trip."""

    def build_column_ddl(field: Field) -> str:
        sql_type = (
            f"varchar({field.max_length})"
            if isinstance(field.type, StringType)
            else field.type.simpleString()
        )
        return f"  `{field.name}` {sql_type}{' NOT NULL' if field.required else ''},\n"

    columns = "".join(map(build_column_ddl, table.fields))
    return f"CREATE TABLE IF NOT EXISTS `{table.name}` (\n{columns}  PRIMARY KEY (`{table.key}`)\n) CHARSET=utf8mb4;"


def _build_dump_statements(df: DataFrame, table: Table) -> DataFrame:
    """Build one ``INSERT`` per key range. Each task writes its own file, so each partition starts with the DDL."""
    tuple_text = F.concat(
        F.lit("("), F.concat_ws(",", *map(_to_sql_literal, table.fields)), F.lit(")")
    )
    tuples = df.select(F.col(table.key).alias("key"), tuple_text.alias("text"))
    placeholder_row = create_literal_df(df.sparkSession, [(0, None)], tuples.schema)
    values = F.array_join(
        F.sort_array(F.collect_list(F.struct("key", "text")))["text"], ","
    )
    statement = F.concat(
        F.lit(f"INSERT INTO `{table.name}` VALUES "), "values", F.lit(";")
    )
    header = ["SET NAMES utf8mb4;", *build_table_ddl(table).splitlines()]
    lines = [
        *(F.when(F.col("opens_file"), line) for line in header),
        F.when(F.col("values") != "", statement),
    ]
    return (
        tuples.unionByName(placeholder_row)
        .groupBy(F.expr(f"key div {KEYS_PER_STATEMENT}"))
        .agg(values.alias("values"))
        .withColumn("opens_file", F.monotonically_increasing_id() % _IDS_PER_TASK == 0)
        .select(F.explode(F.array_compact(F.array(*lines))).alias("value"))
    )


def _to_sql_literal(field: Field) -> Column:
    value = F.col(field.name).cast("string")
    if isinstance(field.type, StringType):
        for character, escape in _ESCAPES.items():
            value = F.replace(value, F.lit(character), F.lit(escape))
        value = F.concat(F.lit("'"), value, F.lit("'"))
    return F.coalesce(value, F.lit("NULL"))
