"""Helpers for building document keys and passing input columns through an operator unchanged."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DOC_KEY = "doc"
ROW_STRUCT = "row"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty(column: str = "text") -> Column:
    """Return the column as valid UTF-8, replacing invalid bytes with U+FFFD and null with an empty string."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit(""))


def select_with_doc_key(docs: DataFrame, *columns: Column | str) -> DataFrame:
    """Select the composite key ``doc`` and the given columns.

    The key combines the id with a hash of the text, so it also distinguishes texts with null or duplicate ids.
    """
    key = F.struct(
        F.col("doc_id").alias("doc_id"), F.xxhash64(text_or_empty()).alias("text_hash")
    )
    return docs.select(key.alias(DOC_KEY), *columns)


def pack_row() -> Column:
    """Pack all columns into the ``row`` struct to avoid name collisions with an operator's internal columns."""
    return F.struct("*").alias(ROW_STRUCT)


def unpack_row(df: DataFrame) -> DataFrame:
    """Expand the struct created by ``pack_row`` back into the original columns."""
    return df.select(f"{ROW_STRUCT}.*")
