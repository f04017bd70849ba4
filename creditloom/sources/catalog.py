"""The code catalog: seventeen lookups that map IDs to codes."""

from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditloom.functions.text import folded
from creditloom.operators.sizing import coalesce_if_small, is_small
from creditloom.sources.schema import LOOKUPS, code_column, id_column


class Catalog:
    """Lookups backed by a table keyed on ``lookup_name`` and ``code_id``. Null or unknown IDs resolve to null."""

    def __init__(self, rows: DataFrame) -> None:
        self.rows = coalesce_if_small(rows.filter(F.col("lookup_name").isin(*LOOKUPS)))

    @cached_property
    def _is_small(self) -> bool:
        return is_small(self.rows)

    def near(self, derived_df: DataFrame) -> DataFrame:
        """Broadcast ``derived_df`` if the catalog is small. It must be no larger than the catalog."""
        return F.broadcast(derived_df) if self._is_small else derived_df

    def entries(self, *lookups: str) -> DataFrame:
        """Return the catalog rows for the given lookups."""
        return self.rows.filter(F.col("lookup_name").isin(*lookups))

    def attach(self, rows: DataFrame, lookup: str, **columns: Column) -> DataFrame:
        """Left join columns derived from a lookup's entries; they are computed once per entry."""
        aliased_columns = [column.alias(name) for name, column in columns.items()]
        lookup_df = self.entries(lookup).select(
            F.col("code_id").alias(id_column(lookup)), *aliased_columns
        )
        return rows.join(self.near(lookup_df), id_column(lookup), "left")

    def with_codes(self, rows: DataFrame, *lookups: str) -> DataFrame:
        """Add each lookup's code exactly as stored in the catalog."""
        for lookup in lookups:
            rows = self.attach(rows, lookup, **{code_column(lookup): F.col("code")})
        return rows

    def with_canonical_codes(self, rows: DataFrame, *lookups: str) -> DataFrame:
        """Add each lookup's canonical code: the lowest-ID spelling among codes with the same normalized form."""
        canonical_code = F.min_by("code", "code_id").over(
            Window.partitionBy(folded("code"))
        )
        for lookup in lookups:
            rows = self.attach(rows, lookup, **{code_column(lookup): canonical_code})
        return rows
