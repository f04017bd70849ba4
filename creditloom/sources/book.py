"""The loan book: source tables and the joins shared by all jobs."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import cache, cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.operators.merge import union_all
from creditloom.operators.sizing import repartition_if_mid_sized
from creditloom.operators.skew import HotKeys, join_parents
from creditloom.runtime.files import FileSystem
from creditloom.sources.catalog import Catalog
from creditloom.sources.schema import ALL_TABLES, LOAN, SOURCE_TABLES, Layout
from creditloom.sources.store import TableStore

TableReader = Callable[[str], DataFrame]


def has_row(table: str) -> Column:
    """Return the match flag for ``table``: true where a loan book join matched a row, otherwise null."""
    return F.col(f"has_{table}")


def with_match_flags(df: DataFrame, *tables: str) -> DataFrame:
    """Set the ``has_row`` match flag to true for each of the given tables."""
    return df.withColumns({f"has_{table}": F.lit(True) for table in tables})


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def make_table_reader(spark: SparkSession, folder: str, layout: Layout) -> TableReader:
    """Return a reader for tables this library published in the folder, falling back to ``<table>.parquet``."""
    store = TableStore(spark, folder)
    fs = FileSystem(spark, folder)

    def read_table(name: str) -> DataFrame:
        if name in store:
            return store.read(name).select(*layout[name].columns)
        if not fs.exists(table_path(folder, name)):
            raise FileNotFoundError(f"{folder} has no table {name}")
        return spark.read.schema(layout[name].schema).parquet(table_path(folder, name))

    return read_table


class LoanBook:
    """Source tables indexed by name and loaded lazily on first access.

    If ``is_partial`` is set, the book contains only a subset of the source's loans and their related rows.
    """

    def __init__(
        self, spark: SparkSession, reader: TableReader, *, is_partial: bool = False
    ) -> None:
        self.spark = spark
        self.is_partial = is_partial
        self._read = cache(reader)

    @staticmethod
    def open(spark: SparkSession, folder: str) -> "LoanBook":
        """Open the loan book stored in a source folder."""
        return LoanBook(spark, make_table_reader(spark, folder, ALL_TABLES))

    @staticmethod
    def of(spark: SparkSession, tables: Mapping[str, DataFrame]) -> "LoanBook":
        """Create a loan book from existing DataFrames, such as metastore tables."""
        return LoanBook(
            spark, lambda name: tables[name].select(*ALL_TABLES[name].columns)
        )

    def __getitem__(self, name: str) -> DataFrame:
        return self._read(name)

    def replace(self, tables: Mapping[str, DataFrame]) -> "LoanBook":
        """Return a copy of this book with the given tables replaced."""
        overrides = LoanBook.of(self.spark, tables)
        return LoanBook(
            self.spark,
            lambda name: (overrides if name in tables else self)[name],
            is_partial=self.is_partial,
        )

    def require(self, names: Iterable[str]) -> None:
        """Raise an error listing all missing tables, if any. Load jobs call this before writing anything."""
        missing = []
        for name in names:
            try:
                self._read(name)
            except (FileNotFoundError, KeyError):
                missing.append(name)
        if missing:
            raise FileNotFoundError(f"missing source tables: {', '.join(missing)}")

    @cached_property
    def catalog(self) -> Catalog:
        return Catalog(self["lookup_code"])

    def keys_of(self, *tables: str) -> DataFrame:
        """Return the union of the given tables' keys, with columns ``source_table`` and ``key``."""
        key_dfs = [
            self[name].select(F.lit(name), SOURCE_TABLES[name].key) for name in tables
        ]
        return union_all(df.toDF("source_table", "key") for df in key_dfs)

    def loans_with(
        self, *tables: str, codes: Sequence[str] = (), beside: Sequence[DataFrame] = ()
    ) -> DataFrame:
        """Return one row per loan, joined to the given tables and the exact codes of the given lookups.

        Loans are shuffled at most twice: by loan key, then by salted application key. All joins are left joins.
        Filter on ``has_row(table)`` or on a table's columns to require a match; Spark then converts that
        join to an inner join and pushes the filter down to the scan.

        ``beside`` holds additional DataFrames with one row per ``loan_id``. They reuse the shuffle by loan key.
        """
        loan_keyed_tables = [
            name for name in tables if SOURCE_TABLES[name].key == LOAN.key
        ]
        loans_df = join_parents(
            self._joined_by_loan(
                loan_keyed_tables,
                [lookup for lookup in codes if lookup in LOAN.lookups],
                beside,
            ),
            [
                with_match_flags(self[name], name)
                for name in tables
                if name not in loan_keyed_tables
            ],
            ["application_id"],
            spread_by="loan_id",
            hot_keys=lambda: self._hot_applications,
        )
        return self._with_codes(
            loans_df, [lookup for lookup in codes if lookup not in LOAN.lookups]
        )

    def _joined_by_loan(
        self,
        tables: Sequence[str],
        loan_lookups: Sequence[str],
        beside: Sequence[DataFrame],
    ) -> DataFrame:
        """Join on ``loan_id``, resolving the loan's own codes first so filters on them run before any shuffle."""
        loans_df = repartition_if_mid_sized(self["loan"], "loan_id")
        return self._with_sides(
            self._with_codes(loans_df, loan_lookups), tables, beside
        )

    def _with_codes(self, df: DataFrame, lookups: Sequence[str]) -> DataFrame:
        """Add lookup codes. The catalog is not required if no codes are requested."""
        return self.catalog.with_codes(df, *lookups) if lookups else df

    def _with_sides(
        self, loans_df: DataFrame, tables: Sequence[str], beside: Sequence[DataFrame]
    ) -> DataFrame:
        for right_df in [
            *(with_match_flags(self[name], name) for name in tables),
            *beside,
        ]:
            loans_df = loans_df.join(right_df, "loan_id", "left")
        return loans_df

    @cached_property
    def _hot_applications(self) -> HotKeys:
        return HotKeys.find(self["loan"], ["application_id"])
