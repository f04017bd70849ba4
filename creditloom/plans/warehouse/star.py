"""Read access to a stored star schema warehouse."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.functions.credit import term_months
from creditloom.operators.sizing import broadcast_if_small
from creditloom.plans.warehouse import model
from creditloom.plans.warehouse.model import Fact, dimension_table, key_column
from creditloom.sources.schema import code_column
from creditloom.sources.store import TableStore


class Warehouse:
    """The star schema tables in one table store. A dimension that was never loaded reads as empty."""

    def __init__(self, store: TableStore) -> None:
        self.store = store
        self.spark = store.spark

    @classmethod
    def at(cls, spark: SparkSession, path: str) -> "Warehouse":
        """Open the currently published snapshot of the warehouse at ``path``, which need not exist yet."""
        return cls(TableStore(spark, path))

    def members(self, *lookups: str) -> DataFrame:
        """Read the members of the given code dimensions using their shared schema."""
        return self.store.read_all(
            [dimension_table(lookup) for lookup in lookups], model.MEMBER_SCHEMA
        )

    def dimension(self, lookup: str) -> DataFrame:
        """Read a code dimension with dimension-specific column names, such as ``grade_key`` and ``grade_code``."""
        extra_attributes = {
            "emp_length": [
                F.col("emp_years").alias("years"),
                F.col("code").alias("original_text"),
            ],
            "sub_grade": ["grade_key"],
            "term": [term_months(F.col("code")).alias("term_months")],
        }
        return self.members(lookup).select(
            F.col("surrogate_key").alias(key_column(lookup)),
            F.col("code").alias(code_column(lookup)),
            F.col("folded_code").alias(f"folded_{lookup}"),
            *extra_attributes.get(lookup, []),
        )

    def calendar(self) -> DataFrame:
        return self.store.read_all([model.CALENDAR_TABLE], model.CALENDAR_SCHEMA)

    def locations(self) -> DataFrame:
        return self.store.read_all([model.LOCATION_TABLE], model.LOCATION_SCHEMA)

    def fact(self, fact: Fact) -> DataFrame:
        return self.store.read(fact.name)

    def resolve(self, df: DataFrame) -> DataFrame:
        """Replace each surrogate key with its code or location columns, preserving column order."""
        output_columns = []
        for column in df.columns:
            if column in model.LOOKUP_BY_KEY_COLUMN:
                lookup = model.LOOKUP_BY_KEY_COLUMN[column]
                label_columns = [code_column(lookup)]
                dimension = self.dimension(lookup)
            elif column == model.LOCATION_KEY:
                label_columns = ["state_code", "zip3"]
                dimension = self.locations()
            else:
                output_columns.append(column)
                continue
            df = df.join(
                broadcast_if_small(dimension.select(column, *label_columns)),
                column,
                "left",
            )
            output_columns += label_columns
        return df.select(*output_columns)

    def tables(self) -> dict[str, DataFrame]:
        """Return all stored tables by name; code dimensions use their dimension-specific column names."""
        lookup_by_table = {
            dimension_table(lookup): lookup for lookup in model.CODE_LOOKUPS
        }
        return {
            name: (
                self.dimension(lookup_by_table[name])
                if name in lookup_by_table
                else self.store.read(name)
            )
            for name in self.store.names
        }

    def register_views(self) -> None:
        """Register all ``tables`` as temp views for this session's ``spark.sql``."""
        for name, df in self.tables().items():
            df.createOrReplaceTempView(name)

    def sql(self, statement: str) -> DataFrame:
        """Run SQL with ``{name}`` placeholders for ``tables``. Unlike views, these cannot be rebound by another job."""
        return self.spark.sql(statement, **self.tables())
