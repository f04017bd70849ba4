"""Publish the star schema as metastore tables for frequent queries from SQL and reporting tools."""

import uuid
from functools import partial

from pyspark.sql import DataFrame

from creditloom.plans.warehouse.model import FACTS
from creditloom.plans.warehouse.star import Warehouse
from creditloom.runtime.session import run_concurrently

_FACT_NAMES = {fact.name for fact in FACTS}


def deploy(warehouse: Warehouse, database: str, buckets: int) -> dict[str, str]:
    """Copy the warehouse into new tables in an existing database and point a view at each one.

    Both facts are bucketed by ``loan_id``, which costs one shuffle on write but avoids one whenever they are joined.
    Views are updated only after all tables are written. Previous versions are left for their owner to drop.
    Returns a mapping from view name to backing table.
    """
    tables = warehouse.tables()
    version_id = uuid.uuid4().hex[:8]
    backing_tables = {name: f"{database}.{name}_{version_id}" for name in tables}
    write_tasks = {
        name: partial(
            _save_table,
            df,
            backing_tables[name],
            buckets if name in _FACT_NAMES else None,
        )
        for name, df in tables.items()
    }
    run_concurrently(warehouse.spark, write_tasks)
    for name, backing_table in backing_tables.items():
        warehouse.spark.sql(
            f"CREATE OR REPLACE VIEW {database}.{name} AS SELECT * FROM {backing_table}"
        )
    return backing_tables


def _save_table(rows: DataFrame, table: str, buckets: int | None) -> None:
    # Without the repartition every task would write a file for every bucket.
    writer = (
        rows.repartition(buckets, "loan_id").write.bucketBy(buckets, "loan_id")
        if buckets
        else rows.write
    )
    writer.saveAsTable(table, format="parquet")
