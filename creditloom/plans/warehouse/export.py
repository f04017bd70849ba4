"""Export the performance fact as delimited files for a warehouse that uses boolean flag columns."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloom.plans.warehouse.model import PERFORMANCE
from creditloom.plans.warehouse.star import Warehouse
from creditloom.sources.delimited import CSV
from creditloom.sources.store import TableStore

FLAGS = ("pymnt_plan", "debt_settlement_flag")


def export_performance(warehouse: Warehouse, output_dir: str) -> DataFrame:
    """Overwrite the export in ``output_dir`` and read it back. Surrogate keys are resolved to codes."""
    export_df = warehouse.resolve(warehouse.fact(PERFORMANCE)).withColumns(
        {flag: F.col(flag) != 0 for flag in FLAGS}
    )
    return TableStore(warehouse.spark, output_dir, CSV).publish(
        PERFORMANCE.name, export_df
    )
