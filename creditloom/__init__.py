"""A consumer-loan data mart on Spark: SQL dump ingestion, star-schema warehouse, dashboard and risk analytics."""

from creditloom.plans.history.versions import UpdatedBook
from creditloom.plans.warehouse.load import Mode, load_warehouse
from creditloom.plans.warehouse.star import Warehouse
from creditloom.runtime.session import build_session
from creditloom.sources.book import LoanBook
from creditloom.sources.store import TableStore

__all__ = [
    "LoanBook",
    "Mode",
    "TableStore",
    "UpdatedBook",
    "Warehouse",
    "build_session",
    "load_warehouse",
]
