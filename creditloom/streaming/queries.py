"""Backfill queries: run each streaming job over a source directory's full history into a new scratch store."""

from pyspark.sql import DataFrame, SparkSession

from creditloom.plans.warehouse.star import Warehouse
from creditloom.runtime.session import run_concurrently
from creditloom.sources.book import LoanBook
from creditloom.sources.store import TableStore
from creditloom.streaming.alerts import DelinquencyAlerts
from creditloom.streaming.daily_status import DailyStatus
from creditloom.streaming.decisions import (
    APPLICATION_COLUMNS,
    DECISION_COLUMNS,
    ApplicationDecisions,
    union_events,
)
from creditloom.streaming.dump_ingest import DumpIngest
from creditloom.streaming.exposure import StateExposure
from creditloom.streaming.inputs import replay
from creditloom.streaming.job import StreamJob
from creditloom.streaming.performance import LivePerformance


def stream_dump_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ingest all dump files and return the employment table."""
    return DumpIngest(_create_scratch_store(spark)).catch_up(
        replay(spark, source_dir, "dump_file")
    )


def stream_upsert_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Upsert all loan updates into the performance fact table and return its status and payment columns."""
    job = _run_backfill(LivePerformance, spark, source_dir)
    payment_columns = [
        "last_payment_date_id",
        "next_payment_date_id",
        "total_pymnt",
        "recoveries",
        "out_prncp",
    ]
    return Warehouse(job.store).resolve(
        job.result().select("loan_id", "update_id", "loan_status_key", *payment_columns)
    )


def stream_daily_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return update and loan counts by export day and status."""
    job = DailyStatus(
        _create_scratch_store(spark), LoanBook.open(spark, source_dir).catalog
    )
    return job.catch_up(replay(spark, source_dir, "loan_update", job.FEED_COLUMNS))


def stream_delinquency_alerts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the updates that moved a loan from Current to a risky status."""
    job = DelinquencyAlerts(
        _create_scratch_store(spark), LoanBook.open(spark, source_dir).catalog
    )
    return job.catch_up(replay(spark, source_dir, "loan_update", job.FEED_COLUMNS))


def stream_state_exposure(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return lending and risk metrics by state after applying all updates."""
    return _run_backfill(StateExposure, spark, source_dir).result()


def stream_application_decisions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Join applications to decisions made within 30 days, keeping undecided applications."""
    applications = replay(spark, source_dir, "application", APPLICATION_COLUMNS)
    decisions = replay(spark, source_dir, "loan", DECISION_COLUMNS)
    return ApplicationDecisions(_create_scratch_store(spark)).catch_up(
        union_events(applications, decisions)
    )


def _run_backfill(
    kind: type[LivePerformance | StateExposure], spark: SparkSession, source_dir: str
) -> StreamJob:
    """Bootstrap a job from the loan book, apply all updates and return it. The book and feed load concurrently."""
    setup_tasks = {
        "job": lambda: kind(
            _create_scratch_store(spark), LoanBook.open(spark, source_dir)
        ),
        "feed": lambda: replay(spark, source_dir, "loan_update", kind.FEED_COLUMNS),
    }
    results = run_concurrently(spark, setup_tasks)
    results["job"].catch_up(results["feed"])
    return results["job"]


def _create_scratch_store(spark: SparkSession) -> TableStore:
    return TableStore.in_scratch(spark, "stream")
