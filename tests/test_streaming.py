"""Test streaming jobs with out-of-order input, duplicate records and crash recovery."""

import random
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from creditloom import LoanBook, TableStore
from creditloom.operators.constraints import enforce_constraints
from creditloom.plans.warehouse.facts import find_fact_violations
from creditloom.plans.warehouse.model import PERFORMANCE
from creditloom.plans.warehouse.star import Warehouse
from creditloom.streaming import queries, sql
from creditloom.streaming.alerts import DelinquencyAlerts
from creditloom.streaming.daily_status import DailyStatus
from creditloom.streaming.decisions import ApplicationDecisions, union_events
from creditloom.streaming.dump_ingest import REFUSED, DumpIngest
from creditloom.streaming.exposure import StateExposure
from creditloom.streaming.inputs import read_landing_stream
from creditloom.streaming.performance import LivePerformance
from tests.compare import (
    assert_matches_sql,
    assert_same_rows,
    assert_same_tables,
    run_duckdb,
    to_rows,
)
from tests.sources import (
    STATUS_ID,
    STATUSES,
    make_arrow_table,
    make_lookup_rows,
    make_dump_file,
    other_ranges_untouched,
)

JOBS = {
    "dumps": (
        lambda store, book: DumpIngest(store),
        ["dump_file"],
        sql.STREAM_DUMP_INGEST,
    ),
    "performance": (LivePerformance, ["loan_update"], sql.STREAM_UPSERT_PERFORMANCE),
    "daily": (
        lambda store, book: DailyStatus(store, book.catalog),
        ["loan_update"],
        sql.STREAM_DAILY_STATUS,
    ),
    "alerts": (
        lambda store, book: DelinquencyAlerts(store, book.catalog),
        ["loan_update"],
        sql.STREAM_DELINQUENCY_ALERTS,
    ),
    "exposure": (StateExposure, ["loan_update"], sql.STREAM_STATE_EXPOSURE),
    "decisions": (
        lambda store, book: ApplicationDecisions(store),
        ["application", "loan"],
        sql.STREAM_APPLICATION_DECISIONS,
    ),
}

OUTPUTS = {
    "dumps": "employment",
    "performance": "fact_performance_live",
    "daily": "daily_status",
    "alerts": "alerts",
    "exposure": "state_exposure",
    "decisions": "outcomes",
}


class CrashAfterCommitStore(TableStore):
    """When ``is_armed`` is set, simulate a crash after a batch is committed but before Spark checkpoints it."""

    is_armed = False

    def commit(self, replace=None, append=None, notes=None):
        super().commit(replace, append, notes)
        if self.is_armed and replace:
            raise ConnectionError("power cut")


@pytest.fixture
def rows(spark):
    return lambda table, *records: spark.createDataFrame(
        make_arrow_table(table, records)
    )


@pytest.mark.usefixtures("small_ranges")
@pytest.mark.parametrize("name", JOBS)
def test_results_unaffected_by_reordering_duplicates_compaction_and_crash(
    spark, hostile, hostile_dir, tmp_path, monkeypatch, name
):
    monkeypatch.setattr("creditloom.sources.ranges.MAX_FOLDERS_PER_RANGE", 2)
    make_job, tables, statement = JOBS[name]
    book = LoanBook.open(spark, hostile_dir)
    root = str(tmp_path / "job")
    rng = random.Random(5)
    shuffled_records = {
        table: rng.sample(hostile[table], len(hostile[table])) for table in tables
    }

    def land_batch(batch_number: int, start_fraction: float, end_fraction: float):
        for table, records in shuffled_records.items():
            (tmp_path / table).mkdir(exist_ok=True)
            batch = records[
                int(start_fraction * len(records)) : int(end_fraction * len(records))
            ]
            pq.write_table(
                make_arrow_table(table, batch),
                tmp_path / table / f"{batch_number}.parquet",
            )
        streams = [
            read_landing_stream(spark, str(tmp_path / table), table, files_per_batch=1)
            for table in tables
        ]
        return union_events(*streams) if name == "decisions" else streams[0]

    job = make_job(CrashAfterCommitStore(spark, root), book)
    job.store.is_armed = True
    with pytest.raises(StreamingQueryException, match="power cut"):
        job.catch_up(land_batch(1, 0.0, 0.4))
    land_batch(2, 0.3, 0.8)
    job = make_job(TableStore(spark, root), book)
    result_df = Warehouse(job.store).resolve(job.catch_up(land_batch(3, 0.7, 1.0)))
    expected = run_duckdb(hostile_dir, statement)
    assert_same_tables(result_df.select(*expected.column_names).toArrow(), expected)

    def count_stored_rows() -> dict[str, int]:
        folders_by_table = {
            table: map(Path, job.store.locations(table))
            for table in job.store.names
            if table != "dim_date"
        }
        return {
            table: sum(
                pq.read_metadata(file).num_rows
                for folder in folders
                for file in folder.glob("*.parquet")
            )
            for table, folders in folders_by_table.items()
        }

    counts_before_replay = count_stored_rows()
    source_dfs = [book[table] for table in tables]
    job.apply(union_events(*source_dfs) if name == "decisions" else source_dfs[0])
    assert count_stored_rows() == counts_before_replay
    parquet_df = Warehouse(job.store).resolve(
        spark.read.parquet(*job.store.locations(OUTPUTS[name]))
    )
    assert_same_tables(parquet_df.select(*expected.column_names).toArrow(), expected)


def test_batch_committed_before_crash_is_not_reprocessed(spark, hostile_dir, tmp_path):
    catalog = LoanBook.open(spark, hostile_dir).catalog
    root = str(tmp_path / "job")
    (tmp_path / "feed").mkdir()
    pq.write_table(
        make_arrow_table("loan_update", [{"update_id": 1, "loan_id": 1}]),
        tmp_path / "feed" / "1.parquet",
    )
    stream_df = read_landing_stream(spark, str(tmp_path / "feed"), "loan_update")
    crashing_store = CrashAfterCommitStore(spark, root)
    crashing_store.is_armed = True
    with pytest.raises(StreamingQueryException, match="power cut"):
        DailyStatus(crashing_store, catalog).catch_up(stream_df)
    DailyStatus(TableStore(spark, root), catalog).catch_up(stream_df)
    assert TableStore(spark, root).version == 1
    Path(root, "_stream").rename(tmp_path / "earlier-checkpoint")
    DailyStatus(TableStore(spark, root), catalog).catch_up(stream_df)
    assert TableStore(spark, root).version == 2


@pytest.mark.usefixtures("small_ranges")
@pytest.mark.parametrize(
    ("name", "keys"),
    [
        ("performance", {"fact_performance_live": 100}),
        ("exposure", {"positions": 100}),
        ("alerts", {"update_history": 100}),
        ("decisions", {"events": 100, "outcomes": 100}),
        ("daily", {"sightings": (date(1999, 1, 1) - date(1970, 1, 1)).days << 32}),
    ],
)
def test_late_record_is_applied_and_touches_only_its_range_partition(
    spark, hostile_dir, store, rows, name, keys
):
    make_job, tables, _ = JOBS[name]
    book = LoanBook.open(spark, hostile_dir)
    job = make_job(store, book)
    if name == "decisions":
        job.apply(
            union_events(
                *(book[table].filter("application_id <> 100") for table in tables)
            )
        )
        late_df = union_events(
            rows(
                "application", {"application_id": 100, "application_date": "1999-01-01"}
            ),
            rows("loan"),
        )
    else:
        job.apply(book["loan_update"].filter("loan_id <> 100"))
        late_df = rows(
            "loan_update",
            {"update_id": -99, "loan_id": 100, "exported_at": "1999-01-01"},
        )
    snapshots = {table: store.read(table) for table in keys}
    with other_ranges_untouched(store, keys):
        job.apply(late_df)
    assert not any(
        store.read(table).exceptAll(snapshot_df).isEmpty()
        for table, snapshot_df in snapshots.items()
    )


def test_multi_file_table_is_replayed_in_place(spark, hostile, source):
    data_dir = source(lookup_code=hostile["lookup_code"])
    updates_path = Path(data_dir, "loan_update.parquet")
    updates_path.unlink()
    updates_path.mkdir()
    for part in range(5):
        pq.write_table(
            make_arrow_table("loan_update", hostile["loan_update"][part::5]),
            updates_path / f"{part}.parquet",
        )
    assert_matches_sql(
        queries.stream_daily_status(spark, data_dir), data_dir, sql.STREAM_DAILY_STATUS
    )


def test_late_updates_raise_and_retract_alerts(spark, source, store, rows):
    job = DelinquencyAlerts(
        store,
        LoanBook.open(
            spark, source(lookup_code=make_lookup_rows("loan_status", *STATUSES))
        ).catalog,
    )

    def apply_and_get_alerts(day: int, status: str, **overrides) -> list[tuple]:
        update = {
            "update_id": day,
            "loan_id": 1,
            "exported_at": f"2021-07-{day:02d}",
            "loan_status_id": STATUS_ID[status],
        }
        job.apply(rows("loan_update", update | overrides))
        return to_rows(job.result().select("update_id", "previous_update_id"))

    assert apply_and_get_alerts(20, "Default") == []
    assert apply_and_get_alerts(10, "Current") == [(20, 10)]
    assert apply_and_get_alerts(5, "Current") == [(20, 10)]
    assert apply_and_get_alerts(15, "Current", is_deleted=True) == []
    assert apply_and_get_alerts(17, "Current") == [(20, 17)]
    assert apply_and_get_alerts(18, "In Grace Period") == [(18, 17)]


def test_decision_join_window_is_inclusive_regardless_of_arrival_order(store, rows):
    job = ApplicationDecisions(store)

    def apply_and_get_outcomes(
        application_dates: dict[int, str], decision_dates: dict[int, str]
    ) -> list[tuple]:
        applications = [
            {"application_id": key, "application_date": day}
            for key, day in application_dates.items()
        ]
        loans = [
            {"loan_id": key, "application_id": key, "decision_date": day}
            for key, day in decision_dates.items()
        ]
        job.apply(
            union_events(rows("application", *applications), rows("loan", *loans))
        )
        return sorted(
            to_rows(job.result().select("application_id", "days_to_decision"))
        )

    assert apply_and_get_outcomes(
        {1: "2020-01-01", 2: "2019-12-31"}, {3: "2015-06-01"}
    ) == [(1, None), (2, None)]
    assert apply_and_get_outcomes({}, {1: "2020-01-31", 2: "2020-01-31"}) == [
        (1, 30),
        (2, None),
    ]
    assert apply_and_get_outcomes({3: "2015-06-01", 1: "2020-01-01"}, {}) == [
        (1, 30),
        (2, None),
        (3, 0),
    ]


def test_live_fact_has_all_columns_and_date_dimension_covers_its_dates(
    spark, source, store, rows
):
    hardship_case = {"loan_id": 2, "hardship_status_id": 1, "hardship_dpd": 9}
    book = LoanBook.open(
        spark,
        source(
            hardship_case=[hardship_case],
            lookup_code=make_lookup_rows("hardship_status", "RUNNING"),
        ),
    )
    job = LivePerformance(store, book)
    job.apply(
        rows(
            "loan_update", {"update_id": 1, "loan_id": 2, "last_pymnt_d": "2040-05-06"}
        )
    )
    result_df = job.result().select(
        "last_payment_date_id", "hardship_status_key", "hardship_dpd"
    )
    assert to_rows(Warehouse(store).resolve(result_df)) == [(20400506, "RUNNING", 9)]
    enforce_constraints(
        find_fact_violations(job.result(), PERFORMANCE, Warehouse(store))
    )


def test_dump_ingest_prefers_lowest_file_name_and_deduplicates_rejections(store, rows):
    job = DumpIngest(store)
    # Synthetic dumps: the second tuple in b.sql has too few values, and 0.sql is truncated.
    dump_b = make_dump_file(
        "employment", "(1,'late name',NULL,NULL)", "(2)", file="b.sql"
    )
    dump_a = make_dump_file("employment", "(1,'NULL',3,NULL)", file="a.sql")
    truncated_dump = {
        **dump_a,
        "file_name": "0.sql",
        "sql_text": dump_a["sql_text"][:-3],
    }
    job.apply(rows("dump_file", dump_b, truncated_dump))
    job.apply(rows("dump_file", dump_b, truncated_dump, dump_a))
    assert to_rows(job.result()) == [(1, "NULL", 3, None, "a.sql")]
    assert to_rows(job.book(rows("lookup_code"))["employment"]) == [
        (1, "NULL", 3, None)
    ]
    rejected_df = store.read(REFUSED.name).select("file_name", "reason")
    assert_same_rows(
        rejected_df,
        [("0.sql", "broken statement"), ("b.sql", "wrong number of values")],
    )
