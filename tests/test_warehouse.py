import re
import shutil
from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloom import LoanBook
from creditloom.operators import sizing
from creditloom.operators.constraints import ConstraintViolation
from creditloom.plans.history.versions import UpdatedBook
from creditloom.plans.runs import get_last_run
from creditloom.plans.warehouse import audit, dimensions, metastore, titles
from creditloom.plans.warehouse.export import export_performance
from creditloom.plans.warehouse.load import JOB, Mode, load_warehouse
from creditloom.plans.warehouse.model import (
    CODE_LOOKUPS,
    FACTS,
    ORIGINATIONS,
    PERFORMANCE,
)
from creditloom.plans.warehouse.star import Warehouse
from creditloom.runtime.scratch import Scratch
from tests.compare import assert_same_rows, to_rows
from tests.sources import make_lookup_rows, other_ranges_untouched

SMALL_FACT = ORIGINATIONS.only("grade_key", "location_key", "funded_amount")


@pytest.fixture
def warehouse(store) -> Warehouse:
    return Warehouse(store)


@pytest.fixture
def book(spark, source):
    """Return a LoanBook factory whose application table defaults to a single row with ID 1."""
    return lambda **tables: LoanBook.open(
        spark, source(**{"application": [{"application_id": 1}], **tables})
    )


@pytest.fixture
def shuffles(capsys, without_auto_broadcast):
    """Return a function that lists the input columns of each shuffle in a DataFrame's physical plan."""

    def get_shuffle_columns(df: DataFrame) -> list[set[str]]:
        df.explain("formatted")
        inputs = re.findall(
            r"^\(\d+\) Exchange\nInput (.*)", capsys.readouterr().out, re.MULTILINE
        )
        return [set(re.findall(r"(\w+)#", columns)) for columns in inputs]

    return get_shuffle_columns


@pytest.fixture
def funded(book):
    """Return a factory that builds a LoanBook from a mapping of loan ID to funded amount."""
    return lambda amounts: book(
        loan=[{"loan_id": key} for key in amounts],
        loan_terms=[
            {"loan_id": key, "funded_amount": amount} for key, amount in amounts.items()
        ],
    )


def collect_warehouse_rows(warehouse: Warehouse) -> list[list[tuple]]:
    tables = [
        warehouse.members(*CODE_LOOKUPS),
        warehouse.calendar(),
        warehouse.locations(),
        *map(warehouse.fact, FACTS),
    ]
    return [sorted(to_rows(table), key=repr) for table in tables]


@pytest.mark.usefixtures("small_ranges")
def test_load_is_idempotent(spark, hostile_dir, warehouse):
    source = LoanBook.open(spark, hostile_dir)
    load_warehouse(source, warehouse, Mode.UPSERT)
    initial_rows = collect_warehouse_rows(warehouse)
    load_warehouse(source, warehouse, Mode.FULL)
    assert collect_warehouse_rows(warehouse) == initial_rows

    updated_book = UpdatedBook(source)
    warehouse_copy = Warehouse.at(
        spark, shutil.copytree(warehouse.store.root, f"{warehouse.store.root}-twin")
    )
    load_warehouse(updated_book, warehouse, Mode.UPSERT)
    merged_rows = collect_warehouse_rows(warehouse)
    load_warehouse(updated_book, warehouse, Mode.UPSERT)
    assert (
        collect_warehouse_rows(Warehouse.at(spark, warehouse.store.root))
        == merged_rows
        != initial_rows
    )

    load_warehouse(updated_book.changed_loans(), warehouse_copy, Mode.UPSERT)
    assert collect_warehouse_rows(warehouse_copy) == merged_rows


@pytest.mark.usefixtures("small_ranges")
def test_single_loan_update_rewrites_one_key_range_per_fact(book, warehouse):
    update = {
        "update_id": 1,
        "loan_id": 100,
        "application_id": 100,
        "funded_amount": 5,
        "last_pymnt_d": "2030-01-01",
    }
    source = book(
        application=[{"application_id": key} for key in range(300)],
        loan=[{"loan_id": key, "application_id": key} for key in range(300)],
        hardship_case=[{"loan_id": key} for key in range(300)],
        loan_update=[update],
    )
    store = warehouse.store
    updated_book = UpdatedBook(source)
    load_warehouse(source, warehouse)
    with other_ranges_untouched(store, {fact.name: 100 for fact in FACTS}):
        load_warehouse(updated_book.changed_loans(), warehouse, Mode.UPSERT)
    assert [
        updated_book.changed_loans()[name].count()
        for name in ("application", "hardship_case")
    ] == [1, 1]
    assert to_rows(
        warehouse.fact(ORIGINATIONS).agg(F.count("*"), F.sum("funded_amount"))
    ) == [(300, 5)]

    locations_after_delta = {name: set(store.locations(name)) for name in store.names}
    load_warehouse(updated_book, warehouse, Mode.UPSERT)
    assert {
        name: set(store.locations(name)) for name in store.names
    } == locations_after_delta


def test_upsert_detects_changes_without_shuffling_fact_rows(
    funded, book, warehouse, shuffles, monkeypatch
):
    fact = ORIGINATIONS.only("application_date_id", "funded_amount")
    source = funded({1: 10, 2: 10})
    feed = book(
        loan_update=[
            {"update_id": key, "loan_id": key, "funded_amount": 5} for key in (2, 3)
        ]
    )
    updated_book = UpdatedBook(source.replace({"loan_update": feed["loan_update"]}))
    load_warehouse(source, warehouse, facts=[fact])
    materialized_dfs, original_keep = [], Scratch.keep
    monkeypatch.setattr(
        Scratch,
        "keep",
        lambda scratch, df: materialized_dfs.append(df) or original_keep(scratch, df),
    )
    merged_df = load_warehouse(updated_book, warehouse, Mode.UPSERT, [fact]).facts[
        fact.name
    ]
    assert_same_rows(
        merged_df.drop("application_date_id"),
        [(1, 10, "unchanged"), (2, 5, "updated"), (3, 5, "inserted")],
    )
    shuffle_columns = [columns for df in materialized_dfs for columns in shuffles(df)]
    assert shuffle_columns and not any(
        "application_date_id" in columns for columns in shuffle_columns
    )


@pytest.mark.usefixtures("small_ranges", "without_auto_broadcast")
@pytest.mark.parametrize("small_bytes", [0, sizing.SMALL_TABLE_BYTES])
def test_upsert_writes_changed_and_unchanged_rows_to_separate_files(
    funded, warehouse, monkeypatch, small_bytes
):
    fact = ORIGINATIONS.only("funded_amount")
    amounts = dict.fromkeys(range(100), 10)
    updated_amounts = amounts | dict.fromkeys(range(0, 100, 10), 5)
    load_warehouse(funded(amounts), warehouse, facts=[fact])
    monkeypatch.setattr(sizing, "SMALL_TABLE_BYTES", small_bytes)
    load_warehouse(funded(updated_amounts), warehouse, Mode.UPSERT, [fact])
    assert_same_rows(warehouse.fact(fact), list(updated_amounts.items()))
    file_amount_pairs = set(
        to_rows(warehouse.fact(fact).select(F.input_file_name(), "funded_amount"))
    )
    assert len(file_amount_pairs) == len({file for file, _ in file_amount_pairs})


@pytest.mark.usefixtures("small_ranges")
@pytest.mark.parametrize("small_bytes", [0, sizing.SMALL_TABLE_BYTES])
def test_upsert_reports_actions_without_shuffling_entire_fact(
    funded, warehouse, shuffles, monkeypatch, small_bytes
):
    fact = ORIGINATIONS.only("funded_amount")
    load_warehouse(funded(dict.fromkeys(range(100), 10)), warehouse, facts=[fact])
    monkeypatch.setattr(sizing, "SMALL_TABLE_BYTES", small_bytes)
    merged_df = load_warehouse(
        funded({-1: 5, 0: None, 1: 10}), warehouse, Mode.UPSERT, [fact]
    ).facts[fact.name]
    expected_incoming_rows = [
        (-1, 5, "inserted"),
        (0, None, "updated"),
        (1, 10, "unchanged"),
    ]
    assert_same_rows(
        merged_df, expected_incoming_rows + [(key, 10, "kept") for key in range(2, 100)]
    )
    if small_bytes:
        assert not shuffles(merged_df)
    else:
        assert "_bits" in merged_df._jdf.queryExecution().sparkPlan().toString()


def test_load_never_drops_existing_fact_columns(book, warehouse):
    def make_book(amount: int, *loan_ids: int) -> LoanBook:
        terms = [
            {"loan_id": key, "funded_amount": amount, "requested_amount": amount}
            for key in loan_ids
        ]
        return book(loan=[{"loan_id": key} for key in loan_ids], loan_terms=terms)

    narrow_fact = ORIGINATIONS.only("funded_amount")
    load_warehouse(
        make_book(10, 1, 2),
        warehouse,
        facts=[ORIGINATIONS.only("requested_amount", "funded_amount")],
    )
    load_warehouse(make_book(99, 2, 3), warehouse, Mode.UPSERT, [narrow_fact])
    with pytest.raises(ConstraintViolation, match="would drop requested_amount"):
        load_warehouse(make_book(7, 1), warehouse, Mode.FULL, [narrow_fact])
    with pytest.raises(ConstraintViolation, match="can add int_rate"):
        load_warehouse(
            make_book(7, 1), warehouse, Mode.UPSERT, [ORIGINATIONS.only("int_rate")]
        )
    assert_same_rows(
        warehouse.fact(ORIGINATIONS), [(1, 10, 10), (2, 10, 99), (3, None, 99)]
    )


def test_sql_filters_on_term_months_and_years_as_numbers(spark, book, warehouse):
    source = book(
        loan=[{"loan_id": key, "term_id": key} for key in (1, 2, 3)],
        employment=[{"application_id": 1, "emp_length_id": 1}],
        lookup_code=make_lookup_rows("term", "9", "120", "long")
        + make_lookup_rows("emp_length", "a decade", emp_years=10),
    )
    load_warehouse(
        source,
        warehouse,
        facts=[ORIGINATIONS.only("term_key", "employment_length_key")],
    )
    warehouse.register_views()
    query = """
        SELECT loan_id, term_months, years, original_text
        FROM fact_originations JOIN dim_term USING (term_key) JOIN dim_employment_length USING (employment_length_key)
        WHERE dim_term.term_months > 36 AND years > 9
    """
    assert to_rows(spark.sql(query)) == [(2, 120, 10, "a decade")]


def test_existing_dimension_members_keep_spelling_and_surrogate_key(book, warehouse):
    tables = {
        "loan": [{"loan_id": 1, "grade_id": 1}, {"loan_id": 2, "grade_id": 2}],
        "application_address": [{"application_id": 1, "state_id": 1}],
    }
    load_warehouse(
        book(
            **tables,
            lookup_code=make_lookup_rows("grade", "É", "e")
            + make_lookup_rows("state", "Ña"),
        ),
        warehouse,
        facts=[SMALL_FACT],
    )
    renumbered_book = book(
        **tables,
        lookup_code=make_lookup_rows("grade", "A", "E")
        + make_lookup_rows("state", "NA"),
    )
    load_warehouse(renumbered_book, warehouse, facts=[SMALL_FACT])
    assert_same_rows(
        warehouse.dimension("grade").select("grade_key", "grade_code"),
        [(1, "É"), (2, "A")],
    )
    assert_same_rows(
        warehouse.resolve(warehouse.fact(SMALL_FACT)),
        [(1, "A", "Ña", None, None), (2, "É", "Ña", None, None)],
    )
    assert audit.reconcile(renumbered_book, warehouse).count() == 2


def test_invalid_date_nulls_all_columns_from_joined_row(book, warehouse):
    source = book(
        loan=[
            {"loan_id": 1},
            {"loan_id": 2},
            {"loan_id": 3, "decision_date": "0000-00-00"},
        ],
        payment_status_snapshot=[
            {
                "loan_id": 1,
                "last_pymnt_d": "2020-01-02",
                "next_pymnt_d": None,
                "total_pymnt": 5,
            },
            {
                "loan_id": 2,
                "last_pymnt_d": "2020-01-02",
                "next_pymnt_d": "0000-00-00",
                "total_pymnt": 5,
            },
        ],
    )
    load_warehouse(
        source,
        warehouse,
        facts=[PERFORMANCE.only("last_payment_date_id", "total_pymnt")],
    )
    assert_same_rows(
        warehouse.fact(PERFORMANCE), [(1, 20200102, Decimal(5)), (2, None, None)]
    )


def test_missing_source_table_fails_load_before_writing(spark, source, warehouse):
    source_dir = source()
    Path(source_dir, "hardship_case.parquet").unlink()
    with pytest.raises(FileNotFoundError, match="hardship_case"):
        load_warehouse(LoanBook.open(spark, source_dir), warehouse)
    assert not Path(warehouse.store.root).exists()


def test_fact_with_duplicate_keys_is_not_published(spark, book, warehouse):
    load_warehouse(book(loan=[{"loan_id": 1}]), warehouse, facts=[SMALL_FACT])
    with pytest.raises(ConstraintViolation, match="loan_id. is unique"):
        load_warehouse(
            book(loan=[{"loan_id": 2}, {"loan_id": 2}]), warehouse, facts=[SMALL_FACT]
        )
    reader = Warehouse.at(spark, warehouse.store.root)
    assert to_rows(reader.fact(SMALL_FACT).select("loan_id")) == [(1,)]
    assert get_last_run(reader.store, JOB)["status"] == "failed"


def test_audit_detects_key_violations_introduced_after_load(book, warehouse):
    load_warehouse(
        book(
            loan=[{"loan_id": 1, "grade_id": 1}],
            lookup_code=make_lookup_rows("grade", "A"),
        ),
        warehouse,
    )
    store = warehouse.store
    store.publish(
        "dim_grade", warehouse.members("grade").withColumn("surrogate_key", F.lit(2))
    )
    store.commit(
        append={
            PERFORMANCE.name: store.stage(PERFORMANCE.name, warehouse.fact(PERFORMANCE))
        }
    )
    assert_same_rows(
        audit.find_key_violations(warehouse),
        [
            ("fact_originations.grade_key refers to dim_grade", "1", 1),
            ("fact_performance_snapshot(loan_id) is unique", '{"loan_id":1}', 2),
        ],
    )


def test_failed_load_preserves_existing_rows_and_resumes_from_failed_fact(
    spark, book, warehouse
):
    facts = [ORIGINATIONS.only(), PERFORMANCE.only("total_pymnt")]

    def count_fact_rows() -> list[int]:
        reader = Warehouse.at(spark, warehouse.store.root)
        return [reader.fact(fact).count() for fact in facts]

    load_warehouse(book(loan=[{"loan_id": 1}]), warehouse, facts=facts)
    updated_book = book(loan=[{"loan_id": 2}], payment_status_snapshot=[{"loan_id": 2}])
    unreadable_df = updated_book["payment_status_snapshot"].withColumn(
        "total_pymnt", F.raise_error("bad disk").cast("decimal(16,2)")
    )
    with pytest.raises(Exception, match="bad disk"):
        load_warehouse(
            updated_book.replace({"payment_status_snapshot": unreadable_df}),
            warehouse,
            Mode.UPSERT,
            facts,
        )
    assert count_fact_rows() == [2, 1]
    result = load_warehouse(
        updated_book,
        Warehouse.at(spark, warehouse.store.root),
        Mode.UPSERT,
        facts,
        resume=True,
    )
    assert list(result.facts) == [PERFORMANCE.name] and count_fact_rows() == [2, 2]


def test_uncommitted_files_from_interrupted_write_are_ignored(spark, book, warehouse):
    source = book(loan=[{"loan_id": 1}])
    load_warehouse(source, warehouse, facts=[SMALL_FACT])
    (committed_dir,) = Path(warehouse.store.root, SMALL_FACT.name).iterdir()
    shutil.copytree(committed_dir, committed_dir.with_name("write-killed"))
    reopened_warehouse = Warehouse.at(spark, warehouse.store.root)
    result = load_warehouse(
        source, reopened_warehouse, Mode.UPSERT, [SMALL_FACT], resume=True
    )
    assert to_rows(result.facts[SMALL_FACT.name].select("loan_id", "action")) == [
        (1, "unchanged")
    ]


def test_reconciliation_fails_on_unexplained_mismatch(book, warehouse):
    load_warehouse(
        book(loan=[{"loan_id": 1}], loan_terms=[{"loan_id": 1, "funded_amount": 10}]),
        warehouse,
        facts=[SMALL_FACT],
    )
    with pytest.raises(ConstraintViolation, match="reconciles"):
        audit.reconcile(
            book(
                loan=[{"loan_id": 1}], loan_terms=[{"loan_id": 1, "funded_amount": 11}]
            ),
            warehouse,
        )


@pytest.mark.parametrize(
    ("day", "first", "last"),
    [
        ("0000-00-00", date(2007, 1, 1), date(2030, 12, 31)),
        ("0001-01-02", date(1, 1, 1), date(2, 1, 2)),
        ("1582-10-10", date(1581, 10, 10), date(1583, 10, 10)),
        ("9999-12-30", date(9998, 12, 30), date(9999, 12, 31)),
    ],
)
def test_calendar_matches_python_datetime_at_boundaries(
    book, warehouse, day, first, last
):
    dimensions.load_calendar(
        warehouse,
        dimensions.get_date_span(book(application=[{"application_date": day}])),
    )
    expected_dates = [
        date.fromordinal(ordinal)
        for ordinal in range(first.toordinal(), last.toordinal() + 1)
    ]
    assert_same_rows(
        warehouse.calendar().select(
            "full_date", "month_name", "day_name", "day_of_week", "week_of_year"
        ),
        [
            (
                d,
                d.strftime("%B"),
                d.strftime("%A"),
                d.isoweekday() % 7 + 1,
                d.isocalendar().week,
            )
            for d in expected_dates
        ],
    )


def test_normalized_employment_references_title_catalog(book, store):
    raw_titles = {5: "Técnico", 2: "nurse", 7: "TECNICO", 9: None, 8: "", 3: "nurse "}
    source = book(
        employment=[
            {"application_id": key, "emp_title": title}
            for key, title in raw_titles.items()
        ]
    )
    catalog_df = titles.normalize_titles(source["employment"], store)
    assert_same_rows(
        catalog_df.select("emp_title_id", "emp_title"),
        [(1, "nurse"), (2, "nurse "), (3, "Técnico"), (4, "")],
    )
    normalized_df = store.read(titles.NORMALIZED_EMPLOYMENT).select(
        "application_id", "emp_title_id"
    )
    assert_same_rows(normalized_df, [(2, 1), (3, 2), (5, 3), (7, 3), (8, 4), (9, None)])


def test_export_overwrites_previous_output(book, warehouse, tmp_path):
    fact = PERFORMANCE.only("pymnt_plan", "debt_settlement_flag")
    for loan_id in (1, 2):
        source = book(
            loan=[{"loan_id": loan_id}],
            payment_status_snapshot=[{"loan_id": loan_id, "pymnt_plan": 2}],
        )
        load_warehouse(source, warehouse, facts=[fact])
        exported_df = export_performance(warehouse, str(tmp_path / "export"))
    assert to_rows(exported_df) == [(2, True, None)]
    csv_path = (
        exported_df.select(F.input_file_name()).first()[0].removeprefix("file://")
    )
    assert (
        Path(csv_path).read_text()
        == "loan_id,pymnt_plan,debt_settlement_flag\n2,true,\n"
    )


@pytest.mark.usefixtures("without_auto_broadcast")
def test_deployed_views_reflect_latest_load_and_join_without_shuffle(
    spark, book, warehouse, capsys
):
    spark.sql("CREATE DATABASE lending")
    facts = [ORIGINATIONS.only("funded_amount"), PERFORMANCE.only("total_pymnt")]
    for loan_ids in ([1], [2, 3]):
        load_warehouse(
            book(loan=[{"loan_id": key} for key in loan_ids]), warehouse, facts=facts
        )
        metastore.deploy(warehouse, "lending", buckets=4)
    joined_df = spark.table("lending.fact_originations").join(
        spark.table("lending.fact_performance_snapshot"), "loan_id"
    )
    joined_df.explain()
    assert "Exchange" not in capsys.readouterr().out
    assert_same_rows(joined_df, [(2, None, None), (3, None, None)])
