"""Tests for the fully normalized schema. All dump text is synthetic."""

import json
from pathlib import Path

import pytest

from creditloom import LoanBook, TableStore
from creditloom.cli import main
from creditloom.cli.commands import EXIT_BATCHES_STOPPED
from creditloom.plans.dashboard import queries as dashboard
from creditloom.plans.dashboard import sql as dashboard_sql
from creditloom.plans.ingest import layouts, ordered
from creditloom.plans.ingest import queries as ingest
from creditloom.plans.ingest import sql as ingest_sql
from creditloom.plans.ingest.database_restore import restore_database
from creditloom.plans.sql import CATALOG, fold_case_and_accents, parse_term_months
from creditloom.sources.book import make_table_reader
from creditloom.sources.dump_files import read_database_dumps
from creditloom.sources.normalized import NORMALIZED_TABLES
from creditloom.sources.schema import SOURCE_TABLES
from tests.compare import assert_matches_sql, assert_same_rows, to_rows

CORE_REPORTS = (
    "yearly_risk_appetite",
    "best_paying_profiles",
    "purpose_delinquency",
    "dti_delinquency",
    "state_volume_risk",
)
TUPLES = {
    "borrower": "(1,'walk-in')",
    "dim_state": "(4,'NM'),(5,'ZZ')",
    "dim_home_ownership": "(2,'RENT')",
    "dim_term": "(1,48)",
    "dim_grade": "(3,'E')",
    "dim_sub_grade": "(8,'E2',3)",
    "dim_emp_length": "(6,7,'seven years')",
    "dim_emp_title": r"(9,'Baker\'s aide')",
    "dim_initial_list_status": "(2,'w')",
    "listing": "(5,2,'/offers/5')",
    "application": "(1,1,'W','k','2020-01-01',NULL,NULL,NULL,NULL,NULL,5)",
    "loan": "(7,1,NULL,'2020-01-05',NULL,8,3,1)",
    "loan_terms": "(7,900,800,800,25.5,9.5)",
    "employment": "(1,9,6,2),(2,404,NULL,NULL)",
    "applicant_financials_snapshot": "(1,52000.00,NULL,12.50,NULL)",
    "credit_history_snapshot": "(2,'0000-00-00',NULL,0,0,NULL,NULL,NULL,0,9,4,1200,30.5)",
}


@pytest.fixture
def dumps_dir(tmp_path) -> Path:
    """Write a single database export with one dump file per table, spread across numbered directories."""
    for index, name in enumerate(NORMALIZED_TABLES):
        insert_sql = (
            f"INSERT INTO `{name}` VALUES {TUPLES[name]};\n" if name in TUPLES else ""
        )
        dump_path = tmp_path / "dumps" / f"disk{index % 3}" / f"books_{name}.sql"
        dump_path.parent.mkdir(parents=True, exist_ok=True)
        dump_path.write_text(
            f"/*!50503 SET NAMES utf8 */;\nLOCK TABLES `{name}` WRITE;\n{insert_sql}UNLOCK TABLES;\n"
        )
    return tmp_path / "dumps"


def test_tables_are_ordered_by_foreign_key_dependency():
    table_by_key = {}
    for table in NORMALIZED_TABLES.values():
        table_by_key.setdefault(table.key, table.name)
        assert {column for column in table.columns if column.endswith("_id")} - {
            "decision_id"
        } <= set(table_by_key)
    assert len(NORMALIZED_TABLES) == 31


@pytest.mark.usefixtures("without_auto_broadcast")
def test_normalize_consolidate_round_trip_only_standardizes_job_titles(
    spark, hostile_dir, store
):
    source_book = LoanBook.open(spark, hostile_dir)
    layouts.normalize(source_book, store)
    book = layouts.consolidate_tables(
        spark,
        make_table_reader(spark, store.root, NORMALIZED_TABLES),
        source_book["lookup_code"],
    )
    canonical_title = f"arg_min(emp_title, application_id) OVER (PARTITION BY {fold_case_and_accents('emp_title')})"
    reference_queries = {name: f"FROM {name}" for name in SOURCE_TABLES}
    reference_queries["employment"] = (
        f"SELECT * REPLACE ({canonical_title} AS emp_title) FROM employment"
    )
    for name, query in reference_queries.items():
        assert_matches_sql(book[name], hostile_dir, query)
    lookup_query = f"""
        SELECT code_id, lookup_name, if(lookup_name = 'term', {parse_term_months("code")}::VARCHAR, code) AS code,
               first(display_name) OVER (PARTITION BY lookup_name, code ORDER BY code_id) AS display_name,
               if(lookup_name = 'sub_grade', grade_id, NULL) AS grade_id,
               if(lookup_name = 'emp_length', emp_years, NULL) AS emp_years
        FROM {CATALOG}
    """
    is_code_unchanged = "lookup_name <> 'term' OR code IN ('36', '60')"
    lookup_df = book["lookup_code"].drop("added_in")
    assert_matches_sql(
        lookup_df.filter(is_code_unchanged),
        hostile_dir,
        f"FROM ({lookup_query}) WHERE {is_code_unchanged}",
    )
    assert_matches_sql(
        lookup_df.drop("display_name"),
        hostile_dir,
        f"SELECT * EXCLUDE (display_name) FROM ({lookup_query})",
    )


def test_dashboard_results_are_unchanged_on_consolidated_source(
    spark, sample_dir, store
):
    book = LoanBook.open(spark, sample_dir)
    layouts.consolidate(
        layouts.normalized(book).__getitem__, store, labels=book["lookup_code"]
    )
    for report_name in CORE_REPORTS:
        report_df = getattr(dashboard, report_name)(spark, store.root)
        assert_matches_sql(
            report_df,
            sample_dir,
            getattr(dashboard_sql, report_name.upper()),
            ordered=True,
        )


def test_restore_applies_labels_and_failed_rerun_publishes_nothing(
    spark, dumps_dir, source, tmp_path
):
    output_dir = str(tmp_path / "database")
    label_rows = [
        {
            "lookup_name": "home_ownership",
            "code": "RENT",
            "code_id": n,
            "display_name": f"#{n}",
        }
        for n in (8, 3)
    ]
    labels_df = LoanBook.open(spark, source(lookup_code=label_rows))["lookup_code"]
    (loan,) = (
        restore_database(
            read_database_dumps(spark, str(dumps_dir)), output_dir, labels_df
        )
        .loan_details()
        .collect()
    )
    assert {
        name: value for name, value in loan.asDict().items() if value is not None
    } == {
        **{
            "loan_id": 7,
            "application_id": 1,
            "application_date": "2020-01-01",
            "decision_date": "2020-01-05",
        },
        **{
            "external_borrower_key": "walk-in",
            "grade_code": "E",
            "sub_grade_code": "E2",
            "term_months": 48,
        },
        **{
            "emp_title": "Baker's aide",
            "original_text": "seven years",
            "years": 7,
            "annual_inc": 52_000,
            "dti": 12.5,
        },
        **{
            "home_ownership_code": "RENT",
            "home_ownership_name": "#3",
            "funded_amount": 800,
            "int_rate": 9.5,
        },
        **{"url": "/offers/5", "initial_list_status_code": "w"},
    }

    next(dumps_dir.glob("*/books_dim_term.sql")).write_text(
        "INSERT INTO `dim_term` VALUES (1,'ten');"
    )
    assert (
        main(["restore-database", str(dumps_dir), output_dir], spark)
        == EXIT_BATCHES_STOPPED
    )
    failure = TableStore(spark, f"{output_dir}/normalized").notes["stop"]
    assert (failure["source_table"], failure["reason"]) == (
        "dim_term",
        "term_months does not fit",
    )
    assert TableStore(spark, f"{output_dir}/source").version == 1


def test_restore_without_dumps_returns_no_loans(spark, empty_dir, tmp_path):
    result = restore_database(read_database_dumps(spark, empty_dir), str(tmp_path))
    assert result.stop["reason"] == "no file" and result.loan_details().isEmpty()


def test_restored_sample_database_matches_reference_sql(spark, sample_dir):
    assert_matches_sql(
        ingest.normalized_dump_restore(spark, sample_dir),
        sample_dir,
        ingest_sql.RESTORED_LOANS,
    )


def test_normalized_dumps_consolidate_into_source_tables(spark, dumps_dir, tmp_path):
    restored_dir = str(tmp_path / "restored")
    source_dir = str(tmp_path / "source")
    assert (
        main(
            ["restore", str(dumps_dir), restored_dir, "--normalized", "--one-batch"],
            spark,
        )
        == 0
    )
    assert main(["consolidate", restored_dir, source_dir], spark) == 0
    book = LoanBook.open(spark, source_dir)
    assert_same_rows(
        book["employment"], [(1, "Baker's aide", 6, 2), (2, None, None, None)]
    )
    snapshots_df = book["applicant_snapshot"].select(
        "application_id", "annual_inc", "earliest_cr_line"
    )
    assert_same_rows(snapshots_df, [(1, 52_000, None), (2, None, "0000-00-00")])
    assert_same_rows(
        book["lookup_code"].drop("added_in"),
        [
            (1, "term", "48", None, None, None),
            (2, "home_ownership", "RENT", "En arriendo", None, None),
            (3, "grade", "E", None, None, None),
            (4, "state", "NM", "Nuevo México", None, None),
            (5, "state", "ZZ", None, None, None),
            (6, "emp_length", "seven years", None, None, 7),
            (8, "sub_grade", "E2", None, 3, None),
        ],
    )


def test_missing_lookup_stops_restore_before_loans_are_loaded(spark, dumps_dir, store):
    next(dumps_dir.glob("*/books_dim_loan_status.sql")).unlink()
    assert (
        main(
            ["restore", str(dumps_dir), store.root, "--normalized", "--one-batch"],
            spark,
        )
        == EXIT_BATCHES_STOPPED
    )
    reopened_store = TableStore(spark, store.root)
    assert to_rows(
        ordered.get_batch_failures(reopened_store.read(ordered.LEDGER_TABLE))
    ) == [(0, "dim_loan_status", "missing", None, "no file")]
    assert (
        reopened_store.read("dim_grade").count(),
        reopened_store.read("loan").count(),
    ) == (1, 0)


def test_dashboard_builds_directly_from_normalized_dumps(spark, dumps_dir, tmp_path):
    output_path = tmp_path / "dashboard.json"
    assert (
        main(
            ["dashboard", str(output_path), "--dumps", str(dumps_dir), "--normalized"],
            spark,
        )
        == 0
    )
    (year_metrics,) = json.loads(output_path.read_text("utf-8"))["q1"]["series"]
    assert year_metrics == {
        "year": 2020,
        "avg_funded": 800,
        "avg_rate": 9.5,
        "high_risk_share": 1,
    }
