import json
import re
import shutil
from pathlib import Path

import pytest

from creditloom import LoanBook, TableStore
from creditloom.cli import main
from creditloom.cli.commands import EXIT_BATCHES_STOPPED, EXIT_FAILED
from creditloom.plans.dashboard.sql import YEARLY_RISK_APPETITE
from creditloom.plans.runs import Run
from creditloom.registry import QUERIES
from creditloom.streaming.alerts import DelinquencyAlerts
from creditloom.streaming.sql import STREAM_DELINQUENCY_ALERTS
from tests.compare import assert_matches_sql, to_rows
from tests.sources import make_lookup_rows, make_dump_file


@pytest.fixture
def run(spark):
    return lambda *args: main([str(arg) for arg in args], spark)


@pytest.fixture
def dumps_dir(tmp_path) -> Path:
    """Write an incomplete batch of synthetic dumps for one branch, containing only three files."""
    files = [
        make_dump_file(
            "application", "(1,1,'W','k','2020-01-01',NULL,1,NULL,NULL,NULL,NULL)"
        ),
        make_dump_file("loan", "(7,1,NULL,'2020-01-05',NULL,NULL,NULL,NULL)"),
        make_dump_file("loan_terms", "(7,900,800,800,25.5,9.5)"),
    ]
    (tmp_path / "dumps" / "1").mkdir(parents=True)
    for file in files:
        (tmp_path / "dumps" / file["file_name"]).write_text(file["sql_text"])
    return tmp_path / "dumps"


def test_loads_dump_files_into_queryable_warehouse(
    spark, run, dumps_dir, source, tmp_path
):
    tables_dir = tmp_path / "tables"
    warehouse_dir = tmp_path / "warehouse"
    assert (
        run(
            "load-dumps",
            dumps_dir,
            tables_dir,
            "--catalog",
            source(lookup_code=make_lookup_rows("purpose", "boat")),
        )
        == 0
    )
    assert run("load-warehouse", tables_dir, warehouse_dir, "--mode", "upsert") == 0
    assert run("reconcile", tables_dir, warehouse_dir) == 0
    assert run("verify", warehouse_dir) == 0
    assert run("export", warehouse_dir, tmp_path / "export") == 0
    statement = """
        SELECT purpose_code, day_name, v.funded_amount FROM fact_originations JOIN dim_purpose USING (purpose_key)
        JOIN vw_loan_fact v USING (loan_id) JOIN dim_date ON date_id = decision_date_id
    """
    assert (
        run(
            "sql",
            statement,
            "--warehouse",
            warehouse_dir,
            "--source",
            tables_dir,
            "--output",
            tmp_path / "answer",
        )
        == 0
    )
    assert to_rows(spark.read.parquet(str(tmp_path / "answer"))) == [
        ("boat", "Sunday", 800)
    ]


def test_restore_reports_stopped_batches(run, dumps_dir, tmp_path, capsys):
    assert run("restore", dumps_dir, tmp_path / "tables") == EXIT_BATCHES_STOPPED
    assert "|applicant_snapshot|missing|" in capsys.readouterr().out


def test_failed_load_exits_with_error(run, tmp_path, caplog):
    assert (
        run("load-warehouse", tmp_path / "nowhere", tmp_path / "warehouse")
        == EXIT_FAILED
    )
    assert "missing source tables" in caplog.text


def test_merge_updates_requires_existing_warehouse(run, hostile_dir, tmp_path, caplog):
    assert run("merge-updates", hostile_dir, tmp_path / "warehouse") == EXIT_FAILED
    assert (
        "run load-warehouse first" in caplog.text
        and not (tmp_path / "warehouse").exists()
    )


def test_builds_dashboard_from_dumps(run, dumps_dir, empty_dir, tmp_path):
    assert (
        run(
            "dashboard",
            tmp_path / "dashboard.json",
            "--source",
            empty_dir,
            "--dumps",
            dumps_dir,
        )
        == 0
    )
    assert (
        json.loads((tmp_path / "dashboard.json").read_text())["q1"]["series"][0][
            "avg_funded"
        ]
        == 800
    )


def test_named_query_writes_output_and_fails_if_it_exists(
    spark, run, sample_dir, tmp_path
):
    command = (
        "query",
        "yearly_risk_appetite",
        sample_dir,
        "--output",
        tmp_path / "result",
    )
    assert (run(*command), run(*command)) == (0, EXIT_FAILED)
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "result")), sample_dir, YEARLY_RISK_APPETITE
    )


def test_purge_is_idempotent(run, hostile_dir, tmp_path, capsys):
    def purge_and_count_deleted(source_dir, output_dir) -> int:
        assert run("purge", source_dir, output_dir) == 0
        report_rows = [
            line.split("|")
            for line in capsys.readouterr().out.splitlines()
            if line.startswith("|")
        ]
        return sum(int(row[3]) for row in report_rows[1:])

    assert purge_and_count_deleted(hostile_dir, tmp_path / "once") > 0
    shutil.copy(Path(hostile_dir, "loan_update.parquet"), tmp_path / "once")
    assert purge_and_count_deleted(tmp_path / "once", tmp_path / "twice") == 0


def test_stream_ingests_dump_files_from_landing_directory(
    run, dumps_dir, tmp_path, capsys
):
    (dumps_dir / "1" / "employment.sql").write_text(
        make_dump_file("employment", "(1,'Welder',2,3)")["sql_text"]
    )
    assert run("stream", "dumps", tmp_path, tmp_path / "live") == 0
    assert "Welder" in capsys.readouterr().out


def test_stream_emits_alerts_for_loan_updates(spark, run, hostile_dir, tmp_path):
    (tmp_path / "loan_update").mkdir()
    shutil.copy(Path(hostile_dir, "loan_update.parquet"), tmp_path / "loan_update")
    assert run("stream", "alerts", tmp_path, tmp_path / "live") == EXIT_FAILED
    assert (
        run("stream", "alerts", tmp_path, tmp_path / "live", "--source", hostile_dir)
        == 0
    )
    job = DelinquencyAlerts(
        TableStore(spark, str(tmp_path / "live")),
        LoanBook.open(spark, hostile_dir).catalog,
    )
    assert_matches_sql(job.result(), hostile_dir, STREAM_DELINQUENCY_ALERTS)


def test_allocate_with_forecast_losses_respects_limits(
    spark, run, sample_dir, tmp_path
):
    limits = {
        "capital": 1e6,
        "regional_quota": 1e5,
        "risk_ceiling": 0.1,
        "segment_quotas": {"G": 0, "F": 500},
    }
    (tmp_path / "limits.json").write_text(json.dumps(limits))
    assert (
        run(
            "allocate",
            sample_dir,
            tmp_path / "plan",
            "--forecast",
            "--limits",
            tmp_path / "limits.json",
        )
        == 0
    )
    amount_by_segment = dict(
        to_rows(
            TableStore(spark, str(tmp_path / "plan"))
            .read("allocation")
            .groupBy("segment")
            .sum("amount")
        )
    )
    assert (
        amount_by_segment["G"],
        amount_by_segment["F"],
        sum(amount_by_segment.values()),
    ) == pytest.approx((0, 500, 1e6), abs=1e-3)


def test_trained_scorecard_scores_different_dataset(
    spark, run, sample_dir, hostile, hostile_dir, tmp_path
):
    assert run("train", sample_dir, tmp_path / "model") == 0
    assert (
        run("score", hostile_dir, tmp_path / "model", "--output", tmp_path / "scores")
        == 0
    )
    scores_df = spark.read.parquet(str(tmp_path / "scores"))
    assert scores_df.filter("probability > 0 AND probability < 1").count() == len(
        hostile["loan"]
    )


def test_status_lists_current_and_superseded_directories(spark, run, store, capsys):
    with Run(store, "nightly"):
        store.publish("numbers", spark.range(1))
        (superseded_dir,) = store.locations("numbers")
        store.publish("numbers", spark.range(3))
    assert run("status", store.root) == 0
    status = json.loads(capsys.readouterr().out)
    assert spark.read.parquet(*status["tables"]["numbers"]).count() == 3
    assert (status["last_runs"]["nightly"]["status"], status["unused_folders"]) == (
        "succeeded",
        [superseded_dir],
    )


def test_help_describes_every_query(capsys):
    with pytest.raises(SystemExit):
        main(["query", "--help"])
    help_text = capsys.readouterr().out
    assert all(query.__doc__ in help_text for query in QUERIES.values())


def test_docs_list_every_query():
    docs_text = (Path(__file__).parents[1] / "docs" / "queries.md").read_text("utf-8")
    assert re.findall(r"^\| `(\w+)`", docs_text, re.MULTILINE) == list(QUERIES)
