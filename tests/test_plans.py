"""Test physical plan properties that affect performance at scale but are not visible in query results."""

import re

import pytest

from creditloom import LoanBook, Warehouse
from creditloom.plans.dashboard.frame import build_loan_frame
from creditloom.plans.warehouse import dimensions
from creditloom.plans.warehouse.facts import SurrogateKeyMap, fact_rows
from creditloom.plans.warehouse.model import FACTS
from creditloom.registry import QUERIES
from tests.session import settings

LAZY_REPORTS = """
    analytic_frame yearly_risk_appetite best_paying_profiles purpose_delinquency dti_delinquency state_volume_risk
    vw_loan_fact vw_borrower_capacity star_time_grade_rollup star_geo_rollup dump_tuples dq_unique_codes
    latest_loan_version export_change_report portfolio_month_end status_roll_rates lifetime_chargeoff_chance
    vintage_loss_curves hardship_active_daily loan_implied_rate risk_factor_correlations allocation_cube
""".split()


@pytest.fixture
def plan(spark, sample_dir, capsys, without_auto_broadcast):
    def explain_query(name: str) -> str:
        QUERIES[name](spark, sample_dir).explain("formatted")
        return capsys.readouterr().out

    return explain_query


@pytest.mark.parametrize("name", LAZY_REPORTS)
def test_reports_avoid_cross_joins_and_python_udfs(plan, name):
    assert not re.search("CartesianProduct|NestedLoopJoin|EvalPython", plan(name))


def test_query_scans_only_required_tables_and_columns(plan):
    read_schemas = {
        tuple(re.findall(r"(\w+):", columns))
        for columns in re.findall(
            r"ReadSchema: struct<(.*)>", plan("purpose_delinquency")
        )
    }
    assert read_schemas == {
        ("application_id", "loan_status_id"),
        ("application_id", "purpose_id"),
        ("code_id", "lookup_name", "code"),
    }


def test_filters_on_joined_tables_are_pushed_down(plan):
    assert re.search(
        r"PushedFilters: .*GreaterThan\(funded_amount,0\)", plan("allocation_cube")
    )


def test_analytic_frame_shuffles_loans_twice_and_other_tables_once(plan):
    assert (
        len(re.findall(r"^\(\d+\) Exchange", plan("analytic_frame"), re.MULTILINE)) == 8
    )


def test_time_rollup_does_not_group_by_borrower_per_level(plan):
    grouping_keys = re.findall(
        r"^Keys .*", plan("star_time_grade_rollup"), re.MULTILINE
    )
    rollup_keys = [keys for keys in grouping_keys if "all_grades" in keys]
    assert rollup_keys and not any("borrower_id" in keys for keys in rollup_keys)


@pytest.mark.parametrize("broadcast_bytes", ["-1", "10m"])
def test_codegen_for_wide_loan_rows_stays_below_jit_method_size_limit(
    spark, hostile_dir, store, capsys, broadcast_bytes
):
    """HotSpot does not JIT-compile methods over 8,000 bytes, a slowdown that is only noticeable on large tables."""
    book = LoanBook.open(spark, hostile_dir)
    warehouse = Warehouse(store)
    dimensions.load_locations(warehouse, book)
    key_map = SurrogateKeyMap(book.catalog, warehouse)
    with settings(
        spark,
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": broadcast_bytes,
        },
    ):
        for df in [
            build_loan_frame(book),
            *(fact_rows(book, fact, key_map) for fact in FACTS),
        ]:
            df.explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < 7_000
    )
