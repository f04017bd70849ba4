"""Compare queries with their DuckDB reference SQL, where defined, on sample, multi-file edge-case and empty data."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from importlib import import_module

import pytest

from creditloom.registry import QUERIES
from tests.compare import assert_same_tables, run_duckdb

STATEMENTS = {
    name: statement
    for name, query in QUERIES.items()
    if (
        statement := getattr(
            import_module(query.__module__.replace(".queries", ".sql")),
            name.upper(),
            None,
        )
    )
}
ORDERED_QUERIES = {
    "yearly_risk_appetite",
    "best_paying_profiles",
    "purpose_delinquency",
    "dti_delinquency",
    "state_volume_risk",
    "star_yearly_trend",
    "star_delinquency_by_purpose",
}
SALTED_JOIN_QUERIES = (
    "analytic_frame",
    "fact_originations",
    "upsert_originations",
    "vw_borrower_capacity",
    "dim_emp_title",
    "dq_foreign_keys",
    "dq_primary_keys",
    "source_load_quarantine",
    "borrower_prior_applications",
    "stream_delinquency_alerts",
    "stream_application_decisions",
)
CASES = [
    *(
        (name, dataset)
        for name in STATEMENTS
        for dataset in ("sample", "hostile", "empty")
    ),
    *((name, "hostile-shuffled") for name in SALTED_JOIN_QUERIES),
]


@pytest.fixture(scope="module")
def folders(sample_dir, hostile_dir, scattered_dir, empty_dir) -> dict[str, str]:
    return {
        "sample": sample_dir,
        "hostile": scattered_dir,
        "hostile-shuffled": hostile_dir,
        "empty": empty_dir,
    }


@pytest.fixture(scope="module")
def results(spark, folders, request) -> Iterator[dict[tuple[str, str], Future]]:
    """Yield a future per selected case. Cases run concurrently because one small query leaves most cores idle."""
    no_broadcast_session = spark.newSession()
    no_broadcast_session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")

    def run_query(name: str, dataset: str):
        return QUERIES[name](
            no_broadcast_session if dataset.endswith("shuffled") else spark,
            folders[dataset],
        ).toArrow()

    selected_cases = [
        item.callspec.params["case"]
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {case: pool.submit(run_query, *case) for case in selected_cases}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("case", CASES, ids="-".join)
def test_query_matches_reference_sql(results, folders, case):
    name, dataset = case
    assert_same_tables(
        results[case].result(),
        run_duckdb(folders[dataset], STATEMENTS[name]),
        ordered=name in ORDERED_QUERIES,
    )
