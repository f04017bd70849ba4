"""Test portfolio reports that have no single-statement SQL equivalent against brute-force results."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from creditloom import LoanBook
from creditloom.plans.portfolio import borrowers, queries, statistics
from creditloom.plans.sql import LOANS, code, fold_case_and_accents, try_parse_date
from tests.compare import assert_same_rows, run_duckdb, to_rows
from tests.session import settings

DATASET_FIXTURES = ["sample_dir", "hostile_dir", "empty_dir"]


def expected_groups(data_dir: str) -> list[tuple]:
    statement = f"SELECT application_id, borrower_id, listing_id, {fold_case_and_accents('external_application_key')} FROM application"
    links_by_app = {
        app_id: [link for link in enumerate(values) if link[1] is not None]
        for app_id, *values in to_rows(run_duckdb(data_dir, statement))
    }
    funded_by_app = dict(
        to_rows(
            run_duckdb(
                data_dir,
                f"SELECT application_id, sum(funded_amount)::BIGINT FROM {LOANS} GROUP BY 1",
            )
        )
    )
    apps_by_link = defaultdict(list)
    for app_id, links in links_by_app.items():
        for link in links:
            apps_by_link[link].append(app_id)
    rows = []
    while links_by_app:
        group, stack = [], [next(iter(links_by_app))]
        while stack:
            if (app_id := stack.pop()) in links_by_app:
                group.append(app_id)
                stack += [
                    neighbor
                    for link in links_by_app.pop(app_id)
                    for neighbor in apps_by_link.pop(link, [])
                ]
        summary = (
            min(group),
            len(group),
            sum(funded_by_app.get(app_id) or 0 for app_id in group),
        )
        rows += [(app_id, *summary) for app_id in group]
    return rows


@pytest.mark.parametrize("tables", DATASET_FIXTURES)
def test_linked_groups_match_depth_first_search(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    assert_same_rows(
        queries.linked_applications(spark, data_dir), expected_groups(data_dir)
    )


@pytest.mark.usefixtures("without_auto_broadcast")
def test_long_chain_of_alternating_link_types_forms_one_group(spark, source):
    applications = [
        {
            "application_id": n,
            "borrower_id": n // 2,
            "listing_id": (n + 1) // 2 if n % 4 in (1, 2) else None,
            "external_application_key": f"{'ÉE'[n % 2]}{(n + 1) // 2 if n % 4 in (3, 0) else -n}",
        }
        for n in range(400)
    ]
    groups_df = borrowers.find_linked_application_groups(
        LoanBook.open(spark, source(application=applications))
    )
    assert_same_rows(groups_df, [(n, 0, 400, 0) for n in range(400)])


@pytest.mark.parametrize("tables", DATASET_FIXTURES)
def test_approx_quantiles_are_within_rank_error_bound(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    sorted_values = {
        (grade, measure): sorted(map(float, values))
        for measure in statistics.SPREAD_MEASURES
        for grade, values in to_rows(
            run_duckdb(
                data_dir,
                f"SELECT grade_code, list({measure}) FROM {LOANS} WHERE {measure} IS NOT NULL GROUP BY 1",
            )
        )
    }
    estimates = to_rows(queries.approx_loan_quantiles(spark, data_dir))
    assert Counter(row[:3] for row in estimates) == {
        (*group, p): 1 for group in sorted_values for p in statistics.PERCENTILES
    }
    for grade, measure, percentile, n, estimate in estimates:
        ranks = [
            rank
            for rank, value in enumerate(sorted_values[grade, measure], start=1)
            if value == estimate
        ]
        assert n == len(sorted_values[grade, measure])
        assert min(abs(rank - n * percentile / 100) for rank in ranks) <= 0.001 * n + 1


@pytest.mark.parametrize("tables", DATASET_FIXTURES)
def test_approx_distinct_borrower_counts_are_within_five_percent(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    statement = f"""
        SELECT ['state_year', 'state', 'year', 'all'][grouping(state, year) + 1], state, year,
               count(*), count(DISTINCT borrower_id)
        FROM (
            SELECT borrower_id, {code("state", "d")} AS state, year({try_parse_date("application_date")}) AS year
            FROM application JOIN application_address d USING (application_id)
        ) WHERE state IS NOT NULL AND year IS NOT NULL GROUP BY CUBE (state, year) HAVING count(*) > 0
    """
    exact_counts = {row[:4]: row[4] for row in to_rows(run_duckdb(data_dir, statement))}
    estimated_counts = {
        row[:4]: row[4]
        for row in to_rows(queries.approx_distinct_borrowers(spark, data_dir))
    }
    assert estimated_counts == pytest.approx(exact_counts, rel=0.05, abs=2)


def test_merging_duplicate_sketches_does_not_double_count_borrowers(spark, hostile_dir):
    sketches_df = statistics.borrower_sketches(LoanBook.open(spark, hostile_dir))
    expected = to_rows(
        statistics.estimate_distinct_borrowers(sketches_df).drop("applications")
    )
    assert_same_rows(
        statistics.estimate_distinct_borrowers(sketches_df.union(sketches_df)).drop(
            "applications"
        ),
        expected,
    )


def test_title_at_frequency_threshold_is_found_in_long_tailed_data(spark):
    titles_df = spark.range(40_000, numPartitions=7).selectExpr(
        "if(id % 200 = 0, ' Técnico', string(id)) AS emp_title"
    )
    assert to_rows(statistics.find_frequent_titles(titles_df)) == [
        ("tecnico", 200, 40_000)
    ]


@pytest.mark.usefixtures("without_auto_broadcast")
def test_hot_borrower_and_listing_keys_do_not_skew_partitions(spark):
    links_df = spark.range(30_000).selectExpr(
        "if(id % 3 = 0, 0, id) AS borrower_id", "borrower_id div 3 AS link"
    )
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        partition_sizes = [
            size
            for _, size in to_rows(
                borrowers.build_borrower_edges(links_df)
                .groupBy(F.spark_partition_id())
                .count()
            )
        ]
    assert len(partition_sizes) == 8 and max(partition_sizes) < 1.5 * min(
        partition_sizes
    )


def test_constant_column_across_files_has_null_correlations(spark, source):
    terms = [
        {
            "loan_id": n,
            "int_rate": 13.99,
            "funded_amount": n * n,
            "requested_amount": -n * n,
        }
        for n in range(203)
    ]
    book = LoanBook.open(
        spark,
        source(files=4, loan=[{"loan_id": n} for n in range(203)], loan_terms=terms),
    )
    correlations_df = statistics.compute_correlations(
        book, ["funded_amount", "int_rate", "requested_amount"]
    )
    assert_same_rows(
        correlations_df.filter("correlation IS NOT NULL"),
        [("funded_amount", "requested_amount", 203, -1.0)],
    )
