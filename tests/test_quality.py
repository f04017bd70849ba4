"""Test data quality checks on small datasets with known violations."""

from creditloom import LoanBook
from creditloom.plans.quality import deletes, plausibility, profile, source_checks
from creditloom.sources.constants import create_literal_df
from tests.compare import assert_same_rows, to_rows
from tests.sources import STATUS_ID, STATUSES, make_lookup_rows


def test_business_rule_violations_report_loan_and_rule(spark, source):
    data_dir = source(
        lookup_code=make_lookup_rows("loan_status", *STATUSES)
        + make_lookup_rows("sub_grade", "A1", grade_id=1),
        application=[{"application_id": 1, "application_date": "2020-03-01"}],
        loan=[
            {
                "loan_id": 1,
                "decision_date": "2020-02-29",
                "sub_grade_id": 1,
                "grade_id": 2,
            },
            {
                "loan_id": 2,
                "decision_date": "2020-03-01",
                "loan_status_id": STATUS_ID["Fully Paid"],
            },
            {
                "loan_id": 3,
                "decision_date": "0000-00-00",
                "sub_grade_id": 99,
                "grade_id": 2,
            },
        ],
        payment_status_snapshot=[
            {"loan_id": 2, "out_prncp": 0.01},
            {"loan_id": 3, "recoveries": 5},
        ],
    )
    assert_same_rows(
        plausibility.rule_violations(
            LoanBook.open(spark, data_dir), plausibility.get_business_rules()
        ),
        [
            (1, "decided_after_application"),
            (1, "sub_grade_within_grade"),
            (2, "repaid_loan_owes_nothing"),
        ],
    )


def test_column_profile_counts_constraint_violations(spark, source):
    applications = [
        {"application_id": 1, "source_system_code": "ñandú"},
        {"application_id": 2, "borrower_id": None},
    ]
    violations_df = profile.profile_columns(
        LoanBook.open(spark, source(application=applications))
    ).filter("violations > 0")
    assert_same_rows(
        violations_df,
        [
            ("application", "borrower_id", 2, 1, 1, 1, 1),
            ("application", "source_system_code", 2, 0, 1, 1, 5),
        ],
    )


def test_orphans_are_stored_with_violated_foreign_key(spark, source, store):
    data_dir = source(
        lookup_code=make_lookup_rows("grade", "A"),
        loan=[{"loan_id": 1, "application_id": 5, "grade_id": 1, "term_id": 1}],
        loan_terms=[{"loan_id": 1}, {"loan_id": 2}],
    )
    source_checks.check_foreign_keys(LoanBook.open(spark, data_dir), store)
    assert_same_rows(
        store.read(source_checks.ORPHANS_TABLE).select(
            "child_table", "child_key", "child_column", "parent", "value"
        ),
        [
            ("loan", 1, "application_id", "application", 5),
            ("loan", 1, "term_id", "term", 1),
            ("loan_terms", 2, "loan_id", "loan", 2),
        ],
    )


def test_purge_retains_applications_with_remaining_loans(spark, source, store):
    data_dir = source(
        application=[{"application_id": key} for key in (1, 2, 3)],
        employment=[{"application_id": key} for key in (1, 2, 3, 4)],
        loan=[
            {"loan_id": loan_id, "application_id": app_id}
            for loan_id, app_id in [(10, 1), (11, 1), (20, 2), (40, 4)]
        ],
        loan_terms=[{"loan_id": key} for key in (10, 11, 99)],
    )
    deleted_ids_df = create_literal_df(
        spark, [(10,), (20,), (40,), (99,)], "loan_id bigint"
    )
    purged_tables = deletes.purge(LoanBook.open(spark, data_dir), deleted_ids_df, store)
    assert sorted(to_rows(purged_tables["employment"].select("application_id"))) == [
        (1,),
        (3,),
        (4,),
    ]
    assert sorted(to_rows(purged_tables["loan_terms"].select("loan_id"))) == [
        (11,),
        (99,),
    ]
