import json

import pytest

from creditloom import LoanBook
from creditloom.plans.dashboard import document, insights, queries, questions
from creditloom.plans.dashboard.frame import build_loan_frame
from tests.compare import assert_same_rows, to_rows
from tests.sources import STATUS_ID, STATUSES, make_lookup_rows


def write_two_year_source(source, first_amount: int = 10_000) -> str:
    """Write 30 grade A loans for 2010 in one state and 30 grade D loans (six defaulted) for 2020 in another."""
    loan_ids_2010 = range(30)
    loan_ids_2020 = range(30, 60)
    statuses = ["Current"] * 54 + ["Default"] * 6
    return source(
        lookup_code=[
            *make_lookup_rows("loan_status", *STATUSES),
            *make_lookup_rows("grade", "A", "D"),
            *make_lookup_rows("purpose", "boda", "auto"),
            {
                "lookup_name": "state",
                "code_id": 1,
                "code": "LE",
                "display_name": "León",
            },
            {"lookup_name": "state", "code_id": 2, "code": "SU", "display_name": "Sur"},
        ],
        application=[
            {"application_id": 1, "application_date": "2010-01-01", "purpose_id": 1},
            {"application_id": 2, "application_date": "2020-12-31", "purpose_id": 2},
        ],
        application_address=[
            {"application_id": key, "state_id": key} for key in (1, 2)
        ],
        employment=[{"application_id": key} for key in (1, 2)],
        applicant_snapshot=[
            {
                "application_id": 1,
                "annual_inc": 40_000,
                "dti": 0,
                "open_acc": 3,
                "revol_bal": 1_005,
            },
            {
                "application_id": 2,
                "annual_inc": 150_000,
                "dti": 45,
                "open_acc": 9,
                "revol_bal": 12_500,
            },
        ],
        loan=[
            {
                "loan_id": loan_id,
                "application_id": 1 + (loan_id in loan_ids_2020),
                "grade_id": 1 + (loan_id in loan_ids_2020),
                "loan_status_id": STATUS_ID[status],
            }
            for loan_id, status in enumerate(statuses)
        ],
        loan_terms=[
            *(
                {"loan_id": loan_id, "funded_amount": first_amount, "int_rate": 10}
                for loan_id in loan_ids_2010
            ),
            *(
                {"loan_id": loan_id, "funded_amount": 12_500, "int_rate": 9}
                for loan_id in loan_ids_2020
            ),
        ],
        payment_status_snapshot=[
            {"loan_id": loan_id, "total_pymnt": 10_625} for loan_id in range(60)
        ],
    )


def test_default_labels_apply_to_unknown_ids_but_not_missing_rows(spark, source):
    source_dir = source(
        loan=[
            {"loan_id": 1, "application_id": 1, "grade_id": 99},
            {"loan_id": 2, "application_id": 2},
        ],
        application=[{"application_id": 1, "purpose_id": 99}],
        application_address=[{"application_id": 2}],
    )
    loans_df = build_loan_frame(
        LoanBook.open(spark, source_dir),
        ["loan_id", "grade_code", "purpose", "state_name", "income_bracket"],
    )
    assert_same_rows(
        loans_df,
        [(1, "NA", "other", None, "Sin dato"), (2, "NA", None, "Sin dato", "Sin dato")],
    )


def test_document_matches_hand_computed_values(spark, source, tmp_path):
    output_path = tmp_path / "site" / "data" / "dashboard.json"
    document.write_document(LoanBook.open(spark, source()), "nothing", str(output_path))
    empty_payload = json.loads(output_path.read_text("utf-8"))
    assert empty_payload["q4"] == {"buckets": [], "insight": insights.NO_ROWS_MESSAGE}

    document.write_document(
        LoanBook.open(spark, write_two_year_source(source)), "books", str(output_path)
    )
    text = output_path.read_text("utf-8")
    payload = json.loads(text, parse_constant=pytest.fail)
    assert "León" in text
    assert payload["meta"] == {"records": 60, "source_path": "books"}
    assert payload["q1"]["series"][1] == {
        "year": 2020,
        "avg_funded": 12_500,
        "avg_rate": 9,
        "high_risk_share": 1,
    }
    assert [
        (row["state"], row["perf_index"], row["loans"])
        for row in payload["q2"]["segments"]
    ] == [
        ("Sur", 0.85, 24),
        ("León", 1.0625, 30),
    ]
    top_purpose = payload["q3"]["purposes"][0]
    assert top_purpose == {
        "purpose": "auto",
        "delinquency_rate": 0.2,
        "chargeoff_rate": 0.2,
        "loans": 30,
    }
    assert payload["q4"]["buckets"][:2] == [
        {
            "bucket": "0-5",
            "avg_open_acc": 3,
            "avg_revol_bal": 1.0,
            "delinquency_rate": 0,
        },
        {
            "bucket": "5-10",
            "avg_open_acc": None,
            "avg_revol_bal": None,
            "delinquency_rate": None,
        },
    ]
    assert [
        (row["funded_millions"], row["recovery_rate"], row["segment"])
        for row in payload["q5"]["states"]
    ] == [
        (0.3, 0, "alto_riesgo"),
        (0.38, 0, "alto_riesgo"),
    ]


def test_insights_include_formatted_metrics(spark, source):
    sentences = dict(
        to_rows(queries.insight_sentences(spark, write_two_year_source(source)))
    )
    expected = {
        "q1": [
            "2010 y 2020",
            "USD 10,000 a USD 12,500 (+25.0%)",
            "-10.0%",
            "+100.0 puntos",
        ],
        "q2": ["USD 12,500", "Sur", ">150k", "grado D", "0.85"],
        "q3": ["«auto» (20.0%)", "«boda» (0.0%)"],
        "q4": ["0.0% (tramo 0-5)", "20.0% (tramo 45-100)", "USD 12,500"],
        "q5": ["León tiene la menor mora (0.0%", "Sur, la mayor (20.0%)"],
    }
    actual = {
        section: [part for part in parts if part in sentences[section]]
        for section, parts in expected.items()
    }
    assert actual == expected


def test_percent_change_from_zero_is_reported_as_not_available(spark, source):
    sentences = dict(
        to_rows(
            queries.insight_sentences(
                spark, write_two_year_source(source, first_amount=0)
            )
        )
    )
    assert "(n/d)" in sentences["q1"]


def test_thresholds_are_configurable(spark, source):
    loans_df = build_loan_frame(LoanBook.open(spark, write_two_year_source(source)))
    assert to_rows(
        questions.risk_appetite(loans_df, last_year=2019).select("year")
    ) == [(2010,)]
    assert to_rows(questions.best_profiles(loans_df, min_loans=25).select("state")) == [
        ("León",)
    ]
    top_state_df = questions.state_risk(loans_df, top_volume=1, top_risk=0)
    assert to_rows(top_state_df.select("state", "segment")) == [("Sur", "alto_volumen")]
