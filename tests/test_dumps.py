"""Tests for SQL dump parsing and loading. All dump text, valid or corrupt, is synthetic."""

import random
from pathlib import Path

import pytest

from creditloom import LoanBook, TableStore
from creditloom.plans.ingest import chain, ordered, quarantine, sql
from creditloom.plans.ingest.dump_export import (
    export_dumps,
    build_table_ddl,
    read_exported_tuples,
)
from creditloom.plans.ingest.lenient import read_coerced_rows
from creditloom.plans.quality.dump_checks import find_primary_key_violations
from creditloom.plans.runs import get_last_run
from creditloom.sources import dumps
from creditloom.sources.dump_files import read_dumps
from creditloom.sources.schema import SOURCE_TABLES
from tests.compare import assert_matches_sql, assert_same_rows, run_duckdb, to_rows
from tests.session import settings
from tests.sources import make_dump_file


@pytest.fixture
def files(spark, source):
    return lambda *rows: read_dumps(spark, source(dump_file=rows))


def make_raw_dump_file(sql_text: str) -> dict:
    return {"file_name": "f.sql", "source_table": "employment", "sql_text": sql_text}


def make_complete_batch(batch_id: int, **overrides: list[str] | None) -> list[dict]:
    """Build one dump file per source table, with one application and one address by default.

    ``overrides`` maps a table name to replacement tuples, or to ``None`` to omit its file.
    """
    tuples = {
        "application": [
            f"({batch_id},1,'W','k','2020-01-01',NULL,NULL,NULL,NULL,NULL,NULL)"
        ],
        "application_address": [f"({batch_id},1,2)"],
        **overrides,
    }
    return [
        make_dump_file(name, *tuples.get(name, []), batch=batch_id)
        for name in SOURCE_TABLES
        if tuples.get(name, []) is not None
    ]


def test_values_are_unquoted_and_unescaped(files):
    cases = {
        "NULL": None,
        "'NULL'": "NULL",
        "''": "",
        "''''": "'",
        "'a),(b;'": "a),(b;",
        r"'it\'s ''so'''": "it's 'so'",
        r"'\\n\n\r\t\0\b\Z\\'": "\\n\n\r\t\0bZ\\",
        r"'\nb\\b\\\'\''''": "\nb\\b\\'''",
        "' é́ 🥖 '": " é́ 🥖 ",
        "-007.50": "-007.50",
        "1e3": "1e3",
    }
    parsed_df = dumps.tuples(
        files(
            make_dump_file(
                "employment", f"({','.join(cases)})", "( 1 ,\n NULL )", "(2)"
            )
        )
    )
    assert_same_rows(
        parsed_df.select("tuple_no", "fields"),
        [(1, list(cases.values())), (2, ["1", None]), (3, ["2"])],
    )


def test_only_plain_tuples_are_split_on_commas(files):
    cases = {
        "(1,'clerk (night)','2',NULL)": (True, ["1", "clerk (night)", "2", None]),
        "(1,'',-2,3)": (True, ["1", "", "-2", "3"]),
        "(1,'NULL',2,3)": (False, ["1", "NULL", "2", "3"]),
        "(1,'a,2',3)": (False, ["1", "a,2", "3"]),
        "(1,'a','2,3')": (False, ["1", "a", "2,3"]),
        "(1,'a''b',2,3)": (False, ["1", "a'b", "2", "3"]),
        "(1,'a',2,3\n)": (False, ["1", "a", "2", "3"]),
    }
    parsed_df = dumps.tuples(files(make_dump_file("employment", *cases))).orderBy(
        "tuple_no"
    )
    assert to_rows(parsed_df.select("is_plain", "fields")) == list(cases.values())


def test_malformed_statements_yield_no_tuples_and_do_not_affect_valid_ones(files):
    lines = [
        "-- INSERT INTO `t` VALUES (0);",
        "INSERT INTO `t` VALUES (1),",
        "  insert into `t (9)` values",
        "(2),",
        "(3)  ;  ",
        "INSERT INTO `t` VALUES ;",
        "INSERT INTO `t` VALUES (4),('raw",
        "break');",
        "(5);",
        "INSERT INTO `t` VALUES (6); INSERT INTO `t` VALUES (7);",
        "INSERT INTO `t` VALUES (8);",
        "INSERT INTO `t` VALUES (9)",
    ]
    parsed_df = dumps.parse(files(make_raw_dump_file("\r\n".join(lines))))
    assert_same_rows(
        parsed_df.filter("tuple_no > 0").select("tuple_no", "fields"),
        [(1, ["2"]), (2, ["3"]), (3, ["8"])],
    )
    malformed = {
        number: text.strip()
        for number, text in to_rows(
            parsed_df.select("statement_no", "statement").dropna()
        )
    }
    assert malformed == {
        1: lines[1],
        4: "\r\n".join(lines[6:8]),
        5: lines[9],
        7: lines[11],
    }


def test_parser_matches_reference_sql_on_fuzzed_input(spark, source):
    rng = random.Random(11)
    valid_sql = "INSERT INTO `t` VALUES (1,'a',2,NULL),(-2,'b\\'c','3',4);\ninsert into `t` VALUES\n(3,'',NULL,5);\n"
    fuzz_tokens = [
        *"'',,()\\;\n\r -.0é",
        "NULL",
        "''",
        "),(",
        "\nINSERT INTO",
        "9" * 19,
    ]

    def mutate(text: str) -> str:
        for _ in range(rng.randrange(1, 4)):
            offset = rng.randrange(len(text))
            text = (
                text[:offset]
                + rng.choice(["", *fuzz_tokens])
                + text[offset + rng.randrange(2) :]
            )
        return text

    source_dir = source(
        dump_file=[
            {**make_raw_dump_file(mutate(valid_sql)), "file_name": f"{n}.sql"}
            for n in range(20_000)
        ]
    )
    dumps_df = read_dumps(spark, source_dir)
    actual_df = dumps.checked(dumps_df).selectExpr(
        "file_name", "tuple_no", "fields", "fault IS NULL AS is_sound"
    )
    tuples_query = (
        f"SELECT file_name, tuple_no, fields, is_sound FROM {sql.CHECKED_TUPLES}"
    )
    assert_matches_sql(actual_df.filter("tuple_no > 0"), source_dir, tuples_query)
    malformed_query = f"SELECT file_name, statement_no::BIGINT AS statement_no FROM {sql.STATEMENTS} WHERE NOT is_well_formed"
    assert_matches_sql(
        dumps.parse(dumps_df).select("file_name", "statement_no").dropna(),
        source_dir,
        malformed_query,
    )


def test_long_lines_and_strings_are_not_truncated(files):
    long_text = "it''s \\\\ " * 100_000
    parsed_df = dumps.tuples(
        files(
            make_dump_file(
                "employment",
                *(f"({n},'x')" for n in range(100_000)),
                f"(0,'{long_text}')",
            )
        )
    )
    assert to_rows(parsed_df.selectExpr("count(*)", "max(length(fields[1]))")) == [
        (100_001, 700_000)
    ]


def test_reports_first_validation_error_per_tuple(files):
    expected_errors = {
        "(1,-2147483648,'2147483647',NULL,999999999999.99,'-9999.9')": None,
        "(1,2147483648,0,0,0,0)": "requested_amount does not fit",
        "(1,0,1.0,0,0,0)": "funded_amount does not fit",
        "(1,0,0,' 1',0,0)": "funded_amount_inv does not fit",
        "(1,0,0,0,0.100,'x')": "installment does not fit",
        "(1,0,0,0,0,10000)": "int_rate does not fit",
        "(NULL,0,0,0,0,0)": "loan_id is required",
        "(1,0,0,0,0)": "wrong number of values",
    }
    checked_df = dumps.checked(files(make_dump_file("loan_terms", *expected_errors)))
    assert_same_rows(
        checked_df.select("tuple_no", "fault"),
        list(enumerate(expected_errors.values(), start=1)),
    )


def test_results_are_independent_of_file_splits(spark, tmp_path, hostile, hostile_dir):
    for file in sorted(hostile["dump_file"], key=lambda file: file["file_name"]):
        batch_dir = (
            tmp_path
            / f"{len(list(tmp_path.iterdir())):04d}"
            / f"branch_{file['batch_id']}"
        )
        batch_dir.mkdir(parents=True)
        (batch_dir / f"books_{file['source_table']}.sql").write_bytes(
            file["sql_text"].encode()
        )

    def collect_results(dumps_df) -> list[list[tuple]]:
        store = TableStore.in_scratch(spark, "test")
        payments_table = SOURCE_TABLES["payment_status_snapshot"]
        quarantine.load_with_quarantine(dumps_df, store)
        reports = (
            quarantine.build_load_report(dumps_df, store),
            find_primary_key_violations(dumps_df),
            read_coerced_rows(dumps_df, payments_table),
        )
        return [
            sorted(to_rows(df), key=repr) for df in (dumps.parse(dumps_df), *reports)
        ]

    unsplit_df = read_dumps(spark, str(tmp_path))
    actual = to_rows(
        dumps.tuples(unsplit_df)
        .orderBy(*dumps.DUMP_ORDER)
        .select("batch_id", "source_table", "fields")
    )
    ordered_query = f"SELECT batch_id, source_table, fields FROM {sql.TUPLES} ORDER BY file_name, tuple_no"
    assert actual == to_rows(run_duckdb(hostile_dir, ordered_query))
    expected = collect_results(unsplit_df)
    for whole_file_bytes, max_partition_bytes in [(0, "700"), (900, "4000")]:
        with settings(
            spark, {"spark.sql.files.maxPartitionBytes": max_partition_bytes}
        ):
            split_df = read_dumps(spark, str(tmp_path), whole_file_bytes)
        assert collect_results(split_df) == expected


def test_large_file_is_split_at_statement_boundaries_regardless_of_formatting(
    spark, tmp_path
):
    statements = "".join(
        f"  insert into `t` values\r\n({n}),\r\n({n + 1});\r\n-- note\r\n"
        for n in range(1, 121, 2)
    )
    (tmp_path / "loan.sql").write_bytes(statements.encode("utf-8-sig"))
    (tmp_path / "employment.sql").write_text("-- no statement\n" * 100)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        split_df = read_dumps(spark, str(tmp_path), whole_file_bytes=1000)
    assert_same_rows(
        split_df.groupBy("source_table").count(), [("employment", 1), ("loan", 61)]
    )
    for dumps_df in (split_df, read_dumps(spark, str(tmp_path))):
        assert_same_rows(
            dumps.tuples(dumps_df).select("tuple_no", "fields"),
            [(n, [str(n)]) for n in range(1, 121)],
        )


def test_export_round_trips_and_overwrites_previous_dumps(
    spark, source, hostile_dir, tmp_path, store
):
    titles = [
        "",
        "NULL",
        " a\tb ",
        'it\'s "x" \\n \\',
        "line\r\nbreak\0",
        "),(;",
        "Técnico 😀",
        None,
    ]
    book = LoanBook.open(
        spark,
        source(
            employment=[
                {"application_id": 700 * n - 9, "emp_title": title}
                for n, title in enumerate(titles)
            ],
            loan_terms=[{"loan_id": 1, "installment": "-0.5", "int_rate": 0}],
        ),
    )
    export_dir = str(tmp_path / "export")
    export_dumps(LoanBook.open(spark, hostile_dir), export_dir)
    export = export_dumps(book, export_dir)
    assert ("loan_terms", 1, "(1,NULL,NULL,NULL,-0.50,0.00)") in to_rows(
        read_exported_tuples(export)
    )
    quarantine.load_with_quarantine(read_dumps(spark, export_dir), store)
    for name, table in SOURCE_TABLES.items():
        texts = [
            file.read_text("utf-8")
            for location in export.locations(name)
            for file in Path(location).glob("*.sql")
        ]
        assert texts and all(
            text.startswith(f"SET NAMES utf8mb4;\n{build_table_ddl(table)}\n")
            for text in texts
        )
        assert_same_rows(store.read(name).select(*table.columns), to_rows(book[name]))


def test_quarantine_records_a_reason_for_every_rejection(files, store):
    dumps_df = files(
        make_dump_file(
            "application_address", "(1,5,5)", "(2,'x',5)", "(2,6,6)", file="b.sql"
        ),
        make_dump_file("application_address", "(1,4,4)", "(1,4,4)", file="a.sql"),
        make_raw_dump_file("INSERT INTO `employment` VALUES (1,"),
    )
    for _ in range(2):
        quarantine.load_with_quarantine(dumps_df, store)
        assert_same_rows(
            store.read("application_address"),
            [(1, 4, 4, "a.sql", 1), (2, 6, 6, "b.sql", 3)],
        )
    assert_same_rows(
        store.read(quarantine.QUARANTINE_TABLE).select(
            "file_name", "tuple_no", "statement_no", "reason"
        ),
        [
            ("a.sql", 2, None, "repeated key"),
            ("b.sql", 1, None, "repeated key"),
            ("b.sql", 2, None, "state_id does not fit"),
            ("f.sql", None, 1, "broken statement"),
        ],
    )
    assert (
        LoanBook.open(store.spark, store.root)["loan"].schema
        == SOURCE_TABLES["loan"].schema
    )


def test_restore_isolates_batch_failures_and_resumes_after_repair(spark, files, store):
    dump_files = [
        *make_complete_batch(1),
        *make_complete_batch(2, loan=None),
        *make_complete_batch(3, application_address=["(3,1,2)", "(3,1,2)"]),
    ]
    for _ in range(2):
        ledger_df = ordered.restore_batches(
            files(*dump_files), TableStore(spark, store.root)
        )
        assert_same_rows(
            ordered.get_batch_failures(ledger_df),
            [
                (2, "loan", "missing", None, "no file"),
                (
                    3,
                    "application_address",
                    "failed",
                    "3/application_address.sql",
                    "repeated key",
                ),
            ],
        )
        assert_same_rows(
            TableStore(spark, store.root).read("application_address"), [(1, 1, 2, 1)]
        )

    reopened_store = TableStore(spark, store.root)
    ledger_df = ordered.restore_batches(
        files(*make_complete_batch(2), *make_complete_batch(3)), reopened_store
    )
    assert to_rows(ledger_df.groupBy("status").agg({"rows_loaded": "sum"})) == [
        ("loaded", 6)
    ]
    assert_same_rows(
        reopened_store.read("application").select("application_id", "batch_id"),
        [(1, 1), (2, 2), (3, 3)],
    )
    assert reopened_store.read("application_address").count() == 3


def test_crash_between_chunks_preserves_committed_batches(spark, files, store):
    class FailingStore(TableStore):
        def commit(self, **changes):
            if self.version:
                raise ConnectionError("power cut")
            super().commit(**changes)

    dumps_df = files(
        *make_complete_batch(1),
        *make_complete_batch(2),
        *make_complete_batch(3, loan=None),
        *make_complete_batch(4),
    )
    with pytest.raises(ConnectionError):
        ordered.restore_in_chunks(dumps_df, FailingStore(spark, store.root), waves=2)
    reopened_store = TableStore(spark, store.root)
    assert_same_rows(
        reopened_store.read("application").select("batch_id"), [(1,), (2,)]
    )
    ledger_df = ordered.restore_in_chunks(dumps_df, reopened_store, waves=2)
    assert_same_rows(
        reopened_store.read("application").select("batch_id"), [(1,), (2,), (3,), (4,)]
    )
    assert (
        ledger_df.count(),
        to_rows(ordered.get_batch_failures(ledger_df).select("batch_id")),
    ) == (36, [(3,)])


def test_pipeline_resumes_after_last_completed_stage(
    spark, hostile_dir, tmp_path, monkeypatch
):
    dumps_df = read_dumps(spark, hostile_dir)
    lookup_df = LoanBook.open(spark, hostile_dir)["lookup_code"]
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(chain, "load_warehouse", lambda *_: 1 / 0)
        chain.run_pipeline(dumps_df, lookup_df, str(tmp_path))
    assert (
        get_last_run(TableStore(spark, f"{tmp_path}/reports"), chain.JOB)["status"]
        == "failed"
    )
    assert_matches_sql(
        chain.run_pipeline(dumps_df, lookup_df, str(tmp_path)),
        hostile_dir,
        sql.DUMPS_TO_WAREHOUSE,
    )
    assert len(list(Path(tmp_path, "source", "loan").iterdir())) == 1
