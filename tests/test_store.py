from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from creditloom import LoanBook, TableStore
from creditloom.plans.runs import Run, get_last_run
from creditloom.runtime.files import FileSystem
from creditloom.runtime.scratch import Scratch, get_shared_dir
from creditloom.sources.constants import create_literal_df
from creditloom.sources.delimited import CSV
from creditloom.sources.store import ConcurrentCommitError
from tests.compare import assert_same_rows
from tests.hostile import EDGE_CASE_TEXTS


def test_staged_tables_are_visible_only_after_commit(spark, store):
    staged = store.stage_all({"a": spark.range(2), "b": spark.range(0)})
    assert TableStore(spark, store.root).names == []
    store.commit(replace=staged, notes={"by": "test"})
    reader = TableStore(spark, store.root)
    assert (reader.read("a").count(), reader.read("b").columns, reader.notes["by"]) == (
        2,
        ["id"],
        "test",
    )


def test_open_reader_has_snapshot_isolation(spark, store):
    store.publish("t", spark.range(2))
    reader = TableStore(spark, store.root)
    store.commit(append={"t": store.stage("t", spark.range(5))})
    assert (reader.read("t").count(), store.read("t").count()) == (2, 7)


def test_failed_write_leaves_published_table_unchanged(spark, store):
    store.publish("t", spark.range(2))
    with pytest.raises(Exception, match="disk full"):
        store.publish(
            "t",
            spark.range(9).select(
                F.when(F.col("id") < 8, F.col("id")).otherwise(
                    F.raise_error("disk full")
                )
            ),
        )
    assert TableStore(spark, store.root).read("t").count() == 2
    assert len(store.unused_folders()) == 1


def test_concurrent_commit_is_rejected(spark, store):
    concurrent_writer = TableStore(spark, store.root)
    store.publish("t", spark.range(1))
    with pytest.raises(ConcurrentCommitError):
        concurrent_writer.publish("t", spark.range(5))
    assert TableStore(spark, store.root).read("t").count() == 1


def test_write_text_overwrites_only_when_replace_is_true(spark, tmp_path):
    fs = FileSystem(spark, str(tmp_path))
    file_path = tmp_path / "new folder" / "note.json"
    fs.write_text(str(file_path), "año", replace=False)
    with pytest.raises(Exception, match="exists"):
        fs.write_text(str(file_path), "other", replace=False)
    assert fs.read_text(str(file_path)) == "año"
    fs.write_text(str(file_path), "é", replace=True)
    assert [(path, path.read_text("utf-8")) for path in file_path.parent.iterdir()] == [
        (file_path, "é")
    ]


def test_write_text_does_not_overwrite_directory(spark, tmp_path):
    (tmp_path / "site").mkdir()
    with pytest.raises(FileExistsError):
        FileSystem(spark, str(tmp_path)).write_text(
            str(tmp_path / "site"), "text", replace=True
        )
    assert list(tmp_path.rglob("*")) == [tmp_path / "site"]


def test_tables_and_text_files_can_be_written_to_non_default_file_system(
    spark, tmp_path
):
    spark.sparkContext._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.lake.link./data", tmp_path.as_uri()
    )
    root = "viewfs://lake/data"
    for num_rows in (2, 3):
        TableStore(spark, f"{root}/store").publish("t", spark.range(num_rows))
        FileSystem(spark, root).write_text(
            f"{root}/note.txt", str(num_rows), replace=True
        )
    assert TableStore(spark, str(tmp_path / "store")).read("t").count() == 3
    assert (
        FileSystem(spark, root).read_text(f"{root}/note.txt")
        == (tmp_path / "note.txt").read_text()
        == "3"
    )


def test_csv_round_trip_is_lossless(spark, tmp_path):
    texts = [
        None,
        *EDGE_CASE_TEXTS,
        '"',
        '""',
        "\r",
        "\n",
        '\\"',
        "#note",
        "nul\0byte",
        "\ufeffmark",
        "null",
    ]
    rows = [
        (index, text, None if index % 2 else "-0.10", index % 3 == 0, text)
        for index, text in enumerate(texts)
    ]
    input_df = create_literal_df(
        spark,
        rows,
        "id int, first string, amount decimal(6,2), flag boolean, last string",
    )
    stored_df = TableStore(spark, str(tmp_path), CSV).publish("t", input_df)
    assert_same_rows(
        stored_df,
        [
            (i, text, amount and Decimal(amount), flag, text)
            for i, text, amount, flag, _ in rows
        ],
    )


def test_scratch_uses_shared_dir_and_cleans_up_only_its_own_files(spark):
    shared_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    sibling_dir = Path(urlparse(Scratch(spark, "neighbour").location).path)
    with Scratch(spark, "work") as scratch:
        scratch_dir = Path(urlparse(scratch.location).path)
        assert (
            scratch_dir.parent == shared_dir
            and scratch.keep(spark.range(3)).count() == 3
        )
    assert not scratch_dir.exists() and sibling_dir.exists()


def test_get_shared_dir_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_loan_book_reads_published_tables_and_reports_missing_tables(
    spark, store, source
):
    loans_df = LoanBook.open(spark, source(loan=[{"loan_id": 1}]))["loan"]
    store.publish("loan", loans_df.withColumn("batch_id", F.lit(4)))
    book = LoanBook.open(spark, store.root)
    assert book["loan"].collect() == loans_df.collect()
    with pytest.raises(FileNotFoundError, match="application, employment"):
        book.require(["loan", "application", "employment"])


def test_resume_skips_only_steps_completed_by_failed_run(spark, store):
    executed_steps = []

    def run_job(second_step):
        with Run(TableStore(spark, store.root), "job", resume=True) as run:
            run.step("first", lambda: executed_steps.append("first"))
            run.step("second", second_step)

    with pytest.raises(ZeroDivisionError):
        run_job(lambda: 1 / 0)
    assert get_last_run(TableStore(spark, store.root), "job")["status"] == "failed"
    run_job(lambda: executed_steps.append("second"))
    run_job(lambda: executed_steps.append("second"))
    assert executed_steps == ["first", "second", "first", "second"]
