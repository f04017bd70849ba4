from collections import Counter

import pytest

import corpus_pipeline
from creditloom.operators import sizing
from creditloom.runtime.scratch import Scratch
from tests.llm.samples import (
    Doc,
    collect_docs,
    documents,
    make_edge_case_docs,
    prose,
    table,
    split_words,
)

BENCHMARK_ITEM = prose(7000, 30)


@pytest.fixture
def corpus_dir(spark, tmp_path):
    table(spark, "item_id bigint, text string", [(1, BENCHMARK_ITEM)]).write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    return str(tmp_path)


@pytest.fixture(params=["small", "too_large_to_broadcast"])
def decisions_of_any_size(request, monkeypatch):
    if request.param != "small":
        monkeypatch.setattr(sizing, "SMALL_TABLE_BYTES", 0)
        request.getfixturevalue("without_auto_broadcast")


def test_each_stage_changes_only_expected_rows(
    spark, corpus_dir, decisions_of_any_size
):
    clean = [Doc(n, prose(n), source="abc"[n % 3]) for n in range(60)]
    low_quality = Doc(100, " | ".join(prose(100).split()))
    duplicate = Doc(101, prose(7))
    contaminated = Doc(102, f"{prose(102)} {BENCHMARK_ITEM}")
    # The email address is synthetic.
    with_pii = Doc(103, f"{prose(103)} Write to ann@example.org now.")
    redacted = Doc(
        103, text := f"{prose(103)} Write to [EMAIL] now.", n_chars=len(text)
    )
    expected = Counter(
        [*clean, low_quality, duplicate, contaminated, with_pii, *make_edge_case_docs()]
    )
    too_short = [
        doc for doc in make_edge_case_docs() if len(split_words(doc.text)) < 10
    ]
    duplicate_rows = [Doc(9008, prose(9008))] * 2
    stage_changes = [
        ([low_quality, *too_short], []),
        ([duplicate, *duplicate_rows], []),
        ([contaminated], []),
        ([with_pii], [redacted]),
    ]

    scratch = Scratch(spark, "test")
    docs_df = input_df = documents(spark, expected.elements())
    for (_, stage), (removed, added) in zip(
        corpus_pipeline.STAGES[:-1], stage_changes, strict=True
    ):
        docs_df = scratch.keep(stage(spark, docs_df, corpus_dir))
        expected = expected - Counter(removed) + Counter(added)
        assert docs_df.dtypes == input_df.dtypes
        assert collect_docs(docs_df) == expected
    mixed_counts = collect_docs(
        corpus_pipeline.STAGES[-1][1](spark, docs_df, corpus_dir)
    )
    assert set(mixed_counts) <= set(expected) and set(mixed_counts.values()) == {1, 2}


@pytest.mark.parametrize("name", [name for name, _ in corpus_pipeline.STAGES])
def test_stage_handles_edge_cases_in_isolation(spark, corpus_dir, name):
    result_df = dict(corpus_pipeline.STAGES)[name](
        spark, documents(spark, make_edge_case_docs()), corpus_dir
    )
    assert set() < set(collect_docs(result_df)) <= set(make_edge_case_docs())


def test_pipeline_handles_empty_corpus(spark, corpus_dir):
    empty_df = documents(spark, [])
    empty_df.write.parquet(f"{corpus_dir}/documents.parquet")
    result_df = corpus_pipeline.run(spark, corpus_dir)
    assert result_df.columns == [*empty_df.columns, "copy"] and result_df.count() == 0
