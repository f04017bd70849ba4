import random
from collections import Counter
from fractions import Fraction

import pytest

from creditloom.llm import decontamination, queries
from creditloom.llm.decontamination import detect_contamination, drop_contaminated
from tests.compare import assert_same_rows, to_rows
from tests.llm.samples import (
    Doc,
    collect_docs,
    documents,
    make_edge_case_docs,
    plain_words,
    prose,
    stored,
    read_docs,
    table,
)


def shingles(text):
    words = plain_words(text)
    return {tuple(words[start : start + 5]) for start in range(len(words) - 4)}


def expected_rows(docs, items):
    shingled_items = [
        (item_id, item_shingles)
        for item_id, text in set(items)
        if (item_shingles := shingles(text))
    ]
    rows = []
    for doc in docs:
        doc_shingles = shingles(doc.text)
        overlaps = [
            (item_id, Fraction(len(item_shingles & doc_shingles), len(item_shingles)))
            for item_id, item_shingles in shingled_items
        ]
        leaks = [
            (item_id, float(overlap))
            for item_id, overlap in overlaps
            if overlap >= Fraction(4, 5)
        ]
        leaked_ids = sorted(
            (item_id for item_id, _ in leaks),
            key=lambda item_id: (item_id is not None, item_id),
        )
        rows.append(
            (
                doc.doc_id,
                bool(leaks),
                len(leaks),
                max((overlap for _, overlap in leaks), default=0.0),
                leaked_ids,
            )
        )
    return rows


def collect_contamination_rows(contamination_df):
    return [
        (*row[:-1], [leak["item_id"] for leak in row[-1]])
        for row in to_rows(contamination_df)
    ]


def benchmark(spark, items):
    return table(spark, "item_id bigint, text string", items, clashing=True)


@pytest.fixture(scope="module")
def items():
    sized_items = [
        (size, prose(7000 + size, size))
        for size in (5, 6, 9, 14, 20, 21, 36, 54, 68, 69, 400)
    ]
    return [
        *sized_items,
        sized_items[3],
        (None, prose(7999, 30)),
        (1, None),
        (2, ""),
        (3, "One"),
        (4, "ab ab ab ab ab ab ab"),
    ]


@pytest.fixture(scope="module")
def docs(items):
    """Embed benchmark items in documents: intact, truncated around the threshold, edited, reformatted or split in two."""
    rng = random.Random(0)
    passages = []
    for words in (text.split() for _, text in items if text):
        min_words = len(words) - (len(words) - 4) // 5
        midpoint = len(words) // 2
        edited = [word if rng.random() > 0.03 else "other" for word in words]
        split_passage = [*words[midpoint:], prose(1, 900), *words[: midpoint + 4]]
        passages += [
            words,
            words[:min_words],
            words[: min_words - 1],
            edited,
            split_passage,
            [f"«{w.upper()}» -" for w in words],
        ]
    injected_docs = [
        Doc(n, f"{prose(n, 60)} zz {' '.join(words)} zz {prose(n + 1, 60)}")
        for n, words in enumerate(passages)
    ]
    long_doc = Doc(
        None, f"{prose(2, 30_000)} {items[3][1]} {prose(3, 30_000)} {items[5][1]}"
    )
    return [
        *injected_docs,
        injected_docs[0],
        long_doc,
        Doc(0, prose(77)),
        *make_edge_case_docs(),
    ]


def test_detected_contamination_matches_brute_force(spark, docs, items):
    expected = expected_rows(docs, items)
    assert (
        0.8 in {row[3] for row in expected} and sum(not row[1] for row in expected) > 25
    )
    assert_same_rows(
        collect_contamination_rows(
            detect_contamination(documents(spark, docs), benchmark(spark, items))
        ),
        expected,
    )


def test_saturated_prefilter_does_not_change_results(
    spark, docs, items, monkeypatch, without_auto_broadcast
):
    monkeypatch.setattr(decontamination, "_MAX_SCREEN_WORDS", 1)
    clean_docs = Counter(
        doc for doc, row in zip(docs, expected_rows(docs, items)) if not row[1]
    )
    assert (
        collect_docs(drop_contaminated(documents(spark, docs), benchmark(spark, items)))
        == clean_docs
    )


def test_boilerplate_yields_no_candidates_and_hot_item_is_salted(
    spark, monkeypatch, without_auto_broadcast
):
    boilerplate = prose(8000, 24)
    items = [(n, f"{boilerplate} {prose(8001 + n, 24)}") for n in range(100)]
    docs = [
        Doc(n, f"{prose(n, 24)} {items[7][1] if n % 3 == 0 else boilerplate}")
        for n in range(600)
    ]
    find_candidates = decontamination._candidates
    recorded_calls = []

    def spy_on_candidates(*args):
        candidates_df = find_candidates(*args)
        recorded_calls.append(
            (
                candidates_df.count(),
                "_salt" in candidates_df._jdf.queryExecution().sparkPlan().toString(),
            )
        )
        return candidates_df

    monkeypatch.setattr(decontamination, "_candidates", spy_on_candidates)
    contamination_df = detect_contamination(
        documents(spark, docs), benchmark(spark, items)
    )
    assert_same_rows(
        collect_contamination_rows(contamination_df), expected_rows(docs, items)
    )
    assert recorded_calls == [(200, True)]


def test_empty_documents_or_benchmark(spark, items):
    assert detect_contamination(documents(spark, []), benchmark(spark, items)).isEmpty()
    assert collect_docs(
        drop_contaminated(documents(spark, make_edge_case_docs()), benchmark(spark, []))
    ) == Counter(make_edge_case_docs())


def test_benchmark_leaks_query_matches_brute_force(spark, sample_dir):
    expected = expected_rows(read_docs(sample_dir), stored(sample_dir, "benchmark"))
    assert any(row[1] for row in expected)
    assert_same_rows(
        collect_contamination_rows(queries.benchmark_leaks(spark, sample_dir)), expected
    )
