import math
from collections import Counter

import pytest

from creditloom.llm import queries
from creditloom.llm.ngram_scores import score_documents
from tests.compare import assert_same_rows
from tests.llm.samples import (
    Doc,
    documents,
    make_edge_case_docs,
    plain_words,
    prose,
    read_docs,
)


def ngram_counts(texts, order):
    """Count n-grams up to the given order. The empty n-gram holds the total word count."""
    counts = Counter()
    for words in map(plain_words, texts):
        counts[()] += len(words)
        counts.update(
            tuple(words[start : start + n])
            for n in range(1, order + 1)
            for start in range(len(words) - n + 1)
        )
    return counts


def expected_rows(docs, order=3, training=None):
    counts = ngram_counts(
        (doc.text for doc in (docs if training is None else training)), order
    )
    rows = []
    for doc in docs:
        words = plain_words(doc.text)
        held_out_counts = ngram_counts([doc.text] if training is None else [], order)
        oov_count, backoff_count, score = 0, 0, 0.0
        for end in range(1, len(words) + 1):
            ngram = tuple(words[max(end - order, 0) : end])
            while ngram and counts[ngram] == held_out_counts[ngram]:
                ngram = ngram[1:]
                backoff_count = backoff_count + 1
            context_count = counts[ngram[:-1]] - held_out_counts[ngram[:-1]]
            score += math.log10(
                (counts[ngram] - held_out_counts[ngram]) / context_count
                if ngram
                else 1 / (context_count + 1)
            )
            oov_count += not ngram
        score += backoff_count * math.log10(0.4)
        rows.append(
            (
                doc.doc_id,
                len(words),
                oov_count,
                backoff_count,
                score,
                10 ** (-score / len(words)) if words else None,
            )
        )
    return rows


@pytest.fixture(scope="module")
def docs():
    return [
        *(Doc(n, f"{prose(n % 20, 30)} {prose(n, 50)}") for n in range(60)),
        Doc(60, "?! ..."),
        *make_edge_case_docs(),
    ]


def test_score_matches_hand_computed_value(spark):
    scored_df = score_documents(
        documents(spark, [Doc(1, "A b, c b z")]),
        documents(spark, [Doc(2, "a b c a b d")]),
    )
    expected_score = math.log10(
        (2 / 6) * (2 / 2) * (1 / 2) * (0.4**2 * 2 / 6) * (0.4**3 / 7)
    )
    assert_same_rows(
        scored_df, [(1, 5, 1, 5, expected_score, 10 ** (-expected_score / 5))]
    )


@pytest.mark.parametrize(
    ("order", "block_bytes"), [(3, 2**23), (3, 1), (1, 5000), (5, 5000)]
)
def test_leave_one_out_scores_match_brute_force(spark, docs, order, block_bytes):
    scored_df = score_documents(
        documents(spark, docs), order=order, block_bytes=block_bytes
    )
    assert_same_rows(scored_df, expected_rows(docs, order))


@pytest.mark.parametrize("count", [0, 25])
def test_scores_against_separate_training_corpus(spark, docs, count):
    scored_df = score_documents(
        documents(spark, docs), documents(spark, docs[:count]), block_bytes=5000
    )
    assert_same_rows(scored_df, expected_rows(docs, training=docs[:count]))


def test_three_hop_shard_routing_preserves_scores(spark, docs, monkeypatch):
    monkeypatch.setattr("creditloom.llm.ngram_counts.MAX_FAN_OUT", 3)
    corpus_df = documents(spark, docs)
    assert_same_rows(score_documents(corpus_df, block_bytes=2000), expected_rows(docs))
    scored_df = score_documents(
        corpus_df, documents(spark, docs[:25]), block_bytes=2000
    )
    assert_same_rows(scored_df, expected_rows(docs, training=docs[:25]))


@pytest.mark.parametrize("few", [[], [Doc(1, None)], [Doc(1, "all alone")]])
def test_handles_empty_or_single_document_corpus(spark, few):
    assert_same_rows(score_documents(documents(spark, few)), expected_rows(few))


def test_query_matches_brute_force(spark, sample_dir):
    assert_same_rows(
        queries.backoff_scores(spark, sample_dir), expected_rows(read_docs(sample_dir))
    )
