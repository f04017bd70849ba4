import re
from collections import Counter

import numpy as np
import pytest

from creditloom.llm import queries
from creditloom.llm.label_model import LabelModel
from creditloom.llm.quality import Rule, assess_quality, drop_low_quality
from tests.compare import assert_same_rows, to_rows
from tests.llm.samples import (
    Doc,
    collect_docs,
    documents,
    make_edge_case_docs,
    prose,
    stored,
    read_docs,
    split_words,
)

BASE_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]

# Transformations that turn clean words into low-quality text.
TEXT_CORRUPTORS = (
    lambda words: " ".join(f"{word}###" for word in words),
    lambda words: " ".join(f"{word.upper()}!!" for word in words),
    lambda words: " | ".join(words),
    lambda words: " ".join(word for word in words[:10] for _ in range(4)),
)


def expected_base_row(doc):
    words = split_words(doc.text)
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(5)
        }
    )
    lines = [line for line in (doc.text or "").split("\n") if split_words(line)]
    n_symbols = len(re.findall(r"[#*$%&|<>]", doc.text or ""))
    failed = len(words) < 10 or 100 * n_repeat_words > 20 * len(words)
    return (
        doc.doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def make_clean_docs(count):
    return [Doc(doc_id, prose(doc_id, 12 + 7 * doc_id)) for doc_id in range(count)]


def make_low_quality_docs(count):
    return [
        Doc(500 + n, TEXT_CORRUPTORS[n % len(TEXT_CORRUPTORS)](prose(500 + n).split()))
        for n in range(count)
    ]


def test_base_metrics_match_brute_force_on_edge_cases(spark):
    preceding_doc = Doc(1, "p q a b c")
    following_doc = Doc(2, "d e a b c d e x y z")
    threshold_doc = Doc(3, " ".join(["a b c d e", *map(str, range(40)), "a b c d e"]))
    docs = [
        preceding_doc,
        following_doc,
        preceding_doc,
        following_doc,
        threshold_doc,
        Doc(4, "a a a a a a"),
        Doc(5, "x\n\n \n \nx\nx \nx"),
        *make_edge_case_docs(),
    ]
    assert_same_rows(
        assess_quality(documents(spark, docs).coalesce(1)).select(BASE_COLUMNS),
        [expected_base_row(doc) for doc in docs],
    )


def test_label_model_recovers_accuracies_without_labels():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.9, 0.8, 0.7, 0.55])
    true_labels = np.where(rng.random(50_000) < 0.7, 1, -1)[:, None]
    votes = np.where(
        rng.random((50_000, 5)) < accuracies, true_labels, -true_labels
    ) * (rng.random((50_000, 5)) < 0.8)
    model = LabelModel.fit(
        *np.unique(votes, axis=0, return_counts=True), can_accept=[True] * 5
    )
    assert model.accuracies == pytest.approx(accuracies, abs=0.04)
    true_log_odds = np.log(0.7 / 0.3) + votes @ np.log(accuracies / (1 - accuracies))
    predictions = (
        votes.sum(axis=1) >= 0,
        model.posterior(votes) > 0.5,
        true_log_odds > 0,
    )
    majority_accuracy, model_accuracy, optimal_accuracy = (
        (predicted == (true_labels[:, 0] > 0)).mean() for predicted in predictions
    )
    assert (
        majority_accuracy < model_accuracy == pytest.approx(optimal_accuracy, abs=0.005)
    )


@pytest.mark.parametrize(("good", "bad"), [(80, 12), (40, 0), (0, 12), (20, 60)])
def test_filter_drops_only_low_quality_docs_at_any_class_ratio(spark, good, bad):
    assert collect_docs(
        drop_low_quality(
            documents(spark, make_clean_docs(good) + make_low_quality_docs(bad))
        )
    ) == Counter(make_clean_docs(good))


def test_single_negative_vote_does_not_drop_document(spark):
    unpunctuated_doc = Doc(900, prose(900).replace(".", ""))
    assessed_df = assess_quality(
        documents(
            spark, [*make_clean_docs(50), *make_low_quality_docs(8), unpunctuated_doc]
        )
    )
    assert to_rows(assessed_df.filter("doc_id = 900").select("objections", "kept")) == [
        (["sentence_ends"], True)
    ]


def test_filter_keeps_null_ids_long_texts_and_duplicates(spark):
    docs = [*make_edge_case_docs(), *make_clean_docs(20)]
    assert collect_docs(drop_low_quality(documents(spark, docs))) == Counter(
        doc for doc in docs if not expected_base_row(doc)[-1]
    )


def test_handles_empty_input(spark):
    assert assess_quality(documents(spark, [])).isEmpty()
    assert drop_low_quality(documents(spark, [])).isEmpty()


def test_rejects_too_many_rules(spark):
    with pytest.raises(ValueError, match="combinations"):
        drop_low_quality(
            documents(spark, []), [Rule(str(n), f"n_words = {n}") for n in range(21)]
        )


def test_query_matches_brute_force_and_labels(spark, sample_dir):
    verdicts_df = queries.quality_verdicts(spark, sample_dir)
    assert_same_rows(
        verdicts_df.select(BASE_COLUMNS),
        [expected_base_row(doc) for doc in read_docs(sample_dir)],
    )
    prediction_by_id = dict(
        to_rows(verdicts_df.filter("NOT base_failed").select("doc_id", "kept"))
    )
    label_matches = [
        prediction_by_id[doc_id] == label
        for doc_id, label, _ in stored(sample_dir, "labels")
        if doc_id in prediction_by_id
    ]
    assert np.mean(label_matches) > 0.99
