import zlib
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest

from creditloom.llm import queries
from creditloom.llm.language import LanguageModel, viterbi_decode, identify_languages
from creditloom.llm.words import Words
from tests.compare import to_rows
from tests.llm.samples import Doc, documents, make_edge_case_docs, read_docs

# Synthetic training sentences, one per language.
SENTENCES = {
    "de": "der kleine Hund läuft durch den Garten und die Kinder spielen mit einem schönen Ball auf der Straße",
    "el": "ο μικρός σκύλος τρέχει στον κήπο και τα παιδιά παίζουν",
    "en": "the little dog runs through the garden and the children are playing with their ball in the street",
    "ru": "маленькая собака бежит по саду и дети играют с мячом на улице",
}


@pytest.fixture(scope="module")
def model(spark):
    labeled_docs = [Doc(None, text, lang) for lang, text in SENTENCES.items()]
    return LanguageModel.fit(
        documents(
            spark,
            [*labeled_docs, Doc(1, SENTENCES["de"] * 9, None), Doc(2, None, "en")],
        )
    )


def predict_language(model, text, penalty=12.0):
    return model.label(pa.array([text]), penalty)[0].as_py()


def test_viterbi_finds_optimal_label_sequence():
    rng = np.random.default_rng(1)
    words = Words.of(
        pa.array(
            [
                " ".join(rng.choice(list("abcdef"), size))
                for size in (5, 0, 7, 1, 7, 3, 6)
            ]
        )
    )
    scores = rng.normal(size=(len(words.vocabulary), 3))
    priors = np.log([0.5, 0.3, 0.2])

    def score_path(word_ids, labels):
        return (
            priors[labels[0]]
            + scores[word_ids, labels].sum()
            - 0.7 * sum(a != b for a, b in pairwise(labels))
        )

    for (start, end), path in zip(
        pairwise(words.bounds), viterbi_decode(scores, words, priors, 0.7), strict=True
    ):
        if start < end:
            word_ids, (languages, span_starts) = words.ids[start:end], zip(*path)
            best_score = max(
                score_path(word_ids, labels)
                for labels in product(range(3), repeat=len(word_ids))
            )
            assert score_path(
                word_ids, np.repeat(languages, np.diff([*span_starts, len(word_ids)]))
            ) == pytest.approx(best_score)


def test_spans_cover_multilingual_text(model):
    parts = [
        f"😀 {SENTENCES['en']} {SENTENCES['en']}\n",
        f"{SENTENCES['de']} ",
        SENTENCES["ru"],
    ]
    prediction = predict_language(model, text := "".join(parts))
    spans = [
        (span["lang"], text[span["start"] : span["end"]])
        for span in prediction["spans"]
    ]
    assert spans == list(zip(["en", "de", "ru"], parts))
    assert prediction["lang_pred"] == "en" and 0.5 < prediction["score"] < 0.6


def test_switch_penalty_prevents_split_on_single_foreign_word(model):
    text = "the children are playing schönen with their little dog"
    assert [
        len(predict_language(model, text, penalty)["spans"]) for penalty in (12.0, 0.5)
    ] == [1, 3]


def test_out_of_vocabulary_words_are_classified_by_script(model):
    assert [predict_language(model, text)["lang_pred"] for text in ("щёф", "ψφ")] == [
        "ru",
        "el",
    ]
    assert predict_language(model, "안녕하세요")["lang_pred"] in SENTENCES


def test_only_documents_without_letters_are_undetermined(spark, model):
    docs = [*make_edge_case_docs(), Doc(1, "12 + 34 ́ 😀")]
    rows = to_rows(identify_languages(documents(spark, docs), model))
    assert len(rows) == len(docs) and all(0 <= score <= 1 for _, _, score, _ in rows)
    undetermined = [row for row in rows if row[1] not in SENTENCES]
    assert sorted(undetermined, key=str) == [
        (doc_id, "und", 0.0, []) for doc_id in (1, 9001, 9002, 9003, None)
    ]


def test_empty_input_or_training_set(spark, model):
    assert identify_languages(documents(spark, []), model).isEmpty()
    empty_model = LanguageModel.fit(documents(spark, []))
    assert to_rows(
        identify_languages(documents(spark, [Doc(1, "word")]), empty_model)
    ) == [(1, "und", 0.0, [])]


def test_held_out_accuracy(spark, sample_dir):
    true_labels = {doc.doc_id: doc.lang for doc in read_docs(sample_dir)}
    rows = to_rows(queries.language_predictions(spark, sample_dir))
    assert {row[0]: row[1] for row in rows} == {
        doc_id: zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in true_labels
    }
    assert (
        np.mean(
            [
                true_labels[doc_id] == lang
                for doc_id, held_out, lang, *_ in rows
                if held_out
            ]
        )
        > 0.98
    )
