"""Language identification for texts that may mix languages.

A word's candidate languages are those that use its script, and each candidate is scored on the word's
character n-grams. Viterbi decoding then labels all words of a text jointly, penalizing each language
switch to produce contiguous spans rather than noisy per-word labels.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloom.llm.arrays import (
    lengths_to_offsets,
    map_text_blocks,
    iter_text_blocks,
    iter_ngram_hashes,
)
from creditloom.llm.documents import WORD_PATTERN, text_or_empty
from creditloom.llm.scripts import SCRIPTS, get_script_indices
from creditloom.llm.words import Words
from creditloom.runtime.shipping import ship_library

UNDETERMINED = "und"
MAX_LANGUAGES = 250
NGRAM_BUCKETS = 2**16
MAX_NGRAM_LENGTH = 4

# A language uses a script if at least this fraction of its words start with a letter in that script.
_MIN_SCRIPT_SHARE = 0.02
# Probability mass distributed uniformly over all n-grams of each language, including unseen ones.
_SMOOTHING = 0.01
# Cap on one word's n-gram penalty against a language, so a single proper name cannot force a switch.
_MAX_WORD_EVIDENCE = 8.0
_BLOCK_BYTES = 4 * 1024 * 1024
_BLOCK_SCORES = 64 * 1024 * 1024

_SPAN_TYPE = pa.struct({"lang": pa.string(), "start": pa.int64(), "end": pa.int64()})
_PREDICTION_TYPE = pa.struct(
    {"lang_pred": pa.string(), "score": pa.float64(), "spans": pa.list_(_SPAN_TYPE)}
)
_PREDICTION_DDL = "struct<lang_pred:string, score:double, spans:array<struct<lang:string, start:bigint, end:bigint>>>"


@dataclass(frozen=True)
class LanguageModel:
    """Character n-gram model with each language's log prior, bucket log probabilities and allowed scripts.

    Model size is bounded by ``MAX_LANGUAGES`` times ``NGRAM_BUCKETS``, regardless of the training data.
    """

    languages: tuple[str, ...]
    log_priors: np.ndarray
    log_probabilities: np.ndarray
    uses_script: np.ndarray

    @classmethod
    def fit(cls, labelled_docs: DataFrame) -> "LanguageModel":
        """Fit the model on the ``text`` of all rows with a non-null ``lang``."""
        labelled_docs = labelled_docs.select(
            F.col("lang").cast("string").alias("lang"), text_or_empty().alias("text")
        ).dropna()
        language_rows = (
            labelled_docs.select("lang")
            .distinct()
            .orderBy("lang")
            .head(MAX_LANGUAGES + 1)
        )
        if len(language_rows) > MAX_LANGUAGES:
            raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
        languages = tuple(name for (name,) in language_rows)
        ngram_counts, script_counts = np.hsplit(
            _count_features(labelled_docs, languages), [NGRAM_BUCKETS]
        )
        word_counts = script_counts.sum(axis=1)
        ngram_probs = ngram_counts / np.maximum(
            ngram_counts.sum(axis=1, keepdims=True), 1
        )
        uses_script = (script_counts > 0) & (
            script_counts >= _MIN_SCRIPT_SHARE * word_counts[:, None]
        )
        return cls(
            languages,
            np.log((word_counts + 1) / (word_counts + 1).sum()),
            np.log((1 - _SMOOTHING) * ngram_probs + _SMOOTHING / NGRAM_BUCKETS).astype(
                np.float32
            ),
            uses_script | ~uses_script.any(axis=0),
        )

    def word_scores(self, vocabulary: pa.Array) -> np.ndarray:
        """Return the log likelihood for each word and language, relative to the word's best-scoring language."""
        features = _Features.of(vocabulary)
        is_candidate = self.uses_script[:, features.script] | ~features.has_letter
        scores = np.zeros(is_candidate.shape, np.float32)
        for language in np.flatnonzero(
            (is_candidate & features.has_letter).any(axis=1)
        ):
            scores[language] = np.bincount(
                features.word,
                self.log_probabilities[language][features.bucket],
                len(vocabulary),
            )
        # Each letter appears in n-grams of every length, so divide by the number of lengths to avoid overcounting.
        scores = np.where(is_candidate, scores / MAX_NGRAM_LENGTH, -np.inf)
        relative_scores = np.maximum(scores - scores.max(axis=0), -_MAX_WORD_EVIDENCE)
        return np.ascontiguousarray(np.where(is_candidate, relative_scores, -np.inf).T)

    def label(self, texts: pa.Array, switch_penalty: float) -> pa.Array:
        words = _extract_alphabetic_words(texts)
        has_letter = pc.binary_length(words.vocabulary).to_numpy() > 0
        predictions = [(UNDETERMINED, 0.0, [])] * len(texts)
        if self.languages and has_letter.any():
            scores = self.word_scores(words.vocabulary)
            paths = viterbi_decode(scores, words, self.log_priors, switch_penalty)
            for row in np.flatnonzero(words.total(has_letter[words.ids])):
                ids = words.ids[words.bounds[row] : words.bounds[row + 1]]
                predictions[row] = self._verdict(
                    texts[row].as_py(), paths[row], scores[ids], has_letter[ids]
                )
        return pa.array(predictions, _PREDICTION_TYPE)

    def _verdict(
        self,
        text: str,
        path: list[tuple[int, int]],
        scores: np.ndarray,
        has_letter: np.ndarray,
    ) -> tuple:
        languages, first_words = zip(*path, strict=True)
        labels = np.repeat(languages, np.diff([*first_words, len(scores)]))
        word_counts = np.bincount(labels[has_letter])
        top_language = word_counts.argmax()
        log_joint = self.log_priors + scores[labels == top_language].sum(
            axis=0, dtype=np.float64
        )
        likelihoods = np.exp(log_joint - log_joint.max())
        score = (
            word_counts[top_language]
            / word_counts.sum()
            * likelihoods[top_language]
            / likelihoods.sum()
        )
        word_starts = (
            [word.start() for word in re.finditer(WORD_PATTERN, text)]
            if len(path) > 1
            else []
        )
        offsets = [0, *(word_starts[word] for word in first_words[1:]), len(text)]
        spans = [
            (self.languages[language], offsets[i], offsets[i + 1])
            for i, language in enumerate(languages)
        ]
        return self.languages[top_language], float(score), spans


def identify_languages(
    docs: DataFrame, model: LanguageModel, *, switch_penalty: float = 12.0
) -> DataFrame:
    """Predict each row's languages from its text alone, returning ``(doc_id, lang_pred, score, spans)``.

    The ``(lang, start, end)`` spans cover the whole text, using end-exclusive code point offsets.
    ``lang_pred`` is the language with the most words, with ties going to the first by name. ``score`` is its
    fraction of the words times the posterior probability that those words are in that language. For a
    script that no trained language uses, all languages remain candidates. A null text, a text without
    letters, or a model without languages yields ``und``, a score of 0 and no spans.
    """
    spark = docs.sparkSession
    broadcast_model = spark.sparkContext.broadcast(model)
    block_bytes = min(_BLOCK_BYTES, _BLOCK_SCORES // max(len(model.languages), 1))
    prediction = map_text_blocks(
        spark,
        lambda texts: broadcast_model.value.label(texts, switch_penalty),
        _PREDICTION_DDL,
        block_bytes,
    )
    return docs.select("doc_id", prediction.alias("verdict")).select(
        "doc_id", "verdict.*"
    )


def viterbi_decode(
    scores: np.ndarray, words: Words, log_priors: np.ndarray, switch_penalty: float
) -> list[list[tuple[int, int]]]:
    """Return the highest-scoring path for each text, as one ``(language, first word index)`` pair per span.

    Decoding is vectorized across texts, sorted by descending length. A switch always starts from the
    best-scoring language, so backtracking only needs that language and its span's start at each word.
    """
    length_order = np.argsort(-words.lengths, kind="stable")
    starts = words.bounds[length_order]
    active_counts = np.searchsorted(
        -words.lengths[length_order], -np.arange(words.lengths.max())
    )
    path_scores = np.tile(log_priors, (len(starts), 1))
    span_starts = np.zeros(path_scores.shape, np.int32)
    best_languages, best_span_starts = np.empty((2, len(words.ids)), np.int32)
    rows = np.arange(len(starts))
    for step, n_active in enumerate(active_counts.tolist()):
        path_scores = path_scores[:n_active]
        span_starts = span_starts[:n_active]
        rows = rows[:n_active]
        positions = starts[:n_active] + step
        path_scores += scores[words.ids[positions]]
        best_languages[positions] = current_best = path_scores.argmax(axis=1)
        best_span_starts[positions] = span_starts[rows, current_best]
        switch_scores = (path_scores[rows, current_best] - switch_penalty)[:, None]
        span_starts[path_scores < switch_scores] = step + 1
        np.maximum(path_scores, switch_scores, out=path_scores)
    paths = []
    for start, n_remaining in zip(words.bounds.tolist(), words.lengths.tolist()):
        path = []
        while n_remaining:
            last_word = start + n_remaining - 1
            n_remaining = int(best_span_starts[last_word])
            path.append((int(best_languages[last_word]), n_remaining))
        paths.append(path[::-1])
    return paths


@dataclass(frozen=True)
class _Features:
    """Hashed character n-gram and script features for a vocabulary.

    ``word`` and ``bucket`` have one entry per n-gram. ``has_letter`` and ``script`` (of the first letter)
    have one entry per word.
    """

    word: np.ndarray
    bucket: np.ndarray
    has_letter: np.ndarray
    script: np.ndarray

    @classmethod
    def of(cls, vocabulary: pa.Array) -> "_Features":
        padded_words = "".join(
            f"<{word}>" for word in vocabulary.to_numpy(zero_copy_only=False)
        )
        code_points = np.frombuffer(padded_words.encode("utf-32-le"), "<u4")
        word_lengths = pc.utf8_length(vocabulary).to_numpy()
        word_ids = np.repeat(
            np.arange(len(vocabulary), dtype=np.int32), word_lengths + 2
        )
        has_letter = word_lengths > 0
        words, buckets = [], []
        for end_offset, hashes in enumerate(
            iter_ngram_hashes(code_points.astype(np.uint64), MAX_NGRAM_LENGTH)
        ):
            within_word = (
                word_ids[: len(hashes)] == word_ids[end_offset:]
            ) & has_letter[word_ids[end_offset:]]
            words.append(word_ids[end_offset:][within_word])
            buckets.append(
                (hashes[within_word] % np.uint64(NGRAM_BUCKETS)).astype(np.int32)
            )
        first_letters = code_points[lengths_to_offsets(word_lengths + 2)[:-1] + 1]
        return cls(
            np.concatenate(words),
            np.concatenate(buckets),
            has_letter,
            get_script_indices(first_letters),
        )


def _extract_alphabetic_words(texts: pa.Array) -> Words:
    return Words.of(texts).lowered(dropping=r"^\PL+|[^\pL\pM]+")


def _count_features(labelled_docs: DataFrame, languages: tuple[str, ...]) -> np.ndarray:
    """Return a matrix with one row per language: n-gram counts by bucket, followed by word counts by script."""
    ship_library(labelled_docs.sparkSession)
    shape = (len(languages), NGRAM_BUCKETS + len(SCRIPTS))

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(shape)
        for block in iter_text_blocks(batches, _BLOCK_BYTES):
            words = _extract_alphabetic_words(block["text"])
            features = _Features.of(words.vocabulary)
            labels = pc.index_in(
                block["lang"], pa.array(languages, block["lang"].type)
            ).to_numpy()
            word_labels = np.repeat(labels, words.lengths)
            for language in np.unique(labels):
                word_counts = np.bincount(
                    words.ids[word_labels == language], minlength=len(words.vocabulary)
                )
                ngram_counts = np.bincount(
                    features.bucket, word_counts[features.word], NGRAM_BUCKETS
                )
                script_counts = np.bincount(
                    features.script, word_counts * features.has_letter, len(SCRIPTS)
                )
                counts[language] += np.concatenate([ngram_counts, script_counts])
        nonzero_indices = np.flatnonzero(counts)
        yield pa.record_batch(
            {"cell": nonzero_indices, "count": counts.flat[nonzero_indices]}
        )

    sparse_counts = (
        labelled_docs.mapInArrow(count_partition, "cell bigint, count double")
        .groupBy("cell")
        .sum("count")
        .toArrow()
    )
    totals = np.zeros(shape)
    totals.flat[sparse_counts[0].to_numpy()] = sparse_counts[1].to_numpy()
    return totals
