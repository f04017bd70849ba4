"""Text statistics used by the quality rules. Words are delimited by ASCII whitespace."""

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession

from creditloom.llm.arrays import numbered, map_text_blocks
from creditloom.llm.words import Words

REPEAT_WINDOW = 5

MEASURES = {
    "n_words": "words",
    "word_chars": "code points in words",
    "n_symbols": "characters among # * $ % & | < >",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_repeat_words": "words in five-word windows that occur twice or more, first occurrences included",
    "n_punctuation": "characters in words that are neither letters nor digits",
    "n_digits": "digits",
    "n_letterless_words": "words without a letter",
    "n_shouted_words": "words with two or more capitals and no small letter",
    "n_noisy_words": "words with a run of exclamation marks, question marks or symbols",
    "n_plain_words": "words that are spelled and punctuated as in prose",
    "n_distinct_words": "different words",
    "n_top_word": "occurrences of the most frequent word",
    "n_stutters": "words that equal the word before",
    "n_lines": "lines with a word",
    "n_finished_lines": "lines that end like a sentence",
}

_CHARACTER_CLASSES = {
    "n_symbols": r"[#*$%&|<>]",
    "n_punctuation": r"[^\pL\pM\pN]",
    "n_digits": r"\pN",
}
_WORD_PATTERNS = {
    "n_letterless_words": r"^\PL*$",
    "n_shouted_words": r"^\P{Ll}*\p{Lu}\P{Ll}*\p{Lu}\P{Ll}*$",
    "n_noisy_words": r"[!?#*$%&|<>~^=@]{2}",
    "n_plain_words": r"^\pP?\pL(\pP?[\p{Ll}\p{Lo}\p{Lm}\pM]|-\pL)*[\p{Pe}\p{Pf}'\"]?\pP?$",
}
_SENTENCE_END_PATTERN = re.compile(
    r"[.!?…。！？؟।][\"'”’»)]?[ \t\r\f\v]*$", re.MULTILINE
)


def text_measures(spark: SparkSession) -> Column:
    """Return a struct of all ``MEASURES`` for the ``text`` column. All values are 0 for null or blank text."""
    fields = ", ".join(f"{name}: bigint" for name in MEASURES)
    return map_text_blocks(spark, measure, f"struct<{fields}>")


def measure(texts: pa.Array) -> pa.StructArray:
    words = Words.of(texts)
    counts = {
        "n_words": words.lengths,
        **_measure_spelling(words),
        **_measure_repetition(words),
        **_measure_lines(texts),
    }
    return pa.StructArray.from_arrays(
        [pa.array(counts[name], pa.int64()) for name in MEASURES], list(MEASURES)
    )


def _measure_spelling(words: Words) -> dict[str, np.ndarray]:
    vocabulary = words.vocabulary
    vocab_stats = {"word_chars": pc.utf8_length(vocabulary)}
    for name, pattern in _CHARACTER_CLASSES.items():
        vocab_stats[name] = pc.count_substring_regex(vocabulary, pattern)
    for name, pattern in _WORD_PATTERNS.items():
        vocab_stats[name] = pc.match_substring_regex(vocabulary, pattern)
    return {
        name: words.total(values.to_numpy(zero_copy_only=False)[words.ids])
        for name, values in vocab_stats.items()
    }


def _measure_repetition(words: Words) -> dict[str, np.ndarray]:
    """Compute repetition counts, extending n-grams one word at a time and pruning those that occur only once.

    Word IDs are not shared between texts, so an n-gram that spans two texts never counts as a repeat.
    """
    num_words = len(words.ids)
    text_word_ids = numbered(words.text_of * len(words.vocabulary) + words.ids)
    starts = np.arange(num_words - REPEAT_WINDOW + 1)
    ngram_ids = np.zeros(len(starts), np.int64)
    for offset in range(REPEAT_WINDOW):
        ngram_ids = numbered(ngram_ids * num_words + text_word_ids[starts + offset])
        is_repeated = np.bincount(ngram_ids)[ngram_ids] > 1
        starts = starts[is_repeated]
        ngram_ids = ngram_ids[is_repeated]
    in_repeated_ngram = np.zeros(num_words, bool)
    in_repeated_ngram[starts[:, None] + np.arange(REPEAT_WINDOW)] = True
    top_word_counts = np.zeros(len(words.lengths), np.int64)
    np.maximum.at(
        top_word_counts, words.text_of, np.bincount(text_word_ids)[text_word_ids]
    )
    return {
        "n_repeat_words": words.total(in_repeated_ngram),
        "n_distinct_words": words.total(
            np.diff(np.maximum.accumulate(text_word_ids), prepend=-1)
        ),
        "n_top_word": top_word_counts,
        "n_stutters": words.total(np.diff(text_word_ids, prepend=-1) == 0),
    }


def _measure_lines(texts: pa.Array) -> dict[str, np.ndarray]:
    counts = np.zeros((3, len(texts)), np.int64)
    for row, text in enumerate(texts.to_numpy(zero_copy_only=False)):
        lines = [line for line in text.split("\n") if line.strip(" \t\r\f\v")]
        counts[:, row] = (
            len(lines),
            len(lines) - len(set(lines)),
            len(_SENTENCE_END_PATTERN.findall(text)),
        )
    return dict(
        zip(("n_lines", "n_dup_lines", "n_finished_lines"), counts, strict=True)
    )
