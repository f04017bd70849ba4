"""Score documents with a Stupid Backoff n-gram model (Brants, Popat, Xu, Och and Dean, 2007).

A word's score is the count of the longest known n-gram ending in it, divided by the count of that n-gram's
prefix, and multiplied by the backoff factor once for each context word dropped.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloom.llm.arrays import numbered
from creditloom.llm.ngram_counts import (
    BLOCK_BYTES,
    count_ngram_keys,
    join_counts,
    merge_shard_counts,
    extract_ngrams,
    build_word_blocks,
    decode_word_block,
)
from creditloom.llm.words import Words
from creditloom.runtime.scratch import Scratch


def score_documents(
    docs: DataFrame,
    training: DataFrame | None = None,
    *,
    order: int = 3,
    backoff: float = 0.4,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_unknown``, ``n_backoffs``, ``log10_score`` and ``perplexity`` per row.

    The model counts all n-grams in ``training``. If it is None, each row is scored with leave-one-out counts
    from ``docs`` so that it cannot inflate its own score. Duplicates still would, so deduplicate first.

    Case and punctuation are ignored. The first words of a text use the available context with no backoff
    penalty. An unknown word backs off once more, to 1 / (N + 1) for N training words. Text that is null or
    has no words gets a score of 0 and a null perplexity. ``block_bytes`` does not affect the results.
    """
    if order < 1 or not 0 < backoff <= 1:
        raise ValueError(
            "order must be at least 1, and backoff must lie above 0 and at most at 1"
        )
    scratch = Scratch(docs.sparkSession, "ngrams")
    blocks = scratch.keep(build_word_blocks(docs, block_bytes))
    training_blocks = (
        None
        if training is None
        else scratch.keep(build_word_blocks(training, block_bytes))
    )
    corpus_words, training_words = (
        0 if df is None else _count_words(df) for df in (blocks, training_blocks)
    )
    leave_one_out = training is None

    def score_block(block: pa.Table, shard_counts: pa.Table) -> pa.Table:
        words = decode_word_block(block)
        model_word_counts = (
            corpus_words - words.lengths
            if leave_one_out
            else np.full(len(words.lengths), training_words)
        )
        totals = _compute_score_totals(
            words,
            merge_shard_counts(shard_counts),
            model_word_counts,
            order,
            backoff,
            leave_one_out,
        )
        return pa.table(
            {"doc_id": block["doc_ids"][0].values, "n_words": words.lengths, **totals}
        )

    ngram_counts = join_counts(
        blocks, training_blocks, order, corpus_words + training_words
    )
    id_type = blocks.schema["doc_ids"].dataType.elementType.simpleString()
    schema = f"doc_id {id_type}, n_words bigint, n_unknown bigint, n_backoffs bigint, log10_score double"
    scored = (
        blocks.groupBy("block")
        .cogroup(ngram_counts.groupBy("block"))
        .applyInArrow(score_block, schema)
    )
    return scored.withColumn(
        "perplexity", F.pow(10.0, -F.try_divide("log10_score", "n_words"))
    )


def _count_words(blocks: DataFrame) -> int:
    return blocks.agg(F.sum("n_words")).first()[0] or 0


def _compute_score_totals(
    words: Words,
    counts: np.ndarray,
    model_word_counts: np.ndarray,
    order: int,
    backoff: float,
    leave_one_out: bool,
) -> dict[str, np.ndarray]:
    """Compute each text's unknown word count, backoff count and log score.

    Iterates from unigrams upward: a known n-gram replaces a word's count ratio, and an unknown one adds a backoff.
    """
    ngrams = extract_ngrams(words, order)
    all_keys = count_ngram_keys(ngrams)[0]
    context_counts = model_word_counts[words.text_of]
    ratio = 1 / (context_counts + 1)
    backoffs = np.zeros(len(ratio), np.int16)
    is_unknown = np.ones(len(ratio), bool)
    for is_end, keys in ngrams:
        distinct_keys, key_indices = np.unique(keys, return_inverse=True)
        ngram_counts = np.zeros(len(ratio), np.int64)
        ngram_counts[is_end] = counts[np.searchsorted(all_keys, distinct_keys)][
            key_indices
        ]
        if leave_one_out:
            text_ngram_ids = numbered(
                words.text_of[is_end] * len(distinct_keys) + key_indices
            )
            ngram_counts[is_end] -= np.bincount(text_ngram_ids)[text_ngram_ids]
        is_known = (ngram_counts > 0) & (context_counts > 0)
        np.divide(ngram_counts, context_counts, out=ratio, where=is_known)
        backoffs = np.where(is_known, 0, backoffs + is_end)
        is_unknown &= ~is_known
        context_counts = np.roll(ngram_counts, 1)
    n_backoffs = words.total(backoffs)
    log_ratios = np.bincount(words.text_of, np.log10(ratio), len(words.lengths))
    return {
        "n_unknown": words.total(is_unknown),
        "n_backoffs": n_backoffs,
        "log10_score": log_ratios + n_backoffs * math.log10(backoff),
    }
