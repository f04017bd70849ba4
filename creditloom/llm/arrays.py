"""Utilities for Python tasks that process Arrow batches in bounded memory."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from creditloom.llm.documents import text_or_empty
from creditloom.runtime.shipping import ship_library

TEXT_BLOCK_BYTES = 2 * 1024 * 1024


def slice_by_size(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Split items into contiguous slices whose total size exceeds ``target_size`` by at most one item."""
    block_ids = (np.cumsum(sizes) - sizes) // target_size
    starts = np.flatnonzero(np.diff(block_ids, prepend=-1)).tolist()
    return (slice(start, end) for start, end in pairwise([*starts, len(sizes)]))


def slice_texts_by_bytes(
    texts: pa.Array, block_bytes: int = TEXT_BLOCK_BYTES
) -> Iterator[slice]:
    """Return slices of about ``block_bytes`` bytes each, without splitting individual texts."""
    return slice_by_size(pc.binary_length(texts).to_numpy(), block_bytes)


def iter_text_blocks(
    batches: Iterator[pa.RecordBatch], block_bytes: int = TEXT_BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches into blocks with about ``block_bytes`` bytes in the ``text`` column."""
    return (
        batch[block]
        for batch in batches
        for block in slice_texts_by_bytes(batch["text"], block_bytes)
    )


def map_text_blocks(
    spark: SparkSession,
    func: Callable[[pa.Array], pa.Array],
    result_type: str,
    block_bytes: int = TEXT_BLOCK_BYTES,
) -> Column:
    """Apply ``func`` to blocks of the ``text`` column in an Arrow UDF. Nulls are passed as empty strings."""
    ship_library(spark)

    def apply_in_blocks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[block]) for block in slice_texts_by_bytes(texts, block_bytes)]
        )

    return F.arrow_udf(apply_in_blocks, result_type)(text_or_empty())


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    return np.arange(lengths.sum()) + np.repeat(
        starts - (np.cumsum(lengths) - lengths), lengths
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def numbered(values: np.ndarray) -> np.ndarray:
    """Factorize values into dense integer codes, assigned in order of first appearance."""
    return pd.factorize(values)[0]


def combine_hashes(prefix_hashes: np.ndarray, item_hashes: np.ndarray) -> np.ndarray:
    """Compute each sequence's 64-bit hash from the hashes of its prefix and its last item."""
    # The increment, multipliers and shifts come from the SplitMix64 generator.
    mixed = prefix_hashes * np.uint64(0x9E3779B97F4A7C15) + item_hashes
    mixed ^= mixed >> np.uint64(30)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def iter_ngram_hashes(token_hashes: np.ndarray, max_n: int) -> Iterator[np.ndarray]:
    """Yield an array of n-gram hashes, indexed by start position, for each n from 1 to ``max_n``."""
    hashes = token_hashes
    yield hashes
    for prefix_length in range(1, max_n):
        hashes = combine_hashes(hashes[:-1], token_hashes[prefix_length:])
        yield hashes
