"""Build a hash-partitioned n-gram count table and join it to the n-grams of a corpus.

Logically this is an explode, a group by n-gram and a join. However, one Spark row per n-gram would make the
shuffle over ten times larger than the corpus. Instead, documents are batched into *blocks*. Each block
pre-aggregates its n-gram counts and packs them into one columnar row per *shard* of the hash range.
A frequent n-gram therefore costs one entry per block, which avoids skew.

The numbers of blocks and shards both grow with the corpus. To avoid many tiny rows, very large corpora are
shuffled in multiple stages, each of which aggregates a bundle of rows and subdivides its hash range.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloom.llm.arrays import (
    lengths_to_offsets,
    iter_text_blocks,
    iter_ngram_hashes,
)
from creditloom.llm.documents import text_or_empty
from creditloom.llm.words import Words
from creditloom.runtime.session import get_shuffle_partitions
from creditloom.runtime.shipping import ship_library

# N-grams are keyed by hash. With d distinct n-grams, each has a collision probability of d / 2^56.
KEY_BITS = 56
BLOCK_BYTES = 8 * 1024 * 1024
MAX_FAN_OUT = 16_384
_NGRAMS_PER_SHARD = 2_000_000

_NGRAM_SCHEMA = "block bigint, shard bigint, keys binary, counts binary, asks boolean"
_JOINED_SCHEMA = "block bigint, shard bigint, counts binary"
_COMPRESSOR = zstandard.ZstdCompressor(level=1)
_DECOMPRESSOR = zstandard.ZstdDecompressor()


def build_word_blocks(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Encode whole documents as normalized words, with about ``block_bytes`` of text per row.

    The ``block`` IDs depend on the partitioning, so materialize the result before reusing it.
    """
    ship_library(docs.sparkSession)

    def encode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches, block_bytes):
            words = Words.normalized(block["text"])
            yield pa.record_batch(
                {
                    "doc_ids": pa.ListArray.from_arrays(
                        [0, len(block)], block["doc_id"]
                    ),
                    "n_words": [len(words.ids)],
                    "vocabulary": [
                        zstandard.compress(
                            " ".join(words.vocabulary.to_numpy(False)).encode()
                        )
                    ],
                    "ids": [_compress_ints(words.ids)],
                    "lengths": [_compress_ints(words.lengths)],
                }
            )

    texts = docs.select("doc_id", text_or_empty().alias("text"))
    schema = f"doc_ids array<{texts.dtypes[0][1]}>, n_words bigint, vocabulary binary, ids binary, lengths binary"
    return texts.mapInArrow(encode_blocks, schema).withColumn(
        "block", F.monotonically_increasing_id()
    )


def decode_word_block(block: pa.Table | pa.RecordBatch) -> Words:
    """Decode the words in one row produced by ``build_word_blocks``."""
    vocabulary = pc.split_pattern(
        zstandard.decompress(block["vocabulary"][0].as_py()).decode(), " "
    ).values
    ids, lengths = (
        _decompress_ints(block[name][0].as_py()) for name in ("ids", "lengths")
    )
    return Words(vocabulary, ids, lengths_to_offsets(lengths))


def extract_ngrams(words: Words, order: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """For n = 1 to ``order``, return a mask of words that end an n-gram within their text, and the n-gram keys."""
    positions = np.arange(len(words.ids)) - words.bounds[words.text_of]
    ngrams = []
    for context_length, hashes in enumerate(iter_ngram_hashes(words.hashes(), order)):
        is_end = positions >= context_length
        ngrams.append(
            (
                is_end,
                (hashes[is_end[context_length:]] >> np.uint64(64 - KEY_BITS)).view(
                    np.int64
                ),
            )
        )
    return ngrams


def count_ngram_keys(
    ngrams: list[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys across all n-gram orders, and their counts."""
    return np.unique(np.concatenate([keys for _, keys in ngrams]), return_counts=True)


def join_counts(
    blocks: DataFrame, training_blocks: DataFrame | None, order: int, total_words: int
) -> DataFrame:
    """Return ``(block, shard, counts)`` rows with the count in ``training_blocks`` of each n-gram in ``blocks``.

    If ``training_blocks`` is None, counts come from ``blocks`` and both sides of the join share one shuffle.
    The number of shards scales with ``total_words`` to keep the shard size bounded.
    """
    num_shards = max(
        2 * get_shuffle_partitions(blocks.sparkSession),
        math.ceil(order * total_words / _NGRAMS_PER_SHARD),
    )
    num_stages = math.ceil(math.log(num_shards, MAX_FAN_OUT))
    fan_out = math.ceil(num_shards ** (1 / num_stages))
    ngrams = _explode_ngrams(blocks, order, fan_out)
    if training_blocks is not None:
        training_ngrams = _explode_ngrams(training_blocks, order, fan_out).withColumn(
            "asks", F.lit(False)
        )
        ngrams = ngrams.drop("counts").unionByName(
            training_ngrams, allowMissingColumns=True
        )
    return _join_shards(ngrams, fan_out, fan_out, num_stages - 1)


def merge_shard_counts(shard_counts: pa.Table) -> np.ndarray:
    """Merge one block's ``join_counts`` rows into an array aligned with its keys from ``count_ngram_keys``."""
    compressed_counts = shard_counts.sort_by("shard")["counts"].to_pylist()
    return np.concatenate(
        [np.empty(0, np.int64), *map(_decompress_ints, compressed_counts)]
    )


@dataclass(frozen=True)
class _CountTable:
    """N-gram counts aggregated over the rows of one hash range.

    Holds the distinct ``keys``, their ``totals``, and each row's indices into both in ``entries``.
    """

    rows: pa.Table
    keys: np.ndarray
    totals: np.ndarray
    entries: list[np.ndarray]

    @classmethod
    def of(cls, rows: pa.Table) -> "_CountTable":
        keys_by_row = [
            np.cumsum(_decompress_ints(deltas)) for deltas in rows["keys"].to_pylist()
        ]
        key_indices, keys = pd.factorize(np.concatenate(keys_by_row))
        entries = np.split(
            key_indices, np.cumsum([len(row_keys) for row_keys in keys_by_row])[:-1]
        )
        totals = np.zeros(len(keys), np.int64)
        for indices, counts in zip(entries, rows["counts"].to_pylist(), strict=True):
            if counts is not None:
                totals[indices] += _decompress_ints(counts)
        return cls(rows, keys, totals, entries)

    def joined(self) -> pa.Table:
        """Return the total n-gram counts for each lookup row (where ``asks`` is true)."""
        lookup_rows = np.flatnonzero(self.rows["asks"].to_numpy())
        counts = pa.array(
            [_compress_ints(self.totals[self.entries[row]]) for row in lookup_rows],
            pa.binary(),
        )
        return (
            self.rows.select(["block", "shard"])
            .take(lookup_rows)
            .append_column("counts", counts)
        )


def _explode_ngrams(blocks: DataFrame, order: int, num_shards: int) -> DataFrame:
    def explode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (
            batch.slice(row, 1) for batch in batches for row in range(len(batch))
        ):
            yield _partition_by_shard(
                block["block"][0],
                *count_ngram_keys(extract_ngrams(decode_word_block(block), order)),
                num_shards,
            )

    return (
        blocks.where(F.col("n_words") > 0)
        .drop("doc_ids")
        .mapInArrow(explode_blocks, _NGRAM_SCHEMA)
    )


def _join_shards(
    ngrams: DataFrame, num_shards: int, fan_out: int, remaining_stages: int
) -> DataFrame:
    """Join counts per shard in the last stage. Otherwise recurse, treating each bundle of rows as a block."""

    def count_and_join(rows: pa.Table) -> pa.Table:
        return _CountTable.of(rows).joined()

    def aggregate_and_reshard(rows: pa.Table) -> pa.Table:
        table = _CountTable.of(rows)
        sort_indices = np.argsort(table.keys)
        return pa.table(
            _partition_by_shard(
                rows["bundle"][0],
                table.keys[sort_indices],
                table.totals[sort_indices],
                num_shards * fan_out,
            )
        )

    def join_totals(rows: pa.Table, shard_counts: pa.Table) -> pa.Table:
        table = _CountTable.of(rows)
        table.totals[np.argsort(table.keys)] = merge_shard_counts(shard_counts)
        return table.joined()

    if not remaining_stages:
        return ngrams.groupBy("shard").applyInArrow(count_and_join, _JOINED_SCHEMA)
    bundles_per_shard = fan_out**remaining_stages
    bundle_id = F.col("shard") * bundles_per_shard + F.pmod(
        F.xxhash64("block"), bundles_per_shard
    )
    bundles = ngrams.withColumn("bundle", bundle_id).groupBy("bundle")
    bundle_counts = _join_shards(
        bundles.applyInArrow(aggregate_and_reshard, _NGRAM_SCHEMA),
        num_shards * fan_out,
        fan_out,
        remaining_stages - 1,
    )
    return bundles.cogroup(bundle_counts.groupBy("block")).applyInArrow(
        join_totals, _JOINED_SCHEMA
    )


def _partition_by_shard(
    block_id: pa.Scalar, keys: np.ndarray, counts: np.ndarray, num_shards: int
) -> pa.RecordBatch:
    """Split sorted ``keys`` and their ``counts`` into one row per shard, delta-encoding the keys."""
    shard_ids = keys // -(-(2**KEY_BITS) // num_shards)
    starts = np.flatnonzero(np.diff(shard_ids, prepend=-1))
    deltas = np.diff(keys, prepend=0)
    deltas[starts] = keys[starts]
    return pa.record_batch(
        {
            "block": pa.repeat(block_id, len(starts)),
            "shard": shard_ids[starts],
            "keys": [_compress_ints(part) for part in np.split(deltas, starts[1:])],
            "counts": [_compress_ints(part) for part in np.split(counts, starts[1:])],
            "asks": pa.repeat(True, len(starts)),
        }
    )


def _compress_ints(values: np.ndarray) -> bytes:
    """Compress each byte plane of the integers separately, since the high bytes are mostly zero."""
    planes = values.astype("<i8").view(np.uint8).reshape(-1, 8).T
    stream = _COMPRESSOR.compressobj(size=planes.size)
    parts = [
        stream.compress(plane.tobytes())
        + stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
        for plane in planes
    ]
    return b"".join(parts) + stream.flush()


def _decompress_ints(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(_DECOMPRESSOR.decompress(packed), np.uint8).reshape(8, -1)
    return np.ascontiguousarray(planes.T).view("<i8").ravel()
