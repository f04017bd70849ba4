"""Near-duplicate detection with SimHash (Charikar, 2002; Manku, Jain and Das Sarma, 2007).

Fingerprints are deduplicated, then assigned to size-bounded buckets so that every near-duplicate pair
shares a bucket. Comparisons within a bucket are bit-sliced. Each bucket emits a spanning forest of its
matches rather than all pairs, and connected components merges the forests.
"""

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from creditloom.llm.arrays import map_text_blocks, slice_by_size
from creditloom.llm.bitslice import BITS, unpack_bits, find_close_pairs
from creditloom.llm.documents import (
    DOC_KEY,
    ROW_STRUCT,
    select_with_doc_key,
    unpack_row,
    pack_row,
)
from creditloom.operators.components import connected_components
from creditloom.operators.merge import union_all
from creditloom.operators.sizing import (
    broadcast_if_small,
    join_sparse,
    prefilter_by_keys,
)
from creditloom.operators.skew import join_parents
from creditloom.runtime.scratch import Scratch, materialize
from creditloom.runtime.shipping import ship_library

HASH_SEED = 42
MAX_BUCKET = 4096
_SHINGLES_PER_COUNT = 2**15
_FINGERPRINTS_PER_RUN = 2**13


def find_near_duplicates(
    docs: DataFrame, *, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (16 hex digits), ``component_id`` and ``component_size`` for each row.

    Fingerprints within Hamming distance ``max_distance`` are grouped transitively into components.
    The component ID is its smallest ``doc_id``, and is null only if all member IDs are null. The size
    is its row count, including duplicates. Null, empty and blank texts have fingerprint zero and are
    matched like any other text.
    """
    return _assign_components(docs, shingle_words, max_distance).select(
        f"{DOC_KEY}.doc_id",
        F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        F.col(f"first.{DOC_KEY}.doc_id").alias("component_id"),
        F.col("size").alias("component_size"),
    )


def drop_near_duplicates(
    docs: DataFrame, *, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep exactly one row per component: the one with the smallest ``doc_id``, nulls last.

    Ties, such as duplicate rows, are broken by a content hash.
    """
    members = _assign_components(docs, shingle_words, max_distance).filter(
        F.col("size") > 1
    )
    is_first = F.bool_or(F.col(DOC_KEY) == F.col(f"first.{DOC_KEY}"))
    duplicates = materialize(
        members.groupBy(DOC_KEY).agg(
            is_first.alias("is_first"), F.count("*").alias("rows")
        ),
        "copies",
    )
    keys_to_dedup = duplicates.filter(~F.col("is_first") | (F.col("rows") > 1))
    keyed_docs = select_with_doc_key(docs, pack_row())
    deduplicated = join_sparse(keyed_docs, keys_to_dedup, DOC_KEY, "left_anti")
    tied_keys = keys_to_dedup.filter("is_first")
    if not tied_keys.isEmpty():
        canonical_row = F.min_by(ROW_STRUCT, F.xxhash64(F.to_json(ROW_STRUCT))).alias(
            ROW_STRUCT
        )
        tied_rows = prefilter_by_keys(keyed_docs, tied_keys, DOC_KEY).join(
            broadcast_if_small(tied_keys), DOC_KEY, "left_semi"
        )
        deduplicated = deduplicated.unionByName(
            tied_rows.groupBy(DOC_KEY).agg(canonical_row)
        )
    return unpack_row(deduplicated)


def compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    """Compute each text's SimHash as a signed integer, setting the bits set in over half of its shingle hashes.

    Texts are split on ASCII whitespace and only A-Z are lowercased. Every occurrence of a shingle counts,
    and a text with fewer than ``shingle_words`` words forms a single shingle.
    """
    majority_bits = np.zeros((len(texts), BITS), bool)
    for row, text in enumerate(
        texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    ):
        words = text.lower().split()
        shingles = map(
            b" ".join,
            zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
        )
        hashes = np.fromiter(
            map(xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64
        )
        bit_counts = np.zeros(BITS, np.int64)
        for start in range(0, len(hashes), _SHINGLES_PER_COUNT):
            bit_counts += unpack_bits(hashes[start : start + _SHINGLES_PER_COUNT]).sum(
                axis=0, dtype=np.uint16
            )
        majority_bits[row] = 2 * bit_counts > len(hashes)
    return pa.array(np.packbits(majority_bits, bitorder="little").view("<i8"))


def find_near_duplicate_edges(
    fingerprints: DataFrame,
    max_distance: int,
    scratch: Scratch,
    max_bucket: int = MAX_BUCKET,
) -> DataFrame:
    """Return edges ``(a, b)`` that yield the same connected components as all pairs within ``max_distance``.

    ``fingerprints`` must be materialized and unique on ``fingerprint``. ``max_bucket`` limits the work
    per task and does not affect connectivity.
    """
    if not 0 <= max_distance < max_bucket.bit_length() - 1:
        raise ValueError(
            f"max_distance must lie between 0 and {max_bucket.bit_length() - 2}"
        )
    ship_library(fingerprints.sparkSession)

    def generate_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch["members"].value_lengths().to_numpy()
            for chunk in slice_by_size(sizes, _FINGERPRINTS_PER_RUN):
                members = batch["members"][chunk].flatten().to_numpy()
                roots = _find_component_roots(
                    len(members),
                    *find_close_pairs(
                        members.view(np.uint64), sizes[chunk], max_distance
                    ),
                )
                is_non_root = members[roots] != members
                yield pa.record_batch(
                    {"a": members[roots[is_non_root]], "b": members[is_non_root]}
                )

    buckets = union_all(_iter_buckets(fingerprints, max_distance, max_bucket, scratch))
    return buckets.mapInArrow(generate_edges, "a bigint, b bigint")


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's ``doc`` and ``fingerprint``, with its component's ``first`` document and ``size``."""
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    spark = docs.sparkSession
    scratch = Scratch(spark, "simhash")
    fingerprint = map_text_blocks(
        spark, lambda texts: compute_fingerprints(texts, shingle_words), "bigint"
    )
    doc_fingerprints = scratch.keep(
        select_with_doc_key(docs, fingerprint.alias("fingerprint"))
    )
    nulls_last = F.struct(
        F.col(f"{DOC_KEY}.doc_id").isNull().alias("has_no_id"), DOC_KEY
    )
    fingerprints = doc_fingerprints.groupBy("fingerprint").agg(
        F.min(nulls_last).alias("first"), F.count("*").alias("size")
    )
    fingerprints = scratch.keep(fingerprints)
    labels = connected_components(
        find_near_duplicate_edges(fingerprints, max_distance, scratch)
    ).toDF("fingerprint", "component")
    duplicates = scratch.keep(
        fingerprints.join(labels, "fingerprint", "left")
        .filter(F.col("component").isNotNull() | (F.col("size") > 1))
        .withColumn("component", F.coalesce("component", "fingerprint"))
    )
    components = duplicates.groupBy("component").agg(
        F.min("first").alias("first"), F.sum("size").alias("size")
    )
    groups = join_parents(
        duplicates.drop("first", "size"),
        [components],
        ["component"],
        spread_by="fingerprint",
    )
    return join_parents(
        doc_fingerprints, [groups], ["fingerprint"], spread_by=DOC_KEY
    ).select(
        DOC_KEY,
        "fingerprint",
        F.coalesce("first", nulls_last).alias("first"),
        F.coalesce("size", F.lit(1)).alias("size"),
    )


def _iter_buckets(
    fingerprints: DataFrame, max_distance: int, max_bucket: int, scratch: Scratch
) -> Iterator[DataFrame]:
    """Yield DataFrames of ``members`` arrays, each with 2 to ``max_bucket`` fingerprints equal under a bitmask.

    Oversized buckets are split repeatedly using masks with more bits. This terminates because a mask
    with f free bits allows at most 2^f distinct fingerprints per bucket.
    """
    bucket_keys = ["mask", "bits"]
    masks = [0]
    pending = fingerprints.select("fingerprint", F.lit(0).cast("bigint").alias("mask"))
    while masks:
        refined_masks = F.lit(
            [_refine_mask(mask, max_distance) for mask in masks]
        ).cast("array<array<bigint>>")
        row_masks = F.map_from_arrays(
            F.lit(masks).cast("array<bigint>"), refined_masks
        )[F.col("mask")]
        assignments = pending.select("fingerprint", F.explode(row_masks).alias("mask"))
        if len(masks) > 1:
            assignments = assignments.distinct()
        assignments = assignments.withColumn(
            "bits", F.col("fingerprint").bitwiseAND(F.col("mask"))
        )
        oversized = scratch.keep(
            assignments.groupBy(*bucket_keys)
            .count()
            .filter(F.col("count") > max_bucket)
        )
        masks = oversized.agg(F.collect_set("mask")).first()[0]
        if masks:
            pending = scratch.keep(
                join_parents(
                    assignments,
                    [oversized],
                    bucket_keys,
                    spread_by="fingerprint",
                    how="left_semi",
                )
            )
            assignments = join_parents(
                assignments,
                [oversized],
                bucket_keys,
                spread_by="fingerprint",
                how="left_anti",
            )
        buckets = assignments.groupBy(*bucket_keys).agg(
            F.sort_array(F.collect_list("fingerprint")).alias("members")
        )
        yield buckets.filter(F.size("members") > 1).select("members")


def _refine_mask(mask: int, max_distance: int) -> list[int]:
    """Split the free bits into ``max_distance + 2`` blocks and extend the mask with each pair of blocks.

    Fingerprints within ``max_distance`` are guaranteed to match on at least two blocks.
    """
    free_bits = [bit for bit in range(BITS) if not mask >> bit & 1]
    sign_bit = BITS - 1
    bit_values = [-(1 << bit) if bit == sign_bit else 1 << bit for bit in free_bits]
    blocks = [
        sum(bit_values[start :: max_distance + 2]) for start in range(max_distance + 2)
    ]
    return [mask | block_a | block_b for block_a, block_b in combinations(blocks, 2)]


def _find_component_roots(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the smallest index in each node's connected component, given edges ``(left, right)``."""
    roots = np.arange(num_nodes)
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
