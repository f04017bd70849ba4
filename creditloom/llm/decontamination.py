"""Detect benchmark contamination in documents using MinHash containment search.

An item is contained in a document if enough of the item's shingles occur in it. Comparing item and
document sketches would miss a short item in a long document, so only items are sketched, and every
document shingle is checked against those sketches (Koslicki and Zabeti, 2019).

Items are partitioned by size, as in LSH Ensemble (Zhu et al., 2016). Each partition's sketch length
exceeds the number of misses allowed for its largest item, so candidate generation has no false
negatives. Candidates are then verified by exact match on the shingle text.

Frequent shingles shared by many items are ranked last when selecting sketch hashes. Otherwise a
boilerplate question prefix would pair all of those items with every document that contains it.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditloom.llm.arrays import iter_text_blocks, iter_ngram_hashes
from creditloom.llm.documents import (
    DOC_KEY,
    select_with_doc_key,
    unpack_row,
    text_or_empty,
    pack_row,
)
from creditloom.llm.words import Words
from creditloom.operators.sizing import join_sparse
from creditloom.operators.skew import join_parents
from creditloom.runtime.scratch import Scratch, materialize
from creditloom.runtime.shipping import ship_library

# Minimum number of sketch hashes guaranteed to match for a contained item; a single match is often spurious.
_SURE_MATCHES = 2
_STOCK_PHRASE_ITEMS = 16
_SCREEN_BITS_PER_SHINGLE = 1024
_MAX_SCREEN_WORDS = 2**21


def detect_contamination(
    docs: DataFrame,
    items: DataFrame,
    *,
    shingle_words: int = 5,
    min_containment: float = 0.8,
) -> DataFrame:
    """Report the benchmark items contained in each document.

    Returns one row per input row with ``doc_id``, ``contaminated``, ``n_items`` (number of contained items),
    ``containment`` (their highest score, or 0 if none) and ``leaks`` (``(item_id, containment)`` sorted by id).

    ``items`` must have ``item_id`` and ``text``. Matching ignores case and punctuation, and containment is
    the fraction of an item's distinct shingles that occur anywhere in the document. A text that is null or
    has fewer than ``shingle_words`` words has no shingles and never matches, since such a short phrase is
    not evidence of leakage. Duplicate items are counted once.
    """
    leak = F.struct(F.col("item.doc_id").alias("item_id"), "containment")
    leaks_by_doc = (
        _find_leaks(docs, items, shingle_words, min_containment)
        .groupBy(DOC_KEY)
        .agg(
            F.max("containment").alias("containment"),
            F.sort_array(F.collect_list(leak)).alias("leaks"),
        )
    )
    leaks = F.coalesce("leaks", F.array())
    return (
        select_with_doc_key(docs)
        .join(leaks_by_doc, DOC_KEY, "left")
        .select(
            f"{DOC_KEY}.doc_id",
            F.isnotnull("leaks").alias("contaminated"),
            F.size(leaks).cast("bigint").alias("n_items"),
            F.coalesce("containment", F.lit(0.0)).alias("containment"),
            leaks.alias("leaks"),
        )
    )


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    *,
    shingle_words: int = 5,
    min_containment: float = 0.8,
) -> DataFrame:
    """Return the rows that ``detect_contamination`` does not flag as contaminated."""
    contaminated_keys = _find_leaks(docs, items, shingle_words, min_containment).select(
        DOC_KEY
    )
    return unpack_row(
        join_sparse(
            select_with_doc_key(docs, pack_row()),
            contaminated_keys,
            DOC_KEY,
            "left_anti",
        )
    )


def _find_leaks(
    docs: DataFrame, items: DataFrame, shingle_words: int, min_containment: float
) -> DataFrame:
    """Return materialized ``(doc, item, containment)`` matches. The corpus is scanned once and never shuffled."""
    if shingle_words < 1 or not 0 < min_containment <= 1:
        raise ValueError(
            "a shingle needs a word, and min_containment must lie above 0 and at most at 1"
        )
    with Scratch(docs.sparkSession, "decontamination") as scratch:
        item_shingles = _extract_shingles(
            items.select(F.col("item_id").alias("doc_id"), "text"), shingle_words
        )
        index = scratch.keep(
            _with_sketch_columns(
                item_shingles.withColumnRenamed(DOC_KEY, "item"),
                min_containment,
                scratch,
            )
        )
        doc_shingles = scratch.keep(
            _extract_shingles(docs, shingle_words, _Screen.of(index))
        )
        candidates = scratch.keep(_candidates(doc_shingles, index))
        verified = (
            join_parents(
                candidates,
                [index.select("item", "size", "shingle")],
                ["item"],
                spread_by=DOC_KEY,
                how="inner",
            )
            .join(doc_shingles, [DOC_KEY, "shingle"], "left_semi")
            .groupBy(DOC_KEY, "item", "size")
            .count()
            .filter(
                F.col("size") - F.col("count")
                <= _allowed_misses(F.col("size"), min_containment)
            )
        )
        return materialize(
            verified.select(
                DOC_KEY, "item", (F.col("count") / F.col("size")).alias("containment")
            ),
            "leaks",
        )


def _candidates(shingles: DataFrame, index: DataFrame) -> DataFrame:
    """Return the ``(doc, item)`` pairs where the document matches enough of the item's sketch hashes."""
    sketches = index.filter("in_sketch").select("hash", "item", "sketch_matches")
    return (
        join_parents(
            shingles.drop("shingle"),
            [sketches],
            ["hash"],
            spread_by=DOC_KEY,
            how="inner",
        )
        .groupBy(DOC_KEY, "item", "sketch_matches")
        .count()
        .filter(F.col("count") >= F.col("sketch_matches"))
        .select(DOC_KEY, "item")
    )


def _allowed_misses(size: Column, min_containment: float) -> Column:
    return F.floor(size * F.lit(1 - Decimal(str(min_containment)))).cast("bigint")


def _with_sketch_columns(
    shingles: DataFrame, min_containment: float, scratch: Scratch
) -> DataFrame:
    """Add the item's shingle count (``size``), an ``in_sketch`` flag and the required ``sketch_matches``."""
    shingles = scratch.keep(shingles)
    hash_counts = shingles.groupBy("hash").agg(F.count("*").alias("stock_uses"))
    frequent_hashes = scratch.keep(
        hash_counts.filter(F.col("stock_uses") >= _STOCK_PHRASE_ITEMS)
    )
    shingles = join_parents(shingles, [frequent_hashes], ["hash"], spread_by="item")
    item_window = Window.partitionBy("item")
    rank = F.row_number().over(
        item_window.orderBy(F.asc_nulls_first("stock_uses"), "hash", "shingle")
    )
    size = F.col("size")
    partition_bound = F.pow(2, F.ceil(F.log2(size))).cast("bigint")
    sketch_length = F.least(
        size, _allowed_misses(partition_bound, min_containment) + _SURE_MATCHES
    )
    return shingles.withColumn("size", F.count("*").over(item_window)).withColumns(
        {
            "in_sketch": rank <= sketch_length,
            "sketch_matches": sketch_length - _allowed_misses(size, min_containment),
        }
    )


@dataclass(frozen=True)
class _Screen:
    """Prefilter with one bitmap of sketch hashes and one of all item hashes, each capped at 16 MB.

    A denser bitmap passes more false positives to the joins, but there are never false negatives.
    """

    sketches: np.ndarray
    shingles: np.ndarray

    @classmethod
    def of(cls, index: DataFrame) -> "_Screen":
        n_words = min(
            _MAX_SCREEN_WORDS,
            1 << (index.count() * _SCREEN_BITS_PER_SHINGLE // 64).bit_length(),
        )
        bit_mask = F.expr("shiftleft(1L, int(hash & 63))")
        bitmap_words = index.groupBy(
            F.shiftright("hash", 6).bitwiseAND(n_words - 1)
        ).agg(
            F.bit_or(F.when(F.col("in_sketch"), bit_mask).otherwise(0)),
            F.bit_or(bit_mask),
        )
        word_indices, *bits = (
            column.to_numpy() for column in bitmap_words.toArrow().columns
        )
        bitmaps = np.zeros((2, n_words), np.int64)
        bitmaps[:, word_indices] = bits
        return cls(*bitmaps)

    def passing(self, hashes: np.ndarray, text_indices: np.ndarray) -> np.ndarray:
        """Return the positions of hashes that may belong to an item, limited to texts that may match a sketch."""
        hits = np.flatnonzero(_bitmap_contains(self.shingles, hashes))
        candidate_texts = text_indices[
            hits[_bitmap_contains(self.sketches, hashes[hits])]
        ]
        return hits[np.isin(text_indices[hits], candidate_texts)]


def _bitmap_contains(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    return (bitmap[hashes >> 6 & len(bitmap) - 1] >> (hashes & 63) & 1).astype(bool)


def _extract_shingles(
    docs: DataFrame, shingle_words: int, prefilter: _Screen | None = None
) -> DataFrame:
    """Return each document's distinct shingles as ``(doc, hash, shingle)``, applying ``prefilter`` if given."""
    ship_library(docs.sparkSession)
    broadcast_prefilter = docs.sparkSession.sparkContext.broadcast(prefilter)

    def generate_shingles(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches):
            words = Words.normalized(block["text"])
            *_, ngram_hashes = iter_ngram_hashes(words.hashes(), shingle_words)
            hashes = ngram_hashes.view(np.int64)
            local_prefilter = broadcast_prefilter.value
            starts = (
                local_prefilter.passing(hashes, words.text_of)
                if local_prefilter
                else np.arange(len(hashes))
            )
            starts = starts[
                words.text_of[starts] == words.text_of[starts + shingle_words - 1]
            ]
            columns = (
                block[DOC_KEY].take(words.text_of[starts]),
                hashes[starts],
                words.phrases(starts, shingle_words),
            )
            yield pa.record_batch(list(columns), [DOC_KEY, "hash", "shingle"])

    texts = select_with_doc_key(docs, text_or_empty().alias("text"))
    schema = f"{DOC_KEY} {texts.schema[DOC_KEY].dataType.simpleString()}, hash bigint, shingle string"
    return texts.mapInArrow(generate_shingles, schema).distinct()
