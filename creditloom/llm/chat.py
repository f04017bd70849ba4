"""Format conversations as training sequences and decode them for round-trip validation."""

import hashlib
from collections.abc import Iterator
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from creditloom.llm.arrays import lengths_to_offsets
from creditloom.llm.chat_template import ChatCodec
from creditloom.llm.documents import text_or_empty
from creditloom.operators.ordered import OrderedGroups, next_row, sum_before
from creditloom.runtime.shipping import ship_library

PART_CHARS = 1_000_000
_SORT_KEY_CHARS = 32
_DIGESTS_PER_BATCH = 4096
_SEQUENCE_SCHEMA = (
    "struct<input_ids: array<int>, loss_mask: array<boolean>, text: string>"
)
_DIGEST_SCHEMA = "n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"


def format_chats(
    turns: DataFrame, codec: ChatCodec, *, part_chars: int = PART_CHARS
) -> DataFrame:
    """Convert ``(conv_id, turn, role, text)`` rows into tokenized training sequences.

    Returns ``(conv_id, part, is_whole, input_ids, loss_mask, text)``. Each conversation produces one
    sequence unless it exceeds ``part_chars`` characters, in which case it is split at turn boundaries into
    parts with increasing numbers that are encoded in separate tasks. Turns are never truncated or dropped.

    Rows are ordered by turn (nulls last), with ties broken by role and text. Duplicate rows are kept as
    repeated turns. A null role or text is treated as empty, and all rows with a null ``conv_id`` form one
    conversation. Other columns are ignored, and empty input produces no sequences.
    """
    spark = turns.sparkSession
    ship_library(spark)
    broadcast_codec = spark.sparkContext.broadcast(codec)

    def encode_conversations(conversations: pa.Array) -> pa.Array:
        ids, masks = zip(
            *(
                broadcast_codec.value.assemble(_extract_turns(conv))
                for conv in conversations
            ),
            strict=True,
        )
        offsets = pa.array(
            lengths_to_offsets(np.array([len(sequence) for sequence in ids])),
            pa.int32(),
        )
        list_arrays = (
            pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(values)))
            for values in (ids, masks)
        )
        texts = pa.array(map(broadcast_codec.value.decode, ids), pa.string())
        return pa.StructArray.from_arrays(
            [*list_arrays, texts], ["input_ids", "loss_mask", "text"]
        )

    rows = turns.select(
        "conv_id",
        F.isnull("turn").alias("is_unnumbered"),
        "turn",
        text_or_empty("role").alias("role"),
        text_or_empty().alias("text"),
        # A short sort key lets many rows with the same turn number be spread across tasks. The full text breaks ties.
        F.left(text_or_empty(), F.lit(_SORT_KEY_CHARS)).alias("sort_key"),
    )
    turn_chars = (
        F.length("role") + F.length("text") + len("".join(codec.template.markers))
    )
    ordering = OrderedGroups(
        ["conv_id"],
        ["is_unnumbered", "turn", "role", "sort_key"],
        like=rows,
        then_by=["text"],
    )
    return (
        ordering.annotate(
            rows, chars_before=sum_before(turn_chars), following=next_row("turn")
        )
        .groupBy("conv_id", F.floor(F.col("chars_before") / part_chars).alias("part"))
        .agg(
            ((F.min("chars_before") == 0) & F.bool_or(F.isnull("following"))).alias(
                "is_whole"
            ),
            F.sort_array(
                F.collect_list(F.struct("chars_before", "role", "text"))
            ).alias("turns"),
        )
        .select(
            "conv_id",
            "part",
            "is_whole",
            F.arrow_udf(encode_conversations, _SEQUENCE_SCHEMA)("turns").alias(
                "sequence"
            ),
        )
        .select("conv_id", "part", "is_whole", "sequence.*")
    )


def compute_roundtrip_digests(sequences: DataFrame, codec: ChatCodec) -> DataFrame:
    """Compute per-conversation digests from token ids and masks alone, for validation against the input.

    ``turns_sha256`` hashes each turn as role, line feed, text, line feed. ``loss_chars`` and ``loss_sha256``
    cover the unescaped text selected by the loss mask. ``formatted_chars`` counts all text, including
    markers and escapes. Partial digests cannot be merged, so the parts of a split conversation are streamed
    through a single task in order. Unsplit conversations are not shuffled.
    """
    ship_library(sequences.sparkSession)
    broadcast_codec = sequences.sparkSession.sparkContext.broadcast(codec)
    schema = StructType(
        [
            sequences.schema["conv_id"],
            *StructType.fromDDL(f"{_DIGEST_SCHEMA}, n_tokens bigint"),
        ]
    )
    row_type = pa.struct(to_arrow_schema(schema))

    def digest_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (
            row
            for batch in batches
            for row in zip(batch[0].to_pylist(), batch["input_ids"], batch["loss_mask"])
        )
        digests = (
            (conv_id, *_compute_digests(group, broadcast_codec.value))
            for conv_id, group in groupby(parts, itemgetter(0))
        )
        for rows in batched(digests, _DIGESTS_PER_BATCH):
            yield pa.RecordBatch.from_struct_array(pa.array(rows, row_type))

    tokens = sequences.select("conv_id", "part", "is_whole", "input_ids", "loss_mask")
    split_parts = (
        tokens.where(~F.col("is_whole"))
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
    )
    return (
        tokens.where("is_whole")
        .mapInArrow(digest_partition, schema)
        .unionByName(split_parts.mapInArrow(digest_partition, schema))
    )


def _extract_turns(conversation: pa.ListScalar) -> list[tuple[str, str]]:
    turns = conversation.values
    return list(
        zip(
            turns.field("role").to_pylist(),
            turns.field("text").to_pylist(),
            strict=True,
        )
    )


def _compute_digests(
    parts: Iterator[tuple[object, pa.ListScalar, pa.ListScalar]], codec: ChatCodec
) -> tuple:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = n_tokens = 0
    for _, id_list, mask_list in parts:
        ids = id_list.values.to_numpy()
        mask = mask_list.values.to_numpy(zero_copy_only=False)
        for role, text in codec.turns(ids):
            turns_hash.update(f"{role}\n{text}\n".encode())
            n_turns += 1
        for text in codec.trained_texts(ids, mask):
            loss_hash.update(text.encode())
            loss_chars += len(text)
        formatted_chars += len(codec.decode(ids))
        n_tokens += len(ids)
    return (
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
        n_tokens,
    )
