"""Finding and masking personal data, with built-in functions only.

Fixed detectors find e-mail addresses, IP addresses, card numbers and phone numbers. These, and the values of
fields such as ``passport:``, seed a bootstrap that learns the contexts of personal data and finds identifiers
of unknown form in them. A value that a trusted context vouches for in one place counts wherever it stands.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditloom.llm.bootstrap import BootstrapSettings, bootstrap_identifiers
from creditloom.llm.documents import (
    DOC_KEY,
    ROW_STRUCT,
    select_with_doc_key,
    unpack_row,
    text_or_empty,
    pack_row,
)
from creditloom.llm.mentions import CANDIDATE_DETECTOR, DETECTORS, find_mentions
from creditloom.operators.sizing import join_sparse
from creditloom.operators.skew import join_parents
from creditloom.runtime.scratch import Scratch, materialize

DETECTED_KINDS = tuple(detector.kind for detector in DETECTORS)
KINDS = (*DETECTED_KINDS, CANDIDATE_DETECTOR.kind)


def find_personal_data(
    docs: DataFrame, settings: BootstrapSettings = BootstrapSettings()
) -> DataFrame:
    """Per row: ``doc_id`` and its ``spans`` as ``(kind, start, end, confidence)``, by ``KINDS`` and then by start.

    Positions count code points from 0, and the end is excluded. Spans of different detectors may overlap;
    a seed's confidence is 1. A null or empty text has no spans. Repeated rows get the same spans, and a
    value supports a pattern only once, however often it is copied.
    """
    span = F.struct("kind", "start", "end", "confidence").alias("span")
    in_order = F.sort_array(
        F.collect_list(
            F.struct(F.array_position(F.lit(list(KINDS)), F.col("kind")), span)
        )
    )
    found = (
        _find_spans(docs, settings)
        .groupBy(DOC_KEY)
        .agg(in_order["span"].alias("spans"))
    )
    return (
        select_with_doc_key(docs)
        .join(found, DOC_KEY, "left")
        .select(f"{DOC_KEY}.doc_id", F.coalesce("spans", F.array()).alias("spans"))
    )


def redact_personal_data(
    docs: DataFrame, settings: BootstrapSettings = BootstrapSettings()
) -> DataFrame:
    """All rows, with each span of ``find_personal_data`` replaced by its kind, as in ``[EMAIL]``.

    Spans that overlap become one, named after the first. If there is a column ``n_chars``, it is
    recounted where the text changed. Rows without spans, null texts among them, stay as they are.
    """
    earlier = (
        Window.partitionBy(DOC_KEY)
        .orderBy("start_byte", "kind")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    opens_gap = F.col("start_byte") >= F.col("keep_from")
    edit = F.struct(
        "keep_from",
        F.col("start_byte").alias("keep_to"),
        F.upper("kind").alias("label"),
    )
    edits = (
        _find_spans(docs, settings)
        .withColumn("keep_from", F.coalesce(F.max("end_byte").over(earlier), F.lit(0)))
        .groupBy(DOC_KEY)
        .agg(
            F.sort_array(F.collect_list(F.when(opens_gap, edit))).alias("edits"),
            F.max("end_byte").alias("tail_from"),
        )
    )
    is_changed = F.col("edits").isNotNull()
    # As a lambda's argument the text is turned into bytes once, and not once per edit.
    redacted = F.transform(
        F.array(text_or_empty(f"{ROW_STRUCT}.text").cast("binary")), _apply_redactions
    )[0]
    changed = F.col(ROW_STRUCT).withField("text", F.col("redacted"))
    if "n_chars" in docs.columns:
        changed = changed.withField(
            "n_chars", F.length("redacted").cast(docs.schema["n_chars"].dataType)
        )
    return unpack_row(
        join_sparse(
            select_with_doc_key(docs, pack_row()),
            materialize(edits, "redactions"),
            DOC_KEY,
            "left",
        )
        .withColumn("redacted", F.when(is_changed, redacted))
        .withColumn(
            ROW_STRUCT, F.when(is_changed, changed).otherwise(F.col(ROW_STRUCT))
        )
    )


def _find_spans(docs: DataFrame, settings: BootstrapSettings) -> DataFrame:
    """A stored table of positions. The tables that hold personal values are removed before it is returned."""
    with Scratch(docs.sparkSession, "mentions") as scratch:
        mentions = scratch.keep(find_mentions(docs, settings.field_names))
        identifiers = bootstrap_identifiers(
            docs, mentions, settings, scratch
        ).identifiers
        confidence = F.when(F.col("is_seed"), 1.0).otherwise(
            F.col("confidence").cast("double")
        )
        spans = (
            join_parents(mentions, [identifiers], ["value"], spread_by=DOC_KEY)
            .select(
                DOC_KEY,
                "kind",
                "start",
                "end",
                "start_byte",
                "end_byte",
                confidence.alias("confidence"),
            )
            .filter(F.col("confidence").isNotNull())
        )
        return materialize(spans, "spans")


def _apply_redactions(text: Column) -> Column:
    def kept(start: Column, end: Column) -> Column:
        return text.substr((start + 1).cast("int"), (end - start).cast("int")).cast(
            "string"
        )

    def up_to_label(edit: Column) -> Column:
        return F.concat(
            kept(edit["keep_from"], edit["keep_to"]),
            F.lit("["),
            edit["label"],
            F.lit("]"),
        )

    return F.concat_ws(
        "", F.transform("edits", up_to_label), kept(F.col("tail_from"), F.length(text))
    )
