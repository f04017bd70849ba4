"""Locate PII and identifier-like strings in text. Built-in functions only."""

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditloom.llm.documents import DOC_KEY, select_with_doc_key, text_or_empty

CONTEXT_WORD_PATTERN = r"\p{L}+"
_CONTEXT_CHARS = 100


@dataclass(frozen=True)
class Detector:
    """A regex and validator. Matches are leftmost and non-overlapping; invalid ones are dropped, not retried."""

    kind: str
    pattern: str
    is_valid: Callable[[Column], Column] = F.isnotnull


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_ip_address(value: Column) -> Column:
    return F.forall(
        F.split(value, r"\."),
        lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False)),
    )


def _is_card_number(value: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        weighted = digit.cast("int") * (index % 2 + 1)
        return F.when(weighted > 9, weighted - 9).otherwise(weighted)

    terms = F.transform(F.split(F.reverse(_extract_digits(value)), ""), luhn_term)
    passes_luhn = F.aggregate(terms, F.lit(0), lambda acc, term: acc + term) % 10 == 0
    return F.when(
        F.length(_extract_digits(value)).between(13, 19), passes_luhn
    ).otherwise(False)


def _is_phone_number(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(9, 15)


# The lookbehinds and possessive quantifiers do not change the matches. They keep matching linear in time
# and avoid stack overflows on long inputs.
DETECTORS = (
    Detector(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    ),
    Detector("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", _is_ip_address),
    Detector("card", r"[0-9](?:[\x20-]?[0-9])++", _is_card_number),
    Detector("phone", r"\+[0-9][\x20().0-9-]+[0-9]", _is_phone_number),
)

# Six or more characters including a digit, underscore or at sign. Whether these are PII depends on context.
CANDIDATE_DETECTOR = Detector(
    "identifier",
    r"(?<![\p{L}0-9_@./+-])(?=[\p{L}./+-]*+[0-9_@])[\p{L}0-9_@./+-]{5,}[\p{L}0-9]",
)
_PREFILTER_PATTERN = "[0-9_@]"

# Form and config field names that indicate a credential or personal identifier.
SENSITIVE_FIELD_NAMES = (
    *(
        "password",
        "passwd",
        "passphrase",
        "token",
        "secret",
        "api key",
        "access key",
        "secret key",
    ),
    *(
        "passport",
        "social security",
        "ssn",
        "tax id",
        "iban",
        "bank account",
        "account number",
        "patient id",
    ),
)


def find_mentions(
    docs: DataFrame, field_names: Sequence[str] = SENSITIVE_FIELD_NAMES
) -> DataFrame:
    """Return valid detector matches and the candidates that do not overlap them, deduplicated per ``doc``.

    Each mention has a ``kind``, a ``value``, ``start`` and ``end`` offsets in both code points and bytes,
    and the lowercased context words ``before`` (nearest first) and ``after`` it. ``is_seed`` is true for
    detector matches, and for candidates that contain a digit and follow a label from ``field_names``,
    such as ``password:``.
    """
    cumulative_window = (
        Window.partitionBy(DOC_KEY, "kind")
        .orderBy("number")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    spans = (
        _extract_matches(docs, field_names)
        .distinct()
        .repartition(DOC_KEY)
        .withColumn(
            "end", F.sum(F.col("gap_chars") + F.length("value")).over(cumulative_window)
        )
        .withColumn(
            "end_byte",
            F.sum(F.col("gap_bytes") + F.octet_length("value")).over(cumulative_window),
        )
        .filter("is_valid")
        .withColumn("start", F.col("end") - F.length("value"))
        .withColumn("start_byte", F.col("end_byte") - F.octet_length("value"))
    )
    is_detected = F.col("kind") != CANDIDATE_DETECTOR.kind
    doc_window = Window.partitionBy(DOC_KEY)
    prev_detected_end = F.max(F.when(is_detected, F.col("end"))).over(
        doc_window.orderBy("start")
    )
    next_detected_start = F.min(F.when(is_detected, F.col("start"))).over(
        doc_window.orderBy(F.desc("start"))
    )
    overlaps = F.coalesce(
        (prev_detected_end > F.col("start")) | (next_detected_start < F.col("end")),
        F.lit(False),
    )
    return (
        spans.withColumn("overlaps", overlaps)
        .filter(is_detected | ~F.col("overlaps"))
        .select(
            DOC_KEY,
            "kind",
            "value",
            "start",
            "end",
            "start_byte",
            "end_byte",
            "before",
            "after",
            "is_seed",
        )
    )


def extract_context_words(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(CONTEXT_WORD_PATTERN), 0)


def _ends_with_field_label(text: Column, field_names: Sequence[str]) -> Column:
    """Check whether the text ends with a field name and a colon or equals sign, with optional quotes."""
    if not field_names:
        return F.lit(False)
    names_pattern = "|".join(
        "[ _-]?".join(map(re.escape, name.split())) for name in field_names
    )
    return text.rlike(
        rf"""(?iu)(?<!\p{{L}})(?:{names_pattern})(?:[ _-](?:no\.?|number))?["']?\h*+[:=]\h*+["']?\z"""
    )


def _extract_matches(docs: DataFrame, field_names: Sequence[str]) -> DataFrame:
    """Return matches with their ``number`` per kind and distance from the previous match. Drops the full text."""
    detectors = (*DETECTORS, CANDIDATE_DETECTOR)
    texts = select_with_doc_key(docs, text_or_empty().alias("text")).filter(
        F.col("text").rlike(_PREFILTER_PATTERN)
    )
    matched = texts.withColumns(
        {d.kind: F.regexp_extract_all("text", F.lit(d.pattern), 0) for d in detectors}
    )
    matches_by_kind = (
        F.struct(
            F.lit(d.kind).alias("kind"),
            F.col(d.kind).alias("value"),
            F.when(F.size(d.kind) > 0, F.split("text", d.pattern)).alias("gap"),
        )
        for d in detectors
    )
    matches_with_context = F.arrays_zip("last_value", "gap", "value", "next_gap")
    value = F.col("match.value")
    gap_suffix, prev_value_suffix = (
        F.right(f"match.{field}", F.lit(_CONTEXT_CHARS))
        for field in ("gap", "last_value")
    )
    # A field name such as api_key is itself a candidate, so it appears as the previous match, not in the gap.
    left_context = F.right(
        F.concat(prev_value_suffix, gap_suffix), F.lit(_CONTEXT_CHARS)
    )
    is_sensitive_value = value.rlike("[0-9]") & _ends_with_field_label(
        left_context, field_names
    )
    return (
        matched.select(DOC_KEY, F.inline(F.array(*matches_by_kind)))
        .filter(F.col("gap").isNotNull())
        .withColumn("next_gap", F.slice("gap", 2, F.size("value")))
        .withColumn("last_value", F.array_prepend("value", ""))
        .select(
            DOC_KEY, "kind", F.posexplode(matches_with_context).alias("number", "match")
        )
        .filter(value.isNotNull())
        .select(
            DOC_KEY,
            "kind",
            "number",
            value,
            F.coalesce(
                *(F.when(F.col("kind") == d.kind, d.is_valid(value)) for d in detectors)
            ).alias("is_valid"),
            F.length("match.gap").alias("gap_chars"),
            F.octet_length("match.gap").alias("gap_bytes"),
            ((F.col("kind") != CANDIDATE_DETECTOR.kind) | is_sensitive_value).alias(
                "is_seed"
            ),
            F.slice(F.reverse(extract_context_words(gap_suffix)), 1, 2).alias("before"),
            F.slice(
                extract_context_words(F.left("match.next_gap", F.lit(_CONTEXT_CHARS))),
                1,
                2,
            ).alias("after"),
        )
    )
