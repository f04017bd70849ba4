"""Discovering identifiers from the contexts of known ones (Riloff and Jones, 1999; Pantel and Pennacchiotti, 2006).

A pattern is the one or two words before a mention, or the two after it. Patterns and the values that fill
them form a graph, over which confidence is passed back and forth: a pattern is as good as its values, and
a value as good as its best pattern. Built-in functions only.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditloom.llm.documents import text_or_empty
from creditloom.llm.mentions import (
    CANDIDATE_DETECTOR,
    SENSITIVE_FIELD_NAMES,
    extract_context_words,
)
from creditloom.operators.sizing import prefilter_by_keys
from creditloom.operators.skew import join_parents
from creditloom.runtime.scratch import Scratch

# Sums of decimals do not depend on the order of the rows.
_CONFIDENCE_TYPE = "decimal(7,6)"


@dataclass(frozen=True)
class BootstrapSettings:
    """Which ``field_names`` give seeds beside those of the detectors, and when a pattern is trusted.

    A pattern's values' confidences must sum to ``min_support`` and average ``min_confidence``, counting one
    imagined wrong value. At least ``min_specificity`` of all occurrences of its words in the corpus must
    stand beside a mention, which rules out a context such as "of the".
    """

    rounds: int = 3
    min_support: int = 3
    min_confidence: float = 0.5
    min_specificity: float = 0.2
    field_names: tuple[str, ...] = SENSITIVE_FIELD_NAMES


@dataclass(frozen=True)
class BootstrapResult:
    """Stored tables of each trusted ``pattern`` and each new ``value``, with its ``confidence``."""

    patterns: DataFrame
    identifiers: DataFrame


def bootstrap_identifiers(
    docs: DataFrame, mentions: DataFrame, settings: BootstrapSettings, scratch: Scratch
) -> BootstrapResult:
    """Start from the seeds among the stored ``mentions``, and rate the candidates.

    Confidences only rise from round to round, so the rounds end early once their sum stays the same.
    """
    edges = scratch.keep(_build_pattern_graph(docs, mentions, settings, scratch))
    unrated = edges.withColumn("confidence", F.lit(None).cast(_CONFIDENCE_TYPE)).filter(
        F.lit(False)
    )
    found = BootstrapResult(
        unrated.select("pattern", "confidence"), unrated.select("value", "confidence")
    )
    if edges.isEmpty():
        return found
    candidates = edges.filter("is_candidate")
    total = None
    for _ in range(settings.rounds):
        patterns = scratch.keep(
            _select_trusted_patterns(edges, found.identifiers, settings)
        )
        offers = join_parents(
            candidates, [patterns], ["pattern"], spread_by="value", how="inner"
        )
        identifiers = scratch.keep(
            offers.groupBy("value").agg(F.max("confidence").alias("confidence"))
        )
        found = BootstrapResult(patterns, identifiers)
        former = total
        total = identifiers.agg(F.sum("confidence")).first()[0]
        if total == former:
            break
    return found


def _select_trusted_patterns(
    edges: DataFrame, identifiers: DataFrame, settings: BootstrapSettings
) -> DataFrame:
    support = F.sum(
        F.when(F.col("is_seed"), 1).otherwise(F.coalesce("confidence", F.lit(0)))
    )
    return (
        join_parents(edges, [identifiers], ["value"], spread_by="pattern")
        .groupBy("pattern")
        .agg(
            support.alias("support"),
            (support / (F.count("*") + 1)).cast(_CONFIDENCE_TYPE).alias("confidence"),
        )
        .filter(
            (F.col("support") >= settings.min_support)
            & (F.col("confidence") >= settings.min_confidence)
        )
        .drop("support")
    )


def _build_pattern_graph(
    docs: DataFrame, mentions: DataFrame, settings: BootstrapSettings, scratch: Scratch
) -> DataFrame:
    """The distinct ``(pattern, value, is_seed, is_candidate)`` of all patterns that are frequent and specific."""

    def context(layout: str, phrase: Column) -> Column:
        return F.struct(
            F.format_string(layout, phrase).alias("pattern"), phrase.alias("phrase")
        )

    contexts = F.array(
        context("%s _", F.get("before", 0)),
        context("%s _", _bigram(F.get("before", 1), F.get("before", 0))),
        context("_ %s", _bigram(F.get("after", 0), F.get("after", 1))),
    )
    edges = scratch.keep(
        mentions.select("value", "kind", "is_seed", F.inline(contexts))
        .filter(F.col("phrase").isNotNull())
        .groupBy("pattern", "phrase", "value")
        .agg(
            F.bool_or("is_seed").alias("is_seed"),
            F.bool_or(F.col("kind") == CANDIDATE_DETECTOR.kind).alias("is_candidate"),
            F.count("*").alias("mentions"),
        )
    )
    frequent = scratch.keep(
        edges.groupBy("pattern", "phrase")
        .agg(F.count("*").alias("values"), F.sum("mentions").alias("mentions"))
        .filter(F.col("values") >= settings.min_support)
    )
    occurrences = (
        prefilter_by_keys(_extract_phrases(docs), frequent, "phrase")
        .groupBy("phrase")
        .count()
    )
    is_specific = F.col("mentions") >= settings.min_specificity * F.col("count")
    specific = scratch.keep(
        frequent.join(occurrences, "phrase").filter(is_specific).select("pattern")
    )
    return join_parents(
        edges, [specific], ["pattern"], spread_by="value", how="left_semi"
    ).drop("phrase", "mentions")


def _extract_phrases(docs: DataFrame) -> DataFrame:
    """Every word and every two neighbouring words of the corpus."""
    return (
        docs.select(extract_context_words(text_or_empty()).alias("word"))
        .withColumn("next", F.slice("word", 2, F.size("word")))
        .select(F.inline(F.arrays_zip("word", "next")))
        .select(
            F.explode(F.array("word", _bigram(F.col("word"), F.col("next")))).alias(
                "phrase"
            )
        )
    )


def _bigram(first: Column, second: Column) -> Column:
    return F.concat(first, F.lit(" "), second)
