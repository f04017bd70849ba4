"""Mix sources to target weights using Pareto order sampling (Rosén, 1997).

A source's target word count determines its sampling rate, the average number of copies per document.
Every document gets the integer part of that rate. For the fractional part, each document is assigned an
inclusion probability and ranked by its random odds divided by its inclusion odds. The lowest ranks get
one extra copy. The sample size is fixed in words, so each source is within half a document of its target.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditloom.functions.evaluation import evaluate_once
from creditloom.llm.documents import (
    DOC_KEY,
    ROW_STRUCT,
    WORD_PATTERN,
    select_with_doc_key,
    text_or_empty,
    pack_row,
)
from creditloom.operators.ordered import OrderedGroups, sum_before, with_row_number
from creditloom.operators.sizing import is_small
from creditloom.operators.skew import HotKeys, join_parents
from creditloom.runtime.scratch import Scratch

# Adds a ``weight`` column to a materialized DataFrame with one row per ``source``.
WeightFunction = Callable[[DataFrame], DataFrame]

# Make very long documents less likely to get an extra copy, so that none of them dominates the sample.
PREFER_MODERATE_LENGTH = "1000 / (1000 + size)"

# Null-safe join key: the source wrapped in a struct.
_SOURCE_KEY = "source_key"


@dataclass(frozen=True)
class MixSettings:
    """Sampling settings for a source mix.

    A budget of ``scale`` times the corpus word count is split across sources by weight. Each source is capped
    at ``max_copies`` times its own word count; the excess is redistributed by weight to sources below their cap.
    ``preference`` is a SQL expression over a document's ``size`` and its columns (as ``row.name``) that biases
    inclusion probabilities within a source. It is clamped to [0, 1], with null treated as 0.
    """

    weigh: WeightFunction
    scale: float = 1.0
    max_copies: int = 2
    preference: str = PREFER_MODERATE_LENGTH
    seed: int = 0

    def __post_init__(self) -> None:
        if self.scale < 0 or self.max_copies < 1:
            raise ValueError(
                "scale must not be negative, and max_copies must be at least 1"
            )


def weights_by_source(
    weights: Mapping[str | None, float], others: float = 0.0
) -> WeightFunction:
    """Return a function that assigns weights by source name, defaulting to ``others``."""

    def add_weights(sources: DataFrame) -> DataFrame:
        weight_cases = (
            F.when(F.col("source").eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        )
        return sources.withColumn(
            "weight", F.coalesce(*weight_cases, F.lit(float(others)))
        )

    return add_weights


def round_robin_weights(cycle: Sequence[float]) -> WeightFunction:
    """Return a function that assigns weights round-robin to sources in code point order, nulls last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        numbered_sources = with_row_number(
            sources.withColumn("is_null", F.isnull("source")),
            ["is_null", "source"],
            "place",
        )
        weight = F.lit([float(weight) for weight in cycle])[
            ((F.col("place") - 1) % len(cycle)).cast("int")
        ]
        return numbered_sources.select(*sources.columns, weight.alias("weight"))

    return add_weights


def allocate_copies(docs: DataFrame, settings: MixSettings) -> DataFrame:
    """Compute the number of copies to sample for each row.

    Returns ``doc_id``, ``source``, ``size``, ``source_size``, ``target``, ``inclusion`` and ``copies``.

    ``docs`` must have a ``source`` column; null is treated as a separate source. Sizes are word counts, so
    null or blank text has size 0 and is sampled normally without counting toward the target. Sampling is
    deterministic because random numbers are hashes of the ID, text and seed. Duplicate rows have the same
    rank and are selected together.
    """
    units, sources = _build_sampling_plan(docs, settings)
    return _join_source_stats(units, sources, units).select(
        f"{DOC_KEY}.doc_id",
        f"{_SOURCE_KEY}.source",
        "size",
        "source_size",
        "target",
        _inclusion_probability().alias("inclusion"),
        _copy_count().alias("copies"),
    )


def sample_mix(docs: DataFrame, settings: MixSettings) -> DataFrame:
    """Replicate each row according to ``allocate_copies``, adding or overwriting a 1-based ``copy`` column.

    The copy count depends only on the row and its source's stats and cutoff, avoiding a join by document.
    """
    units, sources = _build_sampling_plan(docs, settings)
    allocated = _join_source_stats(
        _build_sampling_units(docs, settings), sources, units
    ).select(ROW_STRUCT, evaluate_once(_copy_count()).alias("copies"))
    columns = [
        F.col(ROW_STRUCT)[name].alias(name)
        for name in docs.columns
        if name.lower() != "copy"
    ]
    return allocated.filter(F.col("copies") > 0).select(
        *columns, F.explode(F.sequence(F.lit(1), "copies")).alias("copy")
    )


def _build_sampling_units(docs: DataFrame, settings: MixSettings) -> DataFrame:
    size = F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("bigint")
    source_key = F.struct(F.col("source").cast("string").alias("source"))
    preference = F.least(F.greatest(F.expr(settings.preference), F.lit(0)), F.lit(1))
    uniform = (
        F.shiftrightunsigned(F.xxhash64(DOC_KEY, F.lit(settings.seed)), 12) + 0.5
    ) / 2**52
    # Cast to decimal so that sums do not depend on row order.
    return select_with_doc_key(
        docs, pack_row(), source_key.alias(_SOURCE_KEY), size.alias("size")
    ).withColumns({"preference": preference.cast("decimal(7,6)"), "uniform": uniform})


def _build_sampling_plan(
    docs: DataFrame, settings: MixSettings
) -> tuple[DataFrame, DataFrame]:
    """Materialize and return the sampling units (without text) and the per-source targets and rank cutoffs."""
    scratch = Scratch(docs.sparkSession, "mix")
    units = scratch.keep(_build_sampling_units(docs, settings).drop(ROW_STRUCT))
    mean_preference = F.try_divide(
        F.sum(F.col("preference") * F.col("size")).cast("double"), F.sum("size")
    )
    source_stats = units.groupBy(_SOURCE_KEY).agg(
        F.sum("size").alias("source_size"),
        F.coalesce(mean_preference, F.lit(0.0)).alias("mean_preference"),
    )
    weighted = scratch.keep(
        settings.weigh(
            scratch.keep(
                source_stats.withColumn("source", F.col(f"{_SOURCE_KEY}.source"))
            )
        )
    )
    rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    sources = (
        weighted.withColumn("target", _compute_target_words(weighted, settings))
        .withColumn("rate", rate)
        .drop("source")
    )
    return units, scratch.keep(
        sources.join(_compute_rank_cutoffs(units, sources), _SOURCE_KEY, "left")
    )


def _compute_target_words(sources: DataFrame, settings: MixSettings) -> Column:
    """Compute targets by water-filling: increase words per unit of weight until no more sources hit their cap."""
    cap = (F.col("source_size") * settings.max_copies).cast("double")
    weight = F.greatest("weight", F.lit(0.0))
    words_per_weight, prev_num_capped = 0.0, -1
    while True:
        is_capped = weight * words_per_weight >= cap
        total_words, num_capped, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.count_if(is_capped),
            F.sum(F.when(is_capped, cap).otherwise(0.0)),
            F.sum(F.when(~is_capped, weight.cast("decimal(28,12)"))),
        ).first()
        if num_capped <= prev_num_capped or not uncapped_weight:
            return F.least(weight * words_per_weight, cap)
        words_per_weight = (settings.scale * total_words - capped_words) / float(
            uncapped_weight
        )
        prev_num_capped = num_capped


def _compute_rank_cutoffs(units: DataFrame, sources: DataFrame) -> DataFrame:
    """Find the rank cutoff per source whose sampled word count is closest to the target left after full copies."""
    remaining_words = F.col("target") - F.floor("rate") * F.col("source_size")
    ranked = _join_source_stats(units, sources, units).filter(remaining_words > 0)
    ranked = ranked.select(
        _SOURCE_KEY, "size", _rank().alias("rank"), remaining_words.alias("still_open")
    )
    running_totals = OrderedGroups([_SOURCE_KEY], ["rank"], like=ranked).annotate(
        ranked, before=sum_before(F.col("size"))
    )
    is_closer_to_target = F.col("before") + F.col("size") / 2 < F.col("still_open")
    return (
        running_totals.filter(is_closer_to_target)
        .groupBy(_SOURCE_KEY)
        .agg(F.max("rank").alias("cut"))
    )


def _join_source_stats(
    df: DataFrame, sources: DataFrame, units: DataFrame
) -> DataFrame:
    if is_small(sources):
        return df.join(F.broadcast(sources), _SOURCE_KEY, "left")
    return join_parents(
        df,
        [sources],
        [_SOURCE_KEY],
        spread_by=DOC_KEY,
        hot_keys=lambda: HotKeys.find(units, [_SOURCE_KEY]),
    )


def _inclusion_probability() -> Column:
    """Return the probability of an extra copy. Its size-weighted mean per source is the rate's fractional part."""
    fraction = F.col("rate") - F.floor("rate")
    return fraction + fraction * (1 - fraction) * (
        F.col("preference") - F.col("mean_preference")
    )


def _rank() -> Column:
    return F.try_divide(
        F.col("uniform") * (1 - _inclusion_probability()),
        (1 - F.col("uniform")) * _inclusion_probability(),
    )


def _copy_count() -> Column:
    return (F.floor("rate") + F.when(_rank() <= F.col("cut"), 1).otherwise(0)).cast(
        "int"
    )
