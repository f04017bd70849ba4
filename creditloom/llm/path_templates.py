"""Build a tree of URL path templates per host, one level at a time. Built-in functions only.

Numbers and IDs in a path are first replaced with wildcards. Then, under each node, rare segments are
collapsed into one wildcard if there are enough of them, and branches with statistically similar labels are
merged. The subtrees of merged branches are pooled too, so that a few labels generalize to many pages.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditloom.operators.skew import join_parents
from creditloom.runtime.scratch import Scratch

ANY_SEGMENT, ANY_REST = "*", "**"
MERGED_BAD = "{mostly-bad}"
MERGED_GOOD = "{mostly-good}"

_NODE_KEYS = ["host", "template"]
_BRANCH_KEYS = [*_NODE_KEYS, "segment"]


@dataclass(frozen=True)
class TreeSettings:
    """Settings for building and scoring a template tree.

    Segments beyond ``max_depth`` collapse into one wildcard. A branch with fewer than ``min_branch_urls``
    URLs is rare, and ``min_variants`` or more rare siblings become a wildcard. A branch with at least
    ``min_labels`` labels is merged with siblings that have the same majority label if its bad-label rate is
    within ``max_z`` standard errors of their pooled rate. Purity is a template's bad-label rate, smoothed
    with ``prior_labels`` pseudocounts per class. Templates above ``max_purity`` are rejected.
    """

    max_depth: int = 6
    min_branch_urls: int = 3
    min_variants: int = 8
    min_labels: int = 3
    max_z: float = 2.0
    prior_labels: float = 1.0
    max_purity: float = 0.8


def path_shape(path: Column, settings: TreeSettings) -> Column:
    """Split a path into segments, replacing long hex strings with ``{id}`` and other numbers with ``{n}``."""
    normalized = F.regexp_replace(
        F.regexp_replace(path, "[0-9a-fA-F][0-9a-fA-F-]{15,}", "{id}"), "[0-9]+", "{n}"
    )
    segments = F.slice(
        F.split(normalized, "/", settings.max_depth + 2), 2, settings.max_depth + 1
    )
    return F.transform(
        segments,
        lambda segment, depth: F.when(depth < settings.max_depth, segment).otherwise(
            ANY_REST
        ),
    )


def learn_templates(
    shapes: DataFrame, settings: TreeSettings, scratch: Scratch
) -> DataFrame:
    """Learn a ``template`` and ``purity`` per ``(host, shape)`` from its ``urls``, ``labels`` and ``bad`` counts."""
    shapes = scratch.keep(shapes.withColumn("template", F.lit("")))
    for depth in range(shapes.agg(F.max(F.size("shape"))).first()[0] or 0):
        with_segment = shapes.withColumn("segment", F.get("shape", depth))
        branches = (
            with_segment.filter(F.col("segment").isNotNull())
            .groupBy(*_BRANCH_KEYS)
            .agg(*_sum_columns("urls", "labels", "bad"))
        )
        with_branch_name = join_parents(
            with_segment,
            [_label_branches(scratch.keep(branches), settings)],
            _BRANCH_KEYS,
            spread_by="shape",
        )
        shapes = scratch.keep(
            with_branch_name.withColumn(
                "template", F.concat_ws("/", "template", "name")
            ).select(shapes.columns)
        )
    purity = (F.sum("bad") + settings.prior_labels) / (
        F.sum("labels") + 2 * settings.prior_labels
    )
    templates = shapes.groupBy(*_NODE_KEYS).agg(purity.alias("purity"))
    return join_parents(shapes, [templates], _NODE_KEYS, spread_by="shape").select(
        "host", "shape", "template", "purity"
    )


def _label_branches(branches: DataFrame, settings: TreeSettings) -> DataFrame:
    """Assign each branch its ``name`` in the template: a wildcard, a merged group or the original segment."""
    label_count = F.col("labels")
    bad_count = F.col("bad")
    is_rare = F.col("urls") < settings.min_branch_urls
    group = F.when(
        label_count >= settings.min_labels,
        F.when(2 * bad_count > label_count, MERGED_BAD).otherwise(MERGED_GOOD),
    )

    def pooled_bad_rate(group_name: str) -> Column:
        is_member = group == group_name
        return F.when(
            F.count_if(is_member) > 1,
            F.sum(F.when(is_member, bad_count)) / F.sum(F.when(is_member, label_count)),
        )

    sibling_stats = branches.groupBy(*_NODE_KEYS).agg(
        F.count_if(is_rare).alias("variants"),
        pooled_bad_rate(MERGED_BAD).alias("bad_group_share"),
        pooled_bad_rate(MERGED_GOOD).alias("good_group_share"),
    )
    group_rate = F.when(group == MERGED_BAD, F.col("bad_group_share")).when(
        group == MERGED_GOOD, F.col("good_group_share")
    )
    is_mergeable = F.abs(
        bad_count - label_count * group_rate
    ) <= settings.max_z * F.sqrt(label_count * group_rate * (1 - group_rate))
    name = (
        F.when(is_rare & (F.col("variants") >= settings.min_variants), ANY_SEGMENT)
        .when(is_mergeable, group)
        .otherwise(F.col("segment"))
    )
    return join_parents(
        branches, [sibling_stats], _NODE_KEYS, spread_by="segment"
    ).select(*_BRANCH_KEYS, name.alias("name"))


def _sum_columns(*columns: str) -> list[Column]:
    return [F.sum(column).alias(column) for column in columns]
