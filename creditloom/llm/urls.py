"""URL filtering by written rules and, where none fits, by learned path templates. Built-in functions only."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditloom.llm.documents import text_or_empty
from creditloom.llm.path_templates import TreeSettings, learn_templates, path_shape
from creditloom.operators.skew import HotKeys, join_parents
from creditloom.runtime.scratch import Scratch

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_SHAPE_KEYS = ["host", "shape"]


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    examples: DataFrame,
    settings: TreeSettings = TreeSettings(),
) -> DataFrame:
    """Per row of ``(page_id, url)``: ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``template``, ``purity``.

    A rule ``(host, path, verdict)`` fits its host and all subdomains if the URL's path starts with its
    own. The longest rule wins, in a tie one that blocks; a rule with a null is ignored. Without a rule,
    a URL is blocked if its template is nearly pure in bad ``examples``, which are rows of ``(url, is_bad)``.
    An example without a label is ignored, and repeated ones count each time.

    A null URL, or one without ``://``, has an empty host and path. Ids may be null or repeated, other
    columns are ignored, and any table may be empty.
    """
    scratch = Scratch(pages.sparkSession, "urls")
    located = scratch.keep(_parse_urls(pages, "page_id", settings))
    labelled = _parse_urls(
        examples.filter(F.col("is_bad").isNotNull()), "is_bad", settings
    )
    shapes = (
        located.unionByName(labelled, allowMissingColumns=True)
        .groupBy(*_SHAPE_KEYS)
        .agg(
            F.greatest(F.count_if(F.isnull("is_bad")), F.count("is_bad")).alias("urls"),
            F.count("is_bad").alias("labels"),
            F.count_if("is_bad").alias("bad"),
        )
    )
    templates = scratch.keep(learn_templates(shapes, settings, scratch))
    ruled = _with_best_matching_rule(
        located, templates.select("host").distinct(), rules, scratch
    )
    learned_verdict = F.when(F.col("purity") > settings.max_purity, BLOCK).otherwise(
        ALLOW
    )
    return (
        join_parents(
            ruled,
            [templates],
            _SHAPE_KEYS,
            spread_by="page_id",
            hot_keys=lambda: HotKeys.find(located, _SHAPE_KEYS),
        )
        .withColumn("verdict", F.coalesce("winner.verdict", learned_verdict))
        .select(
            "page_id", "host", "path", "winner.rule", "verdict", "template", "purity"
        )
    )


def _parse_urls(rows: DataFrame, beside: str, settings: TreeSettings) -> DataFrame:
    host, path = (
        F.regexp_extract(text_or_empty("url"), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    parts = rows.select(beside, _ascii_lower(host).alias("host"), path.alias("path"))
    return parts.withColumn("shape", path_shape(F.col("path"), settings))


def _with_best_matching_rule(
    urls: DataFrame, hosts: DataFrame, rules: DataFrame, scratch: Scratch
) -> DataFrame:
    """Add the ``winner`` among the rules that fit, with its ``rule`` and ``verdict``.

    A path is cut at the lengths that its domains' rules have, and these beginnings are joined to the rules.
    So a single domain may have millions of rules: they are never gathered in one row.
    """
    rules = rules.select(
        _ascii_lower(F.col("host")).alias("domain"),
        F.col("path").alias("start"),
        "verdict",
    )
    rules = scratch.keep(rules.dropna().distinct())
    cuts = scratch.keep(_get_prefix_lengths_by_host(hosts, rules))
    starts = scratch.keep(
        join_parents(urls, [cuts], ["host"], spread_by="page_id", how="inner")
        .select("host", "path", F.inline("cuts"))
        .filter(F.col("length") <= F.length("path"))
        .select(
            "host", "path", "domain", F.left("path", F.col("length")).alias("start")
        )
        .distinct()
    )
    text = F.concat("domain", "start")
    by_precedence = F.struct(
        F.length(text), F.col("verdict") == BLOCK, text.alias("rule"), "verdict"
    )
    fitting = join_parents(
        starts,
        [rules],
        ["domain", "start"],
        spread_by=F.struct("host", "path"),
        how="inner",
    )
    winners = scratch.keep(
        fitting.groupBy("host", "path").agg(F.max(by_precedence).alias("winner"))
    )
    return join_parents(urls, [winners], ["host", "path"], spread_by="page_id")


def _get_prefix_lengths_by_host(hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """Each host's ``cuts``: the distinct ``(domain, length)`` of the rules of all domains that it lies in."""
    lengths = rules.select("domain", F.length("start").alias("length")).distinct()
    most_labels = rules.agg(F.max(F.size(F.split("domain", r"\.")))).first()[0] or 1
    suffixes = F.array_distinct(
        F.array(
            *(F.substring_index("host", ".", -n) for n in range(1, most_labels + 1))
        )
    )
    domains = hosts.withColumn("domain", F.explode(suffixes))
    fitting = join_parents(
        domains, [lengths], ["domain"], spread_by="host", how="inner"
    )
    return fitting.groupBy("host").agg(
        F.collect_list(F.struct("domain", "length")).alias("cuts")
    )


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
