"""Quality filtering with weak supervision.

Each rule votes on a document or abstains. Rule accuracies are estimated from their agreement across the
corpus, and a document is kept if it is likely to be high quality. Unlike requiring every rule to pass,
this prevents a single unreliable rule from dropping a document.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditloom.llm.documents import unpack_row, pack_row
from creditloom.llm.label_model import ABSTAIN, ACCEPT, REJECT, LabelModel
from creditloom.llm.measures import text_measures
from creditloom.runtime.scratch import materialize

MAX_VOTE_PATTERNS = 2**20

# Reject documents that are too short or too repetitive to be useful, regardless of the rule votes.
BASE_REJECT_CONDITION = "n_words < 10 OR 100 * n_repeat_words > 20 * n_words"


@dataclass(frozen=True)
class Rule:
    """A labeling rule defined by SQL conditions over ``measures.MEASURES``.

    ``rejects`` takes precedence over ``accepts``. If neither matches, the rule abstains.
    """

    name: str
    rejects: str
    accepts: str | None = None

    def choose(
        self, if_rejected: float, if_abstained: float, if_accepted: float
    ) -> Column:
        accepts = F.expr(self.accepts or "false")
        return (
            F.when(F.expr(self.rejects), if_rejected)
            .when(accepts, if_accepted)
            .otherwise(if_abstained)
        )


RULES = (
    Rule("length", "n_words < 10", "n_words >= 50"),
    Rule("word_length", "word_chars NOT BETWEEN 3 * n_words AND 10 * n_words"),
    Rule("symbols", "n_symbols > 0.1 * n_words"),
    Rule(
        "punctuation",
        "n_punctuation > 0.2 * word_chars",
        "n_punctuation < 0.1 * word_chars",
    ),
    Rule("digits", "n_digits > 50 + 0.3 * word_chars"),
    Rule("letterless_words", "n_letterless_words > 5 + 0.25 * n_words"),
    Rule("shouting", "n_shouted_words > 0.4 * n_words"),
    Rule("noise", "n_noisy_words > 0.2 * n_words"),
    Rule("prose", "n_plain_words < 0.6 * n_words", "n_plain_words > 0.85 * n_words"),
    Rule(
        "sentence_ends",
        "n_finished_lines < 0.3 * n_lines",
        "n_finished_lines > 0.8 * n_lines",
    ),
    Rule(
        "variety",
        "n_distinct_words < pow(n_words, 0.77)",
        "n_distinct_words > pow(n_words, 0.85)",
    ),
    Rule("top_word", "n_top_word > 4 + 0.2 * n_words"),
    Rule("stutter", "n_stutters > 0.2 * n_words"),
    Rule("repeated_lines", "n_dup_lines > 0.4 * n_lines"),
    Rule("repeated_passages", "n_repeat_words > 0.3 * n_words"),
)


@dataclass(frozen=True)
class QualityModel:
    """Quality rules and the label model fitted to their votes on a corpus."""

    rules: tuple[Rule, ...]
    labels: LabelModel

    @classmethod
    def fit(
        cls, measures_df: DataFrame, rules: Sequence[Rule] = RULES
    ) -> "QualityModel":
        """Fit the model on all rows of ``measures_df``. Only vote pattern counts are collected to the driver."""
        can_accept = [rule.accepts is not None for rule in rules]
        if (
            not rules
            or math.prod(2 + accepts for accepts in can_accept) > MAX_VOTE_PATTERNS
        ):
            raise ValueError(
                f"the rules must allow between 2 and {MAX_VOTE_PATTERNS} combinations of votes"
            )
        pattern_counts = sorted(
            measures_df.groupBy(_rule_votes(rules)).count().collect()
        )
        votes = np.array([votes for votes, _ in pattern_counts], np.int8).reshape(
            -1, len(rules)
        )
        return cls(
            tuple(rules),
            LabelModel.fit(
                votes, np.array([count for _, count in pattern_counts]), can_accept
            ),
        )

    @property
    def accuracies(self) -> dict[str, float]:
        return dict(
            zip(
                (rule.name for rule in self.rules),
                self.labels.accuracies.tolist(),
                strict=True,
            )
        )

    def judge(self, measures_df: DataFrame, min_probability: float) -> DataFrame:
        """Add ``base_failed``, ``kept``, ``quality_probability`` and ``objections`` (the rules that voted to reject)."""
        rule_weights = zip(self.rules, self.labels.weights.tolist(), strict=True)
        log_odds = sum(
            (rule.choose(*weights) for rule, weights in rule_weights),
            F.lit(self.labels.prior_log_odds),
        )
        probability = 1 / (1 + F.exp(-log_odds))
        failed_rules = F.array_compact(
            F.array(*(F.when(F.expr(rule.rejects), rule.name) for rule in self.rules))
        )
        return measures_df.withColumns(
            {
                "base_failed": F.expr(BASE_REJECT_CONDITION),
                "kept": ~F.expr(BASE_REJECT_CONDITION)
                & (probability >= min_probability),
                "quality_probability": probability,
                "objections": failed_rules,
            }
        )


def assess_quality(
    docs: DataFrame, rules: Sequence[Rule] = RULES, *, min_probability: float = 0.5
) -> DataFrame:
    """Return ``doc_id``, the text measures and the ``QualityModel.judge`` columns for each row.

    A row is kept if it passes the base check and its quality probability is at least ``min_probability``.
    Null, empty and blank texts have no words, so they fail the base check. Duplicate rows each contribute
    to the fit and receive the same result.
    """
    measures_df = materialize(_compute_measures(docs, F.col("doc_id")), "measures")
    return QualityModel.fit(measures_df, rules).judge(measures_df, min_probability)


def drop_low_quality(
    docs: DataFrame, rules: Sequence[Rule] = RULES, *, min_probability: float = 0.5
) -> DataFrame:
    """Return the rows that pass ``assess_quality``. Measures are computed twice to avoid shuffling the text."""
    measures_df = _compute_measures(docs, pack_row())
    return unpack_row(
        QualityModel.fit(measures_df, rules)
        .judge(measures_df, min_probability)
        .filter("kept")
    )


def _compute_measures(docs: DataFrame, passthrough_col: Column) -> DataFrame:
    nested = docs.select(
        passthrough_col, text_measures(docs.sparkSession).alias("measures")
    )
    return nested.select(nested.columns[0], "measures.*")


def _rule_votes(rules: Sequence[Rule]) -> Column:
    return F.array(*(rule.choose(REJECT, ABSTAIN, ACCEPT) for rule in rules))
