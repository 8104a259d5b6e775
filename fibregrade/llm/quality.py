"""Quality filtering using weak supervision.

Each rule is a labelling function that votes prose or junk, or abstains. No ground truth is needed:
expectation-maximisation (EM) estimates each rule's per-class accuracy from the agreement between
rules (Dawid and Skene, 1979; Ratner et al., "Data Programming", 2016). A text is then classified by
its posterior probability of being prose, so a single unreliable junk vote does not reject it.

The model is fitted on every document but needs only the count of each vote pattern. There are at
most 3 ** len(rules) patterns, regardless of corpus size.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from math import log

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fibregrade.llm.frames import quoted_col
from fibregrade.llm.text_signals import with_signals
from fibregrade.sources.scratch import materialize

PROSE, ABSTAIN, JUNK = 1, 0, 2

MAX_RULES = 13
# Ratios are not meaningful below this word count, so every rule abstains.
MIN_WORDS_TO_VOTE = 20


@dataclass(frozen=True)
class Rule:
    """Votes on a ratio of signals: prose at or beyond `prose_at`, junk at or beyond `junk_at`.

    Abstains when the ratio is between the two thresholds or the denominator is 0.
    """

    name: str
    numerator: str
    denominator: str
    prose_at: float
    junk_at: float

    def vote(self) -> Column:
        ratio = F.try_divide(self.numerator, self.denominator)
        direction = 1 if self.prose_at < self.junk_at else -1
        return (
            F.when(F.col("n_words") < MIN_WORDS_TO_VOTE, ABSTAIN)
            .when(direction * ratio <= direction * self.prose_at, PROSE)
            .when(direction * ratio >= direction * self.junk_at, JUNK)
            .otherwise(ABSTAIN)
        )


# The rules use no word lists, so they apply to any language with space-delimited words. Several
# thresholds come from Rae et al., "Scaling Language Models" (2021).
RULES = (
    Rule("symbols", "n_symbols", "n_words", prose_at=0.03, junk_at=0.1),
    Rule("few_letters", "n_letters", "word_chars", prose_at=0.92, junk_at=0.8),
    Rule("letterless_words", "n_letter_words", "n_words", prose_at=0.92, junk_at=0.8),
    Rule("capitals", "n_capitals", "n_letters", prose_at=0.15, junk_at=0.4),
    Rule("few_quiet_words", "n_quiet_words", "n_words", prose_at=0.85, junk_at=0.7),
    Rule("exclamations", "n_exclamations", "n_words", prose_at=0.03, junk_at=0.2),
    Rule(
        "doubled_punctuation", "n_noisy_words", "n_words", prose_at=0.03, junk_at=0.15
    ),
    Rule("long_words", "word_chars", "n_words", prose_at=7, junk_at=10),
    Rule("few_short_words", "n_short_words", "n_words", prose_at=0.15, junk_at=0.05),
    Rule("repeated_phrases", "n_repeat_words", "n_words", prose_at=0.2, junk_at=0.4),
    Rule("repeated_lines", "n_dup_lines", "n_lines", prose_at=0.1, junk_at=0.3),
    Rule("stutter", "n_stutters", "n_words", prose_at=0.06, junk_at=0.2),
)


@dataclass(frozen=True)
class QualityPolicy:
    """The rules, the probability threshold, and two hard limits that apply regardless of votes."""

    rules: Sequence[Rule] = RULES
    min_probability: float = 0.5
    min_words: int = 50
    max_repeated_percent: int = 50


# Priors that initialise and regularise the fit: most texts are prose, and a rule rarely flags prose
# but detects only some kinds of junk. The priors are weighted as a fixed fraction of the corpus,
# which prevents a clean corpus of any size from being split into two classes.
_BELIEVED_PROSE_SHARE = 0.8
_BELIEVED_ON_PROSE = 0.95
_BELIEVED_ON_JUNK = 0.4
_PRIOR_WEIGHT = 0.02
_MIN_MARGIN_OVER_CHANCE = 1e-3
_TOLERANCE = 1e-7


@dataclass(frozen=True)
class LabelModel:
    """The class prior for prose, and each rule's accuracy on prose and on junk."""

    prose_share: float
    accuracy_on_prose: np.ndarray
    accuracy_on_junk: np.ndarray

    def log_odds(self) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the prior log odds of prose and each rule's weights for prose and junk votes."""
        prose_accuracy = self.accuracy_on_prose
        junk_accuracy = self.accuracy_on_junk
        prior = log(self.prose_share / (1 - self.prose_share))
        return (
            prior,
            np.log(prose_accuracy / (1 - junk_accuracy)),
            np.log((1 - prose_accuracy) / junk_accuracy),
        )


def estimate_accuracies(votes: np.ndarray, counts: np.ndarray) -> LabelModel:
    """Run EM to convergence on the distinct vote patterns and their counts."""
    prose_votes = (votes == PROSE).astype(float)
    junk_votes = (votes == JUNK).astype(float)
    has_vote = prose_votes + junk_votes
    frequencies = counts / max(1, counts.sum())

    def estimate_rate(
        successes: np.ndarray, trials: np.ndarray, prior_rate: float
    ) -> np.ndarray:
        return (successes + _PRIOR_WEIGHT * prior_rate) / (trials + _PRIOR_WEIGHT)

    prose_mass = junk_mass = np.zeros(len(votes))
    while True:
        prose_accuracy = estimate_rate(
            prose_mass @ prose_votes, prose_mass @ has_vote, _BELIEVED_ON_PROSE
        )
        junk_accuracy = estimate_rate(
            junk_mass @ junk_votes, junk_mass @ has_vote, _BELIEVED_ON_JUNK
        )
        # A rule may be uninformative, but its junk vote must never raise the probability of prose.
        junk_accuracy = np.maximum(
            junk_accuracy, 1 - prose_accuracy + _MIN_MARGIN_OVER_CHANCE
        )
        prose_share = estimate_rate(
            prose_mass.sum(), prose_mass.sum() + junk_mass.sum(), _BELIEVED_PROSE_SHARE
        )
        model = LabelModel(float(prose_share), prose_accuracy, junk_accuracy)

        prior, prose_weights, junk_weights = model.log_odds()
        expected = frequencies / (
            1
            + np.exp(-(prior + prose_votes @ prose_weights + junk_votes @ junk_weights))
        )
        if (
            np.abs(expected - prose_mass).sum()
            + np.abs(frequencies - expected - junk_mass).sum()
            < _TOLERANCE
        ):
            return model
        prose_mass = expected
        junk_mass = frequencies - expected


def fit_label_model(signals: DataFrame, rules: Sequence[Rule] = RULES) -> LabelModel:
    """Fit the label model on all rows from `with_signals`. Empty input returns the priors."""
    if not 0 < len(rules) <= MAX_RULES:
        raise ValueError(f"between 1 and {MAX_RULES} rules are needed")
    pattern = sum(rule.vote() * 3**i for i, rule in enumerate(rules))
    pattern_counts = (
        signals.groupBy(pattern.alias("pattern")).count().toArrow().sort_by("pattern")
    )
    votes = (
        pattern_counts["pattern"].to_numpy()[:, None] // 3 ** np.arange(len(rules)) % 3
    )
    return estimate_accuracies(votes, pattern_counts["count"].to_numpy())


def with_verdicts(
    signals: DataFrame, model: LabelModel, policy: QualityPolicy = QualityPolicy()
) -> DataFrame:
    """Add `objections` (rules voting junk), the prose `probability`, `base_failed` and `kept`."""
    prior, prose_weights, junk_weights = model.log_odds()
    log_odds = F.lit(prior)
    for rule, *weights in zip(
        policy.rules, prose_weights.tolist(), junk_weights.tolist(), strict=True
    ):
        log_odds += F.get(F.lit([0.0, *weights]), rule.vote())
    failed_rules = [F.when(rule.vote() == JUNK, rule.name) for rule in policy.rules]
    n_words = F.col("n_words")
    too_repetitive = (
        100 * F.col("n_repeat_words") > policy.max_repeated_percent * n_words
    )
    scored_df = signals.withColumns(
        {
            "objections": F.array_compact(F.array(*failed_rules)),
            "probability": 1 / (1 + F.exp(-log_odds)),
            "base_failed": (n_words < policy.min_words) | too_repetitive,
        }
    )
    meets_threshold = F.col("probability") >= policy.min_probability
    return scored_df.withColumn("kept", ~F.col("base_failed") & meets_threshold)


def assess_quality(
    docs: DataFrame,
    policy: QualityPolicy = QualityPolicy(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the `doc_id`, signals and quality verdict for each row, scanning the texts once.

    Null or empty text has no words and is rejected. Each row is scored on its own text, so ids may
    be null or duplicated, and every duplicate row counts in the fit. The probability threshold is
    inclusive. Other columns are ignored, and empty input produces empty output.
    """
    texts = docs.select(
        quoted_col(id_column).alias("doc_id"), quoted_col(text_column).alias("text")
    )
    signals = materialize(with_signals(texts).drop("text"))
    return with_verdicts(signals, fit_label_model(signals, policy.rules), policy)


def drop_low_quality(
    docs: DataFrame, policy: QualityPolicy = QualityPolicy(), text_column: str = "text"
) -> DataFrame:
    """Return the rows that pass `assess_quality`, with all columns unchanged.

    Signals are computed twice, to fit and to filter, to avoid shuffling or copying the texts.
    """
    signals = with_signals(
        docs.select(F.struct("*"), quoted_col(text_column)).toDF("row", "text")
    )
    scored_df = with_verdicts(signals, fit_label_model(signals, policy.rules), policy)
    return scored_df.filter("kept").select("row.*")
