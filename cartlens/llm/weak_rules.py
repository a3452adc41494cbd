"""Quality rules combined by weak supervision, using only built-in Spark functions.

Each rule votes good, votes bad or abstains. The label model (Dawid and Skene, 1979) assumes the votes
are conditionally independent given the latent quality. Expectation-maximisation (EM) estimates each
rule's accuracy on good and bad texts from agreement between rules, without any labels. Texts are then
classified by posterior probability, so one noisy rule cannot reject a text that the others support.

Spark counts the texts per vote pattern. These counts are sufficient statistics for the model, and
their size is bounded by the number of rules, so the EM iterations need no further pass over the data.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from cartlens.llm.columns import logistic
from cartlens.llm.text_statistics import with_statistics
from cartlens.runtime import checkpoint

GOOD, ABSTAIN, BAD = 1, 0, -1
VOTES = (BAD, ABSTAIN, GOOD)
MAX_VOTE_PATTERNS = 1 << 18

# Prior probabilities that a rule is correct (1), abstains (0) or is incorrect (-1).
# The prior is weighted as ten texts plus a fraction of the corpus, so it regularises at any scale.
_PRIOR_RATES = {1: 0.4, 0: 0.5, -1: 0.1}
_PRIOR_TEXTS, _PRIOR_SHARE = 10, 0.01
_TOLERANCE = 1e-7

type Rates = Mapping[tuple[int, int], float]


@dataclass(frozen=True)
class LabelingRule:
    """A rule defined by SQL predicates on ``text_statistics``. Abstains when neither is true."""

    name: str
    bad_if: str | None = None
    good_if: str | None = None

    @property
    def outcomes(self) -> int:
        return 1 + (self.bad_if is not None) + (self.good_if is not None)

    def vote(self) -> Column:
        is_bad = F.expr(self.bad_if or "false")
        is_good = F.expr(self.good_if or "false")
        return F.when(is_bad, BAD).when(is_good, GOOD).otherwise(ABSTAIN)


# Thresholds assume prose in languages with space-delimited words.
RULES = (
    LabelingRule("symbols", bad_if="symbols_per_word > 0.1"),
    LabelingRule("capitals", bad_if="capital_share > 0.3"),
    LabelingRule("exclamations", bad_if="exclamations_per_word > 0.2"),
    LabelingRule("digits", bad_if="digit_share > 0.3"),
    LabelingRule("word_length", bad_if="word_length NOT BETWEEN 3 AND 10"),
    LabelingRule("letterless_words", bad_if="letterless_word_share > 0.2"),
    LabelingRule("repeated_lines", bad_if="dup_line_share > 0.3"),
    LabelingRule("repeated_phrases", bad_if="repeat_word_share > 0.4"),
    LabelingRule(
        "few_distinct_words",
        bad_if="n_distinct_words < least(0.2 * n_words, 3 * sqrt(n_words))",
    ),
    LabelingRule(
        "punctuation",
        "marks_per_word NOT BETWEEN 0.01 AND 0.45",
        "marks_per_word BETWEEN 0.05 AND 0.35",
    ),
    LabelingRule(
        "sentences",
        "words_per_sentence NOT BETWEEN 2 AND 100",
        "words_per_sentence BETWEEN 4 AND 40",
    ),
    LabelingRule(
        "line_endings",
        "finished_line_share < 0.12",
        "finished_line_share >= 0.7 AND n_sentences > 1",
    ),
)


@dataclass(frozen=True)
class LabelModel:
    """The class prior for good texts and each rule's vote probabilities, keyed by ``(quality, vote)``."""

    good_share: float
    rates: Sequence[Rates]

    @property
    def accuracies(self) -> list[float]:
        """Each rule's accuracy, excluding abstentions."""
        class_priors = {GOOD: self.good_share, BAD: 1 - self.good_share}
        return [
            sum(
                prior * rates[quality, quality]
                for quality, prior in class_priors.items()
            )
            / sum(
                prior * (1 - rates[quality, ABSTAIN])
                for quality, prior in class_priors.items()
            )
            for rates in self.rates
        ]

    @property
    def prior_log_odds(self) -> float:
        return math.log(self.good_share / (1 - self.good_share))

    @property
    def evidence(self) -> list[list[float]]:
        """Each rule's log-likelihood ratio (good vs. bad) for each value in ``VOTES``."""
        return [
            [math.log(rates[GOOD, vote] / rates[BAD, vote]) for vote in VOTES]
            for rates in self.rates
        ]

    def probability(self, votes: Column) -> Column:
        """Return the posterior probability that a text is good given its votes."""
        terms = (
            F.lit(log_ratios)[votes[i] - BAD]
            for i, log_ratios in enumerate(self.evidence)
        )
        return logistic(sum(terms, F.lit(self.prior_log_odds)))


def with_votes(
    docs: DataFrame, text_col: str = "text", rules: Sequence[LabelingRule] = RULES
) -> DataFrame:
    """Add the text statistics and a ``votes`` array with 1, 0 or -1 per rule."""
    return with_statistics(docs, text_col).withColumn(
        "votes", F.array(*(rule.vote() for rule in rules))
    )


def fit_label_model(
    votes_df: DataFrame, rules: Sequence[LabelingRule] = RULES
) -> LabelModel:
    """Fit the label model to the ``votes`` of all rows. Empty input gives a majority-vote model."""
    if math.prod(rule.outcomes for rule in rules) > MAX_VOTE_PATTERNS:
        raise ValueError(
            f"These rules can vote in more than {MAX_VOTE_PATTERNS} patterns; merge some."
        )
    pattern_counts = sorted(votes_df.groupBy("votes").count().collect())
    model = _m_step([], [], len(rules))
    posteriors = _e_step(pattern_counts, model)
    while True:
        model = _m_step(pattern_counts, posteriors, len(rules))
        prev_posteriors, posteriors = posteriors, _e_step(pattern_counts, model)
        if all(
            abs(old - new) < _TOLERANCE for old, new in zip(prev_posteriors, posteriors)
        ):
            return model


def with_verdict(
    votes_df: DataFrame,
    model: LabelModel,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    min_probability: float = 0.5,
) -> DataFrame:
    """Add ``quality_probability``, ``base_failed`` and ``kept`` to the output of ``with_votes``.

    A text fails the base rules if it is too short or too repetitive for the votes to be reliable.
    Otherwise it is kept if its probability is at least ``min_probability``.
    """
    word_count = F.col("n_words")
    base_failed = (word_count < min_words) | (
        100 * F.col("n_repeat_words") > max_repeat_percent * word_count
    )
    probability = model.probability(F.col("votes"))
    return votes_df.withColumns(
        {
            "quality_probability": probability,
            "base_failed": base_failed,
            "kept": ~base_failed & (probability >= min_probability),
        }
    )


def classify_quality(
    docs: DataFrame,
    key_col: str = "doc_id",
    text_col: str = "text",
    rules: Sequence[LabelingRule] = RULES,
) -> DataFrame:
    """Apply the rules, fit the label model and classify the texts in one pass over them.

    Returns each row's key, statistics and classification. Null text has no words and fails the base
    rules. Duplicate rows are each counted and returned, null keys are preserved, other columns are
    ignored, and empty input gives an empty result.
    """
    texts_df = docs.select(F.col(key_col).alias("_key"), F.col(text_col).alias("text"))
    votes_df = checkpoint(with_votes(texts_df, rules=rules).drop("text"))
    return with_verdict(votes_df, fit_label_model(votes_df, rules)).withColumnRenamed(
        "_key", key_col
    )


def _e_step(pattern_counts: Sequence[Row], model: LabelModel) -> list[float]:
    """Return the posterior probability that a text is good for each vote pattern."""
    prior = model.prior_log_odds
    evidence = model.evidence
    log_odds = (
        sum(log_ratios[vote - BAD] for log_ratios, vote in zip(evidence, votes))
        for votes, _ in pattern_counts
    )
    return [(1 + math.tanh((prior + value) / 2)) / 2 for value in log_odds]


def _m_step(
    pattern_counts: Sequence[Row], posteriors: Sequence[float], rule_count: int
) -> LabelModel:
    """Return the maximum a posteriori model given each vote pattern's posterior."""
    prior_weight = _PRIOR_TEXTS + _PRIOR_SHARE * sum(
        count for _, count in pattern_counts
    )
    class_counts = {GOOD: prior_weight, BAD: prior_weight}
    pseudocounts = {
        (quality, vote): prior_weight * _PRIOR_RATES[quality * vote]
        for quality in class_counts
        for vote in VOTES
    }
    vote_counts = [dict(pseudocounts) for _ in range(rule_count)]
    for (votes, count), posterior in zip(pattern_counts, posteriors):
        for quality, expected_count in (
            (GOOD, count * posterior),
            (BAD, count * (1 - posterior)),
        ):
            class_counts[quality] += expected_count
            for counts, vote in zip(vote_counts, votes):
                counts[quality, vote] += expected_count
    rates = [
        {
            (quality, vote): n / class_counts[quality]
            for (quality, vote), n in counts.items()
        }
        for counts in vote_counts
    ]
    return LabelModel(class_counts[GOOD] / sum(class_counts.values()), rates)
