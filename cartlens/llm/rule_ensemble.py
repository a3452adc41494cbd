"""A quality classifier built from a sparse ensemble of weighted rules (Friedman and Popescu, 2008).

Shallow trees are trained on statistics of labelled texts. The path to each node is a candidate rule:
a conjunction of threshold conditions on the statistics. Logistic regression with a lasso penalty
selects a few of them, which are compiled into one column expression. Scoring is then a plain
projection, with no model object, shuffle or Python UDF, and the rules can be read as SQL.
"""

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from py4j.java_gateway import JavaObject
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlens.llm.columns import logistic, unique_column_name, with_struct_fields
from cartlens.llm.text_statistics import RATIOS, text_statistics
from cartlens.runtime import checkpoint

FEATURES = ("n_words", *RATIOS)
DEFAULT_THRESHOLD = 0.3

_MIN_GAIN = 1e-9


class ThresholdCondition(NamedTuple):
    """A split condition: ``feature > value`` if ``above``, otherwise ``feature <= value``."""

    feature: str
    above: bool
    value: float

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.value}"


type Conjunction = tuple[ThresholdCondition, ...]


@dataclass(frozen=True)
class RuleEnsemble:
    """A model whose log-odds of label 1 are the intercept plus the weights of the matching rules."""

    intercept: float
    weights: Mapping[Conjunction, float]

    def probability(self, stats_col: str) -> Column:
        """Return the probability of label 1, given the name of a ``text_statistics`` struct column."""
        terms = (
            weight * _indicator(rule, stats_col)
            for rule, weight in self.weights.items()
        )
        return logistic(sum(terms, F.lit(self.intercept)))

    def describe(self) -> list[tuple[float, str]]:
        """Return a (weight, SQL condition) pair per rule, sorted by descending absolute weight."""
        rules = (
            (weight, " AND ".join(map(str, rule)))
            for rule, weight in self.weights.items()
        )
        return sorted(rules, key=lambda rule: -abs(rule[0]))


def fit_rule_ensemble(
    docs: DataFrame,
    labels: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    label: str = "quality",
    *,
    max_examples: int = 20_000,
    num_trees: int = 16,
    max_depth: int = 3,
    penalty: float = 0.001,
    seed: int = 42,
) -> RuleEnsemble:
    """Fit an ensemble on the full text of at most ``max_examples`` labelled rows, sampled by key hash.

    Labels other than 0 and 1, null keys and labels without a document are ignored. Duplicate rows
    count once. If either class has no examples, the model has no rules and predicts the smoothed
    prior of label 1, which is 0.5 when there are no labels.
    """
    examples = checkpoint(
        _sample_training_examples(docs, labels, key, text, label, max_examples, seed)
    )
    class_counts = dict(examples.groupBy("label").count().collect())
    prior_model = RuleEnsemble(
        math.log((class_counts.get(1, 0) + 1) / (class_counts.get(0, 0) + 1)), {}
    )
    if len(class_counts) < 2:
        return prior_model

    features = array_to_vector(F.array(*(f"statistics.{name}" for name in FEATURES)))
    estimator = RandomForestClassifier(
        numTrees=num_trees, maxDepth=max_depth, maxBins=128, minInfoGain=1e-4, seed=seed
    )
    forest = estimator.fit(examples.select("label", features.alias("features")))
    paths = {
        rule for tree in forest.trees for rule in _paths(tree._java_obj.rootNode())
    }
    rules = sorted(paths, key=lambda rule: (len(rule), rule))
    if not rules:
        return prior_model

    # Aggregate examples that match the same rules into one weighted row of the regression.
    pattern = F.concat(
        *(_indicator(rule, "statistics").cast("string") for rule in rules)
    ).alias("holding")
    patterns, counts, positives = zip(
        *sorted(examples.groupBy(pattern).agg(F.count("*"), F.sum("label")).collect())
    )
    indicators = (
        np.frombuffer("".join(patterns).encode(), "S1").reshape(len(patterns), -1)
        == b"1"
    )
    intercept, *weights = lasso_logistic(
        indicators, np.array(counts), np.array(positives), penalty
    ).tolist()
    return RuleEnsemble(
        intercept, {rule: weight for rule, weight in zip(rules, weights) if weight}
    )


def lasso_logistic(
    indicators: np.ndarray, counts: np.ndarray, positives: np.ndarray, penalty: float
) -> np.ndarray:
    """Return the intercept and weights that minimise mean log loss plus ``penalty`` times the weights' L1 norm.

    ``indicators[i]`` marks the rules matched by ``counts[i]`` examples, of which ``positives[i]`` have
    label 1. Greedy coordinate descent takes a damped Newton step on the weight with the largest
    estimated gain, so a rule that is redundant with the selected ones keeps a zero weight.
    """
    design_matrix = np.column_stack([np.ones(len(indicators)), indicators])
    penalties = np.r_[0, np.full(indicators.shape[1], penalty)] * counts.sum()
    weights = np.zeros(design_matrix.shape[1])
    while True:
        probs = (1 + np.tanh(design_matrix @ weights / 2)) / 2
        gradient = (counts * probs - positives) @ design_matrix
        hessian_diag = (counts * probs * (1 - probs)) @ design_matrix + 1e-9
        scaled_target = weights * hessian_diag - gradient
        steps = (
            np.sign(scaled_target)
            * np.maximum(np.abs(scaled_target) - penalties, 0)
            / hessian_diag
            - weights
        )
        gains = hessian_diag * steps**2
        best = gains.argmax()
        if gains[best] < _MIN_GAIN * counts.sum():
            return weights
        weights[best] += np.clip(steps[best], -1, 1)


def score_quality(
    docs: DataFrame,
    ensemble: RuleEnsemble,
    text: str = "text",
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Add ``score``, the probability of label 1, and ``predicted``: 1 if ``score >= threshold``, else 0.

    The full text is the only input; null text is scored as an empty string. All rows are preserved,
    and existing ``score`` and ``predicted`` columns are overwritten.
    """
    stats_df, stats_col = _with_rule_statistics(docs, ensemble, text)
    scored = stats_df.withColumn("score", ensemble.probability(stats_col)).drop(
        stats_col
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def filter_by_quality(
    docs: DataFrame,
    ensemble: RuleEnsemble,
    text: str = "text",
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Return the rows for which ``score_quality`` predicts 1, with their columns unchanged."""
    stats_df, stats_col = _with_rule_statistics(docs, ensemble, text)
    return stats_df.filter(ensemble.probability(stats_col) >= threshold).drop(stats_col)


def _with_rule_statistics(
    docs: DataFrame, ensemble: RuleEnsemble, text: str
) -> tuple[DataFrame, str]:
    """Add a struct of only the statistics that the rules use; return the DataFrame and the column name."""
    stats_col = unique_column_name(docs, "statistics")
    used_features = {
        condition.feature for rule in ensemble.weights for condition in rule
    }
    return (
        with_struct_fields(
            docs, F.struct(text_statistics(text, used_features).alias(stats_col))
        ),
        stats_col,
    )


def _sample_training_examples(
    docs: DataFrame,
    labels: DataFrame,
    key: str,
    text: str,
    label: str,
    max_examples: int,
    seed: int,
) -> DataFrame:
    """Sample and broadcast the labels, so no text is shuffled and only sampled texts need statistics."""
    texts = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    valid_labels = labels.select(
        F.col(key).alias("key"), F.col(label).cast("double").alias("label")
    )
    valid_labels = valid_labels.filter(F.col("label").isin(0, 1)).distinct()
    sort_cols = [F.xxhash64(F.lit(seed), "key"), "key", "label"]
    sampled_labels = (
        valid_labels.join(texts.select("key").distinct(), "key")
        .orderBy(*sort_cols)
        .limit(max_examples)
    )
    stats_df = texts.join(F.broadcast(sampled_labels), "key").withColumn(
        "statistics", text_statistics("text")
    )
    return (
        stats_df.drop("text")
        .distinct()
        .orderBy(*sort_cols, "statistics")
        .limit(max_examples)
    )


def _paths(node: JavaObject, path: Conjunction = ()) -> Iterator[Conjunction]:
    """Yield the decision path to each descendant of an MLlib tree node."""
    if node.numDescendants():
        feature = FEATURES[node.split().featureIndex()]
        threshold = node.split().threshold()
        for above, child in ((False, node.leftChild()), (True, node.rightChild())):
            # A deeper split on the same feature and direction is tighter, so it replaces the earlier one.
            other_conditions = (
                cond for cond in path if (cond.feature, cond.above) != (feature, above)
            )
            child_path = tuple(
                sorted(
                    [*other_conditions, ThresholdCondition(feature, above, threshold)]
                )
            )
            yield child_path
            yield from _paths(child, child_path)


def _indicator(rule: Conjunction, stats_col: str) -> Column:
    return F.expr(
        f"int({' AND '.join(f'{stats_col}.{condition}D' for condition in rule)})"
    )
