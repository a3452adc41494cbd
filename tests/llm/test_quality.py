import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from cartlens.llm import queries
from cartlens.llm.rule_ensemble import (
    fit_rule_ensemble,
    filter_by_quality,
    lasso_logistic,
    score_quality,
)
from cartlens.llm.statements import TEXT_COUNTS_SQL
from cartlens.llm.text_statistics import with_statistics
from cartlens.llm.weak_rules import (
    LabelingRule,
    fit_label_model,
    classify_quality,
    with_votes,
)
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_documents_df,
    assign_fold,
    junk,
    get_executed_plan,
    prose,
    sample,
    connect_sample_database,
    split_words,
)
from tests.support import assert_rows_equal, column, data_dir, table

LABELS_SCHEMA = "doc_id long, quality int"
COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
MIXED_QUALITY_TEXTS = [
    junk(seed) if seed % 5 == 0 else prose(seed) for seed in range(200)
]


def counts_by_hand(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


@pytest.fixture(scope="module")
def ensemble(spark):
    labels = [(doc_id, int(doc_id % 5 > 0)) for doc_id in range(150)] + [
        (1, 1),
        (160, None),
        (None, 0),
        (999, 0),
        (161, 7),
    ]
    return fit_rule_ensemble(
        make_documents_df(spark, MIXED_QUALITY_TEXTS),
        table(spark, LABELS_SCHEMA, *labels),
    )


def test_text_counts_match_reference(spark):
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        prose(1, 100_000),
        "x " * 100_000,
        "." * 200_000 + " " * 200_000 + "x",
    ]
    texts += [
        "".join(rng.choices("aab  \n\r#", k=rng.randint(0, 40))) for _ in range(200)
    ]
    docs_df = make_documents_df(spark, texts).withColumn("n_words", F.lit("x"))
    expected = [(doc_id, *counts_by_hand(text)) for doc_id, text in enumerate(texts)]
    assert_rows_equal(
        with_statistics(docs_df).select("doc_id", *COUNT_COLUMNS), expected
    )


def test_computes_line_word_and_character_statistics(spark):
    [row] = with_statistics(
        make_documents_df(spark, ["Él won 3:1! So what?\n\n-- so what\n"])
    ).collect()
    assert (
        row.n_lines,
        row.n_finished_lines,
        row.n_sentences,
        row.n_letterless_words,
    ) == (2, 1, 2, 2)
    assert (row.n_capitals, row.n_digits, row.n_exclamations, row.n_marks) == (
        2,
        2,
        1,
        5,
    )
    assert (row.words_per_line, row.word_variety) == (4, 1)


def test_label_model_recovers_rule_accuracies_without_labels(spark):
    rng = np.random.default_rng(0)
    true_accuracies = np.array([0.95, 0.9, 0.8, 0.7, 0.55])
    quality = np.where(rng.random((20_000, 1)) < 0.7, 1, -1)
    votes = np.where(rng.random((20_000, 5)) < true_accuracies, quality, -quality) * (
        rng.random((20_000, 5)) < 0.7
    )
    rules = [LabelingRule(str(i), "false", "false") for i in range(5)]
    model = fit_label_model(
        table(spark, "votes array<int>", *zip(votes.tolist())), rules
    )
    assert model.accuracies == pytest.approx(true_accuracies, abs=0.02)
    assert model.good_share == pytest.approx(0.7, abs=0.02)


def test_rejects_low_quality_documents_and_tolerates_one_failed_rule(spark):
    rows = [(doc_id, text, None) for doc_id, text in enumerate(MIXED_QUALITY_TEXTS)]
    rows += [
        (300, prose(300, 200) + "\nRead more." * 9, None),
        (None, prose(301), None),
        *[(302, None, None)] * 2,
    ]
    docs_df = table(spark, DOCUMENTS_SCHEMA, *rows).withColumns(
        {"votes": F.lit("x"), "kept": F.lit(0)}
    )
    classified_df = classify_quality(docs_df)
    expected = [(doc_id, doc_id % 5 > 0) for doc_id in range(200)] + [
        (300, True),
        (None, True),
        *[(302, False)] * 2,
    ]
    assert_rows_equal(classified_df.select("doc_id", "kept"), expected)
    assert -1 in classified_df.filter("doc_id = 300").first().votes
    junk_passing_base_filter = [
        n_words
        for n_words, *_, n_repeated in map(counts_by_hand, MIXED_QUALITY_TEXTS[::5])
        if 2 * n_repeated <= n_words
    ]
    assert (
        classified_df.filter("NOT kept AND NOT base_failed").count()
        == len(junk_passing_base_filter)
        > 0
    )
    assert not any(
        node in get_executed_plan(with_votes(docs_df))
        for node in ("Python", "Arrow", "Exchange")
    )


@pytest.mark.parametrize(("make", "kept"), [(prose, 300), (junk, 0)])
def test_single_class_corpus_is_classified_uniformly(spark, make, kept):
    assert (
        classify_quality(make_documents_df(spark, [make(seed) for seed in range(300)]))
        .filter("kept")
        .count()
        == kept
    )


def test_sample_classification_matches_sql_counts_and_labels(spark):
    rows = queries.quality_verdicts(spark, data_dir("sf0.01")).collect()
    assert_rows_equal(
        [row[:7] for row in rows],
        connect_sample_database("sf0.01").sql(TEXT_COUNTS_SQL).fetchall(),
    )
    predictions = {row.doc_id: row.kept for row in rows if not row.base_failed}
    labels = [
        label for label in sample("labels", "sf0.01") if label["doc_id"] in predictions
    ]
    assert not any(row.kept for row in rows if row.base_failed)
    assert (
        np.mean([predictions[label["doc_id"]] == label["quality"] for label in labels])
        > 0.99
    )


def test_lasso_satisfies_optimality_conditions():
    rng = np.random.default_rng(0)
    features = rng.random((300, 12)) < 0.4
    row_counts = rng.integers(1, 9, 300)
    positive_counts = rng.binomial(
        row_counts, 1 / (1 + np.exp(1 - 3 * features[:, 0] + 2 * features[:, 1]))
    )
    intercept, *weights = lasso_logistic(features, row_counts, positive_counts, 0.02)
    residuals = (
        row_counts / (1 + np.exp(-intercept - features @ weights)) - positive_counts
    ) / row_counts.sum()
    assert np.flatnonzero(weights).tolist() == [0, 1]
    assert [residuals.sum(), *(residuals @ features)[:2]] == pytest.approx(
        [0, -0.02, 0.02], abs=1e-4
    )
    assert np.abs(residuals @ features)[2:].max() <= 0.02


def test_sparse_ensemble_scores_unseen_texts_and_matches_its_sql_rules(spark, ensemble):
    docs_df = make_documents_df(spark, MIXED_QUALITY_TEXTS).filter("doc_id >= 150")
    log_odds = " + ".join(
        f"{weight}D * int({rule})" for weight, rule in ensemble.describe()
    )
    expected_score = F.expr(f"1 / (1 + exp(-({ensemble.intercept}D + {log_odds})))")
    assert_rows_equal(
        score_quality(docs_df, ensemble).select("doc_id", "predicted", "score"),
        with_statistics(docs_df)
        .select("doc_id", F.expr("int(doc_id % 5 > 0)"), expected_score)
        .collect(),
    )
    assert 0 < len(ensemble.weights) <= 12


def test_scores_edge_case_rows_and_filter_computes_statistics_once(spark, ensemble):
    rows = [(None, text, None) for text in [*EDGE_CASE_TEXTS, None, prose(1, 50_000)]]
    docs_df = table(spark, DOCUMENTS_SCHEMA, *rows).withColumns(
        {"score": F.lit("x"), "_statistics0": F.lit(1)}
    )
    scored_rows = score_quality(docs_df, ensemble).collect()
    assert all(
        0 < row.score < 1 and row.predicted == (row.score >= 0.3) for row in scored_rows
    )
    assert (
        len(scored_rows) == len(rows) and scored_rows[0].score == scored_rows[1].score
    )
    filtered_df = filter_by_quality(docs_df.repartition(2), ensemble)
    assert (
        filtered_df.schema == docs_df.schema
        and get_executed_plan(filtered_df).count("Generate") == 1
    )
    assert filtered_df.count() == sum(row.predicted for row in scored_rows)


@pytest.mark.parametrize(
    ("labels", "most", "score"), [([], 9, 0.5), ([1] * 8, 9, 0.9), ([1] * 8, 3, 0.8)]
)
def test_score_is_constant_without_both_classes(spark, labels, most, score):
    docs_df = make_documents_df(spark, MIXED_QUALITY_TEXTS[:8])
    constant_model = fit_rule_ensemble(
        docs_df, table(spark, LABELS_SCHEMA, *enumerate(labels)), max_examples=most
    )
    assert column(score_quality(docs_df, constant_model), "score") == pytest.approx(
        [score] * 8
    )


def test_handles_empty_input(spark):
    empty_df = table(spark, DOCUMENTS_SCHEMA)
    assert classify_quality(empty_df).count() == 0
    assert (
        score_quality(
            empty_df, fit_rule_ensemble(empty_df, table(spark, LABELS_SCHEMA, (1, 1)))
        ).count()
        == 0
    )


def test_sample_held_out_accuracy(spark):
    rows_by_id = {
        row.doc_id: row
        for row in queries.quality_scores(spark, data_dir("sf0.01")).collect()
    }
    assert {doc_id: row.held_out for doc_id, row in rows_by_id.items()} == {
        doc_id: assign_fold(doc_id) == 0 for doc_id in range(1000)
    }
    held_out_labels = [
        label
        for label in sample("labels", "sf0.01")
        if rows_by_id[label["doc_id"]].held_out
    ]
    assert (
        np.mean(
            [
                rows_by_id[label["doc_id"]].predicted == label["quality"]
                for label in held_out_labels
            ]
        )
        > 0.97
    )
