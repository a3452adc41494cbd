import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cartlens.llm import queries
from cartlens.llm.language import (
    NgramHasher,
    fit_language_classifier,
    identify_language,
    filter_by_language,
)
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    SYLLABLES,
    make_documents_df,
    assign_fold,
    get_executed_plan,
    prose,
    sample,
)
from tests.support import assert_rows_equal, column, data_dir, table

WIDE_HASHER = NgramHasher(longest=3, bits=32)
TRAINING_DOCS = [
    (seed, prose(seed, 30, lang), lang)
    for lang in SYLLABLES
    for seed in range(len(lang) + 3)
]


def reference_ngram_counts(text: str, max_n: int) -> Counter:
    normalized = re.sub(
        " +", " ", "".join(c if c.isalpha() else " " for c in f" {text.lower()} ")
    )
    ngrams = (
        normalized[i : i + n]
        for n in range(1, max_n + 1)
        for i in range(len(normalized) - n + 1)
    )
    return Counter(ngram for ngram in ngrams if ngram != " ")


@pytest.fixture(scope="module")
def classifier(spark):
    invalid_rows = [(90, None, "xx"), (91, "123", "xx"), (None, "keit ung", None)]
    return fit_language_classifier(
        table(spark, DOCUMENTS_SCHEMA, *TRAINING_DOCS, *invalid_rows),
        hasher=NgramHasher(3, 22),
    )


@settings(deadline=None)
@given(st.lists(st.text("abÉß漢 1.\n", max_size=12), min_size=1, max_size=5))
def test_hashed_counts_match_reference_ngram_counts(texts):
    rows, _, counts = WIDE_HASHER.count(pa.array(texts))
    for row, text in enumerate(texts):
        assert sorted(counts[rows == row]) == sorted(
            reference_ngram_counts(text, 3).values()
        )


def test_scores_match_naive_bayes_posteriors(spark, classifier):
    counts_by_lang = {lang: Counter() for lang in sorted(SYLLABLES)}
    for _, text, lang in TRAINING_DOCS:
        counts_by_lang[lang] += reference_ngram_counts(text, 3)
    vocabulary = set().union(*counts_by_lang.values())
    texts = ["in", "ein", "l", "Sh-ch, θ"]
    expected = []
    for text in texts:
        ngrams = [
            (ngram, n)
            for ngram, n in reference_ngram_counts(text, 3).items()
            if ngram in vocabulary
        ]
        likelihoods = {
            lang: np.prod(
                [
                    ((counts[ngram] + 0.1) / (counts.total() + 0.1 * len(vocabulary)))
                    ** n
                    for ngram, n in ngrams
                ]
            )
            for lang, counts in counts_by_lang.items()
        }
        best_lang = max(likelihoods, key=likelihoods.get)
        expected.append(
            (
                best_lang,
                pytest.approx(
                    likelihoods[best_lang] / sum(likelihoods.values()), rel=1e-4
                ),
            )
        )
    predictions = (
        identify_language(make_documents_df(spark, texts), classifier)
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.lang_pred, row.score) for row in predictions] == expected


def test_handles_edge_case_rows_and_column_name_collisions(spark, classifier):
    mostly_german = prose(1, 2_000) + " " + prose(2, 60_000, "de")
    rows = [
        (None, "θεμα", None),
        (1, None, "en"),
        (1, None, "en"),
        (2, "", "en"),
        (3, "1 _ ²", "en"),
    ]
    docs = table(spark, DOCUMENTS_SCHEMA, *rows, (4, mostly_german, "en"))
    docs = docs.withColumns(
        {"SCORE": F.lit("x"), "lang_pred": F.lit(1), "_fields0": F.lit(7)}
    )
    assert_rows_equal(
        identify_language(docs, classifier).select(
            "doc_id", "lang_pred", F.round("score", 3), "_fields0"
        ),
        [
            (None, "el", 1.0, 7),
            *[(doc_id, "und", 0.0, 7) for doc_id in (1, 1, 2, 3)],
            (4, "de", 1.0, 7),
        ],
    )


def test_filter_drops_unknown_scripts_and_evaluates_udf_once(spark, classifier):
    docs = make_documents_df(
        spark, [prose(7), prose(8, lang="de"), "漢字かな", "404", None]
    ).withColumn("score", F.lit(0))
    filtered_docs = filter_by_language(docs, classifier)
    assert filtered_docs.columns == docs.columns and column(
        filtered_docs, "doc_id"
    ) == [0, 1]
    assert (
        get_executed_plan(filter_by_language(docs, classifier)).count("ArrowEvalPython")
        == 1
    )
    assert column(filter_by_language(docs, classifier, languages=["de"]), "doc_id") == [
        1
    ]


def test_breaks_ties_alphabetically(spark):
    same_text_docs = table(
        spark, DOCUMENTS_SCHEMA, (1, "same", "nn"), (2, "same", "nb")
    )
    predictions = identify_language(
        same_text_docs, fit_language_classifier(same_text_docs)
    )
    assert_rows_equal(predictions.select("lang_pred", "score"), [("nb", 0.5)] * 2)


def test_predicts_undetermined_without_training_data(spark):
    empty_classifier = fit_language_classifier(table(spark, DOCUMENTS_SCHEMA))
    docs = make_documents_df(spark, ["words", "1"])
    assert_rows_equal(
        identify_language(docs, empty_classifier).select("lang_pred", "score"),
        [("und", 0.0)] * 2,
    )
    assert column(filter_by_language(docs, empty_classifier), "doc_id") == [0]
    assert (
        identify_language(table(spark, DOCUMENTS_SCHEMA), empty_classifier).count() == 0
    )


def test_rejects_matrix_too_large_to_broadcast(spark):
    with pytest.raises(ValueError, match="more than 2 values"):
        fit_language_classifier(
            table(spark, DOCUMENTS_SCHEMA, *TRAINING_DOCS), hasher=NgramHasher(bits=24)
        )


def test_held_out_accuracy_on_sample_data(spark):
    true_labels = {doc["doc_id"]: doc["lang"] for doc in sample("documents", "sf0.01")}
    predictions = queries.language_id(spark, data_dir("sf0.01")).collect()
    assert {row.doc_id: row.held_out for row in predictions} == {
        doc_id: assign_fold(doc_id) == 0 for doc_id in true_labels
    }
    assert (
        np.mean(
            [
                row.lang_pred == true_labels[row.doc_id]
                for row in predictions
                if row.held_out
            ]
        )
        > 0.98
    )
