import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cartlens.llm import columns, language_model, queries
from cartlens.llm.batches import sort_hashes
from cartlens.llm.language_model import BatchLimits, fit_ngram_model, score_texts
from cartlens.llm.statements import UNIGRAM_SCORES_SQL
from cartlens.sources.files import Location
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_documents_df,
    assign_fold,
    connect_sample_database,
    split_words,
)
from tests.support import assert_rows_equal, data_dir, table

SMALL_WORK_SIZES = BatchLimits(block_bytes=900, shard_ngrams=200)


class ReferenceLanguageModel:
    """Reference n-gram model implementing the recursive definition of interpolated absolute discounting."""

    def __init__(self, texts, order, min_count, discount=0.9):
        self.order, self.discount = order, discount
        counts = Counter(
            ngram[start:]
            for text in texts
            for ngram in self.grams(text)
            for start in range(len(ngram))
        )
        self.counts = Counter(
            {
                ngram: n
                for ngram, n in counts.items()
                if len(ngram) == 1 or n >= min_count
            }
        )
        self.unigrams = Counter(
            {ngram[0]: n for ngram, n in counts.items() if len(ngram) == 1}
        )
        self.kept_mass = Counter()
        for ngram, n in self.counts.items():
            self.kept_mass[ngram[:-1]] += n - discount

    def grams(self, text):
        tokens = ("", *split_words(text, lower=True), "")
        return [
            tokens[max(0, end - self.order) : end] for end in range(2, len(tokens) + 1)
        ]

    def chance(self, ngram):
        if len(ngram) == 1:
            return (self.counts[ngram] + 0.5) / (
                self.unigrams.total() + 0.5 * (len(self.unigrams) + 1)
            )
        context_count = self.counts[ngram[:-1]] or 1
        discounted_prob = max(self.counts[ngram] - self.discount, 0) / context_count
        return discounted_prob + (
            1 - self.kept_mass[ngram[:-1]] / context_count
        ) * self.chance(ngram[1:])

    def row(self, text):
        ngrams = self.grams(text)
        return (
            len(ngrams),
            sum(ngram[-1] in self.unigrams for ngram in ngrams),
            self.unigrams.total(),
            sum(math.log10(self.chance(ngram[-1:])) for ngram in ngrams),
            sum(math.log10(self.chance(ngram)) for ngram in ngrams),
        )


def random_small_vocab_text(seed, max_words=25):
    rng = random.Random(seed)
    return " ".join(
        rng.choices("aAbcdefg", [9, 3, 8, 4, 2, 1, 1, 1], k=rng.randint(0, max_words))
    )


def test_reference_model_probabilities_sum_to_one():
    model = ReferenceLanguageModel(
        [random_small_vocab_text(seed) for seed in range(40)], 3, 2
    )
    for context in [("",), ("", "a"), ("a", "b"), ("g", "g"), ("new", "a")]:
        assert sum(
            model.chance((*context, word)) for word in [*model.unigrams, "new"]
        ) == pytest.approx(1)


@pytest.mark.parametrize(("order", "min_count"), [(1, 1), (3, 3), (4, 1)])
def test_scores_match_reference_model(spark, order, min_count):
    train_texts = (
        [random_small_vocab_text(seed) for seed in range(90)]
        + ["a b c d"] * 45
        + EDGE_CASE_TEXTS[:7]
    )
    texts = [
        *train_texts[:20],
        *EDGE_CASE_TEXTS,
        *(random_small_vocab_text(seed) for seed in range(100, 120)),
        "a b z c " * 2_000,
    ]
    rows = [(doc_id, text, "en") for doc_id, text in enumerate(texts)] + [
        (None, "a b", None)
    ] * 2
    docs_df = (
        table(spark, DOCUMENTS_SCHEMA, *rows)
        .withColumns({"score": F.lit("x"), "key": F.lit(0)})
        .repartition(3)
    )
    model = fit_ngram_model(
        make_documents_df(spark, train_texts),
        order=order,
        min_count=min_count,
        sizes=SMALL_WORK_SIZES,
    )
    reference = ReferenceLanguageModel(train_texts, order, min_count)
    assert model.ngrams.count() == len(reference.counts)
    assert_rows_equal(
        score_texts(docs_df, model, sizes=SMALL_WORK_SIZES),
        [(doc_id, *reference.row(text)) for doc_id, text, _ in rows],
    )


def test_handles_empty_input(spark):
    empty_model = fit_ngram_model(table(spark, DOCUMENTS_SCHEMA), order=2)
    assert score_texts(table(spark, DOCUMENTS_SCHEMA), empty_model).count() == 0
    scored_df = score_texts(make_documents_df(spark, [None, "two words"]), empty_model)
    assert_rows_equal(scored_df, [(0, 1, 0, 0, 0.0, 0.0), (1, 3, 0, 0, 0.0, 0.0)])


@given(st.lists(st.integers(0, 2**64 - 1) | st.integers(2**63, 2**63 + 9)))
def test_sorts_hashes_that_differ_only_in_low_bits(values):
    hashes = np.array(values, np.uint64)
    sorted_hashes, order = sort_hashes(hashes)
    assert sorted_hashes.tolist() == sorted(values)
    assert (
        np.arange(len(values))[order].tolist()
        == np.argsort(hashes, kind="stable").tolist()
    )


def test_ngram_counts_use_hash_aggregate_and_lookups_use_join(spark, monkeypatch):
    plans, replace_table = [], columns.replace_table

    def spy_replace_table(df, path):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return replace_table(df, path)

    monkeypatch.setattr(columns, "replace_table", spy_replace_table)
    docs_df = make_documents_df(spark, ["a b c", "a b"])
    score_texts(docs_df, fit_ngram_model(docs_df, order=2))
    assert (
        sum(
            bool(re.search(r"HashAggregate\(keys=\[key#.*sum\(count#", plan))
            for plan in plans
        )
        == 2
    )
    assert sum("Join [key#" in plan for plan in plans) == 2


def test_passes_partition_ngrams_and_return_only_non_default_stats(spark, monkeypatch):
    ngram_row_counts = []
    lookup_row_counts = []
    replace_table = columns.replace_table

    def spy_replace_table(df, path):
        stored_df = replace_table(df, path)
        if "count" in df.columns:
            (lookup_row_counts if "place" in df.columns else ngram_row_counts).append(
                stored_df.count()
            )
        return stored_df

    monkeypatch.setattr(columns, "replace_table", spy_replace_table)
    text = " ".join(f"w{i}" for i in range(40_000))
    docs_df = make_documents_df(spark, [text])
    limits = BatchLimits(shard_ngrams=10_000)
    scored_row = score_texts(
        docs_df, fit_ngram_model(docs_df, sizes=limits), sizes=limits
    ).first()
    assert sum(ngram_row_counts) == 3 * 40_001 - 1 and max(ngram_row_counts) < 21_000
    # The final bigram of the text has no continuation.
    assert sum(lookup_row_counts) == 1
    bigram_prob = 0.1 + 0.9 * 1.5 / (40_001 + 0.5 * 40_002)
    assert scored_row.score == pytest.approx(
        math.log10(bigram_prob) + 40_000 * math.log10(0.1 + 0.9 * bigram_prob), rel=1e-9
    )


def test_intermediate_files_exist_for_one_batch_at_a_time(spark, monkeypatch):
    texts = [random_small_vocab_text(seed) for seed in range(60)]
    docs_df = make_documents_df(spark, texts)
    reference = ReferenceLanguageModel(texts, order=2, min_count=1)
    model = fit_ngram_model(docs_df, order=2)
    paths = []
    batch_sizes = []
    replace_table = language_model.replace_table

    def spy_replace_table(blocks_df, path):
        assert not any(
            Location(spark, previous_path).exists() for previous_path in paths
        )
        stored_df = replace_table(blocks_df, path)
        paths.append(path)
        batch_sizes.append(stored_df.select(F.explode("keys")).count())
        return stored_df

    monkeypatch.setattr(language_model, "replace_table", spy_replace_table)
    scored_df = score_texts(
        docs_df, model, sizes=BatchLimits(shard_ngrams=15, most_passes=1)
    )
    assert_rows_equal(
        scored_df, [(doc_id, *reference.row(text)) for doc_id, text in enumerate(texts)]
    )
    assert sum(batch_sizes) == 60 and max(batch_sizes) < 45


def test_sample_scores_match_sql_and_beat_unigram_baseline_on_held_out_texts(spark):
    rows = queries.language_model_scores(spark, data_dir("sf0.01")).collect()
    doc_ids = [row.doc_id for row in rows]
    database = connect_sample_database("sf0.01")
    database.register(
        "folds",
        pa.table(
            {
                "doc_id": doc_ids,
                "held_out": [assign_fold(doc_id) == 1 for doc_id in doc_ids],
            }
        ),
    )
    assert len(doc_ids) == len(database.sql("FROM documents"))
    assert [row.held_out for row in rows] == [
        assign_fold(doc_id) == 1 for doc_id in doc_ids
    ]
    assert_rows_equal(
        [(row[0], *row[2:6]) for row in rows],
        database.sql(UNIGRAM_SCORES_SQL).fetchall(),
    )
    held_out_rows = [row for row in rows if row.held_out]
    assert (
        sum(row.base_score for row in held_out_rows)
        < sum(row.score for row in held_out_rows)
        < 0
    )


def test_rare_training_ngrams_contribute_to_scores(spark, tmp_path):
    # These texts are synthetic test data.
    train_texts = [
        "one rare phrase here",
        "said just twice",
        "said just twice",
        *["a b c"] * 3,
    ]
    held_out_texts = ["one rare phrase here", "said just twice", "here phrase rare one"]
    rows = [
        *zip(
            (doc_id for doc_id in range(100) if assign_fold(doc_id) != 1), train_texts
        ),
        *zip(
            (doc_id for doc_id in range(100) if assign_fold(doc_id) == 1),
            held_out_texts,
        ),
    ]
    table(spark, "doc_id long, text string", *rows).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    reference = ReferenceLanguageModel(train_texts, order=3, min_count=1)
    expected = [
        (doc_id, assign_fold(doc_id) == 1, *reference.row(text))
        for doc_id, text in rows
    ]
    assert_rows_equal(queries.language_model_scores(spark, str(tmp_path)), expected)
