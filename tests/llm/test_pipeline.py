import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpus import DOCUMENTS_SCHEMA, SYLLABLES, junk, prose
from tests.support import column, table

LABELS_SCHEMA = "doc_id long, quality int"
CLEAN_DOCS = [
    (doc_id, prose(doc_id, 60 + doc_id, lang), lang)
    for doc_id, lang in enumerate([*SYLLABLES] * 30)
]
LONG_DOCS = [(99, prose(99, 30_000), "en")]
JUNK_DOCS = [(doc_id, junk(doc_id), "en") for doc_id in range(100, 148)]
DUPLICATE_DOCS = [
    (200, CLEAN_DOCS[0][1], None),
    (201, f"{LONG_DOCS[0][1]} One more.", "en"),
    (None, CLEAN_DOCS[1][1], "de"),
    CLEAN_DOCS[2],
]
NO_LANGUAGE_DOCS = [(300, None, "en"), (301, "", None), (302, "12 345 !", "en")]


def write_corpus(spark, path, docs, labels):
    table(spark, DOCUMENTS_SCHEMA, *docs).withColumn(
        "score", F.lit("mine")
    ).write.parquet(f"{path}/documents.parquet")
    table(spark, LABELS_SCHEMA, *labels).write.parquet(f"{path}/labels.parquet")
    return str(path)


def sorted_doc_ids(rows):
    return sorted(
        (row[0] for row in rows), key=lambda doc_id: -1 if doc_id is None else doc_id
    )


def test_each_stage_drops_only_expected_documents(spark, tmp_path):
    labels = [(doc_id, 1) for doc_id, *_ in CLEAN_DOCS + LONG_DOCS] + [
        (doc_id, 0) for doc_id, *_ in JUNK_DOCS
    ]
    corpus_dir = write_corpus(
        spark,
        tmp_path,
        CLEAN_DOCS + LONG_DOCS + JUNK_DOCS + DUPLICATE_DOCS + NO_LANGUAGE_DOCS,
        labels,
    )
    docs_df = source_df = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    expected_by_stage = [
        CLEAN_DOCS + LONG_DOCS + DUPLICATE_DOCS + JUNK_DOCS,
        CLEAN_DOCS + LONG_DOCS + DUPLICATE_DOCS,
        CLEAN_DOCS + LONG_DOCS,
    ]
    for (name, stage), expected in zip(corpus_pipeline.STAGES, expected_by_stage):
        stage(spark, docs_df, corpus_dir).write.parquet(f"{corpus_dir}/{name}")
        docs_df = spark.read.parquet(f"{corpus_dir}/{name}")
        assert docs_df.schema == source_df.schema and column(
            docs_df, "doc_id"
        ) == sorted_doc_ids(expected), name
    packed_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, corpus_dir)
    assert column(packed_df.filter("piece = 0"), "doc_id") == sorted_doc_ids(
        CLEAN_DOCS + LONG_DOCS
    )


@pytest.mark.parametrize(
    ("docs", "packed"),
    [([], []), ([*CLEAN_DOCS[:2], DUPLICATE_DOCS[0], *NO_LANGUAGE_DOCS], [0, 1])],
)
def test_runs_end_to_end_without_labels(spark, tmp_path, docs, packed):
    result_df = corpus_pipeline.run(spark, write_corpus(spark, tmp_path, docs, []))
    assert result_df.columns == [
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
    ]
    assert column(result_df, "doc_id") == packed
