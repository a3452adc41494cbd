"""Build packed training sequences from raw documents.

The pipeline filters documents by language and then by quality, removes near-duplicates, and
tokenizes and packs the rest. Each stage is fitted on and applied to the full output of the previous
stage. The filters preserve all input columns, including extra ones, and every stage returns an
empty table for empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from cartlens.llm import language, queries, rule_ensemble, simhash
from cartlens.runtime import new_scratch_path
from cartlens.session import build_session
from cartlens.sources.parquet import replace_table


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with null text, no letters, or a low-confidence language prediction."""
    return language.filter_by_language(docs, queries.train_language_classifier(docs))


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter with a quality classifier trained on ``labels``. Without labels, keep all documents."""
    labels = queries.read_table(spark, sf_dir, "labels")
    return rule_ensemble.filter_by_quality(
        docs, queries.train_quality_classifier(docs, labels)
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest-id row of each near-duplicate group. Identical rows are deduplicated too."""
    return simhash.drop_near_duplicates(
        docs, shingle_words=queries.SHINGLE_WORDS, radius=queries.MAX_BIT_DISTANCE
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every document chunk to a sequence. Null text becomes a single end-of-document token."""
    return queries.pack_documents(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("quality_classifier", keep_good_quality),
    ("simhash_near_dedup", keep_one_per_group),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents`` in ``sf_dir``, writing each result to shared scratch storage."""
    docs = queries.read_table(spark, sf_dir, "documents")
    scratch_dir = new_scratch_path(spark, "corpus")
    for name, stage in STAGES:
        docs = replace_table(stage(spark, docs, sf_dir), f"{scratch_dir}/{name}")
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "input", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the packed pieces")
    args = parser.parse_args()
    run(build_session("cartlens-corpus"), args.input).write.parquet(args.output)


if __name__ == "__main__":
    main()
