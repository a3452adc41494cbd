"""Queries that run each corpus operator on a full table in a data directory, with production settings.

``documents`` has ``doc_id, text, lang``; ``labels`` has ``doc_id, quality``; ``embeddings`` has
``vec_id, embedding, label``; ``pages`` has ``page_id, url, html``. Large outputs such as token ids
are reported as digests.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.llm import (
    embeddings,
    language,
    language_model,
    main_text,
    packing,
    piece_bpe,
    rule_ensemble,
    sharding,
    simhash,
    token_pieces,
    weak_rules,
)
from cartlens.llm.columns import token_count, in_fold
from cartlens.session import temporary_settings

CLASSIFIER_TEST_FOLD = 0
LANGUAGE_MODEL_TEST_FOLD = 1
MIN_COSINE = 0.93
SHINGLE_WORDS = 3
MAX_BIT_DISTANCE = 2
SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT_ID = 0
SHARDS = 24
PIECE_MODEL_FILE = "piece_bpe_32k.model"
PACKING_TOKENIZER_FILE = "word_bpe_49k.json"

# Keep Arrow batches small: passing one to the tokenizer holds several copies outside the executor heap.
_SMALL_BATCH_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def train_language_classifier(docs: DataFrame) -> language.LanguageClassifier:
    """Fit the language classifier on the documents that are not held out."""
    return language.fit_language_classifier(
        docs.filter(~_held_out(CLASSIFIER_TEST_FOLD))
    )


def train_quality_classifier(
    docs: DataFrame, labels: DataFrame
) -> rule_ensemble.RuleEnsemble:
    """Fit the quality classifier on the labels that are not held out."""
    return rule_ensemble.fit_rule_ensemble(
        docs, labels.filter(~_held_out(CLASSIFIER_TEST_FOLD))
    )


def language_id(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's predicted language and its probability, with 20% held out from training."""
    docs = read_table(spark, sf_dir, "documents")
    predictions = language.identify_language(docs, train_language_classifier(docs))
    return predictions.select(
        "doc_id", _held_out(CLASSIFIER_TEST_FOLD), "lang_pred", "score"
    )


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's log10 probability under a trigram model, with 20% held out from training."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = _held_out(LANGUAGE_MODEL_TEST_FOLD)
    scored = language_model.score_texts(
        docs, language_model.fit_ngram_model(docs.filter(~held_out))
    )
    return scored.select("doc_id", held_out, *scored.columns[1:])


def embedding_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each vector's near-duplicate count within its label, its group, and whether it is kept."""
    vectors = read_table(spark, sf_dir, "embeddings")
    return embeddings.embedding_groups(vectors, within="label", min_cosine=MIN_COSINE)


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract each web page's main content as plain text, with its length in code points."""
    extracted = main_text.extract_main_text(read_table(spark, sf_dir, "pages"))
    return extracted.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def piece_round_trip(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece token count and digests of its token ids and decoded text."""
    model = piece_bpe.PieceModel.load(tokenizer_path(PIECE_MODEL_FILE, tokenizer_dir))
    return piece_bpe.with_round_trip(
        read_table(spark, sf_dir, "documents"), model
    ).select(
        "doc_id",
        token_count("ids").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def simhash_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's hex SimHash fingerprint and the minimum id in its near-duplicate group."""
    docs = read_table(spark, sf_dir, "documents")
    groups = simhash.simhash_groups(
        docs, shingle_words=SHINGLE_WORDS, radius=MAX_BIT_DISTANCE
    )
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def packed_sequences(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the training sequence and offset assigned to each document piece."""
    return pack_documents(read_table(spark, sf_dir, "documents"), tokenizer_dir)


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenise, split and pack documents, replacing each piece's token ids with their checksum."""
    ids = token_pieces.token_ids(
        "text",
        tokenizer_path(PACKING_TOKENIZER_FILE, tokenizer_dir),
        END_OF_DOCUMENT_ID,
    )
    pieces = token_pieces.cut_into_pieces(docs, ids, SEQUENCE_TOKENS)
    with temporary_settings(docs.sparkSession, _SMALL_BATCH_SETTINGS):
        return packing.pack_best_fit(
            pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
        )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's probability of being labelled good, with 20% held out from training."""
    docs = read_table(spark, sf_dir, "documents")
    ensemble = train_quality_classifier(docs, read_table(spark, sf_dir, "labels"))
    scored = rule_ensemble.score_quality(docs, ensemble)
    return scored.select(
        "doc_id", _held_out(CLASSIFIER_TEST_FOLD), "score", "predicted"
    )


def balanced_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each document a shard and slot, balancing shards by bytes and keeping duplicate texts adjacent.

    ``law`` is the balancing metric. ``grown_shard`` is null because changing the shard count requires
    a full reshard. Null text has the same checksum as an empty string.
    """
    sharded = sharding.assign_shards(
        read_table(spark, sf_dir, "documents"), SHARDS, group="text"
    )
    return sharded.select(
        "doc_id",
        sharding.row_size("text").alias("size"),
        F.zeroifnull(F.crc32("text")).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's word, symbol and repetition counts, and whether the voting rules keep it."""
    classified = weak_rules.classify_quality(read_table(spark, sf_dir, "documents"))
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return classified.select(
        "doc_id", *count_cols, "base_failed", "kept", "quality_probability"
    )


def _held_out(fold: int) -> Column:
    return in_fold("doc_id", fold).alias("held_out")
