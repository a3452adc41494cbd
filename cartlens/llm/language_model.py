"""Distributed text scoring with an n-gram language model too large for a single machine.

The model is a table of n-gram counts that grows with the corpus; it is never collected or broadcast.
For scoring, texts are packed into blocks of bounded size, and each block's distinct n-grams are joined
to the model. Their statistics are compiled into the part of the backoff automaton that the block needs,
which scores its tokens in one traversal. N-grams are deduplicated within each block, so frequent words
and phrases do not skew the join.

Exploded into rows, n-grams take several times the space of the source text. They are therefore counted
and looked up in several passes, one per key range, so only one pass has shuffle files at a time. With a
large model, texts are scored in chunks, so only one chunk's blocks and statistics are on disk at a time.

Tokens are lowercased words plus one end token per text. Tokens and n-grams are identified by 64-bit hashes.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from operator import or_

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from cartlens.llm.batches import slices_by_bytes
from cartlens.llm.columns import materialize_union, text_or_empty
from cartlens.llm.ngrams import BackoffAutomaton, KeyRange, Smoothing, TokenBlock
from cartlens.runtime import new_scratch_path, union_all
from cartlens.session import temporary_settings
from cartlens.sources.files import scratch_folder
from cartlens.sources.parquet import compact_checkpoint, replace_table

_COUNTS_SCHEMA = "key long, history long, count long, followed long"
_FIGURES = ("count", "followers", "followed")
_BLOCKS_SCHEMA = "size long, words binary, tokens binary"
_SCORES_SCHEMA = "block long, place int, n_tokens long, n_known long, base_score double, score double"

# Each step is materialized before the next starts, so its shuffle files can be deleted immediately.
# Each block is a large row, so batches should contain only a few of them.
_STEP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "15m",
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.parquet.compression.codec": "zstd",
    "parquet.writer.version": "v2",
    "parquet.enable.dictionary#key": "false",
    "parquet.enable.dictionary#place": "false",
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
}


@dataclass(frozen=True)
class BatchLimits:
    """Limits on the data processed per task and per pass. These do not affect results."""

    block_bytes: int = 4 << 20
    shard_ngrams: int = 1 << 20
    most_passes: int = 6
    most_shares: int = 2

    def passes(self, ngrams: int) -> int:
        """Return the number of passes for ``ngrams`` n-grams. Fewer than three shards do not justify an extra pass."""
        return min(self.most_passes, ngrams // (3 * self.shard_ngrams) + 1)

    def shares(self, ngrams: int) -> int:
        """Return the number of scoring chunks for a model of ``ngrams`` n-grams. Each chunk scans the whole model."""
        return min(
            self.most_shares, ngrams // (3 * self.shard_ngrams * self.most_passes) + 1
        )


@dataclass(frozen=True)
class NgramModel:
    """Statistics for n-grams of up to ``order`` tokens, in a table that can be saved and reloaded.

    The columns are ``length``, the hash ``key``, ``count``, ``followers`` (the number of distinct
    continuations of the n-gram in the table) and ``followed`` (their total count).
    """

    ngrams: DataFrame
    order: int


def fit_ngram_model(
    docs: DataFrame,
    text_col: str = "text",
    order: int = 3,
    min_count: int = 1,
    sizes: BatchLimits = BatchLimits(),
) -> NgramModel:
    """Fit a model on the full text of every row, including duplicates. Null texts are treated as empty.

    Nothing is pruned by default. Multi-token n-grams seen fewer than ``min_count`` times get no arc,
    and their probability mass moves to the failure arc of their history.
    """
    if order < 1:
        raise ValueError("The order must be at least 1.")
    spark = docs.sparkSession
    texts = docs.select(text_or_empty(text_col).alias("text"))
    levels, higher_order = [], None
    with temporary_settings(spark, _STEP_SETTINGS), scratch_folder(
        spark, "ngram-counts"
    ) as folder:
        blocks = replace_table(
            texts.mapInArrow(partial(_make_blocks, sizes=sizes), _BLOCKS_SCHEMA),
            f"{folder}/blocks",
        )
        n_words, n_tokens = _count_words_and_tokens(blocks)
        for length in range(order, 0, -1):
            n_rows, cutoff = (n_tokens, min_count) if length > 1 else (n_words, 1)
            parts = [
                _count_ngrams(blocks, length, key_range, higher_order, min_count)
                for key_range in KeyRange.split(sizes.passes(n_rows))
            ]
            with temporary_settings(
                spark, _shuffle_partition_settings(spark, n_rows, sizes)
            ):
                higher_order = materialize_union(
                    parts, new_scratch_path(spark, "ngram-model")
                )
            levels.append(
                higher_order.filter(F.col("count") >= cutoff).select(
                    "key", *_FIGURES, F.lit(length).alias("length")
                )
            )
    return NgramModel(union_all(levels), order)


def score_texts(
    docs: DataFrame,
    model: NgramModel,
    key: str = "doc_id",
    text_col: str = "text",
    discount: float = 0.9,
    sizes: BatchLimits = BatchLimits(),
) -> DataFrame:
    """Return each row's key and ``score``, the log10 probability of its full text under the model.

    ``base_score`` is the unigram-only score. ``n_tokens`` counts the words plus the end token, ``n_known``
    counts those seen in training, and ``train_tokens`` is the token count of the training corpus. Null
    texts are treated as empty and have one token. Null keys and duplicate rows are scored normally, and
    other columns are ignored. A model fitted on an empty corpus scores every text as 0.
    """
    if not 0 < discount < 1:
        raise ValueError("The discount must lie between 0 and 1.")
    is_unigram = F.col("length") == 1
    n_model_rows, vocab_size, train_tokens = model.ngrams.agg(
        F.count("*"),
        F.count_if(is_unigram),
        F.zeroifnull(F.sum(F.when(is_unigram, F.col("count")))),
    ).first()
    texts = docs.select(F.col(key).alias("key"), text_or_empty(text_col).alias("text"))
    smoothing = Smoothing(train_tokens, vocab_size, discount)
    n_chunks = sizes.shares(n_model_rows)
    chunk_id = F.pmod(F.xxhash64(F.col("key").cast("string"), "text"), n_chunks)
    scored_df = union_all(
        _score_chunk(
            texts.filter(chunk_id == i) if n_chunks > 1 else texts,
            model,
            n_model_rows,
            smoothing,
            sizes,
        )
        for i in range(n_chunks)
    )
    train_tokens_col = F.lit(train_tokens).cast("long").alias("train_tokens")
    return scored_df.select(
        F.col("key").alias(key),
        "n_tokens",
        "n_known",
        train_tokens_col,
        "base_score",
        "score",
    )


def _score_chunk(
    texts: DataFrame,
    model: NgramModel,
    n_model_rows: int,
    smoothing: Smoothing,
    sizes: BatchLimits,
) -> DataFrame:
    """Score one chunk of texts, checkpoint the result and delete the intermediate files."""
    spark = texts.sparkSession
    block_schema = StructType.fromDDL(_BLOCKS_SCHEMA)
    block_schema.add("keys", ArrayType(texts.schema["key"].dataType))

    with temporary_settings(spark, _STEP_SETTINGS), scratch_folder(
        spark, "ngram-scores"
    ) as folder:
        blocks = texts.mapInArrow(partial(_make_blocks, sizes=sizes), block_schema)
        block_id = F.shiftrightunsigned(F.xxhash64(F.monotonically_increasing_id()), 1)
        blocks = replace_table(blocks.withColumn("block", block_id), f"{folder}/blocks")
        n_words, n_tokens = _count_words_and_tokens(blocks)
        level_stats = []
        for length in range(model.order, 0, -1):
            n_rows = (
                max(n_tokens, n_model_rows)
                if length > 1
                else max(n_words, smoothing.vocabulary)
            )
            parts = [
                _lookup_ngram_stats(blocks, model, length, key_range)
                for key_range in KeyRange.split(sizes.passes(n_rows))
            ]
            with temporary_settings(
                spark, _shuffle_partition_settings(spark, n_rows, sizes)
            ):
                level_stats.append(materialize_union(parts, f"{folder}/found-{length}"))

        score_fn = partial(_score_block, order=model.order, smoothing=smoothing)
        ngram_stats = union_all(level_stats)
        n_passes = sizes.passes(n_tokens)

        def score_pass(pass_index: int) -> DataFrame:
            in_pass = F.col("block") % n_passes == pass_index
            pass_blocks = blocks.filter(in_pass).select("block", "words", "tokens")
            cogrouped = pass_blocks.groupBy("block").cogroup(
                ngram_stats.filter(in_pass).groupBy("block")
            )
            return cogrouped.applyInArrow(
                lambda block, stats: score_fn(block, stats), _SCORES_SCHEMA
            )

        with temporary_settings(
            spark, _shuffle_partition_settings(spark, n_tokens, sizes)
        ):
            scores = materialize_union(
                map(score_pass, range(n_passes)), f"{folder}/scores"
            )
        doc_keys = blocks.select("block", F.posexplode("keys").alias("place", "key"))
        return compact_checkpoint(
            doc_keys.join(scores, ["block", "place"]).drop("block", "place")
        )


def _shuffle_partition_settings(
    spark: SparkSession, ngrams: int, sizes: BatchLimits
) -> dict[str, str]:
    conf_key = "spark.sql.shuffle.partitions"
    n_partitions = ngrams // sizes.passes(ngrams) // sizes.shard_ngrams + 1
    return {conf_key: str(max(n_partitions, int(spark.conf.get(conf_key))))}


def _count_words_and_tokens(blocks: DataFrame) -> tuple[int, int]:
    """Return the sum of the per-block distinct word counts and the total token count."""
    word_bytes, n_tokens = blocks.agg(
        F.zeroifnull(F.sum(F.octet_length("words"))), F.zeroifnull(F.sum("size"))
    ).first()
    return word_bytes // np.dtype(np.uint64).itemsize, n_tokens


def _count_ngrams(
    blocks: DataFrame,
    length: int,
    within: KeyRange,
    higher_order: DataFrame | None,
    min_count: int,
) -> DataFrame:
    """Aggregate n-gram statistics for one length and key range, given all (n+1)-grams in ``higher_order``.

    Each occurrence is initially assumed to have a distinct continuation. Only repeated or pruned
    (n+1)-grams require a correction, so only those retain their ``history`` key.
    """
    count = F.col("count")
    partial_counts = blocks.select("words", "tokens").mapInArrow(
        partial(_block_counts, length=length, within=within), _COUNTS_SCHEMA
    )
    continuation_aggs = [F.lit(0).cast("long").alias(name) for name in _FIGURES[1:]]
    if higher_order is not None:
        has_arc = (count >= min_count).cast("long")
        corrections = higher_order.filter(F.col("history").between(*within)).select(
            F.col("history").alias("key"),
            (has_arc - count).alias("followers"),
            (has_arc * count - count).alias("followed"),
        )
        partial_counts = partial_counts.withColumn(
            "followers", F.col("followed")
        ).unionByName(corrections, allowMissingColumns=True)
        continuation_aggs = [F.sum(name).alias(name) for name in _FIGURES[1:]]
    totals = partial_counts.groupBy("key").agg(
        F.min("history").alias("history"),
        F.sum(count).alias("count"),
        *continuation_aggs,
    )
    needs_correction = (count > 1) | (count < min_count)
    # Sort the keys so that Parquet can delta-encode them compactly.
    return totals.withColumn(
        "history", F.when(needs_correction, F.col("history"))
    ).sortWithinPartitions("key")


def _singleton_stats(length: int, order: int) -> tuple[int, int, int]:
    """Return the statistics of an n-gram seen exactly once, which is the most common case."""
    return (1, 1, 1) if length < order else (1, 0, 0)


def _lookup_ngram_stats(
    blocks: DataFrame, model: NgramModel, length: int, within: KeyRange
) -> DataFrame:
    """Look up non-default statistics by block and position for one length and key range. Unknown n-grams get 0."""
    model_ngrams = model.ngrams.filter(
        (F.col("length") == length) & F.col("key").between(*within)
    )
    extract_keys = partial(_block_keys, length=length, within=within)
    lookup_keys = blocks.select("block", "words", "tokens").mapInArrow(
        extract_keys, "block long, place int, key long"
    )
    # Model keys are unique hashes, so partitions are balanced and small enough to hash join without sorting.
    joined_df = lookup_keys.join(
        model_ngrams.hint("shuffle_hash"), "key", "left"
    ).select(
        "block",
        F.lit(length).alias("length"),
        "place",
        *(F.zeroifnull(name).alias(name) for name in _FIGURES),
    )
    defaults = zip(_FIGURES, _singleton_stats(length, model.order))
    return joined_df.filter(
        reduce(or_, (F.col(name) != default for name, default in defaults))
    )


def _make_blocks(
    batches: Iterator[pa.RecordBatch], sizes: BatchLimits
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for span in slices_by_bytes(batch["text"], sizes.block_bytes):
            words, tokens = TokenBlock.of(batch["text"][span])
            block = {
                "size": [len(tokens)],
                "words": [words.tobytes()],
                "tokens": [tokens.astype(np.int32).tobytes()],
            }
            if "key" in batch.schema.names:
                block["keys"] = pa.ListArray.from_arrays(
                    [0, span.stop - span.start], batch["key"][span]
                )
            yield pa.record_batch(block)


def _block_counts(
    batches: Iterator[pa.RecordBatch], length: int, within: KeyRange
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for words, tokens in zip(*batch.columns):
            keys, histories, counts, continuation_totals = _deserialize_token_block(
                words, tokens
            ).counts(length, within)
            hashes = {"key": keys.view(np.int64), "history": histories.view(np.int64)}
            yield pa.record_batch(
                {**hashes, "count": counts, "followed": continuation_totals}
            )


def _block_keys(
    batches: Iterator[pa.RecordBatch], length: int, within: KeyRange
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block_id, words, tokens in zip(*batch.columns):
            keys, positions = _deserialize_token_block(words, tokens).keys(
                length, within
            )
            block_ids = np.full(len(keys), block_id.as_py())
            yield pa.record_batch(
                {
                    "block": block_ids,
                    "place": positions.astype(np.int32),
                    "key": keys.view(np.int64),
                }
            )


def _score_block(
    stored: pa.Table, found: pa.Table, order: int, smoothing: Smoothing
) -> pa.Table:
    block = _deserialize_token_block(stored["words"][0], stored["tokens"][0])

    def get_stats(length: int, positions: np.ndarray) -> np.ndarray:
        level_stats = found.filter(pc.equal(found["length"], length))
        indices = np.full(len(block.tokens), len(level_stats), np.int32)
        indices[level_stats["place"].to_numpy()] = np.arange(len(level_stats))
        indices = indices.take(positions)
        defaults = zip(_FIGURES, _singleton_stats(length, order))
        return np.stack(
            [
                np.append(level_stats[name].to_numpy(), default).take(indices)
                for name, default in defaults
            ]
        )

    word_counts = get_stats(1, np.arange(len(block.words)))[0]
    levels = block.ngrams(order, get_stats)
    token_metrics = {
        "n_tokens": np.ones(len(block.tokens), bool),
        "n_known": (word_counts > 0)[block.tokens],
        "base_score": np.log10(smoothing.unigram(word_counts))[block.tokens],
        "score": BackoffAutomaton.compile(levels, smoothing).traverse(block.tokens),
    }
    text_metrics = {
        name: block.sum_by_text(values) for name, values in token_metrics.items()
    }
    positions = np.arange(len(text_metrics["score"]), dtype=np.int32)
    return pa.table(
        {
            "block": np.full(len(positions), stored["block"][0].as_py()),
            "place": positions,
            **text_metrics,
        }
    )


def _deserialize_token_block(
    words: pa.BinaryScalar, tokens: pa.BinaryScalar
) -> TokenBlock:
    return TokenBlock(
        np.frombuffer(words.as_py(), np.uint64), np.frombuffer(tokens.as_py(), np.int32)
    )
