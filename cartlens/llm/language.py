"""Language identification using multinomial naive Bayes over hashed character n-grams.

Texts are lowercased, and each run of non-letter characters collapses into one word boundary. Each task
computes partial n-gram counts for its labelled texts, which Spark then aggregates. The size of the
resulting log-probability matrix is independent of the corpus size, so it is broadcast, and each batch
of texts is scored by multiplying its sparse count matrix by the log-probability matrix.
"""

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlens.llm.batches import (
    slices_by_bytes,
    apply_in_slices,
    lengths_to_offsets,
    run_starts,
)
from cartlens.llm.columns import text_or_empty, unique_column_name, with_struct_fields

UNDETERMINED = "und"
# Model size limit: a 128 MB broadcast, or 256 languages with a 17-bit hasher.
MAX_MATRIX_CELLS = 1 << 25

_SLICE_BYTES = 1 << 17
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


class SparseCounts(NamedTuple):
    """A sparse text-by-bucket count matrix in coordinate (COO) format, sorted by row."""

    rows: np.ndarray
    buckets: np.ndarray
    counts: np.ndarray


@dataclass(frozen=True)
class NgramHasher:
    """Hashes character n-grams of length 1 to ``longest`` into ``2 ** bits`` buckets and counts them."""

    longest: int = 4
    bits: int = 17

    @cached_property
    def _letter_codes(self) -> np.ndarray:
        """Lookup table that maps letter code points to themselves and all others to 0."""
        code_points = np.arange(sys.maxunicode + 1, dtype=np.uint32)
        return code_points * np.strings.isalpha(code_points.view("U1"))

    def count(self, texts: pa.Array) -> SparseCounts:
        """Count the n-grams that contain a letter. Texts without letters produce no entries."""
        key_dtype = np.promote_types(
            np.uint32, np.min_scalar_type(len(texts) << self.bits)
        )
        padded = [f" {text} " for text in pc.utf8_lower(texts).to_pylist()]
        lengths = np.array([len(text) for text in padded], np.int64)
        code_points = self._letter_codes.take(
            np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")
        )
        keep_mask = code_points != 0
        keep_mask[1:] |= code_points[:-1] != 0
        keep_mask[lengths_to_offsets(lengths)[:-1]] = True
        code_points = code_points[keep_mask]
        row_offsets = np.repeat(
            np.arange(len(texts), dtype=key_dtype) << self.bits, lengths
        )[keep_mask]

        keys = []
        hashes = np.ones(len(code_points) + 1, np.uint32)
        for offset in range(self.longest):
            hashes = (
                (hashes ^ (hashes >> 15))[:-1] + code_points[offset:]
            ) * _HASH_MULTIPLIER
            is_valid = (
                row_offsets[: len(hashes)] == row_offsets[offset:]
                if offset
                else code_points != 0
            )
            keys.append((row_offsets[offset:] | (hashes >> (32 - self.bits)))[is_valid])
        keys = np.sort(np.concatenate(keys))
        starts = run_starts(keys)
        cells = keys[starts].astype(np.int64)
        return SparseCounts(
            cells >> self.bits,
            cells & ((1 << self.bits) - 1),
            np.diff(starts, append=len(keys)),
        )


@dataclass(frozen=True)
class LanguageClassifier:
    """A fitted naive Bayes model. ``log_probabilities`` has shape (languages, hash buckets)."""

    hasher: NgramHasher
    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray


def fit_language_classifier(
    docs: DataFrame,
    text_col: str = "text",
    label_col: str = "lang",
    hasher: NgramHasher = NgramHasher(),
    smoothing: float = 0.1,
) -> LanguageClassifier:
    """Fit a classifier on the full text of every labelled row that contains a letter, including duplicates.

    If no rows qualify, the classifier has no languages. Raises ``ValueError`` if the number of languages
    would make the model exceed ``MAX_MATRIX_CELLS``. N-grams unseen in training do not affect scores.
    """
    train_df = docs.select(
        text_or_empty(text_col).alias("text"),
        F.col(label_col).cast("string").alias("label"),
    )
    train_df = train_df.filter(F.isnotnull("label") & F.col("text").rlike(r"\p{L}"))
    max_languages = MAX_MATRIX_CELLS >> hasher.bits
    texts_per_language = dict(
        sorted(train_df.groupBy("label").count().limit(max_languages + 1).collect())
    )
    if len(texts_per_language) > max_languages:
        raise ValueError(
            f"{label_col} has more than {max_languages} values; use a hasher with fewer bits."
        )
    languages = list(texts_per_language)
    shape = len(languages), 1 << hasher.bits

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(shape, np.int64).ravel()
        for batch in batches:
            label_ids = pc.index_in(
                batch["label"], pa.array(languages, batch["label"].type)
            ).to_numpy()
            for span in slices_by_bytes(batch["text"], _SLICE_BYTES):
                rows, buckets, counts = hasher.count(batch["text"][span])
                np.add.at(
                    totals, (label_ids[span] << hasher.bits)[rows] + buckets, counts
                )
        cells = np.flatnonzero(totals)
        yield pa.record_batch({"cell": cells, "count": totals[cells]})

    partial_counts = train_df.mapInArrow(count_ngrams, "cell long, count long")
    cell_counts = (
        partial_counts.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
    )
    counts = np.zeros(shape, np.float32)
    counts.flat[cell_counts["cell"].to_numpy()] = cell_counts["count"].to_numpy()
    seen_mask = counts.any(axis=0)
    totals = counts.sum(axis=1, keepdims=True) + np.float32(
        smoothing * max(seen_mask.sum(), 1)
    )
    doc_counts = np.array(list(texts_per_language.values()), float)
    return LanguageClassifier(
        hasher,
        languages,
        np.log(doc_counts / doc_counts.sum()),
        np.log((counts + smoothing) / totals) * seen_mask,
    )


def identify_language(
    docs: DataFrame, classifier: LanguageClassifier, text_col: str = "text"
) -> DataFrame:
    """Add the most likely language of the full text as ``lang_pred`` and its probability as ``score``.

    Null texts and texts without letters get ``und`` with score 0, as do all texts if the classifier
    has no languages. Ties go to the language that sorts first. All rows are preserved, and existing
    columns with either name are overwritten.
    """
    return with_struct_fields(docs, _predict_language(docs, classifier, text_col))


def filter_by_language(
    docs: DataFrame,
    classifier: LanguageClassifier,
    text_col: str = "text",
    min_score: float = 0.65,
    languages: list[str] | None = None,
) -> DataFrame:
    """Keep rows classified as one of ``languages`` (default: all trained) with at least ``min_score``.

    Null texts and texts without letters are dropped. If the classifier has no languages, all others are kept.
    """
    if not classifier.languages:
        return docs.filter(text_or_empty(text_col).rlike(r"\p{L}"))
    pred_col = unique_column_name(docs, "language")
    scored_df = with_struct_fields(
        docs, F.struct(_predict_language(docs, classifier, text_col).alias(pred_col))
    )
    is_target_language = F.col(pred_col)["lang_pred"].isin(
        classifier.languages if languages is None else languages
    )
    return scored_df.filter(
        is_target_language & (F.col(pred_col)["score"] >= min_score)
    ).drop(pred_col)


def _predict_language(
    docs: DataFrame, classifier: LanguageClassifier, text_col: str
) -> Column:
    hasher = classifier.hasher
    log_priors = classifier.log_priors
    labels = pa.array([*classifier.languages, UNDETERMINED])
    log_probs_bc = docs.sparkSession.sparkContext.broadcast(
        classifier.log_probabilities
    )

    def predict(texts: pa.Array) -> pa.Array:
        label_ids = np.full(len(texts), len(log_priors))
        scores = np.zeros(len(texts))
        rows, buckets, counts = hasher.count(texts)
        if len(rows) and len(log_priors):
            starts, counts = run_starts(rows), counts.astype(float)
            log_joint = log_priors + np.column_stack(
                [
                    np.add.reduceat(log_probs.take(buckets) * counts, starts)
                    for log_probs in log_probs_bc.value
                ]
            )
            label_ids[rows[starts]] = log_joint.argmax(axis=1)
            scores[rows[starts]] = 1 / np.exp(
                log_joint - log_joint.max(axis=1, keepdims=True)
            ).sum(axis=1)
        return pa.StructArray.from_arrays(
            [labels.take(label_ids), pa.array(scores)], ["lang_pred", "score"]
        )

    return apply_in_slices(
        predict, text_or_empty(text_col), "lang_pred string, score double", _SLICE_BYTES
    )
