import bisect
import random
import string
import tracemalloc
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cartlens.llm import queries, token_pieces
from cartlens.llm.packing import assemble_sequences, pack_best_fit
from cartlens.llm.token_pieces import TextEncoder, cut_into_pieces, token_ids
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    prose,
    sample,
    vocabulary,
)
from tests.support import assert_rows_equal, data_dir, table

PIECES_SCHEMA = "doc_id long, piece int, length long"
FRAGMENTS = st.sampled_from(
    [*"aZéßÿ.,!&*'s1 \n\x1c\xa0́İΣ", "<|endoftext|>", "<|ENDOFTEXT|>", "'re"]
)


@pytest.fixture(
    scope="module", params=[queries.PACKING_TOKENIZER_FILE, "byte_bpe_50k.json"]
)
def encoders(request):
    return TextEncoder(vocabulary(request.param)), Tokenizer.from_file(
        vocabulary(request.param)
    )


def reference_pieces(docs, capacity):
    tokenizer = Tokenizer.from_file(vocabulary(queries.PACKING_TOKENIZER_FILE))
    for doc_id, text in docs:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for piece_index, start in enumerate(range(0, len(ids), capacity)):
            yield doc_id, piece_index, start, len(ids[start : start + capacity]), ids[
                start : start + capacity
            ].tobytes()


def best_fit_decreasing(lengths, capacity):
    free_space = []
    for length in sorted(lengths, reverse=True):
        bin_index = bisect.bisect_left(free_space, length)
        bisect.insort(
            free_space,
            (free_space.pop(bin_index) if bin_index < len(free_space) else capacity)
            - length,
        )
    return len(free_space)


def validated_sequence_lengths(rows, capacity):
    """Assert that pieces are contiguous and within capacity, then return the piece lengths of each sequence."""
    sequences = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sum(sequences[row.sequence_id]) <= capacity - row.length
        sequences[row.sequence_id].append(row.length)
    return sorted(sequences.values())


def make_pieces_df(spark, lengths):
    return table(
        spark,
        PIECES_SCHEMA,
        *((doc_id, 0, length) for doc_id, length in enumerate(lengths)),
    )


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.text(max_size=15) | st.lists(FRAGMENTS, max_size=15).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_token_ids_match_reference_tokenizer(encoders, texts):
    encoder, tokenizer = encoders
    actual = [
        np.frombuffer(ids, "<u4").tolist()
        for ids in encoder(pa.array(texts)).to_pylist()
    ]
    assert actual == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


def random_words(count):
    # These words are synthetic test data.
    rng = random.Random(0)
    return [
        "".join(rng.choices(string.ascii_letters, k=7)) + rng.choice(["", "!", "1"])
        for _ in range(count)
    ]


def test_word_cache_has_small_memory_footprint():
    encoder = TextEncoder(vocabulary(queries.PACKING_TOKENIZER_FILE))
    words = pa.array(random_words(20_000))
    encoder(words[:1])
    baseline_bytes = pa.total_allocated_bytes()
    tracemalloc.start()
    encoder(words)
    retained_bytes = (
        tracemalloc.get_traced_memory()[0] + pa.total_allocated_bytes() - baseline_bytes
    )
    tracemalloc.stop()
    assert retained_bytes < 90 * len(words)


def test_token_ids_are_unchanged_when_word_cache_is_full(monkeypatch):
    monkeypatch.setattr(token_pieces, "_REMEMBERED_BYTES", 5_000)
    path = vocabulary(queries.PACKING_TOKENIZER_FILE)
    words = random_words(5_000)
    encoder = TextEncoder(path)
    tokenizer = Tokenizer.from_file(path)
    baseline_bytes = pa.total_allocated_bytes()
    for text in (
        " ".join(words[:20] + words[start : start + 100])
        for start in range(0, len(words), 50)
    ):
        actual = np.frombuffer(encoder(pa.array([text]))[0].as_py(), "<u4")
        assert actual.tolist() == tokenizer.encode(text, add_special_tokens=False).ids
    assert pa.total_allocated_bytes() - baseline_bytes < 20_000


def test_assigns_each_piece_to_best_fit_sequence(spark):
    packed_rows = pack_best_fit(
        make_pieces_df(spark, [20, 17, 15, 12, 5, 5, 3, 3]), 20
    ).collect()
    assert validated_sequence_lengths(packed_rows, 20) == [
        [12, 5, 3],
        [15, 5],
        [17, 3],
        [20],
    ]


def test_skewed_lengths_pack_efficiently_regardless_of_partitioning(spark, as_if_large):
    rng = random.Random(0)
    lengths = [1] * 1_500 + [64] * 300 + [rng.randint(1, 64) for _ in range(2_500)]
    pieces_df = make_pieces_df(spark, lengths)
    packed_rows = pack_best_fit(pieces_df.repartition(5), 64).collect()
    assert sorted(row.doc_id for row in packed_rows) == list(range(len(lengths)))
    assert len(
        validated_sequence_lengths(packed_rows, 64)
    ) <= 1.005 * best_fit_decreasing(lengths, 64)
    assert_rows_equal(pack_best_fit(pieces_df.coalesce(1), 64), packed_rows)


def test_handles_edge_case_pieces_and_column_name_collisions(spark):
    rows = [(None, None, 4), (1, 0, 3), (1, 0, 3), (2, 0, None), (3, 0, 0)]
    pieces_df = table(spark, PIECES_SCHEMA, *rows).withColumns(
        {"offset": F.lit("x"), "size": F.lit(9), "_row0": F.lit(9)}
    )
    packed_df = pack_best_fit(pieces_df, 10).select(
        "doc_id", "size", "_row0", "sequence_id", "offset"
    )
    expected_positions = [
        (None, 0, 0),
        (1, 0, 4),
        (1, 0, 7),
        (2, None, None),
        (3, None, None),
    ]
    assert_rows_equal(
        packed_df,
        [(doc_id, 9, 9, *position) for doc_id, *position in expected_positions],
    )
    assert pack_best_fit(table(spark, PIECES_SCHEMA), 10).count() == 0
    with pytest.raises(ValueError, match="exceeds the capacity"):
        pack_best_fit(pieces_df, 3)


def test_splits_edge_case_and_long_texts_without_losing_tokens(spark):
    docs = [
        *enumerate([*EDGE_CASE_TEXTS, prose(1, 30_000), "a " * 6, "a " * 7]),
        (None, "twice"),
        (None, "twice"),
    ]
    docs_df = table(
        spark, DOCUMENTS_SCHEMA, *((*doc, None) for doc in docs)
    ).withColumn("piece", F.lit("x"))
    pieces_df = cut_into_pieces(
        docs_df, token_ids("text", vocabulary(queries.PACKING_TOKENIZER_FILE), 0), 7
    )
    assert_rows_equal(pieces_df, reference_pieces(docs, 7))


def test_sequences_are_assembled_in_order(spark):
    rows = [
        (0, 2, 1, b"cccc"),
        (0, 0, 2, b"aaaabbbb"),
        (1, 0, 1, b"dddd"),
        (None, None, 0, b""),
    ]
    packed_df = table(
        spark, "sequence_id long, offset long, length long, ids binary", *rows
    )
    assert_rows_equal(
        assemble_sequences(packed_df), [(0, b"aaaabbbbcccc", [2, 1]), (1, b"dddd", [1])]
    )


def test_sample_packing_matches_reference(spark):
    packed_rows = queries.packed_sequences(spark, data_dir("sf0.001")).collect()
    pieces = list(
        reference_pieces(
            ((doc["doc_id"], doc["text"]) for doc in sample("documents")), 2048
        )
    )
    assert_rows_equal(
        [row[:5] for row in packed_rows],
        [(*piece, zlib.crc32(ids)) for *piece, ids in pieces],
    )
    assert (
        len(validated_sequence_lengths(packed_rows, 2048))
        <= best_fit_decreasing([piece[3] for piece in pieces], 2048) + 1
    )
