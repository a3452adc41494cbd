from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from cartlens.llm import queries
from cartlens.llm.piece_bpe import PieceModel, decode, encode, with_round_trip
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_documents_df,
    prose,
    sample,
    vocabulary,
)
from tests.support import assert_rows_equal, data_dir, table


@pytest.fixture(scope="module")
def model():
    return PieceModel.load(vocabulary(queries.PIECE_MODEL_FILE))


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(
        model_file=vocabulary(queries.PIECE_MODEL_FILE), add_bos=True, add_eos=True
    )


def packed(ids):
    return np.array(ids, "<u4").tobytes()


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.text(max_size=20) | st.text("aabt he ▁\n=-é", max_size=60),
        min_size=1,
        max_size=6,
    )
)
def test_encode_matches_sentencepiece(model, library, texts):
    assert model.encode(pa.array(texts)).to_pylist() == [
        packed(library.encode(text)) for text in texts
    ]


@pytest.mark.parametrize("length", [*range(500, 520, 3), 30_011])
def test_encode_matches_sentencepiece_for_long_words(model, library, length):
    unspaced_text = "".join(prose(length, length).split())
    texts = [
        f"{word[:length]} end"
        for word in [
            unspaced_text,
            *(pattern * length for pattern in ["a", " ", "ab", "漢字🧬"]),
        ]
    ]
    assert model.encode(pa.array(texts)).to_pylist() == [
        packed(library.encode(text)) for text in texts
    ]


# UNK, BOS and EOS IDs, UTF-8 lead and continuation bytes, and whitespace tokens.
EDGE_CASE_TOKEN_IDS = st.sampled_from(
    [0, 1, 2, 3, 35, 68, 172, 198, 229, 133, 243, 259, 272, 28705]
)


@settings(max_examples=400, deadline=None)
@given(
    st.lists(
        st.lists(EDGE_CASE_TOKEN_IDS | st.integers(0, 31_999), max_size=8),
        min_size=1,
        max_size=5,
    )
)
def test_decode_matches_sentencepiece_for_arbitrary_ids(model, library, sequences):
    decoded = model.decode(pa.array(map(packed, sequences), pa.binary()))
    assert decoded.to_pylist() == [library.decode(ids) for ids in sequences]


def test_handles_edge_case_rows_and_column_name_collisions(spark, model, library):
    texts = [*EDGE_CASE_TEXTS, None, prose(1, 400_000)]
    docs_df = table(
        spark, DOCUMENTS_SCHEMA, *((None, text, None) for text in texts)
    ).withColumn("ids", F.lit(1))
    expected = [
        (packed(ids), library.decode(ids))
        for ids in (library.encode(text or "") for text in texts)
    ]
    assert_rows_equal(
        with_round_trip(docs_df, model).select("ids", "decoded"), expected
    )
    assert with_round_trip(table(spark, DOCUMENTS_SCHEMA), model).count() == 0


def test_encode_and_decode_columns_round_trip(spark, model):
    docs_df = make_documents_df(spark, EDGE_CASE_TEXTS[:9]).withColumn(
        "ids", F.when(F.isnotnull("text"), encode("text", model))
    )
    assert_rows_equal(
        docs_df.select(decode("ids", model)),
        [(text or "",) for text in EDGE_CASE_TEXTS[:9]],
    )


def test_sample_round_trip_matches_sentencepiece(spark, library):
    expected = [
        (
            doc_id,
            len(ids),
            sha256(packed(ids)).hexdigest(),
            sha256(library.decode(ids).encode()).hexdigest(),
        )
        for doc_id, ids in (
            (doc["doc_id"], library.encode(doc["text"])) for doc in sample("documents")
        )
    ]
    assert_rows_equal(queries.piece_round_trip(spark, data_dir("sf0.001")), expected)
