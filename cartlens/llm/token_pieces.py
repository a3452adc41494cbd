"""Tokenize full texts with a ``tokenizers`` file and split the ids into pieces that fit a training sequence.

Token ids are serialized to binary as little-endian unsigned 32-bit integers.
"""

import string
import struct
from collections.abc import Callable, Sequence
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cartlens.llm.batches import (
    ID_TYPE,
    concat_binary_runs,
    apply_in_slices,
    split_words,
)
from cartlens.llm.columns import token_count, let, text_or_empty

_SLICE_BYTES = 1 << 20
_REMEMBERED_BYTES = 4 << 20
# Most words consist of Latin-1 letters, optionally followed by this punctuation.
_LETTERS = (
    "".join(filter(str.isalpha, map(chr, range(0xC0, 0x100)))) + string.ascii_letters
)
_PUNCTUATION = ".,;:!?#$%&*"
_PROBE_TEXT = (
    f" Two  WORDS,\tthey're\n(1984) é ́x 漢字\r\n{_LETTERS}{_PUNCTUATION} end. "
)


class _TokenCache:
    """Size-bounded cache of token ids. Keeps the first strings seen, which tend to be the frequent ones.

    Entries are stored in Arrow columns, which use a fraction of the memory of a dict.
    """

    def __init__(self):
        self._known = pa.table({"key": [""], "ids": [b""]})

    def ids(
        self, strings: pa.Array, encode: Callable[[pa.Array], pa.Array]
    ) -> pa.Array:
        """Return the token ids of each string, calling ``encode`` only on distinct cache misses."""
        dict_encoded = strings.cast(pa.string()).dictionary_encode()
        dict_indices = pc.index_in(self._known["key"], dict_encoded.dictionary)
        hits = dict_indices.drop_null().to_numpy()
        misses = np.delete(np.arange(len(dict_encoded.dictionary)), hits)
        missing_keys = dict_encoded.dictionary.take(misses)
        new_entries = pa.table({"key": missing_keys, "ids": encode(missing_keys)})
        ids = pa.concat_arrays(
            [
                *self._known["ids"].filter(dict_indices.is_valid()).chunks,
                *new_entries["ids"].chunks,
            ]
        )
        if (
            len(new_entries)
            and self._known.nbytes + new_entries.nbytes <= _REMEMBERED_BYTES
        ):
            self._known = pa.concat_tables([self._known, new_entries])
        return ids.take(
            np.argsort(np.concatenate([hits, misses])).take(
                dict_encoded.indices.to_numpy()
            )
        )


class TextEncoder:
    """Encode texts as token ids without adding special tokens.

    If a probe text shows that the tokenizer drops whitespace and splits letters from punctuation,
    texts are encoded word by word. Each distinct word is then encoded once and cached, which is many
    times faster. Other tokenizers fall back to encoding full texts.
    """

    def __init__(self, path: str):
        self._definition = Path(path).read_text(encoding="utf-8")
        self._words = _TokenCache()
        self._parts = _TokenCache()

    def __call__(self, texts: pa.Array) -> pa.Array:
        return self._word_by_word(texts) if self._is_word_wise else self._encode(texts)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _is_word_wise(self) -> bool:
        if self._tokenizer.normalizer is None or self._tokenizer.pre_tokenizer is None:
            return False
        added_tokens = (
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        probe = pa.array([" ".join([_PROBE_TEXT, *added_tokens])])
        return self._word_by_word(probe).equals(self._encode(probe))

    @cached_property
    def _spellings(self) -> dict[int, str]:
        """Translation table from each fast-path character to its normalized, pre-tokenized form."""
        normalize = self._tokenizer.normalizer.normalize_str
        pre_tokenize = self._tokenizer.pre_tokenizer.pre_tokenize_str
        return {
            ord(char): "".join(part for part, _ in pre_tokenize(normalize(char)))
            for char in _LETTERS + _PUNCTUATION
        }

    def _encode(self, texts: pa.Array) -> pa.Array:
        encodings = (
            self._tokenizer.encode(text, add_special_tokens=False)
            for text in texts.to_pylist()
        )
        return pa.array(
            [_serialize_ids(encoding.ids) for encoding in encodings], pa.binary()
        )

    def _word_by_word(self, texts: pa.Array) -> pa.Array:
        words, word_counts = split_words(texts)
        return concat_binary_runs(
            self._words.ids(words, self._encode_words), word_counts
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        stems = pc.utf8_rtrim(words, _PUNCTUATION)
        suffixes = pc.utf8_ltrim(words, _LETTERS)
        needs_fallback = pc.not_equal(pc.utf8_ltrim(suffixes, _PUNCTUATION), "")
        part_ids = (
            self._encode_plain(pc.if_else(needs_fallback, "", part))
            for part in (stems, suffixes)
        )
        fast_path_ids = pc.binary_join_element_wise(*part_ids, b"")
        return pc.replace_with_mask(
            fast_path_ids, needs_fallback, self._encode(words.filter(needs_fallback))
        )

    def _encode_plain(self, parts: pa.Array) -> pa.Array:
        dict_encoded = parts.dictionary_encode()
        char_map = self._spellings
        normalized = pa.array(
            [
                part.translate(char_map)
                for part in dict_encoded.dictionary.to_numpy(False)
            ],
            pa.string(),
        )
        return self._parts.ids(normalized, self._encode_spelt).take(
            dict_encoded.indices
        )

    def _encode_spelt(self, parts: pa.Array) -> pa.Array:
        token_lists = map(self._tokenizer.model.tokenize, parts.to_numpy(False))
        return pa.array(
            [_serialize_ids([token.id for token in tokens]) for tokens in token_lists],
            pa.binary(),
        )


def token_ids(text_col: str, tokenizer_path: str, eos_id: int) -> Column:
    """Return the token ids of the full text, followed by ``eos_id``. Null text is treated as empty."""
    ids = apply_in_slices(
        TextEncoder(tokenizer_path), text_or_empty(text_col), "binary", _SLICE_BYTES
    )
    return F.concat(ids, F.lit(_serialize_ids([eos_id])))


def cut_into_pieces(
    docs: DataFrame, ids: Column, max_length: int, key: str = "doc_id"
) -> DataFrame:
    """Split each row's ids into pieces of ``max_length`` tokens; only the last may be shorter.

    Returns the key, ``piece`` (zero-based index), ``start`` (token offset), ``length`` and ``ids``.
    Rows without ids produce no output. Null keys and duplicate rows are processed like any others.
    """
    piece_bytes = max_length * ID_TYPE.itemsize

    def split_ids(all_ids: Column) -> Column:
        starts = F.sequence(
            F.lit(1), F.nullifzero(F.octet_length(all_ids)), F.lit(piece_bytes)
        )
        return F.transform(
            starts, lambda start: F.substring(all_ids, start, F.lit(piece_bytes))
        )

    encoded = docs.select(F.col(key).alias("key"), ids.alias("whole"))
    return encoded.select(
        "key", F.posexplode(let(F.col("whole"), split_ids)).alias("piece", "ids")
    ).select(
        F.col("key").alias(key),
        "piece",
        (F.col("piece").cast("long") * max_length).alias("start"),
        token_count("ids").alias("length"),
        "ids",
    )


def _serialize_ids(ids: Sequence[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)
