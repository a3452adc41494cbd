"""SentencePiece BPE encoding and decoding using vectorised merge rounds.

Pieces never cross word boundaries, so the distinct words of a batch are encoded together, with their
symbols in one flat array. Each round finds every word's best-ranked pair with a segmented minimum,
merges the leftmost occurrence in all words at once, and compacts the array, until no mergeable pair
remains. The ids match those of the ``sentencepiece`` library, which is only used to load the model.

Token ids are serialised as binary values of little-endian unsigned 32-bit integers.
"""

import heapq
import re
import sys
from dataclasses import dataclass
from functools import cached_property
from typing import Self

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from cartlens.llm.batches import (
    ID_TYPE,
    to_binary_array,
    concat_binary_runs,
    flatten_bytes,
    apply_in_slices,
    lengths_to_offsets,
    concat_ranges,
)
from cartlens.llm.columns import text_or_empty, with_struct_fields

_SPACE_MARK = "▁"
_NO_MERGE, _GONE = -1, -1
_NO_RANK = 1 << 30
# One round per merge is quadratic in word length, so longer words use an equivalent heap-based merge.
_MAX_VECTORIZED_LENGTH = 512
_SLICE_BYTES = 2 << 20
_INVALID_BYTE = re.compile("[\udc80-\udcff]")
# Encoding this text must match the library's output, which rejects normalising and non-BPE models.
_PROBE_TEXT = (
    "  Unbelievably ﬁne,\tＡ é 12345 straße  \n▁ aaaaaaaaa 漢字 \U0001f9ec thetheorem "
)


@dataclass(frozen=True, eq=False)
class PieceModel:
    """A BPE vocabulary and its merges. The rank and result arrays end with a no-merge sentinel."""

    begin_id: int
    end_id: int
    characters: dict[int, int]
    byte_ids: np.ndarray
    surfaces: pa.Array
    starts_with_space: np.ndarray
    merge_pairs: pd.Index
    merge_ranks: np.ndarray
    merge_results: np.ndarray

    @classmethod
    def load(cls, path: str) -> Self:
        """Load a BPE model with byte fallback and no normalisation; raise ``ValueError`` for any other."""
        processor = SentencePieceProcessor(model_file=path)
        pieces = [
            processor.id_to_piece(token_id)
            for token_id in range(processor.vocab_size())
        ]
        vocab, byte_ids, surfaces = {}, {}, []
        for token_id, piece in enumerate(pieces):
            if processor.is_byte(token_id):
                byte_ids[int(piece[1:-1], 16)] = token_id
                surfaces.append(bytes.fromhex(piece[3:-1]))
            elif processor.is_control(token_id) or processor.is_unknown(token_id):
                surfaces.append(processor.decode([token_id]).encode())
            else:
                vocab[piece.replace(_SPACE_MARK, " ")] = token_id
                surfaces.append(piece.replace(_SPACE_MARK, " ").encode())
        merges = {
            vocab[piece[:split]] << 32 | vocab[piece[split:]]: token_id
            for piece, token_id in vocab.items()
            for split in range(1, len(piece))
            if piece[:split] in vocab and piece[split:] in vocab
        }
        _, ranks = np.unique(
            [-processor.get_score(token_id) for token_id in merges.values()],
            return_inverse=True,
        )
        model = cls(
            processor.bos_id(),
            processor.eos_id(),
            {
                ord(piece): token_id
                for piece, token_id in vocab.items()
                if len(piece) == 1
            },
            np.array([byte_ids.get(byte, processor.unk_id()) for byte in range(256)]),
            pa.array(surfaces, pa.binary()),
            np.array([piece.startswith(_SPACE_MARK) for piece in pieces]),
            pd.Index(list(merges), np.int64),
            np.append(ranks, _NO_RANK),
            np.array([*merges.values(), _GONE]),
        )
        is_word_bounded = all(
            " " not in piece.lstrip(" ") and set(piece) <= vocab.keys()
            for piece in vocab
        )
        probe_ids = np.frombuffer(
            model.encode(pa.array([_PROBE_TEXT]))[0].as_py(), ID_TYPE
        ).tolist()
        if (
            len(byte_ids) < 256
            or not is_word_bounded
            or probe_ids[1:-1] != processor.encode(_PROBE_TEXT)
        ):
            raise ValueError(
                f"{path} is not a word-wise BPE model with byte fallback and no normalisation."
            )
        return model

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as token ids, wrapped in the BOS and EOS ids."""
        words, word_counts = _pretokenize(texts)
        dict_encoded = words.dictionary_encode()
        symbols, offsets = self._symbols(dict_encoded.dictionary)
        lengths = np.diff(offsets)
        is_short = lengths <= _MAX_VECTORIZED_LENGTH
        self._merge_in_rounds(symbols, offsets[:-1][is_short], lengths[is_short])
        for word_idx in np.flatnonzero(~is_short):
            self._merge_by_heap(symbols[offsets[word_idx] : offsets[word_idx + 1]])
        keep_mask = symbols != _GONE
        word_ids = to_binary_array(
            symbols[keep_mask].astype(ID_TYPE), lengths_to_offsets(keep_mask)[offsets]
        )
        bos, eos = (
            np.array(token_id, ID_TYPE).tobytes()
            for token_id in (self.begin_id, self.end_id)
        )
        body = concat_binary_runs(word_ids.take(dict_encoded.indices), word_counts)
        return pc.binary_join_element_wise(bos, body, eos, b"")

    def decode(self, encoded: pa.Array) -> pa.Array:
        """Decode each id sequence to text, replacing each invalid UTF-8 byte with U+FFFD."""
        data, offsets = flatten_bytes(encoded)
        ids = data.view(ID_TYPE)
        offsets = offsets // ID_TYPE.itemsize
        text_bytes, piece_starts = flatten_bytes(self.surfaces.take(ids))
        starts = piece_starts[offsets[:-1]]
        stops = piece_starts[offsets[1:]]
        # Strip the prefix space added during encoding from the first non-empty piece.
        non_empty = starts < stops
        first_pieces = np.searchsorted(piece_starts, starts[non_empty], "right") - 1
        prefix_lengths = np.zeros(len(starts), int)
        prefix_lengths[non_empty] = self.starts_with_space[ids[first_pieces]]
        # An empty piece inside a text is still a boundary: the bytes on each side are decoded separately.
        boundaries = piece_starts[:-1][piece_starts[1:] == piece_starts[:-1]]
        has_boundary = np.searchsorted(boundaries, stops) > np.searchsorted(
            boundaries, starts, "right"
        )
        texts = []
        for row, (start, stop) in enumerate(zip(starts + prefix_lengths, stops)):
            splits = (
                boundaries[(start < boundaries) & (boundaries < stop)] - start
                if has_boundary[row]
                else []
            )
            texts.append(
                "".join(
                    _decode_utf8(part.tobytes())
                    for part in np.split(text_bytes[start:stop], splits)
                )
            )
        return pa.array(texts, pa.string())

    @cached_property
    def _character_ids(self) -> np.ndarray:
        ids = np.full(sys.maxunicode + 1, _GONE, np.int32)
        ids[list(self.characters)] = list(self.characters.values())
        return ids

    def _symbols(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the initial symbol ids (one per character, or per byte if out of vocabulary) and word offsets."""
        data, offsets = flatten_bytes(words)
        is_lead_byte = data & 0xC0 != 0x80
        code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
        char_ids = self._character_ids[code_points][np.cumsum(is_lead_byte) - 1]
        is_unknown = char_ids == _GONE
        keep_mask = is_lead_byte | is_unknown
        return (
            np.where(is_unknown, self.byte_ids[data], char_ids)[keep_mask],
            lengths_to_offsets(keep_mask)[offsets],
        )

    def _merge_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self.merge_pairs.get_indexer(left << 32 | right)

    def _merge_in_rounds(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> None:
        """Apply merges in place to the words at ``starts``, setting each merged pair's right symbol to ``_GONE``."""
        # Track each active symbol's index in ``symbols`` and its merge with the next symbol in the word.
        indices = concat_ranges(starts, lengths)
        merges = self._merge_of(symbols[indices], symbols[np.roll(indices, -1)])
        merges[np.cumsum(lengths) - 1] = _NO_MERGE
        shifted_ranks = self.merge_ranks << 32
        positions = np.arange(len(indices))
        while len(lengths):
            offsets = lengths_to_offsets(lengths)
            best = np.minimum.reduceat(
                shifted_ranks[merges] + positions[: len(merges)], offsets[:-1]
            )
            has_merge = best >> 32 < _NO_RANK
            pos = best[has_merge] & 0xFFFFFFFF
            symbols[indices[pos]] = self.merge_results[merges[pos]]
            symbols[indices[pos + 1]] = _GONE
            merges[pos] = _NO_MERGE
            with_prev = pos[pos > offsets[:-1][has_merge]]
            with_next = pos[pos + 2 < offsets[1:][has_merge]]
            merges[with_prev - 1] = self._merge_of(
                symbols[indices[with_prev - 1]], symbols[indices[with_prev]]
            )
            merges[with_next] = self._merge_of(
                symbols[indices[with_next]], symbols[indices[with_next + 2]]
            )
            is_active = np.repeat(has_merge, lengths)
            is_active[pos + 1] = False
            indices = indices[is_active]
            merges = merges[is_active]
            lengths = lengths[has_merge] - 1

    def _merge_by_heap(self, word: np.ndarray) -> None:
        """Apply merges to one word in place, in the same order as ``_merge_in_rounds``."""
        symbols = [*word.tolist(), _GONE]
        prev_pos = list(range(-1, len(word)))
        next_pos = list(range(1, len(word) + 2))
        heap = []

        def push_candidate(left: int) -> None:
            pair = symbols[left] << 32 | symbols[next_pos[left]]
            if pair in self._merge_table:
                heapq.heappush(heap, (self._merge_table[pair][0], left, pair))

        for pos in range(len(word)):
            push_candidate(pos)
        while heap:
            _, left, pair = heapq.heappop(heap)
            right = next_pos[left]
            if pair == symbols[left] << 32 | symbols[right]:
                symbols[left], symbols[right] = self._merge_table[pair][1], _GONE
                next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
                push_candidate(left)
                if prev_pos[left] >= 0:
                    push_candidate(prev_pos[left])
        word[:] = symbols[:-1]

    @cached_property
    def _merge_table(self) -> dict[int, tuple[int, int]]:
        ranks_and_results = zip(self.merge_ranks.tolist(), self.merge_results.tolist())
        return dict(zip(self.merge_pairs.tolist(), ranks_and_results))


def encode(text: str, model: PieceModel) -> Column:
    """Encode a text column as token ids with BOS and EOS. Null or empty text yields only those two ids."""
    return apply_in_slices(model.encode, text_or_empty(text), "binary", _SLICE_BYTES)


def decode(ids: str, model: PieceModel) -> Column:
    """Decode a column of token ids. Null yields an empty string; an out-of-range id raises an error."""
    return apply_in_slices(
        model.decode, F.coalesce(ids, F.lit(b"")), "string", _SLICE_BYTES
    )


def with_round_trip(
    docs: DataFrame, model: PieceModel, text: str = "text"
) -> DataFrame:
    """Add each text's token ``ids`` and the text ``decoded`` from them, using a single Python UDF.

    All rows are preserved, and existing ``ids`` and ``decoded`` columns are overwritten.
    """

    def round_trip(texts: pa.Array) -> pa.Array:
        ids = model.encode(texts)
        return pa.StructArray.from_arrays([ids, model.decode(ids)], ["ids", "decoded"])

    fields = apply_in_slices(
        round_trip, text_or_empty(text), "ids binary, decoded string", _SLICE_BYTES
    )
    return with_struct_fields(docs, fields)


def _pretokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Prefix each non-empty text with a space and split it into words before every run of spaces."""
    data, offsets = flatten_bytes(pc.replace_substring(texts, _SPACE_MARK, " "))
    non_empty = np.diff(offsets) > 0
    data = np.insert(data, offsets[:-1][non_empty], ord(" "))
    offsets = offsets + lengths_to_offsets(non_empty)
    is_word_start = data == ord(" ")
    is_word_start[1:] &= data[:-1] != ord(" ")
    is_word_start[offsets[:-1][non_empty]] = True
    starts = np.flatnonzero(is_word_start)
    return to_binary_array(data, np.append(starts, len(data))), np.diff(
        np.searchsorted(starts, offsets)
    )


def _decode_utf8(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        return _INVALID_BYTE.sub("�", data.decode(errors="surrogateescape"))
