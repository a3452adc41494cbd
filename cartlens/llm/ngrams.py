"""Tokenized text blocks, n-gram extraction, and the backoff automaton used for scoring."""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise
from typing import NamedTuple, Self

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh64_intdigest

from cartlens.llm.batches import (
    lengths_to_offsets,
    run_starts,
    sort_hashes,
    split_words,
)

END = 0
ROOT = 0

_LANE_TOKENS = 64
# Number of tokens hashed at a time, chosen so that the working set fits in the CPU cache.
_HASHED_TOKENS = 1 << 15
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class KeyRange(NamedTuple):
    """An inclusive range of keys from ``low`` to ``high``, compared as signed integers."""

    low: int = -(1 << 63)
    high: int = (1 << 63) - 1

    @classmethod
    def split(cls, n_ranges: int) -> list[Self]:
        """Partition the full key space into ``n_ranges`` equal ranges."""
        boundaries = [(i << 64) // n_ranges - (1 << 63) for i in range(n_ranges + 1)]
        return [cls(start, stop - 1) for start, stop in pairwise(boundaries)]

    def holds(self, keys: np.ndarray) -> np.ndarray:
        signed = keys.view(np.int64)
        return (signed >= self.low) & (signed <= self.high)


class Occurrences(NamedTuple):
    """N-gram occurrences in a block, sorted by ``keys``: 64-bit hashes that are stable across blocks.

    ``places`` holds the start position of each occurrence in the token stream, and ``firsts`` holds the
    index of the first occurrence of each key.
    """

    keys: np.ndarray
    places: np.ndarray
    firsts: np.ndarray


class Ngrams(NamedTuple):
    """Distinct n-grams of one length, with their last tokens as ``labels``.

    An n-gram's history omits its last token, and its suffix omits its first. ``histories`` and
    ``suffixes`` are indices into the (n-1)-grams.
    """

    labels: np.ndarray
    histories: np.ndarray
    suffixes: np.ndarray


class TokenBlock(NamedTuple):
    """Texts dictionary-encoded as one stream of indices into ``words``, the distinct token hashes.

    ``END`` follows each text and precedes the first, so it also serves as the start token.
    """

    words: np.ndarray
    tokens: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Self:
        """Tokenize texts by lowercasing A-Z and splitting on ASCII whitespace."""
        words, word_counts = split_words(pc.ascii_lower(texts))
        encoded = words.cast(pa.binary()).dictionary_encode()
        hashes = np.fromiter(
            map(xxh64_intdigest, [b"", *encoded.dictionary.to_numpy(False)]), np.uint64
        )
        return cls(
            hashes,
            np.insert(
                encoded.indices.to_numpy() + 1, lengths_to_offsets(word_counts), END
            ),
        )

    def occurrences(self, length: int, within: KeyRange = KeyRange()) -> Occurrences:
        """Return n-gram occurrences of one length (at least 2), sorted by key. N-grams never span texts."""
        chunks = []
        for start in range(0, len(self.tokens), _HASHED_TOKENS):
            tokens = self.tokens[start : start + _HASHED_TOKENS + length - 1]
            keys = hashes = self.words.take(tokens)
            for offset in range(1, length):
                keys = _extend_keys(keys[:-1], hashes[offset:])
            keep_mask = within.holds(keys)
            for offset in range(1, length - 1):
                keep_mask &= tokens[offset:][: len(keys)] != END
            positions = np.flatnonzero(keep_mask)
            chunks.append((keys.take(positions), positions + start))
        keys, positions = map(np.concatenate, zip(*chunks))
        keys, sort_order = sort_hashes(keys)
        return Occurrences(keys, positions[sort_order], run_starts(keys))

    def keys(self, length: int, within: KeyRange) -> tuple[np.ndarray, np.ndarray]:
        """Return distinct keys of one length and their first positions in the stream (in ``words`` for unigrams)."""
        if length == 1:
            positions = np.flatnonzero(within.holds(self.words))
            return self.words.take(positions), positions
        keys, positions, first_indices = self.occurrences(length, within)
        return keys.take(first_indices), positions.take(first_indices)

    def counts(
        self, length: int, within: KeyRange
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return the distinct keys, their history keys, their counts and their total continuation counts."""
        if length == 1:
            keys, positions = self.keys(length, within)
            counts = np.bincount(self.tokens[1:], minlength=len(self.words)).take(
                positions
            )
            return keys, np.zeros_like(keys), counts, counts
        keys, positions, first_indices = self.occurrences(length, within)
        starts = positions.take(first_indices)
        counts = np.diff(first_indices, append=len(keys))
        *history, last = (self.tokens[offset:].take(starts) for offset in range(length))
        return (
            keys.take(first_indices),
            reduce(_extend_keys, map(self.words.take, history)),
            counts,
            counts * (last != END),
        )

    def ngrams(
        self, order: int, get_stats: Callable[[int, np.ndarray], np.ndarray]
    ) -> Iterator[tuple[Ngrams, np.ndarray]]:
        """Yield all unigrams, then the known n-grams of each higher order, with their statistics.

        ``get_stats`` takes a length and the positions returned by ``keys``. The first row of its result is
        0 for unknown n-grams. The history and suffix of every known n-gram must also be known.
        """
        root = np.zeros(len(self.words), np.int32)
        labels = np.arange(len(self.words))
        yield Ngrams(labels, root, root), get_stats(1, labels)
        id_by_position = self.tokens
        for length in range(2, order + 1):
            _, positions, first_indices = self.occurrences(length)
            stats = get_stats(length, positions.take(first_indices))
            known = np.flatnonzero(stats[0])
            starts = positions.take(first_indices.take(known))
            labels = self.tokens[length - 1 :].take(starts)
            yield Ngrams(
                labels, id_by_position.take(starts), id_by_position[1:].take(starts)
            ), stats.take(known, axis=1)
            if length < order:
                ngram_ids = np.full(len(first_indices), -1, np.int32)
                ngram_ids[known] = np.arange(len(known))
                id_by_position = np.empty_like(self.tokens)
                id_by_position[positions] = np.repeat(
                    ngram_ids, np.diff(first_indices, append=len(positions))
                )

    def sum_by_text(self, values: np.ndarray) -> np.ndarray:
        """Sum per-token values for each text, including its end token."""
        return np.add.reduceat(values, np.flatnonzero(self.tokens == END)[:-1] + 1)


@dataclass(frozen=True)
class Smoothing:
    """Interpolated absolute discounting, with add-0.5 smoothing for unigram counts."""

    train_tokens: int
    vocabulary: int
    discount: float

    def unigram(self, counts: np.ndarray) -> np.ndarray:
        return (counts + 0.5) / (self.train_tokens + 0.5 * (self.vocabulary + 1))


@dataclass(frozen=True)
class BackoffAutomaton:
    """A weighted automaton whose states are histories and whose weights are log10 probabilities.

    Each state has an arc for every continuation known to the model. For any other token, a failure
    arc applies the backoff weight and transitions to the state of the next shorter history.
    ``ROOT``, the empty history, has an arc for every token. Root arcs are stored first, indexed by token
    ID; all other arcs are looked up by state and token in ``arcs``.
    """

    order: int
    arcs: pd.Index
    arc_targets: np.ndarray
    arc_weights: np.ndarray
    failure_targets: np.ndarray
    failure_weights: np.ndarray

    @classmethod
    def compile(
        cls, levels: Iterable[tuple[Ngrams, np.ndarray]], smoothing: Smoothing
    ) -> Self:
        """Build the part of a model's automaton that one block can reach.

        Each level pairs the n-grams of one length with three model statistics: the count, the number of
        distinct continuations, and their total count. All three are 0 for out-of-vocabulary tokens.
        """
        arcs = []
        failure_arcs = [([ROOT], [1.0])]
        n_states = 1
        lower_order = None
        for (labels, histories, suffixes), (
            counts,
            n_continuations,
            continuation_totals,
        ) in levels:
            if lower_order is None:
                sources, targets = np.full((2, len(counts)), ROOT)
                probs = smoothing.unigram(counts)
            else:
                lower_counts, lower_backoffs, lower_probs, lower_targets = lower_order
                sources = lower_targets[histories]
                targets = lower_targets[suffixes]
                probs = (counts - smoothing.discount) / lower_counts[histories]
                probs += lower_backoffs[histories] * lower_probs[suffixes]
            backoffs = 1 - (
                continuation_totals - smoothing.discount * n_continuations
            ) / np.maximum(counts, 1)
            # An n-gram without continuations needs no state: its arc shares the target of its suffix's arc.
            state_ngrams = np.flatnonzero(n_continuations)
            failure_arcs.append((targets[state_ngrams], backoffs[state_ngrams]))
            targets[state_ngrams] = n_states + np.arange(len(state_ngrams))
            n_states += len(state_ngrams)
            arcs.append((_arc_key(sources, labels), targets, probs))
            lower_order = counts, backoffs, probs, targets
        keys, arc_targets, arc_probs = map(np.concatenate, zip(*arcs))
        failure_targets, backoffs = map(np.concatenate, zip(*failure_arcs))
        non_root_arcs = pd.Index(keys[len(arcs[0][0]) :])
        return cls(
            len(arcs),
            non_root_arcs,
            arc_targets,
            np.log10(arc_probs),
            failure_targets,
            np.log10(backoffs),
        )

    def traverse(self, tokens: np.ndarray) -> np.ndarray:
        """Process a token stream from left to right and return the log10 probability of each token.

        The stream is split into lanes that advance in lockstep. A state depends on at most ``order - 1``
        tokens, so overlapping the lanes by that many gives each the exact state at its first token.
        """
        overlap = self.order - 1
        padded = np.pad(
            tokens, (overlap, -len(tokens) % _LANE_TOKENS), constant_values=END
        )
        lanes = np.lib.stride_tricks.sliding_window_view(
            padded, overlap + _LANE_TOKENS
        )[::_LANE_TOKENS]
        states = np.full(len(lanes), ROOT)
        weights = [self._advance(states, labels) for labels in lanes.T.copy()]
        return np.array(weights[overlap:]).T.ravel()[: len(tokens)]

    def _advance(self, states: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """Advance each lane's state in place by one token and return the weights of the arcs taken."""
        weights = np.zeros(len(states))
        arc_ids = labels.astype(np.int64)
        n_root_arcs = len(self.arc_targets) - len(self.arcs)
        pending_lanes = np.flatnonzero(states != ROOT)
        current_states = states.take(pending_lanes)
        while len(pending_lanes):
            arcs = self.arcs.get_indexer(
                _arc_key(current_states, labels.take(pending_lanes))
            )
            hits = np.flatnonzero(arcs >= 0)
            misses = np.flatnonzero(arcs < 0)
            arc_ids[pending_lanes.take(hits)] = arcs.take(hits) + n_root_arcs
            pending_lanes = pending_lanes.take(misses)
            current_states = current_states.take(misses)
            weights[pending_lanes] += self.failure_weights.take(current_states)
            current_states = self.failure_targets.take(current_states)
            non_root = np.flatnonzero(current_states != ROOT)
            pending_lanes = pending_lanes.take(non_root)
            current_states = current_states.take(non_root)
        states[:] = self.arc_targets.take(arc_ids)
        return weights + self.arc_weights.take(arc_ids)


def _extend_keys(keys: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Combine n-gram keys with the next tokens' hashes to produce (n+1)-gram keys."""
    return (keys >> 29 ^ keys) * _HASH_MULTIPLIER + hashes


def _arc_key(states: np.ndarray, labels: np.ndarray) -> np.ndarray:
    return states << 32 | labels
