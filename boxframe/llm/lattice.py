"""Segmentation lattices over a vocabulary of word pieces, with forward-backward inference."""

import itertools
from collections.abc import Iterator, Sequence
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa

from boxframe.llm.words import positions_within_groups, get_utf8_buffers

# Longer words are split into chunks, which bounds the steps per pass and prevents floating-point underflow.
CHUNK_BYTES = 32


class PieceTrie:
    """A vocabulary trie with vectorized lookups. Every single byte is always included as a piece."""

    def __init__(self, pieces: Sequence[bytes]):
        self.pieces = list(
            dict.fromkeys(
                [*filter(None, pieces), *(bytes([byte]) for byte in range(256))]
            )
        )
        prefixes = list(
            dict.fromkeys(
                piece[: end + 1] for piece in self.pieces for end in range(len(piece))
            )
        )
        node_ids = {
            prefix: node_id for node_id, prefix in enumerate([b"", *prefixes], -1)
        }
        piece_ids = {piece: piece_id for piece_id, piece in enumerate(self.pieces)}
        self._edges = pd.Index(
            [node_ids[prefix[:-1]] * 256 + prefix[-1] for prefix in prefixes]
        )
        self._piece_at = np.array([piece_ids.get(prefix, -1) for prefix in prefixes])

    def matches(
        self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """For each length from 1 up, yield the ``starts`` and ids of the pieces that match within ``ends``."""
        nodes = np.full(len(starts), -1)
        for length in itertools.count(1):
            nodes = self._edges.get_indexer(nodes * 256 + data[starts + (length - 1)])
            piece_ids = self._piece_at[nodes]
            matched = np.flatnonzero((nodes >= 0) & (piece_ids >= 0))
            yield starts[matched], piece_ids[matched]
            active = np.flatnonzero((nodes >= 0) & (starts + length < ends))
            if not len(active):
                return
            starts = starts[active]
            ends = ends[active]
            nodes = nodes[active]


class Lattice:
    """The segmentation lattice for a batch of words, each prefixed with a space.

    States are the byte boundaries of each chunk, and arcs are pieces that connect two states. A step groups the arcs
    with the same length and start offset within their chunks, so no two arcs in a step share a state.
    """

    def __init__(self, words: pa.Array, trie: PieceTrie):
        data, offsets = get_utf8_buffers(words)
        data = np.insert(data, offsets[:-1], ord(" "))
        lengths = np.diff(offsets) + 1
        positions = (positions_within_groups(lengths) % CHUNK_BYTES).astype(np.uint8)
        chunk_ids = np.cumsum(positions == 0) - 1
        chunk_bounds = np.append(np.flatnonzero(positions == 0), len(data))

        self._n_words = len(words)
        self._word_of_stretch = np.repeat(
            np.arange(len(words)), -(-lengths // CHUNK_BYTES)
        )
        self._firsts = chunk_bounds[:-1] + np.arange(len(chunk_bounds) - 1)
        self._lasts = self._firsts + np.diff(chunk_bounds)
        self._n_states = len(data) + len(self._firsts)

        steps = []
        order = np.argsort(positions, kind="stable")
        for length, (starts, piece_ids) in enumerate(
            trie.matches(data, order, chunk_bounds[chunk_ids[order] + 1]), 1
        ):
            source_states = starts + chunk_ids[starts]
            arc_bounds = np.searchsorted(
                positions[starts], np.arange(CHUNK_BYTES + 1, dtype=np.uint8)
            )
            for position, arcs in enumerate(
                itertools.starmap(slice, itertools.pairwise(arc_bounds))
            ):
                if arcs.stop > arcs.start:
                    steps.append(
                        (position, length, source_states[arcs], piece_ids[arcs])
                    )
        self._steps = [step[1:] for step in sorted(steps, key=itemgetter(0))]

    def log_likelihoods(self, probabilities: np.ndarray) -> np.ndarray:
        """Return each word's log-likelihood, marginalized over all segmentations with the forward algorithm."""
        chunk_likelihoods = self._forward(probabilities)[self._lasts]
        return np.bincount(
            self._word_of_stretch, np.log(chunk_likelihoods), self._n_words
        )

    def expected_counts(
        self, probabilities: np.ndarray, frequencies: np.ndarray
    ) -> np.ndarray:
        """Return the expected count of each piece, weighting words by ``frequencies``."""
        forward = self._forward(probabilities)
        backward = np.zeros(self._n_states)
        backward[self._lasts] = (
            frequencies[self._word_of_stretch] / forward[self._lasts]
        )
        counts = np.zeros(len(probabilities))
        for length, source_states, piece_ids in reversed(self._steps):
            arc_backward = probabilities[piece_ids] * backward[length:][source_states]
            backward[source_states] += arc_backward
            np.add.at(counts, piece_ids, forward[source_states] * arc_backward)
        return counts

    def _forward(self, probabilities: np.ndarray) -> np.ndarray:
        forward = np.zeros(self._n_states)
        forward[self._firsts] = 1
        for length, source_states, piece_ids in self._steps:
            forward[length:][source_states] += (
                forward[source_states] * probabilities[piece_ids]
            )
        return forward
