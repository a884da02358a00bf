"""Segmentation lattices over a fixed subword vocabulary, with forward-backward inference."""

import base64
from collections.abc import Sequence
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa

from tripmart.llm.texts import (
    TextBatch,
    binary_array,
    change_mask,
    sizes_to_offsets,
    concat_ranges,
)

_MAX_CHUNK_BYTES = 4096


class Vocabulary:
    """A trie of distinct subword pieces. Includes all single bytes, so any word is segmentable."""

    def __init__(self, pieces: Sequence[bytes]):
        single_bytes = (bytes([byte]) for byte in range(256))
        pieces = dict.fromkeys([*single_bytes, *filter(None, pieces)])
        # The index of each (node, byte) transition is also the id of its child node.
        transitions, terminal_nodes = {}, []
        for piece in pieces:
            node = -1
            for byte in piece:
                node = transitions.setdefault(node * 256 + byte, len(transitions))
            terminal_nodes.append(node)
        self.size = len(pieces)
        self._steps = pd.Index(np.fromiter(transitions, np.int64))
        self._piece_at = np.full(len(transitions), -1, np.int32)
        self._piece_at[terminal_nodes] = np.arange(self.size)

    @classmethod
    def from_rank_file(cls, path: str | Path) -> "Vocabulary":
        """Load a tiktoken rank file, which has one base64-encoded piece and its rank per line."""
        return cls(
            [base64.b64decode(piece) for piece in Path(path).read_bytes().split()[::2]]
        )

    def occurrences(self, data: np.ndarray, limits: np.ndarray) -> list[np.ndarray]:
        """Return the starts, ends and ids of all pieces in `data` with `end <= limits[start]`."""
        starts = np.flatnonzero(np.arange(len(data)) < limits)
        nodes = np.full(len(starts), -1)
        length = 0
        matches = []
        while len(starts):
            nodes = self._steps.get_indexer(nodes * 256 + data[starts + length])
            starts = starts[nodes >= 0]
            nodes = nodes[nodes >= 0]
            length = length + 1
            piece_ids = self._piece_at[nodes]
            ends = starts + length
            is_match = piece_ids >= 0
            can_extend = ends < limits[starts]
            matches.append((starts[is_match], ends[is_match], piece_ids[is_match]))
            starts = starts[can_extend]
            nodes = nodes[can_extend]
        return [np.concatenate(column) for column in zip(*matches)]


class Lattice:
    """A segmentation lattice for non-empty words: nodes are byte boundaries, edges are pieces."""

    def __init__(self, words: pa.Array, vocabulary: Vocabulary):
        texts = TextBatch(words)
        node_counts = np.diff(texts.offsets)
        self._firsts = texts.offsets[:-1]
        self._lasts = texts.offsets[1:] - 1
        self._depths = concat_ranges(np.zeros_like(node_counts), node_counts)
        self._owners = np.repeat(np.arange(len(words)), node_counts)
        edges = vocabulary.occurrences(texts.data, self._lasts[self._owners])
        self._starts, self._ends, self.pieces = edges

    @property
    def words(self) -> np.ndarray:
        """The word index of each edge."""
        return self._owners[self._starts]

    def log_likelihoods(self, weights: np.ndarray) -> np.ndarray:
        """Return each word's marginal log-likelihood for each column of edge log weights."""
        return _forward_pass(self._starts, self._ends, self._depths, weights)[
            self._lasts
        ]

    def posteriors(self, weights: np.ndarray) -> np.ndarray:
        """Compute each edge's posterior probability within its word using forward-backward."""
        reverse_depths = self._depths[self._lasts][self._owners] - self._depths
        forward = _forward_pass(self._starts, self._ends, self._depths, weights)
        backward = _forward_pass(self._ends, self._starts, reverse_depths, weights)
        log_joint = forward[self._starts] + weights + backward[self._ends]
        return np.exp(log_joint - backward[self._firsts][self.words])


def split_long_words(words: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Split words over 4 KB to bound lattice size. Return each chunk's word index and bytes."""
    texts = TextBatch(words)
    sizes = np.diff(texts.offsets) - 1
    counts = -(-sizes // _MAX_CHUNK_BYTES)
    word_ids = np.repeat(np.arange(len(words)), counts)
    remaining = (
        sizes[word_ids]
        - concat_ranges(np.zeros_like(counts), counts) * _MAX_CHUNK_BYTES
    )
    data = np.delete(texts.data, texts.offsets[1:] - 1)
    return word_ids, binary_array(
        data, sizes_to_offsets(np.minimum(remaining, _MAX_CHUNK_BYTES))
    )


def _forward_pass(
    sources: np.ndarray, targets: np.ndarray, depths: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Run the forward algorithm in log space, vectorised across all words at each depth."""
    order = np.argsort(depths[targets] * len(depths) + targets)
    sources = sources[order]
    targets = targets[order]
    weights = weights.take(order, axis=0)
    log_alpha = np.zeros((len(depths), *weights.shape[1:]))
    bounds = np.append(np.flatnonzero(change_mask(targets)), len(targets))
    levels = np.append(
        np.flatnonzero(change_mask(depths[targets[bounds[:-1]]])), len(bounds) - 1
    )
    for start, end in zip(levels.tolist(), levels[1:].tolist()):
        edges = slice(bounds[start], bounds[end])
        group_starts = bounds[start:end]
        scores = log_alpha.take(sources[edges], axis=0) + weights[edges]
        log_alpha[targets[group_starts]] = np.logaddexp.reduceat(
            scores, group_starts - edges.start
        )
    return log_alpha
