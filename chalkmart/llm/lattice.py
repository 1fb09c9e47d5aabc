"""Subword segmentation lattices and the forward-backward algorithm in log space."""

from collections.abc import Iterator
from functools import cached_property, lru_cache
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece

from chalkmart.llm.buffers import to_byte_buffer, positions_in_runs
from chalkmart.llm.tokenizer_files import SPACE_SIGN


class PieceVocabulary:
    """The pieces of a SentencePiece model as bytes, with probabilities derived from their scores.

    Unigram scores are log probabilities. BPE scores are negative ranks, which are converted to
    probabilities using Zipf's law. Every byte is included as a fallback piece, so any word can be
    segmented. Pieces containing A-Z are excluded because input text is lowercased.
    """

    def __init__(self, model_file: str):
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        special_token_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        ids = [
            i
            for i in range(len(model))
            if not any(check(i) for check in special_token_checks)
        ]
        pieces = [model.id_to_piece(i).replace(SPACE_SIGN, " ").encode() for i in ids]
        scores = np.array([model.get_score(i) for i in ids])
        scores_are_ranks = (scores == scores.round()).all()
        weights = (
            1 / (1 + np.minimum(-scores, len(ids)))
            if scores_are_ranks
            else np.exp(scores)
        )
        piece_weights = {bytes([byte]): weights.min() for byte in range(256)}
        piece_weights |= {
            piece: weight
            for piece, weight in zip(pieces, weights)
            if piece == piece.lower()
        }
        self.pieces = list(piece_weights)
        self.probabilities = np.array(list(piece_weights.values())) / sum(
            piece_weights.values()
        )

    def __getstate__(self) -> dict:
        return {"pieces": self.pieces, "probabilities": self.probabilities}

    @cached_property
    def trie(self) -> tuple[np.ndarray, np.ndarray]:
        """Each trie node's children by byte (0 if absent) and its piece id (-1 if non-terminal)."""
        prefixes = {
            piece[:end] for piece in self.pieces for end in range(len(piece) + 1)
        }
        nodes = {prefix: node for node, prefix in enumerate(sorted(prefixes))}
        children = np.zeros((len(nodes), 256), np.min_scalar_type(len(nodes)))
        for prefix in prefixes - {b""}:
            children[nodes[prefix[:-1]], prefix[-1]] = nodes[prefix]
        piece_ids = np.full(len(nodes), -1, np.int32)
        piece_ids[[nodes[piece] for piece in self.pieces]] = np.arange(len(self.pieces))
        return children, piece_ids


class Edges(NamedTuple):
    """Lattice edges as parallel arrays of start nodes, end nodes and piece ids."""

    starts: np.ndarray
    ends: np.ndarray
    pieces: np.ndarray


class Lattices:
    """Segmentation lattices for a batch of words, each prefixed with a space.

    Nodes are byte boundaries, and an edge is a piece matching the bytes between two nodes. The
    forward and backward passes advance one position at a time, vectorized across all words. Edges
    are built for one window of positions at a time, so even multi-megabyte words fit in memory.
    """

    def __init__(
        self, words: pa.Array, vocabulary: PieceVocabulary, window_size: int = 2**16
    ):
        content, offsets = to_byte_buffer(words)
        nodes_per_word = np.diff(offsets) + 2
        max_nodes = nodes_per_word.max(initial=0)
        # Use the smallest dtype, since narrow integers are radix-sorted in linear time.
        self._place = positions_in_runs(nodes_per_word).astype(
            np.min_scalar_type(max_nodes)
        )
        self._last = np.cumsum(nodes_per_word) - 1
        is_last = np.zeros(len(self._place), bool)
        is_last[self._last] = True
        next_byte = np.full(len(self._place), ord(" "), np.uint8)
        next_byte[(self._place > 0) & ~is_last] = content
        positions = self._place

        @lru_cache(maxsize=1)
        def build_edges(window_start: int) -> Edges:
            starts = np.flatnonzero(
                (positions >= window_start)
                & (positions < window_start + window_size)
                & ~is_last
            )
            matches = _match_pieces(starts, next_byte, is_last, *vocabulary.trie)
            return Edges(*map(np.concatenate, zip(*matches)))

        self._bands = range(0, max_nodes - 1, window_size)
        self._edges_from = build_edges

    def log_likelihoods(self, log_weights: np.ndarray) -> np.ndarray:
        """Return each word's log-likelihood, marginalized over all of its segmentations."""
        return self._forward(log_weights)[self._last]

    def expected_counts(
        self, log_weights: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Return each piece's expected count under the posterior over segmentations."""
        forward = self._forward(log_weights)
        backward = self._backward(log_weights)
        counts = np.zeros(len(log_weights))
        for starts, ends, pieces in map(self._edges_from, self._bands):
            word_ids = np.searchsorted(self._last, starts)
            edge_scores = forward[starts] + log_weights[pieces] + backward[ends]
            edge_counts = word_counts[word_ids] * np.exp(
                edge_scores - forward[self._last][word_ids]
            )
            counts += np.bincount(pieces, edge_counts, len(log_weights))
        return counts

    def _forward(self, log_weights: np.ndarray) -> np.ndarray:
        """Return the log of the total path weight from the start of the word to each node."""
        scores = np.where(self._place == 0, 0.0, -np.inf)
        for starts, ends, pieces in map(self._edges_from, self._bands):
            order = np.argsort(self._place[starts], kind="stable")
            self._extend(scores, starts[order], ends[order], log_weights[pieces[order]])
        return scores

    def _backward(self, log_weights: np.ndarray) -> np.ndarray:
        """Return the log of the total path weight from each node to the end of the word."""
        scores = np.full(len(self._place), -np.inf)
        scores[self._last] = 0.0
        for starts, ends, pieces in map(self._edges_from, reversed(self._bands)):
            order = np.argsort(self._place[ends], kind="stable")[::-1]
            self._extend(scores, ends[order], starts[order], log_weights[pieces[order]])
        return scores

    def _extend(
        self,
        scores: np.ndarray,
        sources: np.ndarray,
        targets: np.ndarray,
        weights: np.ndarray,
    ) -> None:
        """Propagate `scores` in place along edges sorted by source position.

        Edges from the same position have distinct targets, so they share one vectorized update.
        """
        boundaries = np.flatnonzero(np.diff(self._place[sources])) + 1
        for start, stop in pairwise([0, *boundaries.tolist(), len(sources)]):
            step_targets = targets[start:stop]
            incoming_scores = scores[sources[start:stop]] + weights[start:stop]
            scores[step_targets] = np.logaddexp(scores[step_targets], incoming_scores)


def _match_pieces(
    starts: np.ndarray,
    next_byte: np.ndarray,
    is_last: np.ndarray,
    children: np.ndarray,
    piece_ids: np.ndarray,
) -> Iterator[Edges]:
    """Traverse the trie from all start nodes at once, yielding edges in order of piece length."""
    ends = starts
    states = np.zeros(len(starts), children.dtype)
    while len(starts):
        states = children[states, next_byte[ends]]
        ends = ends + 1
        is_piece = piece_ids[states] >= 0
        yield Edges(starts[is_piece], ends[is_piece], piece_ids[states[is_piece]])
        is_active = (states > 0) & ~is_last[ends]
        starts = starts[is_active]
        ends = ends[is_active]
        states = states[is_active]
