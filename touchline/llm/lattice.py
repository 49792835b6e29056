"""Unigram subword model and the lattice of all possible segmentations of a word (Kudo, 2018)."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from typing import Self

import numpy as np
import pyarrow as pa

from touchline.llm.batches import to_byte_buffer
from touchline.llm.piece_model import SPACE_MARK, PieceModel

# Words never contain whitespace, so a newline is safe to use as the end-of-text marker.
END = b"\n"

_CELLS_PER_BATCH = 1 << 16


@dataclass(frozen=True)
class UnigramModel:
    """Byte ``pieces`` and their ``log_probabilities`` (natural log). Words are segmented with a leading space."""

    pieces: tuple[bytes, ...]
    log_probabilities: np.ndarray

    @classmethod
    def from_vocabulary(cls, model_path: str) -> Self:
        """Load the pieces and scores of a SentencePiece model, keeping those that can occur in lowercase words.

        Rank-only scores, such as those of a BPE model, are converted using Zipf's law. Every single byte is
        also a piece, defaulting to the lowest score, so that any word can be segmented.
        """
        model = PieceModel.read(model_path)
        regular_ids = [
            i
            for i, piece in enumerate(model.pieces)
            if piece and not model.processor.is_byte(i)
        ]
        scores = np.array(
            [model.processor.get_score(piece_id) for piece_id in regular_ids]
        )
        if not model.is_unigram:
            scores = -np.log1p(np.argsort(np.argsort(-scores, kind="stable")))
        weights = {bytes([byte]): scores.min() for byte in range(256)}
        for piece_id, score in zip(regular_ids, scores):
            piece = model.pieces[piece_id].replace(SPACE_MARK.encode(), b" ")
            if piece == piece.lower() and b" " not in piece[1:]:
                weights[piece] = score
        scores = np.array(list(weights.values()))
        return cls(tuple(weights), scores - np.logaddexp.reduce(scores))

    def log_likelihoods(self, words: pa.Array) -> np.ndarray:
        """Return the natural log of each word's probability, summed over all its segmentations."""
        likelihoods = np.empty(len(words))
        for word_indices, edges in self._lattices(words):
            likelihoods[word_indices] = self._forward(edges)[len(edges)]
        return likelihoods

    def expected_counts(self, words: pa.Array, word_counts: np.ndarray) -> np.ndarray:
        """Return the expected count of each piece, weighting the words by ``word_counts``."""
        counts = np.zeros(len(self._weights))
        for word_indices, edges in self._lattices(words):
            alpha = self._forward(edges)
            beta = self._backward(edges)
            start, size_idx, word = np.nonzero(edges < len(self.pieces))
            piece_ids = edges[start, size_idx, word]
            log_posterior = (
                alpha[start, word]
                + self._weights[piece_ids]
                + beta[start + size_idx + 1, word]
                - beta[0, word]
            )
            counts += np.bincount(
                piece_ids,
                np.exp(log_posterior) * word_counts[word_indices][word],
                len(counts),
            )
        return counts[:-1]

    def _forward(self, edges: np.ndarray) -> np.ndarray:
        """Run the forward pass: ``[position, word]`` is the total log probability of the bytes before ``position``."""
        length, max_piece_length, num_words = edges.shape
        alpha = np.full((length + max_piece_length, num_words), -np.inf)
        alpha[0] = 0
        for start in range(length):
            end_scores = alpha[start + 1 : start + 1 + max_piece_length]
            np.logaddexp(
                end_scores, alpha[start] + self._weights[edges[start]], out=end_scores
            )
        return alpha

    def _backward(self, edges: np.ndarray) -> np.ndarray:
        """Run the backward pass: ``[position, word]`` is the total log probability of the suffix at ``position``."""
        length, max_piece_length, num_words = edges.shape
        beta = np.full((length + max_piece_length, num_words), -np.inf)
        beta[length] = 0
        for start in reversed(range(length)):
            beta[start] = np.logaddexp.reduce(
                self._weights[edges[start]]
                + beta[start + 1 : start + 1 + max_piece_length]
            )
        return beta

    def _lattices(self, words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of equal-length words as their indices and the piece ids at ``[start, size - 1, word]``."""
        data, offsets = to_byte_buffer(words)
        order = np.argsort(np.diff(offsets), kind="stable")
        lengths, group_starts = np.unique(np.diff(offsets)[order], return_index=True)
        for length, group in zip(lengths.tolist(), np.split(order, group_starts[1:])):
            for word_indices in np.array_split(
                group, min(len(group), 1 + len(group) * length // _CELLS_PER_BATCH)
            ):
                word_bytes = data[offsets[word_indices] + np.arange(length)[:, None]]
                yield word_indices, self._edges(
                    np.vstack(
                        [np.full(len(word_indices), ord(" "), np.uint8), word_bytes]
                    )
                )

    def _edges(self, word_bytes: np.ndarray) -> np.ndarray:
        """Build lattice edges by walking the trie from all positions at once. ``len(self.pieces)`` means no match."""
        transitions, node_piece_ids = self._trie
        flat_bytes, layers = word_bytes.ravel(), []
        starts = np.arange(word_bytes.size)
        nodes = np.zeros(word_bytes.size, np.int32)
        while len(starts):
            positions = starts + len(layers) * word_bytes.shape[1]
            keys = nodes << 8 | flat_bytes.take(positions, mode="clip")
            transition_indices = np.searchsorted(transitions, keys)
            has_transition = (
                transitions.take(transition_indices, mode="clip") == keys
            ) & (positions < word_bytes.size)
            starts = starts[has_transition]
            nodes = transition_indices[has_transition].astype(np.int32) + 1
            layers.append(np.full(word_bytes.size, len(self.pieces), np.int32))
            layers[-1][starts] = node_piece_ids[nodes]
        return np.stack(
            [
                layer.reshape(word_bytes.shape)
                for layer in layers[: max(1, len(layers) - 1)]
            ],
            axis=1,
        )

    @cached_property
    def _weights(self) -> np.ndarray:
        return np.append(self.log_probabilities, -np.inf)

    @cached_property
    def _trie(self) -> tuple[np.ndarray, np.ndarray]:
        """Transition keys (``parent << 8 | byte``) and each node's piece id. Key ``n`` leads to node ``n + 1``."""
        prefixes = {
            piece[:end] for piece in self.pieces for end in range(len(piece) + 1)
        }
        nodes = {
            prefix: node
            for node, prefix in enumerate(
                sorted(prefixes, key=lambda prefix: (len(prefix), prefix))
            )
        }
        node_piece_ids = np.full(len(nodes), len(self.pieces), np.int32)
        node_piece_ids[[nodes[piece] for piece in self.pieces]] = np.arange(
            len(self.pieces)
        )
        return (
            np.array(
                [nodes[prefix[:-1]] << 8 | prefix[-1] for prefix in nodes if prefix],
                np.int32,
            ),
            node_piece_ids,
        )
