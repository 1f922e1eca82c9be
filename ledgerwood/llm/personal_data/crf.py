"""Semi-Markov conditional random field (CRF) over candidate text segments.

A labelling splits a text into segments, each labelled as plain text or a PII kind. Its score is the
sum of each segment's feature weights for its label and the transition weights between labels.
Candidate boundaries form the nodes of a lattice, and all lattices in a batch are processed together.
"""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from ledgerwood.llm import arrays
from ledgerwood.llm.descent import minimise_with_adam
from ledgerwood.llm.personal_data.patterns import ALL_KINDS, Span
from ledgerwood.llm.personal_data.segments import candidates, features

_PLAIN, _LABELS = 0, len(ALL_KINDS) + 1
_LOG_ZERO = -1e9
Example = tuple[str, Sequence[Span]]


class _Lattice:
    """Batched lattice with one edge per segment. Overlapping or adjacent segments form a chain."""

    def __init__(self, texts: Iterable[tuple[str, Iterable[tuple[int, int]]]]):
        self.segments: list[tuple[int, int, int]] = []
        self.names: list[list[str]] = []
        edges, depths = [], []
        for text_index, (text, spans) in enumerate(texts):
            for chain in _split_into_chains(spans):
                offsets = sorted({offset for span in chain for offset in span})
                node_by_offset = {
                    offset: len(depths) + depth for depth, offset in enumerate(offsets)
                }
                depths += range(len(offsets))
                self.names += [features(text, *span) for span in chain] + [[]] * (
                    len(offsets) - 1
                )
                for start, end in (*chain, *pairwise(offsets)):
                    self.segments.append((text_index, start, end))
                    edges.append((node_by_offset[start], node_by_offset[end]))
        self.source, self.target = np.array(edges, np.int64).reshape(-1, 2).T
        depth = np.array(depths, np.int64)
        self.is_first = depth == 0
        self.is_last = np.roll(self.is_first, -1)
        self.is_candidate = np.array(
            [bool(feature_names) for feature_names in self.names], bool
        )
        order = np.argsort(depth[self.target], kind="stable")
        self.steps = np.split(
            order, np.flatnonzero(arrays.is_run_start(depth[self.target][order]))[1:]
        )

    def design(self, vocabulary: Mapping[str, int]) -> np.ndarray:
        """Return the sparse design matrix as two rows: edge ids and in-vocabulary feature ids."""
        pairs = [
            (edge, vocabulary[name])
            for edge, feature_names in enumerate(self.names)
            for name in feature_names
            if name in vocabulary
        ]
        return np.array(pairs, np.int64).reshape(-1, 2).T.copy()

    def scores(self, design: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Score each edge for each label. Candidates must be PII, and other edges must be plain."""
        edge_ids, feature_ids = design
        kind_scores = [
            np.bincount(edge_ids, column[feature_ids], len(self.source))
            for column in weights.T
        ]
        scores = np.stack([np.zeros(len(self.source)), *kind_scores], axis=1)
        scores[self.is_candidate, _PLAIN] = scores[~self.is_candidate, 1:] = _LOG_ZERO
        return scores

    def best_path(
        self, scores: np.ndarray, transitions: np.ndarray
    ) -> list[tuple[int, int, int]]:
        """Return the Viterbi path of each chain as (edge, label, previous label) tuples."""
        node_scores = self._ending_plain(self.is_first)
        path_scores = np.empty_like(scores)
        backpointers = np.zeros(node_scores.shape, np.int64)
        for edges in self.steps:
            incoming = node_scores[self.source[edges], :, None] + transitions
            path_scores[edges] = incoming.max(axis=1) + scores[edges]
            np.maximum.at(node_scores, self.target[edges], path_scores[edges])
        best_edges, labels = np.nonzero(path_scores == node_scores[self.target])
        backpointers[self.target[best_edges], labels] = best_edges
        path = []
        for node in np.flatnonzero(self.is_last):
            label = node_scores[node].argmax()
            while not self.is_first[node]:
                edge = backpointers[node, label]
                node = self.source[edge]
                path.append(
                    (
                        edge,
                        label,
                        label := (node_scores[node] + transitions[:, label]).argmax(),
                    )
                )
        return path

    def expectations(
        self, scores: np.ndarray, transitions: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Compute expected edge-label and transition counts with the forward-backward algorithm."""
        edge_potentials = np.exp(scores)
        transition_potentials = np.exp(transitions)
        forward = np.exp(self._ending_plain(self.is_first))
        backward = np.outer(self.is_last, np.ones(_LABELS))
        for edges in self.steps:
            incoming = (
                forward[self.source[edges]]
                @ transition_potentials
                * edge_potentials[edges]
            )
            np.add.at(forward, self.target[edges], incoming)
        backward[self.is_last] /= forward[self.is_last].sum(axis=1, keepdims=True)
        for edges in reversed(self.steps):
            outgoing = (
                edge_potentials[edges] * backward[self.target[edges]]
            ) @ transition_potentials.T
            np.add.at(backward, self.source[edges], outgoing)
        edge_forward = forward[self.source]
        edge_backward = edge_potentials * backward[self.target]
        return (
            edge_forward @ transition_potentials * edge_backward,
            edge_forward.T @ edge_backward * transition_potentials,
        )

    @staticmethod
    def _ending_plain(node_mask: np.ndarray) -> np.ndarray:
        return np.where(
            node_mask[:, None] & (np.arange(_LABELS) == _PLAIN), 0, _LOG_ZERO
        )


@dataclass(frozen=True)
class SpanModel:
    """CRF span tagger with feature weights per PII kind and transition weights between labels."""

    vocabulary: Mapping[str, int]
    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls, examples: Sequence[Example], l2_penalty: float = 0.05, steps: int = 80
    ) -> "SpanModel":
        """Fit the model by maximising the conditional likelihood of gold spans in short texts."""
        lattice = _Lattice(
            (text, candidates(text) | {span[1:] for span in spans})
            for text, spans in examples
        )
        feature_names = sorted(
            {name for feature_names in lattice.names for name in feature_names}
        )
        vocabulary = {name: index for index, name in enumerate(feature_names)}
        edge_ids, feature_ids = design = lattice.design(vocabulary)
        gold_edges, gold_transitions = _compute_gold_counts(lattice, examples)

        def unpack(parameters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            transitions, weights = np.split(parameters, [_LABELS**2])
            return weights.reshape(-1, len(ALL_KINDS)), transitions.reshape(
                _LABELS, _LABELS
            )

        def compute_gradient(parameters: np.ndarray) -> np.ndarray:
            weights, transitions = unpack(parameters)
            expected_edges, expected_transitions = lattice.expectations(
                lattice.scores(design, weights), transitions
            )
            residuals = (expected_edges - gold_edges).T[1:]
            weight_gradient = np.stack(
                [
                    np.bincount(feature_ids, row[edge_ids], len(feature_names))
                    for row in residuals
                ],
                1,
            )
            return (
                np.append(expected_transitions - gold_transitions, weight_gradient)
                + l2_penalty * parameters
            )

        initial_parameters = np.zeros(_LABELS**2 + len(feature_names) * len(ALL_KINDS))
        return cls(
            vocabulary,
            *unpack(
                minimise_with_adam(
                    compute_gradient, initial_parameters, steps, rate=0.3
                )
            ),
        )

    def tag(
        self, texts: Sequence[tuple[str, Iterable[tuple[int, int]]]]
    ) -> list[list[Span]]:
        """Return the PII spans in the highest-scoring labelling of each (text, candidates) pair."""
        lattice = _Lattice(texts)
        predictions = [[] for _ in texts]
        scores = lattice.scores(lattice.design(self.vocabulary), self.weights)
        for edge, label, _ in lattice.best_path(scores, self.transitions):
            if label != _PLAIN:
                text_index, start, end = lattice.segments[edge]
                predictions[text_index].append(Span(ALL_KINDS[label - 1], start, end))
        return predictions


def _split_into_chains(spans: Iterable[tuple[int, int]]) -> list[list[tuple[int, int]]]:
    """Split spans into independent chains at gaps, which are plain text in every labelling."""
    chains, max_end = [], -1
    for start, end in sorted(spans):
        if start > max_end:
            chains.append([])
        chains[-1].append((start, end))
        max_end = max(max_end, end)
    return chains


def _compute_gold_counts(
    lattice: _Lattice, examples: Sequence[Example]
) -> tuple[np.ndarray, np.ndarray]:
    """Count edge labels and transitions on the path with maximum coverage of the gold spans."""
    rewards = np.full((len(lattice.segments), _LABELS), _LOG_ZERO)
    rewards[~lattice.is_candidate, _PLAIN] = 0
    for edge in np.flatnonzero(lattice.is_candidate):
        text_index, start, end = lattice.segments[edge]
        for span in examples[text_index][1]:
            if span[1:] == (start, end):
                rewards[edge, ALL_KINDS.index(span.kind) + 1] = end - start
    edge_counts = np.zeros_like(rewards)
    transition_counts = np.zeros((_LABELS, _LABELS))
    for edge, label, prev_label in lattice.best_path(
        rewards, np.zeros_like(transition_counts)
    ):
        edge_counts[edge, label] = 1
        transition_counts[prev_label, label] += 1
    return edge_counts, transition_counts
