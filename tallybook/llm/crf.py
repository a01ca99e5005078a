"""A linear-chain conditional random field with two labels, 0 and 1."""

from dataclasses import dataclass

import numpy as np

from tallybook.llm import arrays
from tallybook.llm.optimize import minimize


@dataclass(frozen=True)
class Crf:
    """A binary CRF scored by `features @ weights` at positions labelled 1, plus transition scores."""

    weights: np.ndarray
    transitions: np.ndarray

    def decode(self, features: np.ndarray) -> list[bool]:
        """Return the highest-scoring labels for one sequence, using the Viterbi algorithm."""
        emissions = (features @ self.weights).tolist()
        if not emissions:
            return []
        (trans_00, trans_01), (trans_10, trans_11) = self.transitions.tolist()
        score_0 = 0.0
        score_1 = emissions[0]
        backpointers = []
        for emission in emissions[1:]:
            to_0 = (score_0 + trans_00, score_1 + trans_10)
            to_1 = (score_0 + trans_01, score_1 + trans_11)
            backpointers.append((to_0[1] > to_0[0], to_1[1] > to_1[0]))
            score_0, score_1 = max(to_0), max(to_1) + emission
        labels = [score_1 > score_0]
        for prev_labels in reversed(backpointers):
            labels.append(prev_labels[labels[-1]])
        return labels[::-1]

    def expectations(
        self, features: np.ndarray, offsets: np.ndarray
    ) -> tuple[float, np.ndarray, np.ndarray]:
        """Run the forward-backward algorithm, vectorized over a batch of sequences.

        Returns the sum of the log partition functions, the marginal probability of label 1 at each
        position, and the expected transition counts.
        """
        emissions = features @ self.weights
        exp_transitions = np.exp(self.transitions)
        lengths = np.diff(offsets)
        max_scores = np.maximum(emissions, 0)
        exp_emissions = np.exp(np.column_stack([-max_scores, emissions - max_scores]))
        step_indices = [
            offsets[:-1][lengths > step] + step
            for step in range(lengths.max(initial=0))
        ]

        forward = exp_emissions.copy()
        norms = np.ones((len(emissions), 1))
        for step, idx in enumerate(step_indices):
            if step:
                forward[idx] *= forward[idx - 1] @ exp_transitions
            norms[idx] = forward[idx].sum(axis=1, keepdims=True)
            forward[idx] /= norms[idx]

        backward = np.ones_like(forward)
        transition_counts = np.zeros((2, 2))
        for idx in reversed(step_indices[1:]):
            message = backward[idx] * exp_emissions[idx] / norms[idx]
            backward[idx - 1] = message @ exp_transitions.T
            transition_counts += forward[idx - 1].T @ message * exp_transitions
        return (
            float(np.log(norms).sum() + max_scores.sum()),
            (forward * backward)[:, 1],
            transition_counts,
        )

    @classmethod
    def fit(
        cls, features: np.ndarray, labels: np.ndarray, offsets: np.ndarray, l2: float
    ) -> "Crf":
        """Fit the model by maximizing the L2-regularized log-likelihood of the label sequences."""
        features, labels = features.astype(float), labels.astype(int)
        segment_ids = arrays.offsets_to_segment_ids(offsets)
        transition_ids = (2 * labels[:-1] + labels[1:])[
            segment_ids[:-1] == segment_ids[1:]
        ]
        observed = np.append(
            labels @ features, np.bincount(transition_ids, minlength=4)
        )

        def build_model(params: np.ndarray) -> Crf:
            return cls(params[:-4], params[-4:].reshape(2, 2))

        def loss_and_grad(params: np.ndarray) -> tuple[float, np.ndarray]:
            log_partition, marginals, transition_counts = build_model(
                params
            ).expectations(features, offsets)
            loss = log_partition - observed @ params + l2 / 2 * params @ params
            return (
                loss,
                np.append(marginals @ features, transition_counts)
                - observed
                + l2 * params,
            )

        return build_model(minimize(loss_and_grad, np.zeros(len(observed))))
