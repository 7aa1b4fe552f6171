"""A linear-chain conditional random field (CRF) with two labels: boilerplate (0) and content (1)."""

from dataclasses import dataclass

import numpy as np

from riskfuse.llm.batches import offsets_to_segment_ids

_STEPS = 40


@dataclass(frozen=True)
class LineChain:
    """A CRF with feature ``weights`` for the content label and scores for the ``transitions`` between labels."""

    weights: np.ndarray
    transitions: np.ndarray

    def decode(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the most likely labels for each sequence of lines using Viterbi decoding. Ties resolve to content."""
        (t00, t01), (t10, t11) = self.transitions.tolist()
        emissions = (features * self.weights).sum(axis=1).tolist()
        labels = []
        for start, end in zip(offsets.tolist(), offsets[1:].tolist()):
            if start == end:
                continue
            score_0 = 0.0
            score_1 = emissions[start]
            backpointers = []
            for emission in emissions[start + 1 : end]:
                backpointers.append(
                    (score_1 + t10 >= score_0 + t00, score_1 + t11 >= score_0 + t01)
                )
                score_0, score_1 = (
                    max(score_0 + t00, score_1 + t10),
                    max(score_0 + t01, score_1 + t11) + emission,
                )
            path = [score_1 >= score_0]
            for backpointer in reversed(backpointers):
                path.append(backpointer[path[-1]])
            labels += reversed(path)
        return np.array(labels, bool)

    def expectations(
        self, features: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each line's marginal probability of being content, and the expected transition counts.

        Uses the forward-backward algorithm, vectorized across all sequences at each position.
        """
        content_prob = (1 + np.tanh(features @ self.weights / 2)) / 2
        unary = np.column_stack([1 - content_prob, content_prob])
        pairwise = np.exp(self.transitions)
        position = np.arange(len(unary)) - offsets[offsets_to_segment_ids(offsets)]
        _, *lines_by_position = np.split(
            np.argsort(position, kind="stable"), np.cumsum(np.bincount(position))[:-1]
        )

        def normalize(rows: np.ndarray) -> np.ndarray:
            return rows / rows.sum(axis=1, keepdims=True)

        forward = unary.copy()
        backward = np.ones_like(unary)
        for lines in lines_by_position:
            forward[lines] = normalize(forward[lines - 1] @ pairwise * unary[lines])
        for lines in reversed(lines_by_position):
            backward[lines - 1] = normalize(unary[lines] * backward[lines] @ pairwise.T)
        non_initial = np.flatnonzero(position)
        joint = (
            forward[non_initial - 1, :, None]
            * pairwise
            * (unary * backward)[non_initial, None, :]
        )
        return normalize(forward * backward)[:, 1], normalize(joint.reshape(-1, 4)).sum(
            axis=0
        ).reshape(2, 2)

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        offsets: np.ndarray,
        ridge: float = 1.0,
    ) -> "LineChain":
        """Fit by maximizing the conditional likelihood of the labels. With no input lines, all scores are 0.

        The gradient is exact. Updates are scaled by a Hessian that assumes independent lines,
        then halved to account for their dependence.
        """
        non_initial = np.setdiff1d(np.arange(len(labels)), offsets)
        observed = np.bincount(
            2 * labels[non_initial - 1] + labels[non_initial], minlength=4
        ).reshape(2, 2)
        model = cls(np.zeros(features.shape[1]), np.zeros((2, 2)))
        for _ in range(_STEPS):
            content_prob, expected = model.expectations(features, offsets)
            hessian = (
                features.T * (content_prob * (1 - content_prob))
            ) @ features + ridge * np.eye(len(model.weights))
            weight_step = np.linalg.solve(
                hessian, features.T @ (labels - content_prob) - ridge * model.weights
            )
            transition_step = (observed - expected - ridge * model.transitions) / (
                observed + expected + ridge
            )
            model = cls(
                model.weights + weight_step / 2, model.transitions + transition_step / 2
            )
        return model
