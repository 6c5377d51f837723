"""A second-order factorization machine for binary classification (Rendle, 2010).

Each feature has a linear weight and a short vector of latent factors. A pairwise interaction is the
dot product of two such vectors, and the sum over all pairs takes time linear in the feature count.
"""

from dataclasses import dataclass

import numpy as np

from landfall.llm import arrays

_BATCH_SIZE = 256
_LEARNING_RATE = 0.05
_ADAM_BETAS = 0.9, 0.999


@dataclass(frozen=True)
class SparseRows:
    """A CSR matrix: row ``i`` spans ``bounds[i]:bounds[i + 1]`` of ``features`` and ``values``."""

    bounds: np.ndarray
    features: np.ndarray
    values: np.ndarray

    def take(self, row_indices: np.ndarray) -> "SparseRows":
        lengths = np.diff(self.bounds)[row_indices]
        positions = np.repeat(
            self.bounds[row_indices], lengths
        ) + arrays.lengths_to_local_indices(lengths)
        return SparseRows(
            arrays.lengths_to_offsets(lengths),
            self.features[positions],
            self.values[positions],
        )

    def sum_rows(self, terms: np.ndarray) -> np.ndarray:
        """Sum ``terms``, which holds one vector per stored value, into one vector per row."""
        sums = np.zeros((len(self.bounds) - 1, terms.shape[1]))
        nonempty_rows = np.flatnonzero(np.diff(self.bounds))
        sums[nonempty_rows] = np.add.reduceat(terms, self.bounds[nonempty_rows])
        return sums


@dataclass(frozen=True)
class FactorizationMachine:
    """A model with one parameter row per feature (weight, then factors) and a final bias row."""

    parameters: np.ndarray

    @classmethod
    def fit(
        cls,
        rows: SparseRows,
        labels: np.ndarray,
        n_features: int,
        n_factors: int = 4,
        l2_penalty: float = 0.1,
        dropout: float = 0.0,
        n_steps: int = 600,
    ) -> "FactorizationMachine":
        """Minimise logistic loss plus ``l2_penalty`` / 2 times the squared parameters, using Adam.

        Each step zeroes a ``dropout`` fraction of the values to prevent co-adaptation of correlated
        features. With no training rows, the model always predicts 0.5.
        """
        rng = np.random.default_rng(0)
        model = cls(np.zeros((n_features + 1, 1 + n_factors)))
        if not len(labels):
            return model
        parameters = model.parameters
        parameters[:-1, 1:] = rng.normal(0, 0.05, (n_features, n_factors))
        parameters[-1, 0] = np.log(
            (labels.sum() + 1) / (len(labels) - labels.sum() + 1)
        )
        moments = np.zeros((2, *parameters.shape))
        for step in range(1, n_steps + 1):
            batch_indices = rng.choice(
                len(labels), min(_BATCH_SIZE, len(labels)), replace=False
            )
            batch = rows.take(batch_indices)
            batch.values[rng.random(len(batch.values)) < dropout] = 0
            gradient = model._gradient(batch, labels[batch_indices])
            gradient[:-1] += l2_penalty / len(labels) * parameters[:-1]
            for i, beta in enumerate(_ADAM_BETAS):
                moments[i] += (1 - beta) * (gradient ** (i + 1) - moments[i])
            m_hat, v_hat = (
                moment / (1 - beta**step) for moment, beta in zip(moments, _ADAM_BETAS)
            )
            learning_rate = _LEARNING_RATE * min(1, 2 * (1 - step / n_steps))
            parameters -= learning_rate * m_hat / (np.sqrt(v_hat) + 1e-8)
        return model

    def probabilities(self, rows: SparseRows) -> np.ndarray:
        return self._forward(rows)[0]

    def _forward(self, rows: SparseRows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        terms = self.parameters[rows.features] * rows.values[:, None]
        sums = rows.sum_rows(terms)
        sums_of_squares = rows.sum_rows(terms**2)
        logits = (
            self.parameters[-1, 0]
            + sums[:, 0]
            + (sums**2 - sums_of_squares)[:, 1:].sum(axis=1) / 2
        )
        return (1 + np.tanh(logits / 2)) / 2, terms, sums

    def _gradient(self, rows: SparseRows, labels: np.ndarray) -> np.ndarray:
        probabilities, terms, sums = self._forward(rows)
        errors = (probabilities - labels) / len(labels)
        row_indices = arrays.lengths_to_parent_indices(np.diff(rows.bounds))
        partials = sums[row_indices] - terms
        partials[:, 0] = 1
        partials *= (errors[row_indices] * rows.values)[:, None]
        gradient = np.zeros_like(self.parameters)
        for column, column_partials in enumerate(partials.T):
            gradient[:, column] = np.bincount(
                rows.features, column_partials, minlength=len(gradient)
            )
        gradient[-1, 0] = errors.sum()
        return gradient
