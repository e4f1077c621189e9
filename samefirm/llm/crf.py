"""A linear-chain conditional random field with two tags (Lafferty, McCallum and Pereira, 2001).

Sequences are rows of a :class:`Ragged` whose items hold the hashed features of each token. They
are concatenated into one chain, with separator tokens fixed to tag 0 to keep them independent.
"""

import math
from typing import NamedTuple

import numpy as np
import pandas as pd

from samefirm.functions.ragged import Ragged
from samefirm.llm.fitting import adam

_SEQUENCES_PER_STEP = 600
_MAX_LOG_ODDS = 30


class ChainCrf(NamedTuple):
    """A binary CRF that scores tag 1 with one weight per feature plus a shared ``bias``.

    ``transitions[a, b]`` is the weight of the transition from tag ``a`` to tag ``b``.
    """

    features: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        sequences: Ragged,
        tags: np.ndarray,
        steps: int = 200,
        l2_penalty: float = 0.02,
    ) -> "ChainCrf":
        """Maximise the L2-regularised likelihood. Only features seen with tag 1 get a weight."""
        features = np.unique(sequences.items[tags])
        bias = np.array([-5.0 if len(features) else -_MAX_LOG_ODDS], float)
        model = cls(features, np.zeros(len(features)), bias, np.zeros((2, 2)))
        rng = np.random.default_rng(0)

        def compute_batch_gradients() -> list[np.ndarray]:
            batch_rows = rng.permutation(sequences.n_rows)[:_SEQUENCES_PER_STEP]
            token_idx, lengths = sequences.locate(batch_rows)
            batch = Ragged.from_lengths(lengths, sequences.items[token_idx])
            scale = sequences.n_rows / len(batch_rows)
            gradients = zip(model.gradients(batch, tags[token_idx]), model[1:])
            return [
                scale * gradient + l2_penalty * weights
                for gradient, weights in gradients
            ]

        if len(features):
            adam(model[1:], compute_batch_gradients, steps, rate=0.3)
        return model

    def marginals(self, sequences: Ragged) -> np.ndarray:
        """Return the marginal probability of tag 1 for each token, given its whole sequence."""
        positions, _, odds, forward, backward = self._messages(sequences)
        posterior_odds = (odds * forward * backward)[positions]
        return posterior_odds / (1 + posterior_odds)

    def gradients(self, sequences: Ragged, tags: np.ndarray) -> list[np.ndarray]:
        """Compute the negative log-likelihood gradient: expected minus observed counts."""
        positions, feature_idx, odds, forward, backward = self._messages(sequences)
        ones = np.ones(len(odds) - 1)
        left = np.stack([ones, (odds * forward)[:-1]])
        right = np.stack([ones, (odds * backward)[1:]])
        pair_marginals = left[:, None] * np.exp(self.transitions)[:, :, None] * right
        pair_marginals /= pair_marginals.sum(axis=(0, 1))

        chain_tags = np.zeros(len(odds), np.intp)
        chain_tags[positions] = tags
        observed = np.bincount(
            2 * chain_tags[:-1] + chain_tags[1:], minlength=4
        ).reshape(2, 2)
        errors = pair_marginals[1].sum(axis=0)[positions] - tags
        feature_errors = np.repeat(errors, feature_idx.shape[1])
        weight_grad = np.bincount(
            feature_idx.ravel() + 1, feature_errors, len(self.features) + 1
        )[1:]
        return [
            weight_grad,
            errors.sum(keepdims=True),
            pair_marginals.sum(axis=2) - observed,
        ]

    def _messages(self, sequences: Ragged) -> tuple[np.ndarray, ...]:
        """Run the forward-backward algorithm over the concatenated chain.

        Returns each token's chain position and feature indices, followed by the emission, forward
        and backward odds of tag 1 at every position in the chain.
        """
        hashes = sequences.items
        feature_idx = (
            pd.Index(self.features).get_indexer(hashes.ravel()).reshape(hashes.shape)
        )
        weights = np.append(self.weights, 0)
        log_odds = sum(weights[column] for column in feature_idx.T) + self.bias
        positions = np.arange(len(hashes)) + sequences.row_of_item() + 1
        odds = np.zeros(len(hashes) + sequences.n_rows + 1)
        odds[positions] = np.exp(log_odds.clip(-_MAX_LOG_ODDS, _MAX_LOG_ODDS))
        potentials = np.exp(self.transitions)
        forward = _forward_odds(odds, potentials)
        backward = _forward_odds(odds[::-1], potentials.T)[::-1]
        return positions, feature_idx, odds, forward, backward


def _forward_odds(odds: np.ndarray, potentials: np.ndarray) -> np.ndarray:
    """Compute the forward messages: the odds of tag 1 at each token, given all earlier tokens.

    The result is exact but takes only about 3 * sqrt(n) steps for n tokens. The chain is split into
    sqrt(n) chunks, each reduced to a 2 x 2 transfer matrix. Chaining these gives each chunk's
    incoming message, and the recursion then runs vectorised across all chunks.
    """
    chunk_size = math.isqrt(len(odds)) + 1
    grid = (
        np.pad(odds, (0, chunk_size * chunk_size - len(odds)))
        .reshape(chunk_size, chunk_size)
        .T.copy()
    )
    transfers = np.repeat(np.eye(2)[:, :, None], chunk_size, axis=2)
    for step in grid:
        transfers[:, 1] *= step
        transfers = potentials.T @ transfers
        transfers /= transfers[0, 0].copy()

    incoming = [potentials[0, 1] / potentials[0, 0]]
    for (a, b), (c, d) in transfers.transpose(2, 0, 1)[:-1].tolist():
        incoming.append((b + d * incoming[-1]) / (a + c * incoming[-1]))

    messages = np.array(incoming)
    for step in grid:
        alpha = messages * step
        step[:] = messages
        messages = (potentials[0, 1] + potentials[1, 1] * alpha) / (
            potentials[0, 0] + potentials[1, 0] * alpha
        )
    return grid.T.ravel()[: len(odds)]
