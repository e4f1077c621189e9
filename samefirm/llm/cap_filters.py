"""Spherical-cap filters from random product codes (Becker, Ducas, Gama and Laarhoven, 2016).

A filter is a direction, and a unit vector passes it if their dot product exceeds the cap height.
A product code rotates the space and splits it into blocks, each with a small codebook. Every
combination of one codeword per block is a filter, so there can be billions. The filters that a
vector passes are found block by block, without enumerating the others.

Filters work best on vectors spread over the whole sphere. Learned embeddings are usually
anisotropic, so a few filters would match them all. Subtracting a *centre* near the mean spreads
them out and preserves distances, though close pairs then have wider angles and need more codes.
"""

import math
from typing import NamedTuple

import numpy as np

SKETCH_BITS = 128
MIN_DIMENSION = 64

_CODEBOOK_SIZES = (16, 256)
_TRIAL_PAIRS = 2_000
_MAX_CODES = 1_000
# Candidate centres as fractions of the mean, and the cost of one posting measured in comparisons.
_CENTRE_FRACTIONS = (0.5, 0.75, 0.9, 0.98)
_POSTING_COST = 100


class ProductCode(NamedTuple):
    """A product code defined by a ``rotation``, codebooks and a cap ``height``.

    ``books`` holds the codebooks, with shape (blocks, block dimension, codewords).
    """

    rotation: np.ndarray
    books: np.ndarray
    height: float

    def block_scores(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return the dot products with all codewords, with shape (blocks, vectors, codewords)."""
        rotated = unit_vectors @ self.rotation[: unit_vectors.shape[1]]
        return (
            rotated.reshape(len(unit_vectors), len(self.books), -1).swapaxes(0, 1)
            @ self.books
        )

    def decode(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the row index and filter id for every filter that each vector passes.

        A partial combination is pruned unless the best codewords of the remaining blocks can reach
        the cap height, so every branch explored yields at least one filter.
        """
        scores = self.block_scores(unit_vectors)
        max_scores = scores.max(axis=2)
        slack = max_scores.sum(axis=0) - self.height
        rows = np.flatnonzero(slack >= 0)
        slack = slack[rows]
        filters = np.zeros(len(rows), np.int64)
        for score_gaps in max_scores[:, :, None] - scores:
            branches, codewords = np.nonzero(score_gaps[rows] <= slack[:, None])
            rows = rows[branches]
            filters = filters[branches] * score_gaps.shape[1] + codewords
            slack = slack[branches] - score_gaps[rows, codewords]
        return rows, filters


class CapFilters(NamedTuple):
    """Independent product ``codes``, plus random hyperplanes (``planes``) for SimHash sketches."""

    codes: list[ProductCode]
    planes: np.ndarray

    @classmethod
    def design(
        cls,
        dimension: int,
        n_filters: float,
        cosine: float | np.ndarray,
        recall: float,
        seed: int,
    ) -> "CapFilters":
        """Build enough codes, of about ``n_filters`` each, to reach ``recall`` at ``cosine``.

        Rotations are random, so a pair's collision probability depends only on its cosine and can
        be estimated from simulated pairs. Multiple cosines are weighted equally. Each code's cap
        height is set so that half of all vectors pass at least one filter.
        """
        rng = np.random.default_rng([seed, dimension])
        n_blocks = max(2, math.ceil(math.log(max(n_filters, 1), _CODEBOOK_SIZES[1])))
        codebook_size = max(_CODEBOOK_SIZES[0], math.ceil(n_filters ** (1 / n_blocks)))
        block_dim = math.ceil(max(dimension, MIN_DIMENSION) / n_blocks)
        padded_dim = n_blocks * block_dim

        first, orthogonal = normalize_rows(
            rng.normal(size=(2, _TRIAL_PAIRS, padded_dim))
        )
        orthogonal = normalize_rows(
            orthogonal - first * np.vecdot(first, orthogonal)[:, None]
        )
        cosines = np.resize(cosine, (_TRIAL_PAIRS, 1))
        second = cosines * first + np.sqrt(1 - cosines**2) * orthogonal
        rotation = np.linalg.qr(rng.normal(size=(padded_dim, padded_dim)))[0].astype(
            np.float32
        )

        codes = []
        has_collision = np.zeros(_TRIAL_PAIRS, bool)
        while has_collision.mean() < recall:
            if len(codes) == _MAX_CODES:
                raise ValueError(
                    f"a cosine of {cosines.min():.2f} is too low for so many vectors"
                )
            codebooks = normalize_rows(
                rng.normal(size=(n_blocks, codebook_size, block_dim))
            )
            code = ProductCode(
                rotation, (codebooks.mT / n_blocks**0.5).astype(np.float32), 0.0
            )
            height = np.median(code.block_scores(first).max(axis=2).sum(axis=0))
            codes.append(code._replace(height=float(height)))
            decoded = map(codes[-1].decode, (first, second))
            collisions = np.intersect1d(
                *(filters * _TRIAL_PAIRS + rows for rows, filters in decoded)
            )
            has_collision[collisions % _TRIAL_PAIRS] = True
        return cls(codes, rng.normal(size=(dimension, SKETCH_BITS)).astype(np.float32))

    def decode(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Run :meth:`ProductCode.decode` for every code, making filter ids unique across codes."""
        rows, filters = zip(*(code.decode(unit_vectors) for code in self.codes))
        global_ids = [
            local_ids * len(self.codes) + n for n, local_ids in enumerate(filters)
        ]
        return np.concatenate(rows), np.concatenate(global_ids)

    def sketches(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return each vector's SimHash sketch: a sign bit per hyperplane, packed in two int64s."""
        return np.packbits(unit_vectors @ self.planes > 0, axis=1).view(np.int64)


def sketch_radius(cosines: np.ndarray, max_miss_rate: float) -> int:
    """Return the Hamming radius exceeded by at most ``max_miss_rate`` of pairs at ``cosines``."""
    flip_probs = np.arccos(cosines)[:, None] / math.pi
    bits = np.arange(SKETCH_BITS + 1)
    binomial_coeffs = np.array([math.comb(SKETCH_BITS, n) for n in bits], float)
    pmf = (binomial_coeffs * flip_probs**bits * (1 - flip_probs) ** bits[::-1]).mean(
        axis=0
    )
    return SKETCH_BITS - np.count_nonzero(pmf[::-1].cumsum() <= max_miss_rate)


def centred_cosines(
    centre: np.ndarray, unit_vectors: np.ndarray, cosine: float
) -> np.ndarray:
    """Return each vector's cosine, after centring, with a neighbour originally at ``cosine``.

    Assumes the vector and its neighbour are equidistant from ``centre``.
    """
    return (1 - (1 - cosine) / np.square(unit_vectors - centre).sum(axis=1)).clip(-0.5)


def fit_centre(
    sample: np.ndarray, n_vectors: int, n_filters: float, cosine: float
) -> np.ndarray:
    """Return the lowest-cost centre for unit vectors, or the origin if the cost is not halved."""

    def estimate_collision_prob(cosines: np.ndarray) -> np.ndarray:
        return max(n_filters, _CODEBOOK_SIZES[0] ** 2) ** (
            1 - 2 / (1 + cosines.clip(-0.5))
        )

    def estimate_cost(centre: np.ndarray) -> float:
        n_codes = 10 / estimate_collision_prob(
            np.quantile(centred_cosines(centre, sample, cosine), 0.005)
        )
        centred = normalize_rows(sample - centre)
        n_collisions = (
            n_vectors
            * estimate_collision_prob(
                np.vecdot(centred, np.roll(centred, 1, axis=0))
            ).mean()
        )
        return (
            n_codes * (_POSTING_COST + n_collisions)
            if n_codes < _MAX_CODES / 2
            else math.inf
        )

    best = min(
        (fraction * sample.mean(axis=0) for fraction in _CENTRE_FRACTIONS),
        key=estimate_cost,
    )
    return best * (estimate_cost(best) < estimate_cost(0 * best) / 2)


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize non-zero vectors, avoiding overflow and underflow at any magnitude."""
    vectors = vectors / np.abs(vectors).max(axis=-1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)
