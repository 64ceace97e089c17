"""Partition vectors into *cones* of similar norm and direction, forming one level of the search tree.

Using only the cone directory, a query can compute an upper bound on its inner product with each cone's members and
prune cones that cannot contain a match (Ram and Gray, KDD 2012). Vectors are first bucketed into *tiers* by norm, since
a low-norm vector cannot score highly in any direction (Teflioudi et al., SIGMOD 2015).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

SAMPLE_PER_CONE = 32
KMEANS_ITERATIONS = 8
# Tiers whose norms differ by less than this ratio would not prune anything.
MIN_TIER_RATIO = 1.02
# Angles computed with arccos are accurate to about 1e-8, so cones are widened by a larger margin.
ANGLE_MARGIN = 1e-6
BOUNDS_PER_BATCH = 1 << 16


def normalize_vectors(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the unit vectors and the original norms as a column vector. Zero vectors are left unchanged."""
    max_abs = np.abs(vectors).max(axis=1, keepdims=True)
    scaled = vectors / np.where(max_abs > 0, max_abs, 1)
    norms = np.sqrt(np.vecdot(scaled, scaled))[:, None]
    return scaled / np.maximum(norms, 1), norms * max_abs


def _spherical_kmeans(units: np.ndarray, n_clusters: int) -> np.ndarray:
    axes = np.unique(units[:n_clusters], axis=0)
    for _ in range(KMEANS_ITERATIONS):
        sums = np.zeros_like(axes)
        np.add.at(sums, (units @ axes.T).argmax(axis=1), units)
        centroids, norms = normalize_vectors(sums)
        axes = np.where(norms > 0, centroids, axes)
    return axes


def fit_cone_axes(sample: np.ndarray, n_cones: int) -> tuple[np.ndarray, np.ndarray]:
    """Fit approximately ``n_cones`` axes and return them with the lower norm bound of each axis's tier.

    Each tier holds half as many vectors as the one below it.
    """
    units, norms = normalize_vectors(sample[sample.any(axis=1)])
    if not len(units):
        return np.eye(1, sample.shape[1]), np.zeros(1)
    boundaries = [norms.min()]
    for boundary in np.quantile(
        norms, 1 - 0.5 ** np.arange(1, n_cones.bit_length()), method="higher"
    ):
        if boundary > MIN_TIER_RATIO * boundaries[-1]:
            boundaries.append(boundary)
    tier_idx = np.digitize(norms[:, 0], boundaries[1:])
    members = [units[tier_idx == tier] for tier in range(len(boundaries))]
    axes = [
        _spherical_kmeans(tier, max(round(len(tier) / len(units) * n_cones), 1))
        for tier in members
    ]
    return np.vstack(axes), np.repeat([0.0, *boundaries[1:]], list(map(len, axes)))


def assign_to_cones(
    vectors: np.ndarray, axes: np.ndarray, tiers: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return, for each vector, the index of the nearest axis in its tier, its cosine to that axis, and its norm."""
    units, norms = normalize_vectors(vectors)
    assigned_tier = np.where(tiers <= norms, tiers, 0).max(axis=1, keepdims=True)
    cosines = np.where(
        tiers == assigned_tier, np.where(norms > 0, units @ axes.T, 1.0), -np.inf
    )
    return cosines.argmax(axis=1), cosines.max(axis=1), norms[:, 0]


@dataclass(frozen=True)
class ConeDirectory:
    """Statistics for each non-empty cone: its axis and tier, and its members' norms, cosines to the axis and minimum id.

    A zero query ties with every target, and ties go to the smallest ids, so it is routed as if its score were ``-id``.
    """

    axes: np.ndarray
    tiers: np.ndarray
    shortest: np.ndarray
    longest: np.ndarray
    least_cosine: np.ndarray
    mean_cosine: np.ndarray
    first_id: np.ndarray

    def most_promising(self, units: np.ndarray, norms: np.ndarray) -> np.ndarray:
        """Return the index of the cone most likely to contain each query's top matches."""
        estimated_scores = (
            units @ self.axes.T + (1.0 - self.mean_cosine)
        ) * self.longest
        return np.where(
            norms[:, 0] > 0, estimated_scores.argmax(axis=1), self.first_id.argmin()
        )

    def best_possible(
        self,
        units: np.ndarray,
        norms: np.ndarray,
        width_scale: np.ndarray | float = 1.0,
    ) -> np.ndarray:
        """Return, for each query and cone, an upper bound on the query's inner product with any member.

        A ``width_scale`` below 1 narrows the cones by that factor, so the bound ignores their outermost members.
        """
        bounds = np.empty((len(units), len(self.axes)))
        width_scale = np.broadcast_to(width_scale, norms.shape)
        batch_size = BOUNDS_PER_BATCH // len(self.axes) + 1
        for start in range(0, len(units), batch_size):
            rows = slice(start, start + batch_size)
            bounds[rows] = self._bounds(units[rows], norms[rows], width_scale[rows])
        return bounds

    def _bounds(
        self, units: np.ndarray, norms: np.ndarray, width_scale: np.ndarray
    ) -> np.ndarray:
        """Compute ``best_possible`` for one small batch, since it allocates many arrays the size of the result."""
        cosines = np.clip(units @ self.axes.T, -1.0, 1.0)
        axis_angles = np.arccos(cosines)
        angles = axis_angles - np.arccos(np.clip(self.least_cosine, -1.0, 1.0))
        # A member also lies on its own side of the hyperplane bisecting its axis and the query's nearest axis in that tier.
        for tier in set(self.tiers):
            in_tier = self.tiers == tier
            axes = self.axes[in_tier]
            tier_cosines = cosines[:, in_tier]
            distances = (
                np.sqrt(np.maximum(2.0 - 2.0 * axes @ axes.T, 0.0))[
                    tier_cosines.argmax(axis=1)
                ]
                + ANGLE_MARGIN
            )
            plane_angles = np.arcsin(
                np.minimum(
                    (tier_cosines.max(axis=1, keepdims=True) - tier_cosines)
                    / distances,
                    1.0,
                )
            )
            angles[:, in_tier] = np.maximum(angles[:, in_tier], plane_angles)
        max_cosines = np.cos(
            np.maximum(
                width_scale * angles + (1 - width_scale) * axis_angles - ANGLE_MARGIN,
                0.0,
            )
        )
        bounds = (
            norms * max_cosines * np.where(max_cosines > 0, self.longest, self.shortest)
        )
        return np.where(norms > 0, bounds, -self.first_id.astype(float))
