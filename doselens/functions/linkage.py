"""In-memory clustering of a bounded set of points within a single task."""

from typing import NamedTuple

import numpy as np

from doselens.functions.arrays import iter_squared_distances

# Distances that are equal when rounded to this many decimals are treated as ties.
TIE_DECIMALS = 9


class Merge(NamedTuple):
    """A merge of two clusters, each identified by its lowest item index."""

    left: int
    right: int
    height: float
    size: int


def average_linkage(distances: np.ndarray) -> list[Merge]:
    """Merge the clusters with the smallest mean distance until one remains, breaking ties by lowest index."""
    cluster_dist = distances.astype(float)
    np.fill_diagonal(cluster_dist, np.inf)
    sizes = np.ones(len(cluster_dist), int)
    nearest = np.zeros(len(cluster_dist), int)
    nearest_dist = np.zeros(len(cluster_dist))
    stale, merges = np.arange(len(cluster_dist)), []
    for _ in range(len(cluster_dist) - 1):
        rounded = cluster_dist[stale].round(TIE_DECIMALS)
        nearest[stale], nearest_dist[stale] = rounded.argmin(axis=1), rounded.min(
            axis=1
        )
        left = int(nearest_dist.argmin())
        right = int(nearest[left])
        size = int(sizes[left] + sizes[right])
        merges.append(Merge(left, right, cluster_dist[left, right], size))

        merged_dist = (
            sizes[left] * cluster_dist[left] + sizes[right] * cluster_dist[right]
        ) / size
        cluster_dist[left] = cluster_dist[:, left] = merged_dist
        cluster_dist[right] = cluster_dist[:, right] = nearest_dist[right] = np.inf
        sizes[left], merged_dist = size, merged_dist.round(TIE_DECIMALS)
        stale = np.flatnonzero(
            ((nearest == left) | (nearest == right)) & (merged_dist > nearest_dist)
        )
        nearest[(merged_dist <= nearest_dist) & (nearest > left)] = left
    return merges


def leaf_order(merges: list[Merge]) -> np.ndarray:
    """Return the item indices in left-to-right dendrogram leaf order."""
    members = [[item] for item in range(len(merges) + 1)]
    for merge in merges:
        members[merge.left] += members[merge.right]
    return np.array(members[0])


def k_means(
    points: np.ndarray, centroids: np.ndarray, max_iter: int
) -> tuple[np.ndarray, float]:
    """Run Lloyd's algorithm from the given centroids. Return the final centroids and the sum of squared distances."""
    centroids, labels = centroids.copy(), None
    for _ in range(max_iter):
        prev_labels = labels
        labels = np.concatenate(
            [
                chunk.argmin(axis=1)
                for chunk in iter_squared_distances(points, centroids)
            ]
        )
        if prev_labels is not None and (prev_labels == labels).all():
            break
        sums = np.zeros_like(centroids)
        sizes = np.bincount(labels, minlength=len(centroids))
        np.add.at(sums, labels, points)
        centroids[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return centroids, ((points - centroids[labels]) ** 2).sum()
