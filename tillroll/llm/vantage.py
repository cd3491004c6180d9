"""Vantage-point trees (Yianilos, 1993) over 64-bit fingerprints, for finding all pairs within a Hamming radius.

A node splits its points by their distance to a vantage point. By the triangle inequality, the distances of two close
points differ by at most the distance between them, so it is enough for the two sides to overlap by that much: every
close pair then lies entirely on one side, and no comparisons across sides are needed.

Distances over all 64 bits concentrate so tightly around 32 that an overlap of 4 would contain over a third of the
points and prune almost nothing. The bits are therefore partitioned into bands, each with its own tree. Two fingerprints
within the radius differ in at most one bit of some band, and that band's tree needs an overlap of only 1.
"""

from collections.abc import Iterator, Sequence
from itertools import count
from typing import NamedTuple

import numpy as np

BITS = 64

_LEAF_SIZE = 320
_VANTAGE_TRIALS = 4
# Limits on the fraction of a node's pairs remaining after a split: to stop searching early, and to split at all.
_GOOD_SPLIT, _USEFUL_SPLIT = 0.75, 0.97
_PAIRS_PER_CHUNK = 1 << 20


class Band(NamedTuple):
    """A bit `mask` for measuring Hamming distance, and the distance (`reach`) within which pairs must share a leaf."""

    mask: np.uint64
    reach: int

    def distances(self, points: np.ndarray, vantage: np.uint64) -> np.ndarray:
        return np.bitwise_count((points ^ vantage) & self.mask)


class _Split(NamedTuple):
    band: Band
    vantage: np.uint64
    boundary: int

    def sides(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        distances = self.band.distances(points, self.vantage)
        return distances <= self.boundary + self.band.reach, distances > self.boundary


def build_forest_bands(radius: int) -> list[tuple[Band, Band]]:
    """Return each tree's band, with a full-fingerprint fallback for points that the band cannot separate.

    To exceed the `reach` of every band, two fingerprints must differ in more than `radius` bits.
    """
    num_trees = radius // 2 + 1
    masks = [
        sum(1 << bit for bit in range(tree_id, BITS, num_trees))
        for tree_id in range(num_trees)
    ]
    full_band = Band(np.uint64(2**BITS - 1), radius)
    return [
        (Band(np.uint64(mask), min(1, radius - 2 * tree_id)), full_band)
        for tree_id, mask in enumerate(masks)
    ]


class VantageTree:
    """A tree that splits `points` until each leaf has at most `leaf_size` of them or no split prunes enough pairs.

    Regardless of the points it was built on, any two fingerprints within the `reach` of all `bands` share a leaf.
    """

    def __init__(self, points: np.ndarray, bands: Sequence[Band], leaf_size: int):
        self._branches: dict[int, tuple[_Split, tuple[int, int]]] = {}
        rng = np.random.default_rng(0)
        node_ids = count(1)
        stack = [(0, points)]
        while stack:
            node, members = stack.pop()
            if len(members) > leaf_size and (
                split := _choose_split(members, bands, rng)
            ):
                children = next(node_ids), next(node_ids)
                self._branches[node] = split, children
                stack += [
                    (child, members[side])
                    for child, side in zip(children, split.sides(members))
                ]

    def route(self, points: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Yield the id of each leaf that any of `points` is routed to, along with those points."""
        stack = [(0, points)]
        while stack:
            node, members = stack.pop()
            if node not in self._branches:
                yield node, members
                continue
            split, children = self._branches[node]
            stack += [
                (child, members[side])
                for child, side in zip(children, split.sides(members))
                if side.any()
            ]


def _choose_split(
    points: np.ndarray, bands: Sequence[Band], rng: np.random.Generator
) -> _Split | None:
    """Try a few vantage points and return the split that leaves the fewest pairs. Its boundary is near the median."""
    best_split, best_cost = None, _USEFUL_SPLIT
    for band in bands:
        for vantage in points[rng.integers(len(points), size=_VANTAGE_TRIALS)]:
            cdf = np.bincount(
                band.distances(points, vantage), minlength=2 * BITS
            ).cumsum() / len(points)
            costs = cdf[band.reach : band.reach + BITS] ** 2 + (1 - cdf[:BITS]) ** 2
            if costs.min() < best_cost:
                best_split = _Split(band, vantage, int(costs.argmin()))
                best_cost = costs.min()
            if best_cost <= _GOOD_SPLIT:
                return best_split
    return best_split


def find_spanning_edges(
    points: np.ndarray, bands: Sequence[Band], radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return at most one edge per point, with the same components as all pairs within `radius` that share a leaf."""
    points = np.unique(points)
    parents = np.arange(len(points))
    for _, leaf in VantageTree(points, bands, _LEAF_SIZE).route(points):
        chunk_size = _PAIRS_PER_CHUNK // len(leaf) + 1
        for start in range(0, len(leaf), chunk_size):
            within_radius = (
                np.bitwise_count(leaf[start : start + chunk_size, None] ^ leaf[start:])
                <= radius
            )
            if np.count_nonzero(within_radius) > len(within_radius):
                point_indices = np.searchsorted(points, leaf[start:])
                _union_components(
                    parents,
                    *(point_indices[side] for side in np.nonzero(within_radius)),
                )
    non_roots = np.flatnonzero(parents != np.arange(len(points)))
    return points[non_roots], points[_find_roots(parents, non_roots)]


def _union_components(parents: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    while len(left):
        left = _find_roots(parents, left)
        right = _find_roots(parents, right)
        roots_differ = left != right
        left = left[roots_differ]
        right = right[roots_differ]
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))


def _find_roots(parents: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    roots = parents[nodes]
    while ((ancestors := parents[roots]) != roots).any():
        parents[nodes] = roots = ancestors
    return roots
