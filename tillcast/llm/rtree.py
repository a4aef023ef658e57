"""An R-tree over count vectors that prunes searches using an upper bound on set overlap."""

from fractions import Fraction
from typing import NamedTuple

import numpy as np

from tillcast.llm.arrays import expand_ranges

FAN_OUT = 8


class Points(NamedTuple):
    """Sets represented as points: each set's element count per hash bucket, and its total size."""

    counts: np.ndarray
    sizes: np.ndarray


class CountTree:
    """A bulk-loaded R-tree. Each node stores its bounding box's upper corner and its minimum set size.

    Within each bucket, the overlap of two sets is at most the smaller of their counts. Summing the element-wise
    minimum of a point and a box's upper corner therefore bounds its overlap with every set in the box.
    """

    def __init__(self, points: Points):
        self._order = _bulk_load_order(points.counts, np.arange(len(points.sizes)))
        self._levels = [Points(points.counts[self._order], points.sizes[self._order])]
        while len((top_level := self._levels[0]).sizes) > 1:
            starts = np.arange(0, len(top_level.sizes), FAN_OUT)
            boxes = Points(
                np.maximum.reduceat(top_level.counts, starts),
                np.minimum.reduceat(top_level.sizes, starts),
            )
            self._levels.insert(0, boxes)

    def search(
        self, probes: Points, threshold: Fraction
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return probe indices, point indices and Jaccard upper bounds for pairs that may meet the threshold."""
        probe_idx = np.arange(len(probes.sizes))
        node_idx = np.zeros(len(probes.sizes), np.int64)
        for level in self._levels:
            n_children = np.minimum(FAN_OUT, len(level.sizes) - node_idx * FAN_OUT)
            probe_idx = np.repeat(probe_idx, n_children)
            node_idx = expand_ranges(node_idx * FAN_OUT, n_children)
            overlap = np.minimum(probes.counts[probe_idx], level.counts[node_idx]).sum(
                axis=1
            )
            union = probes.sizes[probe_idx] + np.maximum(
                level.sizes[node_idx] - overlap, 0
            )
            may_match = overlap * threshold.denominator >= union * threshold.numerator
            probe_idx = probe_idx[may_match]
            node_idx = node_idx[may_match]
            upper_bound = (overlap / union)[may_match]
        return probe_idx, self._order[node_idx], upper_bound


def _bulk_load_order(counts: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Order points so that neighbours share nodes, by recursively splitting along the widest dimension."""
    if len(indices) <= FAN_OUT:
        return indices
    indices = indices[
        np.argsort(
            counts[indices, np.ptp(counts[indices], axis=0).argmax()], kind="stable"
        )
    ]
    split = 1 << ((len(indices) - 1).bit_length() - 1)
    return np.concatenate(
        [
            _bulk_load_order(counts, indices[:split]),
            _bulk_load_order(counts, indices[split:]),
        ]
    )
