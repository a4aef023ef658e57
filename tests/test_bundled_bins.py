"""Tests for bundling low-cardinality features into a single byte."""

import numpy as np

from tillcast.operators import packed_trees
from tillcast.sources.tree_models import Node


def test_bundled_features_have_separate_histograms():
    bin_counts = [7, 256, 2, 1, 12, 31, 4]
    rng = np.random.default_rng(1)
    layout = packed_trees._BinLayout.of(
        [np.arange(num_bins - 1) for num_bins in bin_counts]
    )
    bins = [rng.integers(num_bins, size=900) for num_bins in bin_counts]
    targets = rng.integers(-(2**30), 2**30, 900)
    block = packed_trees._Block(layout.encode(bins), targets, np.zeros(900, np.uint32))
    assert block.codes.nbytes == 3 * 900

    tree = [
        Node(0, 900, 0.0, left=1, feature=0, last_left_bin=2),
        Node(1, 0, 0.0),
        Node(1, 0, 0.0),
    ]
    request = packed_trees._HistogramRequest(
        packed_trees._CompiledTree.of(tree, layout), 0, [2], [0]
    )
    ((histograms,),) = packed_trees._build_histograms(
        [request], layout, np.ones(2**16, np.uint8), [block]
    )
    for actual, weights in zip(histograms, (bins[0] > 2, (bins[0] > 2) * targets)):
        expected = [
            np.bincount(feature_bins, weights, num_bins)
            for feature_bins, num_bins in zip(bins, bin_counts)
        ]
        np.testing.assert_array_equal(actual, np.concatenate(expected))
