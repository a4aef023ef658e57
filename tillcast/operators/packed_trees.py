"""Histogram-based training of Spark ML tree ensembles on datasets too large for the built-in trainer.

Spark ML keeps several hundred bytes of objects per row, and rereads them from disk for every level of every tree
once they exceed executor memory. This module runs the same algorithm on cached blocks with one byte per feature: tasks
count rows and sum targets per node and bin, Spark merges those histograms, and the best splits are chosen from the
totals. Features with few bins are bundled into one byte and aggregated together.

Training uses every row. Targets are fixed-point integers and sampling is seeded by each row's key, so the trees are
independent of row order and partitioning.
"""

from __future__ import annotations

import math
import operator
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cache, cached_property, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.ml import Estimator, Transformer
from pyspark.ml.regression import GBTRegressor, RandomForestRegressor
from pyspark.serializers import BatchedSerializer, CPickleSerializer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.sources import files
from tillcast.sources.tree_models import Node, Tree, to_spark_model
from tillcast.sources.workspace import (
    materialize,
    releasing_intermediates,
    get_checkpoint_folder,
)

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCK_ROWS = 120_000

# Every task emits a full histogram per pass, so use few tasks, with up to about this many rows each.
TASK_ROWS = 4_000_000

# As in Spark ML, the candidate thresholds are quantiles of a sample.
EDGE_SAMPLE_ROWS = 100_000

# Maximum number of histogram bins (16 bytes each) per pass. Wider tree levels take several passes.
BINS_PER_PASS = 1_500_000

# The lineage of the residuals grows with every boosted tree, so checkpoint periodically to truncate it.
TREES_PER_CHECKPOINT = 25

# Fixed-point resolution of the targets. At this scale, the logarithm of any double fits in 32 bits.
_FIXED_POINT_UNIT = 2.0**-20
_RANDOM_DRAW_RANGE = 2**16

# Up to this depth, evaluating every split on all rows is cheaper than looking up each row's split.
_TOP_LEVELS = 7

# With few edges, bin values by direct comparison. Otherwise, use a lookup grid with this many cells.
_FEW_EDGES_THRESHOLD = 8
_GRID_CELLS = 2**14


class _BinLayout(NamedTuple):
    """Bin counts per feature, and the feature ``bundles`` whose bins are each packed into one mixed-radix code."""

    sizes: Sequence[int]
    bundles: list[list[int]]

    @classmethod
    def of(cls, edges: Sequence[np.ndarray]) -> _BinLayout:
        layout = cls([len(feature_edges) + 1 for feature_edges in edges], [])
        for feature in sorted(
            range(len(edges)), key=lambda feature: -layout.sizes[feature]
        ):
            candidates = [
                bundle
                for bundle in layout.bundles
                if math.prod(layout.shape([*bundle, feature])) <= 256
            ]
            if candidates:
                candidates[0].append(feature)
            else:
                layout.bundles.append([feature])
        return layout

    @property
    def code_type(self) -> np.dtype:
        return np.min_scalar_type(max(self.sizes) - 1)

    def shape(self, features: Sequence[int]) -> list[int]:
        return [self.sizes[feature] for feature in features]

    def encode(self, bins: Sequence[np.ndarray]) -> np.ndarray:
        """Encode per-feature bin indices as per-bundle codes."""
        codes = np.zeros((len(self.bundles), len(bins[0])), self.code_type)
        for feature, (bundle_id, stride) in self.digits().items():
            codes[bundle_id] += bins[feature].astype(self.code_type) * stride
        return codes

    def digits(self) -> dict[int, tuple[int, int]]:
        """Map each feature to its bundle index and its stride within the bundle's code."""
        return {
            feature: (bundle_id, math.prod(self.shape(bundle[position + 1 :])))
            for bundle_id, bundle in enumerate(self.bundles)
            for position, feature in enumerate(bundle)
        }

    def by_bin(self, bundle_totals: Sequence[np.ndarray]) -> np.ndarray:
        """Convert each bundle's totals by node and code into totals by node and bin for all features."""
        totals = {}
        for bundle, cells in zip(self.bundles, bundle_totals):
            for position, feature in enumerate(bundle):
                reshaped = cells.reshape(
                    len(cells),
                    math.prod(self.shape(bundle[:position])),
                    self.sizes[feature],
                    -1,
                )
                totals[feature] = reshaped.sum(axis=(1, 3))
        return np.hstack([totals[feature] for feature in sorted(totals)])


class _Block(NamedTuple):
    """A block of training rows: per-bundle ``codes``, regression targets and key hashes."""

    codes: np.ndarray
    targets: np.ndarray
    keys: np.ndarray


class _Split(NamedTuple):
    """A tree split. Rows go right if their code in ``bundle``, modulo ``modulus`` if set, exceeds ``last_left_code``.

    Each child is either another split or an index into ``_CompiledTree.ends``.
    """

    bundle: int
    modulus: int | None
    last_left_code: int
    left: _Split | int
    right: _Split | int


class _CompiledTree(NamedTuple):
    """A tree compiled for vectorized traversal: nested ``top`` splits, and per-node arrays for deeper levels.

    ``ends`` holds the nodes at which the top splits terminate. A right child directly follows its left sibling, and
    a leaf points to itself. A node's ``rule`` is an offset into ``goes_right``, which has one entry from there for
    each code of the node's ``bundle``.
    """

    top: _Split | int
    ends: np.ndarray
    bundle: np.ndarray
    rule: np.ndarray
    left: np.ndarray
    goes_right: np.ndarray
    depth: int

    @classmethod
    def of(cls, tree: Tree, layout: _BinLayout) -> _CompiledTree:
        digits = layout.digits()
        codes = np.arange(max(256, *layout.sizes))
        rules = {}
        node_table = []
        terminal_ids = []

        def compile_split(node_id: int) -> _Split | int:
            node = tree[node_id]
            if not node.left or node.depth == _TOP_LEVELS:
                terminal_ids.append(node_id)
                return len(terminal_ids) - 1
            bundle, stride = digits[node.feature]
            modulus = (
                None
                if layout.bundles[bundle][0] == node.feature
                else stride * layout.sizes[node.feature]
            )
            return _Split(
                bundle,
                modulus,
                (node.last_left_bin + 1) * stride - 1,
                compile_split(node.left),
                compile_split(node.left + 1),
            )

        for node_id, node in enumerate(tree):
            feature, split_bin = (
                (node.feature, node.last_left_bin) if node.left else (0, len(codes))
            )
            rule = rules.setdefault((feature, split_bin), len(rules))
            node_table.append(
                (digits[feature][0], rule * len(codes), node.left or node_id)
            )
        goes_right = [
            codes // digits[feature][1] % layout.sizes[feature] > split_bin
            for feature, split_bin in rules
        ]
        top = compile_split(0)
        depth = max(node.depth for node in tree)
        return cls(
            top,
            np.array(terminal_ids),
            *np.array(node_table).T.copy(),
            np.concatenate(goes_right),
            depth,
        )

    def at_leaves(self, node_values: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """Route each row of a block to its leaf and return that leaf's entry in ``node_values``."""
        get_remainders = cache(partial(_remainders, codes))
        terminals = np.broadcast_to(
            _route_rows(self.top, get_remainders), codes.shape[1]
        )
        if self.depth <= _TOP_LEVELS:
            return node_values.take(self.ends).take(terminals)
        rows = np.arange(codes.shape[1])
        offsets = self.bundle * codes.shape[1]
        nodes = self.ends.take(terminals)
        for _ in range(_TOP_LEVELS, self.depth):
            code_indices = offsets.take(nodes)
            rule_indices = self.rule.take(nodes)
            code_indices += rows
            rule_indices += codes.take(code_indices)
            nodes = self.left.take(nodes)
            nodes += self.goes_right.take(rule_indices)
        return node_values.take(nodes)


class _HistogramRequest(NamedTuple):
    """A request for the histograms of one tree's ``nodes``, with their output indices in ``places``."""

    paths: _CompiledTree
    salt: int
    nodes: Sequence[int]
    places: Sequence[int]


def can_fit(estimator: Estimator) -> bool:
    """Return whether the estimator is an unweighted random forest or squared-error GBT with a feature fraction."""
    if type(estimator) is GBTRegressor:
        if estimator.getLossType() != "squared" or estimator.isSet(
            "validationIndicatorCol"
        ):
            return False
    elif type(estimator) is not RandomForestRegressor:
        return False
    return (
        not estimator.isSet("weightCol") and "." in estimator.getFeatureSubsetStrategy()
    )


@releasing_intermediates()
def fit(
    estimator: GBTRegressor | RandomForestRegressor,
    rows: DataFrame,
    inputs: Sequence[Column],
    label: Column,
    key: Sequence[str],
    row_count: int,
    map_examples: Callable[..., DataFrame] | None = None,
) -> Transformer:
    """Fit the estimator to a log-scale ``label`` using squared error. Inputs must not be null.

    ``map_examples`` is an optional cheaper replacement for ``mapInArrow`` over the inputs, label and key hash.
    Given a third argument (m, n), it samples only the rows whose key's ``xxhash64`` modulo n is below m.
    """
    spark = rows.sparkSession
    get_checkpoint_folder(spark)
    if map_examples:
        names = rows.select(*inputs).columns
        ddl = ", ".join(f"{name} DOUBLE" for name in names)
        sample_ratio = (EDGE_SAMPLE_ROWS, row_count)
        sample = map_examples(
            lambda batches: (batch.select(names) for batch in batches),
            ddl,
            sample_ratio,
        )
    else:
        sample = rows.filter(
            F.pmod(F.xxhash64(*key), F.lit(row_count)) < EDGE_SAMPLE_ROWS
        ).select(*inputs)
        map_examples = rows.select(
            *inputs, label, F.hash(*key).alias("key_hash")
        ).mapInArrow
    edges = [
        _compute_bin_edges(column.to_numpy(), estimator.getMaxBins())
        for column in sample.toArrow().columns
    ]
    # Materialize the blocks for the duration of the fit to avoid chaining two Python workers in one task.
    packed = materialize(
        map_examples(partial(_pack, edges), "codes BINARY, targets BINARY, keys BINARY")
    )
    cores = spark.sparkContext.defaultParallelism
    grower = _TreeGrower(spark, estimator, edges)
    num_partitions = cores * math.ceil(row_count / TASK_ROWS / cores)
    blocks = packed.coalesce(num_partitions).rdd.map(
        partial(_unpack, grower.layout.code_type)
    )
    trees, weights = (
        grower.boost(blocks)
        if isinstance(estimator, GBTRegressor)
        else grower.bag(blocks)
    )
    return to_spark_model(spark, estimator, trees, weights, len(edges))


@dataclass(frozen=True)
class _TreeGrower:
    """Trains trees with an estimator's parameters on blocks binned by each feature's ``edges``."""

    spark: SparkSession
    estimator: GBTRegressor | RandomForestRegressor
    edges: Sequence[np.ndarray]

    def bag(self, blocks: RDD) -> tuple[list[Tree], list[float]]:
        """Train the independent trees of a random forest, sharing passes over the data."""
        try:
            trees = self._grow(
                blocks.persist(StorageLevel.MEMORY_AND_DISK),
                range(self.estimator.getNumTrees()),
                _FIXED_POINT_UNIT,
            )
        finally:
            blocks.unpersist()
        return trees, [1.0] * len(trees)

    def boost(self, blocks: RDD) -> tuple[list[Tree], list[float]]:
        """Train gradient-boosted trees.

        As in Spark ML, the first tree fits the label with weight 1, and each later tree fits twice the residual.
        The blocks are cached once. Only the residuals, four bytes per row, are cached again for each tree.
        """
        trees, weights, residuals, checkpoint_cleanups = [], [], [], []
        blocks = training_blocks = _unbatch(blocks).persist(
            StorageLevel.MEMORY_AND_DISK
        )
        try:
            for tree_id in range(self.estimator.getMaxIter()):
                if tree_id:
                    corrections = np.rint(
                        [
                            weights[-1] * node.mean / _FIXED_POINT_UNIT
                            for node in trees[-1]
                        ]
                    ).astype(np.int32)
                    new_residuals = training_blocks.map(
                        partial(
                            _update_residuals,
                            _CompiledTree.of(trees[-1], self.layout),
                            corrections,
                        )
                    )
                    residuals.append(
                        _unbatch(new_residuals).persist(StorageLevel.MEMORY_AND_DISK)
                    )
                    if tree_id % TREES_PER_CHECKPOINT == 0:
                        residuals[-1].checkpoint()
                    training_blocks = blocks.zip(residuals[-1]).map(
                        lambda pair: pair[0]._replace(targets=pair[1])
                    )
                trees += self._grow(
                    training_blocks,
                    [tree_id],
                    2 * _FIXED_POINT_UNIT if tree_id else _FIXED_POINT_UNIT,
                )
                weights.append(self.estimator.getStepSize() if tree_id else 1.0)

                if len(residuals) > 1:
                    residuals.pop(0).unpersist()
                if tree_id and residuals[-1].isCheckpointed():
                    checkpoint_cleanups.append(
                        files.delete_on_exit(
                            self.spark, residuals[-1].getCheckpointFile()
                        )
                    )
                if len(checkpoint_cleanups) > 1:
                    checkpoint_cleanups.pop(0)()
        finally:
            for cleanup in [
                *[rdd.unpersist for rdd in (blocks, *residuals)],
                *checkpoint_cleanups,
            ]:
                cleanup()
        return trees, weights

    def _grow(self, blocks: RDD, tree_ids: Iterable[int], scale: float) -> list[Tree]:
        """Grow the given trees using histogram subtraction.

        Only a split's smaller child is aggregated, since subtracting it from the parent gives the sibling's histogram.
        The deepest splits are processed first, which bounds the number of pending histograms.
        """
        trees = {tree_id: [Node(depth=0, rows=0, mean=0.0)] for tree_id in tree_ids}
        nodes_per_pass = max(1, BINS_PER_PASS // self._bounds[-1])
        pending = []

        def expand_node(tree_id: int, node_id: int, histogram: np.ndarray) -> None:
            node = trees[tree_id][node_id]
            self._split(trees[tree_id], node, histogram, scale, tree_id)
            if node.left and node.depth + 1 < self.estimator.getMaxDepth():
                children = sorted(
                    (node.left, node.left + 1),
                    key=lambda child: trees[tree_id][child].rows,
                )
                pending.append((tree_id, *children, histogram))

        for tree_id, histogram in zip(
            trees, self._count(blocks, trees, [(tree_id, 0) for tree_id in trees])
        ):
            expand_node(tree_id, 0, histogram)
        while pending:
            batch, pending[-nodes_per_pass:] = pending[-nodes_per_pass:], []
            histograms = self._count(blocks, trees, [entry[:2] for entry in batch])
            for (
                tree_id,
                smaller_child,
                larger_child,
                parent_histogram,
            ), histogram in zip(batch, histograms):
                expand_node(tree_id, smaller_child, histogram)
                expand_node(tree_id, larger_child, parent_histogram - histogram)
        return list(trees.values())

    def _count(
        self,
        blocks: RDD,
        trees: dict[int, Tree],
        requested_nodes: Sequence[tuple[int, int]],
    ) -> np.ndarray:
        """Compute histograms for the requested (tree id, node id) pairs in one pass over the data."""
        nodes_by_tree: dict[int, list[tuple[int, int]]] = {}
        for output_index, (tree_id, node_id) in enumerate(requested_nodes):
            nodes_by_tree.setdefault(tree_id, []).append((node_id, output_index))
        requests = []
        for tree_id, entries in nodes_by_tree.items():
            compiled_tree = _CompiledTree.of(trees[tree_id], self.layout)
            salt = int(self._random(tree_id).integers(2**32))
            requests.append(
                _HistogramRequest(compiled_tree, salt, *np.array(entries).T)
            )
        histograms = blocks.mapPartitions(
            partial(_build_histograms, requests, self.layout, self._copies)
        )
        if (
            blocks.getNumPartitions() * len(requested_nodes) * self._bounds[-1]
            <= BINS_PER_PASS
        ):
            return histograms.reduce(operator.add)
        return histograms.treeReduce(operator.add)

    def _split(
        self, tree: Tree, node: Node, histogram: np.ndarray, scale: float, tree_id: int
    ) -> None:
        """Apply the best split among the node's sampled features, if it reduces the squared error."""
        rows, total = histogram[:, : self._bounds[1]].sum(axis=1).tolist()
        node.rows, node.mean = rows, scale * total / max(rows, 1)
        features = np.repeat(np.arange(len(self.edges)), np.diff(self._bounds))
        left_rows, left_total = histogram.cumsum(axis=1) - np.outer(
            [rows, total], features
        )
        subset_size = math.ceil(
            float(self.estimator.getFeatureSubsetStrategy()) * len(self.edges)
        )
        feature_mask = (
            self._random(tree_id, node.position).permutation(len(self.edges))
            < subset_size
        )
        has_min_instances = (
            np.minimum(left_rows, rows - left_rows)
            >= self.estimator.getMinInstancesPerNode()
        )
        candidates = np.flatnonzero(feature_mask[features] & has_min_instances)
        if not candidates.size or node.depth >= self.estimator.getMaxDepth():
            return

        sizes = np.array([left_rows[candidates], rows - left_rows[candidates]])
        means = (
            scale
            * np.array([left_total[candidates], total - left_total[candidates]])
            / sizes
        )
        gains = (sizes / rows).prod(axis=0) * (means[0] - means[1]) ** 2
        best = gains.argmax()
        if gains[best] > 0:
            node.gain, node.left, node.feature = (
                float(gains[best]),
                len(tree),
                int(features[candidates[best]]),
            )
            node.last_left_bin = int(candidates[best]) - self._bounds[node.feature]
            node.threshold = float(self.edges[node.feature][node.last_left_bin])
            for side, (size, mean) in enumerate(
                zip(sizes[:, best].tolist(), means[:, best].tolist())
            ):
                tree.append(
                    Node(node.depth + 1, size, mean, position=2 * node.position + side)
                )

    def _random(self, *seed_parts: int) -> np.random.Generator:
        return np.random.default_rng([self.estimator.getSeed() % 2**64, *seed_parts])

    @cached_property
    def layout(self) -> _BinLayout:
        """The layout of feature bins within the blocks."""
        return _BinLayout.of(self.edges)

    @cached_property
    def _bounds(self) -> list[int]:
        """The start offset of each feature's bins in a histogram, followed by the total bin count."""
        return np.cumsum([0, *[len(edges) + 1 for edges in self.edges]]).tolist()

    @cached_property
    def _copies(self) -> np.ndarray:
        """A lookup table from a row's uniform random draw to the number of times a tree samples the row."""
        rate = self.estimator.getSubsamplingRate()
        draws = (np.arange(_RANDOM_DRAW_RANGE) + 0.5) / _RANDOM_DRAW_RANGE
        if (
            isinstance(self.estimator, GBTRegressor)
            or not self.estimator.getBootstrap()
        ):
            return (draws < rate).astype(np.uint8)
        poisson_pmf = [math.exp(-rate) * rate**k / math.factorial(k) for k in range(16)]
        return np.searchsorted(np.cumsum(poisson_pmf), draws).astype(np.uint8)


def _compute_bin_edges(values: np.ndarray, max_bins: int) -> np.ndarray:
    """Return midpoints between distinct values, reduced to roughly equal-frequency bins if ``max_bins`` is exceeded."""
    distinct, counts = np.unique(values, return_counts=True)
    midpoints = distinct[:-1] / 2 + distinct[1:] / 2
    if len(distinct) <= max_bins:
        return midpoints
    quantile_indices = np.searchsorted(
        counts.cumsum(), np.arange(1, max_bins) * len(values) / max_bins
    )
    return midpoints[np.unique(quantile_indices.clip(max=len(midpoints) - 1))]


def _make_binner(edges: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
    """Build a faster ``edges.searchsorted`` that limits binary search to values sharing a grid cell with an edge."""
    if not np.isfinite(edges).all():
        return edges.searchsorted

    def bin_by_comparison(values: np.ndarray) -> np.ndarray:
        bins = np.full(len(values), len(edges), np.uint8)
        for edge in edges:
            bins -= (values <= edge).view(np.uint8)
        return bins

    if len(edges) <= _FEW_EDGES_THRESHOLD:
        return bin_by_comparison
    width = (float(edges[-1]) - float(edges[0])) / _GRID_CELLS
    low = float(edges[0]) - 2 * width
    high = float(edges[-1]) + 2 * width
    if not (width and math.isfinite(high - low)):
        return edges.searchsorted

    def to_cells(values: np.ndarray) -> np.ndarray:
        return ((np.fmin(values.clip(low, high), high) - low) / width).astype(np.intp)

    cell_to_bin = (
        to_cells(edges)
        .searchsorted(np.arange(int((high - low) / width) + 1))
        .astype(np.int32)
    )
    cell_to_bin[to_cells(edges)] = -1

    def bin_by_grid(values: np.ndarray) -> np.ndarray:
        bins = cell_to_bin.take(to_cells(values))
        near_edge_indices = np.flatnonzero(bins < 0)
        bins[near_edge_indices] = edges.searchsorted(values.take(near_edge_indices))
        return bins

    return bin_by_grid


def _pack(
    edges: Sequence[np.ndarray], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    layout = _BinLayout.of(edges)
    binners = [_make_binner(feature_edges) for feature_edges in edges]

    def pack_batch(batch: pa.RecordBatch) -> _Block:
        *inputs, labels, keys = (
            column.to_numpy(zero_copy_only=False) for column in batch.columns
        )
        bins = [binner(values) for binner, values in zip(binners, inputs)]
        return _Block(
            layout.encode(bins),
            np.rint(labels / _FIXED_POINT_UNIT).astype(np.int32),
            keys,
        )

    for chunks in _group_into_blocks(map(pack_batch, batches)):
        yield pa.record_batch(
            [[np.hstack(parts).tobytes()] for parts in zip(*chunks)], _Block._fields
        )


def _group_into_blocks(chunks: Iterator[_Block]) -> Iterator[list[_Block]]:
    buffer, row_count = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        row_count += len(chunk.keys)
        if row_count >= BLOCK_ROWS:
            yield buffer
            buffer, row_count = [], 0
    if row_count:
        yield buffer


def _unpack(code_type: np.dtype, packed: Sequence[bytes]) -> _Block:
    codes, targets, keys = map(np.frombuffer, packed, (code_type, np.int32, np.uint32))
    return _Block(codes.reshape(-1, len(keys)), targets, keys)


def _remainders(codes: np.ndarray, bundle: int, modulus: int | None) -> np.ndarray:
    # NumPy uses SIMD for integer division but not for modulo.
    return (
        codes[bundle] - codes[bundle] // modulus * modulus if modulus else codes[bundle]
    )


def _route_rows(
    split: _Split | int, get_remainders: Callable[[int, int | None], np.ndarray]
) -> np.ndarray | int:
    """Return the index into ``_CompiledTree.ends`` that each row would reach starting from ``split``."""
    if isinstance(split, int):
        return split
    left = _route_rows(split.left, get_remainders)
    right = _route_rows(split.right, get_remainders)
    terminals = (
        get_remainders(split.bundle, split.modulus) > split.last_left_code
    ).view(np.uint8)
    right -= left
    terminals *= right
    terminals += left
    return terminals


def _draw_random_ints(keys: np.ndarray, salt: int) -> np.ndarray:
    """Hash each key to an integer below ``_RANDOM_DRAW_RANGE``. Different salts give uncorrelated values."""
    mixed = (keys ^ np.uint32(salt)) * np.uint32(0x85EBCA6B)
    return ((mixed ^ (mixed >> 15)) * np.uint32(0xC2B2AE35)) >> 16


def _build_histograms(
    requests: Sequence[_HistogramRequest],
    layout: _BinLayout,
    copies: np.ndarray,
    blocks: Iterator[_Block],
) -> Iterator[np.ndarray]:
    """Yield a partition's row counts and target sums per requested node and bin.

    Both are accumulated in one operation, as the real and imaginary parts of complex numbers.
    Integers of this magnitude are represented exactly.
    """
    widths = [math.prod(layout.shape(bundle)) for bundle in layout.bundles]
    histograms = [
        np.zeros((len(widths), len(request.nodes), max(widths)), complex)
        for request in requests
    ]
    no_sampling = bool((copies == 1).all())
    for block in blocks:
        for (compiled_tree, salt, nodes, _), bundle_totals in zip(requests, histograms):
            node_offsets = np.full(len(compiled_tree.left), -1, np.int32)
            node_offsets[nodes] = np.arange(len(nodes)) * max(widths)
            offsets = compiled_tree.at_leaves(node_offsets, block.codes)
            sample_counts = (
                None
                if no_sampling
                else copies.take(_draw_random_ints(block.keys, salt))
            )
            rows = np.flatnonzero(
                offsets >= 0 if no_sampling else (offsets >= 0) & (sample_counts > 0)
            )
            increments = np.empty(len(rows), complex)
            cell_indices = np.empty(len(rows), np.intp)
            increments.real = 1 if no_sampling else sample_counts.take(rows)
            np.multiply(increments.real, block.targets.take(rows), out=increments.imag)
            offsets = offsets.take(rows).astype(
                np.min_scalar_type(bundle_totals[0].size - 1)
            )
            for codes, cells in zip(block.codes, bundle_totals):
                cell_indices[:] = offsets + (
                    codes if len(rows) == len(codes) else codes.take(rows)
                )
                np.add.at(cells.reshape(-1), cell_indices, increments)
    totals = np.zeros(
        (sum(len(request.nodes) for request in requests), 2, sum(layout.sizes)),
        np.int64,
    )
    for request, bundle_totals in zip(requests, histograms):
        bin_totals = layout.by_bin(
            [cells[:, :width] for cells, width in zip(bundle_totals, widths)]
        )
        totals[request.places, 0], totals[request.places, 1] = (
            bin_totals.real,
            bin_totals.imag,
        )
    yield totals


def _update_residuals(
    paths: _CompiledTree, corrections: np.ndarray, block: _Block
) -> np.ndarray:
    return block.targets - paths.at_leaves(corrections, block.codes)


def _unbatch(items: RDD) -> RDD:
    """Reserialize with batch size 1. Otherwise ``zip`` would pass both RDDs through Python to align batch sizes."""
    return items._reserialize(BatchedSerializer(CPickleSerializer(), 1))
