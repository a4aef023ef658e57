"""Exact Jaccard similarity self-join on word shingles, using R-trees of count vectors.

1. Group documents with identical shingle sets into equivalence classes, each with one representative.
2. Count shingles across the corpus. A shingle unique to one set contributes only to that set's size, and
   sets with too few shared shingles to reach the threshold are pruned.
3. Hash each set's shared shingles into buckets. The vector of bucket counts represents the set as a point.
4. Apply prefix filtering: similar sets share one of their rarest shingles, so these serve as blocking keys.
   Split each block into pages, index each page with an R-tree, and probe it with the block's points.
5. Bound each pair's overlap by the sum of its element-wise minima, and verify the remaining candidate pairs
   against the actual sets.

Shingles are compared by 64-bit hashes. No step samples or caps candidates, so no matching pair is missed.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    flatten_lists,
    to_list_array,
    offsets_to_parent_indices,
    run_start_mask,
    sliced_udf,
    iter_slices,
    sort_into_groups,
    to_struct_array,
)
from tillcast.llm.components import connected_components
from tillcast.llm.corpus import Corpus
from tillcast.llm.exchange import find_duplicate_hashes
from tillcast.llm.rtree import CountTree, Points
from tillcast.llm.scratch import ScratchStorage, materialize_result
from tillcast.llm.words import split_words
from tillcast.operators.skew import find_hot_keys, salted_join


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for the similarity join.

    Two texts match if the Jaccard similarity of their shingle sets is at least ``threshold``.
    ``hash_groups`` and ``page_points`` only affect performance.

    Words are split on ASCII whitespace, and A-Z is lowercased. A text shorter than ``shingle_words`` words
    forms a single shingle. A null text or a text without words has no shingles and never matches.
    """

    threshold: float = 0.75
    shingle_words: int = 5
    hash_groups: int = 64
    page_points: int = 256

    def __post_init__(self) -> None:
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_words, self.hash_groups, self.page_points) < 1
        ):
            raise ValueError(
                "The threshold must be above 0 and at most 1, and all sizes positive"
            )

    @property
    def ratio(self) -> Fraction:
        """The threshold as an integer ratio, so that pairs exactly at the threshold match."""
        return Fraction(self.threshold).limit_denominator(10_000)


class SimilarPairs(NamedTuple):
    """Result of :func:`find_similar_pairs`.

    ``pairs`` has columns ``a``, ``b`` and ``similarity``. ``a`` and ``b`` reference ``class_id`` in ``documents``.
    """

    pairs: DataFrame
    documents: DataFrame


def find_similar_pairs(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> SimilarPairs:
    """Find all similar pairs of distinct shingle sets, and add ``n_shingles`` and ``class_id`` to each document.

    If ids are unique, ``class_id`` is the smallest ``doc_id`` in the class. A text without words has no class.
    The number of pairs is quadratic in the size of a near-duplicate group; :func:`find_near_duplicate_groups`
    avoids enumerating them.
    """
    corpus = Corpus(docs)
    with ScratchStorage() as scratch:
        join = _SimilarityJoin(corpus, config, scratch)
        pairs = materialize_result(join.links(join.unsettled_blocks(), scouting=False))
        rows = corpus.attach(
            materialize_result(
                join.with_classes(join.classes.select("signature", "node"))
            )
        )
    return SimilarPairs(
        pairs, corpus.restore(rows, n_shingles=F.col("size"), class_id=F.col("node"))
    )


def find_near_duplicate_groups(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Add ``n_shingles`` and ``component_id``, the smallest ``doc_id`` in the document's connected component.

    Null ids sort last, so ``component_id`` is null only if every id in the component is null. See
    :class:`SimilarityConfig` for short and empty texts, and :class:`Corpus` for general input handling.
    """
    corpus = Corpus(docs)
    return corpus.restore(
        _assign_components(corpus, config),
        n_shingles=F.col("size"),
        component_id=F.col("first.doc_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row with the smallest id from each group of :func:`find_near_duplicate_groups`.

    Ties between rows with the same id and text are broken arbitrarily.
    """
    corpus = Corpus(docs)
    representatives = _assign_components(corpus, config).filter(
        F.col("row_key") == F.col("first.row_key")
    )
    return corpus.restore(
        representatives
        if corpus.has_unique_ids
        else representatives.dropDuplicates(["row_key"])
    )


def _assign_components(corpus: Corpus, config: SimilarityConfig) -> DataFrame:
    """Return the keyed rows with their shingle set ``size`` and their component's ``first`` document.

    An initial pass (``scouting=True``) verifies only each point's best candidates, which connects groups of
    near duplicates in linear time. An exhaustive pass then covers all pairs that are not yet connected.
    """
    with ScratchStorage() as scratch:
        join = _SimilarityJoin(corpus, config, scratch)
        initial_edges = scratch.store(
            join.links(join.unsettled_blocks(), scouting=True)
        )
        roots = connected_components(initial_edges, scratch)
        unresolved_blocks = scratch.store(join.divided_blocks(roots))
        if not unresolved_blocks.isEmpty():
            additional_edges = scratch.store(
                join.links(unresolved_blocks, scouting=False)
            )
            if not additional_edges.isEmpty():
                roots = connected_components(
                    additional_edges.select("a", "b").union(roots), scratch
                )

        classes = scratch.store(_with_component_label(join.classes, roots))
        representatives = classes.groupBy("label").agg(F.min("first").alias("first"))
        class_components = salted_join(
            classes.select("signature", "label"),
            representatives,
            ["label"],
            spread=F.col("signature"),
        )
        doc_components = join.with_classes(class_components.drop("label"))
        return corpus.attach(
            materialize_result(
                doc_components.select(
                    "row_key", "size", F.coalesce("first", "self").alias("first")
                )
            )
        )


class _SimilarityJoin:
    """Materialized shingle sets and blocks for one corpus. A class's ``node`` is its representative row key."""

    def __init__(
        self, corpus: Corpus, config: SimilarityConfig, scratch: ScratchStorage
    ):
        self._similarity, self._scratch = config, scratch
        shingle_size = config.shingle_words
        signature_udf = sliced_udf(
            lambda texts: _compute_set_signatures(texts, shingle_size),
            "size bigint, signature binary",
        )
        sort_key = F.struct(
            F.col("doc_id").isNull().alias("is_last"), "doc_id", "row_key"
        ).alias("self")
        signatures = corpus.keyed.select(
            "row_key", sort_key, signature_udf("text").alias("set")
        )
        signatures = signatures.select("row_key", "self", "set.*")
        self._documents = scratch.store(
            signatures if corpus.has_unique_ids else signatures.distinct()
        )
        self.classes = scratch.store(
            self._documents.groupBy("signature", "size").agg(
                F.min("row_key").alias("node"),
                F.min("self").alias("first"),
                F.count("*").alias("count"),
            )
        )
        self._hot_classes = find_hot_keys(self.classes, ["signature"])
        self.classes = self.classes.filter(F.col("size") > 0)
        self._sets = self._linkable_sets(corpus)
        self._members = self._blocks()

    def with_classes(self, class_attributes: DataFrame) -> DataFrame:
        """Left-join each document's ``row_key``, ``self`` and ``size`` to the class attributes on ``signature``."""
        return salted_join(
            self._documents,
            class_attributes,
            ["signature"],
            "left",
            self._hot_classes,
            F.col("row_key"),
        )

    def unsettled_blocks(self) -> DataFrame:
        """Return the members of all blocks, with each node labeled as its own component."""
        return self._members.select(
            "block",
            "node",
            F.col("node").alias("label"),
            self._page("count").alias("page"),
            F.lit(0).alias("low"),
        )

    def divided_blocks(self, roots: DataFrame) -> DataFrame:
        """Return the members of blocks that span multiple components.

        A block's largest component gets separate pages, numbered from ``low`` to -1, which are indexed but
        never used as probes.
        """
        members = self._scratch.store(
            _with_component_label(self._members.select("block", "node"), roots)
        )
        component_sizes = members.groupBy("block", "label").count()
        blocks = component_sizes.groupBy("block").agg(
            F.max(F.struct("count", "label")).alias("largest"),
            F.sum("count").alias("total"),
        )
        blocks = blocks.withColumn(
            "others", F.col("total") - F.col("largest.count")
        ).filter(F.col("others") > 0)
        members = salted_join(
            members, blocks, ["block"], hot=self._hot_blocks, spread=F.col("node")
        )
        in_largest_component = F.col("label") == F.col("largest.label")
        page = F.when(in_largest_component, -1 - self._page("largest.count")).otherwise(
            self._page("others")
        )
        min_page = -self._n_pages("largest.count")
        return members.select(
            "block", "node", "label", page.alias("page"), min_page.alias("low")
        )

    def links(self, members: DataFrame, scouting: bool) -> DataFrame:
        """Return verified similar pairs of nodes that share a block but have different component labels.

        Each page probes its own R-tree and those of all lower pages, or only that of page 0 if ``scouting`` is set.
        """
        threshold = self._similarity.ratio
        store = self._scratch.store
        points = members.join(self._sets.select("node", "size", "counts"), "node")
        sorted_points = F.sort_array(
            F.collect_list(F.struct("node", "label", "size", "counts"))
        )
        pages = store(
            points.groupBy("block", "page", "low").agg(sorted_points.alias("points"))
        )
        target_page = F.lit(0) if scouting else F.explode(F.sequence("low", "page"))
        probe_pages = pages.filter(F.col("page") >= 0).select(
            "block", "page", "points", target_page.alias("searched")
        )
        index_pages = pages.select(
            "block", F.col("page").alias("searched"), F.col("points").alias("indexed")
        )
        page_pairs = salted_join(
            probe_pages, index_pages, ["block", "searched"], spread=F.col("page")
        ).select("points", "indexed")
        pairs = store(
            page_pairs.mapInArrow(
                lambda batches: _find_candidate_pairs(batches, threshold, scouting),
                "a bigint, b bigint",
            ).distinct()
        )
        self._scratch.drop(pages)

        hot_nodes = find_hot_keys(
            pairs.select(F.explode(F.array("a", "b")).alias("node"))
            .groupBy("node")
            .count(),
            ["node"],
        )
        for side, other_side in ("ab", "ba"):
            side_sets = self._sets.select("node", "size", "shared").toDF(
                side, f"size_{side}", f"shared_{side}"
            )
            pairs = salted_join(
                pairs, side_sets, [side], hot=hot_nodes, spread=F.col(other_side)
            )
        overlap = F.size(F.array_intersect("shared_a", "shared_b")).cast("long")
        total_size = F.col("size_a") + F.col("size_b")
        matches = pairs.filter(
            overlap * (threshold.numerator + threshold.denominator)
            >= total_size * threshold.numerator
        )
        return matches.select(
            "a", "b", (overlap / (total_size - overlap)).alias("similarity")
        )

    def _linkable_sets(self, corpus: Corpus) -> DataFrame:
        """Return the classes with enough shared shingles to reach the threshold.

        Each row has the set's ``size``, its ``shared`` shingles (rarest first) and their bucket ``counts``.
        """
        shingle_size = self._similarity.shingle_words
        n_buckets = self._similarity.hash_groups
        scratch = self._scratch

        def extract_shingles(
            texts: pa.Array, row_keys: pa.Array
        ) -> tuple[np.ndarray, np.ndarray]:
            doc_indices, (hashes, partition_hashes) = split_words(
                texts, lower=True
            ).shingles(shingle_size, lanes=2)
            return (
                np.stack([row_keys.to_numpy()[doc_indices], hashes]),
                partition_hashes,
            )

        def collect_shingles(
            row_keys: np.ndarray, hashes: np.ndarray
        ) -> list[pa.Array]:
            group_starts = np.flatnonzero(run_start_mask(row_keys))
            return [
                pa.array(row_keys[group_starts]),
                to_list_array(hashes, np.append(group_starts, len(hashes))),
            ]

        def build_count_vectors(shingles: pa.Array) -> pa.Array:
            hashes, offsets = flatten_lists(shingles)
            bucket_indices = (
                offsets_to_parent_indices(offsets) * n_buckets
                + hashes.to_numpy() % n_buckets
            )
            counts = np.bincount(
                bucket_indices, minlength=len(shingles) * n_buckets
            ).astype("<i4")
            return to_binary_array(
                counts.view(np.uint8), np.arange(len(shingles) + 1) * 4 * n_buckets
            )

        shared_shingles = find_duplicate_hashes(
            corpus.keyed.select("text", "row_key"),
            extract_shingles,
            collect_shingles,
            "node bigint, shared array<bigint>",
            width=2,
            expected=self._documents.agg(F.sum("size")).first()[0] or 0,
            report_hash=True,
        )
        candidates = scratch.store(
            shared_shingles.join(self.classes.select("node", "size"), "node").filter(
                self._slack() >= 0
            )
        )

        # So far, shingles shared only within a class counted as shared. Recount across the remaining classes.
        postings = candidates.select(
            "node", "size", F.explode("shared").alias("shingle")
        )
        frequencies = scratch.store(
            postings.groupBy("shingle").count().filter(F.col("count") > 1)
        )
        postings = salted_join(
            postings,
            frequencies,
            ["shingle"],
            hot=find_hot_keys(frequencies, ["shingle"]),
            spread=F.col("node"),
        )
        rarest_first = F.sort_array(F.collect_list(F.struct("count", "shingle")))[
            "shingle"
        ].alias("shared")
        sets = (
            postings.repartition("node")
            .groupBy("node", "size")
            .agg(rarest_first)
            .filter(self._slack() >= 0)
        )
        sets = scratch.store(
            sets.withColumn(
                "counts", sliced_udf(build_count_vectors, "binary")("shared")
            )
        )
        scratch.drop(candidates, frequencies)
        return sets

    def _blocks(self) -> DataFrame:
        """Return a row per ``block`` and ``node`` with the block's ``count``, deduplicating blocks by membership."""
        postings = self._sets.select(
            "node", F.explode(F.slice("shared", 1, self._slack() + 1)).alias("block")
        )
        checksums = [
            F.bit_xor(F.xxhash64(F.lit(name), "node")).alias(name)
            for name in ("left", "right")
        ]
        blocks = postings.groupBy("block").agg(F.count("*").alias("count"), *checksums)
        blocks = self._scratch.store(blocks.filter(F.col("count") > 1))
        self._hot_blocks = find_hot_keys(blocks, ["block"])
        distinct_blocks = (
            blocks.groupBy("count", "left", "right")
            .agg(F.min("block").alias("block"))
            .select("block", "count")
        )
        members = salted_join(
            postings,
            distinct_blocks,
            ["block"],
            hot=self._hot_blocks,
            spread=F.col("node"),
        )
        return self._scratch.store(members)

    def _slack(self) -> Column:
        """Return a set's number of shared shingles minus the minimum overlap required for a match."""
        threshold = self._similarity.ratio
        min_overlap = F.expr(
            f"(size * {threshold.numerator} + {threshold.denominator - 1}) DIV {threshold.denominator}"
        )
        return (F.size("shared") - min_overlap).cast("int")

    def _n_pages(self, count_col: str) -> Column:
        return F.ceil(F.col(count_col) / self._similarity.page_points).cast("int")

    def _page(self, count_col: str) -> Column:
        """Hash a node to a page. Pages may be empty; the exhaustive pass finds any pairs the initial pass misses."""
        return F.pmod(F.hash("node"), self._n_pages(count_col))


def _with_component_label(df: DataFrame, roots: DataFrame) -> DataFrame:
    return (
        df.join(roots, "node", "left")
        .withColumn("label", F.coalesce("root", "node"))
        .drop("root")
    )


def _compute_set_signatures(texts: pa.Array, shingle_size: int) -> pa.Array:
    """Compute each shingle set's size and 128-bit signature (two 64-bit hash sums over its distinct shingles)."""
    doc_indices, hash_lanes = split_words(texts, lower=True).shingles(
        shingle_size, lanes=2
    )
    order, is_group_start = sort_into_groups(doc_indices, hash_lanes[0])
    distinct_indices = order[is_group_start]
    hash_sums = np.zeros((2, len(texts)), np.int64)
    for lane_sums, hashes in zip(hash_sums, hash_lanes):
        np.add.at(lane_sums, doc_indices[distinct_indices], hashes[distinct_indices])
    signatures = to_binary_array(
        hash_sums.T.ravel().view(np.uint8), np.arange(len(texts) + 1) * 16
    )
    return to_struct_array(
        size=np.bincount(doc_indices[distinct_indices], minlength=len(texts)),
        signature=signatures,
    )


def _iter_pages(pages: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, Points]]:
    """Yield the nodes, labels and points of each page."""
    members, offsets = flatten_lists(pages)
    *numeric_fields, counts = members.flatten()
    nodes, labels, sizes = (field.to_numpy() for field in numeric_fields)
    counts = flatten_bytes(counts)[0].view("<i4").reshape(len(nodes), -1)
    for start, end in zip(offsets, offsets[1:]):
        yield nodes[start:end], labels[start:end], Points(
            counts[start:end], sizes[start:end]
        )


def _find_candidate_pairs(
    batches: Iterator[pa.RecordBatch], threshold: Fraction, scouting: bool
) -> Iterator[pa.RecordBatch]:
    """Yield the candidate pairs that the R-tree search does not prune.

    If ``scouting`` is set, keep only each probe's best candidate with a smaller node id and best with a larger one.
    """
    for batch in batches:
        for probe_pages, index_pages in iter_slices(batch.columns, limit=2_000):
            candidates = []
            for (probe_nodes, probe_labels, probes), (
                index_nodes,
                index_labels,
                points,
            ) in zip(_iter_pages(probe_pages), _iter_pages(index_pages)):
                probe_indices, point_indices, bounds = CountTree(points).search(
                    probes, threshold
                )
                cross_component = np.flatnonzero(
                    probe_labels[probe_indices] != index_labels[point_indices]
                )
                pairs = np.stack(
                    [
                        probe_nodes[probe_indices[cross_component]],
                        index_nodes[point_indices[cross_component]],
                    ]
                )
                if scouting:
                    pairs = pairs[
                        :,
                        np.lexsort(
                            [
                                pairs[1],
                                -bounds[cross_component],
                                pairs[0] < pairs[1],
                                pairs[0],
                            ]
                        ),
                    ]
                    pairs = pairs[:, run_start_mask(pairs[0], pairs[0] < pairs[1])]
                candidates.append(pairs)
            pairs = np.concatenate(candidates, axis=1)
            yield pa.record_batch({"a": pairs.min(axis=0), "b": pairs.max(axis=0)})
