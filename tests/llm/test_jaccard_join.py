"""Tests for the Jaccard similarity join, its R-tree index and connected components."""

import random
from fractions import Fraction

import numpy as np

from tests.llm import brute_force
from tests.llm.odd_corpus import documents, apply_random_edits, generate_text
from tillcast.llm.components import connected_components
from tillcast.llm.jaccard_join import (
    SimilarityConfig,
    find_near_duplicate_groups,
    find_similar_pairs,
)
from tillcast.llm.rtree import CountTree, Points
from tillcast.llm.scratch import ScratchStorage

# Few hash groups loosen the pruning bound and small pages create many tiles, so the initial pass misses similar pairs.
STRESS_SIMILARITY = SimilarityConfig(hash_groups=2, page_points=4)


def make_near_duplicate_clusters():
    """Generate near duplicates above and below the similarity threshold, a long chain, and a pair exactly at it."""
    texts = [
        apply_random_edits(generate_text(cluster, 100), variant, variant % 5)
        for cluster in range(3)
        for variant in range(40)
    ]
    words = generate_text("chain", 400).split()
    texts += [" ".join(words[start : start + 80]) for start in range(0, 320, 8)]
    texts += [
        generate_text("edge", 44),
        generate_text("edge", 34),
        generate_text("miss", 44),
        generate_text("miss", 33),
    ]
    random.Random(1).shuffle(texts)
    return list(enumerate(texts))


def test_groups_match_brute_force_with_weak_index_pruning(spark):
    docs = make_near_duplicate_clusters()
    rows = (
        find_near_duplicate_groups(
            documents(spark, docs).repartition(3), STRESS_SIMILARITY
        )
        .drop("text")
        .collect()
    )
    assert sorted(map(tuple, rows)) == list(brute_force.near_duplicates(docs))


def test_finds_all_similar_pairs_of_distinct_shingle_sets(spark):
    docs = make_near_duplicate_clusters()
    result = find_similar_pairs(
        documents(spark, docs), SimilarityConfig(page_points=16)
    )
    class_by_doc_id = dict(result.documents.select("doc_id", "class_id").collect())
    expected = {
        tuple(sorted([class_by_doc_id[a], class_by_doc_id[b]]))
        for a, b in brute_force.links(docs)
    }
    similarities = {(a, b): similarity for a, b, similarity in result.pairs.collect()}
    assert set(similarities) == {(a, b) for a, b in expected if a != b}
    assert min(similarities.values()) == 0.75


def test_rtree_search_returns_exactly_the_points_within_similarity_bound():
    counts = np.random.default_rng(1).integers(0, 9, (300, 6))
    points = Points(counts, counts.sum(axis=1) + np.arange(300) % 3 + 1)
    overlap = np.minimum(counts[:, None], counts[None]).sum(axis=2)
    expected = np.argwhere(
        4 * overlap >= 3 * (points.sizes[:, None] + points.sizes - overlap)
    )
    probe_indices, point_indices, _ = CountTree(points).search(points, Fraction(3, 4))
    assert sorted(zip(probe_indices, point_indices)) == list(map(tuple, expected))


def test_connected_components_when_graph_exceeds_edges_per_task(spark):
    nodes = random.Random(2).sample(range(-200, 200), 160)
    edges = [
        *zip(nodes[:60], nodes[1:61]),
        *[(nodes[70], leaf) for leaf in nodes[71:150]],
        (nodes[151], nodes[152]),
    ]
    with ScratchStorage() as scratch:
        roots_df = connected_components(
            spark.createDataFrame(edges, "a long, b long"), scratch, edges_per_task=50
        )
        actual = sorted(map(tuple, roots_df.collect()))
    component_by_node = brute_force.components(nodes, edges)
    assert actual == sorted(
        (node, min(component))
        for node, component in component_by_node.items()
        if node != min(component)
    )
