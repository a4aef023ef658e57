"""Tests for passage-level and byte-level deduplication."""

import random
from collections import Counter

import numpy as np
import pytest

from tests.llm import brute_force
from tests.llm.odd_corpus import documents, generate_text
from tillcast.llm import arrays
from tillcast.llm.substring_dedup import remove_repeated_passages
from tillcast.llm.suffix_dedup import remove_repeated_bytes


def get_removed_spans(row):
    return [tuple(span) for span in row.removed_spans]


def test_passage_dedup_merges_duplicate_windows_and_preserves_whitespace(spark):
    docs = documents(
        spark, [(2, "x\na b c\td  y c d e\n"), (1, "a b c d e"), (3, "z z z z z")]
    )
    rows_by_id = {
        row.doc_id: row for row in remove_repeated_passages(docs, window=3).collect()
    }
    assert (get_removed_spans(rows_by_id[1]), rows_by_id[1].kept_text) == (
        [],
        "a b c d e",
    )
    assert (get_removed_spans(rows_by_id[2]), rows_by_id[2].kept_text) == (
        [(1, 5), (6, 9)],
        "x\n  y \n",
    )
    assert (get_removed_spans(rows_by_id[3]), rows_by_id[3].n_removed) == ([(1, 5)], 4)


def test_passage_dedup_keeps_one_occurrence_when_texts_share_an_id(spark):
    docs = documents(spark, [(1, "a b c x"), (1, "y a b c")])
    assert sorted(
        row.n_removed for row in remove_repeated_passages(docs, window=3).collect()
    ) == [0, 3]


def test_passage_dedup_matches_brute_force_on_small_vocabulary_across_partitions(spark):
    rng = random.Random(1)
    docs = [
        (doc_id, " ".join(rng.choices("ab", k=rng.randrange(60))))
        for doc_id in range(-100, 100)
    ]
    rows = remove_repeated_passages(
        documents(spark, docs).repartition(7), window=12
    ).collect()
    actual = [
        (
            r.doc_id,
            r.n_words,
            r.n_removed,
            brute_force.sha256_hex(" ".join(r.kept_text.split())),
        )
        for r in rows
    ]
    assert sorted(actual) == brute_force.repeated_passages(docs, 12)


def assert_byte_dedup_matches_brute_force(spark, docs, length):
    rows = remove_repeated_bytes(
        documents(spark, docs).repartition(5), length
    ).collect()
    actual = [
        (
            r.doc_id,
            r.n_bytes,
            r.n_removed,
            len(r.removed_spans),
            brute_force.sha256_hex(r.kept_bytes),
        )
        for r in rows
    ]
    assert Counter(actual) == Counter(brute_force.repeated_bytes(docs, length))
    return {row.doc_id: row for row in rows}


@pytest.mark.parametrize(
    ("length", "letters"), [(3, "abcdefghijklmnopqrstuvwxyzé\0"), (21, "aé")]
)
def test_byte_dedup_matches_brute_force_on_small_alphabet(spark, length, letters):
    rng = random.Random(length)
    docs = [
        (doc_id, "".join(rng.choices(letters, k=rng.randrange(90))))
        for doc_id in range(150)
    ]
    assert_byte_dedup_matches_brute_force(spark, docs, length)


def test_byte_dedup_handles_exact_threshold_and_duplicates_spanning_blocks(spark):
    ascii_text = generate_text(1, 200).encode("ascii", "ignore").decode()
    long_text = generate_text(2, 100_000)
    docs = [
        (1, f"<{ascii_text[:200]}>"),
        (2, f"({ascii_text[:200]})"),
        (3, f"<{ascii_text[300:499]}>"),
        (4, f"({ascii_text[300:499]})"),
        (5, ascii_text[500:700]),
        (6, ascii_text[700:900]),
        (7, ascii_text[600:800]),
        (8, f"é{long_text}"),
        (9, f"©{long_text}!"),
    ]
    rows_by_id = assert_byte_dedup_matches_brute_force(spark, docs, 200)
    assert [get_removed_spans(rows_by_id[doc_id]) for doc_id in (1, 3, 7)] == [
        [(1, 201)],
        [],
        [],
    ]
    assert (rows_by_id[9].kept_bytes, rows_by_id[9].kept_text) == (b"\xc2!", "�!")


def test_grouping_is_correct_when_sort_keys_collide(monkeypatch):
    monkeypatch.setattr(arrays, "scramble", np.zeros_like)
    order, is_group_start = arrays.sort_into_groups(
        np.array([1, 2, 1, 1]), np.array([5, 5, 6, 5])
    )
    assert (order.tolist(), is_group_start.tolist()) == (
        [0, 3, 1, 2],
        [True, False, True, True],
    )
