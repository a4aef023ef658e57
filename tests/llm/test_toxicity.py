"""Tests for fuzzy matching, context-aware toxicity scoring and training. The insults are synthetic test data."""

import os
import random
import zlib

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.odd_corpus import DOCUMENTS, documents, generate_text
from tillcast.llm import reports
from tillcast.llm.fuzzy import LexiconTrie, allowed_edits
from tillcast.llm.toxicity import fit_toxicity, score_toxicity


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        previous_row, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(
                min(previous_row[j] + 1, row[-1] + 1, previous_row[j - 1] + (x != y))
            )
    return row[-1]


@settings(deadline=None, max_examples=200)
@given(
    st.lists(st.text("aé", min_size=1, max_size=12), unique=True),
    st.lists(st.text("aéx", max_size=14)),
)
def test_trie_finds_closest_term_within_allowed_edit_distance(terms, words):
    words += [term[1:] for term in terms] + [f"x{term}x" for term in terms]
    term_indices, distances = LexiconTrie(terms).match(pa.array(words, pa.string()))
    for word, actual in zip(words, zip(distances, term_indices)):
        candidates = [
            (d, i)
            for i, term in enumerate(terms)
            if (d := edit_distance(word, term)) <= allowed_edits(term)
        ]
        assert actual == min(candidates, default=(0, -1))


def test_longest_term_allows_two_insertions():
    term_indices, distances = LexiconTrie(["a" * 29]).match(
        pa.array(["a" * 31, "a" * 32, "a" * 27])
    )
    assert (term_indices.tolist(), distances.tolist()) == ([0, -1, 0], [2, 0, 2])


def test_flags_misspelled_abuse_but_not_quotations(spark):
    expected_predictions = {
        "You idiot!": 1,
        "you 1d10t": 1,
        "What a stupiid m*ron": 1,
        "YOU IMBESILE": 1,
        'A 5" nail, idiot': 1,
        'The report lists "stupid idiot" among its examples': 0,
        "Sie las „idiot“ vor": 0,
        "> you idiot\nPlease stay polite": 0,
        "They called me an idiot": 0,
        "A scrum is a formation in rugby": 0,
        "": 0,
    }
    scored_rows = score_toxicity(
        documents(spark, list(enumerate(expected_predictions)))
    ).collect()
    assert {row.text: row.predicted for row in scored_rows} == expected_predictions
    assert [tuple(hit) for hit in scored_rows[2].hits] == [
        (2, "stupid", 1, False),
        (3, "moron", 1, False),
    ]


def test_model_learns_new_toxic_terms_and_benign_near_matches(spark):
    rng = random.Random(1)
    texts = [
        f"{generate_text(i, 40)} {rng.choice(['grobnak', 'zwirfel']) if i % 4 == 0 else 'closer'}"
        for i in range(200)
    ]
    labels_df = spark.createDataFrame(
        [(i, int(i % 4 == 0)) for i in range(200)], ["doc_id", "toxic"]
    )
    model = fit_toxicity(documents(spark, list(enumerate(texts))), labels_df)
    unseen_docs = documents(
        spark,
        [
            (1, "such a grobnak"),
            (2, "such a zwirffel"),
            (3, "come closer"),
            (4, "a loser"),
        ],
    )
    assert [row.predicted for row in score_toxicity(unseen_docs, model).collect()] == [
        1,
        1,
        0,
        1,
    ]


def test_held_out_recall_and_precision_are_at_least_90_percent(spark):
    input_dir = f"{os.environ['TEST_DATA_DIR']}/sf0.1"
    scored_df = reports.toxicity_report(spark, input_dir).filter("held_out")
    rows = scored_df.join(
        reports.read_table(spark, input_dir, "labels"), "doc_id"
    ).collect()
    true_positives = sum(row.predicted * row.toxic for row in rows)
    assert true_positives >= 0.9 * sum(row.toxic for row in rows)
    assert true_positives >= 0.9 * sum(row.predicted for row in rows)


@pytest.mark.parametrize(("corpus", "size"), [("odd", len(DOCUMENTS)), ("empty", 0)])
def test_scores_every_row_of_edge_case_corpora(spark, corpus_dirs, corpus, size):
    rows = reports.toxicity_report(spark, corpus_dirs[corpus]).collect()
    assert len(rows) == size
    for row in rows:
        assert 0 <= row.score < 0.5 and row.predicted == 0
        assert row.held_out == (
            row.doc_id is not None and zlib.crc32(str(row.doc_id).encode()) % 5 == 0
        )
