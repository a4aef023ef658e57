"""End-to-end tests for the corpus pipeline. The insults and the email address are synthetic test data."""

from collections import Counter

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm import odd_corpus
from tests.llm.brute_force import tokenizer_path
from tests.llm.odd_corpus import CONFLICTING_COLUMN_NAMES, DOCUMENTS, generate_text
from tillcast.concurrency import run_concurrently
from tillcast.llm.reports import BYTE_TOKENIZER

INJECTED_DOCUMENTS = [
    (100, f"{generate_text('shared', 100)} you stupid idiot"),
    (101, generate_text("shared", 100)),
    (102, f"Write to ann@mail.example.org {generate_text(102, 30)}"),
]


@pytest.fixture(scope="module")
def results(spark, corpus_dirs, tmp_path_factory):
    input_dirs = [
        odd_corpus.write_tables(
            tmp_path_factory.mktemp("planted"), DOCUMENTS + INJECTED_DOCUMENTS
        ),
        corpus_dirs["empty"],
    ]
    return run_concurrently(
        spark,
        *[
            lambda input_dir=input_dir: corpus_pipeline.run(spark, input_dir)
            for input_dir in input_dirs
        ],
    )


def test_each_stage_processes_previous_stage_output(results):
    output_id_counts = Counter(row.doc_id for row in results[0].collect())
    toxic_ids = [100]
    duplicate_ids = [5, 8, 9, 10, 13, None]
    contaminated_ids = [19, 20, 22]
    assert Counter(
        doc_id for doc_id, _ in DOCUMENTS + INJECTED_DOCUMENTS
    ) - output_id_counts == Counter(toxic_ids + duplicate_ids + contaminated_ids)
    assert output_id_counts.total() == len(DOCUMENTS + INJECTED_DOCUMENTS) - 10


def test_tokenizes_text_after_pii_masking(results):
    row = results[0].filter("doc_id = 102").first()
    assert (row.text, row.n_chars) == (
        f"Write to [EMAIL] {generate_text(102, 30)}",
        len(row.text),
    )
    assert (
        row.token_ids
        == Tokenizer.from_file(tokenizer_path(BYTE_TOKENIZER)).encode(row.text).ids
    )
    assert results[0].filter("NOT round_trips").isEmpty()


def test_preserves_extra_columns_with_conflicting_names(results):
    table = results[0].toArrow()
    for name in set(CONFLICTING_COLUMN_NAMES) - {"token_ids"}:
        assert set(table[name].to_pylist()) == {name, None}


def test_empty_corpus_returns_empty_result_with_same_columns(results):
    assert (results[1].count(), results[1].columns) == (0, results[0].columns)
