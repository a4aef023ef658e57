"""Tests for suffix arrays and the repetition filters built on them."""

import os

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.odd_corpus import documents, generate_text
from tillcast.llm.repetition import evaluate_repetition, suffix_array


@given(st.lists(st.integers(1, 3), max_size=60))
def test_suffix_and_lcp_arrays_match_brute_force(symbols):
    symbols = [*symbols, 0]
    order, lcp = suffix_array(np.array(symbols))
    assert order.tolist() == sorted(
        range(len(symbols)), key=lambda start: symbols[start:]
    )
    prefixes = [
        os.path.commonprefix([symbols[a:], symbols[b:]])
        for a, b in zip(order, order[1:])
    ]
    assert lcp[1:].tolist() == list(map(len, prefixes))


def test_coverage_and_length_limits_reject_documents_that_pass_base_rules(spark):
    def make_text_with_repeat(n_repeat_words, n_filler_words):
        return f"{generate_text('repeat', n_repeat_words)} X {generate_text('filler', n_filler_words)} Y {generate_text('repeat', n_repeat_words)}"

    docs = [
        (1, make_text_with_repeat(12, 100)),
        (2, make_text_with_repeat(40, 100)),
        (3, make_text_with_repeat(201, 3_000)),
    ]
    within_limits, high_coverage, long_repeat = evaluate_repetition(
        documents(spark, docs)
    ).collect()
    assert [
        (row.base_failed, row.kept)
        for row in (within_limits, high_coverage, long_repeat)
    ] == [(False, True), *[(False, False)] * 2]
    assert [tuple(span) for span in within_limits.repeat_spans] == [(0, 12), (114, 126)]
    assert high_coverage.covered_fraction > 0.3 > long_repeat.covered_fraction
    assert (high_coverage.longest_repeat, long_repeat.longest_repeat) == (40, 201)
