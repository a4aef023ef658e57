"""Tests for the corpus, scratch storage and partitioning utilities shared by the operators."""

import os
from urllib.parse import urlparse

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.odd_corpus import CONFLICTING_COLUMN_NAMES, documents
from tillcast.errors import InputError
from tillcast.llm.corpus import Corpus
from tillcast.llm.exchange import partition_entries, unpack_entries
from tillcast.llm.scratch import ScratchStorage

LONGS = st.integers(-(2**63), 2**63 - 1)


def test_restore_overwrites_conflicting_column_and_preserves_others(spark):
    docs = documents(spark, [(1, "a"), (None, None)], CONFLICTING_COLUMN_NAMES)
    corpus = Corpus(docs)
    restored_df = corpus.restore(corpus.keyed, score=F.lit(1))
    assert restored_df.columns == [name for name in docs.columns if name != "Score"] + [
        "score"
    ]
    assert set(restored_df.drop("score").collect()) == set(docs.drop("score").collect())


def test_rows_share_a_key_only_if_id_and_text_are_equal(spark):
    rows = [(1, "a"), (2, "a"), (2, "a"), (2, "b"), (None, "a"), (None, "b")]
    keys = {
        (row.doc_id, row.text): row.row_key
        for row in Corpus(documents(spark, rows)).keyed.collect()
    }
    assert len(set(keys.values())) == 5
    assert keys[1, "a"] == 1


def test_input_error_lists_missing_columns(spark):
    with pytest.raises(InputError, match="documents: doc_id, text"):
        Corpus(spark.range(1))


def test_scratch_tables_are_deleted_on_context_exit(spark):
    with ScratchStorage() as scratch:
        (path,) = (
            urlparse(uri).path
            for uri in scratch.store(spark.range(3).coalesce(1)).inputFiles()
        )
        assert os.path.exists(path)
    assert not os.path.exists(path)


@given(st.lists(st.tuples(LONGS, LONGS, st.sampled_from([0, 1, 300, 2**40]))))
def test_partition_entries_groups_by_target_and_preserves_order(rows):
    fields = np.array(rows, np.int64).reshape(-1, 3).T
    entries_by_target = {
        row["target"]: unpack_entries([row["entries"]], 2).T.tolist()
        for row in partition_entries(fields[:2], fields[2]).to_pylist()
    }
    assert entries_by_target == {
        target: [[a, b] for a, b, row_target in rows if row_target == target]
        for *_, target in rows
    }
