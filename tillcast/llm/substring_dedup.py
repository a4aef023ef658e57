"""Passage deduplication using Rabin-Karp hashes of sliding word windows. Keeps the first occurrence."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.llm.arrays import (
    flatten_lists,
    offsets_to_parent_indices,
    sliced_udf,
    group_spans_by_owner,
    to_struct_array,
    remove_spans,
)
from tillcast.llm.corpus import (
    SPANS_SCHEMA,
    Corpus,
    coalesce_empty_array,
    total_span_length,
)
from tillcast.llm.exchange import find_duplicate_hashes
from tillcast.llm.scratch import materialize_result
from tillcast.llm.words import split_words

# Used only for partition sizing. Single-letter words produce partitions three times the target size.
_ESTIMATED_BYTES_PER_WORD = 6
_MAX_ID = (1 << 63) - 1


def remove_repeated_passages(docs: DataFrame, window: int = 20) -> DataFrame:
    """Remove every word covered by a word window that also occurs earlier in the corpus.

    Every window is hashed and counted, and each document's duplicate windows are merged into maximal spans.
    Duplicates are detected on the original input. Words are split on ASCII whitespace and are not normalized.

    Occurrences are ordered by ``doc_id``, then by start position within a document. Null IDs sort last,
    and different texts with the same ID are ordered by hash. Duplicate rows count as one document and are not
    deduplicated against each other. Null, empty and short texts have nothing removed. See also :class:`Corpus`.

    Adds ``n_words``, ``n_removed``, ``removed_spans`` (zero-based word indices, end-exclusive) and
    ``kept_text``, which preserves the whitespace around the remaining words.
    """
    if window < 1:
        raise ValueError("A window needs at least one word")
    corpus = Corpus(docs)

    def hash_windows(
        texts: pa.Array, row_keys: pa.Array, sort_keys: pa.Array
    ) -> tuple[np.ndarray, np.ndarray]:
        words = split_words(texts)
        text_idx, starts = words.windows(window)
        hashes, partition_hashes = words.hashes(starts, starts + window, lanes=2)
        return (
            np.stack(
                [
                    row_keys.to_numpy()[text_idx],
                    sort_keys.to_numpy()[text_idx],
                    starts - words.offsets[text_idx],
                    hashes,
                ]
            ),
            partition_hashes,
        )

    def merge_windows(
        row_keys: np.ndarray, _: np.ndarray, starts: np.ndarray
    ) -> list[pa.Array]:
        return group_spans_by_owner(row_keys, starts, starts + window)

    total_bytes = corpus.rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    removals_df = find_duplicate_hashes(
        corpus.keyed.select(
            "text", "row_key", F.coalesce("doc_id", F.lit(_MAX_ID)).alias("age")
        ),
        hash_windows,
        merge_windows,
        f"row_key bigint, spans {SPANS_SCHEMA}",
        width=4,
        expected=total_bytes // _ESTIMATED_BYTES_PER_WORD,
        spare_first=True,
    )
    remove_spans_udf = sliced_udf(_remove_word_spans, "n_words bigint, kept binary")
    deduped_df = corpus.attach(materialize_result(removals_df)).withColumn(
        "cut", remove_spans_udf("text", "spans")
    )
    return corpus.restore(
        deduped_df,
        n_words=F.col("cut.n_words"),
        n_removed=total_span_length(coalesce_empty_array("spans")),
        removed_spans=coalesce_empty_array("spans"),
        kept_text=F.col("cut.kept").cast("string"),
    )


def _remove_word_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    words = split_words(texts)
    flat_spans, offsets = flatten_lists(spans)
    starts, ends = (
        words.offsets[offsets_to_parent_indices(offsets)] + field.to_numpy()
        for field in flat_spans.flatten()
    )
    deduped_texts = remove_spans(
        words.data, words.text_starts, words.starts[starts], words.ends[ends - 1]
    )
    return to_struct_array(
        n_words=words.counts, kept=pc.binary_slice(deduped_texts, 0, -1)
    )
