"""Byte-level substring deduplication using suffix ranking. Removes every occurrence of a long duplicate."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillcast.llm.arrays import (
    flatten_bytes,
    flatten_lists,
    offsets_to_parent_indices,
    run_start_mask,
    scramble,
    sliced_udf,
    group_spans_by_owner,
    remove_spans,
)
from tillcast.llm.corpus import (
    SPANS_SCHEMA,
    Corpus,
    coalesce_empty_array,
    total_span_length,
)
from tillcast.llm.exchange import find_duplicate_hashes
from tillcast.llm.prefix_doubling import MAX_LENGTH, find_repeated_spans
from tillcast.llm.scratch import ScratchStorage, materialize_result
from tillcast.llm.words import rolling_hash_weights
from tillcast.operators.skew import find_hot_keys, salted_join

# Chunk size in bytes for winnowing, chosen to fit in the CPU cache.
_STRETCH = 1 << 15
_INDEX_BITS = 20


def remove_repeated_bytes(docs: DataFrame, length: int = 200) -> DataFrame:
    """Remove every UTF-8 byte covered by a substring of ``length`` bytes that occurs more than once.

    All occurrences are removed, including overlapping ones and those within one document. Matches never span
    documents. Suffixes are ranked by prefix doubling. Two optimizations reduce the work without missing matches:
    identical texts are ranked once, and regions whose winnowing fingerprints are all unique are skipped.

    IDs are ignored, and duplicate rows count as separate occurrences. Null, empty and short texts have
    nothing removed. See also :class:`Corpus`.

    Adds ``n_bytes``, ``n_removed``, ``removed_spans`` (maximal byte ranges, zero-based and end-exclusive),
    ``kept_bytes``, and ``kept_text``, in which partially removed characters are replaced with U+FFFD.
    """
    if not 2 <= length <= MAX_LENGTH:
        raise ValueError(f"The length must be between 2 and {MAX_LENGTH} bytes")
    corpus = Corpus(docs)
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    digest = F.unhex(F.sha2("text", 256))
    eligible_df = corpus.keyed.filter(n_bytes >= length).withColumn(
        "text_hash", F.xxhash64("text")
    )

    with ScratchStorage() as scratch:
        distinct_texts_df = scratch.store(
            eligible_df.groupBy(
                digest.alias("digest"), "text_hash", n_bytes.alias("n_bytes")
            ).agg(F.min("row_key").alias("owner"), F.count("*").alias("count"))
        )
        total_bytes = (
            distinct_texts_df.agg(F.sum(F.col("n_bytes") * F.col("count"))).first()[0]
            or 0
        )
        candidates_df = _find_candidate_regions(
            eligible_df.select("text", "text_hash"), length, total_bytes
        )
        candidates_df = scratch.store(
            candidates_df.join(distinct_texts_df, "text_hash").select(
                F.col("owner").alias("row_key"), "spans"
            )
        )
        regions_df = corpus.attach(candidates_df).filter(F.col("spans").isNotNull())
        regions_df = regions_df.select(
            F.col("row_key").alias("owner"), F.col("text").cast("binary"), "spans"
        )
        matches_df = distinct_texts_df.join(
            _maximal_spans(find_repeated_spans(regions_df, length, scratch)),
            "owner",
            "left",
        )
        full_text_span = F.array(F.struct(F.lit(0), "n_bytes")).cast(SPANS_SCHEMA)
        spans = (
            F.when(F.col("count") > 1, full_text_span)
            .otherwise(F.col("spans"))
            .alias("spans")
        )
        removals_df = materialize_result(
            matches_df.select("digest", "count", spans).filter(
                F.col("spans").isNotNull()
            )
        )

    # Short texts never match a removal, so key them by partition ID to avoid skew from their duplicates.
    join_key = F.when(n_bytes >= length, digest).otherwise(
        F.spark_partition_id().cast("string").cast("binary")
    )
    hot_keys = find_hot_keys(removals_df, ["digest"])
    df = salted_join(
        corpus.rows.withColumn("digest", join_key),
        removals_df.hint("shuffle_hash"),
        ["digest"],
        "left",
        hot_keys,
    )
    df = df.withColumn(
        "kept", sliced_udf(_remove_byte_spans, "binary")("text", "spans")
    )
    return corpus.restore(
        df,
        n_bytes=n_bytes,
        n_removed=total_span_length(coalesce_empty_array("spans")),
        removed_spans=coalesce_empty_array("spans"),
        kept_bytes=F.col("kept"),
        kept_text=F.make_valid_utf8(F.col("kept").cast("string")),
    )


def _find_candidate_regions(texts: DataFrame, length: int, n_bytes: int) -> DataFrame:
    """Return spans per ``text_hash`` that cover every repeated ``length``-byte substring in the distinct texts.

    A substring's minimizer is the k-gram with the smallest hash among its ``window_size`` k-grams.
    Identical substrings have identical minimizers, so a substring whose minimizer occurs once is unique.
    """
    window_size = max(1, length // 5)
    kgram_size = length - window_size + 1

    def winnow(texts: pa.Array, text_hashes: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = flatten_bytes(texts)
        positions, hashes = _find_minimizers(data, kgram_size, window_size)
        text_idx = np.searchsorted(offsets, positions, "right") - 1
        entries = np.stack(
            [text_hashes.to_numpy()[text_idx], positions - offsets[text_idx], hashes]
        )
        entries = entries.compress(
            positions + kgram_size <= offsets[text_idx + 1], axis=1
        )
        return entries, entries[-1]

    def expand_to_regions(
        text_hashes: np.ndarray, positions: np.ndarray
    ) -> list[pa.Array]:
        return group_spans_by_owner(
            text_hashes, positions - window_size + 1, positions + length
        )

    schema = f"text_hash bigint, spans {SPANS_SCHEMA}"
    return find_duplicate_hashes(
        texts,
        winnow,
        expand_to_regions,
        schema,
        width=3,
        expected=2 * n_bytes // (window_size + 1),
    )


def _find_minimizers(data: np.ndarray, kgram_size: int, window_size: int) -> np.ndarray:
    """Return the position and hash of the leftmost minimum-hash k-gram in each window of consecutive k-grams."""
    buffer_size = _STRETCH + kgram_size + window_size - 2
    weights, inverse_weights = rolling_hash_weights(buffer_size)
    indices = np.arange(buffer_size, dtype=np.uint64)
    index_mask = np.uint64((1 << _INDEX_BITS) - 1)
    prefix_sums = np.zeros(buffer_size + 1, np.uint64)
    minimizers = [np.zeros((2, 0), np.int64)]
    for start in range(0, len(data) - kgram_size - window_size + 2, _STRETCH):
        chunk_size = min(buffer_size, len(data) - start)
        np.cumsum(
            data[start : start + chunk_size] * weights[:chunk_size],
            out=prefix_sums[1 : chunk_size + 1],
        )
        n_kgrams = chunk_size - kgram_size + 1
        hashes = (
            prefix_sums[kgram_size : chunk_size + 1] - prefix_sums[:n_kgrams]
        ) * inverse_weights[:n_kgrams]
        window_mins = (hashes & ~index_mask) | indices[:n_kgrams]
        width = 1
        while width < window_size:
            step = min(width, window_size - width)
            window_mins = np.minimum(window_mins[:-step], window_mins[step:])
            width = width + step
        positions = (window_mins[run_start_mask(window_mins)] & index_mask).astype(
            np.int64
        )
        minimizers.append(np.stack([start + positions, scramble(hashes[positions])]))
    return np.concatenate(minimizers, axis=1)


def _maximal_spans(spans: DataFrame) -> DataFrame:
    """Merge each owner's overlapping or adjacent spans and collect them into a sorted array."""
    owner_window = Window.partitionBy("owner").orderBy("start")
    is_run_start = F.coalesce(
        F.col("start") > F.lag("end").over(owner_window), F.lit(True)
    )
    runs_df = spans.withColumn("opens", is_run_start.cast("int")).withColumn(
        "run", F.sum("opens").over(owner_window)
    )
    merged_df = runs_df.groupBy("owner", "run").agg(
        F.min("start").alias("start"), F.max("end").alias("end")
    )
    return merged_df.groupBy("owner").agg(
        F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans")
    )


def _remove_byte_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    data, text_starts = flatten_bytes(texts)
    flat_spans, offsets = flatten_lists(spans)
    starts, ends = (
        text_starts[offsets_to_parent_indices(offsets)] + field.to_numpy()
        for field in flat_spans.flatten()
    )
    return remove_spans(data, text_starts, starts, ends)
