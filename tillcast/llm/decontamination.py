"""Benchmark contamination detection using a prefix-filtered set join."""

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.llm.arrays import (
    expand_ranges,
    to_list_array,
    counts_to_offsets,
    sliced_udf,
    iter_slices,
    to_struct_array,
)
from tillcast.llm.corpus import Corpus, coalesce_empty_array, total_span_length
from tillcast.llm.scratch import ScratchStorage, materialize_result
from tillcast.llm.words import ASCII_NON_ALPHANUMERIC, Words, split_words
from tillcast.operators.skew import find_hot_keys, salted_join
from tillcast.sources.tables import raise_on_missing_columns

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# An 8 MB Bloom filter prunes nearly all corpus shingles before the join. Benchmarks with many millions
# of shingles raise the false positive rate, which increases runtime but does not affect the results.
BLOOM_FILTER_BITS = 1 << 26

_PROBES_SCHEMA = "n_words bigint, probes array<struct<token: bigint, position: bigint, first: bigint, context: binary>>"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    min_hit_percent: int = 5,
    shingle_words: int = 4,
) -> DataFrame:
    """Flag document spans that match a window of a ``benchmark`` item (``item_id``, ``text``).

    A window is ``window`` consecutive words, or the entire item if it is shorter. Words are runs of ASCII
    letters, digits and non-ASCII characters, with A-Z lowercased.

    Each window is a set of shingles ordered by ascending corpus frequency. A document containing the window
    contains all of them, so the prefix filter only needs to join on the rarest one. That shingle's offset
    determines where the window must start. Candidates are then verified by checking that the window is
    within the document's bounds and that the words at that position match.

    Null and empty texts have no words. Duplicate item ids are reported once, and items with a null id produce
    hits but are not listed. See :class:`Corpus` for the shared input/output contract. Adds ``n_words``,
    ``n_hit``, ``hit_spans`` (0-based word indices, end exclusive), ``item_ids`` (sorted strings) and
    ``contaminated``, which is true if hits cover at least one word and ``min_hit_percent`` of all words.
    """
    if min(window, shingle_words) < 1:
        raise ValueError("Windows and shingles need at least one word")
    raise_on_missing_columns(
        {"benchmark": {"item_id", "text"} - set(benchmark.columns)}
    )
    corpus = Corpus(docs)
    width = min(shingle_words, window)
    with ScratchStorage() as scratch:
        tokens = scratch.store(_window_tokens(benchmark, window, width))
        widths = sorted(
            {
                width,
                *tokens.agg(F.collect_set(F.least("size", F.lit(width)))).first()[0],
            }
        )
        counts = _count_in_corpus(corpus.rows, _build_bloom_filter(tokens), widths)
        rarest = F.min(
            F.struct(F.coalesce("count", F.lit(0)).alias("count"), "token", "offset")
        ).alias("rarest")
        prefixes = (
            tokens.join(counts, "token", "left")
            .groupBy("item_id", "window", "size")
            .agg(rarest)
        )
        prefixes = prefixes.select("item_id", "window", "size", "rarest.*").filter(
            F.col("count") > 0
        )
        prefixes = scratch.store(prefixes)

        probed = corpus.keyed.select(
            "row_key",
            _probe_bloom_filter(_build_bloom_filter(prefixes), widths, window).alias(
                "found"
            ),
        )
        probed = scratch.store(probed.select("row_key", "found.*"))
        probes = probed.select("row_key", "n_words", F.inline("probes"))
        hot_keys = find_hot_keys(
            prefixes.select("token", "count").distinct(), ["token"]
        )
        matches = _verify_candidates(
            salted_join(probes, prefixes, ["token"], hot=hot_keys)
        )
        doc_lengths = probed.select("row_key", "n_words")
        doc_lengths = doc_lengths if corpus.has_unique_ids else doc_lengths.distinct()
        rows = corpus.attach(
            materialize_result(
                doc_lengths.join(_hits_by_document(matches), "row_key", "left")
            )
        )

    n_hit = total_span_length(coalesce_empty_array("spans"))
    return corpus.restore(
        rows,
        n_words=F.col("n_words"),
        n_hit=n_hit,
        hit_spans=coalesce_empty_array("spans"),
        item_ids=coalesce_empty_array("item_ids", "array<string>"),
        contaminated=(n_hit > 0) & (100 * n_hit >= min_hit_percent * F.col("n_words")),
    )


def _tokenize(texts: pa.Array) -> Words:
    return split_words(texts, ASCII_NON_ALPHANUMERIC, lower=True)


def _window_tokens(benchmark: DataFrame, window: int, width: int) -> DataFrame:
    """Return the hash (``token``) and ``offset`` of every shingle in each item's distinct windows."""

    def hash_shingles(texts: pa.Array) -> pa.Array:
        text_idx, (hashes,) = _tokenize(texts).shingles(width)
        return to_list_array(
            hashes, np.searchsorted(text_idx, np.arange(len(texts) + 1))
        )

    lowercased = F.translate(
        F.col("text").cast("string"), string.ascii_uppercase, string.ascii_lowercase
    )
    words = F.regexp_extract_all(lowercased, F.lit(WORD), 0).alias("words")
    items = benchmark.select(F.col("item_id").cast("string"), words).filter(
        F.size("words") > 0
    )
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - window + 1, F.lit(1)))
    windows = F.explode(
        F.transform(
            starts, lambda start: F.array_join(F.slice("words", start, window), " ")
        )
    )
    with_size = items.withColumn("size", F.least(F.size("words"), F.lit(window)))
    distinct_windows = with_size.select(
        "item_id", "size", windows.alias("window")
    ).distinct()
    tokens = F.posexplode(sliced_udf(hash_shingles, "array<bigint>")("window"))
    return distinct_windows.select(
        "item_id", "window", "size", tokens.alias("offset", "token")
    )


def _build_bloom_filter(tokens: DataFrame) -> Broadcast:
    """Build and broadcast a fixed-size Bloom filter that sets one bit per token."""
    bit = F.pmod("token", F.lit(BLOOM_FILTER_BITS))
    blocks = tokens.select(
        F.shiftright(bit, 6).alias("cell"), (bit % 64).cast("int").alias("place")
    )
    blocks = (
        blocks.groupBy("cell")
        .agg(F.expr("bit_or(shiftleft(1L, place))").alias("bits"))
        .toArrow()
    )
    bitmap = np.zeros(BLOOM_FILTER_BITS // 64, np.int64)
    bitmap[blocks["cell"].to_numpy()] = blocks["bits"].to_numpy()
    return tokens.sparkSession.sparkContext.broadcast(bitmap)


def _filter_shingles(words: Words, bitmap: np.ndarray, widths: list[int]) -> np.ndarray:
    """Return the start index, width and hash of the shingles that pass the Bloom filter, sorted by start."""
    starts_by_width = [words.windows(width)[1] for width in widths]
    starts = np.concatenate(starts_by_width)
    width = np.repeat(widths, [len(part) for part in starts_by_width])
    (hashes,) = words.hashes(starts, starts + width)
    candidates = np.flatnonzero(
        (bitmap[(hashes >> 6) & (len(bitmap) - 1)] >> (hashes & 63)) & 1
    )
    candidates = candidates[np.argsort(starts[candidates], kind="stable")]
    return np.stack([starts[candidates], width[candidates], hashes[candidates]])


def _count_in_corpus(
    rows: DataFrame, bloom_filter: Broadcast, widths: list[int]
) -> DataFrame:
    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for (texts,) in iter_slices(batch.columns):
                hashes = _filter_shingles(_tokenize(texts), bloom_filter.value, widths)[
                    2
                ]
                yield pa.record_batch(
                    list(np.unique(hashes, return_counts=True)),
                    names=["token", "count"],
                )

    partial_counts = rows.select("text").mapInArrow(
        count_shingles, "token bigint, count bigint"
    )
    return partial_counts.groupBy("token").agg(F.sum("count").alias("count"))


def _probe_bloom_filter(
    bloom_filter: Broadcast, widths: list[int], window: int
) -> Column:
    """Return each text's word count and candidate prefix shingles, with the context a window could cover."""

    def probe(texts: pa.Array) -> pa.Array:
        words = _tokenize(texts)
        pos, width, hashes = _filter_shingles(words, bloom_filter.value, widths)
        text_idx = np.searchsorted(words.offsets, pos, "right") - 1
        # A shingle below the maximum width is an entire item, so it needs no surrounding context.
        padding = np.where(width < widths[-1], 0, window - width)
        context_start = np.maximum(pos - padding, words.offsets[text_idx])
        counts = (
            np.minimum(pos + width + padding, words.offsets[text_idx + 1])
            - context_start
        )
        context = to_list_array(
            words.values().take(expand_ranges(context_start, counts)),
            counts_to_offsets(counts),
        )
        probes = to_struct_array(
            token=hashes,
            position=pos - words.offsets[text_idx],
            first=context_start - words.offsets[text_idx],
            context=pc.binary_join(context, b" "),
        )
        return to_struct_array(
            n_words=words.counts,
            probes=to_list_array(probes, np.searchsorted(pos, words.offsets)),
        )

    return sliced_udf(probe, _PROBES_SCHEMA)("text")


def _verify_candidates(candidates: DataFrame) -> DataFrame:
    """Keep candidates whose window is in bounds and matches the document's words at the implied ``start``."""
    start, size = F.col("start"), F.col("size")
    in_bounds = (start >= F.col("first")) & (start + size <= F.col("n_words"))
    doc_words = F.slice(
        F.split(F.col("context").cast("string"), " "),
        (start - F.col("first") + 1).cast("int"),
        size,
    )
    with_start = candidates.withColumn("start", F.col("position") - F.col("offset"))
    return with_start.filter(
        F.when(in_bounds, F.array_join(doc_words, " ") == F.col("window"))
    )


def _hits_by_document(matches: DataFrame) -> DataFrame:
    positions = F.explode(
        F.sequence("start", F.col("start") + F.col("size") - 1)
    ).alias("word")
    hits = (
        matches.select("row_key", "item_id", positions)
        .groupBy("row_key")
        .agg(
            F.sort_array(F.collect_set("word")).alias("words"),
            F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        )
    )

    def get_bounds(step: int) -> Column:
        return F.filter(
            "words", lambda pos, i: ~F.get("words", i + step).eqNullSafe(pos + step)
        )

    spans = F.zip_with(
        get_bounds(-1),
        get_bounds(1),
        lambda lo, hi: F.struct(lo.alias("start"), (hi + 1).alias("end")),
    )
    return hits.select("row_key", "item_ids", spans.alias("spans"))
