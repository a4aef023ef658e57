"""Quality filters for repetitive documents, based on a word-level suffix array of each document."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.llm.arrays import (
    duplicate_mask,
    isin_bytes,
    to_list_array,
    merge_spans,
    counts_to_offsets,
    offsets_to_parent_indices,
    run_start_mask,
    sliced_udf,
    to_struct_array,
    segment_sums,
)
from tillcast.llm.corpus import SPANS_SCHEMA, Corpus
from tillcast.llm.words import Words, split_words

SYMBOLS = b"#*$%&|<>"

_METRICS_SCHEMA = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_repeat_words bigint, "
    f"longest_repeat bigint, covered_chars bigint, repeat_spans {SPANS_SCHEMA}"
)


@dataclass(frozen=True)
class RepetitionRules:
    """Thresholds that a document must satisfy to be kept. Lengths are in words.

    The base rules require at least ``min_words`` words, with at most ``max_phrase_percent`` of them in
    repeats of ``phrase_words`` or more. In addition, repeats of ``passage_words`` or more may cover at most
    ``max_covered_fraction`` of the characters in words, and no repeat may be longer than ``max_repeat_words``.
    """

    min_words: int = 50
    phrase_words: int = 3
    max_phrase_percent: int = 50
    passage_words: int = 10
    max_covered_fraction: float = 0.3
    max_repeat_words: int = 200


def evaluate_repetition(
    docs: DataFrame, rules: RepetitionRules = RepetitionRules()
) -> DataFrame:
    """Compute repetition metrics for each document and apply the rules, without a shuffle.

    Words are split on ASCII whitespace and compared without normalization. Every occurrence of a repeat counts,
    including the first and overlapping ones. Rows are evaluated independently, regardless of id. A null or
    empty text has all-zero metrics and is not kept. See :class:`Corpus` for general input handling.

    Adds ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (non-blank lines that duplicate an earlier
    line), ``n_repeat_words``, ``base_failed``, ``kept``, ``longest_repeat``, ``covered_fraction`` and
    ``repeat_spans`` (repeated passages as zero-based word offsets, end exclusive).
    """
    corpus = Corpus(docs)
    metrics_udf = sliced_udf(
        lambda texts: _compute_metrics(split_words(texts), rules),
        _METRICS_SCHEMA,
        limit=1 << 19,
    )
    lines = F.filter(
        F.split(F.coalesce("text", F.lit("")), "\n"),
        lambda line: line.rlike(r"[^\x20\x09-\x0D]"),
    )
    metrics_df = corpus.rows.withColumns(
        {"measures": metrics_udf("text"), "lines": lines}
    ).select("*", "measures.*")

    n_words = F.col("n_words")
    n_repeat_words = F.col("n_repeat_words")
    longest_repeat = F.col("longest_repeat")
    covered_fraction = F.coalesce(
        F.try_divide("covered_chars", "word_chars"), F.lit(0.0)
    )
    base_failed = (n_words < rules.min_words) | (
        100 * n_repeat_words > rules.max_phrase_percent * n_words
    )
    return corpus.restore(
        metrics_df,
        n_words=n_words,
        word_chars=F.col("word_chars"),
        n_symbols=F.col("n_symbols"),
        n_dup_lines=(F.size("lines") - F.size(F.array_distinct("lines"))).cast("long"),
        n_repeat_words=n_repeat_words,
        base_failed=base_failed,
        kept=~base_failed
        & (covered_fraction <= rules.max_covered_fraction)
        & (longest_repeat <= rules.max_repeat_words),
        longest_repeat=longest_repeat,
        covered_fraction=covered_fraction,
        repeat_spans=F.col("repeat_spans"),
    )


def suffix_array(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build the suffix array and the length of each suffix's longest common prefix (LCP) with its predecessor.

    The last symbol must be unique. Each prefix doubling round sorts only the suffixes that are still tied.
    The LCP values are then computed by binary lifting over the ranks saved from each round.
    """
    size = len(symbols)
    order = np.arange(size)
    ranks = np.zeros(size, np.int32)
    tied, keys, rounds = np.arange(size), symbols, []
    while len(tied):
        key_order = np.argsort(keys)
        is_group_start = run_start_mask(keys[key_order])
        order[tied] = suffixes = order[tied][key_order]
        ranks[suffixes] = np.maximum.accumulate(np.where(is_group_start, tied, 0))
        prefix_length = 1 << len(rounds)
        rounds.append((prefix_length, ranks.copy(), tied[~is_group_start]))
        tied = tied[duplicate_mask(is_group_start)]
        keys = (
            ranks[order[tied]].astype(np.int64) * size
            + ranks[order[tied] + prefix_length]
        )

    lcp = np.zeros(size, np.int64)
    for prefix_length, ranks, indices in reversed(rounds):
        is_equal = (
            ranks[order[indices] + lcp[indices]]
            == ranks[order[indices - 1] + lcp[indices]]
        )
        lcp[indices[is_equal]] += prefix_length
    return order, lcp


def _repeat_lengths(words: Words) -> np.ndarray:
    """Return the length of the longest sequence starting at each word that also occurs elsewhere in its text.

    This is the depth of the innermost LCP interval containing the word's suffix.
    """
    word_ids, vocabulary = words.encoded()
    doc_indices = offsets_to_parent_indices(words.offsets)
    # Give each text a disjoint alphabet and its own sentinel, so one suffix array covers the whole batch.
    alphabet_size = len(vocabulary) + 1
    symbols = np.repeat(np.arange(len(words.counts)) * alphabet_size, words.counts + 1)
    word_positions = np.arange(len(word_ids)) + doc_indices
    symbols[word_positions] += word_ids + 1
    order, lcp = suffix_array(symbols)
    lengths = np.empty_like(lcp)
    lengths[order] = np.maximum(lcp, np.roll(lcp, -1))
    return lengths[word_positions]


def _compute_metrics(words: Words, rules: RepetitionRules) -> pa.Array:
    lengths = _repeat_lengths(words)
    # A repeat is maximal unless it is a suffix of one that starts a word earlier.
    starts = np.flatnonzero((lengths > 0) & (lengths >= np.roll(lengths, 1)))
    lengths, doc_indices = (
        lengths[starts],
        offsets_to_parent_indices(words.offsets)[starts],
    )
    longest_repeat = np.zeros(len(words.counts), np.int64)
    np.maximum.at(longest_repeat, doc_indices, lengths)

    def merge_repeats(min_words: int) -> tuple[np.ndarray, ...]:
        is_long_enough = lengths >= min_words
        span_docs, span_starts, span_ends = merge_spans(
            doc_indices[is_long_enough],
            starts[is_long_enough],
            (starts + lengths)[is_long_enough],
        )
        return (
            np.searchsorted(span_docs, np.arange(len(words.offsets))),
            span_starts,
            span_ends,
        )

    continuation_bytes = np.flatnonzero((words.data & 0xC0) == 0x80)
    extra_bytes = np.bincount(
        np.searchsorted(words.ends, continuation_bytes, "right"),
        minlength=len(words.ends),
    )
    char_offsets = counts_to_offsets(words.ends - words.starts - extra_bytes)
    phrase_offsets, phrase_starts, phrase_ends = merge_repeats(rules.phrase_words)
    passage_offsets, passage_starts, passage_ends = merge_repeats(rules.passage_words)
    doc_starts = words.offsets[offsets_to_parent_indices(passage_offsets)]
    return to_struct_array(
        n_words=words.counts,
        word_chars=np.diff(char_offsets[words.offsets]),
        n_symbols=np.diff(
            np.searchsorted(
                np.flatnonzero(isin_bytes(words.data, SYMBOLS)), words.text_starts
            )
        ),
        n_repeat_words=segment_sums(phrase_ends - phrase_starts, phrase_offsets),
        longest_repeat=longest_repeat,
        covered_chars=segment_sums(
            char_offsets[passage_ends] - char_offsets[passage_starts], passage_offsets
        ),
        repeat_spans=to_list_array(
            to_struct_array(
                start=passage_starts - doc_starts, end=passage_ends - doc_starts
            ),
            passage_offsets,
        ),
    )
