"""Joins for skewed data, where a few hot keys may account for a large fraction of the rows."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.sources import workspace

# Keys with at least this many rows are salted. Any key outside the top 1,000 has under 0.1% of the rows.
HOT_KEY_ROWS = 1_000
MAX_HOT_KEYS = 1_000

# Bloom filter size in 64-bit words. The filter stays selective up to about ten keys per word.
FILTER_WORDS = 1_000_000

_SALT_COLUMN = "join_salt"


def find_hot_keys(
    key_counts: DataFrame, keys: Sequence[str], count_col: str = "count"
) -> dict[int, int]:
    """Return row counts by key hash for up to ``MAX_HOT_KEYS`` of the most frequent hot keys in ``key_counts``."""
    hot_keys_df = key_counts.filter(F.col(count_col) >= HOT_KEY_ROWS).select(
        F.xxhash64(*keys).alias("key"), count_col
    )
    return dict(
        hot_keys_df.orderBy(F.desc(count_col), "key").limit(MAX_HOT_KEYS).collect()
    )


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    hot: Mapping[int, int] | None = None,
    spread: Column | None = None,
) -> DataFrame:
    """Perform an inner or left join, salting each hot key across partitions according to its row count.

    ``lookup`` can be any size, but must have few rows per key and the same key types as ``rows``.
    Its rows for hot keys are replicated once per salt. ``hot`` is the result of :func:`find_hot_keys`;
    if omitted, the keys of ``rows`` are counted first. ``spread`` is hashed to pick the salt and should
    vary within a key; if omitted, the salt is derived from the input partition ID.
    """
    if hot is None:
        hot = find_hot_keys(rows.groupBy(*keys).count(), keys)
    if not hot:
        return rows.join(lookup, list(keys), how)
    num_salts = _salt_count(
        F.xxhash64(*keys),
        hot,
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )
    salted_df = rows.withColumn(
        _SALT_COLUMN,
        F.pmod(F.spark_partition_id() if spread is None else F.hash(spread), num_salts),
    )
    replicated_lookup = lookup.withColumn(
        _SALT_COLUMN, F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted_df.join(replicated_lookup, [*keys, _SALT_COLUMN], how).drop(
        _SALT_COLUMN
    )


def lookup_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], spread: Column
) -> DataFrame:
    """Perform an inner join, broadcasting the lookup if it is within the broadcast row limit.

    Otherwise, use a salted join that shuffles only the rows that pass :func:`apply_bloom_filter`.
    """
    materialized_lookup = workspace.materialize(lookup)
    if materialized_lookup.count() <= workspace.BROADCAST_ROW_LIMIT:
        return rows.join(F.broadcast(materialized_lookup), list(keys))
    return salted_join(
        apply_bloom_filter(rows, materialized_lookup, keys),
        materialized_lookup,
        keys,
        spread=spread,
    )


def apply_bloom_filter(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Keep every row whose key is in the lookup, plus a few false positives, without shuffling ``rows``.

    Each key sets four bits in one word of a Bloom filter, whose size is bounded so it can always be broadcast.
    The keys must have the same types on both sides.
    """
    key_hash = f"xxhash64({', '.join(keys)})"
    word_idx = F.expr(f"pmod(shiftright({key_hash}, 24), {FILTER_WORDS})")
    bitmask = F.expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright({key_hash}, {6 * n}) & 63))"
            for n in range(4)
        )
    )
    bloom_filter = lookup.groupBy(word_idx.alias("filter_word")).agg(
        F.bit_or(bitmask).alias("filter_bits")
    )
    might_contain = (word_idx == F.col("filter_word")) & (
        bitmask.bitwiseAND(F.col("filter_bits")) == bitmask
    )
    return rows.join(F.broadcast(bloom_filter), might_contain, "left_semi")


def _salt_count(key: Column, hot: Mapping[int, int], num_partitions: int) -> Column:
    """Return a key's salt count, capped at ``num_partitions``. Using powers of four keeps the set lookups few."""
    keys_by_salt_count: dict[int, list[int]] = {}
    for hot_key, row_count in hot.items():
        exponent = ((row_count // HOT_KEY_ROWS).bit_length() + 1) // 2
        keys_by_salt_count.setdefault(min(4**exponent, num_partitions), []).append(
            hot_key
        )
    return F.coalesce(
        *[
            F.when(key.isin(hashes), num_salts)
            for num_salts, hashes in keys_by_salt_count.items()
        ],
        F.lit(1),
    )
