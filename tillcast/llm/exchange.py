"""Batched shuffles for entries that are too small and numerous to store as individual Spark rows.

An entry is a few 64-bit integers, such as a position and a hash. A set of entries is a matrix with one
column per entry. Entries with the same target partition are packed into one compressed block, which is
only slightly larger than their hashes alone. The partition count scales with the number of entries.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillcast.llm.arrays import (
    duplicate_mask,
    run_start_mask,
    scramble,
    iter_slices,
    sort_into_groups,
)

ENTRIES_PER_TASK = 1_200_000

# Blocks marked `settled` were already resolved by the upstream task. The next task forwards them unchanged.
PACKED_BATCH_SCHEMA = "target bigint, settled boolean, entries binary"


def pack_entries(entries: np.ndarray) -> bytes:
    """Delta-encode the first field, then byte-shuffle and compress the entries into one block."""
    fields = np.array(entries, "<i8", order="C")
    fields[0, 1:] = np.diff(entries[0])
    planes = np.ascontiguousarray(
        fields.view(np.uint8).reshape(len(fields), -1, 8).transpose(0, 2, 1)
    )
    return zstandard.compress(planes.tobytes(), 1)


def unpack_entries(blocks: Iterable[bytes], width: int) -> np.ndarray:
    """Decompress and concatenate blocks whose entries have ``width`` fields."""
    parts = [np.zeros((width, 0), np.int64)]
    for block in blocks:
        planes = np.frombuffer(zstandard.decompress(block), np.uint8).reshape(
            width, 8, -1
        )
        fields = np.stack([planes[:, byte_idx] for byte_idx in range(8)], axis=2).view(
            "<i8"
        )[:, :, 0]
        np.cumsum(fields[0], out=fields[0])
        parts.append(fields)
    return np.concatenate(parts, axis=1)


def partition_entries(
    entries: np.ndarray, targets: np.ndarray, settled: bool = False
) -> pa.RecordBatch:
    """Pack entries into one block per target partition, preserving their order."""
    order = np.argsort(
        targets.astype(np.min_scalar_type(targets.max(initial=0))), kind="stable"
    )
    starts = np.flatnonzero(run_start_mask(targets[order]))
    blocks = [
        pack_entries(entries.take(order[start:end], axis=1))
        for start, end in pairwise([*starts, len(order)])
    ]
    return pa.record_batch(
        {
            "target": targets[order[starts]].astype(np.int64),
            "settled": np.full(len(blocks), settled),
            "entries": pa.array(blocks, pa.binary()),
        }
    )


def estimate_num_partitions(spark: SparkSession, num_entries: int) -> int:
    """Return a partition count that uses all cores and lets each task's entries fit in memory."""
    return max(
        spark.sparkContext.defaultParallelism, -(-num_entries // ENTRIES_PER_TASK)
    )


def shuffle_to_targets(blocks: DataFrame, num_partitions: int) -> DataFrame:
    """Shuffle each block to the partition given by its ``target`` column."""
    return blocks.repartitionById(
        num_partitions, F.pmod("target", F.lit(num_partitions)).cast("int")
    )


def shuffle_and_resolve(
    blocks: DataFrame,
    num_partitions: int,
    width: int,
    resolve: Callable[[np.ndarray], pa.RecordBatch],
) -> DataFrame:
    """Shuffle blocks, forward the ``settled`` ones, and apply ``resolve`` to each partition's remaining entries."""

    def resolve_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        unresolved = []
        for batch in batches:
            is_resolved = batch["settled"].to_numpy(zero_copy_only=False)
            unresolved += batch["entries"].filter(~is_resolved).to_pylist()
            yield batch.filter(is_resolved)
        yield resolve(unpack_entries(unresolved, width))

    return shuffle_to_targets(blocks, num_partitions).mapInArrow(
        resolve_partition, PACKED_BATCH_SCHEMA
    )


def find_duplicate_hashes(
    texts: DataFrame,
    extract: Callable[..., tuple[np.ndarray, np.ndarray]],
    summarize: Callable[..., list[pa.Array]],
    schema: str,
    *,
    width: int,
    expected: int,
    spare_first: bool = False,
    report_hash: bool = False,
) -> DataFrame:
    """Find entries whose hash occurs more than once across all texts, and aggregate them by key.

    ``extract`` receives a slice of the text column and its identifying columns. It returns entries of ``width``
    fields, with the grouping key first and the hash last, plus a separate partitioning hash for each entry.
    Hashes are only compared within a partition, so the collision rate is about one entry in 10**13 at any
    scale. Identical entries are deduplicated, and ``spare_first`` excludes the smallest entry for each hash.
    ``summarize`` receives the sorted fields of complete key groups and returns the columns of ``schema``.

    Each slice resolves its own duplicates map-side and emits each hash once, so frequent hashes cause no skew.
    """
    num_partitions = estimate_num_partitions(texts.sparkSession, expected)
    out_width = width if report_hash else width - 1
    names = StructType.fromDDL(schema).names

    def pack_duplicates(
        entries: np.ndarray, is_duplicate: np.ndarray
    ) -> pa.RecordBatch:
        duplicates = entries[:out_width].compress(is_duplicate, axis=1)
        return partition_entries(
            duplicates, scramble(duplicates[0]) % num_partitions, settled=True
        )

    def scatter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for columns in iter_slices(batch.columns):
                entries, partition_hashes = extract(*columns)
                is_first, is_duplicate = _flag_duplicates(entries, spare_first)
                yield partition_entries(
                    entries.compress(is_first, axis=1),
                    partition_hashes[is_first] % num_partitions,
                )
                yield pack_duplicates(entries, is_duplicate)

    def resolve(entries: np.ndarray) -> pa.RecordBatch:
        return pack_duplicates(entries, _flag_duplicates(entries, spare_first)[1])

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        duplicates = unpack_entries(
            (block for batch in batches for block in batch["entries"].to_pylist()),
            out_width,
        )
        duplicates = duplicates.take(np.lexsort(duplicates[::-1]), axis=1)
        yield pa.record_batch(
            summarize(*duplicates.compress(run_start_mask(*duplicates), axis=1)),
            names=names,
        )

    # Map-side results depend on which texts share a slice. Sort so that task retries emit identical blocks.
    ordered = texts.sortWithinPartitions(texts.columns[1:])
    resolved = shuffle_and_resolve(
        ordered.mapInArrow(scatter, PACKED_BATCH_SCHEMA), num_partitions, width, resolve
    )
    return shuffle_to_targets(resolved, num_partitions).mapInArrow(gather, schema)


def _flag_duplicates(
    entries: np.ndarray, spare_first: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Return boolean masks for the first entry of each hash and for the duplicates.

    Entries with the same hash are ordered by their second field, then by key, then by the remaining fields.
    """
    order, is_group_start = sort_into_groups(entries[-1])
    candidates = order[duplicate_mask(is_group_start)]
    keys, *other_fields, hashes = entries.take(candidates, axis=1)
    candidates = candidates[
        np.lexsort([*other_fields[:0:-1], keys, *other_fields[:1], hashes])
    ]
    is_first = np.ones(len(order), bool)
    is_duplicate = np.zeros(len(order), bool)
    is_first[candidates] = False
    distinct = candidates[run_start_mask(*entries.take(candidates, axis=1))]
    is_group_start = run_start_mask(entries[-1][distinct])
    is_first[distinct[is_group_start]] = True
    is_duplicate[
        distinct[~is_group_start if spare_first else duplicate_mask(is_group_start)]
    ] = True
    return is_first, is_duplicate
