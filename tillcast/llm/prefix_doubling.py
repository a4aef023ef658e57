"""Distributed prefix doubling to find suffixes that share a fixed-length prefix.

Text is packed into blocks, and a position encodes the block id followed by the offset within the block. A
suffix's rank is the position of the first suffix with the same prefix. Each round pairs the rank at a
position with the rank at a fixed offset, shuffles and sorts the pairs, and reranks them, which doubles the
compared prefix length. A suffix with a unique rank is fully resolved and is dropped from later rounds.
Only ranks and bytes are compared, so the result is exact.

Within a repeated passage, positions and ranks increase together, so suffixes are run-length encoded. Each
*run* stores a start position, a length, and the one or two ranks at that position.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.llm.arrays import (
    expand_ranges,
    duplicate_mask,
    merge_spans,
    counts_to_offsets,
    run_start_mask,
    scramble,
    sort_into_groups,
)
from tillcast.llm.exchange import (
    PACKED_BATCH_SCHEMA,
    shuffle_and_resolve,
    partition_entries,
    pack_entries,
    estimate_num_partitions,
    unpack_entries,
)
from tillcast.llm.scratch import ScratchStorage

_OFFSET_BITS = 19
_BLOCK_BYTES = 1 << _OFFSET_BITS
_BLOCKS_PER_TASK_BITS = 20
MAX_LENGTH = _BLOCK_BYTES // 2

# Runs of rank pairs are split where the first rank crosses a multiple of 256; each part goes to one partition.
_CELL_BITS = 8

_BLOCKS_SCHEMA = "block bigint, content binary, owners array<bigint>, starts array<bigint>, offsets array<bigint>"


def find_repeated_spans(
    regions: DataFrame, min_length: int, scratch: ScratchStorage
) -> DataFrame:
    """Find the spans (``owner``, ``start``, ``end``) covered by repeated substrings of ``min_length`` bytes.

    ``regions`` has an ``owner``, its binary ``text``, and the disjoint ``spans`` to search. Matches never cross
    a region boundary. Output spans may overlap where a region was split across blocks.
    """
    blocks = scratch.store(
        regions.mapInArrow(
            lambda batches: _pack_blocks(batches, min_length), _BLOCKS_SCHEMA
        )
    )
    n_positions = blocks.agg(F.sum(F.element_at("offsets", -1))).first()[0] or 0
    n_partitions = estimate_num_partitions(regions.sparkSession, n_positions)
    ranks = blocks.select("block", "content", "offsets")
    prefix_length = min(8, min_length - 1)
    while prefix_length < min_length:
        offset = min(prefix_length, min_length - prefix_length)
        previous_ranks = ranks
        ranks = scratch.store(
            _run_doubling_round(ranks, prefix_length, offset, n_partitions)
        )
        scratch.drop(previous_ranks)
        prefix_length += offset
        if ranks.isEmpty():
            break
    ranked_blocks = ranks.join(blocks.drop("content"), "block")
    return ranked_blocks.mapInArrow(
        lambda batches: _positions_to_spans(batches, min_length),
        "owner bigint, start bigint, end bigint",
    )


def _pack_blocks(
    batches: Iterator[pa.RecordBatch], min_length: int
) -> Iterator[pa.RecordBatch]:
    """Pack chunks of regions into blocks, with one padding byte after each chunk.

    Chunks overlap so that every substring of ``min_length`` bytes is fully contained in one chunk.
    """
    block_id = TaskContext.get().partitionId() << _BLOCKS_PER_TASK_BITS
    chunks, used_bytes = [], 0
    for batch in batches:
        for owner, text, spans in zip(
            batch["owner"].to_pylist(), batch["text"], batch["spans"]
        ):
            data = text.as_py()
            for span in spans.as_py():
                end = min(span["end"], len(data))
                for start in range(
                    max(span["start"], 0),
                    end - min_length + 1,
                    _BLOCK_BYTES - min_length,
                ):
                    chunk = data[start : min(end, start + _BLOCK_BYTES - 1)] + b"\0"
                    if used_bytes + len(chunk) > _BLOCK_BYTES:
                        yield _block_row(block_id, chunks)
                        block_id, chunks, used_bytes = block_id + 1, [], 0
                    chunks.append((owner, start, chunk))
                    used_bytes += len(chunk)
    if chunks:
        yield _block_row(block_id, chunks)


def _block_row(block_id: int, chunks: list[tuple[int, int, bytes]]) -> pa.RecordBatch:
    owners, starts, contents = zip(*chunks)
    offsets = counts_to_offsets(np.array([len(content) for content in contents]))
    row = {
        "block": block_id,
        "content": b"".join(contents),
        "owners": owners,
        "starts": starts,
        "offsets": offsets,
    }
    return pa.RecordBatch.from_pylist([row])


def _run_doubling_round(
    ranks: DataFrame, prefix_length: int, offset: int, n_partitions: int
) -> DataFrame:
    """Run one doubling round. Each block ranks and deduplicates its pairs before the shuffle to avoid hot keys."""

    def emit_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_index in range(len(batch)):
                block = batch[row_index : row_index + 1].to_pylist()[0]
                pairs = (
                    _build_rank_pairs(block["ranks"], offset)
                    if "ranks" in block
                    else _initial_rank_pairs(block, prefix_length, offset)
                )
                pairs, new_ranks, is_duplicate = _rerank(pairs)
                yield _route_ranks_to_blocks(
                    pairs, new_ranks, is_duplicate, settled=True
                )
                distinct_pairs = pairs.compress(new_ranks == pairs[0], axis=1)
                yield partition_entries(
                    distinct_pairs, _bucket_hashes(distinct_pairs) % n_partitions
                )

    def rank_pairs(pairs: np.ndarray) -> pa.RecordBatch:
        return _route_ranks_to_blocks(*_rerank(pairs), settled=False)

    rank_updates = shuffle_and_resolve(
        ranks.mapInArrow(emit_pairs, PACKED_BATCH_SCHEMA), n_partitions, 4, rank_pairs
    )
    return rank_updates.groupBy("target").applyInArrow(
        _apply_rank_updates, "block bigint, ranks binary"
    )


def _initial_rank_pairs(block: dict, prefix_length: int, offset: int) -> np.ndarray:
    """Build the rank pairs for the first round, using each suffix's leading bytes as its rank."""
    offsets = np.array(block["offsets"])
    local_positions = expand_ranges(
        offsets[:-1], np.diff(offsets) - prefix_length - offset
    )
    ranks = np.ndarray(
        offsets[-1], ">i8", block["content"] + bytes(8), strides=(1,)
    ) >> (64 - 8 * prefix_length)
    positions = (block["block"] << _OFFSET_BITS) + local_positions
    return np.stack(
        [
            positions,
            np.ones_like(local_positions),
            ranks[local_positions],
            ranks[local_positions + offset],
        ]
    )


def _build_rank_pairs(packed_ranks: bytes, offset: int) -> np.ndarray:
    """Build runs pairing each rank with the rank ``offset`` bytes later, where both suffixes are unresolved."""
    starts, lengths, ranks = unpack_entries([packed_ranks], 3)
    ends = starts + lengths

    def rank_at(positions: np.ndarray) -> np.ndarray:
        run_indices = np.searchsorted(starts, positions, "right") - 1
        return np.where(
            (run_indices >= 0) & (positions < ends[run_indices]),
            ranks[run_indices] + positions - starts[run_indices],
            -1,
        )

    boundaries = _distinct(starts, ends, starts - offset, ends - offset)
    pairs = np.stack(
        [
            boundaries[:-1],
            np.diff(boundaries),
            rank_at(boundaries[:-1]),
            rank_at(boundaries[:-1] + offset),
        ]
    )
    pairs = pairs.compress((pairs[2] >= 0) & (pairs[3] >= 0), axis=1)
    first_cell = pairs[2] >> _CELL_BITS
    last_cell = (pairs[2] + pairs[1] - 1) >> _CELL_BITS
    cells = expand_ranges(first_cell, last_cell - first_cell + 1)
    pairs = np.repeat(pairs, last_cell - first_cell + 1, axis=1)
    cell_offsets = (cells << _CELL_BITS) - pairs[2]
    return _trim_runs(
        pairs,
        np.maximum(cell_offsets, 0),
        np.minimum(cell_offsets + (1 << _CELL_BITS), pairs[1]),
    )


def _distinct(*arrays: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(np.concatenate(arrays))
    return sorted_values[run_start_mask(sorted_values)]


def _trim_runs(pairs: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Trim each run to the range ``[start, end)``, relative to its first position."""
    return np.stack([pairs[0] + start, end - start, pairs[2] + start, pairs[3] + start])


def _bucket_hashes(pairs: np.ndarray) -> np.ndarray:
    """Hash runs so that any two with a rank pair in common get the same value."""
    return scramble(scramble(pairs[2] >> _CELL_BITS) + pairs[3] - pairs[2])


def _align_runs(pairs: np.ndarray) -> np.ndarray:
    """Split runs at each other's boundaries so that any two have either identical or disjoint rank pairs."""
    if pairs[1].max(initial=1) == 1:
        return pairs
    starts = (
        np.unique(_bucket_hashes(pairs), return_inverse=True)[1] << _CELL_BITS
    ) + pairs[2] % (1 << _CELL_BITS)
    boundaries = _distinct(starts, starts + pairs[1])
    first_segment = np.searchsorted(boundaries, starts)
    counts = np.searchsorted(boundaries, starts + pairs[1]) - first_segment
    segments = expand_ranges(first_segment, counts)
    starts = np.repeat(starts, counts)
    return _trim_runs(
        np.repeat(pairs, counts, axis=1),
        boundaries[segments] - starts,
        boundaries[segments + 1] - starts,
    )


def _rerank(pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the aligned runs, their new ranks (the smallest position with the same pair), and a duplicate mask."""
    pairs = _align_runs(pairs)
    order, is_group_start = sort_into_groups(pairs[2], pairs[3])
    group_starts = np.flatnonzero(is_group_start)
    new_ranks = np.empty_like(order)
    is_duplicate = np.empty(len(order), bool)
    new_ranks[order] = np.repeat(
        np.minimum.reduceat(pairs[0][order], group_starts),
        np.diff(group_starts, append=len(order)),
    )
    is_duplicate[order] = duplicate_mask(is_group_start)
    return pairs, new_ranks, is_duplicate


def _merge_adjacent_runs(
    positions: np.ndarray, lengths: np.ndarray, ranks: np.ndarray
) -> np.ndarray:
    """Merge consecutive runs that are contiguous in both position and rank."""
    is_run_start = run_start_mask(positions - ranks)
    is_run_start[1:] |= positions[1:] != (positions + lengths)[:-1]
    run_starts = np.flatnonzero(is_run_start)
    return np.stack(
        [positions[run_starts], np.add.reduceat(lengths, run_starts), ranks[run_starts]]
    )


def _route_ranks_to_blocks(
    pairs: np.ndarray, new_ranks: np.ndarray, is_duplicate: np.ndarray, settled: bool
) -> pa.RecordBatch:
    """Partition rank updates by block. Ranks are delta-encoded as ``position - rank``, which varies less."""
    positions, lengths, ranks = _merge_adjacent_runs(
        pairs[0][is_duplicate], pairs[1][is_duplicate], new_ranks[is_duplicate]
    )
    return partition_entries(
        np.stack([positions, lengths, positions - ranks]),
        positions >> _OFFSET_BITS,
        settled,
    )


def _apply_rank_updates(parcels: pa.Table) -> pa.Table:
    """Compute a block's new ranks. Positions deduplicated before the shuffle inherit their representative's rank."""
    block_id = parcels["target"][0].as_py()
    block_start = block_id << _OFFSET_BITS

    def unpack_updates(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        positions, lengths, deltas = unpack_entries(
            parcels["entries"].filter(mask).to_pylist(), 3
        )
        local_positions = expand_ranges(positions - block_start, lengths)
        return local_positions, local_positions - np.repeat(deltas, lengths)

    is_local_update = parcels["settled"].to_numpy()
    (duplicate_positions, representatives), (shuffled_positions, resolved_ranks) = (
        unpack_updates(is_local_update),
        unpack_updates(~is_local_update),
    )
    ranks = np.full(_BLOCK_BYTES, _BLOCK_BYTES)
    ranks[duplicate_positions] = representatives
    ranks[shuffled_positions] = resolved_ranks
    ranks[duplicate_positions] = ranks[representatives]
    local_positions = np.flatnonzero(ranks < _BLOCK_BYTES)
    runs = _merge_adjacent_runs(
        local_positions, np.ones_like(local_positions), ranks[local_positions]
    ) + [[block_start], [0], [block_start]]
    return pa.table({"block": [block_id], "ranks": [pack_entries(runs)]})


def _positions_to_spans(
    batches: Iterator[pa.RecordBatch], min_length: int
) -> Iterator[pa.RecordBatch]:
    """Map the remaining positions back to spans in their source texts."""
    for batch in batches:
        for row_index, ranks in enumerate(batch["ranks"]):
            owners, starts, offsets = (
                batch[name][row_index].values.to_numpy()
                for name in ("owners", "starts", "offsets")
            )
            positions, lengths, _ = unpack_entries([ranks.as_py()], 3)
            local_positions = positions & (_BLOCK_BYTES - 1)
            run_chunks = np.searchsorted(offsets, local_positions, "right") - 1
            span_chunks, span_starts, span_ends = merge_spans(
                run_chunks, local_positions, local_positions + lengths - 1 + min_length
            )
            shift = starts[span_chunks] - offsets[span_chunks]
            yield pa.record_batch(
                {
                    "owner": owners[span_chunks],
                    "start": span_starts + shift,
                    "end": span_ends + shift,
                }
            )
