"""Deduplicate large report tables to the latest report per store-day, using a compressed columnar shuffle.

A Spark row is several times larger than its Parquet encoding, and sorting dominates its processing cost. Instead, each
task deduplicates its reports map-side in bounded chunks, which also reduces skew from hot store-days, and sends each
partition a compressed Arrow IPC block. The partition count scales with the input, and each partition merges its blocks
and deduplicates again.
"""

import math
import sys
from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Up to this many reports, native Spark deduplication is cheaper than starting Python workers.
PLAIN_REPORT_LIMIT = 2_000_000

# Approximate number of rows a task holds in memory, on either side of the shuffle.
RUN_ROWS = 500_000

DEDUP_STATS_COLUMNS = ("first_id", "report_rows")


def should_bulk_deduplicate(row_count: int) -> bool:
    """Return whether the input is large enough to favor bulk deduplication over native Spark."""
    return row_count > PLAIN_REPORT_LIMIT


def deduplicate_reports(
    reports: DataFrame, row_count: int, place: Column | None = None
) -> DataFrame:
    """Keep the report with the highest ``report_id`` per store-day, adding ``first_id`` and the ``report_rows`` count.

    ``place`` is an integer partitioning expression derived from the store-day key. Rows with the same value are
    co-located in one partition. By default, rows are partitioned by store.
    """
    output_schema = (
        f"{reports.schema.toNullable().toDDL()}, first_id BIGINT, report_rows BIGINT"
    )
    return map_deduplicated_partitions(
        reports, row_count, lambda days: days.to_batches(20_000), output_schema, place
    )


def map_deduplicated_partitions(
    reports: DataFrame,
    row_count: int,
    step: Callable[[pa.Table], Iterable[pa.RecordBatch]],
    output_schema: str,
    place: Column | None = None,
) -> DataFrame:
    """Deduplicate as in :func:`deduplicate_reports` and apply ``step`` to each partition, sorted by store and date."""
    parallelism = reports.sparkSession.sparkContext.defaultParallelism
    num_partitions = parallelism * max(1, math.ceil(row_count / RUN_ROWS / parallelism))
    partition_id = F.pmod(
        F.hash("store_id") if place is None else place, F.lit(num_partitions)
    ).cast("int")
    keyed_reports = reports.withColumns(
        {"report_id": F.col("report_id").cast("bigint"), "partition": partition_id}
    )
    shuffle_blocks = keyed_reports.mapInArrow(
        _combine_before_shuffle, "partition INT, parcel BINARY"
    )
    return shuffle_blocks.repartitionById(num_partitions, "partition").mapInArrow(
        partial(_merge_after_shuffle, step), output_schema
    )


def find_run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal keys. The key arrays must be non-empty."""
    return np.flatnonzero(
        np.append(True, np.logical_or.reduce([key[1:] != key[:-1] for key in keys]))
    )


def _deduplicate_table(reports: pa.Table, *leading_columns: str) -> pa.Table:
    """Reduce reports or partial aggregates to one row per store-day, sorted by ``leading_columns``, store and date."""
    *keys, report_ids = (
        reports[name].to_numpy()
        for name in (*leading_columns, "store_id", "sale_date", "report_id")
    )
    sort_indices = np.lexsort(
        [report_ids, *[key.astype(np.int64) for key in reversed(keys)]]
    )
    group_starts = find_run_starts(*[key.take(sort_indices) for key in keys])
    days = reports.drop_columns(list(DEDUP_STATS_COLUMNS)).take(
        sort_indices[np.append(group_starts[1:], len(sort_indices)) - 1]
    )
    for name, reducer in zip(DEDUP_STATS_COLUMNS, (np.minimum, np.add)):
        days = days.append_column(
            name,
            pa.array(
                reducer.reduceat(
                    reports[name].to_numpy().take(sort_indices), group_starts
                )
            ),
        )
    return days


def _toggle_first_id_encoding(days: pa.Table) -> pa.Table:
    """XOR ``first_id`` with ``report_id``. They usually match, giving zeros that compress well. Apply again to decode."""
    xored_ids = days["first_id"].to_numpy() ^ days["report_id"].to_numpy()
    return days.set_column(
        days.column_names.index("first_id"), "first_id", pa.array(xored_ids)
    )


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= RUN_ROWS:
            yield pa.Table.from_batches(buffer)
            buffer = []
    if sum(map(len, buffer)):
        yield pa.Table.from_batches(buffer)


def _combine_before_shuffle(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    for reports in _runs(batches):
        reports = reports.append_column("first_id", reports["report_id"])
        days = _deduplicate_table(
            reports.append_column("report_rows", pa.repeat(1, len(reports))),
            "partition",
        )
        partition_ids = days["partition"].to_numpy()
        days = _toggle_first_id_encoding(days.drop_columns("partition"))
        partition_starts = find_run_starts(partition_ids).tolist()
        for start, end in zip(partition_starts, [*partition_starts[1:], len(days)]):
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, days.schema, options=options) as writer:
                writer.write_table(days[start:end])
            yield pa.record_batch(
                {
                    "partition": partition_ids[[start]],
                    "parcel": [sink.getvalue().to_pybytes()],
                }
            )


def _merge_after_shuffle(
    step: Callable[[pa.Table], Iterable[pa.RecordBatch]],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    tables = [
        pa.ipc.open_stream(block.as_py()).read_all()
        for batch in batches
        for block in batch["parcel"]
    ]
    if tables:
        yield from step(
            _deduplicate_table(_toggle_first_id_encoding(pa.concat_tables(tables)))
        )
