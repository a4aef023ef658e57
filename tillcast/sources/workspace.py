"""Manage intermediate results and working directories on storage shared by all executors."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, ExitStack, contextmanager
from contextvars import ContextVar
from threading import Lock
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillcast.sources import files

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
PARQUET_CODEC = "zstd"

# Lookup tables are narrow, so this many rows take tens of megabytes.
BROADCAST_ROW_LIMIT = 500_000

# Spark reads thousands of rows per batch, but never across row groups. Wide rows need small groups and Arrow batches.
WIDE_ROW_GROUP_BYTES = 2**19
WIDE_ROW_BATCH_BYTES = 2**22

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_cleanup_stack: ContextVar[ExitStack | None] = ContextVar("cleanup", default=None)
_conf_overrides: dict[tuple[SparkSession, str], dict[object, Any]] = {}
_conf_overrides_lock = Lock()


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the cluster's configured checkpoint directory.

    Only a local session may leave it unset, in which case a temporary directory in the warehouse is used for
    the session's lifetime. Also sets the SparkContext checkpoint directory if it is unset, because
    long-horizon forecasts and boosting rely on it.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
            )
        checkpoint_dir, _ = files.create_temporary_folder(
            spark, spark.conf.get("spark.sql.warehouse.dir")
        )
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if set, otherwise a new temporary directory that lasts until the application exits."""
    if output_dir:
        return str(output_dir).rstrip("/")
    return files.create_temporary_folder(spark, get_checkpoint_folder(spark))[0]


@contextmanager
def releasing_intermediates() -> Iterator[None]:
    """On exit, delete the materialized data and checkpoints created in a block or decorated function.

    That data must not be read after the block exits. Intermediates created outside any block are kept
    until the application exits.
    """
    with ExitStack() as stack:
        stack.callback(_cleanup_stack.reset, _cleanup_stack.set(stack))
        yield


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Make Spark delete shuffle files as soon as a write finishes instead of waiting for garbage collection."""
    return _override_conf(spark, _SHUFFLE_CLEANUP_KEY, "true")


def disable_arrow_byte_limit(spark: SparkSession) -> AbstractContextManager[None]:
    """Limit Arrow batches by row count only, so Spark skips the batch size check after every row."""
    return _override_conf(spark, _ARROW_BATCH_BYTES_KEY, 2**31 - 1)


def materialize(rows: DataFrame, long_rows: bool = False) -> DataFrame:
    """Compute a DataFrame once, write it to Parquet on shared storage, and read it back.

    The copy truncates the lineage and survives executor loss. Downstream steps benefit from column pruning
    and accurate size statistics for broadcast decisions. Upstream shuffle files are deleted immediately.
    Set ``long_rows`` to send wide rows to Python in small Arrow batches until the enclosing
    :func:`releasing_intermediates` block exits.
    """
    spark = rows.sparkSession
    temp_dir, delete_temp_dir = files.create_temporary_folder(
        spark, get_checkpoint_folder(spark)
    )
    _register_cleanup(delete_temp_dir)
    with eager_shuffle_cleanup(spark):
        materialized_df = write_table(rows, f"{temp_dir}/rows", long_rows)
    if long_rows and (stack := _cleanup_stack.get()):
        stack.enter_context(
            _override_conf(spark, _ARROW_BATCH_BYTES_KEY, WIDE_ROW_BATCH_BYTES)
        )
    return materialized_df


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame and add a broadcast hint if it has at most ``BROADCAST_ROW_LIMIT`` rows.

    Intended for joins whose keys may be skewed on the other side. A larger table is shuffled, and adaptive
    query execution then splits the skewed partitions.
    """
    materialized_df = materialize(rows)
    return (
        F.broadcast(materialized_df)
        if materialized_df.count() <= BROADCAST_ROW_LIMIT
        else materialized_df
    )


def checkpoint(rows: DataFrame) -> DataFrame:
    """Truncate the lineage with a checkpoint on shared storage, which is cheaper than Parquet for nested data."""
    get_checkpoint_folder(rows.sparkSession)
    checkpointed_df = rows.checkpoint()
    checkpoint_path = (
        checkpointed_df._jdf.queryExecution().logical().rdd().getCheckpointFile().get()
    )
    _register_cleanup(files.delete_on_exit(rows.sparkSession, checkpoint_path))
    return checkpointed_df


def write_table(rows: DataFrame, path: str, long_rows: bool = False) -> DataFrame:
    """Write a Parquet table in overwrite mode and return a DataFrame that reads it back."""
    write_options = {"parquet.block.size": WIDE_ROW_GROUP_BYTES} if long_rows else {}
    rows.write.mode("overwrite").options(**write_options).parquet(
        path, compression=PARQUET_CODEC
    )
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def create_small_dataframe(
    spark: SparkSession, records: Sequence[Mapping[str, Any]], ddl: str
) -> DataFrame:
    """Create a single-partition DataFrame from a few records, using Arrow to avoid starting Python workers."""
    schema = StructType.fromDDL(ddl)
    columns = {name: [record[name] for record in records] for name in schema.names}
    return spark.createDataFrame(pa.table(columns), schema).coalesce(1)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of a block. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


@contextmanager
def _override_conf(spark: SparkSession, name: str, value: int | str) -> Iterator[None]:
    """Override a Spark config value for the duration of a block.

    Blocks may overlap: the most recent active override applies, and the last to exit restores the original value.
    """
    key, token = (spark, name), object()
    with _conf_overrides_lock:
        overrides = _conf_overrides.setdefault(key, {None: spark.conf.get(name)})
        overrides[token] = value
        spark.conf.set(name, value)
    try:
        yield
    finally:
        with _conf_overrides_lock:
            del overrides[token]
            spark.conf.set(name, next(reversed(overrides.values())))
            if len(overrides) == 1:
                del _conf_overrides[key]


def _register_cleanup(callback: Callable[[], None]) -> None:
    if stack := _cleanup_stack.get():
        stack.callback(callback)
