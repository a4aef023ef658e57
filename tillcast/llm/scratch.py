"""Temporary tables for jobs whose intermediate results would not all fit on disk at once."""

from collections.abc import Callable
from typing import Self

from pyspark.sql import DataFrame

from tillcast.sources.files import create_temporary_folder
from tillcast.sources.workspace import (
    eager_shuffle_cleanup,
    materialize,
    get_checkpoint_folder,
    write_table,
)


class ScratchStorage:
    """Temporary Parquet tables on shared storage that survive executor loss and are deleted on context exit."""

    def __init__(self) -> None:
        self._tables: list[tuple[DataFrame, Callable[[], None]]] = []

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        self.drop(*[table for table, _ in self._tables])

    def store(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows``, clean up the upstream shuffle files, and return the stored copy."""
        spark = rows.sparkSession
        temp_dir, cleanup = create_temporary_folder(spark, get_checkpoint_folder(spark))
        with eager_shuffle_cleanup(spark):
            table = write_table(rows, f"{temp_dir}/rows")
        self._tables.append((table, cleanup))
        return table

    def drop(self, *tables: DataFrame) -> None:
        """Delete scratch tables that are no longer needed. DataFrames not stored here are ignored."""
        ids_to_drop = {id(table) for table in tables}
        for table, cleanup in self._tables:
            if id(table) in ids_to_drop:
                cleanup()
        self._tables = [
            entry for entry in self._tables if id(entry[0]) not in ids_to_drop
        ]


def materialize_result(rows: DataFrame) -> DataFrame:
    """Materialize rows that an operator's result depends on, so they outlive its scratch tables."""
    with eager_shuffle_cleanup(rows.sparkSession):
        return materialize(rows)
