"""Batch and streaming readers for the Parquet input tables at ``<data_dir>/<name>.parquet``."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructType

from tillcast.errors import InputError
from tillcast.functions.numeric import finite_or_null
from tillcast.sources import files
from tillcast.sources.schemas import TABLE_SCHEMAS


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a single input table; see :func:`read_tables`."""
    return read_tables(spark, data_dir, name)[0]


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read input tables, cast them to their declared schemas, and replace NaN and infinities with null.

    Raises a single error listing all missing tables or, if every table exists, all missing columns.
    """
    paths = {name: f"{data_dir}/{name}.parquet" for name in names}
    files.require_paths(spark, paths)
    raw_dfs = {name: spark.read.parquet(path) for name, path in paths.items()}
    raise_on_missing_columns(
        {
            name: set(TABLE_SCHEMAS[name].names) - set(raw_dfs[name].columns)
            for name in names
        }
    )
    return [_conform_to_schema(raw_dfs[name], TABLE_SCHEMAS[name]) for name in names]


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Validate an input table with :func:`read_table`, then read its Parquet files as a stream."""
    read_table(spark, data_dir, name)
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source rejects a path to a single file, so use a glob, which matches a file or a directory.
    return _conform_to_schema(
        reader.parquet(f"{data_dir}/{{{name}.parquet}}"), TABLE_SCHEMAS[name]
    )


def raise_on_missing_columns(missing: Mapping[str, Iterable[str]]) -> None:
    """Raise one ``InputError`` listing any missing columns across all inputs, so they can be fixed together."""
    errors = [
        f"{name}: {', '.join(sorted(columns))}"
        for name, columns in missing.items()
        if columns
    ]
    if errors:
        raise InputError(f"Required columns are missing. {'; '.join(errors)}")


def get_extra_columns(df: DataFrame, name: str) -> list[str]:
    """Return the columns of ``df`` that are not in the named input table's schema."""
    return [column for column in df.columns if column not in TABLE_SCHEMAS[name].names]


def quoted(column: str) -> str:
    """Quote an external column name, which may contain dots, spaces or backticks, as a SQL identifier."""
    return f"`{column.replace('`', '``')}`"


def _conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    double_columns = [
        field.name for field in schema if isinstance(field.dataType, DoubleType)
    ]
    typed_df = df.selectExpr(
        *[f"CAST({f.name} AS {f.dataType.simpleString()}) AS {f.name}" for f in schema]
    )
    return typed_df.withColumns(
        {name: finite_or_null(F.col(name)) for name in double_columns}
    )
