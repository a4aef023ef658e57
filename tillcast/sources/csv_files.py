"""CSV readers for large, strictly validated exports and folders of small deliveries that may be malformed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from tillcast.errors import InputError
from tillcast.functions import cells
from tillcast.functions.numeric import finite_or_null
from tillcast.sources import files
from tillcast.sources.schemas import SALES_FIELDS, STORE_FIELDS, Field
from tillcast.sources.tables import raise_on_missing_columns

_NAME_HASH_BITS = 31


def read_exports(
    spark: SparkSession, sales_path: str, stores_path: str
) -> tuple[DataFrame, DataFrame]:
    """Read a sales export and a store export as typed DataFrames.

    Each path is a file of any size, or a folder of files with the same header. Columns are matched by
    name, and extra columns are kept as strings. Missing columns in both exports are reported in one error.
    Amounts may use scientific notation, as is common in generated files. A malformed value fails the job that reads it.
    """
    paths = {"sales": sales_path, "stores": stores_path}
    fields_by_kind = {"sales": SALES_FIELDS, "stores": STORE_FIELDS}
    files.require_paths(spark, paths)
    raw_dfs = {
        kind: spark.read.csv(
            path, header=True, escape='"', enforceSchema=False, mode="FAILFAST"
        )
        for kind, path in paths.items()
    }
    raise_on_missing_columns(
        {
            kind: {field.header for field in fields_by_kind[kind]}
            - set(raw_dfs[kind].columns)
            for kind in paths
        }
    )
    return _cast_columns(raw_dfs["sales"], SALES_FIELDS), _cast_columns(
        raw_dfs["stores"], STORE_FIELDS
    )


def read_delivery_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder's ``*.csv`` files into the delivery table schema, one row per file.

    ``file_id`` packs the modification time in seconds into the high bits and a file name hash into the
    low bits, so IDs are stable across runs and newer files have higher IDs.
    """
    files.require_paths(spark, {"delivery folder": folder})
    name_hash_expr = f"pmod(xxhash64(_metadata.file_name), {2**_NAME_HASH_BITS})"
    files_df = spark.read.load(folder, "binaryFile", pathGlobFilter="*.csv").selectExpr(
        f"shiftleft(unix_seconds(modificationTime), {_NAME_HASH_BITS}) + {name_hash_expr} AS file_id",
        "_metadata.file_name AS file_name",
        "CAST(modificationTime AS TIMESTAMP_NTZ) AS received_at",
        "string(content) AS csv_text",
    )
    names_by_id_df = files_df.groupBy("file_id").agg(
        F.min("file_name").alias("a"), F.max("file_name").alias("b")
    )
    if collision := names_by_id_df.filter("a != b").first():
        raise InputError(
            f"{collision.a} and {collision.b} would share a file_id; rename one of them"
        )
    return files_df


def _cast_columns(raw_df: DataFrame, fields: Sequence[Field]) -> DataFrame:
    typed_df = raw_df.withColumns(
        {field.header: _parse_or_raise(field) for field in fields}
    )
    return typed_df.withColumnsRenamed({field.header: field.name for field in fields})


def _parse_or_raise(field: Field) -> Column:
    text = cells.clean(F.col(field.header))
    is_double = field.data_type == DoubleType()
    parsed = (
        finite_or_null(cells.parse_scientific_number(text))
        if is_double
        else cells.parse(text, field.data_type)
    )
    if field.fault is None:
        return parsed
    parse_error = F.raise_error(
        F.format_string(f"Cannot read {field.header} from '%s'", text)
    )
    return F.coalesce(
        parsed, parse_error if field.key else F.when(text.isNotNull(), parse_error)
    )
