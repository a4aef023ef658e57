"""Parse delivered CSV files, each stored as one row of text, into typed rows and rejected lines.

Every file has its own header, and every invalid line must be reported with its line number and a reason.
Spark's CSV reader supports neither, so lines and cells are split with SQL functions.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tillcast.functions import cells
from tillcast.sources.schemas import STORE_ATTRIBUTES, Field

LINE_KEY = ["file_id", "line_no"]

_BYTE_ORDER_MARK = r"\A\x{FEFF}"

# Lines are repartitioned in chunks of this size so that a large file can be parsed in parallel.
_LINES_PER_CHUNK = 4096


def check_headers(deliveries: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Validate each file's header, returning its missing required columns (sorted) and an ``accepted`` flag."""
    return _with_header(deliveries, fields).selectExpr(
        "file_id",
        "file_name",
        "array_join(missing, ',') AS missing_columns",
        "size(missing) = 0 AS accepted",
    )


def parse_lines(deliveries: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Parse accepted files into one row per non-empty data line, with a typed column per field.

    Invalid lines have ``reason`` and ``raw_line`` set. Materialize or cache the result
    before filtering on it, or Spark repeats the parsing inside the filter.
    """
    tokenized = _data_lines(deliveries, fields).withColumn(
        "cells", cells.split_cells(F.col("line"))
    )
    cleaned = tokenized.withColumns(
        {
            _text_column_name(field): _cleaned_cell(i, field)
            for i, field in enumerate(fields)
        }
    )
    typed = cleaned.withColumns(
        {
            field.name: cells.parse(F.col(_text_column_name(field)), field.data_type)
            for field in fields
        }
    )
    return typed.withColumn("reason", _rejection_reason(fields)).selectExpr(
        *LINE_KEY,
        *[field.name for field in fields],
        "reason",
        "if(reason IS NULL, NULL, line) AS raw_line",
    )


def valid_rows(lines: DataFrame) -> DataFrame:
    """Return the parsed lines that passed validation."""
    return lines.filter("reason IS NULL").drop("reason", "raw_line")


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Return the parsed lines that failed validation, with the rejection reason."""
    return lines.filter("reason IS NOT NULL").select(*LINE_KEY, "reason", "raw_line")


def build_sales_load_audit(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Summarize loaded and rejected lines per sales file, including rejected and empty files."""
    file_stats = lines.groupBy("file_id").agg(
        F.expr("count_if(reason IS NULL) AS loaded_lines"),
        F.expr("count(reason) AS rejected_lines"),
        F.expr("min(sale_date) FILTER (WHERE reason IS NULL) AS first_date"),
        F.expr("max(sale_date) FILTER (WHERE reason IS NULL) AS last_date"),
        F.expr("sum(sales_amount) FILTER (WHERE reason IS NULL) AS total_sales"),
    )
    audit = headers.select("file_id", "accepted").join(file_stats, "file_id", "left")
    return audit.fillna(0, ["loaded_lines", "rejected_lines", "total_sales"])


def find_duplicate_stores(store_rows: DataFrame) -> DataFrame:
    """Find stores that are duplicated within a file, and flag those with conflicting attributes."""
    attributes = F.struct(*STORE_ATTRIBUTES)
    occurrences = store_rows.groupBy("file_id", "store_id").agg(
        F.count("*").alias("line_count"),
        F.min("line_no").alias("first_line_no"),
        F.max("line_no").alias("last_line_no"),
        (F.min(attributes) != F.max(attributes)).alias("conflicting"),
    )
    return occurrences.filter("line_count > 1")


def _with_header(deliveries: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Return each file's ``text`` with normalized line endings, its header ``names`` and its ``missing`` columns."""
    text = F.replace("csv_text", F.lit("\r\n"), F.lit("\n"))
    header = F.regexp_replace(F.substring_index("text", "\n", 1), _BYTE_ORDER_MARK, "")
    names = F.transform(cells.split_cells(header), lambda cell: F.trim(cell))
    required = F.lit(sorted(field.header for field in fields))
    return (
        deliveries.select("file_id", "file_name", text.alias("text"))
        .withColumn("names", F.coalesce(names, F.array()))
        .withColumn("missing", F.array_except(required, "names"))
    )


def _data_lines(deliveries: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Explode accepted files into data lines, with the column count (``width``) and field positions (``places``)."""
    positions = ", ".join(
        f"int(array_position(names, '{field.header}'))" for field in fields
    )
    accepted = (
        _with_header(deliveries, fields)
        .filter("size(missing) = 0")
        .selectExpr(
            "file_id", "text", "size(names) AS width", f"array({positions}) AS places"
        )
    )
    return (
        accepted.select(
            "file_id",
            "width",
            "places",
            F.posexplode(F.split("text", "\n")).alias("index", "line"),
        )
        .filter("index > 0 AND line != ''")
        .repartition("file_id", F.expr(f"index DIV {_LINES_PER_CHUNK}"))
        .withColumn("line_no", F.expr("index + 1"))
    )


def _text_column_name(field: Field) -> str:
    return f"{field.name}_text"


def _cleaned_cell(field_index: int, field: Field) -> Column:
    cell = cells.clean(F.expr(f"get(cells, places[{field_index}] - 1)"))
    return cells.undouble_quotes(cell) if field.data_type == StringType() else cell


def _rejection_reason(fields: Sequence[Field]) -> Column:
    """Return a line's first validation failure, checking its structure, then its keys, then its values."""
    checks = [("cells IS NULL OR size(cells) != width", "bad_shape")]
    checks += [(f"{field.name} IS NULL", field.fault) for field in fields if field.key]
    checks += [
        (
            f"{field.name} IS NULL AND {_text_column_name(field)} IS NOT NULL",
            field.fault,
        )
        for field in fields
        if field.fault and not field.key
    ]
    when_clauses = " ".join(
        f"WHEN {condition} THEN '{reason}'" for condition, reason in checks
    )
    return F.expr(f"CASE {when_clauses} END")
