"""Strict parsing of CSV cells. Every parser returns null for invalid input."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, DoubleType, IntegralType, StringType

# Strings that represent null in source files.
NULL_MARKERS = ("", "NA", "N/A", "NaN", "nan", "NULL", "null")

# Possessive quantifiers keep matching linear-time and avoid stack overflows on long cells.
_QUOTED = r'(?:[^"]++|"")*+'
_UNQUOTED = r'[^",]*+'
_CELL = rf'(?:"{_QUOTED}"|{_UNQUOTED})'
_LINE = rf"\A{_CELL}(?:,{_CELL})*+\z"
_CELL_CONTENT = rf',"?+((?<="){_QUOTED}|{_UNQUOTED})"?+'

_NUMBER = r"\A-?[0-9]{1,18}(?:\.[0-9]++)?\z"
_SCIENTIFIC_NUMBER = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"
_INTEGER = r"\A-?[0-9]{1,18}(?:\.0++)?\z"

_YEAR_FROM_1900 = r"(?:19|[2-9][0-9])[0-9]{2}"
_ISO_DATE = rf"\A{_YEAR_FROM_1900}-[0-9]{{2}}-[0-9]{{2}}\z"
_DAY_FIRST_DATE = rf"\A([0-9]{{1,2}})([/.-])([0-9]{{1,2}})\2({_YEAR_FROM_1900})\z"


def split_cells(line: Column) -> Column:
    """Split a CSV line into cells and strip their enclosing quotes. Return null if the quoting is malformed."""
    contents = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_CELL_CONTENT), 1)
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        line.rlike(_LINE), contents
    )


def undouble_quotes(cell: Column) -> Column:
    """Unescape doubled quotes in a cell returned by :func:`split_cells`."""
    return F.replace(cell, F.lit('""'), F.lit('"'))


def clean(cell: Column) -> Column:
    """Trim spaces from the cell and convert null markers to null."""
    trimmed = F.trim(cell)
    return F.when(~trimmed.isin(*NULL_MARKERS), trimmed)


def parse_number(text: Column) -> Column:
    """Parse a plain decimal number with no exponent, plus sign or thousands separator."""
    return F.when(text.rlike(_NUMBER), text).try_cast("double")


def parse_scientific_number(text: Column) -> Column:
    """Parse a decimal with an optional exponent. A bare cast would also accept ``12d``, ``7f`` and ``0x1p3``."""
    return F.when(text.rlike(_SCIENTIFIC_NUMBER), text).try_cast("double")


def parse_integer(text: Column, data_type: DataType) -> Column:
    """Parse an integer that fits ``data_type``. Accepts ``1.0`` as 1, since spreadsheets export integers that way."""
    return F.when(text.rlike(_INTEGER), F.substring_index(text, ".", 1)).try_cast(
        data_type
    )


def parse_date(text: Column) -> Column:
    """Parse a valid date from 1900 onward, written day-first with ``/``, ``-`` or ``.``, or as ``yyyy-MM-dd``."""
    year_first = F.regexp_replace(text, _DAY_FIRST_DATE, "$4-$3-$1")
    return (
        F.when(text.rlike(_DAY_FIRST_DATE), year_first)
        .when(text.rlike(_ISO_DATE), text)
        .try_cast("date")
    )


def parse(text: Column, data_type: DataType) -> Column:
    """Parse cleaned text as the given data type."""
    match data_type:
        case StringType():
            return text
        case DateType():
            return parse_date(text)
        case DoubleType():
            return parse_number(text)
        case IntegralType():
            return parse_integer(text, data_type)
    raise TypeError(f"No cell parser for {data_type.simpleString()}")
