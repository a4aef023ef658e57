"""Read and write CSV reports losslessly, individually or as a set that is only readable once complete."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillcast.concurrency import run_concurrently
from tillcast.errors import MissingDataError
from tillcast.sources import files

MANIFEST_FILE_NAME = "manifest.json"

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "dateFormat": "yyyy-MM-dd",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Nulls are written as empty fields and empty strings as "". The reader only distinguishes them if
# nullValue is set to something other than the empty string.
_UNUSED_NULL_MARKER = "\0null\0"


def write_report(df: DataFrame, path: str) -> DataFrame:
    """Overwrite ``path`` with CSV files with headers and return a DataFrame that reads them back."""
    df.write.mode("overwrite").options(**_CSV_OPTIONS).csv(path)
    return read_report(df.sparkSession, path, df.schema)


def read_report(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a report with the given schema. A header mismatch or malformed value fails the read."""
    files.require_paths(spark, {"report": path})
    return spark.read.options(**_CSV_OPTIONS).csv(
        path,
        schema,
        multiLine=True,
        nullValue=_UNUSED_NULL_MARKER,
        enforceSchema=False,
        mode="FAILFAST",
    )


def read_edited_report(spark: SparkSession, path: str) -> DataFrame:
    """Read a manually edited report as string columns, tolerating changes to column order and line endings."""
    files.require_paths(spark, {"report": path})
    return spark.read.csv(
        path,
        header=True,
        escape='"',
        nullValue=_UNUSED_NULL_MARKER,
        enforceSchema=False,
    )


class Publication:
    """Writes and tracks the reports of an in-progress run; see :func:`publishing`."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = folder
        self.reports: dict[str, DataFrame] = {}

    def add(self, builders: Mapping[str, Callable[[], DataFrame]]) -> None:
        """Build and write the named reports concurrently."""
        written_dfs = run_concurrently(
            self._spark, *[partial(self._write, *entry) for entry in builders.items()]
        )
        self.reports.update(zip(builders, written_dfs))

    def _write(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        return write_report(build(), f"{self._folder}/{name}")


@contextmanager
def publishing(spark: SparkSession, folder: str) -> Iterator[Publication]:
    """Replace the set of reports in a folder.

    The manifest is invalidated first and marked complete last, so an interrupted run is never mistaken
    for a complete one. A rerun overwrites any partial output.
    """
    manifest_path = f"{folder}/{MANIFEST_FILE_NAME}"
    files.write_json(spark, manifest_path, {"complete": False})
    publication = Publication(spark, folder)
    yield publication
    schemas = {
        name: report.schema.toDDL() for name, report in publication.reports.items()
    }
    files.write_json(spark, manifest_path, {"complete": True, "reports": schemas})


def read_published(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Return the reports from the folder's latest run, keyed by name and read with the manifest's schemas."""
    files.require_paths(spark, {"published reports": f"{folder}/{MANIFEST_FILE_NAME}"})
    manifest = files.read_json(spark, f"{folder}/{MANIFEST_FILE_NAME}")
    if not manifest.get("complete"):
        raise MissingDataError(
            f"The last run that wrote to {folder} did not finish; run it again"
        )
    paths = {name: f"{folder}/{name}" for name in manifest["reports"]}
    files.require_paths(spark, paths)
    return {
        name: read_report(spark, paths[name], ddl)
        for name, ddl in manifest["reports"].items()
    }
