"""The input/output contract for the document table shared by all operators."""

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.operators.skew import salted_join
from tillcast.sources.tables import raise_on_missing_columns
from tillcast.sources.workspace import broadcast_if_small

SPANS_SCHEMA = "array<struct<start: bigint, end: bigint>>"

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


class Corpus:
    """Documents with an integer ``doc_id``, a ``text`` column and any number of passthrough columns.

    Operators return one row per input row, so empty input produces an empty result. All input columns are
    preserved unless a result column has the same name. Passthrough columns are packed into a struct during
    processing, so their names and nulls cannot affect an operator. Null text is treated as empty. Rows with
    the same id and text get the same result; different texts with a duplicate or null id are separate
    documents. A task's memory usage is proportional to its longest text.

    Sets the Arrow batch size to 4 MB unless the session already configures it. Several copies of each batch
    are held outside the executor heap, and text data fills batches to the 64 MB default.
    """

    def __init__(self, docs: DataFrame):
        raise_on_missing_columns({"documents": {"doc_id", "text"} - set(docs.columns)})
        self.spark = docs.sparkSession
        self.spark.conf.set(
            _BATCH_BYTES_SETTING, self.spark.conf.get(_BATCH_BYTES_SETTING, "4m")
        )
        self._names = docs.columns
        self._slots = [
            name if name in ("doc_id", "text") else f"c{i}"
            for i, name in enumerate(docs.columns)
        ]
        extra_cols = [alias for alias in self._slots if alias not in ("doc_id", "text")]
        self.rows = docs.toDF(*self._slots).select(
            F.col("doc_id").cast("long"),
            F.col("text").cast("string"),
            F.struct(F.lit(0), *extra_cols).alias("others"),
        )

    @cached_property
    def has_unique_ids(self) -> bool:
        """Whether every ``doc_id`` is unique and non-null."""
        return self._ambiguous_ids().isEmpty()

    @cached_property
    def keyed(self) -> DataFrame:
        """The rows with a ``row_key`` join key: the id, or a hash of id and text for null or duplicate ids."""
        if self.has_unique_ids:
            return self.rows.withColumn("row_key", F.col("doc_id"))
        with_counts = self.rows.join(
            broadcast_if_small(self._ambiguous_ids()), "doc_id", "left"
        )
        is_unique = F.col("doc_id").isNotNull() & F.col("count").isNull()
        key = F.when(is_unique, F.col("doc_id")).otherwise(F.xxhash64("doc_id", "text"))
        return with_counts.withColumn("row_key", key).drop("count")

    def attach(self, results: DataFrame, rows: DataFrame | None = None) -> DataFrame:
        """Left join the keyed rows, or a projection of them, to ``results`` (at most one row per ``row_key``).

        Results grow with the corpus and are much larger in memory than on disk, so they are never broadcast.
        A shuffle hash join avoids sorting the texts.
        """
        rows = self.keyed if rows is None else rows
        hot_keys = {} if self.has_unique_ids else None
        return salted_join(
            rows, results.hint("shuffle_hash"), ["row_key"], "left", hot_keys
        )

    def update(
        self, rows: DataFrame, name: str, value: Column, where: Column
    ) -> DataFrame:
        """Set the passthrough column ``name`` to ``value`` in the rows matching ``where``."""
        field = self._slots[self._names.index(name)]
        others = F.col("others")
        return rows.withColumn(
            "others",
            others.withField(field, F.when(where, value).otherwise(others[field])),
        )

    def restore(self, rows: DataFrame, **results: Column) -> DataFrame:
        """Restore the original input columns and append the result columns."""
        input_cols = [
            F.col(alias if alias in ("doc_id", "text") else f"others.{alias}").alias(
                name
            )
            for name, alias in zip(self._names, self._slots)
            if name.lower() not in results
        ]
        return rows.select(
            *input_cols, *[column.alias(name) for name, column in results.items()]
        )

    def _ambiguous_ids(self) -> DataFrame:
        return (
            self.rows.groupBy("doc_id")
            .count()
            .filter((F.col("count") > 1) | F.col("doc_id").isNull())
        )


def coalesce_empty_array(column: str, array_type: str = SPANS_SCHEMA) -> Column:
    """Replace nulls in an array column with empty arrays."""
    return F.coalesce(column, F.array().cast(array_type))


def total_span_length(spans: Column) -> Column:
    """Sum the lengths of half-open ``[start, end)`` spans."""
    return F.aggregate(
        spans,
        F.lit(0).cast("long"),
        lambda total, span: total + span["end"] - span["start"],
    )
