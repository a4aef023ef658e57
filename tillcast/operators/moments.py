"""Least squares on several overlapping subsets of rows, in a single pass over the data.

A least-squares fit depends only on the means and covariances of its data. Tasks therefore accumulate the Gram
matrices of all subsets at once, and each subset is represented by a few synthetic rows with exactly the same moments.
"""

import operator
import sys
from collections.abc import Callable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.operators.features import FEATURES
from tillcast.operators.scaling import Scaling
from tillcast.sources.workspace import create_small_dataframe

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def build_moment_matched_rows(
    df: DataFrame, label: Column, subsets: Sequence[tuple[Column, Scaling]]
) -> list[DataFrame]:
    """Build ``features`` and ``label`` rows that match each subset's moments after imputation and centering."""
    names = [*FEATURES, "label", "one"]
    fills = np.array(
        [[[scaling.fill.get(name, np.nan)] for name in names] for _, scaling in subsets]
    )
    centers = np.array(
        [[[scaling.center.get(name, 0.0)] for name in names] for _, scaling in subsets]
    )
    subset_flags = [
        condition.cast("int").alias(f"in_subset_{index}")
        for index, (condition, _) in enumerate(subsets)
    ]
    inputs = df.select(*FEATURES, label, F.lit(1).alias("one"), *subset_flags)
    partial_sums = inputs.mapInArrow(
        partial(_sum_products, fills, centers), "products ARRAY<DOUBLE>"
    )
    gram_matrices = (
        partial_sums.rdd.map(np.array)
        .treeReduce(operator.add)
        .reshape(-1, len(names), len(names))
    )
    return [
        _synthesize_from_moments(df.sparkSession, gram / gram[-1, -1])
        for gram in gram_matrices
    ]


def build_moment_matched_rows_from_examples(
    map_examples: Callable[[Callable, str], DataFrame],
) -> DataFrame:
    """Like :func:`build_moment_matched_rows`, for one set of preprocessed examples, given their ``mapInArrow``."""
    partial_sums = map_examples(_sum_example_products, "products ARRAY<DOUBLE>")
    gram_entries = (
        partial_sums.selectExpr("posexplode(products)").groupBy("pos").sum("col")
    )
    gram = np.array([value for _, value in sorted(gram_entries.collect())]).reshape(
        len(FEATURES) + 2, -1
    )
    return _synthesize_from_moments(partial_sums.sparkSession, gram / gram[-1, -1])


def _sum_example_products(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    gram = np.zeros((len(FEATURES) + 2,) * 2)
    for batch in batches:
        values = np.array(
            [
                *[batch[name].to_numpy() for name in (*FEATURES, "label")],
                np.ones(len(batch)),
            ]
        )
        gram += values @ values.T
    yield pa.record_batch([[gram.ravel()]], ["products"])


def _sum_products(
    fills: np.ndarray, centers: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    num_subsets, num_columns, _ = fills.shape
    gram_matrices = np.zeros((num_subsets, num_columns, num_columns))
    for batch in batches:
        columns = np.array(
            [column.to_numpy(zero_copy_only=False) for column in batch.columns], float
        )
        for gram, in_subset, fill, center in zip(
            gram_matrices, columns[num_columns:], fills, centers
        ):
            values = columns[:num_columns].compress(in_subset == 1, axis=1)
            np.copyto(values, fill, where=np.isnan(values))
            values -= center
            gram += values @ values.T
    yield pa.record_batch([[gram_matrices.ravel()]], ["products"])


def _synthesize_from_moments(spark: SparkSession, raw_moments: np.ndarray) -> DataFrame:
    """Generate two rows per principal axis, symmetric about the mean. Constant inputs stay exactly constant."""
    mean = raw_moments[-1, :-1]
    covariance = raw_moments[:-1, :-1] - np.outer(mean, mean)
    stddev = np.sqrt(covariance.diagonal().clip(0))
    scale = np.where(stddev > 0, stddev, 1)
    eigenvalues, eigenvectors = np.linalg.eigh(covariance / np.outer(scale, scale))
    offsets = (eigenvectors * np.sqrt(len(mean) * eigenvalues.clip(0))).T * stddev
    records = [
        {"inputs": inputs, "label": label}
        for *inputs, label in (mean + np.vstack([offsets, -offsets])).tolist()
    ]
    examples = create_small_dataframe(
        spark, records, "inputs ARRAY<DOUBLE>, label DOUBLE"
    )
    return examples.select(array_to_vector("inputs").alias("features"), "label")
