"""Convert regression trees to Spark ML models for JVM scoring and standard model persistence."""

import json
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any

import pyarrow as pa
from pyspark.ml import Transformer
from pyspark.ml.regression import (
    GBTRegressionModel,
    GBTRegressor,
    RandomForestRegressionModel,
    RandomForestRegressor,
)
from pyspark.sql import SparkSession

from tillcast.sources import files
from tillcast.sources.workspace import get_checkpoint_folder, create_small_dataframe

# The Spark version whose model format the trees are written in. Newer versions can load older models.
_MODEL_FORMAT_VERSION = "4.1.0"
_TREES_DDL = "treeID INT, metadata STRING, weights DOUBLE"
_NODES_DDL = (
    "treeID INT, nodeData STRUCT<id INT, prediction DOUBLE, impurity DOUBLE, impurityStats ARRAY<DOUBLE>, "
    "rawCount BIGINT, gain DOUBLE, leftChild INT, rightChild INT, "
    "split STRUCT<featureIndex INT, leftCategoriesOrThreshold ARRAY<DOUBLE>, numCategories INT>>"
)


@dataclass(slots=True)
class Node:
    """A regression tree node. Feature values <= ``threshold`` go to index ``left``, the rest to ``left + 1``.

    ``left`` is None for a leaf. The children of ``position`` p have positions 2p and 2p + 1, and ``gain`` is the
    split's variance reduction.
    """

    depth: int
    rows: int
    mean: float
    position: int = 1
    left: int | None = None
    feature: int = -1
    last_left_bin: int = -1
    threshold: float | None = None
    gain: float = -1.0


Tree = list[Node]


def to_spark_model(
    spark: SparkSession,
    estimator: GBTRegressor | RandomForestRegressor,
    trees: Sequence[Tree],
    weights: Sequence[float],
    feature_count: int,
) -> Transformer:
    """Build the estimator's model type from ``trees``. Spark ML only accepts trees by loading a saved model."""
    model_class = (
        GBTRegressionModel
        if isinstance(estimator, GBTRegressor)
        else RandomForestRegressionModel
    )
    params = {param.name: value for param, value in estimator.extractParamMap().items()}
    tree_metadata = [
        {
            "treeID": tree_id,
            "metadata": _build_metadata_json(
                "DecisionTreeRegressionModel", f"tree_{tree_id}"
            ),
            "weights": weight,
        }
        for tree_id, weight in enumerate(weights)
    ]
    nodes = [
        {"treeID": tree_id, "nodeData": node}
        for tree_id, tree in enumerate(trees)
        for node in _flatten_preorder(tree)
    ]
    model_metadata = _build_metadata_json(
        model_class.__name__,
        estimator.uid,
        paramMap=params,
        numFeatures=feature_count,
        numTrees=len(trees),
    )
    temp_dir, delete_temp_dir = files.create_temporary_folder(
        spark, get_checkpoint_folder(spark)
    )
    try:
        files.write_text(spark, f"{temp_dir}/metadata/part-00000", model_metadata)
        create_small_dataframe(spark, tree_metadata, _TREES_DDL).write.parquet(
            f"{temp_dir}/treesMetadata"
        )
        create_small_dataframe(spark, nodes, _NODES_DDL).write.parquet(
            f"{temp_dir}/data"
        )
        return model_class.load(temp_dir)
    finally:
        delete_temp_dir()


def is_tree_ensemble(regressor: Transformer) -> bool:
    """Return whether ``regressor`` is a fitted random forest or gradient-boosted trees model."""
    return type(regressor) in (GBTRegressionModel, RandomForestRegressionModel)


def extract_nodes(
    spark: SparkSession, regressor: GBTRegressionModel | RandomForestRegressionModel
) -> pa.Table:
    """Return a model's nodes sorted by ``tree`` and ``id``. Leaves have child IDs of -1.

    Spark ML only exposes the nodes through a saved model.
    """
    temp_dir, delete_temp_dir = files.create_temporary_folder(
        spark, get_checkpoint_folder(spark)
    )
    try:
        regressor.save(f"{temp_dir}/model")
        nodes = spark.read.parquet(f"{temp_dir}/model/data").selectExpr(
            "treeID AS tree",
            *[
                f"nodeData.{name}"
                for name in (
                    "id",
                    "prediction",
                    "leftChild",
                    "rightChild",
                    "split.featureIndex",
                )
            ],
            "get(nodeData.split.leftCategoriesOrThreshold, 0) AS threshold",
        )
        return nodes.toArrow().sort_by([("tree", "ascending"), ("id", "ascending")])
    finally:
        delete_temp_dir()


def _build_metadata_json(class_name: str, uid: str, **extra_metadata: Any) -> str:
    metadata = {
        "class": f"org.apache.spark.ml.regression.{class_name}",
        "uid": uid,
        "sparkVersion": _MODEL_FORMAT_VERSION,
    }
    return json.dumps(
        metadata
        | {"timestamp": 0, "paramMap": {}, "defaultParamMap": {}}
        | extra_metadata
    )


def _flatten_preorder(
    tree: Tree, node_index: int = 0, node_id: int = 0
) -> list[dict[str, Any]]:
    """Flatten a subtree into node records in preorder, assigning IDs starting at ``node_id``.

    Variances are set to 0 because predictions and feature importances do not use them.
    """
    node = tree[node_index]
    left = _flatten_preorder(tree, node.left, node_id + 1) if node.left else []
    right = (
        _flatten_preorder(tree, node.left + 1, node_id + 1 + len(left))
        if node.left
        else []
    )
    thresholds = [node.threshold] if node.left else []
    node_data = {
        "id": node_id,
        "prediction": node.mean,
        "impurity": 0.0,
        "impurityStats": [
            float(node.rows),
            node.rows * node.mean,
            node.rows * node.mean**2,
        ],
        "rawCount": node.rows,
        "gain": node.gain,
        "leftChild": left[0]["id"] if left else -1,
        "rightChild": right[0]["id"] if right else -1,
        "split": {
            "featureIndex": node.feature,
            "leftCategoriesOrThreshold": thresholds,
            "numCategories": -1,
        },
    }
    return [node_data, *left, *right]
