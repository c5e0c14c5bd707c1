"""Test the intermediate tables written during model scoring."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import DataFrameWriter

from paysieve.models import arrays, scoring, trees
from paysieve.models.boosting import BoostedModel
from tests.support import assert_rows_equal, table

SCORING_SCHEMA = "transactionid long, isfraud int, features array<double>"
ROWS = [(0, 0, [-1.0, 7.0]), (1, 1, [1 / 3, 7.0]), (2, 1, [1e300, 7.0])]
FEATURES = np.array([features for *_, features in ROWS])


@pytest.fixture
def model(spark, monkeypatch):
    """Build a boosted model of three decision stumps, each stored in its own node partition."""

    def make_stump(tree_id: int) -> trees.TreeNodes:
        columns = [
            tree_id,
            [0, 1, 1],
            0,
            tree_id / 3,
            [1, trees.LEAF, trees.LEAF],
            [0, -0.5, 0.25],
            1,
            0,
        ]
        dtypes = ["i4", "i4", "i4", "f8", "i4", "f8", "f4", "f4"]
        return trees.TreeNodes(
            *[np.full(3, values, dtype) for values, dtype in zip(columns, dtypes)]
        )

    monkeypatch.setattr(trees, "PIECE_NODES", 3)
    return BoostedModel(
        trees.write_node_partitions(spark, map(make_stump, range(3))), 2, range(3), 0.0
    )


@pytest.fixture
def written_types(spark, monkeypatch):
    """Record the column types of each Parquet table written during the test."""
    schemas = []
    original_write = DataFrameWriter.parquet

    def write_and_record_schema(writer: DataFrameWriter, path: str) -> None:
        original_write(writer, path)
        schemas.append(dict(spark.read.parquet(path).dtypes))

    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_record_schema)
    return schemas


def test_intermediate_tables_store_features_as_binary(spark, model, written_types):
    predictions_df = scoring.predict_probability(
        model, table(spark, ROWS, SCORING_SCHEMA)
    )
    assert [types.get("features") for types in written_types] == [
        "binary",
        "binary",
        None,
    ]
    assert_rows_equal(
        predictions_df.drop("isfraud"),
        list(enumerate(model.probability(FEATURES).tolist())),
    )
    with pytest.raises(PySparkException, match="takes 2 features, but a row has 1"):
        scoring.predict_probability(
            model, table(spark, [(0, 0, [1.0])], SCORING_SCHEMA)
        )


def test_variable_length_feature_arrays_round_trip_through_bytes():
    features = pa.array([[9.0], [1 / 3, -np.inf], None, [], [5e-324]])
    assert (
        arrays.as_lists(arrays.as_bytes(features[1:])).to_pylist()
        == features[1:].to_pylist()
    )
    assert (
        arrays.as_lists(arrays.as_bytes(features)[2:]).to_pylist()
        == features[2:].to_pylist()
    )


def test_staged_log_loss_is_aggregated_before_writing(spark, model, written_types):
    loss_curve_df = scoring.staged_log_loss(model, table(spark, ROWS, SCORING_SCHEMA))
    assert written_types[-1] == {"tree_count": "int", "log_loss": "double"}
    log_odds = np.cumsum(
        np.where(FEATURES[:, :1] > np.arange(3) / 3, 0.25, -0.5), axis=1
    )
    expected_losses = np.log1p(np.exp(log_odds * [[1], [-1], [-1]])).mean(axis=0)
    assert_rows_equal(loss_curve_df, list(enumerate(expected_losses.tolist(), start=1)))
