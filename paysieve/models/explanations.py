"""Feature attributions that explain a logistic model's score for each payment."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from paysieve.models.arrays import as_matrix, sigmoid
from paysieve.models.logistic import LogisticModel
from paysieve.names import FEATURES, KEY, PROBABILITY
from paysieve.operators.features import FeaturePreprocessor
from paysieve.workspace import distribute_package

REASON_FIELDS = f"place int, column_name string, contribution double, remainder double, baseline double, {PROBABILITY} double"


def top_contributions(
    model: LogisticModel,
    preprocessor: FeaturePreprocessor,
    reference: np.ndarray,
    df: DataFrame,
    top_k: int = 3,
) -> DataFrame:
    """Return the ``top_k`` source columns that add most to each preprocessed row's log odds, breaking ties by name.

    A column's ``contribution`` is the effect of its features relative to their ``reference`` values. The ``baseline``,
    the top contributions and the ``remainder`` from all other columns sum to the log odds of ``probability``.
    """
    distribute_package(df.sparkSession)
    names = sorted(preprocessor.columns)
    sources, top_k = [names.index(name) for name in preprocessor.feature_sources], min(
        top_k, len(names)
    )
    baseline = model.intercept + float(model.weights @ reference)

    def explain_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            contributions = np.zeros((len(names), len(batch)))
            for source, effects in zip(
                sources, ((as_matrix(batch[FEATURES]) - reference) * model.weights).T
            ):
                contributions[source] += effects
            top_indices = np.argsort(-contributions.T, axis=1, kind="stable")[:, :top_k]
            top_values = np.take_along_axis(contributions.T, top_indices, axis=1)
            totals = sum(contributions, np.zeros(len(batch)))
            row_idx, rank = np.indices(top_indices.shape, np.int32).reshape(2, -1)
            yield pa.record_batch(
                {
                    KEY: batch[KEY].take(row_idx),
                    "place": rank + 1,
                    "column_name": pa.array(names, pa.string()).take(
                        top_indices.ravel()
                    ),
                    "contribution": top_values.ravel(),
                    "remainder": (totals - top_values.sum(axis=1))[row_idx],
                    "baseline": np.full(len(row_idx), baseline),
                    PROBABILITY: sigmoid(baseline + totals)[row_idx],
                }
            )

    schema = StructType([df.schema[KEY], *StructType.fromDDL(REASON_FIELDS)])
    return df.select(KEY, FEATURES).mapInArrow(explain_batches, schema)
