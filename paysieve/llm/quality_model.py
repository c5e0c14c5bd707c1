"""An interpretable quality classifier on surface text statistics, with feature effects stored as lookup tables."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, xxhash64

from paysieve.llm.additive_model import AdditiveModel, BoostingSettings
from paysieve.llm.signals import RATIOS, text_signals, join_quality_labels
from paysieve.workspace import distribute_package, stored

FEATURES = ("n_words", *RATIOS)
SAMPLE_SIZE = 100_000


def train_quality_model(
    signals: DataFrame,
    labels: DataFrame,
    sample_size: int = SAMPLE_SIZE,
    settings: BoostingSettings = BoostingSettings(),
) -> AdditiveModel:
    """Fit the model on at most ``sample_size`` labelled rows of ``text_signals``, sampled by ``doc_id`` hash."""
    labelled = join_quality_labels(signals.select("doc_id", *FEATURES), labels)
    # Downsample before the sort and limit so that each task does not emit a full sample_size rows.
    sample_key = xxhash64("doc_id") / 2.0**64 + 0.5
    downsampled = labelled.where(sample_key * labelled.count() <= sample_size)
    sample = downsampled.orderBy(sample_key, *FEATURES).limit(sample_size).toArrow()
    return AdditiveModel.fit(
        _to_feature_matrix(sample), sample["quality"].to_numpy(), settings
    )


def apply_quality_model(signals: DataFrame, model: AdditiveModel) -> DataFrame:
    """Return ``doc_id`` and ``score``, the predicted probability of quality 1, for each row of ``text_signals``."""
    distribute_package(signals.sparkSession)

    def score_batches(batches):
        return (
            pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "score": model.predict(_to_feature_matrix(batch)),
                }
            )
            for batch in batches
        )

    return signals.select(col("doc_id").cast("long"), *FEATURES).mapInArrow(
        score_batches, "doc_id long, score double"
    )


def score_quality(
    docs: DataFrame, labels: DataFrame, sample_size: int = SAMPLE_SIZE
) -> DataFrame:
    """Train on ``labels`` (``doc_id``, ``quality``) and return ``doc_id`` and a ``score`` in [0, 1] per input row.

    Scores depend only on the text; a null text is scored as an empty string. Without usable labels every score is 0.5.
    See ``join_quality_labels`` for label edge cases. Empty input returns an empty result.
    """
    signals = stored(text_signals(docs).select("doc_id", *FEATURES), "signals")
    return apply_quality_model(
        signals, train_quality_model(signals, labels, sample_size)
    )


def _to_feature_matrix(table: pa.Table | pa.RecordBatch) -> np.ndarray:
    return np.array([table[name].to_numpy() for name in FEATURES], float).T
