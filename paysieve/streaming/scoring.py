"""Streaming inference on incoming payments."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from paysieve.models.scorer import Scorer
from paysieve.names import KEY, TIME
from paysieve.sources.outputs import OutputFolder, Version
from paysieve.streaming.batches import AVAILABLE_NOW_TRIGGER, start_versioned_sink


def start_scoring(
    scorer: Scorer,
    payments: DataFrame,
    identities: DataFrame,
    output: OutputFolder,
    trigger: Mapping = AVAILABLE_NOW_TRIGGER,
) -> StreamingQuery:
    """Append each payment's score to a table. ``identities`` is a static DataFrame, and the scorer is not refitted."""

    def write_batch(batch: DataFrame, version: Version) -> None:
        version.write("scores", scorer.score(batch, identities, keep=[KEY, TIME]))

    return start_versioned_sink(payments, output, write_batch, trigger)


def read_streamed_scores(output: OutputFolder) -> DataFrame:
    """Read the scores from all committed batches."""
    return output.read_all("scores")
