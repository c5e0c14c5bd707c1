"""SparkSession setup for the CLI. Every job also accepts a caller-provided session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # Recording the Python call site of every column expression dominates planning time on wide tables.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Training runs hundreds of short Python tasks, and loopback TCP adds up to 40 ms to each. Unix domain sockets also
# help on a cluster, but only if spark.python.unix.domain.socket.dir is set to a short path on the executors.
LOCAL_SETTINGS = {"spark.python.unix.domain.socket.enabled": "true"}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If ``master`` is omitted, use the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("paysieve").config(map=DEFAULT_SETTINGS)
    if master:
        builder = builder.master(master).config(
            map=LOCAL_SETTINGS if master.startswith("local") else {}
        )
    return builder.config(map=dict(settings or {})).getOrCreate()
