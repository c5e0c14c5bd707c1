"""Streams give the batch result whatever the arrival order, and survive being stopped at any point."""

import shutil
from pathlib import Path

import pandas as pd
import pytest
from pyspark.errors import StreamingQueryException

from paysieve.operators.messages import join_identity_messages
from paysieve.plans import loading_sql, streams, streams_sql
from paysieve.sources import files, outputs
from paysieve.sources.outputs import OutputFolder
from paysieve.sources.tables import read_table, stream_table
from paysieve.streaming import aggregates, feeds
from paysieve.streaming.batches import read_current_table
from tests.support import assert_matches_sql, assert_rows_equal, table

CASES = [
    (streams.hourly_fraud_rate, streams_sql.HOURLY_FRAUD_RATE, ["train_transaction"]),
    (streams.fill_statistics, streams_sql.FILL_STATISTICS, ["train_transaction"]),
    (streams.daily_confusion, streams_sql.DAILY_CONFUSION, ["risk_scores"]),
    (streams.upsert_transactions, loading_sql.LATEST_MESSAGES, ["transaction_feed"]),
    (
        streams.identity_join,
        streams_sql.MESSAGES_WITH_DEVICES,
        ["transaction_feed", "identity_feed"],
    ),
]


def stage_input_batch(source: str, inbox: Path, streamed: list[str], part: int) -> None:
    """Copy one more part of each streamed table, and at first the whole of every other table."""
    for file in Path(source).glob("*/*.parquet"):
        if file.stem == f"part-{part}" if file.parent.stem in streamed else part == 0:
            (inbox / file.parent.name).mkdir(parents=True, exist_ok=True)
            shutil.copy(file, inbox / file.parent.name)


def run_until_crash(run, monkeypatch, after_commit: bool) -> None:
    """Run a stream until it dies just before or just after marking a batch's outputs complete."""
    write_bytes = files.write_bytes

    def dying(spark, path, content):
        is_marker = path.endswith(outputs.COMPLETION_MARKER)
        if after_commit or not is_marker:
            write_bytes(spark, path, content)
        if is_marker:
            raise OSError("staged crash")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="staged crash"
    ):
        patch.setattr(files, "write_bytes", dying)
        run()


@pytest.mark.parametrize(
    ("job", "sql", "streamed"), CASES, ids=[job.__name__ for job, *_ in CASES]
)
def test_restarts_neither_lose_nor_double_input(
    spark, awkward_tables, tmp_path, monkeypatch, job, sql, streamed
):
    def run():
        return job(spark, str(tmp_path / "in"), str(tmp_path / "out"))

    for part in range(2):
        stage_input_batch(awkward_tables, tmp_path / "in", streamed, part)
        run_until_crash(run, monkeypatch, after_commit=part == 0)
    stage_input_batch(awkward_tables, tmp_path / "in", streamed, 2)
    assert_matches_sql(run(), sql, awkward_tables)
    assert [
        version.number for version in OutputFolder(spark, tmp_path / "out").versions()
    ] == [0, 1, 2]


def test_twenty_batches_in_any_order_never_reread_their_history(
    spark, small_tables, tmp_path, monkeypatch
):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "1")

    def shuffled_stream(name: str):
        rows = pd.read_parquet(
            f"{small_tables}/{name}.parquet", dtype_backend="pyarrow"
        ).sample(frac=1, random_state=0)
        (tmp_path / f"{name}.parquet").mkdir()
        for part in range(20):
            rows[part::20].to_parquet(
                tmp_path / f"{name}.parquet/{part}.parquet", index=False
            )
        return stream_table(session, str(tmp_path), name, files_per_batch=1)

    counts = OutputFolder(session, tmp_path / "counts")
    pairs = OutputFolder(session, tmp_path / "pairs")
    labels = read_table(session, small_tables, "train_transaction")
    with monkeypatch.context() as patch:
        patch.delattr(OutputFolder, "read_all")
        patch.delattr(outputs.Version, "read")
        queries = [
            aggregates.start_daily_confusion(
                shuffled_stream("risk_scores"), labels, counts
            ),
            feeds.start_identity_join(
                shuffled_stream("transaction_feed"),
                shuffled_stream("identity_feed"),
                pairs,
            ),
        ]
        for query in queries:
            query.awaitTermination()
            reads = [batch.numInputRows for batch in query.recentProgress]
            # The files of a table differ by one row at most, and a batch scans three.
            assert len(reads) == 20 and max(reads) <= min(reads) + 3
            assert all(
                "rocksdbGetCount" in state.customMetrics
                for state in query.lastProgress.stateOperators
            )
    assert_matches_sql(
        read_current_table(counts), streams_sql.DAILY_CONFUSION, small_tables
    )
    joined = feeds.read_joined_messages(pairs).select(
        "delivery_id", "transactionid", "identity_delivery_id", "devicetype"
    )
    assert_matches_sql(joined, streams_sql.MESSAGES_WITH_DEVICES, small_tables)


def test_a_burst_of_messages_on_one_payment_is_spread_over_tasks(spark):
    session = spark.newSession()
    fields = "delivery_id long, receiveddt long, transactionid long"
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    payments = table(session, [(number, 5, 1) for number in range(400)], fields)
    identities = table(session, [(1, -3595, 1), (2, 3605, 1), (3, 3606, 1)], fields)
    sizes = join_identity_messages(payments, identities).rdd.glom().map(len).collect()
    assert sum(sizes) == 800 and max(sizes) <= 400


def test_a_stream_refuses_a_folder_that_another_job_wrote(
    spark, small_tables, tmp_path
):
    with OutputFolder(spark, tmp_path).publish():
        pass
    with pytest.raises(ValueError, match="did not write"):
        streams.upsert_transactions(spark, small_tables, str(tmp_path))


def test_each_export_is_loaded_once(spark, tmp_path, monkeypatch):
    def run():
        return streams.csv_ingest(spark, str(tmp_path / "in"), str(tmp_path / "out"))

    (tmp_path / "in").mkdir()
    assert run().isEmpty()
    # These exports, bad lines included, are made up for the test.
    (tmp_path / "in/a.csv").write_text("header\n1,1,0,2.5\n1,1,0,2.5\nheader\n")
    (tmp_path / "in/empty.csv").write_text("header\n\n")
    run_until_crash(run, monkeypatch, after_commit=True)
    (tmp_path / "in/b.csv").write_text("header\n2,0\n")
    assert_rows_equal(run(), [("a.csv", 2, 1, 2, 5.0), ("b.csv", 1, 0, 0, 0.0)])
    results = OutputFolder(spark, tmp_path / "out")
    assert_rows_equal(
        results.read_all("rows").select("transactionid"), [(1,), (1,), (2,)]
    )
    assert_rows_equal(
        results.read_all("quarantine").select("file_name", "line_no"), [("a.csv", 4)]
    )
