"""Test output publishing, upserts, source validation and the shared checkpoint directory."""

from types import SimpleNamespace

import pytest

from paysieve import workspace
from paysieve.operators import validation
from paysieve.plans import loading
from paysieve.sources.outputs import OutputFolder
from paysieve.sources.upsert_table import UpsertTable
from tests.awkward_tables import NAN
from tests.support import assert_rows_equal, table

MESSAGE_SCHEMA = "transactionid long, amount double, receiveddt long, delivery_id long"


def test_rerun_replaces_current_version_but_interrupted_run_does_not(spark, tmp_path):
    folder = OutputFolder(spark, tmp_path)
    with pytest.raises(FileNotFoundError):
        folder.current()
    with folder.publish() as first:
        first.write_json("result.json", 1)
    with pytest.raises(KeyboardInterrupt), folder.publish() as interrupted:
        interrupted.write_json("result.json", 2)
        raise KeyboardInterrupt
    assert folder.current().read_json("result.json") == 1

    with folder.publish() as rerun:
        rerun.write_json("result.json", 3)
    assert folder.current().read_json("result.json") == 3
    assert [path.removeprefix("file:") for path in folder.superseded()] == [
        first.path,
        interrupted.path,
    ]


def test_cleanup_only_deletes_files_from_current_run(spark, tmp_path):
    (tmp_path / "valuable.txt").write_text("keep")
    with OutputFolder(spark, tmp_path).publish():
        pass
    folder = OutputFolder(spark, tmp_path)
    with pytest.raises(RuntimeError), folder.publish() as failed:
        failed.write_json("half.json", 0)
        raise RuntimeError
    for _ in range(3):
        with folder.publish():
            pass
    folder.discard_own_history(keep=1)
    assert sorted(path.name[:9] for path in tmp_path.iterdir()) == [
        "v00000000",
        "v00000003",
        "valuable.",
    ]


def test_submission_has_expected_header(spark, small_tables, tmp_path, capsys):
    submission_df = loading.submission_table(spark, small_tables, str(tmp_path))
    headers = {
        part.read_text().splitlines()[0]
        for part in tmp_path.glob("*/submission.csv/*.csv")
    }
    assert headers == {"TransactionID,isFraud"}
    assert str(min(submission_df.collect()).transactionid) in capsys.readouterr().out


@pytest.mark.parametrize("max_change_sets", [0, 1, 16])
def test_upsert_keeps_latest_message_regardless_of_compaction_frequency(
    spark, tmp_path, max_change_sets
):
    target = UpsertTable(OutputFolder(spark, tmp_path), max_change_sets)
    target.create(
        table(spark, [(1, 1.0), (2, 2.0)], "transactionid long, amount double")
    )
    first_df = table(
        spark,
        [(2, NAN, 10, 5), (3, 3.0, 10, 1), (3, 3.5, 10, 2), (None, 9.0, 10, 3)],
        MESSAGE_SCHEMA,
    )
    for batch_df in (
        first_df,
        table(spark, [(2, 7.0, 9, 99), (4, 4.0, -1, 7)], MESSAGE_SCHEMA),
        first_df,
    ):
        target.merge(batch_df)
    assert_rows_equal(
        target.read().select("transactionid", "amount"),
        [(1, 1.0), (2, None), (3, 3.5), (4, 4.0)],
    )
    assert_rows_equal(target.quarantine(), [(None, 9.0, 10, 3)])


def test_merge_transaction_feed_is_idempotent(spark, small_tables, tmp_path):
    first_result = loading.merge_transaction_feed(
        spark, small_tables, str(tmp_path)
    ).collect()
    assert_rows_equal(
        loading.merge_transaction_feed(spark, small_tables, str(tmp_path)), first_result
    )


def test_source_validation_detects_every_violation_type(spark):
    payment_schema = "transactionid long, transactionamt double"
    tables = {
        "train_transaction": table(
            spark,
            [(1, 5.0, 0), (1, NAN, 2), (2, 0.0, None)],
            f"{payment_schema}, isfraud int",
        ),
        "test_transaction": table(spark, [(2, 1.0), (3, None)], payment_schema),
        "train_identity": table(
            spark, [(2, "a"), (9, "a"), (9, "b")], "transactionid long, id_01 string"
        ),
        "test_identity": table(spark, [], "transactionid long"),
    }
    findings_df = validation.source_findings(tables)
    summary_df = validation.summarise_findings(tables, findings_df)
    assert summary_df.count() == 17
    assert_rows_equal(
        summary_df.where("finding_count > 0"),
        [
            *[
                ("train_transaction", check, 3, 2)
                for check in ("repeated_key", "no_identity", "bad_amount", "bad_label")
            ],
            ("train_transaction", "key_on_both_sides", 3, 1),
            ("test_transaction", "key_on_both_sides", 2, 1),
            ("test_transaction", "no_identity", 2, 2),
            ("test_transaction", "bad_amount", 2, 1),
            ("train_identity", "repeated_key", 3, 2),
            ("train_identity", "orphan", 3, 2),
            ("train_identity", "one_sided_column", 2, 1),
        ],
    )
    violations_df = findings_df.where("table_name = 'train_identity'").select(
        "check_name", "transactionid", "column_name"
    )
    assert_rows_equal(
        violations_df,
        [
            ("repeated_key", 9, None),
            ("orphan", 9, None),
            ("one_sided_column", None, "id_01"),
        ],
    )


def test_default_output_path_is_under_configured_checkpoint_dir(spark):
    assert workspace.new_shared_path(spark, "x").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_default_output_folder_is_reused_only_for_unfinished_runs(spark):
    folder = OutputFolder.given_or_unfinished(spark, None, "example")
    assert OutputFolder.given_or_unfinished(spark, None, "example").path == folder.path
    with folder.publish():
        pass
    assert OutputFolder.given_or_unfinished(spark, None, "example").path != folder.path


def test_cluster_requires_configured_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_local_mode_falls_back_to_single_temp_dir(tmp_path, monkeypatch):
    monkeypatch.setattr(workspace.tempfile, "tempdir", str(tmp_path))
    paths = [None]
    context = SimpleNamespace(
        master="local[2]",
        getCheckpointDir=lambda: paths[-1],
        setCheckpointDir=paths.append,
    )
    session = SimpleNamespace(sparkContext=context, conf={})
    assert {workspace.get_checkpoint_dir(session) for _ in range(2)} == {
        str(folder) for folder in tmp_path.iterdir()
    }
    assert len(paths) == 2
