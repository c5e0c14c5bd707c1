"""Tests for CSV reading and writing. All malformed records are synthetic test data."""

import pandas as pd
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.types import StructType

from paysieve.functions.columns import replace_nan_with_null
from paysieve.plans import loading, preparation, preparation_sql
from paysieve.sources import csv_lines
from paysieve.sources.csv_files import read_csv, read_written_csv, write_csv
from paysieve.sources.csv_types import MISSING_TOKENS
from paysieve.sources.outputs import OutputFolder
from paysieve.sources.payments import (
    REQUIRED_COLUMNS,
    PaymentTables,
    read_source,
    read_sources,
)
from tests.awkward_tables import EDGE_CASE_STRINGS
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    get_physical_plan,
    table,
)


@pytest.fixture(scope="module")
def csv_sources(small_tables, tmp_path_factory):
    csv_dir = tmp_path_factory.mktemp("csv")
    column_mapping = {
        "transactionid": "TransactionID",
        "isfraud": "isFraud",
        "transactiondt": "TransactionDT",
    }
    for name in REQUIRED_COLUMNS:
        pd.read_parquet(f"{small_tables}/{name}.parquet").rename(
            columns=column_mapping
        ).to_csv(csv_dir / f"{name}.csv", index=False)
    return str(csv_dir)


def test_types_are_inferred_from_all_values(spark, tmp_path):
    lines = [
        "mixed,flag,truth,empty,date,whole,huge,clash",
        "1,T,true,,2031-01-01, 7 ,1,1",
        "NA,F,FALSE,null,2031-01-02,-8,9223372036854775808,true",
        "2.5,,,#N/A,,+9,,",
    ]
    (tmp_path / "a.csv").write_text("\r\n".join(lines))
    df = read_csv(spark, str(tmp_path / "a.csv"))
    assert [
        dtype for _, dtype in df.dtypes
    ] == "double string boolean double string bigint double string".split()
    expected = [(1.0, "T", True, 7), (None, "F", False, -8), (2.5, None, None, 9)]
    assert_rows_equal(df.select("mixed", "flag", "truth", "whole"), expected)


def test_missing_value_tokens_match_pandas(spark, tmp_path):
    tokens = [*MISSING_TOKENS, "na", " NA", "none"]
    (tmp_path / "a.csv").write_text(
        "id,text\n" + "".join(f"{i},{token}\n" for i, token in enumerate(tokens))
    )
    non_null_pdf = pd.read_csv(tmp_path / "a.csv").dropna()
    assert list(non_null_pdf.text) == ["na", " NA", "none"]
    assert_rows_equal(
        read_csv(spark, str(tmp_path)).dropna(), non_null_pdf.itertuples(index=False)
    )


def test_round_trip_preserves_edge_case_strings_and_extreme_numbers(spark, tmp_path):
    texts = [*EDGE_CASE_STRINGS, None, "\n", "\r", "\ttab", "﻿mark", "nul\0", 'end"']
    rows = [
        (text, 2**63 - 1 - i, 0.1 + 0.2 * 10.0 ** (i * 9))
        for i, text in enumerate(texts)
    ]
    df = table(spark, rows, "text string, whole long, real double")
    path = str(tmp_path / "report")
    write_csv(df, path)
    assert (
        sorted(
            read_written_csv(spark, path, df.schema).collect(),
            key=lambda row: -row.whole,
        )
        == rows
    )
    expected_source_rows = [
        (None if text in MISSING_TOKENS else text, *numbers) for text, *numbers in rows
    ]
    assert (
        sorted(read_csv(spark, path, df.schema).collect(), key=lambda row: -row.whole)
        == expected_source_rows
    )


@pytest.mark.parametrize("field", ['"a,""b"', '5" screen'])
def test_large_file_is_partitioned_despite_quotes_and_multiline_sibling_file(
    spark, tmp_path, field
):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "500")
    (tmp_path / "a.csv").write_text(
        "id,text\n" + "".join(f"{i},{field}\n" for i in range(300))
    )
    (tmp_path / "b [1]%.csv").write_text('id,text\n-1,"two\nlines, ""quoted"""\n')
    df = read_csv(session, str(tmp_path))
    assert max(df.rdd.glom().map(len).collect()) < 60
    assert_rows_equal(
        df, pd.concat(map(pd.read_csv, tmp_path.iterdir())).itertuples(index=False)
    )


@pytest.mark.parametrize("line", ["3,visa,1,234.5", "3,visa,,234.5", '3,"vi\nsa",1,'])
def test_extra_fields_raise_even_when_columns_are_pruned(spark, tmp_path, line):
    (tmp_path / "a.csv").write_text(f"id,card,amount\n1,visa,2.5\n{line}\n")
    with pytest.raises(
        PySparkException, match="a.csv has a record of more than 3 fields"
    ):
        read_csv(spark, str(tmp_path), StructType.fromDDL("id long")).collect()


def test_pads_short_records_and_rejects_unclosed_quotes(spark, tmp_path):
    (tmp_path / "a.csv").write_text('id,card,amount\n1,"a,b,c"\n2,visa,2.5\n')
    assert_rows_equal(
        read_csv(spark, str(tmp_path)), [(1, "a,b,c", None), (2, "visa", 2.5)]
    )
    (tmp_path / "b.csv").write_text('id,card,amount\n3,visa,"1\n4,visa,2\n')
    with pytest.raises(ValueError, match="b.csv has broken quoting"):
        read_csv(spark, str(tmp_path))


def write_mixed_type_sources(source_dir, test_codes: list[str]) -> str:
    """Write payment CSVs with a code column that looks numeric in some rows and a capitalised boolean flag."""
    source_dir.mkdir()
    codes = ["01", "02", "A1"] * 20
    train = [
        f"{n},{int(code == '02' or n % 10 == 0)},{n},{code},{n % 5 == 0}"
        for n, code in enumerate(codes)
    ]
    test = [f"{100 + n},70,{code},True" for n, code in enumerate(test_codes)]
    (source_dir / "train_transaction.csv").write_text(
        "\n".join(["TransactionID,isFraud,TransactionDT,Code,flag", *train])
    )
    (source_dir / "test_transaction.csv").write_text(
        "\n".join(["TransactionID,TransactionDT,Code,flag", *test])
    )
    for origin in ("train", "test"):
        (source_dir / f"{origin}_identity.csv").write_text(
            "TransactionID,device\n1,phone\n"
        )
    return str(source_dir)


@pytest.mark.parametrize("leak_free", [False, True])
def test_string_column_keeps_its_type_when_test_values_look_numeric(
    spark, tmp_path, leak_free
):
    tables = PaymentTables.read(
        spark, write_mixed_type_sources(tmp_path / "in", ["02"]), leak_free=leak_free
    )
    assert_rows_equal(tables.transactions["test"], [(100, 70, "02", True)])


def test_value_not_matching_declared_type_raises(spark, tmp_path):
    (tmp_path / "a.csv").write_text("addr\n12\nabroad\n")
    with pytest.raises(PySparkException, match="addr is not a valid bigint: abroad"):
        read_csv(spark, str(tmp_path), StructType.fromDDL("addr long")).collect()


def test_csv_scan_quarantines_malformed_records(spark, tmp_path):
    input_dir = tmp_path / "in box+"
    input_dir.mkdir()
    (input_dir / "a b%.csv").write_text(
        'header\n1,0\n\n1,0\n2,"open\n3,maybe\n4' + "," * 15 + "\n"
    )
    (input_dir / "c.csv").write_text('header\r\n5,NA,,1e2," Q,""x"""\r\n')
    valid_df = loading.csv_scan(spark, str(input_dir), str(tmp_path / "out"))
    actual_df = valid_df.select(
        "transactionid", "isfraud", "transactionamt", "productcd"
    )
    assert_rows_equal(
        actual_df, [(1, 0, None, None), (1, 0, None, None), (5, None, 100.0, ' Q,"x"')]
    )
    assert_rows_equal(
        OutputFolder(spark, tmp_path / "out")
        .current()
        .read("quarantine")
        .drop("line_text"),
        [
            ("a b%.csv", 5, "broken quoting"),
            ("a b%.csv", 6, "isfraud is not a valid int"),
            ("a b%.csv", 7, "too many fields"),
        ],
    )


def test_line_numbers_are_preserved_across_partitions(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "500")
    for name in "ab":
        (tmp_path / name).write_text(
            "".join(f"{name}{line_no}\n" for line_no in range(1, 401))
        )
    lines_df = csv_lines.read_lines(session, str(tmp_path))
    assert_rows_equal(
        lines_df,
        [
            (name, line_no, f"{name}{line_no}")
            for name in "ab"
            for line_no in range(1, 401)
        ],
    )


def test_rejects_files_with_mismatched_headers(spark):
    lines_df = table(
        spark,
        [("a", 1, "x,y"), ("b", 1, "y,x")],
        "file_name string, line_no int, line_text string",
    )
    with pytest.raises(ValueError, match="share one well-formed header"):
        csv_lines.infer_line_types(lines_df)


def test_csv_and_parquet_sources_produce_same_features(
    spark, csv_sources, small_tables
):
    assert_matches_sql(
        preparation.prepare_features(spark, csv_sources),
        preparation_sql.PREPARED_FEATURES,
        small_tables,
    )


def test_loaded_sources_match_originals(spark, small_tables, tmp_path):
    source_dfs = {
        name: replace_nan_with_null(df)
        for name, df in read_sources(spark, small_tables).items()
    }
    for name, df in source_dfs.items():
        write_csv(df, f"{tmp_path}/{name}.csv")
    schemas = {name: df.schema for name, df in source_dfs.items()}
    report_df = loading.load_source_files(
        spark, str(tmp_path), f"{tmp_path}/out", schemas
    )
    assert report_df.count() == sum(map(len, schemas.values()))
    for name, loaded_df in read_sources(
        spark, OutputFolder(spark, tmp_path / "out").current().path
    ).items():
        assert loaded_df.dtypes == source_dfs[name].dtypes
        assert sorted(loaded_df.collect()) == sorted(source_dfs[name].collect())


def test_errors_report_missing_sources_and_columns(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="train_transaction.csv"):
        loading.load_source_files(spark, str(tmp_path))
    (tmp_path / "train_transaction.csv").write_text("TransactionID,amount\n1,2\n")
    with pytest.raises(
        ValueError, match="train_transaction lacks .* transactiondt, isfraud"
    ):
        read_source(spark, str(tmp_path), "train_transaction")


def test_same_type_columns_share_one_cast_and_errors_report_invalid_column(
    spark, tmp_path
):
    schema = StructType.fromDDL(
        "field double, `double` int, place double, note string, last double"
    )
    (tmp_path / "good.csv").write_text(
        "field,double,place,note,last\n1.5,2,NA, x ,-0.25\nnan,,3,null\n"
    )
    loaded_df = read_csv(spark, str(tmp_path / "good.csv"), schema)
    assert get_physical_plan(loaded_df).count("try_cast(") == 2
    assert loaded_df.schema == schema
    assert_rows_equal(
        loaded_df, [(1.5, 2, None, " x ", -0.25), (None, None, 3.0, None, None)]
    )
    (tmp_path / "bad.csv").write_text("field,double,place,note,last\n1,2,3,x,oops\n")
    with pytest.raises(PySparkException, match="last is not a valid double: oops"):
        read_csv(spark, str(tmp_path / "bad.csv"), schema).collect()
