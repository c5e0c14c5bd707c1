"""Copies of the small test tables with ties, skewed keys and edge-case strings. All added values are synthetic."""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

EDGE_CASE_STRINGS = [
    "",
    " ",
    "NA",
    "null",
    " padded ",
    "Case",
    "case",
    "a,b",
    'say "hi"',
    '"',
    '""',
    "back\\slash\\",
    "two\nlines",
    "carriage\rreturn",
    "windows\r\nline",
    "tick`dot.",
    "#hash",
    "${spark.app.name}",
    "pipe|bar",
    "ｍ",
    "\U0001d5c6",
    "long" * 1500,
]

EDGE_CASE_CSV_LINES = [
    "",
    " ",
    ",,,,,,,,,,,,,,",
    ",,,,,,,,,,,,,,,",
    "1",
    ' 2 , +1 ,-3, 1.5E-3 , Q ,4,"a ""b"", c",5,"NA","",T, TRUE ,2031-01-01,-0,',
    '3,0,1,2.0,"open',
    '4,0,1,2.0,mid"dle',
    '5,0,1,2.0,"closed"tail',
    '6,0,1,2.0, "spaced"',
    "7,0,1.0,2.0",
    "8,3000000000",
    "9223372036854775808",
    "9,0,1,1d",
    "10,0,1,Infinity",
    "11,0,1,2,Q,1,a,1,b,c,T,T",
    "12,0,1,2,Q,1,a, NA",
    '13,1,1,2,"' + 'x"",' * 5000 + '"',
]

NAN = float("nan")

REPLACEMENTS = {
    "transactiondt": [
        5_000_000,
        5_000_000,
        5_000_000,
        13_000_000,
        13_000_000,
        13_000_000,
        -1,
        -3600,
        -90_000,
        0,
    ],
    "transactionamt": [NAN, None, 0.0, -5.0, 1.0, 49.0, 49.0, 49.0],
    "card1": [7, 7, 7, 7, 7, None],
    "productcd": EDGE_CASE_STRINGS,
    "card4": [*EDGE_CASE_STRINGS[:8], None],
    "p_emaildomain": EDGE_CASE_STRINGS,
    "devicetype": EDGE_CASE_STRINGS,
    "deviceinfo": EDGE_CASE_STRINGS,
    "id_01": [NAN, -0.0, 1e-310],
    "score": [
        0.0,
        -0.0,
        0.5,
        1.0,
        0.1,
        0.3,
        0.07,
        0.29,
        0.57,
        1e-300,
        NAN,
        None,
        1.0000001,
    ],
    "scorer": ["Gateway", "", "gateway "],
}


def write_edge_case_tables(source: str, target: Path) -> None:
    """Copy the tables with edge cases in about 40% of selected columns' values. Only exact duplicates share a key."""
    rng = np.random.default_rng(7)

    def load_with_edge_cases(
        name: str, key_cols: tuple[str, ...] = (), **replacements: list
    ) -> tuple[list[dict], pa.Schema]:
        table = pq.read_table(f"{source}/{name}.parquet")
        rows = table.to_pylist()
        for column, values in {**REPLACEMENTS, **replacements}.items():
            for row in rows:
                if column in row and rng.random() < 0.4:
                    row[column] = values[rng.integers(len(values))]
        if key_cols:
            rows = list(
                {
                    tuple(row[column] for column in key_cols): row for row in rows
                }.values()
            )
            rows += rows[::7] + rows[:1] * (len(rows) // 2)
        return rows, table.schema

    tables = {
        name: load_with_edge_cases(name)
        for name in (
            "train_transaction",
            "test_transaction",
            "train_identity",
            "test_identity",
        )
    }
    tables["risk_scores"] = load_with_edge_cases(
        "risk_scores", ("scorer", "transactionid")
    )
    non_fraud_ids = [
        row["transactionid"]
        for row in tables["train_transaction"][0]
        if row["isfraud"] == 0
    ]
    tables["risk_scores"][0].extend(
        {"transactionid": key, "scorer": "one class", "score": 0.9}
        for key in non_fraud_ids[:3]
    )
    received_times = [-1, 0, 3599, 3600, 3601, 7200, 7201]
    tables["transaction_feed"] = load_with_edge_cases(
        "transaction_feed",
        ("delivery_id",),
        transactionid=[1, 1, non_fraud_ids[0], None],
        receiveddt=received_times,
    )
    tables["identity_feed"] = load_with_edge_cases(
        "identity_feed",
        ("delivery_id",),
        transactionid=[1, 2],
        receiveddt=received_times,
    )

    lines, _ = tables["transaction_csv"] = load_with_edge_cases("transaction_csv")
    header = next(line["line_text"] for line in lines if line["line_no"] == 1)
    for name, texts in {
        "odd name+%20.csv": [header, *EDGE_CASE_CSV_LINES],
        "header only.csv": [header, ""],
    }.items():
        for number, text in enumerate(texts, start=1):
            lines.append(
                {
                    "line_id": -len(lines),
                    "file_name": name,
                    "line_no": number,
                    "line_text": text,
                }
            )

    for name, (rows, schema) in tables.items():
        folder = target / f"{name}.parquet"
        folder.mkdir()
        for number, row_indices in enumerate(
            np.array_split(rng.permutation(len(rows)), 3)
        ):
            pq.write_table(
                pa.Table.from_pylist([rows[index] for index in row_indices], schema),
                folder / f"part-{number}.parquet",
            )
