"""Synthetic text generation and an edge-case corpus for tests."""

import random

import pyarrow as pa
import pyarrow.parquet as pq

DOCUMENT_SCHEMA = "doc_id long, text string"


def generate_text(seed: int, num_words: int, alphabet: str = "abcdefghijklmnop") -> str:
    """Generate random space-separated words, deterministic for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(num_words)
    )


LEAKED_TEXT = generate_text(900, 30)
EDGE_CASE_DOCUMENTS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c "),
    (4, "12 345 ... 6"),
    (5, "One two"),
    (6, "one\nTWO"),
    (7, "É é \u00a0 x\u2003y 😀 \x00 <a> #1\nline\nline\n\n\nline\r\n"),
    (8, generate_text(1, 60)),
    (8, generate_text(1, 60)),
    (8, generate_text(2, 60)),
    (None, generate_text(1, 60)),
    (None, None),
    (-9, generate_text(2, 60) + " end"),
    (2**62, f"{generate_text(3, 40)} {LEAKED_TEXT}"),
    (10, generate_text(4, 150_000)),
    (11, "ab " * 100_000),
    (12, "x" * 300_000),
    (13, "x" * 300_000 + " " * 1_100_000 + "y"),
]
# Column names that collide with those the operators use internally.
CONFLICTING_COLUMNS = (
    "block",
    "score",
    "words",
    "key",
    "row",
    "digest",
    "count",
    "kept",
    "spans",
    "place",
    "n_tokens",
    "a.b`c",
)


def write_corpus(output_dir, rows: list[tuple]) -> str:
    """Write the four corpus tables from (doc_id, text) rows, including nulls and conflicting extra columns."""
    ids = pa.array([row[0] for row in rows], pa.int64())
    texts = pa.array([row[1] for row in rows], pa.string())

    def cycle_values(values: list, data_type: pa.DataType) -> pa.Array:
        return pa.array([values[i % len(values)] for i in range(len(rows))], data_type)

    urls = [
        None,
        "",
        "bare",
        "http://",
        "HTTP://Éx.ORG",
        "a://x.org/es/?q=b://c",
        "h://" + "a" * 5000 + ".com/de/",
    ]
    tables = {
        "documents": {
            "doc_id": ids,
            "text": texts,
            "lang": cycle_values(["en", None, "en"], pa.string()),
            "source": cycle_values([None, "web"], pa.string()),
            "n_chars": cycle_values([None, 3], pa.int64()),
        },
        "labels": {
            "doc_id": ids,
            "quality": cycle_values([1, 0, None, 1, 7], pa.int32()),
        },
        "benchmark": {
            "item_id": ids,
            "text": cycle_values([None, "", "two words", LEAKED_TEXT], pa.string()),
        },
        "pages": {
            "page_id": ids,
            "url": cycle_values(urls, pa.string()),
            "html": texts,
        },
    }
    for name, columns in tables.items():
        extra_columns = {
            column: cycle_values(["clash", None], pa.string())
            for column in CONFLICTING_COLUMNS
        }
        pq.write_table(
            pa.table(columns | extra_columns), output_dir / f"{name}.parquet"
        )
    return str(output_dir)
