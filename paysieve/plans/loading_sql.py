"""DuckDB SQL equivalents of the ``loading`` jobs."""

from paysieve.plans.common_sql import select_nan_as_null
from paysieve.plans.loading import EXPORT_SCHEMA
from paysieve.sources.csv_types import MISSING_TOKENS

_FIELD_PATTERN = '"(?:[^"]|"")*"|[^",]*'
_TYPE_PATTERNS = {
    "int": "[+-]?[0-9]+",
    "bigint": "[+-]?[0-9]+",
    "double": r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?",
    "boolean": "(?i)true|false",
}


def _try_cast_sql(expr: str, sql_type: str) -> str:
    if sql_type == "string":
        return expr
    matches_pattern = f"regexp_full_match(trim({expr}), '{_TYPE_PATTERNS[sql_type]}')"
    return f"CASE WHEN {matches_pattern} THEN TRY_CAST(trim({expr}) AS {sql_type}) END"


_SPLIT_LINES = f"""
SELECT file_name, line_no, regexp_full_match(line_text || ',', '(?:(?:{_FIELD_PATTERN}),)+') AS is_well_quoted,
       list_transform(regexp_extract_all(line_text || ',', '({_FIELD_PATTERN}),', 1),
                      lambda field: if(field LIKE '"%', replace(field[2:-2], '""', '"'), field)) AS texts,
       list_transform(texts, lambda text: CASE WHEN text NOT IN {MISSING_TOKENS} THEN text END) AS fields
FROM transaction_csv WHERE line_text <> ''
"""

_FIELD_EXPRESSIONS = {
    field.name: (
        f"fields[{position}]",
        _try_cast_sql(f"fields[{position}]", field.dataType.simpleString()),
    )
    for position, field in enumerate(EXPORT_SCHEMA, start=1)
}

PARSED_EXPORT_LINES = f"""
SELECT file_name, {", ".join(f"{parsed} AS {name}" for name, (_, parsed) in _FIELD_EXPRESSIONS.items())},
       is_well_quoted AND len(fields) <= {len(_FIELD_EXPRESSIONS)}
       AND {" AND ".join(f"({raw} IS NULL OR {parsed} IS NOT NULL)" for raw, parsed in _FIELD_EXPRESSIONS.values())} AS is_loaded
FROM ({_SPLIT_LINES}) WHERE line_no > 1
"""

TYPED_EXPORT_ROWS = f"SELECT * EXCLUDE (file_name, is_loaded) FROM ({PARSED_EXPORT_LINES}) WHERE is_loaded"

INFERRED_EXPORT_TYPES = f"""
WITH lines AS ({_SPLIT_LINES}),
header AS (SELECT any_value(texts) AS names FROM lines WHERE line_no = 1),
titles AS (SELECT unnest(names) AS column_name, generate_subscripts(names, 1)::INTEGER AS ordinal FROM header),
records AS (
    SELECT fields FROM lines
    WHERE line_no > 1 AND is_well_quoted AND len(fields) <= (SELECT len(names) FROM header))
SELECT ordinal, column_name,
       CASE count(text) WHEN 0 THEN 'double'
                        WHEN count({_try_cast_sql("text", "bigint")}) THEN 'bigint'
                        WHEN count({_try_cast_sql("text", "double")}) THEN 'double'
                        WHEN count({_try_cast_sql("text", "boolean")}) THEN 'boolean'
                        ELSE 'string' END AS data_type,
       count(*) AS row_count, count(*) - count(text) AS missing_count
FROM (SELECT ordinal, fields[ordinal] AS text
      FROM (SELECT fields, unnest((SELECT list(ordinal) FROM titles)) AS ordinal FROM records))
JOIN titles USING (ordinal) GROUP BY ordinal, column_name
"""


def _row_check_sql(table: str, check_name: str, violation_predicate: str) -> str:
    return f"""
SELECT '{table}' AS table_name, '{check_name}' AS check_name, count(*) AS checked_count,
       count(*) FILTER (offends) AS finding_count
FROM (SELECT {violation_predicate} AS offends FROM {table})
"""


def _column_check_sql(table: str, other_table: str) -> str:
    return f"""
SELECT '{table}', 'one_sided_column', count(*), count(*) FILTER (other.column_name IS NULL)
FROM (DESCRIBE {table}) own LEFT JOIN (DESCRIBE {other_table}) other ON own.column_name = other.column_name
WHERE own.column_name <> 'isfraud'
"""


def _origin_checks_sql(origin: str, other_origin: str) -> list[str]:
    payments = f"{origin}_transaction"
    identities = f"{origin}_identity"
    key_exists_template = "transactionid IN (SELECT transactionid FROM {})"
    return [
        *[
            _row_check_sql(
                table, "repeated_key", "count(*) OVER (PARTITION BY transactionid) > 1"
            )
            for table in (payments, identities)
        ],
        _row_check_sql(
            payments, "no_identity", "NOT " + key_exists_template.format(identities)
        ),
        _row_check_sql(
            payments,
            "bad_amount",
            "transactionamt IS NULL OR isnan(transactionamt) OR transactionamt <= 0",
        ),
        _row_check_sql(
            payments,
            "key_on_both_sides",
            key_exists_template.format(f"{other_origin}_transaction"),
        ),
        _row_check_sql(
            identities, "orphan", "NOT " + key_exists_template.format(payments)
        ),
        _column_check_sql(payments, f"{other_origin}_transaction"),
        _column_check_sql(identities, f"{other_origin}_identity"),
    ]


SOURCE_CHECKS = "UNION ALL".join(
    [
        _row_check_sql(
            "train_transaction", "bad_label", "isfraud IS NULL OR isfraud NOT IN (0, 1)"
        ),
        *_origin_checks_sql("train", "test"),
        *_origin_checks_sql("test", "train"),
    ]
)

LATEST_MESSAGES = select_nan_as_null("""
SELECT transactionid, * EXCLUDE (transactionid) FROM transaction_feed WHERE transactionid IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY transactionid ORDER BY receiveddt DESC, delivery_id DESC) = 1
""")

_SHARED = "transactionid, isfraud, transactiondt, transactionamt, productcd, card1, card4, p_emaildomain"
MERGED_PAYMENTS = select_nan_as_null(f"""
WITH latest AS ({LATEST_MESSAGES})
SELECT {_SHARED}, 'kept' AS outcome FROM train_transaction ANTI JOIN latest USING (transactionid)
UNION ALL SELECT {_SHARED}, 'updated' FROM latest SEMI JOIN train_transaction USING (transactionid)
UNION ALL SELECT {_SHARED}, 'inserted' FROM latest ANTI JOIN train_transaction USING (transactionid)
""")

SUBMISSION = """
SELECT transactionid, score AS isfraud
FROM test_transaction
LEFT JOIN (SELECT DISTINCT transactionid, score FROM risk_scores WHERE scorer = 'gateway' AND score BETWEEN 0 AND 1)
USING (transactionid)
"""

SUBMISSION_PREVIEW = f"SELECT transactionid, isfraud AS probability FROM ({SUBMISSION}) ORDER BY transactionid LIMIT 5"

DEVICE_REPORT = """
SELECT unnest(['parquet', 'csv']) AS file_format, *
FROM (SELECT deviceinfo, count(*) AS row_count, count(*) FILTER (isfraud = 1) AS fraud_count,
             fraud_count / row_count AS fraud_rate
      FROM train_transaction JOIN train_identity USING (transactionid)
      WHERE deviceinfo IS NOT NULL GROUP BY deviceinfo)
"""
