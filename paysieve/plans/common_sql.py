"""DuckDB SQL fragments shared by the ``*_sql`` modules."""

TRAIN_JOINED = (
    "SELECT * FROM train_transaction LEFT JOIN train_identity USING (transactionid)"
)

JOINED_UNION = """
SELECT 'train' AS origin, * FROM train_transaction LEFT JOIN train_identity USING (transactionid)
UNION ALL BY NAME
SELECT 'test' AS origin, * FROM test_transaction LEFT JOIN test_identity USING (transactionid)
"""

TRANSACTIONS = """
SELECT 'train' AS origin, * FROM train_transaction
UNION ALL BY NAME
SELECT 'test' AS origin, * FROM test_transaction
"""

JOINED_UNION_WITH_SPLIT = f"""
SELECT *, CASE WHEN origin = 'test' THEN 'test'
               WHEN row_number() OVER (PARTITION BY origin ORDER BY transactiondt, transactionid)
                    <= count(*) OVER (PARTITION BY origin) * 4 // 5 THEN 'fit'
               ELSE 'validation' END AS split
FROM ({JOINED_UNION})
"""

LABELLED_SCORES = """
SELECT transactionid, scorer, score, r.card1, isfraud, transactiondt, floor(transactiondt / 604800)::BIGINT AS week
FROM (SELECT DISTINCT * FROM risk_scores) r JOIN train_transaction USING (transactionid)
WHERE score BETWEEN 0 AND 1 AND isfraud IS NOT NULL
"""

HOUR_OF_DAY = "((floor(transactiondt / 3600)::BIGINT % 24 + 24) % 24)::INTEGER"

LOG_AMOUNT = "CASE WHEN transactionamt > 0 AND NOT isnan(transactionamt) THEN ln(transactionamt) END"

PAYMENT_TEXT_COLUMNS = (
    "productcd",
    "card4",
    "card6",
    "p_emaildomain",
    "r_emaildomain",
    *(f"m{n}" for n in range(1, 10)),
)


def nan_to_null_sql(column: str) -> str:
    """Return SQL that replaces NaN with null in a double column."""
    return f"CASE WHEN NOT isnan({column}) THEN {column} END"


def select_nan_as_null(query: str) -> str:
    """Return SQL that selects all columns of ``query``, replacing NaN with null."""
    is_nan = "typeof(COLUMNS(*)) = 'DOUBLE' AND isnan(TRY_CAST(COLUMNS(*) AS DOUBLE))"
    return f"SELECT CASE WHEN NOT ({is_nan}) THEN COLUMNS(*) END FROM ({query})"


def cells(query: str, id_cols: str) -> str:
    """Return SQL that unpivots all but ``id_cols`` into ``column_name``, ``kind`` and a nullable ``level`` or ``number``."""
    value_cols = f"COLUMNS(* EXCLUDE ({id_cols}))"
    return f"""
SELECT {id_cols}, column_name,
       CASE WHEN cell.type = 'VARCHAR' THEN 'text' ELSE 'numeric' END AS kind,
       CASE WHEN cell.type = 'VARCHAR' THEN cell.text END AS level,
       CASE WHEN cell.type <> 'VARCHAR' THEN {nan_to_null_sql("TRY_CAST(cell.text AS DOUBLE)")} END AS number,
       level IS NULL AND number IS NULL AS is_missing
FROM (UNPIVOT (SELECT {id_cols}, {{'type': typeof({value_cols}), 'text': {value_cols}::VARCHAR}} FROM ({query}))
      ON {value_cols} INTO NAME column_name VALUE cell)
"""


def modes(unpivoted_table: str) -> str:
    """Return SQL for the mode of each text column in a table unpivoted by ``cells``."""
    return f"""
SELECT column_name, level AS mode_value, count(*) AS mode_count FROM {unpivoted_table} WHERE level IS NOT NULL
GROUP BY column_name, level
QUALIFY row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, level) = 1
"""


UNPIVOTED_UNION = cells(
    JOINED_UNION_WITH_SPLIT, "origin, split, transactionid, isfraud"
)
UNPIVOTED_TRAIN = cells(TRAIN_JOINED, "transactionid, isfraud")
