"""DuckDB SQL equivalents of the ``preparation`` jobs."""

from paysieve.plans.common_sql import (
    PAYMENT_TEXT_COLUMNS,
    JOINED_UNION_WITH_SPLIT,
    JOINED_UNION,
    UNPIVOTED_UNION,
    TRANSACTIONS,
    cells,
    modes,
    nan_to_null_sql,
)

_COLUMN_ORDER = (
    f"SELECT column_name, row_number() OVER () AS place FROM (DESCRIBE {JOINED_UNION})"
)


def _preprocessing_ctes(fit_predicate: str) -> str:
    """Build the preprocessing CTEs, fitted on the rows matching ``fit_predicate``.

    ``filled`` holds the retained columns' values after imputation; ``indicators`` lists the one-hot encoded levels.
    """
    return f"""
WITH c AS ({UNPIVOTED_UNION}),
known AS (SELECT * FROM c WHERE {fit_predicate}),
kept AS (
    SELECT column_name, avg(number) AS mean FROM known
    GROUP BY column_name HAVING 4 * count(*) FILTER (is_missing) <= count(*)),
filled AS (
    SELECT origin, split, transactionid, isfraud, column_name, kind,
           coalesce(number, mean) AS number, coalesce(level, mode_value) AS level
    FROM c JOIN kept USING (column_name) LEFT JOIN ({modes("known")}) USING (column_name)),
indicators AS (
    SELECT column_name, level, column_name || '_' || level AS name
    FROM known SEMI JOIN kept USING (column_name) WHERE level IS NOT NULL GROUP BY column_name, level
    QUALIFY row_number() OVER (PARTITION BY column_name ORDER BY level) > 1)
"""


_FEATURE_SUMMARY = """
SELECT transactionid, split, isfraud, (count(number) + (SELECT count(*) FROM indicators))::INTEGER AS feature_count,
       sum(number) AS numeric_sum, coalesce(string_agg(name, '|' ORDER BY name), '') AS indicators
FROM filled LEFT JOIN indicators USING (column_name, level) GROUP BY transactionid, split, isfraud
"""

PREPARED_FEATURES = _preprocessing_ctes("true") + _FEATURE_SUMMARY

LEAK_FREE_FEATURES = _preprocessing_ctes("split = 'fit'") + _FEATURE_SUMMARY

FEATURE_VECTORS = f"""{_preprocessing_ctes("true")}
SELECT origin, transactionid, isfraud,
       list(coalesce(number, (f.level = i.level)::DOUBLE) ORDER BY kind, place, i.level) AS features
FROM filled f JOIN ({_COLUMN_ORDER}) USING (column_name) LEFT JOIN indicators i USING (column_name)
WHERE kind = 'numeric' OR i.level IS NOT NULL GROUP BY origin, transactionid, isfraud
"""

DENSE_COLUMNS = f"""
SELECT column_name, (row_number() OVER (ORDER BY place) - 1)::INTEGER AS ordinal, kind, missing_fraction
FROM (SELECT column_name, kind, count(*) FILTER (is_missing) / count(*) AS missing_fraction
      FROM ({UNPIVOTED_UNION}) GROUP BY ALL)
JOIN ({_COLUMN_ORDER}) USING (column_name) WHERE missing_fraction <= 0.25
"""

_MEAN_IMPUTED_COLUMNS = ", ".join(
    f"coalesce({nan_to_null_sql(f'{name}::DOUBLE')}, avg({nan_to_null_sql(f'{name}::DOUBLE')}) OVER ()) AS {name}"
    for name in ("transactionamt", "card2", "addr1", "dist1", "d4", "v22")
)
MEAN_IMPUTED_PAYMENTS = (
    f"SELECT origin, transactionid, {_MEAN_IMPUTED_COLUMNS} FROM ({TRANSACTIONS})"
)

_TEXT_COLUMNS_QUERY = f"SELECT origin, transactionid, {', '.join(PAYMENT_TEXT_COLUMNS)} FROM ({TRANSACTIONS})"
_MODE_IMPUTED_COLUMNS = ", ".join(
    f"coalesce({name}, (SELECT mode_value FROM m WHERE column_name = '{name}')) AS {name}"
    for name in PAYMENT_TEXT_COLUMNS
)
MODE_IMPUTED_PAYMENTS = f"""
WITH c AS ({cells(_TEXT_COLUMNS_QUERY, "origin, transactionid")}), m AS ({modes("c")})
SELECT origin, transactionid, {_MODE_IMPUTED_COLUMNS} FROM ({_TEXT_COLUMNS_QUERY})
"""

ACTIVE_INDICATORS = f"""
SELECT origin, transactionid, column_name, column_name || '_' || level AS indicator_name
FROM ({cells(_TEXT_COLUMNS_QUERY, "origin, transactionid")}) QUALIFY level > min(level) OVER (PARTITION BY column_name)
"""

TIME_ORDER = f"""
SELECT origin, transactionid, transactiondt, row_number() OVER (ORDER BY transactiondt, transactionid) AS ordinal
FROM ({TRANSACTIONS})
"""

TIME_SPLIT = """
SELECT transactionid, transactiondt, isfraud, row_number() OVER (ORDER BY transactiondt, transactionid) AS ordinal,
       CASE WHEN ordinal <= count(*) OVER () * 4 // 5 THEN 'fit' ELSE 'validation' END AS split
FROM train_transaction
"""

STRATIFIED_FOLDS = f"""
WITH fit AS (SELECT *, min(ordinal) OVER (PARTITION BY isfraud) AS first_seen FROM ({TIME_SPLIT}) WHERE split = 'fit'),
dealt AS (
    SELECT transactionid, isfraud, row_number() OVER (ORDER BY first_seen, ordinal) - 1 AS j,
           row_number() OVER (PARTITION BY isfraud ORDER BY ordinal) AS place
    FROM fit),
fives AS (SELECT isfraud, j % 5 AS fold, row_number() OVER (PARTITION BY isfraud ORDER BY j % 5) AS place FROM dealt),
threes AS (SELECT isfraud, j % 3 AS fold, row_number() OVER (PARTITION BY isfraud ORDER BY j % 3) AS place FROM dealt)
SELECT transactionid, isfraud, fives.fold::INTEGER AS fold_of_5, threes.fold::INTEGER AS fold_of_3
FROM dealt JOIN fives USING (isfraud, place) JOIN threes USING (isfraud, place)
"""

SPLIT_SUMMARY = f"""
WITH identities AS (
    SELECT 'train' AS origin, transactionid, true AS found FROM train_identity
    UNION ALL SELECT 'test', transactionid, true FROM test_identity)
SELECT split, count(*) AS row_count, sum((isfraud = 1)::INTEGER)::BIGINT AS fraud_count, count(found) AS identity_count,
       min(transactiondt) AS first_dt, max(transactiondt) AS last_dt
FROM ({JOINED_UNION_WITH_SPLIT}) LEFT JOIN identities USING (origin, transactionid) GROUP BY split
"""
