"""DuckDB SQL equivalents of the ``profiling`` jobs."""

from paysieve.plans.common_sql import (
    UNPIVOTED_UNION,
    UNPIVOTED_TRAIN,
    TRANSACTIONS,
    cells,
    modes,
)

NULL_PROFILE = f"""
SELECT column_name, count(*) AS row_count, count(*) FILTER (is_missing) AS missing_count,
       missing_count / row_count AS missing_fraction
FROM ({UNPIVOTED_UNION}) GROUP BY column_name
"""

COLUMN_MEANS = f"""
SELECT column_name, count(number) AS present_count, avg(number) AS mean_value
FROM ({UNPIVOTED_UNION}) WHERE kind = 'numeric' GROUP BY column_name
"""

COLUMN_MODES = f"""
WITH c AS (SELECT * FROM ({UNPIVOTED_UNION}) WHERE kind = 'text')
SELECT column_name, present_count, mode_value, coalesce(mode_count, 0) AS mode_count
FROM (SELECT column_name, count(level) AS present_count FROM c GROUP BY column_name)
LEFT JOIN ({modes("c")}) USING (column_name)
"""

CATEGORY_LEVELS = f"""
WITH c AS (SELECT * FROM ({UNPIVOTED_UNION}) WHERE kind = 'text'),
levels AS (
    SELECT column_name, level, (row_number() OVER (PARTITION BY column_name ORDER BY level) - 1)::INTEGER AS ordinal,
           count(*) AS row_count
    FROM c
    WHERE level IS NOT NULL
      AND column_name IN (SELECT column_name FROM c GROUP BY ALL HAVING 4 * count(*) FILTER (is_missing) <= count(*))
    GROUP BY column_name, level)
SELECT *, CASE WHEN ordinal > 0 THEN column_name || '_' || level END AS indicator_name FROM levels
"""

UNSEEN_LEVELS = f"""
SELECT column_name, level, count(*) FILTER (split = 'validation') AS validation_count,
       count(*) FILTER (split = 'test') AS test_count
FROM ({UNPIVOTED_UNION}) WHERE level IS NOT NULL GROUP BY ALL HAVING count(*) FILTER (split = 'fit') = 0
"""

COLUMN_PROFILE_BY_LABEL = f"""
SELECT column_name, isfraud, count(*) AS row_count, count(*) FILTER (is_missing) AS missing_count,
       avg(number) AS mean_value, min(number) AS min_value, max(number) AS max_value
FROM ({UNPIVOTED_TRAIN}) WHERE kind = 'numeric' GROUP BY ALL
"""

TRAIN_TEST_DRIFT = f"""
WITH sides AS (
    SELECT column_name, origin, count(*) FILTER (is_missing) / count(*) AS missing, avg(number) AS mean,
           CASE WHEN count(DISTINCT number) > 1 THEN stddev_samp(number) END AS spread
    FROM ({cells(TRANSACTIONS, "origin, transactionid, isfraud")}) WHERE kind = 'numeric' GROUP BY ALL)
SELECT column_name, a.missing AS train_missing, b.missing AS test_missing, a.mean AS train_mean, b.mean AS test_mean,
       (b.mean - a.mean) / a.spread AS mean_shift, (a.missing > 0.25) <> (b.missing > 0.25) AS crosses_limit
FROM sides a JOIN sides b USING (column_name) WHERE a.origin = 'train' AND b.origin = 'test'
"""

EXACT_DISTINCT_COUNTS = f"""
SELECT column_name, kind, count(level) + count(number) AS present_count,
       count(DISTINCT level) + count(DISTINCT number) AS distinct_count
FROM ({UNPIVOTED_UNION}) GROUP BY ALL
"""
