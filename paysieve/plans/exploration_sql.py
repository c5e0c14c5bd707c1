"""DuckDB reference queries for the ``exploration`` jobs."""

from paysieve.plans.common_sql import (
    HOUR_OF_DAY,
    LOG_AMOUNT,
    UNPIVOTED_TRAIN,
    nan_to_null_sql,
)

_POPULATIONS = f"""
SELECT * FROM (
    SELECT 'all' AS population, {LOG_AMOUNT} AS x FROM train_transaction
    UNION ALL SELECT 'fraud', {LOG_AMOUNT} FROM train_transaction WHERE isfraud = 1)
WHERE x IS NOT NULL
"""

_FRAUD_RATE = """
count(*) AS row_count, count(*) FILTER (isfraud = 1) AS fraud_count, avg((isfraud = 1)::INTEGER) AS fraud_rate
"""


def _histogram_sql(values_query: str, num_bins_expr: str) -> str:
    return f"""
WITH v AS ({values_query}),
extents AS (
    SELECT population, count(*) AS n, min(x) AS least_x, max(x) AS most_x,
           2 * (quantile_cont(x, 0.75) - quantile_cont(x, 0.25)) * pow(count(*), -1 / 3) AS h
    FROM v GROUP BY population),
layouts AS (
    SELECT population, n, ({num_bins_expr})::INTEGER AS bins, CASE WHEN least_x = most_x THEN 0.5 ELSE 0 END AS pad,
           least_x - pad AS lo, most_x + pad AS hi
    FROM extents),
filled AS (
    SELECT population, least(floor((x - lo) * bins / (hi - lo)), bins - 1)::INTEGER AS bin, count(*) AS hits
    FROM v JOIN layouts USING (population) GROUP BY ALL)
SELECT population, bin, lo + bin * (hi - lo) / bins AS bin_start, lo + (bin + 1) * (hi - lo) / bins AS bin_end,
       coalesce(hits, 0) AS row_count, row_count / (n * (hi - lo) / bins) AS density
FROM (SELECT *, unnest(range(bins))::INTEGER AS bin FROM layouts) LEFT JOIN filled USING (population, bin)
"""


def _kernel_density_sql(values_query: str, group_cols: str) -> str:
    return f"""
WITH v AS ({values_query}),
extents AS (
    SELECT {group_cols}, min(x) AS lo, max(x) AS hi, stddev_samp(x) * pow(count(*), -1 / 5) AS b
    FROM v GROUP BY ALL HAVING lo < hi),
grid AS (
    SELECT {group_cols}, b, grid_point, lo - 3 * b + grid_point * (hi - lo + 6 * b) / 199 AS log_amount
    FROM (SELECT *, unnest(range(200))::INTEGER AS grid_point FROM extents))
SELECT {group_cols}, grid_point, log_amount, b AS bandwidth,
       avg(exp(-pow((log_amount - x) / b, 2) / 2) / (b * sqrt(2 * pi()))) AS density
FROM grid JOIN v USING ({group_cols}) GROUP BY ALL
"""


CLASS_BALANCE = """
SELECT isfraud, CASE isfraud WHEN 0 THEN 'Not Fraud' WHEN 1 THEN 'Fraud' END AS class_name, count(*) AS row_count
FROM train_transaction GROUP BY isfraud
"""

DEVICE_TYPE_COUNTS = """
SELECT devicetype, count(*) AS row_count FROM train_identity WHERE devicetype IS NOT NULL GROUP BY devicetype
"""

CATEGORY_LABEL_COUNTS = """
SELECT column_name, level, isfraud, count(*) AS row_count
FROM (UNPIVOT (SELECT isfraud, productcd, card4 FROM train_transaction)
      ON productcd, card4 INTO NAME column_name VALUE level)
GROUP BY ALL
"""

RATE_BY_HOUR = f"SELECT {HOUR_OF_DAY} AS hours, {_FRAUD_RATE} FROM train_transaction GROUP BY hours"

_HOURS = (
    f"SELECT 'all' AS population, {HOUR_OF_DAY}::DOUBLE AS x FROM train_transaction"
)
HOUR_HISTOGRAM = (
    f"SELECT bin, bin_start, bin_end, row_count FROM ({_histogram_sql(_HOURS, '24')})"
)

DENSITY_HISTOGRAM = _histogram_sql(
    _POPULATIONS,
    "least(50, CASE WHEN h = 0 THEN floor(sqrt(n)) ELSE ceil((most_x - least_x) / h) END)",
)

KERNEL_DENSITY = _kernel_density_sql(_POPULATIONS, "population")

_AMOUNTS_BY_PRODUCT = f"""
SELECT productcd, isfraud, {LOG_AMOUNT} AS x FROM train_transaction WHERE x IS NOT NULL AND productcd IS NOT NULL
"""
EXACT_DENSITY_BY_PRODUCT = _kernel_density_sql(
    _AMOUNTS_BY_PRODUCT, "productcd, isfraud"
)

LOG_AMOUNT_RANGE = f"""
SELECT population, count(*) AS value_count, min(x) AS min_log_amount, max(x) AS max_log_amount
FROM ({_POPULATIONS}) GROUP BY population
"""

TOP_DOMAINS = """
SELECT p_emaildomain, (row_number() OVER (ORDER BY count(*) DESC, p_emaildomain))::INTEGER AS place,
       count(*) AS row_count
FROM train_transaction WHERE p_emaildomain IS NOT NULL GROUP BY p_emaildomain QUALIFY place <= 6
"""

TOP_DOMAIN_LABEL_COUNTS = f"""
SELECT p_emaildomain, isfraud, place, count(*) AS row_count, any_value(top.row_count) AS domain_count
FROM train_transaction JOIN ({TOP_DOMAINS}) top USING (p_emaildomain) GROUP BY p_emaildomain, isfraud, place
"""

FRAUD_RATE_BY_LEVEL = f"""
SELECT *, fraud_rate / nullif((SELECT avg((isfraud = 1)::INTEGER) FROM train_transaction), 0) AS lift
FROM (SELECT column_name, level, {_FRAUD_RATE} FROM ({UNPIVOTED_TRAIN}) WHERE level IS NOT NULL GROUP BY ALL)
"""

CARD_FRAUD_PROFILE = f"""
WITH cards AS (
    SELECT card1, {_FRAUD_RATE}, median({nan_to_null_sql("transactionamt")}) AS median_amount
    FROM train_transaction WHERE card1 IS NOT NULL GROUP BY card1),
domains AS (
    SELECT card1, p_emaildomain AS usual_domain FROM train_transaction WHERE p_emaildomain IS NOT NULL
    GROUP BY card1, p_emaildomain
    QUALIFY row_number() OVER (PARTITION BY card1 ORDER BY count(*) DESC, p_emaildomain) = 1)
SELECT * FROM cards LEFT JOIN domains USING (card1)
"""

EXPLORATION_FIGURES = f"""
SELECT 'target' AS figure, 'all' AS series, class_name AS item, row_count::DOUBLE AS value FROM ({CLASS_BALANCE})
UNION ALL SELECT column_name, isfraud::VARCHAR, level, row_count FROM ({CATEGORY_LABEL_COUNTS})
UNION ALL SELECT 'p_emaildomain', isfraud::VARCHAR, p_emaildomain, row_count FROM ({TOP_DOMAIN_LABEL_COUNTS})
UNION ALL SELECT 'devicetype', 'all', devicetype, row_count FROM ({DEVICE_TYPE_COUNTS})
UNION ALL SELECT 'hours', 'count', hours::VARCHAR, row_count FROM ({RATE_BY_HOUR})
UNION ALL SELECT 'hours', 'fraud_rate', hours::VARCHAR, fraud_rate FROM ({RATE_BY_HOUR})
UNION ALL SELECT 'log_amount', population, 'min', min_log_amount FROM ({LOG_AMOUNT_RANGE})
UNION ALL SELECT 'log_amount', population, 'max', max_log_amount FROM ({LOG_AMOUNT_RANGE})
"""
