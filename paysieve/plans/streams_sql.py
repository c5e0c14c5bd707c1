"""DuckDB SQL queries that reproduce the final results of the ``streams`` jobs."""

from paysieve.plans.common_sql import HOUR_OF_DAY, LABELLED_SCORES, cells, modes

HOURLY_FRAUD_RATE = f"""
SELECT floor(transactiondt / 3600)::BIGINT * 3600 AS hour_start, {HOUR_OF_DAY} AS hours, count(*) AS row_count,
       count(*) FILTER (isfraud = 1) AS fraud_count, fraud_count / row_count AS fraud_rate
FROM train_transaction GROUP BY hour_start, hours
"""

FILL_STATISTICS = f"""
WITH c AS ({cells("FROM train_transaction", "transactionid, isfraud")})
SELECT * EXCLUDE (mode_count)
FROM (SELECT column_name, count(*) AS row_count, count(*) FILTER (is_missing) AS missing_count,
             4 * missing_count > row_count AS is_sparse, avg(number) AS mean_value
      FROM c GROUP BY column_name)
LEFT JOIN ({modes("c")}) USING (column_name)
"""

DAILY_CONFUSION = f"""
SELECT scorer, floor(transactiondt / 86400)::BIGINT AS day,
       count(*) FILTER (score > 0.5 AND isfraud = 1) AS tp, count(*) FILTER (score > 0.5 AND isfraud = 0) AS fp,
       count(*) FILTER (score <= 0.5 AND isfraud = 1) AS fn, count(*) FILTER (score <= 0.5 AND isfraud = 0) AS tn
FROM ({LABELLED_SCORES}) GROUP BY ALL
"""

MESSAGES_WITH_DEVICES = """
SELECT p.delivery_id, p.transactionid, i.delivery_id AS identity_delivery_id, devicetype
FROM (SELECT DISTINCT * FROM transaction_feed) p
LEFT JOIN (SELECT DISTINCT * FROM identity_feed) i
       ON p.transactionid = i.transactionid AND abs(p.receiveddt - i.receiveddt) <= 3600
"""
