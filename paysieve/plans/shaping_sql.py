"""DuckDB SQL equivalents of the ``shaping`` plans."""

from paysieve.plans.common_sql import (
    HOUR_OF_DAY,
    LOG_AMOUNT,
    PAYMENT_TEXT_COLUMNS,
    TRAIN_JOINED,
    TRANSACTIONS,
    nan_to_null_sql,
    select_nan_as_null,
)

PAYMENTS_WITH_IDENTITY = select_nan_as_null("""
SELECT t.transactionid, isfraud, transactionamt, i.transactionid IS NOT NULL AS has_identity,
       id_01, devicetype, deviceinfo
FROM train_transaction t LEFT JOIN train_identity i ON t.transactionid = i.transactionid
""")

JOINED_RAW_MESSAGES = select_nan_as_null("""
SELECT t.transactionid, t.delivery_id AS delivery_id_x, t.receiveddt AS receiveddt_x, transactionamt,
       i.delivery_id AS delivery_id_y, i.receiveddt AS receiveddt_y, devicetype
FROM transaction_feed t LEFT JOIN identity_feed i ON t.transactionid = i.transactionid
""")

UNIONED_IDENTITIES = select_nan_as_null("""
SELECT 'train' AS origin, * FROM train_identity UNION ALL BY NAME SELECT 'test' AS origin, * FROM test_identity
""")

ALIGNED_TEST_IDENTITIES = (
    f"SELECT * EXCLUDE (origin) FROM ({UNIONED_IDENTITIES}) WHERE origin = 'test'"
)

FRAUDULENT_PAYMENTS = select_nan_as_null(f"""
SELECT transactionid, transactiondt, transactionamt, productcd, card4, p_emaildomain, devicetype
FROM ({TRAIN_JOINED}) WHERE isfraud = 1
""")

PAYMENTS_WITHOUT_KEY_AND_LABEL = select_nan_as_null(
    "SELECT * EXCLUDE (transactionid, isfraud) FROM train_transaction"
)

LABELS = "SELECT transactionid, isfraud FROM train_transaction"

TEXT_BLOCK = f"SELECT origin, transactionid, isfraud, {', '.join(PAYMENT_TEXT_COLUMNS)} FROM ({TRANSACTIONS})"

_IDENTITY_NUMBERS = nan_to_null_sql("COLUMNS('^id_0[1-8]$')")
_IDENTITY_TEXT = ", ".join(
    f"coalesce({name}, (SELECT {name} FROM train_identity WHERE {name} IS NOT NULL "
    f"GROUP BY ALL ORDER BY count(*) DESC, {name} LIMIT 1)) AS {name}"
    for name in (
        "id_09",
        "id_10",
        "id_11",
        "id_12",
        "id_13",
        "id_14",
        "devicetype",
        "deviceinfo",
    )
)
IMPUTED_IDENTITIES = f"""
SELECT transactionid, coalesce({_IDENTITY_NUMBERS}, avg({_IDENTITY_NUMBERS}) OVER ()), {_IDENTITY_TEXT}
FROM train_identity
"""

LABELLED_IDENTITIES = select_nan_as_null("""
SELECT i.*, isfraud FROM train_identity i LEFT JOIN train_transaction t ON i.transactionid = t.transactionid
""")

ROWS_PER_ORIGIN = (
    f"SELECT origin, count(*) AS row_count FROM ({TRANSACTIONS}) GROUP BY origin"
)

HOURS_AND_LOG_AMOUNTS = f"""
SELECT origin, transactionid, {HOUR_OF_DAY} AS hours, {LOG_AMOUNT} AS log_amount FROM ({TRANSACTIONS})
"""

HOURS = f"SELECT transactionid, isfraud, transactiondt, {HOUR_OF_DAY} AS hours FROM train_transaction"

LOG_AMOUNTS = select_nan_as_null(f"""
SELECT transactionid, isfraud, transactionamt, {LOG_AMOUNT} AS log_amount FROM train_transaction
""")
