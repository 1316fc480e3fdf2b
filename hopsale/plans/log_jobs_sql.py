"""Reference SQL (DuckDB dialect) for the log jobs, used to test them.

Each constant states what the job of the same name returns, over tables
registered as views under their own names (``order_log``, ``user_log``,
``item_log``). The SQL expands every order into all of its windows, the plain
but expensive form that the Spark jobs avoid.
"""

# Payload text and strict field reads shared by the decoders.
_STR = "CASE WHEN json_type(v, '$.{f}') = 'VARCHAR' THEN json_extract_string(v, '$.{f}') END"
_INT = ("CASE WHEN json_type(v, '$.{f}') IN ('BIGINT', 'UBIGINT') "
        "THEN TRY_CAST(json_extract(v, '$.{f}') AS {t}) END")
_NUM = ("CASE WHEN json_type(v, '$.{f}') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') "
        "THEN TRY_CAST(json_extract(v, '$.{f}') AS DOUBLE) END")


def _records(table: str) -> str:
    return f"""
  SELECT partition, "offset", topic, decode(key) AS key, decode(value) AS v,
         timestamp AS record_ts,
         value IS NULL AS is_null,
         value IS NOT NULL AND coalesce(CASE WHEN json_valid(decode(value))
             THEN json_type(decode(value)) = 'OBJECT' END, false) AS is_object
  FROM (SELECT DISTINCT * FROM {table})"""


DECODED_ORDERS = f"""
SELECT partition, "offset", key,
       {_STR.format(f='userName')} AS user_name,
       {_STR.format(f='itemName')} AS item_name,
       {_INT.format(f='transactionTs', t='BIGINT')} AS transaction_ts,
       {_INT.format(f='quantity', t='INTEGER')} AS quantity,
       record_ts
FROM ({_records('order_log')}) WHERE is_object"""

DECODED_USERS = f"""
SELECT partition, "offset", key, is_null AS is_delete,
       {_STR.format(f='userName')} AS user_name,
       {_STR.format(f='userAddress')} AS user_address,
       {_STR.format(f='gender')} AS gender,
       {_INT.format(f='age', t='INTEGER')} AS age,
       record_ts
FROM ({_records('user_log')}) WHERE is_object OR is_null"""

DECODED_ITEMS = f"""
SELECT partition, "offset", key, is_null AS is_delete,
       {_STR.format(f='itemName')} AS item_name,
       {_STR.format(f='itemAddress')} AS item_address,
       {_STR.format(f='category')} AS category,
       {_NUM.format(f='price')} AS price,
       record_ts
FROM ({_records('item_log')}) WHERE is_object OR is_null"""

LOG_QUARANTINE = f"""
SELECT topic, partition, "offset", key, v AS value,
       CASE WHEN is_null THEN 'null_value' ELSE 'malformed' END AS reason
FROM ({_records('order_log')}) WHERE NOT is_object
UNION ALL
SELECT topic, partition, "offset", key, v, 'malformed'
FROM ({_records('user_log')}) WHERE NOT is_object AND NOT is_null
UNION ALL
SELECT topic, partition, "offset", key, v, 'malformed'
FROM ({_records('item_log')}) WHERE NOT is_object AND NOT is_null"""

LOG_EVENT_TIME = f"""
SELECT topic, partition, "offset",
       coalesce(CASE WHEN is_object THEN make_timestamp(
                    ({_INT.format(f='transactionTs', t='BIGINT')}) * 1000) END,
                record_ts) AS event_time
FROM ({_records('order_log')})
UNION ALL
SELECT topic, partition, "offset",
       CASE WHEN is_object THEN make_timestamp(1449792010000 * 1000) ELSE record_ts END
FROM ({_records('user_log')})
UNION ALL
SELECT topic, partition, "offset",
       CASE WHEN is_object THEN make_timestamp(1449795610000 * 1000) ELSE record_ts END
FROM ({_records('item_log')})"""

USERS_LATEST = f"""
SELECT key AS user_name, user_address, gender, age FROM (
  SELECT *, row_number() OVER (PARTITION BY key ORDER BY "offset" DESC, partition DESC) AS rn
  FROM ({DECODED_USERS}) WHERE key IS NOT NULL)
WHERE rn = 1 AND NOT is_delete"""

ITEMS_LATEST = f"""
SELECT key AS item_name, item_address, category, price FROM (
  SELECT *, row_number() OVER (PARTITION BY key ORDER BY "offset" DESC, partition DESC) AS rn
  FROM ({DECODED_ITEMS}) WHERE key IS NOT NULL)
WHERE rn = 1 AND NOT is_delete"""

USER_VERSIONS = f"""
SELECT key AS user_name, user_address, gender, age, "offset", record_ts AS valid_from,
       valid_to FROM (
  SELECT *, lead(record_ts) OVER (PARTITION BY key ORDER BY "offset", partition) AS valid_to
  FROM ({DECODED_USERS}) WHERE key IS NOT NULL)
WHERE NOT is_delete"""

ITEM_VERSIONS = f"""
SELECT key AS item_name, item_address, category, price, "offset", record_ts AS valid_from,
       valid_to FROM (
  SELECT *, lead(record_ts) OVER (PARTITION BY key ORDER BY "offset", partition) AS valid_to
  FROM ({DECODED_ITEMS}) WHERE key IS NOT NULL)
WHERE NOT is_delete"""

ORDERS_WITH_USERS = f"""
SELECT o.partition, o."offset", o.key AS user_name, o.item_name, o.transaction_ts,
       o.quantity, u.age
FROM ({DECODED_ORDERS}) o LEFT JOIN ({USERS_LATEST}) u ON o.key = u.user_name"""

YOUNG_BUYER_ORDERS = f"""
SELECT * FROM ({ORDERS_WITH_USERS}) WHERE age BETWEEN 18 AND 35"""

ORDERS_WITH_USERS_ASOF = f"""
SELECT o.partition, o."offset", o.key AS user_name, o.item_name, o.transaction_ts,
       o.quantity,
       (SELECT CASE WHEN u.is_delete THEN NULL ELSE u.age END
        FROM ({DECODED_USERS}) u
        WHERE u.key = o.key
          AND epoch_ms(u.record_ts) <= coalesce(o.transaction_ts, epoch_ms(o.record_ts))
        ORDER BY u.record_ts DESC, u."offset" DESC LIMIT 1) AS age
FROM ({DECODED_ORDERS}) o"""

UNMATCHED_ORDERS = f"""
SELECT o.partition, o."offset", o.key AS user_name, o.item_name,
       CASE WHEN u.user_name IS NULL AND i.item_name IS NULL THEN 'both'
            WHEN u.user_name IS NULL THEN 'user' ELSE 'item' END AS missing
FROM ({DECODED_ORDERS}) o
LEFT JOIN ({USERS_LATEST}) u ON o.key = u.user_name
LEFT JOIN ({ITEMS_LATEST}) i ON o.item_name = i.item_name
WHERE u.user_name IS NULL OR i.item_name IS NULL"""

# Orders that count toward window sums: in-band buyer, item and quantity set.
_COUNTED = f"""
SELECT o.item_name, coalesce(o.transaction_ts, epoch_ms(o.record_ts)) AS t, o.quantity
FROM ({DECODED_ORDERS}) o JOIN ({USERS_LATEST}) u ON o.key = u.user_name
WHERE u.age BETWEEN 18 AND 35 AND o.item_name IS NOT NULL AND o.quantity IS NOT NULL"""

ITEM_HOPPING_QUANTITY = f"""
SELECT item_name, window_start, window_start + 3600000 AS window_end,
       CAST(sum(quantity) AS BIGINT) AS quantity
FROM (SELECT item_name, quantity, (t - ((t % 5000) + 5000) % 5000) - 5000 * n AS window_start
      FROM ({_COUNTED}) CROSS JOIN range(720) hops(n))
GROUP BY item_name, window_start"""


def _sales(sums: str, items: str) -> str:
    return f"""
SELECT s.window_start, s.window_end, i.category, s.item_name, s.quantity, i.price,
       s.quantity * i.price AS total
FROM ({sums}) s LEFT JOIN ({items}) i ON s.item_name = i.item_name
WHERE s.quantity > 0"""


def _ranked(sales: str, top_n: int | None) -> str:
    cut = f"WHERE rank <= {top_n}" if top_n else ""
    return f"""
SELECT * FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY window_start, category
                                    ORDER BY total DESC, item_name) AS INTEGER) AS rank
  FROM ({sales}) WHERE total IS NOT NULL) {cut}"""


WINDOWED_SALES = _sales(ITEM_HOPPING_QUANTITY, ITEMS_LATEST)
SALES_LEADERBOARD = _ranked(WINDOWED_SALES, 10)
WINDOWED_SALES_RANKED = _ranked(WINDOWED_SALES, None)

HOURLY_ITEM_SALES = _sales(f"""
SELECT item_name, t - ((t % 3600000) + 3600000) % 3600000 AS window_start,
       t - ((t % 3600000) + 3600000) % 3600000 + 3600000 AS window_end,
       CAST(sum(quantity) AS BIGINT) AS quantity
FROM ({_COUNTED}) GROUP BY 1, 2, 3""", ITEMS_LATEST)

TRAILING_HOUR_SALES = _sales(f"""
SELECT item_name, 1772622000000 AS window_start, 1772625600000 AS window_end,
       CAST(sum(quantity) AS BIGINT) AS quantity
FROM ({_COUNTED}) WHERE t >= 1772622000000 AND t < 1772625600000 GROUP BY 1""", ITEMS_LATEST)

TRAILING_HOUR_LEADERBOARD = _ranked(TRAILING_HOUR_SALES, 10)

SCAN_LOG_PARTITION = """
SELECT DISTINCT topic, partition, "offset", decode(key) AS key, decode(value) AS value, timestamp
FROM order_log WHERE partition = 0"""

EXPORT_LOG_TEXT = """
SELECT "offset", 'client : consumer11 , topic: ' || topic || ' , partition: ' || partition
       || ' , offset = ' || "offset" || ', key = ' || coalesce(decode(key), 'null')
       || ', value = ' || coalesce(decode(value), 'null') || ', timestamp = '
       || epoch_ms(timestamp) || ' ' AS line
FROM (SELECT DISTINCT * FROM order_log WHERE partition = 0)"""

# Point-in-time variants: buyer age as of the order, item as of just before
# the window's end (latest record time, then highest offset).
_COUNTED_ASOF = f"""
SELECT item_name, coalesce(transaction_ts, epoch_ms(record_ts)) AS t, quantity
FROM (
  SELECT o.*,
         (SELECT CASE WHEN u.is_delete THEN NULL ELSE u.age END
          FROM ({DECODED_USERS}) u
          WHERE u.key = o.key
            AND epoch_ms(u.record_ts) <= coalesce(o.transaction_ts, epoch_ms(o.record_ts))
          ORDER BY u.record_ts DESC, u."offset" DESC LIMIT 1) AS age
  FROM ({DECODED_ORDERS}) o)
WHERE age BETWEEN 18 AND 35 AND item_name IS NOT NULL AND quantity IS NOT NULL"""

_HOPPING_ASOF = ITEM_HOPPING_QUANTITY.replace(_COUNTED, _COUNTED_ASOF)

WINDOWED_SALES_ASOF = f"""
SELECT s.window_start, s.window_end,
       (SELECT CASE WHEN i.is_delete THEN NULL ELSE i.category END
        FROM ({DECODED_ITEMS}) i
        WHERE i.key = s.item_name AND epoch_ms(i.record_ts) < s.window_end
        ORDER BY i.record_ts DESC, i."offset" DESC LIMIT 1) AS category,
       s.item_name, s.quantity,
       (SELECT CASE WHEN i.is_delete THEN NULL ELSE i.price END
        FROM ({DECODED_ITEMS}) i
        WHERE i.key = s.item_name AND epoch_ms(i.record_ts) < s.window_end
        ORDER BY i.record_ts DESC, i."offset" DESC LIMIT 1) AS price,
       NULL::DOUBLE AS total
FROM ({_HOPPING_ASOF}) s
WHERE s.quantity > 0"""

WINDOWED_SALES_ASOF = f"""
SELECT window_start, window_end, category, item_name, quantity, price,
       quantity * price AS total
FROM ({WINDOWED_SALES_ASOF})"""

SALES_LEADERBOARD_ASOF = _ranked(WINDOWED_SALES_ASOF, 10)
