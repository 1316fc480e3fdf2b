"""Reference SQL (DuckDB dialect) for the report jobs, used to test them."""

from hopsale.plans.file_jobs_sql import FILE_ITEMS_LATEST
from hopsale.plans.log_jobs_sql import (DECODED_ITEMS, DECODED_ORDERS, DECODED_USERS, ITEMS_LATEST, LOG_EVENT_TIME,
                                        LOG_QUARANTINE, SALES_LEADERBOARD)

_TIMED = f"SELECT *, coalesce(transaction_ts, epoch_ms(record_ts)) AS t FROM ({DECODED_ORDERS})"

ORDERS_LATEST = f"""
SELECT user_name, item_name, event_ts, quantity, versions FROM (
  SELECT key AS user_name, item_name, t AS event_ts, quantity,
         count(*) OVER (PARTITION BY key, item_name, t) AS versions,
         row_number() OVER (PARTITION BY key, item_name, t ORDER BY "offset" DESC, partition DESC) AS rn
  FROM ({_TIMED}) WHERE key IS NOT NULL AND item_name IS NOT NULL)
WHERE rn = 1"""

LEADERBOARD_CHANGES = f"""
WITH board AS MATERIALIZED (SELECT window_start, category, item_name, rank FROM ({SALES_LEADERBOARD}))
SELECT coalesce(n.window_start, p.window_start + 5000) AS window_start,
       coalesce(n.window_start, p.window_start + 5000) + 3600000 AS window_end,
       CASE WHEN n.window_start IS NULL THEN p.category ELSE n.category END AS category,
       coalesce(n.item_name, p.item_name) AS item_name,
       CAST(p.rank AS INTEGER) AS previous_rank, CAST(n.rank AS INTEGER) AS rank
FROM board n FULL JOIN board p ON n.window_start = p.window_start + 5000 AND n.item_name = p.item_name
WHERE n.rank IS DISTINCT FROM p.rank"""

CHECK_LOGS = f"""
WITH landed AS (SELECT * FROM order_log UNION ALL SELECT * FROM user_log UNION ALL SELECT * FROM item_log),
records AS (SELECT topic, partition, "offset", count(*) AS n, bool_or(key IS NULL) AS no_key FROM landed GROUP BY ALL),
timed AS (SELECT topic, partition, event_time, max(event_time) OVER (
    PARTITION BY topic, partition ORDER BY "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen
  FROM ({LOG_EVENT_TIME}) WHERE topic = 'orders')
SELECT topic, partition, count(*) AS records, CAST(sum(n - 1) AS BIGINT) AS copies,
       count(*) FILTER (no_key) AS null_keys,
       (SELECT count(*) FROM ({LOG_QUARANTINE}) q WHERE q.topic = r.topic AND q.partition = r.partition) AS undecodable,
       min("offset") AS first_offset, max("offset") AS last_offset,
       (SELECT count(*) FROM timed t WHERE t.topic = r.topic AND t.partition = r.partition
          AND epoch_ms(t.seen) - epoch_ms(t.event_time) > 86400000) AS late
FROM records r GROUP BY topic, partition"""

DAILY_SALES_REPORT = f"""
WITH o AS (SELECT row_number() OVER () AS id, key, item_name, quantity, t FROM ({_TIMED})),
u AS (SELECT id, age, gender, is_delete FROM o JOIN ({DECODED_USERS}) c ON c.key = o.key AND epoch_ms(c.record_ts) <= t
      QUALIFY row_number() OVER (PARTITION BY id ORDER BY epoch_ms(c.record_ts) DESC, c."offset" DESC) = 1),
i AS (SELECT id, category, price, is_delete FROM o JOIN ({DECODED_ITEMS}) c ON c.key = o.item_name AND epoch_ms(c.record_ts) <= t
      QUALIFY row_number() OVER (PARTITION BY id ORDER BY epoch_ms(c.record_ts) DESC, c."offset" DESC) = 1)
SELECT t - ((t % 86400000) + 86400000) % 86400000 AS day_start, category, gender,
       CASE WHEN age < 18 THEN 'under 18' WHEN age <= 35 THEN '18-35' WHEN age > 35 THEN 'over 35' END AS age_group,
       count(*) AS orders, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS quantity, fsum(quantity * price) AS revenue
FROM o LEFT JOIN (SELECT * FROM u WHERE NOT is_delete) u USING (id) LEFT JOIN (SELECT * FROM i WHERE NOT is_delete) i USING (id)
GROUP BY 1, 2, 3, 4"""

ITEM_CHANGES = f"""
SELECT f.item_name, f.item_address, f.category, f.price, CASE WHEN c.item_name IS NULL THEN 'new' ELSE 'changed' END AS change
FROM ({FILE_ITEMS_LATEST}) f LEFT JOIN ({ITEMS_LATEST}) c ON f.item_name = c.item_name
WHERE c.item_name IS NULL OR f.item_address IS DISTINCT FROM c.item_address OR f.category IS DISTINCT FROM c.category
   OR f.price IS DISTINCT FROM c.price"""

ITEMS_BOUGHT_TOGETHER = f"""
WITH bought AS MATERIALIZED (
  SELECT key, item_name FROM ({DECODED_ORDERS})
  WHERE key IS NOT NULL AND item_name IN (SELECT item_name FROM ({ITEMS_LATEST}))
  GROUP BY key, item_name HAVING sum(quantity) > 0),
pairs AS (SELECT a.item_name, b.item_name AS other_item, count(*) AS buyers
          FROM bought a JOIN bought b ON a.key = b.key AND a.item_name <> b.item_name GROUP BY 1, 2)
SELECT item_name, other_item, buyers,
       CAST(row_number() OVER (PARTITION BY item_name ORDER BY buyers DESC, other_item) AS INTEGER) AS rank
FROM pairs QUALIFY rank <= 10"""
