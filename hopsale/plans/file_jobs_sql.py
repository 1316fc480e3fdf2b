"""Reference SQL (DuckDB dialect) for the feed jobs, used to test them.

Tables are registered as views under their own names (``order_feed``,
``user_feed``, ``item_feed``).
"""

from hopsale.plans.log_jobs_sql import _ranked, _sales

_WS = r"[ \t\n\x0B\f\r]"


def _lines(table: str) -> str:
    return f"""
  SELECT file_name, line_no, line,
         NOT regexp_matches(line, '[^ \\t\\n\\x0B\\f\\r]') AS blank,
         string_split_regex(regexp_replace(line, '{_WS}*,[ \\t\\n\\x0B\\f\\r,]*\\z', ''),
                            '{_WS}*,{_WS}*') AS f
  FROM {table}"""


def _int(x: str) -> str:
    return f"CASE WHEN regexp_full_match({x}, '[+-]?[0-9]+') THEN TRY_CAST({x} AS INTEGER) END"


def _ts(x: str) -> str:
    return (f"CASE WHEN regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} "
            f"[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
            f"THEN epoch_ms(try_strptime({x}, '%Y-%m-%d %H:%M:%S')) END")


def _dbl(x: str) -> str:
    t = f"regexp_replace({x}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')"
    return (f"CASE WHEN NOT regexp_full_match({t}, "
            f"'[+-]?(NaN|Infinity|([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?)') THEN NULL "
            f"WHEN regexp_full_match({t}, '[+-]?NaN') THEN CAST('NaN' AS DOUBLE) "
            f"WHEN regexp_full_match({t}, '[+]?Infinity') THEN CAST('Infinity' AS DOUBLE) "
            f"WHEN {t} = '-Infinity' THEN CAST('-Infinity' AS DOUBLE) "
            f"ELSE TRY_CAST({t} AS DOUBLE) END")


def _typed(table: str, names: list[str], parsers: dict) -> str:
    cols = []
    for i, n in enumerate(names):
        raw = f"f[{i + 1}]"
        cols.append(f"{parsers[n](raw) if n in parsers else raw} AS {n}")
    checks = " OR ".join(f"{n} IS NULL" for n in parsers)
    return f"""
  SELECT *, CASE WHEN blank THEN 'blank' WHEN len(f) <> 4 THEN 'fields'
                 WHEN {checks} THEN 'value' END AS reason
  FROM (SELECT file_name, line_no, line, blank, f, {', '.join(cols)} FROM ({_lines(table)}))"""


_ORDERS = _typed("order_feed", ["user_name", "item_name", "transaction_ts", "quantity"],
                 {"transaction_ts": _ts, "quantity": _int})
_USERS = _typed("user_feed", ["user_name", "user_address", "gender", "age"], {"age": _int})
_ITEMS = _typed("item_feed", ["item_name", "item_address", "category", "price"], {"price": _dbl})

INGESTED_ORDERS = f"""
SELECT file_name, line_no, user_name, item_name, transaction_ts, quantity
FROM ({_ORDERS}) WHERE reason IS NULL"""

INGESTED_USERS = f"""
SELECT file_name, line_no, user_name, user_address, gender, age
FROM ({_USERS}) WHERE reason IS NULL"""

INGESTED_ITEMS = f"""
SELECT file_name, line_no, item_name, item_address, category, price
FROM ({_ITEMS}) WHERE reason IS NULL"""

FEED_REJECTS = f"""
SELECT 'orders' AS feed, file_name, line_no, line, reason FROM ({_ORDERS}) WHERE reason IS NOT NULL
UNION ALL
SELECT 'users', file_name, line_no, line, reason FROM ({_USERS}) WHERE reason IS NOT NULL
UNION ALL
SELECT 'items', file_name, line_no, line, reason FROM ({_ITEMS}) WHERE reason IS NOT NULL"""

FILE_USERS_LATEST = f"""
SELECT user_name, user_address, gender, age FROM (
  SELECT *, row_number() OVER (PARTITION BY user_name ORDER BY file_name DESC, line_no DESC) rn
  FROM ({INGESTED_USERS})) WHERE rn = 1"""

FILE_ITEMS_LATEST = f"""
SELECT item_name, item_address, category, price FROM (
  SELECT *, row_number() OVER (PARTITION BY item_name ORDER BY file_name DESC, line_no DESC) rn
  FROM ({INGESTED_ITEMS})) WHERE rn = 1"""

_COUNTED = f"""
SELECT o.file_name, o.item_name, o.transaction_ts AS t, o.quantity
FROM ({INGESTED_ORDERS}) o JOIN ({FILE_USERS_LATEST}) u ON o.user_name = u.user_name
WHERE u.age BETWEEN 18 AND 35"""

_SUMS = f"""
SELECT item_name, window_start, window_start + 3600000 AS window_end,
       CAST(sum(quantity) AS BIGINT) AS quantity
FROM (SELECT item_name, quantity, (t - ((t % 5000) + 5000) % 5000) - 5000 * n AS window_start
      FROM ({_COUNTED}) CROSS JOIN range(720) hops(n))
GROUP BY item_name, window_start"""

WINDOWED_SALES_FROM_FILES = _sales(_SUMS, FILE_ITEMS_LATEST)
SALES_LEADERBOARD_FROM_FILES = _ranked(WINDOWED_SALES_FROM_FILES, 10)

MERGE_PARTIAL_SALES = f"""
WITH partials AS (
  SELECT c.file_name, i.category, c.item_name, CAST(sum(c.quantity) AS BIGINT) AS quantity,
         any_value(i.price) AS price, CAST(sum(c.quantity) AS BIGINT) * any_value(i.price) AS total
  FROM ({_COUNTED}) c JOIN ({FILE_ITEMS_LATEST}) i ON c.item_name = i.item_name
  GROUP BY c.file_name, i.category, c.item_name)
SELECT category, item_name, CAST(sum(quantity) AS BIGINT) AS quantity,
       arg_min(price, file_name) AS price,
       CAST(CAST(sum(CAST(trunc(total) AS HUGEINT) * 4611686018427387904
                     + CAST(trunc((total - trunc(total)) * 4611686018427387904.0) AS HUGEINT))
                 AS VARCHAR) AS DOUBLE) * pow(2, -62) AS total
FROM partials GROUP BY category, item_name"""
