"""Record schemas of the purchase-analytics data model.

Orders, users and items travel as JSON payloads (camelCase field names) inside
a keyed log record; tables use snake_case columns.
"""

from pyspark.sql import types as T

# Keyed log record: one row per landed record of the order, user or item log.
ENVELOPE = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
])

# A raw line of a text feed.
FEED_LINE = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

# Typed records; each entry is (column, JSON field, kind).
ORDER_FIELDS = [
    ("user_name", "userName", "string"),
    ("item_name", "itemName", "string"),
    ("transaction_ts", "transactionTs", "bigint"),
    ("quantity", "quantity", "int"),
]
USER_FIELDS = [
    ("user_name", "userName", "string"),
    ("user_address", "userAddress", "string"),
    ("gender", "gender", "string"),
    ("age", "age", "int"),
]
ITEM_FIELDS = [
    ("item_name", "itemName", "string"),
    ("item_address", "itemAddress", "string"),
    ("category", "category", "string"),
    ("price", "price", "double"),
]

WINDOWED_SALES_COLUMNS = ["window_start", "window_end", "category", "item_name",
                          "quantity", "price", "total"]
LEADERBOARD_COLUMNS = WINDOWED_SALES_COLUMNS + ["rank"]

# Fixed event times (epoch ms, UTC) the topology gives dimension records:
# users 2015-12-11 00:00:10, items 2015-12-11 01:00:10.
USER_EVENT_TIME_MS = 1449792010000
ITEM_EVENT_TIME_MS = 1449795610000

# Topology parameters: one-hour windows advancing every five seconds, buyers
# aged 18 to 35 inclusive, ten items per category.
WINDOW_SIZE_MS = 3_600_000
WINDOW_SLIDE_MS = 5_000
MIN_AGE = 18
MAX_AGE = 35
TOP_N = 10
