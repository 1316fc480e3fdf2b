"""Text feeds: headerless comma-separated order, user and item files.

A feed table has one row per line as read: ``file_name, line_no, line``.
Cleaning follows the producers' rules:

* a line with no character other than whitespace (space, tab, LF, VT, FF,
  CR) is dropped (reason ``blank``);
* a trailing run of commas, each with its surrounding whitespace, is removed;
* the rest is split at every comma together with the whitespace around it;
  whitespace before the first field and after the last one is kept;
* a line without exactly four fields is dropped (reason ``fields``);
* a line whose typed field does not parse is rejected (reason ``value``).

Everything is a Column expression; a line is either accepted or listed by
:func:`rejects`, never both.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Java's \s: space, tab, LF, VT, FF, CR.
_WS = " \t\n\x0b\f\r"
_CONTROLS = "".join(map(chr, range(33)))
FEED_ID = ["file_name", "line_no"]


def read_feed(spark: SparkSession, path: str) -> DataFrame:
    """Batch read of a feed table (parquet: file_name, line_no, line)."""
    return spark.read.parquet(path)


def read_text_files(spark: SparkSession, path: str, line_end: str | None = None) -> DataFrame:
    """Feed table of a text file or a folder of them, with line numbers from 1.

    Large files are read by many tasks, a range of bytes each. A line's number is its
    place in its range after all lines of the ranges before, of which only the counts
    meet. The lines are checkpointed first: a second reading might cut the files elsewhere.

    Lines end at LF, CR or CR LF, or only at ``line_end``. A file is named by its folder if
    that is called ``file_name=<name>``, which then holds one file, else by its own name.
    """
    reader = spark.read if line_end is None else spark.read.option("lineSep", line_end)
    source, block = F.col("_metadata.file_path"), F.col("_metadata.file_block_start")
    lines = reader.schema("value string").text(path).select(
        source.alias("_file"), block.alias("_block"), F.monotonically_increasing_id().alias("_at"),
        F.col("value").alias("line")).checkpoint()
    before = Window.partitionBy("_file").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = lines.groupBy("_file", "_block").agg(F.min("_at").alias("_first"), F.count("*").alias("_lines")).select(
        "_file", "_block", (F.coalesce(F.sum("_lines").over(before), F.lit(0)) + 1 - F.col("_first")).alias("_shift"))

    def unescaped(name: Column) -> Column:
        return F.url_decode(F.replace(name, F.lit("+"), F.lit("%2B")))

    folder = F.regexp_extract("_file", "/file_name=([^/]*)/[^/]*$", 1)
    name = F.when(folder != "", unescaped(unescaped(folder))).otherwise(unescaped(F.regexp_extract("_file", "([^/]*)$", 1)))
    return lines.join(blocks, ["_file", "_block"]).select(
        name.alias("file_name"), (F.col("_at") + F.col("_shift")).alias("line_no"), "line")


def is_blank(line: Column) -> Column:
    """True when the line holds nothing but whitespace."""
    return ~line.rlike("[^ \\t\\n\\x0B\\f\\r]")


def split_fields(line: Column) -> Column:
    """Parts between the commas of a line without its trailing run of commas.

    Plain splitting and trimming take time in proportion to the line's length;
    patterns that allow blanks around a comma try again at every blank.
    """
    stripped = F.rtrim(line, F.lit("," + _WS))
    tail = F.substring(line, F.length(stripped) + 1, F.length(line))
    return F.split(F.when(F.contains(tail, F.lit(",")), stripped).otherwise(line), ",", -1)


def trimmed_fields(parts: Column) -> Column:
    """Four fields without the whitespace that faces a comma; other counts as they are."""
    ws = F.lit(_WS)
    first, second, third, fourth = (F.get(parts, i) for i in range(4))
    return F.when(F.size(parts) == 4, F.array(
        F.rtrim(first, ws), F.trim(second, ws), F.trim(third, ws), F.ltrim(fourth, ws))).otherwise(parts)


def strict_int(text: Column) -> Column:
    """32-bit integer written as optional sign and digits only, else null."""
    return F.when(text.rlike("^[+-]?[0-9]+\\z"), text.try_cast("int"))


def strict_double(text: Column) -> Column:
    """Double after trimming characters up to U+0020 at both ends: a decimal
    number with optional sign, fraction and exponent, or NaN / Infinity."""
    t = F.trim(text, F.lit(_CONTROLS))
    number = "^[+-]?(NaN|Infinity|([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?)\\z"
    nan = t.rlike("^[+-]?NaN\\z")
    inf = t.rlike("^[+]?Infinity\\z")
    ninf = t.rlike("^-Infinity\\z")
    return (F.when(~t.rlike(number), F.lit(None).cast("double"))
            .when(nan, F.lit(float("nan")))
            .when(inf, F.lit(float("inf")))
            .when(ninf, F.lit(float("-inf")))
            .otherwise(t.try_cast("double")))


def utc_epoch_ms(text: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` read strictly as UTC, in epoch ms; else null.

    The explicit zone suffix makes the result independent of the session time
    zone; impossible dates (30 February) do not parse.
    """
    ok = text.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\\z")
    ts = F.try_to_timestamp(F.concat(text, F.lit("Z")), F.lit("yyyy-MM-dd HH:mm:ssX"))
    return F.when(ok, F.unix_millis(ts))


# Typed layouts: (column, parser) for the four fields of each feed.
ORDER_LAYOUT = [("user_name", None), ("item_name", None),
                ("transaction_ts", utc_epoch_ms), ("quantity", strict_int)]
USER_LAYOUT = [("user_name", None), ("user_address", None),
               ("gender", None), ("age", strict_int)]
ITEM_LAYOUT = [("item_name", None), ("item_address", None),
               ("category", None), ("price", strict_double)]


def _classified(feed: DataFrame, layout) -> DataFrame:
    """Feed rows with typed fields and ``_reason`` (null when accepted).

    Two projections: the split fields are computed once and referenced by the
    typed columns and the reason.
    """
    f = feed.select(*FEED_ID, "line", is_blank(F.col("line")).alias("_blank"),
                    split_fields(F.col("line")).alias("_f"))
    f = f.withColumn("_f", trimmed_fields(F.col("_f")))
    typed = []
    checks = []
    for i, (name, parser) in enumerate(layout):
        raw = F.try_element_at(F.col("_f"), F.lit(i + 1))
        if parser is None:
            typed.append(raw.alias(name))
        else:
            typed.append(parser(raw).alias(name))
            checks.append(F.col(name).isNull())
    f = f.select(*FEED_ID, "line", "_blank", (F.size("_f") == 4).alias("_four"), *typed)
    bad_value = F.lit(False)
    for c in checks:
        bad_value = bad_value | c
    reason = (F.when(F.col("_blank"), F.lit("blank"))
              .when(~F.col("_four"), F.lit("fields"))
              .when(bad_value, F.lit("value")))
    return f.withColumn("_reason", reason)


def _accepted(feed: DataFrame, layout) -> DataFrame:
    c = _classified(feed, layout)
    cols = [name for name, _ in layout]
    kept = c.select(*FEED_ID, F.explode(F.when(F.col("_reason").isNull(),
                                               F.array(F.struct(*cols)))).alias("_r"))
    return kept.select(*FEED_ID, *[F.col("_r." + n).alias(n) for n in cols])


def ingest_orders(feed: DataFrame) -> DataFrame:
    """Typed orders: file_name, line_no, user_name, item_name, transaction_ts (ms), quantity."""
    return _accepted(feed, ORDER_LAYOUT)


def ingest_users(feed: DataFrame) -> DataFrame:
    """Typed users: file_name, line_no, user_name, user_address, gender, age."""
    return _accepted(feed, USER_LAYOUT)


def ingest_items(feed: DataFrame) -> DataFrame:
    """Typed items: file_name, line_no, item_name, item_address, category, price."""
    return _accepted(feed, ITEM_LAYOUT)


def rejects(feed: DataFrame, layout, feed_name: str) -> DataFrame:
    """Lines of one feed that ingest drops or rejects, with the reason."""
    c = _classified(feed, layout)
    bad = c.select(*FEED_ID, "line", F.explode(F.when(F.col("_reason").isNotNull(),
                                                      F.array(F.col("_reason")))).alias("reason"))
    return bad.select(F.lit(feed_name).alias("feed"), *FEED_ID, "line", "reason")


def all_rejects(order_feed: DataFrame, user_feed: DataFrame, item_feed: DataFrame) -> DataFrame:
    """Rejected lines of the three feeds."""
    return (rejects(order_feed, ORDER_LAYOUT, "orders")
            .unionByName(rejects(user_feed, USER_LAYOUT, "users"))
            .unionByName(rejects(item_feed, ITEM_LAYOUT, "items")))


def newest_per_name(rows: DataFrame, name_col: str, attrs: list[str]) -> DataFrame:
    """Per name, the row with the greatest (file_name, line_no)."""
    rec = F.struct(*[F.col(a) for a in attrs])
    pos = F.struct(F.col("file_name"), F.col("line_no"))
    return (rows.groupBy(name_col).agg(F.max_by(rec, pos).alias("_r"))
            .select(name_col, *[F.col("_r." + a).alias(a) for a in attrs]))
