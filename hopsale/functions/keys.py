"""Key routing expressions: the Java string hash and the log partitioner.

The producers route a record to ``(hash & 0x7fffffff) % n`` where ``hash`` is
Java's ``String.hashCode``: start at 0 and, for every UTF-16 code unit ``u``,
set ``h = 31 * h + u`` modulo 2^32, read as a signed 32-bit number. A character
outside the Basic Multilingual Plane is a surrogate pair, i.e. two units.
The fold runs as a Spark higher-order function over the UTF-16 hex digits, so
it stays inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_32 = 4294967296


def java_string_hash(text: Column) -> Column:
    """Java ``String.hashCode`` of a string column as int (null for null)."""
    # An argument of the fold is computed once per text, one used inside it once per unit.
    units = F.regexp_extract_all(F.hex(F.encode(text, "UTF-16BE")), F.lit("(.{4})"), F.lit(1))
    return F.aggregate(
        units, F.lit(0).cast("long"),
        lambda h, unit: (h * 31 + F.conv(unit, 16, 10).cast("long")) % _TWO_32,
        lambda h: F.when(h >= 2147483648, h - _TWO_32).otherwise(h).cast("int"))


def partition_for(hash_col: Column, num_partitions: int) -> Column:
    """Partition of a hashed key: ``(h & 0x7fffffff) % n``; a null key goes to 0."""
    return F.coalesce(
        F.pmod(hash_col.bitwiseAND(F.lit(0x7FFFFFFF)), F.lit(num_partitions)),
        F.lit(0),
    ).cast("int")
