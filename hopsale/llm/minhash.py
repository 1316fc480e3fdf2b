"""Document fingerprints by one-permutation MinHash, in built-in functions only.

Each shingle is hashed once and its hash names a bin; a bin keeps its smallest hash.
An empty bin borrows from a filled one: it tries the bins in a random order of its
own until one is filled, the same order for every document. Of each bin's hash the
lowest bits are stored, and the share of bins that agree by chance is taken off
when two fingerprints are compared.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

BIN_BITS = 7
BINS = 1 << BIN_BITS
LOW_BITS = 4
BINS_PER_LONG = 64 // LOW_BITS


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once."""
    return F.transform(F.array(value), body)[0]


def _bin(h: Column) -> Column:
    """From -BINS/2 to BINS/2 - 1, in the order of the hashes."""
    return F.shiftright(h, 64 - BIN_BITS)


def _filled(sorted_hashes: Column) -> Column:
    """The smallest hash of each bin that has one."""
    return F.filter(sorted_hashes, lambda h, i: (i == 0) | (_bin(h) != _bin(F.get(sorted_hashes, i - 1))))


def _all_bins(filled: Column) -> Column:
    def borrowed(b: Column) -> Column:
        # Hashed again with the borrowing bin: else a text of one shingle would store its few low bits everywhere.
        return F.array_min(F.transform(filled, lambda h: F.struct(
            F.xxhash64(b, _bin(h)).alias("turn"), F.xxhash64(b, h).alias("h"))))["h"]

    def bins(present: Column) -> Column:
        return F.transform(F.sequence(F.lit(-BINS // 2).cast("bigint"), F.lit(BINS // 2 - 1).cast("bigint")), lambda b: _let(
            F.array_position(present, b), lambda at: F.when(at > 0, F.get(filled, (at - 1).cast("int"))).otherwise(borrowed(b))))

    return F.when(F.size(filled) == BINS, filled).otherwise(_let(F.transform(filled, _bin), bins))


def _packed(hashes: Column) -> Column:
    def pack(first: Column) -> Column:
        return F.aggregate(F.slice(hashes, first, BINS_PER_LONG), F.lit(0).cast("bigint"), lambda packed, h: F.shiftleft(
            packed, LOW_BITS).bitwiseOR(h.bitwiseAND((1 << LOW_BITS) - 1)))

    return F.transform(F.sequence(F.lit(1), F.lit(BINS), F.lit(BINS_PER_LONG)), pack)


def minhash(text: Column, shingle_words: int = 5) -> Column:
    """Fingerprint of each whole text over its word shingles, as an array of longs.

    Words are lower-cased and end at white space. A text with fewer words than a
    shingle is one shingle. Null and texts without words share a fingerprint.
    """
    words = F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"\s+"), "")

    def hashes(w: Column) -> Column:
        last = F.greatest(F.size(w) - shingle_words, F.lit(0))
        return F.sort_array(F.transform(F.sequence(F.lit(0), last), lambda i: F.xxhash64(
            *[F.get(w, i + k) for k in range(shingle_words)])))

    return _let(words, lambda w: _let(hashes(w), lambda h: _let(_filled(h), lambda f: _let(_all_bins(f), _packed))))


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of common shingles of two fingerprints' texts, from 0 to 1."""
    lowest = F.lit(sum(1 << (LOW_BITS * i) for i in range(BINS_PER_LONG)))

    def unlike(x: Column, y: Column) -> Column:
        bits = x.bitwiseXOR(y)
        any_bit = bits
        for shift in range(1, LOW_BITS):
            any_bit = any_bit.bitwiseOR(F.shiftrightunsigned(bits, shift))
        return F.bit_count(any_bit.bitwiseAND(lowest))

    agree = 1 - F.aggregate(F.zip_with(a, b, unlike), F.lit(0), lambda total, n: total + n) / BINS
    by_chance = 1 / (1 << LOW_BITS)
    return F.greatest(F.lit(0.0), (agree - by_chance) / (1 - by_chance))


def as_text(fingerprint: Column) -> Column:
    """The fingerprint in lower-case hexadecimal digits."""
    return F.lower(F.array_join(F.transform(fingerprint, lambda x: F.lpad(F.hex(x), 16, "0")), ""))
