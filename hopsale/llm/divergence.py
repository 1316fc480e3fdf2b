"""How the word use of each source differs from that of the others, by language.

The first pass over the texts finds the terms to keep, which are written in order and
numbered. A minimal transducer holds the most common ones, up to a fixed number of
bytes. The second pass sends the text through it and counts ordinals; what it doesn't
hold is counted by its spelling and looked up with a join. From there on terms are
numbers, which also order ties. Blocks of them are compared for all sources at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hopsale.llm.transducer import Transducer
from hopsale.llm.words import byte_groups, split_words
from hopsale.session import run_folder

LETTERS = np.array([b >= 0x80 or chr(b).isalpha() for b in range(256)])
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)
GROUP_BYTES = 1 << 23
HELD_BYTES = 2 << 20
BLOCK_TERMS = 1 << 14
CELLS = 1 << 20
SCALE = 10 ** 9

COUNTS = "lang string, source string, term string, ordinal bigint, n bigint"


def _table(batch: pa.RecordBatch, name: str, start: int, end: int) -> pa.Array:
    return batch.column(name).slice(start, end - start).cast(pa.string())


def count_document_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``(lang, term, docs)``: in how many texts of a batch each term occurs."""
    for batch in batches:
        for a, b in byte_groups(batch.column("text"), GROUP_BYTES):
            terms, first = split_words(_table(batch, "text", a, b), LETTERS, LOWER)
            terms, lang = terms.dictionary_encode(), _table(batch, "lang", a, b).dictionary_encode()
            text, many = np.repeat(np.arange(b - a), np.diff(first)), len(terms.dictionary) or 1
            once = np.unique(text * many + terms.indices.to_numpy())
            pairs, docs = np.unique(lang.indices.to_numpy()[once // many] * np.int64(many) + once % many, return_counts=True)
            yield pa.record_batch([lang.dictionary.take(pa.array(pairs // many)), terms.dictionary.take(pa.array(pairs % many)),
                                   pa.array(docs)], names=["lang", "term", "docs"])


def recount(documents: DataFrame, held: list[tuple[bytes, int]]) -> DataFrame:
    """Occurrences by language and source: of ``ordinal``, or of ``term`` if it isn't held.

    ``held`` has each term after its language and a zero byte, in order, and its number.
    """
    transducer = Transducer(word for word, _ in held)
    numbers = np.array([number for _, number in held] + [-1])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in byte_groups(batch.column("text"), GROUP_BYTES):
                terms, first = split_words(_table(batch, "text", a, b), LETTERS, LOWER)
                lang, source = (_table(batch, name, a, b).dictionary_encode() for name in ("lang", "source"))
                terms, sources = terms.dictionary_encode(), len(source.dictionary)
                group = np.repeat(lang.indices.to_numpy() * np.int64(sources) + source.indices.to_numpy(), np.diff(first))
                many = len(terms.dictionary) or 1
                pairs, n = np.unique(group * many + terms.indices.to_numpy(), return_counts=True)
                langs = lang.dictionary.take(pa.array(pairs // many // sources))
                spelled = terms.dictionary.take(pa.array(pairs % many))
                ordinal = transducer.ordinals(pc.binary_join_element_wise(langs, spelled, "\0"))
                other = ordinal < 0
                yield pa.record_batch([
                    langs, source.dictionary.take(pa.array(pairs // many % sources)),
                    pc.if_else(pa.array(other), spelled, None), pa.array(numbers[ordinal], mask=other), pa.array(n)],
                    names=["lang", "source", "term", "ordinal", "n"])

    return documents.mapInArrow(count, COUNTS).groupBy("lang", "source", "term", "ordinal").agg(F.sum("n").alias("n"))


def numbered(rows: DataFrame) -> DataFrame:
    """Add ``ordinal``, from 0 without gaps, in the order of ``place``: a partition above 33 bits of position.

    What is collected and sent to all is one row for each partition.
    """
    part = F.shiftright("place", 33)
    sizes = rows.groupBy(part.alias("part")).agg(F.count("*").alias("n")).orderBy("part").collect()
    starts = np.cumsum([0] + [row.n for row in sizes]).tolist()
    starts = rows.sparkSession.createDataFrame([(row.part, start) for row, start in zip(sizes, starts)], "part bigint, start bigint")
    return (rows.join(F.broadcast(starts), part == F.col("part"))
            .withColumn("ordinal", F.col("start") + F.col("place").bitwiseAND((1 << 33) - 1)).drop("place", "part", "start"))


def shares(counts: np.ndarray, total: np.ndarray) -> np.ndarray:
    """``1 + floor(SCALE * (count + 1) / total)``, three digits at a time so that nothing overflows."""
    rest, share = np.broadcast_to(counts + 1, np.broadcast_shapes(counts.shape, total.shape)), 0
    for _ in range(3):
        rest = rest * 1000
        share, rest = share * 1000 + rest // total, rest % total
    return share + 1


def surplus(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // q


def compare_block(rows: pa.Table, top: int) -> pa.Table:
    """Divergences over one block of a language's terms.

    Rows without an ordinal list all sources of the language, with their totals.
    """
    ordinal, source = rows["ordinal"].to_numpy(), rows["source"].to_pylist()
    n, head = rows["n"].to_numpy(), np.isnan(ordinal)
    names = [source[i] for i in np.flatnonzero(head)]
    number = {name: i for i, name in enumerate(names)}
    terms = rows["ordinal"].drop_null().to_numpy()
    own = np.array([number[source[i]] for i in np.flatnonzero(~head)], np.int64)
    kept, place = np.unique(terms, return_inverse=True)
    total, size = n[head], rows["size"][int(np.flatnonzero(head)[0])].as_py()
    pairs, best = np.zeros((len(names), len(names)), np.int64), []
    width = max(1, CELLS // len(names))
    for low in range(0, len(kept), width):
        inside = (place >= low) & (place < low + width)
        counts = np.zeros((len(names), min(width, len(kept) - low)), np.int64)
        counts[own[inside], place[inside] - low] = n[~head][inside]
        p, q = shares(counts, (total + size)[:, None]), shares(counts.sum(axis=0), total.sum() + size)
        for i in range(len(names)):
            pairs[i] += surplus(p[i], p).sum(axis=1)
            at = np.flatnonzero((counts[i] > 0) & (p[i] > q))
            value = surplus(p[i, at], q[at])
            at, value = (x[np.lexsort((at, -value))[:top]] for x in (at, value))
            best.append((np.full(len(at), i), kept[low + at], value))
    i, j = np.nonzero(~np.eye(len(names), dtype=bool))
    who, which, value = map(np.concatenate, zip(*best))
    names, lang = pa.array(names, pa.string()), rows["lang"][0].as_py()
    return pa.table({
        "lang": pa.array([lang] * (len(i) + len(who)), pa.string()),
        "source": names.take(pa.array(np.concatenate((i, who)))),
        "other": pa.concat_arrays([names.take(pa.array(j)), pa.nulls(len(who), pa.string())]),
        "ordinal": pa.concat_arrays([pa.nulls(len(i), pa.int64()), pa.array(which, pa.int64())]),
        "value": pa.array(np.concatenate((pairs[i, j], value)))})


def source_divergence(documents: DataFrame, least_docs: int = 3, top: int = 200, held_bytes: int = HELD_BYTES) -> DataFrame:
    """Rows ``lang, source, part, item, value, rank``: what sets each source apart.

    ``documents`` has ``text``, ``lang`` and ``source``; null counts as the empty string.
    Terms are runs of ASCII letters, lower-cased, and of all other characters beyond
    ASCII. A language keeps those in ``least_docs`` of its documents at least; repeated
    rows count as documents of their own. With V kept terms that occur N times in a
    group, a term's share is ``p = 1 + floor(10^9 (count + 1) / (N + V))``, and one
    share exceeds another by ``floor((p - q)^2 / q)``.

    Part ``pair`` sums this over all kept terms for each two sources of a language, also
    for those without terms. Part ``term`` lists the ``top`` terms that a source uses more
    than its language as a whole. Ranks go by value, then by the item's bytes.
    ``held_bytes`` bounds the terms that the transducer holds, not the result. Work grows
    with the square of a language's number of sources, as the result does.
    """
    spark, folder = documents.sparkSession, run_folder(documents.sparkSession, "divergence")
    texts = documents.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    (texts.select("lang", "text").mapInArrow(count_document_terms, "lang string, term string, docs bigint")
     .groupBy("lang", "term").agg(F.sum("docs").alias("docs")).where(F.col("docs") >= least_docs)
     .repartitionByRange("lang", "term").sortWithinPartitions("lang", "term")
     .withColumn("place", F.monotonically_increasing_id()).write.parquet(f"{folder}/terms"))
    kept = numbered(spark.read.parquet(f"{folder}/terms"))

    # The most common terms whose bytes surely fit, by powers of two of their documents.
    power = F.floor(F.log2("docs")).cast("int")
    key = F.concat("lang", F.lit("\0"), "term")
    room, from_power = held_bytes, 64
    for row in kept.groupBy(power.alias("power")).agg(F.sum(F.octet_length(key)).alias("bytes")).orderBy(F.desc("power")).collect():
        room -= row.bytes
        if room < 0:
            break
        from_power = row.power
    common = kept.where(power >= from_power).select(key.cast("binary").alias("key"), "ordinal").toArrow()
    held = sorted(zip(common["key"].to_pylist(), common["ordinal"].to_pylist()))
    recount(texts, held).write.parquet(f"{folder}/counts")
    counted = spark.read.parquet(f"{folder}/counts")
    rare = counted.where(F.col("ordinal").isNull()).drop("ordinal").join(kept.select("lang", "term", "ordinal"), ["lang", "term"])
    columns = ["lang", "source", "ordinal", "n"]
    counts = counted.where(F.col("ordinal").isNotNull()).select(columns).unionByName(rare.select(columns))

    groups = (counts.groupBy("lang", "source").agg(F.sum("n").alias("n"))
              .join(texts.select("lang", "source").distinct(), ["lang", "source"], "right").fillna(0, ["n"]))
    block = F.floor(F.col("ordinal") / BLOCK_TERMS).alias("block")
    sizes = kept.groupBy("lang").agg(F.count("*").alias("size"))
    heads = (groups.join(kept.select("lang", block).distinct(), "lang").join(sizes, "lang")
             .withColumn("ordinal", F.lit(None).cast("bigint")))
    found = (counts.select("*", block).unionByName(heads, allowMissingColumns=True).groupBy("lang", "block")
             .applyInArrow(lambda rows: compare_block(rows, top),
                           "lang string, source string, other string, ordinal bigint, value bigint"))
    found.write.parquet(f"{folder}/found")
    found = spark.read.parquet(f"{folder}/found")

    def ranked(rows: DataFrame, part: str, tie: str) -> DataFrame:
        order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), tie)
        return rows.withColumn("part", F.lit(part)).withColumn("rank", F.row_number().over(order))

    each = groups.select("lang", "source")
    pairs = (each.join(each.select("lang", F.col("source").alias("other")), "lang").where("source != other")
             .join(found.where(F.col("other").isNotNull()).groupBy("lang", "source", "other").agg(F.sum("value").alias("value")),
                   ["lang", "source", "other"], "left").fillna(0, ["value"]))
    terms = ranked(found.where(F.col("other").isNull()), "term", "ordinal").where(F.col("rank") <= top)
    result = ["lang", "source", "part", "item", "value", "rank"]
    return ranked(pairs.withColumnRenamed("other", "item"), "pair", "item").select(result).unionByName(
        terms.join(kept.select("ordinal", F.col("term").alias("item")), "ordinal").select(result))
