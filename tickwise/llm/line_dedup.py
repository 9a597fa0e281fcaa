r"""Dropping lines that another document already has.

A line's key is the line without outer ASCII white space and with A-Z in lower
case. A key of at least ``min_chars`` code points that stands in two or more
documents keeps its lines only in the document with the smallest id.

Line hashes are partitioned by range and sorted by document, and each range is
read in order, so the first document of a key is known when its later ones pass.
A key's rows are first read per input split and then once more with one entry
for each split, which keeps a line that all documents share out of any single task.

The result for a document is a bitmap, not text: for each block of 64 lines with
a dropped line, one long whose set bits are the lines to keep. Blocks that keep
everything are left out.

Defined results: a null or empty text is one empty line. A null id counts as an
id above all others. Rows that repeat an id count as one document, each keeping
its own text and bitmap; equal rows share one.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwise.session import store

_SPACE = " \t\n\x0b\f\r"


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def _text_id(text: Column) -> Column:
    return F.xxhash64(F.coalesce(text, F.lit("")))


def _line_hashes(docs: DataFrame, id_column: str, text_column: str, min_chars: int) -> DataFrame:
    """One row per line long enough to count, with 128 bits of hash for its key."""
    text = F.col(text_column)
    key = F.btrim(F.translate("line", string.ascii_uppercase, string.ascii_lowercase), F.lit(_SPACE))
    lines = docs.select(
        F.col(id_column).isNull().alias("no_id"), F.col(id_column).alias("id"), _text_id(text).alias("text_id"),
        F.spark_partition_id().alias("split"), F.posexplode(_lines(text)).alias("position", "line"),
    )
    keyed = lines.where(F.length("line") >= min_chars).withColumn("key", key).where(F.length("key") >= min_chars)
    return keyed.select(
        "no_id", "id", "text_id", "split", F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2"),
        (F.col("position") / 64).cast("int").alias("block"),
        F.expr("shiftleft(1L, position % 64)").alias("bits"),
    )


def keep_bitmaps(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", min_chars: int = 10) -> DataFrame:
    """The documents that lose lines: ``id``, ``text_id`` (a hash of the text) and
    ``keep``, an array of (``block``, ``bits``) sorted by block."""
    hashes = store(_line_hashes(docs, id_column, text_column, min_chars), "line-hashes")
    document = F.struct("no_id", "id")

    ranges = hashes.repartitionByRange("h1", "h2", "split")
    seen = ranges.groupBy("h1", "h2", "split", "no_id", "id", "text_id", "block").agg(F.bit_or("bits").alias("bits"))
    in_order = Window.partitionBy("h1", "h2", "split").orderBy("no_id", "id", "text_id", "block")
    seen = store(seen.withColumn("later", document > F.first(document).over(in_order)), "line-firsts")

    firsts = seen.where(~F.col("later")).repartitionByRange("h1", "h2")
    in_order = Window.partitionBy("h1", "h2").orderBy("no_id", "id", "text_id", "block")
    repeated = firsts.withColumn("later", document > F.first(document).over(in_order)).where("later")

    dropped = seen.where("later").unionByName(repeated).groupBy("id", "text_id", "block").agg(F.bit_or("bits").alias("bits"))
    blocks = F.collect_list(F.struct("block", F.bitwise_not("bits").alias("bits")))
    return dropped.groupBy("id", "text_id").agg(F.array_sort(blocks).alias("keep"))


def apply_bitmaps(docs: DataFrame, bitmaps: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` with ``text_column`` reduced to the kept lines, joined by newlines,
    and the longs ``n_lines`` (before) and ``n_dropped``. Other columns stay."""
    marks = bitmaps.select(F.col("id").alias("__id"), F.col("text_id").alias("__text_id"), F.col("keep").alias("__keep"))
    joined = docs.join(
        marks, docs[id_column].eqNullSafe(F.col("__id")) & (_text_id(docs[text_column]) == F.col("__text_id")), "left"
    )
    lost = F.flatten(F.transform("__keep", lambda b: F.transform(
        F.filter(F.sequence(F.lit(0), F.lit(63)), lambda i: F.getbit(b["bits"], i) == 0), lambda i: b["block"] * 64 + i)))
    lines = _lines(F.col(text_column))
    joined = joined.withColumn("__lost", lost).withColumn("n_lines", F.size(lines).cast("long"))
    left = F.array_except(F.sequence(F.lit(0), (F.col("n_lines") - 1).cast("int")), "__lost")
    split = joined.withColumn("__lines", F.when(F.col("__lost").isNotNull(), lines))
    text = F.array_join(F.transform(left, lambda i: F.get("__lines", i)), "\n")
    return (
        split.withColumn(text_column, F.when(F.col("__lost").isNull(), F.coalesce(text_column, F.lit(""))).otherwise(text))
        .withColumn("n_dropped", F.coalesce(F.size("__lost"), F.lit(0)).cast("long"))
        .drop("__id", "__text_id", "__keep", "__lost", "__lines")
    )


def drop_repeated_lines(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", min_chars: int = 10) -> DataFrame:
    """``docs`` without the lines that a document with a smaller id already has."""
    return apply_bitmaps(docs, keep_bitmaps(docs, id_column, text_column, min_chars), id_column, text_column)
