"""From raw documents to packed training sequences.

Each stage takes what the stage before kept; its output is stored before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.llm import decontamination, line_dedup, packing, quality_rules, simhash
from tickwise.llm.queries import tokenizer_path
from tickwise.session import read_table, store


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Without documents of poor form."""
    return quality_rules.keep_good(docs, read_table(spark, folder, "labels"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Without lines that an earlier document has; ``n_chars`` follows the text. A document goes as a
    whole if too few words are left of it."""
    kept = line_dedup.drop_repeated_lines(docs)
    words = F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+"))
    kept = kept.where((F.col("n_dropped") == 0) | (words >= quality_rules.MIN_WORDS))
    return kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash.keep_one_each(docs, max_bits=3, shingle=3)


def drop_contaminated_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Without documents that hold a benchmark item, or what is left of one that lost repeated lines."""
    items = decontamination.with_line_runs(read_table(spark, folder, "benchmark"))
    return decontamination.drop_contaminated(docs, items)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The token ids of what is left, packed into sequences of 2048."""
    return packing.pack_documents(docs, tokenizer_path(), with_ids=True)


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", drop_repeated_lines),
    ("near-duplicates", keep_one_of_each_group),
    ("decontamination", drop_contaminated_documents),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the table ``documents``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = store(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
