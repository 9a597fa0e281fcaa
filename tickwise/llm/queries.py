"""Ready-made jobs over the tables ``documents``, ``labels``, ``benchmark`` and ``pages``.

Each function takes the session and the folder of the tables and returns one row per document,
page, match or piece, with digests in place of long texts.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.llm import decontamination, lexical_search, line_dedup, packing, passage_dedup, personal_data
from tickwise.llm import quality_classifier, quality_rules, sharding, simhash, spelling, url_filter, warc
from tickwise.session import read_table, run_folder

#: URL keys of the standing rules, and what they decide.
URL_RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}
#: Parts of a host name, between dots and hyphens, that mark advertising and spam hosts.
SPAM_WORDS = ["ads", "adserver", "bet", "bets", "casino", "loans", "pills", "poker", "spam", "track", "tracker", "xxx"]


def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document on one of 16 shards, its place there, and its shard once there are 17."""
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), F.lit("key").alias("law"))
    tree = sharding.even_tree()
    placed = sharding.assign_shards(docs, "doc_id", tree)
    placed = sharding.assign_shards(placed, "doc_id", sharding.with_new_region(tree, 16), "grown_shard")
    return sharding.number_rows(placed, "shard", ["doc_id", "text_crc32", "size"]).select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item that stands in a document, with the number of edits between them."""
    return decontamination.find_items(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """How many lines each document loses to earlier documents, and a digest of what stays."""
    kept = line_dedup.drop_repeated_lines(read_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text"), 256).alias("kept_sha256"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """The form statistics of each document and whether it is kept."""
    judged = quality_rules.judge_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "chance")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds personal data."""
    found = personal_data.find_personal_data(read_table(spark, folder, "documents"))

    def text(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("fixed", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, personal_data.KINDS[:4]), F.sha2(text("fixed"), 256).alias("base_sha256"), text("spans").alias("spans"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Each page's host and path, the standing rule that covers it, and whether the page may be used.
    Without a rule, hosts named like advertising or spam are blocked."""
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    host = url_filter.host_of(F.col("url"))
    spam = F.arrays_overlap(F.split(host, "[.-]"), F.array(*map(F.lit, SPAM_WORDS)))
    lists = {
        "rule": spark.createDataFrame([(key,) for key in URL_RULES], "key string"),
        "spam": pages.where(spam).select(F.concat(host, F.lit("/")).alias("key")),
    }
    found = url_filter.match_lists(pages, lists)
    decided = F.create_map(*[F.lit(x) for rule in URL_RULES.items() for x in rule])[F.col("rule")]
    verdict = F.coalesce(decided, F.when(F.col("spam").isNotNull(), "block").otherwise("allow"))
    return found.select("page_id", "host", "path", "rule", verdict.alias("verdict"))


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Every page written to web archives that hold repeated payloads once, and read back."""
    path = run_folder(spark, "page-archives")
    warc.write_archives(read_table(spark, folder, "pages"), path, "page_id", "url", "html")
    return warc.read_archives(spark, path).select(
        F.col("record_id").alias("page_id"), "payload_bytes", F.col("digest").alias("payload_digest"), "record_type", "refers_to")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's tokens as pieces packed into windows of 2048."""
    return packing.pack_documents(read_table(spark, folder, "documents"), tokenizer_path())


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document. A third of the ids is held out from training."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    labels = read_table(spark, folder, "labels").where(~held_out)
    scored = quality_classifier.score_documents(read_table(spark, folder, "documents"), labels)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's fingerprint and the smallest document id that its near-duplicates reach."""
    found = simhash.near_duplicates(read_table(spark, folder, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How many words each document loses because an earlier one has the same 13 in a row, and a digest of the others."""
    kept = passage_dedup.remove_known_passages(read_table(spark, folder, "documents"), window=13)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """The longer words of all documents, each with the common word that it is probably a misspelling of.
    One run of letters in 31 loses a letter first, so that there are misspellings to find."""
    words = spelling.count_words(read_table(spark, folder, "documents"), min_chars=7, min_count=2, slip=31)
    return spelling.group_variants(words, ratio=10)


def documents_for_items(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents that share most with each benchmark item by their words."""
    index = lexical_search.index_documents(read_table(spark, folder, "documents"))
    return lexical_search.search(index, read_table(spark, folder, "benchmark"), k=50)
