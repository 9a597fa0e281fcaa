r"""Rejecting documents of poor form, by fixed rules and by boosted trees over their statistics.

Words are runs of anything but ASCII white space. A document fails the fixed rules with
fewer than ``MIN_WORDS`` words, or when more than half of its words lie in a three-word
window that the text repeats. The trees judge the rest; more symbols, more shouting, more
repeated lines and more repeated words can only lower a document's chance to be kept.

Defined results: a null or empty text has no words and fails the rules. Without any labelled
document the trees keep whatever the fixed rules keep.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.llm import boosted_trees
from tickwise.session import store

MIN_WORDS = 50
#: Labelled documents the trees learn from at most, those of the least hash.
MAX_LABELLED = 20_000

_COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
_MORE = ["n_lines", "n_upper", "n_digits", "n_other_signs", "n_marks"]
#: Each feature with its direction: -1 if a higher value may only lower the chance to be kept.
FEATURES = {
    "words": 0, "word_length": 0, "symbols": -1, "dup_lines": -1, "repeat_words": -1,
    "line_words": 0, "upper": -1, "digits": 0, "other_signs": 0, "marks": -1,
}


def _bytes_in(characters: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(characters))


_SPACE = _bytes_in(b" \t\n\x0b\f\r")
_SYMBOL = _bytes_in(b"#*$%&|<>")
_UPPER = _bytes_in(bytes(range(65, 91)))
_DIGIT = _bytes_in(b"0123456789")
_MARK = _bytes_in(b"!?")
_SIGN = _bytes_in(bytes(b for b in range(33, 127) if not chr(b).isalnum())) & ~_SYMBOL & ~_MARK & ~_bytes_in(b".,")
_CLASSES = np.stack([_SPACE, _SYMBOL, _UPPER, _DIGIT, _SIGN, _MARK]).astype(np.int64)


def repeated_words(words: list[bytes]) -> int:
    """How many words lie in a window of three words that occurs more than once."""
    if len(words) < 4:
        return 0
    h = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    windows = h[:-2] * np.uint64(3) + (h[1:-1] ^ (h[1:-1] >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) + (h[2:] ^ (h[2:] >> np.uint64(32)))
    ordered = np.sort(windows)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return 0
    starts = np.isin(windows, twice)
    covered = np.zeros(len(words), bool)
    for shift in range(3):
        covered[shift : shift + len(starts)] |= starts
    return int(covered.sum())


def text_counts(text: str | None) -> tuple[int, ...]:
    """The counts ``_COUNTS`` and ``_MORE`` of one text."""
    raw = (text or "").encode("utf-8", "surrogatepass")
    words, lines = raw.split(), [line for line in raw.split(b"\n") if line.strip()]
    space, symbols, upper, digits, signs, marks = (_CLASSES @ np.bincount(np.frombuffer(raw, np.uint8), minlength=256)).tolist()
    return (
        len(words), len(text or "") - space, symbols, len(lines) - len(set(lines)), repeated_words(words),
        len(lines), upper, digits, signs, marks,
    )


def document_counts(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id`` with the text's counts, and ``text_id``, a hash that tells texts of one id apart."""
    names = [*_COUNTS, *_MORE]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.array([text_counts(text.as_py()) for text in batch.column(2)], np.int64).reshape(-1, len(names))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *map(pa.array, rows.T)], ["doc_id", "text_id", *names])

    text = F.col(text_column)
    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.xxhash64(text).alias("text_id"), text)
    return rows.mapInArrow(count, "doc_id long, text_id long, " + ", ".join(f"{n} long" for n in names))


def _features(counts: pd.DataFrame) -> np.ndarray:
    words, chars, lines = (np.maximum(counts[c].to_numpy(float), 1) for c in ("n_words", "word_chars", "n_lines"))
    per_char = {"symbols": "n_symbols", "upper": "n_upper", "digits": "n_digits", "other_signs": "n_other_signs", "marks": "n_marks"}
    values = {name: counts[c].to_numpy(float) / chars for name, c in per_char.items()} | {
        "words": np.log(words), "word_length": chars / words, "line_words": words / lines,
        "dup_lines": counts["n_dup_lines"].to_numpy(float) / lines, "repeat_words": counts["n_repeat_words"].to_numpy(float) / words,
    }
    return np.stack([values[name] for name in FEATURES], 1)


def judge(counts: DataFrame, labels: DataFrame, label_column: str = "quality") -> DataFrame:
    """``counts`` with ``base_failed``, ``chance`` (the trees' probability) and ``kept``.

    ``labels`` has ``doc_id`` and a 0/1 column; a document may have at most one label.
    """
    known = labels.where(F.col(label_column).isNotNull() & F.col("doc_id").isNotNull()).select(
        F.col("doc_id").alias("__id"), F.col(label_column).cast("int").alias("__label"))
    chosen = known.orderBy(F.xxhash64("__id"), "__id", "__label").limit(MAX_LABELLED)
    sample = counts.join(chosen, counts["doc_id"] == F.col("__id")).orderBy(F.xxhash64("doc_id"), "doc_id", "text_id").limit(MAX_LABELLED).toPandas()
    model = boosted_trees.fit(_features(sample), sample["__label"].to_numpy(float), np.array(list(FEATURES.values())))

    names = [*_COUNTS, *_MORE]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chance = model.probability(_features(batch.select(names).to_pandas()))
            yield batch.append_column("chance", pa.array(chance))

    schema = ", ".join(f"{name} {kind}" for name, kind in counts.dtypes)
    few, repeats = F.col("n_words") < MIN_WORDS, 100 * F.col("n_repeat_words") > 50 * F.col("n_words")
    scored = counts.mapInArrow(score, schema + ", chance double").withColumn("base_failed", few | repeats)
    return scored.withColumn("kept", ~F.col("base_failed") & (F.col("chance") >= 0.5))


def judge_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The counts and the verdict for every row of ``docs`` (``doc_id``, ``text``)."""
    return judge(store(document_counts(docs), "document-counts"), labels)


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that the rules and the trees keep, with their columns."""
    kept = judge_documents(docs, labels).where("kept").select(F.col("doc_id").alias("__id"), F.col("text_id").alias("__text")).distinct()
    return docs.join(kept, docs["doc_id"].eqNullSafe(F.col("__id")) & (F.xxhash64(docs["text"]) == F.col("__text")), "left_semi")
