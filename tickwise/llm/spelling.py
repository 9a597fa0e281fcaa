r"""Grouping spelling variants of the words of a corpus.

Two words are near when one letter inserted, deleted or replaced turns one into the other. They
are found by walking a trie that is held as a table of edges: a state is a word, the letters it
still has to match, a node and the number of edits made, and every step joins all states of one
level with the edges that leave it. A state that has made its edit and reaches the end of a word
has found a near word.

One edit leaves the first or the second half of a word unchanged. So every word is walked twice,
in a trie of all words and in one of all words reversed, and both walks start below the half that
has to match. An edge also names the next two letters that can follow it, and states that cannot
go on are dropped before they are sent anywhere.

A rare word belongs to its near word of highest count if that is ``ratio`` times as common as
the word itself.

Defined results: a null text has no words. Copies of a row count again each, and a null id is
written as an empty one. The number of steps is the length of the longest word that occurs
``min_count`` times.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.session import store

#: Latin letters as single bytes, A-Z in lower case; every other byte is a blank.
_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 0xC0 else 32 for b in range(256))
_END = "$"


def long_words(text: str | None, number: int | None, min_chars: int, slip: int | None) -> Counter[bytes]:
    """How often each run of Latin letters with at least ``min_chars`` of them occurs, as Latin-1 bytes.

    With ``slip``, a run loses one letter in this text when ``slip`` divides the CRC-32 of
    ``<number>:<run>``, which gives a corpus misspellings at a known rate."""
    runs = Counter(run for run in (text or "").encode("latin-1", "replace").translate(_LETTERS).split() if len(run) >= min_chars)
    if slip is None:
        return runs
    words, seed = Counter(), zlib.crc32(f"{'' if number is None else number}:".encode())
    for run, count in runs.items():
        h = zlib.crc32(run if run.isascii() else run.decode("latin-1").encode(), seed)
        if h % slip == 0:
            at = h % len(run)
            run = run[:at] + run[at + 1 :]
        words[run] += count
    return words


def count_words(docs: DataFrame, min_chars: int = 7, min_count: int = 2, slip: int | None = None) -> DataFrame:
    """``word`` and its number of occurrences ``n`` in the column ``text`` of all rows."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words: Counter[bytes] = Counter()
            for number, text in zip(batch.column(0), batch.column(1)):
                words.update(long_words(text.as_py(), number.as_py(), min_chars, slip))
            kept = {word.decode("latin-1"): n for word, n in words.items() if len(word) >= min_chars}
            yield pa.RecordBatch.from_arrays([pa.array(list(kept), pa.string()), pa.array(list(kept.values()), pa.int64())], ["word", "n"])

    counted = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(count, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def _both_ways(words: DataFrame) -> DataFrame:
    """Each word once as it is and once reversed, with an end mark."""
    ways = F.array(F.struct(F.lit(False).alias("reversed"), F.col("word").alias("path")),
                   F.struct(F.lit(True).alias("reversed"), F.reverse("word").alias("path")))
    return words.select("word", "n", F.explode(ways).alias("way")).select(
        "word", "n", "way.reversed", F.concat("way.path", F.lit(_END)).alias("path"))


def _start(reversed_: Column, word: Column) -> Column:
    """The level at which a word's walk begins."""
    half = F.floor(F.length(word) / 2)
    return F.when(reversed_, F.length(word) - half).otherwise(half).cast("int")


def trie_edges(words: DataFrame) -> DataFrame:
    """The edges of both tries from the level of the first start: ``level``, ``reversed``, ``node``
    (the letters up to it), ``letter``, ``following`` (the pairs of letters that can come next) and,
    at the end of a word, its count ``n``."""
    paths = _both_ways(words)
    first = words.agg(F.min(F.floor(F.length("word") / 2))).first()[0] or 0
    steps = paths.select("reversed", "path", "n", F.explode(F.sequence(F.lit(int(first)), F.length("path") - 1)).alias("level"))
    edge = steps.select(
        F.col("level").cast("int").alias("level"), "reversed", F.expr("left(path, level)").alias("node"), F.expr("substr(path, level + 1, 1)").alias("letter"),
        F.expr("substr(path, level + 2, 2)").alias("pair"), F.when(F.col("level") == F.length("path") - 1, F.col("n")).alias("n"))
    return edge.groupBy("level", "reversed", "node", "letter").agg(
        F.concat(F.lit(" "), F.array_join(F.collect_set("pair"), " "), F.lit(" ")).alias("following"), F.max("n").alias("n"))


def _step(states: DataFrame, edges: DataFrame) -> DataFrame:
    """All states that one more letter of the trie leads to."""
    letter, rest = F.col("letter"), F.col("rest")
    first, second = F.left(rest, F.lit(1)), F.substring(rest, 2, 1)

    def to(condition: Column, edited: bool, left: Column) -> Column:
        return F.when(condition, F.struct(F.lit(edited).alias("edited"), left.alias("rest")))

    other = (letter != first) & (letter != _END)
    matched = F.expr("substr(rest, 2)")
    moved = F.when(F.col("edited"), F.array(to(letter == first, True, matched))).otherwise(F.array(
        to((letter == first) & (letter != _END), False, matched),
        to(other & (first != _END), True, matched),  # replaced
        to(other, True, rest),  # inserted
        to((letter == second) & (first != second), True, F.expr("substr(rest, 3)")),  # deleted
    ))
    met = states.join(edges, ["reversed", "node"]).where(~F.col("edited") | (letter == first))
    to = met.select("word", "reversed", F.concat("node", "letter").alias("node"), "following", "n",
                    F.explode(moved).alias("to")).where("to IS NOT NULL")
    goes_on = F.col("following").contains(F.concat(F.lit(" "), F.left("to.rest", F.lit(2)), F.lit(" ")))
    return to.where((F.length("to.rest") == 0) | goes_on).select("word", "reversed", "node", "to.edited", "to.rest", "n")


def near_words(words: DataFrame) -> DataFrame:
    """Each pair of near words both ways round: ``word``, ``near`` and the count ``near_n`` of the latter.

    ``words`` has ``word`` and ``n`` and is read more than once."""
    spark = words.sparkSession
    edges = trie_edges(words)
    edges = store(edges.repartition("level", "reversed", "node"), "trie-edges", ["level"])
    paths = _both_ways(words).withColumn("level", _start(F.col("reversed"), F.col("word")))
    starts = paths.select("word", "reversed", F.expr("left(path, level)").alias("node"), F.lit(False).alias("edited"),
                          F.expr("substr(path, level + 1)").alias("rest"), "level")
    starts = store(starts, "trie-starts", ["level"])
    levels = edges.agg(F.min("level"), F.max("level")).first()
    found, states = [], None
    for level in range(levels[0], levels[1] + 1) if levels[0] is not None else ():
        entering = starts.where(F.col("level") == level).drop("level")
        states = entering if states is None else entering.unionByName(states.where("rest <> ''").drop("n"))
        states = store(_step(states, edges.where(F.col("level") == level).drop("level")), "trie-states")
        found.append(states.where("rest = ''"))
    if not found:
        return spark.createDataFrame([], "word string, near string, near_n long")
    ends = found[0]
    for more in found[1:]:
        ends = ends.unionByName(more)
    near = F.expr("left(node, length(node) - 1)")
    return ends.select("word", F.when(F.col("reversed"), F.reverse(near)).otherwise(near).alias("near"), F.col("n").alias("near_n")).distinct()


def group_variants(words: DataFrame, ratio: int = 10) -> DataFrame:
    """``words`` with ``n_near`` (its number of near words), ``form`` (the near word of highest count, the first in
    code-point order of several, if it is ``ratio`` times as common), ``form_n`` and ``root``, the last
    word on the way from form to form."""
    words = store(words.select("word", "n"), "words")
    best = near_words(words).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("rank"), "near")).alias("best"))
    common = -F.col("best.rank") >= F.col("n") * ratio
    formed = store(words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(common, F.col("best.near")).alias("form"), F.when(common, -F.col("best.rank")).alias("form_n")), "word-forms")
    forms = formed.where("form IS NOT NULL").select(F.col("word").alias("root"), F.col("form").alias("next"))
    ways = formed.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    ended = []
    while not ways.isEmpty():  # counts grow by the ratio at each step, so this takes few rounds
        ways = store(ways.join(forms, "root", "left"), "word-roots")
        ended.append(ways.where("next IS NULL").select("word", "root"))
        ways = ways.where("next IS NOT NULL").select("word", F.col("next").alias("root"))
    roots = formed.where("form IS NULL").select("word", F.col("word").alias("root"))
    for more in ended:
        roots = roots.unionByName(more)
    return formed.join(roots, "word").select("word", "n", "n_near", "form", "form_n", "root")
