"""Exact URL lists without joins, held in a cascade of Bloom filters.

The first filter encodes the listed keys. The second encodes the keys of the
corpus that the first lets through by mistake, the third the listed keys that
the second lets through, and so on until no key is misplaced. A key of that
corpus is listed when the first filter that rejects it is of even number (or, if
none does, when the number of filters is odd).

A key is a host or parent domain followed by a path that ends in ``/``, such as
``example.com/en/``. It covers the host, all subdomains and all longer paths.

Defined results: a null URL or one without ``://`` has an empty host and path and
matches nothing. Null keys are never listed.
"""

from __future__ import annotations

import math
import string
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.session import store

#: Listed keys that one cascade may hold; its filters then stay below about 100 MB.
MAX_LISTED = 10_000_000
_BITS = 63  # used bits of each long, so that every word is a plain positive number


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z lower-cased."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def keys_of(host: Column, path: Column, labels_deep: int, parts_deep: int) -> Column:
    """All keys that could cover a URL: each parent domain of up to ``labels_deep`` labels with each leading part
    of the path that ends in ``/`` and has up to ``parts_deep`` of them. The longest domain with the longest path comes first."""
    labels, parts = F.split(host, r"\."), F.split(path, "/", parts_deep + 1)
    shortest = F.greatest(F.lit(1), F.size(labels) - labels_deep + 1)
    domains = F.transform(F.sequence(shortest, F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    folders = F.transform(
        F.sequence(F.size(parts) - 1, F.lit(1), F.lit(-1)), lambda i: F.concat(F.array_join(F.slice(parts, F.lit(1), i), "/"), F.lit("/"))
    )
    keys = F.flatten(F.transform(domains, lambda d: F.transform(folders, lambda p: F.concat(d, p))))
    return F.when((host != "") & path.startswith("/"), keys).otherwise(F.array().cast("array<string>"))


@dataclass(frozen=True)
class Level:
    """One Bloom filter: ``words`` of 63 bits each, read at ``hashes`` places."""

    words: list[int]
    hashes: int
    number: int

    def places(self, key: Column) -> list[Column]:
        first, step = F.xxhash64(F.lit(2 * self.number), key), F.xxhash64(F.lit(2 * self.number + 1), key)
        size = len(self.words) * _BITS
        return [F.pmod(F.shiftright(first, 1) + F.shiftright(step, 8) * i, F.lit(size)) for i in range(self.hashes)]

    def passes(self, key: Column) -> Column:
        words = F.split(F.lit(",".join(map(str, self.words))), ",").cast("array<bigint>")  # folded to one constant
        hit = F.lit(True)
        for place in self.places(key):
            hit = hit & (F.getbit(F.get(words, (place / _BITS).cast("int")), (place % _BITS).cast("int")) == 1)
        return hit


def _level(keys: DataFrame, count: int, rate: float, number: int) -> Level:
    """A filter over ``keys`` that lets through about ``rate`` of all others."""
    hashes = max(1, round(-math.log2(rate)))
    words = max(1, math.ceil(count * hashes / math.log(2) / _BITS))
    level = Level([0] * words, hashes, number)
    bits = keys.select(F.explode(F.array(*level.places(F.col("key")))).alias("place"))
    found = bits.groupBy((F.col("place") / _BITS).cast("int").alias("word")).agg(
        F.bit_or(F.expr(f"shiftleft(1L, cast(place % {_BITS} as int))")).alias("bits")
    )
    for word, value in found.toLocalIterator():
        level.words[word] = value
    return level


def key_table(lists: dict[str, DataFrame], universe: DataFrame) -> DataFrame:
    """Every different ``key`` of ``universe`` and of the ``lists``, with one boolean column for each
    list that says whether it holds the key."""
    marked = universe.select("key", F.lit(None).cast("string").alias("list"))
    for name, listed in lists.items():
        marked = marked.unionByName(listed.select("key", F.lit(name).alias("list")))
    flags = [F.coalesce(F.bool_or(F.col("list") == name), F.lit(False)).alias(name) for name in lists]
    return store(marked.where("key IS NOT NULL").groupBy("key").agg(*flags), "url-keys")


def build_cascade(keys: DataFrame, name: str, inside: int, outside: int) -> list[Level]:
    """The cascade for the list ``name`` of a ``key_table`` that has ``inside`` listed keys and ``outside`` others.

    Its size follows the listed keys: the first filter is strict enough to leave about as many
    false keys as there are listed ones, and each later filter leaves one in 256.
    """
    levels: list[Level] = []
    encoded, rest = keys.where(F.col(name)).select("key"), keys.where(~F.col(name)).select("key")
    rate = min(0.5, max(inside, 1) / max(outside, 1) / math.sqrt(2))
    while inside:
        level = _level(encoded, inside, rate, len(levels))
        levels.append(level)
        encoded, rest = store(rest.where(level.passes(F.col("key"))), "url-keys"), encoded
        inside, rate = encoded.count(), 1 / 256
    return levels


def contains(levels: list[Level], key: Column) -> Column:
    """True where ``key``, one of the keys that the cascade was built over, is listed."""
    out = F.lit(len(levels) % 2 == 1)
    for level in reversed(levels):
        out = F.when(level.passes(key), out).otherwise(F.lit(level.number % 2 == 1))
    return F.when(key.isNotNull(), out).otherwise(F.lit(False))


def longest_listed(levels: list[Level], keys: Column) -> Column:
    """The longest listed key of an array of keys, or null."""
    hits = F.filter(keys, lambda key: contains(levels, key))
    return F.array_max(F.transform(hits, lambda key: F.struct(F.length(key).alias("length"), key.alias("key"))))["key"]


def match_lists(urls: DataFrame, lists: dict[str, DataFrame], url_column: str = "url") -> DataFrame:
    """``urls`` with ``host``, ``path`` and, for each named list of keys, a column of
    that name with the longest listed key that covers the URL, or null.

    Keys deeper than the deepest listed one are never made, so long URLs cost little.
    A list of more than ``MAX_LISTED`` different keys is matched by a shuffled join.
    """
    out = urls.withColumn("host", host_of(F.col(url_column))).withColumn("path", path_of(F.col(url_column)))
    deepest = reduce(DataFrame.unionAll, [listed.select("key") for listed in lists.values()]).agg(
        F.max(F.size(F.split(F.substring_index("key", "/", 1), r"\."))), F.max(F.length("key") - F.length(F.replace("key", F.lit("/"))))).first()
    covering = keys_of(F.col("host"), F.col("path"), deepest[0] or 1, deepest[1] or 1)
    keys = key_table(lists, out.select(F.explode(covering).alias("key")))
    total, *inside = keys.agg(F.count(F.lit(1)), *[F.count_if(name) for name in lists]).first()
    for (name, listed), count in zip(lists.items(), inside):
        if count <= MAX_LISTED:
            out = out.withColumn(name, longest_listed(build_cascade(keys, name, count, total - count), covering))
        else:
            out = _match_by_join(out, listed, name, covering)
    return out


def _match_by_join(urls: DataFrame, listed: DataFrame, name: str, keys: Column) -> DataFrame:
    places = urls.select("host", "path", F.explode(keys).alias("key")).distinct()
    best = places.join(listed.select("key").distinct(), "key").groupBy("host", "path").agg(
        F.max(F.struct(F.length("key").alias("length"), "key"))["key"].alias(name)
    )
    return urls.drop(name).join(best, ["host", "path"], "left").select(*[c for c in urls.columns if c != name], name)
