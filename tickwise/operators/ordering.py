"""Order-dependent steps that stay balanced when one key holds most rows.

A plain ``row_number() over (partition by symbol order by ...)`` sends every
row of a symbol to one task. A shared label or a very active symbol can hold a
third of a table, so these operators use a two-level form instead:

1. rows are cut into chunks: ranges of equally many rows or, where a column
   bounds the rows of a chunk by itself (a range of unique sequence numbers),
   a caller-given ``chunk``; the window runs per ``(key, chunk)``, so no task
   sees more than one chunk of a key;
2. a small per-``(key, chunk)`` table of counts (or maxima) gives each chunk
   what came before it, with a prefix window over chunks only;
3. one join adds that prefix back. The join key is the window's own
   partitioning, so only the small table moves, or it is broadcast when
   adaptive execution measures it to be small.

The input is read twice (rows and the per-chunk summary), so pass a frame
that is cheap to recompute or already stored. :func:`store_in_order` stores one
whose rows are in ranges already, which saves cutting and storing them again.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwise.session import store

_ROW = "_row_number"
#: The column that holds a row's chunk.
CHUNK = "_chunk"
_LOCAL = "_local"
_SIZE = "_size"
_OFFSET = "_offset"
_CHUNK_MAX = "_chunk_max"
_EARLIER = "_earlier"
_SHIFT = "_shift"
_PRIOR = "_prior"


def _in_ranges(df: DataFrame, keys: list[str], order: Sequence[Column], ranges: int | None) -> DataFrame:
    """``df`` stored with its chunk: the number of one of many ranges of about
    equally many rows in the order of ``keys`` and ``order``. Rows that tie may
    fall into neighbouring ranges, so copies of one row cannot fill a range."""
    return store_in_order(df, [*keys, *order], lambda rows: rows, "ordered-ranges", ranges)


def store_in_order(df: DataFrame, order: Sequence[str | Column], work: Callable[[DataFrame], DataFrame], name: str,
                   ranges: int | None = None) -> DataFrame:
    """``work(df)`` stored, with its chunk: ranges of about equally many rows of ``df`` in ``order``.

    ``work`` treats every row by itself, such as a parser. It runs after the rows are cut, so it runs once, and in
    as many tasks as there are ranges, however few files hold ``df``. The functions below take the result without
    a ``chunk`` of its own, for any keys, if they are given the same order.
    """
    numbered = df.withColumn(_ROW, F.monotonically_increasing_id())
    by = [*order, _ROW]
    ranged = numbered.repartitionByRange(ranges, *by) if ranges else numbered.repartitionByRange(*by)
    return store(work(ranged.drop(_ROW)).withColumn(CHUNK, F.spark_partition_id()), name)


def _chunked(df: DataFrame, keys: list[str], order: Sequence[Column], chunk: Column | None, ranges: int | None) -> DataFrame:
    if chunk is not None:
        return df.withColumn(CHUNK, chunk)
    return df if CHUNK in df.columns else _in_ranges(df, keys, order, ranges)


def _with_chunk_values(local: DataFrame, chunks: DataFrame, keys: list[str]) -> DataFrame:
    """Join the per-chunk table; null keys and chunks match too, so no row is lost."""
    names = [*keys, CHUNK]
    right = chunks.withColumnsRenamed({c: f"_of{c}" for c in names})
    same = [F.col(c).eqNullSafe(F.col(f"_of{c}")) for c in names]
    return local.join(right, on=same, how="inner").drop(*[f"_of{c}" for c in names])


def position_within(df: DataFrame, keys: Sequence[str], order: Sequence[Column], chunk: Column | None = None,
                    name: str = "position", ranges: int | None = None) -> DataFrame:
    """Add ``name``: the 0-based position of each row among the rows with the
    same ``keys``, following ``order``. Rows that tie on ``order`` take
    consecutive positions in either order, so ties should be identical rows.

    ``chunk`` must never decrease along ``order`` within a key; its width
    bounds the work of one task. Without it the rows are cut into ``ranges``
    of equal size (by default as many as the session's shuffles have).
    """
    keys = list(keys)
    chunked = _chunked(df, keys, order, chunk, ranges)
    local_order = Window.partitionBy(*keys, CHUNK).orderBy(*order)
    local = chunked.withColumn(_LOCAL, F.row_number().over(local_order) - 1)
    sizes = chunked.groupBy(*keys, CHUNK).agg(F.count(F.lit(1)).alias(_SIZE))
    earlier = Window.partitionBy(*keys).orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(*keys, CHUNK, F.coalesce(F.sum(_SIZE).over(earlier), F.lit(0)).alias(_OFFSET))
    joined = _with_chunk_values(local, offsets, keys)
    return joined.withColumn(name, (F.col(_OFFSET) + F.col(_LOCAL)).cast("bigint")).drop(CHUNK, _LOCAL, _OFFSET)


def max_before(df: DataFrame, keys: Sequence[str], order: Sequence[Column], chunk: Column | None, value: str,
               name: str, ranges: int | None = None) -> DataFrame:
    """Add ``name``: the greatest ``value`` among earlier rows of the same
    ``keys`` in ``order`` (null for a key's first row). Same chunking rules as
    :func:`position_within`."""
    keys = list(keys)
    chunked = _chunked(df, keys, order, chunk, ranges)
    local_frame = Window.partitionBy(*keys, CHUNK).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    local = chunked.withColumn(_LOCAL, F.max(value).over(local_frame))
    chunk_max = chunked.groupBy(*keys, CHUNK).agg(F.max(value).alias(_CHUNK_MAX))
    earlier = Window.partitionBy(*keys).orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    prefix = chunk_max.select(*keys, CHUNK, F.max(_CHUNK_MAX).over(earlier).alias(_EARLIER))
    joined = _with_chunk_values(local, prefix, keys)
    return joined.withColumn(name, F.greatest(F.col(_LOCAL), F.col(_EARLIER))).drop(CHUNK, _LOCAL, _EARLIER)


def attach_previous(df: DataFrame, keys: Sequence[str], index: str, value: str, name: str = "previous",
                    default: float | None = 0.0) -> DataFrame:
    """Add ``name``: ``value`` of the row with the same ``keys`` and ``index - 1``
    (``default`` when there is none).

    ``index`` must be dense per key (0, 1, 2, ...). Each row is sent twice:
    to its own index, and with only its value to the next index. A window over
    each ``(keys, index)`` then sees at most two rows and pairs them. This is
    a ``lag`` in one shuffle on the fine-grained index, so no key gathers in
    one task, and the input is computed once (a self-join would compute it
    twice, because each side prunes it differently).
    """
    keys = list(keys)
    others = [c for c in df.columns if c not in keys and c != index]
    own = F.col(_SHIFT) == 0
    both = df.select("*", F.explode(F.array(F.lit(0), F.lit(1))).alias(_SHIFT))
    moved = both.select(
        *keys,
        (F.col(index) + F.col(_SHIFT)).alias(index),
        *[F.when(own, F.col(c)).alias(c) for c in others],
        F.when(~own, F.col(value)).alias(_PRIOR),
        _SHIFT,
    )
    pair = Window.partitionBy(*keys, index)
    paired = moved.withColumn(name, F.max(_PRIOR).over(pair)).filter(own).drop(_SHIFT, _PRIOR)
    if default is not None:
        paired = paired.withColumn(name, F.coalesce(F.col(name), F.lit(default)))
    return paired.select(*df.columns, name)


def seq_chunk(seq: Column, width: int) -> Column:
    """Chunk of a sequence number: ``seq div width``."""
    return F.call_function("div", seq, F.lit(int(width)))
