"""Stored daily bars (``symbol, seq, timestamp, open, high, low, close, volume, adj_close``).

``seq`` is the arrival sequence number: the order in which bars were loaded,
which is the order "last" refers to. A bar without an open, high, low, close
or volume cannot enter a mean, so it goes to the quarantine instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.operators.ordering import seq_chunk

REQUIRED = ["open", "high", "low", "close", "volume"]
# Width, in sequence numbers, of one ordering chunk of stored history.
SEQ_CHUNK = 1 << 22


def is_complete(df: DataFrame) -> Column:
    """True for a bar with every required value present."""
    cond = F.lit(True)
    for c in REQUIRED:
        cond = cond & F.col(c).isNotNull()
    return cond


def kept_bars(history: DataFrame) -> DataFrame:
    """Bars that can be summarised, with ``adj_close`` falling back to ``close``."""
    return history.filter(is_complete(history)).withColumn("adj_close", F.coalesce("adj_close", "close"))


def rejected_bars(history: DataFrame) -> DataFrame:
    """The quarantine: bars lacking a required value, with the missing names."""
    missing = F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in REQUIRED]))
    return history.filter(~is_complete(history)).withColumn("missing", missing)


def history_chunk(width: int = SEQ_CHUNK) -> Column:
    """Ordering chunk of stored history: a range of ``width`` sequence numbers."""
    return seq_chunk(F.col("seq"), width)
