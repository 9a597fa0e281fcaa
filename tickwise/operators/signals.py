"""From statistics rows to signals: statistic, previous, delta, position."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.functions.signal import (
    DEFAULT_THRESHOLD,
    aggregated_statistic,
    classify_position,
    delta_percentage,
    signal_line,
)
from tickwise.operators.ordering import attach_previous

SIGNAL_COLUMNS = ["last_timestamp", "last_close", "statistic", "delta_percentage", "position"]


def with_statistic(stats: DataFrame) -> DataFrame:
    """Add ``statistic`` from the mean volume and the four mean prices."""
    return stats.withColumn(
        "statistic",
        aggregated_statistic(F.col("mean_volume"), F.col("mean_high"), F.col("mean_low"),
                             F.col("mean_open"), F.col("mean_close")),
    )


def with_signals(stats: DataFrame, keys: Sequence[str], index: str,
                 threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Add ``statistic``, ``previous`` (the statistic at ``index - 1`` of the same
    keys, 0.0 for the first), ``delta_percentage`` and ``position``.

    ``index`` is dense per key. A ``previous`` column already present (from a
    summary that carried it) is used as it is; otherwise it is paired by
    :func:`attach_previous`, which never gathers a key in one task.
    """
    scored = with_statistic(stats)
    if "previous" not in scored.columns:
        scored = attach_previous(scored, keys, index, "statistic", "previous", 0.0)
    scored = scored.withColumn(
        "delta_percentage", delta_percentage(F.col("statistic"), F.col("previous"), F.col("mean_volume"))
    )
    return scored.withColumn("position", classify_position(F.col("delta_percentage"), threshold))


def with_signal_line(signals: DataFrame, symbol: str = "symbol") -> DataFrame:
    """Add ``line``, the comma-separated signal output line."""
    return signals.withColumn(
        "line",
        signal_line(F.col("last_timestamp"), F.col(symbol), F.col("last_close"),
                    F.col("delta_percentage"), F.col("position")),
    )
