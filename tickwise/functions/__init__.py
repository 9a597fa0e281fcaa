"""Column -> Column building blocks."""

from tickwise.functions.codec import (
    BAR_FIELDS,
    STAT_FIELDS,
    encode_bar_json,
    encode_stat_json,
    encode_typed_bar_json,
)
from tickwise.functions.lines import first_field, is_header, split_fields, symbol_from_path
from tickwise.functions.numbers import (
    double_text,
    exact_mean,
    is_number_text,
    price_from_text,
    truncated_mean,
    whole_div,
    whole_from_text,
)
from tickwise.functions.signal import (
    BUY,
    DEFAULT_THRESHOLD,
    HOLD,
    POSITIONS,
    SELL,
    aggregated_statistic,
    classify_position,
    delta_percentage,
    signal_line,
)

__all__ = [
    "BAR_FIELDS", "STAT_FIELDS", "encode_bar_json", "encode_stat_json", "encode_typed_bar_json",
    "first_field", "is_header", "split_fields", "symbol_from_path",
    "double_text", "exact_mean", "is_number_text", "price_from_text", "truncated_mean", "whole_div",
    "whole_from_text",
    "BUY", "DEFAULT_THRESHOLD", "HOLD", "POSITIONS", "SELL", "aggregated_statistic",
    "classify_position", "delta_percentage", "signal_line",
]
