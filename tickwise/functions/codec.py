"""JSON codecs for bar and statistics messages.

Both decoders parse every field as text first, because producers write the
numbers either as JSON strings or as bare JSON numbers; the number rules of
:mod:`tickwise.functions.numbers` then give the typed values. A payload is
parsed as a list that ends in a mark made from the payload itself, so text after the
object, a second object or a bare ``NaN`` makes it malformed, apart from an object
that merely lacks fields.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickwise.functions.numbers import double_text

# Field names of a bar message, in the order the ingest stage writes them.
BAR_FIELDS = ["timestamp", "open", "high", "low", "close", "volume", "lastClose"]
# Field names of a statistics message, in wire order.
STAT_FIELDS = ["lastTimestamp", "meanHigh", "meanLow", "meanOpen", "meanClose", "meanVolume", "lastClose"]

_PARSE_OPTIONS = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# A bar message as the ingest stage writes it: every field a short text without escapes.
_WRITTEN_BAR = r"^\{" + ",".join(rf'"{f}":"[^"\\\x00-\x1F]{{0,100}}+"' for f in BAR_FIELDS) + r"\}\z"


def _text_schema(fields: list[str]) -> T.StructType:
    return T.StructType([T.StructField(f, T.StringType()) for f in fields])


BAR_TEXT_SCHEMA = _text_schema(BAR_FIELDS)
STAT_TEXT_SCHEMA = _text_schema(STAT_FIELDS)


def _mark(value_text: Column) -> Column:
    return F.xxhash64(value_text).cast("string")


def parse_text_fields(value_text: Column, schema: T.StructType) -> Column:
    """Parse JSON objects into structs of text fields (numbers keep their text), each followed by its mark."""
    mark = F.concat(F.lit(f',{{"{schema.names[0]}":"'), _mark(value_text), F.lit('"}]'))
    return F.from_json(F.concat(F.lit("["), value_text, mark), T.ArrayType(schema), _PARSE_OPTIONS)


def is_json_object(value_text: Column, parsed: Column, schema: T.StructType) -> Column:
    """True for text that parses as one JSON object: :func:`parse_text_fields` gives it and the mark, and nothing else."""
    marked = F.get(parsed, F.lit(1)).getField(schema.names[0])
    text = F.btrim(value_text, F.lit(" \t\r\n"))
    return F.coalesce(text.startswith("{") & text.endswith("}") & (F.size(parsed) == 2) & (marked == _mark(value_text)), F.lit(False))


def is_written_bar_json(value_text: Column) -> Column:
    """True for text in exactly the form that :func:`encode_bar_json` gives a complete bar, which is known to be a
    JSON object with all fields without parsing it. Other texts may be good bar messages too."""
    return F.coalesce(value_text.rlike(_WRITTEN_BAR), F.lit(False))


def encode_bar_json(timestamp: Column, open_: Column, high: Column, low: Column, close: Column,
                    volume: Column, last_close: Column) -> Column:
    """Compact JSON bar message with all seven fields as JSON strings, in
    that order; a null input gives JSON null for its field."""
    return F.to_json(
        F.struct(
            timestamp.cast("string").alias("timestamp"),
            open_.alias("open"),
            high.alias("high"),
            low.alias("low"),
            close.alias("close"),
            volume.alias("volume"),
            last_close.alias("lastClose"),
        ),
        {"ignoreNullFields": "false"},
    )


def encode_typed_bar_json(timestamp: Column, open_: Column, high: Column, low: Column, close: Column,
                          volume: Column, adj_close: Column) -> Column:
    """Bar message from typed values: prices as shortest round-trip text,
    volume as a whole number, every field a JSON string."""
    return encode_bar_json(
        timestamp, double_text(open_), double_text(high), double_text(low), double_text(close),
        volume.cast("bigint").cast("string"), double_text(adj_close),
    )


def encode_stat_json(last_timestamp: Column, mean_high: Column, mean_low: Column, mean_open: Column,
                     mean_close: Column, mean_volume: Column, last_close: Column) -> Column:
    """Compact JSON statistics message in wire order: the last timestamp as a
    string, the rest as JSON numbers (``meanVolume`` a whole-valued double)."""
    return F.to_json(
        F.struct(
            last_timestamp.cast("string").alias("lastTimestamp"),
            mean_high.cast("double").alias("meanHigh"),
            mean_low.cast("double").alias("meanLow"),
            mean_open.cast("double").alias("meanOpen"),
            mean_close.cast("double").alias("meanClose"),
            mean_volume.cast("double").alias("meanVolume"),
            last_close.cast("double").alias("lastClose"),
        )
    )
