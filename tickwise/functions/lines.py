"""Price file lines: splitting, header test and the symbol of a file."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The header text that marks a header line when it is the first field.
HEADER_FIRST_FIELD = "Date"
# Number of fields a bar line needs: Date, Open, High, Low, Close, Volume, Adj Close.
BAR_FIELD_COUNT = 7


def split_fields(line: Column) -> Column:
    """Split a line on every comma, no quoting or trimming, dropping trailing
    empty fields. A line without a comma is one field (even when empty); a
    line made only of commas gives an empty array."""
    trimmed = F.regexp_replace(line, r",+\z", "")
    return (
        F.when(~line.contains(","), F.array(line))
        .when(trimmed == "", F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, ",", -1))
    )


def first_field(line: Column) -> Column:
    """Text before the first comma, or the whole line without one."""
    return F.substring_index(line, ",", 1)


def is_header(line: Column) -> Column:
    """A header line: its first field is exactly ``Date`` (case, spaces and
    invisible characters matter)."""
    return first_field(line) == F.lit(HEADER_FIRST_FIELD)


def symbol_from_path(path: Column) -> Column:
    """The file name without directories and without a final ``.csv``; case
    is kept, so ``ABCDE.csv`` and ``abcde.csv`` are different symbols."""
    name = F.regexp_extract(path, r"([^/]*)\z", 1)
    return F.regexp_replace(name, r"\.csv\z", "")


def calendar_date(text: Column) -> Column:
    """The date that ``text`` writes as ``YYYY-MM-DD``, null if it writes none."""
    return F.when(text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), text.try_cast("date"))
