"""Price file lines: headers, bars and rejects, and reading raw CSV files."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tickwise.plans.files import file_signals_from_lines

# Dirty lines of a made-up price file, with what each must become.
DIRTY = [
    ("Date,Open,High,Low,Close,Volume,Adj Close", "header"),
    ("2024-01-02,10,12,9,11,100,10.5", "bar"),
    ("Date,Open,High,Low,Close,Volume,Adj Close", "header"),
    ("date,open,high,low,close,volume,adj", "bar"),
    ("2024-01-11,null,null,null,null,null,null", "bar"),
    ("2024-01-12,1,2,1,2,12.7,2,extra", "bar"),
    ("2024-01-15,1,2,1,2,10,", "short"),
    ("2024-01-16,1,2", "short"),
    ("", "blank"),
    ("<html><body>Service unavailable</body></html>", "short"),
]


def test_file_signals_order_bars_by_date_then_line(spark):
    # A newest-first file: batches follow the date, not the line order.
    rows = [("/x/f.csv", 1, "2024-01-03,2,2,2,2,10,2"), ("/x/f.csv", 2, "2024-01-02,1,1,1,1,10,1"),
            ("/x/f.csv", 3, "2024-01-01,1,1,1,1,10,1")]
    lines = spark.createDataFrame(rows, "file_path string, line_no bigint, line string")
    got = file_signals_from_lines(lines, size=2).orderBy("batch_id").collect()
    assert [(r.last_timestamp, r.last_close) for r in got] == [("2024-01-02", 1.0), ("2024-01-03", 2.0)]
