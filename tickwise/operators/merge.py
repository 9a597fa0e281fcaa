"""Keyed merge into a stored table: insert new keys, replace existing ones.

The table is a folder of versions (``v=00000``, ``v=00001``, ...). A merge
reads the newest version, keeps its rows whose key is not in the update (an
anti-join), adds the update, and writes the result as the next version; a
``_SUCCESS`` marker makes a version visible. Replaying a merge with the same
rows gives a table with the same rows, so an at-least-once sink or a re-run
never duplicates a key. Without a transactional table format, writers of one
table must not run concurrently.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.session import store


def _versions(spark: SparkSession, table: str) -> list[int]:
    """Complete versions of the table, listed through the cluster's file system."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(table)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    found = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if name.startswith("v=") and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            found.append(int(name[2:]))
    return sorted(found)


def read_current(spark: SparkSession, table: str) -> DataFrame | None:
    """The newest complete version of the table, or None before the first merge."""
    versions = _versions(spark, table)
    return spark.read.parquet(f"{table}/v={versions[-1]:05d}") if versions else None


def latest_rows(rows: DataFrame, keys: Sequence[str], order: Sequence[str] = ()) -> DataFrame:
    """One row per key: the greatest by ``order``, then by the other columns, so repeats have a defined result."""
    rest = [*order, *(c for c in rows.columns if c not in keys and c not in order)]
    return rows.groupBy(*keys).agg(F.max(F.struct(*rest)).alias("_latest")).select(*keys, "_latest.*").select(*rows.columns)


def merge_into(spark: SparkSession, table: str, updates: DataFrame, keys: Sequence[str],
               order: Sequence[str] = ()) -> DataFrame:
    """Merge ``updates`` into ``table`` by ``keys`` and return the new version.

    Updates replace stored rows; with ``order``, the row that is greatest by those columns wins
    instead, stored or new, so updates may come in any order and more than once. A key that repeats
    within ``updates`` keeps one row (see :func:`latest_rows`). All steps are shuffles on the key,
    so no key range gathers in one task.
    """
    keys = list(keys)
    versions = _versions(spark, table)
    current = read_current(spark, table)
    if current is None:
        merged = latest_rows(updates, keys, order)
    elif order:
        merged = latest_rows(current.unionByName(updates.select(*current.columns)), keys, order)
    else:
        updates = store(latest_rows(updates, keys), "updates")
        merged = current.join(updates.select(*keys), on=keys, how="left_anti").unionByName(updates.select(*current.columns))
    target = f"{table}/v={(versions[-1] + 1) if versions else 0:05d}"
    merged.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def key_counts(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keys that occur more than once (an empty result means the key holds)."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows")).filter(F.col("rows") > 1)
