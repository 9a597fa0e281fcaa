"""Placing rows on shards by a weighted hash tree of regions, racks and shards.

A row descends the tree level by level. At each node every child draws a score
from a hash of its own name and the row's key, scaled by the child's weight, and
the row follows the best score. A child's draw depends on nothing but its name,
its weight and the key, so changing one weight moves rows only between that
child and its siblings, and rows elsewhere keep their place.

Rows with the same key share a shard; a null key is a key like any other. Every
row gets a shard, so an empty table stays empty and repeated rows stay repeated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwise.session import store

#: Shards of a tree: region name -> rack name -> shard number -> weight.
Tree = dict[str, dict[str, dict[int, float]]]


def even_tree(regions: int = 2, racks: int = 2, shards: int = 4) -> Tree:
    """A tree of equal shards, numbered from 0 in order."""
    return {
        f"region{r}": {f"rack{k}": {(r * racks + k) * shards + s: 1.0 for s in range(shards)} for k in range(racks)}
        for r in range(regions)
    }


def with_new_region(tree: Tree, shard: int, weight: float = 1.0) -> Tree:
    """The tree with one more shard in a region of its own. No other node's
    weight changes, so rows move only into the new shard."""
    return tree | {f"region{len(tree)}": {"rack0": {shard: weight}}}


def _draw(children: dict, path: str, key: Column, child_value) -> Column:
    """The child with the least exponential draw: each wins in proportion to its weight."""
    if len(children) == 1:
        return F.lit(child_value(next(iter(children))))
    draws = []
    for name, weight in children.items():
        uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(f"{path}/{name}"), key), 11) + 0.5) / float(1 << 53)
        draws.append(F.struct((-F.log(uniform) / weight).alias("draw"), F.lit(child_value(name)).alias("child")))
    return F.least(*draws)["child"]


def _switch(chosen: Column, branches: dict[int, Column]) -> Column:
    (first, value), *rest = branches.items()
    if not rest:
        return value
    out = F.when(chosen == first, value)
    for number, value in rest:
        out = out.when(chosen == number, value)
    return out


def assign_shards(df: DataFrame, key: str, tree: Tree, into: str = "shard") -> DataFrame:
    """``df`` with the int column ``into``: the shard that ``key`` reaches in ``tree``.

    Needs no shuffle. A column of ``df`` that already has the name is replaced.
    """
    region, rack = f"__{into}_region", f"__{into}_rack"
    regions, racks = list(tree), {r: list(tree[r]) for r in tree}
    weight = {r: sum(sum(s.values()) for s in tree[r].values()) for r in tree}
    df = df.withColumn(region, _draw(weight, "", df[key], regions.index))
    df = df.withColumn(rack, _switch(F.col(region), {
        i: _draw({k: sum(tree[r][k].values()) for k in racks[r]}, r, F.col(key), racks[r].index) for i, r in enumerate(regions)
    }))
    df = df.withColumn(into, _switch(F.col(region), {
        i: _switch(F.col(rack), {j: _draw(tree[r][k], f"{r}/{k}", F.col(key), int) for j, k in enumerate(racks[r])})
        for i, r in enumerate(regions)
    }).cast("int"))
    return df.drop(region, rack)


def number_rows(df: DataFrame, group: str, order: list[str], into: str = "slot") -> DataFrame:
    """``df`` with the long column ``into``: 0, 1, 2 ... without gaps in each ``group``.

    The rows are stored once together with the number of the split they came
    from. Each split's share of a group is numbered by itself and then shifted
    by the rows of earlier splits, so no task sees a whole group.
    """
    rows = store(df.withColumn("__split", F.spark_partition_id()), "numbered-rows")
    shares = rows.groupBy(group, "__split").agg(F.count(F.lit(1)).alias("__rows"))
    before = Window.partitionBy(group).orderBy("__split").rowsBetween(Window.unboundedPreceding, -1)
    shares = shares.select(
        F.col(group).alias("__group"), F.col("__split").alias("__from"),
        F.coalesce(F.sum("__rows").over(before), F.lit(0)).alias("__before"),
    )
    place = F.row_number().over(Window.partitionBy(group, "__split").orderBy(*order))
    rows = rows.withColumn(into, place.cast("long"))
    joined = rows.join(shares, rows[group].eqNullSafe(F.col("__group")) & (F.col("__split") == F.col("__from")))
    return joined.withColumn(into, F.col(into) - 1 + F.col("__before")).drop("__split", "__group", "__from", "__before")
