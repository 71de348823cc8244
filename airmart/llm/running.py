"""Running totals inside groups of any size.

A window over a whole group would put every row of a hot group into one task.
Here the order is cut into cells: totals per cell are small, their running totals
give each cell its start, and only rows of the same cell are sorted together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CELLS = 4096


def shuffled(*keys: str) -> Column:
    """A pseudo-random but repeatable order of rows, from the values of ``keys``."""
    return F.xxhash64(F.lit(0), *keys)


def with_start(rows: DataFrame, groups: list[str], amount: Column, name: str,
               order: list[Column], cell: Column | None = None) -> DataFrame:
    """Add ``name``: the total ``amount`` of the rows before this one in its group.

    Rows of a group stand in the order of ``cell``, then of ``order``; with no
    ``cell`` given, the hash of the order decides.  An amount of one numbers the
    rows without gaps from 0.  Null group keys form a group.  A column that is already
    called ``name`` is replaced.  ``rows`` is read twice, so it should be cheap to read.
    """
    cell = F.pmod(F.xxhash64(*order), F.lit(CELLS)) if cell is None else cell
    keys, places = [f"group{i}" for i in range(len(groups))], [f"at{i}" for i in range(len(order))]
    # The whole row in one column can't clash with the names used here.
    inner = rows.select(F.struct(*rows.columns).alias("row"), cell.alias("cell"),
                        amount.cast("long").alias("amount"),
                        *(F.col(g).alias(k) for g, k in zip(groups, keys, strict=True)),
                        *(o.alias(p) for o, p in zip(order, places, strict=True)))
    before = (Window.partitionBy(*keys).orderBy("cell")
              .rowsBetween(Window.unboundedPreceding, -1))
    totals = (inner.groupBy(*keys, "cell").agg(F.sum("amount").alias("total"))
              .withColumn("base", F.coalesce(F.sum("total").over(before), F.lit(0)))
              .select("base", *(F.col(c).alias(f"same_{c}") for c in ("cell", *keys))))
    within = (Window.partitionBy(*keys, "cell").orderBy(*places)
              .rowsBetween(Window.unboundedPreceding, -1))
    same = F.col("cell") == F.col("same_cell")
    for key in keys:
        same &= F.col(key).eqNullSafe(F.col(f"same_{key}"))
    start = F.col("base") + F.coalesce(F.sum("amount").over(within), F.lit(0))
    return inner.join(totals, same).withColumn("start", start).select(
        *(F.col("row").getField(c).alias(c) for c in rows.columns if c != name),
        F.col("start").alias(name))
