"""Row numbers within groups of any size, and pages cut from them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkfunnel.sources.storage import write_once
from linkfunnel.sources.tables import broadcast_if_small


def numbered(rows: DataFrame, by: str, order: list[Column], name: str, stage: str) -> DataFrame:
    """``rows`` with ``name``, numbers from 1 within each ``by`` in the given order.

    Rows are dealt to tasks by ranges of group and order, and written to the new folder ``stage``, which fixes the
    ranges. An index of row counts then tells how many rows of a group lie in earlier ranges, so a range is numbered
    without reading the others, and a group that holds a third of all rows takes many tasks.
    """
    dealt = rows.repartitionByRange(F.col(by), *order).withColumn("_range", F.spark_partition_id())
    dealt = write_once(dealt, stage)
    earlier = F.sum("_rows").over(Window.partitionBy(by).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1))
    index = dealt.groupBy(by, "_range").agg(F.count(F.lit(1)).alias("_rows")).select(
        by, "_range", F.coalesce(earlier, F.lit(0)).alias("_before"))
    place = F.row_number().over(Window.partitionBy(by, "_range").orderBy(*order))
    return dealt.withColumn(name, place).join(broadcast_if_small(index), [by, "_range"]).withColumn(
        name, (F.col(name) + F.col("_before")).cast("long")).drop("_range", "_before")
