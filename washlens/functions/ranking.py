"""Exact global ranking without pulling a whole table into one task.

``row_number().over(Window.orderBy(...))`` with no partition moves every row into a single task.
Here the table is range-partitioned and sorted by the order (a parallel sort), each row takes its
index inside its partition from ``monotonically_increasing_id`` (partition id in the upper bits,
index in the lower 33), and each partition's offset is the number of rows in the partitions
before it. The ordered rows are checkpointed to the shared checkpoint folder first, so the counts
and the rows come from the same stored partitions. The offset table has one row per partition, so
broadcasting it is bounded by the partition count, not by the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from washlens.plans.session import shared_dir

_INDEX_BITS = 33


def global_rank(df: DataFrame, order: list[Column], name: str = "rank") -> DataFrame:
    """``df`` with a 1-based ``name`` column giving each row's place in ``order``.

    The order should be total (end in a unique key); rows that tie take distinct ranks in an
    unspecified order.
    """
    ordered = df.orderBy(*order).withColumn("_rid", F.monotonically_increasing_id())
    # The per-partition counts and the rows must see the same partitions; stored once in the shared
    # checkpoint folder, they do even if a stage is recomputed or re-planned after a lost executor.
    shared_dir(df.sparkSession)
    ordered = ordered.checkpoint(eager=True)
    ordered = ordered.withColumn("_rpid", F.shiftright("_rid", _INDEX_BITS)).withColumn(
        "_ridx", F.col("_rid").bitwiseAND(F.lit((1 << _INDEX_BITS) - 1))
    )
    per_part = ordered.groupBy("_rpid").agg(F.count(F.lit(1)).alias("_rn"))
    w = Window.orderBy("_rpid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.select(
        F.col("_rpid").alias("_opid"), F.coalesce(F.sum("_rn").over(w), F.lit(0)).alias("_roff")
    )
    joined = ordered.join(F.broadcast(offsets), ordered["_rpid"] == offsets["_opid"], "left")
    cols = [c for c in df.columns]
    return joined.select(
        (F.col("_roff") + F.col("_ridx") + F.lit(1)).cast(IntegerType()).alias(name), *cols
    )


def top_k(df: DataFrame, order: list[Column], k: int, name: str = "rank") -> DataFrame:
    """The first ``k`` rows of ``df`` in ``order`` with their 1-based place.

    The limit is a distributed top-k (each task keeps its best ``k``), so only ``k`` rows per
    task reach the final merge.
    """
    head = df.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return head.select(F.row_number().over(w).cast(IntegerType()).alias(name), *df.columns)
