"""How many sellers and tokens were active over any period, from stored daily summaries.

A day's summary holds one sketch per count. Sketches of several days merge into that of the whole
period, where a wallet that trades every day still counts once. Plain daily counts can't do that.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from washlens.functions.keys import ASSET
from washlens.operators.pairs import DEFAULT_MAX_GAP, pair_transfers
from washlens.operators.timeline import DEFAULT_ROWS_PER_BUCKET

#: Registers of a sketch, as a power of two: a standard error of 0.7 % in up to 16 KB.
PRECISION = 14
COUNTS = {"manipulated_user_count": "seller", "all_user_count": "seller", "manipulated_nft_count": "asset", "all_nft_count": "asset"}


def daily_summaries(ledger: DataFrame, max_gap: int = DEFAULT_MAX_GAP, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """``day`` and four sketches: all sellers and tokens of that UTC day, and those with short resales.

    A short resale comes at most ``max_gap`` transfers after the same seller's last one of the token,
    however long ago that was. Strings match exactly and NULL is a value of its own. Transfers without
    a time belong to no day.
    """
    rows = pair_transfers(ledger, rows_per_bucket).where("timestamp IS NOT NULL").select(
        F.date_from_unix_date(F.floor(F.col("timestamp") / 86_400).cast("int")).alias("day"),
        # Sketches leave NULL out, so they take hashes.
        F.xxhash64(F.col("from_address").isNull(), "from_address").alias("seller"),
        F.xxhash64(F.col("token_id").isNull(), *ASSET).alias("asset"),
        F.coalesce(F.col("gap") <= max_gap, F.lit(False)).alias("manipulated"),
    )
    value = lambda name: F.when(F.col("manipulated"), F.col(COUNTS[name])) if name.startswith("manipulated") else F.col(COUNTS[name])
    return rows.groupBy("day").agg(*[F.hll_sketch_agg(value(name), PRECISION).alias(name) for name in COUNTS])


def counted(sketch: str) -> Column:
    return F.hll_sketch_estimate(F.hll_union_agg(sketch)).alias(sketch)


def coverage_between(summaries: DataFrame, first_day: str, last_day: str) -> DataFrame:
    """One row with the four counts over the days from ``first_day`` to ``last_day``, both included."""
    return summaries.where(F.col("day").between(first_day, last_day)).agg(*map(counted, COUNTS))


def rolling_coverage(summaries: DataFrame, period_days: int = 30) -> DataFrame:
    """The four counts for each day with transfers, over the ``period_days`` days that end with it."""
    reached = F.explode(F.sequence(F.col("day"), F.date_add("day", period_days - 1))).alias("day")
    spread = summaries.select(reached, *COUNTS).join(summaries.select("day"), "day", "left_semi")
    return spread.groupBy("day").agg(*map(counted, COUNTS))
