"""Trading bursts: periods in which a token changes hands in quick succession."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from washlens.functions.keys import ASSET
from washlens.operators.cleaning import dedup_transfers
from washlens.operators.history import HISTORY_SQL

#: Seconds without a transfer that end a burst.
MAX_PAUSE = 86_400
AMOUNT = "decimal(38,0)"


def trading_bursts(ledger: DataFrame, max_pause: int = MAX_PAUSE) -> DataFrame:
    """One row per burst of at least two transfers of a token, none more than ``max_pause`` seconds after the last.

    ``seller_count`` counts distinct sellers (case ignored) and ``resale_count`` the transfers that
    they sent after their first in the burst. Each event counts once; transfers without token id or
    time don't count, and those without seller are no resales.

    Transfers are first added up per period of ``max_pause`` seconds, which never spans two bursts. Only
    one row per token and period is then read in order, so a token's trades don't meet in one task.
    """
    transfers = dedup_transfers(ledger).dropna(subset=["token_id", "timestamp"])
    period = F.floor(F.col("timestamp") / F.lit(max_pause)).alias("period")
    sums = transfers.groupBy(*ASSET, period, F.lower("from_address").alias("seller")).agg(
        F.count("*").alias("n"), F.sum("transaction_value").alias("value"), F.min("timestamp").alias("first"), F.max("timestamp").alias("last")
    )
    periods = sums.groupBy(*ASSET, "period").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    order = Window.partitionBy(*ASSET).orderBy("period")
    follows = F.coalesce(F.col("first") - F.lag("last").over(order) <= max_pause, F.lit(False))
    starts = periods.withColumn("opens", F.when(~follows, F.col("first"))).select(
        *ASSET, "period", F.last("opens", ignorenulls=True).over(order).alias("burst_start")
    )
    sellers = sums.join(starts, [*ASSET, "period"]).groupBy(*ASSET, "burst_start", "seller").agg(
        F.sum("n").alias("n"), F.sum("value").alias("value"), F.max("last").alias("last")
    )
    bursts = sellers.groupBy(*ASSET, "burst_start").agg(
        F.max("last").alias("burst_end"),
        F.sum("n").alias("transfer_count"),
        F.count("seller").alias("seller_count"),
        F.coalesce(F.sum(F.when(F.col("seller").isNotNull(), F.col("n") - 1)), F.lit(0)).alias("resale_count"),
        F.coalesce(F.sum("value"), F.lit(0)).cast(AMOUNT).alias("traded_value"),
    )
    return bursts.where("transfer_count > 1")


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB dialect, over a view ``transfers``).

TRADING_BURSTS_SQL = HISTORY_SQL + f"""
, timed AS (SELECT * FROM history WHERE token_id IS NOT NULL AND "timestamp" IS NOT NULL)
, steps AS (
    SELECT *, coalesce("timestamp" - lag("timestamp") OVER (PARTITION BY nft_address, token_id ORDER BY position) > {MAX_PAUSE}, true) AS opens FROM timed
), numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY nft_address, token_id ORDER BY position) AS burst FROM steps
)
SELECT nft_address, token_id, min("timestamp") AS burst_start, max("timestamp") AS burst_end, count(*) AS transfer_count,
       count(DISTINCT seller) AS seller_count, count(seller) - count(DISTINCT seller) AS resale_count,
       coalesce(sum(transaction_value), 0)::DECIMAL(38,0) AS traded_value
FROM numbered GROUP BY nft_address, token_id, burst HAVING count(*) > 1
"""
