"""How much of a contract's traded value lies in short resale cycles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from washlens.operators.history import HISTORY_SQL

AMOUNT = "decimal(38,0)"


def wash_volume(marked: DataFrame) -> DataFrame:
    """One row per token contract of a history with ``in_cycle`` (see ``mark_cycles``).

    A transfer inside several overlapping cycles counts once. Sums are exact; NULL prices add 0.
    ``wash_value_share`` is NULL if nothing was paid at all.
    """
    value = F.coalesce("transaction_value", F.lit(0))
    sums = marked.groupBy("nft_address").agg(
        F.count("*").alias("transfer_count"),
        F.count_if("in_cycle").alias("wash_transfer_count"),
        F.sum(value).cast(AMOUNT).alias("traded_value"),
        F.sum(F.when(F.col("in_cycle"), value).otherwise(0)).cast(AMOUNT).alias("wash_value"),
    )
    share = F.when(F.col("traded_value") != 0, F.col("wash_value").cast("double") / F.col("traded_value").cast("double"))
    return sums.withColumn("wash_value_share", share)


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB dialect, over a view ``transfers``).

WASH_VOLUME_SQL = HISTORY_SQL + """
, cycles AS (
    SELECT nft_address, token_id, position AS p, lead(position) OVER (PARTITION BY nft_address, token_id, seller ORDER BY position) AS q
    FROM history
), marked AS (
    SELECT h.*, EXISTS (
        SELECT 1 FROM cycles c
        WHERE c.nft_address = h.nft_address AND c.token_id IS NOT DISTINCT FROM h.token_id
          AND c.q - c.p <= 3 AND h.position >= c.p AND h.position < c.q
    ) AS wash
    FROM history h
)
SELECT nft_address, count(*) AS transfer_count, count(*) FILTER (WHERE wash) AS wash_transfer_count,
       coalesce(sum(transaction_value), 0)::DECIMAL(38,0) AS traded_value,
       coalesce(sum(transaction_value) FILTER (WHERE wash), 0)::DECIMAL(38,0) AS wash_value,
       CASE WHEN sum(transaction_value) <> 0
            THEN coalesce(sum(transaction_value) FILTER (WHERE wash), 0)::DOUBLE / sum(transaction_value)::DOUBLE END AS wash_value_share
FROM marked GROUP BY nft_address
"""
