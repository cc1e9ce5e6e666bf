"""What sellers earned: each sale matched with what its seller had paid for the token."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from washlens.functions.keys import ASSET
from washlens.operators.history import HISTORY_SQL, SLICE_ROWS, slice_of

AMOUNT = "decimal(38,0)"
WALLET = [*ASSET, "wallet"]


def match_purchases(history: DataFrame, slice_rows: int = SLICE_ROWS) -> DataFrame:
    """Every transfer that has a seller, with ``purchase`` and ``profit``.

    ``purchase`` (``position, event_id, transaction_value``) is the latest earlier transfer of the
    token to that seller, NULL if there is none. ``profit`` is the transfer's price minus that of the
    purchase, NULL without one or without both prices. Columns that the history has besides stay.

    Each wallet's purchases and sales of a token are read in order within slices of the token's
    history. What a wallet last bought in earlier slices is handed on by one row per wallet and slice.
    """
    bought = F.struct("position", "event_id", "transaction_value")
    nothing = F.lit(None).cast(f"struct<position: bigint, event_id: string, transaction_value: {dict(history.dtypes)['transaction_value']}>")
    # A transfer to oneself sells before it buys.
    sides = F.array(
        F.struct(F.col("seller").alias("wallet"), F.lit(0).alias("side"), nothing.alias("bought")),
        F.struct(F.col("buyer").alias("wallet"), F.lit(1).alias("side"), bought.alias("bought")),
    )
    sliced = history.withColumn("_slice", slice_of(F.col("position"), slice_rows))
    events = sliced.select("*", F.inline(sides)).where("wallet IS NOT NULL")
    before = Window.partitionBy(*WALLET, "_slice").orderBy("position", "side").rowsBetween(Window.unboundedPreceding, -1)
    sales = events.withColumn("purchase", F.last("bought", ignorenulls=True).over(before)).where("side = 0").drop("wallet", "side", "bought")

    # Only tokens with more than one slice have anything to hand on.
    long_tokens = sliced.where("_slice > 0").select(*[F.col(c).alias(f"_{c}") for c in ASSET]).distinct()
    long_events = events.join(long_tokens, [events[c].eqNullSafe(long_tokens[f"_{c}"]) for c in ASSET], "left_semi")
    latest = long_events.groupBy(*WALLET, "_slice").agg(F.max("bought").alias("bought"))
    earlier = Window.partitionBy(*WALLET).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    handed = latest.withColumn("handed_on", F.last("bought", ignorenulls=True).over(earlier)).where("handed_on IS NOT NULL")
    handed = handed.select(*[F.col(c).alias(f"_{c}") for c in WALLET], F.col("_slice").alias("_into"), "handed_on")

    open_sales = sales.where("purchase IS NULL AND _slice > 0")
    same = [open_sales[c].eqNullSafe(handed[f"_{c}"]) for c in ASSET]
    found = open_sales.join(handed, [*same, open_sales["seller"] == handed["_wallet"], open_sales["_slice"] == handed["_into"]], "left")
    found = found.withColumn("purchase", F.col("handed_on")).select(*sales.columns)
    matched = sales.where("purchase IS NOT NULL OR _slice = 0").unionByName(found).drop("_slice")
    return matched.withColumn("profit", F.col("transaction_value") - F.col("purchase.transaction_value"))


def profit_per_seller(matched: DataFrame) -> DataFrame:
    """What each seller with a profit or loss earned, in total and on tokens that it resold quickly.

    Takes matched purchases with ``resold_in`` (see ``mark_cycles``). A seller is flagged on a token
    if any two of its transfers there are that close, with or without a profit.
    """
    per_token = matched.groupBy(*ASSET, "seller").agg(
        F.count("profit").alias("sales"), F.sum("profit").alias("profit"), F.bool_or(F.col("resold_in").isNotNull()).alias("flagged")
    )
    per_seller = per_token.groupBy("seller").agg(
        F.sum("sales").alias("sale_count"),
        F.sum("profit").cast(AMOUNT).alias("total_profit"),
        F.sum(F.when(F.col("flagged"), F.col("sales")).otherwise(0)).alias("flagged_sale_count"),
        F.coalesce(F.sum(F.when(F.col("flagged"), F.col("profit"))), F.lit(0)).cast(AMOUNT).alias("flagged_profit"),
    )
    return per_seller.where("sale_count > 0").withColumnRenamed("seller", "from_address")


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB dialect, over a view ``transfers``).

PROFIT_PER_SELLER_SQL = HISTORY_SQL + """
, tokens AS (SELECT * FROM history WHERE token_id IS NOT NULL AND seller IS NOT NULL)
, bought AS (
    SELECT s.nft_address, s.token_id, s.position, s.seller, s.transaction_value, max(b.position) AS at
    FROM tokens s LEFT JOIN history b
      ON b.nft_address = s.nft_address AND b.token_id = s.token_id AND b.buyer = s.seller AND b.position < s.position
    GROUP BY ALL
), matched AS (
    SELECT s.nft_address, s.token_id, s.seller, s.transaction_value - b.transaction_value AS profit,
           s.position - lag(s.position) OVER (PARTITION BY s.nft_address, s.token_id, s.seller ORDER BY s.position) AS gap
    FROM bought s LEFT JOIN history b ON b.nft_address = s.nft_address AND b.token_id = s.token_id AND b.position = s.at
), per_token AS (
    SELECT seller, count(profit) AS sales, sum(profit) AS profit, coalesce(min(gap) <= 3, false) AS flagged
    FROM matched GROUP BY nft_address, token_id, seller
)
SELECT seller AS from_address, sum(sales)::BIGINT AS sale_count, sum(profit)::DECIMAL(38,0) AS total_profit,
       coalesce(sum(sales) FILTER (WHERE flagged), 0)::BIGINT AS flagged_sale_count,
       coalesce(sum(profit) FILTER (WHERE flagged), 0)::DECIMAL(38,0) AS flagged_profit
FROM per_token GROUP BY seller HAVING sum(sales) > 0
"""
