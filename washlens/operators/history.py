"""Token histories: every event once, numbered, with what happens a few transfers before and after.

``token_history`` is the starting point of the analyses that look at a transfer's neighbours. Since
positions have no gaps, later steps deal a token's rows into slices of equal length by position. So
a token with any share of all transfers is spread evenly over tasks, whenever it traded.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from washlens.functions.keys import ASSET
from washlens.operators.cleaning import dedup_stored_transfers
from washlens.operators.timeline import DEFAULT_ROWS_PER_BUCKET, positioned_transfers

#: Transfers of one token that a task looks at together.
SLICE_ROWS = 1_000_000
DEFAULT_MAX_GAP = 3

HISTORY_COLUMNS = [*ASSET, "position", "event_id", "block_number", "timestamp", "seller", "buyer", "transaction_value"]


def token_history(ledger: DataFrame, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Each event's first arrival with its ``position`` in its token's history, from 1.

    Tokens are matched exactly and a NULL token id is a token of its own. ``seller`` and ``buyer``
    are the wallets in lower case. Delivering records again changes nothing.
    """
    rows = positioned_transfers(dedup_stored_transfers(ledger), rows_per_bucket, sample_from=ledger)
    return rows.select(
        *ASSET,
        "position",
        "event_id",
        "block_number",
        "timestamp",
        F.lower("from_address").alias("seller"),
        F.lower("to_address").alias("buyer"),
        "transaction_value",
    )


def slice_of(position: Column, slice_rows: int) -> Column:
    """The slice that a position belongs to, from 0."""
    return F.floor((position - 1) / F.lit(slice_rows)).cast("long")


def mark_cycles(
    history: DataFrame, max_gap: int = DEFAULT_MAX_GAP, null_is_seller: bool = False, slice_rows: int = SLICE_ROWS
) -> DataFrame:
    """Adds ``resold_in`` and ``in_cycle`` to a history.

    ``resold_in`` says how many transfers later the same seller sends the token again, if that is at
    most ``max_gap``. ``in_cycle`` is true from a send up to the transfer before such a resale. With
    ``null_is_seller``, transfers without a seller count as one seller's.

    Rows near the edge of a slice are also copied to the next one, which then sees all neighbours.
    """
    if slice_rows <= max_gap:
        raise ValueError("a slice must be longer than the largest gap")
    near = [slice_of(F.greatest(F.lit(1), F.col("position") + d), slice_rows) for d in (-max_gap, 0, max_gap)]
    dealt = history.withColumn("_slice", F.explode(F.array_distinct(F.array(*near))))
    order = Window.partitionBy(*ASSET, "_slice").orderBy("position")

    def sends_again(d: int) -> Column:
        later = F.lead("seller", d).over(order)
        if null_is_seller:
            return F.lead("position", d).over(order).isNotNull() & later.eqNullSafe(F.col("seller"))
        return later == F.col("seller")

    resold = F.coalesce(*[F.when(sends_again(d), d) for d in range(1, max_gap + 1)])
    marked = dealt.withColumn("resold_in", resold)
    covered = [F.coalesce(F.lag("resold_in", d).over(order) > d, F.lit(False)) for d in range(1, max_gap)]
    in_cycle = reduce(Column.__or__, covered, F.col("resold_in").isNotNull())
    return marked.withColumn("in_cycle", in_cycle).where(F.col("_slice") == slice_of(F.col("position"), slice_rows)).drop("_slice")


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB dialect, over a view ``transfers``).

#: A ``WITH`` prefix ending in ``history``; the tests of the operators above build on it.
HISTORY_SQL = """
WITH first_arrivals AS (
    SELECT * FROM transfers
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingested_at NULLS FIRST) = 1
), history AS (
    SELECT nft_address, token_id,
           row_number() OVER (
               PARTITION BY nft_address, token_id
               ORDER BY "timestamp" NULLS FIRST, block_number NULLS FIRST, event_id NULLS FIRST
           ) AS position,
           event_id, block_number, "timestamp", lower(from_address) AS seller, lower(to_address) AS buyer, transaction_value
    FROM first_arrivals
)
"""
