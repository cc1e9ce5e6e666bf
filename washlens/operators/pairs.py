"""The pair table: one row per (asset, seller) with its count, smallest resale gap and price drift.

A *repeat pair* has two or more transfers. Its *gap* is the difference between consecutive
positions of its transfers; a *flagged* pair has a smallest gap of at most ``max_gap``
(default 3, inclusive): in an unbroken ownership chain gap 1 is a self-transfer, gap 2 is
A→B→A and gap 3 is A→B→C→A, each followed by A sending again. A flag is a heuristic, not proof.

The pair table is reduced directly from the timeline layout of ``washlens.operators.timeline``:
gaps are taken with ``lag`` inside each ``(asset, slice, seller)`` group and aggregated, which
needs no shuffle beyond the timeline's own. Pairs of hot tokens span several slices; only
their per-slice rows (a small table) are shuffled to combine slices, adding the gap across
each slice boundary. No per-pair list is built on this path.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType

from washlens.functions.keys import ASSET, PAIR
from washlens.operators.timeline import (
    DEFAULT_ROWS_PER_BUCKET,
    NORMALIZED_COLUMNS,
    SLICE,
    Timeline,
    build_timeline,
    sequence_repeat_sales,
)
from washlens.plans.session import stored
from washlens.sources.ledger import PRICE_TYPE

DEFAULT_MAX_GAP = 3

PAIR_SUMMARY_COLUMNS = [
    "nft_address",
    "token_id",
    "from_address",
    "sender_count",
    "min_gap",
    "first_transaction_value",
    "last_transaction_value",
    "value_change",
]


def _slice_pairs(tl: Timeline) -> DataFrame:
    """One row per (asset, slice, seller): count, first/last local position, inner gap, prices."""
    wp = Window.partitionBy(*SLICE, "from_address").orderBy("_lpos")
    gaps = tl.rows.withColumn("_gap", F.col("_lpos") - F.lag("_lpos").over(wp))
    return gaps.groupBy(*ASSET, "_b", "from_address", "_hot").agg(
        F.count(F.lit(1)).alias("_cnt"),
        F.min("_lpos").alias("_lo"),
        F.max("_lpos").alias("_hi"),
        F.min("_gap").alias("_g"),
        F.min_by("transaction_value", "_lpos").alias("_pf"),
        F.max_by("transaction_value", "_lpos").alias("_pl"),
    )


def _finish(df: DataFrame) -> DataFrame:
    return df.select(
        *PAIR,
        F.col("sender_count").cast(LongType()).alias("sender_count"),
        F.col("min_gap").cast(IntegerType()).alias("min_gap"),
        F.col("first_transaction_value").cast(PRICE_TYPE).alias("first_transaction_value"),
        F.col("last_transaction_value").cast(PRICE_TYPE).alias("last_transaction_value"),
        (F.col("last_transaction_value") - F.col("first_transaction_value")).alias("value_change"),
    )


def _placed_pieces(tl: Timeline) -> tuple[DataFrame, DataFrame]:
    """The per-slice rows of ``_slice_pairs``: those of whole tokens, and those of hot tokens with their place.

    The ledger is read once for both. Rows of hot tokens get ``_off``, the transfers in earlier
    slices (the sum of those slices' rows), and ``_across``, the gap to the seller's last send in an
    earlier slice.
    """
    pieces = stored(_slice_pairs(tl), "slice-pairs")
    hot = pieces.where("_hot")
    counts = hot.groupBy(*ASSET, "_b").agg(F.sum("_cnt").alias("_n"))
    earlier = Window.partitionBy(*ASSET).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*[F.col(c).alias(f"_o_{c}") for c in [*ASSET, "_b"]], F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_off"))
    # One row per slice: bounded by the number of slices.
    same = [hot[c].eqNullSafe(offsets[f"_o_{c}"]) for c in [*ASSET, "_b"]]
    placed = hot.join(F.broadcast(offsets), reduce(and_, same)).select(*hot.columns, "_off")
    before = F.lag(F.col("_hi") + F.col("_off")).over(Window.partitionBy(*PAIR).orderBy("_b"))
    return pieces.where("NOT _hot"), placed.withColumn("_across", F.col("_lo") + F.col("_off") - before)


def pair_summary_from_timeline(tl: Timeline) -> DataFrame:
    light, hot = _placed_pieces(tl) if tl.has_hot else (_slice_pairs(tl), None)
    light = light.select(
        *PAIR,
        F.col("_cnt").alias("sender_count"),
        F.col("_g").alias("min_gap"),
        F.col("_pf").alias("first_transaction_value"),
        F.col("_pl").alias("last_transaction_value"),
    )
    if hot is None:
        return _finish(light)
    hot = hot.groupBy(*PAIR).agg(
        F.sum("_cnt").alias("sender_count"),
        F.least(F.min("_g"), F.min("_across")).alias("min_gap"),
        F.min_by("_pf", "_b").alias("first_transaction_value"),
        F.max_by("_pl", "_b").alias("last_transaction_value"),
    )
    return _finish(light.unionByName(hot))


def pair_summary(ledger: DataFrame, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Every (asset, seller) pair, one-time sellers included, from which all reports follow.

    Columns: nft_address, token_id, from_address, sender_count (its transfers), min_gap (NULL
    for a single transfer), first_transaction_value and last_transaction_value (prices at its
    earliest and latest transfer in asset order; NULL if that price is NULL) and value_change
    (last minus first, exact, ``decimal(33,0)``).
    """
    return pair_summary_from_timeline(build_timeline(ledger, rows_per_bucket))


def repeat_pairs(pairs: DataFrame) -> DataFrame:
    """Pairs with at least two transfers."""
    return pairs.where(F.col("sender_count") > 1)


def flagged(pairs: DataFrame, max_gap: int = DEFAULT_MAX_GAP) -> DataFrame:
    """Pairs whose smallest gap is at most ``max_gap`` (one-time pairs have none)."""
    return pairs.where(F.col("min_gap") <= F.lit(max_gap))


def min_resale_gap(ledger: DataFrame, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """For each repeat pair, the smallest difference between consecutive positions (at least 1)."""
    return repeat_pairs(pair_summary(ledger, rows_per_bucket)).select(*PAIR, "min_gap")


def short_cycles(
    ledger: DataFrame, max_gap: int = DEFAULT_MAX_GAP, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET
) -> DataFrame:
    """The detector: repeat pairs whose seller sent the token again within ``max_gap`` transfers."""
    return flagged(pair_summary(ledger, rows_per_bucket), max_gap).select(*PAIR, "min_gap", "sender_count")


def value_change(ledger: DataFrame, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Price drift of each repeat pair: last price minus first, exact to the unit."""
    return repeat_pairs(pair_summary(ledger, rows_per_bucket)).select(
        *PAIR, "first_transaction_value", "last_transaction_value", "value_change"
    )


def gaining_pairs_from(pairs: DataFrame) -> DataFrame:
    return repeat_pairs(pairs).where(F.col("value_change") > 0)


def gaining_pairs(ledger: DataFrame, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Repeat pairs whose price strictly rose between the seller's first and last send."""
    return gaining_pairs_from(pair_summary(ledger, rows_per_bucket)).select(
        *PAIR, "first_transaction_value", "last_transaction_value", "value_change"
    )


# ---------------------------------------------------------------------------------------------
# Short resales: the individual transfers that make a pair short-cycled, for trends over time.


def short_resales(
    ledger: DataFrame, max_gap: int = DEFAULT_MAX_GAP, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET
) -> DataFrame:
    """Every transfer sent within ``max_gap`` transfers of the same seller's previous send of the
    same token: pair, ``row_number`` (its position), ``gap`` and ``timestamp``.

    A pair is flagged exactly when it has at least one such resale.
    """
    close = pair_transfers(ledger, rows_per_bucket).where(F.col("gap") <= F.lit(max_gap))
    return close.select(*PAIR, "row_number", "gap", "timestamp")


def month_of(seconds: str = "timestamp") -> F.Column:
    """First day of the UTC calendar month of a Unix time in seconds (independent of the session
    time zone)."""
    day = F.date_from_unix_date(F.floor(F.col(seconds) / F.lit(86400)).cast(IntegerType()))
    return F.trunc(day, "month")


def short_resales_by_month(
    ledger: DataFrame, max_gap: int = DEFAULT_MAX_GAP, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET
) -> DataFrame:
    """Per UTC month of the resale (NULL for a NULL time): short resales, distinct sellers and
    distinct tokens among them (a NULL seller or token id counts as one value)."""
    events = short_resales(ledger, max_gap, rows_per_bucket)
    return events.groupBy(month_of().alias("month")).agg(
        F.count(F.lit(1)).cast(LongType()).alias("short_resales"),
        F.count_distinct(F.struct(F.col("from_address"))).cast(LongType()).alias("sellers"),
        F.count_distinct(F.struct(*[F.col(c) for c in ASSET])).cast(LongType()).alias("assets"),
    )


# ---------------------------------------------------------------------------------------------
# Pair histories as rows: they stay usable however long one pair's history is.


def pair_transfers(ledger: DataFrame, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Every transfer with its place in its token's and in its pair's history.

    Adds to the normalized columns ``row_number`` (position in the token's history),
    ``sale_number`` (rank among the pair's own transfers), ``gap`` (to the pair's previous transfer;
    NULL for the first) and the pair's ``sender_count`` and ``min_gap``. Within a slice all of these
    come from the timeline's own partitioning. For a hot token, one row per slice and seller says
    what came before the slice, so no task sorts a hot token or pair whole.
    """
    tl = build_timeline(ledger, rows_per_bucket)
    mine = Window.partitionBy(*SLICE, "from_address")
    ordered = mine.orderBy("_lpos")
    rows = tl.rows.withColumns(
        {"_gap": F.col("_lpos") - F.lag("_lpos").over(ordered), "_k": F.row_number().over(ordered), "_cnt": F.count(F.lit(1)).over(mine)}
    ).withColumn("_g", F.min("_gap").over(mine))
    light = rows if not tl.has_hot else rows.where(~F.col("_hot"))
    columns = ["row_number", "sale_number", "gap", "min_gap"]

    def finished(df: DataFrame, position, sale, gap, count, least) -> DataFrame:
        numbers = [c.cast(IntegerType()).alias(n) for c, n in zip((position, sale, gap, least), columns)]
        return df.select(*NORMALIZED_COLUMNS, *numbers, count.cast(LongType()).alias("sender_count"))

    whole = finished(light, F.col("_lpos"), F.col("_k"), F.col("_gap"), F.col("_cnt"), F.col("_g"))
    if not tl.has_hot:
        return whole
    pieces = _placed_pieces(tl)[1]
    pair = Window.partitionBy(*PAIR)
    earlier = pair.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    pieces = pieces.select(
        *[F.col(c).alias(f"_p_{c}") for c in [*PAIR, "_b"]],
        "_off",
        "_across",
        F.coalesce(F.sum("_cnt").over(earlier), F.lit(0)).alias("_before"),
        F.sum("_cnt").over(pair).alias("_total"),
        F.min(F.least("_g", "_across")).over(pair).alias("_least"),
    )
    hot = rows.where(F.col("_hot"))
    same = [hot[c].eqNullSafe(pieces[f"_p_{c}"]) for c in [*PAIR, "_b"]]
    joined = hot.join(pieces, reduce(and_, same))
    gap = F.coalesce("_gap", "_across")
    return whole.unionByName(
        finished(joined, F.col("_lpos") + F.col("_off"), F.col("_k") + F.col("_before"), gap, F.col("_total"), F.col("_least"))
    )


def pair_history_rows(ledger: DataFrame, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Each repeat pair's history, one row per transfer, with position and price."""
    repeat = pair_transfers(ledger, rows_per_bucket).where(F.col("sender_count") > 1)
    return repeat.select(*PAIR, "sale_number", "row_number", "transaction_value")


def flagged_transfers(
    ledger: DataFrame, max_gap: int = DEFAULT_MAX_GAP, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET
) -> DataFrame:
    """Every transfer of each flagged pair, those with larger gaps included, for reviewing the flag."""
    found = pair_transfers(ledger, rows_per_bucket).where(F.col("min_gap") <= F.lit(max_gap))
    return found.select(*NORMALIZED_COLUMNS, "row_number", "gap", "min_gap")


# ---------------------------------------------------------------------------------------------
# Pair histories as lists: the positions and prices of each repeat pair, as lists.
#
# A list holds one pair's whole history, so its size is that of the pair. Rows are picked first, so no
# list is built for a pair that isn't reported.


def _listed(rows: DataFrame) -> DataFrame:
    """One row per pair of ``rows``, with its positions and prices as lists in order."""
    item = F.struct("row_number", "transaction_value")
    items = rows.groupBy(*PAIR).agg(
        F.count(F.lit(1)).alias("sender_count"), F.min("min_gap").alias("min_gap"), F.array_sort(F.collect_list(item)).alias("_items")
    )
    return items.select(
        *PAIR,
        F.col("_items.row_number").cast(ArrayType(IntegerType())).alias("row_number_list"),
        "sender_count",
        F.filter("_items.transaction_value", lambda v: v.isNotNull()).alias("transaction_value_list"),
        F.element_at("_items", 1)["transaction_value"].alias("first_transaction_value"),
        F.element_at("_items", -1)["transaction_value"].alias("last_transaction_value"),
        "min_gap",
    )


HISTORY_COLUMNS = [
    "nft_address",
    "token_id",
    "from_address",
    "row_number_list",
    "sender_count",
    "transaction_value_list",
    "first_transaction_value",
    "last_transaction_value",
]


def pair_history(ledger: DataFrame, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Each repeat pair with its positions in the token's full history and its prices in order.

    ``transaction_value_list`` leaves NULL prices out; first and last price keep them.
    """
    return _listed(pair_transfers(ledger, rows_per_bucket).where("sender_count > 1")).select(*HISTORY_COLUMNS)


def repeat_pair_history(ledger: DataFrame, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """The same summary with positions counted among repeat-pair transfers only.

    This is the repeat-sale analysis's view: one-time sellers are removed before numbering, so
    its positions are denser than the full history and are never used for the gap test.
    """
    rows = sequence_repeat_sales(ledger, rows_per_bucket).withColumn("min_gap", F.lit(None).cast(IntegerType()))
    return _listed(rows).select(*HISTORY_COLUMNS)


def flagged_pair_history(
    ledger: DataFrame, max_gap: int = DEFAULT_MAX_GAP, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET
) -> DataFrame:
    """Full history of each flagged pair, for reviewing why a seller was flagged."""
    return _listed(pair_transfers(ledger, rows_per_bucket).where(F.col("min_gap") <= F.lit(max_gap))).select(
        *PAIR,
        "row_number_list",
        "min_gap",
        "sender_count",
        "transaction_value_list",
        (F.col("last_transaction_value") - F.col("first_transaction_value")).alias("value_change"),
    )


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB dialect, over a view ``transfers``) stating what the pair operators
# return; the tests compare each operator with it.

def pair_table_sql(source: str = "transfers") -> str:
    """The pair table as a DuckDB ``WITH`` prefix (ending in a CTE ``pairs``) over ``source``."""
    return f"""
WITH positioned AS (
    SELECT *, row_number() OVER (
        PARTITION BY nft_address, token_id
        ORDER BY "timestamp" NULLS FIRST, block_number NULLS FIRST, event_id NULLS FIRST) AS rn
    FROM {source}
), gapped AS (
    SELECT *, rn - lag(rn) OVER (PARTITION BY nft_address, token_id, from_address ORDER BY rn) AS gap
    FROM positioned
), pairs AS (
    SELECT nft_address, token_id, from_address,
           count(*)::BIGINT AS sender_count,
           min(gap)::INTEGER AS min_gap,
           arg_min_null(transaction_value, rn) AS first_transaction_value,
           arg_max_null(transaction_value, rn) AS last_transaction_value,
           (arg_max_null(transaction_value, rn) - arg_min_null(transaction_value, rn))::DECIMAL(33,0) AS value_change,
           list(rn::INTEGER ORDER BY rn) AS row_number_list,
           list(transaction_value ORDER BY rn) FILTER (WHERE transaction_value IS NOT NULL) AS price_list
    FROM gapped
    GROUP BY nft_address, token_id, from_address
)
"""


PAIR_TABLE_SQL = pair_table_sql()

PAIR_SUMMARY_SQL = PAIR_TABLE_SQL + """
SELECT nft_address, token_id, from_address, sender_count, min_gap,
       first_transaction_value, last_transaction_value, value_change
FROM pairs
"""

MIN_RESALE_GAP_SQL = PAIR_TABLE_SQL + """
SELECT nft_address, token_id, from_address, min_gap FROM pairs WHERE sender_count > 1
"""

SHORT_CYCLES_SQL = PAIR_TABLE_SQL + """
SELECT nft_address, token_id, from_address, min_gap, sender_count FROM pairs WHERE min_gap <= 3
"""

VALUE_CHANGE_SQL = PAIR_TABLE_SQL + """
SELECT nft_address, token_id, from_address, first_transaction_value, last_transaction_value, value_change
FROM pairs WHERE sender_count > 1
"""

GAINING_PAIRS_SQL = PAIR_TABLE_SQL + """
SELECT nft_address, token_id, from_address, first_transaction_value, last_transaction_value, value_change
FROM pairs WHERE sender_count > 1 AND value_change > 0
"""

PAIR_HISTORY_SQL = PAIR_TABLE_SQL + """
SELECT nft_address, token_id, from_address, row_number_list, sender_count,
       coalesce(price_list, []::DECIMAL(32,0)[]) AS transaction_value_list,
       first_transaction_value, last_transaction_value
FROM pairs WHERE sender_count > 1
"""

FLAGGED_PAIR_HISTORY_SQL = PAIR_TABLE_SQL + """
SELECT nft_address, token_id, from_address, row_number_list, min_gap, sender_count,
       coalesce(price_list, []::DECIMAL(32,0)[]) AS transaction_value_list, value_change
FROM pairs WHERE min_gap <= 3
"""

REPEAT_PAIR_HISTORY_SQL = """
WITH counted AS (
    SELECT *, count(*) OVER (PARTITION BY nft_address, token_id, from_address) AS sender_count FROM transfers
), kept AS (
    SELECT *, row_number() OVER (
        PARTITION BY nft_address, token_id
        ORDER BY "timestamp" NULLS FIRST, block_number NULLS FIRST, event_id NULLS FIRST) AS rn
    FROM counted WHERE sender_count > 1
)
SELECT nft_address, token_id, from_address,
       list(rn::INTEGER ORDER BY rn) AS row_number_list,
       count(*)::BIGINT AS sender_count,
       coalesce(list(transaction_value ORDER BY rn) FILTER (WHERE transaction_value IS NOT NULL),
                []::DECIMAL(32,0)[]) AS transaction_value_list,
       arg_min_null(transaction_value, rn) AS first_transaction_value,
       arg_max_null(transaction_value, rn) AS last_transaction_value
FROM kept
GROUP BY nft_address, token_id, from_address
"""

PAIR_HISTORY_ROWS_SQL = PAIR_TABLE_SQL + """
SELECT nft_address, token_id, from_address,
       (row_number() OVER (PARTITION BY nft_address, token_id, from_address ORDER BY rn))::INTEGER AS sale_number,
       rn::INTEGER AS row_number, transaction_value
FROM gapped
QUALIFY count(*) OVER (PARTITION BY nft_address, token_id, from_address) > 1
"""

FLAGGED_TRANSFERS_SQL = PAIR_TABLE_SQL + """
SELECT * FROM (
    SELECT event_id, block_number, nft_address, token_id, from_address, to_address, transaction_value, "timestamp",
           rn::INTEGER AS row_number, gap::INTEGER AS gap,
           (min(gap) OVER (PARTITION BY nft_address, token_id, from_address))::INTEGER AS min_gap
    FROM gapped)
WHERE min_gap <= 3
"""

SHORT_RESALES_SQL = """
WITH positioned AS (
    SELECT *, row_number() OVER (
        PARTITION BY nft_address, token_id
        ORDER BY "timestamp" NULLS FIRST, block_number NULLS FIRST, event_id NULLS FIRST) AS rn
    FROM transfers
), gapped AS (
    SELECT *, rn - lag(rn) OVER (PARTITION BY nft_address, token_id, from_address ORDER BY rn) AS gap
    FROM positioned
)
SELECT nft_address, token_id, from_address, rn::INTEGER AS row_number, gap::INTEGER AS gap, "timestamp"
FROM gapped WHERE gap <= 3
"""

SHORT_RESALES_BY_MONTH_SQL = f"""
WITH e AS ({SHORT_RESALES_SQL})
SELECT CAST(date_trunc('month', DATE '1970-01-01' + CAST(floor("timestamp" / 86400) AS INTEGER)) AS DATE) AS month,
       count(*)::BIGINT AS short_resales,
       count(DISTINCT {{'s': from_address}})::BIGINT AS sellers,
       count(DISTINCT {{'n': nft_address, 't': token_id}})::BIGINT AS assets
FROM e
GROUP BY 1
"""
