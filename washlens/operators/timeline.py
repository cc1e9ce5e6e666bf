"""Asset timelines: the position of every transfer in its token's time order.

A position is the 1-based rank of a transfer among all transfers of its asset, ordered by
``timestamp`` (NULL first), ``block_number`` and ``event_id``.

Skew. One token can hold a large share of all transfers, and a plain
``row_number().over(Window.partitionBy(asset))`` sorts such a token in a single task. The timeline
is therefore built in *buckets*: a token with more than ``rows_per_bucket`` transfers (a hot
token) is cut into slices ``_b`` of about that many rows, each slice is numbered on its own, and a
slice's position offset is the number of the token's transfers in earlier slices. Slices are
monotone in the order, so ``position = offset(_b) + local position``.

The cuts between slices are places in the full order, taken at even ranks of a sample of the token's
transfers. So slices have similar sizes also if a token trades in bursts, if thousands of transfers
share one second, or if many have no time. A transfer finds its slice by a binary search over its
token's cuts. Every token above the limit is cut. The limit itself grows with the ledger, so that
there are never more than ``2 * MAX_SLICES`` slices and their tables stay small enough to broadcast.
All other tokens form a single slice ``_b = 0`` with offset 0. The whole timeline costs one shuffle
of the ledger, keyed by ``(asset, _b)``, and every per-pair step downstream reuses that partitioning.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark import StorageLevel
from pyspark.sql.types import IntegerType, LongType, StringType

from washlens.functions.keys import ASSET, ORDER, PAIR, SELLER, order_columns, order_struct
from washlens.sources.ledger import PRICE_TYPE

NORMALIZED_COLUMNS = [
    "event_id",
    "block_number",
    "nft_address",
    "token_id",
    "from_address",
    "to_address",
    "transaction_value",
    "timestamp",
]

# The columns that define a transfer's place in its token's history.
CUT = ORDER[:3]

# Partition key of the timeline: the token and its slice. ``_hot`` depends on the token only, so
# adding it changes no partition; it lets a filter on ``_hot`` (the light and hot paths of the pair
# table) move below the windows and the shuffle, so each row is shuffled once, on one path.
SLICE = [*ASSET, "_b", "_hot"]

# A token with more transfers than this is split into time slices of about this many rows.
DEFAULT_ROWS_PER_BUCKET = 1_000_000
# Beyond this many slices' worth of rows, slices become longer instead of more numerous.
MAX_SLICES = 100_000
# Hot tokens are found from a sample holding about this many rows per slice of a token.
SAMPLE_ROWS_PER_BUCKET = 200
SAMPLE_SEED = 17


def normalize_transfers(ledger: DataFrame) -> DataFrame:
    """Project the ledger to the analysed columns with exact prices and 64-bit times.

    Strings are kept as delivered (no trimming or case folding); rows are neither added nor
    dropped. ``transaction_value`` becomes ``decimal(32,0)`` and ``timestamp`` and
    ``block_number`` become ``bigint``.
    """
    return ledger.select(
        F.col("event_id").cast(StringType()).alias("event_id"),
        F.col("block_number").cast(LongType()).alias("block_number"),
        F.col("nft_address").cast(StringType()).alias("nft_address"),
        F.col("token_id").cast(StringType()).alias("token_id"),
        F.col("from_address").cast(StringType()).alias("from_address"),
        F.col("to_address").cast(StringType()).alias("to_address"),
        F.col("transaction_value").cast(PRICE_TYPE).alias("transaction_value"),
        F.col("timestamp").cast(LongType()).alias("timestamp"),
    )


@dataclass
class Timeline:
    """A ledger laid out by ``(asset, _b)`` with local positions.

    ``rows``: the normalized columns plus ``_hot`` (token is split), ``_b`` (its slice) and
    ``_lpos`` (position within the slice). ``buckets`` (None when no token is hot): one row per
    slice of a hot token with
    ``_off`` (transfers of the token in earlier slices), ``_prev_to`` (buyer of the last
    transfer before the slice) and ``_has_prev``; keyed by ``_k_nft, _k_tok, _k_b``.
    """

    rows: DataFrame
    buckets: DataFrame | None

    @property
    def has_hot(self) -> bool:
        """Whether any token is cut into slices (otherwise every slice is a whole token)."""
        return self.buckets is not None

    def join_buckets(self, df: DataFrame) -> DataFrame:
        """Left-join the slice offsets (broadcast; bounded size) onto rows keyed by asset and ``_b``."""
        if self.buckets is None:
            return df.select(
                "*",
                F.lit(None).cast(LongType()).alias("_off"),
                F.lit(None).cast(StringType()).alias("_prev_to"),
                F.lit(None).cast("boolean").alias("_has_prev"),
            )
        b = F.broadcast(self.buckets)
        cond = (
            df["nft_address"].eqNullSafe(b["_k_nft"])
            & df["token_id"].eqNullSafe(b["_k_tok"])
            & (df["_b"] == b["_k_b"])
        )
        return df.join(b, cond, "left").drop("_k_nft", "_k_tok", "_k_b")


@dataclass
class HotAssets:
    """The tokens cut into slices, with their slice boundaries.

    ``table``: one row per hot token, ``_h_nft, _h_tok, _nb`` (planned number of slices) and
    ``_cuts`` (ascending places in the order, at most ``_nb - 1``). ``steps``: binary-search steps
    that cover the longest list of cuts.
    """

    table: DataFrame
    steps: int

    def is_empty(self) -> bool:
        return self.steps < 0


def _slice_column(df: DataFrame, steps: int) -> DataFrame:
    """Add ``_b``: the number of the row's token cuts at or before its place in the order.

    Binary lifting over the sorted ``_cuts`` array, one step per bit, so each row costs ``steps``
    array reads; an index past the end of the array reads NULL and counts as a later cut.
    Rows of tokens that are not hot get slice 0.
    """
    out = df.withColumn("_b", F.lit(0))
    for k in reversed(range(steps)):
        step = 1 << k
        probe = F.get(F.col("_cuts"), F.col("_b") + F.lit(step - 1))
        taken = F.coalesce(probe <= F.struct(*CUT), F.lit(False))
        out = out.withColumn("_b", F.col("_b") + F.when(taken, F.lit(step)).otherwise(F.lit(0)))
    return out.withColumn("_b", F.col("_b").cast(IntegerType()))


def find_hot_assets(ledger: DataFrame, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET, max_slices: int = MAX_SLICES) -> HotAssets:
    """The tokens to cut into slices and their cuts, small enough to broadcast.

    Which tokens are cut and where only affects speed, never results (slices are numbered exactly
    for any monotone choice), so both are found from a sample of about ``SAMPLE_ROWS_PER_BUCKET``
    rows per ``rows_per_bucket`` transfers, which needs no shuffle of per-token counts over the
    whole ledger. The bounded result (at most ``2 * max_slices`` cuts in all) is fetched once, so
    every later use of the timeline reuses the same choice instead of recomputing it.
    """
    fraction = min(1.0, SAMPLE_ROWS_PER_BUCKET / float(rows_per_bucket))
    sample = normalize_transfers(ledger).select(*ASSET, *CUT)
    if fraction < 1.0:
        sample = sample.sample(fraction=fraction, seed=SAMPLE_SEED)
    sample = sample.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        # Sampled rows per slice. A ledger of n such rows has at most max_slices tokens above n / max_slices.
        per_slice = max(rows_per_bucket * fraction, sample.count() / max_slices)
        hot = sample.groupBy(*ASSET).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > F.lit(per_slice))
        plan = hot.select(
            F.col("nft_address").alias("_h_nft"), F.col("token_id").alias("_h_tok"), F.ceil(F.col("_n") / F.lit(per_slice)).alias("_nb")
        )
        cuts = _sample_cuts(sample, plan)
        rows = cuts.collect()
    finally:
        sample.unpersist()
    steps = max(len(r["_cuts"]) for r in rows).bit_length() if rows else -1
    return HotAssets(table=ledger.sparkSession.createDataFrame(rows, cuts.schema), steps=steps)


def _sample_cuts(sample: DataFrame, plan: DataFrame) -> DataFrame:
    """``_h_nft, _h_tok, _nb, _cuts`` of each planned hot token, from its sampled transfers.

    With ``m`` sampled transfers and ``nb`` slices, the cuts are those at ranks ``ceil(k * m / nb)``,
    ``k = 1 .. nb - 1``. The sample of one token holds about ``SAMPLE_ROWS_PER_BUCKET`` rows per
    slice, so its sort is bounded by the number of slices, not by the data.
    """
    p = F.broadcast(plan)
    cond = sample["nft_address"].eqNullSafe(p["_h_nft"]) & sample["token_id"].eqNullSafe(p["_h_tok"])
    token = Window.partitionBy("_h_nft", "_h_tok")
    ranked = sample.join(p, cond, "inner").select(
        "_h_nft",
        "_h_tok",
        "_nb",
        F.struct(*CUT).alias("_at"),
        F.row_number().over(token.orderBy(*[F.col(c).asc_nulls_first() for c in CUT])).alias("_r"),
        F.count(F.lit(1)).over(token).alias("_m"),
    )
    # The row at rank r opens slice k when floor(r * nb / m) first reaches k.
    def slice_at(r: Column) -> Column:
        return F.floor(r * F.col("_nb") / F.col("_m"))

    opens = (slice_at(F.col("_r")) > slice_at(F.col("_r") - F.lit(1))) & (F.col("_r") < F.col("_m"))
    cut = F.when(opens & (slice_at(F.col("_r")) >= F.lit(1)), F.col("_at"))
    return ranked.groupBy("_h_nft", "_h_tok", "_nb").agg(F.array_sort(F.collect_list(cut)).alias("_cuts"))


def build_timeline(
    ledger: DataFrame,
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
    max_slices: int = MAX_SLICES,
    sample_from: DataFrame | None = None,
    buyers: bool = False,
) -> Timeline:
    """Lay out a normalized ledger by asset slice and number each slice in time order.

    ``sample_from`` is a table to find hot tokens in, for ledgers that are costly to compute twice.
    With ``buyers``, each slice knows who bought the token last before it.
    """
    led = normalize_transfers(ledger)
    hot = find_hot_assets(led if sample_from is None else sample_from, rows_per_bucket, max_slices)
    w = Window.partitionBy(*SLICE).orderBy(*order_columns())
    if hot.is_empty():
        sliced = led.select(*NORMALIZED_COLUMNS, F.lit(False).alias("_hot"), F.lit(0).alias("_b"))
        return Timeline(rows=sliced.withColumn("_lpos", F.row_number().over(w)), buckets=None)

    hb = F.broadcast(hot.table.select("_h_nft", "_h_tok", "_cuts"))
    joined = led.join(
        hb, led["nft_address"].eqNullSafe(hb["_h_nft"]) & led["token_id"].eqNullSafe(hb["_h_tok"]), "left"
    )
    sliced = _slice_column(joined, hot.steps).select(
        *NORMALIZED_COLUMNS,
        F.col("_cuts").isNotNull().alias("_hot"),
        "_b",
    )
    # Numbering the rows and counting the slices both start from this shuffle.
    sliced = sliced.repartition(*SLICE)
    return Timeline(rows=sliced.withColumn("_lpos", F.row_number().over(w)), buckets=_slice_offsets(sliced, buyers))


def _slice_offsets(sliced: DataFrame, buyers: bool = False) -> DataFrame:
    """One row per slice of a hot token: transfers in earlier slices and, with ``buyers``, the last buyer before it.

    The checksum keeps every column that numbering the rows needs, and hot tokens are picked after
    counting. So both start from the same rows, which Spark then reads and shuffles only once.
    """
    per_slice = sliced.groupBy(*SLICE).agg(
        F.count(F.lit(1)).alias("_n"),
        F.max(F.xxhash64(*NORMALIZED_COLUMNS)).alias("_sum"),
        F.max("_hot").alias("_cut"),
        *([F.max(order_struct()).alias("_last")] if buyers else []),
    )
    ws = Window.partitionBy(*ASSET).orderBy("_b")
    return per_slice.where("_cut AND _sum IS NOT NULL").select(
        F.col("nft_address").alias("_k_nft"),
        F.col("token_id").alias("_k_tok"),
        F.col("_b").alias("_k_b"),
        F.coalesce(F.sum("_n").over(ws.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).cast(LongType()).alias("_off"),
        (F.lag("_last.to_address").over(ws) if buyers else F.lit(None).cast(StringType())).alias("_prev_to"),
        F.lag("_n").over(ws).isNotNull().alias("_has_prev"),
    )


def restrict_timeline(tl: Timeline, rows: DataFrame) -> Timeline:
    """The timeline of a subset of its rows, numbered among themselves on the same slices.

    The rows keep their slices, so renumbering sorts within the existing partitioning and needs
    no shuffle; only the slice offsets of hot tokens are counted again.
    """
    w = Window.partitionBy(*SLICE).orderBy(*order_columns())
    kept = rows.select(*NORMALIZED_COLUMNS, "_hot", "_b")
    renumbered = kept.withColumn("_lpos", F.row_number().over(w))
    return Timeline(rows=renumbered, buckets=_slice_offsets(kept.where("_hot")) if tl.has_hot else None)


def _positioned(tl: Timeline) -> DataFrame:
    """Timeline rows with their global position (``_pos``, 64-bit) and offset columns."""
    joined = tl.join_buckets(tl.rows)
    return joined.withColumn("_pos", F.col("_lpos") + F.coalesce(F.col("_off"), F.lit(0)))


def positioned_transfers(
    ledger: DataFrame, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET, sample_from: DataFrame | None = None
) -> DataFrame:
    """Every transfer with its 64-bit ``position`` in its token's full history."""
    tl = build_timeline(ledger, rows_per_bucket, sample_from=sample_from)
    return _positioned(tl).select(*NORMALIZED_COLUMNS, F.col("_pos").cast(LongType()).alias("position"))


def sequence_transfers(ledger: DataFrame, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Every transfer with ``row_number``, its position in its token's full history."""
    rows = positioned_transfers(ledger, rows_per_bucket)
    return rows.select(*NORMALIZED_COLUMNS, F.col("position").cast(IntegerType()).alias("row_number"))


def pair_counts(ledger: DataFrame) -> DataFrame:
    """Transfers per (asset, seller); map-side combined, so hot pairs do not skew the shuffle."""
    return normalize_transfers(ledger).groupBy(*PAIR).agg(F.count(F.lit(1)).alias("sender_count"))


def _attach_counts(rows: DataFrame, counts: DataFrame, how: str = "inner") -> DataFrame:
    c = counts.select(
        F.col("nft_address").alias("_c_nft"),
        F.col("token_id").alias("_c_tok"),
        F.col("from_address").alias("_c_from"),
        "sender_count",
    )
    cond = (
        rows["nft_address"].eqNullSafe(c["_c_nft"])
        & rows["token_id"].eqNullSafe(c["_c_tok"])
        & rows["from_address"].eqNullSafe(c["_c_from"])
    )
    return rows.join(c, cond, how).drop("_c_nft", "_c_tok", "_c_from")


def sales_per_pair(ledger: DataFrame) -> DataFrame:
    """Every transfer with ``sender_count``, the transfers its seller made of the same token.

    Pairs are compared on the real columns. The count is a partial aggregate joined back; a hot
    pair is split by adaptive execution's skew-join handling rather than sorted in one task.
    """
    led = normalize_transfers(ledger)
    return _attach_counts(led, pair_counts(led)).select(*NORMALIZED_COLUMNS, "sender_count")


def counted_timeline(tl: Timeline) -> DataFrame:
    """Timeline rows with ``sender_count``, the transfers of their (asset, seller) pair.

    A slice of a token that is not hot is the whole token, so the count is a window over the
    timeline's own partitioning and needs no further shuffle; only the rows of hot tokens are
    joined with their pairs' counts.
    """
    per_slice = Window.partitionBy(*SLICE, "from_address")
    rows = tl.rows.withColumn("sender_count", F.count(F.lit(1)).over(per_slice))
    if not tl.has_hot:
        return rows
    light = rows.where(~F.col("_hot"))
    hot = rows.where(F.col("_hot")).drop("sender_count")
    return light.unionByName(_attach_counts(hot, pair_counts(hot)).select(*light.columns))


def repeat_sales(ledger: DataFrame, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Transfers of sellers who sent the same token at least twice, with full-history positions.

    Positions are taken before filtering, so gaps keep counting the other sellers' transfers.
    """
    tl = build_timeline(ledger, rows_per_bucket)
    rows = tl.join_buckets(counted_timeline(tl).where(F.col("sender_count") > 1))
    position = (F.col("_lpos") + F.coalesce(F.col("_off"), F.lit(0))).cast(IntegerType())
    return rows.select(*NORMALIZED_COLUMNS, position.alias("row_number"), F.col("sender_count").cast(LongType()).alias("sender_count"))


def repeat_timeline(ledger: DataFrame, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> Timeline:
    """The timeline of repeat-pair transfers only (one-time sellers removed), numbered among
    themselves, with ``sender_count`` on each row."""
    tl = build_timeline(ledger, rows_per_bucket)
    counted = counted_timeline(tl).where(F.col("sender_count") > 1)
    sub = restrict_timeline(tl, counted)
    wc = Window.partitionBy(*SLICE, "from_address")
    if not sub.has_hot:
        rows = sub.rows.withColumn("sender_count", F.count(F.lit(1)).over(wc))
    else:
        rows = counted_timeline(sub)
    return Timeline(rows=rows, buckets=sub.buckets)


def sequence_repeat_sales(ledger: DataFrame, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Repeat-pair transfers numbered among themselves, after one-time sellers are removed.

    These positions describe the repeat-sale view only; gaps must never be measured on them.
    """
    tl = repeat_timeline(ledger, rows_per_bucket)
    rows = tl.join_buckets(tl.rows)
    position = (F.col("_lpos") + F.coalesce(F.col("_off"), F.lit(0))).cast(IntegerType())
    return rows.select(
        *NORMALIZED_COLUMNS, position.alias("row_number"), F.col("sender_count").cast(LongType()).alias("sender_count")
    )


def chain_breaks(ledger: DataFrame, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Transfers whose seller is not exactly the buyer of the token's previous transfer.

    Ownership chains are never checked by the detector; this report shows where they break.
    A NULL on either side counts as a break. The first transfer of a token is never a break.
    """
    tl = build_timeline(ledger, rows_per_bucket, buyers=True)
    w = Window.partitionBy(*SLICE).orderBy(*order_columns())
    rows = tl.rows.withColumn("_lag_to", F.lag("to_address").over(w))
    pos = tl.join_buckets(rows)
    first_in_slice = F.col("_lpos") == 1
    prev_to = F.when(first_in_slice, F.col("_prev_to")).otherwise(F.col("_lag_to"))
    has_prev = F.when(first_in_slice, F.coalesce(F.col("_has_prev"), F.lit(False))).otherwise(F.lit(True))
    position = F.col("_lpos") + F.coalesce(F.col("_off"), F.lit(0))
    out = pos.select(
        "nft_address",
        "token_id",
        position.cast(IntegerType()).alias("row_number"),
        "from_address",
        prev_to.alias("previous_to_address"),
        has_prev.alias("_has_prev_row"),
    )
    is_break = ~F.coalesce(F.col("from_address") == F.col("previous_to_address"), F.lit(False))
    return out.where(F.col("_has_prev_row") & is_break).drop("_has_prev_row")


__all__ = [
    "NORMALIZED_COLUMNS",
    "SLICE",
    "Timeline",
    "HotAssets",
    "build_timeline",
    "positioned_transfers",
    "find_hot_assets",
    "normalize_transfers",
    "sequence_transfers",
    "pair_counts",
    "counted_timeline",
    "restrict_timeline",
    "repeat_timeline",
    "sales_per_pair",
    "repeat_sales",
    "sequence_repeat_sales",
    "chain_breaks",
    "SELLER",
]


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB dialect, over a view ``transfers``) stating what the timeline operators
# return; the tests compare each operator with it.

_LEDGER_COLUMNS_SQL = (
    "event_id, block_number, nft_address, token_id, from_address, to_address, transaction_value, \"timestamp\""
)
_ASSET_ORDER_SQL = (
    "PARTITION BY nft_address, token_id "
    "ORDER BY \"timestamp\" NULLS FIRST, block_number NULLS FIRST, event_id NULLS FIRST"
)

NORMALIZE_TRANSFERS_SQL = f"SELECT {_LEDGER_COLUMNS_SQL} FROM transfers"

SEQUENCE_TRANSFERS_SQL = f"""
SELECT {_LEDGER_COLUMNS_SQL}, (row_number() OVER ({_ASSET_ORDER_SQL}))::INTEGER AS row_number
FROM transfers
"""

SALES_PER_PAIR_SQL = f"""
SELECT {_LEDGER_COLUMNS_SQL},
       count(*) OVER (PARTITION BY nft_address, token_id, from_address) AS sender_count
FROM transfers
"""

REPEAT_SALES_SQL = f"""
WITH t AS (
    SELECT {_LEDGER_COLUMNS_SQL}, (row_number() OVER ({_ASSET_ORDER_SQL}))::INTEGER AS row_number,
           count(*) OVER (PARTITION BY nft_address, token_id, from_address) AS sender_count
    FROM transfers
)
SELECT * FROM t WHERE sender_count > 1
"""

SEQUENCE_REPEAT_SALES_SQL = f"""
WITH t AS (
    SELECT {_LEDGER_COLUMNS_SQL},
           count(*) OVER (PARTITION BY nft_address, token_id, from_address) AS sender_count
    FROM transfers
)
SELECT {_LEDGER_COLUMNS_SQL}, (row_number() OVER ({_ASSET_ORDER_SQL}))::INTEGER AS row_number, sender_count
FROM t WHERE sender_count > 1
"""

CHAIN_BREAKS_SQL = f"""
WITH t AS (
    SELECT nft_address, token_id, from_address,
           (row_number() OVER ({_ASSET_ORDER_SQL}))::INTEGER AS row_number,
           lag(to_address) OVER ({_ASSET_ORDER_SQL}) AS previous_to_address
    FROM transfers
)
SELECT nft_address, token_id, row_number, from_address, previous_to_address
FROM t
WHERE row_number > 1 AND (from_address IS NULL OR previous_to_address IS NULL OR from_address <> previous_to_address)
"""
