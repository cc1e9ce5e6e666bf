"""Short-cycle reports: flag counts, shares and coverage per seller and per token.

Every report here is an aggregate of the pair table (``washlens.operators.pairs``), which holds
one row per (asset, seller) with its transfer count and smallest resale gap. Because the pair
table keeps one-time sellers too, the denominators (transfers per asset or per seller) come from
the same table as the numerators: each share report is one conditional aggregate instead of two
aggregates and a join. All aggregates are partial (map-side combined), so a seller or token that
holds a large share of all rows does not skew the shuffle.

A *flagged* pair is a repeat pair whose smallest gap is at most ``max_gap`` (default 3).
Counts are of pairs, not of trades: a seller who loops one token many times counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType

from washlens.functions.keys import ASSET, SELLER, asset_key, pair_key
from washlens.functions.ranking import global_rank
from washlens.operators.pairs import DEFAULT_MAX_GAP, PAIR_TABLE_SQL, flagged, pair_summary, repeat_pairs
from washlens.operators.timeline import normalize_transfers
from washlens.plans.session import shared_dir


def _is_flagged(max_gap: int) -> F.Column:
    return F.coalesce(F.col("min_gap") <= F.lit(max_gap), F.lit(False))


# --- keys ------------------------------------------------------------------------------------


def asset_keys(ledger: DataFrame) -> DataFrame:
    """One row per distinct asset with its hash identifier ``nft_sha2``."""
    return ledger.select(*ASSET).distinct().select(*ASSET, asset_key().alias("nft_sha2"))


def pair_keys(ledger: DataFrame) -> DataFrame:
    """One row per distinct (asset, seller) with its hash identifier ``row_sha2``."""
    return ledger.select(*ASSET, SELLER).distinct().select(*ASSET, SELLER, pair_key().alias("row_sha2"))


def hash_key_collisions(ledger: DataFrame) -> DataFrame:
    """Token hashes shared by two or more distinct assets (the separator is not escaped)."""
    distinct_assets = ledger.select(*ASSET).distinct()
    return (
        distinct_assets.groupBy(asset_key().alias("nft_sha2"))
        .agg(F.count(F.lit(1)).alias("asset_count"))
        .where(F.col("asset_count") > 1)
    )


# --- counts ----------------------------------------------------------------------------------


def flags_per_seller_from(pairs: DataFrame, max_gap: int = DEFAULT_MAX_GAP) -> DataFrame:
    # count(from_address) skips NULL, so the NULL seller's row reads 0.
    return flagged(pairs, max_gap).groupBy(SELLER).agg(F.count(SELLER).cast(LongType()).alias("counts"))


def flags_per_seller(ledger: DataFrame, max_gap: int = DEFAULT_MAX_GAP) -> DataFrame:
    """Per seller, the number of tokens on which it is flagged (``from_address, counts``)."""
    return flags_per_seller_from(pair_summary(ledger), max_gap)


def flags_per_asset_from(pairs: DataFrame, max_gap: int = DEFAULT_MAX_GAP) -> DataFrame:
    counts = flagged(pairs, max_gap).groupBy(*ASSET).agg(F.count(F.lit(1)).alias("counts"))
    return counts.select(asset_key().alias("nft_sha2"), "counts")


def flags_per_asset(ledger: DataFrame, max_gap: int = DEFAULT_MAX_GAP) -> DataFrame:
    """Per flagged token, its number of flagged sellers, keyed by ``nft_sha2``.

    Tokens are grouped on their real columns and hashed afterwards.
    """
    return flags_per_asset_from(pair_summary(ledger), max_gap)


def transfers_per_asset(ledger: DataFrame) -> DataFrame:
    """Transfers of each token (``nft_sha2, transaction_counts``); repeated rows count each time."""
    counts = ledger.groupBy(*ASSET).agg(F.count(F.lit(1)).alias("transaction_counts"))
    return counts.select(asset_key().alias("nft_sha2"), "transaction_counts")


def transfers_per_seller(ledger: DataFrame) -> DataFrame:
    """Transfers sent by each seller; the NULL seller's count reads 0 (non-NULL values are counted)."""
    return ledger.groupBy(SELLER).agg(F.count(SELLER).cast(LongType()).alias("transaction_counts"))


# --- shares ----------------------------------------------------------------------------------


def _share(manip: F.Column, total: F.Column) -> F.Column:
    # flags / transfers * 100, in that order, as an unrounded double.
    return (manip.cast("double") / total.cast("double") * F.lit(100.0)).alias("percentage")


def asset_flag_share_from(pairs: DataFrame, max_gap: int = DEFAULT_MAX_GAP) -> DataFrame:
    per_asset = pairs.groupBy(*ASSET).agg(
        F.count_if(_is_flagged(max_gap)).alias("manipulation_counts"),
        F.sum("sender_count").cast(LongType()).alias("transaction_counts"),
    )
    return per_asset.where(F.col("manipulation_counts") > 0).select(
        asset_key().alias("nft_sha2"),
        "manipulation_counts",
        "transaction_counts",
        _share(F.col("manipulation_counts"), F.col("transaction_counts")),
    )


def asset_flag_share(ledger: DataFrame, max_gap: int = DEFAULT_MAX_GAP) -> DataFrame:
    """Per token with a flagged seller: flagged pairs, all transfers and their ratio in percent.

    Unflagged tokens are absent. The share counts pairs, not trades, so it never exceeds 50.
    """
    return asset_flag_share_from(pair_summary(ledger), max_gap)


def seller_flag_share_from(pairs: DataFrame, max_gap: int = DEFAULT_MAX_GAP) -> DataFrame:
    per_seller = (
        pairs.where(F.col(SELLER).isNotNull())
        .groupBy(SELLER)
        .agg(
            F.count_if(_is_flagged(max_gap)).alias("manipulation_counts"),
            F.sum("sender_count").cast(LongType()).alias("transaction_counts"),
        )
    )
    return per_seller.where(F.col("manipulation_counts") > 0).select(
        SELLER,
        "manipulation_counts",
        "transaction_counts",
        _share(F.col("manipulation_counts"), F.col("transaction_counts")),
    )


def seller_flag_share(ledger: DataFrame, max_gap: int = DEFAULT_MAX_GAP) -> DataFrame:
    """Per non-NULL flagged seller: flagged tokens, transfers sent and their ratio in percent."""
    return seller_flag_share_from(pair_summary(ledger), max_gap)


# --- coverage --------------------------------------------------------------------------------


def seller_coverage_from(pairs: DataFrame, max_gap: int = DEFAULT_MAX_GAP) -> DataFrame:
    per_seller = pairs.groupBy(SELLER).agg(F.max(_is_flagged(max_gap)).alias("_f"))
    return per_seller.agg(
        F.count_if(F.col("_f")).cast(LongType()).alias("manipulated_user_count"),
        F.count(F.lit(1)).cast(LongType()).alias("all_user_count"),
    )


def seller_coverage(ledger: DataFrame, max_gap: int = DEFAULT_MAX_GAP) -> DataFrame:
    """One row: distinct flagged sellers and distinct sellers (NULL counts as one seller)."""
    return seller_coverage_from(pair_summary(ledger), max_gap)


def asset_coverage_from(pairs: DataFrame, max_gap: int = DEFAULT_MAX_GAP) -> DataFrame:
    per_asset = pairs.groupBy(*ASSET).agg(F.max(_is_flagged(max_gap)).alias("_f"))
    return per_asset.agg(
        F.count_if(F.col("_f")).cast(LongType()).alias("manipulated_nft_count"),
        F.count(F.lit(1)).cast(LongType()).alias("all_nft_count"),
    )


def asset_coverage(ledger: DataFrame, max_gap: int = DEFAULT_MAX_GAP) -> DataFrame:
    """One row: distinct tokens with a flagged seller and distinct tokens."""
    return asset_coverage_from(pair_summary(ledger), max_gap)


def coverage_from(pairs: DataFrame, max_gap: int = DEFAULT_MAX_GAP) -> DataFrame:
    """Seller and asset coverage side by side in one row.

    Per-seller and per-asset flags are stacked with a kind column and counted in one global
    aggregate, so the two halves need no join.
    """
    f = _is_flagged(max_gap)
    sellers = pairs.groupBy(SELLER).agg(F.max(f).alias("_f")).select(F.lit("s").alias("_kind"), "_f")
    assets = pairs.groupBy(*ASSET).agg(F.max(f).alias("_f")).select(F.lit("a").alias("_kind"), "_f")
    is_seller, is_asset = F.col("_kind") == "s", F.col("_kind") == "a"
    return sellers.unionByName(assets).agg(
        F.count_if(is_seller & F.col("_f")).cast(LongType()).alias("manipulated_user_count"),
        F.count_if(is_seller).cast(LongType()).alias("all_user_count"),
        F.count_if(is_asset & F.col("_f")).cast(LongType()).alias("manipulated_nft_count"),
        F.count_if(is_asset).cast(LongType()).alias("all_nft_count"),
    )


def approx_coverage_from(pairs: DataFrame, max_gap: int = DEFAULT_MAX_GAP, rsd: float = 0.01) -> DataFrame:
    """The four coverage counts estimated with HyperLogLog++ in a single pass over the pair table.

    Flags are exact; only the distinct counts are sketched, so no shuffle by seller or by asset
    is needed. ``approx_count_distinct`` skips NULL, so a NULL seller (or a flagged NULL seller)
    adds one explicitly. Assets are sketched as (nft_address, token_id) structs, which are never
    NULL themselves.
    """
    f = _is_flagged(max_gap)
    asset = F.struct(*[F.col(c) for c in ASSET])
    return pairs.agg(
        (
            F.approx_count_distinct(F.when(f, F.col(SELLER)), rsd)
            + F.max(F.when(f & F.col(SELLER).isNull(), 1).otherwise(0))
        )
        .cast(LongType())
        .alias("manipulated_user_count"),
        (F.approx_count_distinct(SELLER, rsd) + F.max(F.when(F.col(SELLER).isNull(), 1).otherwise(0)))
        .cast(LongType())
        .alias("all_user_count"),
        F.coalesce(F.approx_count_distinct(F.when(f, asset), rsd), F.lit(0)).cast(LongType()).alias("manipulated_nft_count"),
        F.approx_count_distinct(asset, rsd).cast(LongType()).alias("all_nft_count"),
    ).select(
        F.coalesce("manipulated_user_count", F.lit(0)).cast(LongType()).alias("manipulated_user_count"),
        F.coalesce("all_user_count", F.lit(0)).cast(LongType()).alias("all_user_count"),
        "manipulated_nft_count",
        "all_nft_count",
    )


def approx_coverage(ledger: DataFrame, max_gap: int = DEFAULT_MAX_GAP, rsd: float = 0.01) -> DataFrame:
    """Approximate coverage counts for ledgers too large for exact distinct counts."""
    return approx_coverage_from(pair_summary(ledger), max_gap, rsd)


# --- rankings --------------------------------------------------------------------------------


def rank_sellers_from(pairs: DataFrame, max_gap: int = DEFAULT_MAX_GAP) -> DataFrame:
    counts = flags_per_seller_from(pairs, max_gap)
    order = [F.col("counts").desc(), F.col(SELLER).asc_nulls_last()]
    return global_rank(counts, order)


def rank_sellers(ledger: DataFrame, max_gap: int = DEFAULT_MAX_GAP) -> DataFrame:
    """Per-seller flag counts ranked most first (ties by seller, NULL last), with a 1-based rank."""
    return rank_sellers_from(pair_summary(ledger), max_gap)


def rank_assets_from(pairs: DataFrame, max_gap: int = DEFAULT_MAX_GAP) -> DataFrame:
    counts = flags_per_asset_from(pairs, max_gap)
    order = [F.col("counts").desc(), F.col("nft_sha2").asc()]
    return global_rank(counts, order)


def rank_assets(ledger: DataFrame, max_gap: int = DEFAULT_MAX_GAP) -> DataFrame:
    """Per-token flag counts ranked most first (ties by ``nft_sha2``), with a 1-based rank."""
    return rank_assets_from(pair_summary(ledger), max_gap)


# --- threshold and gap studies ---------------------------------------------------------------


def threshold_sweep_from(pairs: DataFrame, max_gaps: tuple[int, ...] = tuple(range(1, 11))) -> DataFrame:
    """For each threshold, flagged pairs, distinct flagged sellers and distinct flagged assets.

    A seller (or asset) is flagged at threshold ``g`` exactly when the least ``min_gap`` over its
    pairs is at most ``g``; so each count is a cumulative histogram of per-pair (per-seller,
    per-asset) least gaps. The three least gaps are stacked with a kind column into one partial
    aggregate of at most ``max(max_gaps)`` rows, joined on equality to the grid of gap values and
    summed cumulatively.
    """
    spark = pairs.sparkSession
    top = max(max_gaps)
    rp = repeat_pairs(pairs)
    least = (
        rp.select(F.lit("p").alias("_kind"), F.col("min_gap").alias("_g"))
        .unionByName(rp.groupBy(SELLER).agg(F.min("min_gap").alias("_g")).select(F.lit("s").alias("_kind"), "_g"))
        .unionByName(rp.groupBy(*ASSET).agg(F.min("min_gap").alias("_g")).select(F.lit("a").alias("_kind"), "_g"))
    )
    hist = least.where(F.col("_g") <= F.lit(top)).groupBy("_g").agg(
        *[F.count_if(F.col("_kind") == k).alias(f"_n{k}") for k in ("p", "s", "a")]
    )
    grid = spark.createDataFrame([(g,) for g in range(1, top + 1)], "max_gap int")
    running = Window.orderBy("max_gap").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    j = grid.join(hist, grid["max_gap"] == hist["_g"], "left")

    def upto(k: str) -> F.Column:
        return F.sum(F.coalesce(F.col(f"_n{k}"), F.lit(0))).over(running).cast(LongType())

    out = j.select(
        F.col("max_gap").cast(IntegerType()).alias("max_gap"),
        upto("p").alias("flagged_pairs"),
        upto("s").alias("flagged_sellers"),
        upto("a").alias("flagged_assets"),
    )
    return out.where(F.col("max_gap").isin(*max_gaps))


def threshold_sweep(ledger: DataFrame, max_gaps: tuple[int, ...] = tuple(range(1, 11))) -> DataFrame:
    """How flag counts grow as the gap threshold is relaxed (one row per threshold).

    The sweep reads the pair table three times (per pair, per seller, per asset), so the table is
    checkpointed once to the shared checkpoint folder instead of being rebuilt for each.
    """
    shared_dir(ledger.sparkSession)
    return threshold_sweep_from(pair_summary(ledger).checkpoint(eager=True), max_gaps)


def gap_distribution_from(pairs: DataFrame) -> DataFrame:
    return (
        repeat_pairs(pairs)
        .groupBy(F.col("min_gap").cast(IntegerType()).alias("min_gap"))
        .agg(F.count(F.lit(1)).cast(LongType()).alias("repeat_pairs"))
    )


def gap_distribution(ledger: DataFrame) -> DataFrame:
    """Number of repeat pairs for each smallest-gap value that occurs."""
    return gap_distribution_from(pair_summary(ledger))


# --- scorecards ------------------------------------------------------------------------------


def _repeat_change() -> F.Column:
    return F.when(F.col("sender_count") > 1, F.col("value_change"))


def seller_scorecard_from(pairs: DataFrame, max_gap: int = DEFAULT_MAX_GAP) -> DataFrame:
    return pairs.groupBy(SELLER).agg(
        F.sum("sender_count").cast(LongType()).alias("transaction_counts"),
        F.count_if(F.col("sender_count") > 1).cast(LongType()).alias("repeat_pairs"),
        F.count_if(_is_flagged(max_gap)).cast(LongType()).alias("flagged_pairs"),
        F.sum(_repeat_change()).cast("decimal(38,0)").alias("total_value_change"),
    )


def seller_scorecard(ledger: DataFrame, max_gap: int = DEFAULT_MAX_GAP) -> DataFrame:
    """One row per seller (NULL included): transfers sent, repeat pairs, flagged pairs, net drift."""
    return seller_scorecard_from(pair_summary(ledger), max_gap)


def asset_scorecard_from(pairs: DataFrame, max_gap: int = DEFAULT_MAX_GAP) -> DataFrame:
    return pairs.groupBy(*ASSET).agg(
        F.sum("sender_count").cast(LongType()).alias("transaction_counts"),
        F.count(F.lit(1)).cast(LongType()).alias("sellers"),
        F.count_if(F.col("sender_count") > 1).cast(LongType()).alias("repeat_pairs"),
        F.count_if(_is_flagged(max_gap)).cast(LongType()).alias("flagged_pairs"),
        F.sum(_repeat_change()).cast("decimal(38,0)").alias("total_wash_value"),
    )


def asset_scorecard(ledger: DataFrame, max_gap: int = DEFAULT_MAX_GAP) -> DataFrame:
    """One row per token: transfers, distinct sellers, repeat and flagged pairs, net drift."""
    return asset_scorecard_from(pair_summary(ledger), max_gap)


def flagged_pair_gains_from(pairs: DataFrame, max_gap: int = DEFAULT_MAX_GAP) -> DataFrame:
    return (
        flagged(pairs, max_gap)
        .groupBy(SELLER)
        .agg(
            F.count(F.lit(1)).cast(LongType()).alias("flagged_pairs"),
            F.count_if(F.col("value_change") > 0).cast(LongType()).alias("gaining_pairs"),
            F.sum("value_change").cast("decimal(38,0)").alias("flagged_value_change"),
        )
    )


def flagged_pair_gains(ledger: DataFrame, max_gap: int = DEFAULT_MAX_GAP) -> DataFrame:
    """Per flagged seller: flagged pairs, how many of them gained, and their summed drift."""
    return flagged_pair_gains_from(pair_summary(ledger), max_gap)


def ledger_quality_report(ledger: DataFrame) -> DataFrame:
    """Row counts of data-quality checks, one row per check, computed in one pass plus two
    distinct counts.

    Checks: all rows, NULLs per analysed column, repeated rows (rows minus distinct rows),
    repeated event ids, prices beyond a signed 64-bit integer, times beyond a signed 32-bit
    integer, zero prices and self-transfers.
    """
    led = ledger
    long_max = F.lit(9223372036854775807).cast("decimal(32,0)")
    # Three global aggregates stacked as (kind, counts...) rows and folded into one row, so the
    # distinct counts need no join with the single-pass counts.
    single = led.agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"null_{c}") for c in ("token_id", "from_address", "to_address", "transaction_value", "timestamp")],
        F.count_if(F.col("transaction_value") > long_max).alias("price_over_long"),
        F.count_if(F.col("timestamp") > F.lit(2147483647)).alias("timestamp_over_int"),
        F.count_if(F.col("transaction_value") == 0).alias("zero_price"),
        F.count_if(F.col("from_address") == F.col("to_address")).alias("self_transfers"),
    ).select(F.lit(None).cast(LongType()).alias("_dr"), F.lit(None).cast(LongType()).alias("_de"), "*")
    distinct_rows = led.distinct().agg(F.count(F.lit(1)).alias("_dr"))
    distinct_events = led.select("event_id").distinct().agg(F.count(F.lit(1)).alias("_de"))
    stacked = single.unionByName(distinct_rows, allowMissingColumns=True).unionByName(
        distinct_events, allowMissingColumns=True
    )
    wide = stacked.agg(*[F.max(c).alias(c) for c in single.columns])
    wide = wide.withColumn("repeated_rows", F.col("rows") - F.col("_dr")).withColumn(
        "repeated_event_ids", F.col("rows") - F.col("_de")
    )
    checks = [
        "rows",
        "null_token_id",
        "null_from_address",
        "null_to_address",
        "null_transaction_value",
        "null_timestamp",
        "repeated_rows",
        "repeated_event_ids",
        "price_over_long",
        "timestamp_over_int",
        "zero_price",
        "self_transfers",
    ]
    stacked = F.explode(
        F.array(*[F.struct(F.lit(c).alias("check"), F.col(c).cast(LongType()).alias("row_count")) for c in checks])
    )
    return wide.select(stacked.alias("_c")).select("_c.check", "_c.row_count")


__all__ = [
    "asset_keys",
    "pair_keys",
    "hash_key_collisions",
    "flags_per_seller",
    "flags_per_asset",
    "transfers_per_asset",
    "transfers_per_seller",
    "asset_flag_share",
    "seller_flag_share",
    "seller_coverage",
    "asset_coverage",
    "approx_coverage",
    "rank_sellers",
    "rank_assets",
    "threshold_sweep",
    "gap_distribution",
    "seller_scorecard",
    "asset_scorecard",
    "flagged_pair_gains",
    "ledger_quality_report",
    "normalize_transfers",
]


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB dialect, over a view ``transfers``) stating what the reports return;
# the tests compare each report with it. The pair table is built by ``PAIR_TABLE_SQL``.

_ASSET_HASH_SQL = "sha256(concat_ws('||', nft_address, token_id))"

ASSET_KEY_SQL = f"SELECT DISTINCT nft_address, token_id, {_ASSET_HASH_SQL} AS nft_sha2 FROM transfers"

PAIR_KEY_SQL = """
SELECT DISTINCT nft_address, token_id, from_address,
       sha256(concat_ws('||', nft_address, token_id, from_address)) AS row_sha2
FROM transfers
"""

HASH_KEY_COLLISIONS_SQL = f"""
SELECT nft_sha2, count(*)::BIGINT AS asset_count
FROM (SELECT DISTINCT nft_address, token_id, {_ASSET_HASH_SQL} AS nft_sha2 FROM transfers)
GROUP BY nft_sha2 HAVING count(*) > 1
"""

TRANSFERS_PER_ASSET_SQL = f"""
SELECT {_ASSET_HASH_SQL} AS nft_sha2, count(*)::BIGINT AS transaction_counts
FROM transfers GROUP BY nft_address, token_id
"""

TRANSFERS_PER_SELLER_SQL = """
SELECT from_address, count(from_address)::BIGINT AS transaction_counts FROM transfers GROUP BY from_address
"""

FLAGS_PER_SELLER_SQL = PAIR_TABLE_SQL + """
SELECT from_address, count(from_address)::BIGINT AS counts FROM pairs WHERE min_gap <= 3 GROUP BY from_address
"""

FLAGS_PER_ASSET_SQL = PAIR_TABLE_SQL + f"""
SELECT {_ASSET_HASH_SQL} AS nft_sha2, count(*)::BIGINT AS counts
FROM pairs WHERE min_gap <= 3 GROUP BY nft_address, token_id
"""

ASSET_FLAG_SHARE_SQL = PAIR_TABLE_SQL + f"""
SELECT {_ASSET_HASH_SQL} AS nft_sha2, m AS manipulation_counts, t AS transaction_counts,
       m::DOUBLE / t::DOUBLE * 100.0 AS percentage
FROM (SELECT nft_address, token_id, count(*) FILTER (WHERE min_gap <= 3)::BIGINT AS m,
             sum(sender_count)::BIGINT AS t
      FROM pairs GROUP BY nft_address, token_id)
WHERE m > 0
"""

SELLER_FLAG_SHARE_SQL = PAIR_TABLE_SQL + """
SELECT from_address, m AS manipulation_counts, t AS transaction_counts,
       m::DOUBLE / t::DOUBLE * 100.0 AS percentage
FROM (SELECT from_address, count(*) FILTER (WHERE min_gap <= 3)::BIGINT AS m,
             sum(sender_count)::BIGINT AS t
      FROM pairs WHERE from_address IS NOT NULL GROUP BY from_address)
WHERE m > 0
"""

SELLER_COVERAGE_SQL = PAIR_TABLE_SQL + """
SELECT count(*) FILTER (WHERE f)::BIGINT AS manipulated_user_count, count(*)::BIGINT AS all_user_count
FROM (SELECT from_address, bool_or(coalesce(min_gap <= 3, false)) AS f FROM pairs GROUP BY from_address)
"""

ASSET_COVERAGE_SQL = PAIR_TABLE_SQL + """
SELECT count(*) FILTER (WHERE f)::BIGINT AS manipulated_nft_count, count(*)::BIGINT AS all_nft_count
FROM (SELECT nft_address, token_id, bool_or(coalesce(min_gap <= 3, false)) AS f
      FROM pairs GROUP BY nft_address, token_id)
"""

RANK_SELLERS_SQL = PAIR_TABLE_SQL + """
SELECT (row_number() OVER (ORDER BY counts DESC, from_address ASC NULLS LAST))::INTEGER AS rank,
       from_address, counts
FROM (SELECT from_address, count(from_address)::BIGINT AS counts FROM pairs WHERE min_gap <= 3 GROUP BY from_address)
"""

RANK_ASSETS_SQL = PAIR_TABLE_SQL + f"""
SELECT (row_number() OVER (ORDER BY counts DESC, nft_sha2 ASC))::INTEGER AS rank, nft_sha2, counts
FROM (SELECT {_ASSET_HASH_SQL} AS nft_sha2, count(*)::BIGINT AS counts
      FROM pairs WHERE min_gap <= 3 GROUP BY nft_address, token_id)
"""

THRESHOLD_SWEEP_SQL = PAIR_TABLE_SQL + """
SELECT g.max_gap::INTEGER AS max_gap,
       (SELECT count(*) FROM pairs WHERE min_gap <= g.max_gap)::BIGINT AS flagged_pairs,
       (SELECT count(*) FROM (SELECT DISTINCT from_address FROM pairs WHERE min_gap <= g.max_gap))::BIGINT AS flagged_sellers,
       (SELECT count(*) FROM (SELECT DISTINCT nft_address, token_id FROM pairs WHERE min_gap <= g.max_gap))::BIGINT AS flagged_assets
FROM range(1, 11) AS g(max_gap)
"""

GAP_DISTRIBUTION_SQL = PAIR_TABLE_SQL + """
SELECT min_gap, count(*)::BIGINT AS repeat_pairs FROM pairs WHERE sender_count > 1 GROUP BY min_gap
"""

SELLER_SCORECARD_SQL = PAIR_TABLE_SQL + """
SELECT from_address, sum(sender_count)::BIGINT AS transaction_counts,
       count(*) FILTER (WHERE sender_count > 1)::BIGINT AS repeat_pairs,
       count(*) FILTER (WHERE min_gap <= 3)::BIGINT AS flagged_pairs,
       sum(value_change) FILTER (WHERE sender_count > 1)::DECIMAL(38,0) AS total_value_change
FROM pairs GROUP BY from_address
"""

ASSET_SCORECARD_SQL = PAIR_TABLE_SQL + """
SELECT nft_address, token_id, sum(sender_count)::BIGINT AS transaction_counts, count(*)::BIGINT AS sellers,
       count(*) FILTER (WHERE sender_count > 1)::BIGINT AS repeat_pairs,
       count(*) FILTER (WHERE min_gap <= 3)::BIGINT AS flagged_pairs,
       sum(value_change) FILTER (WHERE sender_count > 1)::DECIMAL(38,0) AS total_wash_value
FROM pairs GROUP BY nft_address, token_id
"""

FLAGGED_PAIR_GAINS_SQL = PAIR_TABLE_SQL + """
SELECT from_address, count(*)::BIGINT AS flagged_pairs,
       count(*) FILTER (WHERE value_change > 0)::BIGINT AS gaining_pairs,
       sum(value_change)::DECIMAL(38,0) AS flagged_value_change
FROM pairs WHERE min_gap <= 3 GROUP BY from_address
"""

LEDGER_QUALITY_REPORT_SQL = """
WITH c AS (
    SELECT count(*) AS "rows",
           count(*) FILTER (WHERE token_id IS NULL) AS null_token_id,
           count(*) FILTER (WHERE from_address IS NULL) AS null_from_address,
           count(*) FILTER (WHERE to_address IS NULL) AS null_to_address,
           count(*) FILTER (WHERE transaction_value IS NULL) AS null_transaction_value,
           count(*) FILTER (WHERE "timestamp" IS NULL) AS null_timestamp,
           count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM transfers)) AS repeated_rows,
           count(*) - (SELECT count(DISTINCT event_id) FROM transfers) AS repeated_event_ids,
           count(*) FILTER (WHERE transaction_value > 9223372036854775807) AS price_over_long,
           count(*) FILTER (WHERE "timestamp" > 2147483647) AS timestamp_over_int,
           count(*) FILTER (WHERE transaction_value = 0) AS zero_price,
           count(*) FILTER (WHERE from_address = to_address) AS self_transfers
    FROM transfers
)
SELECT "check", row_count::BIGINT AS row_count
FROM c UNPIVOT (row_count FOR "check" IN (
    "rows", null_token_id, null_from_address, null_to_address, null_transaction_value, null_timestamp,
    repeated_rows, repeated_event_ids, price_over_long, timestamp_over_int, zero_price, self_transfers))
"""
