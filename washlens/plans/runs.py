"""Ready-to-run analyses over a folder of Parquet tables.

Each function takes a session and a folder holding ``transfers.parquet`` (and, where named,
``late_transfers.parquet`` or ``transfer_lines.parquet``) and returns the analysis as a
DataFrame. They are thin: reading the tables is the only thing they add to the operators in
``washlens.operators``, so a team can schedule them directly or use them as examples of how to
wire the operators to their own storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from washlens.operators import bursts as BU
from washlens.operators import chance as CH
from washlens.operators import cleaning as C
from washlens.operators import history as H
from washlens.operators import pairs as P
from washlens.operators import reports as R
from washlens.operators import timeline as T
from washlens.operators import values as V
from washlens.operators import wallet_groups as WG
from washlens.plans import jobs as J
from washlens.plans.session import fresh_dir
from washlens.sources import feed as FD
from washlens.sources.ledger import read_table


def _ledger(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, f"{folder.rstrip('/')}/transfers.parquet")


# --- timeline --------------------------------------------------------------------------------


def normalize_transfers(spark: SparkSession, folder: str) -> DataFrame:
    """The analysed columns of the ledger with exact prices and 64-bit times."""
    return T.normalize_transfers(_ledger(spark, folder))


def sequence_transfers(spark: SparkSession, folder: str) -> DataFrame:
    """Every transfer with its position in its token's full history."""
    return T.sequence_transfers(_ledger(spark, folder))


def sales_per_pair(spark: SparkSession, folder: str) -> DataFrame:
    """Every transfer with the number of transfers its seller made of the same token."""
    return T.sales_per_pair(_ledger(spark, folder))


def repeat_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Transfers of sellers who sent the same token at least twice, with full-history positions."""
    return T.repeat_sales(_ledger(spark, folder))


def sequence_repeat_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Repeat-pair transfers numbered among themselves."""
    return T.sequence_repeat_sales(_ledger(spark, folder))


def chain_breaks(spark: SparkSession, folder: str) -> DataFrame:
    """Transfers whose seller is not the buyer of the token's previous transfer."""
    return T.chain_breaks(_ledger(spark, folder))


# --- pair table ------------------------------------------------------------------------------


def pair_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Every (token, seller) pair with its count, smallest resale gap and price drift."""
    return P.pair_summary(_ledger(spark, folder))


def min_resale_gap(spark: SparkSession, folder: str) -> DataFrame:
    """Smallest resale gap of each repeat pair."""
    return P.min_resale_gap(_ledger(spark, folder))


def short_cycles(spark: SparkSession, folder: str) -> DataFrame:
    """Repeat pairs whose seller sent the token again within three transfers."""
    return P.short_cycles(_ledger(spark, folder))


def value_change(spark: SparkSession, folder: str) -> DataFrame:
    """Price drift of each repeat pair."""
    return P.value_change(_ledger(spark, folder))


def gaining_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Repeat pairs whose price strictly rose."""
    return P.gaining_pairs(_ledger(spark, folder))


def pair_history(spark: SparkSession, folder: str) -> DataFrame:
    """Positions and prices of each repeat pair in its token's full history."""
    return P.pair_history(_ledger(spark, folder))


def repeat_pair_history(spark: SparkSession, folder: str) -> DataFrame:
    """Positions (among repeat-pair transfers) and prices of each repeat pair."""
    return P.repeat_pair_history(_ledger(spark, folder))


def pair_history_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The history of each repeat pair as one row per transfer."""
    return P.pair_history_rows(_ledger(spark, folder))


def flagged_transfers(spark: SparkSession, folder: str) -> DataFrame:
    """Every transfer of each flagged pair, with its position and gap."""
    return P.flagged_transfers(_ledger(spark, folder))


def short_resales(spark: SparkSession, folder: str) -> DataFrame:
    """Every resale within three transfers of the seller's previous send of the token."""
    return P.short_resales(_ledger(spark, folder))


def short_resales_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Short resales, their sellers and tokens, per month."""
    return P.short_resales_by_month(_ledger(spark, folder))


def flagged_pair_history(spark: SparkSession, folder: str) -> DataFrame:
    """Full history of each flagged pair, for review."""
    return P.flagged_pair_history(_ledger(spark, folder))


# --- keys and short-cycle reports ------------------------------------------------------------


def asset_key(spark: SparkSession, folder: str) -> DataFrame:
    """Each token with its hash identifier."""
    return R.asset_keys(_ledger(spark, folder))


def pair_key(spark: SparkSession, folder: str) -> DataFrame:
    """Each (token, seller) pair with its hash identifier."""
    return R.pair_keys(_ledger(spark, folder))


def hash_key_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Token hashes shared by two or more tokens."""
    return R.hash_key_collisions(_ledger(spark, folder))


def flags_per_seller(spark: SparkSession, folder: str) -> DataFrame:
    """Flagged tokens per seller."""
    return R.flags_per_seller(_ledger(spark, folder))


def flags_per_asset(spark: SparkSession, folder: str) -> DataFrame:
    """Flagged sellers per token."""
    return R.flags_per_asset(_ledger(spark, folder))


def transfers_per_asset(spark: SparkSession, folder: str) -> DataFrame:
    """Transfers per token."""
    return R.transfers_per_asset(_ledger(spark, folder))


def transfers_per_seller(spark: SparkSession, folder: str) -> DataFrame:
    """Transfers per seller."""
    return R.transfers_per_seller(_ledger(spark, folder))


def seller_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Flagged sellers out of all sellers."""
    return R.seller_coverage(_ledger(spark, folder))


def asset_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Flagged tokens out of all tokens."""
    return R.asset_coverage(_ledger(spark, folder))


def approx_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Sketched coverage counts."""
    return R.approx_coverage(_ledger(spark, folder))


def asset_flag_share(spark: SparkSession, folder: str) -> DataFrame:
    """Per flagged token: flagged pairs, transfers and their ratio in percent."""
    return R.asset_flag_share(_ledger(spark, folder))


def seller_flag_share(spark: SparkSession, folder: str) -> DataFrame:
    """Per flagged seller: flagged tokens, transfers sent and their ratio in percent."""
    return R.seller_flag_share(_ledger(spark, folder))


def rank_sellers(spark: SparkSession, folder: str) -> DataFrame:
    """Flagged sellers ranked by flagged tokens."""
    return R.rank_sellers(_ledger(spark, folder))


def rank_assets(spark: SparkSession, folder: str) -> DataFrame:
    """Flagged tokens ranked by flagged sellers."""
    return R.rank_assets(_ledger(spark, folder))


def threshold_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Flag counts for thresholds 1 to 10."""
    return R.threshold_sweep(_ledger(spark, folder))


def gap_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Repeat pairs per smallest-gap value."""
    return R.gap_distribution(_ledger(spark, folder))


def seller_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """One row per seller with its transfers, repeat and flagged pairs and net drift."""
    return R.seller_scorecard(_ledger(spark, folder))


def asset_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """One row per token with its transfers, sellers, repeat and flagged pairs and net drift."""
    return R.asset_scorecard(_ledger(spark, folder))


def flagged_pair_gains(spark: SparkSession, folder: str) -> DataFrame:
    """Price drift of flagged pairs per seller."""
    return R.flagged_pair_gains(_ledger(spark, folder))


def ledger_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Data-quality check counts over the ledger, written as a table and returned."""
    return J.ledger_quality_job(spark, f"{folder.rstrip('/')}/transfers.parquet", fresh_dir(spark, "quality"))


# --- repeat-sale value reports ---------------------------------------------------------------


def gain_ratio(spark: SparkSession, folder: str) -> DataFrame:
    """Relative price rise of each gaining repeat pair."""
    return V.gain_ratio(_ledger(spark, folder))


def mean_gain(spark: SparkSession, folder: str) -> DataFrame:
    """Mean price rise over gaining repeat pairs."""
    return V.mean_gain(_ledger(spark, folder))


def net_change_per_asset(spark: SparkSession, folder: str) -> DataFrame:
    """Net price drift per token over its repeat pairs."""
    return V.net_change_per_asset(_ledger(spark, folder))


def repeat_assets_per_seller(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens each seller sent more than once."""
    return V.repeat_assets_per_seller(_ledger(spark, folder))


def top_repeat_sellers(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 sellers with the most tokens sent more than once."""
    return V.top_repeat_sellers(_ledger(spark, folder))


def top_net_change_assets(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 tokens with the largest net drift."""
    return V.top_net_change_assets(_ledger(spark, folder))


def top_gain_ratios(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 repeat pairs with the largest relative rise."""
    return V.top_gain_ratios(_ledger(spark, folder))


def gain_ratio_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate quantiles of the gain ratio."""
    return V.gain_ratio_quantiles(_ledger(spark, folder))


# --- cleaning and late deliveries ------------------------------------------------------------


def _late(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, f"{folder.rstrip('/')}/late_transfers.parquet")


def dedup_transfers(spark: SparkSession, folder: str) -> DataFrame:
    """Write the ledger with one record per event (first arrival) and return the written table."""
    out = fresh_dir(spark, "clean-ledger")
    return J.clean_ledger_job(spark, f"{folder.rstrip('/')}/transfers.parquet", out)


def merge_late_transfers(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the next delivery into the ledger; write and return the merged ledger."""
    out = fresh_dir(spark, "merged-ledger")
    f = folder.rstrip("/")
    return J.merge_delivery_job(spark, f"{f}/transfers.parquet", f"{f}/late_transfers.parquet", out)


def duplicate_only_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Flagged pairs that owe their flag only to repeated records of one event."""
    return C.duplicate_only_flags(_ledger(spark, folder))


def late_flag_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs whose flag changes when the late delivery is merged."""
    return C.late_flag_changes(_ledger(spark, folder), _late(spark, folder))


def _refreshed_store(spark: SparkSession, folder: str):
    root = fresh_dir(spark, "report-store")
    return J.refresh_after_delivery(spark, root, _late(spark, folder), "late_transfers", initial=_ledger(spark, folder))


def refresh_reports_after_late_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Stored flag-share reports brought up to date with the late delivery; the per-token report."""
    return _refreshed_store(spark, folder).asset_flag_share()


def refresh_value_reports_after_late_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Stored value reports brought up to date with the late delivery; the per-token drift report."""
    return _refreshed_store(spark, folder).net_change_per_asset()


# --- wallets -------------------------------------------------------------------------------


def wallet_cluster_cycles(spark: SparkSession, folder: str) -> DataFrame:
    """Round trips of a token among a group of wallets that trade it between themselves."""
    return WG.wallet_cluster_cycles(_ledger(spark, folder))


# --- patterns over time and chance ---------------------------------------------------------


def trading_bursts(spark: SparkSession, folder: str) -> DataFrame:
    """Periods in which a token changes hands in quick succession, with the resales inside each."""
    return BU.trading_bursts(_ledger(spark, folder))


def chance_flag_test(spark: SparkSession, folder: str) -> DataFrame:
    """Sellers with more flags than random order of each token's transfers explains."""
    history = H.token_history(_ledger(spark, folder)).where("token_id IS NOT NULL")
    return CH.chance_flag_test(H.mark_cycles(history))


# --- jobs ------------------------------------------------------------------------------------


def short_cycle_job(spark: SparkSession, folder: str) -> DataFrame:
    """Whole short-cycle analysis, reports under a new output folder; returns the coverage row."""
    return J.short_cycle_job(spark, f"{folder.rstrip('/')}/transfers.parquet", fresh_dir(spark, "short-cycle"))


def repeat_sale_job(spark: SparkSession, folder: str) -> DataFrame:
    """Whole repeat-sale analysis, reports under a new output folder; returns the mean gain row."""
    return J.repeat_sale_job(spark, f"{folder.rstrip('/')}/transfers.parquet", fresh_dir(spark, "repeat-sale"))


def wash_volume_job(spark: SparkSession, folder: str) -> DataFrame:
    """Whole wash-volume analysis, tables under a new output folder; returns each contract's wash volume."""
    return J.wash_volume_job(spark, f"{folder.rstrip('/')}/transfers.parquet", fresh_dir(spark, "wash-volume"))


def resale_profit_job(spark: SparkSession, folder: str) -> DataFrame:
    """Whole profit analysis, tables under a new output folder; returns each seller's profit."""
    return J.resale_profit_job(spark, f"{folder.rstrip('/')}/transfers.parquet", fresh_dir(spark, "resale-profit"))


def rolling_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Sellers and tokens active, and in short cycles, over the 30 days up to each day."""
    return J.rolling_coverage_job(spark, f"{folder.rstrip('/')}/transfers.parquet", fresh_dir(spark, "rolling-coverage"))


# --- raw feed --------------------------------------------------------------------------------


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, f"{folder.rstrip('/')}/transfer_lines.parquet")


def ingest_transfer_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Typed read of the feed: quarantine and typed ledger are written; the typed rows returned."""
    return J.ingest_feed_job(_lines(spark, folder), fresh_dir(spark, "feed"))


def quarantine_transfer_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Feed lines the typed read rejects, with a reason."""
    return FD.quarantine_lines(_lines(spark, folder))


def infer_transfer_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The feed read with inferred field types, as the delivered files would be read untyped."""
    return FD.infer_lines(_lines(spark, folder), fresh_dir(spark, "feed-infer"))


def feed_file_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Good, bad and empty lines per feed file."""
    return FD.feed_file_summary(_lines(spark, folder))


def feed_to_reports_job(spark: SparkSession, folder: str) -> DataFrame:
    """From the raw feed to all seven reports; returns the coverage row."""
    return J.feed_to_reports_job(spark, _lines(spark, folder), fresh_dir(spark, "feed-reports"))
