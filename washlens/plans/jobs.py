"""End-to-end jobs: read, analyse, write the reports, return a one-row summary.

Each job builds the pair table once, writes it to shared storage and reads it back, so every
report is an aggregate of a stored table with a short lineage (a lost executor costs a re-read,
not a re-run of the timeline), and the ledger is scanned and shuffled once per job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from washlens.functions.keys import SELLER
from washlens.operators import reports as R
from washlens.operators import values as V
from washlens.operators.cleaning import dedup_transfers, merge_late_transfers
from washlens.operators.daily import daily_summaries, rolling_coverage
from washlens.operators.history import mark_cycles, token_history
from washlens.operators.pairs import DEFAULT_MAX_GAP, PAIR_TABLE_SQL, pair_summary
from washlens.operators.profits import match_purchases, profit_per_seller
from washlens.operators.wash_volume import wash_volume
from washlens.plans.refresh import ReportStore
from washlens.plans.session import stored
from washlens.sources.feed import bad_lines, classify_lines, good_lines
from washlens.sources.ledger import (
    LEDGER_COLUMNS,
    LEDGER_SCHEMA,
    new_run_id,
    replace_table,
    write_report_header,
    write_report_headerless,
    write_table,
)

SHORT_CYCLE_REPORTS = ["manipulated_users", "manipulated_nfts", "manipulation_percentage_nfts", "manipulation_percentage_users"]
REPEAT_SALE_REPORTS = ["percentage_increase", "total_wash_value", "total_wash_counts_per_user"]


def read_ledger(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored ledger with its declared schema (exact prices, 64-bit times)."""
    return spark.read.schema(LEDGER_SCHEMA).parquet(path)


def stored_pair_table(ledger: DataFrame, work_dir: str) -> DataFrame:
    """Compute the pair table, write it under ``work_dir`` and return the stored table."""
    path = _version(f"{work_dir.rstrip('/')}/pairs")
    write_table(pair_summary(ledger), path)
    return ledger.sparkSession.read.parquet(path)


def short_cycle_reports(pairs: DataFrame, out_root: str, max_gap: int = DEFAULT_MAX_GAP) -> DataFrame:
    """Write the four short-cycle reports (CSV, no header, each a new current version) and return
    the coverage summary."""
    root = out_root.rstrip("/")
    per_seller = R.flags_per_seller_from(pairs, max_gap).orderBy(F.desc("counts"), F.col(SELLER).asc_nulls_last())
    write_report_headerless(per_seller, f"{root}/manipulated_users")
    per_asset = R.flags_per_asset_from(pairs, max_gap).orderBy(F.desc("counts"), "nft_sha2")
    write_report_headerless(per_asset, f"{root}/manipulated_nfts")
    write_report_headerless(R.asset_flag_share_from(pairs, max_gap), f"{root}/manipulation_percentage_nfts")
    write_report_headerless(R.seller_flag_share_from(pairs, max_gap), f"{root}/manipulation_percentage_users")
    return R.coverage_from(pairs, max_gap)


def repeat_sale_reports(pairs: DataFrame, out_root: str) -> DataFrame:
    """Write the three repeat-sale reports (CSV with header, each a new current version) and return
    the mean gain."""
    write_report_header(V.gain_ratio_from(pairs), out_root, "percentage_increase")
    write_report_header(V.net_change_per_asset_from(pairs), out_root, "total_wash_value")
    write_report_header(V.repeat_assets_per_seller_from(pairs), out_root, "total_wash_counts_per_user")
    return V.mean_gain_from(pairs)


def short_cycle_job(spark: SparkSession, ledger_path: str, out_root: str, max_gap: int = DEFAULT_MAX_GAP) -> DataFrame:
    """Whole short-cycle analysis: read, flag, write four reports, return the coverage row."""
    pairs = stored_pair_table(read_ledger(spark, ledger_path), f"{out_root.rstrip('/')}/_work")
    summary = short_cycle_reports(pairs, out_root, max_gap)
    return _materialised(summary, f"{out_root.rstrip('/')}/coverage")


def repeat_sale_job(spark: SparkSession, ledger_path: str, out_root: str) -> DataFrame:
    """Whole repeat-sale value analysis: read, write three reports, return the mean gain row."""
    pairs = stored_pair_table(read_ledger(spark, ledger_path), f"{out_root.rstrip('/')}/_work")
    summary = repeat_sale_reports(pairs, out_root)
    return _materialised(summary, f"{out_root.rstrip('/')}/mean_gain")


def _version(path: str) -> str:
    """A new version folder under ``path``; earlier versions are kept, the newest is current."""
    return f"{path.rstrip('/')}/run={new_run_id()}"


def _materialised(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a new version under ``path`` and return the written table."""
    folder = _version(path)
    write_table(df, folder)
    return df.sparkSession.read.parquet(folder)


def clean_ledger_job(spark: SparkSession, ledger_path: str, out_path: str) -> DataFrame:
    """Write the ledger with one record per event (first arrival) and return the written table."""
    return _materialised(dedup_transfers(read_ledger(spark, ledger_path)), out_path)


def merge_delivery_job(spark: SparkSession, ledger_path: str, delivery_path: str, out_path: str) -> DataFrame:
    """Upsert a delivery into the ledger and write the merged ledger to ``out_path``.

    The merged ledger is a new version under ``out_path``; nothing is deleted. Running it again
    with the same delivery writes the same rows.
    """
    merged = merge_late_transfers(read_ledger(spark, ledger_path), read_ledger(spark, delivery_path))
    return _materialised(merged, out_path)


def ledger_quality_job(spark: SparkSession, ledger_path: str, out_path: str) -> DataFrame:
    """Write the data-quality check counts as a table and return it."""
    return _materialised(R.ledger_quality_report(read_ledger(spark, ledger_path)), out_path)


def ingest_feed_job(lines: DataFrame, out_root: str) -> DataFrame:
    """Write the feed's bad lines and its typed ledger, each as a new version; returns the ledger.

    Every line is parsed once: the classified lines are stored, and both tables are read from them.
    """
    root = out_root.rstrip("/")
    classified = _materialised(classify_lines(lines), f"{root}/_work/lines")
    write_table(bad_lines(classified), _version(f"{root}/quarantine"))
    return _materialised(good_lines(classified), f"{root}/ledger")


def feed_to_reports_job(spark: SparkSession, lines: DataFrame, out_root: str, max_gap: int = DEFAULT_MAX_GAP) -> DataFrame:
    """From raw feed lines: quarantine bad lines, write the typed ledger, run both analyses and
    return the coverage summary."""
    root = out_root.rstrip("/")
    ledger = ingest_feed_job(lines, root)
    pairs = stored_pair_table(ledger, f"{root}/_work")
    summary = short_cycle_reports(pairs, f"{root}/short_cycle", max_gap)
    repeat_sale_reports(pairs, f"{root}/repeat_sale")
    return _materialised(summary, f"{root}/coverage")


def refresh_after_delivery(
    spark: SparkSession, store_root: str, delivery: DataFrame, name: str, initial: DataFrame | None = None
) -> ReportStore:
    """Bring the stored reports up to date with a delivery (first arrival of each event kept).

    ``initial`` seeds an empty store with the existing ledger. Both steps are idempotent: a rerun
    after a stop skips what was committed and redoes what was not.
    """
    store = ReportStore(spark, store_root, first_arrival=True)
    if initial is not None:
        store.apply(initial.select(*LEDGER_COLUMNS), "initial")
    store.apply(delivery.select(*LEDGER_COLUMNS), name)
    return store


def wash_volume_job(spark: SparkSession, ledger_path: str, out_root: str, max_gap: int = DEFAULT_MAX_GAP) -> DataFrame:
    """Whole wash-volume analysis: write the transfers inside short resale cycles (``wash_transfers``)
    and each token contract's share of them (``wash_volume``), replacing earlier output; returns the latter."""
    root = out_root.rstrip("/")
    history = token_history(read_ledger(spark, ledger_path))
    marked = stored(mark_cycles(history, max_gap, null_is_seller=True), "wash-volume")
    replace_table(marked.where("in_cycle").drop("in_cycle"), f"{root}/wash_transfers")
    return replace_table(wash_volume(marked), f"{root}/wash_volume")


def resale_profit_job(spark: SparkSession, ledger_path: str, out_root: str, max_gap: int = DEFAULT_MAX_GAP) -> DataFrame:
    """Whole profit analysis: write each sale with its purchase and profit (``matched_sales``) and what
    each seller earned (``profit_per_seller``), replacing earlier output; returns the latter."""
    root = out_root.rstrip("/")
    history = token_history(read_ledger(spark, ledger_path)).where("token_id IS NOT NULL")
    marked = stored(mark_cycles(history, max_gap), "resale-profit").drop("in_cycle")
    matched = stored(match_purchases(marked), "matched-sales")
    replace_table(matched.where("purchase IS NOT NULL"), f"{root}/matched_sales")
    return replace_table(profit_per_seller(matched), f"{root}/profit_per_seller")


def rolling_coverage_job(spark: SparkSession, ledger_path: str, out_root: str, period_days: int = 30) -> DataFrame:
    """Write daily summaries (``daily_summaries``), replacing earlier ones, and return the counts of active
    sellers and tokens over the ``period_days`` days up to each day. Any other range of days can be
    counted from the stored summaries later, without the ledger."""
    summaries = replace_table(daily_summaries(read_ledger(spark, ledger_path)), f"{out_root.rstrip('/')}/daily_summaries")
    return rolling_coverage(summaries, period_days)


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB dialect, over a view ``transfers``) for the rows the jobs return.

COVERAGE_SQL = PAIR_TABLE_SQL + """
SELECT s.manipulated_user_count, s.all_user_count, a.manipulated_nft_count, a.all_nft_count
FROM (SELECT count(*) FILTER (WHERE f)::BIGINT AS manipulated_user_count, count(*)::BIGINT AS all_user_count
      FROM (SELECT from_address, bool_or(coalesce(min_gap <= 3, false)) AS f FROM pairs GROUP BY from_address)) s,
     (SELECT count(*) FILTER (WHERE f)::BIGINT AS manipulated_nft_count, count(*)::BIGINT AS all_nft_count
      FROM (SELECT nft_address, token_id, bool_or(coalesce(min_gap <= 3, false)) AS f
            FROM pairs GROUP BY nft_address, token_id)) a
"""
