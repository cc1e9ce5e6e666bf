"""Every batch operator against its reference SQL on a small ledger full of odd rows.

Position-based operators run twice: as one slice per token, and with slices of a few rows, so
that the hot-token path (time slices with offsets) is checked on ties and NULL times.
"""

import datetime
import decimal

import pytest

from support import T0, addr, assert_same, duck, late_batch, odd_ledger, spark_ledger
from washlens.operators import cleaning as C
from washlens.operators import pairs as P
from washlens.operators import reports as R
from washlens.operators import timeline as T
from washlens.operators import values as V

ROWS = odd_ledger()
LATE = late_batch(ROWS)

POSITIONAL = {
    "sequence_transfers": (lambda led, b: T.sequence_transfers(led, b), T.SEQUENCE_TRANSFERS_SQL),
    "repeat_sales": (lambda led, b: T.repeat_sales(led, b), T.REPEAT_SALES_SQL),
    "sequence_repeat_sales": (lambda led, b: T.sequence_repeat_sales(led, b), T.SEQUENCE_REPEAT_SALES_SQL),
    "chain_breaks": (lambda led, b: T.chain_breaks(led, b), T.CHAIN_BREAKS_SQL),
    "pair_summary": (lambda led, b: P.pair_summary(led, b), P.PAIR_SUMMARY_SQL),
    "min_resale_gap": (lambda led, b: P.min_resale_gap(led, b), P.MIN_RESALE_GAP_SQL),
    "short_cycles": (lambda led, b: P.short_cycles(led, 3, b), P.SHORT_CYCLES_SQL),
    "value_change": (lambda led, b: P.value_change(led, b), P.VALUE_CHANGE_SQL),
    "pair_history": (lambda led, b: P.pair_history(led, b), P.PAIR_HISTORY_SQL),
    "repeat_pair_history": (lambda led, b: P.repeat_pair_history(led, b), P.REPEAT_PAIR_HISTORY_SQL),
    "flagged_pair_history": (lambda led, b: P.flagged_pair_history(led, 3, b), P.FLAGGED_PAIR_HISTORY_SQL),
    "pair_history_rows": (lambda led, b: P.pair_history_rows(led, b), P.PAIR_HISTORY_ROWS_SQL),
    "flagged_transfers": (lambda led, b: P.flagged_transfers(led, 3, b), P.FLAGGED_TRANSFERS_SQL),
    "short_resales": (lambda led, b: P.short_resales(led, 3, b), P.SHORT_RESALES_SQL),
    "short_resales_by_month": (lambda led, b: P.short_resales_by_month(led, 3, b), P.SHORT_RESALES_BY_MONTH_SQL),
}

REPORTS = {
    "normalize_transfers": (T.normalize_transfers, T.NORMALIZE_TRANSFERS_SQL),
    "sales_per_pair": (T.sales_per_pair, T.SALES_PER_PAIR_SQL),
    "gaining_pairs": (P.gaining_pairs, P.GAINING_PAIRS_SQL),
    "asset_key": (R.asset_keys, R.ASSET_KEY_SQL),
    "pair_key": (R.pair_keys, R.PAIR_KEY_SQL),
    "hash_key_collisions": (R.hash_key_collisions, R.HASH_KEY_COLLISIONS_SQL),
    "flags_per_seller": (R.flags_per_seller, R.FLAGS_PER_SELLER_SQL),
    "flags_per_asset": (R.flags_per_asset, R.FLAGS_PER_ASSET_SQL),
    "transfers_per_asset": (R.transfers_per_asset, R.TRANSFERS_PER_ASSET_SQL),
    "transfers_per_seller": (R.transfers_per_seller, R.TRANSFERS_PER_SELLER_SQL),
    "seller_coverage": (R.seller_coverage, R.SELLER_COVERAGE_SQL),
    "asset_coverage": (R.asset_coverage, R.ASSET_COVERAGE_SQL),
    "asset_flag_share": (R.asset_flag_share, R.ASSET_FLAG_SHARE_SQL),
    "seller_flag_share": (R.seller_flag_share, R.SELLER_FLAG_SHARE_SQL),
    "rank_sellers": (R.rank_sellers, R.RANK_SELLERS_SQL),
    "rank_assets": (R.rank_assets, R.RANK_ASSETS_SQL),
    "threshold_sweep": (R.threshold_sweep, R.THRESHOLD_SWEEP_SQL),
    "gap_distribution": (R.gap_distribution, R.GAP_DISTRIBUTION_SQL),
    "seller_scorecard": (R.seller_scorecard, R.SELLER_SCORECARD_SQL),
    "asset_scorecard": (R.asset_scorecard, R.ASSET_SCORECARD_SQL),
    "flagged_pair_gains": (R.flagged_pair_gains, R.FLAGGED_PAIR_GAINS_SQL),
    "ledger_quality_report": (R.ledger_quality_report, R.LEDGER_QUALITY_REPORT_SQL),
    "gain_ratio": (V.gain_ratio, V.GAIN_RATIO_SQL),
    "mean_gain": (V.mean_gain, V.MEAN_GAIN_SQL),
    "net_change_per_asset": (V.net_change_per_asset, V.NET_CHANGE_PER_ASSET_SQL),
    "repeat_assets_per_seller": (V.repeat_assets_per_seller, V.REPEAT_ASSETS_PER_SELLER_SQL),
    "top_repeat_sellers": (V.top_repeat_sellers, V.TOP_REPEAT_SELLERS_SQL),
    "top_net_change_assets": (V.top_net_change_assets, V.TOP_NET_CHANGE_ASSETS_SQL),
    "top_gain_ratios": (V.top_gain_ratios, V.TOP_GAIN_RATIOS_SQL),
    "dedup_transfers": (C.dedup_transfers, C.DEDUP_TRANSFERS_SQL),
    "duplicate_only_flags": (C.duplicate_only_flags, C.DUPLICATE_ONLY_FLAGS_SQL),
}


@pytest.fixture(scope="module")
def ledger(spark):
    return spark_ledger(spark, ROWS).cache()


@pytest.fixture(scope="module")
def con():
    return duck({"transfers": ROWS, "late_transfers": LATE})


@pytest.mark.parametrize("rows_per_bucket", [1_000_000, 5])
@pytest.mark.parametrize("name", sorted(POSITIONAL))
def test_positional_operator_matches_sql(ledger, con, name, rows_per_bucket):
    fn, sql = POSITIONAL[name]
    assert_same(fn(ledger, rows_per_bucket), con, sql)


@pytest.mark.parametrize("name", sorted(REPORTS))
def test_report_matches_sql(ledger, con, name):
    fn, sql = REPORTS[name]
    assert_same(fn(ledger), con, sql)


def test_late_delivery_operators_match_sql(spark, ledger, con):
    late = spark_ledger(spark, LATE)
    assert_same(C.merge_late_transfers(ledger, late), con, C.MERGE_LATE_TRANSFERS_SQL)
    assert_same(C.late_flag_changes(ledger, late), con, C.LATE_FLAG_CHANGES_SQL)


def test_dedup_is_idempotent(ledger):
    once = C.dedup_transfers(ledger)
    twice = C.dedup_transfers(once)
    assert sorted(once.collect()) == sorted(twice.collect())


def test_hot_token_is_cut_into_slices(ledger):
    tl = T.build_timeline(ledger, rows_per_bucket=5)
    assert tl.buckets.count() > 5
    hot = tl.rows.where("_hot").select("_b").distinct().count()
    assert hot > 1


def test_every_large_token_is_cut(spark):
    # 300 tokens with 40 transfers each, half of them in the same second, a few without a time.
    at = datetime.datetime(2022, 1, 1, tzinfo=datetime.timezone.utc)
    rows = [
        (f"{i:08x}", "0x0", 7, addr(i % 300), "1", addr(i % 7), addr(i % 5), decimal.Decimal(i), None if i % 20 == 0 else T0 + max(0, i - 6000), at)
        for i in range(12_000)
    ]
    tl = T.build_timeline(spark_ledger(spark, rows), rows_per_bucket=10)
    sizes = tl.rows.groupBy("nft_address", "_b").count().select("nft_address", "count").collect()
    assert len({r[0] for r in sizes}) == 300 and max(r[1] for r in sizes) <= 12
    assert_same(P.pair_summary_from_timeline(tl), duck({"transfers": rows}), P.PAIR_SUMMARY_SQL)


def test_slices_grow_instead_of_their_number(ledger, con):
    tl = T.build_timeline(ledger, rows_per_bucket=2, max_slices=6)
    assert tl.buckets.count() <= 2 * 6
    assert_same(P.pair_summary_from_timeline(tl), con, P.PAIR_SUMMARY_SQL)


def test_a_hot_token_takes_one_scan(spark, workdir):
    spark_ledger(spark, odd_ledger(seed=4)).write.parquet(f"{workdir}/ledger")
    ledger = spark.read.parquet(f"{workdir}/ledger")
    for df, scans in ((T.sequence_transfers(ledger, 5), 1), (T.chain_breaks(ledger, 5), 1), (P.pair_summary(ledger, 5), 0)):
        df.collect()
        plan = df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
        # The pair table is read from stored pieces by then.
        assert plan.count(f"{workdir}/ledger") == scans, plan


def _bursty_rows() -> list[tuple]:
    """One token with a year of sparse trading and then 400 transfers within one minute."""
    arrived = datetime.datetime(2022, 1, 1, tzinfo=datetime.timezone.utc)
    times = [T0 + day * 86_400 for day in range(40)] + [T0 + 400 * 86_400 + i // 7 for i in range(400)]
    return [
        (f"b{i:05d}", f"0x{i:064x}", ts // 12, addr(1), "1", addr(2 + i % 5), addr(2 + (i + 1) % 5),
         decimal.Decimal(1000 + i), ts, arrived)
        for i, ts in enumerate(times)
    ]


def test_bursty_token_gets_even_slices(spark):
    rows = _bursty_rows()
    ledger = spark_ledger(spark, rows)
    tl = T.build_timeline(ledger, rows_per_bucket=40)
    sizes = [r[0] for r in tl.rows.groupBy("_b").count().select("count").collect()]
    # Equal time slices would put all 400 burst rows in the last slice.
    assert len(sizes) >= 10
    assert max(sizes) <= 2 * 40
    con = duck({"transfers": rows})
    assert_same(T.sequence_transfers(ledger, 40), con, T.SEQUENCE_TRANSFERS_SQL)
    assert_same(P.pair_summary(ledger, 40), con, P.PAIR_SUMMARY_SQL)


def test_empty_ledger(spark):
    empty = spark_ledger(spark, [])
    assert P.pair_summary(empty).count() == 0
    cov = R.coverage_from(P.pair_summary(empty)).collect()
    assert [tuple(r) for r in cov] == [(0, 0, 0, 0)]
    assert V.mean_gain(empty).collect()[0][0] is None
