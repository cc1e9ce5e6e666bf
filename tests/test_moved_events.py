"""An event that arrives again under another token, or without one, made up for the test."""

import datetime
import decimal

import pytest
from support import late_batch, normalized, odd_ledger, spark_ledger
from washlens.operators import cleaning as C
from washlens.operators import pairs as P
from washlens.operators import reports as R
from washlens.operators import values as V
from washlens.plans.refresh import ReportStore


def row(event, token, arrived, ts, seller="0xa"):
    at = datetime.datetime(2021, 1, 1, arrived, tzinfo=datetime.timezone.utc)
    return (event, "0x1", ts, "0xc", token, seller, "0xb", decimal.Decimal(10 * ts), ts, at)


LEDGER = [row("e1", "1", 5, 100), row("e2", "2", 5, 101), row("e3", "3", 5, 102), row("e4", "3", 5, 103)]
DELIVERIES = {
    "later, under another token": [row("e1", "2", 9, 100)],
    "earlier, under another token": [row("e1", "2", 1, 100)],
    "earlier, without a token": [row("e4", None, 1, 103)],
    "later, without a token": [row("e4", None, 9, 103), row("e5", None, 9, 104)],
    "twice": [row("e1", "2", 9, 100), row("e1", "3", 1, 100)],
}


def flags(pairs):
    key = lambda r: (r.nft_address, r.token_id, r.from_address)
    return {key(r) for r in pairs.where("min_gap <= 3").collect()}


@pytest.mark.parametrize("name", DELIVERIES)
def test_against_a_run_from_scratch(spark, workdir, name):
    ledger, late = spark_ledger(spark, LEDGER), spark_ledger(spark, DELIVERIES[name])
    merged = C.merge_late_transfers(ledger, late)
    before, after = flags(P.pair_summary(C.dedup_transfers(ledger))), flags(P.pair_summary(merged))
    changed = {(r.nft_address, r.token_id, r.from_address) for r in C.late_flag_changes(ledger, late).collect()}
    assert changed == before ^ after

    both = ledger.unionByName(late)
    lost = {(r.nft_address, r.token_id, r.from_address) for r in C.duplicate_only_flags(both).collect()}
    assert lost == flags(P.pair_summary(both)) - after

    store = ReportStore(spark, f"{workdir}/store", first_arrival=True)
    store.apply(ledger, "first")
    store.apply(late, "late")
    store.apply(ledger, "again")
    for mine, fresh in [
        (store.asset_flag_share(), R.asset_flag_share(merged)),
        (store.net_change_per_asset(), V.net_change_per_asset(merged)),
        (store.flags_per_seller(), R.flags_per_seller(merged)),
        (store.transfers_per_asset(), R.transfers_per_asset(merged)),
    ]:
        assert normalized(mine.collect()) == normalized(fresh.select(*mine.columns).collect())


def test_flag_changes_read_the_ledger_once(spark, workdir):
    rows = odd_ledger()
    spark_ledger(spark, rows).write.parquet(f"{workdir}/ledger")
    changes = C.late_flag_changes(spark.read.parquet(f"{workdir}/ledger"), spark_ledger(spark, late_batch(rows)))
    # Both sides start from the stored rows of the tokens that can differ.
    assert changes.inputFiles()
    assert not [f for f in changes.inputFiles() if f"{workdir}/ledger" in f]
