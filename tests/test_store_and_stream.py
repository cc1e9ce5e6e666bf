"""Incremental reports: a late delivery and a stream of deliveries, with stops part way."""

import os
import re

from support import late_batch, normalized, odd_ledger, spark_ledger
from washlens.functions.keys import ASSET
from washlens.operators import cleaning as C
from washlens.operators import reports as R
from washlens.operators import values as V
from washlens.plans.refresh import ReportStore
from washlens.streaming.reports import read_delivery_stream, run_report_stream

ROWS = odd_ledger(seed=3)
LATE = late_batch(ROWS, seed=5)


def same(a, b):
    assert normalized(a.collect()) == normalized(b.select(*a.columns).collect())


def check_reports(store, ledger):
    same(store.asset_flag_share(), R.asset_flag_share(ledger))
    same(store.seller_flag_share(), R.seller_flag_share(ledger))
    same(store.flags_per_seller(), R.flags_per_seller(ledger))
    same(store.transfers_per_asset(), R.transfers_per_asset(ledger))
    same(store.net_change_per_asset(), V.net_change_per_asset(ledger))
    same(store.repeat_assets_per_seller(), V.repeat_assets_per_seller(ledger))
    same(store.gain_ratio(), V.gain_ratio(ledger))


def test_store_after_late_delivery_equals_from_scratch(spark, workdir):
    ledger, late = spark_ledger(spark, ROWS), spark_ledger(spark, LATE)
    store = ReportStore(spark, f"{workdir}/store", first_arrival=True)
    store.apply(ledger, "initial")
    check_reports(store, C.dedup_transfers(ledger))
    assert store.apply(late, "late") == 2
    check_reports(store, C.merge_late_transfers(ledger, late))
    # the same delivery again is skipped
    assert store.apply(late, "late") == 2
    assert store.version() == 2


def test_store_redoes_a_delivery_that_stopped_part_way(spark, workdir):
    ledger, late = spark_ledger(spark, ROWS), spark_ledger(spark, LATE)
    store = ReportStore(spark, f"{workdir}/store", first_arrival=True)
    store.apply(ledger, "initial")
    # a stopped run: the delivery's rows were written, its state and marker were not
    late.write.parquet(f"{workdir}/store/ledger/seq=2/attempt=stopped")
    spark.createDataFrame([(1,)], "x int").write.parquet(f"{workdir}/store/state/seq=2/attempt=stopped/assets")
    assert store.version() == 1
    store.apply(late, "late")
    check_reports(store, C.merge_late_transfers(ledger, late))


def _deliver(spark, rows, path):
    spark_ledger(spark, rows).coalesce(1).write.parquet(path)


def test_stream_equals_batch_and_survives_restart(spark, workdir):
    rows = sorted(ROWS, key=lambda r: r[9])
    parts = [rows[: len(rows) // 3], rows[len(rows) // 3: 2 * len(rows) // 3], rows[2 * len(rows) // 3:]]
    incoming, glob = f"{workdir}/incoming", f"{workdir}/incoming/d*/*.parquet"
    _deliver(spark, parts[0], f"{incoming}/d0")
    _deliver(spark, parts[1], f"{incoming}/d1")
    store = run_report_stream(read_delivery_stream(spark, glob), f"{workdir}/store", f"{workdir}/cp")
    assert store.version() == 2
    same(store.flags_per_seller(), R.flags_per_seller(spark_ledger(spark, parts[0] + parts[1])))
    # the query stops; a new delivery arrives; it restarts from the same checkpoint
    _deliver(spark, parts[2], f"{incoming}/d2")
    store = run_report_stream(read_delivery_stream(spark, glob), f"{workdir}/store", f"{workdir}/cp")
    assert store.version() == 3
    check_reports(store, spark_ledger(spark, rows))
    assert os.path.isdir(f"{workdir}/cp/commits")


def test_stream_replayed_batch_is_not_counted_twice(spark, workdir):
    rows = sorted(ROWS, key=lambda r: r[9])
    incoming, glob = f"{workdir}/incoming", f"{workdir}/incoming/d*/*.parquet"
    _deliver(spark, rows, f"{incoming}/d0")
    store = run_report_stream(read_delivery_stream(spark, glob), f"{workdir}/store", f"{workdir}/cp")
    # a replay of batch 0 after a lost checkpoint commit reaches the store again
    store.apply(spark_ledger(spark, rows), "batch-0")
    assert store.version() == 1
    check_reports(store, spark_ledger(spark, rows))
    assert {tuple(ASSET)} == {("nft_address", "token_id")}


def _thirds(rows):
    rows = sorted(rows, key=lambda r: r[9])
    k = len(rows) // 3
    return [rows[:k], rows[k: 2 * k], rows[2 * k:]]


def test_compacted_store_equals_uncompacted(spark, workdir):
    parts = _thirds(ROWS)
    plain = ReportStore(spark, f"{workdir}/plain", first_arrival=True)
    packed = ReportStore(spark, f"{workdir}/packed", first_arrival=True, ledger_parts=4)
    assert packed.compact() == 0
    for i, part in enumerate(parts[:2]):
        plain.apply(spark_ledger(spark, part), f"d{i}")
        packed.apply(spark_ledger(spark, part), f"d{i}")
    assert packed.compact() == 2
    # compacting again at the same version keeps the existing table
    assert packed.compact() == 2
    late = spark_ledger(spark, parts[2] + LATE)
    plain.apply(late, "d2")
    packed.apply(late, "d2")
    assert packed.version() == plain.version() == 3
    same(packed.ledger(), plain.ledger())
    same(packed.ledger(2), plain.ledger(2))
    check_reports(packed, C.merge_late_transfers(spark_ledger(spark, parts[0] + parts[1]), late))
    for name in ("assets", "sellers", "gains"):
        same(packed._current(name), plain._current(name))


def test_delivery_after_compaction_reads_only_its_tokens_partitions(spark, workdir):
    store = ReportStore(spark, f"{workdir}/store", first_arrival=False, ledger_parts=16)
    store.apply(spark_ledger(spark, ROWS), "all")
    store.compact()
    one = ROWS[0]
    touched = spark_ledger(spark, [one]).select(*ASSET)
    rows = store._received(store._commits(), 1, touched)
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[[^\]]*_part", plan)
    expected = [r for r in ROWS if (r[3], r[4]) == (one[3], one[4])]
    assert rows.count() == len(expected)


def test_stream_with_compaction_equals_batch(spark, workdir):
    parts = _thirds(ROWS)
    incoming, glob = f"{workdir}/incoming", f"{workdir}/incoming/d*/*.parquet"
    for i, part in enumerate(parts):
        _deliver(spark, part, f"{incoming}/d{i}")
    store = run_report_stream(
        read_delivery_stream(spark, glob), f"{workdir}/store", f"{workdir}/cp", compact_every=2
    )
    assert store.version() == 3
    assert store._compaction(3)[0] == 2
    check_reports(store, spark_ledger(spark, ROWS))


def test_delivery_picks_the_earlier_rows_of_its_tokens_once(spark, workdir):
    store = ReportStore(spark, f"{workdir}/store", first_arrival=False)
    store.apply(spark_ledger(spark, ROWS), "all")
    store.apply(spark_ledger(spark, ROWS[:1]), "one")
    (attempt,) = os.listdir(f"{workdir}/store/work/seq=2")
    earlier = spark.read.parquet(f"{workdir}/store/work/seq=2/{attempt}/earlier")
    expected = [r for r in ROWS if (r[3], r[4]) == (ROWS[0][3], ROWS[0][4])]
    assert earlier.count() == len(expected)


def test_delivery_of_many_tokens_moves_the_ledger_once(spark, workdir):
    parts = _thirds(ROWS)
    store = ReportStore(spark, f"{workdir}/store", first_arrival=False)
    for i, part in enumerate(parts):
        store.apply(spark_ledger(spark, part), f"d{i}")
        (attempt,) = os.listdir(f"{workdir}/store/work/seq={i + 1}")
        assert os.listdir(f"{workdir}/store/work/seq={i + 1}/{attempt}") == ["new_pairs"]
    check_reports(store, spark_ledger(spark, ROWS))


def test_delivery_of_few_tokens_adjusts_the_state(spark, workdir):
    ledger, late = spark_ledger(spark, ROWS), spark_ledger(spark, LATE[:2])
    store = ReportStore(spark, f"{workdir}/store", first_arrival=True)
    store.apply(ledger, "initial")
    store.apply(late, "late")
    (attempt,) = os.listdir(f"{workdir}/store/work/seq=2")
    assert "old_pairs" in os.listdir(f"{workdir}/store/work/seq=2/{attempt}")
    check_reports(store, C.merge_late_transfers(ledger, late))
