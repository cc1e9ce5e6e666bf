"""End-to-end jobs over a small ledger written to Parquet: returned summaries, written reports,
and reruns that replace the current report without deleting the earlier one."""

import os

from pyspark.sql import functions as F
from support import assert_same, duck, normalized, odd_ledger, spark_ledger
from washlens.operators import pairs as P
from washlens.operators import reports as R
from washlens.operators import values as V
from washlens.operators.profits import PROFIT_PER_SELLER_SQL
from washlens.operators.wash_volume import WASH_VOLUME_SQL
from washlens.plans import jobs as J
from washlens.sources.ledger import read_latest_report, read_latest_table, write_report_headerless

ROWS = odd_ledger(seed=9)


def _ledger_path(spark, workdir):
    path = f"{workdir}/ledger"
    spark_ledger(spark, ROWS).write.parquet(path)
    return path


def _as_text(df):
    return normalized([tuple(None if v is None else str(v) for v in r) for r in df.collect()])


def _same_report(spark, path, expected, header=False):
    schema = ", ".join(f"{c} string" for c in expected.columns)
    written = _as_text(read_latest_report(spark, path, schema, header))
    # Numbers are written in full, so their text has to agree as well.
    assert written == _as_text(expected)


def test_short_cycle_job(spark, workdir):
    path = _ledger_path(spark, workdir)
    ledger = spark.read.parquet(path)
    out = f"{workdir}/short_cycle"
    summary = J.short_cycle_job(spark, path, out)
    assert normalized(summary.collect()) == normalized(R.coverage_from(P.pair_summary(ledger)).collect())
    _same_report(spark, f"{out}/manipulated_users", R.flags_per_seller(ledger))
    _same_report(spark, f"{out}/manipulated_nfts", R.flags_per_asset(ledger))
    _same_report(spark, f"{out}/manipulation_percentage_nfts", R.asset_flag_share(ledger))
    _same_report(spark, f"{out}/manipulation_percentage_users", R.seller_flag_share(ledger))


def test_repeat_sale_job(spark, workdir):
    path = _ledger_path(spark, workdir)
    ledger = spark.read.parquet(path)
    out = f"{workdir}/repeat_sale"
    mean = J.repeat_sale_job(spark, path, out)
    assert normalized(mean.collect()) == normalized(V.mean_gain(ledger).collect())
    _same_report(spark, f"{out}/percentage_increase", V.gain_ratio(ledger), header=True)
    _same_report(spark, f"{out}/total_wash_value", V.net_change_per_asset(ledger), header=True)
    _same_report(spark, f"{out}/total_wash_counts_per_user", V.repeat_assets_per_seller(ledger), header=True)


def test_wash_volume_job(spark, workdir):
    path, con = _ledger_path(spark, workdir), duck({"transfers": ROWS})
    for _ in range(2):
        assert_same(J.wash_volume_job(spark, path, f"{workdir}/out"), con, WASH_VOLUME_SQL)
    washed = read_latest_table(spark, f"{workdir}/out/wash_transfers")
    totals = read_latest_table(spark, f"{workdir}/out/wash_volume").agg(F.sum("wash_transfer_count"), F.sum("wash_value")).first()
    assert tuple(totals) == tuple(washed.agg(F.count("*"), F.sum("transaction_value")).first())


def test_resale_profit_job(spark, workdir):
    path, con = _ledger_path(spark, workdir), duck({"transfers": ROWS})
    for _ in range(2):
        assert_same(J.resale_profit_job(spark, path, f"{workdir}/out"), con, PROFIT_PER_SELLER_SQL)
    sales = read_latest_table(spark, f"{workdir}/out/matched_sales").where("profit IS NOT NULL")
    assert sales.count() == read_latest_table(spark, f"{workdir}/out/profit_per_seller").agg(F.sum("sale_count")).first()[0]


def test_rerun_that_finds_nothing_leaves_an_empty_report(spark, workdir):
    path, schema = f"{workdir}/report", "k string, v int"
    write_report_headerless(spark.createDataFrame([("a", 1)], schema), path)
    write_report_headerless(spark.createDataFrame([], schema), path)
    assert read_latest_report(spark, path, schema).count() == 0


def test_unfinished_run_is_ignored(spark, workdir):
    path, schema = f"{workdir}/report", "k string, v int"
    write_report_headerless(spark.createDataFrame([("a", 1)], schema), path)
    # A run that stopped after writing some files: newer than the first, but never listed.
    spark.createDataFrame([("b", 2)], schema).write.csv(f"{path}/run=99990101T000000000000-stopped")
    assert [tuple(r) for r in read_latest_report(spark, path, schema).collect()] == [("a", 1)]


def test_rerun_replaces_report_and_keeps_the_old_one(spark, workdir):
    path = f"{workdir}/report"
    write_report_headerless(spark.createDataFrame([("a", 1)], "k string, v int"), path)
    write_report_headerless(spark.createDataFrame([("b", 2), ("c", 3)], "k string, v int"), path)
    latest = read_latest_report(spark, path, schema="k string, v int")
    assert sorted(tuple(r) for r in latest.collect()) == [("b", 2), ("c", 3)]
    assert len([d for d in os.listdir(path) if d.startswith("run=")]) == 2
