"""Trading bursts against SQL, and rolling counts against exact ones, on made-up ledgers."""

import datetime
import decimal
import random

import pytest
from pyspark.sql import functions as F
from support import T0, addr, assert_same, duck, odd_ledger, spark_ledger
from test_history import ring_ledger
from washlens.operators import bursts, daily, pairs


def spread_ledger(n=1500):
    """Transfers over 100 days, with pauses of exactly a day and a day and a second."""
    rnd = random.Random(8)
    day, at, rows = 86_400, datetime.datetime(2022, 1, 1, tzinfo=datetime.timezone.utc), []
    for k in range(n):
        time = T0 + rnd.choice([day * rnd.randrange(100), (day + 1) * rnd.randrange(100), rnd.randrange(100 * day)])
        rows.append((f"{k:06x}", "0x0", k, addr(3), str(rnd.randrange(60)), addr(rnd.randrange(200)), addr(1), decimal.Decimal(k), time, at))
    return rows


@pytest.mark.parametrize("rows", [odd_ledger(seed=5), ring_ledger(6), spread_ledger(), []], ids=["odd", "ring", "spread", "empty"])
def test_bursts(spark, rows):
    assert_same(bursts.trading_bursts(spark_ledger(spark, rows)), duck({"transfers": rows}), bursts.TRADING_BURSTS_SQL)


def test_rolling_counts_are_close(spark, workdir):
    ledger = spark_ledger(spark, spread_ledger() + odd_ledger(seed=6))
    daily.daily_summaries(ledger).write.parquet(f"{workdir}/days")
    summaries = spark.read.parquet(f"{workdir}/days")
    resales = {(r.nft_address, r.token_id, r.row_number) for r in pairs.short_resales(ledger).collect()}
    rows = [
        ((r.timestamp // 86_400), r.from_address, (r.nft_address, r.token_id), (r.nft_address, r.token_id, r.row_number) in resales)
        for r in pairs.pair_transfers(ledger).where("timestamp IS NOT NULL").collect()
    ]

    def exact(first, last):
        inside = [r for r in rows if first <= r[0] <= last]
        return [len({r[k] for r in inside if r[3] or every}) for k in (1, 2) for every in (False, True)]

    found = daily.rolling_coverage(summaries).withColumn("n", F.unix_date("day")).collect()
    assert {r.n for r in found} == {r[0] for r in rows}
    for r in found:
        for got, true in zip(r[1:5], exact(r.n - 29, r.n)):
            assert abs(got - true) <= max(2 if true < 40 else 0, 0.05 * true)
    start = T0 // 86_400
    whole = daily.coverage_between(summaries, "2021-01-01", "2021-02-15").first()
    assert all(abs(a - b) <= 0.05 * b + 2 for a, b in zip(whole, exact(start, start + 45)))
    assert daily.rolling_coverage(daily.daily_summaries(spark_ledger(spark, []))).count() == 0
