"""Wash volume, profits and wallet groups on small made-up ledgers, against SQL.

Slices are short here, so that cycles, purchases and hot tokens cross their edges.
"""

import datetime
import decimal
import random
from collections import Counter

import pytest
from support import T0, addr, assert_same, duck, normalized, odd_ledger, spark_ledger
from washlens.operators import cleaning as C
from washlens.operators import history as H
from washlens.operators import profits, wallet_groups, wash_volume


def ring_ledger(seed, rows=400):
    """Tokens passed around by few wallets, some in upper case, with missing values and late copies."""
    rnd = random.Random(seed)
    out = []
    for n in range(rows):
        wallets = [None if rnd.random() < 0.04 else addr(0xABC00 + rnd.randrange(7), rnd.random() < 0.3) for _ in range(2)]
        token = rnd.choice(["1", "1", "1", "2", "3", None])
        value = rnd.choice([None, 0, 5, 10**31, rnd.randrange(10**20)])
        time = rnd.choice([None, T0 + rnd.randrange(40)])
        at = datetime.datetime.fromtimestamp(T0 + n, datetime.timezone.utc)
        row = (f"{rnd.getrandbits(60):016x}", "0x0", rnd.randrange(3), addr(7 + n % 2), token, *wallets, None if value is None else decimal.Decimal(value), time, at)
        out += [row, row, (*row[:-1], at + datetime.timedelta(days=1))][: rnd.choice([1, 1, 1, 3])]
    return out


LEDGERS = {"odd": odd_ledger(seed=3), "ring": ring_ledger(1), "quiet": ring_ledger(2, rows=12), "empty": []}


@pytest.fixture(params=LEDGERS)
def ledger(request, spark):
    rows = LEDGERS[request.param]
    return spark_ledger(spark, rows), duck({"transfers": rows})


@pytest.mark.parametrize("slice_rows", [4, 1000])
def test_wash_volume(ledger, slice_rows):
    transfers, con = ledger
    history = H.token_history(transfers, rows_per_bucket=slice_rows)
    marked = H.mark_cycles(history, null_is_seller=True, slice_rows=slice_rows)
    assert_same(wash_volume.wash_volume(marked), con, wash_volume.WASH_VOLUME_SQL)


@pytest.mark.parametrize("slice_rows", [4, 1000])
def test_profits(ledger, slice_rows):
    transfers, con = ledger
    history = H.token_history(transfers, rows_per_bucket=slice_rows).where("token_id IS NOT NULL")
    matched = profits.match_purchases(H.mark_cycles(history, slice_rows=slice_rows), slice_rows=slice_rows)
    assert_same(profits.profit_per_seller(matched), con, profits.PROFIT_PER_SELLER_SQL)


def test_wallet_groups(ledger):
    transfers, con = ledger
    assert_same(wallet_groups.wallet_cluster_cycles(transfers), con, wallet_groups.WALLET_CLUSTER_CYCLES_SQL)


def chain(spark, wallets, price=1):
    """One token that goes from wallet to wallet."""
    at = datetime.datetime.fromtimestamp(T0, datetime.timezone.utc)
    rows = [(f"{k:04x}", "0x0", k, "0xc", "1", a, b, decimal.Decimal(price * 10**k), T0 + k, at) for k, (a, b) in enumerate(zip(wallets, wallets[1:]))]
    return spark_ledger(spark, rows)


def test_overlapping_cycles_count_once(spark):
    # a sells at 1, 3 and 6, b at 2 and 4, d at 7 and 8.
    marked = H.mark_cycles(H.token_history(chain(spark, "ababcadde")))
    assert sorted(r.position for r in marked.where("in_cycle").collect()) == [1, 2, 3, 4, 5, 7]
    assert wash_volume.wash_volume(marked).first().wash_value == 1_011_111


def test_profit_uses_the_latest_purchase(spark):
    matched = profits.match_purchases(H.token_history(chain(spark, "abcaab")))
    found = {r.position: (r.purchase and r.purchase.position, r.profit) for r in matched.collect()}
    assert found == {1: (None, None), 2: (1, 9), 3: (2, 90), 4: (3, 900), 5: (4, 9000)}


def test_groups_are_strongly_connected(spark):
    rnd = random.Random(9)
    for _ in range(3):
        pairs = [(rnd.randrange(20), rnd.randrange(20)) for _ in range(26)]
        rows = spark.createDataFrame([("0xc", "1", chr(97 + a), chr(97 + b)) for a, b in pairs], "nft_address string, token_id string, seller string, buyer string")
        total = len(pairs)
        sends = [a for a, _ in pairs]
        reach = {(a, b) for a, b in pairs if sends.count(a) * 20 >= total and sends.count(b) * 20 >= total}
        for _ in range(20):
            reach |= {(a, d) for a, b in reach for c, d in reach if b == c}
        want = {}
        for a in range(20):
            group = [b for b in range(20) if b != a and (a, b) in reach and (b, a) in reach]
            if group:
                want[chr(97 + a)] = chr(97 + min(a, *group))
        found = [r.groups for r in wallet_groups.trading_groups(rows).collect()]
        assert found == ([want] if want else [])


@pytest.mark.parametrize("keys", [0, 1000])
def test_only_repeated_events_are_compared_in_full(spark, monkeypatch, keys):
    rows = odd_ledger()
    ledger = spark_ledger(spark, rows)
    expected = normalized(C.dedup_transfers(ledger).collect())
    compared = []
    whole = C.dedup_transfers
    monkeypatch.setattr(C, "dedup_transfers", lambda df: compared.append(df) or whole(df))
    monkeypatch.setattr(C, "BROADCAST_KEYS", keys)
    assert normalized(C.dedup_stored_transfers(ledger).collect()) == expected
    H.token_history(ledger)
    times = Counter(r[0] for r in rows)
    assert len(compared) == 2
    for df in compared:
        assert sorted(r.event_id for r in df.collect()) == sorted(r[0] for r in rows if times[r[0]] > 1)
