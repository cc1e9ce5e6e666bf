"""The chance of short resales against a full count of all orders."""

import datetime
import itertools
import random

import numpy as np
import pytest
from support import T0, addr, spark_ledger
from test_history import ring_ledger
from washlens.operators import chance
from washlens.operators import history as H


@pytest.mark.parametrize("transfers, sent", [(2, 2), (6, 2), (9, 2), (9, 3), (10, 3), (12, 4)])
def test_flag_chance_equals_a_count_of_all_orders(transfers, sent):
    places = list(itertools.combinations(range(transfers), sent))
    close = sum(min(b - a for a, b in zip(p, p[1:])) <= 3 for p in places)
    assert chance.flag_chance(transfers, sent, 3) == pytest.approx(close / len(places), abs=1e-12)


def test_probabilities_equal_a_plain_convolution():
    rnd = np.random.default_rng(1)
    for size in (1, 2, 7, 60, 900):
        chances, times = rnd.random(size) ** 3, rnd.integers(1, 4, size).astype(float)
        chances[0] = 1.0
        exact = np.array([1.0])
        for p, n in zip(chances, times.astype(int)):
            for _ in range(n):
                exact = np.convolve(exact, [1 - p, p])
        for flags in {0, 1, int(times @ chances), int(times @ chances) + 3, len(exact) - 1}:
            assert chance.chance_of_at_least(flags, chances, times) == pytest.approx(exact[flags:].sum(), abs=1e-9)
    # Half a million tokens take no longer than a few.
    assert chance.chance_of_at_least(250_000, np.array([0.5]), np.array([500_000.0])) == pytest.approx(0.5, abs=1e-3)


def test_sellers_on_a_made_up_ledger(spark):
    rows = ring_ledger(4)
    history = H.token_history(spark_ledger(spark, rows)).where("token_id IS NOT NULL")
    found = {r.from_address: r for r in chance.chance_flag_test(H.mark_cycles(history)).collect()}
    tokens = {}
    for r in history.orderBy("position").collect():
        tokens.setdefault((r.nft_address, r.token_id), []).append(r.seller)
    want = {}
    for sellers in tokens.values():
        for seller in set(sellers) - {None}:
            places = [i for i, s in enumerate(sellers) if s == seller]
            if len(places) > 1:
                flagged = min(b - a for a, b in zip(places, places[1:])) <= 3
                want.setdefault(seller, []).append((flagged, chance.flag_chance(len(sellers), len(places), 3)))
    assert found.keys() == want.keys() and len(want) > 5
    for seller, cases in want.items():
        r = found[seller]
        assert (r.repeat_asset_count, r.flag_count) == (len(cases), sum(f for f, _ in cases))
        assert r.expected_flags == pytest.approx(sum(p for _, p in cases))
        assert r.p_value == 1 or r.flag_count > 0
    assert chance.chance_flag_test(H.mark_cycles(H.token_history(spark_ledger(spark, [])))).count() == 0
