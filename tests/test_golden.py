"""Hand-worked ledgers with results worked out by hand: six assets and six sellers covering round
trips, the inclusive threshold, numbering before filtering, self-transfers and repeated loops;
and an edge ledger with wide prices, ties, NULLs, ambiguous hash keys and duplicates."""

import datetime
import decimal
import hashlib

import pytest

from washlens.operators import pairs as P
from washlens.operators import reports as R
from washlens.operators import values as V
from washlens.sources.ledger import LEDGER_SCHEMA

ARRIVED = datetime.datetime(2022, 1, 1, tzinfo=datetime.timezone.utc)

# event_id, block_number, nft_address, token_id, from_address, to_address, transaction_value, timestamp
GOLDEN = """
e01,1,c1,1,A,B,100,10
e02,2,c1,1,B,A,150,20
e03,3,c1,1,A,C,200,30
e04,1,c1,2,A,B,100,10
e05,2,c1,2,B,C,90,20
e06,3,c1,2,C,A,80,30
e07,4,c1,2,A,D,40,40
e08,1,c1,3,B,C,10,10
e09,2,c1,3,C,D,20,20
e10,3,c1,3,D,E,30,30
e11,4,c1,3,E,B,40,40
e12,5,c1,3,B,F,50,50
e13,1,c2,1,C,C,0,10
e14,2,c2,1,C,D,70,20
e15,1,c2,2,A,B,10,10
e16,2,c2,2,B,A,20,20
e17,3,c2,2,A,B,30,30
e18,4,c2,2,B,A,20,40
e19,5,c2,2,A,E,60,50
e20,1,c2,3,F,A,500,10
"""

EDGE = """
x01,1,wide,1,G,H,10000000000000000000,2147483646
x02,2,wide,1,H,G,15000000000000000000,2147483647
x03,3,wide,1,G,H,20000000000000000001,2147483648
x06,7,tie,1,I,J,5,100
x05,8,tie,1,I,J,9,100
x04,8,tie,1,J,I,7,100
x07,1,noprice,1,K,K,,10
x08,2,noprice,1,K,L,30,20
x09,1,amb,1||2,M,N,1,10
x10,1,amb||1,2,M,N,1,10
x11,1,noseller,1,,P,1,10
x12,2,noseller,1,,P,2,20
x13,1,dup,1,Q,R,8,10
x13,1,dup,1,Q,R,8,10
x14,1,notoken,,S,S,3,10
x15,2,notoken,,S,T,4,20
"""


def _rows(text):
    out = []
    for line in text.strip().splitlines():
        e, b, nft, tok, frm, to, v, ts = [x if x != "" else None for x in line.split(",")]
        out.append((e, "0x" + e, int(b), nft, tok, frm, to, None if v is None else decimal.Decimal(v), int(ts), ARRIVED))
    return out


def sha(*parts):
    return hashlib.sha256("||".join(p for p in parts if p is not None).encode()).hexdigest()


@pytest.fixture(scope="module")
def golden(spark):
    return P.pair_summary(spark.createDataFrame(_rows(GOLDEN), LEDGER_SCHEMA)).cache()


@pytest.fixture(scope="module")
def golden_ledger(spark):
    return spark.createDataFrame(_rows(GOLDEN), LEDGER_SCHEMA)


@pytest.fixture(scope="module")
def edge(spark):
    return spark.createDataFrame(_rows(EDGE), LEDGER_SCHEMA)


def as_dict(df, key, value):
    return {r[key]: r[value] for r in df.collect()}


def test_golden_repeat_pairs(golden_ledger):
    full = {(r.nft_address, r.token_id, r.from_address): list(r.row_number_list) for r in P.pair_history(golden_ledger).collect()}
    assert full == {
        ("c1", "1", "A"): [1, 3], ("c1", "2", "A"): [1, 4], ("c1", "3", "B"): [1, 5],
        ("c2", "1", "C"): [1, 2], ("c2", "2", "A"): [1, 3, 5], ("c2", "2", "B"): [2, 4],
    }
    repeat_only = {(r.nft_address, r.token_id, r.from_address): list(r.row_number_list)
                   for r in P.repeat_pair_history(golden_ledger).collect()}
    assert repeat_only[("c1", "1", "A")] == [1, 2]
    assert repeat_only[("c1", "2", "A")] == [1, 2]
    assert repeat_only[("c1", "3", "B")] == [1, 2]
    assert repeat_only[("c2", "2", "A")] == [1, 3, 5]
    gaps = {(r.nft_address, r.token_id, r.from_address): r.min_gap for r in P.min_resale_gap(golden_ledger).collect()}
    assert gaps == {("c1", "1", "A"): 2, ("c1", "2", "A"): 3, ("c1", "3", "B"): 4,
                    ("c2", "1", "C"): 1, ("c2", "2", "A"): 2, ("c2", "2", "B"): 2}
    changes = {(r.nft_address, r.token_id, r.from_address): r.value_change for r in P.value_change(golden_ledger).collect()}
    assert changes == {("c1", "1", "A"): 100, ("c1", "2", "A"): -60, ("c1", "3", "B"): 40,
                       ("c2", "1", "C"): 70, ("c2", "2", "A"): 50, ("c2", "2", "B"): 0}


def test_golden_short_cycle_reports(golden, golden_ledger):
    assert as_dict(R.flags_per_seller_from(golden), "from_address", "counts") == {"A": 3, "B": 1, "C": 1}
    assert as_dict(R.flags_per_asset_from(golden), "nft_sha2", "counts") == {
        sha("c2", "2"): 2, sha("c1", "1"): 1, sha("c1", "2"): 1, sha("c2", "1"): 1}
    assert as_dict(R.transfers_per_asset(golden_ledger), "nft_sha2", "transaction_counts") == {
        sha("c1", "1"): 3, sha("c1", "2"): 4, sha("c1", "3"): 5, sha("c2", "1"): 2, sha("c2", "2"): 5, sha("c2", "3"): 1}
    assert as_dict(R.transfers_per_seller(golden_ledger), "from_address", "transaction_counts") == {
        "A": 7, "B": 6, "C": 4, "D": 1, "E": 1, "F": 1}
    assert tuple(R.seller_coverage_from(golden).collect()[0]) == (3, 6)
    assert tuple(R.asset_coverage_from(golden).collect()[0]) == (4, 6)
    j1 = {r.nft_sha2: (r.manipulation_counts, r.transaction_counts, round(r.percentage, 6))
          for r in R.asset_flag_share_from(golden).collect()}
    assert j1 == {sha("c1", "1"): (1, 3, 33.333333), sha("c1", "2"): (1, 4, 25.0),
                  sha("c2", "1"): (1, 2, 50.0), sha("c2", "2"): (2, 5, 40.0)}
    j2 = {r.from_address: (r.manipulation_counts, r.transaction_counts, round(r.percentage, 6))
          for r in R.seller_flag_share_from(golden).collect()}
    assert j2 == {"A": (3, 7, 42.857143), "B": (1, 6, 16.666667), "C": (1, 4, 25.0)}
    ranked = [(r["rank"], r.from_address, r.counts) for r in R.rank_sellers_from(golden).collect()]
    assert sorted(ranked) == [(1, "A", 3), (2, "B", 1), (3, "C", 1)]
    assert sha("c1", "1") == "1cf43d1456792668f76e3375b2a2fcbb8477672fee7b7cdb16ca617be0a55f6f"


def test_golden_value_reports(golden):
    assert V.mean_gain_from(golden).collect()[0][0] == 65.0
    assert sorted(r[0] for r in V.gain_ratio_from(golden).collect()) == [1.0, 4.0, 5.0]
    net = {(r.nft_address, r.token_id): r.total_wash_value for r in V.net_change_per_asset_from(golden).collect()}
    assert net == {("c1", "1"): 100, ("c1", "2"): -60, ("c1", "3"): 40, ("c2", "1"): 70, ("c2", "2"): 50}
    assert as_dict(V.repeat_assets_per_seller_from(golden), "from_address", "wash_count") == {"A": 3, "B": 2, "C": 1}


def test_edge_ledger(edge):
    pairs = P.pair_summary(edge).cache()
    by_pair = {(r.nft_address, r.token_id, r.from_address): r for r in pairs.collect()}
    wide = by_pair[("wide", "1", "G")]
    assert wide.min_gap == 2 and wide.value_change == decimal.Decimal("10000000000000000001")
    hist = {(r.nft_address, r.from_address): list(r.row_number_list) for r in P.pair_history(edge).collect()}
    assert hist[("tie", "I")] == [1, 3]
    assert by_pair[("tie", "1", "I")].value_change == 4
    noprice = by_pair[("noprice", "1", "K")]
    assert noprice.min_gap == 1 and noprice.value_change is None
    net = {(r.nft_address, r.token_id): r.total_wash_value for r in V.net_change_per_asset_from(pairs).collect()}
    assert net[("noprice", "1")] is None
    assert ("amb", "1||2", "M") in by_pair and ("amb||1", "2", "M") in by_pair
    assert by_pair[("amb", "1||2", "M")].sender_count == 1
    collisions = R.hash_key_collisions(edge).collect()
    assert [(r.nft_sha2, r.asset_count) for r in collisions] == [(sha("amb", "1||2"), 2)]
    per_seller = as_dict(R.flags_per_seller_from(pairs), "from_address", "counts")
    assert per_seller[None] == 0
    assert None not in as_dict(R.seller_flag_share_from(pairs), "from_address", "manipulation_counts")
    dup = by_pair[("dup", "1", "Q")]
    assert dup.min_gap == 1 and dup.value_change == 0
    assert by_pair[("notoken", None, "S")].min_gap == 1
    assert as_dict(V.repeat_assets_per_seller_from(pairs), "from_address", "wash_count")["S"] == 0
    shares = {r.nft_sha2: r.percentage for r in R.asset_flag_share_from(pairs).collect()}
    assert shares[sha("notoken", None)] == 50.0
    cov = R.seller_coverage_from(pairs).collect()[0]
    flagged_sellers = {"G", "I", "K", None, "Q", "S"}
    assert cov.manipulated_user_count == len(flagged_sellers)
    all_sellers = {"G", "H", "I", "J", "K", "M", None, "Q", "S"}
    assert cov.all_user_count == len(all_sellers)
    assert V.mean_gain_from(pairs.where("nft_address = 'noprice'")).collect()[0][0] is None
