"""Core operators over the delivered tables: the small copy full of odd rows, and the smallest scale."""

import os

import duckdb
import pytest

from support import assert_same
from washlens.operators import cleaning as C
from washlens.operators import pairs as P
from washlens.operators import reports as R
from washlens.operators import timeline as T
from washlens.operators import values as V

CHECKS = {
    "chain_breaks": (T.chain_breaks, T.CHAIN_BREAKS_SQL),
    "pair_summary": (P.pair_summary, P.PAIR_SUMMARY_SQL),
    "asset_flag_share": (R.asset_flag_share, R.ASSET_FLAG_SHARE_SQL),
    "seller_flag_share": (R.seller_flag_share, R.SELLER_FLAG_SHARE_SQL),
    "net_change_per_asset": (V.net_change_per_asset, V.NET_CHANGE_PER_ASSET_SQL),
    "duplicate_only_flags": (C.duplicate_only_flags, C.DUPLICATE_ONLY_FLAGS_SQL),
}


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
@pytest.mark.parametrize("name", sorted(CHECKS))
def test_operator_over_tables(spark, data_dir, folder, name):
    path = os.path.join(data_dir, folder, "transfers.parquet")
    if not os.path.exists(path):
        pytest.skip(f"no {folder} tables")
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    con.sql(f"CREATE VIEW transfers AS SELECT * FROM read_parquet('{path}')")
    fn, sql = CHECKS[name]
    assert_same(fn(spark.read.parquet(path)), con, sql)
