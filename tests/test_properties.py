"""Random small ledgers against the reference SQL, with and without cutting tokens into slices.

Few tokens, sellers, times and blocks make repeat pairs, short gaps and ties common; NULLs and
copies of rows are drawn too. The addresses are made up for the tests.
"""

import datetime
import decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from support import assert_same, duck, spark_ledger
from washlens.operators import pairs as P
from washlens.operators import timeline as T

ARRIVED = datetime.datetime(2022, 6, 1, tzinfo=datetime.timezone.utc)

transfer = st.tuples(
    st.sampled_from(["0xa", "0xb", None]),
    st.sampled_from(["1", "2"]),
    st.sampled_from(["s1", "s2", "s3", "s4", None]),
    st.sampled_from(["s1", "s2", "s3", None]),
    st.one_of(st.none(), st.integers(min_value=0, max_value=2**70)),
    st.one_of(st.none(), st.integers(min_value=0, max_value=5)),
    st.integers(min_value=0, max_value=3),
    st.booleans(),
)


def _rows(draws):
    rows = []
    for i, (nft, tok, frm, to, value, ts, block, copy) in enumerate(draws):
        row = (f"ev{i:04d}", f"0x{i:064x}", block, nft, tok, frm, to,
               None if value is None else decimal.Decimal(value), None if ts is None else 1_600_000_000 + ts * 60, ARRIVED)
        rows.append(row)
        if copy:
            rows.append(row)
    return rows


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture, HealthCheck.too_slow])
@given(draws=st.lists(transfer, min_size=1, max_size=40), rows_per_bucket=st.sampled_from([2, 1_000_000]))
def test_pair_table_and_positions_match_sql(spark, draws, rows_per_bucket):
    rows = _rows(draws)
    ledger = spark_ledger(spark, rows)
    con = duck({"transfers": rows})
    assert_same(P.pair_summary(ledger, rows_per_bucket), con, P.PAIR_SUMMARY_SQL)
    assert_same(T.sequence_transfers(ledger, rows_per_bucket), con, T.SEQUENCE_TRANSFERS_SQL)
    assert_same(P.short_resales(ledger, 3, rows_per_bucket), con, P.SHORT_RESALES_SQL)
    assert_same(T.sequence_repeat_sales(ledger, rows_per_bucket), con, T.SEQUENCE_REPEAT_SALES_SQL)
