"""Sketched answers against exact ones: coverage counts within 5% (or 2 below 40), and quantiles
whose rank lies within 1% of the set size of the asked rank."""

import bisect
import os

import pytest

from support import odd_ledger, spark_ledger
from washlens.operators import pairs as P
from washlens.operators import reports as R
from washlens.operators import values as V


def _ledgers(spark, data_dir):
    yield "odd-built", spark_ledger(spark, odd_ledger(seed=21))
    for folder in ("odd", "sf0.01"):
        path = os.path.join(data_dir, folder, "transfers.parquet")
        if os.path.exists(path):
            yield folder, spark.read.parquet(path)


def test_approx_coverage_within_tolerance(spark, data_dir):
    for name, ledger in _ledgers(spark, data_dir):
        pairs = P.pair_summary(ledger).cache()
        exact = R.coverage_from(pairs).collect()[0].asDict()
        approx = R.approx_coverage_from(pairs).collect()[0].asDict()
        for k, v in exact.items():
            bound = 2 if v < 40 else 0.05 * v
            assert abs(approx[k] - v) <= bound, (name, k, approx[k], v)
        pairs.unpersist()


def test_gain_ratio_quantiles_rank_error(spark, data_dir):
    for name, ledger in _ledgers(spark, data_dir):
        pairs = P.pair_summary(ledger).cache()
        values = sorted(r[0] for r in V.gain_ratio_from(pairs).collect())
        got = {r.q: r.value for r in V.gain_ratio_quantiles_from(pairs).collect()}
        assert sorted(got) == list(V.DEFAULT_QUANTILES)
        n = len(values)
        for q, v in got.items():
            if n == 0:
                assert v is None
                continue
            lo = bisect.bisect_left(values, v)
            hi = bisect.bisect_right(values, v)
            target = q * n
            # some rank of v (its copies span lo+1..hi) is within 1% of n of q*n
            assert lo + 1 - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1, (name, q, v)
        pairs.unpersist()


@pytest.mark.parametrize("quantiles", [(0.5,), (0.1, 0.9)])
def test_quantiles_of_empty_set_are_null(spark, quantiles):
    empty = P.pair_summary(spark_ledger(spark, []))
    rows = V.gain_ratio_quantiles_from(empty, quantiles).collect()
    assert [(r.q, r.value) for r in rows] == [(q, None) for q in quantiles]
