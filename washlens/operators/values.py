"""Repeat-sale value reports: how prices move across a seller's repeat sales of one token.

These reports use *all* repeat pairs (two or more transfers of one token by one seller), with no
gap test. Prices are exact ``decimal(32,0)``; changes are subtracted and summed exactly and only
turned into doubles for ratios and means, so wide prices never wrap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType

from washlens.functions.keys import ASSET, PAIR, SELLER
from washlens.functions.ranking import top_k
from washlens.operators.pairs import PAIR_TABLE_SQL, gaining_pairs_from, pair_summary, repeat_pairs

DEFAULT_QUANTILES = (0.1, 0.25, 0.5, 0.75, 0.9, 0.99)


def _ratio() -> F.Column:
    return (F.col("value_change").cast(DoubleType()) / F.col("first_transaction_value").cast(DoubleType())).alias(
        "percentage_increase"
    )


def _ratio_pairs(pairs: DataFrame) -> DataFrame:
    return gaining_pairs_from(pairs).where(F.col("first_transaction_value") > 0)


def gain_ratio_from(pairs: DataFrame, keep_keys: bool = False) -> DataFrame:
    cols = [*PAIR, _ratio()] if keep_keys else [_ratio()]
    return _ratio_pairs(pairs).select(*cols)


def gain_ratio(ledger: DataFrame, keep_keys: bool = False) -> DataFrame:
    """Relative rise (change / first price; 1.0 = doubled) of each gaining pair whose first price
    is above 0. Without ``keep_keys`` the rows carry only the ratio."""
    return gain_ratio_from(pair_summary(ledger), keep_keys)


def mean_gain_from(pairs: DataFrame) -> DataFrame:
    g = gaining_pairs_from(pairs)
    return g.agg(
        (F.sum("value_change").cast(DoubleType()) / F.count("value_change").cast(DoubleType())).alias(
            "avg_value_increase"
        )
    )


def mean_gain(ledger: DataFrame) -> DataFrame:
    """One row: mean positive change over gaining repeat pairs (first price 0 included); NULL if none."""
    return mean_gain_from(pair_summary(ledger))


def net_change_per_asset_from(pairs: DataFrame) -> DataFrame:
    return (
        repeat_pairs(pairs)
        .groupBy(*ASSET)
        .agg(F.sum("value_change").cast("decimal(38,0)").alias("total_wash_value"))
    )


def net_change_per_asset(ledger: DataFrame) -> DataFrame:
    """Per token with a repeat pair: the signed sum of its pairs' price changes (losses count)."""
    return net_change_per_asset_from(pair_summary(ledger))


def repeat_assets_per_seller_from(pairs: DataFrame) -> DataFrame:
    # count(token_id) skips a NULL token id, as the per-seller repeat report always has.
    return repeat_pairs(pairs).groupBy(SELLER).agg(F.count("token_id").cast(LongType()).alias("wash_count"))


def repeat_assets_per_seller(ledger: DataFrame) -> DataFrame:
    """Per seller with a repeat pair: the number of tokens (non-NULL token id) it sent twice or more."""
    return repeat_assets_per_seller_from(pair_summary(ledger))


def top_repeat_sellers_from(pairs: DataFrame, k: int = 20) -> DataFrame:
    order = [F.col("wash_count").desc(), F.col(SELLER).asc_nulls_last()]
    return top_k(repeat_assets_per_seller_from(pairs), order, k)


def top_repeat_sellers(ledger: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` sellers with the most tokens sent more than once, ranked."""
    return top_repeat_sellers_from(pair_summary(ledger), k)


def top_net_change_assets_from(pairs: DataFrame, k: int = 20) -> DataFrame:
    net = net_change_per_asset_from(pairs).where(F.col("total_wash_value").isNotNull())
    order = [
        F.col("total_wash_value").desc(),
        F.col("nft_address").asc_nulls_last(),
        F.col("token_id").asc_nulls_last(),
    ]
    return top_k(net, order, k)


def top_net_change_assets(ledger: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` tokens with the largest net drift over repeat pairs, ranked."""
    return top_net_change_assets_from(pair_summary(ledger), k)


def top_gain_ratios_from(pairs: DataFrame, k: int = 20) -> DataFrame:
    ratios = gain_ratio_from(pairs, keep_keys=True)
    order = [F.col("percentage_increase").desc()] + [F.col(c).asc_nulls_last() for c in PAIR]
    return top_k(ratios, order, k)


def top_gain_ratios(ledger: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` repeat pairs with the largest relative price rise, ranked."""
    return top_gain_ratios_from(pair_summary(ledger), k)


def gain_ratio_quantiles_from(
    pairs: DataFrame, quantiles: tuple[float, ...] = DEFAULT_QUANTILES, accuracy: int = 10000
) -> DataFrame:
    """Approximate quantiles (Greenwald-Khanna sketch, mergeable across tasks) of the gain ratio.

    With ``accuracy`` 10000 the rank error is at most 1/10000 of the set size. Empty set: NULL values.
    """
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    agg = _ratio_pairs(pairs).agg(F.percentile_approx(_ratio(), qs, accuracy).alias("_v"))
    rows = F.transform(
        qs, lambda q, i: F.struct(q.alias("q"), F.try_element_at(F.col("_v"), (i + 1)).alias("value"))
    )
    return agg.select(F.explode(rows).alias("_r")).select(
        F.col("_r.q").cast(DoubleType()).alias("q"), F.col("_r.value").cast(DoubleType()).alias("value")
    )


def gain_ratio_quantiles(ledger: DataFrame, quantiles: tuple[float, ...] = DEFAULT_QUANTILES) -> DataFrame:
    """Approximate quantiles of the gain ratio over gaining repeat pairs."""
    return gain_ratio_quantiles_from(pair_summary(ledger), quantiles)


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB dialect, over a view ``transfers``) stating what the value reports
# return; the tests compare each report with it. The pair table is built by ``PAIR_TABLE_SQL``.

_RATIO_SQL = "value_change::DOUBLE / first_transaction_value::DOUBLE"

GAIN_RATIO_SQL = PAIR_TABLE_SQL + f"""
SELECT {_RATIO_SQL} AS percentage_increase
FROM pairs WHERE sender_count > 1 AND value_change > 0 AND first_transaction_value > 0
"""

MEAN_GAIN_SQL = PAIR_TABLE_SQL + """
SELECT sum(value_change)::DOUBLE / count(value_change)::DOUBLE AS avg_value_increase
FROM pairs WHERE sender_count > 1 AND value_change > 0
"""

NET_CHANGE_PER_ASSET_SQL = PAIR_TABLE_SQL + """
SELECT nft_address, token_id, sum(value_change)::DECIMAL(38,0) AS total_wash_value
FROM pairs WHERE sender_count > 1 GROUP BY nft_address, token_id
"""

REPEAT_ASSETS_PER_SELLER_SQL = PAIR_TABLE_SQL + """
SELECT from_address, count(token_id)::BIGINT AS wash_count FROM pairs WHERE sender_count > 1 GROUP BY from_address
"""

TOP_REPEAT_SELLERS_SQL = PAIR_TABLE_SQL + """
SELECT (row_number() OVER (ORDER BY wash_count DESC, from_address ASC NULLS LAST))::INTEGER AS rank,
       from_address, wash_count
FROM (SELECT from_address, count(token_id)::BIGINT AS wash_count FROM pairs WHERE sender_count > 1 GROUP BY from_address)
QUALIFY rank <= 20
"""

TOP_NET_CHANGE_ASSETS_SQL = PAIR_TABLE_SQL + """
SELECT (row_number() OVER (ORDER BY total_wash_value DESC, nft_address ASC NULLS LAST, token_id ASC NULLS LAST))::INTEGER AS rank,
       nft_address, token_id, total_wash_value
FROM (SELECT nft_address, token_id, sum(value_change)::DECIMAL(38,0) AS total_wash_value
      FROM pairs WHERE sender_count > 1 GROUP BY nft_address, token_id)
WHERE total_wash_value IS NOT NULL
QUALIFY rank <= 20
"""

TOP_GAIN_RATIOS_SQL = PAIR_TABLE_SQL + f"""
SELECT (row_number() OVER (ORDER BY percentage_increase DESC, nft_address ASC NULLS LAST,
                                    token_id ASC NULLS LAST, from_address ASC NULLS LAST))::INTEGER AS rank,
       nft_address, token_id, from_address, percentage_increase
FROM (SELECT nft_address, token_id, from_address, {_RATIO_SQL} AS percentage_increase
      FROM pairs WHERE sender_count > 1 AND value_change > 0 AND first_transaction_value > 0)
QUALIFY rank <= 20
"""
