"""Mix sources to target weights by repeating documents a Poisson number of times.

DataFrame functions only. Each source gets a rate: how often its documents must appear on average
for the source to reach its weight. A document's number of copies is the Poisson quantile, at that
rate, of a hash of its id, so it never changes between runs or with the order of rows.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from washlens.llm.storage import stored


def mixing_rates(docs: DataFrame, weights: dict[str, float] | None = None, temperature: float = 0.5, size: float = 1.0) -> DataFrame:
    """``source, rate``: the mean number of copies that brings each source to its weight.

    A source's present share is its part of all characters. ``weights`` names target shares, scaled
    to sum to 1; sources that it doesn't name get none. Without it, the target is the share to the
    power ``temperature``, scaled likewise, which lifts small sources. ``size`` is the mix's size as
    a multiple of the input's. Null is a source of its own. Sources without any text have rate
    ``size``.
    """
    totals = docs.groupBy("source").agg(F.sum(F.coalesce(F.length("text"), F.lit(0))).cast("double").alias("chars"))
    if weights is None:
        goal = F.pow("chars", F.lit(temperature))
    else:
        goal = F.coalesce(*(F.when(F.col("source") == k, F.lit(float(v))) for k, v in weights.items()), F.lit(0.0))
    totals = stored(totals.withColumn("goal", F.when(F.col("chars") > 0, goal)), "sources")
    sums = totals.agg(F.sum("chars").alias("chars"), F.sum("goal").alias("goal")).first()
    rate = F.col("goal") / F.lit(sums["goal"] or 1.0) * F.lit(sums["chars"] or 0.0) * size / F.col("chars")
    return totals.select("source", F.coalesce(rate, F.lit(float(size))).alias("rate"))


def poisson(rate: Column) -> Column:
    """``first, chances``: Poisson probabilities at ``rate`` of ``first``, ``first + 1``, ... copies.

    Covers nine standard deviations to either side; what lies beyond is less than a double can tell
    from nothing. Each term has its own closed form (Stirling's series, shifted by ten), so a rate of a
    million costs some thousand terms.
    """
    reach = 9 * F.sqrt(rate) + 20
    first = F.greatest(F.floor(rate - reach), F.lit(0)).cast("int")
    last = F.ceil(rate + reach).cast("int")

    def chance(k: Column) -> Column:
        z = k + 11.0
        up_to_ten_more = (z - 0.5) * F.log(z) - z + 0.5 * math.log(2 * math.pi) + 1 / (12 * z) - 1 / (360 * z * z * z) + 1 / (1260 * F.pow(z, F.lit(5.0)))
        factorial = up_to_ten_more - sum(F.log(k + float(j)) for j in range(1, 11))
        return F.exp(k * F.log(rate) - rate - factorial)

    none = F.struct(F.lit(0).alias("first"), F.array(F.lit(1.0)).alias("chances"))
    return F.when(rate > 0, F.struct(first.alias("first"), F.transform(F.sequence(first, last), chance).alias("chances"))).otherwise(none)


def quantile(spread: Column, chance: Column) -> Column:
    """The least number of copies that ``chance`` doesn't exceed, given the result of ``poisson``."""
    start = F.struct(F.lit(0.0).alias("sum"), spread["first"].alias("copies"))

    def add(s: Column, p: Column) -> Column:
        return F.struct((s["sum"] + p).alias("sum"), (s["copies"] + (s["sum"] + p < chance).cast("int")).alias("copies"))

    return F.aggregate(spread["chances"], start, add, lambda s: s["copies"])


def mix_sources(
    docs: DataFrame, weights: dict[str, float] | None = None, temperature: float = 0.5, size: float = 1.0, seed: int = 17, column: str = "copy"
) -> DataFrame:
    """``docs`` repeated to the target weights and shuffled over the whole corpus.

    Adds ``column``, the number of each copy from 0, and replaces a column of that name. Null and empty texts are repeated at
    their source's rate like others. Rows that repeat an id get the same number of copies. Copies
    are dealt out and ordered by a hash of id and copy, so the copies of one text land far apart
    and a hot source is spread evenly.
    """
    rates = stored(mixing_rates(docs, weights, temperature, size).withColumn("spread", poisson(F.col("rate"))), "rates")
    rates = rates.select(F.col("source").alias("_mixed_source"), F.col("spread").alias("_mixed_spread"))
    # 53 bits of the hash, as a number from 0 to 1.
    chance = (F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 11) + 0.5) * math.ldexp(1, -53)
    names = [c for c in docs.columns if c.lower() != column.lower()]
    repeated = (
        docs.select(*names)
        .join(rates, F.col("source").eqNullSafe(F.col("_mixed_source")))
        .withColumn("_copies", quantile(F.col("_mixed_spread"), chance))
        .where("_copies > 0")
        .select(*names, F.explode(F.sequence(F.lit(0), F.col("_copies") - 1)).alias(column))
    )
    place = F.xxhash64("doc_id", column, F.lit(seed + 1))
    return repeated.withColumn("_place", place).repartition("_place").sortWithinPartitions("_place").drop("_place")
