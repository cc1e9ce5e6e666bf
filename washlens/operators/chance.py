"""Which sellers are flagged for short cycles on more tokens than chance explains.

Someone who often trades a token that few others trade will now and then resell it within a few
transfers without meaning anything by it. So each seller's flags are compared with what would happen
if every token's transfers stood in random order.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from washlens.functions.keys import ASSET

#: Counts of flags this many standard deviations from the mean have no noticeable probability.
DEVIATIONS = 12
#: Complex numbers that a task holds at once.
CELLS = 1_000_000


def flag_chance(transfers: int, sent: int, max_gap: int) -> float:
    """The chance that two of ``sent`` out of ``transfers`` randomly ordered ones are at most ``max_gap`` apart.

    Orders without such a pair are as many as ways to pick ``sent`` of ``transfers - max_gap * (sent - 1)``.
    """
    apart = max_gap * (sent - 1)
    if transfers - apart < sent:
        return 1.0
    return -np.expm1(np.log1p(-apart / (transfers - np.arange(sent, dtype=float))).sum())


def chance_of_at_least(flags: int, chances: np.ndarray, times: np.ndarray) -> float:
    """The probability of ``flags`` or more successes among independent trials.

    ``times[i]`` trials succeed with ``chances[i]``. The probability of every likely total comes from
    the sum's characteristic function by a Fourier transform, whose cost follows the standard
    deviation, not the number of trials.
    """
    mean, spread = times @ chances, np.sqrt(times @ (chances * (1 - chances)))
    low = max(0, int(mean - DEVIATIONS * spread) - 20)
    high = min(int(times.sum()), int(mean + DEVIATIONS * spread) + 20)
    if flags <= low or flags > high:
        return float(flags <= low)
    totals = high - low + 1
    turn = np.exp(-2j * np.pi * np.arange(totals) / totals)
    logs = np.zeros(totals, complex)
    with np.errstate(divide="ignore", invalid="ignore"):
        for part in np.array_split(np.arange(len(chances)), len(chances) * totals // CELLS + 1):
            logs += times[part] @ np.log(1 - chances[part, None] * (1 - turn))
        values = np.nan_to_num(np.exp(logs)) * turn ** -low
    likely = np.fft.ifft(values).real
    return float(np.clip(likely[flags - low :].sum(), 0, 1))


def chance_flag_test(marked: DataFrame, max_gap: int = 3) -> DataFrame:
    """One row per seller that sent some token twice or more, with its flags and how likely they are.

    Takes a history with ``resold_in`` for the same ``max_gap`` (see ``mark_cycles``).
    ``repeat_asset_count`` counts tokens sent at least twice and ``flag_count`` those with a short
    resale. ``expected_flags`` is what random order gives on average, and ``p_value`` the probability
    of that many flags or more.
    """
    sent = marked.groupBy(*ASSET, "seller").agg(F.count("*").alias("sent"), F.count("resold_in").alias("resales"))
    sizes = sent.groupBy(*ASSET).agg(F.sum("sent").alias("transfers"))
    repeated = sent.where("sent > 1 AND seller IS NOT NULL").join(sizes, ASSET)
    # Tokens on which a seller has the same chances count as one entry.
    alike = repeated.groupBy("seller", "transfers", "sent").agg(F.count("*").alias("times"), F.count_if(F.col("resales") > 0).alias("flags"))
    listed = alike.groupBy("seller").agg(
        F.sum("times").alias("assets"), F.sum("flags").alias("flags"), F.sort_array(F.collect_list(F.struct("transfers", "sent", "times"))).alias("cases")
    )

    def tested(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known: dict[tuple[int, int], float] = {}
        for batch in batches:
            out = []
            for seller, assets, flags, cases in zip(batch["seller"], batch["assets"], batch["flags"], batch["cases"]):
                keys = [(c["transfers"], c["sent"]) for c in cases]
                for key in set(keys) - known.keys():
                    known[key] = flag_chance(*key, max_gap)
                chances, times = np.array([known[k] for k in keys]), np.array([c["times"] for c in cases], float)
                out.append((seller, assets, flags, float(times @ chances), chance_of_at_least(flags, chances, times)))
            yield pd.DataFrame(out, columns=["from_address", "repeat_asset_count", "flag_count", "expected_flags", "p_value"])
            known.clear()

    return listed.mapInPandas(tested, "from_address string, repeat_asset_count long, flag_count long, expected_flags double, p_value double")
