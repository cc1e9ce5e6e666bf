"""Ledger cleaning and the effect of cleaning or late records on the flags.

A ledger is delivered with repeated records: the same transfer event can arrive twice, either as
an identical copy or again later with a later ``ingested_at``. ``dedup_transfers`` keeps the
first arrival of each event. Comparisons between two versions of a ledger (raw vs clean, before vs
after a late delivery) only recompute the tokens that can differ: positions are per token, so a
token that no changed record touches has the same pairs and flags on both sides.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType

from washlens.functions.keys import ASSET, PAIR
from washlens.operators.pairs import DEFAULT_MAX_GAP, pair_summary
from washlens.plans.session import stored
from washlens.sources.ledger import LEDGER_COLUMNS

#: Hashes of events that may be sent to every executor: about 100 MB.
BROADCAST_KEYS = 4_000_000


def dedup_transfers(ledger: DataFrame) -> DataFrame:
    """One row per ``event_id``: the record with the earliest ``ingested_at``.

    The minimum is taken over the whole record ordered by ``ingested_at`` first, so the result
    does not depend on row order, and applying it twice gives the same rows. It is an aggregate
    with a partial (map-side) step, so events delivered many times do not skew the shuffle.
    """
    rest = [c for c in LEDGER_COLUMNS if c not in ("event_id", "ingested_at")]
    first = ledger.groupBy("event_id").agg(F.min(F.struct("ingested_at", *rest)).alias("_r"))
    return first.select("event_id", *[F.col(f"_r.{c}").alias(c) for c in LEDGER_COLUMNS if c != "event_id"]).select(
        *LEDGER_COLUMNS
    )


def dedup_stored_transfers(ledger: DataFrame) -> DataFrame:
    """The rows of ``dedup_transfers``, for a ledger that is cheap to read several times.

    Most events are recorded once. Their rows stay where they are, and only those of repeated events
    are shuffled. Events are counted by hash: two that share one are merely compared in full.
    """
    event = F.xxhash64("event_id").alias("_event")
    repeated = ledger.groupBy(event).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select("_event")
    repeated = stored(repeated, "repeated-events")
    if repeated.count() <= BROADCAST_KEYS:
        repeated = F.broadcast(repeated)
    rows = ledger.select(*LEDGER_COLUMNS, event)
    once = rows.join(repeated, "_event", "left_anti").select(*LEDGER_COLUMNS)
    return once.unionByName(dedup_transfers(rows.join(repeated, "_event", "left_semi")))


def merge_late_transfers(ledger: DataFrame, delivery: DataFrame) -> DataFrame:
    """Upsert a delivery into the ledger: each event once, as first received.

    Merging the same delivery again gives the same rows.
    """
    return dedup_transfers(ledger.select(*LEDGER_COLUMNS).unionByName(delivery.select(*LEDGER_COLUMNS)))


def restrict_to_assets(ledger: DataFrame, assets: DataFrame) -> DataFrame:
    """The rows of ``ledger`` whose token appears in ``assets`` (NULL key parts match NULL)."""
    keys = assets.select(*[F.col(c).alias(f"_a_{c}") for c in ASSET]).distinct()
    cond = None
    for c in ASSET:
        term = ledger[c].eqNullSafe(keys[f"_a_{c}"])
        cond = term if cond is None else cond & term
    return ledger.join(keys, cond, "left_semi")


def duplicate_only_flags(ledger: DataFrame, max_gap: int = DEFAULT_MAX_GAP) -> DataFrame:
    """Pairs flagged on the raw ledger that lose the flag once each event appears once.

    Only tokens that hold a record of a repeated event can change, so only those are recomputed.
    An event may return under another token; every token it was ever recorded under counts.
    """
    repeated = ledger.groupBy("event_id").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
    sub = restrict_to_assets(ledger, ledger.join(repeated, "event_id", "left_semi"))
    raw = pair_summary(sub).where(F.col("min_gap") <= F.lit(max_gap))
    clean = pair_summary(dedup_transfers(sub)).select(*[F.col(c).alias(f"_c_{c}") for c in PAIR], "min_gap")
    clean = clean.withColumnRenamed("min_gap", "clean_min_gap")
    cond = None
    for c in PAIR:
        term = raw[c].eqNullSafe(clean[f"_c_{c}"])
        cond = term if cond is None else cond & term
    joined = raw.join(clean, cond, "left")
    lost = ~F.coalesce(F.col("clean_min_gap") <= F.lit(max_gap), F.lit(False))
    return joined.where(lost).select(
        *PAIR,
        F.col("min_gap").cast(IntegerType()).alias("raw_min_gap"),
        F.col("clean_min_gap").cast(IntegerType()).alias("clean_min_gap"),
    )


def late_flag_changes(ledger: DataFrame, delivery: DataFrame, max_gap: int = DEFAULT_MAX_GAP) -> DataFrame:
    """Pairs whose flag changes when a late delivery is merged into the ledger.

    Before: the ledger with one row per event. After: ledger and delivery merged the same way.
    Each event's first arrival is decided over the whole ledger, since an event may return under
    another token. Then only the tokens that the delivery names, or that its events were recorded
    under before, are recomputed. Their rows are stored, since both sides read them several times.
    """
    clean = dedup_stored_transfers(ledger)
    known = clean.join(delivery.select("event_id").distinct(), "event_id", "left_semi")
    before_rows = stored(restrict_to_assets(clean, delivery.select(*ASSET).unionByName(known.select(*ASSET))), "before")
    after_rows = stored(dedup_stored_transfers(before_rows.unionByName(delivery.select(*LEDGER_COLUMNS))), "after")
    before = pair_summary(before_rows).select(*PAIR, F.col("min_gap").alias("min_gap_before"))
    after = pair_summary(after_rows).select(
        *[F.col(c).alias(f"_n_{c}") for c in PAIR], F.col("min_gap").alias("min_gap_after")
    )
    cond = None
    for c in PAIR:
        term = before[c].eqNullSafe(after[f"_n_{c}"])
        cond = term if cond is None else cond & term
    both = before.join(after, cond, "full_outer")
    fb = F.coalesce(F.col("min_gap_before") <= F.lit(max_gap), F.lit(False))
    fa = F.coalesce(F.col("min_gap_after") <= F.lit(max_gap), F.lit(False))
    return both.where(fb != fa).select(
        # On one side only, the other side's key is all NULL; on both, the keys are equal.
        *[F.coalesce(F.col(c), F.col(f"_n_{c}")).alias(c) for c in PAIR],
        fb.cast(BooleanType()).alias("flagged_before"),
        fa.cast(BooleanType()).alias("flagged_after"),
        F.col("min_gap_before").cast(IntegerType()).alias("min_gap_before"),
        F.col("min_gap_after").cast(IntegerType()).alias("min_gap_after"),
    )


__all__ = [
    "dedup_transfers",
    "dedup_stored_transfers",
    "merge_late_transfers",
    "restrict_to_assets",
    "duplicate_only_flags",
    "late_flag_changes",
]


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB dialect, over views ``transfers`` and ``late_transfers``) stating what
# the cleaning operators return; the tests compare each operator with it.

_LEDGER_SQL = (
    "event_id, transaction_hash, block_number, nft_address, token_id, from_address, to_address, "
    "transaction_value, \"timestamp\", ingested_at"
)


def _first_arrival_sql(source: str) -> str:
    return (
        f"SELECT {_LEDGER_SQL} FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY ingested_at) AS _k "
        f"FROM {source}) WHERE _k = 1"
    )


def _min_gap_sql(source: str) -> str:
    return f"""
    SELECT nft_address, token_id, from_address, min(gap)::INTEGER AS min_gap FROM (
        SELECT *, rn - lag(rn) OVER (PARTITION BY nft_address, token_id, from_address ORDER BY rn) AS gap FROM (
            SELECT *, row_number() OVER (
                PARTITION BY nft_address, token_id
                ORDER BY "timestamp" NULLS FIRST, block_number NULLS FIRST, event_id NULLS FIRST) AS rn
            FROM ({source})))
    GROUP BY nft_address, token_id, from_address"""


DEDUP_TRANSFERS_SQL = _first_arrival_sql("transfers")

MERGE_LATE_TRANSFERS_SQL = _first_arrival_sql(
    f"(SELECT {_LEDGER_SQL} FROM transfers UNION ALL SELECT {_LEDGER_SQL} FROM late_transfers)"
)

DUPLICATE_ONLY_FLAGS_SQL = f"""
WITH raw AS ({_min_gap_sql("SELECT * FROM transfers")}),
clean AS ({_min_gap_sql(DEDUP_TRANSFERS_SQL)})
SELECT r.nft_address, r.token_id, r.from_address, r.min_gap AS raw_min_gap, c.min_gap AS clean_min_gap
FROM raw r LEFT JOIN clean c
  ON r.nft_address IS NOT DISTINCT FROM c.nft_address AND r.token_id IS NOT DISTINCT FROM c.token_id
 AND r.from_address IS NOT DISTINCT FROM c.from_address
WHERE r.min_gap <= 3 AND NOT coalesce(c.min_gap <= 3, false)
"""

LATE_FLAG_CHANGES_SQL = f"""
WITH b AS ({_min_gap_sql(DEDUP_TRANSFERS_SQL)}),
a AS ({_min_gap_sql(MERGE_LATE_TRANSFERS_SQL)}),
j AS (
    SELECT coalesce(b.nft_address, a.nft_address) AS nft_address, coalesce(b.token_id, a.token_id) AS token_id,
           coalesce(b.from_address, a.from_address) AS from_address,
           coalesce(b.min_gap <= 3, false) AS flagged_before, coalesce(a.min_gap <= 3, false) AS flagged_after,
           b.min_gap AS min_gap_before, a.min_gap AS min_gap_after
    FROM b FULL OUTER JOIN a
      ON b.nft_address IS NOT DISTINCT FROM a.nft_address AND b.token_id IS NOT DISTINCT FROM a.token_id
     AND b.from_address IS NOT DISTINCT FROM a.from_address
)
SELECT * FROM j WHERE flagged_before <> flagged_after
"""
