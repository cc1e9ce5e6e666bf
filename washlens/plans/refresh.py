"""Keep the reports current as new deliveries of transfers arrive, without recomputing everything.

Positions are per token, so a delivery can only change the pairs of the tokens it names. A
:class:`ReportStore` keeps, in a folder on shared storage:

- ``ledger/seq=N/attempt=A``: the rows of the N-th delivery, as received (append only);
- ``state/seq=N/attempt=A/assets``: one row per token with its transfers, flagged and repeat
  pairs, net drift and hash; ``.../sellers``: one row per seller with its transfers, flagged
  pairs, repeat pairs and repeat tokens; ``.../gains``: one row per gaining repeat pair with its
  ratio;
- ``work/seq=N/attempt=A``: the pair table after delivery N and, if it names few tokens, their
  earlier rows and their pair table before it;
- ``commits/seq=N/attempt=A``: a marker naming the delivery, written last; it makes attempt A
  the version N;
- ``compacted/upto=N/attempt=A``: optionally, every row received up to delivery N as one table
  partitioned by a hash of the token (``_part``), committed by ``compactions/upto=N/attempt=A``.

Applying delivery N recomputes the pair table of the tokens it names only, from the ledger up to
N (and, for the per-seller counters, up to N-1, to take the old pairs' share back out). Token
rows of the state are replaced; seller rows are adjusted by the difference. A delivery that names a
large part of the known tokens (``MANY_TOKENS``) touches most of the ledger; the state is then
computed from the whole ledger, which moves each row once instead of several times. Each version is
written to a new attempt folder and becomes visible only when its marker is written, so a job that
stops part way leaves the last committed version intact (its folders are never read), and running
it again with the same delivery writes the same version in a new attempt. A delivery whose name is
already committed is skipped. Nothing is ever deleted or overwritten.

Without compaction, every delivery scans all earlier delivery folders to find the rows of the
tokens it names. :meth:`ReportStore.compact` folds the committed deliveries into one table
partitioned by token hash; later deliveries read only the partitions their tokens hash to, plus the
deliveries that arrived after the compaction. A long-running stream calls it every few batches.

With ``first_arrival=True`` the ledger is read with one row per event (its first arrival), as
for a stored ledger receiving late deliveries; with ``False`` every received row counts, as for
a stream of raw records.
"""

from __future__ import annotations

import json

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType

from washlens.functions.keys import ASSET, PAIR, SELLER, asset_key
from washlens.operators.cleaning import MERGE_LATE_TRANSFERS_SQL, dedup_stored_transfers, restrict_to_assets
from washlens.operators.pairs import DEFAULT_MAX_GAP, PAIR_TABLE_SQL, pair_summary, pair_table_sql
from washlens.operators.reports import ASSET_FLAG_SHARE_SQL
from washlens.operators.values import NET_CHANGE_PER_ASSET_SQL
from washlens.sources.ledger import LEDGER_COLUMNS, LEDGER_SCHEMA, new_run_id

_SELLER_COUNTERS = ["transaction_counts", "flagged_pairs", "repeat_pairs", "wash_count"]

# Partition column of a compacted ledger: a hash of the token, so all rows of a token share one.
_PART = "_part"
DEFAULT_LEDGER_PARTS = 1024


def _token_part(parts: int) -> Column:
    return F.pmod(F.xxhash64(*[F.col(c) for c in ASSET]), F.lit(parts)).cast("int")

# From this share of the known tokens on, a delivery has the state computed from the whole ledger.
# Busy tokens are named more often, so a quarter of the tokens holds about half of the transfers.
MANY_TOKENS = 0.25

# What tells one record of an event from another.
_ARRIVAL = ["event_id", "ingested_at"]


class ReportStore:
    """Versioned report state over an append-only ledger of deliveries (see module docs)."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        first_arrival: bool = True,
        max_gap: int = DEFAULT_MAX_GAP,
        ledger_parts: int = DEFAULT_LEDGER_PARTS,
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.first_arrival = first_arrival
        self.max_gap = max_gap
        self.ledger_parts = ledger_parts

    # --- versions ----------------------------------------------------------------------------

    def _commits(self) -> dict[int, tuple[str, str]]:
        """Committed deliveries: number -> (name, attempt)."""
        try:
            df = self.spark.read.schema("name string, seq bigint, attempt string").json(f"{self.root}/commits")
        except AnalysisException:
            return {}
        # One small marker per delivery; the list grows with the number of deliveries only.
        out: dict[int, tuple[str, str]] = {}
        for r in df.select("seq", "name", "attempt").collect():
            seq = int(r["seq"])
            if seq not in out or r["attempt"] < out[seq][1]:
                out[seq] = (r["name"], r["attempt"])
        return out

    def version(self) -> int:
        """The last committed delivery number (0 when empty)."""
        return max(self._commits(), default=0)

    def _ledger_paths(self, commits: dict[int, tuple[str, str]], upto: int, after: int = 0) -> list[str]:
        return [
            f"{self.root}/ledger/seq={s}/attempt={a}" for s, (_, a) in sorted(commits.items()) if after < s <= upto
        ]

    def _compaction(self, upto: int) -> tuple[int, str, int] | None:
        """The latest committed compaction covering deliveries up to at most ``upto``:
        (covered delivery, folder, number of partitions)."""
        try:
            df = self.spark.read.schema("parts bigint, upto bigint, attempt string").json(f"{self.root}/compactions")
        except AnalysisException:
            return None
        # One small marker per compaction.
        best = None
        for r in df.where(F.col("upto") <= F.lit(upto)).select("upto", "attempt", "parts").collect():
            key = (int(r["upto"]), r["attempt"])
            if best is None or key[0] > best[0] or (key[0] == best[0] and key[1] < best[1]):
                best = (key[0], key[1], int(r["parts"]))
        if best is None:
            return None
        return best[0], f"{self.root}/compacted/upto={best[0]}/attempt={best[1]}", best[2]

    def _received(self, commits: dict[int, tuple[str, str]], upto: int, tokens: DataFrame | None = None) -> DataFrame:
        """Rows received up to delivery ``upto``; with ``tokens``, only the rows of those tokens.

        Rows up to the last compaction come from its table, of which only the partitions the
        tokens hash to are read (at most its number of partitions are listed on the driver).
        """
        comp = self._compaction(upto)
        start = comp[0] if comp else 0
        rows = self._read_ledger(self._ledger_paths(commits, upto, after=start))
        if comp is not None:
            _, folder, parts = comp
            base = self.spark.read.parquet(folder)
            if tokens is not None:
                wanted = [r[0] for r in tokens.select(_token_part(parts)).distinct().collect()]
                base = base.where(F.col(_PART).isin(wanted))
            rows = base.select(*LEDGER_COLUMNS).unionByName(rows)
        if self.first_arrival:
            replaced = [f"{self.root}/replaced/seq={s}/attempt={a}" for s, (_, a) in sorted(commits.items()) if 1 < s <= upto]
            if replaced:
                rows = rows.join(self._read_ledger(replaced).select(*_ARRIVAL), _ARRIVAL, "left_anti").select(*LEDGER_COLUMNS)
        return rows if tokens is None else restrict_to_assets(rows, tokens)

    def _read_ledger(self, paths: list[str]) -> DataFrame:
        if not paths:
            return self.spark.createDataFrame([], LEDGER_SCHEMA)
        return self.spark.read.schema(LEDGER_SCHEMA).parquet(*paths).select(*LEDGER_COLUMNS)

    def ledger(self, seq: int | None = None) -> DataFrame:
        """The ledger as of delivery ``seq`` (default: the last committed)."""
        commits = self._commits()
        upto = max(commits, default=0) if seq is None else seq
        return self._received(commits, upto)

    def _state(self, name: str, seq: int, commits: dict[int, tuple[str, str]] | None = None) -> DataFrame | None:
        commits = self._commits() if commits is None else commits
        if seq <= 0 or seq not in commits:
            return None
        return self.spark.read.parquet(f"{self.root}/state/seq={seq}/attempt={commits[seq][1]}/{name}")

    # --- update ------------------------------------------------------------------------------

    def apply(self, delivery: DataFrame, name: str) -> int:
        """Add a delivery and bring the state up to date; returns the committed version.

        Everything is written under a new attempt folder and the delivery becomes visible only with
        its marker, so nothing written before is ever deleted or changed.
        """
        commits = self._commits()
        for seq, (done, _) in commits.items():
            if done == name:
                return seq
        prev = max(commits, default=0)
        seq = prev + 1
        attempt = new_run_id()
        here = f"seq={seq}/attempt={attempt}"
        this_delivery = f"{self.root}/ledger/{here}"
        added, dropped = self._changes(delivery.select(*LEDGER_COLUMNS), commits, prev, here)
        added = self._stored(added, this_delivery)
        touched = added.select(*ASSET) if dropped is None else added.select(*ASSET).unionByName(dropped.select(*ASSET))
        # The version whose state is adjusted; 0 to compute all of it from the ledger.
        base = 0 if self._names_many(touched, prev, commits) else prev
        if base:
            # Read for the pairs before and after the delivery, each of which looks for hot tokens first.
            earlier = self._stored(self._received(commits, prev, touched), f"{self.root}/work/{here}/earlier")
        else:
            earlier = self._received(commits, prev) if prev else None
        new_rows = added
        if earlier is not None:
            kept = earlier if dropped is None else earlier.join(dropped.select(*_ARRIVAL), _ARRIVAL, "left_anti")
            new_rows = kept.select(*LEDGER_COLUMNS).unionByName(added)
        # Each pair table feeds several state tables; store it once per version so the timeline
        # is built once, and the state writes read a short lineage.
        new_pairs = self._stored(pair_summary(new_rows), f"{self.root}/work/{here}/new_pairs")
        if not base:
            old_pairs = new_pairs.limit(0)
        else:
            old_pairs = self._stored(pair_summary(earlier), f"{self.root}/work/{here}/old_pairs")

        state = f"{self.root}/state/{here}"
        self._write_assets(self._state("assets", base, commits), new_pairs, touched, f"{state}/assets")
        self._write_sellers(self._state("sellers", base, commits), old_pairs, new_pairs, f"{state}/sellers")
        self._write_gains(self._state("gains", base, commits), new_pairs, touched, f"{state}/gains")
        marker = json.dumps({"name": name})
        self.spark.createDataFrame([(marker,)], "value string").coalesce(1).write.mode("errorifexists").text(
            f"{self.root}/commits/{here}"
        )
        return seq

    def _names_many(self, touched: DataFrame, prev: int, commits: dict[int, tuple[str, str]]) -> bool:
        """Whether the touched tokens are a large part of those known after delivery ``prev``."""
        known = self._state("assets", prev, commits)
        if known is None:
            return True
        return touched.select(F.xxhash64(*ASSET)).distinct().count() >= MANY_TOKENS * known.count()

    def _changes(
        self, delivery: DataFrame, commits: dict[int, tuple[str, str]], prev: int, here: str
    ) -> tuple[DataFrame, DataFrame | None]:
        """The delivery's rows to add, and the stored rows they replace (None: every row is kept).

        The stored ledger holds each event's first arrival. A delivered record counts if it arrived
        before the stored one, whichever token either names.
        """
        if not self.first_arrival:
            return delivery, None
        delivered = dedup_stored_transfers(delivery)
        if not prev:
            return delivered, None
        delivered = self._stored(delivered, f"{self.root}/work/{here}/delivered")
        known = self._received(commits, prev).join(delivered.select("event_id"), "event_id", "left_semi")
        known = self._stored(known.select(*_ARRIVAL, *ASSET), f"{self.root}/work/{here}/known")
        stored_at = known.select("event_id", F.col("ingested_at").alias("_stored_at"))
        both = delivered.join(stored_at, "event_id", "left")
        added = both.where("_stored_at IS NULL OR ingested_at < _stored_at").select(*LEDGER_COLUMNS)
        dropped = known.join(added.select("event_id"), "event_id", "left_semi").select(*_ARRIVAL, *ASSET)
        return added, self._stored(dropped, f"{self.root}/replaced/{here}")

    def compact(self) -> int:
        """Fold every committed delivery into one table partitioned by token hash.

        Returns the delivery number the compaction covers (0 when the store is empty). Later
        deliveries read only the partitions of the tokens they name. The table is written under a
        new attempt folder and used only once its marker is written; earlier folders stay as they
        are. Rows are spread over the write tasks by AQE's rebalance, which splits the partition of
        a hot token into files of the advisory size instead of writing it from one task.
        """
        commits = self._commits()
        upto = max(commits, default=0)
        if upto == 0:
            return 0
        comp = self._compaction(upto)
        if comp is not None and comp[0] == upto and comp[2] == self.ledger_parts:
            return upto
        here = f"upto={upto}/attempt={new_run_id()}"
        rows = self._received(commits, upto).withColumn(_PART, _token_part(self.ledger_parts))
        rows.hint("rebalance", _PART).write.mode("errorifexists").partitionBy(_PART).parquet(
            f"{self.root}/compacted/{here}"
        )
        marker = json.dumps({"parts": self.ledger_parts})
        self.spark.createDataFrame([(marker,)], "value string").coalesce(1).write.mode("errorifexists").text(
            f"{self.root}/compactions/{here}"
        )
        return upto

    def _stored(self, df: DataFrame, path: str) -> DataFrame:
        # Addresses and hashes are hexadecimal text, which zstd halves and the default codec keeps.
        df.write.mode("errorifexists").option("compression", "zstd").parquet(path)
        return self.spark.read.parquet(path)

    def _replace_assets(self, old: DataFrame | None, fresh: DataFrame, touched: DataFrame) -> DataFrame:
        if old is None:
            return fresh
        keys = touched.select(*[F.col(c).alias(f"_t_{c}") for c in ASSET]).distinct()
        cond = None
        for c in ASSET:
            term = old[c].eqNullSafe(keys[f"_t_{c}"])
            cond = term if cond is None else cond & term
        return old.join(keys, cond, "left_anti").unionByName(fresh)

    def _write_assets(self, old: DataFrame | None, pairs: DataFrame, touched: DataFrame, path: str) -> None:
        flagged = F.coalesce(F.col("min_gap") <= F.lit(self.max_gap), F.lit(False))
        fresh = pairs.groupBy(*ASSET).agg(
            F.sum("sender_count").cast(LongType()).alias("transaction_counts"),
            F.count_if(flagged).cast(LongType()).alias("flagged_pairs"),
            F.count_if(F.col("sender_count") > 1).cast(LongType()).alias("repeat_pairs"),
            F.sum(F.when(F.col("sender_count") > 1, F.col("value_change"))).cast("decimal(38,0)").alias("total_wash_value"),
        ).withColumn("nft_sha2", asset_key())
        self._stored(self._replace_assets(old, fresh, touched), path)

    def _seller_counts(self, pairs: DataFrame, sign: int) -> DataFrame:
        flagged = F.coalesce(F.col("min_gap") <= F.lit(self.max_gap), F.lit(False))
        repeat = F.col("sender_count") > 1
        return pairs.groupBy(SELLER).agg(
            (F.sum("sender_count") * sign).cast(LongType()).alias("transaction_counts"),
            (F.count_if(flagged) * sign).cast(LongType()).alias("flagged_pairs"),
            (F.count_if(repeat) * sign).cast(LongType()).alias("repeat_pairs"),
            (F.count_if(repeat & F.col("token_id").isNotNull()) * sign).cast(LongType()).alias("wash_count"),
        )

    def _write_sellers(self, old: DataFrame | None, old_pairs: DataFrame, new_pairs: DataFrame, path: str) -> None:
        parts = self._seller_counts(new_pairs, 1).unionByName(self._seller_counts(old_pairs, -1))
        if old is not None:
            parts = parts.unionByName(old.select(SELLER, *_SELLER_COUNTERS))
        out = (
            parts.groupBy(SELLER)
            .agg(*[F.sum(c).cast(LongType()).alias(c) for c in _SELLER_COUNTERS])
            .where(F.col("transaction_counts") != 0)
        )
        self._stored(out, path)

    def _write_gains(self, old: DataFrame | None, pairs: DataFrame, touched: DataFrame, path: str) -> None:
        fresh = pairs.where(
            (F.col("sender_count") > 1) & (F.col("value_change") > 0) & (F.col("first_transaction_value") > 0)
        ).select(
            *PAIR,
            (F.col("value_change").cast(DoubleType()) / F.col("first_transaction_value").cast(DoubleType())).alias(
                "percentage_increase"
            ),
        )
        self._stored(self._replace_assets(old, fresh, touched), path)

    # --- reports -----------------------------------------------------------------------------

    def _current(self, name: str) -> DataFrame:
        seq = self.version()
        if seq <= 0:
            raise ValueError("the store holds no delivery yet")
        return self._state(name, seq)

    def asset_flag_share(self) -> DataFrame:
        a = self._current("assets").where(F.col("flagged_pairs") > 0)
        return a.select(
            "nft_sha2",
            F.col("flagged_pairs").alias("manipulation_counts"),
            "transaction_counts",
            (F.col("flagged_pairs").cast("double") / F.col("transaction_counts").cast("double") * F.lit(100.0)).alias(
                "percentage"
            ),
        )

    def seller_flag_share(self) -> DataFrame:
        s = self._current("sellers").where(F.col(SELLER).isNotNull() & (F.col("flagged_pairs") > 0))
        return s.select(
            SELLER,
            F.col("flagged_pairs").alias("manipulation_counts"),
            "transaction_counts",
            (F.col("flagged_pairs").cast("double") / F.col("transaction_counts").cast("double") * F.lit(100.0)).alias(
                "percentage"
            ),
        )

    def flags_per_seller(self) -> DataFrame:
        s = self._current("sellers").where(F.col("flagged_pairs") > 0)
        counts = F.when(F.col(SELLER).isNull(), F.lit(0)).otherwise(F.col("flagged_pairs"))
        return s.select(SELLER, counts.cast(LongType()).alias("counts"))

    def transfers_per_asset(self) -> DataFrame:
        return self._current("assets").select("nft_sha2", "transaction_counts")

    def net_change_per_asset(self) -> DataFrame:
        a = self._current("assets").where(F.col("repeat_pairs") > 0)
        return a.select(*ASSET, "total_wash_value")

    def repeat_assets_per_seller(self) -> DataFrame:
        s = self._current("sellers").where(F.col("repeat_pairs") > 0)
        return s.select(SELLER, "wash_count")

    def gain_ratio(self) -> DataFrame:
        return self._current("gains").select("percentage_increase")


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB dialect, over views ``transfers`` and ``late_transfers``): after a late
# delivery the stored reports equal the batch reports over the merged ledger computed from scratch.

_MERGED_PAIRS_SQL = pair_table_sql(f"({MERGE_LATE_TRANSFERS_SQL})")

REFRESHED_ASSET_FLAG_SHARE_SQL = _MERGED_PAIRS_SQL + ASSET_FLAG_SHARE_SQL.removeprefix(PAIR_TABLE_SQL)
REFRESHED_NET_CHANGE_PER_ASSET_SQL = _MERGED_PAIRS_SQL + NET_CHANGE_PER_ASSET_SQL.removeprefix(PAIR_TABLE_SQL)
