"""Keep the flag and value reports current while transfers keep arriving, with Structured Streaming.

A flag depends on positions in a token's whole history, and a record that arrives late can shift
every later position of its token, so no per-record state update can keep the reports right.
Each micro-batch is instead handed to a :class:`washlens.plans.refresh.ReportStore`, which
appends the batch to its ledger and recomputes the pair table of the tokens the batch names only.

Exactly once: the stream's checkpoint records which batches were read, and the store names each
committed version after its batch id. A batch that is replayed after a stop (read again because
its commit to the checkpoint was lost) finds its version already committed and is skipped; a batch
that stopped part way is redone from the start, since every version is written to new folders and
becomes visible only with its marker.

Every received record counts as a transfer (repeated deliveries included), as in the batch
reports over a raw ledger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from washlens.operators.pairs import DEFAULT_MAX_GAP
from washlens.plans.refresh import ReportStore
from washlens.sources.ledger import LEDGER_COLUMNS, LEDGER_SCHEMA


def read_delivery_stream(spark: SparkSession, glob: str, files_per_batch: int = 1) -> DataFrame:
    """A stream of ledger records from Parquet delivery files, oldest file first.

    ``files_per_batch`` bounds the size of a micro-batch; files are taken in modification order,
    so deliveries written in arrival order are read in arrival order.
    """
    return (
        spark.readStream.schema(LEDGER_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("latestFirst", False)
        .parquet(glob)
    )


def start_report_stream(
    records: DataFrame,
    store_root: str,
    checkpoint_location: str,
    max_gap: int = DEFAULT_MAX_GAP,
    available_now: bool = False,
    processing_time: str | None = None,
    compact_every: int | None = None,
) -> tuple[StreamingQuery, ReportStore]:
    """Start keeping the reports under ``store_root`` current with the streamed ``records``.

    Returns the running query and the store whose report methods (``flags_per_seller``,
    ``transfers_per_asset``, ``asset_flag_share``, ``net_change_per_asset`` ...) read the last
    committed version. ``available_now`` reads what has arrived and stops; otherwise the query
    runs until stopped, at ``processing_time`` intervals if given. With ``compact_every``, the
    store's ledger is compacted after every that many committed versions, so a batch reads the
    partitions of the tokens it names instead of every earlier batch's folder.
    """
    spark = records.sparkSession
    store = ReportStore(spark, store_root, first_arrival=False, max_gap=max_gap)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(*LEDGER_COLUMNS)
        if rows.isEmpty():
            return
        seq = store.apply(rows, f"batch-{batch_id}")
        if compact_every and seq % compact_every == 0:
            store.compact()

    writer = records.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint_location)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start(), store


def run_report_stream(
    records: DataFrame,
    store_root: str,
    checkpoint_location: str,
    max_gap: int = DEFAULT_MAX_GAP,
    compact_every: int | None = None,
) -> ReportStore:
    """Read every record that has arrived, bring the store up to date, and stop."""
    query, store = start_report_stream(
        records, store_root, checkpoint_location, max_gap, available_now=True, compact_every=compact_every
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return store
