"""Ledger schema, readers and report writers.

Only this module and ``washlens.sources.feed`` touch storage. Writers never delete: a report is
written as a new version next to the earlier ones and the newest complete version is current.
"""

from __future__ import annotations

import datetime
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

PRICE_TYPE = DecimalType(32, 0)

# The nine ledger fields a provider delivers, with exact prices and 64-bit times.
FEED_SCHEMA = StructType(
    [
        StructField("event_id", StringType()),
        StructField("transaction_hash", StringType()),
        StructField("block_number", LongType()),
        StructField("nft_address", StringType()),
        StructField("token_id", StringType()),
        StructField("from_address", StringType()),
        StructField("to_address", StringType()),
        StructField("transaction_value", PRICE_TYPE),
        StructField("timestamp", LongType()),
    ]
)

# A stored ledger adds the arrival time of each record.
LEDGER_SCHEMA = StructType(FEED_SCHEMA.fields + [StructField("ingested_at", TimestampType())])

LEDGER_COLUMNS = [f.name for f in LEDGER_SCHEMA.fields]


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table (a stored ledger, delivery or feed)."""
    return spark.read.parquet(path)


def read_transfers_typed(spark: SparkSession, glob: str) -> DataFrame:
    """Read JSON Lines transfer files with the declared schema; malformed input fails the job."""
    return spark.read.schema(FEED_SCHEMA).option("mode", "FAILFAST").json(glob)


def read_transfers_inferred(spark: SparkSession, glob: str) -> DataFrame:
    """Read JSON Lines transfer files letting the reader infer each field's type.

    This is lossy: a bare 78-digit token number becomes a double and prices beyond 64 bits
    become decimals or doubles. Use ``read_transfers_typed`` or the feed parser for exact values.
    """
    return spark.read.json(glob)


def new_run_id() -> str:
    """A fresh, time-ordered name for one run's output: UTC time to the microsecond plus a random part."""
    now = datetime.datetime.now(datetime.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{now}-{uuid.uuid4().hex[:8]}"


def _list_run(spark: SparkSession, path: str, run: str) -> None:
    # The run counts once its name is on the list. Readers of the whole path skip names with "_".
    spark.createDataFrame([(run,)], "run string").coalesce(1).write.mode("append").text(f"{path.rstrip('/')}/_runs")


def _latest_run(spark: SparkSession, path: str) -> str:
    newest = spark.read.text(f"{path.rstrip('/')}/_runs").agg(F.max("value")).first()[0]
    return f"{path.rstrip('/')}/run={newest}"


def _write_report(df: DataFrame, path: str, header: bool) -> str:
    run = new_run_id()
    folder = f"{path.rstrip('/')}/run={run}"
    df.write.mode("errorifexists").option("header", header).csv(folder)
    _list_run(df.sparkSession, path, run)
    return folder


def write_report_headerless(df: DataFrame, path: str) -> str:
    """Write the report as CSV without a header as a new version under ``path``; returns its folder.

    Each run adds ``path/run=<id>`` and never deletes what is there. ``read_latest_report`` returns
    the newest complete run, so a rerun replaces the report, also if it finds nothing, and a run that
    stops part way leaves the previous version current.
    """
    return _write_report(df, path, header=False)


def write_report_header(df: DataFrame, root: str, name: str) -> str:
    """Write the report as CSV with a header as a new version under ``root/name``; returns its folder."""
    return _write_report(df, f"{root.rstrip('/')}/{name}", header=True)


def read_latest_report(spark: SparkSession, path: str, schema: str, header: bool = False) -> DataFrame:
    """The newest complete version of a report written by the writers above."""
    return spark.read.schema(schema).option("header", header).csv(_latest_run(spark, path))


def replace_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a new Parquet version under ``path``, make it the current one and return it as stored.

    Like reports, earlier versions stay and a run that stops part way leaves the previous one current.
    """
    run = new_run_id()
    folder = f"{path.rstrip('/')}/run={run}"
    df.write.mode("errorifexists").parquet(folder)
    _list_run(df.sparkSession, path, run)
    return df.sparkSession.read.parquet(folder)


def read_latest_table(spark: SparkSession, path: str) -> DataFrame:
    """The newest complete version of a table written by ``replace_table``."""
    return spark.read.parquet(_latest_run(spark, path))


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write the DataFrame as Parquet to ``path``, which must not exist yet."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
