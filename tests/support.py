"""Small ledgers built by the tests, and comparison of Spark results with DuckDB SQL over them.

The ledgers are made up for the tests: addresses and hashes are invented hex strings.
"""

from __future__ import annotations

import datetime
import decimal
import math
import random

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from washlens.sources.ledger import LEDGER_SCHEMA

ARROW_LEDGER = pa.schema(
    [
        ("event_id", pa.string()),
        ("transaction_hash", pa.string()),
        ("block_number", pa.int64()),
        ("nft_address", pa.string()),
        ("token_id", pa.string()),
        ("from_address", pa.string()),
        ("to_address", pa.string()),
        ("transaction_value", pa.decimal128(32, 0)),
        ("timestamp", pa.int64()),
        ("ingested_at", pa.timestamp("us", tz="UTC")),
    ]
)

T0 = 1_609_459_200  # 2021-01-01 00:00:00 UTC


def addr(i: int, upper: bool = False) -> str:
    h = f"{i:040x}"
    return "0x" + (h.upper() if upper else h)


def odd_ledger(seed: int = 7, hot_rows: int = 60) -> list[tuple]:
    """A ledger with every kind of dirt the analyses must handle.

    One hot token traded among a ring of four wallets, a handful of small tokens, NULL token
    ids, sellers, buyers, prices and times, ties on time and block, identical and re-delivered
    copies, upper-case spellings of one wallet, prices beyond 2^63 and 78-digit token ids.
    """
    rnd = random.Random(seed)
    rows = []
    n = 0

    def add(nft, tok, frm, to, value, ts, block=None):
        nonlocal n
        n += 1
        block = block if block is not None else (ts // 12 if ts is not None else 1000 + n)
        arrived = datetime.datetime.fromtimestamp((ts or T0) + rnd.randint(0, 90_000), datetime.timezone.utc)
        rows.append(
            (f"{n:016x}", "0x" + f"{n:064x}", block, nft, tok, frm, to,
             None if value is None else decimal.Decimal(value), ts, arrived)
        )

    hot_nft, ring = addr(1000), [addr(1 + k) for k in range(4)]
    owner = ring[0]
    for i in range(hot_rows):
        to = ring[rnd.randrange(4)]
        ts = T0 + 600 * (i // 3)  # three transfers share each time
        add(hot_nft, "1", owner, to, rnd.choice([0, 10**17, 5 * 10**18, 2**64 + i]), ts, block=ts // 12)
        owner = to

    other = addr(2000)
    wide_tok = "9" * 78
    for tok in ["5", "6", wide_tok, None]:
        seller = addr(50)
        for j in range(6):
            buyer = addr(60 + rnd.randrange(3))
            seller_here = seller if j % 2 == 0 else addr(60 + j % 3)
            value = rnd.choice([None, 0, 7, 10**18 + j, 2**70])
            ts = rnd.choice([None, T0 + 86_400 * j, T0 + 86_400 * j])
            add(other, tok, seller_here, buyer, value, ts)

    # self-transfers, A->B->A, and the same wallet in upper case
    add(other, "7", addr(70), addr(70), 1, T0 + 10)
    add(other, "7", addr(70), addr(71), 2, T0 + 20)
    add(other, "7", addr(71), addr(70), 3, T0 + 30)
    add(other, "7", addr(70, upper=True), addr(72), 4, T0 + 40)
    add(other, "7", addr(70), addr(73), 5, T0 + 50)
    # NULL sellers and buyers
    add(other, "8", None, addr(80), 9, T0 + 10)
    add(other, "8", None, None, 8, T0 + 20)
    add(other, "8", addr(80), None, None, T0 + 30)
    add(other, "8", None, addr(80), 11, T0 + 40)

    # identical copies and re-deliveries with a later arrival
    for k in rnd.sample(range(len(rows)), 8):
        rows.append(rows[k])
    for k in rnd.sample(range(len(rows)), 6):
        r = list(rows[k])
        r[9] = r[9] + datetime.timedelta(days=3)
        rows.append(tuple(r))
    rnd.shuffle(rows)
    return rows


def late_batch(base: list[tuple], seed: int = 11) -> list[tuple]:
    """A later delivery: new transfers (some with old block times) and re-deliveries of ``base``."""
    rnd = random.Random(seed)
    rows = []
    later = datetime.datetime(2023, 2, 1, tzinfo=datetime.timezone.utc)
    for k, r in enumerate(rnd.sample(base, 6)):
        r = list(r)
        r[9] = later
        rows.append(tuple(r))
    for j in range(10):
        ts = T0 + 600 * rnd.randrange(20)
        rows.append(
            (f"ff{j:014x}", "0x" + f"{j + 9000:064x}", ts // 12, addr(1000), "1", addr(1 + rnd.randrange(4)),
             addr(1 + rnd.randrange(4)), decimal.Decimal(10**18 * j), ts, later)
        )
    rows.append(rows[-1])
    return rows


def spark_ledger(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, LEDGER_SCHEMA).repartition(3)


def duck(tables: dict[str, list[tuple]]) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for name, rows in tables.items():
        cols = list(zip(*rows)) if rows else [[] for _ in ARROW_LEDGER]
        arrays = [pa.array(list(c), type=f.type) for c, f in zip(cols, ARROW_LEDGER)]
        con.register(name, pa.Table.from_arrays(arrays, schema=ARROW_LEDGER))
    return con


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        return (1, "nan") if math.isnan(v) else (1, float(f"{v:.9g}"))
    if isinstance(v, bool):
        return (1, v)
    if isinstance(v, (int, decimal.Decimal)):
        return (1, str(int(v)) if v == int(v) else str(v))
    if isinstance(v, (list, tuple)):
        return (1, tuple(_norm(x) for x in v))
    if isinstance(v, datetime.datetime):
        return (1, v.replace(tzinfo=None).isoformat())
    return (1, str(v))


def normalized(rows) -> list[tuple]:
    return sorted(tuple(_norm(x) for x in r) for r in rows)


def assert_same(df: DataFrame, con: duckdb.DuckDBPyConnection, sql: str) -> None:
    rel = con.sql(sql)
    assert [c.lower() for c in df.columns] == [c.lower() for c in rel.columns]
    got, want = normalized(df.collect()), normalized(rel.fetchall())
    assert got == want
