"""Typed and inferred reading of JSON Lines transfer files. The lines are made up for the tests."""

import decimal
import os

import pytest

from washlens.sources.ledger import read_transfers_inferred, read_transfers_typed

TOKEN = "1" * 77
GOOD = (
    '{"event_id": "e1", "transaction_hash": "0x01", "block_number": 5, "nft_address": "0xaa", '
    f'"token_id": {TOKEN}, "from_address": "0xbb", "to_address": "0xcc", '
    '"transaction_value": 12345678901234567890123456789012, "timestamp": 1620000000}'
)


def _write(workdir, name, lines):
    path = f"{workdir}/{name}"
    os.makedirs(path)
    with open(f"{path}/part-0.jsonl", "w") as fh:
        fh.write("\n".join(lines) + "\n")
    return f"{path}/*.jsonl"


def test_typed_read_keeps_every_digit(spark, workdir):
    row = read_transfers_typed(spark, _write(workdir, "good", [GOOD])).collect()[0]
    assert row.token_id == TOKEN
    assert row.transaction_value == decimal.Decimal("12345678901234567890123456789012")
    assert row.timestamp == 1620000000


def test_typed_read_fails_on_a_truncated_line(spark, workdir):
    with pytest.raises(Exception):
        read_transfers_typed(spark, _write(workdir, "bad", [GOOD, GOOD[:30]])).collect()


def test_inferred_read_is_lossy(spark, workdir):
    df = read_transfers_inferred(spark, _write(workdir, "inferred", [GOOD]))
    row = df.collect()[0]
    assert str(row.token_id) != TOKEN
