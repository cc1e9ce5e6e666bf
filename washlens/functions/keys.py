"""Column expressions shared by every operator: keys, hash identifiers and the timeline order."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ASSET = ["nft_address", "token_id"]
SELLER = "from_address"
PAIR = ASSET + [SELLER]

# Order of an asset's timeline. The first three columns define it; the rest only make the
# order of rows that tie on them repeatable (such rows are copies of one event).
ORDER = ["timestamp", "block_number", "event_id", "from_address", "to_address", "transaction_value"]

# Separator joining key parts before hashing; NULL parts are skipped and the separator is
# not escaped, so distinct keys can share a hash.
KEY_SEPARATOR = "||"


def order_columns() -> list[Column]:
    """Ascending timeline order with NULLs first."""
    return [F.col(c).asc_nulls_first() for c in ORDER]


def order_struct() -> Column:
    """The timeline order as one comparable struct (Spark orders NULL fields first)."""
    return F.struct(*[F.col(c) for c in ORDER])


def asset_key(nft_address: str | Column = "nft_address", token_id: str | Column = "token_id") -> Column:
    """Lower-case hex SHA-256 of nft_address || token_id (the per-token report key)."""
    return F.sha2(F.concat_ws(KEY_SEPARATOR, nft_address, token_id), 256)


def pair_key(
    nft_address: str | Column = "nft_address",
    token_id: str | Column = "token_id",
    from_address: str | Column = "from_address",
) -> Column:
    """Lower-case hex SHA-256 of nft_address || token_id || from_address."""
    return F.sha2(F.concat_ws(KEY_SEPARATOR, nft_address, token_id, from_address), 256)


def null_safe_on(left, right, cols: list[str]) -> Column:
    """Join condition matching NULL to NULL on every column of ``cols``."""
    cond = None
    for c in cols:
        term = left[c].eqNullSafe(right[c])
        cond = term if cond is None else cond & term
    return cond
