"""Helpers for tables of embedding vectors."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def usable(column: str = "embedding") -> Column:
    """Whether a vector has only finite components, and one that isn't zero."""
    finite = F.forall(column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.coalesce(finite & F.exists(column, lambda x: x != 0), F.lit(False))


def unit_rows(vectors) -> np.ndarray:
    """A matrix of the vectors at length 1, in double precision."""
    rows = np.array([np.asarray(v, np.float64) for v in vectors])
    # Dividing by the largest component first keeps squares within range.
    rows = rows / np.abs(rows).max(1, keepdims=True)
    return rows / np.sqrt((rows * rows).sum(1, keepdims=True))


def in_parts(rows: DataFrame, key: str, size: int, keys: list[str], name: str) -> DataFrame:
    """``rows`` with ``name``, a part from 0 up, and ``<name>s``, how many there are per value of ``keys``.

    Parts hold about ``size`` rows and are dealt by a hash of ``key``.
    """
    counts = rows.groupBy(*keys).agg(F.ceil(F.count("*") / size).cast("int").alias(f"{name}s"))
    joined = rows.join(counts, keys) if keys else rows.crossJoin(F.broadcast(counts))
    return joined.withColumn(name, F.pmod(F.xxhash64(key), F.col(f"{name}s")).cast("int"))
